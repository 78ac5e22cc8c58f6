"""Reasons behind scores: ranking, notices of declined applications and how often features are named."""

import os
from collections import Counter, defaultdict

import pytest

from riskloom.plans import explanations, warehouse

INCREASED = " increased the predicted risk"


@pytest.fixture(scope="module")
def reasons(spark, data_dir):
    """Per borrower and direction the three strongest contributions, ranked here in plain Python."""
    per = defaultdict(list)
    for i, r in enumerate(explanations.feature_contributions(spark, os.path.join(data_dir, "sf0.001")).collect()):
        if r["contribution"]:
            per[r["borrower_id"], "increase" if r["contribution"] > 0 else "decrease"].append(
                (-abs(r["contribution"]), i, r["feature"]))
    return {key: [f for _, _, f in sorted(found)[:3]] for key, found in per.items()}


def test_top_reasons_are_the_strongest_contributions(spark, data_dir, reasons):
    found = defaultdict(dict)
    for r in explanations.top_reasons(spark, os.path.join(data_dir, "sf0.001")).collect():
        found[r["borrower_id"], r["direction"]][r["rank"]] = r["feature"]
    assert {k: [v[i] for i in sorted(v)] for k, v in found.items()} == reasons and len(reasons) > 600


def test_notices_name_only_what_raised_the_risk(spark, data_dir, reasons):
    base = os.path.join(data_dir, "sf0.001")
    labels = {r["feature"]: r["label"] for r in spark.read.parquet(f"{base}/reason_labels.parquet").collect()}
    scored = {r[0] for r in explanations.score_with_tree_model(spark, base).select("borrower_id").collect()}
    declined = {r["application_id"] for r in warehouse.build_loan_applications(spark, base).filter("loan_status = 'Declined'").collect()}
    notices = explanations.adverse_action_notices(spark, base).collect()
    assert sorted(r["application_id"] for r in notices) == sorted(declined) and declined
    for r in notices:
        lines = [f"- {labels[f]}{INCREASED}" for f in reasons.get((r["borrower_id"], "increase"), [])]
        expected = "\n".join(lines) or "No strong risk drivers identified."
        assert r["notice"] == (expected if r["borrower_id"] in scored else None)
        assert r["reason_count"] == len(lines)


def test_reason_frequency_counts_borrowers(spark, data_dir, reasons):
    base = os.path.join(data_dir, "sf0.001")
    group = {r["borrower_id"]: (r["borrower_type"], r["risk_category"]) for r in explanations.score_with_tree_model(spark, base).collect()}
    sizes = Counter(group.values())
    named = Counter((*group[b], f) for (b, direction), found in reasons.items() if direction == "increase" for f in found)
    rows = explanations.reason_frequency(spark, base).collect()
    assert len(rows) == sum(12 if segment == "Thin File" else 15 for segment, _ in sizes)
    for r in rows:
        key = r["borrower_type"], r["risk_category"]
        assert (r["borrower_count"], r["reason_count"]) == (sizes[key], named[(*key, r["feature"])])


def test_restated_records_follow_the_one_before(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    rows = explanations.monitor_restated_borrowers(spark, base).collect()
    tiers = ["Low Risk", "Medium Risk", "High Risk"]
    assert rows and len({(r["borrower_id"], r["updated_at"]) for r in rows}) == len(rows)
    for r in rows:
        assert r["previous_updated_at"] < r["updated_at"]
        assert r["tier_worse"] == (tiers.index(r["risk_category"]) > tiers.index(r["previous_category"]))
