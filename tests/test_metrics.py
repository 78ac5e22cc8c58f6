"""Score metrics on a hand-worked case."""

import pytest

from riskloom.operators import metrics
from riskloom.operators.ordered import running_totals

PAIRS = [(1, 0.9), (0, 0.8), (1, 0.8), (1, 0.5), (0, 0.3), (0, 0.1)]


def _pairs(spark):
    return spark.createDataFrame(
        [(f"b{i}", "Thin File", s, y, None) for i, (y, s) in enumerate(PAIRS)],
        "borrower_id string, borrower_type string, score double, label int, risk_category string",
    )


def test_auc(spark):
    row = metrics.roc_auc(_pairs(spark)).collect()[0]
    assert row["auc"] == pytest.approx(7.5 / 9)
    assert (row["positives"], row["negatives"]) == (3, 3)


def test_approx_auc_close(spark):
    row = metrics.approx_roc_auc(_pairs(spark)).collect()[0]
    assert row["auc_approx"] == pytest.approx(7.5 / 9, abs=0.005)


def test_confusion_and_report(spark):
    cells = {(r["actual"], r["predicted"]): r["row_count"] for r in metrics.confusion_matrix(_pairs(spark)).collect()}
    assert cells == {(1, 1): 2, (0, 1): 1, (1, 0): 1, (0, 0): 2}
    rep = {r["entry"]: r for r in metrics.classification_report(_pairs(spark)).collect()}
    for entry in ("0", "1", "accuracy"):
        assert rep[entry]["precision"] == pytest.approx(2 / 3)
    assert rep["accuracy"]["support"] == 6


def test_roc_curve_drops_collinear_points(spark):
    pts = sorted((r["fpr"], r["tpr"]) for r in metrics.roc_curve(_pairs(spark)).collect())
    expected = sorted([(0, 0), (0, 1 / 3), (1 / 3, 2 / 3), (1 / 3, 1), (1, 1)])
    assert len(pts) == len(expected)
    for got, want in zip(pts, expected):
        assert got == pytest.approx(want)


def test_auc_null_without_negatives(spark):
    df = _pairs(spark).filter("label = 1")
    assert metrics.roc_auc(df).collect()[0]["auc"] is None


def test_running_totals_deal_a_large_group_over_several_tasks(spark):
    """The cuts of the ranges are sent to the rows, so the rows aren't shuffled by their group alone."""
    df = spark.range(0, 4000, 1, 4).selectExpr("'one' AS g", "id AS x", "1 AS n")
    found = running_totals(df, ["g"], "x", ["n"])
    assert "hashpartitioning(g#" not in "".join(
        line for line in found._jdf.queryExecution().executedPlan().toString().splitlines(True) if "_range#" not in line)
    assert [tuple(r) for r in found.orderBy("x").select("x", "n_before", "n_total", "position").collect()] == [(x, x, 4000, x) for x in range(4000)]
