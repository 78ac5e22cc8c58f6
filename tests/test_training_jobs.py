"""Jobs around the trained models, run with few trees."""

import os
import shutil
import tempfile

import pytest

from riskloom.plans import batch, models

TREES = 2


@pytest.fixture(scope="module")
def base(data_dir):
    """A copy of its own, so that no other test's models or runs are found."""
    folder = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    return shutil.copytree(os.path.join(data_dir, "sf0.001"), os.path.join(folder, "tables"))


def test_diagnostics_agree_with_the_evaluation(spark, base):
    report = {r["borrower_type"]: r for r in models.evaluate_segment_models(spark, base, TREES).collect()}
    rows = models.diagnose_trained_models(spark, base, TREES).collect()
    split = {(r["borrower_type"], r["split"]): r["count"] for r in models.train_test_split(spark, base).groupBy("borrower_type", "split").count().collect()}
    for segment, evaluated in report.items():
        test, train = split[segment, "test"], split[segment, "train"]
        assert evaluated["test_rows"] == test == -(-(test + train) // 5)
        own = [r for r in rows if r["borrower_type"] == segment]
        assert sum(r["y"] for r in own if r["diagnostic"] == "confusion_matrix") == test
        curve = sorted((r["x"], r["y"]) for r in own if r["diagnostic"] == "roc_curve")
        area = sum((x1 - x0) * (y0 + y1) / 2 for (x0, y0), (x1, y1) in zip(curve, curve[1:]))
        assert curve[0] == (0, 0) and curve[-1] == (1, 1) and abs(area - evaluated["auc"]) < 1e-9
        importance = [r["y"] for r in sorted((r for r in own if r["diagnostic"] == "feature_importance"), key=lambda r: r["x"])]
        assert 0 < len(importance) <= 8 and importance == sorted(importance, reverse=True) and sum(importance) < 1 + 1e-9
    pooled = models.compare_pooled_model(spark, base, TREES).collect()
    assert {r["borrower_type"]: (r["test_rows"], r["segment_auc"]) for r in pooled} == {s: (r["test_rows"], r["auc"]) for s, r in report.items()}
    assert all(0 <= r[c] <= 1 for r in pooled for c in ("pooled_auc", "pooled_mean_probability", "observed_default_rate"))


def test_a_stopped_batch_resumes_at_its_first_unfinished_stage(spark, base, monkeypatch):
    def stop(*_):
        raise InterruptedError

    for part in ("trained_models", "explanation_rows"):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(batch, part, stop)
            batch.run_credit_batch(spark, base, TREES)
    with monkeypatch.context() as patch:
        for part in ("trained_models", "ingest"):
            patch.setattr(batch, part, None)
        resumed = {r["stage"]: r["rows_written"] for r in batch.run_credit_batch(spark, base, TREES).collect()}
    assert list(resumed) == batch.STAGES and resumed["models"] == 2
    assert resumed["clean_borrowers"] == resumed["features"] == resumed["assessments"] == resumed["explanations"] > 600
