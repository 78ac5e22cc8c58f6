"""The whole credit batch as one restartable job.

Stages run in order and each writes its output as a committed table under the run's folder,
then appends a record of completion. A rerun after a stop skips every recorded stage, reads its
output back and resumes at the first unfinished one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import ingest, models, trees
from riskloom.plans.context import Lending
from riskloom.plans.explanations import explanation_rows
from riskloom.plans.models import trained_models
from riskloom.sources import store
from riskloom.sources import warehouse as wh

STAGES = ["clean_borrowers", "features", "models", "assessments", "explanations", "warehouse"]


class StageLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.path = spark, os.path.join(root, "_stages")

    def finished(self) -> dict[str, int]:
        if store.current_version(self.spark, self.path) is None:
            return {}
        return {r["stage"]: r["rows_written"] for r in store.read_current(self.spark, self.path).collect()}

    def record(self, stage: str, rows: int) -> None:
        done = self.finished()
        done[stage] = rows
        df = self.spark.createDataFrame(list(done.items()), "stage string, rows_written long")
        store.write_version(df.coalesce(1), self.path)


def _run_folder(w: Lending, trees_per_model: int) -> str:
    """The folder of the latest run with these settings if it is unfinished, else that of a new run."""
    index = w.workspace("batch_runs", str(trees_per_model))
    if store.current_version(w.spark, index) is not None:
        latest = w.workspace("batch", store.read_current(w.spark, index).collect()[0]["run"])
        if len(StageLog(w.spark, latest).finished()) < len(STAGES):
            return latest
    run = store.new_version_id()
    store.write_version(w.spark.createDataFrame([(run,)], "run string"), index)
    return w.workspace("batch", run)


def run_credit_batch(spark: SparkSession, base_dir: str, trees_per_model: int = models.TREES) -> DataFrame:
    """Ingest, features, per-segment training, scoring, explanations and warehouse load.

    A run that was stopped is resumed at its first unfinished stage; after a finished one a new run starts.
    """
    w = Lending(spark, base_dir)
    root = _run_folder(w, trees_per_model)
    log = StageLog(spark, root)
    done = log.finished()

    def out(name: str) -> str:
        return os.path.join(root, name)

    if "clean_borrowers" not in done:
        checked = ingest.validated_current_records(w.raw.borrowers)
        store.write_version(checked.filter(F.col("reject_reason").isNotNull()), out("quarantine"))
        _, rows = store.write_version(
            checked.filter(F.col("reject_reason").isNull()).select(*ingest.SOURCE_COLUMNS, "updated_at"),
            out("clean_borrowers"))
        log.record("clean_borrowers", rows)
    w.use(clean=store.read_current(spark, out("clean_borrowers")))

    if "features" not in log.finished():
        _, rows = store.write_version(w.features, out("features"))
        log.record("features", rows)
    features = store.read_current(spark, out("features"))
    w.use(features=features, stable_features=features)

    if "models" not in log.finished():
        folder = trained_models(w, trees_per_model).folder
        store.write_version(spark.createDataFrame([(folder,)], "folder string"), out("models"))
        log.record("models", 2)
    ensembles = trees.load_ensembles(store.read_current(spark, store.read_current(spark, out("models")).collect()[0]["folder"]))

    if "assessments" not in log.finished():
        scored = trees.score(features, ensembles).drop("margin")
        _, rows = store.write_version(scored, out("assessments"))
        log.record("assessments", rows)

    if "explanations" not in log.finished():
        _, rows = store.write_version(explanation_rows(w, ensembles), out("explanations"))
        log.record("explanations", rows)

    if "warehouse" not in log.finished():
        target = out("warehouse")
        wh.create_warehouse(spark, target)
        counts = wh.write_warehouse(w.star_schema(), target)
        log.record("warehouse", sum(counts.values()))

    done = log.finished()
    rows = [(stage, i + 1, done[stage]) for i, stage in enumerate(STAGES)]
    return spark.createDataFrame(rows, "stage string, stage_order int, rows_written long")
