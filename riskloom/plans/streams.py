"""Streaming jobs run to completion over the arriving tables of one folder.

Each call resumes from the checkpoint that the job keeps for the folder, processes what has arrived
since and returns the resulting table. Arriving files are new files; a replaced one isn't read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import tiers
from riskloom.operators import features as feats
from riskloom.operators import trees, warehouse
from riskloom.plans.borrowers import saved_fit
from riskloom.plans.context import Lending
from riskloom.sources import schemas, store
from riskloom.sources.keyed import KeyedTable
from riskloom.streaming import jobs
from riskloom.streaming.sources import read_stream, run_available, table_glob


def _run_dir(w: Lending, name: str) -> str:
    return w.workspace(name, "live")


def _landed(spark: SparkSession, base_dir: str, name: str, files_per_batch: int) -> DataFrame:
    """Land every application that has arrived, each once, and read the landed table."""
    run = _run_dir(Lending(spark, base_dir), name)
    stream = read_stream(spark, table_glob(base_dir, "applications"), "applications", files_per_batch)
    run_available(jobs.land_applications(stream, os.path.join(run, "landed"), os.path.join(run, "checkpoint")))
    return spark.read.schema(schemas.APPLICATIONS).parquet(os.path.join(run, "landed"))


def stream_applications_ingest(spark: SparkSession, base_dir: str, files_per_batch: int = 64) -> DataFrame:
    """Applications ingested as a stream into the fact table, each application_id once."""
    return _landed(spark, base_dir, "stream_applications", files_per_batch).select(*warehouse.APPLICATION_COLUMNS)


def stream_daily_application_counts(spark: SparkSession, base_dir: str, files_per_batch: int = 64) -> DataFrame:
    """Daily on-time and late application counts per status from a stream; late rows go to a table of their own."""
    marked = jobs.marked_late(_landed(spark, base_dir, "stream_daily_counts", files_per_batch))
    store.write_version(marked.where("late").drop("late"), late_applications(spark, base_dir))
    return jobs.daily_counts(marked)


def late_applications(spark: SparkSession, base_dir: str) -> str:
    """Path of the table with the late rows that :func:`stream_daily_application_counts` found last."""
    return os.path.join(_run_dir(Lending(spark, base_dir), "stream_daily_counts"), "late")


def stream_risk_score_upserts(spark: SparkSession, base_dir: str, files_per_batch: int = 64) -> DataFrame:
    """Current-score table maintained by upserting a stream of issued scores."""
    w = Lending(spark, base_dir)
    run = _run_dir(w, "stream_scores")
    table = os.path.join(run, "current")
    stream = read_stream(spark, table_glob(base_dir, "risk_scores"), "risk_scores", files_per_batch)
    run_available(jobs.upsert_stream(stream, table, os.path.join(run, "checkpoint"), "borrower_id",
                                     jobs.score_preference, schemas.RISK_SCORES))
    return KeyedTable(spark, table, "borrower_id", schemas.RISK_SCORES).read().select(
        "borrower_id", "assessment_date", "risk_probability",
        tiers.risk_category(F.col("risk_probability")).alias("risk_category"), "model_version",
    )


def stream_outcome_upserts(spark: SparkSession, base_dir: str, files_per_batch: int = 64) -> DataFrame:
    """Loan-performance table maintained by upserting a stream of outcome reports."""
    w = Lending(spark, base_dir)
    run = _run_dir(w, "stream_outcomes")
    table = os.path.join(run, "current")
    stream = read_stream(spark, table_glob(base_dir, "loan_outcomes"), "loan_outcomes", files_per_batch)
    run_available(jobs.upsert_stream(stream, table, os.path.join(run, "checkpoint"), "borrower_id",
                                     jobs.outcome_preference, schemas.LOAN_OUTCOMES))
    return KeyedTable(spark, table, "borrower_id", schemas.LOAN_OUTCOMES).read().select(*warehouse.PERFORMANCE_COLUMNS)


def score_new_borrower_records(spark: SparkSession, base_dir: str, files_per_batch: int = 64) -> DataFrame:
    """Arriving borrower records scored with a saved feature fit and the exported trees.

    The job keeps its fit beside its checkpoint, so records of all its runs are scaled alike.
    """
    w = Lending(spark, base_dir)
    ensembles = trees.load_ensembles(w.raw.tree_nodes)
    run = _run_dir(w, "stream_scoring")
    fit = feats.load_fit(spark, os.path.join(run, "fit"))
    if fit is None:
        fit = feats.load_fit(spark, w.workspace("saved_feature_fit")) or saved_fit(w)
        feats.save_fit(spark, fit, os.path.join(run, "fit"))
    stream = read_stream(spark, table_glob(base_dir, "borrowers"), "borrowers", files_per_batch)
    run_available(jobs.score_records(stream, run, os.path.join(run, "checkpoint"), fit, ensembles))
    return KeyedTable(spark, os.path.join(run, "assessments"), "borrower_id", jobs.ASSESSED).read()
