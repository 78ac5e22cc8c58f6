"""Streaming jobs over arriving applications, scores, outcomes and borrower records.

Every job keeps its progress in a checkpoint folder and resumes from it; sinks are either Spark's
exactly-once file sink or upserts into a bucketed table, which a repeated batch leaves as it is.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import text
from riskloom.functions.numeric import count_when
from riskloom.functions.times import utc_date
from riskloom.operators import features as feats
from riskloom.operators import ingest, trees, warehouse
from riskloom.sources import schemas
from riskloom.sources.keyed import KeyedTable

#: Keeps state on local disk, with changes saved to the checkpoint, instead of in executors' memory.
STATE_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def land_applications(stream: DataFrame, sink: str, checkpoint: str):
    """Append each application once to ``sink``, whatever the order in which its copies arrive.

    The ids seen are kept as streaming state without a watermark: files aren't delivered in arrival
    order, and a watermark would discard the rows of older ones.
    """
    conf, name = stream.sparkSession.conf, "spark.sql.streaming.stateStore.providerClass"
    before = conf.get(name)
    rows = stream.dropDuplicates(["application_id"]).withColumn("loan_status", text.loan_status(F.col("loan_status")))
    conf.set(name, STATE_ON_DISK)
    try:
        return (rows.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
                .outputMode("append").trigger(availableNow=True).start())
    finally:
        conf.set(name, before)


def upsert_stream(stream: DataFrame, table: str, checkpoint: str, key: str, preference, schema):
    """Merge every micro-batch into the bucketed table at ``table``; replaying a batch changes nothing."""
    target = KeyedTable(stream.sparkSession, table, key, schema)

    def apply(batch: DataFrame, batch_id: int) -> None:
        target.upsert(batch, preference, batch_id)

    return (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def score_preference(df: DataFrame):
    return warehouse.score_preference(df)


def outcome_preference(df: DataFrame):
    return [F.col("reported_at"), F.col("is_default").isNotNull(), F.col("is_default"),
            F.col("months_to_default").isNotNull(), -F.col("months_to_default")]


def marked_late(applications: DataFrame, lateness_days: int = 2) -> DataFrame:
    """Add ``late`` to every application.

    A row is late when its submitted_at is more than ``lateness_days`` before the greatest submitted_at
    of all rows ingested strictly before it. That is judged on the landed table, so it depends neither
    on the order in which files were delivered nor on where batches were cut. The running maximum is
    taken over days first and then within each day, so no task holds all instants.
    """
    instants = applications.groupBy("ingested_at").agg(F.max("submitted_at").alias("newest")).withColumn("on_day", F.to_date("ingested_at"))
    earlier_days = Window.orderBy("on_day").rowsBetween(Window.unboundedPreceding, -1)
    earlier_today = Window.partitionBy("on_day").orderBy("ingested_at").rowsBetween(Window.unboundedPreceding, -1)
    days = instants.groupBy("on_day").agg(F.max("newest").alias("newest")).select("on_day", F.max("newest").over(earlier_days).alias("before_day"))
    before = instants.withColumn("before_now", F.max("newest").over(earlier_today)).join(days, "on_day")
    before = before.select("ingested_at", F.greatest("before_day", "before_now").alias("newest_before"))
    limit = F.expr(f"INTERVAL {int(lateness_days)} DAYS")
    late = F.coalesce(F.col("submitted_at") < F.col("newest_before") - limit, F.lit(False))
    return applications.join(before, "ingested_at").withColumn("late", late).drop("newest_before")


def daily_counts(marked: DataFrame) -> DataFrame:
    """On-time and late applications per submission day and status."""
    return marked.groupBy(utc_date(F.col("submitted_at")).alias("day"), "loan_status").agg(
        count_when(~F.col("late")).alias("on_time_count"),
        count_when(F.col("late")).alias("late_count"),
    )


ASSESSED = "borrower_id string, borrower_type string, margin double, risk_probability double, risk_category string"


def score_records(stream: DataFrame, root: str, checkpoint: str, fit: feats.FeatureFit, ensembles):
    """Keep the current record per borrower and upsert its score, with a fixed feature fit."""
    spark = stream.sparkSession
    records = KeyedTable(spark, os.path.join(root, "records"), "borrower_id", schemas.BORROWERS)
    assessed = KeyedTable(spark, os.path.join(root, "assessments"), "borrower_id", ASSESSED)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if assessed.applied(batch_id):
            return
        records.upsert(batch, lambda df: [F.col("updated_at")], batch_id)
        touched = batch.select("borrower_id").distinct()
        current = records.read(records.buckets_of(touched)).join(touched, "borrower_id", "left_semi")
        assessed.replace(touched, trees.score(feats.apply_features(ingest.clean_borrowers(current), fit), ensembles), batch_id)

    return (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
