"""Streaming jobs survive being split into many batches and stopped between them."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.sources import schemas
from riskloom.streaming import jobs
from riskloom.streaming.sources import read_stream, run_available


def _land(spark, rows, folder, parts, first=0):
    """Write made-up application rows, in arrival order, as ``parts`` files."""
    df = spark.createDataFrame(rows, schemas.APPLICATIONS)
    per = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = rows[i * per:(i + 1) * per]
        if chunk:
            spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(os.path.join(folder, f"part{first + i:03d}"))


def _apps():
    t0 = dt.datetime(2025, 3, 1, 12)
    rows = []
    for i in range(30):
        sub = t0 + dt.timedelta(hours=i)
        ing = sub + dt.timedelta(minutes=5)
        status = ["Approved", " declined", None][i % 3]
        rows.append((f"APP_{i:012d}", f"B_{i % 4:010d}", sub.date(), 100.0 + i, 50.0, status, "web", sub, ing))
    # A redelivered copy arriving in a later file, and a row submitted days before its arrival.
    rows.append(rows[2])
    late_sub = t0 - dt.timedelta(days=3)
    rows.append(("APP_late", "B_0000000001", late_sub.date(), 5.0, 0.0, "Approved", "web", late_sub,
                 t0 + dt.timedelta(hours=40)))
    return sorted(rows, key=lambda r: r[-1])


def test_ingest_resumes_without_duplicates(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(root, "landing")
    rows = _apps()
    _land(spark, rows[:20], src, 4)
    sink, ck = os.path.join(root, "fact"), os.path.join(root, "ck")
    run_available(jobs.land_applications(read_stream(spark, src + "/*", "applications", 1), sink, ck))
    _land(spark, rows[20:], src, 3, first=10)
    run_available(jobs.land_applications(read_stream(spark, src + "/*", "applications", 1), sink, ck))
    out = spark.read.parquet(sink)
    assert out.count() == out.select("application_id").distinct().count() == 31
    assert out.filter(F.col("loan_status") == "Declined").count() == 10


@pytest.mark.parametrize("newest_first", [False, True])
@pytest.mark.parametrize("parts", [1, 6])
def test_daily_counts_do_not_depend_on_delivery(spark, parts, newest_first):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(root, "landing")
    rows = _apps()
    for turn in range(2):  # the second half arrives after a stop
        half = rows[:16] if (turn == 0) != newest_first else rows[16:]
        _land(spark, half, src, parts, first=10 * turn)
        stream = read_stream(spark, src + "/*", "applications", 1)
        run_available(jobs.land_applications(stream, os.path.join(root, "landed"), os.path.join(root, "ck")))
    marked = jobs.marked_late(spark.read.schema(schemas.APPLICATIONS).parquet(os.path.join(root, "landed")))
    assert [r["application_id"] for r in marked.where("late").collect()] == ["APP_late"]
    counts = jobs.daily_counts(marked)
    totals = counts.agg(F.sum("on_time_count"), F.sum("late_count")).collect()[0]
    assert (totals[0], totals[1]) == (30, 1)


def _files(table):
    return {os.path.join(folder, name) for folder, _, names in os.walk(os.path.join(table, "rows")) for name in names if name.endswith(".parquet")}
