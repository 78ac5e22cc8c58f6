"""Versioned tables in a shared folder.

A table is a folder of immutable versions plus a log of commit records. Writing a new version
goes to a fresh sub-folder; only after that job has committed is a one-line record appended to
the log. Readers take the newest committed version, so a failed or interrupted write never leaves
a table half old and half new, and nothing is ever deleted in place.

The shared folder comes from the session's ``spark.checkpoint.dir``, the location a cluster names
for durable intermediate data.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMITS = "_commits"
_VERSIONS = "versions"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for durable job data (``spark.checkpoint.dir``).

    A local session without one gets a temporary folder for its lifetime; on a cluster that is an error.
    """
    context = spark.sparkContext
    configured = context.getConf().get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if configured:
        return configured
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="riskloom-"))
    return context.getCheckpointDir()


def workspace(spark: SparkSession, base_dir: str, *parts: str) -> str:
    """A stable folder under the shared folder for jobs run over the tables in ``base_dir``."""
    digest = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return os.path.join(shared_dir(spark), "riskloom", digest, *parts)


def new_version_id() -> str:
    """A version name that sorts by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _commits(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema("version string, row_count long, committed_at long").json(
            os.path.join(path, _COMMITS)
        )
    except AnalysisException:
        return None


def current_version(spark: SparkSession, path: str) -> str | None:
    """Name of the newest committed version of the table at ``path``, or None."""
    log = _commits(spark, path)
    if log is None:
        return None
    row = log.agg(F.max("version").alias("v")).collect()[0]
    return row["v"]


def write_version(df: DataFrame, path: str, fmt: str = "parquet", partition_by: str | None = None, **options) -> tuple[str, int]:
    """Write ``df`` as a new version of the table at ``path`` and commit it; returns (version, rows)."""
    spark = df.sparkSession
    version = new_version_id()
    target = os.path.join(path, _VERSIONS, version)
    writer = df.write.mode("errorifexists").format(fmt)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save(target, partitionBy=partition_by)
    rows = spark.read.format(fmt).options(**options).schema(df.schema).load(target).count()
    record = spark.createDataFrame([(version, rows, time.time_ns())], "version string, row_count long, committed_at long")
    record.coalesce(1).write.mode("append").json(os.path.join(path, _COMMITS))
    return version, rows


def version_path(path: str, version: str) -> str:
    return os.path.join(path, _VERSIONS, version)


def read_current(spark: SparkSession, path: str, schema=None, fmt: str = "parquet", **options) -> DataFrame:
    """The newest committed version of the table at ``path``."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no committed version under {path}")
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(version_path(path, version))


def ensure_table(spark: SparkSession, path: str, schema, fmt: str = "parquet", **options) -> bool:
    """Create an empty committed version when the table has none; True when it was created."""
    if current_version(spark, path) is not None:
        return False
    write_version(spark.createDataFrame([], schema), path, fmt, **options)
    return True
