"""Streaming sources over table files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources import schemas


def table_glob(base_dir: str, name: str) -> str:
    """A glob matching the table ``<name>.parquet`` (a file or a folder) for a file stream source."""
    return os.path.join(base_dir, f"{name}.parque[t]")


def read_stream(spark: SparkSession, path: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the parquet files under ``path`` with the table's fixed schema."""
    reader = spark.readStream.schema(schemas.RAW_TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run_available(query) -> None:
    """Wait for an available-now query to finish and surface its error, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
