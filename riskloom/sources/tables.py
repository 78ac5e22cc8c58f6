"""Read the raw tables of a folder with their fixed schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources import schemas


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` under ``base_dir``, as ``<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one raw table with its declared schema (no inference)."""
    return spark.read.schema(schemas.RAW_TABLES[name]).parquet(table_path(base_dir, name))


class RawTables:
    """Lazy handles on the raw tables of one folder; each property is a fresh scan."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def borrowers(self) -> DataFrame:
        return self._read("borrowers")

    @property
    def applications(self) -> DataFrame:
        return self._read("applications")

    @property
    def risk_scores(self) -> DataFrame:
        return self._read("risk_scores")

    @property
    def loan_outcomes(self) -> DataFrame:
        return self._read("loan_outcomes")

    @property
    def tree_nodes(self) -> DataFrame:
        return self._read("tree_nodes")

    @property
    def reason_labels(self) -> DataFrame:
        return self._read("reason_labels")

    @property
    def filter_selections(self) -> DataFrame:
        return self._read("filter_selections")
