"""Jobs that build and load the lending star schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import warehouse
from riskloom.plans.context import Lending
from riskloom.sources import store
from riskloom.sources import warehouse as wh


def _write_one(lending: Lending, name: str, df: DataFrame) -> DataFrame:
    root = lending.workspace("warehouse")
    wh.create_warehouse(lending.spark, root)
    wh.write_warehouse({name: df}, root)
    return store.read_current(lending.spark, os.path.join(root, name), wh.WAREHOUSE_SCHEMAS[name])


def build_borrower_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Borrower-profile dimension; replaces dim_borrower_profiles."""
    lending = Lending(spark, base_dir)
    return _write_one(lending, "dim_borrower_profiles", lending.profiles)


def build_alternative_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scaled alternative-signal dimension; replaces dim_alternative_data."""
    lending = Lending(spark, base_dir)
    return _write_one(lending, "dim_alternative_data", lending.alternative)


def build_traditional_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credit-bureau dimension; replaces dim_traditional_data."""
    lending = Lending(spark, base_dir)
    return _write_one(lending, "dim_traditional_data", lending.traditional)


def build_risk_assessment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current-score dimension with tiers; replaces dim_risk_assessment."""
    lending = Lending(spark, base_dir)
    return _write_one(lending, "dim_risk_assessment", lending.risk)


def build_loan_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest-outcome dimension; replaces dim_loan_performance."""
    lending = Lending(spark, base_dir)
    return _write_one(lending, "dim_loan_performance", lending.performance)


def build_loan_applications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated application fact; replaces fact_loan_applications."""
    lending = Lending(spark, base_dir)
    return _write_one(lending, "fact_loan_applications", lending.applications)


def load_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declare the six tables if absent, replace all six and report their row counts."""
    lending = Lending(spark, base_dir)
    root = lending.workspace("warehouse")
    wh.create_warehouse(spark, root)
    counts = wh.write_warehouse(lending.star_schema(), root)
    rows = [(name, counts[name]) for name in wh.WAREHOUSE_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count long")


def warehouse_reference_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of each warehouse table that point to no borrower profile, and profiles that it doesn't cover."""
    tables = Lending(spark, base_dir).star_schema()
    return warehouse.reference_check(tables, tables.pop("dim_borrower_profiles"))
