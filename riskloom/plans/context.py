"""Lazily built stages of the workflow for one folder of raw tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import features as feats
from riskloom.operators import ingest, warehouse
from riskloom.sources import store
from riskloom.sources.tables import RawTables


class Lending:
    """Stages derived from the raw tables in ``base_dir``; every DataFrame is a lazy plan.

    The feature fit is the only eager step (two small aggregates reach the driver).
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self.raw = RawTables(spark, base_dir)

    def use(self, **stages: DataFrame) -> "Lending":
        """Take the named stages from tables already written instead of deriving them."""
        self.__dict__.update(stages)
        return self

    def workspace(self, *parts: str) -> str:
        return store.workspace(self.spark, self.base_dir, *parts)

    @cached_property
    def clean(self) -> DataFrame:
        return ingest.clean_borrowers(self.raw.borrowers)

    @cached_property
    def fit(self) -> feats.FeatureFit:
        return feats.fit_features(self.clean)

    @cached_property
    def features(self) -> DataFrame:
        return feats.apply_features(self.clean, self.fit)

    @cached_property
    def stable_features(self) -> DataFrame:
        """Features written once to the checkpoint folder, for jobs that read them many times."""
        return self.features.checkpoint(eager=True)

    @cached_property
    def profiles(self) -> DataFrame:
        return warehouse.borrower_profiles(self.clean)

    @cached_property
    def alternative(self) -> DataFrame:
        return warehouse.alternative_data(self.features)

    @cached_property
    def traditional(self) -> DataFrame:
        return warehouse.traditional_data(self.clean)

    @cached_property
    def risk(self) -> DataFrame:
        return warehouse.risk_assessment(self.raw.risk_scores)

    @cached_property
    def performance(self) -> DataFrame:
        return warehouse.loan_performance(self.raw.loan_outcomes)

    @cached_property
    def applications(self) -> DataFrame:
        return warehouse.loan_applications(self.raw.applications)

    def star_schema(self) -> dict[str, DataFrame]:
        return {
            "dim_borrower_profiles": self.profiles,
            "dim_alternative_data": self.alternative,
            "dim_traditional_data": self.traditional,
            "dim_risk_assessment": self.risk,
            "dim_loan_performance": self.performance,
            "fact_loan_applications": self.applications,
        }
