"""Jobs over borrower records: ingest, feature engineering and segment profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.times import utc_instant
from riskloom.operators import features as feats
from riskloom.operators import ingest, segments
from riskloom.operators.quantiles import exact_median
from riskloom.plans.context import Lending
from riskloom.sources import extracts, schemas, store

# Extract window the saved feature fit is computed on: records updated before this instant (UTC).
SAVED_FIT_CUTOFF = "2024-10-01T00:00:00"


def _store_current(w: Lending, checked: DataFrame) -> DataFrame:
    """Write validated current records once, clean and quarantined ones apart; returns the clean ones."""
    path = w.workspace("current_borrowers")
    store.write_version(checked.withColumn("accepted", F.col("reject_reason").isNull().cast("int")), path, partition_by="accepted")
    return store.read_current(w.spark, path).filter("accepted = 1").select(*ingest.SOURCE_COLUMNS, "updated_at")


def ingest_borrower_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean current borrower records; replaces the clean stage and the quarantined records."""
    w = Lending(spark, base_dir)
    return _store_current(w, ingest.validated_current_records(w.raw.borrowers))


def merge_borrower_extract(spark: SparkSession, base_dir: str, extract: DataFrame) -> DataFrame:
    """Fold another raw extract into the records that :func:`ingest_borrower_records` stored for the folder."""
    w = Lending(spark, base_dir)
    return _store_current(w, ingest.merge_extract(store.read_current(spark, w.workspace("current_borrowers")), extract))


def import_borrower_csv(spark: SparkSession, extract: str, quarantine: str) -> DataFrame:
    """All records of a headed CSV extract, malformed ones with their reason in place of values.

    Those are also written to the versioned table at ``quarantine``, as they were received.
    """
    records = extracts.read_extract(spark, extract, schemas.BORROWERS)
    store.write_version(records.where(F.col(extracts.REASON).isNotNull()).select(extracts.REASON, extracts.RECORD), quarantine)
    return records.drop(extracts.RECORD)


def quarantine_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected current borrower records per first failing reason."""
    return ingest.quarantine_summary(Lending(spark, base_dir).raw.borrowers)


def engineer_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model feature table of every clean borrower; writes the table and saves the fit."""
    lending = Lending(spark, base_dir)
    feats.save_fit(spark, lending.fit, lending.workspace("feature_fit"))
    path = lending.workspace("features")
    store.write_version(lending.features, path)
    return store.read_current(spark, path)


def impute_rent_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median of observed rent lateness with missing and observed counts."""
    clean = Lending(spark, base_dir).clean
    median, observed = exact_median(clean, "rent_avg_days_late")
    missing = clean.filter(F.col("rent_avg_days_late").isNull()).count()
    return spark.createDataFrame(
        [(median, missing, observed)], "rent_median double, missing_count long, observed_count long"
    )


def feature_scaling_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimum, maximum and range used for each min-max scaled column."""
    lending = Lending(spark, base_dir)
    return feats.scaling_stats(lending.fit, spark)


def saved_fit(lending: Lending, cutoff: str = SAVED_FIT_CUTOFF) -> feats.FeatureFit:
    """Fit on clean borrowers whose current record was updated before ``cutoff`` (UTC), and save the fit."""
    window = lending.clean.filter(F.col("updated_at") < utc_instant(cutoff))
    fit = feats.fit_features(window)
    feats.save_fit(lending.spark, fit, lending.workspace("saved_feature_fit"))
    return fit


SAVED_FIT_OUTPUT = ["borrower_id", "borrower_type", *schemas.SCALED_COLUMNS, "is_gig_worker", "payment_reliability_score"]


def features_with_saved_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features of all clean borrowers with a fit from the earlier extract window."""
    lending = Lending(spark, base_dir)
    return feats.apply_features(lending.clean, saved_fit(lending)).select(*SAVED_FIT_OUTPUT)


def population_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean borrowers per segment with percentage shares."""
    return segments.population_split(Lending(spark, base_dir).clean)


def segment_default_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default rate per segment and overall, over all clean borrowers."""
    return segments.segment_default_rates(Lending(spark, base_dir).clean)


def compare_feature_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature means by segment, features as rows."""
    return segments.compare_feature_means(Lending(spark, base_dir).features)


def feature_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot statistics per segment and profiled feature."""
    return segments.feature_box_stats(Lending(spark, base_dir).features)


QUARTILE_FEATURES = [*schemas.SCALED_COLUMNS, "age", "payment_reliability_score"]


def approx_rent_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median of observed rent lateness with a rank guarantee."""
    from riskloom.operators import approx

    return approx.approx_median(Lending(spark, base_dir).clean, "rent_avg_days_late")


def approx_feature_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles of every engineered feature per segment."""
    from riskloom.operators import approx

    return approx.approx_quartiles(Lending(spark, base_dir).features, "borrower_type", QUARTILE_FEATURES)


def signal_default_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each segment's signals ranked by how strongly they correlate with observed default."""
    w = Lending(spark, base_dir)
    return segments.signal_default_correlation(w.features, w.performance, schemas.SEGMENT_FEATURES)
