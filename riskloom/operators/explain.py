"""Summaries and plain-language reasons built from per-feature contributions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import tiers
from riskloom.operators.trees import sigmoid

NO_REASONS = "No strong risk drivers identified."
INCREASE, DECREASE = "increase", "decrease"


def contribution_summary(contribs: DataFrame, segment_col: str = "borrower_type") -> DataFrame:
    """Per (segment, feature): mean absolute, minimum and maximum contribution, ranked by the first."""
    agg = contribs.groupBy(segment_col, "feature", "position").agg(
        F.avg(F.abs("contribution")).alias("mean_abs_contribution"),
        F.min("contribution").alias("min_contribution"),
        F.max("contribution").alias("max_contribution"),
    )
    w = Window.partitionBy(segment_col).orderBy(F.desc("mean_abs_contribution"), F.asc("position"))
    return agg.withColumn("rank", F.row_number().over(w)).select(
        segment_col, "feature", F.col("rank").cast("int"), "mean_abs_contribution", "min_contribution",
        "max_contribution",
    )


def _strongest(direction: str, top_n: int) -> Column:
    """The ``top_n`` strongest items of one direction, as (direction, rank, feature, contribution)."""
    wanted = F.filter("items", lambda x: x["contribution"] > 0 if direction == INCREASE else x["contribution"] < 0)
    keyed = F.transform(wanted, lambda x: F.struct(
        (-F.abs(x["contribution"])).alias("key"), x["position"].alias("position"), x["feature"].alias("feature"),
        x["contribution"].alias("contribution"),
    ))
    return F.transform(F.slice(F.array_sort(keyed), 1, top_n), lambda x, i: F.struct(
        F.lit(direction).alias("direction"), (i + 1).cast("int").alias("rank"), x["feature"].alias("feature"),
        x["contribution"].alias("contribution"),
    ))


def with_reasons(borrowers: DataFrame, top_n: int = 3) -> DataFrame:
    """Add ``reasons`` to rows of :func:`attributions.borrower_contributions`: the ``top_n`` strongest
    increasing, then decreasing contributions, zeros excluded. Each row is ranked on its own; nothing is shuffled."""
    return borrowers.withColumn("reasons", F.concat(_strongest(INCREASE, top_n), _strongest(DECREASE, top_n)))


def top_reasons(borrowers: DataFrame, top_n: int = 3) -> DataFrame:
    """One row per borrower and reason."""
    return with_reasons(borrowers, top_n).select("borrower_id", F.inline("reasons"))


def _sentences(reasons: Column, labels: DataFrame) -> Column:
    """A line per reason with the feature's label; ``labels`` has one row per model feature."""
    known = {r["feature"]: r["label"] for r in labels.select("feature", "label").distinct().collect()
             if r["feature"] is not None and r["label"] is not None}
    names = F.create_map(*[F.lit(v) for pair in sorted(known.items()) for v in pair]) if known else None

    def line(x: Column) -> Column:
        label = x["feature"] if names is None else F.coalesce(F.try_element_at(names, x["feature"]), x["feature"])
        return F.concat(F.lit("- "), label, F.lit(" "), x["direction"], F.lit("d the predicted risk"))

    return F.when(F.size(reasons) == 0, F.lit(NO_REASONS)).otherwise(F.array_join(F.transform(reasons, line), "\n"))


def explain(borrowers: DataFrame, labels: DataFrame) -> DataFrame:
    """One explanation per borrower: a line per reason, increases first, or a fixed sentence."""
    return with_reasons(borrowers).select(
        "borrower_id", F.size("reasons").alias("reason_count"), _sentences(F.col("reasons"), labels).alias("explanation")
    )


def adverse_action_notices(applications: DataFrame, borrowers: DataFrame, labels: DataFrame) -> DataFrame:
    """Each declined application with the reasons that raised its borrower's risk.

    ``applications`` has one row per application with its normalised status. An application of a borrower
    without contributions is kept, with no reasons and no notice.
    """
    raised = F.filter("reasons", lambda x: x["direction"] == INCREASE)
    notices = with_reasons(borrowers).select("borrower_id", raised.alias("raised")).select(
        "borrower_id", F.size("raised").alias("reason_count"), _sentences(F.col("raised"), labels).alias("notice")
    )
    declined = applications.filter(F.col("loan_status") == "Declined")
    return declined.join(notices, "borrower_id", "left").select(
        "application_id", "borrower_id", "application_date",
        F.coalesce("reason_count", F.lit(0)).alias("reason_count"), "notice",
    )


def reason_frequency(borrowers: DataFrame, segment_features: dict[str, list[str]]) -> DataFrame:
    """How many borrowers of each segment and tier have each feature among their risk-raising reasons.

    The tier follows from the margin, to which a borrower's contributions add up. The counts are taken side by
    side, one column per feature, so a feature that is never a reason still has its row.
    """
    names = sorted({f for features in segment_features.values() for f in features})
    raised = F.transform(F.filter("reasons", lambda x: x["direction"] == INCREASE), lambda x: x["feature"])
    tier = tiers.risk_category(sigmoid(F.col("margin"))).alias("risk_category")
    counts = with_reasons(borrowers).select("borrower_type", tier, raised.alias("raised")).groupBy(
        "borrower_type", "risk_category"
    ).agg(F.count(F.lit(1)).alias("borrower_count"),
          *[F.count(F.when(F.array_contains("raised", f), 1)).alias(f) for f in names])
    listed = F.create_map(*[part for segment, features in segment_features.items()
                            for part in (F.lit(segment), F.array(*[F.lit(f) for f in features]))])
    rows = counts.select(
        "borrower_type", "risk_category", "borrower_count",
        F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("reason_count")) for f in names])),
    )
    return rows.filter(F.array_contains(listed[F.col("borrower_type")], F.col("feature"))).select(
        "borrower_type", "risk_category", "feature", "borrower_count", "reason_count",
        (F.col("reason_count") / F.col("borrower_count")).alias("reason_share"),
    )
