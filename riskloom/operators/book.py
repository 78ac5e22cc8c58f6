"""Reports on the loan book: its state at past month ends, expected and realised losses, approvals at equal risk.

A frequent applicant's loans are summed per borrower before they meet the one-row-per-borrower tables, so
they never fill one task of a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import times
from riskloom.functions.numeric import count_when, pct
from riskloom.operators import ingest, warehouse

UNSCORED = "Unscored"


def _usable(p: Column) -> Column:
    return p.isNotNull() & ~F.isnan(p)


def _arrival(at: str, year: int) -> Column:
    """The month of ``year`` at whose end a record was first known; 1 for older records, over 12 for later ones."""
    day = times.utc_date(F.col(at))
    return F.greatest((F.year(day) - year) * 12 + F.month(day), F.lit(1))


def _periods(versions: DataFrame) -> DataFrame:
    """Adds the month in which a borrower's next version replaces this one; 13 for the last."""
    order = Window.partitionBy("borrower_id").orderBy("month")
    return versions.withColumn("until", F.coalesce(F.lead("month").over(order), F.lit(13)))


def _versions(records: DataFrame, at: str, year: int, current) -> DataFrame:
    """What ``current`` picks of each borrower's records that arrived in each month, at most 12 rows a borrower.

    The newest record known at a month end is the newest of the last month that brought any.
    """
    dated = records.withColumn("_month", _arrival(at, year)).filter("_month <= 12")
    keyed = dated.withColumn("borrower_id", F.struct("borrower_id", "_month")).drop("_month")
    picked = current(keyed)
    others = [c for c in picked.columns if c != "borrower_id"]
    return _periods(picked.select("borrower_id.borrower_id", F.col("borrower_id._month").alias("month"), *others))


def month_end_portfolio(borrowers, applications, scores, outcomes, year: int) -> DataFrame:
    """Approved loans per month end of ``year``, borrower type and tier, from what was known by then.

    ``applications`` holds each application once, with its normalised status; the others are raw records. A
    record counts from the end of the month in which it arrived (UTC), so later ones change no earlier month.
    """
    profiles = _versions(borrowers, "updated_at", year, ingest.validated_current_records)
    profiles = profiles.filter("reject_reason IS NULL").select("borrower_id", "month", "until", "borrower_type")
    risk = _versions(scores, "scored_at", year, warehouse.risk_assessment).select("borrower_id", "month", "until", "risk_category")
    outcome = _versions(outcomes, "reported_at", year, warehouse.loan_performance).select("borrower_id", "month", "until", "is_default")

    approved = applications.filter("loan_status = 'Approved'").withColumn("since", _arrival("ingested_at", year)).filter("since <= 12")
    funded = approved.groupBy("borrower_id", "since").agg(F.count(F.lit(1)).alias("loans"), F.sum("approved_loan_amount").alias("amount"))
    held = funded.withColumn("at", F.explode(F.sequence("since", F.lit(12)))).groupBy("borrower_id", "at").agg(
        F.sum("loans").alias("loans"), F.sum("amount").alias("amount"))

    rows = held
    for versions, how in ((profiles, "inner"), (risk, "left"), (outcome, "left")):
        versions = versions.withColumnRenamed("borrower_id", "_id")
        known = (F.col("borrower_id") == F.col("_id")) & (F.col("at") >= F.col("month")) & (F.col("at") < F.col("until"))
        rows = rows.join(versions, known, how).drop("_id", "month", "until")
    month_end = F.last_day(F.make_date(F.lit(year), F.col("at"), F.lit(1)))
    report = rows.groupBy(month_end.alias("month_end"), "borrower_type", F.coalesce("risk_category", F.lit(UNSCORED)).alias("risk_category")).agg(
        F.sum("loans").alias("loans"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("funded_amount"),
        F.coalesce(F.sum(F.when(F.col("is_default") == 1, F.col("loans"))), F.lit(0)).alias("known_defaults"))
    return report.withColumn("default_rate_pct", pct(F.col("known_defaults"), F.col("loans")))


def expected_loss_report(decided: DataFrame, profiles: DataFrame, performance: DataFrame) -> DataFrame:
    """Loss that scores predicted when loans were decided against the loss that followed, per type and tier.

    ``decided`` holds applications with the score in force at their submission. A defaulted loan counts as lost
    in full. ``break_even_rate_pct`` is the interest on repaid loans that covers the lost ones; NULL where none
    was repaid. Loans without a usable score form the tier Unscored, without an expected loss.
    """
    amount, p = F.col("approved_loan_amount"), F.col("risk_probability")
    loans = decided.filter((F.col("loan_status") == "Approved") & _usable(amount))
    tier = F.when(_usable(p), F.col("risk_category")).otherwise(F.lit(UNSCORED)).alias("risk_category")
    sums = loans.groupBy("borrower_id", tier).agg(
        F.count(F.lit(1)).alias("loans"), F.sum(amount).alias("funded"), F.sum(F.when(_usable(p), amount * p)).alias("expected"))
    rows = sums.join(profiles.select("borrower_id", "borrower_type"), "borrower_id").join(performance.select("borrower_id", "is_default"), "borrower_id")
    lost = F.col("is_default").eqNullSafe(F.lit(1))
    # Repaid amounts are summed by themselves, so that nothing repaid is exactly 0.
    report = rows.groupBy("borrower_type", "risk_category").agg(
        F.sum("loans").alias("loans"), F.sum("funded").alias("funded_amount"), F.sum("expected").alias("expected_loss"),
        F.sum(F.when(lost, F.col("funded")).otherwise(0.0)).alias("realised_loss"), F.sum(F.when(~lost, F.col("funded")).otherwise(0.0)).alias("_repaid"))
    return report.withColumn("break_even_rate_pct", pct(F.col("realised_loss"), F.col("_repaid"))).drop("_repaid")


def approval_gap_at_equal_risk(decided: DataFrame, profiles: DataFrame, bins: int = 10) -> DataFrame:
    """Approval rates of thin files and traditional borrowers whose predicted risk was the same when they applied.

    One row per probability bin, and bin -1 for all: its gap is the bins' mean gap, weighted by thin-file
    applications, so a different mix of risks doesn't count as a gap. A negative gap means that thin files are
    approved less often.
    """
    p = F.col("risk_probability")
    bin_of = F.least(F.floor(p * F.lit(bins)), F.lit(bins - 1)).cast("int").alias("bin")
    approved = count_when(F.col("loan_status") == "Approved").alias("approved")
    sums = decided.filter(F.col("loan_status").isNotNull() & _usable(p)).groupBy("borrower_id", bin_of).agg(F.count(F.lit(1)).alias("n"), approved)
    rows = sums.join(profiles.select("borrower_id", "borrower_type"), "borrower_id")
    sides = {"thin": "Thin File", "traditional": "Traditional"}
    totals = {f"{side}_{c}": F.coalesce(F.sum(F.when(F.col("borrower_type") == kind, F.col(c))), F.lit(0)) for side, kind in sides.items() for c in ("n", "approved")}
    rates = {f"{side}_rate_pct": pct(F.col(f"{side}_approved"), F.col(f"{side}_n")) for side in sides}
    gap = F.col("thin_rate_pct") - F.col("traditional_rate_pct")
    by_bin = rows.groupBy("bin").agg(*(c.alias(name) for name, c in totals.items())).withColumns(rates).withColumn("gap_pct", gap)
    weight = F.when(F.col("gap_pct").isNotNull(), F.col("thin_n"))
    mean_gap = F.try_divide(F.sum(F.col("gap_pct") * weight), F.sum(weight).cast("double")).alias("gap_pct")
    every = by_bin.agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in totals), mean_gap).withColumn("bin", F.lit(-1)).withColumns(rates)
    return by_bin.unionByName(every).select(
        "bin", F.col("thin_n").alias("thin_applications"), F.col("traditional_n").alias("traditional_applications"), *rates, "gap_pct")
