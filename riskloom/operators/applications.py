"""Application-level analyses: monthly trends and repeated applicants."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import text
from riskloom.functions.numeric import count_when, pct


def distinct_applications(applications: DataFrame) -> DataFrame:
    """One row per application_id, with the status normalised to Approved / Declined / NULL."""
    return applications.dropDuplicates(["application_id"]).withColumn(
        "loan_status", text.loan_status(F.col("loan_status"))
    )


def first_applications(applications: DataFrame, k: int) -> DataFrame:
    """Per borrower and status the ``k`` first applications by id.

    They hold the k first of a borrower under any choice of statuses, so a top-k report needs no more
    of them. The limit also applies within map tasks, before rows are shuffled.
    """
    order = Window.partitionBy("borrower_id", "loan_status").orderBy("application_id")
    return applications.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= k).drop("_n")


def monthly_application_trends(applications: DataFrame) -> DataFrame:
    """Volume, approvals, declines, unknown statuses and amounts per month and channel."""
    status = F.col("loan_status")
    approved = status.eqNullSafe(F.lit("Approved"))
    agg = applications.groupBy(F.trunc("application_date", "month").alias("month"), "channel").agg(
        F.count(F.lit(1)).alias("applications"),
        count_when(approved).alias("approved"),
        count_when(status.eqNullSafe(F.lit("Declined"))).alias("declined"),
        count_when(status.isNull()).alias("unknown_status"),
        F.sum("requested_loan_amount").alias("requested_total"),
        F.sum(F.when(approved, F.col("approved_loan_amount"))).alias("approved_total"),
    )
    return agg.select(
        "month", "channel", "applications", "approved", "declined", "unknown_status",
        pct(F.col("approved"), F.col("applications")).alias("approval_rate_pct"),
        "requested_total", "approved_total",
    )


def applications_per_borrower(applications: DataFrame) -> DataFrame:
    """Per borrower: applications, approvals, first and last date, approved total and share of all.

    The denominator is a single global count taken first, so the per-borrower rows are never
    windowed together.
    """
    total = applications.count()
    approved = F.col("loan_status").eqNullSafe(F.lit("Approved"))
    agg = applications.groupBy("borrower_id").agg(
        F.count(F.lit(1)).alias("applications"),
        count_when(approved).alias("approved"),
        F.min("application_date").alias("first_application_date"),
        F.max("application_date").alias("last_application_date"),
        F.coalesce(F.sum(F.when(approved, F.col("approved_loan_amount"))), F.lit(0.0)).alias("approved_total"),
    )
    return agg.withColumn("share_of_all_pct", pct(F.col("applications"), F.lit(total)))


def approx_distinct_applicants(applications: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month and channel: exact applications and a HyperLogLog++ distinct-borrower estimate."""
    return applications.groupBy(F.trunc("application_date", "month").alias("month"), "channel").agg(
        F.count(F.lit(1)).alias("applications"),
        F.approx_count_distinct("borrower_id", rsd).alias("distinct_borrowers_approx"),
    )
