"""Quality of issued scores against observed defaults: ranking, classification and calibration.

Scores are first reduced to one row per (segment, distinct score) with positive and negative
counts; every metric is computed from those counts, so only counts are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import count_when, ratio
from riskloom.operators.ordered import running_totals


def scored_pairs(risk: DataFrame, performance: DataFrame, profiles: DataFrame) -> DataFrame:
    """(borrower_id, borrower_type, score, label) for borrowers with a score, an outcome and a profile."""
    return (
        risk.filter(F.col("risk_probability").isNotNull())
        .select("borrower_id", F.col("risk_probability").alias("score"), "risk_category")
        .join(performance.select("borrower_id", F.col("is_default").alias("label")), "borrower_id")
        .join(profiles.select("borrower_id", "borrower_type"), "borrower_id")
    )


def score_counts(pairs: DataFrame, by: str = "borrower_type") -> DataFrame:
    """Positives and negatives per (segment, distinct score)."""
    return pairs.groupBy(by, "score").agg(
        count_when(F.col("label") == 1).alias("pos"), count_when(F.col("label") != 1).alias("neg")
    )


def roc_auc(pairs: DataFrame, by: str = "borrower_type") -> DataFrame:
    """Exact ROC AUC per segment (ties count one half); NULL when a class is absent."""
    counts = running_totals(score_counts(pairs, by), [by], "score", ["pos", "neg"])
    agg = counts.groupBy(by).agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") * F.lit(0.5))).alias("_wins"),
    )
    auc = F.try_divide(F.col("_wins"), F.col("positives").cast("double") * F.col("negatives").cast("double"))
    return agg.select(
        F.col(by).alias("borrower_type"),
        F.col("positives").cast("long"),
        F.col("negatives").cast("long"),
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0), auc).alias("auc"),
    )


def roc_curve(pairs: DataFrame, by: str = "borrower_type") -> DataFrame:
    """ROC points per segment, one per distinct score (predict 1 when score >= threshold), with
    interior points on a straight run dropped and the origin prepended.

    Neighbouring points are found by an equi-join on their rank, so no window spans a segment.
    """
    counts = running_totals(score_counts(pairs, by), [by], "score", ["pos", "neg"])
    points = counts.select(
        by,
        "position",
        F.col("score").alias("threshold"),
        (F.col("pos_total") - F.col("pos_before")).alias("tp"),
        (F.col("neg_total") - F.col("neg_before")).alias("fp"),
        F.col("pos_total").alias("P"),
        F.col("neg_total").alias("N"),
    )
    lower = points.select(by, (F.col("position") + 1).alias("position"), F.col("tp").alias("tp_lo"), F.col("fp").alias("fp_lo"))
    upper = points.select(by, (F.col("position") - 1).alias("position"), F.col("tp").alias("tp_hi"), F.col("fp").alias("fp_hi"))
    joined = points.join(lower, [by, "position"], "left").join(upper, [by, "position"], "left")
    interior = F.col("tp_lo").isNotNull() & F.col("tp_hi").isNotNull()
    straight = ((F.col("tp_lo") - F.col("tp")) == (F.col("tp") - F.col("tp_hi"))) & (
        (F.col("fp_lo") - F.col("fp")) == (F.col("fp") - F.col("fp_hi"))
    )
    kept = joined.filter(~(interior & straight))
    curve = kept.select(
        F.col(by).alias("borrower_type"),
        F.col("threshold"),
        ratio(F.col("fp"), F.when(F.col("N") > 0, F.col("N"))).alias("fpr"),
        ratio(F.col("tp"), F.when(F.col("P") > 0, F.col("P"))).alias("tpr"),
    )
    origin = points.groupBy(by).agg(F.first("P").alias("P"), F.first("N").alias("N")).select(
        F.col(by).alias("borrower_type"),
        F.lit(None).cast("double").alias("threshold"),
        F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"),
        F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"),
    )
    return origin.unionByName(curve)


def confusion_counts(pairs: DataFrame, by: str = "borrower_type", threshold: float = 0.5) -> DataFrame:
    """tp, fp, fn, tn per segment; predicted 1 when score > threshold."""
    pred = F.col("score") > F.lit(threshold)
    actual = F.col("label") == 1
    return pairs.groupBy(by).agg(
        count_when(actual & pred).alias("tp"),
        count_when(~actual & pred).alias("fp"),
        count_when(actual & ~pred).alias("fn"),
        count_when(~actual & ~pred).alias("tn"),
    )


def confusion_matrix(pairs: DataFrame, by: str = "borrower_type", threshold: float = 0.5) -> DataFrame:
    """Actual x predicted counts per segment, four rows each, zero cells included."""
    cells = confusion_counts(pairs, by, threshold)
    return cells.select(
        F.col(by).alias("borrower_type"),
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("row_count")),
                F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("row_count")),
                F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("row_count")),
                F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("row_count")),
            )
        ).alias("cell"),
    ).select("borrower_type", "cell.actual", "cell.predicted", F.col("cell.row_count").cast("long").alias("row_count"))


def _zero_div(a, b):
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def _f1(p, r):
    return _zero_div(F.lit(2.0) * p * r, p + r)


def classification_report(pairs: DataFrame, by: str = "borrower_type", threshold: float = 0.5) -> DataFrame:
    """Per class precision, recall, F1, support; accuracy; macro and weighted averages (0/0 is 0)."""
    c = confusion_counts(pairs, by, threshold)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    total = tp + fp + fn + tn
    p1, r1 = _zero_div(tp, tp + fp), _zero_div(tp, tp + fn)
    p0, r0 = _zero_div(tn, tn + fn), _zero_div(tn, tn + fp)
    f1_1, f1_0 = _f1(p1, r1), _f1(p0, r0)
    s1, s0 = tp + fn, tn + fp
    acc = _zero_div(tp + tn, total)

    def entry(name, p, r, f, s):
        return F.struct(F.lit(name).alias("entry"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        s.cast("long").alias("support"))

    def weighted(a, b):
        return _zero_div(a * s0 + b * s1, total)

    return c.select(
        F.col(by).alias("borrower_type"),
        F.explode(F.array(
            entry("0", p0, r0, f1_0, s0),
            entry("1", p1, r1, f1_1, s1),
            entry("accuracy", acc, acc, acc, total),
            entry("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total),
            entry("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f1_0, f1_1), total),
        )).alias("e"),
    ).select("borrower_type", "e.entry", "e.precision", "e.recall", "e.f1", "e.support")


def calibration_by_bin(pairs: DataFrame, by: str = "borrower_type", bins: int = 10) -> DataFrame:
    """Pairs, mean probability and observed default rate per segment and probability bin."""
    b = F.least(F.floor(F.col("score") * F.lit(bins)), F.lit(bins - 1)).cast("int")
    return pairs.groupBy(F.col(by).alias("borrower_type"), b.alias("bin")).agg(
        F.count(F.lit(1)).alias("pair_count"),
        F.avg("score").alias("mean_probability"),
        F.avg(F.col("label").cast("double")).alias("observed_default_rate"),
    )


def approx_roc_auc(pairs: DataFrame, by: str = "borrower_type", bins: int = 10000) -> DataFrame:
    """ROC AUC from a fixed histogram of ``bins`` score bins per segment (pairs within a bin count
    one half), so the work after the first aggregate is bounded by ``bins`` per segment."""
    b = F.least(F.floor(F.col("score") * F.lit(bins)), F.lit(bins - 1)).cast("int")
    hist = pairs.withColumn("score", b).transform(lambda d: score_counts(d, by))
    from pyspark.sql import Window

    w = Window.partitionBy(by).orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    cum = hist.withColumn("neg_before", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    agg = cum.groupBy(by).agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") * F.lit(0.5))).alias("_wins"),
    )
    auc = F.try_divide(F.col("_wins"), F.col("positives").cast("double") * F.col("negatives").cast("double"))
    return agg.select(
        F.col(by).alias("borrower_type"),
        F.col("positives").cast("long"),
        F.col("negatives").cast("long"),
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0), auc).alias("auc_approx"),
    )


def approval_cutoff_sweep(pairs: DataFrame) -> DataFrame:
    """Per distinct probability c: volume and default rate if every pair at or below c were approved."""
    per = pairs.groupBy("score").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("label").cast("long")).alias("d")
    )
    cum = running_totals(per, [], "score", ["n", "d"])
    count = F.col("n_before") + F.col("n")
    defaults = F.col("d_before") + F.col("d")
    return cum.select(
        F.col("score").alias("cutoff"),
        count.cast("long").alias("approved_count"),
        defaults.cast("long").alias("approved_defaults"),
        (defaults * F.lit(100.0) / count).alias("approved_default_rate_pct"),
        (count * F.lit(100.0) / F.col("n_total")).alias("volume_share_pct"),
    )


def medium_risk_expansion_impact(pairs: DataFrame) -> DataFrame:
    """Approval volume and default rate approving Low only versus Low and Medium tiers."""
    tier = F.col("risk_category")
    low, med = tier == "Low Risk", tier == "Medium Risk"
    agg = pairs.agg(
        count_when(low).alias("n_low"),
        F.sum(F.when(low, F.col("label"))).alias("d_low"),
        count_when(low | med).alias("n_lm"),
        F.sum(F.when(low | med, F.col("label"))).alias("d_lm"),
    )

    def row(name, n, d, change):
        return F.struct(
            F.lit(name).alias("scenario"),
            F.col(n).cast("long").alias("approved_count"),
            F.try_divide(F.col(d) * F.lit(100.0), F.col(n).cast("double")).alias("default_rate_pct"),
            change.alias("volume_change_pct"),
        )

    change = F.when(F.col("n_low") > 0, F.lit(100.0) * (F.col("n_lm") / F.col("n_low").cast("double") - F.lit(1.0)))
    return agg.select(F.explode(F.array(
        row("Low only", "n_low", "d_low", F.when(F.col("n_low") > 0, F.lit(0.0))),
        row("Low and Medium", "n_lm", "d_lm", change),
    )).alias("r")).select("r.*")
