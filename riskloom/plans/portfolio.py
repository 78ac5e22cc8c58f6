"""Dashboard jobs: filter options and portfolio analytics for every saved filter selection."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import text
from riskloom.operators import portfolio
from riskloom.plans.context import Lending
from riskloom.sources import store, warehouse


def _offered(w: Lending) -> DataFrame:
    """Filter options; repeated deliveries add no status, so the applications needn't be deduplicated."""
    statuses = w.raw.applications.select(text.loan_status(F.col("loan_status")).alias("loan_status"))
    return portfolio.filter_options(w.profiles, statuses)


def _options(w: Lending) -> dict[str, list[str]]:
    return portfolio.option_lists(_offered(w))


def filter_options(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values each dashboard filter offers."""
    return _offered(Lending(spark, base_dir))


def age_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Youngest and oldest borrower age."""
    return portfolio.age_bounds(Lending(spark, base_dir).profiles)


# Each panel from the stages of a folder, the saved selections and the values that filters offer.
PANELS = {
    "portfolio_kpis": lambda w, selections, options: portfolio.portfolio_kpis(
        w.profiles, w.applications, w.performance, w.risk, selections, options),
    "borrower_distribution": lambda w, selections, options: portfolio.borrower_distribution(
        w.profiles, w.applications, w.risk, selections, options),
    "default_rate_by_type_filtered": lambda w, selections, options: portfolio.default_rate_by_type(
        w.performance, w.profiles, w.applications, w.risk, selections, options),
    "default_rate_matrix": lambda w, selections, options: portfolio.default_rate_matrix(
        portfolio.default_rate_by_risk_and_type(w.performance, w.profiles, w.applications, w.risk, selections, options)),
    "approval_rate_by_employment": lambda w, selections, options: portfolio.approval_rate_by_employment(
        w.profiles, w.applications, w.risk, selections, options),
    "top_approved_thin_files": lambda w, selections, options: portfolio.top_approved_thin_files(
        w.profiles, w.applications, w.risk, selections, options),
    "early_defaults_filtered": lambda w, selections, options: portfolio.early_defaults_filtered(
        w.performance, w.profiles, w.risk, w.applications, selections, options),
}


def _panel(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    w = Lending(spark, base_dir)
    return PANELS[name](w, w.raw.filter_selections, _options(w))


def portfolio_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline KPIs per saved selection."""
    return _panel(spark, base_dir, "portfolio_kpis")


def borrower_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct borrowers per type per saved selection."""
    return _panel(spark, base_dir, "borrower_distribution")


def default_rate_by_type_filtered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default rate of approved loans per type per saved selection."""
    return _panel(spark, base_dir, "default_rate_by_type_filtered")


def default_rate_by_risk_and_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default rate of approved loans per tier and type per saved selection."""
    w = Lending(spark, base_dir)
    return portfolio.default_rate_by_risk_and_type(w.performance, w.profiles, w.applications, w.risk,
                                                   w.raw.filter_selections, _options(w))


def default_rate_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tier-by-type default-rate matrix per saved selection."""
    return _panel(spark, base_dir, "default_rate_matrix")


def approval_rate_by_employment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approval rate per employment type per saved selection."""
    return _panel(spark, base_dir, "approval_rate_by_employment")


def top_approved_thin_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 lowest-risk approved thin-file applications per saved selection."""
    return _panel(spark, base_dir, "top_approved_thin_files")


def early_defaults_filtered(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 earliest defaults within six months per saved selection."""
    return _panel(spark, base_dir, "early_defaults_filtered")


def refresh_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the warehouse tables, write every panel for every saved selection and count the panels' rows."""
    w = Lending(spark, base_dir)
    root = w.workspace("warehouse")
    warehouse.create_warehouse(spark, root)
    warehouse.write_warehouse({"dim_borrower_profiles": w.profiles, "dim_risk_assessment": w.risk,
                               "dim_loan_performance": w.performance, "fact_loan_applications": w.applications}, root)
    stored = warehouse.read_warehouse(spark, root)
    w.use(profiles=stored["dim_borrower_profiles"], risk=stored["dim_risk_assessment"],
          performance=stored["dim_loan_performance"], applications=stored["fact_loan_applications"])
    selections = w.raw.filter_selections
    options = portfolio.option_lists(portfolio.filter_options(w.profiles, w.applications))

    def written(name: str) -> DataFrame:
        path = w.workspace("panels", name)
        store.write_version(PANELS[name](w, selections, options), path)
        return store.read_current(spark, path).groupBy("selection_id").agg(F.count(F.lit(1)).alias("rows")).withColumn("panel", F.lit(name))

    # Panels don't depend on each other; side by side, one fills the cores that another's last tasks leave idle.
    with ThreadPoolExecutor(len(PANELS)) as pool:
        counts = list(pool.map(written, PANELS))
    every = selections.select("selection_id").distinct().withColumn("panel", F.explode(F.array(*[F.lit(n) for n in PANELS])))
    return every.join(reduce(DataFrame.unionByName, counts), ["selection_id", "panel"], "left").select(
        "selection_id", "panel", F.coalesce("rows", F.lit(0)).alias("row_count")
    )


def query_warehouse(spark: SparkSession, base_dir: str, sql: str, params: dict | None = None) -> DataFrame:
    """Run SQL with named parameters over the folder's stored warehouse tables."""
    return warehouse.query_warehouse(spark, Lending(spark, base_dir).workspace("warehouse"), sql, params)
