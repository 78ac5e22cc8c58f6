"""SQL over the stored warehouse with bound parameters."""

import os

from riskloom.plans import portfolio, warehouse


def test_parameters_are_values_not_sql(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    tiers = warehouse.build_risk_assessment(spark, base).filter("risk_category = 'Low Risk'").count()
    sql = "SELECT count(*) AS n FROM dim_risk_assessment WHERE risk_category = :tier"
    warehouse.load_warehouse(spark, base)
    assert portfolio.query_warehouse(spark, base, sql, {"tier": "Low Risk"}).first()["n"] == tiers > 0
    assert portfolio.query_warehouse(spark, base, sql, {"tier": "x' OR '1'='1"}).first()["n"] == 0
