"""Feature engineering on a hand-worked case."""

import pytest
from pyspark.sql import functions as F

from riskloom.operators import features as feats
from riskloom.operators import ingest
from riskloom.sources import schemas


def _rows(spark, rows):
    cols = [n for n, _ in schemas.BORROWER_SOURCE_COLUMNS]
    base = dict(age=30, location="Urban", borrower_type="Thin File", credit_score=None,
                traditional_payment_history_pct=None, credit_inquiries=None, is_default=0)
    data = []
    for r in rows:
        d = {**base, **r}
        data.append(tuple(d.get(c) for c in cols) + (None,))
    return spark.createDataFrame(data, schemas.BORROWERS)


CASE = [
    dict(borrower_id="A0", employment_type="Salaried", utility_on_time_pct=100.0, rent_avg_days_late=0.0,
         mobile_disconnects=0, avg_bank_balance=4000.0, overdraft_events=0, job_tenure_months=48.0,
         monthly_income=1999.0, income_fluctuation_pct=0.0, existing_debt=500.0),
    dict(borrower_id="A1", employment_type="Gig Worker", utility_on_time_pct=50.0, rent_avg_days_late=10.0,
         mobile_disconnects=2, avg_bank_balance=500.0, overdraft_events=4, job_tenure_months=0.0,
         monthly_income=999.0, income_fluctuation_pct=50.0, existing_debt=2000.0),
    dict(borrower_id="A2", employment_type="Self-Employed", utility_on_time_pct=75.0, rent_avg_days_late=None,
         mobile_disconnects=1, avg_bank_balance=1000.0, overdraft_events=1, job_tenure_months=12.0,
         monthly_income=999.0, income_fluctuation_pct=25.0, existing_debt=1000.0),
    dict(borrower_id="A3", employment_type="Unemployed", utility_on_time_pct=60.0, rent_avg_days_late=2.0,
         mobile_disconnects=0, avg_bank_balance=0.0, overdraft_events=2, job_tenure_months=24.0,
         monthly_income=0.0, income_fluctuation_pct=10.0, existing_debt=0.0),
    dict(borrower_id="A4", employment_type="Salaried", utility_on_time_pct=90.0, rent_avg_days_late=4.0,
         mobile_disconnects=1, avg_bank_balance=2000.0, overdraft_events=0, job_tenure_months=36.0,
         monthly_income=3999.0, income_fluctuation_pct=5.0, existing_debt=2000.0),
]
EXPECTED = {  # rent, savings, debt to income, stability, gig, reliability
    "A0": (0.0, 1.0, 0.125, 1.0, 0, 1.0),
    "A1": (1.0, 0.25, 1.0, 0.0, 1, 0.0),
    "A2": (0.3, 0.5, 0.5, 0.5, 0, 0.56),
    "A3": (0.2, 0.0, 0.0, 0.8, 0, 0.54),
    "A4": (0.4, 0.25, 0.25, 0.9, 0, 0.68),
}


def test_hand_worked_case(spark):
    clean = ingest.clean_borrowers(_rows(spark, CASE))
    out, fit = feats.engineer_features(clean)
    assert fit.rent_median == 3.0
    got = {r["borrower_id"]: r for r in out.collect()}
    for key, exp in EXPECTED.items():
        r = got[key]
        vals = (r["rent_avg_days_late"], r["savings_ratio"], r["debt_to_income_ratio"], r["income_stability_score"],
                r["is_gig_worker"], r["payment_reliability_score"])
        assert vals == pytest.approx(exp, abs=1e-12), key


def test_constant_column_scales_to_zero_and_null_stays(spark):
    rows = [dict(c, overdraft_events=0, borrower_id=c["borrower_id"]) for c in CASE]
    rows[0]["job_tenure_months"] = None
    out, _ = feats.engineer_features(ingest.clean_borrowers(_rows(spark, rows)))
    vals = {r["borrower_id"]: (r["overdraft_events"], r["job_tenure_months"]) for r in out.collect()}
    assert all(v[0] == 0.0 for v in vals.values())
    assert vals["A0"][1] is None


def test_scaled_columns_in_unit_interval(spark, data_dir):
    from riskloom.plans.context import Lending

    features = Lending(spark, f"{data_dir}/sf0.001").features
    for c in schemas.SCALED_COLUMNS:
        bad = features.filter((F.col(c) < 0) | (F.col(c) > 1)).count()
        assert bad == 0, c


def test_ingest_keeps_latest_and_quarantines(spark):
    import datetime as dt

    # Made-up records for the test: a restated borrower, a bad type, a bad age and a negative income.
    rows = [
        dict(CASE[0], borrower_id="B1", location=" urban\t", age=30),
        dict(CASE[0], borrower_id="B2", borrower_type="junk"),
        dict(CASE[0], borrower_id="B3", age=150),
        dict(CASE[0], borrower_id="B4", monthly_income=-1.0),
        dict(CASE[0], borrower_id="B5", age=None, avg_bank_balance=float("nan")),
    ]
    df = _rows(spark, rows)
    ts = [dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3), dt.datetime(2024, 1, 4),
          dt.datetime(2024, 1, 5)]
    df = spark.createDataFrame([tuple(r)[:-1] + (t,) for r, t in zip(df.collect(), ts)], schemas.BORROWERS)
    later = spark.createDataFrame([tuple(df.collect()[0])[:-1] + (dt.datetime(2024, 2, 1),)], schemas.BORROWERS)
    later = later.withColumn("age", F.lit(41))
    both = df.unionByName(later).unionByName(later)
    clean = {r["borrower_id"]: r for r in ingest.clean_borrowers(both).collect()}
    assert set(clean) == {"B1", "B5"}
    assert clean["B1"]["age"] == 41 and clean["B1"]["location"] == "Urban"
    assert clean["B5"]["avg_bank_balance"] is None and clean["B5"]["age"] is None
    reasons = {r["reason"]: r["borrower_count"] for r in ingest.quarantine_summary(both).collect()}
    assert reasons == {"bad_borrower_type": 1, "age_out_of_range": 1, "negative_income": 1}
