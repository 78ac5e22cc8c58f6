"""Jobs against their reference SQL on the small tables and on the odd-rows tables."""

import importlib
import os

import pytest

from riskloom.plans import reference_sql
from tests.oracle import compare, duck_connection

JOBS = [
    ("borrowers", "ingest_borrower_records"), ("borrowers", "quarantine_summary"),
    ("borrowers", "engineer_features"), ("borrowers", "impute_rent_median"),
    ("borrowers", "feature_box_stats"), ("borrowers", "features_with_saved_fit"),
    ("borrowers", "segment_default_rates"), ("warehouse", "load_warehouse"),
    ("warehouse", "build_risk_assessment"), ("warehouse", "build_loan_performance"),
    ("lending", "approval_rate_by_type"), ("lending", "default_rate_by_risk"),
    ("lending", "riskiest_cohorts"), ("lending", "early_defaults"), ("lending", "vintage_default_curve"),
    ("lending", "applications_per_borrower"), ("scores", "score_roc_auc"), ("scores", "score_roc_curve"),
    ("scores", "classification_report"), ("scores", "approval_cutoff_sweep"), ("scores", "tier_migration"),
    ("scores", "borrower_score_history"), ("scores", "approval_policy_simulation"),
    ("portfolio", "portfolio_kpis"), ("portfolio", "borrower_distribution"), ("portfolio", "default_rate_matrix"),
    ("portfolio", "approval_rate_by_employment"), ("portfolio", "top_approved_thin_files"),
    ("portfolio", "early_defaults_filtered"), ("portfolio", "filter_options"),
    ("scores", "scores_at_decision"), ("scores", "score_drift_by_segment"), ("warehouse", "warehouse_reference_check"),
    ("borrowers", "signal_default_correlation"), ("portfolio", "refresh_dashboard"),
    ("streams", "stream_applications_ingest"), ("streams", "stream_daily_application_counts"),
    ("streams", "stream_risk_score_upserts"), ("streams", "stream_outcome_upserts"),
    ("book", "month_end_portfolio"), ("book", "expected_loss_report"), ("book", "approval_gap_at_equal_risk"),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", JOBS)
def test_job_matches_reference_sql(spark, data_dir, folder, module, name):
    base = os.path.join(data_dir, folder)
    job = getattr(importlib.import_module(f"riskloom.plans.{module}"), name)
    problems = compare(job(spark, base), duck_connection(base), getattr(reference_sql, name.upper()))
    assert not problems, problems
