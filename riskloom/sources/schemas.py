"""Fixed schemas of the raw tables and of the stages derived from them.

Every read uses one of these instead of inferring types, so that a malformed file fails early
and every stage keeps the same column types at any scale.
"""

from pyspark.sql import types as T

_S, _D, _I, _L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()
_TS, _DT = T.TimestampType(), T.DateType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


BORROWER_SOURCE_COLUMNS = [
    ("borrower_id", _S),
    ("age", _I),
    ("location", _S),
    ("employment_type", _S),
    ("borrower_type", _S),
    ("credit_score", _D),
    ("traditional_payment_history_pct", _D),
    ("credit_inquiries", _D),
    ("utility_on_time_pct", _D),
    ("rent_avg_days_late", _D),
    ("mobile_disconnects", _I),
    ("avg_bank_balance", _D),
    ("overdraft_events", _I),
    ("job_tenure_months", _D),
    ("monthly_income", _D),
    ("income_fluctuation_pct", _D),
    ("existing_debt", _D),
    ("is_default", _I),
]

BORROWERS = _struct(*BORROWER_SOURCE_COLUMNS, ("updated_at", _TS))

APPLICATIONS = _struct(
    ("application_id", _S),
    ("borrower_id", _S),
    ("application_date", _DT),
    ("requested_loan_amount", _D),
    ("approved_loan_amount", _D),
    ("loan_status", _S),
    ("channel", _S),
    ("submitted_at", _TS),
    ("ingested_at", _TS),
)

RISK_SCORES = _struct(
    ("borrower_id", _S),
    ("assessment_date", _DT),
    ("risk_probability", _D),
    ("model_version", _S),
    ("scored_at", _TS),
)

LOAN_OUTCOMES = _struct(
    ("borrower_id", _S),
    ("is_default", _I),
    ("months_to_default", _I),
    ("final_payment_status", _S),
    ("reported_at", _TS),
)

TREE_NODES = _struct(
    ("segment", _S),
    ("tree_id", _L),
    ("node_id", _L),
    ("feature", _S),
    ("threshold", _D),
    ("left_child", _L),
    ("right_child", _L),
    ("leaf_value", _D),
    ("cover", _D),
    ("gain", _D),
)

REASON_LABELS = _struct(("feature", _S), ("label", _S), ("language", _S))

_STRINGS = T.ArrayType(_S, True)
FILTER_SELECTIONS = _struct(
    ("selection_id", _L),
    ("borrower_types", _STRINGS),
    ("risk_categories", _STRINGS),
    ("employment_types", _STRINGS),
    ("locations", _STRINGS),
    ("loan_statuses", _STRINGS),
    ("age_min", _I),
    ("age_max", _I),
    ("created_at", _TS),
)

RAW_TABLES = {
    "borrowers": BORROWERS,
    "applications": APPLICATIONS,
    "risk_scores": RISK_SCORES,
    "loan_outcomes": LOAN_OUTCOMES,
    "tree_nodes": TREE_NODES,
    "reason_labels": REASON_LABELS,
    "filter_selections": FILTER_SELECTIONS,
}

# Feature stage: clean borrower columns, with the six rescaled counts and signals as doubles.
SCALED_COLUMNS = [
    "utility_on_time_pct",
    "rent_avg_days_late",
    "mobile_disconnects",
    "avg_bank_balance",
    "overdraft_events",
    "job_tenure_months",
    "savings_ratio",
    "debt_to_income_ratio",
    "income_stability_score",
]

FEATURES = _struct(
    *[(name, _D if name in ("mobile_disconnects", "overdraft_events") else dtype)
      for name, dtype in BORROWER_SOURCE_COLUMNS],
    ("savings_ratio", _D),
    ("debt_to_income_ratio", _D),
    ("income_stability_score", _D),
    ("is_gig_worker", _I),
    ("payment_reliability_score", _D),
)

ASSESSMENTS = T.StructType(
    FEATURES.fields
    + [T.StructField("risk_probability", _D, True), T.StructField("risk_category", _S, True)]
)

# Model feature lists, in the order the segment models consume them.
THIN_FILE_FEATURES = [
    "age",
    "utility_on_time_pct",
    "rent_avg_days_late",
    "mobile_disconnects",
    "avg_bank_balance",
    "overdraft_events",
    "job_tenure_months",
    "savings_ratio",
    "debt_to_income_ratio",
    "income_stability_score",
    "is_gig_worker",
    "payment_reliability_score",
]
TRADITIONAL_FEATURES = THIN_FILE_FEATURES + [
    "credit_score",
    "traditional_payment_history_pct",
    "credit_inquiries",
]
SEGMENT_FEATURES = {"Thin File": THIN_FILE_FEATURES, "Traditional": TRADITIONAL_FEATURES}
SEGMENTS = ["Thin File", "Traditional"]
