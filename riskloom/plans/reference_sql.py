"""Reference SQL (DuckDB dialect) stating what each job returns, used to test the Spark jobs.

Each constant is a complete query over the raw tables registered as views under their names.
Shared steps are common table expressions assembled from the same column lists the library uses.
"""

from __future__ import annotations

from riskloom.sources import schemas

_DOUBLES = [n for n, t in schemas.BORROWER_SOURCE_COLUMNS if t.typeName() == "double"]


def _canon(col: str, values: list[str]) -> str:
    key = f"lower(regexp_replace({col}, '^\\s+|\\s+$', '', 'g'))"
    whens = " ".join(f"WHEN '{v.lower()}' THEN '{v}'" for v in values)
    return f"CASE {key} {whens} END"


def _src_col(name: str) -> str:
    if name == "location":
        return _canon("location", ["Urban", "Suburban", "Rural"]) + " AS location"
    if name == "employment_type":
        return _canon("employment_type", ["Salaried", "Self-Employed", "Gig Worker", "Unemployed"]) + " AS employment_type"
    if name == "borrower_type":
        return _canon("borrower_type", ["Thin File", "Traditional"]) + " AS borrower_type"
    if name in _DOUBLES:
        return f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END AS {name}"
    return name


_SOURCE = [n for n, _ in schemas.BORROWER_SOURCE_COLUMNS]

CHECKED_BORROWERS_CTE = f"""
cur_b AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY borrower_id ORDER BY updated_at DESC) AS rn FROM borrowers
  ) WHERE rn = 1
),
norm_b AS (
  SELECT {", ".join(_src_col(n) for n in _SOURCE)}, updated_at FROM cur_b
),
checked_b AS (
  SELECT *, CASE
      WHEN borrower_type IS NULL THEN 'bad_borrower_type'
      WHEN age IS NOT NULL AND (age < 18 OR age > 100) THEN 'age_out_of_range'
      WHEN monthly_income < 0 THEN 'negative_income' END AS reject_reason
  FROM norm_b
),
clean AS (SELECT * EXCLUDE (reject_reason) FROM checked_b WHERE reject_reason IS NULL)
"""


def _features_cte(source: str = "clean", fit_source: str = "clean", name: str = "features") -> str:
    """CTE chain ``<name>`` computing features of ``source`` with a fit over ``fit_source``."""
    scaled = schemas.SCALED_COLUMNS

    def derived(tbl: str, alias: str) -> str:
        return f"""
{alias} AS (
  SELECT * REPLACE (coalesce(rent_avg_days_late, (SELECT m FROM {name}_med)) AS rent_avg_days_late),
    avg_bank_balance / NULLIF(monthly_income + 1, 0) AS savings_ratio,
    existing_debt / NULLIF(monthly_income + 1, 0) AS debt_to_income_ratio,
    100 - income_fluctuation_pct AS income_stability_score,
    CASE WHEN employment_type = 'Gig Worker' THEN 1 ELSE 0 END AS is_gig_worker
  FROM {tbl}
)"""

    bounds = ", ".join(f"min({c})::DOUBLE AS mn_{c}, max({c})::DOUBLE AS mx_{c}" for c in scaled)
    scaled_exprs = ", ".join(
        f"({c} - mn_{c}) / CASE WHEN mx_{c} - mn_{c} = 0 THEN 1 ELSE mx_{c} - mn_{c} END AS {c}" for c in scaled
    )
    cols = [f.name for f in schemas.FEATURES.fields]
    passthrough = [c for c in cols if c not in scaled and c != "payment_reliability_score"]
    return f"""
{name}_med AS (SELECT median(rent_avg_days_late) AS m FROM {fit_source}),
{derived(fit_source, name + "_fitrows")[1:]},
{derived(source, name + "_rows")[1:]},
{name}_bounds AS (SELECT {bounds} FROM {name}_fitrows),
{name}_scaled AS (
  SELECT {", ".join(passthrough)}, {scaled_exprs}
  FROM {name}_rows, {name}_bounds
),
{name} AS (
  SELECT {", ".join(cols[:-1])},
    0.5 * utility_on_time_pct + 0.3 * (1 - rent_avg_days_late) + 0.2 * (1 - mobile_disconnects)
      AS payment_reliability_score
  FROM {name}_scaled
)"""


FEATURES_CTE = _features_cte()


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes)


def round_sql(expr: str, digits: int = 2) -> str:
    """SQL ROUND with halves away from zero on the shortest decimal form of a double."""
    return f"round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 12)), {digits})::DOUBLE"


INGEST_BORROWER_RECORDS = _with(CHECKED_BORROWERS_CTE) + "\nSELECT * FROM clean"

QUARANTINE_SUMMARY = _with(CHECKED_BORROWERS_CTE) + """
SELECT reject_reason AS reason, count(*)::BIGINT AS borrower_count
FROM checked_b WHERE reject_reason IS NOT NULL GROUP BY 1"""

ENGINEER_FEATURES = _with(CHECKED_BORROWERS_CTE, FEATURES_CTE) + "\nSELECT * FROM features"

IMPUTE_RENT_MEDIAN = _with(CHECKED_BORROWERS_CTE) + """
SELECT median(rent_avg_days_late)::DOUBLE AS rent_median,
  count(*) FILTER (WHERE rent_avg_days_late IS NULL)::BIGINT AS missing_count,
  count(rent_avg_days_late)::BIGINT AS observed_count
FROM clean"""

_SCALING_ROWS = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, mn_{c} AS min_value, mx_{c} AS max_value, "
    f"CASE WHEN mx_{c} - mn_{c} = 0 THEN 1 ELSE mx_{c} - mn_{c} END AS range_used FROM features_bounds"
    for c in schemas.SCALED_COLUMNS
)
FEATURE_SCALING_STATS = _with(CHECKED_BORROWERS_CTE, FEATURES_CTE) + "\n" + _SCALING_ROWS

_SAVED_FIT_CTE = _features_cte(source="clean", fit_source="fit_window", name="saved")
FEATURES_WITH_SAVED_FIT = _with(
    CHECKED_BORROWERS_CTE,
    "fit_window AS (SELECT * FROM clean WHERE updated_at < TIMESTAMPTZ '2024-10-01 00:00:00+00')",
    _SAVED_FIT_CTE,
) + f"""
SELECT borrower_id, borrower_type, {", ".join(schemas.SCALED_COLUMNS)}, is_gig_worker, payment_reliability_score
FROM saved"""

POPULATION_SPLIT = _with(CHECKED_BORROWERS_CTE) + f"""
SELECT borrower_type, count(*)::BIGINT AS borrower_count,
  {round_sql("count(*) * 100.0 / sum(count(*)) OVER ()")} AS pct_share
FROM clean GROUP BY borrower_type"""

SEGMENT_DEFAULT_RATES = _with(CHECKED_BORROWERS_CTE) + f"""
SELECT borrower_type AS segment, count(*)::BIGINT AS borrower_count,
  {round_sql("100.0 * avg(is_default)")} AS default_rate_pct FROM clean GROUP BY borrower_type
UNION ALL
SELECT 'Overall', count(*)::BIGINT, {round_sql("100.0 * avg(is_default)")} FROM clean HAVING count(*) > 0"""

_PROFILED = ["age", "utility_on_time_pct", "rent_avg_days_late", "avg_bank_balance",
             "payment_reliability_score", "income_stability_score"]

COMPARE_FEATURE_MEANS = _with(CHECKED_BORROWERS_CTE, FEATURES_CTE) + "\n" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, avg({c}) FILTER (WHERE borrower_type = 'Thin File')::DOUBLE AS thin_file_mean, "
    f"avg({c}) FILTER (WHERE borrower_type = 'Traditional')::DOUBLE AS traditional_mean FROM features"
    for c in _PROFILED
)

_LONG_PROFILED = " UNION ALL ".join(
    f"SELECT borrower_type, '{c}' AS feature, {c}::DOUBLE AS value FROM features WHERE {c} IS NOT NULL"
    for c in _PROFILED
)
FEATURE_BOX_STATS = _with(CHECKED_BORROWERS_CTE, FEATURES_CTE, f"long_v AS ({_LONG_PROFILED})") + """,
q AS (
  SELECT borrower_type, feature, count(*)::BIGINT AS n,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
  FROM long_v GROUP BY 1, 2
)
SELECT q.borrower_type, q.feature, n, q1, median, q3,
  min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1))::BIGINT AS outlier_count
FROM long_v JOIN q USING (borrower_type, feature)
GROUP BY q.borrower_type, q.feature, n, q1, median, q3"""

_TIER = ("CASE WHEN {p} < 0.2 THEN 'Low Risk' WHEN {p} < 0.6 THEN 'Medium Risk' ELSE 'High Risk' END")


def tier_sql(expr: str) -> str:
    return _TIER.format(p=expr)


def _status_sql(col: str) -> str:
    return _canon(col, ["Approved", "Declined"])


DIMENSIONS_CTE = f"""
P AS (
  SELECT borrower_id, borrower_type, age, location, employment_type,
    CASE WHEN employment_type = 'Gig Worker' THEN 1 ELSE 0 END AS is_gig_worker FROM clean
),
TD AS (
  SELECT borrower_id, credit_score, traditional_payment_history_pct AS payment_history_pct, credit_inquiries FROM clean
),
R AS (
  SELECT borrower_id, assessment_date, risk_probability, {tier_sql("risk_probability")} AS risk_category, model_version
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY borrower_id ORDER BY scored_at DESC, risk_probability DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM risk_scores)
  ) WHERE rn = 1
),
L AS (
  SELECT borrower_id, is_default, months_to_default, final_payment_status
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY borrower_id ORDER BY reported_at DESC, is_default DESC, months_to_default ASC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM loan_outcomes)
  ) WHERE rn = 1
),
APPS AS (
  SELECT * REPLACE ({_status_sql("loan_status")} AS loan_status) FROM (SELECT DISTINCT * FROM applications)
),
A AS (
  SELECT application_id, borrower_id, application_date, requested_loan_amount, approved_loan_amount, loan_status
  FROM APPS
)
"""

ALTERNATIVE_CTE = """
AD AS (
  SELECT borrower_id, utility_on_time_pct, rent_avg_days_late, mobile_disconnects::DOUBLE AS mobile_disconnects,
    avg_bank_balance, overdraft_events::DOUBLE AS overdraft_events, job_tenure_months
  FROM features
)
"""

_BASE = (CHECKED_BORROWERS_CTE, DIMENSIONS_CTE)
_BASE_F = (CHECKED_BORROWERS_CTE, FEATURES_CTE, DIMENSIONS_CTE, ALTERNATIVE_CTE)

BUILD_BORROWER_PROFILES = _with(*_BASE) + "\nSELECT * FROM P"
BUILD_ALTERNATIVE_DATA = _with(*_BASE_F) + "\nSELECT * FROM AD"
BUILD_TRADITIONAL_DATA = _with(*_BASE) + "\nSELECT * FROM TD"
BUILD_RISK_ASSESSMENT = _with(*_BASE) + "\nSELECT * FROM R"
BUILD_LOAN_PERFORMANCE = _with(*_BASE) + "\nSELECT * FROM L"
BUILD_LOAN_APPLICATIONS = _with(*_BASE) + "\nSELECT * FROM A"

LOAD_WAREHOUSE = _with(*_BASE_F) + """
SELECT 'dim_borrower_profiles' AS table_name, count(*)::BIGINT AS row_count FROM P
UNION ALL SELECT 'dim_alternative_data', count(*)::BIGINT FROM AD
UNION ALL SELECT 'dim_traditional_data', count(*)::BIGINT FROM TD
UNION ALL SELECT 'dim_risk_assessment', count(*)::BIGINT FROM R
UNION ALL SELECT 'dim_loan_performance', count(*)::BIGINT FROM L
UNION ALL SELECT 'fact_loan_applications', count(*)::BIGINT FROM A"""

RISK_TIER_DISTRIBUTION = _with(*_BASE) + """
SELECT risk_category, borrower_type, count(*)::BIGINT AS borrower_count
FROM R JOIN P USING (borrower_id) GROUP BY 1, 2"""

APPROVAL_RATE_BY_TYPE = _with(*_BASE) + f"""
SELECT borrower_type, count(*)::BIGINT AS total_applications,
  count(*) FILTER (WHERE loan_status = 'Approved')::BIGINT AS approved_applications,
  {round_sql("100.0 * count(*) FILTER (WHERE loan_status = 'Approved') / count(*)")} AS approval_rate_pct
FROM A JOIN P USING (borrower_id) GROUP BY 1"""

DEFAULT_RATE_BY_RISK = _with(*_BASE) + f"""
SELECT risk_category, count(*)::BIGINT AS total_loans, sum(is_default)::BIGINT AS defaulted_loans,
  {round_sql("100.0 * sum(is_default) / count(*)")} AS default_rate_pct
FROM L JOIN R USING (borrower_id) JOIN P USING (borrower_id) JOIN A USING (borrower_id)
WHERE loan_status = 'Approved' GROUP BY 1 ORDER BY default_rate_pct"""

THIN_FILE_SIGNALS_BY_OUTCOME = _with(*_BASE_F) + f"""
SELECT is_default, count(*)::BIGINT AS borrower_count,
  {round_sql("avg(utility_on_time_pct)")} AS avg_utility_on_time_pct,
  {round_sql("avg(rent_avg_days_late)")} AS avg_rent_days_late,
  {round_sql("avg(avg_bank_balance)")} AS avg_bank_balance,
  {round_sql("avg(overdraft_events)")} AS avg_overdraft_events
FROM L JOIN P USING (borrower_id) JOIN AD USING (borrower_id)
WHERE borrower_type = 'Thin File' GROUP BY 1"""

APPROVED_AMOUNT_BY_TYPE = _with(*_BASE) + f"""
SELECT borrower_type, count(*)::BIGINT AS num_approved_loans,
  {round_sql("avg(approved_loan_amount)")} AS avg_loan_amount,
  {round_sql("min(approved_loan_amount)")} AS min_loan_amount,
  {round_sql("max(approved_loan_amount)")} AS max_loan_amount
FROM A JOIN P USING (borrower_id) WHERE loan_status = 'Approved' GROUP BY 1"""

DEFAULT_RATE_BY_LOAN_BUCKET = _with(*_BASE) + f"""
SELECT CASE WHEN approved_loan_amount < 5000 THEN 'Under 5k' WHEN approved_loan_amount < 15000 THEN '5k - 15k'
    WHEN approved_loan_amount < 30000 THEN '15k - 30k' ELSE '30k+' END AS loan_bucket,
  count(*)::BIGINT AS total_loans, sum(is_default)::BIGINT AS defaulted_loans,
  {round_sql("100.0 * sum(is_default) / count(*)")} AS default_rate_pct
FROM A JOIN L USING (borrower_id) WHERE loan_status = 'Approved' GROUP BY 1"""

MEDIUM_RISK_EXPANSION = _with(*_BASE) + f"""
SELECT 'Medium Risk Expansion' AS scenario,
  count(*) FILTER (WHERE risk_category = 'Medium Risk')::BIGINT AS new_approvals_possible,
  {round_sql("100.0 * count(*) FILTER (WHERE risk_category = 'Medium Risk') / NULLIF(count(*), 0)")}
    AS pct_volume_increase
FROM R JOIN P USING (borrower_id) WHERE borrower_type = 'Thin File'"""

RISKIEST_COHORTS = _with(*_BASE) + f"""
SELECT row_number() OVER (ORDER BY avg_risk_probability DESC NULLS LAST, employment_type ASC NULLS FIRST,
    location ASC NULLS FIRST, age_group ASC NULLS FIRST)::INTEGER AS rank, *
FROM (
  SELECT employment_type, location,
    CASE WHEN age < 25 THEN 'Under 25' WHEN age BETWEEN 25 AND 40 THEN '25 - 40' ELSE 'Over 40' END AS age_group,
    {round_sql("avg(risk_probability)", 4)} AS avg_risk_probability
  FROM P JOIN R USING (borrower_id) GROUP BY 1, 2, 3
)
ORDER BY rank LIMIT 10"""

_EARLY_ROWS = """
SELECT borrower_id, application_id, borrower_type, risk_category, approved_loan_amount, months_to_default,
  employment_type, location, age, loan_status
FROM L JOIN P USING (borrower_id) JOIN R USING (borrower_id) JOIN A USING (borrower_id)
WHERE is_default = 1 AND months_to_default <= 6"""

EARLY_DEFAULTS = _with(*_BASE) + f"""
SELECT row_number() OVER (ORDER BY months_to_default, borrower_id, application_id)::INTEGER AS rank,
  borrower_id, application_id, borrower_type, risk_category, approved_loan_amount, months_to_default
FROM ({_EARLY_ROWS}) ORDER BY rank LIMIT 10"""

VINTAGE_DEFAULT_CURVE = _with(*_BASE) + """
SELECT vintage, mob::INTEGER AS month_on_book, count(*)::BIGINT AS loans,
  count(*) FILTER (WHERE is_default = 1 AND months_to_default <= mob)::BIGINT AS cumulative_defaults,
  100.0 * count(*) FILTER (WHERE is_default = 1 AND months_to_default <= mob) / count(*) AS cumulative_default_rate_pct
FROM (SELECT date_trunc('month', application_date)::DATE AS vintage, is_default, months_to_default
      FROM A JOIN L USING (borrower_id) WHERE loan_status = 'Approved'),
  range(1, 36) t(mob)
GROUP BY 1, 2"""

MONTHLY_APPLICATION_TRENDS = _with(*_BASE) + """
SELECT date_trunc('month', application_date)::DATE AS month, channel, count(*)::BIGINT AS applications,
  count(*) FILTER (WHERE loan_status = 'Approved')::BIGINT AS approved,
  count(*) FILTER (WHERE loan_status = 'Declined')::BIGINT AS declined,
  count(*) FILTER (WHERE loan_status IS NULL)::BIGINT AS unknown_status,
  100.0 * count(*) FILTER (WHERE loan_status = 'Approved') / count(*) AS approval_rate_pct,
  sum(requested_loan_amount) AS requested_total,
  sum(approved_loan_amount) FILTER (WHERE loan_status = 'Approved') AS approved_total
FROM APPS GROUP BY 1, 2"""

APPLICATIONS_PER_BORROWER = _with(*_BASE) + """
SELECT borrower_id, count(*)::BIGINT AS applications,
  count(*) FILTER (WHERE loan_status = 'Approved')::BIGINT AS approved,
  min(application_date) AS first_application_date, max(application_date) AS last_application_date,
  coalesce(sum(approved_loan_amount) FILTER (WHERE loan_status = 'Approved'), 0)::DOUBLE AS approved_total,
  100.0 * count(*) / (SELECT count(*) FROM APPS) AS share_of_all_pct
FROM APPS GROUP BY 1"""

PAIRS_CTE = """
pairs AS (
  SELECT borrower_id, borrower_type, risk_probability AS score, is_default AS label, risk_category
  FROM R JOIN L USING (borrower_id) JOIN P USING (borrower_id) WHERE risk_probability IS NOT NULL
),
score_counts AS (
  SELECT borrower_type, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
  FROM pairs GROUP BY 1, 2
)
"""
_PAIRS = (CHECKED_BORROWERS_CTE, DIMENSIONS_CTE, PAIRS_CTE)

SCORE_ROC_AUC = _with(*_PAIRS) + """
SELECT borrower_type, sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives,
  CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN
    sum(pos * (coalesce(neg_below, 0) + 0.5 * neg)) / (sum(pos)::DOUBLE * sum(neg)::DOUBLE) END AS auc
FROM (
  SELECT *, sum(neg) OVER (PARTITION BY borrower_type ORDER BY score
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS neg_below
  FROM score_counts
) GROUP BY 1"""

SCORE_ROC_CURVE = _with(*_PAIRS) + """,
pts AS (
  SELECT borrower_type, score AS threshold,
    sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
    sum(pos) OVER (PARTITION BY borrower_type) AS P, sum(neg) OVER (PARTITION BY borrower_type) AS N
  FROM score_counts
  WINDOW w AS (PARTITION BY borrower_type ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
nb AS (
  SELECT *, lag(tp) OVER o AS tp_prev, lead(tp) OVER o AS tp_next, lag(fp) OVER o AS fp_prev, lead(fp) OVER o AS fp_next
  FROM pts WINDOW o AS (PARTITION BY borrower_type ORDER BY threshold DESC)
)
SELECT borrower_type, threshold, fp / NULLIF(N, 0)::DOUBLE AS fpr, tp / NULLIF(P, 0)::DOUBLE AS tpr FROM nb
WHERE NOT (tp_prev IS NOT NULL AND tp_next IS NOT NULL
           AND tp_next - tp = tp - tp_prev AND fp_next - fp = fp - fp_prev)
UNION ALL
SELECT borrower_type, NULL, CASE WHEN sum(neg) > 0 THEN 0.0 END, CASE WHEN sum(pos) > 0 THEN 0.0 END
FROM score_counts GROUP BY 1"""

_CELLS = """
cells AS (
  SELECT borrower_type,
    count(*) FILTER (WHERE label = 1 AND score > 0.5) AS tp, count(*) FILTER (WHERE label <> 1 AND score > 0.5) AS fp,
    count(*) FILTER (WHERE label = 1 AND score <= 0.5) AS fn, count(*) FILTER (WHERE label <> 1 AND score <= 0.5) AS tn
  FROM pairs GROUP BY 1
)
"""

CONFUSION_MATRIX = _with(*_PAIRS, _CELLS) + """
SELECT borrower_type, a::INTEGER AS actual, p::INTEGER AS predicted,
  (CASE WHEN a = 1 AND p = 1 THEN tp WHEN a = 0 AND p = 1 THEN fp WHEN a = 1 THEN fn ELSE tn END)::BIGINT AS row_count
FROM cells, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(a, p)"""


def _zdiv(a: str, b: str) -> str:
    return f"coalesce(({a})::DOUBLE / NULLIF({b}, 0), 0.0)"


_PR = f"""
pr AS (
  SELECT borrower_type, tp + fp + fn + tn AS total, tp + fn AS s1, tn + fp AS s0,
    {_zdiv("tp", "tp + fp")} AS p1, {_zdiv("tp", "tp + fn")} AS r1,
    {_zdiv("tn", "tn + fn")} AS p0, {_zdiv("tn", "tn + fp")} AS r0,
    {_zdiv("tp + tn", "tp + fp + fn + tn")} AS acc
  FROM cells
),
prf AS (
  SELECT *, {_zdiv("2 * p1 * r1", "p1 + r1")} AS f1, {_zdiv("2 * p0 * r0", "p0 + r0")} AS f0 FROM pr
)
"""

CLASSIFICATION_REPORT = _with(*_PAIRS, _CELLS, _PR) + f"""
SELECT borrower_type, '0' AS entry, p0 AS precision, r0 AS recall, f0 AS f1, s0::BIGINT AS support FROM prf
UNION ALL SELECT borrower_type, '1', p1, r1, f1, s1::BIGINT FROM prf
UNION ALL SELECT borrower_type, 'accuracy', acc, acc, acc, total::BIGINT FROM prf
UNION ALL SELECT borrower_type, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total::BIGINT FROM prf
UNION ALL SELECT borrower_type, 'weighted avg', {_zdiv("p0 * s0 + p1 * s1", "total")},
  {_zdiv("r0 * s0 + r1 * s1", "total")}, {_zdiv("f0 * s0 + f1 * s1", "total")}, total::BIGINT FROM prf"""

CALIBRATION_BY_BIN = _with(*_PAIRS) + """
SELECT borrower_type, least(floor(score * 10), 9)::INTEGER AS bin, count(*)::BIGINT AS pair_count,
  avg(score) AS mean_probability, avg(label::DOUBLE) AS observed_default_rate
FROM pairs GROUP BY 1, 2"""

APPROVAL_CUTOFF_SWEEP = _with(*_PAIRS) + """
SELECT score AS cutoff, cnt::BIGINT AS approved_count, dft::BIGINT AS approved_defaults,
  100.0 * dft / cnt AS approved_default_rate_pct, 100.0 * cnt / total AS volume_share_pct
FROM (
  SELECT score, sum(n) OVER w AS cnt, sum(d) OVER w AS dft, sum(n) OVER () AS total
  FROM (SELECT score, count(*) AS n, sum(label) AS d FROM pairs WHERE borrower_type = 'Thin File' GROUP BY 1)
  WINDOW w AS (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""

MEDIUM_RISK_EXPANSION_IMPACT = _with(*_PAIRS) + """,
t AS (
  SELECT count(*) FILTER (WHERE risk_category = 'Low Risk') AS n_low,
    sum(label) FILTER (WHERE risk_category = 'Low Risk') AS d_low,
    count(*) FILTER (WHERE risk_category IN ('Low Risk', 'Medium Risk')) AS n_lm,
    sum(label) FILTER (WHERE risk_category IN ('Low Risk', 'Medium Risk')) AS d_lm
  FROM pairs WHERE borrower_type = 'Thin File'
)
SELECT 'Low only' AS scenario, n_low::BIGINT AS approved_count, 100.0 * d_low / NULLIF(n_low, 0) AS default_rate_pct,
  CASE WHEN n_low > 0 THEN 0.0 END AS volume_change_pct FROM t
UNION ALL
SELECT 'Low and Medium', n_lm::BIGINT, 100.0 * d_lm / NULLIF(n_lm, 0),
  CASE WHEN n_low > 0 THEN 100.0 * (n_lm / n_low::DOUBLE - 1) END FROM t"""

_LATEST_BY_VERSION = """
lv AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY borrower_id, model_version
      ORDER BY scored_at DESC, risk_probability DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM risk_scores) WHERE model_version IN ('v1.0', 'v1.1')
  ) WHERE rn = 1
)
"""

TIER_MIGRATION = _with(_LATEST_BY_VERSION) + f"""
SELECT {tier_sql("a.risk_probability")} AS tier_v1_0, {tier_sql("b.risk_probability")} AS tier_v1_1,
  count(*)::BIGINT AS borrower_count, avg(b.risk_probability - a.risk_probability) AS mean_probability_change
FROM lv a JOIN lv b ON a.borrower_id = b.borrower_id AND a.model_version = 'v1.0' AND b.model_version = 'v1.1'
GROUP BY 1, 2"""

SCORE_VOLUME_BY_MONTH = """
SELECT date_trunc('month', assessment_date)::DATE AS month, model_version, count(*)::BIGINT AS score_count,
  count(*) FILTER (WHERE risk_probability IS NULL)::BIGINT AS null_probability_count,
  avg(risk_probability) AS mean_probability, count(DISTINCT borrower_id)::BIGINT AS distinct_borrowers
FROM (SELECT DISTINCT * FROM risk_scores) GROUP BY 1, 2"""

BORROWER_SCORE_HISTORY = f"""
SELECT borrower_id, scored_at, model_version, risk_probability, risk_category,
  row_number() OVER w::INTEGER AS score_seq, lag(risk_probability) OVER w AS previous_probability,
  lag(risk_category) OVER w AS previous_category,
  coalesce(lag(risk_category) OVER w IS NOT NULL AND lag(risk_category) OVER w <> risk_category, false) AS tier_changed
FROM (SELECT *, {tier_sql("risk_probability")} AS risk_category FROM (SELECT DISTINCT * FROM risk_scores))
WINDOW w AS (PARTITION BY borrower_id ORDER BY scored_at)"""


def uniform_sql(key: str, seed: int, stream: str) -> str:
    """The keyed uniform draw of ``riskloom.functions.draws.uniform`` in DuckDB."""
    return (f"((('0x' || substr(md5('{seed}:{stream}:' || {key}), 1, 8))::BIGINT)::DOUBLE + 0.5) / 4294967296.0")


APPROVAL_POLICY_SIMULATION = _with(*_BASE) + f"""
SELECT risk_category, count(*)::BIGINT AS borrower_count,
  count(*) FILTER (WHERE {uniform_sql("borrower_id", 42, "approval")} <
    CASE risk_category WHEN 'Low Risk' THEN 1.0 WHEN 'Medium Risk' THEN 0.7 ELSE 0.2 END)::BIGINT AS approved_count
FROM R GROUP BY 1"""

OPTIONS_CTE = """
opts AS (
  SELECT
    (SELECT list(DISTINCT borrower_type) FROM P WHERE borrower_type IS NOT NULL) AS o_borrower_type,
    (SELECT list(DISTINCT employment_type) FROM P WHERE employment_type IS NOT NULL) AS o_employment_type,
    (SELECT list(DISTINCT location) FROM P WHERE location IS NOT NULL) AS o_location,
    (SELECT list(DISTINCT loan_status) FROM A WHERE loan_status IS NOT NULL) AS o_loan_status,
    ['Low Risk', 'Medium Risk', 'High Risk'] AS o_risk_category
),
sel AS (SELECT * FROM filter_selections, opts)
"""


def _field_ok(list_col: str, opts_col: str, value: str) -> str:
    return (f"(len({list_col}) = 0 OR list_has_all({list_col}, {opts_col}) "
            f"OR coalesce(list_contains({list_col}, {value}), false))")


SELECTION_PREDICATE = " AND ".join([
    _field_ok("s.borrower_types", "s.o_borrower_type", "r.borrower_type"),
    _field_ok("s.risk_categories", "s.o_risk_category", "r.risk_category"),
    _field_ok("s.employment_types", "s.o_employment_type", "r.employment_type"),
    _field_ok("s.locations", "s.o_location", "r.location"),
    _field_ok("s.loan_statuses", "s.o_loan_status", "r.loan_status"),
    "coalesce(r.age BETWEEN s.age_min AND s.age_max, false)",
])
_DASH = (CHECKED_BORROWERS_CTE, DIMENSIONS_CTE, OPTIONS_CTE)

FILTER_OPTIONS = _with(*_DASH) + """
SELECT field, row_number() OVER (PARTITION BY field ORDER BY value)::INTEGER AS position, value FROM (
  SELECT DISTINCT 'borrower_type' AS field, borrower_type AS value FROM P WHERE borrower_type IS NOT NULL
  UNION SELECT DISTINCT 'employment_type', employment_type FROM P WHERE employment_type IS NOT NULL
  UNION SELECT DISTINCT 'location', location FROM P WHERE location IS NOT NULL
  UNION SELECT DISTINCT 'loan_status', loan_status FROM A WHERE loan_status IS NOT NULL
)
UNION ALL SELECT 'risk_category', 1, 'Low Risk'
UNION ALL SELECT 'risk_category', 2, 'Medium Risk'
UNION ALL SELECT 'risk_category', 3, 'High Risk'"""

AGE_BOUNDS = _with(*_BASE) + "\nSELECT min(age) AS lo, max(age) AS hi FROM P"

PORTFOLIO_KPIS = _with(*_DASH) + f""",
rw AS (
  SELECT * FROM P LEFT JOIN A USING (borrower_id) LEFT JOIN L USING (borrower_id) LEFT JOIN R USING (borrower_id)
),
m AS (SELECT s.selection_id, r.* FROM sel s JOIN rw r ON {SELECTION_PREDICATE})
SELECT f.selection_id, count(DISTINCT m.borrower_id)::BIGINT AS total_borrowers,
  sum(CASE WHEN m.borrower_type = 'Thin File' THEN 1 ELSE 0 END)::BIGINT AS thin_file_count,
  sum(CASE WHEN m.borrower_type = 'Traditional' THEN 1 ELSE 0 END)::BIGINT AS traditional_count,
  100.0 * sum(CASE WHEN m.loan_status = 'Approved' THEN 1 ELSE 0 END) / NULLIF(count(m.application_id), 0) AS approval_rate,
  100.0 * sum(m.is_default) / NULLIF(sum(CASE WHEN m.loan_status = 'Approved' THEN 1 ELSE 0 END), 0) AS default_rate,
  100.0 * sum(CASE WHEN m.loan_status = 'Approved' THEN m.is_default END)
    / NULLIF(sum(CASE WHEN m.loan_status = 'Approved' THEN 1 ELSE 0 END), 0) AS approved_default_rate,
  avg(m.risk_probability) AS avg_risk_score, avg(m.approved_loan_amount) AS avg_approved_amount,
  avg(CASE WHEN m.loan_status = 'Approved' THEN m.approved_loan_amount END) AS avg_funded_amount
FROM filter_selections f LEFT JOIN m ON f.selection_id = m.selection_id
GROUP BY f.selection_id"""

BORROWER_DISTRIBUTION = _with(*_DASH) + f""",
rw AS (SELECT * FROM P LEFT JOIN A USING (borrower_id) LEFT JOIN R USING (borrower_id))
SELECT s.selection_id, r.borrower_type, count(DISTINCT r.borrower_id)::BIGINT AS borrower_count
FROM sel s JOIN rw r ON {SELECTION_PREDICATE} GROUP BY 1, 2"""

_APPROVED_ROWS = """
rw AS (
  SELECT * FROM L JOIN P USING (borrower_id) JOIN A USING (borrower_id) JOIN R USING (borrower_id)
  WHERE loan_status = 'Approved'
)
"""

DEFAULT_RATE_BY_TYPE_FILTERED = _with(*_DASH, _APPROVED_ROWS) + f"""
SELECT s.selection_id, r.borrower_type, 100.0 * sum(r.is_default) / count(*) AS default_rate
FROM sel s JOIN rw r ON {SELECTION_PREDICATE} GROUP BY 1, 2"""

DEFAULT_RATE_BY_RISK_AND_TYPE = _with(*_DASH, _APPROVED_ROWS) + f"""
SELECT s.selection_id, r.risk_category, r.borrower_type, 100.0 * sum(r.is_default) / count(*) AS default_rate
FROM sel s JOIN rw r ON {SELECTION_PREDICATE} GROUP BY 1, 2, 3"""

DEFAULT_RATE_MATRIX = _with(*_DASH, _APPROVED_ROWS) + f""",
d AS (
  SELECT s.selection_id, r.risk_category, r.borrower_type, 100.0 * sum(r.is_default) / count(*) AS default_rate
  FROM sel s JOIN rw r ON {SELECTION_PREDICATE} GROUP BY 1, 2, 3
)
SELECT g.selection_id, t.tier AS risk_category,
  max(d.default_rate) FILTER (WHERE d.borrower_type = 'Thin File') AS thin_file,
  max(d.default_rate) FILTER (WHERE d.borrower_type = 'Traditional') AS traditional
FROM (SELECT DISTINCT selection_id FROM d) g
  CROSS JOIN (VALUES ('Low Risk'), ('Medium Risk'), ('High Risk')) t(tier)
  LEFT JOIN d ON d.selection_id = g.selection_id AND d.risk_category = t.tier
GROUP BY 1, 2"""

APPROVAL_RATE_BY_EMPLOYMENT = _with(*_DASH) + f""",
rw AS (SELECT * FROM P JOIN A USING (borrower_id) LEFT JOIN R USING (borrower_id))
SELECT s.selection_id, r.employment_type,
  100.0 * sum(CASE WHEN r.loan_status = 'Approved' THEN 1 ELSE 0 END) / count(*) AS approval_rate
FROM sel s JOIN rw r ON {SELECTION_PREDICATE} GROUP BY 1, 2"""

TOP_APPROVED_THIN_FILES = _with(*_DASH) + f""",
rw AS (
  SELECT * FROM P JOIN R USING (borrower_id) JOIN A USING (borrower_id)
  WHERE borrower_type = 'Thin File' AND loan_status = 'Approved'
)
SELECT * FROM (
  SELECT s.selection_id, row_number() OVER (PARTITION BY s.selection_id
      ORDER BY r.risk_probability ASC NULLS FIRST, r.borrower_id, r.application_id)::INTEGER AS rank,
    r.borrower_id, r.application_id, r.employment_type, r.location, r.risk_probability, r.risk_category,
    r.approved_loan_amount
  FROM sel s JOIN rw r ON {SELECTION_PREDICATE}
) WHERE rank <= 50"""

EARLY_DEFAULTS_FILTERED = _with(*_DASH) + f""",
rw AS ({_EARLY_ROWS})
SELECT * FROM (
  SELECT s.selection_id, row_number() OVER (PARTITION BY s.selection_id
      ORDER BY r.months_to_default, r.borrower_id, r.application_id)::INTEGER AS rank,
    r.borrower_id, r.application_id, r.borrower_type, r.risk_category, r.approved_loan_amount, r.months_to_default
  FROM sel s JOIN rw r ON {SELECTION_PREDICATE}
) WHERE rank <= 50"""

STREAM_APPLICATIONS_INGEST = BUILD_LOAN_APPLICATIONS
STREAM_RISK_SCORE_UPSERTS = BUILD_RISK_ASSESSMENT
STREAM_OUTCOME_UPSERTS = BUILD_LOAN_PERFORMANCE

STREAM_DAILY_APPLICATION_COUNTS = f"""
WITH first_arrival AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY ingested_at) AS rn FROM applications
  ) WHERE rn = 1
),
instants AS (
  SELECT ingested_at, max(submitted_at) OVER (ORDER BY ingested_at
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM (SELECT ingested_at, max(submitted_at) AS submitted_at FROM first_arrival GROUP BY 1)
),
judged AS (
  SELECT f.*, coalesce(f.submitted_at < i.prior_max - INTERVAL 2 DAY, false) AS late
  FROM first_arrival f JOIN instants i USING (ingested_at)
)
SELECT (submitted_at AT TIME ZONE 'UTC')::DATE AS day, {_status_sql("loan_status")} AS loan_status,
  count(*) FILTER (WHERE NOT late)::BIGINT AS on_time_count, count(*) FILTER (WHERE late)::BIGINT AS late_count
FROM judged GROUP BY 1, 2"""

SCORES_AT_DECISION = f"""
SELECT a.application_id, a.borrower_id, {_status_sql("a.loan_status")} AS loan_status, a.submitted_at, s.scored_at,
  s.model_version, s.risk_probability,
  CASE WHEN s.scored_at IS NOT NULL THEN {tier_sql("s.risk_probability")} END AS risk_category
FROM (SELECT DISTINCT ON (application_id) * FROM applications) a
ASOF LEFT JOIN (SELECT DISTINCT * FROM risk_scores) s ON a.borrower_id = s.borrower_id AND a.submitted_at >= s.scored_at"""

SCORE_DRIFT_BY_SEGMENT = _with(*_BASE) + """,
issued AS (
  SELECT borrower_type, date_trunc('month', assessment_date)::DATE AS month,
    least(floor(risk_probability * 10), 9)::INT AS bin
  FROM (SELECT DISTINCT * FROM risk_scores) JOIN P USING (borrower_id)
  WHERE risk_probability IS NOT NULL AND NOT isnan(risk_probability)
),
months AS (SELECT borrower_type, month, count(*)::BIGINT AS n FROM issued GROUP BY ALL),
shares AS (
  SELECT m.borrower_type, m.month, n, b.bin, greatest(count(i.bin) / n, 0.0001) AS share
  FROM months m CROSS JOIN (SELECT unnest(range(10)) AS bin) b
  LEFT JOIN issued i ON i.borrower_type = m.borrower_type AND i.month = m.month AND i.bin = b.bin
  GROUP BY m.borrower_type, m.month, n, b.bin
)
SELECT s.borrower_type, s.month, s.n AS score_count, coalesce(max(q.n), 0) AS previous_score_count,
  sum((s.share - q.share) * ln(s.share / q.share)) AS psi
FROM shares s LEFT JOIN shares q
  ON q.borrower_type = s.borrower_type AND q.bin = s.bin AND q.month + INTERVAL 1 MONTH = s.month
GROUP BY s.borrower_type, s.month, s.n"""

_REFERRING = {"dim_alternative_data": "AD", "dim_traditional_data": "TD", "dim_risk_assessment": "R",
              "dim_loan_performance": "L", "fact_loan_applications": "A"}
WAREHOUSE_REFERENCE_CHECK = _with(*_BASE_F) + "\n" + " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*)::BIGINT AS row_count, "
    f"count(*) FILTER (WHERE P.borrower_id IS NULL)::BIGINT AS orphan_rows, "
    f"count(DISTINCT t.borrower_id) FILTER (WHERE P.borrower_id IS NULL)::BIGINT AS orphan_borrowers, "
    f"(SELECT count(*) FROM P WHERE borrower_id NOT IN (SELECT borrower_id FROM {t} WHERE borrower_id IS NOT NULL))::BIGINT "
    f"AS uncovered_profiles FROM {t} t LEFT JOIN P USING (borrower_id)"
    for name, t in _REFERRING.items()
)

_SIGNAL_ROWS = " UNION ALL ".join(
    f"SELECT borrower_type, '{f}' AS feature, {i} AS position, {f}::DOUBLE AS x, L.is_default::DOUBLE AS y "
    f"FROM features JOIN L USING (borrower_id) WHERE borrower_type = '{segment}'"
    for segment, listed in schemas.SEGMENT_FEATURES.items() for i, f in enumerate(listed)
)
SIGNAL_DEFAULT_CORRELATION = _with(*_BASE_F, f"signal_rows AS ({_SIGNAL_ROWS})") + """,
found AS (
  SELECT borrower_type, feature, position, count(x)::BIGINT AS pair_count,
    CASE WHEN min(x) < max(x) AND min(y) FILTER (WHERE x IS NOT NULL) < max(y) FILTER (WHERE x IS NOT NULL)
      THEN corr(y, x) END AS correlation
  FROM signal_rows GROUP BY ALL
)
SELECT borrower_type, feature, pair_count, correlation, row_number() OVER (
    PARTITION BY borrower_type ORDER BY round(abs(correlation), 12) DESC NULLS LAST, position)::INT AS rank
FROM found"""

_PANEL_SQL = {
    "portfolio_kpis": PORTFOLIO_KPIS, "borrower_distribution": BORROWER_DISTRIBUTION,
    "default_rate_by_type_filtered": DEFAULT_RATE_BY_TYPE_FILTERED, "default_rate_matrix": DEFAULT_RATE_MATRIX,
    "approval_rate_by_employment": APPROVAL_RATE_BY_EMPLOYMENT, "top_approved_thin_files": TOP_APPROVED_THIN_FILES,
    "early_defaults_filtered": EARLY_DEFAULTS_FILTERED,
}
REFRESH_DASHBOARD = " UNION ALL ".join(
    f"SELECT s.selection_id, '{name}' AS panel, count(p.selection_id)::BIGINT AS row_count "
    f"FROM (SELECT DISTINCT selection_id FROM filter_selections) s LEFT JOIN ({sql}) p USING (selection_id) GROUP BY 1"
    for name, sql in _PANEL_SQL.items()
)

_KNOWN = {"borrowers": "updated_at", "applications": "ingested_at", "risk_scores": "scored_at", "loan_outcomes": "reported_at"}


def _month_end_sql(month: int) -> str:
    """The loan book from the records that arrived before the end of a month of 2025."""
    known = ",\n".join(
        f"{name} AS (SELECT * FROM main.{name} WHERE {at} < TIMESTAMPTZ '2025-01-01 00:00:00+00' + INTERVAL {month} MONTH)" for name, at in _KNOWN.items())
    return "(" + _with(known, *_BASE) + f"""
SELECT last_day(DATE '2025-{month:02}-01') AS month_end, borrower_type, coalesce(risk_category, 'Unscored') AS risk_category,
  count(*)::BIGINT AS loans, coalesce(sum(approved_loan_amount), 0) AS funded_amount,
  count(*) FILTER (WHERE is_default = 1)::BIGINT AS known_defaults,
  100.0 * count(*) FILTER (WHERE is_default = 1) / count(*) AS default_rate_pct
FROM A JOIN P USING (borrower_id) LEFT JOIN R USING (borrower_id) LEFT JOIN L USING (borrower_id)
WHERE loan_status = 'Approved' GROUP BY ALL)"""


MONTH_END_PORTFOLIO = " UNION ALL ".join(_month_end_sql(month) for month in range(1, 13))

_DECIDED = f"decided AS ({SCORES_AT_DECISION})"
EXPECTED_LOSS_REPORT = _with(*_BASE, _DECIDED) + """,
loans AS (
  SELECT borrower_type, approved_loan_amount AS amount, is_default IS NOT DISTINCT FROM 1 AS lost,
    CASE WHEN NOT isnan(risk_probability) THEN risk_probability END AS p,
    CASE WHEN NOT isnan(risk_probability) THEN risk_category ELSE 'Unscored' END AS risk_category
  FROM decided JOIN (SELECT application_id, approved_loan_amount FROM A) USING (application_id) JOIN P USING (borrower_id) JOIN L USING (borrower_id)
  WHERE loan_status = 'Approved' AND NOT isnan(approved_loan_amount)
)
SELECT borrower_type, risk_category, count(*)::BIGINT AS loans, sum(amount) AS funded_amount, sum(amount * p) AS expected_loss,
  coalesce(sum(amount) FILTER (WHERE lost), 0) AS realised_loss,
  100 * coalesce(sum(amount) FILTER (WHERE lost), 0) / NULLIF(sum(amount) FILTER (WHERE NOT lost), 0) AS break_even_rate_pct
FROM loans GROUP BY ALL"""

APPROVAL_GAP_AT_EQUAL_RISK = _with(*_BASE, _DECIDED) + """,
requests AS (
  SELECT least(floor(risk_probability * 10), 9)::INT AS bin, borrower_type = 'Thin File' AS thin, loan_status = 'Approved' AS ok
  FROM decided JOIN P USING (borrower_id) WHERE loan_status IS NOT NULL AND NOT isnan(risk_probability)
),
rates AS (
  SELECT bin, count(*) FILTER (WHERE thin)::BIGINT AS thin_applications, count(*) FILTER (WHERE NOT thin)::BIGINT AS traditional_applications,
    100 * avg(ok::INT) FILTER (WHERE thin) AS thin_rate_pct, 100 * avg(ok::INT) FILTER (WHERE NOT thin) AS traditional_rate_pct
  FROM (SELECT * FROM requests UNION ALL SELECT -1, thin, ok FROM requests) GROUP BY bin
)
SELECT *, thin_rate_pct - traditional_rate_pct AS gap_pct FROM rates WHERE bin >= 0
UNION ALL
SELECT -1, coalesce(max(r.thin_applications), 0), coalesce(max(r.traditional_applications), 0), max(r.thin_rate_pct), max(r.traditional_rate_pct),
  (SELECT sum((thin_rate_pct - traditional_rate_pct) * thin_applications)
     / NULLIF(sum(thin_applications) FILTER (WHERE thin_rate_pct IS NOT NULL AND traditional_rate_pct IS NOT NULL), 0) FROM rates WHERE bin >= 0)
FROM rates r WHERE bin = -1"""
