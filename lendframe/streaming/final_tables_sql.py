"""DuckDB batch reference queries for each streaming job's expected output after all input is processed."""

from lendframe.plans.features_sql import BUREAU_FEATURES
from lendframe.plans.scoring_sql import (
    ACCEPTED_REQUESTS,
    LATEST_VERSION,
    build_scoring_ctes,
)
from lendframe.plans.shared_sql import (
    LATEST_CREDIT_PULLS,
    DISTINCT_REPAYMENTS,
    VERSIONS,
)

REPAYMENT_COUNTERS = f"""
SELECT loan_id, count(*) AS postings, count(*) FILTER (is_late) AS late_count,
       count(*) FILTER (is_partial) AS partial_count,
       count(*) FILTER (amount_paid = 0 AND payment_date IS NULL) AS missed_count, max(days_past_due) AS max_dpd,
       sum(amount_paid)::DECIMAL(20, 2) AS total_paid, max(payment_date) AS last_payment_date,
       late_count / postings AS late_ratio, coalesce(max_dpd >= 90, false) AS ever_90_plus_dpd
FROM {DISTINCT_REPAYMENTS} GROUP BY loan_id
"""

MONTHLY_DELINQUENCY = f"""
SELECT date_trunc('month', due_date)::DATE AS due_month, coalesce(loan_type, 'Unknown') AS loan_type,
       count(*) AS postings, count(*) FILTER (is_late) AS late_count,
       count(*) FILTER (days_past_due // 30 = 1) AS dpd_30_59, count(*) FILTER (days_past_due // 30 = 2) AS dpd_60_89,
       count(*) FILTER (days_past_due >= 90) AS dpd_90_plus,
       sum(amount_due)::DECIMAL(20, 2) AS amount_due, sum(amount_paid)::DECIMAL(20, 2) AS amount_paid
FROM {DISTINCT_REPAYMENTS} LEFT JOIN loan_applications USING (loan_id) GROUP BY 1, 2
"""

LATE_STREAK_ALERTS = """
SELECT loan_id, installment_number, installment_number - 2 AS first_installment
FROM (SELECT DISTINCT loan_id, installment_number FROM repayment_history WHERE is_late)
QUALIFY lag(installment_number, 2) OVER (PARTITION BY loan_id ORDER BY installment_number) = first_installment
"""

# Assumes no posting arrives after its month is published, e.g. when all files are read in one batch.
CLOSED_MONTH_LATENESS = f"""
SELECT loan_id, due_month, count(*) FILTER (in_time) AS postings, count(*) FILTER (in_time AND is_late) AS late_count,
       max(days_past_due) FILTER (in_time) AS max_dpd, count(*) FILTER (NOT in_time) AS too_late_postings
FROM (
    SELECT *, date_trunc('month', due_date)::DATE AS due_month, due_month + INTERVAL 4 MONTH AS deadline,
           coalesce(created_at < deadline, true) AS in_time
    FROM {DISTINCT_REPAYMENTS}
) WHERE deadline <= (
    SELECT max(due_date) FROM repayment_history
    WHERE due_date <= (SELECT least(max(created_at) FILTER (created_at < now())::DATE, today()) FROM repayment_history)
) GROUP BY 1, 2
"""

LATEST_BUREAU = f"""
SELECT p.customer_id, credit_id, bureau_pull_date, p.credit_score, credit_score_tier, delinquency_severity_score
FROM {LATEST_CREDIT_PULLS} p JOIN ({BUREAU_FEATURES}) USING (credit_id)
"""

DAILY_RISK_MIX = """
SELECT model_version, scored_at::DATE AS score_date, count(*) AS scores, count(*) - count(p) AS unusable,
       count(*) FILTER (p < 0.2) AS low_risk, count(*) FILTER (p >= 0.2 AND p < 0.5) AS medium_risk,
       count(*) FILTER (p >= 0.5) AS high_risk, avg(p) AS mean_probability
FROM (
    SELECT DISTINCT *, if(NOT isnan(probability) AND probability BETWEEN 0 AND 1, probability, NULL) AS p
    FROM model_scores
) GROUP BY 1, 2
"""

REQUEST_RESPONSES = f"""{build_scoring_ctes(ACCEPTED_REQUESTS, LATEST_VERSION)}
SELECT DISTINCT request_id, received_at, if(p IS NULL, 'rejected', 'scored') AS status, model_version, p AS probability,
       category AS risk_category, emi
FROM api_requests LEFT JOIN scores ON request_id = form_id
"""

_ACTIVATED_VERSIONS = f"FROM {VERSIONS} WHERE model_version IN ('v7', 'v10', 'v12')"

RESPONSES_WITH_ROLLBACKS = f"""{build_scoring_ctes(ACCEPTED_REQUESTS, _ACTIVATED_VERSIONS)}
SELECT request_id, received_at, if(p IS NULL, 'rejected', 'scored') AS status, serving AS model_version, v.threshold,
       p AS probability, category AS risk_category
FROM (
    SELECT DISTINCT request_id, received_at,
           CASE WHEN received_at < '2025-10-21' OR received_at >= '2025-12-01' THEN 'v12'
                WHEN received_at < '2025-11-15' THEN 'v7' ELSE 'v10' END AS serving
    FROM api_requests
) JOIN versions v ON v.model_version = serving LEFT JOIN scores s ON request_id = form_id AND s.model_version = serving
"""
