"""DuckDB SQL queries that define the expected output of the ``portfolio`` jobs."""

from lendframe.plans.shared_sql import (
    LATEST_CREDIT_PULLS,
    DISTINCT_REPAYMENTS,
    RANKED_PAYMENTS,
    RATE_TIER,
)

RISK_BY_SEGMENT = f"""
SELECT coalesce(loan_type, 'Unknown') AS loan_type, {RATE_TIER} AS rate_tier, count(*) AS loans,
       count(DISTINCT customer_id) AS borrowers, count(is_default) AS labelled_loans,
       avg(is_default::INT) AS default_rate, sum(loan_amount)::DECIMAL(22, 2) AS exposure, avg(dti_ratio) AS mean_dti,
       avg(late_ratio) AS mean_late_ratio
FROM loan_applications SEMI JOIN customers USING (customer_id)
LEFT JOIN (SELECT loan_id, avg(if(is_late, 1, 0)) AS late_ratio FROM {DISTINCT_REPAYMENTS} GROUP BY loan_id) USING (loan_id)
GROUP BY 1, 2
"""

WORSENING_LOANS = f"""
SELECT loan_id, customer_id, coalesce(l.loan_type, 'Unknown') AS loan_type,
       row_number() OVER (PARTITION BY coalesce(l.loan_type, 'Unknown') ORDER BY dpd_trend DESC, loan_id)::INT
           AS watch_rank,
       dpd_trend, late_count_last_3, outstanding_balance,
       loan_id IN (SELECT loan_id FROM repayment_history WHERE days_past_due >= 60) AS ever_60_plus_dpd
FROM loan_applications l JOIN (
    SELECT loan_id,
           round(avg(days_past_due) FILTER (nth <= 3) - avg(days_past_due) FILTER (nth IN (4, 5, 6)), 2) AS dpd_trend,
           count(*) FILTER (is_late AND nth <= 3) AS late_count_last_3,
           first(outstanding_balance ORDER BY nth) AS outstanding_balance
    FROM {RANKED_PAYMENTS} GROUP BY loan_id
) USING (loan_id)
WHERE status = 'Active' AND dpd_trend > 0 QUALIFY watch_rank <= 100
"""

INSTALLMENT_SCHEDULE = """
SELECT loan_id, i::INT AS installment_number, (application_date + to_months(i::INT))::DATE AS due_date,
       emi_amount AS amount_due, greatest(emi_amount * (loan_term_months - i), 0)::DECIMAL(14, 2) AS remaining_due,
       EXISTS (FROM repayment_history p WHERE p.loan_id = l.loan_id AND p.installment_number = i) AS is_posted
FROM (
    SELECT *, unnest(range(1, loan_term_months + 1)) AS i FROM loan_applications
    WHERE status IN ('Disbursed', 'Active', 'Closed', 'Written-Off') AND loan_term_months BETWEEN 3 AND 360
      AND emi_amount IS NOT NULL
) l
"""

_SCORABLE_LOANS = f"""
loan_applications JOIN customers USING (customer_id) JOIN {LATEST_CREDIT_PULLS} USING (customer_id)
WHERE dti_ratio IS NOT NULL AND credit_score IS NOT NULL
"""

LOGISTIC_SCORECARD = f"""
WITH scored AS (
    SELECT loan_id,
           -1 - (credit_score - 600) / 150 + 0.8 * (dti_ratio::DOUBLE - 0.3) / 0.15
           - 0.5 * (ln(annual_income) - 13) / 1.5 - 0.15 * (age::DOUBLE - 35) / 12
           + 0.5 * CASE WHEN employment_type = 'Unemployed' THEN 2 WHEN employment_type = 'Freelance' THEN 0.8
                        WHEN years_employed < 1 THEN 0.5 ELSE 0 END
           + 0.35 * CASE loan_type WHEN 'Personal' THEN 0.5 WHEN 'Credit Card' THEN 0.4 WHEN 'Business' THEN 0.3
                                   WHEN 'Home' THEN -0.3 ELSE 0 END
           + 0.45 * greatest(0, least(1.5, 0.12 * overdue_30_count + 0.25 * overdue_90_count)) AS z,
           1 / (1 + exp(-z)) AS raw_probability
    FROM {_SCORABLE_LOANS} AND annual_income > 0 AND age + overdue_30_count + overdue_90_count IS NOT NULL
)
SELECT loan_id, raw_probability, 1 / (1 + exp(-(z + ln(0.17 / 0.83) - ln(m / (1 - m))))) AS probability,
       CASE WHEN probability < 0.08 THEN 'A' WHEN probability < 0.15 THEN 'B' WHEN probability < 0.25 THEN 'C'
            WHEN probability < 0.40 THEN 'D' WHEN probability < 0.55 THEN 'E' ELSE 'F' END AS grade
FROM (SELECT *, avg(raw_probability) OVER () AS m FROM scored)
"""

LINEAR_SCORECARD = f"""
SELECT loan_id,
       round(greatest(0.02, least(0.85,
           0.35 * (900 - credit_score::DOUBLE) / 600 + 0.20 * greatest(0, least(1, dti_ratio))
           + CASE WHEN employment_type = 'Unemployed' THEN 0.15 WHEN employment_type = 'Freelance' THEN 0.08
                  WHEN years_employed < 1 THEN 0.06 ELSE 0.02 END
           + CASE loan_type WHEN 'Personal' THEN 0.08 WHEN 'Credit Card' THEN 0.07 WHEN 'Business' THEN 0.06
                            WHEN 'Home' THEN 0.02 ELSE 0.04 END)), 6) AS probability,
       CASE WHEN probability < 0.10 THEN 'A' WHEN probability < 0.20 THEN 'B' WHEN probability < 0.35 THEN 'C'
            WHEN probability < 0.50 THEN 'D' WHEN probability < 0.65 THEN 'E' ELSE 'F' END AS grade,
       grade = risk_grade AS agrees
FROM {_SCORABLE_LOANS}
"""

DEFAULT_LABELS = """
SELECT loan_id, is_default, derived_default, default_date, early_warning, warning_date,
       derived_default = is_default AS agrees
FROM loan_applications LEFT JOIN (
    SELECT loan_id, min(due_date + 90) FILTER (days_past_due >= 90 AND due_date + 90 <= '2025-12-31') AS default_date,
           min(due_date + 60) FILTER (days_past_due >= 60 AND due_date + 60 <= '2025-12-31') AS warning_date,
           default_date IS NOT NULL AS derived_default, warning_date IS NOT NULL AS early_warning
    FROM repayment_history WHERE due_date <= '2025-12-31' AND days_past_due IS NOT NULL GROUP BY 1
) USING (loan_id)
"""

EXPECTED_LOSSES = """
SELECT loan_id, coalesce(loan_type, 'Unknown') AS loan_type, probability, if(owed < 0, 0, owed) AS exposure,
       probability * 0.67 * exposure AS expected_loss
FROM (
    SELECT *,
           (SELECT probability FROM model_scores s
            WHERE s.loan_id = l.loan_id AND model_version = 'v12' AND NOT isnan(probability)
                  AND probability BETWEEN 0 AND 1
            ORDER BY score_id DESC LIMIT 1) AS probability,
           coalesce((SELECT outstanding_balance FROM repayment_history r
                     WHERE r.loan_id = l.loan_id AND payment_date IS NOT NULL AND outstanding_balance IS NOT NULL
                     ORDER BY installment_number DESC, repayment_id DESC LIMIT 1), loan_amount) AS owed
    FROM loan_applications l WHERE status IN ('Active', 'Disbursed')
)
"""
