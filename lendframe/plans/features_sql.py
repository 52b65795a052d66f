"""DuckDB SQL equivalents of the jobs in ``features``."""

from lendframe.operators.feature_tables import APPLICATION_FEATURES, FULL_FEATURES
from lendframe.plans.shared_sql import (
    LATEST_CREDIT_PULLS,
    DISTINCT_REPAYMENTS,
    DISTINCT_CREDIT_PULLS,
    RANKED_PAYMENTS,
    RATE_TIER,
    rounded_quotient_sql,
    union_all,
)

DEMOGRAPHIC_FEATURES = """
SELECT customer_id, age,
       CASE WHEN age IS NULL OR age < 18 OR age > 60 THEN 'Senior' WHEN age <= 25 THEN 'Young'
            WHEN age <= 35 THEN 'Early_Career' WHEN age <= 50 THEN 'Mid_Career' ELSE 'Pre_Retirement' END AS age_group,
       gender, marital_status, dependents, education, employment_type,
       income AS annual_income, income / 12 AS monthly_income, ln(if(income < 1, 1, income)) AS log_annual_income,
       if(age > 0, years_employed::DOUBLE / age, 0) AS employment_stability_ratio,
       income / if(dependents > 0, dependents, 1) AS income_per_dependent,
       city_tier, phone_verified, email_verified,
       if(phone_verified, 1, 0) + if(email_verified, 1, 0) AS verification_score
FROM (SELECT *, annual_income::DOUBLE AS income FROM customers)
"""

BUREAU_FEATURES = f"""
SELECT credit_id, customer_id, credit_score,
       CASE WHEN credit_score IS NULL OR credit_score < 550 THEN 'Very_Poor' WHEN credit_score < 650 THEN 'Poor'
            WHEN credit_score < 700 THEN 'Fair' WHEN credit_score < 750 THEN 'Good'
            ELSE 'Excellent' END AS credit_score_tier,
       total_accounts, active_accounts, closed_accounts,
       if(total_accounts > 0, active_accounts / total_accounts, 0) AS active_account_ratio,
       overdue_30_count, overdue_60_count, overdue_90_count,
       overdue_30_count + 3 * overdue_60_count + 10 * overdue_90_count AS delinquency_severity_score,
       if(overdue_90_count > 0, 1, 0) AS has_serious_delinquency,
       if(granted IS NULL, 0, if(current_balance > granted, 1, current_balance::DOUBLE / granted))
           AS credit_utilization,
       CASE WHEN current_balance <= 0.3 * granted THEN 'Low' WHEN current_balance <= 0.6 * granted THEN 'Moderate'
            WHEN current_balance <= 0.8 * granted THEN 'High' ELSE 'Critical' END AS utilization_bucket,
       enquiries_last_6m, enquiries_last_12m,
       if(enquiries_last_12m > 0, enquiries_last_6m / enquiries_last_12m, 0) AS enquiry_velocity,
       credit_history_length_months, if(credit_history_length_months < 12, 1, 0) AS is_thin_file
FROM (SELECT *, if(total_credit_limit > 0, total_credit_limit, NULL) AS granted FROM {DISTINCT_CREDIT_PULLS})
"""

LOAN_FEATURES = f"""
SELECT loan_id, customer_id, amount AS loan_amount, loan_term_months, interest_rate::DOUBLE AS interest_rate,
       emi_amount::DOUBLE AS emi_amount, loan_type, is_secured, collateral_value::DOUBLE AS collateral_value,
       dti_ratio::DOUBLE AS dti_ratio, ltv_ratio::DOUBLE AS ltv_ratio, is_default,
       ln(if(amount < 1, 1, amount)) AS log_loan_amount,
       CASE WHEN loan_term_months <= 12 THEN 'Short' WHEN loan_term_months <= 60 THEN 'Medium'
            WHEN loan_term_months <= 120 THEN 'Long' ELSE 'Very_Long' END AS term_bucket,
       {RATE_TIER} AS rate_tier,
       if(is_secured AND collateral_value > 0, amount / collateral_value, NULL) AS effective_ltv,
       emi_amount / (income / 12) AS emi_to_income_ratio, amount / income AS loan_to_income_ratio,
       interest AS total_interest_payable, if(amount > 0, interest / amount, 0) AS interest_to_principal_ratio
FROM (
    SELECT l.*, loan_amount::DOUBLE AS amount, if(annual_income > 0, annual_income::DOUBLE, NULL) AS income,
           (emi_amount::DECIMAL(20, 2) * loan_term_months - loan_amount)::DOUBLE AS interest
    FROM loan_applications l JOIN customers USING (customer_id)
)
"""

REPAYMENT_FEATURES = f"""
SELECT loan_id, customer_id, count(*) AS total_installments_due,
       count(*) FILTER (amount_paid > 0) AS installments_paid,
       count(*) FILTER (is_late) AS late_payment_count,
       count(*) FILTER (is_partial) AS partial_payment_count,
       count(*) FILTER (amount_paid = 0 AND payment_date IS NULL) AS missed_payment_count,
       {rounded_quotient_sql("late_payment_count", "count(*)", 4)} AS late_payment_ratio,
       {rounded_quotient_sql("partial_payment_count", "count(*)", 4)} AS partial_payment_ratio,
       {rounded_quotient_sql("sum(days_past_due)", "count(days_past_due)", 2)} AS avg_dpd,
       max(days_past_due) AS max_dpd,
       round(stddev_samp(days_past_due)::DECIMAL(30, 11), 2)::DOUBLE AS std_dpd,
       if(max_dpd >= 90, 1, 0) AS ever_90_plus_dpd, if(max_dpd >= 60, 1, 0) AS ever_60_plus_dpd,
       {rounded_quotient_sql("sum(amount_paid)", "count(amount_paid)", 2)}::DECIMAL(10, 2) AS avg_payment_amount,
       sum(amount_paid)::DECIMAL(20, 2) AS total_amount_paid,
       round(avg(if(amount_due > 0, amount_paid::DOUBLE / amount_due, 1))::DECIMAL(30, 13), 4)::DOUBLE
           AS avg_payment_to_due_ratio,
       max(payment_date) AS last_payment_date,
       min(due_date) FILTER (is_late) AS first_late_date, max(due_date) FILTER (is_late) AS last_late_date,
       count(*) FILTER (payment_method = 'Auto-Debit') AS auto_debit_count,
       {rounded_quotient_sql("auto_debit_count", "count(*)", 4)} AS auto_debit_ratio
FROM {DISTINCT_REPAYMENTS} GROUP BY loan_id, customer_id
"""

LATE_PAYMENT_STREAKS = """
SELECT loan_id, min(installment_number) AS first_installment, max(installment_number) AS last_installment,
       last_installment - first_installment + 1 AS streak_length,
       min(due_date) AS first_due_date, max(days_past_due) AS max_dpd,
       row_number() OVER (PARTITION BY loan_id ORDER BY streak_length DESC, first_installment) = 1 AS is_longest
FROM (
    SELECT *, installment_number - dense_rank() OVER (PARTITION BY loan_id ORDER BY installment_number) AS run
    FROM repayment_history WHERE is_late
) GROUP BY loan_id, run
"""

_RECENT_SPANS = ", ".join(
    f"""{rounded_quotient_sql(f"sum(days_past_due) FILTER (nth <= {n})", f"count(days_past_due) FILTER (nth <= {n})", 2)}
            AS avg_dpd_last_{n},
        count(*) FILTER (is_late AND nth <= {n}) AS late_count_last_{n}"""
    for n in (3, 6, 12)
)

RECENT_REPAYMENT_FEATURES = f"""
SELECT loan_id, customer_id, {_RECENT_SPANS},
       round(avg(days_past_due) FILTER (nth <= 3) - avg(days_past_due) FILTER (nth IN (4, 5, 6)), 2) AS dpd_trend_3v6,
       max(streak_length)::BIGINT AS max_consecutive_late_payments
FROM {RANKED_PAYMENTS}
LEFT JOIN (SELECT loan_id, streak_length FROM ({LATE_PAYMENT_STREAKS}) WHERE is_longest) USING (loan_id)
GROUP BY loan_id, customer_id
"""

CUSTOMER_LOAN_FEATURES = f"""
SELECT customer_id, count(loan_id) AS total_loans, count(*) FILTER (is_default) AS past_defaults,
       {rounded_quotient_sql("past_defaults", "total_loans", 4)} AS historical_default_rate,
       sum(loan_amount)::DECIMAL(22, 2) AS total_loan_exposure,
       total_loan_exposure::DOUBLE / max(annual_income) FILTER (annual_income > 0) AS total_exposure_to_income,
       {rounded_quotient_sql("sum(loan_amount)", "count(loan_amount)", 2)}::DECIMAL(12, 2) AS avg_loan_amount,
       count(DISTINCT loan_type) AS loan_type_diversity,
       date_sub('month', min(application_date), DATE '2025-12-31')::INT AS months_since_first_loan,
       months_since_first_loan % 12 AS months_past_full_years,
       count(*) FILTER (application_date >= DATE '2024-12-31') AS loans_last_12_months
FROM customers LEFT JOIN loan_applications USING (customer_id) GROUP BY customer_id
"""

CUSTOMER_LATEST_CREDIT = f"""
SELECT customer_id, age, gender, marital_status, dependents, education, employment_type, years_employed, annual_income,
       {rounded_quotient_sql("annual_income", "12", 2)}::DECIMAL(12, 2) AS monthly_income,
       city_tier, state, phone_verified, email_verified, c.created_at, updated_at,
       credit_id, credit_score, total_accounts, active_accounts, overdue_30_count, overdue_60_count, overdue_90_count,
       CASE WHEN credit_id IS NULL THEN NULL WHEN coalesce(total_credit_limit, 0) <= 0 THEN 0
            WHEN current_balance > total_credit_limit THEN 1
            ELSE {rounded_quotient_sql("current_balance", "total_credit_limit", 4)} END AS credit_utilization,
       enquiries_last_6m, credit_history_length_months
FROM customers c LEFT JOIN {LATEST_CREDIT_PULLS} USING (customer_id)
"""

LOAN_CUSTOMER_CONTEXT = f"""
SELECT l.*, age, gender, education, employment_type, annual_income, monthly_income, city_tier,
       credit_score, credit_utilization, overdue_90_count
FROM loan_applications l JOIN ({CUSTOMER_LATEST_CREDIT}) USING (customer_id)
"""

BORROWER_STATE_AT_APPLICATION = f"""
WITH days AS (SELECT DISTINCT customer_id, application_date FROM loan_applications),
pull AS (
    SELECT d.*, credit_id, credit_score
    FROM days d JOIN credit_history p ON p.customer_id = d.customer_id AND bureau_pull_date <= application_date
    QUALIFY row_number() OVER (
        PARTITION BY d.customer_id, application_date ORDER BY bureau_pull_date DESC, credit_id DESC) = 1
), earlier AS (
    SELECT d.customer_id, d.application_date, count(loan_id) AS prior_loans,
           coalesce(sum(loan_amount), 0)::DECIMAL(22, 2) AS prior_exposure,
           count(DISTINCT loan_type) AS prior_loan_types,
           count(*) FILTER (e.application_date >= d.application_date - INTERVAL 12 MONTH) AS loans_last_12_months
    FROM days d LEFT JOIN loan_applications e
        ON e.customer_id = d.customer_id AND e.application_date < d.application_date
    GROUP BY 1, 2
), late AS (
    SELECT d.customer_id, application_date, count(repayment_id) AS prior_late_payments
    FROM days d LEFT JOIN (FROM {DISTINCT_REPAYMENTS} WHERE is_late) p
        ON p.customer_id = d.customer_id AND payment_date < application_date
    GROUP BY 1, 2
)
SELECT loan_id, credit_id, credit_score, prior_loans, prior_exposure, prior_loan_types, loans_last_12_months,
       prior_late_payments
FROM loan_applications JOIN earlier USING (customer_id, application_date)
JOIN late USING (customer_id, application_date) LEFT JOIN pull USING (customer_id, application_date)
"""

_LOANS_WITH_BORROWER = f"""
({LOAN_FEATURES}) JOIN ({DEMOGRAPHIC_FEATURES}) USING (customer_id) JOIN ({CUSTOMER_LOAN_FEATURES}) USING (customer_id)
LEFT JOIN (FROM ({BUREAU_FEATURES}) WHERE credit_id IN (SELECT credit_id FROM {LATEST_CREDIT_PULLS})) USING (customer_id)
"""

APPLICATION_FEATURE_TABLE = f"SELECT is_default, loan_id, {', '.join(APPLICATION_FEATURES)} FROM {_LOANS_WITH_BORROWER}"

FULL_FEATURE_TABLE = f"""
SELECT is_default, loan_id, {", ".join(FULL_FEATURES)} FROM {_LOANS_WITH_BORROWER}
LEFT JOIN ({REPAYMENT_FEATURES}) USING (loan_id, customer_id)
LEFT JOIN ({RECENT_REPAYMENT_FEATURES}) USING (loan_id, customer_id)
"""

_NULLS_PER_FEATURE = union_all(
    [
        f"SELECT '{name}' AS column_name, count(*) FILTER ({name} IS NULL) AS null_count FROM features"
        for name in ("is_default", *APPLICATION_FEATURES)
    ]
)

FEATURE_TABLE_SUMMARY = f"""
WITH features AS MATERIALIZED ({APPLICATION_FEATURE_TABLE}), nulls AS ({_NULLS_PER_FEATURE})
SELECT 45 AS feature_count, count(*) AS row_count, avg(is_default::INT) AS default_rate,
       (SELECT sum(null_count) FROM nulls) / greatest(47 * count(*), 1) AS null_cell_share,
       (SELECT coalesce(list(n ORDER BY null_count DESC, column_name)[:5], []) FROM nulls n WHERE null_count > 0)
           AS most_missing
FROM features
"""
