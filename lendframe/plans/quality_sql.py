"""DuckDB reference queries for the jobs in ``quality``."""

from lendframe.plans.shared_sql import LATEST_CREDIT_PULLS, union_all

PRIMARY_KEYS = {
    "customers": "customer_id",
    "credit_history": "credit_id",
    "loan_applications": "loan_id",
    "repayment_history": "repayment_id",
}

# (column, rule, condition) tuples per table. The condition is appended to the column name to match violations.
VIOLATION_CONDITIONS = {
    "customers": [
        ("age", "required", "IS NULL"),
        ("annual_income", "required", "IS NULL"),
        ("age", "range", "NOT BETWEEN 18 AND 80"),
        ("dependents", "range", "NOT BETWEEN 0 AND 10"),
        ("city_tier", "range", "NOT BETWEEN 1 AND 3"),
        ("gender", "list", "NOT IN ('Male', 'Female', 'Other')"),
        (
            "marital_status",
            "list",
            "NOT IN ('Single', 'Married', 'Divorced', 'Widowed')",
        ),
        (
            "education",
            "list",
            "NOT IN ('High School', 'Bachelor', 'Master', 'PhD', 'Other')",
        ),
        (
            "employment_type",
            "list",
            "NOT IN ('Salaried', 'Self-Employed', 'Business', 'Freelance', 'Unemployed')",
        ),
        ("state", "length", ".length() > 50"),
    ],
    "credit_history": [("credit_score", "range", "NOT BETWEEN 300 AND 900")],
    "loan_applications": [
        ("loan_amount", "required", "IS NULL"),
        ("loan_term_months", "required", "IS NULL"),
        ("interest_rate", "required", "IS NULL"),
        ("loan_amount", "range", "<= 0"),
        ("loan_term_months", "range", "NOT BETWEEN 3 AND 360"),
        ("interest_rate", "range", "NOT BETWEEN 1 AND 40"),
        (
            "loan_type",
            "list",
            "NOT IN ('Personal', 'Home', 'Auto', 'Education', 'Business', 'Credit Card', 'Gold')",
        ),
        (
            "status",
            "list",
            "NOT IN ('Pending', 'Approved', 'Rejected', 'Disbursed', 'Active', 'Closed', 'Written-Off')",
        ),
        ("risk_grade", "list", "NOT IN ('A', 'B', 'C', 'D', 'E', 'F')"),
        ("loan_purpose", "length", ".length() > 50"),
    ],
    "repayment_history": [
        ("amount_due", "required", "IS NULL"),
        (
            "payment_method",
            "list",
            "NOT IN ('Auto-Debit', 'UPI', 'NEFT', 'Cash', 'Cheque', 'Other')",
        ),
    ],
}


def has_violation_sql(table: str) -> str:
    """Build a SQL predicate for whether a row violates any of the table's rules. It never evaluates to null."""
    return f"coalesce({' OR '.join(f'{column} {condition}' for column, _, condition in VIOLATION_CONDITIONS[table])}, false)"


def _violations_sql(*tables: str) -> str:
    return union_all(
        [
            f"""SELECT DISTINCT '{table}' AS table_name, {PRIMARY_KEYS[table]} AS row_id, '{column}' AS column_name,
                                '{rule}' AS rule, {column}::VARCHAR AS bad_value
                FROM {table} WHERE {column} {condition}"""
            for table in tables
            for column, rule, condition in VIOLATION_CONDITIONS[table]
        ]
    )


BORROWER_RULE_VIOLATIONS = _violations_sql("customers", "credit_history")
LOAN_RULE_VIOLATIONS = _violations_sql("loan_applications", "repayment_history")

DUPLICATE_KEYS = union_all(
    [
        f"""SELECT '{table}' AS table_name, '{key_name}' AS key_name, {key_id} AS key_id, {key_detail} AS key_detail,
                   count(*) AS row_count, count(DISTINCT t) AS distinct_rows
            FROM {table} t WHERE {key_detail} IS NOT NULL GROUP BY 3, 4 HAVING count(*) > 1"""
        for table, key_name, key_id, key_detail in [
            *[(table, "primary", key, "''") for table, key in PRIMARY_KEYS.items()],
            (
                "repayment_history",
                "installment",
                "loan_id",
                "installment_number::VARCHAR",
            ),
            (
                "credit_history",
                "daily_pull",
                "customer_id",
                "bureau_pull_date::VARCHAR",
            ),
        ]
    ]
)

ORPHAN_ROWS = union_all(
    [
        *[
            f"""SELECT DISTINCT '{table}' AS table_name, {PRIMARY_KEYS[table]} AS row_id, 'unknown_customer' AS problem,
                                customer_id AS referenced_id
                FROM {table} ANTI JOIN customers USING (customer_id)"""
            for table in ("credit_history", "loan_applications", "repayment_history")
        ],
        """SELECT DISTINCT 'repayment_history', repayment_id, 'unknown_loan', loan_id
           FROM repayment_history ANTI JOIN loan_applications USING (loan_id)""",
        """SELECT DISTINCT 'repayment_history', repayment_id, 'customer_mismatch', p.customer_id
           FROM repayment_history p JOIN loan_applications l USING (loan_id) WHERE p.customer_id != l.customer_id""",
    ]
)

_NULL_COUNTS = union_all(
    [
        f"""SELECT '{table}' AS table_name, name AS column_name, (SELECT count(*) FROM {table}) AS row_count,
                   (SELECT count(*) FROM {table}) - value AS null_count
            FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM {table}) ON COLUMNS(*))"""
        for table in PRIMARY_KEYS
    ]
)

MISSING_VALUE_PROFILE = f"""
SELECT *, missing_rank <= 5 AND null_count > 0 AS in_top_five FROM (
    SELECT *, 100 * null_count / greatest(row_count, 1) AS null_pct,
           100 * avg(null_count) OVER (PARTITION BY table_name) / greatest(row_count, 1) AS table_null_pct,
           row_number() OVER (PARTITION BY table_name ORDER BY null_count DESC, column_name)::INT AS missing_rank
    FROM ({_NULL_COUNTS})
)
"""

CLASS_OVERLAP = f"""
SELECT CASE WHEN is_default THEN 'default' WHEN NOT is_default THEN 'non_default' ELSE 'unlabelled' END AS outcome,
       count(*) AS loans, count(*) / (SELECT count(*) FROM loan_applications) AS share,
       count(credit_score) AS score_count, avg(credit_score) AS score_mean, stddev_samp(credit_score) AS score_std,
       count(dti_ratio) AS dti_count, avg(dti_ratio) AS dti_mean, stddev_samp(dti_ratio) AS dti_std
FROM loan_applications LEFT JOIN {LATEST_CREDIT_PULLS} USING (customer_id) GROUP BY outcome
"""

PERCENTILE_POSITIONS = """
SELECT customer_id,
       if(annual_income IS NULL, NULL, row_number() OVER (ORDER BY annual_income NULLS LAST, customer_id) - 1)
           / count(annual_income) OVER () AS income_position,
       if(age IS NULL, NULL, row_number() OVER (ORDER BY age NULLS LAST, customer_id) - 1)
           / count(age) OVER () AS age_position
FROM customers
"""

PAYMENT_STATUS_AUDIT = """
FROM (
    SELECT DISTINCT repayment_id, loan_id, greatest(payment_date - due_date, 0)::INT AS expected_dpd,
           expected_dpd > 0 AS expected_late, amount_paid < 0.95 * amount_due AS expected_partial,
           if(days_past_due IS DISTINCT FROM expected_dpd, ['days_past_due'], [])
           || if(is_late IS DISTINCT FROM expected_late, ['is_late'], [])
           || if(is_partial IS DISTINCT FROM coalesce(expected_partial, is_partial), ['is_partial'], [])
               AS wrong_columns
    FROM repayment_history WHERE payment_date IS NOT NULL
) WHERE len(wrong_columns) > 0
"""

LOAN_TERMS_AUDIT = """
FROM (
    SELECT loan_id, 'emi_amount' AS column_name, emi_amount::DOUBLE AS stored_value,
           if(r > 0 AND n > 0, p * r * pow(1 + r, n) / (pow(1 + r, n) - 1), p / greatest(n, 1)) AS expected_value
    FROM (SELECT *, loan_amount::DOUBLE AS p, interest_rate::DOUBLE / 1200 AS r, loan_term_months AS n
          FROM loan_applications)
    WHERE p + r + n IS NOT NULL
    UNION ALL
    SELECT loan_id, 'dti_ratio', dti_ratio::DOUBLE,
           if(annual_income > 0, greatest(0, least(1, emi_amount / (annual_income::DOUBLE / 12))), 0)
    FROM loan_applications JOIN customers USING (customer_id) WHERE annual_income + emi_amount IS NOT NULL
    UNION ALL
    SELECT loan_id, 'ltv_ratio', ltv_ratio::DOUBLE,
           if(is_secured AND collateral_value > 0, loan_amount::DOUBLE / collateral_value, 0)
    FROM loan_applications WHERE is_secured IS NOT NULL AND loan_amount + collateral_value IS NOT NULL
) WHERE stored_value IS NULL OR abs(stored_value - expected_value) > if(column_name = 'emi_amount', 0.01, 0.00015)
"""
