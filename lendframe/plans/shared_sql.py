"""DuckDB SQL fragments shared by the ``*_sql`` modules.

Those modules define each job's expected output as a reference query, written for clarity rather than scalability.
The tests compare job results against these queries.
"""

DISTINCT_CREDIT_PULLS = "(SELECT DISTINCT * FROM credit_history)"
DISTINCT_REPAYMENTS = "(SELECT DISTINCT * FROM repayment_history)"

LATEST_CREDIT_PULLS = """(
    SELECT * FROM credit_history
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY bureau_pull_date DESC NULLS LAST, credit_id DESC) = 1
)"""

RANKED_PAYMENTS = f"""(
    SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY installment_number DESC, repayment_id DESC) AS nth
    FROM {DISTINCT_REPAYMENTS} WHERE payment_date IS NOT NULL
)"""

RATE_TIER = """
    CASE WHEN interest_rate <= 10 THEN 'Prime' WHEN interest_rate <= 15 THEN 'Near_Prime'
         WHEN interest_rate <= 20 THEN 'Subprime' ELSE 'Deep_Subprime' END"""

VERSIONS = """(
    SELECT *, model_version[2:]::BIGINT AS version_number, coalesce(decision_threshold, 0.5) AS threshold
    FROM model_versions WHERE regexp_full_match(model_version, 'v[0-9]+')
)"""


def rounded_quotient_sql(numerator: str, denominator: str, digits: int) -> str:
    """Build SQL that divides numbers with up to two decimal places and rounds exactly, with ties away from zero."""
    scaled_numerator = f"(({numerator}) * 100::BIGINT)::HUGEINT"
    scaled_denominator = f"nullif((({denominator}) * 100::BIGINT)::HUGEINT, 0)"
    return f"(sign({scaled_numerator}) * ((2 * abs({scaled_numerator}) * {10**digits} + {scaled_denominator}) // (2 * {scaled_denominator})) / {10**digits})"


def union_all(selects: list[str]) -> str:
    """Combine the SELECT statements with UNION ALL."""
    return "\nUNION ALL\n".join(f"({select})" for select in selects)
