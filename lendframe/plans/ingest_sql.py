"""DuckDB SQL equivalents of the jobs in ``ingest``."""

from lendframe.plans.quality_sql import has_violation_sql
from lendframe.plans.shared_sql import (
    DISTINCT_REPAYMENTS,
    rounded_quotient_sql,
    union_all,
)

_UTILIZATION = rounded_quotient_sql(
    "coalesce(current_balance, 0)", "total_credit_limit", 4
)
_GENERATED_COLUMN_EXPRESSIONS = {
    "customers": rounded_quotient_sql("annual_income", "12", 2),
    "credit_history": f"if(total_credit_limit > 0, least({_UTILIZATION}, 1), 0)",
    "loan_applications": "NULL",
    "repayment_history": "NULL",
}
_VALID_ROW_CTES = ", ".join(
    f"valid_{table} AS (SELECT DISTINCT * FROM {table} WHERE NOT {has_violation_sql(table)})"
    for table in _GENERATED_COLUMN_EXPRESSIONS
)
_ROW_COUNTS = union_all(
    [
        f"""SELECT '{table}' AS table_name, delivered AS rows_read, delivered - different AS repeated_rows,
                   different - valid AS invalid_rows, valid - loaded AS orphan_rows, loaded AS rows_loaded,
                   derived_total
            FROM (SELECT count(*) AS delivered, count(DISTINCT t) AS different FROM {table} t)
            POSITIONAL JOIN (SELECT count(*) AS valid FROM valid_{table})
            POSITIONAL JOIN (
                SELECT count(*) AS loaded, sum({expression}::DECIMAL(18, 4))::DECIMAL(28, 4) AS derived_total
                FROM loaded_{table})"""
        for table, expression in _GENERATED_COLUMN_EXPRESSIONS.items()
    ]
)

LOAD_RECONCILIATION = f"""
WITH {_VALID_ROW_CTES},
loaded_customers AS (FROM valid_customers),
loaded_credit_history AS (FROM valid_credit_history SEMI JOIN loaded_customers USING (customer_id)),
loaded_loan_applications AS (FROM valid_loan_applications SEMI JOIN loaded_customers USING (customer_id)),
loaded_repayment_history AS (
    FROM valid_repayment_history SEMI JOIN loaded_customers USING (customer_id)
    SEMI JOIN loaded_loan_applications USING (loan_id)
)
{_ROW_COUNTS}
"""

_CSV_FIELD = '("([^"]|"")*"|[^,"][^,]*|)'
_WHOLE = r"-?[0-9]+(\.0)?"
_FRACTION = r"-?[0-9]+(\.[0-9]+)?"
_FLAG = "(?i)true|false|1|0"
_TEXT = "(?s).*"

# Maps each profile field to its SQL type, the regex its raw value must match, and its default value.
_PROFILE_FIELDS = {
    "age": ("INT", _WHOLE, "NULL"),
    "gender": ("VARCHAR", _TEXT, "NULL"),
    "marital_status": ("VARCHAR", _TEXT, "NULL"),
    "dependents": ("INT", _WHOLE, "0"),
    "education": ("VARCHAR", _TEXT, "NULL"),
    "employment_type": ("VARCHAR", _TEXT, "NULL"),
    "years_employed": ("DECIMAL(4, 1)", _FRACTION, "0"),
    "annual_income": ("DECIMAL(12, 2)", _FRACTION, "NULL"),
    "city_tier": ("INT", _WHOLE, "NULL"),
    "state": ("VARCHAR", _TEXT, "NULL"),
    "phone_verified": ("BOOLEAN", _FLAG, "false"),
    "email_verified": ("BOOLEAN", _FLAG, "false"),
}
_CAST_COLUMNS = ", ".join(
    f"if(regexp_full_match(f[{index}], '{pattern}'), TRY_CAST(f[{index}] AS {data_type}), NULL) AS {name}"
    for index, (name, (data_type, pattern, _)) in enumerate(
        _PROFILE_FIELDS.items(), start=1
    )
)
_HAS_CAST_FAILURE = " OR ".join(
    f"f[{index}] IS NOT NULL AND {name} IS NULL"
    for index, name in enumerate(_PROFILE_FIELDS, start=1)
)
_ACCEPTED_COLUMNS = ", ".join(
    f"if(status = 'ok', coalesce({name}, {default}), NULL)::{data_type} AS {name}"
    for name, (data_type, _, default) in _PROFILE_FIELDS.items()
)

PARSED_CUSTOMER_UPDATES = f"""
WITH split AS (
    SELECT DISTINCT *, regexp_full_match(csv_line, '({_CSV_FIELD},){{11}}{_CSV_FIELD}') AS has_twelve_fields,
           [nullif(if(x[1] = '"', replace(x[2:-2], '""', '"'), x), '')
            FOR x IN regexp_extract_all(csv_line || ',', '{_CSV_FIELD},', 1)] AS f
    FROM customer_updates
), typed AS (SELECT *, {_CAST_COLUMNS} FROM split)
SELECT update_id, customer_id, updated_at,
       CASE WHEN has_twelve_fields IS NOT TRUE THEN 'malformed' WHEN {_HAS_CAST_FAILURE} THEN 'bad_type'
            WHEN {has_violation_sql("customers")} THEN 'invalid' ELSE 'ok' END AS status,
       {_ACCEPTED_COLUMNS}
FROM typed
"""

UPSERTED_CUSTOMERS = f"""
WITH applied AS (
    SELECT u.* EXCLUDE (update_id, status), if(c.customer_id IS NULL, 'inserted', 'updated') AS change
    FROM (
        FROM ({PARSED_CUSTOMER_UPDATES}) WHERE status = 'ok'
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, update_id DESC) = 1
    ) u LEFT JOIN customers c ON c.customer_id = u.customer_id
    WHERE c.updated_at IS NULL OR u.updated_at > c.updated_at
)
SELECT * EXCLUDE (created_at), 'unchanged' AS change FROM customers ANTI JOIN applied USING (customer_id)
UNION ALL BY NAME FROM applied
"""

REPAYMENT_KEYS = f"""
SELECT repayment_id, row_number() OVER (ORDER BY loan_id, installment_number, repayment_id) AS posting_key,
       loan_id, installment_number
FROM {DISTINCT_REPAYMENTS}
"""
