"""DuckDB SQL equivalent of the drift report in ``monitoring``."""

from lendframe.operators.feature_tables import APPLICATION_FEATURES
from lendframe.plans.features_sql import APPLICATION_FEATURE_TABLE
from lendframe.plans.shared_sql import union_all


def _feature_values_sql(name: str, data_type: str) -> str:
    numeric_sql, text_sql = (
        ("NULL", name) if data_type in ("string", "boolean") else (name, "NULL")
    )
    value_columns = f"round({numeric_sql}::DOUBLE, 6) AS x, {text_sql}::TEXT AS text"
    return f"SELECT '{name}' AS feature, quarter_start, {value_columns} FROM dated"


FEATURE_DRIFT = f"""
WITH dated AS MATERIALIZED (
    SELECT f.*,
           if(application_date < '2025-01-01', NULL, date_trunc('quarter', application_date)::DATE) AS quarter_start
    FROM ({APPLICATION_FEATURE_TABLE}) f JOIN loan_applications USING (loan_id)
), cells AS MATERIALIZED ({union_all([_feature_values_sql(*feature) for feature in APPLICATION_FEATURES.items()])}),
cuts AS (
    SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS points
    FROM (SELECT feature, list(x ORDER BY x) AS sorted FROM cells
          WHERE quarter_start IS NULL AND x IS NOT NULL GROUP BY 1)
), shares AS MATERIALIZED (
    SELECT feature, quarter_start, if(x IS NULL, text, coalesce(len([p FOR p IN points IF p < x]), 0)::TEXT) AS bin,
           count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY feature, quarter_start) AS share
    FROM cells LEFT JOIN cuts USING (feature) GROUP BY 1, 2, 3
), pairs AS (
    SELECT q.feature, q.quarter_start, bin,
           sum(n) FILTER (s.quarter_start IS NULL) AS old_n, sum(n) FILTER (s.quarter_start IS NOT NULL) AS new_n,
           sum(if(s.quarter_start IS NULL, share, 0)) AS b, sum(if(s.quarter_start IS NULL, 0, share)) AS a
    FROM (SELECT DISTINCT feature, quarter_start FROM shares) q
    JOIN shares s ON s.feature = q.feature AND coalesce(s.quarter_start, q.quarter_start) = q.quarter_start GROUP BY ALL
)
SELECT feature, quarter_start, sum(old_n)::BIGINT AS baseline_loans, sum(new_n)::BIGINT AS loans,
       sum((greatest(a, 1e-4) - greatest(b, 1e-4)) * ln(greatest(a, 1e-4) / greatest(b, 1e-4))) AS psi,
       sum(if(bin IS NULL, b, 0)) AS baseline_null_share, sum(if(bin IS NULL, a, 0)) AS null_share
FROM pairs GROUP BY 1, 2 HAVING baseline_loans > 0
"""
