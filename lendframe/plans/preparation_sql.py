"""DuckDB reference queries for the jobs in ``preparation``."""

from lendframe.operators.feature_tables import APPLICATION_FEATURES
from lendframe.plans.features_sql import APPLICATION_FEATURE_TABLE
from lendframe.plans.shared_sql import union_all

STRATIFIED_SPLIT = """
SELECT loan_id, is_default,
       if(row_number() OVER (PARTITION BY is_default ORDER BY md5('42|' || loan_id), loan_id)
              <= round(count(*) OVER (PARTITION BY is_default) / 5), 'test', 'train') AS split
FROM loan_applications SEMI JOIN customers USING (customer_id) WHERE is_default IS NOT NULL
"""

_LOAN_CTES = f"""
WITH loans AS MATERIALIZED (
    FROM loan_applications JOIN customers USING (customer_id) JOIN ({STRATIFIED_SPLIT}) USING (loan_id, is_default)
), train AS (FROM loans WHERE split = 'train')
"""

_ONE_HOT_COLUMNS = ("gender", "marital_status", "employment_type", "loan_type")
_ORDINAL_LEVELS = {
    "education": ["Other", "High School", "Bachelor", "Master", "PhD"],
    "age_group": ["Young", "Early_Career", "Mid_Career", "Pre_Retirement", "Senior"],
    "credit_score_tier": ["Very_Poor", "Poor", "Fair", "Good", "Excellent"],
    "utilization_bucket": ["Low", "Moderate", "High", "Critical"],
    "term_bucket": ["Short", "Medium", "Long", "Very_Long"],
    "rate_tier": ["Prime", "Near_Prime", "Subprime", "Deep_Subprime"],
}


def _median_sql(name: str) -> str:
    return f"(SELECT coalesce(median({name}::DOUBLE), 0) FROM train)"


def _mode_sql(name: str, fallback: str = "'Unknown'") -> str:
    mode_query = f"SELECT {name} FROM train WHERE {name} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1"
    return f"coalesce(({mode_query}), {fallback})"


def _ordinal_code_sql(name: str, value: str) -> str:
    return f"(coalesce(list_position({_ORDINAL_LEVELS[name]}, {value}), 0) - 1)"


_IMPUTED_NUMERIC_COLUMNS = (
    "years_employed",
    "annual_income",
    "interest_rate",
    "emi_amount",
    "collateral_value",
    "dti_ratio",
)
_IMPUTED_CATEGORICAL_COLUMNS = ("education", "employment_type", "loan_type")
_MISSING_INDICATORS = " || ".join(
    f"if(l.{name} IS NULL AND EXISTS (FROM train t WHERE t.{name} IS NULL), ['{name}_is_missing'], [])"
    for name in (*_IMPUTED_NUMERIC_COLUMNS, *_IMPUTED_CATEGORICAL_COLUMNS)
)

IMPUTED_LOANS = f"""{_LOAN_CTES}
SELECT loan_id, split, {", ".join(f"coalesce({name}::DOUBLE, {_median_sql(name)}) AS {name}" for name in _IMPUTED_NUMERIC_COLUMNS)},
       {", ".join(f"coalesce({name}, {_mode_sql(name)}) AS {name}" for name in _IMPUTED_CATEGORICAL_COLUMNS)}, {_MISSING_INDICATORS} AS missing_flags
FROM loans l
"""

_CATEGORY_LISTS = ", ".join(
    f"(SELECT coalesce(list_sort(list_distinct(list({name}))), []) FROM train) AS {name}_values"
    for name in _ONE_HOT_COLUMNS
)

ENCODED_LOANS = f"""{_LOAN_CTES}
SELECT loan_id, split, {_ordinal_code_sql("education", "education")} AS education_code,
       {", ".join(f"[if(x = {name}, 1, 0) FOR x IN {name}_values] AS {name}_block" for name in _ONE_HOT_COLUMNS)}
FROM (SELECT *, {_CATEGORY_LISTS} FROM loans)
"""

_STANDARD_SCALER_STATS = ("avg(x)", "stddev_pop(x)")
_ROBUST_SCALER_STATS = ("median(x)", "quantile_cont(x, 0.75) - quantile_cont(x, 0.25)")
_SCALED_COLUMNS = ", ".join(
    f"""({name}::DOUBLE - (SELECT {center} FROM (SELECT {name}::DOUBLE AS x FROM train)))
        / (SELECT if({spread} = 0, 1, {spread}) FROM (SELECT {name}::DOUBLE AS x FROM train)) AS {name}"""
    for names, (center, spread) in (
        (
            ("age", "dependents", "loan_term_months", "interest_rate"),
            _STANDARD_SCALER_STATS,
        ),
        (
            ("annual_income", "loan_amount", "emi_amount", "collateral_value"),
            _ROBUST_SCALER_STATS,
        ),
    )
    for name in names
)

SCALED_LOANS = f"{_LOAN_CTES} SELECT loan_id, split, {_SCALED_COLUMNS} FROM loans"


def _build_matrix_cell_selects(position: int, name: str, data_type: str) -> list[str]:
    """Build the SELECTs for one feature's matrix cells, each with a sort key, feature name, encoding and value ``x``."""
    if data_type in ("string", "boolean"):
        fill_value = (
            _mode_sql(name) if data_type == "string" else _mode_sql(name, "false")
        )
    else:
        fill_value = _median_sql(name)
    base_columns = f"loan_id, split, is_default, l.{name} IS NULL AS was_null"
    indicator_select = f"""
        SELECT {base_columns}, 1000 + {position} AS place, '{name}_is_missing' AS feature, 'indicator' AS encoding,
               was_null::DOUBLE AS x, NULL::DOUBLE AS fill
        FROM loans l WHERE EXISTS (FROM train t WHERE t.{name} IS NULL)"""
    if name in _ONE_HOT_COLUMNS:
        value_select = f"""
            SELECT {base_columns}, 2000 + {position}, '{name}_' || category, 'one_hot', (filled = category)::DOUBLE, NULL
            FROM (
                SELECT *, coalesce({name}, {fill_value}) AS filled,
                       unnest((SELECT list(DISTINCT coalesce({name}, {fill_value})) FROM train)) AS category
                FROM loans
            ) l"""
    elif name in _ORDINAL_LEVELS:
        encoded_columns = f"{_ordinal_code_sql(name, f'coalesce({name}, {fill_value})')}, {_ordinal_code_sql(name, fill_value)}"
        value_select = f"SELECT {base_columns}, {position}, '{name}', 'ordinal', {encoded_columns} FROM loans l"
    else:
        imputed_columns = (
            f"coalesce({name}, {fill_value})::DOUBLE, {fill_value}::DOUBLE"
        )
        value_select = f"SELECT {base_columns}, {position}, '{name}', 'numeric', {imputed_columns} FROM loans l"
    return [indicator_select, value_select]


_MATRIX_CELL_SELECTS = [
    select
    for position, feature in enumerate(APPLICATION_FEATURES.items())
    for select in _build_matrix_cell_selects(position, *feature)
]

_MATRIX_CTES = f"""
WITH loans AS MATERIALIZED (
    FROM ({APPLICATION_FEATURE_TABLE}) LEFT JOIN (SELECT loan_id, split FROM ({STRATIFIED_SPLIT})) USING (loan_id)
), train AS MATERIALIZED (FROM loans WHERE split = 'train'),
cells AS MATERIALIZED ({union_all(_MATRIX_CELL_SELECTS)}),
positions AS (
    SELECT row_number() OVER (ORDER BY place, feature)::INT AS feature_index, place, feature, encoding,
           if(place < 1000, count(*) FILTER (was_null), NULL) AS train_nulls, max(fill) AS fill_value,
           CASE WHEN feature IN ('annual_income', 'income_per_dependent', 'loan_amount', 'emi_amount') THEN 'robust'
                WHEN encoding != 'numeric' OR feature IN (
                    'city_tier', 'verification_score', 'active_account_ratio', 'has_serious_delinquency',
                    'credit_utilization', 'is_thin_file', 'is_secured', 'dti_ratio', 'loan_type_diversity') THEN 'none'
                ELSE 'standard' END AS scaling,
           CASE scaling WHEN 'robust' THEN {_ROBUST_SCALER_STATS[0]} WHEN 'standard' THEN {_STANDARD_SCALER_STATS[0]} ELSE 0 END AS center,
           coalesce(nullif(CASE scaling WHEN 'robust' THEN {_ROBUST_SCALER_STATS[1]} WHEN 'standard' THEN {_STANDARD_SCALER_STATS[1]} END, 0), 1)
               AS spread
    FROM cells WHERE split = 'train' GROUP BY place, feature, encoding
), matrix AS (
    SELECT loan_id, split, is_default, list(x ORDER BY feature_index) AS unscaled,
           list((x - center) / spread ORDER BY feature_index) AS scaled,
           (4 - sum(x) FILTER (encoding = 'one_hot'))::INT AS unseen_categories
    FROM cells JOIN positions USING (place, feature, encoding) GROUP BY 1, 2, 3
)
"""

MODEL_MATRIX = f"{_MATRIX_CTES} SELECT * EXCLUDE (unseen_categories) FROM matrix WHERE split IS NOT NULL"
MATRIX_POSITIONS = f"{_MATRIX_CTES} SELECT * EXCLUDE (place) FROM positions"
NEW_LOAN_INPUTS = f"{_MATRIX_CTES} SELECT * EXCLUDE (split, is_default) FROM matrix WHERE split IS NULL"
