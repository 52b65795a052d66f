"""Parse and validate customer profiles sent by branches as raw CSV lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendframe.functions.columns import alias_columns
from lendframe.operators import rules
from lendframe.sources.csv_files import DIALECT
from lendframe.sources.schemas import (
    CUSTOMER_UPDATES,
    PROFILE_FIELDS,
    Field,
    get_field_names,
)

# Require twelve fields, each either fully quoted or not starting with a quote. Spark's parser is more permissive.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"][^,]*+|)'
_LINE_PATTERN = (
    rf"\A(?:{_FIELD_PATTERN},){{{len(PROFILE_FIELDS) - 1}}}{_FIELD_PATTERN}\z"
)

# The input has no comment lines. Override the comment character, or the parser skips lines that start with '#'.
_LINE_OPTIONS = {**DIALECT, "comment": "￾"}


def _strict_cast_sql(field: Field) -> str:
    """Build SQL that strictly casts the raw field to its type, returning null on an invalid format or overflow."""
    raw_col = f"raw.{field.name}"
    if field.type == "string":
        return raw_col
    if field.type == "int":
        return (
            rf"try_cast(regexp_extract({raw_col}, r'\A(-?[0-9]+)(\.0)?\z', 1) AS int)"
        )
    pattern = (
        r"(?i)\A(true|false|1|0)\z"
        if field.type == "boolean"
        else r"\A-?[0-9]+(\.[0-9]+)?\z"
    )
    return (
        f"IF({raw_col} RLIKE r'{pattern}', try_cast({raw_col} AS {field.type}), NULL)"
    )


def parse_profile_lines(updates_df: DataFrame) -> DataFrame:
    """Deduplicate and parse updates, adding ``status``, ``bad_fields`` and, for 'ok' rows, the typed profile fields.

    The status is the first match of 'malformed' (not twelve fields), 'bad_type' (a field fails to cast),
    'invalid' (a customer validation rule is violated) and 'ok'. Bad lines never fail the job.
    """
    field_names = get_field_names(PROFILE_FIELDS)
    raw_struct = F.from_csv(
        "csv_line", ", ".join(f"{name} string" for name in field_names), _LINE_OPTIONS
    )
    failed_casts_sql = ", ".join(
        f"IF(raw.{name} IS NOT NULL AND {name} IS NULL, '{name}', NULL)"
        for name in field_names
    )
    status_sql = """
        CASE WHEN raw IS NULL THEN 'malformed'
             WHEN size(unconverted) > 0 THEN 'bad_type'
             WHEN violations IS NOT NULL THEN 'invalid'
             ELSE 'ok' END
    """
    validated_df = (
        updates_df.distinct()
        .withColumn("raw", F.when(F.col("csv_line").rlike(_LINE_PATTERN), raw_struct))
        .select(
            "*",
            *alias_columns(
                **{field.name: _strict_cast_sql(field) for field in PROFILE_FIELDS}
            ),
        )
        .select(
            "*",
            *alias_columns(
                unconverted=f"array_compact(array({failed_casts_sql}))",
                violations=rules.violations_column(PROFILE_FIELDS),
            ),
        )
        .withColumn("status", F.expr(status_sql))
    )
    return rules.with_defaults(validated_df, PROFILE_FIELDS).selectExpr(
        *CUSTOMER_UPDATES.columns,
        "status",
        "CASE status WHEN 'bad_type' THEN unconverted WHEN 'invalid' THEN violations.column_name END AS bad_fields",
        *[f"IF(status = 'ok', {name}, NULL) AS {name}" for name in field_names],
    )
