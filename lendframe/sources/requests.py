"""Parse and validate raw JSON scoring requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendframe.functions.columns import matching_condition_names
from lendframe.functions.text import parse_json_object
from lendframe.operators import rules
from lendframe.sources.schemas import (
    APPLICATION_FIELDS,
    REQUESTS,
    Field,
    get_field_names,
)


def _raw_value_sql(field: Field) -> str:
    """Build SQL to extract a string or double field; null if it has the wrong JSON type or is missing with no default."""
    variant_col = f"body.{field.name}"
    if field.type == "string":
        return f"IF(schema_of_variant({variant_col}) = 'STRING', string({variant_col}), NULL)"
    # Check the string for a fractional part, since casting to double could round away a very small one.
    is_fractional = (
        rf"string({variant_col}) RLIKE r'\.0*+[1-9][0-9]*+\z'"
        if field.type == "int"
        else "false"
    )
    # Accept any JSON number, or a string containing a plain decimal number.
    return rf"""
        CASE WHEN {variant_col} IS NULL THEN {"NULL" if field.default is None else field.default}
             WHEN {is_fractional} THEN NULL
             WHEN substring_index(schema_of_variant({variant_col}), '(', 1) IN ('BIGINT', 'DECIMAL', 'DOUBLE')
                  OR string({variant_col}) RLIKE r'\A-?[0-9]+(\.[0-9]+)?\z'
             THEN try_cast({variant_col} AS double) END"""


def _validated_value_sql(field: Field) -> str:
    """Build SQL to cast the raw value to the field's type; null if it is out of range or fractional in an int field."""
    if field.type == "string":
        return field.name
    is_valid = f"{field.name} BETWEEN {field.limits[0]} AND {field.limits[1]}"
    if field.type == "int":
        is_valid += f" AND {field.name} = rint({field.name})"
    return f"CAST(IF({is_valid}, {field.name}, NULL) AS {field.type})"


def parse_requests(requests_df: DataFrame) -> DataFrame:
    """Parse requests, adding ``status``, ``bad_fields``, ``verdict`` and, for 'ok' rows, the 15 typed fields.

    A request is 'malformed' unless its payload is a single JSON object, and 'invalid' if a field is missing with no
    default, null, of the wrong type or out of range. Bad payloads never fail the job. Materialize the result before
    filtering it, or Spark will re-parse the payload for every field that the filter depends on.
    """
    field_names = get_field_names(APPLICATION_FIELDS)
    # Variants preserve distinctions that a typed schema would lose: missing vs. null, and 44 vs. "44".
    body = parse_json_object(
        "payload", ", ".join(f"{name} variant" for name in field_names)
    )
    raw_exprs = [
        f"{_raw_value_sql(field)} AS {field.name}" for field in APPLICATION_FIELDS
    ]
    validated_exprs = [
        f"{_validated_value_sql(field)} AS {field.name}" for field in APPLICATION_FIELDS
    ]
    status_sql = "CASE WHEN NOT is_object THEN 'malformed' WHEN size(bad_fields) > 0 THEN 'invalid' ELSE 'ok' END"
    return (
        requests_df.withColumn("body", body)
        .selectExpr(*REQUESTS.columns, "body IS NOT NULL AS is_object", *raw_exprs)
        .selectExpr(*REQUESTS.columns, "is_object", *validated_exprs)
        .withColumn(
            "bad_fields",
            matching_condition_names(
                **{
                    name: f"is_object AND {name} IS NULL"
                    for name in sorted(field_names)
                }
            ),
        )
        .withColumn("status", F.expr(status_sql))
        .selectExpr(
            *REQUESTS.columns,
            "status",
            "bad_fields",
            *[f"IF(status = 'ok', {name}, NULL) AS {name}" for name in field_names],
        )
        .withColumn("verdict", rules.verdict_column("status = 'ok'"))
    )
