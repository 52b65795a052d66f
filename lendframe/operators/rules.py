"""Validate rows against their schema's rules and apply the declared default values."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendframe.functions.columns import format_sql_list, sql_literal
from lendframe.sources.schemas import Field, Table

PASSED, QUARANTINED = "passed", "quarantined"


def verdict_column(pass_condition: str) -> Column:
    """Return 'passed' if the SQL condition holds, otherwise 'quarantined'. The value names the row's output directory."""
    return F.expr(f"IF({pass_condition}, '{PASSED}', '{QUARANTINED}')")


def filter_passed(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, dropping ``verdict``."""
    return validated_df.filter(f"verdict = '{PASSED}'").drop("verdict")


def filter_quarantined(validated_df: DataFrame) -> DataFrame:
    """Return the quarantined rows, dropping ``verdict``."""
    return validated_df.filter(f"verdict = '{QUARANTINED}'").drop("verdict")


def _iter_violation_conditions(field: Field) -> Iterator[tuple[str, str]]:
    """Yield (rule, SQL violation condition) for each of the field's rules. Nulls violate only 'required'."""
    if field.required:
        yield "required", f"{field.name} IS NULL"
    if field.positive:
        yield "range", f"{field.name} <= 0"
    if field.limits:
        yield "range", f"{field.name} < {field.limits[0]} OR {field.name} > {field.limits[1]}"
    if field.choices:
        yield "list", f"{field.name} NOT IN {format_sql_list(field.choices)}"
    if field.max_length:
        yield "length", f"char_length({field.name}) > {field.max_length}"


def violations_column(fields: Sequence[Field]) -> Column:
    """Return rule violations as an array of (column_name, rule, bad_value) structs, or null for a valid row."""
    checks = [
        (field.name, rule, condition)
        for field in fields
        for rule, condition in _iter_violation_conditions(field)
    ]
    has_violation_sql = " OR ".join(condition for _, _, condition in checks)
    violations_sql = ", ".join(
        f"IF({condition}, struct('{name}' AS column_name, '{rule}' AS rule, string({name}) AS bad_value), NULL)"
        for name, rule, condition in checks
    )
    return F.expr(
        f"IF({has_violation_sql}, array_compact(array({violations_sql})), NULL)"
    )


def with_defaults(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Fill nulls with the declared defaults, preserving each column's type."""
    return df.withColumns(
        {
            field.name: F.expr(
                f"coalesce({field.name}, CAST({sql_literal(field.default)} AS {field.type}))"
            )
            for field in fields
            if field.default is not None
        }
    )


def deduplicate_records(df: DataFrame, table: Table) -> DataFrame:
    """Drop exact duplicates, skipping the shuffle for tables that cannot contain any."""
    return df.distinct() if table.has_copies else df


def validate_records(df: DataFrame, table: Table) -> DataFrame:
    """Deduplicate records and add the ``violations`` and ``verdict`` columns."""
    validated_df = deduplicate_records(df, table).withColumn(
        "violations", violations_column(table.fields)
    )
    return validated_df.withColumn("verdict", verdict_column("violations IS NULL"))


def list_violations(validated_df: DataFrame, table: Table) -> DataFrame:
    """Explode the output of ``validate_records`` into one row per record and violation."""
    return filter_quarantined(validated_df).selectExpr(
        f"'{table.name}' AS table_name", f"{table.key} AS row_id", "inline(violations)"
    )
