"""Helpers for building and aliasing columns."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

Expression = Column | str


def to_column(expression: Expression) -> Column:
    """Convert a SQL expression string to a Column. Columns are returned unchanged."""
    return F.expr(expression) if isinstance(expression, str) else expression


def alias_columns(**expressions: Expression) -> list[Column]:
    """Alias each expression with its keyword name, for use in ``select`` and ``agg``."""
    return [
        (
            F.expr(f"{expression} AS `{name}`")
            if isinstance(expression, str)
            else expression.alias(name)
        )
        for name, expression in expressions.items()
    ]


def nested_literal(value: Any, ddl: str) -> Column:
    """Build a nested literal, such as an array of structs. Spark constant-folds it once, regardless of size."""
    return F.from_json(F.lit(json.dumps(value)), ddl)


def sql_literal(value: str | float | bool) -> str:
    """Format a declared constant (an allowed value, limit or default) as a SQL literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(value)


def format_sql_list(values: tuple[str, ...]) -> str:
    """Format declared constants as the value list of a SQL ``IN`` clause."""
    return f"({', '.join(map(sql_literal, values))})"


def matching_condition_names(**conditions: str) -> Column:
    """Return an array of the names whose SQL condition is true, in argument order."""
    name_exprs = ", ".join(
        f"IF({condition}, {sql_literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return F.expr(f"array_compact(CAST(array({name_exprs}) AS array<string>))")
