"""Helpers for building small tables and comparing results."""

import contextlib
import io
import json
import math
import uuid
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType


def make_arrow_table(ddl, rows):
    """Build an Arrow table from dicts.

    Missing keys become null. Decimals, dates and timestamps may be given as strings or numbers.
    """
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    assert all(set(row) <= set(schema.names) for row in rows)

    def build_column(field):
        values = [row.get(field.name) for row in rows]
        if pa.types.is_decimal(field.type) or pa.types.is_temporal(field.type):
            return pa.array(
                [None if value is None else str(value) for value in values], pa.string()
            ).cast(field.type)
        return pa.array(values, field.type)

    return pa.table([build_column(field) for field in schema], schema=schema)


def make_df(spark, table, rows):
    """Build a DataFrame from dicts using the table's declared schema."""
    return spark.createDataFrame(
        make_arrow_table(table.ddl, rows), StructType.fromDDL(table.ddl)
    )


def append_rows(data_dir, table, rows):
    """Append rows to a table in ``data_dir`` as one Parquet file and return ``data_dir``."""
    table_dir = Path(data_dir) / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows if isinstance(rows, pa.Table) else make_arrow_table(table.ddl, rows)
    )
    # Spark skips hidden files, so writing to one and renaming it keeps a running stream from reading a partial file.
    pq.write_table(arrow_table, table_dir / ".arriving")
    (table_dir / ".arriving").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def collect_records(df, *sort_columns):
    """Collect the DataFrame's rows as dicts, sorted by the given columns."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[name] for name in sort_columns]
    )


def collect_by_key(df, key):
    """Collect the DataFrame's rows as dicts indexed by the ``key`` column, which must be unique."""
    rows = collect_records(df)
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def read_json_file(path):
    """Read and parse a JSON file."""
    return json.loads(Path(path).read_text())


def read_single_output_file(output_dir):
    """Return the text of the single part file that Spark wrote to ``output_dir``."""
    (path,) = Path(output_dir).glob("part-*")
    return path.read_text()


def get_physical_plan(df):
    """Return the DataFrame's formatted physical plan."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def run_sql(sql, data_dir):
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    if isinstance(left, dict) and isinstance(right, dict):
        return _is_close(list(left.values()), list(right.values()))
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts are equal within floating-point tolerance, ignoring row order."""

    def sort_key(row):
        exact_values = [
            repr(value) for value in row.values() if not isinstance(value, float | list)
        ]
        return exact_values, [
            value for value in row.values() if isinstance(value, float)
        ]

    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        differences = {
            name: (row[name], expected_row[name])
            for name in expected_row
            if not _is_close(row[name], expected_row[name])
        }
        assert not differences, f"{differences} in {row}"


def assert_matches_sql(df, sql, data_dir):
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    expected = run_sql(sql, data_dir)
    expected_schema = from_arrow_schema(
        expected.schema, prefer_timestamp_ntz=True
    ).simpleString()
    assert (
        df.schema.simpleString() == expected_schema
    ), f"{df.schema.simpleString()} instead of {expected_schema}"
    assert_same_rows(collect_records(df), expected.to_pylist())


def pairwise_auc(labels, scores):
    """Compute ROC AUC by brute force over all pairs of defaulted and non-defaulted loans."""
    labels = np.array(labels, dtype=bool)
    scores = np.array(scores, dtype=float)
    return float(
        (np.sign(scores[labels][:, None] - scores[~labels][None, :]).mean() + 1) / 2
    )
