"""Lossless CSV I/O that preserves quotes, line breaks, whitespace, and empty strings as distinct from null."""

import csv
import io
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lendframe.session import EXECUTION_SETTINGS, session_settings
from lendframe.sources import storage

# Standard CSV: embedded quotes are doubled, backslashes are literal, and whitespace is not trimmed.
DIALECT = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_FILE_OPTIONS = {**DIALECT, "header": "true", "lineSep": "\n"}
_MICROSECOND_TIMESTAMPS = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Multiline CSV files are not splittable, so cap each file at a row count that one task can handle.
MAX_ROWS_PER_FILE = 1_000_000


def write_csv(frame: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite ``path`` with a directory of CSV files with headers. Nulls are written as empty, unquoted fields."""
    writer = frame.write.partitionBy(*partition_by).options(
        **_FILE_OPTIONS,
        timestampNTZFormat=_MICROSECOND_TIMESTAMPS,
        maxRecordsPerFile=MAX_ROWS_PER_FILE,
        partitionOverwriteMode="static",
    )
    with session_settings(frame.sparkSession, EXECUTION_SETTINGS):
        writer.csv(path, mode="overwrite")


def read_csv(
    spark: SparkSession,
    path: str,
    ddl: str,
    description: str,
    *,
    multi_line: bool = True,
    keep_unreadable: bool = False,
) -> DataFrame:
    """Read CSV files with an explicit schema. Disabling ``multi_line`` lets Spark split large files across tasks.

    A header mismatch fails the job. So does a malformed record, unless ``keep_unreadable`` is set, in which case its
    raw text is kept in the corrupt record column ``unreadable``.
    """
    reader = spark.read.schema(ddl).option("mode", "FAILFAST")
    if keep_unreadable:
        reader = spark.read.schema(f"{ddl}, unreadable string").option(
            "columnNameOfCorruptRecord", "unreadable"
        )
    # The default ``nullValue`` also turns quoted empty strings into null, so use a sentinel that matches no value.
    reader = reader.options(
        **_FILE_OPTIONS,
        multiLine=multi_line,
        nullValue=uuid.uuid4().hex,
        enforceSchema="false",
    )
    return reader.csv(storage.require_path(spark, path, description))


def write_csv_report(
    spark: SparkSession, path: str, header: Sequence[str], rows: Iterable[Sequence]
) -> None:
    """Write a small set of fitted values or results to a single CSV file."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows([header, *rows])
    storage.write_text(spark, path, buffer.getvalue())
