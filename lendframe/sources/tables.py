"""Read the source Parquet tables with their declared schemas.

A data directory contains one ``NAME.parquet`` per table, either a single file or a directory of files.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lendframe.sources import storage
from lendframe.sources.schemas import Table

STREAM_BYTES_PER_CORE = 64 * 1024 * 1024

FILES_DDL = "table_name string, path string, length bigint, modified_micros bigint"


def table_path(data_dir: str, table: Table) -> str:
    """Return the table's path under ``data_dir``."""
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table as a DataFrame. Raises ``MissingInputError`` if it does not exist."""
    path = storage.require_path(
        spark, table_path(data_dir, table), f"the table {table.name}"
    )
    return spark.read.schema(table.ddl).parquet(path)


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read multiple tables and return them in the given order."""
    return [read_table(spark, data_dir, table) for table in tables]


def list_files(spark: SparkSession, data_dir: str, *tables: Table) -> DataFrame:
    """List metadata for the tables' current files without opening them. An overwritten file yields a different row."""

    def list_table_files(table: Table) -> DataFrame:
        path = storage.require_path(
            spark, table_path(data_dir, table), f"the table {table.name}"
        )
        columns = ("path", "length", "unix_micros(modificationTime) AS modified_micros")
        return (
            spark.read.format("binaryFile")
            .load(path)
            .selectExpr(f"'{table.name}' AS table_name", *columns)
        )

    return reduce(DataFrame.union, map(list_table_files, tables))


def read_files(spark: SparkSession, files: pa.Table, table: Table) -> DataFrame:
    """Read the table's files listed in ``files``, a manifest of rows from ``list_files``."""
    paths = [
        file["path"] for file in files.to_pylist() if file["table_name"] == table.name
    ]
    return spark.read.schema(table.ddl).parquet(*paths)


def read_stream(
    spark: SparkSession, data_dir: str, table: Table, whole_backlog: bool = False
) -> DataFrame:
    """Read the table's existing and new files as a stream.

    Micro-batch size scales with cluster parallelism. With ``whole_backlog``, each batch reads all pending files.
    """
    storage.require_path(spark, table_path(data_dir, table), f"the table {table.name}")
    reader = spark.readStream.schema(table.ddl)
    if not whole_backlog:
        reader = reader.option(
            "maxBytesPerTrigger",
            STREAM_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    # The streaming file source accepts a single file only through a glob; this one matches just the table.
    return reader.parquet(f"{data_dir}/{{{table.name}.parquet}}")
