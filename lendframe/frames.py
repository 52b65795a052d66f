"""DataFrame utilities for size checks, small tables of fitted values, materialization and caching."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendframe.errors import SizeLimitError
from lendframe.session import EXECUTION_SETTINGS, new_scratch_dir, session_settings
from lendframe.sources import storage

# Cap the session's broadcast threshold, since compressed files expand in memory.
_MAX_BROADCAST_FILE_BYTES = 32 * 1024 * 1024

# Spark's minimum file split is 4 MB, but much smaller partitions pay off when per-row work is expensive.
_MIN_BYTES_PER_TASK = 256 * 1024
_MIN_FILE_SPLIT_BYTES = 4 * 1024 * 1024


def estimate_input_bytes(frame: DataFrame) -> int:
    """Estimate the total size of the DataFrame's input files. Inputs of unknown size are treated as very large."""
    scans = frame._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(scans.apply(index).stats().sizeInBytes()))
        for index in range(scans.size())
    )


def can_broadcast(frame: DataFrame) -> bool:
    """Return whether the DataFrame's total input size is within the session's (capped) broadcast threshold."""
    threshold = (
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_input_bytes(frame) <= min(threshold, _MAX_BROADCAST_FILE_BYTES)


def spread(frame: DataFrame) -> DataFrame:
    """Repartition a small input to increase parallelism before expensive per-row work."""
    input_bytes = estimate_input_bytes(frame)
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(parallelism, input_bytes // _MIN_BYTES_PER_TASK)
    return (
        frame.repartition(num_partitions)
        if num_partitions > 1 and input_bytes < parallelism * _MIN_FILE_SPLIT_BYTES
        else frame
    )


def collect_bounded(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a DataFrame of parameters or summaries. Raise instead of truncating if it exceeds ``limit`` rows."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise SizeLimitError(f"There are more than {limit:,} {description}.")
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence | dict], ddl: str
) -> DataFrame:
    """Create a small DataFrame of fitted values with exact size statistics. Dict keys not in the schema are ignored."""
    schema = StructType.fromDDL(ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def publish(frame: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with the DataFrame and return the written table."""
    with session_settings(frame.sparkSession, EXECUTION_SETTINGS):
        frame.write.partitionBy(*partition_by).option(
            "partitionOverwriteMode", "static"
        ).parquet(path, "overwrite")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Write the DataFrame to shared scratch storage so downstream steps can reuse it without recomputation."""
    return publish(frame, new_scratch_dir(frame.sparkSession, purpose))


@contextmanager
def temporary(frame: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize the DataFrame for the duration of the ``with`` block and delete its files on exit."""
    path = new_scratch_dir(frame.sparkSession, purpose)
    try:
        yield publish(frame, path)
    finally:
        file_system, hadoop_path = storage.resolve_path(frame.sparkSession, path)
        file_system.delete(hadoop_path, True)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame within the ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    # Let AQE coalesce the cached plan's small shuffle partitions, which would otherwise carry into downstream writes.
    with session_settings(
        frame.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
