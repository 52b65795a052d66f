"""Shared streaming utilities: deduplication, idempotent sinks and query execution."""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendframe.frames import create_empty_dataframe, publish
from lendframe.session import session_settings
from lendframe.sources import storage
from lendframe.sources.keyed_table import KeyedTable

BatchWriter = Callable[[DataFrame, int], object]

# Duplicates can arrive arbitrarily late, so deduplication state never expires. Store it on disk, not in the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_locally(stream: DataFrame, *key: str) -> DataFrame:
    """Deduplicate rows by key within each Arrow batch, without a shuffle.

    Streaming deduplication has no map-side step, so all duplicates of a hot key would otherwise go to one task.
    Only the key columns are sent to Python.
    """

    @F.arrow_udf("boolean")
    def is_first_occurrence(*key_arrays: pa.Array) -> pa.Array:
        return pa.array(
            ~pa.table(list(key_arrays), key).to_pandas().duplicated().to_numpy()
        )

    return stream.where(is_first_occurrence.asNondeterministic()(*key))


def deduplicate_stream(stream: DataFrame, *key: str) -> DataFrame:
    """Deduplicate the stream by key, regardless of how late duplicates arrive."""
    # Every row is shuffled. Low-cardinality columns (dates, booleans, ints) compress better when adjacent.
    low_cardinality_columns = [
        name for name, dtype in stream.dtypes if dtype in ("date", "boolean", "int")
    ]
    other_columns = [
        name for name in stream.columns if name not in low_cardinality_columns
    ]
    return (
        deduplicate_locally(stream, *key)
        .select(*other_columns, *low_cardinality_columns)
        .dropDuplicates(list(key))
        .select(*stream.columns)
    )


def upsert_batch(table: KeyedTable, rows: DataFrame, batch_id: int) -> None:
    """Upsert a micro-batch exactly once."""
    if not table.upsert(rows, batch_id):
        # A replayed batch is already committed, but it must still be evaluated to advance the streaming state.
        rows.write.format("noop").mode("overwrite").save()


def add_batch_to_totals(table: KeyedTable, additions: DataFrame, batch_id: int) -> None:
    """Add a micro-batch to the per-key running totals in a small table, exactly once."""
    previous_df = table.read(before=batch_id)
    sum_exprs = [
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in previous_df.dtypes
        if name not in table.key
    ]
    combined_df = additions.withColumn("is_new", F.lit(True)).unionByName(
        previous_df, allowMissingColumns=True
    )
    totals_df = combined_df.groupBy(*table.key).agg(
        *sum_exprs, F.bool_or("is_new").alias("is_changed")
    )
    upsert_batch(table, totals_df.where("is_changed").drop("is_changed"), batch_id)


def append_batch(
    path: str, rows: DataFrame, batch_id: int, *partition_by: str
) -> DataFrame:
    """Append a micro-batch to a table and return the written rows. A replay overwrites the batch's partition."""
    return publish(rows, f"{path}/batch={batch_id}", *partition_by)


def read_appended(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read all rows written by ``append_batch``, or return an empty DataFrame if the path does not exist."""
    if not storage.exists(spark, path):
        return create_empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(path).drop("batch")


def run_stream(
    stream: DataFrame,
    write_batch: BatchWriter,
    *,
    output_mode: str,
    checkpoint: str,
    trigger_seconds: int | None,
) -> None:
    """Run the query until all available input is processed or, with ``trigger_seconds``, until it is stopped."""
    trigger = (
        {"processingTime": f"{trigger_seconds} seconds"}
        if trigger_seconds
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    with session_settings(stream.sparkSession, ROCKSDB_STATE_SETTINGS):
        query = writer.foreachBatch(write_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    updates_df: DataFrame, job_dir: str, key: str, trigger_seconds: int | None
) -> DataFrame:
    """Upsert a streaming aggregation's updated rows into the table under ``job_dir`` and return the table."""
    table = KeyedTable(
        updates_df.sparkSession, f"{job_dir}/table", (key,), updates_df.schema
    )
    run_stream(
        updates_df,
        partial(upsert_batch, table),
        output_mode="update",
        checkpoint=f"{job_dir}/checkpoint",
        trigger_seconds=trigger_seconds,
    )
    return table.read()
