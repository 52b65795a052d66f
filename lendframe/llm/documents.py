"""Helpers for document row keys, staging, and joining results back to documents without column name collisions."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendframe.frames import materialize, temporary
from lendframe.session import session_settings

# These columns order and identify rows. They depend only on row content, so they are deterministic across retries.
DOC_KEY_COLUMNS = ["doc_rank", "row_key"]

_NULL_ID_RANK = 2**63 - 1
_COPIES_PER_CHUNK = 4096
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "2m"

_STAGING_CONF = {
    # Shuffle files are not needed once the table is written, so free their disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def id_sort_key(id_column: str) -> Column:
    """Return a non-null sort key for the id column that orders null ids last."""
    return F.coalesce(F.col(id_column).cast("long"), F.lit(_NULL_ID_RANK))


def sanitize_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 sequences as replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def hash_non_text_columns(docs: DataFrame) -> Column:
    """Hash all columns except ``text`` to distinguish rows with the same id and text."""
    non_text_columns = [
        F.col(f"`{name.replace('`', '``')}`")
        for name in docs.columns
        if name.lower() != "text"
    ]
    return F.xxhash64(F.to_json(F.struct(*non_text_columns)))


def select_with_keys(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Compute ``DOC_KEY_COLUMNS`` and select them along with the given columns."""
    rank = id_sort_key("doc_id")
    return docs.select(
        rank.alias("doc_rank"), F.xxhash64(rank, "text").alias("row_key"), *columns
    )


def pack_documents(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Like ``select_with_keys``, but also nest the original row in a ``document`` struct to avoid name collisions."""
    return select_with_keys(docs, F.struct("*").alias("document"), *columns)


def unpack_documents(frame: DataFrame, **outputs: Column) -> DataFrame:
    """Flatten the ``document`` struct and append ``outputs``, replacing any columns of the same name."""
    field_names = [
        name
        for name in frame.schema["document"].dataType.names
        if name.lower() not in outputs
    ]
    return frame.select(
        *[F.col("document").getField(name).alias(name) for name in field_names],
        *[column.alias(name) for name, column in outputs.items()],
    )


def replicate_rows(frame: DataFrame, count_column: str, key_column: str) -> DataFrame:
    """Repeat each row ``count_column`` times with a zero-based ``copy`` index, spreading large counts across tasks."""
    last_index = F.col(count_column) - 1
    chunk_starts = F.sequence(F.lit(0), last_index, F.lit(_COPIES_PER_CHUNK))
    copy_indices = F.sequence(
        "copy", F.least(F.col("copy") + _COPIES_PER_CHUNK - 1, last_index)
    )
    return (
        frame.filter(last_index >= 0)
        .withColumn("copy", F.explode(chunk_starts))
        .repartition(key_column, "copy")
        .withColumn("copy", F.explode(copy_indices))
        .drop(count_column)
    )


def limit_arrow_batches(frame: DataFrame) -> None:
    """Cap the Arrow batch size unless already configured, since batches sent to Python are copied several times."""
    if frame.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        frame.sparkSession.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def stage_dataframe(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialize the DataFrame in shared scratch storage and return the table, which survives executor loss."""
    limit_arrow_batches(frame)
    with session_settings(frame.sparkSession, _STAGING_CONF):
        return materialize(frame, purpose)


@contextmanager
def staged(frame: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``stage_dataframe``, but delete the table on exit. Use this for large intermediate results."""
    limit_arrow_batches(frame)
    with ExitStack() as stack:
        with session_settings(frame.sparkSession, _STAGING_CONF):
            table = stack.enter_context(temporary(frame, purpose))
        yield table
