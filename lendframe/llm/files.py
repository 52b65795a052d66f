"""Binary file I/O on shared storage for Spark tasks: whole-file writes and byte-range reads."""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendframe.llm import ragged
from lendframe.session import get_shuffle_partitions
from lendframe.sources.storage import resolve_path

# Ranges at most _MAX_GAP_BYTES apart are coalesced into one request of up to roughly _REQUEST_BYTES.
_MAX_GAP_BYTES = 64 * 1024
_REQUEST_BYTES = 2 * 1024 * 1024

# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def create_directory(spark: SparkSession, path: str) -> str:
    """Create the directory and return its fully qualified URI."""
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return resolve_uri(spark, path)


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Qualify the path with its scheme and host so that it resolves identically on every node."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def open_output(uri: str) -> pa.NativeFile:
    """Open a new file for writing, on the driver or an executor."""
    file_system, path = _resolve_arrow_filesystem(uri)
    return file_system.open_output_stream(
        path, compression=None, buffer_size=_REQUEST_BYTES
    )


def open_input(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads, on the driver or an executor."""
    file_system, path = _resolve_arrow_filesystem(uri)
    return file_system.open_input_file(path)


def partition_by_file_offset(ranges: DataFrame) -> DataFrame:
    """Repartition and sort (``file``, ``offset``, ``length``) rows so that each task reads blocks of nearby ranges."""
    # The rows are far smaller than the data they reference, so fix the partition count to prevent AQE coalescing.
    n_partitions = get_shuffle_partitions(ranges.sparkSession)
    block_index = F.floor(F.col("offset") / _REQUEST_BYTES)
    return ranges.repartition(n_partitions, "file", block_index).sortWithinPartitions(
        "file", "offset"
    )


def read_ranges(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Read a batch from ``partition_by_file_offset``, yielding each coalesced request's rows and their bytes."""
    uris = batch["file"].dictionary_encode()
    starts = batch["offset"].to_numpy()
    ends = starts + batch["length"].to_numpy()
    is_request_start = ragged.run_start_mask(
        uris.indices.to_numpy(), starts // _REQUEST_BYTES
    )
    is_request_start[1:] |= starts[1:] > ends[:-1] + _MAX_GAP_BYTES
    for rows in ragged.iter_run_slices(is_request_start):
        uri, read_start, read_end = (
            uris[rows.start].as_py(),
            int(starts[rows.start]),
            int(ends[rows].max()),
        )
        with open_input(uri) as source:
            data = source.read_at(read_end - read_start, read_start)
        if len(data) < read_end - read_start:
            raise OSError(f"{uri} ends before byte {read_end}.")
        yield batch[rows], [
            data[start - read_start : end - read_start]
            for start, end in zip(starts[rows], ends[rows])
        ]


def _resolve_arrow_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{path}")
