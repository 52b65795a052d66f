"""Write WARC archives into ZIP packages and read them by byte range without extraction.

As in WACZ, a package stores its archives under ``archive/`` without ZIP compression and its CDXJ indexes under
``indexes/``. The ZIP directory gives each archive's offset and the index gives each record's offset within it, so any
task can fetch any record. Reading takes two steps, and the index can be filtered like any DataFrame in between::

    index = read_index(list_packages(spark, folder))
    records = read_records(index.where(F.col("url").contains(".org/")))
"""

import hashlib
import json
import posixpath
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lendframe.errors import LendframeError
from lendframe.llm import files, ragged, warc_records, zip_directory
from lendframe.llm.documents import id_sort_key, replicate_rows, stage_dataframe
from lendframe.operators.joins import lookup_join
from lendframe.session import get_shuffle_partitions
from lendframe.sources import storage

PACKAGE_BYTES = 1024**3

_MANIFEST = "packages.parquet"
_ARCHIVE_NAME = "data.warc.gz"
# Capped because each package's index is sorted in memory.
_MAX_INDEX_BYTES = 32 * 1024 * 1024
_ENTRIES_PER_BATCH = 10_000

_LOCATION_FIELDS = [("file", pa.string()), ("offset", pa.int64())]
_INDEX_SCHEMA = pa.schema(
    [
        *_LOCATION_FIELDS,
        ("length", pa.int64()),
        *[(name, pa.string()) for name in ("url", "mime", "digest")],
    ]
)
_RECORDS_SCHEMA = pa.schema(
    [
        *_LOCATION_FIELDS,
        *[
            (name, pa.string())
            for name in ("record_id", "record_type", "url", "date", "refers_to_id")
        ],
        ("page_id", pa.int64()),
        ("payload", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("error", pa.string()),
    ]
)


def write_packages(
    pages: DataFrame,
    folder: str,
    *,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
    package_bytes: int = PACKAGE_BYTES,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new folder, with ``date`` as its capture time.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest id (nulls last), then the
    smallest URL, becomes the response record. All others, including exact duplicates of that row, become revisit
    records. A null ``html`` is written as an empty payload, a missing URL as ``about:blank``, and characters that are
    invalid in a URI are percent-encoded. Other columns are ignored, and empty input produces no packages.

    File names are unique per task attempt, and only packages listed in the folder's manifest are considered committed.
    """
    spark = pages.sparkSession
    if storage.list_names(spark, folder):
        raise LendframeError(
            f"{folder} is not empty; packages are written to a new folder."
        )
    write = partial(
        _write_partition,
        files.create_directory(spark, f"{folder}/packages"),
        date,
        package_bytes,
    )
    _prepare_records(pages, min_revisit_bytes).mapInArrow(
        write, "name string"
    ).write.parquet(f"{folder}/{_MANIFEST}")


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """List package paths as ``file`` from the folder's manifest, falling back to its ``.wacz`` and ``.zip`` files."""
    if storage.exists(spark, f"{folder}/{_MANIFEST}"):
        manifest = spark.read.parquet(f"{folder}/{_MANIFEST}")
        return manifest.select(
            F.concat(
                F.lit(f"{files.resolve_uri(spark, folder)}/packages/"), "name"
            ).alias("file")
        )
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{wacz,zip}")
        .load(folder)
    )
    return listing.select(F.col("path").alias("file"))


def read_index(packages: DataFrame) -> DataFrame:
    """Read each index entry's ``url``, ``mime``, ``digest``, and ``offset`` and ``length`` within the package ``file``.

    Fails with the package's path if it is not a ZIP file, has no index, or applies ZIP compression to an indexed archive.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["file"].to_pylist())
        for entries in batched(
            chain.from_iterable(map(_read_index_entries, paths)), _ENTRIES_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)

    repartitioned = packages.select("file").repartition(
        get_shuffle_partitions(packages.sparkSession), "file"
    )
    return repartitioned.mapInArrow(read_partition, from_arrow_schema(_INDEX_SCHEMA))


def read_records(index: DataFrame) -> DataFrame:
    """Read the record for each index row. Malformed records have only ``file``, ``offset`` and ``error`` set."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ranges in chain.from_iterable(map(files.read_ranges, batches)):
            records = [
                {**location, **_try_parse_record(data)}
                for location, data in zip(rows.to_pylist(), ranges)
            ]
            yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)

    return files.partition_by_file_offset(
        index.select("file", "offset", "length")
    ).mapInArrow(read_partition, from_arrow_schema(_RECORDS_SCHEMA))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns from the referenced record, and add that record's page id as ``refers_to``.

    Drop ``payload`` first if only its size and digest are needed. Unmatched revisits keep their nulls.
    """
    records = stage_dataframe(records, "warc-records")
    payload_columns = [
        name
        for name in ("payload", "payload_bytes", "payload_digest")
        if name in records.columns
    ]
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals = records.where(~is_revisit)
    targets = originals.select(
        F.col("record_id").alias("refers_to_id"),
        F.col("page_id").alias("refers_to"),
        *payload_columns,
    )
    revisits = records.where(is_revisit).drop(*payload_columns)
    targets = targets.dropDuplicates(["refers_to_id"])
    resolved = lookup_join(
        revisits, targets, "refers_to_id", "left", row_id="record_id"
    )
    return originals.unionByName(resolved, allowMissingColumns=True)


def _record_id(*key_columns: Column | str) -> Column:
    hex_digest = F.md5(F.to_json(F.struct(*key_columns)))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _prepare_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build response and revisit rows. Each task shuffles a distinct payload at most once; revisits omit the payload."""
    page = F.struct(
        id_sort_key("page_id").alias("rank"), F.col("url").cast("binary").alias("url")
    )
    rows = pages.select(
        page.withField("page_id", F.col("page_id").cast("long")).alias("page"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    )
    metadata = {
        "payload_bytes": F.length("payload"),
        "sha1": F.unhex(F.sha1("payload")),
    }
    should_deduplicate = F.length("payload") >= min_revisit_bytes
    # SHA-1 collisions can be crafted, so deduplicate on SHA-256.
    candidates = rows.where(should_deduplicate).withColumn(
        "content", F.unhex(F.sha2("payload", 256))
    )

    deduped = candidates.groupBy("content").agg(
        F.min("page").alias("page"), F.any_value("payload").alias("payload")
    )
    responses = deduped.select(
        "page", "payload", _record_id("content").alias("record_id")
    )
    if min_revisit_bytes > 0:
        unique_id = _record_id("page", F.monotonically_increasing_id())
        responses = responses.unionByName(
            rows.where(~should_deduplicate).withColumn("record_id", unique_id)
        )

    page_counts = stage_dataframe(
        candidates.withColumns(metadata).groupBy("content", "page", *metadata).count(),
        "page-digests",
    )
    first_pages = page_counts.groupBy("content").agg(F.min("page").alias("first_page"))
    revisit_count = F.col("count") - (F.col("page") == F.col("first_page")).cast("long")
    revisit_pages = lookup_join(
        page_counts, first_pages, "content", row_id="page"
    ).withColumn("count", revisit_count)
    revisits = replicate_rows(revisit_pages, "count", "page").select(
        "page",
        *metadata,
        _record_id("content", "page", "copy").alias("record_id"),
        _record_id("content").alias("refers_to_id"),
    )
    records = responses.withColumns(metadata).unionByName(
        revisits, allowMissingColumns=True
    )
    return records.select("page.*", "*").drop("page")


def _write_partition(
    folder: str, date: str, package_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in ragged.iter_text_batches(batches, "payload")
        for page in batch.to_pylist()
    )
    for first_page in pages:
        name = f"{uuid.uuid4().hex}.wacz"
        with files.open_output(f"{folder}/{name}") as sink, zipfile.ZipFile(
            sink, "w"
        ) as package:
            _write_package(package, chain([first_page], pages), date, package_bytes)
        yield pa.record_batch({"name": [name]})


def _write_package(
    package: zipfile.ZipFile, pages: Iterator[dict], date: str, package_bytes: int
) -> None:
    """Write records until ``pages`` is exhausted or a size limit is reached, then the index and ``datapackage.json``."""
    index_lines = []
    index_bytes = 0
    offset = 0
    archive_hash = hashlib.sha256()
    archive_path = f"archive/{_ARCHIVE_NAME}"
    index_path = "indexes/index.cdxj"
    with package.open(archive_path, "w", force_zip64=True) as archive:
        for page in pages:
            record = warc_records.format_record(page, date)
            index_lines.append(
                warc_records.format_index_line(
                    page, date, _ARCHIVE_NAME, offset, len(record)
                )
            )
            archive.write(record)
            archive_hash.update(record)
            offset, index_bytes = offset + len(record), index_bytes + len(
                index_lines[-1]
            )
            if offset >= package_bytes or index_bytes >= _MAX_INDEX_BYTES:
                break
    index = b"".join(sorted(index_lines))
    package.writestr(index_path, index)
    members = [
        (archive_path, offset, archive_hash),
        (index_path, len(index), hashlib.sha256(index)),
    ]
    resources = [
        {
            "name": posixpath.basename(path),
            "path": path,
            "bytes": size,
            "hash": f"sha256:{digest.hexdigest()}",
        }
        for path, size, digest in members
    ]
    package.writestr(
        "datapackage.json",
        json.dumps({"profile": "data-package", "resources": resources}),
    )


def _read_index_entries(file: str) -> Iterator[dict]:
    try:
        with files.open_input(file) as source:
            members = zip_directory.read_directory(source)
            index_names = [
                name
                for name in members
                if name.removesuffix(".gz").endswith((".cdx", ".cdxj"))
            ]
            if not index_names:
                raise ValueError("It has no index.")
            archive_offsets = {}
            for line in chain.from_iterable(
                _read_index_lines(source, members[name]) for name in index_names
            ):
                entry = warc_records.parse_index_line(line)
                if (archive := entry["filename"]) not in archive_offsets:
                    member = members.get(f"archive/{archive}") or members[archive]
                    if member.method != zip_directory.STORED:
                        raise ValueError(
                            f"Its archive {archive} is compressed as a whole."
                        )
                    archive_offsets[archive] = zip_directory.read_data_offset(
                        source, member
                    )
                location = {
                    "offset": archive_offsets[archive] + int(entry["offset"]),
                    "length": int(entry["length"]),
                }
                yield {**entry, "file": file, **location}
    except (ValueError, LookupError, zlib.error) as error:
        raise ValueError(f"Cannot read the package {file}: {error}") from error


def _read_index_lines(
    source: pa.NativeFile, member: zip_directory.ZipMember
) -> Iterator[bytes]:
    chunks = zip_directory.stream_member(source, member)
    partial_line = b""
    for chunk in chain(
        _decompress_gzip_stream(chunks) if member.name.endswith(".gz") else chunks,
        [b"\n"],
    ):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from (
            line for line in lines if line.strip() and not line.startswith(b"!meta")
        )


def _decompress_gzip_stream(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress a stream of concatenated gzip members."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data


def _try_parse_record(data: bytes) -> dict:
    try:
        return warc_records.parse_record(data)
    except (ValueError, OSError, EOFError, zlib.error) as error:
        return {"error": str(error)}
