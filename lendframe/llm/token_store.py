"""On-disk token id store that compresses each document independently with a shared zstandard dictionary.

A store is a directory with the following layout:

``manifest.json``    id width, end id, and the SHA-256 of dictionary and tokenizer; written last as the commit marker
``dictionary.zstd``  the compression dictionary, trained on serialized id arrays
``shards/*.bin``     the dictionary's SHA-256, then one zstandard frame of little-endian ids per document
``index.parquet``    per document ``doc_id``, ``start``, ``n_tokens``, and its frame's ``shard``, ``offset``, ``length``

Fetching a short document takes one small read, and the dictionary compensates for its limited compression context.
"""

import hashlib
import json
import uuid
from collections.abc import Iterator, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendframe.errors import LendframeError
from lendframe.llm import chunks, files, ragged, vocabularies
from lendframe.llm.documents import id_sort_key, staged, sanitize_text
from lendframe.sources import storage

DICTIONARY_BYTES = 110 * 1024
DICTIONARY_DOCUMENTS = 2000
# The dictionary targets short documents and is trained only on those, which also bounds the sample size in bytes.
SHORT_DOCUMENT_BYTES = 8 * 1024

_LOCATIONS_SCHEMA = "doc_id long, part int, start long, n_tokens long, shard string, offset long, length long"
_INDEX_SCHEMA = (
    "doc_id long, start long, n_tokens long, shard string, offset long, length long"
)


class TokenIdSerializer:
    """Serializes texts as little-endian token id arrays, calling the tokenizer once per distinct chunk."""

    def __init__(self, tokenizer_json: str, split_table: np.ndarray, end_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts, self._end_id = split_table, end_id
        self._added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self.id_type = np.dtype(
            "<u2"
            if max(self._tokenizer.get_vocab_size() - 1, end_id) < 2**16
            else "<u4"
        )

    def serialize(self, texts: pa.Array, chunk_cache: chunks.ChunkCache) -> list[bytes]:
        """Return each text's token ids followed by the end id. ``chunk_cache`` memoizes ``encode``."""
        distinct_chunks, chunk_indices, offsets = chunks.split(texts, self._cuts)
        encoded = pa.array(
            [
                *chunk_cache(distinct_chunks),
                np.array(self._end_id, self.id_type).tobytes(),
            ],
            pa.large_binary(),
        )
        terminated_indices = np.insert(chunk_indices, offsets[1:], len(distinct_chunks))
        chunks_per_text = ragged.to_lists(
            encoded.take(terminated_indices), offsets + np.arange(len(offsets))
        )
        return pc.binary_join(
            chunks_per_text, pa.scalar(b"", pa.large_binary())
        ).to_pylist()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Encode each text as token ids. Plain words use the tokenizer model directly, which is several times faster."""
        is_plain, words = np.zeros(len(texts), bool), []
        if self._cuts.any():
            is_plain, words = vocabularies.pretokenize_plain_words(
                texts, self._added_tokens
            )
        tokenized_words = map(self._tokenizer.model.tokenize, words)
        ids = []
        offsets = [0]
        for text, is_word in zip(texts, is_plain.tolist()):
            if is_word:
                ids += [token.id for token in next(tokenized_words)]
            else:
                ids += self._tokenizer.encode(
                    text.decode(), add_special_tokens=False
                ).ids
            offsets.append(len(ids))
        return (
            ragged.to_binary(np.array(ids, self.id_type), np.array(offsets))
            .to_numpy(zero_copy_only=False)
            .tolist()
        )


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    *,
    end_id: int,
    order_by: Sequence[Column] | None = None,
    dictionary_documents: int = DICTIONARY_DOCUMENTS,
    level: int = 3,
) -> None:
    """Tokenize each text in full, append ``end_id`` and write a new store in ascending ``order_by`` (default ``doc_id``).

    All rows are written, including duplicates. A null or empty text is stored as just the end id, null ids sort last,
    and ties are broken by a hash of id and text. Empty input produces an empty store. The dictionary is trained on at
    most ``dictionary_documents`` short documents, and is empty if there are too few to train on. Shard names are unique
    per task attempt and only shards listed in the index are read, so output from failed attempts is ignored.
    """
    spark = docs.sparkSession
    if storage.list_names(spark, path):
        raise LendframeError(
            f"{path} is not empty; a token store is written to a new folder."
        )
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    serializer_args = (
        tokenizer_json,
        vocabularies.build_safe_split_table(json.loads(tokenizer_json)),
        end_id,
    )
    serializer = TokenIdSerializer(*serializer_args)
    dictionary = _train_dictionary(docs, serializer, dictionary_documents, level)
    dictionary_hash = hashlib.sha256(dictionary)

    shard_dir = files.create_directory(spark, f"{path}/shards")
    with files.open_output(files.resolve_uri(spark, f"{path}/dictionary.zstd")) as sink:
        sink.write(dictionary)

    sort_columns = [
        *(order_by or [id_sort_key("doc_id")]),
        F.xxhash64("doc_id", "text"),
    ]
    sort_key = F.struct(
        *[column.alias(f"key_{i}") for i, column in enumerate(sort_columns)]
    )
    texts = docs.select(
        F.col("doc_id").cast("long"),
        sort_key.alias("order"),
        sanitize_text().alias("text"),
    )
    # The staged row id lets range partitioning split duplicate rows across partitions, and is stable across retries.
    frames = _compress(texts, serializer_args, dictionary, level).withColumn(
        "row", F.monotonically_increasing_id()
    )
    with staged(frames, "token-frames") as staged_frames:
        sorted_frames = staged_frames.orderBy("order", "row").select(
            "doc_id", "n_tokens", "frame"
        )
        with staged(
            _write_shards(sorted_frames, shard_dir, dictionary_hash.digest()),
            "token-places",
        ) as locations:
            _with_global_starts(locations).write.parquet(f"{path}/index.parquet")

    manifest = {
        "id_bytes": serializer.id_type.itemsize,
        "end_id": end_id,
        "dictionary_sha256": dictionary_hash.hexdigest(),
        "tokenizer_sha256": hashlib.sha256(tokenizer_json.encode()).hexdigest(),
    }
    storage.write_marker(spark, f"{path}/manifest.json", manifest)


def read_token_store(
    spark: SparkSession, path: str, where: Column | str | None = None
) -> DataFrame:
    """Read a token store as ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers).

    ``start`` is the document's global token offset. ``where`` filters the index, so only matching frames are read.
    Fails if the dictionary's checksum does not match the manifest or the shard headers.
    """
    manifest = storage.read_json(
        spark, f"{path}/manifest.json", "the manifest of a token store"
    )
    store_uri = files.resolve_uri(spark, path)
    id_type = f"<u{manifest['id_bytes']}"
    with files.open_input(f"{store_uri}/dictionary.zstd") as source:
        dictionary = source.read()
    dictionary_digest = hashlib.sha256(dictionary).digest()
    if dictionary_digest.hex() != manifest["dictionary_sha256"]:
        raise LendframeError(
            f"The dictionary in {path} is not the one that the store was written with."
        )

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary)
        )
        for batch in batches:
            for shard_path in batch["file"].unique().to_pylist():
                _check_header(shard_path, dictionary_digest)
            for rows, frames in files.read_ranges(batch):
                ids = [
                    np.frombuffer(codec.decompress(frame), id_type) for frame in frames
                ]
                token_counts = np.fromiter(map(len, ids), np.int64)
                ids_uint32 = ragged.to_binary(
                    np.concatenate(ids, dtype="<u4"),
                    ragged.lengths_to_offsets(token_counts),
                )
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"],
                        "start": rows["start"],
                        "n_tokens": token_counts,
                        "ids": ids_uint32,
                    }
                )

    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index.parquet")
    selected = index if where is None else index.filter(where)
    ranges = selected.withColumn(
        "file", F.concat(F.lit(f"{store_uri}/shards/"), "shard")
    ).drop("shard", "n_tokens")
    return files.partition_by_file_offset(ranges).mapInArrow(
        decompress, "doc_id long, start long, n_tokens long, ids binary"
    )


def _train_dictionary(
    docs: DataFrame, serializer: TokenIdSerializer, sample_size: int, level: int
) -> bytes:
    # Downsample by hash first so each task contributes only a few candidate rows.
    hash_bucket = F.pmod(F.xxhash64("doc_id", "text"), F.lit(max(docs.count(), 1)))
    sample = (
        docs.select(hash_bucket.alias("draw"), sanitize_text().alias("text"))
        .filter(
            (F.col("draw") < 2 * sample_size)
            & (F.octet_length("text") <= SHORT_DOCUMENT_BYTES)
        )
        .orderBy("draw", "text")
        .limit(sample_size)
    )
    texts = pa.array([row.text for row in sample.collect()], pa.string())
    id_arrays = serializer.serialize(texts, chunks.ChunkCache(serializer.encode))
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, id_arrays, k=200, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _compress(
    texts: DataFrame, serializer_args: tuple, dictionary: bytes, level: int
) -> DataFrame:
    @F.arrow_udf("n_tokens long, frame binary")
    def tokenize_and_compress(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        serializer = TokenIdSerializer(*serializer_args)
        chunk_cache = chunks.ChunkCache(serializer.encode)
        codec = zstandard.ZstdCompressor(
            level,
            zstandard.ZstdCompressionDict(dictionary),
            write_checksum=True,
            write_dict_id=False,
        )
        for batch in ragged.iter_text_batches(batches):
            id_arrays = serializer.serialize(batch, chunk_cache)
            token_counts = pa.array(
                [len(array) // serializer.id_type.itemsize for array in id_arrays],
                pa.int64(),
            )
            frames = pa.array(
                [codec.compress(array) for array in id_arrays], pa.binary()
            )
            yield pa.StructArray.from_arrays(
                [token_counts, frames], ["n_tokens", "frame"]
            )

    return texts.withColumn("result", tokenize_and_compress("text")).select(
        "doc_id", "order", "result.*"
    )


def _write_shards(sorted_frames: DataFrame, shard_dir: str, header: bytes) -> DataFrame:
    """Write one shard per partition and return the document locations, with ``start`` relative to the shard."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        shard_name = f"{partition_id:06d}-{uuid.uuid4().hex}.bin"
        byte_offset = len(header)
        token_offset = 0
        with files.open_output(f"{shard_dir}/{shard_name}") as sink:
            sink.write(header)
            for batch in chain([first_batch], batches):
                data, frame_offsets = ragged.from_binary(batch["frame"])
                doc_starts = token_offset + ragged.lengths_to_offsets(
                    batch["n_tokens"].to_numpy()
                )
                sink.write(data)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "part": np.full(len(batch), partition_id, np.int32),
                        "start": doc_starts[:-1],
                        "n_tokens": batch["n_tokens"],
                        "shard": pa.repeat(shard_name, len(batch)),
                        "offset": byte_offset + frame_offsets[:-1],
                        "length": np.diff(frame_offsets),
                    }
                )
                byte_offset, token_offset = byte_offset + len(data), doc_starts[-1]

    return sorted_frames.mapInArrow(write_partition, _LOCATIONS_SCHEMA)


def _with_global_starts(locations: DataFrame) -> DataFrame:
    totals = locations.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    offsets = totals.select(
        "part",
        (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"),
    )
    # The broadcast has one row per partition, so its size is independent of the document count.
    return locations.join(F.broadcast(offsets), "part").select(
        "doc_id",
        (F.col("start") + F.col("before")).alias("start"),
        "n_tokens",
        "shard",
        "offset",
        "length",
    )


def _check_header(shard_path: str, expected_header: bytes) -> None:
    with files.open_input(shard_path) as source:
        if source.read(len(expected_header)) != expected_header:
            raise OSError(f"{shard_path} was written with another dictionary.")
