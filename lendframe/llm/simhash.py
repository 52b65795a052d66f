"""Group near-duplicate documents by SimHash fingerprint, without missing any pair within the Hamming radius.

Fingerprints within Hamming distance ``r`` agree on at least one of any ``r + 1`` blocks of bits, so they are compared
only within buckets that share a block, using bit-sliced counters. Large buckets are split into tiles, and each pair of
tiles is processed separately. Buckets too large to tile are rebucketed by their remaining bits. Tasks return spanning
edges rather than all matching pairs.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendframe.llm import bit_slices, ragged
from lendframe.llm.components import connected_components
from lendframe.llm.documents import (
    DOC_KEY_COLUMNS,
    select_with_keys,
    hash_non_text_columns,
    pack_documents,
    stage_dataframe,
    unpack_documents,
)
from lendframe.llm.words import split_words
from lendframe.operators.joins import lookup_join
from lendframe.session import get_shuffle_partitions

HASH_SEED = 42
TILE_SIZE = 2048

_MAX_TILES = 16
_BUCKET_COLUMNS = ["fixed_bits", "bucket"]
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of the full text, as a long.

    Words are split on ASCII whitespace and A-Z are lowercased. Each shingle is joined with spaces and hashed with
    XXH64, and a bit is set if it is set in more than half of the hashes. A text with fewer than ``shingle_words`` words
    is a single shingle; a null or blank text returns 0.
    """

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in ragged.iter_text_batches(batches):
            yield pa.array(_compute_fingerprints(texts, shingle_words))

    return simhash(text.cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    radius: int = 4,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``radius``. Null and blank texts have fingerprint 0
    and are matched like any other. Duplicate rows are preserved, a shared id alone does not connect rows, and a group
    with only null ids has a null ``component_id``. ``tile_size`` affects only load balancing.
    """
    return _assign_groups(docs, shingle_words, radius, tile_size).select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep exactly one row, unchanged, per group from ``find_near_duplicate_groups``: the one with the smallest id.

    Null ids sort last. Ties are broken by a hash of the row's content.
    """
    grouped = _assign_groups(docs, shingle_words, radius, TILE_SIZE)
    is_representative = (F.col("doc_rank") == F.col("first.doc_rank")) & (
        F.col("row_key") == F.col("first.row_key")
    )
    representative_keys = stage_dataframe(
        grouped.filter(is_representative).select(DOC_KEY_COLUMNS).distinct(),
        "group-firsts",
    )
    duplicate_rank = F.row_number().over(
        Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("other_columns")
    )
    packed_docs = pack_documents(
        docs, hash_non_text_columns(docs).alias("other_columns")
    ).withColumn("copy", duplicate_rank)
    return unpack_documents(
        packed_docs.filter(F.col("copy") == 1).join(
            representative_keys, DOC_KEY_COLUMNS, "left_semi"
        )
    )


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) giving distinct fingerprints the same components as all pairs within ``radius``."""
    if not 0 <= radius < 64:
        raise ValueError("The radius must be from 0 to 63 bits.")
    block_masks = _block_masks(radius)
    initial_masks = (
        fingerprints.sparkSession.range(1)
        .toDF("fixed_bits")
        .select(block_masks)
        .first()[0]
    )
    members = fingerprints.withColumn(
        "blocks", F.lit(initial_masks).cast("array<long>")
    )

    finalized_members = []
    while True:
        members = members.select("fingerprint", F.explode("blocks").alias("fixed_bits"))
        members = members.withColumn(
            "bucket", F.col("fingerprint").bitwiseAND(F.col("fixed_bits"))
        )
        needs_rebucketing = (F.col("count") > _MAX_TILES * tile_size) & (
            64 - F.bit_count("fixed_bits") > radius
        )
        large_bucket_counts = (
            members.groupBy(*_BUCKET_COLUMNS).count().filter(F.col("count") > tile_size)
        )
        large_buckets = stage_dataframe(
            large_bucket_counts.withColumn(
                "blocks", F.when(needs_rebucketing, block_masks)
            ),
            "crowded-buckets",
        )
        members_with_counts = lookup_join(
            members, large_buckets, _BUCKET_COLUMNS, "left", row_id="fingerprint"
        )
        finalized_members.append(members_with_counts.filter(F.col("blocks").isNull()))
        if large_buckets.filter(F.col("blocks").isNotNull()).isEmpty():
            return _compare_within_buckets(
                reduce(DataFrame.unionByName, finalized_members), radius, tile_size
            )
        members = stage_dataframe(
            members_with_counts.filter(F.col("blocks").isNotNull()), "crowded-members"
        )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = split_words(texts)
    words = words._replace(data=np.frombuffer(words.data.tobytes().lower(), np.uint8))
    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    shingle_starts = ragged.range_indices(words.offsets[:-1], n_shingles)
    text_indices = ragged.parent_indices(n_shingles)
    shingles = words.joined(
        shingle_starts,
        np.minimum(shingle_starts + shingle_words, words.offsets[text_indices + 1]),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
        "<u8",
        len(shingle_starts),
    )

    bit_counts = [
        np.bincount(256 * text_indices + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, radius: int, tile_size: int
) -> DataFrame:
    """Return each row's ``DOC_KEY_COLUMNS``, ``doc_id``, ``fingerprint`` and ``first``, its group's representative."""
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word.")
    doc_fingerprints = stage_dataframe(
        select_with_keys(
            docs,
            "doc_id",
            fingerprint(F.col("text"), shingle_words).alias("fingerprint"),
        ),
        "fingerprints",
    )
    distinct_fingerprints = stage_dataframe(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(F.struct(*DOC_KEY_COLUMNS, "doc_id")).alias("first")
        ),
        "classes",
    )
    labels = connected_components(
        find_spanning_edges(
            distinct_fingerprints.select("fingerprint"), radius, tile_size
        )
    )

    labelled = distinct_fingerprints.join(
        labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    labelled = stage_dataframe(
        labelled.withColumn("label", F.coalesce("label", "fingerprint")),
        "labelled-classes",
    )
    representatives = labelled.groupBy("label").agg(F.min("first").alias("first"))
    fingerprint_groups = lookup_join(
        labelled.drop("first"), representatives, "label", row_id="fingerprint"
    ).drop("label")
    return lookup_join(
        doc_fingerprints, fingerprint_groups, "fingerprint", row_id="row_key"
    )


def _block_masks(radius: int) -> Column:
    """Build ``radius + 1`` masks, each extending ``fixed_bits`` with a disjoint block of the remaining bits."""
    free_bits = "filter(sequence(0, 63), bit -> bit_get(fixed_bits, bit) = 0)"
    block_bits = f"filter({free_bits}, (bit, number) -> number % {radius + 1} = block)"
    mask = (
        f"aggregate({block_bits}, fixed_bits, (bits, bit) -> bits | shiftleft(1L, bit))"
    )
    return F.expr(f"transform(sequence(0, {radius}), block -> {mask})")


def _compare_within_buckets(
    members: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Group each bucket by tile pair, so that every two members share a group, and emit each group's spanning edges."""
    n_tiles = F.ceil(F.coalesce("count", F.lit(1)) / tile_size)
    tile = F.pmod(F.xxhash64("fingerprint"), n_tiles)
    other_tile = F.col("other_tile")
    return (
        members.withColumn("other_tile", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .select(
            F.xxhash64(
                *_BUCKET_COLUMNS,
                F.least(tile, other_tile),
                F.greatest(tile, other_tile),
            ).alias("group"),
            "fingerprint",
        )
        .repartition(get_shuffle_partitions(members.sparkSession), "group")
        .sortWithinPartitions("group", "fingerprint")
        .mapInArrow(partial(_link_groups, radius), "a long, b long")
    )


def _link_groups(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_edges(groups: pa.RecordBatch) -> pa.RecordBatch:
        fingerprints = groups["fingerprint"].to_numpy()
        is_group_start = ragged.run_start_mask(groups["group"].to_numpy())
        roots = fingerprints[
            bit_slices.cluster_fingerprints(
                fingerprints.view(np.uint64), is_group_start, radius
            )
        ]
        return pa.record_batch({"a": roots, "b": fingerprints}).filter(
            roots != fingerprints
        )

    pending_batches = []
    for batch in batches:
        batch = pa.concat_batches([*pending_batches, batch])
        last_group_start = int(
            np.searchsorted(batch["group"].to_numpy(), batch["group"][-1].as_py())
        )
        pending_batches = [batch[last_group_start:]]
        if last_group_start:
            yield build_edges(batch[:last_group_start])
    yield from map(build_edges, pending_batches)
