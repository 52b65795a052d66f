"""Test SimHash near-duplicate grouping against a brute-force reference implementation."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from lendframe.llm import bit_slices, jobs, ragged
from lendframe.llm.components import connected_components
from lendframe.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_spanning_edges,
)
from tests.llm import support
from tests.llm.support import make_partitioned_df, generate_text, collect_row_counts


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4])
        for i in range(max(len(words) - 3, 1) if words else 0)
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def close_pairs(fingerprints, radius):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= radius
    ]


def expected_groups(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = find_connected_components(fingerprints, close_pairs(fingerprints, 4))
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fingerprint in doc_fingerprints
            if other_fingerprint in components[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


def make_clustered_fingerprints(count, max_bit_flips):
    rng = random.Random(count)
    centres = [rng.getrandbits(64) for _ in range(3)]
    noise_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, max_bit_flips)))
        for _ in range(count)
    )
    return np.array(
        list({rng.choice(centres) ^ mask for mask in noise_masks}), np.uint64
    )


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 8, 63])
def test_bit_sliced_hamming_search_matches_brute_force(radius):
    fingerprints = make_clustered_fingerprints(500, 7)
    group_ids = np.searchsorted([1, 3, 64, 200], np.arange(len(fingerprints)), "right")
    actual = [
        pair
        for pairs in bit_slices.find_pairs_within_radius(
            fingerprints, ragged.run_start_mask(group_ids), radius
        )
        for pair in zip(*pairs)
    ]
    is_match = (np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius) & (
        group_ids[:, None] == group_ids
    )
    assert sorted(actual) == list(zip(*np.nonzero(np.triu(is_match, 1))))


@pytest.mark.parametrize("tile_size", [2048, 16, 4])
def test_bucket_tiling_and_splitting_preserve_connected_components(spark, tile_size):
    fingerprints = make_clustered_fingerprints(500, 6).view(np.int64).tolist()
    edges = find_spanning_edges(
        make_partitioned_df(
            spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
        ),
        4,
        tile_size,
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, close_pairs(fingerprints, 4)
    )


def test_connected_components_handles_chains_stars_and_duplicate_edges(spark):
    edges = [
        *[(i, i + 1) for i in range(100)],
        *[(-1, -i) for i in range(2, 300)],
        (500, 501),
        (501, 500),
    ]
    labels = dict(
        connected_components(
            make_partitioned_df(spark, edges, "a long, b long")
        ).collect()
    )
    actual = {
        node: frozenset(other for other in labels if labels[other] == label)
        for node, label in labels.items()
    }
    assert actual == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_groups_edge_case_documents_and_keeps_one_row_per_group(
    spark, without_broadcast
):
    base_words = generate_text("base", 2000).split()
    near_duplicates = [
        (1000 + step, " ".join([*base_words[: -10 * step], "end"]))
        for step in range(1, 12)
    ]
    rows = [
        *support.make_duplicate_corpus(),
        *near_duplicates,
        (2000, "Two WORDS"),
        (2001, "two\twords"),
        (2001, "É"),
        (2002, "é"),
    ]
    expected = list(expected_groups(rows))
    actual = find_near_duplicate_groups(make_partitioned_df(spark, rows)).collect()
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == Counter(expected)

    docs = support.with_conflicting_columns(
        make_partitioned_df(spark, rows), "fingerprint", "first"
    )
    deduplicated_docs = drop_near_duplicates(docs)
    assert deduplicated_docs.columns == docs.columns
    assert collect_row_counts(deduplicated_docs, "doc_id") == Counter(
        {(component_id,) for *_, component_id in expected}
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_partitioned_df(spark, [])).collect() == []


def test_job_matches_brute_force_on_sample_documents(spark, data_dir, sample_documents):
    expected = expected_groups(
        [(row["doc_id"], row["text"]) for row in sample_documents]
    )
    assert collect_row_counts(jobs.simhash_groups(spark, data_dir)) == Counter(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    )
