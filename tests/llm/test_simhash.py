import random

import numpy as np
import pytest
import xxhash

from shoptide.llm import queries
from shoptide.llm.bk_trees import BKForest
from shoptide.llm.corpus import table
from shoptide.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicates,
)
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    preserves_conflicting_columns,
    documents,
    generate_text,
)
from tests.support import frame, in_order, rows_of


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def reference_clusters(rows):
    fingerprints = [reference_fingerprint(text) for _, text, *_ in rows]
    roots = find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 4)
    )

    def get_canonical_doc_id(fingerprint):
        members = {
            row[0]
            for row, other in zip(rows, fingerprints)
            if roots[other] == roots[fingerprint]
        }
        return min(members - {None}, default=None)

    return [
        (row[0], fingerprint, get_canonical_doc_id(fingerprint))
        for row, fingerprint in zip(rows, fingerprints)
    ]


def generate_clustered_fingerprints(seed, count):
    """Generate a dense cluster of fingerprints, a chain with Hamming distances near the search radius, and outliers."""
    rng = random.Random(seed)

    def flip_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(count):
        chain.append(flip_bits(chain[-1], rng.choice([3, 4, 4, 5])))
    cluster = [flip_bits(centre, rng.randrange(8)) for _ in range(count)]
    return np.array(
        sorted({*chain, *cluster, *(rng.getrandbits(64) for _ in range(count))}),
        np.uint64,
    ).view(np.int64)


@pytest.mark.parametrize("radius", [0, 4, 9])
def test_bk_tree_finds_all_pairs_within_radius_without_full_scan(radius):
    values = generate_clustered_fingerprints(radius, 300)
    shards = np.zeros(len(values), np.int64)
    distances = np.concatenate(
        [
            distance
            for *_, distance in BKForest(shards, values).visits(shards, values, radius)
        ]
    )
    assert np.count_nonzero(distances <= radius) == len(
        find_pairs_within_radius(values.tolist(), radius)
    )
    assert len(distances) < (0.05 + radius / 10) * len(values) ** 2


@pytest.mark.parametrize(
    ("in_task", "broadcast"),
    [(512, 0), (8, 9999), (20, 0)],
    ids=["tasks", "broadcast", "split"],
)
def test_each_distribution_strategy_matches_brute_force_components(
    spark, in_task, broadcast
):
    values = generate_clustered_fingerprints(1, 200).tolist()
    edges = rows_of(
        build_fingerprint_edges(
            frame(spark, "fingerprint bigint", zip(values)), 4, in_task, broadcast
        )
    )
    assert find_connected_components(values, edges) == find_connected_components(
        values, find_pairs_within_radius(values, 4)
    )


def test_deduplicates_edge_case_rows_and_near_duplicates(spark):
    original = generate_text(1, 3000)
    duplicates = [
        (3, original),
        (2, original.upper()),
        (4, original + " more"),
        (None, original),
    ]
    rows = [*EDGE_CASE_ROWS, *duplicates, (5, generate_text(2, 3000))]
    actual = rows_of(find_near_duplicates(documents(spark, rows)))
    assert in_order(
        (doc_id, value % 2**64, canonical_id) for doc_id, value, canonical_id in actual
    ) == in_order(reference_clusters(rows))

    deduped_df = drop_near_duplicates(documents(spark, rows))
    assert [doc_id for doc_id, in rows_of(deduped_df.select("doc_id"))] == [
        None,
        -9007,
        2,
        5,
        9001,
        9004,
        9005,
        9006,
    ]
    assert preserves_conflicting_columns(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_stored_corpus_matches_reference_clusters(spark, data_dir):
    rows = rows_of(
        table(spark, data_dir / "sf0.01", "documents").select("doc_id", "text")
    )
    expected = [
        (doc_id, f"{value:016x}", canonical_id)
        for doc_id, value, canonical_id in reference_clusters(rows)
    ]
    assert (
        rows_of(queries.near_duplicate_classes(spark, data_dir / "sf0.01")) == expected
    )
