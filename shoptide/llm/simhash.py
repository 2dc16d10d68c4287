"""Near-duplicate detection with SimHash (Charikar, 2002), using BK-trees for Hamming distance search.

Fingerprints are deduplicated, then sharded using the pigeonhole principle: if the bits are split into ``radius + 1``
blocks, any two fingerprints within the radius match on at least one block. Each shard gets a tree. A small shard's
tree is built and probed in a single task. Trees for oversized shards are broadcast to spread their probes across all
tasks; while too large to broadcast, those shards are split again on the bits that still vary within them. No step
introduces false negatives.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.llm.arrays import expand_run_indices, splitmix64_finalize
from shoptide.llm.bk_trees import BKForest
from shoptide.llm.words import WHITESPACE_TABLE, Words
from shoptide.llm.workers import map_batches, with_text_fields
from shoptide.operators.frames import broadcast_if_small, union_all
from shoptide.operators.graphs import find_connected_components
from shoptide.operators.skew import salted_lookup_join
from shoptide.session import truncate_lineage, get_shuffle_partitions

_SEED = 42
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def find_near_duplicates(
    docs: DataFrame, shingle_size: int = 4, radius: int = 4
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its component.

    Documents are connected if their fingerprints differ in at most ``radius`` bits. Null and empty texts have
    fingerprint 0 and match like any other. Duplicate rows are preserved. Null ids are ignored when choosing
    ``component_id``, which is null only if every id in the component is null. Empty input returns no rows. Texts of
    any length are processed in full, and other columns are dropped.
    """
    fingerprints = truncate_lineage(
        with_fingerprints(docs, shingle_size).select("doc_id", "fingerprint")
    )
    clusters = _find_duplicate_clusters(fingerprints, F.col("doc_id"), radius)
    members = salted_lookup_join(fingerprints, clusters, ["fingerprint"])
    return members.select("doc_id", "fingerprint", F.col("first").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 4, radius: int = 4
) -> DataFrame:
    """Deduplicate to exactly one row per ``find_near_duplicates`` component, keeping the row with the smallest id.

    All columns are preserved, regardless of name. Null ids sort last, and ties are broken by the hash of the text.
    """
    row_key = F.struct(
        F.isnull("doc_id").alias("unknown"),
        "doc_id",
        F.xxhash64("text").alias("content"),
    )
    hashed = with_fingerprints(
        docs.select(row_key.alias("identity"), "text"), shingle_size
    )
    canonical_keys = (
        _find_duplicate_clusters(hashed, F.col("identity"), radius)
        .filter("first = own_first")
        .selectExpr("first AS identity")
    )
    unique_docs = docs.select(
        row_key.alias("identity"), F.struct("*").alias("row")
    ).dropDuplicates(["identity"])
    return unique_docs.join(canonical_keys, "identity").select("row.*")


def with_fingerprints(docs: DataFrame, shingle_size: int = 4) -> DataFrame:
    """Add a SimHash ``fingerprint``, in which a bit is set if it is set in over half of the text's shingle hashes.

    Text is split on ASCII whitespace, with A to Z lowercased. A shingle is ``shingle_size`` consecutive words joined
    by spaces, or all words of a shorter text, and is hashed with XXH64. Texts of any length are processed in full.
    """

    def compute_fingerprints(texts: pa.Array) -> list:
        words = Words(texts, WHITESPACE_TABLE)
        shingle_counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
        text_idx, offsets = expand_run_indices(shingle_counts)
        first = words.first[text_idx] + offsets
        starts = words.bounds[first]
        ends = (
            words.bounds[np.minimum(first + shingle_size, words.first[text_idx + 1])]
            - 1
        )
        shingles = map(words.data.__getitem__, map(slice, starts.data, ends.data))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(text_idx)
        )

        # A 256-bin histogram per byte takes eight passes over the hashes, whereas counting each bit would take 64.
        histograms = (
            np.bincount(256 * text_idx + byte, minlength=256 * len(texts))
            for byte in hashes.view("8u1").T
        )
        bit_counts = np.hstack(
            [histogram.reshape(-1, 256) @ _BITS_OF_BYTE for histogram in histograms]
        )
        return [
            np.packbits(
                2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little"
            )
            .view("<i8")
            .ravel()
        ]

    return with_text_fields(docs, "text", compute_fingerprints, "fingerprint long")


def build_fingerprint_edges(
    fingerprints: DataFrame,
    radius: int,
    max_shard_rows: int = 512,
    max_broadcast_rows: int = 50_000,
) -> DataFrame:
    """Build ``node``, ``other`` edges with the same components as all pairs of distinct fingerprints within ``radius``.

    A shard is oversized if it has more than ``max_shard_rows`` rows. Oversized shards are broadcast once they total
    at most ``max_broadcast_rows`` rows. Neither threshold affects the connected components.
    """
    if not 0 <= radius < 64:
        raise ValueError("the radius must be from 0 to 63 bits")
    members = fingerprints.select(
        F.lit(0).cast("long").alias("shard"), "fingerprint", F.expr("-1L AS varying")
    )
    edge_dfs = []
    while True:
        members = truncate_lineage(_split(members, radius))
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        shards = members.groupBy("shard").agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        oversized = truncate_lineage(
            shards.filter(
                (F.col("size") > max_shard_rows) & (F.bit_count("varying") > radius)
            )
        )
        oversized_row_count = oversized.agg(F.sum("size")).first()[0]
        if not oversized_row_count:
            return union_all([*edge_dfs, _build_edges_by_partition(members, radius)])
        oversized = broadcast_if_small(oversized.drop("size"))
        edge_dfs.append(
            _build_edges_by_partition(members.join(oversized, "shard", "anti"), radius)
        )
        members = members.join(oversized, "shard")
        if oversized_row_count <= max_broadcast_rows:
            return union_all([*edge_dfs, _build_edges_by_broadcast(members, radius)])


def _find_duplicate_clusters(
    fingerprints: DataFrame, row_key: Column, radius: int
) -> DataFrame:
    """Return the minimum ``row_key`` of each fingerprint as ``own_first``, and of its component as ``first``."""
    distinct = truncate_lineage(
        fingerprints.groupBy("fingerprint").agg(F.min(row_key).alias("own_first"))
    )
    components = find_connected_components(
        build_fingerprint_edges(distinct, radius)
    ).toDF("fingerprint", "root")
    clustered = distinct.join(components, "fingerprint", "left")
    clustered = truncate_lineage(
        clustered.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    return salted_lookup_join(
        clustered,
        clustered.groupBy("root").agg(F.min("own_first").alias("first")),
        ["root"],
    )


def _split(members: DataFrame, radius: int) -> DataFrame:
    """Distribute each shard's ``varying`` bits round-robin into blocks, and assign each row one new shard per block."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            shard, value, mask = (
                batch[name].to_numpy().view("u8")
                for name in ("shard", "fingerprint", "varying")
            )
            blocks = np.zeros((radius + 1, len(batch)), np.uint64)
            for i in range(64):
                lowest_bit = mask & -mask
                blocks[i % len(blocks)] |= lowest_bit
                mask = mask ^ lowest_bit
            for block in blocks:
                yield [
                    splitmix64_finalize(
                        splitmix64_finalize(shard + block) + (value & block)
                    ).view("i8"),
                    batch["fingerprint"],
                ]

    return map_batches(members, split_batches, "shard long, fingerprint long")


def _build_edges_by_partition(members: DataFrame, radius: int) -> DataFrame:
    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        pending = np.empty((2, 0), np.int64)
        for batch in batches:
            rows = np.hstack([pending, _stack_shards_and_fingerprints(batch)])
            # Buffer the last shard, since it may continue in the next batch.
            complete, pending = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
            if complete.size:
                yield BKForest(*complete).links(*complete, radius)
        if pending.size:
            yield BKForest(*pending).links(*pending, radius)

    partitioned = members.repartition(
        get_shuffle_partitions(members.sparkSession), "shard"
    )
    return map_batches(
        partitioned.sortWithinPartitions("shard", "fingerprint"),
        find_edges,
        "node long, other long",
    )


def _build_edges_by_broadcast(members: DataFrame, radius: int) -> DataFrame:
    spark = members.sparkSession
    members = members.select("shard", "fingerprint")
    broadcast_forest = spark.sparkContext.broadcast(
        BKForest(*_stack_shards_and_fingerprints(members.toArrow()))
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        return (
            broadcast_forest.value.links(*_stack_shards_and_fingerprints(batch), radius)
            for batch in batches
        )

    probes = members.repartition(get_shuffle_partitions(spark), "fingerprint")
    return map_batches(
        probes.sortWithinPartitions("shard", "fingerprint"),
        find_edges,
        "node long, other long",
    )


def _stack_shards_and_fingerprints(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.stack([batch["shard"].to_numpy(), batch["fingerprint"].to_numpy()])
