"""Exact top-k inner product search using the No Random Access algorithm (NRA: Fagin, Lotem and Naor, 2001).

Candidates are sorted into one list per dimension, and a query scans each list from the end that contributes most to
its score. The scanned entries give lower and upper bounds on each candidate's score. The scan stops once no other
candidate can reach the k highest lower bounds, and exact scores are then computed only for the top k.

Queries and candidates are hash-partitioned into blocks of bounded size, and each pair of blocks (a tile) is one unit
of work. Nothing is broadcast or collected, so both inputs can be arbitrarily large.
"""

import math
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptide.llm.arrays import expand_run_indices
from shoptide.llm.workers import ddl_to_arrow_schema, ship_library
from shoptide.session import truncate_lineage, get_shuffle_partitions

# Scan depths, as fractions of the list length, at which the bounds are checked.
_SCAN_DEPTH_FRACTIONS = (1 / 64, 1 / 4, 7 / 8, 63 / 64, 1)
_QUERY_BATCH_SIZE = 64
# Queries need no sorted lists, so their blocks can be much larger, which reduces candidate replication.
_QUERIES_PER_CANDIDATE = 16
_SCORES_SCHEMA = "query_id long, vec_id long, score long, rough double"


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scale: float = 256,
    block: int = 4096,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``. Components are quantized to ``floor(scale * x)``, and the score is
    the inner product of the quantized vectors. Self-matches are excluded, ties go to the smaller id, and a query with
    fewer than ``k`` candidates returns all of them.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Duplicate ids keep their
    greatest vector. Shorter vectors are zero-padded. A score that overflows 64 bits is ranked as a double and returned
    as null. If either input is empty, so is the result. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    schema = ddl_to_arrow_schema(_SCORES_SCHEMA)
    ship_library(spark)
    queries = _prepare_vectors(queries, scale)
    candidates = _prepare_vectors(candidates, scale)
    row_blocks = queries.count() // (_QUERIES_PER_CANDIDATE * block) + 1
    col_blocks = candidates.count() // block + 1

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        replica_col: str,
        num_replicas: int,
    ):
        tiled = df.withColumn(block_col, F.pmod(F.hash("vec_id"), F.lit(num_blocks)))
        tiled = tiled.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        return tiled.repartition(
            get_shuffle_partitions(spark), "row", "column"
        ).groupBy("row", "column")

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        if not len(query_block) or not len(candidate_block):
            return schema.empty_table()
        return pa.table(
            _search_tile(query_block, candidate_block.sort_by("vec_id"), k),
            schema=schema,
        )

    query_tiles = group_by_tile(queries, "row", row_blocks, "column", col_blocks)
    candidate_tiles = group_by_tile(candidates, "column", col_blocks, "row", row_blocks)
    matches = query_tiles.cogroup(candidate_tiles).applyInArrow(search, _SCORES_SCHEMA)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(
            F.desc("rough"), F.desc("score"), "vec_id"
        )
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def nra_top_k(
    weights: np.ndarray, values: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (scan depth, query indices, top-``k`` candidate indices per query) as queries are resolved.

    ``weights`` has one row of integers per query and ``values`` one per candidate. Ties go to the earlier candidate.
    """
    num_candidates = len(values)
    k = min(k, len(values))
    # A negative weight scans a list in reverse, which is equivalent to a positive weight on the negated list.
    weights = np.maximum(np.hstack([weights, -weights]), 0) * num_candidates
    values = np.vstack([values.T, -values.T])
    # The tiebreaker makes all totals distinct while staying below one unit of score.
    tiebreaker = np.arange(num_candidates - 1, -1, -1).astype(values.dtype)
    sort_order = np.argsort(-values, axis=1)
    sorted_lists = np.take_along_axis(values, sort_order, axis=1)

    known = np.zeros_like(values)
    seen = np.zeros(values.shape, bool)
    scanned = 0
    pending = np.arange(len(weights))
    for depth in sorted(
        {math.ceil(fraction * num_candidates) for fraction in _SCAN_DEPTH_FRACTIONS}
    ):
        np.put_along_axis(
            known, sort_order[:, scanned:depth], sorted_lists[:, scanned:depth], axis=1
        )
        np.put_along_axis(seen, sort_order[:, scanned:depth], True, axis=1)
        scanned = depth
        # An unseen entry is bounded by its list's minimum and the last value scanned.
        min_values = np.where(seen, known, sorted_lists[:, -1:])
        max_values = np.where(seen, known, sorted_lists[:, scanned - 1 : scanned])
        still_pending = []
        for batch in np.array_split(pending, -(-len(pending) // _QUERY_BATCH_SIZE)):
            lower = weights[batch] @ min_values + tiebreaker
            upper = weights[batch] @ max_values + tiebreaker
            can_qualify = (
                upper
                >= np.partition(lower, num_candidates - k, axis=1)[
                    :, [num_candidates - k]
                ]
            )
            is_resolved = np.count_nonzero(can_qualify, axis=1) == k
            still_pending.append(batch[~is_resolved])
            if is_resolved.any():
                yield scanned, batch[is_resolved], np.nonzero(can_qualify[is_resolved])[
                    1
                ].reshape(-1, k)
        pending = np.concatenate(still_pending)
        if not len(pending):
            return


def _prepare_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    df = vectors.select(F.col("vec_id").cast("long"), scaled.alias("scaled"))
    df = df.filter(
        F.col("vec_id").isNotNull() & F.forall("scaled", lambda x: F.abs(x) < math.inf)
    )
    return truncate_lineage(df.groupBy("vec_id").agg(F.max("scaled").alias("scaled")))


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> list:
    dim = max(
        pc.max(pc.list_value_length(table["scaled"])).as_py()
        for table in (queries, candidates)
    )
    weights, values = _to_integer_matrix(queries["scaled"], dim), _to_integer_matrix(
        candidates["scaled"], dim
    )
    max_product = int(np.abs(weights).max(initial=1)) * int(
        np.abs(values).max(initial=1)
    )
    if (max_product * dim + 1) * len(values) >= 2**53:
        # Sums this large lose precision as doubles, so fall back to Python integers.
        weights, values = (
            np.frompyfunc(int, 1, 1)(matrix) for matrix in (weights, values)
        )

    # Fetch k + 1 candidates, since one may be a self-match.
    _, query_idx, top_idx = zip(*nra_top_k(weights, values, k + 1))
    query_idx, top_idx = np.concatenate(query_idx), np.concatenate(top_idx)
    scores = np.column_stack(
        [
            (weights[query_idx] * values[candidate_idx]).sum(axis=1)
            for candidate_idx in top_idx.T
        ]
    )
    vec_ids = candidates["vec_id"].to_numpy()[top_idx]
    query_ids = np.broadcast_to(
        queries["vec_id"].to_numpy()[query_idx, None], vec_ids.shape
    )
    not_self = query_ids != vec_ids
    scores = [int(score) for score in scores[not_self]]
    int64_scores = [score if -(2**63) <= score < 2**63 else None for score in scores]
    return [
        query_ids[not_self],
        vec_ids[not_self],
        int64_scores,
        [float(Decimal(score)) for score in scores],
    ]


def _to_integer_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim))
    matrix[expand_run_indices(pc.list_value_length(vectors).to_numpy())] = np.floor(
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
