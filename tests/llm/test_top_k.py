import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoptide.llm import plain_sql, queries
from shoptide.llm.top_k import nra_top_k, top_k_inner_products
from tests.support import assert_tables_equal, rows_of, run_sql


def make_vectors_df(spark, rows):
    columns = {"vec_id": pa.array([row[0] for row in rows], pa.int64())}
    columns["embedding"] = pa.array([row[1] for row in rows], pa.list_(pa.float64()))
    return spark.createDataFrame(pa.table(columns)).withColumns(
        dict.fromkeys(["score", "rank", "row"], F.lit("x"))
    )


def reference_top_k(rows, k):
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows
    }
    for query_id, weights in sorted(quantized.items()):
        scores = [
            (-sum(a * b for a, b in zip(weights, candidate)), vec_id)
            for vec_id, candidate in quantized.items()
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score if abs(score) < 2**63 else None


@pytest.mark.parametrize(
    ("spread", "block"),
    [(1, 5), (1, 16), (200, 4096)],
    ids=["tiles", "ties", "one_block"],
)
def test_matches_brute_force_top_k(spark, spread, block):
    rows = list(
        enumerate(
            (
                np.random.default_rng(0).integers(-spread, spread + 1, (90, 3)) / 256
            ).tolist()
        )
    )
    vectors_df = make_vectors_df(spark, rows)
    assert rows_of(
        top_k_inner_products(vectors_df, vectors_df, 4, block=block)
    ) == list(reference_top_k(rows, 4))


def test_nra_terminates_early_when_few_candidates_dominate():
    rng = np.random.default_rng(1)
    values = np.floor(rng.pareto(1.0, (2000, 1)) * rng.uniform(50, 100, (2000, 6)))
    weights = rng.integers(1, 9, (20, 6)).astype(float)
    for depth, query_indices, top_indices in nra_top_k(weights, values, 3):
        assert depth <= len(values) / 4
        assert (
            top_indices
            == np.sort(
                np.argsort(-weights[query_indices] @ values.T, kind="stable")[:, :3]
            )
        ).all()


def test_handles_edge_case_vectors(spark):
    valid_rows = [(1, [1.0, 0.5]), (2, [1.0]), (3, []), (4, [-0.001, 3e6])]
    valid_rows += [(5, [1e30, 0.0]), (6, [2e30, 0.0]), (7, [-1e30])]
    excluded_rows = [
        (None, [9.0]),
        (8, None),
        (9, [None, 1.0]),
        (10, [math.nan]),
        (11, [-math.inf]),
        (1, [0.0, 9.0]),
    ]
    vectors_df = make_vectors_df(spark, [*valid_rows, *excluded_rows, valid_rows[0]])
    assert rows_of(top_k_inner_products(vectors_df, vectors_df, 9, block=3)) == list(
        reference_top_k(valid_rows, 9)
    )


def test_returns_no_rows_without_queries_or_other_candidates(spark):
    empty_df = make_vectors_df(spark, [])
    single_df = make_vectors_df(spark, [(1, [1.0])])
    assert [
        top_k_inner_products(*inputs, 5).count()
        for inputs in [
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        ]
    ] == [0, 0, 0]


def test_stored_embeddings_match_reference_sql(spark, data_dir):
    folder = data_dir / "sf0.1"
    assert_tables_equal(
        queries.nearest_vectors(spark, folder),
        run_sql(folder, plain_sql.NEAREST_VECTORS),
    )
