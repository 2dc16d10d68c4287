import random
import zlib
from collections import Counter, defaultdict

import pytest

from shoptide.llm import queries
from shoptide.llm.corpus import table
from shoptide.llm.sharding import shard_documents, write_shards
from tests.llm.made_up import EDGE_CASE_ROWS, preserves_conflicting_columns, documents
from tests.support import frame, in_order, rows_of


def assert_balanced_and_contiguous(assignments, num_shards):
    total = len(assignments)
    assert sorted(assignments) == sorted(
        (i % num_shards, i // num_shards) for i in range(total)
    )


def test_swaps_colocate_communities_when_all_shards_are_full(spark):
    rng = random.Random(0)
    links = [
        (doc_id, rng.randrange(doc_id % 4, 200, 4))
        for doc_id in range(200)
        for _ in range(8)
    ] + [(1, None), (2, 999)]
    docs = documents(spark, [(doc_id, str(doc_id)) for doc_id in range(200)])
    links_df = frame(spark, "doc_id bigint, other_id bigint", links)
    sharded = shard_documents(docs, 4, linked_by=[], links=links_df, iterations=8)
    assignments = {
        doc_id: (shard, slot)
        for doc_id, shard, slot in rows_of(sharded.select("doc_id", "shard", "slot"))
    }

    assert_balanced_and_contiguous(assignments.values(), 4)
    # With random assignment, about 75% of the links would cross shards.
    assert sum(
        assignments[doc_id][0] != assignments[other_id][0]
        for doc_id, other_id in links[:-2]
    ) < 0.3 * len(links)


def test_oversized_group_fills_one_shard_and_edge_case_rows_get_slots(spark, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (doc_id, "a third of all" if doc_id % 3 == 0 else f"text {doc_id}")
            for doc_id in range(300)
        ),
    ]
    sharded = shard_documents(documents(spark, rows), 5, iterations=2)
    actual = rows_of(sharded.select("doc_id", "text", "shard", "slot"))

    assert [row[:2] for row in actual] == in_order(
        row[:2] for row in rows
    ) and preserves_conflicting_columns(sharded, "shard", "slot")
    assert_balanced_and_contiguous([row[2:] for row in actual], 5)
    assert (
        max(
            Counter(
                shard for _, text, shard, _ in actual if text == "a third of all"
            ).values()
        )
        >= 59
    )

    write_shards(sharded, str(tmp_path / "shards"), rows_per_file=50)
    (file,) = (tmp_path / "shards/shard=0/part=1").glob("*.parquet")
    assert [row.slot for row in spark.read.parquet(str(file)).collect()] == list(
        range(50, 62)
    )


def test_assigns_unique_slots_when_most_rows_are_null(spark):
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(100)] + [(None, None)] * 400
    assignments = rows_of(
        shard_documents(documents(spark, rows), 3).select("shard", "slot")
    )
    assert len(assignments) == len(rows)
    assert_balanced_and_contiguous(assignments, 3)


def test_sharding_is_independent_of_input_partitioning(spark):
    rows = [(i % 50, f"text {i % 50 // 2}") for i in range(60)]
    first, second = (
        shard_documents(documents(spark, rows, num_partitions), 3, iterations=1)
        for num_partitions in (1, 5)
    )
    assert rows_of(first) == rows_of(second)


@pytest.mark.parametrize("rows", [[], [(1, "alone")]], ids=["empty", "one"])
def test_handles_fewer_rows_than_shards(spark, rows):
    assert rows_of(
        shard_documents(documents(spark, rows), 4).select("shard", "slot")
    ) == [(0, 0)] * len(rows)


def test_shard_assignment_query_colocates_duplicates_without_python_udfs(
    spark, data_dir, capsys
):
    texts = dict(
        rows_of(table(spark, data_dir / "sf0.01", "documents").select("doc_id", "text"))
    )
    result = queries.shard_assignment(spark, data_dir / "sf0.01")
    rows = result.collect()
    shards_by_text = defaultdict(set)
    for row in rows:
        data = texts.pop(row.doc_id).encode()
        assert (row.size, row.text_crc32, row.law, row.grown_shard) == (
            len(data) + 8,
            zlib.crc32(data),
            "rows",
            None,
        )
        shards_by_text[data].add(row.shard)
    assert_balanced_and_contiguous([(row.shard, row.slot) for row in rows], 24)
    assert (
        not texts
        and len(shards_by_text) < len(rows)
        and all(len(shards) == 1 for shards in shards_by_text.values())
    )
    result.explain()
    assert "Python" not in capsys.readouterr().out
