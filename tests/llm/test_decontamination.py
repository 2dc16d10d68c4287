import re
from itertools import groupby

import numpy as np
import pytest

from shoptide.llm import plain_sql, queries
from shoptide.llm.decontamination import (
    compute_benchmark_overlap,
    drop_contaminated,
    winnow,
)
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    preserves_conflicting_columns,
    documents,
    generate_text,
)
from tests.support import assert_tables_equal, frame, rows_of, run_sql

ITEM_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def reference_overlap(rows, items, window):
    """Compute overlap by brute force, checking every benchmark n-gram at every position of every document."""
    items_by_ngram = {}
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        width = min(window, len(words))
        for start in range(len(words) - width + 1 if width else 0):
            items_by_ngram.setdefault(words[start : start + width], set()).add(item_id)
    for doc_id, text, *_ in rows:
        words = tokenize(text)
        candidates = [
            (start, n)
            for n in set(map(len, items_by_ngram))
            for start in range(len(words) - n + 1)
        ]
        matches = [
            (start, n)
            for start, n in candidates
            if words[start : start + n] in items_by_ngram
        ]
        matched_positions = sorted(
            {pos for start, n in matches for pos in range(start, start + n)}
        )
        runs = [
            [pos for _, pos in run]
            for _, run in groupby(
                enumerate(matched_positions), lambda pair: pair[1] - pair[0]
            )
        ]
        item_ids = sorted(
            {
                item_id
                for start, n in matches
                for item_id in items_by_ngram[words[start : start + n]]
            }
            - {None}
        )
        yield doc_id, len(words), len(matched_positions), [
            (run[0], run[-1] + 1) for run in runs
        ], item_ids


def assert_matches_reference(spark, rows, items, window, gram):
    actual = compute_benchmark_overlap(
        documents(spark, rows), frame(spark, ITEM_SCHEMA, items), window, gram
    ).collect()
    actual = [(*row[:3], list(map(tuple, row.spans)), row.item_ids) for row in actual]
    assert sorted(actual, key=repr) == sorted(
        reference_overlap(rows, items, window), key=repr
    )


@pytest.mark.parametrize(
    ("window", "gram", "vocabulary"), [(10, 6, 2), (5, 1, 4), (4, 9, 6)]
)
def test_handles_small_vocabulary_with_frequent_overlaps_and_ties(
    spark, window, gram, vocabulary
):
    rows = [
        (doc_id, generate_text(doc_id, doc_id, vocabulary)) for doc_id in range(120)
    ]
    items = [
        (item_id, generate_text(-item_id - 500, window - 2 + item_id, vocabulary))
        for item_id in range(12)
    ]
    assert_matches_reference(spark, rows, items, window, gram)


def test_winnow_covers_every_window_and_keeps_about_a_third_of_ngrams():
    hashes = np.random.default_rng(0).integers(0, 2**63, 30_000).astype(np.uint64)
    positions, _ = winnow(hashes, np.zeros(len(hashes)), width=10, gram=6)
    assert np.diff(positions).max() <= 5 and len(positions) == pytest.approx(
        10_000, rel=0.03
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    suffix = EDGE_CASE_ROWS[7][1][-300:]
    items = [
        (1, None),
        (2, "..."),
        (3, "TWICE word"),
        (3, "TWICE word"),
        (None, "an id"),
        (10, suffix),
        (4, "àéî"),
    ]
    assert_matches_reference(spark, EDGE_CASE_ROWS, items, 10, 6)

    clean_docs = drop_contaminated(
        documents(spark, EDGE_CASE_ROWS), frame(spark, ITEM_SCHEMA, items)
    )
    assert [doc_id for doc_id, in rows_of(clean_docs.select("doc_id"))] == [
        -9007,
        9001,
        9002,
        9003,
        9005,
    ] and preserves_conflicting_columns(clean_docs)


def test_drops_all_duplicates_of_contaminated_text(spark, fine_shares):
    rows = [(doc_id or None, generate_text(doc_id % 3, 30)) for doc_id in range(150)]
    clean_docs = drop_contaminated(
        documents(spark, rows), frame(spark, ITEM_SCHEMA, [(1, generate_text(0, 12))])
    )
    assert rows_of(clean_docs.select("doc_id")) == [
        (doc_id,) for doc_id in range(150) if doc_id % 3
    ]


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, "a b")]), ([(1, "a b")], [])],
    ids=["documents", "benchmark"],
)
def test_handles_empty_input(spark, rows, items):
    assert_matches_reference(spark, rows, items, 10, 6)


def test_benchmark_contamination_query_matches_reference_sql(spark, data_dir):
    expected = run_sql(data_dir / "sf0.001", plain_sql.BENCHMARK_CONTAMINATION)
    assert any(expected["contaminated"].to_pylist())
    assert_tables_equal(
        queries.benchmark_contamination(spark, data_dir / "sf0.001"), expected
    )
