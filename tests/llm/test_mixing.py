from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoptide.llm import queries
from shoptide.llm.corpus import build_source_mixture, table
from shoptide.llm.mixing import Mixture, assign_round_robin_weights
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    preserves_conflicting_columns,
    documents,
    generate_text,
)
from tests.support import frame, in_order, rows_of

ROWS = [
    (
        doc_id,
        generate_text(doc_id, 1 + doc_id % 17),
        "en",
        "big" if doc_id % 10 else "small" if doc_id % 100 else None,
    )
    for doc_id in range(600)
]


def count_words(text):
    return len((text or "").encode().split())


def reference_targets(sizes, weights, total):
    capped = {}
    while len(capped) < len(sizes):
        scale = (total - sum(capped.values())) / sum(
            weight for source, weight in weights.items() if source not in capped
        )
        over_cap = {
            source: 3 * size
            for source, size in sizes.items()
            if scale * weights[source] > 3 * size
        }
        if len(over_cap) == len(capped):
            return {
                source: capped.get(source, scale * weights[source]) for source in sizes
            }
        capped = over_cap
    return capped


def assert_matches_weights(plan, rows):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += count_words(text)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes,
        {source: 1 + i % 3 for i, source in enumerate(sorted_sources)},
        sum(sizes.values()),
    )

    plan_rows = plan.collect()
    sampled_sizes = Counter()
    assert in_order(row[:2] for row in plan_rows) == in_order(
        (row[0], count_words(row[1])) for row in rows
    )
    for row in plan_rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 3 * row.size
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert (
        max(
            Counter(
                row.source for row in plan_rows if row.size and row.taken % row.size
            ).values(),
            default=0,
        )
        <= 1
    )


@pytest.mark.parametrize(
    "rows",
    [ROWS, EDGE_CASE_ROWS, EDGE_CASE_ROWS[:3], []],
    ids=["skewed", "odd", "no_words", "empty"],
)
def test_samples_each_source_to_budget(spark, rows):
    docs = documents(spark, rows)
    assert_matches_weights(build_source_mixture(docs).plan(docs), rows)


def test_samples_source_to_budget_when_mostly_duplicates(spark, fine_shares):
    rows = ROWS + [(None, "the same again", "en", "big")] * 900
    docs = documents(spark, rows)
    assert_matches_weights(build_source_mixture(docs).plan(docs), rows)


def test_plan_matches_sequential_sampling_in_hash_order(spark, fine_shares):
    docs = documents(spark, ROWS, 7)
    weights = frame(spark, "source string, weight int", [("big", 1), ("small", 0)])
    hashed_rows = rows_of(
        docs.filter("source = 'big'").select(
            F.xxhash64(F.lit(5), "doc_id"), "doc_id", F.length("text")
        )
    )
    remaining = round(1.5 * sum(len(row[1]) for row in ROWS) + 1e-9)
    expected = Counter()
    for _, doc_id, size in hashed_rows * 3:
        expected[doc_id] += min(size, remaining)
        remaining -= min(size, remaining)
    plan = Mixture(weights, share=1.5, seed=5).plan(docs, size=F.length("text"))
    assert (
        dict(rows_of(plan.filter("taken > 0").select("doc_id", "taken"))) == +expected
    )


def test_assigns_weights_round_robin_in_code_point_order(spark):
    sources = ["B", "a", "￮", "\U0001f600", None]
    docs = documents(spark, [(1, "", "", source) for source in sources * 2])
    assert rows_of(assign_round_robin_weights(docs, (1, 2, 3))) == in_order(
        zip(sources, [1, 2, 3, 1, 2])
    )


@pytest.mark.parametrize("exact", [True, False])
def test_mixture_word_counts_match_plan(spark, exact):
    docs = documents(spark, ROWS)
    mixture = build_source_mixture(docs)
    word_counts = Counter()
    mixed = mixture.documents(docs, exact)
    for doc_id, text in rows_of(mixed.select("doc_id", "text")):
        assert ROWS[doc_id][1].startswith(text) if exact else ROWS[doc_id][1] == text
        word_counts[doc_id] += count_words(text)
    assert all(
        abs(word_counts[row.doc_id] - row.taken) <= (not exact) * row.size / 2
        for row in mixture.plan(docs).collect()
    )
    assert mixed.columns == docs.columns and preserves_conflicting_columns(mixed)


def test_source_mix_query_matches_weights(spark, data_dir):
    rows = rows_of(
        table(spark, data_dir / "sf0.01", "documents").select(
            "doc_id", "text", "lang", "source"
        )
    )
    assert_matches_weights(queries.source_mix(spark, data_dir / "sf0.01"), rows)
