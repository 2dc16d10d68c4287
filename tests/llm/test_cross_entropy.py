import math
import os
import re
from collections import Counter
from contextlib import suppress
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shoptide.llm import lexicon, queries
from shoptide.llm.arrays import decode_varints, encode_varints, lengths_to_offsets
from shoptide.llm.corpus import in_fold, table
from shoptide.llm.cross_entropy import fit_bigram_models, score_corpus
from shoptide.session import ensure_checkpoint_dir
from tests.llm.made_up import EDGE_CASE_ROWS, documents, generate_text
from tests.support import in_order, rows_of


def tokenize(row):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (row[1] or "").encode().lower())


def reference_scores(target, background, rows, left_out=None):
    vocabulary = {
        word
        for word, n in Counter(word for row in target for word in tokenize(row)).items()
        if n >= 2
    }

    def to_bigrams(row):
        return list(
            pairwise(
                [
                    "edge",
                    *(
                        word if word in vocabulary else "other"
                        for word in tokenize(row)
                    ),
                    "edge",
                ]
            )
        )

    def fit_model(corpus):
        counts = Counter(
            bigram
            for row in corpus
            if row is not left_out
            for bigram in to_bigrams(row)
        )
        unigram_counts = Counter(first for first, _ in counts.elements())
        num_successors = Counter(first for first, _ in counts)
        smoothed_total = counts.total() + len(vocabulary) + 2

        def bigram_prob(first, second):
            unigram_prob = (unigram_counts[second] + 1) / smoothed_total
            smoothed_count = (
                max(counts[first, second] - 0.75, 0)
                + 0.75 * num_successors[first] * unigram_prob
            )
            return (
                smoothed_count / unigram_counts[first]
                if unigram_counts[first]
                else unigram_prob
            )

        return lambda row: -sum(
            math.log2(bigram_prob(*bigram)) for bigram in to_bigrams(row)
        ) / len(to_bigrams(row))

    target_model = fit_model(target)
    bg_model = fit_model(background)
    return in_order(
        (
            row[0],
            len(to_bigrams(row)),
            loss := target_model(row),
            bg_loss := bg_model(row),
            loss - bg_loss,
        )
        for row in rows
    )


TARGET_DOCS = [
    (doc_id, generate_text(doc_id, 60, 40)) for doc_id in range(30)
] + EDGE_CASE_ROWS[:7]
BACKGROUND_DOCS = [
    (doc_id, generate_text(doc_id, 90, 200)) for doc_id in range(100, 160)
] + EDGE_CASE_ROWS[:7]


@pytest.mark.parametrize(
    ("target", "background", "rows"),
    [
        (
            TARGET_DOCS,
            BACKGROUND_DOCS,
            [*TARGET_DOCS[:5], *BACKGROUND_DOCS[:5], *EDGE_CASE_ROWS],
        ),
        ([], [], EDGE_CASE_ROWS[:7]),
        (TARGET_DOCS[:1], [], []),
    ],
    ids=["odd", "nothing_learned", "nothing_to_score"],
)
def test_losses_match_reference_bigram_models(spark, target, background, rows):
    models = fit_bigram_models(documents(spark, target), documents(spark, background))
    expected = [
        pytest.approx(row, abs=1e-9)
        for row in reference_scores(target, background, rows)
    ]
    assert rows_of(models.score(documents(spark, rows))) == expected


def test_training_documents_get_leave_one_out_scores(spark):
    target = TARGET_DOCS[:12] + EDGE_CASE_ROWS[:2]
    corpus = TARGET_DOCS[:12] + EDGE_CASE_ROWS[:2] + BACKGROUND_DOCS[:12]
    docs = documents(spark, corpus)
    in_target = docs.doc_id.isin([row[0] for row in target])
    scored = fit_bigram_models(docs.filter(in_target), docs).score(
        docs, in_target, in_background=True
    )
    expected = in_order(
        reference_scores(target, corpus, [row], left_out=row)[0] for row in corpus
    )
    assert rows_of(scored) == [pytest.approx(row, abs=1e-9) for row in expected]


def test_bigram_lookup_handles_empty_partitions(spark, fine_shares):
    target = [(1, "a a")]
    scored = fit_bigram_models(
        documents(spark, target), documents(spark, target)
    ).score(documents(spark, TARGET_DOCS))
    assert rows_of(scored) == [
        pytest.approx(row) for row in reference_scores(target, target, TARGET_DOCS)
    ]


@given(st.lists(st.lists(st.integers(0, 2**50), min_size=1).map(sorted)), st.booleans())
def test_varint_encoding_round_trips(sequences, ascending):
    values = np.array(sum(sequences, []), np.int64)
    offsets = lengths_to_offsets([len(seq) for seq in sequences])
    assert all(
        map(
            np.array_equal,
            decode_varints(encode_varints(values, offsets, ascending), ascending),
            (values, offsets),
        )
    )


def test_supports_vocabulary_exceeding_16_bit_ids(spark):
    words = [
        f"w{word_id}"
        for word_id in np.random.default_rng(0).permutation(140_000) % 70_000
    ]
    target = [
        (start, " ".join([*words[start : start + 7000], f"once{start}"]))
        for start in range(0, 140_000, 7000)
    ]
    background = target[::3] + BACKGROUND_DOCS
    rows = target[:4] + BACKGROUND_DOCS[:4] + EDGE_CASE_ROWS[:7]
    models = fit_bigram_models(documents(spark, target), documents(spark, background))
    expected = [
        pytest.approx(row, abs=1e-9)
        for row in reference_scores(target, background, rows)
    ]
    assert rows_of(models.score(documents(spark, rows))) == expected


@pytest.mark.parametrize("broadcast_words", [0, 10, 1000])
def test_scores_are_independent_of_broadcast_vocabulary_size(
    spark, fine_shares, monkeypatch, broadcast_words
):
    monkeypatch.setattr(lexicon, "_BROADCAST_WORDS", broadcast_words)
    target = TARGET_DOCS[:12] + EDGE_CASE_ROWS[:2]
    corpus = TARGET_DOCS[:12] + EDGE_CASE_ROWS[:2] + BACKGROUND_DOCS[:12]
    docs = documents(spark, corpus).repartition(len(corpus), "doc_id")
    expected = in_order(
        reference_scores(target, corpus, [row], left_out=row)[0] for row in corpus
    )
    scored = score_corpus(docs, docs.doc_id.isin([row[0] for row in target]))
    assert rows_of(scored) == [pytest.approx(row, abs=1e-9) for row in expected]


def get_temp_file_sizes(spark):
    """Return the size in bytes of each of the session's checkpoint and shuffle files, keyed by path."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    temp_dirs = [urlparse(ensure_checkpoint_dir(spark)).path, *local_dirs]
    sizes = {}
    for path in (
        Path(parent, name)
        for temp_dir in temp_dirs
        for parent, _, names in os.walk(temp_dir)
        for name in names
    ):
        # Spark may be concurrently deleting files left by earlier tests.
        with suppress(FileNotFoundError):
            sizes[path] = path.stat().st_size
    return sizes


@pytest.mark.parametrize("broadcast_words", [10, 1000])
def test_score_corpus_writes_tokens_to_disk_at_most_twice(
    spark, monkeypatch, broadcast_words
):
    monkeypatch.setattr(lexicon, "_BROADCAST_WORDS", broadcast_words)
    # With a 100-word vocabulary, each token takes one byte and the bigram counts are small relative to the token data.
    docs = documents(
        spark, [(doc_id, generate_text(doc_id, 10_000, 100)) for doc_id in range(100)]
    ).checkpoint()
    existing_files = get_temp_file_sizes(spark)
    scored = score_corpus(docs, docs.doc_id < 30)
    num_tokens = sum(row.n_tokens for row in scored.collect())
    bytes_written = sum(
        size
        for path, size in get_temp_file_sizes(spark).items()
        if path not in existing_files
    )
    assert num_tokens == 100 * 10_001 and num_tokens < bytes_written < 2.75 * num_tokens


def test_held_out_documents_in_target_language_score_lowest(spark, data_dir):
    docs = table(spark, data_dir / "sf0.01", "documents")
    train_docs = docs.filter(~in_fold(0, 2))
    test_docs = docs.filter(in_fold(0, 2))
    scored = (
        fit_bigram_models(train_docs.filter("lang = 'de'"), train_docs)
        .score(test_docs)
        .join(test_docs, "doc_id")
    )
    ranked = [language for _, language in rows_of(scored.select("score", "lang"))]
    assert ranked[: ranked.count("de")].count("de") > 0.9 * ranked.count("de")


def test_quality_likeness_query_scores_low_quality_documents_higher(spark, data_dir):
    corpus_dir = data_dir / "sf0.001"
    scored = (
        queries.quality_likeness(spark, corpus_dir)
        .join(table(spark, corpus_dir, "labels"), "doc_id", "left")
        .collect()
    )
    good, poor = (
        [row.score for row in scored if row.quality == quality] for quality in (1, 0)
    )
    assert len(scored) == table(spark, corpus_dir, "documents").count() and sum(
        good
    ) / len(good) < sum(poor) / len(poor)
