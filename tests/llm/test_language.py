import math
import random

import numpy as np
import pytest

from shoptide.llm import queries
from shoptide.llm.corpus import table
from shoptide.llm.language import fit_language_models
from shoptide.llm.lattice import Lattice, PieceTrie
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    preserves_conflicting_columns,
    documents,
    texts,
)
from tests.support import rows_of

PIECES = PieceTrie([" a", " ab", "ab", "ba", "aba", "bb", "é", "aé", "a b"])
WORDS = ["a", "abababa", "bbbab", "aéz"]
MODELS = np.log(np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T).astype(
    np.float32, order="C"
)


def enumerate_segmentations(data):
    if not data:
        yield []
    for piece_id, piece in enumerate(PIECES.spellings):
        if data.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(data[len(piece) :])
            )


def score_segmentations(word, model):
    return [
        (piece_ids, math.exp(sum(map(float, MODELS[piece_ids, model]))))
        for piece_ids in enumerate_segmentations(f" {word}".encode())
    ]


def test_forward_algorithm_sums_over_all_segmentations():
    expected = [
        [
            math.log(sum(prob for _, prob in score_segmentations(word, model)))
            for model in (0, 1)
        ]
        for word in WORDS
    ]
    assert Lattice(PIECES, texts(*WORDS)).log_likelihoods(MODELS) == pytest.approx(
        np.array(expected), rel=1e-5
    )


def test_expected_counts_weight_segmentations_by_probability():
    models = [0, 1, 1, 0]
    counts = [3, 1, 2, 5]
    expected = np.zeros(MODELS.shape)
    for word, model, count in zip(WORDS, models, counts):
        segmentations = score_segmentations(word, model)
        for piece_ids, prob in segmentations:
            np.add.at(
                expected[:, model],
                piece_ids,
                count * prob / sum(prob for _, prob in segmentations),
            )
    actual = Lattice(PIECES, texts(*WORDS)).expected_counts(
        MODELS, np.array(models), np.array(counts)
    )
    assert actual == pytest.approx(expected, rel=1e-3)


def generate_language_sample(language, seed):
    """Generate text in one of two synthetic languages that share an alphabet and differ only in letter order."""
    rng = random.Random(seed)
    syllables = {"one": ["ka", "to"], "two": ["ak", "ot"]}[language]
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(10))


def test_identifies_languages_by_subwords_and_handles_edge_cases(spark):
    train_rows = [
        (doc_id, generate_language_sample(language, doc_id), language)
        for doc_id in range(40)
        for language in ("one", "two")
    ]
    train_rows += [
        (None, None, "three"),
        (1, "ka", None),
        (2, "", "one"),
        (2, "", "two"),
    ]
    models = fit_language_models(
        documents(spark, train_rows),
        ["ka", "to", "ak", "ot"],
        examples_per_language=20,
        iterations=2,
    )

    test_rows = [
        (1, generate_language_sample("one", 99).upper()),
        (2, generate_language_sample("two", 99)),
        (3, "12 + 3!"),
    ]
    test_rows.append((4, "ka " * 9 + "akot " * 250_000))
    identified = models.identify(documents(spark, [*test_rows, *EDGE_CASE_ROWS]))
    rows = rows_of(identified.select("doc_id", "lang_pred", "lang_score"))
    predictions = {doc_id: language for doc_id, language, _ in rows}
    assert [predictions.pop(doc_id) for doc_id in (1, 2, 4, 3, 9001, 9002, 9003)] == [
        "one",
        "two",
        "two",
        *["und"] * 4,
    ]
    assert (
        set(predictions.values()) <= {"one", "two"}
        and len(rows) == len(test_rows) + len(EDGE_CASE_ROWS)
        and preserves_conflicting_columns(identified)
    )
    assert all(
        score == 0 if language == "und" else 0.5 <= score <= 1
        for _, language, score in rows
    )


def test_breaks_ties_by_language_sort_order(spark):
    models = fit_language_models(
        documents(spark, [(1, "ka", "b"), (1, "ka", "a")]), ["ka"], iterations=1
    )
    assert [column.to_pylist() for column in models.predict(texts("ka"))] == [
        ["a"],
        [0.5],
    ]


def test_handles_empty_training_set_and_empty_input(spark):
    models = fit_language_models(documents(spark, []), ["ka"])
    assert rows_of(
        models.identify(documents(spark, [(1, "ka")])).select("lang_pred", "lang_score")
    ) == [("und", 0.0)]
    assert models.identify(documents(spark, [])).count() == 0


def test_language_predictions_query_is_accurate_on_held_out_documents(spark, data_dir):
    corpus_dir = data_dir / "sf0.01"
    held_out = queries.language_predictions(spark, corpus_dir).filter("held_out")
    with_labels = held_out.join(table(spark, corpus_dir, "documents"), "doc_id")
    assert with_labels.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98
