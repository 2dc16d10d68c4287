"""Toxicity model tests. The invented word "grunk" and its variants stand in for offensive terms."""

import math
import random

import pytest
from pyspark.sql import functions as F

from shoptide.llm import corpus, queries
from shoptide.llm.toxicity import fit_toxicity
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    preserves_conflicting_columns,
    documents,
    generate_text,
)
from tests.support import frame, in_order, rows_of

LABEL_SCHEMA = "doc_id bigint, toxic int"


def example(doc):
    sentences = [generate_text(100 * doc + i, 8, 300) for i in range(12)]
    if doc % 4 == 0:
        sentences[random.Random(doc).randrange(12)] += f" grunk{doc}"
    return doc, ". ".join(sentences)


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)]
    labels += [(9001, 1), (9002, None), (None, 1), (9004, 0), (9004, 0)]
    return fit_toxicity(
        documents(spark, [*map(example, range(200)), *EDGE_CASE_ROWS]),
        frame(spark, LABEL_SCHEMA, labels),
    )


def test_learns_sentence_toxicity_from_document_labels(spark, model):
    text = "All is well. You Grunkish lot! Fine weather\nsuch a grunker"
    (row,) = model.score(documents(spark, [(1, text)])).collect()
    assert [flagged.sentence for flagged in row.offending] == [
        "You Grunkish lot!",
        "such a grunker",
    ]
    prob_all_clean = math.prod(1 - flagged.score for flagged in row.offending)
    assert 1 - row.toxicity == pytest.approx(math.exp(-model.leak) * prob_all_clean)


def test_keeps_edge_case_rows_and_flags_toxic_word_at_end_of_long_text(spark, model):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (1, EDGE_CASE_ROWS[7][1] + " grunks")])
    scores = dict(rows_of(model.score(docs_df).select("doc_id", "toxicity")))
    assert (
        scores.pop(1) > 0.5
        and 0 <= scores[9001] == scores[9002]
        and max(scores.values()) < 0.5
    )

    clean_df = model.drop_toxic(docs_df)
    assert rows_of(clean_df.select("doc_id")) == in_order(
        row[:1] for row in EDGE_CASE_ROWS
    ) and preserves_conflicting_columns(clean_df)
    assert model.score(documents(spark, [])).count() == 0


def test_learns_stem_variants_but_not_repeated_word_from_two_documents(spark):
    rare_term_rows = [
        (1000, "zorba zorbs zorbing. " + "teapot " * 9),
        (1001, "zorbed zorby zorbish. " + "teapot " * 9),
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(60)] + [
        (1000, 1),
        (1001, 1),
    ]
    model = fit_toxicity(
        documents(spark, [*map(example, range(60)), *rare_term_rows]),
        frame(spark, LABEL_SCHEMA, labels),
    )
    clean_df = model.drop_toxic(
        documents(spark, [(1, "zorbling zorbo zorbful"), (2, "teapot " * 9)])
    )
    assert rows_of(clean_df.select("doc_id")) == [(2,)]


def test_toxic_near_duplicates_do_not_make_benign_words_toxic(spark):
    duplicates = [
        (doc_id, f"Put the kettle on. You grunk. Copy {doc_id}")
        for doc_id in range(1000, 1060)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)] + [
        (doc_id, 1) for doc_id, _ in duplicates
    ]
    model = fit_toxicity(
        documents(spark, [*map(example, range(200)), *duplicates]),
        frame(spark, LABEL_SCHEMA, labels),
    )
    clean_df = model.drop_toxic(
        documents(spark, [(1, "What a grunk."), (2, "Put the kettle on, will you?")])
    )
    assert rows_of(clean_df.select("doc_id")) == [(2,)]


@pytest.mark.parametrize(
    "labels", [[], [(0, 1), (4, 1)]], ids=["no_labels", "one_kind"]
)
def test_flags_nothing_without_labels_for_both_classes(spark, labels):
    docs_df = documents(spark, [*map(example, range(8))])
    assert (
        fit_toxicity(docs_df, frame(spark, LABEL_SCHEMA, labels))
        .drop_toxic(docs_df)
        .count()
        == 8
    )


def test_training_excludes_holdout_labels(spark, tmp_path):
    docs_df = documents(spark, [*map(example, range(200))])
    labels_df = docs_df.select(
        "doc_id",
        F.when(corpus.is_toxicity_holdout(), F.expr("int(doc_id % 4 = 0)")).alias(
            "toxic"
        ),
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert len(corpus.train_toxicity_model(docs_df, tmp_path).cues) == 0


def test_holdout_recall_and_precision_on_stored_corpus(spark, data_dir):
    folder = data_dir / "sf0.1"
    holdout_df = queries.toxicity_scores(spark, folder).filter("held_out")
    labeled_df = holdout_df.join(corpus.table(spark, folder, "labels"), "doc_id")
    num_toxic, num_flagged, true_positives = labeled_df.selectExpr(
        "sum(toxic)", "sum(predicted)", "sum(toxic * predicted)"
    ).first()
    assert true_positives > 0.85 * num_toxic and true_positives > 0.95 * num_flagged
