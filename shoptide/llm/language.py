"""Language identification using unigram models over a fixed, public vocabulary of subword pieces.

Each language has its own probability distribution over the pieces. A text's likelihood under a language is summed over
all possible segmentations, so languages do not have to share a tokenisation. The probabilities are fitted by
expectation maximisation (Kudo, 2018). Pieces never span whitespace, so the likelihood factorises over words and each
distinct word in a slice of texts is scored only once.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.llm.lattice import Lattice, PieceTrie
from shoptide.llm.workers import (
    map_batches,
    map_slices,
    sanitize_utf8,
    iter_slices,
    with_text_fields,
)
from shoptide.session import truncate_lineage

UNDETERMINED = "und"
# Together with the vocabulary size, this bounds the probability table that is collected and broadcast.
MAX_LANGUAGES = 256

_SLICE_BYTES, _LATTICE_BYTES = 8 << 20, 1 << 18
_LANGUAGE_BATCH_SIZE = 16
# Smoothing weights for the mean of all languages and the uniform distribution, to tolerate foreign words and noise.
_POOLED, _UNIFORM = 0.01, 0.001


@dataclass(frozen=True)
class LanguageModels:
    """Per-language unigram models. ``log_probabilities`` has one row per piece and one column per language."""

    pieces: PieceTrie
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, the most likely language of the full ``text``, and its probability ``lang_score``.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if no languages were fitted.
        Ties go to the first language in code point order. Rows are scored independently, so duplicates, null ids and
        empty inputs need no special handling. Existing columns are preserved unless named like an output column.
        """
        models_bc = docs.sparkSession.sparkContext.broadcast(self)
        schema = "lang_pred string, lang_score double"
        return with_text_fields(
            docs,
            "text",
            lambda texts: models_bc.value.predict(texts),
            schema,
            _SLICE_BYTES,
        )

    def predict(self, texts: pa.Array) -> list:
        """Return the predicted language and score for each text."""
        if not self.languages:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        text_indices, word_ids, unique_words = _words(texts)
        log_joint = np.tile(self.log_priors, (len(texts), 1))
        for start in range(0, len(self.languages), _LANGUAGE_BATCH_SIZE):
            log_probs = np.ascontiguousarray(
                self.log_probabilities[:, start : start + _LANGUAGE_BATCH_SIZE]
            )
            word_log_likelihoods = np.zeros((log_probs.shape[1], len(unique_words)))
            for chunk in iter_slices(unique_words, _LATTICE_BYTES, len(unique_words)):
                word_log_likelihoods[:, chunk] = (
                    Lattice(self.pieces, unique_words[chunk])
                    .log_likelihoods(log_probs)
                    .T
                )
            for model_id, log_likelihoods in enumerate(word_log_likelihoods, start):
                log_joint[:, model_id] += np.bincount(
                    text_indices, log_likelihoods[word_ids], len(texts)
                )

        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        scores = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        predictions = pa.array(self.languages).take(log_joint.argmax(axis=1))
        return [
            pc.if_else(has_letter, predictions, UNDETERMINED),
            pc.if_else(has_letter, scores, 0.0),
        ]


def fit_language_models(
    docs: DataFrame,
    vocabulary: Iterable[str],
    examples_per_language: int = 5_000,
    iterations: int = 4,
) -> LanguageModels:
    """Fit one model per ``lang`` label on ``text``. Rows where either is null are dropped; duplicates are kept.

    Languages with more than ``examples_per_language`` documents are downsampled by hash to that expected size.
    Word counting and the E-step run on the executors; the driver collects only one value per language and piece.
    """
    spark = docs.sparkSession
    trie = PieceTrie(vocabulary)
    labelled = docs.filter("lang IS NOT NULL AND text IS NOT NULL").select(
        "doc_id", "lang", sanitize_utf8("text")
    )
    label_counts = sorted(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = [language for language, _ in label_counts]
    doc_counts = np.array([count for _, count in label_counts])
    log_probabilities = np.full(
        (len(trie), len(languages)), -np.log(len(trie)), np.float32
    )
    if not languages:
        return LanguageModels(trie, [], np.zeros(0), log_probabilities)

    indexed = labelled.withColumn(
        "model", (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("int")
    )
    bucket = F.pmod(
        F.xxhash64("doc_id", F.octet_length("text")),
        F.get(F.lit(doc_counts.tolist()), "model"),
    )
    word_counts = map_slices(
        indexed.filter(bucket < examples_per_language),
        _count_words,
        "model int, word string, n long",
    )
    word_counts = truncate_lineage(
        word_counts.groupBy("model", "word").agg(F.sum("n").alias("n"))
    )

    trie_bc = spark.sparkContext.broadcast(trie)
    for _ in range(iterations):
        expected_counts = (
            _compute_expected_counts(word_counts, trie_bc, log_probabilities) + 1e-9
        )
        probs = expected_counts / expected_counts.sum(axis=0)
        smoothed = (
            (1 - _POOLED - _UNIFORM) * probs
            + _POOLED * probs.mean(axis=1, keepdims=True)
            + _UNIFORM / len(trie)
        )
        log_probabilities = np.log(smoothed).astype(np.float32)
    return LanguageModels(
        trie, languages, np.log(doc_counts / doc_counts.sum()), log_probabilities
    )


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split on whitespace and return each word's text index and dictionary id, plus the lowercased dictionary."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = pc.dictionary_encode(pc.list_flatten(word_lists))
    text_indices = pc.list_parent_indices(word_lists).to_numpy()
    word_ids = words.indices.to_numpy()
    is_nonempty = word_ids != pc.index(words.dictionary, "").as_py()
    return (
        text_indices[is_nonempty],
        word_ids[is_nonempty],
        pc.utf8_lower(words.dictionary),
    )


def _count_words(batch: pa.RecordBatch) -> list:
    text_indices, word_ids, unique_words = _words(batch["text"])
    model_ids = batch["model"].to_numpy()[text_indices]
    packed_keys, counts = np.unique(
        word_ids.astype(np.int64) * MAX_LANGUAGES + model_ids, return_counts=True
    )
    return [
        (packed_keys % MAX_LANGUAGES).astype(np.int32),
        unique_words.take(packed_keys // MAX_LANGUAGES),
        counts,
    ]


def _compute_expected_counts(
    word_counts: DataFrame, trie_bc: Broadcast, log_probabilities: np.ndarray
) -> np.ndarray:
    """Run the E-step: compute the expected count of each piece per language over all segmentations."""
    log_probs_bc = word_counts.sparkSession.sparkContext.broadcast(log_probabilities)

    def compute_partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        counts = np.zeros(log_probs_bc.value.shape)
        for batch in batches:
            for words in (
                batch[chunk]
                for chunk in iter_slices(batch["word"], _LATTICE_BYTES, len(batch))
            ):
                lattice = Lattice(trie_bc.value, words["word"])
                counts += lattice.expected_counts(
                    log_probs_bc.value, words["model"].to_numpy(), words["n"].to_numpy()
                )
        yield [np.flatnonzero(counts), counts[counts != 0]]

    totals = (
        map_batches(word_counts, compute_partial_counts, "cell long, uses double")
        .groupBy("cell")
        .agg(F.sum("uses"))
        .toArrow()
    )
    log_probs_bc.unpersist()
    expected_counts = np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), log_probabilities.size
    )
    return expected_counts.reshape(log_probabilities.shape)
