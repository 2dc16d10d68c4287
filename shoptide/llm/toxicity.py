"""Toxicity classification with multiple-instance learning: sentence scores are learned from document-level labels.

A document is a bag of sentences and is toxic if any sentence is (noisy-OR). A sentence's odds increase with the
weights of its words' features. A feature (cue) is a whole word or a word prefix. Each word contributes only its
highest-ranked feature, so all forms of a stem share one weight. A sentence without features is never toxic, so length
alone does not raise a document's score. A leak term accounts for toxic labels that no sentence explains.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.llm.arrays import (
    lengths_to_offsets,
    pack_strings,
    run_start_mask,
    unpack_strings,
)
from shoptide.llm.words import PUNCTUATION_TABLE, Words
from shoptide.llm.workers import map_slices, sanitize_utf8, with_text_fields
from shoptide.session import truncate_lineage, get_shuffle_partitions

_PREFIX_BYTES = 3, 14
# A feature's code modulo this number gives its kind.
_NUM_FEATURE_KINDS = 16
# A document casts one vote for a feature per distinct matching word, up to this limit.
_MAX_VOTES = 3
# A feature is discounted if a higher-ranked one co-occurs in more than this fraction of its toxic documents.
_COOCCURRENCE_THRESHOLD = 0.75
# A sentence's log-odds before feature weights are added.
_PRIOR = -4.0
_SCORES_SCHEMA = (
    "toxicity double, offending array<struct<sentence string, score double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Feature codes (most informative first), their non-negative weights, and the hazard of a text with no features."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float

    def score(self, docs: DataFrame, min_sentence_score: float = 0.5) -> DataFrame:
        """Add ``toxicity``, from 0 to 1, and the ``offending`` sentences with their scores, in document order.

        Only ``text`` is used, and it is never truncated. Null and empty texts score the same as a text with no
        features, which is below 0.5. Rows are scored independently, so duplicates, null ids and empty tables need no
        special handling. Existing ``toxicity`` and ``offending`` columns are overwritten; all others pass through.
        """

        def score_texts(texts: pa.Array) -> list:
            sentences = Sentences(texts)
            sentence_idx, feature_idx = sentences.find(self.cues)
            hazards = _hazard(
                np.bincount(
                    sentence_idx, self.weights[feature_idx], len(sentences.owners)
                )
            )
            scores = -np.expm1(-hazards)
            flagged_idx = np.flatnonzero((scores >= min_sentence_score) & (scores > 0))
            flagged_texts = pc.utf8_trim_whitespace(sentences.texts.take(flagged_idx))
            offending = pa.ListArray.from_arrays(
                lengths_to_offsets(
                    np.bincount(sentences.owners[flagged_idx], minlength=len(texts))
                ),
                pa.StructArray.from_arrays(
                    [flagged_texts, scores[flagged_idx]], ["sentence", "score"]
                ),
            )
            return [
                -np.expm1(
                    -self.leak - np.bincount(sentences.owners, hazards, len(texts))
                ),
                offending,
            ]

        return with_text_fields(docs, "text", score_texts, _SCORES_SCHEMA)

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows of ``docs`` that score below the threshold, with all columns unchanged."""
        scored = self.score(docs.select("text", F.struct("*").alias("row")))
        return scored.where(F.col("toxicity") < threshold).select("row.*")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_features: int = 2_000,
    max_occurrences: int = 1_000_000,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Training uses a hash-based sample of at most ``max_examples`` labelled documents. The executors select the
    ``max_features`` features most associated with the toxic label and extract their occurrences. Whole documents, up
    to a total of ``max_occurrences`` occurrences, are collected to the driver to fit the weights with an L1 ``penalty``.

    Rows with a null id, text or label are ignored. Identical texts are deduplicated, and an id or text with
    conflicting labels is treated as toxic. Unless both classes are present, the model classifies nothing as toxic.
    """
    spark = docs.sparkSession
    sample_key = F.xxhash64("doc_id")
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).where(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(sample_key)
        .limit(max_examples)
    )
    texts = (
        docs.select("doc_id", sanitize_utf8("text"))
        .where("text IS NOT NULL")
        .join(F.broadcast(sampled_labels), "doc_id")
    )
    examples = (
        texts.groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("draw", F.xxhash64("text"))
    )
    examples = truncate_lineage(
        examples.repartition(get_shuffle_partitions(spark), "draw")
    )
    features = _select_features(examples, max_features)
    feature_codes = features["cue"].to_numpy()

    def extract_features(batch: pa.RecordBatch) -> list:
        sentences = Sentences(batch["text"])
        sentence_idx, feature_idx = sentences.find(feature_codes)
        offsets = lengths_to_offsets(
            np.bincount(sentences.owners[sentence_idx], minlength=len(batch))
        )
        list_arrays = (
            pa.ListArray.from_arrays(offsets, values)
            for values in (feature_idx, run_start_mask(sentence_idx))
        )
        return [batch["draw"], batch["toxic"], *list_arrays]

    bags = truncate_lineage(
        map_slices(
            examples,
            extract_features,
            "draw long, toxic int, cues array<long>, opens array<boolean>",
        )
    )
    bag_sizes = (
        bags.select("draw", F.size("cues"))
        .orderBy("draw")
        .limit(max_examples)
        .toArrow()
    )
    selected_keys = bag_sizes["draw"].to_numpy()[
        np.cumsum(bag_sizes[1].to_numpy()) <= max_occurrences
    ]
    if not len(feature_codes) or not len(selected_keys):
        return ToxicityModel(feature_codes[:0], np.zeros(0), 0.0)
    sample = (
        bags.where(F.col("draw") <= int(selected_keys[-1])).toArrow().sort_by("draw")
    )
    return ToxicityModel(feature_codes, *_fit_noisy_or(sample, features, penalty))


class Sentences:
    """A batch of texts split into sentences. A sentence ends at a newline or a space after ``.``, ``!`` or ``?``."""

    def __init__(self, texts: pa.Array):
        data, text_offsets = unpack_strings(texts.fill_null(""))
        punct_idx = np.flatnonzero(
            (data[:-1] == ord(".")) | (data[:-1] == ord("!")) | (data[:-1] == ord("?"))
        )
        ends = [
            punct_idx[data[punct_idx + 1] == ord(" ")] + 2,
            np.flatnonzero(data == ord("\n")) + 1,
        ]
        offsets = _deduplicate_sorted(np.concatenate([text_offsets, *ends]))
        self.texts = pack_strings(data, offsets, pa.string())
        self.owners = np.searchsorted(text_offsets, offsets[:-1], "right") - 1
        self._words = Words(pc.utf8_lower(self.texts), PUNCTUATION_TABLE)
        self.of_word = self._words.owners()

    def cues(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (word indices, feature codes) for each feature kind, from the shortest prefix to the whole word."""
        whole_words = np.arange(len(self.of_word)), self._words.hashes()
        for kind, (word_idx, hashes) in enumerate(
            chain(self._words.beginnings(*_PREFIX_BYTES), [whole_words])
        ):
            yield word_idx, (hashes * _NUM_FEATURE_KINDS + kind).view(np.int64)

    def first_uses(self) -> np.ndarray:
        """Return a mask marking the first occurrence of each word within its text."""
        return ~pd.Index(
            self._words.hashes() + self.owners[self.of_word].astype(np.uint64)
        ).duplicated()

    def find(self, feature_codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and first matching feature index for each word that matches ``feature_codes``."""
        lookup = pd.Index(feature_codes)
        first_match = np.full(len(self.of_word), len(feature_codes))
        for word_idx, codes in self.cues():
            feature_idx = lookup.get_indexer(codes)
            np.minimum.at(
                first_match, word_idx[feature_idx >= 0], feature_idx[feature_idx >= 0]
            )
        return (
            self.of_word[first_match < len(feature_codes)],
            first_match[first_match < len(feature_codes)],
        )


def _select_features(examples: DataFrame, max_features: int) -> pa.Table:
    """Select the features overrepresented in toxic documents, ranked by G statistic (``evidence``).

    A true stem appears in many word forms, unlike a prefix shared by chance. A feature with more ``toxic_votes`` than
    ``clean_votes`` is therefore also tested on its vote counts, so a few documents are enough to detect it. Ties go to
    the longer feature, since it matches fewer unseen words.
    """

    def count_features(batch: pa.RecordBatch) -> list:
        sentences = Sentences(batch["text"])
        word_idx, codes = map(np.concatenate, zip(*sentences.cues()))
        is_first = sentences.first_uses()[word_idx]
        feature_idx, feature_codes = pd.factorize(codes[is_first])
        pairs, form_counts = np.unique(
            feature_idx << 32 | sentences.owners[sentences.of_word[word_idx[is_first]]],
            return_counts=True,
        )
        (feature_idx, doc_idx), votes = np.divmod(pairs, 1 << 32), np.minimum(
            form_counts, _MAX_VOTES
        )
        is_toxic = batch["toxic"].to_numpy()[doc_idx] == 1
        metrics = is_toxic, ~is_toxic, votes * is_toxic, votes * ~is_toxic
        return [
            feature_codes,
            *(
                np.bincount(feature_idx, metric, len(feature_codes)).astype(np.int32)
                for metric in metrics
            ),
        ]

    total_toxic, total_clean = examples.agg(
        F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)
    ).first()
    counts = map_slices(
        examples,
        count_features,
        "cue long, toxic int, clean int, toxic_votes int, clean_votes int",
    )
    counts = counts.groupBy("cue").agg(
        *[F.sum(name).alias(name) for name in counts.columns[1:]]
    )
    doc_g_stat = _g_statistic(F.col("toxic"), F.col("clean"), total_toxic, total_clean)
    vote_g_stat = _g_statistic(
        F.col("toxic_votes"),
        F.col("clean_votes"),
        _MAX_VOTES * total_toxic,
        _MAX_VOTES * total_clean,
    )
    g_stat = F.greatest(
        doc_g_stat, F.when(F.col("toxic_votes") > F.col("clean_votes"), vote_g_stat)
    )
    significant = counts.withColumn("evidence", g_stat).where(
        F.col("evidence") >= _g_statistic_threshold(total_toxic + total_clean)
    )
    return (
        significant.orderBy(
            F.desc("evidence"), F.pmod("cue", F.lit(_NUM_FEATURE_KINDS)).desc(), "cue"
        )
        .limit(max_features)
        .toArrow()
    )


def _g_statistic(
    toxic: Column, clean: Column, total_toxic: int, total_clean: int
) -> Column:
    """Return the G statistic for two counts and their class totals, or null unless the toxic rate is higher."""
    log_likelihood_ratio = (
        _log_likelihood(toxic, clean)
        + _log_likelihood(total_toxic - toxic, total_clean - clean)
        - _log_likelihood(F.lit(total_toxic), F.lit(total_clean))
    )
    return F.when(toxic * total_clean > clean * total_toxic, 2 * log_likelihood_ratio)


def _g_statistic_threshold(num_examples: int) -> float:
    """Return the critical value for p = 0.001, raised for large samples because they test more features."""
    return max(10.8, 2 * math.log(num_examples + 1))


def _log_likelihood(toxic: Column, clean: Column) -> Column:
    """Return the log-likelihood of the toxic and clean counts under their empirical proportions."""
    toxic, clean, total = (
        count * F.log(F.greatest(count, F.lit(1)))
        for count in (toxic, clean, toxic + clean)
    )
    return toxic + clean - total


def _fit_noisy_or(
    bags: pa.Table, features: pa.Table, penalty: float, num_steps: int = 300
) -> tuple[np.ndarray, float]:
    """Maximise the penalised likelihood of the document labels with Adam, keeping the weights non-negative."""
    feature_idx, is_sentence_start = (
        pc.list_flatten(bags[name]).to_numpy() for name in ("cues", "opens")
    )
    sentence_idx = np.cumsum(is_sentence_start) - 1
    bag_idx = pc.list_parent_indices(bags["cues"]).to_numpy()[is_sentence_start]
    is_toxic = bags["toxic"].to_numpy() == 1

    # Toxic terms tend to co-occur. A uniform penalty would keep only enough of them to explain the sample, so it is
    # reduced for highly significant features. Weights are initialized from each feature's toxic-to-clean vote odds.
    toxic_votes, clean_votes, g_stats = (
        features[name].to_numpy() for name in ("toxic_votes", "clean_votes", "evidence")
    )
    in_toxic_doc = is_toxic[bag_idx[sentence_idx]]
    g_stats = g_stats * _compute_cooccurrence_discounts(
        feature_idx[in_toxic_doc], bag_idx[sentence_idx][in_toxic_doc], len(features)
    )
    penalties = (
        penalty * np.minimum(_g_statistic_threshold(len(bags)) / g_stats, 1) ** 4
    )
    is_active = (toxic_votes > clean_votes) & (
        np.bincount(feature_idx, minlength=len(features)) > 0
    )
    weights = is_active * (np.log(toxic_votes / (clean_votes + 2)) - _PRIOR)
    leak = 0.01
    first_moment = np.zeros(len(features))
    second_moment = np.zeros(len(features))
    for step in range(num_steps):
        weight_sums = np.bincount(sentence_idx, weights[feature_idx], len(bag_idx))
        bag_hazards = leak + np.bincount(bag_idx, _hazard(weight_sums), len(bags))
        toxic_prob = -np.expm1(-bag_hazards)
        hazard_grad = 1 - is_toxic / toxic_prob
        weight_sum_grad = hazard_grad[bag_idx] / (1 + np.exp(-weight_sums - _PRIOR))
        gradient = (
            np.bincount(feature_idx, weight_sum_grad[sentence_idx], len(features))
            + penalties
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        weights = np.maximum(
            weights
            - 0.3
            * (1 - step / num_steps)
            * first_moment
            / (np.sqrt(second_moment) + 0.1),
            0,
        )
        # The leak has its own closed-form update. The cap keeps texts with no features from being classified as toxic.
        leak = float(np.clip(leak * np.mean(is_toxic / toxic_prob), 1e-4, 0.5))
    return weights, leak


def _compute_cooccurrence_discounts(
    feature_idx: np.ndarray, bag_idx: np.ndarray, num_features: int
) -> np.ndarray:
    """Return a factor per feature that discounts those which usually co-occur with the same higher-ranked feature.

    The factor is the fraction of the feature's documents that remain when the shared ones count as one. Without it,
    near-duplicates of one toxic text would make all its rare words look predictive, though they never occur elsewhere.
    """
    bag_idx, feature_idx = np.divmod(
        _deduplicate_sorted(bag_idx.astype(np.int64) * num_features + feature_idx),
        num_features,
    )
    is_bag_start = run_start_mask(bag_idx)
    top_feature_idx = feature_idx[is_bag_start][np.cumsum(is_bag_start) - 1]
    pairs, pair_counts = np.unique(
        (feature_idx * num_features + top_feature_idx)[~is_bag_start],
        return_counts=True,
    )
    doc_counts = np.maximum(np.bincount(feature_idx, minlength=num_features), 1)
    max_overlap = np.zeros(num_features)
    np.maximum.at(max_overlap, pairs // num_features, pair_counts)
    return np.where(
        max_overlap > _COOCCURRENCE_THRESHOLD * doc_counts,
        (doc_counts - max_overlap + 1) / doc_counts,
        1,
    )


def _hazard(weight_sums: np.ndarray) -> np.ndarray:
    """Return ``-log P(clean)`` for each sentence. Under noisy-OR, these sum to the document's hazard."""
    return np.logaddexp(0, weight_sums + _PRIOR) - np.logaddexp(0, _PRIOR)


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_start_mask(values)]
