"""Score document similarity to a target corpus by cross-entropy difference (Moore and Lewis, 2010).

Two bigram models are trained identically with a shared vocabulary, one on the target and one on the background.
A document's score is its mean per-token loss under the target model minus that under the background model. Lower scores
are closer to the target, and text that is easy for both models to predict, such as boilerplate, cancels out.

Bigram counts for both corpora are exact and stay distributed, hash-partitioned by key. Each block of documents sends
one lookup request per partition for its distinct bigrams, so a frequent bigram costs one entry per block and does not
become a hot key. Counts, requests and responses are shuffled as varint-encoded arrays.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.llm.arrays import (
    decode_varints,
    encode_varints,
    expand_run_indices,
    lengths_to_offsets,
    run_start_mask,
)
from shoptide.llm.lexicon import BOUNDARY, TokenBlocks, Lexicon, fit_lexicon, meet
from shoptide.llm.workers import ddl_to_arrow_schema, map_batches, iter_slices
from shoptide.session import truncate_lineage

_MERGE_THRESHOLD = 1 << 21
_HASH_MULTIPLIER = 0x9E3779B1

_MODELS = ("target", "background")
_COUNTS_SCHEMA = "part int, bigrams binary, target binary, background binary"
_SCORES_SCHEMA = "doc_id long, n_tokens long, target_loss double, background_loss double, score double"


class _BigramKeyEncoder:
    """Encode each token pair as a unique integer key, such that sorting by key also sorts by partition.

    Marginal counts are stored like bigrams, using three reserved first-token ids that never occur in text.
    """

    def __init__(self, vocab_size: int, parts: int):
        self.tokens = vocab_size
        self.parts = parts
        self._width = -(-vocab_size // parts)
        self._span = (vocab_size + 3) * self._width
        if self._span * parts >= 1 << 63:
            raise OverflowError(
                f"the pairs of {vocab_size} tokens do not fit 64-bit keys"
            )

    def of(self, first: np.ndarray | int, second: np.ndarray) -> np.ndarray:
        # Partition on both tokens so that the bigrams of a frequent word do not cause skew.
        partition_ids = ((first * _HASH_MULTIPLIER >> 16) + second) % self.parts
        return partition_ids * self._span + first * self._width + second // self.parts

    def margins(self, tokens: np.ndarray) -> np.ndarray:
        """Return the marginal keys in order: unigram counts, distinct successor counts, then the total count."""
        second_tokens = tokens, tokens, np.array([BOUNDARY])
        return np.concatenate(
            [self.of(self.tokens + i, second) for i, second in enumerate(second_tokens)]
        )

    def first(self, keys: np.ndarray) -> np.ndarray:
        return keys % self._span // self._width

    def by_part(self, keys: np.ndarray, *counts: np.ndarray) -> list:
        """Group sorted keys by partition. Return the non-empty partition ids with their encoded keys and counts."""
        partition_ids, sizes = _value_counts((keys // self._span).astype(np.int32))
        offsets = lengths_to_offsets(sizes)
        return [
            partition_ids,
            encode_varints(keys, offsets, ascending=True),
            *(encode_varints(column, offsets) for column in counts),
        ]


@dataclass(frozen=True)
class BigramModels:
    """The shared vocabulary and count table of the target and background models.

    ``counts`` has one row of bigrams per key partition, plus rows for each partition's contribution to the marginals.
    """

    vocabulary: Lexicon
    counts: DataFrame
    keys: _BigramKeyEncoder

    def score(
        self,
        docs: DataFrame,
        in_target: Column | bool = False,
        in_background: Column | bool = False,
        discount: float = 0.75,
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``score`` for each document.

        Losses are in bits per token over all words plus the end-of-text token, and ``score`` is their difference. Both
        models use absolute discounting by ``discount``, interpolated with add-one unigrams. A null or empty text has
        only the end-of-text token. Duplicate rows and rows with a null id are each scored. Empty input returns no
        rows. Extra columns are dropped regardless of name.

        A model predicts its training documents far better than similar unseen ones. ``in_target`` and
        ``in_background`` flag each model's training documents, which are then scored with leave-one-out counts.
        """
        return self._score_blocks(
            self.vocabulary.tokenize(
                _add_membership_flags(docs, in_target, in_background)
            ),
            discount,
        )

    def _score_blocks(self, blocks: TokenBlocks, discount: float) -> DataFrame:
        keys = self.keys

        def build_requests(block: pa.RecordBatch, tokens: np.ndarray) -> list:
            lookup_keys = pd.unique(keys.of(tokens[:-1], tokens[1:])), keys.margins(
                pd.unique(tokens)
            )
            partition_ids, encoded_keys = keys.by_part(
                np.sort(np.concatenate(lookup_keys))
            )
            return [
                np.full(len(partition_ids), block["block"][0].as_py()),
                partition_ids,
                encoded_keys,
            ]

        def score_block(
            block: pa.RecordBatch, tokens: np.ndarray, responses: pa.Table
        ) -> list:
            doc_bigrams = _DocumentBigrams(tokens, keys)
            losses = []
            for name in _MODELS:
                in_training = block[name][0].values.to_numpy(zero_copy_only=False)
                losses.append(
                    doc_bigrams.losses(
                        decode_varints(responses[name].combine_chunks())[0],
                        in_training,
                        discount,
                    )
                )
            return [
                block["doc_id"][0].values,
                doc_bigrams.lengths,
                *losses,
                losses[0] - losses[1],
            ]

        copartitioned_df = meet(
            self.counts,
            blocks.map(build_requests, "block long, part int, bigrams binary"),
            keys.parts,
        )
        responses_df = map_batches(
            copartitioned_df,
            _lookup_counts,
            "block long, part int, target binary, background binary",
        )
        return blocks.map_answered(responses_df, score_block, _SCORES_SCHEMA)


def fit_bigram_models(
    target_df: DataFrame, background_df: DataFrame, *, min_count: int = 2
) -> BigramModels:
    """Fit the target and background models by counting the bigrams of every ``text`` in both corpora.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. The vocabulary contains
    words occurring at least ``min_count`` times in the target; all others map to a single out-of-vocabulary token.
    Duplicate rows are each counted, null text is treated as empty, and an empty corpus yields a uniform model.
    """

    def label_texts(corpus_df: DataFrame, model: str) -> DataFrame:
        return corpus_df.select(
            F.col("text").cast("string"),
            *(F.lit(name == model).alias(name) for name in _MODELS),
        )

    vocabulary = fit_lexicon(target_df, min_count)
    models = _fit_from_blocks(
        vocabulary,
        vocabulary.tokenize(
            label_texts(target_df, "target").union(
                label_texts(background_df, "background")
            )
        ),
    )
    return replace(models, counts=truncate_lineage(models.counts))


def score_corpus(
    docs: DataFrame, in_target: Column, *, min_count: int = 2, discount: float = 0.75
) -> DataFrame:
    """Score a corpus with leave-one-out counts, using the corpus itself as the background.

    Equivalent to ``fit_bigram_models(docs.where(in_target), docs).score(docs, in_target, True)``, but each
    text is tokenized only once, and counting and scoring run as a single query that shuffles the tokens once.
    """
    vocabulary = fit_lexicon(docs.where(in_target), min_count)
    blocks = vocabulary.tokenize(_add_membership_flags(docs, in_target, True))
    return _fit_from_blocks(vocabulary, blocks)._score_blocks(blocks, discount)


def _add_membership_flags(docs: DataFrame, *conditions: Column | bool) -> DataFrame:
    flags = (
        F.lit(flag).eqNullSafe(True).alias(name)
        for flag, name in zip(conditions, _MODELS)
    )
    return docs.select(F.col("doc_id").cast("long"), *flags, "text")


def _fit_from_blocks(vocabulary: Lexicon, blocks: TokenBlocks) -> BigramModels:
    """Fit both models from token blocks, selecting documents by their ``target`` and ``background`` flags."""
    keys = _BigramKeyEncoder(vocabulary.tokens, vocabulary.parts)
    schema = ddl_to_arrow_schema(_COUNTS_SCHEMA)

    def count_bigrams(block: pa.RecordBatch, tokens: np.ndarray) -> list:
        lengths = np.diff(np.flatnonzero(tokens == BOUNDARY))
        bigrams, bigram_ids = np.unique(
            keys.of(tokens[:-1], tokens[1:]), return_inverse=True
        )
        flags = (
            block[name][0].values.to_numpy(zero_copy_only=False) for name in _MODELS
        )
        return keys.by_part(
            bigrams,
            *(np.bincount(bigram_ids, np.repeat(flag, lengths)) for flag in flags),
        )

    def compute_marginals(
        bigrams: np.ndarray, *counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        first = keys.first(bigrams)
        starts = np.flatnonzero(run_start_mask(first))
        sums = (
            np.r_[
                np.add.reduceat(n, starts), np.add.reduceat(np.sign(n), starts), n.sum()
            ]
            for n in counts
        )
        return _merge_counts([(keys.margins(first[starts]), *sums)])

    def merge_partition(
        _: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in _slice_batches(batches):
            buffer.append(_decode_counts(batch))
            if sum(len(bigrams) for bigrams, _, _ in buffer[1:]) > max(
                _MERGE_THRESHOLD, len(buffer[0][0])
            ):
                buffer = [_merge_counts(buffer)]
        merged = _merge_counts(buffer)
        yield pa.record_batch(keys.by_part(*merged), schema)
        yield pa.record_batch(keys.by_part(*compute_marginals(*merged)), schema)

    partial_counts_df = blocks.map(count_bigrams, _COUNTS_SCHEMA)
    counts_df = (
        partial_counts_df.repartitionById(keys.parts, "part")
        .groupBy("part")
        .applyInArrow(merge_partition, _COUNTS_SCHEMA)
    )
    return BigramModels(vocabulary, counts_df, keys)


def _value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(values, return_counts=True)


def _decode_counts(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    return decode_varints(batch["bigrams"], ascending=True)[0], *(
        decode_varints(batch[name])[0] for name in _MODELS
    )


def _merge_counts(partial_counts: list[tuple]) -> tuple[np.ndarray, ...]:
    """Sum (bigrams, target counts, background counts) tuples into one tuple with distinct, sorted bigrams."""
    bigrams, *counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(bigrams, kind="stable")
    starts = np.flatnonzero(run_start_mask(bigrams[order]))
    return bigrams[order[starts]], *(
        np.add.reduceat(column[order], starts) for column in counts
    )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["bigrams"])
    )


def _lookup_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Look up the requested bigram and marginal counts in one partition. Any count rows must precede the requests."""
    buffer, (stored_keys, *columns) = [], np.zeros((3, 1), np.int64)
    for batch in _slice_batches(batches):
        if num_count_rows := batch["block"].null_count:
            buffer.append(_decode_counts(batch[:num_count_rows]))
            batch = batch[num_count_rows:]
        if not len(batch):
            continue
        if buffer:
            buffer, (stored_keys, *columns) = [], _merge_counts(buffer)
        lookup_keys, offsets = decode_varints(batch["bigrams"], ascending=True)
        positions = np.searchsorted(stored_keys[:-1], lookup_keys)
        found = stored_keys[positions] == lookup_keys
        yield [
            batch["block"],
            batch["part"],
            *(encode_varints(counts[positions] * found, offsets) for counts in columns),
        ]


class _DocumentBigrams:
    """Distinct bigrams and their counts for each document in a token block."""

    def __init__(self, tokens: np.ndarray, keys: _BigramKeyEncoder):
        self.lengths = np.diff(np.flatnonzero(tokens == BOUNDARY))
        self._all_tokens = keys.tokens
        # Remap tokens and bigrams to dense local ids to avoid allocating vocabulary-sized arrays.
        token_ids, local_vocab = pd.factorize(tokens)
        num_unique = len(local_vocab)
        bigram_ids, bigrams = pd.factorize(token_ids[:-1] * num_unique + token_ids[1:])
        first, second = np.divmod(bigrams, num_unique)
        self._asked = np.argsort(
            np.concatenate(
                [
                    keys.of(local_vocab[first], local_vocab[second]),
                    keys.margins(local_vocab),
                ]
            )
        )
        self._sections = np.cumsum([len(bigrams), num_unique, num_unique])

        bigram_doc_keys, self._own = _value_counts(
            bigram_ids << 31 | expand_run_indices(self.lengths)[0]
        )
        self._bigram, self._text = np.divmod(bigram_doc_keys, 1 << 31)
        self._first, self._second = first[self._bigram], second[self._bigram]

        # Within a document, each token occurs equally often in the first and second position of a bigram.
        self._opener, context_keys = pd.factorize(self._text * num_unique + self._first)
        token_counts = np.bincount(self._opener, self._own)
        self._own_first = token_counts[self._opener]
        self._own_second = token_counts[
            pd.Index(context_keys).get_indexer(self._text * num_unique + self._second)
        ]

    def losses(
        self, model_counts: np.ndarray, in_training: np.ndarray, discount: float
    ) -> np.ndarray:
        """Return each document's loss in bits per token. ``model_counts`` must follow the order of the lookup keys."""
        values = np.empty_like(model_counts)
        values[self._asked] = model_counts
        bigram_counts, unigram_counts, successor_counts, total = np.split(
            values, self._sections
        )

        leave_out = in_training[self._text]
        smoothed_total = (
            np.maximum(total - in_training * self.lengths, 0) + self._all_tokens
        )
        unigram_prob = (
            np.maximum(unigram_counts[self._second] - leave_out * self._own_second, 0)
            + 1
        ) / smoothed_total[self._text]

        count = bigram_counts[self._bigram] - leave_out * self._own
        context_count = unigram_counts[self._first] - leave_out * self._own_first
        num_successors = (
            successor_counts[self._first]
            - np.bincount(self._opener, leave_out & (count == 0))[self._opener]
        )
        smoothed_count = (
            np.maximum(count - discount, 0)
            + discount * np.maximum(num_successors, 1) * unigram_prob
        )
        prob = np.where(
            context_count > 0,
            smoothed_count / np.maximum(context_count, 1),
            unigram_prob,
        )
        return np.bincount(self._text, -np.log2(prob) * self._own) / self.lengths
