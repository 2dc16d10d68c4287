"""A distributed vocabulary of unbounded size that assigns a token id to every word meeting a minimum count.

The most frequent words are broadcast. The rest are hash-partitioned across the cluster, and each slice of documents
sends one batched lookup per partition for words missing from the broadcast. The lookup path affects only the token id.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.llm.arrays import decode_varints, encode_varints, lengths_to_offsets
from shoptide.llm.words import PUNCTUATION_TABLE, Words
from shoptide.llm.workers import (
    ddl_to_arrow_schema,
    map_batches,
    map_slices,
    sanitize_utf8,
)
from shoptide.session import truncate_lineage, get_shuffle_partitions

# Token 0 marks the start and end of a text, and token 1 is the out-of-vocabulary token.
BOUNDARY, _UNKNOWN, _FIRST_WORD = 0, 1, 2
_BROADCAST_WORDS = (1 << 16) - _FIRST_WORD
_SLICE_BYTES = 4 << 20

_LookupCallback = Callable[[pa.RecordBatch, np.ndarray, pa.Table], list]


@dataclass(frozen=True)
class TokenBlocks:
    """Tokenized slices of texts, with a boundary token at the start of each slice and after each text.

    ``drafts`` has one row per ``block``, where token ids from ``first_rare`` up are block-local. ``found`` maps them to
    global ids, or is None if the lexicon has no rare words. The ids are resolved on each use instead of being
    materialized again, so all uses within a query share a single shuffle of ``drafts``.
    """

    drafts: DataFrame
    found: DataFrame | None
    first_rare: int

    def map(
        self, func: Callable[[pa.RecordBatch, np.ndarray], list], fields: str
    ) -> DataFrame:
        """Apply ``func`` to each block's row and tokens. It returns any number of rows, as one array per field."""
        if self.found is not None:
            return self._map_with(
                self.found, lambda block, tokens, _: func(block, tokens), fields
            )

        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            return (
                func(block, decode_varints(block["tokens"])[0])
                for block in _iter_single_row_batches(batches)
            )

        return map_batches(self.drafts, map_blocks, fields)

    def map_answered(
        self, responses: DataFrame, func: _LookupCallback, fields: str
    ) -> DataFrame:
        """Like ``map``, but also pass ``func`` the lookup ``responses`` for its ``block``, sorted by ``part``."""
        if self.found is not None:
            return self._map_with(
                self.found.unionByName(responses, allowMissingColumns=True),
                func,
                fields,
            )
        return self._map_with(
            responses.withColumn("found", F.lit(None).cast("binary")), func, fields
        )

    def _map_with(
        self, responses: DataFrame, func: _LookupCallback, fields: str
    ) -> DataFrame:
        first_rare = self.first_rare
        schema = ddl_to_arrow_schema(fields)

        def resolve_and_apply(block_table: pa.Table, results: pa.Table) -> pa.Table:
            (block,), results = block_table.to_batches(), results.sort_by("part")
            rare_ids, _ = decode_varints(results["found"].drop_null().combine_chunks())
            tokens = np.concatenate([np.arange(first_rare), rare_ids])[
                decode_varints(block["tokens"])[0]
            ]
            return pa.table(
                func(block, tokens, results.filter(results["found"].is_null())),
                schema=schema,
            )

        # Always keep all columns of ``drafts``, because Spark only reuses a shuffle exchange between identical plans.
        return (
            self.drafts.groupBy("block")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(resolve_and_apply, fields)
        )


@dataclass(frozen=True)
class Lexicon:
    """A vocabulary of word hashes: ``frequent`` in token id order, and ``rare`` as one sorted row per partition.

    ``starts`` holds the first token id of each partition, followed by the total vocabulary size.
    """

    frequent: Broadcast
    rare: DataFrame
    starts: np.ndarray

    @property
    def tokens(self) -> int:
        return int(self.starts[-1])

    @property
    def parts(self) -> int:
        return len(self.starts) - 1

    def tokenize(self, texts: DataFrame) -> TokenBlocks:
        """Tokenize ``texts`` into one block per slice, collecting each column other than ``text`` into an array."""
        frequent_bc = self.frequent
        starts = self.starts
        parts = self.parts
        passthrough_cols = {
            name: dtype for name, dtype in texts.dtypes if name != "text"
        }
        fields = ", ".join(
            [
                *(f"{name} array<{dtype}>" for name, dtype in passthrough_cols.items()),
                "tokens binary",
            ]
        )
        has_rare = self.tokens > starts[0]

        def encode_block(batch: pa.RecordBatch) -> list:
            words = Words(batch["text"], PUNCTUATION_TABLE)
            hashes = words.hashes().view(np.int64)
            token_ids = frequent_bc.value.get_indexer(hashes) + _FIRST_WORD
            # Words missing from the broadcast get block-local ids until the partitioned lookup resolves them.
            needs_lookup = (token_ids == _UNKNOWN) & has_rare
            rare_hashes, local_ids = np.unique(
                hashes[needs_lookup], return_inverse=True
            )
            token_ids[needs_lookup] = starts[0] + local_ids
            tokens = np.full(len(token_ids) + len(batch) + 1, BOUNDARY)
            tokens[np.arange(len(token_ids)) + words.owners() + 1] = token_ids
            return [
                *(_to_single_list_array(batch[name]) for name in passthrough_cols),
                _encode_single_run(tokens),
                _to_single_list_array(rare_hashes),
            ]

        def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for batch in batches:
                for block_id, words in zip(batch["block"].to_pylist(), batch["words"]):
                    part_ids, sizes = np.unique(
                        _hash_to_partition(words.values.to_numpy(), parts),
                        return_counts=True,
                    )
                    yield [
                        np.full(len(part_ids), block_id),
                        part_ids,
                        pa.ListArray.from_arrays(
                            lengths_to_offsets(sizes), words.values
                        ),
                    ]

        def look_up_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            vocab_index = pd.Index([], np.int64)
            for batch in batches:
                start = starts[batch["part"][0].as_py()]
                if batch["block"].null_count:
                    vocab_index = pd.Index(batch["words"][0].values.to_numpy())
                    batch = batch[1:]
                indices = vocab_index.get_indexer(batch["words"].flatten().to_numpy())
                offsets = lengths_to_offsets(batch["words"].value_lengths().to_numpy())
                yield [
                    batch["block"],
                    batch["part"],
                    encode_varints(
                        np.where(indices < 0, _UNKNOWN, start + indices), offsets
                    ),
                ]

        texts = texts.select(*passthrough_cols, sanitize_utf8("text"))
        blocks = map_slices(
            texts, encode_block, f"{fields}, words array<long>", _SLICE_BYTES
        )
        blocks = truncate_lineage(
            blocks.withColumn("block", F.monotonically_increasing_id())
        )
        if not has_rare:
            return TokenBlocks(blocks.drop("words"), None, starts[0])
        requests = map_batches(
            blocks.select("block", "words"),
            build_requests,
            "block long, part int, words array<long>",
        )
        responses = map_batches(
            meet(self.rare, requests, parts),
            look_up_tokens,
            "block long, part int, found binary",
        )
        return TokenBlocks(blocks.drop("words"), responses, starts[0])


def fit_lexicon(corpus: DataFrame, min_count: int) -> Lexicon:
    """Build a lexicon of all words that occur at least ``min_count`` times in ``text``, keyed by 64-bit hash."""
    spark = corpus.sparkSession
    parts = get_shuffle_partitions(spark)

    def count_words(batch: pa.RecordBatch) -> list:
        return list(
            np.unique(
                Words(batch["text"], PUNCTUATION_TABLE).hashes().view(np.int64),
                return_counts=True,
            )
        )

    word_counts = map_slices(
        corpus.select(sanitize_utf8("text")),
        count_words,
        "word long, n long",
        _SLICE_BYTES,
    )
    word_counts = truncate_lineage(
        word_counts.groupBy("word")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= min_count)
    )
    top_words = (
        word_counts.orderBy(F.desc("n"), "word")
        .limit(_BROADCAST_WORDS)
        .toArrow()["word"]
        .to_numpy()
    )
    frequent_bc = spark.sparkContext.broadcast(pd.Index(top_words))

    def partition_rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for hashes in (batch["word"].to_numpy() for batch in batches):
            rare_hashes = hashes[frequent_bc.value.get_indexer(hashes) < 0]
            yield [_hash_to_partition(rare_hashes, parts), rare_hashes]

    rare = map_batches(
        word_counts.select("word"), partition_rare_words, "part int, word long"
    ).repartitionById(parts, "part")
    rare = truncate_lineage(
        rare.groupBy("part").agg(F.sort_array(F.collect_list("word")).alias("words"))
    )
    sizes = dict(rare.select("part", F.size("words")).collect())
    starts = (
        _FIRST_WORD
        + len(top_words)
        + lengths_to_offsets([sizes.get(part_id, 0) for part_id in range(parts)])
    )
    return Lexicon(frequent_bc, rare, starts)


def meet(lookup_table: DataFrame, requests: DataFrame, parts: int) -> DataFrame:
    """Co-partition a lookup table and its requests by ``part``. Table rows have a null ``block``, so they sort first."""
    combined = lookup_table.unionByName(requests, allowMissingColumns=True)
    return combined.repartitionById(parts, "part").sortWithinPartitions("part", "block")


def _hash_to_partition(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Partition signed hashes into equal-width ranges, so sorted hashes map to non-decreasing partition ids."""
    return (((hashes >> 32) + (1 << 31)) * parts >> 32).astype(np.int32)


def _iter_single_row_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (batch[i : i + 1] for batch in batches for i in range(len(batch)))


def _to_single_list_array(values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _encode_single_run(tokens: np.ndarray) -> pa.Array:
    return encode_varints(tokens, lengths_to_offsets([len(tokens)]))
