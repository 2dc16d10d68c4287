"""Exact token counts from a BPE tokenizer compiled into a deterministic finite-state transducer.

A state represents the pending suffix of the text, whose tokenization can still change. A transition consumes one
character and emits the number of tokens it finalizes. Texts are split into fixed-length chunks that are processed in
parallel. Because a chunk's entry state is unknown, it produces a state map from every possible entry state to the exit
state and emitted token count. A parallel prefix scan then composes these maps.

The same approach applies across tasks: a text too long for one task is split into parts that are distributed over the
cluster, and Spark composes their state maps.
"""

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.llm.arrays import lengths_to_offsets
from shoptide.llm.transducer import END, Transducer
from shoptide.llm.vocabulary import read_merge_rules
from shoptide.llm.workers import map_slices, with_text_fields
from shoptide.session import truncate_lineage, get_shuffle_partitions

_SLICE_BYTES = 4 << 20
# Initial limit on the pending characters carried into a chunk. Its runs usually converge within this many steps too.
_DEFAULT_LOOKBACK = 24
_PART_SCHEMA = "struct<context string, text string>"


def compute_token_counts(
    docs: DataFrame, model_path: str, chunk: int = 500, chunks_per_part: int = 2000
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, its SentencePiece token count excluding BOS and EOS tokens.

    Null and empty texts have 0 tokens, long texts are never truncated, and strings such as ``<s>`` are treated as
    plain text. Rows are counted independently, so duplicates, null ids and empty tables need no special handling.
    ``chunk`` (in characters) and ``chunks_per_part`` do not affect the result. The model file is read on the driver.
    Other columns pass through, except that an existing ``n_tokens`` is overwritten.
    """
    # Workers reuse the broadcast value across tasks, which preserves its cache of compiled transitions.
    transducer = docs.sparkSession.sparkContext.broadcast(
        Transducer(read_merge_rules(model_path))
    )
    part_size = chunk * chunks_per_part

    def count_or_split(values: pa.Array) -> list:
        texts = [text or "" for text in values.to_pylist()]
        counts = count_tokens(
            transducer.value,
            [text if len(text) <= part_size else "" for text in texts],
            chunk,
        )
        return [
            counts,
            [
                (
                    _parts(transducer.value, text, part_size)
                    if len(text) > part_size
                    else None
                )
                for text in texts
            ],
        ]

    df = docs.select(
        "text",
        F.struct("*").withField("n_tokens", F.lit(0)).dropFields("text").alias("row"),
    )
    df = with_text_fields(
        df,
        "text",
        count_or_split,
        f"n_tokens long, parts array<{_PART_SCHEMA}>",
        _SLICE_BYTES,
    )
    df = truncate_lineage(
        df.drop("text").withColumn("serial", F.monotonically_increasing_id())
    )
    long_text_counts = _count_tokens_in_parts(
        df.filter("parts IS NOT NULL"), transducer, chunk
    )
    all_counts = (
        df.filter("parts IS NULL").select("row", "n_tokens").union(long_text_counts)
    )
    return all_counts.select(
        F.col("row").withField("n_tokens", F.col("n_tokens")).alias("row")
    ).select("row.*")


def count_tokens(transducer: Transducer, texts: list[str], chunk: int) -> np.ndarray:
    """Return each text's token count. Texts are padded to whole chunks with end markers and run as one stream."""
    texts = [transducer.normalized(text) for text in texts]
    chunk_counts = [len(text) // chunk + 1 for text in texts]
    padded = [
        text.ljust(count * chunk, END) for text, count in zip(texts, chunk_counts)
    ]
    _, emitted = compose_prefixes(
        *_compute_closed_state_maps(transducer, padded, chunk, _DEFAULT_LOOKBACK)
    )
    return np.diff(
        np.concatenate([[0], emitted[:, 0]])[lengths_to_offsets(chunk_counts)]
    )


def compute_state_maps(
    transducer: Transducer, stream: np.ndarray, chunk: int, lookback: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exit state and emitted token count for each chunk and entry state.

    At a given position, a state is identified by its number of pending characters. A chunk's possible entry states
    therefore come from the runs that start up to ``lookback`` characters earlier and reach it without emitting a token.
    """
    starts = np.arange(0, len(stream), chunk)
    initial_states = np.zeros(len(starts), np.int64)
    positions, states = starts, initial_states
    for offset in range(lookback, 0, -1):
        expected_pending = transducer.unfinished(states) + 1
        states, _ = transducer.step(
            states, stream.take(positions - offset, mode="wrap")
        )
        valid = transducer.unfinished(states) == expected_pending
        positions = np.concatenate([positions[valid], starts])
        states = np.concatenate([states[valid], initial_states])
    entries = positions // chunk, transducer.unfinished(states)

    # Runs within a chunk converge quickly, so deduplicate them by state after a short warm-up.
    warmup_steps = min(lookback, chunk)
    states, head_counts = _run(transducer, stream, positions, states, warmup_steps)
    _, unique_idx, inverse = np.unique(
        states * len(starts) + entries[0], return_index=True, return_inverse=True
    )
    states, tail_counts = _run(
        transducer,
        stream,
        positions[unique_idx] + warmup_steps,
        states[unique_idx],
        chunk - warmup_steps,
    )

    exits, emitted = np.zeros((2, len(starts), lookback + 1), np.int64)
    exits[entries], emitted[entries] = (
        transducer.unfinished(states)[inverse],
        head_counts + tail_counts[inverse],
    )
    return exits, emitted


def compose_prefixes(
    exits: np.ndarray, emitted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compose the state maps from the first chunk through each chunk, using an inclusive Hillis-Steele scan."""
    exits = exits.copy()
    emitted = emitted.copy()
    stride = 1
    while stride < len(exits):
        mid_states = exits[:-stride]
        emitted[stride:] = emitted[:-stride] + np.take_along_axis(
            emitted[stride:], mid_states, axis=1
        )
        exits[stride:] = np.take_along_axis(exits[stride:], mid_states, axis=1)
        stride *= 2
    return exits, emitted


def _compute_closed_state_maps(
    transducer: Transducer, segments: list[str], chunk: int, lookback: int
) -> tuple[np.ndarray, ...]:
    """Compute state maps for the concatenated segments, doubling ``lookback`` until it covers every exit state."""
    transducer.trim()
    stream = np.frombuffer(
        b"".join(segment.encode("utf-32-le") for segment in segments), "<i4"
    )
    exits, emitted = compute_state_maps(transducer, stream, chunk, lookback)
    return (
        (exits, emitted)
        if exits.max() <= lookback
        else _compute_closed_state_maps(transducer, segments, chunk, 2 * lookback)
    )


def _parts(transducer: Transducer, text: str, part_size: int) -> list[tuple[str, str]]:
    """Split a text and its end marker into (context, part) pairs. Context is the preceding text that may be pending."""
    text = transducer.normalized(text) + END
    return [
        (transducer.context(text, start), text[start : start + part_size])
        for start in range(0, len(text), part_size)
    ]


def _count_tokens_in_parts(
    df: DataFrame, transducer: Broadcast, chunk: int
) -> DataFrame:
    """Return each ``row`` with ``n_tokens`` by computing the state maps of its ``parts`` in parallel and composing them."""

    def compute_part_map(context: str, text: str) -> tuple[np.ndarray, np.ndarray]:
        context_chunks, text_chunks = (
            -(-len(segment) // chunk) for segment in (context, text)
        )
        segments = [
            context.rjust(context_chunks * chunk, END),
            text.ljust(text_chunks * chunk, END),
        ]
        state_maps = _compute_closed_state_maps(
            transducer.value, segments, chunk, max(len(context), _DEFAULT_LOOKBACK)
        )
        return tuple(
            composed[-1]
            for composed in compose_prefixes(
                *(array[context_chunks:] for array in state_maps)
            )
        )

    def map_parts(batch: pa.RecordBatch) -> list:
        exits, emitted = zip(
            *map(
                compute_part_map,
                batch["context"].to_pylist(),
                batch["text"].to_pylist(),
            )
        )
        return [batch["serial"], batch["pos"], list(exits), list(emitted)]

    def apply_state_map(acc: Column, part: Column) -> Column:
        state = acc["state"].cast("int")
        return F.struct(
            part["exits"][state].alias("state"),
            (acc["total"] + part["emitted"][state]).alias("total"),
        )

    parts = df.select("serial", F.posexplode("parts")).select("serial", "pos", "col.*")
    parts = parts.repartition(get_shuffle_partitions(df.sparkSession), "serial", "pos")
    state_maps = map_slices(
        parts, map_parts, "serial long, pos int, exits array<long>, emitted array<long>"
    )
    sorted_maps = F.sort_array(F.collect_list(F.struct("pos", "exits", "emitted")))
    total = F.aggregate(
        sorted_maps, F.expr("struct(0L AS state, 0L AS total)"), apply_state_map
    )["total"]
    totals = state_maps.groupBy("serial").agg(total.alias("n_tokens"))
    return df.select("serial", "row").join(totals, "serial").drop("serial")


def _run(
    transducer: Transducer,
    stream: np.ndarray,
    positions: np.ndarray,
    states: np.ndarray,
    num_steps: int,
) -> tuple[np.ndarray, np.ndarray]:
    token_counts = np.zeros(len(states), np.int64)
    for step in range(num_steps):
        states, emitted = transducer.step(states, stream[step:].take(positions))
        token_counts += emitted
    return states, token_counts
