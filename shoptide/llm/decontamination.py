"""Benchmark contamination detection using winnowing fingerprints (Schleimer, Wilkerson and Aiken, 2003).

In each sliding window of words, the k-gram with the minimum hash is selected as a fingerprint. Two texts that share a
window therefore share its fingerprint at the same offset. Documents are joined to benchmark items on fingerprint, and
each candidate match is extended word by word in both directions (seed and extend), which also removes hash collisions.

Most of a corpus has no overlap with a benchmark, so a fixed-size Bloom filter over the benchmark fingerprints prunes
document fingerprints before the join. A benchmark that saturates the filter runs slower but gives the same results.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.llm.arrays import run_start_mask, splitmix64_finalize
from shoptide.llm.words import PUNCTUATION_TABLE, FNV_PRIME, Words
from shoptide.llm.workers import with_text_fields
from shoptide.operators.frames import broadcast_if_small
from shoptide.operators.skew import salted_join
from shoptide.session import truncate_lineage, get_shuffle_partitions

_BLOOM_FILTER_CELLS = 1 << 20
# A fingerprint's low bits select a 64-bit filter cell; the six bits at each of these shifts select a bit in that cell.
_BLOOM_FILTER_SHIFTS = (24, 30, 36)

_SEEDS_SCHEMA = "n_words long, seeds array<struct<fingerprint long, width int, place long, before string, onward string>>"


def compute_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 6
) -> DataFrame:
    """Return each document's benchmark overlap as ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and ``item_ids``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. A match is any ``window`` consecutive words of an item,
    or the whole item if it is shorter. ``spans`` holds the merged matches as word offsets from ``start`` (inclusive)
    to ``end`` (exclusive), ``n_hit`` is their total length and ``item_ids`` lists the matched items. A word is a run
    of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lowercased. ``gram`` is the number of words
    per fingerprint and does not affect the results.

    Null and empty texts have no words and never match. Long texts are not truncated. Duplicate rows and rows with a
    null id each get their own output row. ``item_ids`` is deduplicated; items with a null id still match but are not
    listed. An empty benchmark produces no matches, and empty ``docs`` produces no rows. Other columns in either
    DataFrame are ignored.
    """
    fingerprinted_docs, matches = _find_matches(
        docs.select("doc_id", "text"), benchmark, window, gram
    )
    matches_by_doc = matches.groupBy("serial").agg(
        _merged(F.collect_set(F.struct("start", "end"))).alias("spans"),
        F.array_sort(F.collect_set("item_id")).alias("item_ids"),
    )
    overlap = fingerprinted_docs.drop("seeds").join(matches_by_doc, "serial", "left")
    overlap = overlap.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")}
    )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return overlap.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), "spans", "item_ids"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 6
) -> DataFrame:
    """Return the rows of ``docs`` for which ``compute_benchmark_overlap`` finds no match, with columns unchanged."""
    # Duplicate texts share a digest. Salt the join key so that a large group of duplicates doesn't skew the shuffle.
    salt = F.pmod(
        F.hash("doc_id"), F.lit(get_shuffle_partitions(docs.sparkSession))
    ).alias("salt")
    digest = F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("digest")
    _, matches = _find_matches(
        docs.select(digest, salt, "text"), benchmark, window, gram
    )
    contaminated_keys = broadcast_if_small(
        truncate_lineage(matches.select("digest", "salt").distinct())
    )
    keyed_docs = docs.select(digest, salt, F.struct("*").alias("row"))
    return keyed_docs.join(contaminated_keys, ["digest", "salt"], "anti").select(
        "row.*"
    )


def winnow(
    hashes: np.ndarray, text_indices: np.ndarray, width: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash of the leftmost minimum-hash k-gram in each ``width``-word window of each text."""
    gram = min(gram, width)
    num_windows = len(hashes) - width + 1
    if num_windows < 1:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    gram_hashes = np.full(len(hashes) - gram + 1, width, np.uint64)
    for i in range(gram):
        gram_hashes = gram_hashes * FNV_PRIME + hashes[i : i + len(gram_hashes)]
    gram_hashes = splitmix64_finalize(gram_hashes)

    min_hash = gram_hashes[:num_windows]
    min_offset = np.zeros(num_windows, np.int64)
    for offset in range(1, width - gram + 1):
        candidate = gram_hashes[offset : offset + num_windows]
        min_offset = np.maximum(min_offset, offset * (candidate < min_hash))
        min_hash = np.minimum(min_hash, candidate)
    window_starts = np.flatnonzero(
        text_indices[:num_windows] == text_indices[width - 1 :]
    )
    positions = window_starts + min_offset[window_starts]
    positions = positions[run_start_mask(positions)]
    return positions, gram_hashes[positions]


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> tuple[DataFrame, DataFrame]:
    """Return the documents with a ``serial`` row id and ``n_words``, and their matches as ``start``/``end`` spans."""
    if min(window, gram) < 1:
        raise ValueError("windows and grams need at least one word")

    def extract_item_seeds(texts: pa.Array) -> list:
        words = Words(texts, PUNCTUATION_TABLE)
        return _extract_seeds(
            words, np.unique(np.clip(words.counts, 1, window)).tolist(), gram
        )

    item_seeds = with_text_fields(
        benchmark.select("item_id", "text"), "text", extract_item_seeds, _SEEDS_SCHEMA
    )
    item_seeds = truncate_lineage(
        item_seeds.select("item_id", F.inline("seeds")).drop("place").distinct()
    )
    widths = sorted(
        row.width for row in item_seeds.select("width").distinct().collect()
    )
    bloom_filter_bc = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds)
    )

    def extract_doc_seeds(texts: pa.Array) -> list:
        return _extract_seeds(
            Words(texts, PUNCTUATION_TABLE), widths, gram, bloom_filter_bc.value
        )

    fingerprinted_docs = with_text_fields(
        docs, "text", extract_doc_seeds, _SEEDS_SCHEMA
    ).drop("text")
    fingerprinted_docs = truncate_lineage(
        fingerprinted_docs.withColumn("serial", F.monotonically_increasing_id())
    )
    doc_seeds = fingerprinted_docs.select("*", F.inline("seeds")).drop("seeds")
    item_seeds = item_seeds.withColumnsRenamed(
        {"before": "item_before", "onward": "item_onward"}
    )
    candidates = salted_join(doc_seeds, item_seeds, ["fingerprint", "width"])
    left_length = _common_prefix_length(
        F.reverse(_words("before")), F.reverse(_words("item_before"))
    )
    right_length = _common_prefix_length(_words("onward"), _words("item_onward"))
    matches = candidates.withColumns(
        {"start": F.col("place") - left_length, "end": F.col("place") + right_length}
    )
    return fingerprinted_docs, matches.filter(
        F.col("end") - F.col("start") >= F.col("width")
    )


def _extract_seeds(
    words: Words,
    widths: Sequence[int],
    gram: int,
    bloom_filter: np.ndarray | None = None,
) -> list:
    """Return each text's word count and fingerprints, each with enough context to cover every window containing it.

    Documents keep fingerprints of any width that pass ``bloom_filter``. Benchmark items keep all of their own width.
    """
    hashes = words.hashes()
    text_indices = words.owners()
    offsets = words.first.tolist()
    seeds = [[] for _ in words.counts]
    for width in widths:
        positions, fingerprints = winnow(hashes, text_indices, width, gram)
        rows = text_indices[positions]
        mask = (
            np.minimum(words.counts[rows], max(widths)) == width
            if bloom_filter is None
            else _might_contain(bloom_filter, fingerprints)
        )
        for row, pos, fingerprint in zip(
            *(arr[mask].tolist() for arr in (rows, positions, fingerprints.view("i8")))
        ):
            left_context = words.phrase(
                max(pos - max(width - gram, 0), offsets[row]), pos
            )
            right_context = words.phrase(pos, min(pos + width, offsets[row + 1]))
            seeds[row].append(
                (fingerprint, width, pos - offsets[row], left_context, right_context)
            )
    return [words.counts, seeds]


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(fingerprint, {shift}) & 63))"
        for shift in _BLOOM_FILTER_SHIFTS
    )
    masks = (
        seeds.groupBy(F.pmod("fingerprint", F.lit(_BLOOM_FILTER_CELLS)))
        .agg(F.bit_or(F.expr(mask_sql)))
        .toArrow()
    )
    cells = np.zeros(_BLOOM_FILTER_CELLS, np.int64)
    cells[masks[0].to_numpy()] = masks[1].to_numpy()
    return cells.view(np.uint64)


def _might_contain(bloom_filter: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    cells = bloom_filter[fingerprints & (_BLOOM_FILTER_CELLS - 1)]
    return np.all(
        [cells >> (fingerprints >> shift & 63) & 1 for shift in _BLOOM_FILTER_SHIFTS],
        axis=0,
    )


def _words(col_name: str) -> Column:
    return F.array_remove(F.split(col_name, " "), "")


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix of two arrays."""
    return (
        F.array_position(
            F.array_append(
                F.zip_with(left, right, lambda a, b: a.eqNullSafe(b)), False
            ),
            False,
        )
        - 1
    )


def _merged(spans: Column) -> Column:
    """Merge overlapping spans: sort starts and ends separately, then split where a start exceeds the previous end."""

    def merge(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        new_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        new_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(
            new_starts,
            new_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    # Pass the sorted arrays as a lambda argument so they are evaluated once instead of once per element.
    bounds = F.struct(
        F.sort_array(spans["start"]).alias("starts"),
        F.sort_array(spans["end"]).alias("ends"),
    )
    return F.transform(F.array(bounds), merge)[0]
