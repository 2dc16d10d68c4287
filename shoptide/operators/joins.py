"""Temporal joins between keyed event tables. Each side has an event time ``ts`` and a unique ``seq``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.functions.times import floor_to
from shoptide.operators.frames import drop_null_rows
from shoptide.operators.skew import salted_join
from shoptide.operators.timeline import (
    Timeline,
    next_non_null,
    latest,
    previous_non_null,
)


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    offset: Column | int = 0,
    values: Sequence[str] = (),
) -> DataFrame:
    """Join each left row to the nearest right rows with the same key on either side of ``ts + offset``.

    ``before`` is the last row strictly before that time and ``after`` is the first at or after it, ordered
    by ``ts`` and then ``seq``. Each is a struct of ``ts`` and ``values``, or null. The inputs are unioned and
    scanned in time order rather than joined, so the cost stays linear however many rows share a key.
    """
    candidates = drop_null_rows(right, *keys).select(
        *keys,
        "seq",
        F.col("ts").alias("_at"),
        F.lit(1).alias("_side"),
        F.struct("ts", *values).alias("_partner"),
    )
    probes = left.withColumns({"_at": F.col("ts") + offset, "_side": F.lit(0)})
    timeline = Timeline(
        probes.unionByName(candidates, allowMissingColumns=True),
        keys,
        ["_at", "_side", "seq"],
    )
    scanned = timeline.scan(
        before=previous_non_null(F.col("_partner")),
        after=next_non_null(F.col("_partner")),
    ).rows
    return scanned.filter(F.col("_side") == 0).drop("_at", "_side", "_partner")


def with_first_match_in_interval(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    lower: Column | int,
    upper: Column | int,
) -> DataFrame:
    """Add ``partner_ts``, the earliest right timestamp with ``lower <= right ts - left ts <= upper``, or null."""
    match_ts = F.when(F.col("after.ts") <= F.col("ts") + upper, F.col("after.ts"))
    return as_of_join(left, right, keys, lower).select(
        *left.columns, match_ts.alias("partner_ts")
    )


def interval_anti_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    lower: Column | int,
    upper: Column | int,
) -> DataFrame:
    """Return the left rows that have no matching right row with ``lower <= right ts - left ts <= upper``."""
    return (
        with_first_match_in_interval(left, right, keys, lower, upper)
        .filter(F.isnull("partner_ts"))
        .drop("partner_ts")
    )


def interval_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], lower: int, upper: int
) -> DataFrame:
    """Return all pairs with ``lower <= right ts - left ts <= upper`` as the keys plus ``left`` and ``right`` structs.

    Timestamps are bucketed by the interval width and the bucket is added to the join key, so each left
    row is only compared with rows of the same key from at most two buckets.
    """
    if lower > upper:
        raise ValueError(f"the interval from {lower} to {upper} is empty")
    width = upper - lower + 1
    buckets = F.explode(
        F.sequence(
            floor_to(F.col("ts") + lower, width), F.col("ts") + upper, F.lit(width)
        )
    )
    bucketed_left = left.select(
        *keys, _pack_non_key_columns(left, keys).alias("left"), buckets.alias("_cell")
    )
    bucketed_right = right.select(
        *keys,
        _pack_non_key_columns(right, keys).alias("right"),
        floor_to("ts", width).alias("_cell"),
    )
    pairs = salted_join(bucketed_left, bucketed_right, [*keys, "_cell"]).drop("_cell")
    return pairs.filter((F.col("right.ts") - F.col("left.ts")).between(lower, upper))


def match_one_to_one(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_waits: int,
    right_waits: int,
) -> DataFrame:
    """Match events one-to-one, returning the keys plus ``left`` and ``right`` structs (null for a missing side).

    Each key's events are ordered by ``ts``, side (left first), then ``seq``. An event matches the previous
    one if that is from the other side, unmatched, and within its own timeout (``left_waits`` or ``right_waits``).

    Adjacent events that could match form chains of alternating sides, which are paired from the start.
    An event therefore starts a pair if it is on the same side as the first event of its chain, so
    there is no need to iterate over the chain.
    """

    def can_match(earlier: Column, later: Column) -> Column:
        timeout = F.when(earlier["_side"] == 0, left_waits).otherwise(right_waits)
        is_candidate = (earlier["_side"] != later["_side"]) & (
            later["ts"] - earlier["ts"] <= timeout
        )
        return F.coalesce(is_candidate, F.lit(False))

    left_events = left.select(
        *keys,
        "ts",
        "seq",
        F.lit(0).alias("_side"),
        _pack_non_key_columns(left, keys).alias("left"),
    )
    right_events = right.select(
        *keys,
        "ts",
        "seq",
        F.lit(1).alias("_side"),
        _pack_non_key_columns(right, keys).alias("right"),
    )
    event = F.struct("_side", "ts")
    timeline = (
        Timeline(
            left_events.unionByName(right_events, allowMissingColumns=True),
            keys,
            ["ts", "_side", "seq"],
        )
        .scan(
            before=previous_non_null(event),
            after=next_non_null(F.struct("_side", "ts", "left", "right")),
        )
        .scan(
            opening_side=latest(
                F.when(~can_match(F.col("before"), event), F.col("_side"))
            )
        )
    )
    matched_event = F.when(can_match(event, F.col("after")), F.col("after"))
    pair_starts = timeline.rows.filter(F.col("_side") == F.col("opening_side"))
    return pair_starts.select(
        *keys,
        *[
            F.coalesce(side, matched_event[side]).alias(side)
            for side in ("left", "right")
        ],
    )


def _pack_non_key_columns(df: DataFrame, keys: Sequence[str]) -> Column:
    return F.struct(*[name for name in df.columns if name not in keys])
