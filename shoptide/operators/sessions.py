"""Sessionization of each key's activity by inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.operators.timeline import (
    Timeline,
    next_non_null,
    max_after,
    max_before,
    latest,
)


def sessionize(
    spans: DataFrame, keys: Sequence[str], session_gap: int, ties: Sequence[str] = ()
) -> DataFrame:
    """Set ``start_ts`` and ``end_ts`` to each row's session bounds, splitting at gaps of ``session_gap`` or more.

    Rows may be single events or previously computed partial sessions, and may overlap. ``start_ts`` and ``ties`` must
    uniquely identify a row within its key. Unlike Spark's session windows, this spreads a hot key over many tasks.
    """
    start, end = F.col("start_ts"), F.col("end_ts")
    is_new_session = F.coalesce(start - F.col("_reached") >= session_gap, F.lit(True))
    scanned = (
        Timeline(spans, keys, ["start_ts", *ties])
        .scan(_reached=max_before(end), _later=max_after(end))
        .scan(
            _start=latest(F.when(is_new_session, start)),
            _end=next_non_null(F.when(is_new_session, F.col("_reached"))),
        )
        .rows
    )
    session_bounds = {
        "start_ts": F.col("_start"),
        "end_ts": F.coalesce("_end", F.greatest("_reached", end, "_later")),
    }
    return scanned.withColumns(session_bounds).select(*spans.columns)
