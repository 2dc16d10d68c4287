"""Profiling of late and out-of-order events in the feeds."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.operators.frames import drop_null_rows, union_all
from shoptide.operators.timeline import Timeline, max_before


def profile_event_lateness(
    feeds: Mapping[str, DataFrame], thresholds: Sequence[int] = (0, 1, 3, 60)
) -> DataFrame:
    """Per feed, count rows lagging the event-time high-water mark by more than each threshold, and find the max lag.

    These are the rows that a job would drop with a watermark delay of that many seconds.
    """
    events = union_all(
        df.select(F.lit(name).alias("feed"), "seq", "ts") for name, df in feeds.items()
    )
    with_high_water = (
        Timeline(drop_null_rows(events, "ts"), ["feed"], ["seq"])
        .scan(high_water=max_before(F.col("ts")))
        .rows
    )
    lag = F.greatest("high_water", "ts") - F.col("ts")
    return with_high_water.groupBy("feed").agg(
        F.count("*").alias("n_rows"),
        *[
            F.count_if(lag > threshold).alias(f"over_{threshold}s")
            for threshold in thresholds
        ],
        F.max(lag).alias("max_lag"),
    )
