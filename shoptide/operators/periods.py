"""Event-time ranges covered by a batch, as predicates that can be pushed down to the Parquet scan."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.functions.times import HOUR, floor_to

_MAX_RANGES = 16


class Periods:
    """Half-open ranges of epoch seconds. The closest ranges are merged to keep at most ``_MAX_RANGES``."""

    def __init__(self, ranges: Iterable[tuple[int, int]]):
        merged: list[list[int]] = []
        for start, stop in sorted(ranges):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], stop)
            else:
                merged.append([start, stop])
        gaps = [
            (prev_range[1], next_range[0])
            for prev_range, next_range in zip(merged, merged[1:])
        ]
        widest_gaps = sorted(
            sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
        )
        bounds = (
            [
                merged[0][0],
                *(bound for gap in widest_gaps for bound in gap),
                merged[-1][1],
            ]
            if merged
            else []
        )
        self.ranges = list(zip(bounds[::2], bounds[1::2]))

    @classmethod
    def of(cls, df: DataFrame, time_col: Column | str = "ts") -> "Periods":
        """Build ranges from the min and max event time in each hour. Only one row per hour is collected."""
        times = df.select(time_col).toDF("time").withColumn("time", F.floor("time"))
        hourly_bounds = (
            times.groupBy(floor_to("time", HOUR))
            .agg(F.min("time"), F.max("time"))
            .collect()
        )
        return cls((min_ts, max_ts + 1) for _, min_ts, max_ts in hourly_bounds)

    def widened(self, seconds: int) -> "Periods":
        """Return the ranges extended by ``seconds`` at both ends."""
        return Periods((start - seconds, stop + seconds) for start, stop in self.ranges)

    def cover(self, time_col: str, units_per_second: int = 1) -> Column:
        """Test whether ``time_col``, at a resolution of ``units_per_second``, falls in any range."""
        predicates = [
            F.col(time_col).between(
                start * units_per_second, stop * units_per_second - 1
            )
            for start, stop in self.ranges
        ]
        return reduce(or_, predicates, F.lit(False))

    def meet(self, start_col: str, end_col: str) -> Column:
        """Test whether the closed interval ``[start_col, end_col]``, in epoch seconds, overlaps any range."""
        predicates = [
            (F.col(start_col) < stop) & (F.col(end_col) >= start)
            for start, stop in self.ranges
        ]
        return reduce(or_, predicates, F.lit(False))

    def overlap(self, index_col: str, bucket_seconds: int) -> Column:
        """Test whether the time bucket at ``index_col``, counted from the epoch, overlaps any range."""
        predicates = [
            F.col(index_col).between(
                start // bucket_seconds, (stop - 1) // bucket_seconds
            )
            for start, stop in self.ranges
        ]
        return reduce(or_, predicates, F.lit(False))
