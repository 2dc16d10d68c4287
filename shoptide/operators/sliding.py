"""Sliding-window aggregations whose cost is independent of the number of overlapping windows.

Spark's ``window`` copies each row into all its windows before aggregating: 17,280 copies for a
one-day window with a five-second slide. This module pre-aggregates rows into *spans*. A span's value
counts towards every window whose end is in ``[since, until)``, both epoch seconds aligned to the slide.
A running sum that adds the value at ``since`` and subtracts it at ``until`` gives the ranges of windows
(``stretches``) over which a key's total is constant. Only the result is exploded to one row per window.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptide.functions.times import MILLIS, floor_to
from shoptide.operators.frames import broadcast_if_small
from shoptide.operators.ranking import top_n
from shoptide.session import truncate_lineage, get_shuffle_partitions

# A key's running sum restarts after this many windows, so a hot key's long history is spread across tasks.
_WINDOWS_PER_BLOCK = 2048


@dataclass(frozen=True)
class SlidingWindow:
    """Windows ``[end - size, end)`` that end at every multiple of ``slide`` seconds since the epoch."""

    size: int
    slide: int

    def __post_init__(self):
        if self.slide <= 0 or self.size <= 0 or self.size % self.slide:
            raise ValueError(
                f"the size ({self.size}) must be a positive multiple of the slide ({self.slide})"
            )

    def end_after(self, time_col: Column | str) -> Column:
        """Return the first window end after ``time_col``, in epoch seconds."""
        return floor_to(time_col, self.slide) + self.slide

    def spans(
        self, events: DataFrame, keys: Sequence[str], **aggregations: Column
    ) -> DataFrame:
        """Aggregate events into one span per key and slide of ``ts``. Defaults to the row count ``cnt``."""
        aggregations = aggregations or {"cnt": F.count("*")}
        panes = events.groupBy(*keys, self.end_after("ts").alias("since"))
        spans = panes.agg(*[expr.alias(name) for name, expr in aggregations.items()])
        return spans.withColumn("until", F.col("since") + self.size)

    def distinct_spans(
        self,
        events: DataFrame,
        keys: Sequence[str],
        value: Column,
        count_col: str,
        **aggregations: Column,
    ) -> DataFrame:
        """Build ``spans`` with an extra ``count_col`` that sums to a window's distinct count of non-null ``value``.

        Each value's span is split where its previous span ends, and only the non-overlapping part counts the value.
        """
        spans = self.spans(
            events.withColumn("_member", value), [*keys, "_member"], **aggregations
        )
        metric_cols = list(aggregations or ["cnt"])
        prev_until = F.lag("until").over(
            Window.partitionBy(*keys, "_member").orderBy("since")
        )
        segments = F.array(
            F.struct("since", F.col("_cut").alias("until"), F.lit(0).alias(count_col)),
            F.struct(
                F.col("_cut").alias("since"),
                "until",
                F.isnotnull("_member").cast("int").alias(count_col),
            ),
        )
        spans = spans.withColumn("_cut", F.greatest("since", prev_until)).select(
            *keys, *metric_cols, F.inline(segments)
        )
        grouped = spans.filter(F.col("since") < F.col("until")).groupBy(
            *keys, "since", "until"
        )
        return grouped.agg(
            *[F.sum(name).alias(name) for name in (count_col, *metric_cols)]
        )

    def contenders(
        self, spans: DataFrame, item_col: str, n: int, certain: str = "cnt"
    ) -> DataFrame:
        """Prune spans to the segments whose item could rank in a window's top ``n`` by ``cnt``.

        Windows are grouped into blocks a quarter of the window size. Within a block, an item's lower bound is the sum
        of ``certain`` over spans covering the whole block, and its upper bound is the sum of ``cnt`` over spans that
        overlap it. Items whose upper bound is below ``n`` other lower bounds are pruned before exploding to windows.
        """
        block_seconds = max(self.size // self.slide // 4, 1) * self.slide
        blocks = F.explode(
            F.sequence(
                floor_to("since", block_seconds),
                F.col("until") - 1,
                F.lit(block_seconds),
            )
        )
        segments = spans.filter(F.col("since") < F.col("until")).withColumn(
            "_block", blocks
        )
        start = F.greatest("since", "_block")
        stop = F.least("until", F.col("_block") + block_seconds)
        segments = segments.withColumns({"since": start, "until": stop})

        ordered_window = Window.partitionBy(item_col, "_block").orderBy("since")
        full_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        guaranteed_count = F.when(
            F.col("until") - F.col("since") == block_seconds, F.col(certain)
        ).otherwise(0)
        bounds = {
            "_least": F.sum(guaranteed_count).over(full_window),
            "_most": F.sum("cnt").over(full_window),
        }
        segments = truncate_lineage(
            segments.withColumns(
                bounds | {"_part": F.row_number().over(ordered_window)}
            )
        )
        lower_bounds = segments.filter("_part = 1 AND _least > 1").select(
            "_block", "_least"
        )
        top_lower_bounds = top_n(lower_bounds, ["_block"], [F.desc("_least")], n)
        thresholds = truncate_lineage(
            top_lower_bounds.filter(F.col("row_num") == n).select(
                "_block", F.col("_least").alias("_bar")
            )
        )
        segments = segments.join(broadcast_if_small(thresholds), "_block", "left")
        return segments.filter("_bar IS NULL OR _most >= _bar").select(*spans.columns)

    def stretches(
        self,
        spans: DataFrame,
        keys: Sequence[str],
        metric_cols: Sequence[str] = ("cnt",),
    ) -> DataFrame:
        """Sum overlapping spans into non-overlapping ones, dropping those where every metric is 0.

        Spans must be pre-aggregated, so their number per key scales with the time range rather than the row count.
        """
        block_seconds = max(self.size, _WINDOWS_PER_BLOCK * self.slide)
        blocks = F.sequence(
            floor_to("since", block_seconds), F.col("until") - 1, F.lit(block_seconds)
        )
        start = F.greatest("since", "_block")
        stop = F.least("until", F.col("_block") + block_seconds)
        boundary_deltas = F.array(
            F.struct(start.alias("since"), *metric_cols),
            F.struct(
                stop.alias("since"),
                *[(-F.col(name)).alias(name) for name in metric_cols],
            ),
        )
        block_spans = spans.filter(F.col("since") < F.col("until")).withColumn(
            "_block", F.explode(blocks)
        )
        deltas = block_spans.select(*keys, "_block", F.inline(boundary_deltas))

        # Set the partition count explicitly, or adaptive query execution would size partitions for this
        # small input rather than for the many windows it explodes into.
        deltas = deltas.repartition(
            get_shuffle_partitions(spans.sparkSession), *keys, "_block"
        )
        ordered_window = Window.partitionBy(*keys, "_block").orderBy("since")
        running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
        totals = [F.sum(name).over(running_window).alias(name) for name in metric_cols]
        disjoint_spans = deltas.select(
            *keys, "since", F.lead("since").over(ordered_window).alias("until"), *totals
        )
        return disjoint_spans.filter(F.col("since") < F.col("until")).filter(
            " OR ".join(f"`{name}` != 0" for name in metric_cols)
        )

    def windows(self, spans: DataFrame) -> DataFrame:
        """Explode each span into one row per ``window_end``."""
        window_ends = F.sequence(
            F.col("since") * MILLIS,
            (F.col("until") - 1) * MILLIS,
            F.lit(self.slide * MILLIS),
        )
        return spans.withColumn("window_end", F.explode(window_ends)).drop(
            "since", "until"
        )

    def totals(
        self,
        spans: DataFrame,
        keys: Sequence[str],
        metric_cols: Sequence[str] = ("cnt",),
    ) -> DataFrame:
        """Sum ``metric_cols`` per key and ``window_end``."""
        return self.windows(self.stretches(spans, keys, metric_cols))

    def counts(self, events: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Count events per key and ``window_end`` as ``cnt``. Empty windows are omitted."""
        return self.totals(self.spans(events, keys), keys).select(
            *keys, "window_end", "cnt"
        )
