"""Lightweight job state persisted between batches.

State is read only from earlier batches, so retrying a batch produces the same result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.files import Location
from shoptide.operators.changes import to_changelog
from shoptide.operators.frames import union_all
from shoptide.operators.periods import Periods
from shoptide.operators.timeline import with_high_watermark
from shoptide.sinks.tables import Layout, Table
from shoptide.streaming.job import BatchMetadataLog, Job

# Later than any event, but still fits in 64 bits when converted to milliseconds.
MAX_EVENT_TIME = 2**50


class CarryoverState:
    """Rows carried over from one batch to the next. Rows that a batch doesn't save again are evicted."""

    def __init__(self, job: Job, spec: Layout):
        self._table = job.state(spec)
        self._written: list[Location] = []

    def take(self, batch_id: int) -> DataFrame:
        """Return the rows saved by the previous batch."""
        return (
            self._table.batch(batch_id - 1) if batch_id else self._table.read(before=0)
        )

    def leave(self, df: DataFrame, batch_id: int) -> None:
        """Save rows for the next batch. Only this run's last two directories are still needed; delete older ones."""
        batch_dir = self._table.write(df, batch_id)
        if batch_dir is not None:
            self._written.append(batch_dir)
        if len(self._written) > 2:
            self._written.pop(0).remove()


class EventTimeTracker:
    """An event-time clock that tracks a feed's maximum event time, or that of the slowest of several feeds.

    It is undefined until every feed has produced a row, and advances to ``MAX_EVENT_TIME`` at the end of input.
    """

    def __init__(self, job: Job, name: str = "clock"):
        self._job = job
        self._notes = BatchMetadataLog(job, name)

    def advance(self, batch_id: int, *feed_dfs: DataFrame) -> None:
        """Update each feed's high watermark with the batch's events."""

        def compute_high_watermarks() -> list[int | None]:
            event_times = union_all(
                df.select(F.col("ts").alias(f"ts{index}"))
                for index, df in enumerate(feed_dfs)
            )
            previous_watermarks = self._notes.get(batch_id - 1, [None] * len(feed_dfs))
            max_exprs = [
                F.greatest(F.max(ts), F.lit(prev))
                for ts, prev in zip(event_times.columns, previous_watermarks)
            ]
            return list(event_times.agg(*max_exprs).first())

        if not self._job.has_ended(batch_id):
            self._notes.record(batch_id, compute_high_watermarks)

    def at(self, batch_id: int) -> int | None:
        """Return the event time at the start of the batch, i.e. at the end of the previous batch."""
        if self._job.has_ended(batch_id - 1):
            return MAX_EVENT_TIME
        watermarks = self._notes.get(batch_id - 1, [None])
        return None if None in watermarks else min(watermarks)

    def reading(self, batch_id: int) -> Column:
        """Return the event time at the start of the batch as a literal column."""
        return F.lit(self.at(batch_id)).cast("bigint")

    def is_past(self, event_time: Column, batch_id: int) -> Column:
        """Return whether the clock has passed ``event_time`` by the start of the batch."""
        now = self.at(batch_id)
        return F.lit(False) if now is None else event_time < now

    def swept(self, batch_id: int, lag: int = 0) -> Periods:
        """Return the time range the clock advances through during the batch, shifted back by ``lag`` seconds."""
        start = self.at(batch_id)
        stop = self.at(batch_id + 1)
        start = -MAX_EVENT_TIME if start is None else start
        return Periods([] if stop in (None, start) else [(start - lag, stop - lag)])


class RowWatermarkTracker(EventTimeTracker):
    """Tracks the maximum event time seen before each row, for jobs that process their batches in order.

    Spark's watermark advances only between batches, so which rows count as late depends on batch
    boundaries. This watermark advances with every row, making it independent of batching.
    """

    def stamp(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Add the ``high_water`` column to the batch's events and advance the clock."""
        self.advance(batch_id, events)
        return with_high_watermark(events).withColumn(
            "high_water", F.greatest("high_water", self.reading(batch_id))
        )


def add_to_totals(
    totals: Table,
    increments: DataFrame,
    sum_cols: Sequence[str],
    batch_id: int,
    keep: Column | None = None,
) -> None:
    """Add ``increments`` to the stored ``sum_cols`` totals by key. Totals that don't satisfy ``keep`` are deleted."""
    key_cols = totals.layout.key
    stored_df = totals.around(increments, batch_id, key_cols)
    sums = (
        increments.unionByName(stored_df)
        .groupBy(*key_cols)
        .agg(*[F.sum(name).alias(name) for name in sum_cols])
    )
    totals.write(to_changelog(sums, keep), batch_id)
