"""Windowed and keyed streaming aggregations that handle late data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.operators.periods import Periods
from shoptide.operators.sliding import SlidingWindow
from shoptide.sinks.tables import Layout
from shoptide.streaming.job import Job
from shoptide.streaming.state import MAX_EVENT_TIME, EventTimeTracker


def with_event_time(events: DataFrame, max_lateness: int | None) -> DataFrame:
    """Add an ``event_time`` timestamp derived from ``ts``, with a watermark delay of ``max_lateness`` seconds.

    Spark evicts state and drops rows older than the watermark. If ``max_lateness`` is None, no watermark
    is set: state is retained indefinitely and all late rows are processed.
    """
    events = events.withColumn("event_time", F.timestamp_seconds("ts"))
    return (
        events
        if max_lateness is None
        else events.withWatermark("event_time", f"{max_lateness} seconds")
    )


def assign_windows(
    events: DataFrame,
    size: int,
    slide: int | None = None,
    max_lateness: int | None = None,
) -> DataFrame:
    """Add a ``window`` grouping column, emitting each row once per window that contains its ``ts``.

    Suitable when a row falls into at most a few dozen windows. Use ``SlidingCounter`` for heavier overlap.
    """
    window = F.window("event_time", f"{size} seconds", f"{slide or size} seconds")
    return with_event_time(events, max_lateness).withColumn("window", window)


def with_window_end(windowed_df: DataFrame) -> DataFrame:
    """Replace the ``window`` column from ``assign_windows`` with ``window_end``, in epoch milliseconds."""
    return windowed_df.withColumn("window_end", F.unix_millis("window.end")).drop(
        "window"
    )


def deduplicate_keys(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each distinct key once, in the micro-batch where it first appears. Requires update output mode.

    ``dropDuplicates`` shuffles every duplicate of a key to one task, whereas an aggregation combines them
    before the shuffle. A key is new if its earliest and latest batch timestamps are equal.
    """
    batch_time = F.unix_micros(F.current_timestamp())
    grouped = events.withColumn("_batch_time", batch_time).groupBy(*keys)
    return (
        grouped.agg((F.min("_batch_time") == F.max("_batch_time")).alias("_new"))
        .filter("_new")
        .drop("_new")
    )


def track_distinct_values(
    events: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """For each key in a micro-batch, return its distinct ``value_cols`` values ``before`` and ``after`` that batch.

    Requires update output mode. The values are held in Spark's state store, so a job can compute retractions
    without reading its history. Each key should have few distinct values per batch.
    """
    entry = F.struct(
        F.unix_micros(F.current_timestamp()).alias("batch_time"), *value_cols
    )
    state_df = (
        events.withColumn("_entry", entry)
        .groupBy(*keys)
        .agg(F.collect_set("_entry").alias("after"))
    )
    state_df = state_df.withColumn(
        "_now", F.explode(F.array(F.array_max("after.batch_time")))
    )
    before = F.filter("after", lambda x: x["batch_time"] < F.col("_now"))
    return state_df.select(*keys, before.alias("before"), "after")


class SlidingCounter:
    """Per-key counts over sliding windows that overlap too much to store individually or rewrite on every update.

    State holds one row per key, slide and batch. ``key_schema`` declares the key columns. A window closes once an
    event arrives with a timestamp at or after the window end.
    """

    def __init__(self, job: Job, sliding: SlidingWindow, key_schema: str):
        self._sliding = sliding
        self._clock = EventTimeTracker(job)
        self._spans = job.state(
            Layout(
                "spans",
                f"{key_schema}, since bigint, until bigint, cnt bigint",
                time="since",
            )
        )
        self._keys = self._spans.columns[:-3]

    def add(
        self, events: DataFrame, batch_id: int, weight: Column | int = 1
    ) -> DataFrame:
        """Count each event ``weight`` times. Return ``cnt``, even if 0, for the windows this batch closes or corrects."""
        sliding, keys = self._sliding, self._keys
        self._spans.write(
            sliding.spans(events, keys, cnt=F.sum(F.lit(weight))), batch_id
        )
        self._clock.advance(batch_id, events)
        new_spans = self._spans.batch(batch_id)
        prev_first_open = self._first_open(batch_id)
        first_open = self._first_open(batch_id + 1)

        recent_spans = self._spans.read(
            batch_id, self._clock.swept(batch_id).widened(sliding.size)
        )
        closed_counts = sliding.totals(
            _clip_spans(
                new_spans.unionByName(recent_spans), prev_first_open, first_open
            ),
            keys,
        )
        if batch_id == 0:
            return closed_counts
        late_spans = new_spans.filter(F.col("since") < prev_first_open)
        prior_spans = self._spans.around(late_spans, batch_id, keys, reach=sliding.size)
        spans = late_spans.withColumn("change", F.col("cnt")).unionByName(
            prior_spans.withColumn("change", F.lit(0))
        )
        segments = sliding.stretches(
            _clip_spans(spans, -MAX_EVENT_TIME, prev_first_open),
            keys,
            ["cnt", "change"],
        )
        return closed_counts.unionByName(
            sliding.windows(segments.filter(F.col("change") != 0).drop("change"))
        )

    def open_windows(self) -> DataFrame:
        """Return partial counts for the windows that are still open."""
        next_batch_id = self._spans.next_batch()
        first_open = self._first_open(next_batch_id)
        if first_open > MAX_EVENT_TIME:
            return self._sliding.windows(self._spans.read(before=0))
        recent_spans = self._spans.read(
            next_batch_id, Periods([(first_open - self._sliding.size, MAX_EVENT_TIME)])
        )
        return self._sliding.totals(
            _clip_spans(recent_spans, first_open, MAX_EVENT_TIME), self._keys
        )

    def _first_open(self, batch_id: int) -> int:
        """Return the end time of the oldest window that is open at the start of the batch."""
        event_time = self._clock.at(batch_id)
        slide = self._sliding.slide
        return (
            -MAX_EVENT_TIME
            if event_time is None
            else event_time // slide * slide + slide
        )


def _clip_spans(spans: DataFrame, since: int, until: int) -> DataFrame:
    return spans.withColumns(
        {
            "since": F.greatest("since", F.lit(since)),
            "until": F.least("until", F.lit(until)),
        }
    )
