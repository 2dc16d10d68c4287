"""Streaming job that counts app promotion events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions.times import DAY, MILLIS, format_utc_timestamp
from shoptide.operators.sliding import SlidingWindow
from shoptide.sinks.tables import Layout
from shoptide.sources.feeds import MARKET
from shoptide.sources.readers import Source
from shoptide.streaming.job import FeedInput, Job
from shoptide.streaming.windows import SlidingCounter

CHANNEL_COUNTS = Layout(
    "counts",
    "window_start string, window_end string, channel string, behavior string, cnt bigint, end_ms bigint",
    key=("window_end", "channel", "behavior"),
    time="end_ms",
    per_second=MILLIS,
)


def market_channel_job(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    *,
    size: int = DAY,
    slide: int = 5,
    every: str | None = None,
    finish: bool = False,
) -> DataFrame:
    """Count app promotion events per channel, behaviour and window (by default one day, sliding every five seconds).

    Uninstalls are excluded. A window is upserted into ``counts`` when it closes, when a late event updates it or,
    with ``finish``, at the end of the input. Returns those counts together with the current counts of open windows.
    """
    with Job(
        spark,
        "market_channel",
        output,
        checkpoint,
        every,
        finish,
        size=size,
        slide=slide,
    ) as job:
        counter = SlidingCounter(
            job, SlidingWindow(size, slide), "channel string, behavior string"
        )
        counts_table = job.table(CHANNEL_COUNTS)

        def process_batch(events: DataFrame, batch_id: int) -> None:
            filtered_events = events.filter(
                F.col("behavior") != "uninstall"
            ).withColumn("ts", F.floor(F.col("ts_ms") / MILLIS))
            counts_table.upsert(
                _with_window_bounds(counter.add(filtered_events, batch_id), size),
                batch_id,
            )

        job.each_batch(
            process_batch, FeedInput(MARKET, source, ["behavior", "channel", "ts_ms"])
        )
    return (
        counts_table.read()
        .unionByName(_with_window_bounds(counter.open_windows(), size))
        .drop("end_ms")
    )


def _with_window_bounds(counts: DataFrame, size: int) -> DataFrame:
    end_ms = F.col("window_end")
    bounds = {
        "window_start": format_utc_timestamp(end_ms - size * MILLIS),
        "window_end": format_utc_timestamp(end_ms),
        "end_ms": end_ms,
    }
    return counts.withColumns(bounds)
