"""Incremental ingestion of line-based feeds from a landing zone, with control totals for the stored data."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.files import Location
from shoptide.functions.times import HOUR, window_end
from shoptide.operators.frames import union_all
from shoptide.session import run_concurrently
from shoptide.sinks.tables import Layout, Table
from shoptide.sources.feeds import get_feed
from shoptide.sources.readers import Source
from shoptide.streaming.job import QUARANTINE, FeedInput, Job

LINE_FEEDS = ("behavior", "access", "ad_click", "login", "order", "receipt")


def landing_job(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    *,
    feeds: Sequence[str] = LINE_FEEDS,
    every: str | None = None,
) -> DataFrame:
    """Load the text files that land in ``landing/<feed>``, each exactly once, into one typed table per feed.

    Files are tracked by path, so a copy at a new path is loaded again but the same path never is. Malformed lines go to
    ``quarantine`` with their file, text and reason. Returns control totals for all stored data: the line count and
    distinct count of the first field per feed and hour, and the malformed line count per feed under ``window_end`` 0.
    """
    with Job(spark, "landing", output, checkpoint, every, feeds=list(feeds)) as job:
        inputs = [
            FeedInput(get_feed(name), Source("text", f"{landing}/{name}"))
            for name in feeds
        ]
        tables = [
            job.table(Layout(feed_input.feed.name, feed_input.feed.schema))
            for feed_input in inputs
        ]
        for feed_input in inputs:
            Location(spark, feed_input.origin.location).make_folder()

        def write_batch(*args) -> None:
            *batch_dfs, batch_id = args
            run_concurrently(
                spark,
                *[
                    partial(table.write, df, batch_id)
                    for table, df in zip(tables, batch_dfs)
                ],
            )

        job.each_batch(write_batch, *inputs)
    return _compute_control_totals(tables, job.table(QUARANTINE))


def _compute_control_totals(tables: Sequence[Table], quarantine: Table) -> DataFrame:
    def read_control_columns(table: Table) -> DataFrame:
        first_field = F.col(table.columns[1]).cast("string").alias("key")
        return table.read().select(
            F.lit(table.layout.name).alias("feed"), window_end("ts", HOUR), first_field
        )

    malformed = quarantine.read().select("feed", F.lit(0).alias("window_end"))
    hourly_groups = union_all([*map(read_control_columns, tables), malformed]).groupBy(
        "feed", "window_end"
    )
    return hourly_groups.agg(
        F.count("*").alias("n_lines"), F.count_distinct("key").alias("n_keys")
    )
