"""Streaming jobs over raw access logs, with one minute of allowed lateness by default."""

from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions.times import MILLIS
from shoptide.operators.periods import Periods
from shoptide.operators.ranking import format_ranking_reports
from shoptide.operators.sliding import SlidingWindow
from shoptide.plans.pages.analysis import (
    HOT_PAGE_WINDOWS,
    REPORT_LINE_FORMAT,
    TOP_N,
    rank_pages,
    reports,
)
from shoptide.plans.pages.lateness import (
    WATERMARK_DELAY_SECONDS,
    ALLOWED_LATENESS_SECONDS,
    LatenessPolicy,
)
from shoptide.session import cached
from shoptide.sinks.tables import Layout, Table
from shoptide.sinks.topics import open_topic
from shoptide.sources.feeds import ACCESS
from shoptide.sources.readers import Source
from shoptide.streaming.job import FeedInput, Job
from shoptide.streaming.rankings import RankingTables
from shoptide.streaming.state import MAX_EVENT_TIME, RowWatermarkTracker, CarryoverState

OPEN_WINDOW_COUNTS = Layout(
    "open_tallies",
    "url string, watermark bigint, since bigint, until bigint, cnt bigint",
)
LATE_REQUESTS = Layout(
    "late_requests",
    "seq bigint, ip string, user_id string, url string, ts bigint, watermark bigint",
)
RANKING_UPDATES = Layout(
    "pushes",
    "window_end bigint, revision int, row_num int, url string, cnt bigint",
    key=("window_end", "revision", "row_num"),
    time="window_end",
    per_second=MILLIS,
)


def hot_pages_job(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    *,
    size: int = HOT_PAGE_WINDOWS.size,
    slide: int = HOT_PAGE_WINDOWS.slide,
    top: int = TOP_N,
    disorder: int = WATERMARK_DELAY_SECONDS,
    grace: int = ALLOWED_LATENESS_SECONDS,
    every: str | None = None,
) -> DataFrame:
    """Rank the most requested pages per sliding window (by default five minutes, sliding every five seconds).

    Writes ``rankings`` and ``reports``, which late records update until a window's grace period expires, as well as
    ``late_requests`` and ``quarantine``. Returns the rankings.
    """
    policy = LatenessPolicy(SlidingWindow(size, slide), disorder, grace)
    with Job(
        spark, "hot_pages", output, checkpoint, every, top=top, **asdict(policy)
    ) as job:
        state = _OpenWindowState(job, policy)
        ranking_tables = RankingTables(job, "url string", reports)
        late_table = job.table(LATE_REQUESTS)

        def process_batch(logs: DataFrame, batch_id: int) -> None:
            with cached(state.requests(logs, batch_id)) as requests:
                late_table.write(policy.too_late(requests), batch_id)
                ranked = rank_pages(
                    state.tallies(requests, batch_id), policy.windows, top
                )
                ranking_tables.replace(
                    ranked, state.open_rows(ranking_tables.rankings, batch_id), batch_id
                )

        job.each_batch(process_batch, _access_log_input(source), in_order=True)
    return ranking_tables.rankings.read()


def late_requests_job(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    *,
    size: int = HOT_PAGE_WINDOWS.size,
    slide: int = HOT_PAGE_WINDOWS.slide,
    disorder: int = WATERMARK_DELAY_SECONDS,
    grace: int = ALLOWED_LATENESS_SECONDS,
    every: str | None = None,
) -> DataFrame:
    """Write page requests that exceed the allowed lateness for all of their windows to ``late_requests``."""
    policy = LatenessPolicy(SlidingWindow(size, slide), disorder, grace)
    with Job(
        spark, "late_requests", output, checkpoint, every, **asdict(policy)
    ) as job:
        watermark_tracker = RowWatermarkTracker(job)
        late_table = job.table(LATE_REQUESTS)

        def process_batch(logs: DataFrame, batch_id: int) -> None:
            late_table.write(
                policy.too_late(
                    policy.requests(watermark_tracker.stamp(logs, batch_id))
                ),
                batch_id,
            )

        job.each_batch(process_batch, _access_log_input(source), in_order=True)
    return late_table.read()


def live_pages_job(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    *,
    size: int = HOT_PAGE_WINDOWS.size,
    slide: int = HOT_PAGE_WINDOWS.slide,
    top: int = TOP_N,
    disorder: int = WATERMARK_DELAY_SECONDS,
    grace: int = ALLOWED_LATENESS_SECONDS,
    sink: str = "folder",
    destination: str | None = None,
    topic: str = "display",
    every: str | None = None,
    finish: bool = False,
) -> DataFrame:
    """Publish each window's page ranking to a display topic when the window ends and whenever late records change it.

    A window ends when the watermark reaches its end time; that ranking is ``revision`` 0. Revision r includes
    late records through the r-th second of the grace period. Each revision is published as a report and stored
    in ``pushes``, which is returned. The topic's folder is under ``output`` unless ``destination`` is given.
    With ``finish``, the input is treated as complete and windows that have not ended yet are published too.
    """
    policy = LatenessPolicy(SlidingWindow(size, slide), disorder, grace)
    display_topic = open_topic(spark, sink, destination, topic, default_folder=output)
    with Job(
        spark,
        "live_pages",
        output,
        checkpoint,
        every,
        finish,
        top=top,
        **asdict(policy),
    ) as job:
        state = _OpenWindowState(job, policy)
        updates_table = job.table(RANKING_UPDATES)

        def process_batch(logs: DataFrame, batch_id: int) -> None:
            with cached(state.requests(logs, batch_id)) as requests:
                revisions = policy.revisions(state.tallies(requests, batch_id), top)
                with cached(
                    revisions.filter(
                        F.col("window_end") <= state.watermark(batch_id + 1) * MILLIS
                    )
                ) as ready_revisions:
                    updates_table.replace(
                        ready_revisions,
                        batch_id,
                        state.open_rows(updates_table, batch_id),
                    )
                    display_topic.publish(
                        _build_report_messages(
                            ready_revisions, updates_table.batch(batch_id), grace
                        ),
                        job.id,
                        batch_id,
                    )

        job.each_batch(process_batch, _access_log_input(source), in_order=True)
    return updates_table.read()


class _OpenWindowState:
    """Tracks a job's watermark and the request counts of windows whose grace period has not expired."""

    def __init__(self, job: Job, policy: LatenessPolicy):
        self._lateness = policy
        self._clock = RowWatermarkTracker(job)
        self._tallies = CarryoverState(job, OPEN_WINDOW_COUNTS)

    def watermark(self, batch_id: int) -> Column:
        """Return the watermark at the start of a batch."""
        return self._clock.reading(batch_id) - self._lateness.disorder

    def requests(self, logs: DataFrame, batch_id: int) -> DataFrame:
        """Return a batch's page requests with their per-row watermarks."""
        return self._lateness.requests(self._clock.stamp(logs, batch_id))

    def tallies(self, requests: DataFrame, batch_id: int) -> DataFrame:
        """Return all count spans for windows the batch can update, and evict state for the windows it closes."""
        spans = self._lateness.tallies(requests).unionByName(
            self._tallies.take(batch_id)
        )
        self._tallies.leave(
            self._lateness.still_open(spans, self.watermark(batch_id + 1)), batch_id
        )
        return spans

    def open_rows(self, table: Table, batch_id: int) -> DataFrame:
        """Read the table's rows for windows the batch can update."""
        max_event_time = self._clock.at(batch_id)
        open_ranges = (
            []
            if max_event_time is None
            else [
                (
                    max_event_time - self._lateness.disorder - self._lateness.grace + 1,
                    MAX_EVENT_TIME,
                )
            ]
        )
        return table.read(batch_id, Periods(open_ranges))


def _build_report_messages(
    revisions: DataFrame, changes: DataFrame, grace: int
) -> DataFrame:
    """Build a full report message for each revision with a changed entry, sequenced by window and then revision."""
    revision_keys = ["window_end", "revision"]
    changed_reports = format_ranking_reports(
        revisions.join(changes, revision_keys, "left_semi"),
        "url",
        REPORT_LINE_FORMAT,
        revision_keys,
    )
    seq = F.floor(F.col("window_end") / MILLIS) * (grace + 1) + F.col("revision")
    message_id = F.concat_ws("/", seq, F.xxhash64("report"))
    return changed_reports.select(
        seq.alias("seq"), message_id.alias("message_id"), F.col("report").alias("text")
    )


def _access_log_input(source: Source | str) -> FeedInput:
    return FeedInput(ACCESS, source, ["ts"], kind="lines")
