"""Jobs that apply the daily click limit to the ad click feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions.times import DAY, HOUR, MILLIS, format_utc_timestamp
from shoptide.operators.changes import ADD, to_changelog
from shoptide.operators.sliding import SlidingWindow
from shoptide.plans.ads.analysis import (
    DAILY_LIMIT_KEYS,
    DAILY_LIMIT,
    REQUIRED_COLUMNS,
    WARNING_TEMPLATE,
    prepare_clicks,
    first_clicks,
    filter_billable_clicks,
)
from shoptide.sinks.tables import Layout, Table
from shoptide.sources.feeds import AD_CLICK
from shoptide.sources.readers import Source, read_records
from shoptide.streaming.job import FeedInput, Job
from shoptide.streaming.windows import SlidingCounter

FIRST_CLICKS = Layout(
    "first_clicks",
    "seq bigint, user_id bigint, ad_id bigint, province string, ts bigint, day date, passed boolean",
    key=("seq",),
    time="ts",
)
BLACKLIST = Layout(
    "blacklist",
    "user_id bigint, ad_id bigint, day date, warned_ts bigint, msg string",
    key=DAILY_LIMIT_KEYS,
)
PROVINCE_COUNTS = Layout(
    "counts",
    "window_end string, province string, cnt bigint, end_ms bigint",
    key=("window_end", "province"),
    time="end_ms",
    per_second=MILLIS,
)
BILLABLE_CLICKS = Layout(
    "billable_clicks", f"{AD_CLICK.schema}, day date", key=("seq",)
)


def ad_clicks_job(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    *,
    limit: int = DAILY_LIMIT,
    size: int = HOUR,
    slide: int = 5,
    every: str | None = None,
    finish: bool = False,
) -> DataFrame:
    """Count billable clicks per province in a sliding window, by default one hour sliding every five seconds.

    Writes ``counts``, ``blacklist`` and ``quarantine``. A window is written when it closes and when a late click
    updates it, or at the end of the input if ``finish`` is set. A late click can push a previously billable click over
    the limit, which retracts it from the counts. Returns the written counts plus the current counts of open windows.
    """
    with Job(
        spark,
        "ad_clicks",
        output,
        checkpoint,
        every,
        finish,
        limit=limit,
        size=size,
        slide=slide,
    ) as job:
        limiter = _ClickLimiter(job, limit)
        counter = SlidingCounter(job, SlidingWindow(size, slide), "province string")
        counts = job.table(PROVINCE_COUNTS)
        end_columns = {
            "end_ms": F.col("window_end"),
            "window_end": format_utc_timestamp("window_end"),
        }

        def process_batch(clicks: DataFrame, batch_id: int) -> None:
            changes = limiter.apply(clicks, batch_id).filter(F.isnotnull("province"))
            totals = counter.add(
                changes, batch_id, weight=F.when(F.col("op") == ADD, 1).otherwise(-1)
            )
            counts.write(
                to_changelog(totals.withColumns(end_columns), present=F.col("cnt") > 0),
                batch_id,
            )

        job.each_batch(process_batch, FeedInput(AD_CLICK, source, REQUIRED_COLUMNS))
    return (
        counts.read()
        .unionByName(counter.open_windows().withColumns(end_columns))
        .drop("end_ms")
    )


def ad_blacklist_job(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    *,
    limit: int = DAILY_LIMIT,
    every: str | None = None,
) -> DataFrame:
    """Write one warning to ``blacklist`` for each user, ad and day that exceeds the click limit."""
    with Job(spark, "ad_blacklist", output, checkpoint, every, limit=limit) as job:
        limiter = _ClickLimiter(job, limit)
        job.each_batch(limiter.apply, FeedInput(AD_CLICK, source, REQUIRED_COLUMNS))
    return limiter.blacklist.read()


def billable_clicks_job(
    spark: SparkSession, source: Source | str, output: str, *, limit: int = DAILY_LIMIT
) -> DataFrame:
    """Sync ``billable_clicks`` with the source's clicks within the daily limit. A rerun writes only changed rows."""
    table = Table(spark, output, BILLABLE_CLICKS)
    table.replace(filter_billable_clicks(read_records(spark, AD_CLICK, source), limit))
    return table.read()


class _ClickLimiter:
    """Enforces the daily limit, storing only the billable clicks and the first excess click per user, ad and day."""

    def __init__(self, job: Job, limit: int):
        self._limit = limit
        self._first_clicks = job.state(FIRST_CLICKS)
        self.blacklist = job.table(BLACKLIST)

    def apply(self, clicks: DataFrame, batch_id: int) -> DataFrame:
        """Update the blacklist and return a changelog of the clicks that became or stopped being billable."""
        clicks = prepare_clicks(clicks).drop("city")
        existing = self._first_clicks.around(
            clicks, batch_id, DAILY_LIMIT_KEYS, reach=DAY
        )
        ranked = first_clicks(
            clicks.unionByName(existing.drop("passed")), self._limit + 1
        )
        self._first_clicks.replace(
            ranked.withColumn("passed", F.col("row_num") <= self._limit),
            batch_id,
            existing,
        )

        changes = self._first_clicks.batch(batch_id)
        warning_columns = {
            "warned_ts": F.col("ts"),
            "msg": F.lit(WARNING_TEMPLATE.format(self._limit)),
        }
        self.blacklist.write(
            changes.filter(~F.col("passed")).withColumns(warning_columns), batch_id
        )
        return changes.filter("passed")
