"""Streaming jobs that warn of rapid login failures.

Each job writes the ``warnings`` and ``quarantine`` tables and returns the warnings. A warning is emitted as soon as
the events seen so far trigger it, and retracted if a late-arriving event invalidates it.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.plans.logins.analysis import (
    RAPID_FAIL_SECONDS,
    REQUIRED_COLUMNS,
    find_fail_episodes,
    build_immediate_warnings,
    build_pattern_warnings,
)
from shoptide.sinks.tables import Layout
from shoptide.sources.feeds import LOGIN
from shoptide.sources.readers import Source
from shoptide.streaming.job import FeedInput, Job
from shoptide.streaming.revision import IncrementalRecomputer
from shoptide.streaming.state import RowWatermarkTracker

WATERMARK_DELAY_SECONDS = 3

_WARNING_SCHEMA = (
    "user_id bigint, first_fail_time bigint, last_fail_time bigint, warning_msg string"
)
ATTEMPTS = Layout("attempts", LOGIN.schema, time="ts")
WARNINGS = Layout(
    "warnings", f"seq bigint, {_WARNING_SCHEMA}", key=("seq",), time="last_fail_time"
)
EPISODE_WARNINGS = Layout(
    "warnings",
    f"first_seq bigint, {_WARNING_SCHEMA}",
    key=("first_seq",),
    time="first_fail_time",
)
NO_WARNING_EPISODES = replace(EPISODE_WARNINGS, name="quiet_episodes")


def login_timer_job(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    *,
    length: int = RAPID_FAIL_SECONDS,
    min_fails: int = 2,
    every: str | None = None,
) -> DataFrame:
    """Emit one warning per two-second episode with multiple failed logins and no other attempts."""
    with Job(
        spark,
        "login_timer",
        output,
        checkpoint,
        every,
        length=length,
        min_fails=min_fails,
    ) as job:
        warnings_table = job.table(EPISODE_WARNINGS)

        def build_tagged_episodes(attempts: DataFrame) -> DataFrame:
            tag = F.when(F.col("warns"), "warning").otherwise("quiet")
            return find_fail_episodes(attempts, length, min_fails).withColumn(
                "tag", tag
            )

        # Episodes without a warning are kept in state because they still determine where the next episode starts.
        outputs = {"warning": warnings_table, "quiet": job.state(NO_WARNING_EPISODES)}
        recomputer = IncrementalRecomputer(
            job.state(ATTEMPTS),
            outputs,
            build_tagged_episodes,
            ["user_id"],
            reach=length,
            chained=True,
        )
        job.each_batch(recomputer.apply, FeedInput(LOGIN, source, REQUIRED_COLUMNS))
    return warnings_table.read().drop("first_seq")


def login_immediate_job(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    *,
    within: int = RAPID_FAIL_SECONDS,
    every: str | None = None,
) -> DataFrame:
    """Emit a warning for every failed login that directly follows another within two seconds."""
    with Job(spark, "login_immediate", output, checkpoint, every, within=within) as job:
        recomputer = _build_warning_revision(
            job, lambda attempts: build_immediate_warnings(attempts, within), within
        )
        job.each_batch(recomputer.apply, FeedInput(LOGIN, source, REQUIRED_COLUMNS))
    return job.table(WARNINGS).read()


def login_pattern_job(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    *,
    within: int = RAPID_FAIL_SECONDS,
    fails: int = 2,
    disorder: int = WATERMARK_DELAY_SECONDS,
    every: str | None = None,
) -> DataFrame:
    """Match two strictly consecutive failed logins within two seconds.

    An attempt is dropped as late if it arrives after an attempt by any user that is at least ``disorder`` seconds newer.
    """
    with Job(
        spark,
        "login_pattern",
        output,
        checkpoint,
        every,
        within=within,
        fails=fails,
        disorder=disorder,
    ) as job:
        watermark_tracker = RowWatermarkTracker(job)
        recomputer = _build_warning_revision(
            job,
            lambda attempts: build_pattern_warnings(attempts, within, fails),
            within,
        )

        def process_batch(attempts: DataFrame, batch_id: int) -> None:
            is_on_time = F.isnull("high_water") | (
                F.col("high_water") - F.col("ts") < disorder
            )
            recomputer.apply(
                watermark_tracker.stamp(attempts, batch_id).filter(is_on_time), batch_id
            )

        job.each_batch(
            process_batch, FeedInput(LOGIN, source, REQUIRED_COLUMNS), in_order=True
        )
    return job.table(WARNINGS).read()


def _build_warning_revision(
    job: Job, build_warnings: Callable[[DataFrame], DataFrame], within: int
) -> IncrementalRecomputer:
    def build_tagged_warnings(attempts: DataFrame) -> DataFrame:
        return build_warnings(attempts).withColumn("tag", F.lit("warning"))

    return IncrementalRecomputer(
        job.state(ATTEMPTS),
        {"warning": job.table(WARNINGS)},
        build_tagged_warnings,
        ["user_id"],
        within,
    )
