"""Detection rules over each user's login attempts, ordered by event time and then by arrival."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.functions.times import MINUTE
from shoptide.operators.episodes import group_into_episodes
from shoptide.operators.frames import drop_null_rows
from shoptide.operators.patterns import MATCHED, Step, match_sequence
from shoptide.operators.timeline import Timeline, latest, previous_non_null

REQUIRED_COLUMNS = ("user_id", "event_type", "ts")
RAPID_FAIL_SECONDS = 2
FAIL_CONDITION = "event_type = 'fail'"
SUCCESS_CONDITION = "event_type = 'success'"

# Message templates for the three warning types.
EPISODE_WARNING = "login fail in {seconds}s for %s times."
IMMEDIATE_WARNING = "login fail 2 times in {seconds}s"
PATTERN_WARNING = "login fail"


def find_fail_episodes(
    logins: DataFrame, length: int = RAPID_FAIL_SECONDS, min_fails: int = 2
) -> DataFrame:
    """Group logins into episodes that start with a failure and last ``length`` seconds.

    ``warns`` is true if the episode has at least ``min_fails`` failures and no other event occurred before it expired.
    """
    episodes = group_into_episodes(
        drop_null_rows(logins, *REQUIRED_COLUMNS),
        ["user_id"],
        F.expr(FAIL_CONDITION),
        length,
    )
    return episodes.select(
        "first_seq",
        "user_id",
        F.col("first_ts").alias("first_fail_time"),
        F.col("last_ts").alias("last_fail_time"),
        F.format_string(EPISODE_WARNING.format(seconds=length), "members").alias(
            "warning_msg"
        ),
        ((F.col("members") >= min_fails) & ~F.col("cancelled")).alias("warns"),
    )


def find_rapid_fails(
    logins: DataFrame,
    within: int = RAPID_FAIL_SECONDS,
    order: Sequence[str] = ("ts", "seq"),
) -> DataFrame:
    """Return failures that directly follow another failure (column ``before``) by less than ``within`` seconds."""
    return _with_previous_attempt(logins, order).rows.filter(
        F.expr(FAIL_CONDITION) & _follows_recent_fail(within)
    )


def build_immediate_warnings(
    logins: DataFrame, within: int = RAPID_FAIL_SECONDS
) -> DataFrame:
    """Build a warning per rapid failure. Unlike episode warnings, these aren't delayed or cancelled by a later success."""
    return find_rapid_fails(logins, within).select(
        "seq",
        "user_id",
        F.col("before.ts").alias("first_fail_time"),
        F.col("ts").alias("last_fail_time"),
        F.lit(IMMEDIATE_WARNING.format(seconds=within)).alias("warning_msg"),
    )


def build_pattern_warnings(
    logins: DataFrame, within: int = RAPID_FAIL_SECONDS, num_fails: int = 2
) -> DataFrame:
    """Build a warning for every ``num_fails`` consecutive failures within the time limit, keyed by the last ``seq``."""
    steps = _build_fail_steps(num_fails)
    match_results = match_sequence(
        drop_null_rows(logins, *REQUIRED_COLUMNS),
        ["user_id"],
        steps,
        within,
        values=["seq"],
    )
    last_fail = F.col(steps[-1].name)
    return match_results.filter(F.col("outcome") == MATCHED).select(
        last_fail["seq"].alias("seq"),
        "user_id",
        F.col("ts").alias("first_fail_time"),
        last_fail["ts"].alias("last_fail_time"),
        F.lit(PATTERN_WARNING).alias("warning_msg"),
    )


def detect_account_takeovers(
    logins: DataFrame, within: int = MINUTE, num_fails: int = 3
) -> DataFrame:
    """Find likely brute-forced logins: a success directly after ``num_fails`` consecutive failures, within the time limit."""
    steps = [
        *_build_fail_steps(num_fails),
        Step("success", SUCCESS_CONDITION, strict=True),
    ]
    match_results = match_sequence(
        drop_null_rows(logins, *REQUIRED_COLUMNS),
        ["user_id"],
        steps,
        within,
        values=["seq", "ip"],
    )
    return match_results.filter(F.col("outcome") == MATCHED).select(
        "success.seq",
        "user_id",
        "success.ip",
        F.col("ts").alias("first_fail_time"),
        F.col("success.ts").alias("success_time"),
    )


def find_fail_incidents(
    logins: DataFrame, within: int = RAPID_FAIL_SECONDS
) -> DataFrame:
    """Return one row per run of rapid failures, marked ``breached`` if a success followed in under ``within`` seconds."""
    is_fail = F.expr(FAIL_CONDITION)
    follows_fail = _follows_recent_fail(within)
    sessionized = (
        _with_previous_attempt(logins)
        .scan(first_seq=latest(F.when(is_fail & ~follows_fail, F.col("seq"))))
        .rows
    )
    incidents = (
        sessionized.filter(is_fail | follows_fail)
        .groupBy("first_seq", "user_id")
        .agg(
            F.min("ts").alias("first_fail_time"),
            F.max(F.when(is_fail, F.col("ts"))).alias("last_fail_time"),
            F.count_if(is_fail).alias("fails"),
            F.count_distinct(F.when(is_fail, F.col("ip"))).alias("n_ips"),
            F.bool_or(F.expr(SUCCESS_CONDITION)).alias("breached"),
        )
    )
    return incidents.filter(F.col("fails") >= 2)


def audit_alert_ordering(
    logins: DataFrame, within: int = RAPID_FAIL_SECONDS
) -> DataFrame:
    """Return the failures that trigger a warning in event-time order, in arrival order, or both.

    In arrival order a failure can follow one with a later timestamp, and that negative gap counts as rapid.
    """
    by_event_time = find_rapid_fails(logins, within).withColumn("timed", F.lit(True))
    by_arrival = find_rapid_fails(logins, within, order=["seq"]).withColumn(
        "timed", F.lit(False)
    )
    grouped_fails = by_event_time.unionByName(by_arrival).groupBy(
        "seq", "user_id", "ts"
    )
    return grouped_fails.agg(
        F.bool_or("timed").alias("by_time"),
        F.bool_or(~F.col("timed")).alias("by_arrival"),
    )


def _with_previous_attempt(
    logins: DataFrame, order: Sequence[str] = ("ts", "seq")
) -> Timeline:
    attempt = F.struct("ts", "ip", F.expr(FAIL_CONDITION).alias("failed"))
    return Timeline(drop_null_rows(logins, *REQUIRED_COLUMNS), ["user_id"], order).scan(
        before=previous_non_null(attempt)
    )


def _follows_recent_fail(within: int) -> Column:
    return F.coalesce(
        F.col("before.failed") & (F.col("ts") - F.col("before.ts") < within),
        F.lit(False),
    )


def _build_fail_steps(num_fails: int) -> list[Step]:
    return [
        Step(f"fail_{i + 1}", FAIL_CONDITION, strict=True) for i in range(num_fails)
    ]
