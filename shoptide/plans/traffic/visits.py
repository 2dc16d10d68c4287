"""Sessionization of user behaviour events with a 30-minute inactivity gap."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions.times import MINUTE, floor_to
from shoptide.operators.periods import Periods
from shoptide.operators.sessions import sessionize
from shoptide.operators.skew import Salting
from shoptide.session import cached, truncate_lineage
from shoptide.sinks.tables import Layout
from shoptide.sources.feeds import BEHAVIOR
from shoptide.sources.readers import Source
from shoptide.streaming.job import BatchMetadataLog, FeedInput, Job

SESSION_GAP_SECONDS = 30 * MINUTE

_SESSION_BASE_SCHEMA = "user_id bigint, start_ts bigint, end_ts bigint, n_events bigint, pv bigint, carts bigint, buys bigint"
SESSIONS = Layout(
    "sessions",
    f"{_SESSION_BASE_SCHEMA}, n_items bigint, entry_item_id bigint",
    key=("user_id", "start_ts"),
    time="start_ts",
)
# Partial aggregates per session and item. Unlike distinct item counts, these can be merged exactly.
SESSION_ITEMS = Layout(
    "parts",
    f"{_SESSION_BASE_SCHEMA}, item_id bigint, first struct<ts: bigint, seq: bigint>",
    key=("user_id", "end_ts", "item_id"),
    time="end_ts",
)
_BEHAVIOR_BY_METRIC = {"pv": "pv", "carts": "cart", "buys": "buy"}


def sessions_job(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    *,
    idle: int = SESSION_GAP_SECONDS,
    every: str | None = None,
) -> DataFrame:
    """Sessionize the behaviour feed into the ``sessions`` table, with a default inactivity gap of 30 minutes.

    A late event can extend a stored session or merge two, in which case the old rows are replaced. Each batch reads
    only the sessions close in time to its events, and never rereads those sessions' raw events.
    """
    with Job(spark, "sessions", output, checkpoint, every, idle=idle) as job:
        sessions = job.table(SESSIONS)
        session_items = job.state(SESSION_ITEMS)
        max_duration_log = BatchMetadataLog(job, "longest")

        def read_candidate_items(events: DataFrame, batch_id: int) -> DataFrame:
            if batch_id == 0:
                return session_items.read(batch_id)
            event_periods = Periods.of(events).widened(idle)
            end_periods = Periods(
                (start, stop + max_duration_log.get(batch_id - 1))
                for start, stop in event_periods.ranges
            )
            changelog = session_items.log(batch_id, end_periods).filter(
                event_periods.meet("start_ts", "end_ts")
            )
            users = events.select("user_id").distinct()
            return session_items.rows_of(
                Salting(changelog, ["user_id"]).join(changelog, users, "left_semi"),
                batch_id,
            )

        def merge_batch(events: DataFrame, batch_id: int) -> None:
            with cached(read_candidate_items(events, batch_id)) as old_items, cached(
                merge_session_items(events, old_items, idle)
            ) as new_items:
                session_items.replace(new_items, batch_id, old_items)
                sessions.replace(
                    summarise_sessions(new_items),
                    batch_id,
                    summarise_sessions(old_items),
                )
            max_duration = F.greatest(
                F.max(F.col("end_ts") - F.col("start_ts")),
                F.lit(max_duration_log.get(batch_id - 1, 0)),
            )
            max_duration_log.record(
                batch_id, lambda: sessions.batch(batch_id).agg(max_duration).first()[0]
            )

        job.each_batch(merge_batch, FeedInput(BEHAVIOR, source, ["user_id", "ts"]))
    return sessions.read()


def merge_session_items(
    events: DataFrame, existing_items: DataFrame, idle: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge new events with ``existing_items``, returning one aggregate row per session and item."""
    # A user's events in one `idle`-second bucket always share a session, so pre-aggregate them before sorting.
    partial_aggs = events.groupBy(
        "user_id", "item_id", floor_to("ts", idle).alias("stretch")
    ).agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count("*").alias("n_events"),
        *[
            F.count_if(F.col("behavior") == behavior).alias(name)
            for name, behavior in _BEHAVIOR_BY_METRIC.items()
        ],
        F.min(F.struct("ts", "seq")).alias("first"),
    )
    # Sessionization takes several passes. Checkpoint to avoid rereading and reaggregating the events in each one.
    combined = (
        truncate_lineage(partial_aggs.drop("stretch"))
        .unionByName(existing_items)
        .withColumn("seq", F.col("first.seq"))
    )
    sessionized = sessionize(combined, ["user_id"], idle, ties=["seq"])
    return sessionized.groupBy("user_id", "start_ts", "end_ts", "item_id").agg(
        *_sum_event_counts(), F.min("first").alias("first")
    )


def summarise_sessions(session_items: DataFrame) -> DataFrame:
    """Roll up per-item aggregates into one row per session."""
    entry_item = F.min_by("item_id", "first").alias("entry_item_id")
    return session_items.groupBy("user_id", "start_ts", "end_ts").agg(
        *_sum_event_counts(), F.count("item_id").alias("n_items"), entry_item
    )


def _sum_event_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("n_events", *_BEHAVIOR_BY_METRIC)]
