"""Batch loads for the traffic warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions.times import HOUR, MILLIS, window_end
from shoptide.operators.periods import Periods
from shoptide.plans.traffic.analysis import (
    estimate_daily_visitors,
    build_hourly_summaries,
)
from shoptide.session import cached
from shoptide.sinks.tables import Layout, Table
from shoptide.sources.feeds import BEHAVIOR
from shoptide.sources.readers import (
    Source,
    parse_with_stable_ids,
    read_raw,
    read_records,
)
from shoptide.streaming.ordering import in_seq_range, plan_seq_ranges
from shoptide.streaming.state import add_to_totals

_HOURLY_LAYOUT_OPTIONS = {"time": "window_end", "per_second": MILLIS}
TRAFFIC = Layout(
    "traffic",
    "window_end bigint, pv bigint, carts bigint, buys bigint, uv bigint, buyers bigint",
    key=("window_end",),
)
LOADED_EVENTS = Layout(
    "loaded",
    "window_end bigint, origin string, seq bigint, behavior string, user_id bigint",
    **_HOURLY_LAYOUT_OPTIONS
)
KNOWN_USERS = Layout(
    "known_users",
    "window_end bigint, behavior string, user_id bigint",
    **_HOURLY_LAYOUT_OPTIONS
)
SUMMARIES = Layout(
    "summaries",
    "category_id int, window_end bigint, pv bigint, visitors binary",
    key=("category_id", "window_end"),
)

_USER_DEDUP_KEYS = ["window_end", "behavior", "user_id"]
# Maps each traffic metric to the behaviour it filters on and the column it sums from the per-user counts.
_METRIC_SPECS = {
    "pv": ("pv", "events"),
    "carts": ("cart", "events"),
    "buys": ("buy", "events"),
    "uv": ("pv", "is_new"),
    "buyers": ("buy", "is_new"),
}


def merge_traffic_batch(batch_df: DataFrame, output: str) -> DataFrame:
    """Merge behaviour events into the hourly ``traffic`` table in ``output``, and return the table.

    Events are deduplicated against ``loaded`` by ``seq`` and, if present, ``origin``, so batches may be replayed,
    overlap or arrive out of order. ``known_users`` tracks the users already counted in each hour.
    Only the hours affected by the batch are read and written.
    """
    traffic, loaded_events, known_users = (
        Table(batch_df.sparkSession, output, spec)
        for spec in (TRAFFIC, LOADED_EVENTS, KNOWN_USERS)
    )
    events = (
        batch_df
        if "origin" in batch_df.columns
        else batch_df.withColumn("origin", F.lit(""))
    )
    events = events.filter(F.isnotnull("ts")).select("*", window_end("ts", HOUR))
    load_batch_id = loaded_events.next_batch()
    existing_events = loaded_events.read(
        load_batch_id, _get_overlapping_hours(events, load_batch_id)
    )
    loaded_events.write(
        events.join(existing_events, ["window_end", "origin", "seq"], "left_anti"),
        load_batch_id,
    )

    # Aggregate from the batches committed to `loaded`, so the next load can catch up if this one is interrupted.
    for batch_id in range(traffic.next_batch(), load_batch_id + 1):
        events = loaded_events.batch(batch_id)
        counted_users = known_users.read(
            batch_id, _get_overlapping_hours(events, batch_id)
        ).withColumn("counted", F.lit(True))
        is_new = F.isnotnull("user_id") & F.isnull("counted")
        with cached(
            _tallies(events)
            .join(counted_users, _USER_DEDUP_KEYS, "left")
            .withColumn("is_new", is_new)
        ) as event_counts:
            known_users.write(event_counts.filter("is_new"), batch_id)
            add_to_totals(
                traffic,
                _to_metric_increments(event_counts),
                list(_METRIC_SPECS),
                batch_id,
            )
    return traffic.read()


def traffic_merge_job(
    spark: SparkSession, source: Source | str, output: str, *, deliveries: int = 1
) -> DataFrame:
    """Incrementally update the hourly traffic table from a source of behaviour events.

    Text lines are identified by file and position, and Kafka messages by partition and offset, so reloading
    is idempotent. Set ``deliveries`` to split a large backlog into that many batches of roughly equal size, each
    committed separately.
    """
    resolved_source = Source.of(source)
    events = parse_with_stable_ids(
        read_raw(spark, BEHAVIOR, resolved_source), BEHAVIOR, resolved_source
    )
    seq_bounds = (
        plan_seq_ranges({BEHAVIOR.name: events}, deliveries, {})[0]
        if deliveries > 1
        else {}
    )
    for range_index in range(deliveries):
        merge_traffic_batch(
            events.filter(in_seq_range(seq_bounds.get(BEHAVIOR.name, []), range_index)),
            output,
        )
    return Table(spark, output, TRAFFIC).read()


def visitor_summary_job(
    spark: SparkSession, source: Source | str, output: str
) -> DataFrame:
    """Write a visitor sketch per category and hour to ``summaries``, then estimate daily visitors from that table."""
    summaries = Table(spark, output, SUMMARIES)
    summaries.replace(build_hourly_summaries(read_records(spark, BEHAVIOR, source)))
    return estimate_daily_visitors(summaries.read())


def _get_overlapping_hours(events: DataFrame, num_prior_batches: int) -> Periods:
    """Return the hours in which earlier batches may overlap with ``events``."""
    return (
        Periods.of(events, F.col("window_end") / MILLIS)
        if num_prior_batches
        else Periods([])
    )


def _tallies(events: DataFrame) -> DataFrame:
    """Count events by hour, behaviour and user, nulling out key values that the traffic metrics don't need."""
    behavior = F.when(
        F.col("behavior").isin("pv", "cart", "buy"), F.col("behavior")
    ).alias("behavior")
    user_id = F.when(F.col("behavior").isin("pv", "buy"), F.col("user_id")).alias(
        "user_id"
    )
    return events.groupBy("window_end", behavior, user_id).agg(
        F.count("*").alias("events")
    )


def _to_metric_increments(event_counts: DataFrame) -> DataFrame:
    metric_cols = [
        F.when(F.col("behavior") == behavior, F.col(value_col).cast("bigint"))
        .otherwise(0)
        .alias(name)
        for name, (behavior, value_col) in _METRIC_SPECS.items()
    ]
    return event_counts.select("window_end", *metric_cols)
