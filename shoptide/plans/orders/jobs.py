"""Jobs that classify orders as paid or timed out.

The streaming jobs write ``paid``, ``waiting``, ``timeouts`` and ``quarantine``. An unpaid order stays in ``waiting``
until the feed's event time passes its deadline, then moves to ``timeouts``. A payment made before the deadline moves
it to ``paid``, however late the event arrives. ``finish`` marks the input as complete, so all waiting orders time out.
The jobs return the result as if the input ended at the last processed event.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.operators.changes import to_changelog, compute_changelog
from shoptide.operators.frames import union_all
from shoptide.plans.orders import analysis
from shoptide.plans.orders.analysis import (
    PAID_TAG,
    PAY_TIMEOUT_SECONDS,
    REQUIRED,
    TIMEOUT_TAG,
)
from shoptide.session import cached
from shoptide.sinks.console import format_labelled_line, print_lines
from shoptide.sinks.tables import Layout, Table
from shoptide.sources.feeds import ORDER
from shoptide.sources.readers import Source, read_feed
from shoptide.streaming.deadlines import Deadline
from shoptide.streaming.job import QUARANTINE, FeedInput, Job
from shoptide.streaming.revision import IncrementalRecomputer, write_by_tag
from shoptide.streaming.state import EventTimeTracker
from shoptide.streaming.windows import track_distinct_values

_OUTCOME_SCHEMA = "seq bigint, order_id bigint, create_ts bigint, result_msg string"
_STATUS_SCHEMA = "order_id bigint, tag string, result_msg string, since_ts bigint"
_TABLE_NAMES_BY_TAG = {PAID_TAG: "paid", TIMEOUT_TAG: "timeouts", "waiting": "waiting"}

ORDER_EVENTS = Layout(
    "events", "seq bigint, order_id bigint, event_type string, ts bigint", time="ts"
)
CREATE_OUTCOMES = {
    tag: Layout(name, _OUTCOME_SCHEMA, key=("seq",), time="create_ts")
    for tag, name in _TABLE_NAMES_BY_TAG.items()
}
ORDER_STATUSES = {
    tag: Layout(name, _STATUS_SCHEMA, key=("order_id", "since_ts"), time="since_ts")
    for tag, name in _TABLE_NAMES_BY_TAG.items()
}


def order_timeout_job(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    *,
    limit: int = PAY_TIMEOUT_SECONDS,
    every: str | None = None,
    finish: bool = False,
) -> DataFrame:
    """Classify each create event as paid or timed out, based on whether a payment follows within 15 minutes."""
    with Job(
        spark, "order_timeout", output, checkpoint, every, finish, limit=limit
    ) as job:
        time_tracker = EventTimeTracker(job)
        tables = {tag: job.table(spec) for tag, spec in CREATE_OUTCOMES.items()}
        deadline = Deadline(TIMEOUT_TAG, tables.pop("waiting"), limit, time_tracker)
        recomputer = IncrementalRecomputer(
            history=job.state(ORDER_EVENTS),
            outputs=tables,
            rule=lambda events: analysis.classify_create_events(events, limit),
            keys=["order_id"],
            reach=limit,
            deadlines=[deadline],
        )

        def process_batch(events: DataFrame, batch_id: int) -> None:
            time_tracker.advance(batch_id, events)
            recomputer.apply(analysis.filter_creates_and_pays(events), batch_id)

        job.each_batch(process_batch, FeedInput(ORDER, source, REQUIRED))
    return recomputer.results().select("seq", "order_id", "tag", "result_msg")


def order_status_job(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    *,
    limit: int = PAY_TIMEOUT_SECONDS,
    every: str | None = None,
    finish: bool = False,
) -> DataFrame:
    """Maintain one status per order: paid, paid late, never paid, or paid without a create event.

    The timeout is measured from ``since_ts``, the order's first create event or else its first payment. Spark's state
    store holds the event timestamps, so a batch derives both the status to retract and the new one without a table read.
    """

    def compute_statuses(orders: DataFrame, state_col: str) -> DataFrame:
        def get_earliest_ts(event_type: str) -> Column:
            return F.array_min(
                F.filter(state_col, lambda event: event["event_type"] == event_type)[
                    "ts"
                ]
            ).alias(f"{event_type}_ts")

        since_ts = F.coalesce("create_ts", "pay_ts").alias("since_ts")
        order_times = orders.select(
            "order_id", get_earliest_ts("create"), get_earliest_ts("pay")
        ).filter(since_ts.isNotNull())
        return order_times.select(
            "order_id",
            analysis.tag(limit),
            analysis.order_status_message(limit),
            since_ts,
        )

    with Job(
        spark, "order_status", output, checkpoint, every, finish, limit=limit
    ) as job:
        time_tracker = EventTimeTracker(job)
        tables = {tag: job.table(spec) for tag, spec in ORDER_STATUSES.items()}
        deadline = Deadline(TIMEOUT_TAG, tables["waiting"], limit, time_tracker)

        def write_status_changes(orders: DataFrame, batch_id: int) -> None:
            time_tracker.advance(
                batch_id, orders.select(F.array_max("after.ts").alias("ts"))
            )
            new_statuses = deadline.hold_back(
                compute_statuses(orders, "after"), batch_id
            )
            old_statuses = deadline.hold_back(
                compute_statuses(orders, "before"), batch_id - 1
            )
            changes = (
                deadline.release(
                    compute_changelog(old_statuses, new_statuses), batch_id
                )
                if batch_id
                else to_changelog(new_statuses)
            )
            write_by_tag(changes, tables, batch_id)

        (events,) = job.streams(FeedInput(ORDER, source, REQUIRED))
        job.each_update(
            track_distinct_values(events, ["order_id"], ["event_type", "ts"]),
            write_status_changes,
        )
    timed_out = union_all(
        [tables[TIMEOUT_TAG].read(), tables["waiting"].read()]
    ).withColumn("tag", F.lit(TIMEOUT_TAG))
    return tables[PAID_TAG].read().union(timed_out).drop("since_ts")


def print_orders_job(
    spark: SparkSession,
    source: Source | str,
    output: str,
    *,
    paid_label: str = PAID_TAG,
    timeout_label: str = TIMEOUT_TAG,
    destination: str | None = None,
    limit: int = PAY_TIMEOUT_SECONDS,
) -> None:
    """Print one line per create event in a bounded input, prefixed with the paid or timeout label.

    Lines are written to the console, or to text files in ``destination``, which must not exist yet. Malformed input is
    written to the ``quarantine`` table in ``output``.
    """
    result_text = F.format_string("OrderResult(%s,%s)", "order_id", "result_msg")
    quarantine = Table(spark, output, QUARANTINE)
    with cached(
        read_feed(spark, ORDER, Source.of(source, "lines"), REQUIRED)
    ) as parsed:
        rejected = parsed.filter("reason IS NOT NULL").withColumn(
            "feed", F.lit(ORDER.name)
        )
        quarantine.write(rejected, quarantine.next_batch())
        outcomes = analysis.classify_create_events(
            parsed.filter("reason IS NULL").select(*ORDER.columns), limit
        )
        label = F.when(F.col("tag") == PAID_TAG, paid_label).otherwise(timeout_label)
        lines = outcomes.select(format_labelled_line(label, result_text))
        if destination is None:
            print_lines(lines)
        else:
            lines.write.text(destination)
