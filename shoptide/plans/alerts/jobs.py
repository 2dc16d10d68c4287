"""Streaming jobs that append to ``alerts`` and never retract an alert.

These are meant for paging, unlike the corresponding jobs that update their tables for every late row. Each event
has its own deadline, and its alert is emitted once the feed's event time, which rows of any type advance, is
``max_lateness`` seconds past it. Rows that arrive more than ``max_lateness`` seconds late are recorded in ``late``.
``finish`` marks the input as complete and also emits alerts that aren't due yet; otherwise they wait for a later run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions.times import MINUTE
from shoptide.plans.alerts import analysis
from shoptide.plans.logins import analysis as logins
from shoptide.plans.orders import analysis as order_rules
from shoptide.plans.payments.analysis import (
    RECONCILE_TOLERANCE,
    Tolerance,
    filter_valid_payments,
)
from shoptide.plans.payments.jobs import payment_inputs
from shoptide.session import cached
from shoptide.sinks.tables import Layout
from shoptide.sources.feeds import LOGIN, ORDER
from shoptide.sources.readers import Source
from shoptide.streaming.horizon import EventTimeHorizon
from shoptide.streaming.job import FeedInput, Job
from shoptide.streaming.state import EventTimeTracker

ORDER_ALERTS = Layout(
    "alerts",
    "order_id bigint, create_ts bigint, pay_ts bigint, events bigint, result_msg string",
)
LOGIN_ALERTS = Layout(
    "alerts",
    "user_id bigint, first_fail_time bigint, last_fail_time bigint, fails bigint",
)
PAYMENT_ALERTS = Layout("alerts", "tag string, tx_id string, seq bigint, ts bigint")

_BURST_SCHEMA = "user_id bigint, start_ts bigint, end_ts bigint, fails bigint"
_PAYMENT_SCHEMA = "is_pay boolean, seq bigint, tx_id string, ts bigint"


def order_alerts_job(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    *,
    limit: int = order_rules.PAY_TIMEOUT_SECONDS,
    max_lateness: int = MINUTE,
    every: str | None = None,
    finish: bool = False,
) -> DataFrame:
    """Emit an alert when an order times out unpaid (after 15 minutes by default), or a payment has no open order.

    A late row is still processed as long as its own timeout hasn't expired.
    """
    with Job(
        spark,
        "order_alerts",
        output,
        checkpoint,
        every,
        finish,
        limit=limit,
        max_lateness=max_lateness,
    ) as job:
        alerts = job.table(ORDER_ALERTS)
        late_table = job.table(Layout("late", ORDER.schema))
        tracker = EventTimeTracker(job)
        horizon = EventTimeHorizon(job, tracker, max_lateness, ORDER.schema)
        ts = F.col("ts")

        def process_batch(events: DataFrame, batch_id: int) -> None:
            tracker.advance(batch_id, events)
            events = order_rules.filter_creates_and_pays(events)
            late_table.write(
                events.filter(horizon.was_complete(ts, batch_id)), batch_id
            )
            active_events = events.filter(
                ~horizon.was_complete(ts + limit, batch_id)
            ).unionByName(horizon.pending(batch_id))
            overdue = analysis.find_overdue_orders(active_events, limit)
            alerts.write(
                overdue.filter(horizon.completes(F.col("due_ts"), batch_id)), batch_id
            )
            # Retain state for three timeouts: a create can make the next one a duplicate, leaving a later payment unmatched.
            horizon.hand_on(active_events, ts + 3 * limit, batch_id)

        job.each_batch(process_batch, FeedInput(ORDER, source, order_rules.REQUIRED))
    return alerts.read()


def login_alerts_job(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    *,
    within: int = logins.RAPID_FAIL_SECONDS,
    min_fails: int = 2,
    max_lateness: int = 3,
    every: str | None = None,
    finish: bool = False,
) -> DataFrame:
    """Emit one alert when a burst of rapid failed logins on an account ends, ignoring other events in between."""
    with Job(
        spark,
        "login_alerts",
        output,
        checkpoint,
        every,
        finish,
        within=within,
        max_lateness=max_lateness,
    ) as job:
        alerts = job.table(LOGIN_ALERTS)
        late_table = job.table(Layout("late", LOGIN.schema))
        tracker = EventTimeTracker(job)
        horizon = EventTimeHorizon(job, tracker, max_lateness, _BURST_SCHEMA)
        due_ts = F.col("due_ts")

        def process_batch(attempts: DataFrame, batch_id: int) -> None:
            tracker.advance(batch_id, attempts)
            failures = attempts.filter(logins.FAIL_CONDITION)
            is_late = horizon.was_complete(F.col("ts"), batch_id)
            late_table.write(failures.filter(is_late), batch_id)
            new_bursts = failures.filter(~is_late).selectExpr(
                "user_id", "ts AS start_ts", "ts AS end_ts", "1L AS fails"
            )
            with cached(
                analysis.merge_failure_bursts(
                    new_bursts.unionByName(horizon.pending(batch_id)), within
                )
            ) as bursts:
                closed_bursts = bursts.filter(
                    horizon.is_complete(due_ts, batch_id)
                    & (F.col("fails") >= min_fails)
                )
                alerts.write(
                    closed_bursts.drop("due_ts").toDF(*alerts.columns), batch_id
                )
                horizon.hand_on(bursts, due_ts, batch_id)

        job.each_batch(process_batch, FeedInput(LOGIN, source, logins.REQUIRED_COLUMNS))
    return alerts.read()


def payment_alerts_job(
    spark: SparkSession,
    orders: Source | str,
    receipts: Source | str,
    output: str,
    checkpoint: str,
    *,
    before: int = RECONCILE_TOLERANCE.before,
    after: int = RECONCILE_TOLERANCE.after,
    max_lateness: int = MINUTE,
    every: str | None = None,
    finish: bool = False,
) -> DataFrame:
    """Emit an alert when a payment has no matching receipt by its deadline, or vice versa.

    Event time advances with the slower of the two feeds, so a stalled feed causes no false alerts. A late row is
    still used for results that aren't final yet.
    """
    tolerance = Tolerance(before, after)
    parameters = {"before": before, "after": after, "max_lateness": max_lateness}
    with Job(
        spark, "payment_alerts", output, checkpoint, every, finish, **parameters
    ) as job:
        alerts = job.table(PAYMENT_ALERTS)
        late_table = job.table(Layout("late", _PAYMENT_SCHEMA))
        tracker = EventTimeTracker(job)
        horizon = EventTimeHorizon(job, tracker, max_lateness, _PAYMENT_SCHEMA)

        def process_batch(
            order_events: DataFrame, receipt_events: DataFrame, batch_id: int
        ) -> None:
            tracker.advance(batch_id, order_events, receipt_events)
            payments = (
                filter_valid_payments(order_events)
                .withColumn("is_pay", F.lit(True))
                .select(*late_table.columns)
            )
            events = payments.union(
                receipt_events.withColumn("is_pay", F.lit(False)).select(
                    *late_table.columns
                )
            )
            late_table.write(
                events.filter(horizon.was_complete(F.col("ts"), batch_id)), batch_id
            )
            active_events = events.unionByName(horizon.pending(batch_id))
            unmatched = analysis.find_unmatched_payments(active_events, tolerance)
            alerts.write(
                unmatched.filter(horizon.completes(F.col("due_ts"), batch_id)), batch_id
            )
            horizon.hand_on(active_events, F.col("ts") + before + after, batch_id)

        job.each_batch(process_batch, *payment_inputs(orders, receipts))
    return alerts.read()
