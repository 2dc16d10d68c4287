"""Alert rules. Each returns its alerts with ``due_ts``, the latest event time that can affect them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.operators.joins import interval_anti_join
from shoptide.operators.sessions import sessionize
from shoptide.operators.timeline import Timeline, next_non_null, previous_non_null
from shoptide.plans.logins.analysis import RAPID_FAIL_SECONDS
from shoptide.plans.orders.analysis import (
    NEVER_CREATED,
    NEVER_PAID,
    PAY_TIMEOUT_SECONDS,
)
from shoptide.plans.payments.analysis import (
    RECONCILE_TOLERANCE,
    UNMATCHED_PAY,
    UNMATCHED_RECEIPT,
    Tolerance,
)


def find_overdue_orders(
    events: DataFrame, timeout: int = PAY_TIMEOUT_SECONDS
) -> DataFrame:
    """Return the create events of orders that timed out unpaid, and the payments with no open order.

    A create event less than ``timeout`` seconds after another is a duplicate and does not extend the deadline. A
    payment matches an order opened less than ``timeout`` seconds before it or, to allow for clock skew, after it. A
    payment made after its order timed out is therefore reported as having no create event. Resent events yield one alert.
    """
    is_pay = F.col("event_type") == "pay"

    def within_timeout(*ts_columns: str) -> Column:
        return (
            F.least(
                *[F.abs(F.col(column) - F.col("ts")) for column in ts_columns],
                F.lit(timeout)
            )
            < timeout
        )

    pay_ts = F.when(is_pay, F.col("ts"))
    open_ts = F.when(~is_pay & ~within_timeout("created"), F.col("ts"))
    event_counts = events.groupBy("order_id", "event_type", "ts").agg(
        F.count("*").alias("events")
    )
    with_neighbors = (
        Timeline(event_counts, ["order_id"], ["ts", "event_type"])
        .scan(
            created=previous_non_null(F.when(~is_pay, F.col("ts"))),
            paid=previous_non_null(pay_ts),
            paid_next=next_non_null(pay_ts),
        )
        .scan(opened=previous_non_null(open_ts), opened_next=next_non_null(open_ts))
        .rows
    )
    is_overdue = F.when(is_pay, ~within_timeout("opened", "opened_next")).otherwise(
        ~within_timeout("created", "paid", "paid_next")
    )
    return with_neighbors.filter(is_overdue).select(
        "order_id",
        open_ts.alias("create_ts"),
        pay_ts.alias("pay_ts"),
        "events",
        F.when(is_pay, NEVER_CREATED).otherwise(NEVER_PAID).alias("result_msg"),
        (F.col("ts") + timeout).alias("due_ts"),
    )


def merge_failure_bursts(
    partial_bursts: DataFrame, gap: int = RAPID_FAIL_SECONDS
) -> DataFrame:
    """Merge a user's bursts (``start_ts`` to ``end_ts``) less than ``gap`` seconds apart, summing their ``fails``."""
    burst_keys = ["user_id", "start_ts", "end_ts"]
    total_fails = F.sum("fails").alias("fails")
    sessionized = sessionize(
        partial_bursts.groupBy(*burst_keys).agg(total_fails),
        ["user_id"],
        gap,
        ties=["end_ts"],
    )
    return (
        sessionized.groupBy(*burst_keys)
        .agg(total_fails)
        .withColumn("due_ts", F.col("end_ts") + gap - 1)
    )


def payment_deadline(tolerance: Tolerance = RECONCILE_TOLERANCE) -> Column:
    """Return the latest event time at which a payment (``is_pay``) or receipt can be matched."""
    return F.col("ts") + F.when(F.col("is_pay"), tolerance.after).otherwise(
        tolerance.before
    )


def find_unmatched_payments(
    events: DataFrame, tolerance: Tolerance = RECONCILE_TOLERANCE
) -> DataFrame:
    """Return payments with no receipt for the same transaction within the tolerance, and vice versa."""
    min_offset = F.when(F.col("is_pay"), -tolerance.before).otherwise(-tolerance.after)
    counterparts = events.withColumn("is_pay", ~F.col("is_pay"))
    unmatched = interval_anti_join(
        events,
        counterparts,
        ["tx_id", "is_pay"],
        min_offset,
        payment_deadline(tolerance) - F.col("ts"),
    )
    tag = F.when(F.col("is_pay"), UNMATCHED_PAY).otherwise(UNMATCHED_RECEIPT)
    return unmatched.select(
        tag.alias("tag"),
        "tx_id",
        "seq",
        "ts",
        payment_deadline(tolerance).alias("due_ts"),
    )
