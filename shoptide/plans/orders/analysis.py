"""Order payment timeout rules: an order must be paid less than 15 minutes after it is created."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.functions.times import HOUR, MILLIS, MINUTE, window_end
from shoptide.operators.frames import drop_null_rows
from shoptide.operators.patterns import MATCHED, match_stages
from shoptide.operators.sliding import SlidingWindow

PAY_TIMEOUT_SECONDS = 15 * MINUTE
REQUIRED = ("order_id", "event_type", "ts")

# Order status tags and messages. Downstream consumers depend on this exact spelling.
PAID_TAG = "payed"
TIMEOUT_TAG = "timeout"
PAID = "payed successfully"
PAID_LATE = "payed but already timeout"
NEVER_PAID = "order timeout"
NEVER_CREATED = "payed but not found create log"
TIMEOUT_PREFIX = "timeout : +"


def filter_creates_and_pays(events: DataFrame) -> DataFrame:
    """Return the create and pay events with no nulls in the required columns."""
    return drop_null_rows(events, *REQUIRED).filter(
        F.col("event_type").isin("create", "pay")
    )


def earliest(event_type: str) -> Column:
    """Build the ``create_ts`` or ``pay_ts`` aggregate: the earliest timestamp of ``event_type``, or null if absent."""
    return F.min(F.when(F.col("event_type") == event_type, F.col("ts"))).alias(
        f"{event_type}_ts"
    )


def aggregate_order_times(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``create_ts``, ``pay_ts`` and any ``extra_aggs`` per order."""
    return (
        filter_creates_and_pays(events)
        .groupBy("order_id")
        .agg(earliest("create"), earliest("pay"), *extra_aggs)
    )


def is_paid_in_time(limit: int = PAY_TIMEOUT_SECONDS) -> Column:
    """Check whether ``pay_ts`` is before the deadline. A payment logged before its create event counts as on time."""
    return F.coalesce(F.col("pay_ts") < F.col("create_ts") + limit, F.lit(False))


def order_status_message(limit: int = PAY_TIMEOUT_SECONDS) -> Column:
    """Derive the ``result_msg`` column from an order's ``create_ts`` and ``pay_ts``."""
    return (
        F.when(is_paid_in_time(limit), PAID)
        .when(F.isnull("pay_ts"), NEVER_PAID)
        .when(F.isnull("create_ts"), NEVER_CREATED)
        .otherwise(PAID_LATE)
        .alias("result_msg")
    )


def tag(limit: int = PAY_TIMEOUT_SECONDS) -> Column:
    """Derive the ``tag`` column from an order's ``create_ts`` and ``pay_ts``."""
    return F.when(is_paid_in_time(limit), PAID_TAG).otherwise(TIMEOUT_TAG).alias("tag")


def classify_orders(events: DataFrame, limit: int = PAY_TIMEOUT_SECONDS) -> DataFrame:
    """Return one ``tag`` and ``result_msg`` per order. Supports batch and streaming DataFrames."""
    return aggregate_order_times(events).select(
        "order_id", tag(limit), order_status_message(limit)
    )


def classify_create_events(
    events: DataFrame, limit: int = PAY_TIMEOUT_SECONDS
) -> DataFrame:
    """Classify each create event as paid or timed out. Timeout messages include the deadline in milliseconds."""
    match_results = match_stages(
        events, ["order_id"], "event_type", ["create", "pay"], limit
    )
    is_paid = F.col("outcome") == MATCHED
    timeout_msg = F.concat(
        F.lit(TIMEOUT_PREFIX), ((F.col("ts") + limit) * MILLIS).cast("string")
    )
    return match_results.select(
        "seq",
        "order_id",
        F.col("ts").alias("create_ts"),
        F.when(is_paid, PAID_TAG).otherwise(TIMEOUT_TAG).alias("tag"),
        F.when(is_paid, PAID).otherwise(timeout_msg).alias("result_msg"),
    )


def compute_backlog(
    events: DataFrame, limit: int = PAY_TIMEOUT_SECONDS, step: int = MINUTE
) -> DataFrame:
    """Count the orders awaiting payment at each multiple of ``step``, and how many of them will time out."""
    windows = SlidingWindow(step, step)
    closed_ts = F.least("pay_ts", F.col("create_ts") + limit)
    orders_by_span = drop_null_rows(aggregate_order_times(events), "create_ts").groupBy(
        windows.end_after(F.col("create_ts") - 1).alias("since"),
        windows.end_after(closed_ts - 1).alias("until"),
    )
    spans = orders_by_span.agg(
        F.count("*").alias("open_orders"),
        F.count_if(~is_paid_in_time(limit)).alias("timing_out"),
    )
    totals = windows.totals(spans, [], ["open_orders", "timing_out"])
    return totals.select(
        F.floor(F.col("window_end") / MILLIS).alias("minute_ts"),
        "open_orders",
        "timing_out",
    )


def compute_pay_latency_percentiles(
    events: DataFrame,
    window_size: int = HOUR,
    percentiles: tuple[int, ...] = (50, 90, 99),
) -> DataFrame:
    """Approximate payment latency percentiles in seconds per creation-time window, with at most 0.01% rank error."""
    percentile_agg = F.percentile_approx(
        F.col("pay_ts") - F.col("create_ts"), [p / 100 for p in percentiles], 10_000
    )
    orders_by_window = drop_null_rows(
        aggregate_order_times(events), "create_ts", "pay_ts"
    ).groupBy(window_end("create_ts", window_size))
    percentile_cols = [
        F.get("delays", i).alias(f"p{p}") for i, p in enumerate(percentiles)
    ]
    return orders_by_window.agg(
        F.count("*").alias("n_orders"), percentile_agg.alias("delays")
    ).select("window_end", "n_orders", *percentile_cols)
