"""Match payments to receipts by transaction ID and event time.

By default, reconciliation accepts a receipt from three seconds before to five seconds after its payment. Transaction
IDs are compared as exact strings; empty and placeholder IDs join like any other, which makes them hot keys.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.functions.times import calendar_day
from shoptide.operators.frames import drop_null_rows
from shoptide.operators.joins import (
    as_of_join,
    with_first_match_in_interval,
    interval_join,
    match_one_to_one,
    interval_anti_join,
)
from shoptide.operators.skew import salted_lookup_join
from shoptide.plans.orders.analysis import (
    PAY_TIMEOUT_SECONDS,
    aggregate_order_times,
    is_paid_in_time,
)
from shoptide.session import truncate_lineage

JOIN_KEYS = ("tx_id",)
PAY_REQUIRED_COLUMNS = ("order_id", "event_type", "tx_id", "ts")
RECEIPT_REQUIRED_COLUMNS = ("tx_id", "pay_channel", "ts")

# Values of the ``tag`` column in the reconciliation output.
MATCHED = "matched"
UNMATCHED_PAY = "unmatched-pay"
UNMATCHED_RECEIPT = "unmatched-receipt"


@dataclass(frozen=True)
class Tolerance:
    """Maximum number of seconds a receipt may occur ``before`` or ``after`` its payment."""

    before: int
    after: int


RECONCILE_TOLERANCE = Tolerance(before=3, after=5)
INTERVAL_JOIN_TOLERANCE = Tolerance(before=1, after=5)


def filter_valid_payments(orders: DataFrame) -> DataFrame:
    """Filter order events to payments with no nulls in the required columns."""
    return (
        drop_null_rows(orders, *PAY_REQUIRED_COLUMNS)
        .filter(F.col("event_type") == "pay")
        .drop("event_type")
    )


def filter_valid_receipts(receipts: DataFrame) -> DataFrame:
    """Return the receipts with no nulls in the required columns."""
    return drop_null_rows(receipts, *RECEIPT_REQUIRED_COLUMNS)


def reconcile(
    pays: DataFrame, receipts: DataFrame, tolerance: Tolerance = RECONCILE_TOLERANCE
) -> DataFrame:
    """Match payments and receipts one-to-one. Each appears in exactly one row, with its match status in ``tag``."""
    pairs = _flatten_pairs(
        match_one_to_one(pays, receipts, JOIN_KEYS, tolerance.after, tolerance.before)
    )
    tag = (
        F.when(F.isnull("receipt_seq"), UNMATCHED_PAY)
        .when(F.isnull("pay_seq"), UNMATCHED_RECEIPT)
        .otherwise(MATCHED)
    )
    return pairs.select(tag.alias("tag"), "*")


def join_payments_to_receipts(
    pays: DataFrame, receipts: DataFrame, tolerance: Tolerance = INTERVAL_JOIN_TOLERANCE
) -> DataFrame:
    """Join each payment to every receipt for the same transaction within the tolerance."""
    return _flatten_pairs(
        interval_join(pays, receipts, JOIN_KEYS, -tolerance.before, tolerance.after)
    )


def unmatched_pays(
    pays: DataFrame, receipts: DataFrame, tolerance: Tolerance = RECONCILE_TOLERANCE
) -> DataFrame:
    """Return the payments with no receipt within the tolerance. One receipt can match multiple payments."""
    return interval_anti_join(
        pays, receipts, JOIN_KEYS, -tolerance.before, tolerance.after
    )


def unmatched_receipts(
    pays: DataFrame, receipts: DataFrame, tolerance: Tolerance = RECONCILE_TOLERANCE
) -> DataFrame:
    """Return the receipts with no payment within the tolerance. One payment can match multiple receipts."""
    return interval_anti_join(
        receipts, pays, JOIN_KEYS, -tolerance.after, tolerance.before
    )


def summarise_by_channel(
    pays: DataFrame, receipts: DataFrame, tolerance: Tolerance = RECONCILE_TOLERANCE
) -> DataFrame:
    """Count receipts per channel and shop-local day whose payment is within tolerance, outside it or missing."""
    within_tolerance = F.coalesce(
        F.col("after.ts") <= F.col("ts") + tolerance.before, F.lit(False)
    )
    payment_missing = F.isnull("before") & F.isnull("after")
    by_channel_day = as_of_join(
        receipts, pays, JOIN_KEYS, offset=-tolerance.after
    ).groupBy("pay_channel", calendar_day("ts"))
    counts = by_channel_day.agg(
        F.count("*").alias("receipts"),
        F.count_if(within_tolerance).alias("in_time"),
        F.count_if(~within_tolerance & ~payment_missing).alias("off_time"),
        F.count_if(payment_missing).alias("no_pay"),
    )
    return counts.withColumn("match_rate", F.col("in_time") / F.col("receipts"))


def ledger(
    pays: DataFrame, receipts: DataFrame, tolerance: Tolerance = RECONCILE_TOLERANCE
) -> DataFrame:
    """Return each transaction's ``state`` with the count and earliest time per side. Supports batch and streaming."""
    events = pays.select("tx_id", F.col("ts").alias("pay_ts")).unionByName(
        receipts.select("tx_id", F.col("ts").alias("receipt_ts")),
        allowMissingColumns=True,
    )
    transactions = events.groupBy("tx_id").agg(
        F.count("pay_ts").alias("pays"),
        F.count("receipt_ts").alias("receipts"),
        F.min("pay_ts").alias("pay_ts"),
        F.min("receipt_ts").alias("receipt_ts"),
    )
    state = (
        F.when(F.col("receipts") == 0, "awaiting_receipt")
        .when(F.col("pays") == 0, "awaiting_pay")
        .when(
            (F.col("receipt_ts") - F.col("pay_ts")).between(
                -tolerance.before, tolerance.after
            ),
            "closed",
        )
        .otherwise("closed_off_time")
    )
    return transactions.withColumn("state", state)


def compute_settlement_status(
    orders: DataFrame,
    receipts: DataFrame,
    tolerance: Tolerance = RECONCILE_TOLERANCE,
    timeout: int = PAY_TIMEOUT_SECONDS,
) -> DataFrame:
    """Derive each order's ``state`` from its first create event, its first payment and that payment's receipt."""
    first_payment = F.min(
        F.when(F.col("event_type") == "pay", F.struct("ts", "seq", "tx_id"))
    )
    order_times = truncate_lineage(
        aggregate_order_times(orders, first_payment["tx_id"].alias("tx_id"))
    )
    order_payments = order_times.withColumns(
        {"ts": F.col("pay_ts"), "seq": F.col("order_id")}
    )
    joined = with_first_match_in_interval(
        order_payments,
        drop_null_rows(receipts, "ts"),
        JOIN_KEYS,
        -tolerance.before,
        tolerance.after,
    )
    state = (
        F.when(F.isnull("pay_ts"), "unpaid")
        .when(F.isnull("create_ts"), "no_create")
        .when(~is_paid_in_time(timeout), "paid_late")
        .when(F.isnull("partner_ts"), "unconfirmed")
        .otherwise("settled")
    )
    return joined.select(
        *order_times.columns,
        F.col("partner_ts").alias("receipt_ts"),
        state.alias("state")
    )


def find_double_payments(pays: DataFrame, receipts: DataFrame) -> DataFrame:
    """Find orders paid with multiple transactions, and count those transactions that have a receipt at any time."""
    payments = pays.filter(F.col("tx_id") != "").groupBy("order_id", "tx_id")
    payments = truncate_lineage(
        payments.agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )
    receipt_lookup = receipts.select("tx_id", F.lit(True).alias("received")).distinct()
    orders = (
        salted_lookup_join(payments, receipt_lookup, JOIN_KEYS)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("n_tx"),
            F.count("received").alias("n_received"),
            F.min("first_ts").alias("first_pay_ts"),
            F.max("last_ts").alias("last_pay_ts"),
        )
    )
    return orders.filter(F.col("n_tx") >= 2)


def _flatten_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        "tx_id",
        F.col("left.seq").alias("pay_seq"),
        "left.order_id",
        F.col("left.ts").alias("pay_ts"),
        F.col("right.seq").alias("receipt_seq"),
        "right.pay_channel",
        F.col("right.ts").alias("receipt_ts"),
    )
