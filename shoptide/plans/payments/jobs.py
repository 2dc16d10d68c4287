"""Streaming jobs that combine the order and receipt feeds. Events on either side may arrive arbitrarily late."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.plans.payments import analysis
from shoptide.plans.payments.analysis import (
    INTERVAL_JOIN_TOLERANCE,
    RECONCILE_TOLERANCE,
    MATCHED,
    UNMATCHED_PAY,
    UNMATCHED_RECEIPT,
    Tolerance,
)
from shoptide.sinks.tables import Layout, Table
from shoptide.sources.feeds import ORDER, RECEIPT
from shoptide.sources.readers import Source
from shoptide.streaming.deadlines import Deadline
from shoptide.streaming.job import FeedInput, Job
from shoptide.streaming.revision import IncrementalRecomputer
from shoptide.streaming.state import EventTimeTracker

PAIR_SCHEMA = (
    "tx_id string, pay_seq bigint, order_id bigint, pay_ts bigint, "
    "receipt_seq bigint, pay_channel string, receipt_ts bigint"
)
PAYMENT_EVENTS = Layout(
    "events",
    "seq bigint, tx_id string, order_id bigint, pay_channel string, ts bigint",
    time="ts",
)
LEDGER = Layout(
    "ledger",
    "tx_id string, pays bigint, receipts bigint, pay_ts bigint, receipt_ts bigint, state string",
    key=("tx_id",),
)


def reconcile_job(
    spark: SparkSession,
    orders: Source | str,
    receipts: Source | str,
    output: str,
    checkpoint: str,
    *,
    before: int = RECONCILE_TOLERANCE.before,
    after: int = RECONCILE_TOLERANCE.after,
    every: str | None = None,
    finish: bool = False,
) -> DataFrame:
    """Reconcile payments one-to-one with receipts from ``before`` seconds earlier to ``after`` seconds later.

    Writes ``matches``, ``unmatched_pays``, ``unmatched_receipts`` and ``quarantine``, and returns the union of the
    first three. A late event can displace a matched event, which then becomes eligible for a new match.

    An unmatched event stays in ``waiting_pays`` or ``waiting_receipts`` until the slower feed passes its
    deadline or, with ``finish``, until the input ends. The returned rows report it as unmatched.
    """
    table_names = {
        MATCHED: "matches",
        UNMATCHED_PAY: "unmatched_pays",
        UNMATCHED_RECEIPT: "unmatched_receipts",
    }
    pending_specs = {
        UNMATCHED_PAY: ("waiting_pays", after),
        UNMATCHED_RECEIPT: ("waiting_receipts", before),
    }
    with Job(
        spark,
        "reconcile",
        output,
        checkpoint,
        every,
        finish,
        before=before,
        after=after,
    ) as job:
        recomputer = _start_matching(
            job,
            orders,
            receipts,
            analysis.reconcile,
            Tolerance(before, after),
            table_names,
            pending_specs,
        )
    return recomputer.results().drop("first_ts")


def interval_join_job(
    spark: SparkSession,
    orders: Source | str,
    receipts: Source | str,
    output: str,
    checkpoint: str,
    *,
    before: int = INTERVAL_JOIN_TOLERANCE.before,
    after: int = INTERVAL_JOIN_TOLERANCE.after,
    every: str | None = None,
) -> DataFrame:
    """Interval-join payments to receipts by transaction (-1 to +5 seconds by default) and write them to ``pairs``."""

    def join_and_tag(
        payments: DataFrame, receipt_events: DataFrame, tolerance: Tolerance
    ) -> DataFrame:
        return analysis.join_payments_to_receipts(
            payments, receipt_events, tolerance
        ).withColumn("tag", F.lit(MATCHED))

    with Job(
        spark, "interval_join", output, checkpoint, every, before=before, after=after
    ) as job:
        recomputer = _start_matching(
            job,
            orders,
            receipts,
            join_and_tag,
            Tolerance(before, after),
            {MATCHED: "pairs"},
            {},
        )
    return recomputer.results().drop("first_ts", "tag")


def ledger_job(
    spark: SparkSession,
    orders: Source | str,
    receipts: Source | str,
    output: str,
    checkpoint: str,
    *,
    before: int = RECONCILE_TOLERANCE.before,
    after: int = RECONCILE_TOLERANCE.after,
    every: str | None = None,
) -> DataFrame:
    """Upsert one row per transaction into ``ledger``. A late receipt or payment still closes an open transaction."""
    with Job(
        spark, "ledger", output, checkpoint, every, before=before, after=after
    ) as job:
        ledger_table = job.table(LEDGER)
        order_events, receipt_events = job.streams(*payment_inputs(orders, receipts))
        transactions = analysis.ledger(
            analysis.filter_valid_payments(order_events),
            receipt_events,
            Tolerance(before, after),
        )
        job.each_update(transactions, ledger_table.upsert)
    return ledger_table.read()


def payment_inputs(
    orders: Source | str, receipts: Source | str
) -> tuple[FeedInput, FeedInput]:
    """Return the order and receipt inputs. Rows with a null in any required column are quarantined."""
    return FeedInput(ORDER, orders, analysis.PAY_REQUIRED_COLUMNS), FeedInput(
        RECEIPT, receipts, analysis.RECEIPT_REQUIRED_COLUMNS
    )


def _start_matching(
    job: Job,
    orders: Source | str,
    receipts: Source | str,
    match_fn: Callable[[DataFrame, DataFrame, Tolerance], DataFrame],
    tolerance: Tolerance,
    table_names: Mapping[str, str],
    pending_specs: Mapping[str, tuple[str, int]],
) -> IncrementalRecomputer:
    """Start incrementally maintaining the output of ``match_fn``, in one table per tag.

    ``pending_specs`` is for one-to-one matching: it maps each unmatched tag to its pending table name and timeout.
    """

    def create_table(name: str) -> Table:
        return job.table(
            Layout(
                name,
                f"{PAIR_SCHEMA}, first_ts bigint",
                ("pay_seq", "receipt_seq"),
                time="first_ts",
            )
        )

    def match_events(events: DataFrame) -> DataFrame:
        is_payment = F.isnotnull("order_id")
        pairs = match_fn(
            events.filter(is_payment).drop("pay_channel"),
            events.filter(~is_payment).drop("order_id"),
            tolerance,
        )
        return pairs.withColumn("first_ts", F.least("pay_ts", "receipt_ts"))

    def process_batch(
        order_events: DataFrame, receipt_events: DataFrame, batch_id: int
    ) -> None:
        if pending_specs:
            time_tracker.advance(batch_id, order_events, receipt_events)
        recomputer.apply(
            analysis.filter_valid_payments(order_events).unionByName(
                receipt_events, allowMissingColumns=True
            ),
            batch_id,
        )

    time_tracker = EventTimeTracker(job)
    output_tables = {tag: create_table(name) for tag, name in table_names.items()}
    deadlines = [
        Deadline(tag, create_table(name), timeout, time_tracker)
        for tag, (name, timeout) in pending_specs.items()
    ]
    max_gap = max(abs(tolerance.before), abs(tolerance.after))
    recomputer = IncrementalRecomputer(
        job.state(PAYMENT_EVENTS),
        output_tables,
        match_events,
        analysis.JOIN_KEYS,
        max_gap,
        bool(pending_specs),
        deadlines,
    )
    job.each_batch(process_batch, *payment_inputs(orders, receipts))
    return recomputer
