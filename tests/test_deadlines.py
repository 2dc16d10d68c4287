"""Test that timeouts and alerts are emitted once their deadlines pass, and no earlier. All events are synthetic."""

import pytest
from pyspark.sql import functions as F

from shoptide.plans.alerts.board import deadline_board_job
from shoptide.plans.alerts.jobs import (
    login_alerts_job,
    order_alerts_job,
    payment_alerts_job,
)
from shoptide.plans.journeys.jobs import cart_timeout_job
from shoptide.plans.orders.jobs import order_status_job, order_timeout_job
from shoptide.plans.payments.jobs import reconcile_job
from shoptide.sources.feeds import BEHAVIOR, LOGIN, ORDER, RECEIPT
from tests.streaming_cases import login_guesses
from tests.support import rows_of


def orders(*events):
    return ORDER.schema, [
        (ts, order_id, event_type, f"tx{order_id}", ts)
        for order_id, event_type, ts in events
    ]


def receipts(*events):
    return RECEIPT.schema, [
        (ts, f"tx{order_id}", "card", ts) for order_id, ts in events
    ]


def logins(*events):
    return LOGIN.schema, [
        (seq, user_id, "ip", event_type, ts) for seq, user_id, event_type, ts in events
    ]


@pytest.mark.parametrize("job", [order_timeout_job, order_status_job])
def test_late_arriving_payment_retracts_order_timeout(stage, job):
    stage.run(
        job, orders((1, "create", 1000), (2, "create", 1002), (3, "create", 1900))
    )
    stage.run(job, orders((2, "pay", 1901)))
    stage.run(job, orders((1, "pay", 1899)), finish=True)

    initial_inserts = [("+", 1), ("+", 2), ("+", 3)]
    assert stage.changes("waiting", "order_id") == [
        initial_inserts,
        [("-", 1), ("-", 2)],
        [],
        [("-", 3)],
    ]
    assert stage.changes("timeouts", "order_id") == [
        [],
        [("+", 1)],
        [("-", 1)],
        [("+", 3)],
    ]
    assert stage.changes("paid", "order_id") == [[], [("+", 2)], [("+", 1)], []]


def test_cart_times_out_when_any_behavior_advances_watermark(stage):
    for behavior, ts in [("cart", 1000), ("pv", 1901)]:
        stage.run(cart_timeout_job, (BEHAVIOR.schema, [(ts, ts, 7, 1, behavior, ts)]))
    assert stage.changes("timeouts", "timeout_ts") == [[], [("+", 1900)]]
    assert stage.changes("waiting", "timeout_ts") == [[("+", 1900)], [("-", 1900)]]


def test_payment_is_unmatched_only_after_receipt_watermark_passes_deadline(stage):
    stage.run(
        reconcile_job,
        orders((1, "pay", 1000), (2, "create", 5000)),
        receipts((3, 1005)),
    )
    stage.run(reconcile_job, orders(), receipts((4, 1006)))
    assert stage.changes("unmatched_pays", "tx_id") == [[], [("+", "tx1")]]
    assert stage.changes("unmatched_receipts", "tx_id") == [[], []]


def test_deadline_board_tracks_watermark_per_feed(stage):
    def run_batch(order_events, receipt_events, *cart_timestamps):
        behavior_events = BEHAVIOR.schema, [
            (ts, None, 7, 1, "cart", ts) for ts in cart_timestamps
        ]
        board = stage.run(
            deadline_board_job, order_events, receipt_events, behavior_events
        )
        return [(kind, seq, state) for kind, seq, _, state in board]

    cart = ("cart", 10, "waiting")
    board = run_batch(orders((1, "create", 1000), (2, "pay", 1900)), receipts(), 10)
    assert board == [cart, ("create", 1000, "waiting"), ("pay", 1900, "waiting")]
    board = run_batch(orders((3, "modify", 1906)), receipts((9, 2000)))
    assert board == [
        cart,
        ("create", 1000, "expired"),
        ("pay", 1900, "expired"),
        ("receipt", 2000, "waiting"),
    ]
    board = run_batch(
        orders((1, "pay", 1001), (4, "create", None)), receipts((1, 998), (2, 1905))
    )
    assert board == [cart, ("receipt", 2000, "waiting")]
    assert stage.changes("board", "kind")[2] == [("-", "create"), ("-", "pay")]
    assert rows_of(stage.table("quarantine").read().select("feed", "reason")) == [
        ("order", "null ts")
    ]


def test_order_alert_uses_deadline_of_first_create_event(stage):
    def run_batch(*events, **options):
        return stage.run(order_alerts_job, orders(*events), **options)

    timeout = (1, 1000, None, 1, "order timeout")
    unmatched_payment = (1, None, 2600, 1, "payed but not found create log")
    assert (
        run_batch(
            (1, "create", 1000),
            (2, "create", 1001),
            (1, "create", 1800),
            (3, "modify", 1960),
        )
        == []
    )
    assert run_batch((2, "pay", 1500), (3, "modify", 1961)) == [timeout]
    assert run_batch((1, "pay", 2600), (4, "create", 50), finish=True) == [
        unmatched_payment,
        timeout,
    ]
    assert rows_of(stage.table("late").read().select("order_id", "ts")) == [
        (2, 1500),
        (4, 50),
    ]


def test_failure_burst_alerts_once_across_restarts_and_successes_advance_watermark(
    stage,
):
    def run_failed_logins(*timestamps):
        return stage.run(
            login_alerts_job,
            logins(*[(seq, 1, "fail", ts) for seq, ts in enumerate(timestamps)]),
        )

    assert run_failed_logins(*range(100, 110), 109) == []
    assert run_failed_logins(105, 108, 109, *range(110, 120)) == []
    assert stage.run(login_alerts_job, logins((99, 2, "success", 9000))) == [
        (1, 100, 119, 23)
    ]
    assert rows_of(stage.table("late").read().select("ts")) == [(105,)]


def test_each_payment_has_own_deadline_and_watermark_follows_slower_feed(stage):
    payments = orders(
        (1, "pay", 1000), (1, "pay", 1004), (1, "pay", 1008), (2, "create", 5000)
    )
    assert stage.run(payment_alerts_job, payments, receipts((3, 990))) == []
    assert stage.run(payment_alerts_job, orders(), receipts((1, 1012), (4, 5000))) == [
        ("unmatched-pay", "tx1", 1000, 1000),
        ("unmatched-pay", "tx1", 1004, 1004),
        ("unmatched-receipt", "tx3", 990, 990),
    ]


def test_receipt_suppresses_alerts_only_within_match_window(stage):
    payments = orders(*[(1, "pay", ts) for ts in range(3600)])
    alerts = stage.run(payment_alerts_job, payments, receipts((1, 100)), finish=True)
    assert [ts for *_, ts in alerts] == [*range(95), *range(104, 3600)]


def test_pattern_outcome_is_emitted_as_soon_as_final(spark, stage):
    def run_batch(*events):
        return stage.run(login_guesses, logins(*events))

    matched_row = (1, 1, 3, "matched", 102)
    broken_row = (2, 1, 1, "broken", 102)
    assert (
        run_batch((1, 1, "fail", 100), (2, 1, "fail", 101), (3, 2, "fail", 104)) == []
    )
    assert run_batch((4, 1, "success", 102), (5, 1, "locked", 101)) == [
        matched_row,
        broken_row,
    ]
    assert run_batch((6, 3, "success", 166)) == [
        matched_row,
        broken_row,
        (3, 2, 1, "timeout", 164),
    ]
    assert rows_of(stage.table("late").read().select("seq")) == [(5,)]
    pending_df = spark.read.parquet(str(stage.folder / "state/tables/pending")).filter(
        F.col("batch") == 2
    )
    assert rows_of(pending_df.select("seq")) == [(6,)]
