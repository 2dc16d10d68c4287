"""A live board of unmatched create, cart, payment and receipt events."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.operators.changes import ADD
from shoptide.operators.frames import union_all
from shoptide.operators.joins import interval_anti_join
from shoptide.plans.journeys.analysis import CART_TIMEOUT_SECONDS, USER_ITEM_KEYS
from shoptide.plans.orders.analysis import PAY_TIMEOUT_SECONDS
from shoptide.plans.payments.analysis import RECONCILE_TOLERANCE, JOIN_KEYS
from shoptide.sinks.tables import Layout
from shoptide.sources.feeds import BEHAVIOR, ORDER, RECEIPT
from shoptide.sources.readers import Source
from shoptide.streaming.deadlines import apply_expirations
from shoptide.streaming.job import FeedInput, Job
from shoptide.streaming.revision import IncrementalRecomputer
from shoptide.streaming.state import EventTimeTracker

WAITING, EXPIRED = "waiting", "expired"

_ITEM_SCHEMA = "kind string, seq bigint, deadline_ts bigint"
BOARD = Layout(
    "board", f"{_ITEM_SCHEMA}, state string", key=("kind", "seq"), time="deadline_ts"
)
UNMATCHED_REQUESTS = Layout(
    "unanswered",
    f"{_ITEM_SCHEMA}, subject string",
    key=("kind", "seq"),
    time="deadline_ts",
)
EVENTS = Layout(
    "events",
    "kind string, subject string, asks boolean, seq bigint, ts bigint",
    time="ts",
)


@dataclass(frozen=True)
class _MatchRule:
    """Matches a request to a response with the same ``ids`` from ``earliest`` to ``latest`` seconds after it."""

    ids: tuple[str, ...]
    earliest: int
    latest: int
    wait: int
    clock: EventTimeTracker


def deadline_board_job(
    spark: SparkSession,
    orders: Source | str,
    receipts: Source | str,
    behavior: Source | str,
    output: str,
    checkpoint: str,
    *,
    pay_limit: int = PAY_TIMEOUT_SECONDS,
    cart_limit: int = CART_TIMEOUT_SECONDS,
    before: int = RECONCILE_TOLERANCE.before,
    after: int = RECONCILE_TOLERANCE.after,
    every: str | None = None,
) -> DataFrame:
    """Maintain a ``board`` of unpaid orders, unpurchased cart items, and unmatched payments and receipts.

    An item is ``waiting`` until its feed's event time passes its ``deadline_ts``, and then ``expired``, even if it
    receives no further events. Payments and receipts use the event time of the slower of their two feeds. An item is
    removed when its match arrives, however late. An event with a null join key never matches.
    """
    parameters = {
        "pay_limit": pay_limit,
        "cart_limit": cart_limit,
        "before": before,
        "after": after,
    }
    with Job(spark, "deadline_board", output, checkpoint, every, **parameters) as job:
        board = job.table(BOARD)
        unmatched = job.state(UNMATCHED_REQUESTS)
        order_tracker, behavior_tracker, payment_tracker = (
            EventTimeTracker(job, name) for name in ("orders", "behavior", "payments")
        )
        rules = {
            "create": _MatchRule(
                ("order_id",), 0, pay_limit - 1, pay_limit, order_tracker
            ),
            "cart": _MatchRule(
                USER_ITEM_KEYS, 0, cart_limit - 1, cart_limit, behavior_tracker
            ),
            "pay": _MatchRule(JOIN_KEYS, -before, after, after, payment_tracker),
            "receipt": _MatchRule(JOIN_KEYS, -after, before, before, payment_tracker),
        }

        def case_by_kind(get_value: Callable[[_MatchRule], Column | int]) -> Column:
            return F.coalesce(
                *[
                    F.when(F.col("kind") == kind, get_value(rule))
                    for kind, rule in rules.items()
                ]
            )

        def find_unmatched(events: DataFrame) -> DataFrame:
            bounds = case_by_kind(lambda rule: rule.earliest), case_by_kind(
                lambda rule: rule.latest
            )
            items = interval_anti_join(
                events.filter("asks"),
                events.filter("NOT asks"),
                ["kind", "subject"],
                *bounds,
            )
            deadline = F.col("ts") + case_by_kind(lambda rule: rule.wait)
            return items.withColumns({"deadline_ts": deadline, "tag": F.lit("open")})

        def state_at(batch_id: int) -> Column:
            is_expired = case_by_kind(
                lambda rule: rule.clock.is_past(F.col("deadline_ts"), batch_id)
            )
            return F.when(is_expired, EXPIRED).otherwise(WAITING)

        def process_batch(
            order_events: DataFrame,
            receipt_events: DataFrame,
            behavior_events: DataFrame,
            batch_id: int,
        ) -> None:
            order_tracker.advance(batch_id, order_events)
            behavior_tracker.advance(batch_id, behavior_events)
            payment_tracker.advance(batch_id, order_events, receipt_events)
            payments = order_events.filter("event_type = 'pay'")
            join_sides = {
                "create": (order_events.filter("event_type = 'create'"), payments),
                "cart": (
                    behavior_events.filter("behavior = 'cart'"),
                    behavior_events.filter("behavior = 'buy'"),
                ),
                "pay": (payments, receipt_events),
                "receipt": (receipt_events, payments),
            }
            recomputer.apply(
                union_all(
                    _normalize_events(kind, rules[kind], *dfs)
                    for kind, dfs in join_sides.items()
                ),
                batch_id,
            )

            state = F.when(F.col("op") == ADD, state_at(batch_id + 1)).otherwise(
                state_at(batch_id)
            )
            changes = unmatched.batch(batch_id).withColumn("state", state)
            due_items = union_all(
                board.read(batch_id, rule.clock.swept(batch_id)).filter(
                    F.col("kind") == kind
                )
                for kind, rule in rules.items()
            )
            board.write(
                apply_expirations(
                    changes, due_items, BOARD.key, {"state": F.lit(EXPIRED)}
                ),
                batch_id,
            )

        max_interval = max(rule.wait - rule.earliest for rule in rules.values())
        recomputer = IncrementalRecomputer(
            job.state(EVENTS),
            {"open": unmatched},
            find_unmatched,
            ["kind", "subject"],
            max_interval,
        )
        feeds = (ORDER, orders), (RECEIPT, receipts), (BEHAVIOR, behavior)
        job.each_batch(
            process_batch, *[FeedInput(feed, source, ["ts"]) for feed, source in feeds]
        )
    return board.read()


def _normalize_events(
    kind: str, rule: _MatchRule, requests: DataFrame, responses: DataFrame
) -> DataFrame:
    """Union requests and responses with a common ``subject`` join key. An event with a null id gets a unique key."""
    events = union_all(
        [
            requests.withColumn("asks", F.lit(True)),
            responses.withColumn("asks", F.lit(False)),
        ]
    )
    composite_key = F.concat(
        *[F.concat(F.lit("/"), F.col(column).cast("string")) for column in rule.ids]
    )
    join_key = F.coalesce(composite_key, F.concat_ws("/", "asks", "seq"))
    return events.select(
        F.lit(kind).alias("kind"), join_key.alias("subject"), "asks", "seq", "ts"
    )
