"""Synthetic test feeds. All addresses, names and malformed lines are fictional.

The feeds are small but rich in edge cases: few keys over a short time range, so ties and boundary values are common;
a hot key with a third of the rows; a large group of duplicates; nulls throughout; and timestamps that cross
midnight in the shop's time zone.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shoptide.sources import feeds
from tests.support import make_arrow_table

MIDNIGHT = 1_741_622_400
# Two user ids that collide in the visitor bitmap.
BITMAP_COLLISION_IDS = (101_056, 143_430_002)
LINE_SCHEMA = "seq bigint, line string"
MESSAGE_SCHEMA = "seq bigint, message string"


def format_timestamp(seconds: int, fmt: str) -> str:
    return (datetime(1970, 1, 1) + timedelta(seconds=seconds)).strftime(fmt)


def make_access_log_line(
    ts: int, url: str, ip: str = "10.0.0.1", method: str = "GET"
) -> str:
    return f"{ip} - - {format_timestamp(ts, '%d/%m/%Y:%H:%M:%S')} +0000 {method} {url}"


def make_trade_record(trade_id: int, price: str, ts: int = MIDNIGHT, **fields) -> dict:
    defaults = {
        "order_id": "1",
        "buy_count": "1",
        "p_id": "p1",
        "user_id": "1",
        "order_status": "new",
    }
    create_time = format_timestamp(ts + 8 * 3600, "%Y-%m-%d %H:%M:%S")
    return (
        defaults
        | {"id": str(trade_id), "total_price": price, "create_time": create_time}
        | fields
    )


def make_cdc_message(change_type: str | None, *records: dict) -> str:
    return json.dumps({"data": records, "type": change_type})


def write_tables(tables: dict[str, pa.Table], folder: Path) -> Path:
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return folder


class _RandomDataGenerator(random.Random):
    def key(self, cardinality: int) -> int:
        return 1 if self.random() < 1 / 3 else self.randrange(cardinality)

    def times(self, count: int, span: int, step: int = 1) -> list[int]:
        return sorted(
            MIDNIGHT + self.randrange(-span // 2, span // 2, step) for _ in range(count)
        )

    def arriving(self, rows: list[tuple], keep: int = 0) -> list[tuple]:
        """Inject nulls, duplicates and late arrivals, then assign sequence numbers and shuffle the rows."""
        rows = [
            row[:keep]
            + tuple(None if self.random() < 0.015 else value for value in row[keep:])
            for row in rows
        ]
        copy_counts = {self.randrange(len(rows)): len(rows) // 8}
        delayed = [
            (
                index + self.choice([0] * 8 + [3, 30, len(rows) // 3]) * self.random(),
                row,
            )
            for index, row in enumerate(rows)
            for _ in range(copy_counts.get(index, 1 + (self.random() < 0.03)))
        ]
        numbered = [
            (7 * index - 50, *row)
            for index, (_, row) in enumerate(sorted(delayed, key=lambda pair: pair[0]))
        ]
        return self.sample(numbered, len(numbered))

    def garbled(self, text: str) -> str:
        return text[: self.randrange(len(text))] if self.random() < 0.03 else text

    def line(self, row: tuple) -> str:
        return self.garbled(",".join(map(str, row)))


def generate_dense_tables(seed: int = 1) -> dict[str, pa.Table]:
    rng = _RandomDataGenerator(seed)
    choice, skewed_key = rng.choice, rng.key
    texts = ["north", "North", "", "süd", "￮", "\U0001f600"]
    users = [*range(12), -7, 2**63 - 1, *BITMAP_COLLISION_IDS]

    def generate_tx_id() -> str:
        return ["", *(f"tx{number}" for number in range(40))][skewed_key(41)]

    behavior = [
        (
            users[skewed_key(len(users))],
            skewed_key(14),
            skewed_key(3),
            choice(["pv"] * 5 + ["cart", "buy", "fav", "PV"]),
            ts,
        )
        for ts in [0, *rng.times(900, 4 * 3600, 60)]
    ]
    clicks = [
        (skewed_key(4), skewed_key(2) * skewed_key(7), choice(texts), "town", ts)
        for ts in rng.times(1500, 7200, 30)
    ]
    logins = [
        (
            user,
            f"10.0.0.{choice([1, user // 3 + 2] if user < 14 else [user // 2 + 9, user // 3 + 40])}",
            event_type,
            ts,
        )
        for ts in rng.times(1100, 160)
        for user, event_type in [
            (skewed_key(26), choice(["fail"] * 7 + ["success", "success", "locked"]))
        ]
    ]
    order_times = sorted(rng.times(350, 200) + rng.times(250, 5400, 300))
    orders = [
        (
            skewed_key(150),
            choice(["create", "pay", "pay", "modify"]),
            generate_tx_id(),
            ts,
        )
        for ts in order_times
    ]
    receipts = [
        (
            generate_tx_id() + choice([""] * 9 + ["?"]),
            choice(texts),
            ts + rng.randint(-5, 7),
        )
        for ts in order_times[::2]
    ]
    app_actions = ["view", "download", "install", "uninstall"]
    market = [
        (
            f"device{skewed_key(25)}",
            choice(app_actions),
            choice(texts[:2]),
            1000 * ts + choice([0, 1]),
        )
        for ts in rng.times(250, 30 * 3600, 3600)
    ]
    urls = ["/a.css", "/", "/a.CSS", "/b.js?v=1", "/c.ico", *texts]
    access_lines = [
        (
            rng.garbled(
                make_access_log_line(
                    ts,
                    urls[skewed_key(11)],
                    f"10.0.0.{skewed_key(9)}",
                    choice(["GET"] * 8 + ["POST", "get"]),
                )
            ),
        )
        for ts in rng.times(500, 2400)
    ]

    def generate_cdc_table(record_factory, timestamps: list[int]) -> pa.Table:
        change_types = ["INSERT"] * 5 + ["UPDATE", "UPDATE", "DELETE", "insert", None]
        messages = [
            make_cdc_message(
                choice(change_types),
                *[record_factory(ts) for _ in range(choice([1] * 6 + [0, 2, 3]))],
            )
            for ts in timestamps
        ]
        return make_arrow_table(
            MESSAGE_SCHEMA,
            rng.arriving([(rng.garbled(message),) for message in messages]),
        )

    def generate_user_record(ts: int) -> dict:
        return {
            "id": choice([str(skewed_key(30))] * 9 + [None, "01"]),
            "user_name": f"u{ts}",
            "city": choice([*texts, None]),
        }

    def generate_trade_record(ts: int) -> dict:
        price = choice(
            [f"{rng.randint(-200, 9000) / 100:.2f}"] * 6 + ["5", "5", "5.123"]
        )
        overrides = {
            "order_id": str(skewed_key(170)),
            "user_id": skewed_key(35),
            "buy_count": skewed_key(4),
        }
        return make_trade_record(
            skewed_key(200),
            price,
            ts,
            p_id=choice([*texts, None]),
            order_status=choice(["new", "", None]),
            **overrides,
        )

    csv_feeds = {
        "ad_click": clicks,
        "login": logins,
        "order": orders,
        "receipt": receipts,
        "Login": logins,
    }
    csv_lines = [
        (feed, rng.line(rows[index]))
        for index in range(60)
        for feed, rows in csv_feeds.items()
    ]
    events = [
        (
            skewed_key(9),
            datetime(2024, 3, 9) + timedelta(hours=rng.randrange(0, 200, 4)),
            skewed_key(12),
            event_type,
        )
        for event_type in rng.choices(["signup", "view", "click", "error"], k=300)
    ]
    event_schema = "seq bigint, event_id bigint, ts timestamp_ntz, user_id bigint, event_type string"
    return {
        "behavior_log": make_arrow_table(feeds.BEHAVIOR.schema, rng.arriving(behavior)),
        "behavior_messages": make_arrow_table(
            LINE_SCHEMA, rng.arriving([(rng.line(row),) for row in behavior])
        ),
        "market_events": make_arrow_table(
            feeds.MARKET.schema, rng.arriving(market)
        ).drop_columns("seq"),
        "ad_click_log": make_arrow_table(feeds.AD_CLICK.schema, rng.arriving(clicks)),
        "login_log": make_arrow_table(feeds.LOGIN.schema, rng.arriving(logins)),
        "order_log": make_arrow_table(feeds.ORDER.schema, rng.arriving(orders)),
        "receipt_log": make_arrow_table(feeds.RECEIPT.schema, rng.arriving(receipts)),
        "csv_lines": make_arrow_table(
            "seq bigint, feed string, line string", rng.arriving(csv_lines, keep=1)
        ),
        "access_log": make_arrow_table(LINE_SCHEMA, rng.arriving(access_lines)),
        "user_changes": generate_cdc_table(generate_user_record, rng.times(200, 600)),
        "trade_changes": generate_cdc_table(generate_trade_record, rng.times(400, 600)),
        "events": make_arrow_table(
            event_schema, rng.arriving(events, keep=1)
        ).drop_columns("seq"),
    }
