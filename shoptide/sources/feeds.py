"""Schema and decoder definitions for each feed."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from shoptide.sources import decoding


@dataclass(frozen=True)
class Feed:
    """A record type. In addition to ``fields`` (name to type), every record has ``seq``, its arrival sequence number."""

    name: str
    fields: Mapping[str, str]
    decode: Callable[[DataFrame], DataFrame]
    text_column: str = "line"

    @property
    def columns(self) -> list[str]:
        return ["seq", *self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(
            [
                "seq bigint",
                *(f"{name} {data_type}" for name, data_type in self.fields.items()),
            ]
        )


def _csv_feed(name: str, **fields: str) -> Feed:
    return Feed(name, fields, partial(decoding.decode_csv, fields=fields))


BEHAVIOR = _csv_feed(
    "behavior",
    user_id="bigint",
    item_id="bigint",
    category_id="int",
    behavior="string",
    ts="bigint",
)
AD_CLICK = _csv_feed(
    "ad_click",
    user_id="bigint",
    ad_id="bigint",
    province="string",
    city="string",
    ts="bigint",
)
LOGIN = _csv_feed(
    "login", user_id="bigint", ip="string", event_type="string", ts="bigint"
)
ORDER = _csv_feed(
    "order", order_id="bigint", event_type="string", tx_id="string", ts="bigint"
)
RECEIPT = _csv_feed("receipt", tx_id="string", pay_channel="string", ts="bigint")
MARKET = _csv_feed(
    "market", user_id="string", behavior="string", channel="string", ts_ms="bigint"
)

ACCESS = Feed(
    "access",
    {
        "ip": "string",
        "user_id": "string",
        "ts": "bigint",
        "method": "string",
        "url": "string",
        "is_page": "boolean",
    },
    decoding.decode_access,
)
USER = Feed(
    "user",
    {
        "change_type": "string",
        "place": "int",
        "id": "string",
        "user_name": "string",
        "city": "string",
    },
    decoding.decode_users,
    text_column="message",
)
TRADE = Feed(
    "trade",
    {
        "change_type": "string",
        "place": "int",
        "id": "bigint",
        "order_id": "bigint",
        "buy_count": "int",
        "p_id": "string",
        "total_price": "decimal(14, 2)",
        "ts": "bigint",
        "user_id": "bigint",
        "order_status": "string",
    },
    decoding.decode_trades,
    text_column="message",
)

# USER and TRADE decode only each message's first record, which is all the live metrics use. These decode every record.
USER_RECORDS = replace(USER, decode=partial(decoding.decode_users, all_records=True))
TRADE_RECORDS = replace(TRADE, decode=partial(decoding.decode_trades, all_records=True))

FEEDS = {
    feed.name: feed
    for feed in (BEHAVIOR, AD_CLICK, LOGIN, ORDER, RECEIPT, MARKET, ACCESS, USER, TRADE)
}


def get_feed(name: str) -> Feed:
    if name not in FEEDS:
        raise ValueError(f"unknown feed {name!r}; choose from {', '.join(FEEDS)}")
    return FEEDS[name]
