"""Decoders that parse raw text into typed records.

Each decoder takes rows of ``seq`` and ``text`` and adds the parsed fields and a ``reason`` column, which
is null for valid records and describes the error otherwise. Decoders never fail on malformed input, so
the caller can choose to quarantine invalid records or fail fast.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.functions import parsing
from shoptide.functions.times import SHOP_UTC_OFFSET

# Timestamp formats for access logs and trade records.
ACCESS_TIME_FORMAT = "dd/MM/yyyy:HH:mm:ss"
TRADE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Requests for static assets don't count as page views.
STATIC_ASSET_EXTENSIONS = (".css", ".js", ".ico")

# JSON keys of the records in change data capture (CDC) messages.
USER_KEYS = ("id", "user_name", "city")
TRADE_KEYS = (
    "id",
    "order_id",
    "buy_count",
    "p_id",
    "total_price",
    "create_time",
    "user_id",
    "order_status",
)

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}


def decode_csv(lines: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Split on every comma into ``fields`` (name to type). Values aren't trimmed or unquoted; extra fields are ignored."""

    def parse_field(name: str, text: Column) -> Column:
        if fields[name] == "string":
            return text
        return (
            parsing.parse_epoch_seconds(text)
            if name == "ts"
            else parsing.parse_integer(text, fields[name])
        )

    field_exprs = {
        name: parse_field(name, F.get("parts", index))
        for index, name in enumerate(fields)
    }
    return _validate_fields(
        _split(lines, ",", len(fields)), field_exprs, required=list(fields)
    )


def decode_access(lines: DataFrame, utc_offset: int = 0) -> DataFrame:
    """Decode ``ip user_id - time zone method url``. The time is parsed at ``utc_offset``, ignoring the logged zone.

    ``is_page`` is true for GET requests for anything other than a static asset.
    """
    method, url = F.get("parts", 5), F.get("parts", 6)
    is_static = reduce(
        or_, [url.endswith(extension) for extension in STATIC_ASSET_EXTENSIONS]
    )
    field_exprs = {
        "ip": F.get("parts", 0),
        "user_id": F.get("parts", 1),
        "ts": parsing.parse_datetime_to_epoch(
            F.get("parts", 3), ACCESS_TIME_FORMAT, utc_offset
        ),
        "method": method,
        "url": url,
        "is_page": (method == "GET") & ~is_static,
    }
    return _validate_fields(_split(lines, " ", 7), field_exprs, required=["ts"])


def decode_users(messages: DataFrame, all_records: bool = False) -> DataFrame:
    """Decode the first record of each user CDC message, or with ``all_records``, every record, indexed by ``place``."""
    field_exprs = {key: F.col("record")[key] for key in USER_KEYS}
    return _validate_fields(
        _extract_change_records(messages, USER_KEYS, all_records),
        field_exprs,
        kept=["change_type", "place"],
    )


def decode_trades(messages: DataFrame, all_records: bool = False) -> DataFrame:
    """Decode trade CDC messages like ``decode_users``. ``ts`` is ``create_time`` parsed in the shop's time zone."""
    record = F.col("record")
    field_exprs = {
        "id": parsing.parse_integer(record["id"]),
        "order_id": parsing.parse_integer(record["order_id"]),
        "buy_count": parsing.parse_integer(record["buy_count"], "int"),
        "p_id": record["p_id"],
        "total_price": parsing.amount(record["total_price"]),
        "create_time": parsing.parse_datetime_to_epoch(
            record["create_time"], TRADE_TIME_FORMAT, SHOP_UTC_OFFSET
        ),
        "user_id": parsing.parse_integer(record["user_id"]),
        "order_status": record["order_status"],
    }
    required = [key for key in TRADE_KEYS if key not in ("p_id", "order_status")]
    records = _extract_change_records(messages, TRADE_KEYS, all_records)
    return _validate_fields(
        records, field_exprs, required, kept=["change_type", "place"]
    ).withColumnRenamed("create_time", "ts")


def _pushdown_barrier(exprs: Mapping[str, Column]) -> Column:
    """Project ``exprs`` through a single-row generator to block predicate pushdown.

    Catalyst inlines a projected expression into every filter that it pushes below the projection,
    which would parse each input many times. It doesn't push filters below a generator.
    """
    return F.inline(
        F.array(F.struct(*[expr.alias(name) for name, expr in exprs.items()]))
    )


def _validate_fields(
    df: DataFrame,
    field_exprs: Mapping[str, Column],
    required: Sequence[str] = (),
    kept: Sequence[str] = (),
) -> DataFrame:
    df = df.select(
        "seq",
        "text",
        *kept,
        _pushdown_barrier({"reason": F.col("reason"), **field_exprs}),
    )
    field_errors = [F.when(F.isnull(name), f"bad {name}") for name in required]
    return df.withColumn("reason", F.coalesce("reason", *field_errors))


def _split(lines: DataFrame, separator: str, num_fields: int) -> DataFrame:
    reason = F.when(F.isnull("text"), "no text").when(
        F.size("parts") < num_fields, "too few fields"
    )
    return lines.withColumn(
        "parts", F.split("text", separator, num_fields + 1)
    ).withColumn("reason", reason)


def _extract_change_records(
    messages: DataFrame, keys: Sequence[str], all_records: bool
) -> DataFrame:
    """Extract each message's ``change_type`` and first or every ``record`` (a struct of strings), indexed by ``place``."""
    envelopes = _parse_envelopes(messages, keys)
    records = F.when(F.size(F.array_compact("data")) == F.size("data"), F.col("data"))
    if all_records:
        df = envelopes.select("*", F.posexplode_outer(records).alias("place", "record"))
    else:
        df = envelopes.withColumns({"place": F.lit(0), "record": F.get(records, 0)})
    return df.withColumn(
        "reason",
        F.when(F.isnull("text"), "no text").when(
            F.isnull("record"), "unreadable message"
        ),
    )


def _parse_envelopes(messages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Parse ``{"type": ..., "data": [record, ...]}``. ``data`` is null unless the text is exactly one such object."""
    schema = f"struct<type: string, data: array<struct<{', '.join(f'{key}: string' for key in keys)}>>>"
    json = _quote_json_numbers(F.col("text"), ["type", *keys])

    # from_json ignores trailing content after the first value. Wrap the message in an array ending with
    # a sentinel, which is the second element only if the message is exactly one complete value.
    sentinel = F.xxhash64("text").cast("string")
    wrapped_json = F.concat(
        F.lit('{"list":['), json, F.lit(',{"type":"'), sentinel, F.lit('"}]}')
    )
    parsed = messages.withColumn(
        "parsed",
        F.from_json(wrapped_json, f"list array<{schema}>, flaw string", _JSON_OPTIONS),
    )
    envelope = F.when(
        F.get("parsed.list", 1)["type"] == sentinel, F.get("parsed.list", 0)
    )

    # from_json returns partial results for corrupt records. Such a message is still accepted if it is valid
    # JSON with a duplicate `data` key, since the last occurrence takes precedence.
    last_data = F.to_json(F.from_json(json, "data variant"))
    is_valid_json = envelope.isNotNull() & F.json_object_keys("text").isNotNull()
    data = F.when(F.isnull("parsed.flaw"), envelope["data"]).when(
        is_valid_json, F.from_json(last_data, schema)["data"]
    )
    return parsed.select(
        "seq",
        "text",
        _pushdown_barrier({"change_type": envelope["type"], "data": data}),
    )


def _quote_json_numbers(json: Column, keys: Sequence[str]) -> Column:
    """Quote numeric values of ``keys`` that from_json would reformat, such as ``12.50`` or ``25000000.5``."""
    key_pattern = '"(?:' + "|".join(keys) + ')"'
    number_pattern = (
        r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+(?:[eE][+-]?[0-9]+)?|[eE][+-]?[0-9]+)|-0"
    )
    quoted = F.regexp_replace(
        json, rf"({key_pattern}\s*:\s*)({number_pattern})(?=\s*[,}}])", '$1"$2"'
    )
    has_unquoted_number = json.rlike(r"[0-9]\s*[,}]")
    return F.when(has_unquoted_number, quoted).otherwise(json)
