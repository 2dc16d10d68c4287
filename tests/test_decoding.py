"""Decoder edge cases. All lines and messages are synthetic, and many are intentionally malformed."""

import json
import random
from decimal import Decimal

from shoptide.sources import feeds
from tests.made_up import MIDNIGHT, make_cdc_message, make_trade_record
from tests.support import frame


def assert_decodes(spark, feed, columns, cases):
    """Check ``feed`` against ``cases``, a map of input text to expected ``columns`` values or a rejection reason."""
    rows = feed.decode(
        frame(spark, "seq bigint, text string", enumerate(cases))
    ).collect()
    assert len(rows) == len(cases)
    assert {
        row.text: row.reason or tuple(row[name] for name in columns) for row in rows
    } == cases


def test_csv_fields_are_parsed_without_trimming_or_unquoting(spark):
    cases = {
        "1,2,3,pv,4": (1, 2, 3, "pv", 4),
        "+01,-2,0, pv ,4294967295,more,fields": (1, -2, 0, " pv ", 2**32 - 1),
        "-9223372036854775808,2,2147483647,,-0": (-(2**63), 2, 2**31 - 1, "", 0),
        "0" * 5000 + '7,2,3,"pv",4': (7, 2, 3, '"pv"', 4),
        "9223372036854775808,2,3,pv,4": "bad user_id",
        " 1,2,3,pv,4": "bad user_id",
        "١,2,3,pv,4": "bad user_id",
        "1,2.0,3,pv,4": "bad item_id",
        "1,,3,pv,4": "bad item_id",
        "1,2,2147483648,pv,4": "bad category_id",
        "1,2,3,pv,4294967296": "bad ts",
        "1,2,3,pv,-1": "bad ts",
        "1,2,3,pv,4\n": "bad ts",
        '1,2,3,"p,v",4': "bad ts",
        "1;2;3;pv;4": "too few fields",
        "": "too few fields",
        None: "no text",
    }
    assert_decodes(spark, feeds.BEHAVIOR, feeds.BEHAVIOR.fields, cases)


def test_access_log_lines_require_valid_timestamp(spark):
    cases = {
        "a b - 01/01/1970:00:01:00 +0800 GET /x HTTP/1.1": (
            "a",
            "b",
            60,
            "GET",
            "/x",
            True,
        ),
        "a b - 01/01/1970:00:01:00 z GET /x.js": ("a", "b", 60, "GET", "/x.js", False),
        "a b - 01/01/1970:00:01:00 z GET /x.JS": ("a", "b", 60, "GET", "/x.JS", True),
        "a b - 01/01/1970:00:01:00 z GET ": ("a", "b", 60, "GET", "", True),
        "   09/03/2025:02:30:00   ": ("", "", 1741487400, "", "", False),
        "a b - 29/02/2000:00:00:00 z GET /": ("a", "b", 951782400, "GET", "/", True),
        "a b - 31/12/2105:23:59:59 z GET /": ("a", "b", 4291747199, "GET", "/", True),
        "a b - 29/02/2100:00:00:00 z GET /": "bad ts",
        "a b - 31/04/2025:00:00:00 z GET /": "bad ts",
        "a b - 01/13/2025:00:00:00 z GET /": "bad ts",
        "a b - 01/01/2106:00:00:00 z GET /": "bad ts",
        "a b - 31/12/1969:23:59:59 z GET /": "bad ts",
        "a b - 01/01/2025:24:00:00 z GET /": "bad ts",
        "a b - 1/1/2025:00:00:00 z GET /": "bad ts",
        "a  b - 01/01/2025:00:00:00 z GET /": "bad ts",
        "a b - 01/01/2025:00:00:00 z GET": "too few fields",
        None: "no text",
    }
    assert_decodes(spark, feeds.ACCESS, feeds.ACCESS.fields, cases)


def test_cdc_message_must_be_single_json_object_with_record_array(spark):
    valid_cases = {
        ' { "type" : "INSERT" , "data" : [ { "id" : "1", "city": "\\u4e0a \\"x\\"" } ] } ': (
            "INSERT",
            "1",
            '上 "x"',
        ),
        '{"data":[{}]}': (None, None, None),
        '{"data":[{"id":7,"city":12.50},{"id":8}],"type":true}': ("true", "7", "12.50"),
        '{"data":[{"id":1e2,"city":{"a":[1]}}]}': (None, "1e2", '{"a":[1]}'),
        '{"data":[{"id":"1","id":"2","City":"x"}],"type":"a","type":null}': (
            None,
            "2",
            None,
        ),
        '{"data":5,"data":[{"id":"3"}]}': (None, "3", None),
        '{"note":"data","data":[{"city":"\\"id\\":1.50,"}]}': (
            None,
            None,
            '"id":1.50,',
        ),
    }
    malformed_messages = [
        '{"data":[{"id":"1"}]',
        '{"data":[{"id":"1"}]} x',
        '{"data":[{"id":"1"}]}]',
        '{"data":[{"id":"1"}]},{"type":"a"}',
        '[{"data":[{"id":"1"}]}]',
        "{'data':[{'id':'1'}]}",
        '{"data":[{"id":NaN}]}',
        '{"data":[{"id":01.5}]}',
        '{"data":[{"id":"1"},5]}',
        '{"data":[{"id":"1"},null]}',
        '{"data":[{"id":"1"}],"data":5}',
        '{"data":{"id":"1"}}',
        '{"data":"[{}]"}',
        '{"data":[]}',
        '{"data":null}',
        "null",
        "",
    ]
    cases = (
        valid_cases
        | dict.fromkeys(malformed_messages, "unreadable message")
        | {None: "no text"}
    )
    assert_decodes(spark, feeds.USER, ["change_type", "id", "city"], cases)


def test_decoder_matches_stdlib_json_on_fuzzed_messages(spark):
    def decode_with_stdlib(text):
        try:
            message = json.loads(text, parse_int=str, parse_float=str)
        except ValueError:
            return "unreadable message"
        records = message.get("data") if isinstance(message, dict) else None
        if not (
            isinstance(records, list)
            and records
            and all(isinstance(record, dict) for record in records)
        ):
            return "unreadable message"
        return message.get("type"), records[0].get("id"), records[0].get("city")

    rng, cases = random.Random(0), {}
    for _ in range(20_000):
        text = '{"data":[{"id":-10.50,"city":"a\\"\\u00e9"},{"id":"2"}],"old":[{"data":null}],"type":"INSERT"}'
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice([*'{}[]",:\\ \t\n0e-./', ""])
                + text[pos + rng.choice([0, 1, 1, 9]) :]
            )
        cases[text] = decode_with_stdlib(text)
    assert_decodes(spark, feeds.USER, ["change_type", "id", "city"], cases)


def test_trade_field_types_are_strictly_validated(spark):
    def make_message(price="1", **fields):
        return make_cdc_message("INSERT", make_trade_record(1, price, **fields))

    def with_unquoted_price(number):
        return make_message("?").replace(json.dumps("?"), number)

    cases = {
        make_message("-0.5"): (Decimal("-0.50"), MIDNIGHT),
        make_message("+999999999999.99", p_id=None): (
            Decimal("999999999999.99"),
            MIDNIGHT,
        ),
        make_message(create_time="1970-01-01 00:00:00"): (1, -8 * 3600),
        with_unquoted_price("25000000.50"): (Decimal("25000000.50"), MIDNIGHT),
        with_unquoted_price("1.500"): "bad total_price",
        with_unquoted_price("1e2"): "bad total_price",
        make_message("1000000000000"): "bad total_price",
        make_message(".5"): "bad total_price",
        make_message(buy_count="2147483648"): "bad buy_count",
        make_message(user_id=None): "bad user_id",
        make_message(create_time="2025-03-10T12:00:00"): "bad create_time",
    }
    assert_decodes(spark, feeds.TRADE, ["total_price", "ts"], cases)


def test_records_in_message_are_validated_independently(spark):
    message = make_cdc_message(
        "UPDATE", make_trade_record(1, "x"), make_trade_record(2, "3")
    )
    rows = feeds.TRADE_RECORDS.decode(
        frame(spark, "seq bigint, text string", [(1, message)])
    ).collect()
    assert [(row.place, row.id, row.reason) for row in rows] == [
        (0, 1, "bad total_price"),
        (1, 2, None),
    ]
