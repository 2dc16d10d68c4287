from datetime import date

from pyspark.sql import functions as F

from shoptide.functions.bitmaps import bitmap_position
from shoptide.functions.metrics import metric_text
from shoptide.functions.times import calendar_day, format_utc_timestamp, window_end
from tests.made_up import BITMAP_COLLISION_IDS, MIDNIGHT
from tests.support import frame


def evaluate(spark, data_type, values, expression):
    return [
        row[0]
        for row in frame(spark, f"x {data_type}", zip(values))
        .select(expression)
        .collect()
    ]


def test_bitmap_position_matches_reference_hash(spark):
    def hash_user_id(user_id):
        result = 0
        for char in str(user_id):
            result = (12 * result + ord(char)) % 2**29
        return result

    ids = [1, 10, *BITMAP_COLLISION_IDS, 0, -1, 3_000_000_070, 2**63 - 1, -(2**63)]
    actual = evaluate(spark, "bigint", ids, bitmap_position(F.col("x")))
    assert actual == [hash_user_id(user_id) for user_id in ids]
    assert actual[:2] == [49, 636] and actual[2] == actual[3]


def test_window_end_is_exclusive(spark):
    assert evaluate(spark, "bigint", [-11, -10, 0, 9, 10], window_end("x", 10)) == [
        -10_000,
        0,
        10_000,
        10_000,
        20_000,
    ]


def test_calendar_day_uses_shop_time_zone(spark):
    days = evaluate(spark, "bigint", [MIDNIGHT - 1, MIDNIGHT], calendar_day("x"))
    assert days == [date(2025, 3, 10), date(2025, 3, 11)]


def test_window_boundaries_are_formatted_in_utc(spark):
    actual = evaluate(
        spark,
        "bigint",
        [-5000, 1_741_487_400_000, 2**32 * 1000],
        format_utc_timestamp("x"),
    )
    assert actual == [
        "1969-12-31 23:59:55.0",
        "2025-03-09 02:30:00.0",
        "2106-02-07 06:28:16.0",
    ]


def test_metric_text_avoids_scientific_notation(spark):
    values = ["0", "20000000", "-12.50", "0.07"]
    actual = evaluate(
        spark, "string", values, metric_text(F.lit("m"), F.lit(""), F.col("x"))
    )
    assert actual == ["(m,,0.0)", "(m,,20000000.0)", "(m,,-12.5)", "(m,,0.07)"]
