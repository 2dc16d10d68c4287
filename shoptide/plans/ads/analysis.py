"""The daily click limit, and batch analyses of stored clicks that apply it.

Only the first clicks per user, ad and business day are billable, ordered by event time and then arrival. The day
comes from event time rather than processing time, so a backfill bills the same clicks as the streaming job.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.functions.times import HOUR, calendar_day, window_end
from shoptide.operators.frames import drop_null_rows
from shoptide.operators.joins import as_of_join
from shoptide.operators.ranking import top_n_by_count, top_n
from shoptide.session import truncate_lineage

DAILY_LIMIT = 100
REQUIRED_COLUMNS = ("user_id", "ad_id", "ts")
DAILY_LIMIT_KEYS = ("user_id", "ad_id", "day")

# Blacklist warning message, formatted with the limit.
WARNING_TEMPLATE = "Click ad over {} times today."


def prepare_clicks(clicks: DataFrame) -> DataFrame:
    """Drop clicks with a null in a required column and add the ``day`` in the shop's time zone."""
    return drop_null_rows(clicks, *REQUIRED_COLUMNS).withColumn(
        "day", calendar_day("ts")
    )


def first_clicks(clicks: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` clicks per user, ad and day, with their ``row_num``."""
    return top_n(prepare_clicks(clicks), DAILY_LIMIT_KEYS, ["ts", "seq"], n)


def filter_billable_clicks(clicks: DataFrame, limit: int = DAILY_LIMIT) -> DataFrame:
    """Return the clicks within the daily limit."""
    return first_clicks(clicks, limit).drop("row_num")


def count_daily_clicks(clicks: DataFrame) -> DataFrame:
    """Count ``clicks`` per user, ad and day."""
    return (
        prepare_clicks(clicks)
        .groupBy(*DAILY_LIMIT_KEYS)
        .agg(F.count("*").alias("clicks"))
    )


def compute_fraud_impact(clicks: DataFrame, limit: int = DAILY_LIMIT) -> DataFrame:
    """Count total, billable and dropped clicks, and total and blacklisted users, per ad and day."""
    billable_count = F.least("clicks", F.lit(limit))
    return (
        count_daily_clicks(clicks)
        .groupBy("ad_id", "day")
        .agg(
            F.sum("clicks").alias("n_clicks"),
            F.sum(billable_count).alias("passed"),
            F.sum(F.col("clicks") - billable_count).alias("dropped"),
            F.count("*").alias("n_users"),
            F.count_if(F.col("clicks") > limit).alias("blacklisted_users"),
        )
    )


def rank_top_ads(
    billable_clicks: DataFrame, window_size: int = HOUR, n: int = 5
) -> DataFrame:
    """Return the ``n`` most clicked ads per tumbling window and province."""
    grouped = drop_null_rows(billable_clicks, "province").groupBy(
        window_end("ts", window_size), "province", "ad_id"
    )
    return top_n_by_count(
        grouped.agg(F.count("*").alias("cnt")), "ad_id", n, ["window_end", "province"]
    )


def attribute_purchases(
    billable_clicks: DataFrame, behavior: DataFrame, lookback: int = HOUR
) -> DataFrame:
    """Count clicks and purchases per ad, using last-click attribution over less than ``lookback`` seconds."""
    billable_clicks = truncate_lineage(
        billable_clicks.select("seq", "user_id", "ad_id", "ts")
    )
    purchases = (
        drop_null_rows(behavior, "user_id", "ts")
        .filter(F.col("behavior") == "buy")
        .select("seq", "user_id", "ts")
    )
    # Offset by one second so that the join finds the last click at or before the purchase.
    joined = as_of_join(
        purchases, billable_clicks, ["user_id"], offset=1, values=["ad_id"]
    )
    attributed = joined.filter(F.col("ts") - F.col("before.ts") < lookback).groupBy(
        "before.ad_id"
    )
    conversions = attributed.agg(
        F.count("*").alias("purchases"), F.count_distinct("user_id").alias("buyers")
    )
    return (
        billable_clicks.groupBy("ad_id")
        .agg(F.count("*").alias("passed"))
        .join(conversions, "ad_id", "left")
        .fillna(0)
    )
