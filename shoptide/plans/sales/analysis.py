"""Sales (gross merchandise value, GMV) analytics over decoded trade change records.

Prices are summed as exact decimals before being cast to double, so totals don't depend on
how the rows were partitioned.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptide.functions.times import HOUR, MILLIS, calendar_day, window_end
from shoptide.operators.frames import drop_null_rows
from shoptide.operators.ranking import first_per_group, top_n
from shoptide.operators.timeline import Timeline, running_total, with_high_watermark
from shoptide.plans.orders.analysis import PAY_TIMEOUT_SECONDS, classify_orders
from shoptide.session import truncate_lineage

LIVE_WINDOW_SECONDS = 10


def filter_inserts(changes: DataFrame) -> DataFrame:
    """Return the INSERT records, which represent new users or trades."""
    return changes.filter(F.col("change_type") == "INSERT")


def is_late_for_window(size: int) -> Column:
    """Return whether the watermark (``high_water``) had passed a trade's window end when the trade arrived."""
    return F.coalesce(
        F.col("high_water") * MILLIS > window_end("ts", size), F.lit(False)
    )


def running_sales(trades: DataFrame) -> DataFrame:
    """Compute cumulative sales after each new trade, in arrival order."""
    prices = truncate_lineage(
        filter_inserts(trades).select(
            "seq", F.col("id").alias("trade_id"), "total_price"
        )
    )
    totals = (
        Timeline(prices, [], ["seq"]).scan(gmv=running_total(F.col("total_price"))).rows
    )
    return totals.withColumns(
        {name: F.col(name).cast("double") for name in ("total_price", "gmv")}
    )


def restate_window_sales(
    trades: DataFrame, size: int = LIVE_WINDOW_SECONDS
) -> DataFrame:
    """Recompute sales per window including late trades, and report the late portion that the live metric missed."""
    watermarked = with_high_watermark(
        truncate_lineage(filter_inserts(trades).select("seq", "ts", "total_price"))
    )
    return watermarked.groupBy(window_end("ts", size)).agg(
        F.count("*").alias("trades"),
        _sum_amounts(F.col("total_price")).alias("gmv"),
        F.count_if(is_late_for_window(size)).alias("late_trades"),
        _sum_amounts(F.when(is_late_for_window(size), F.col("total_price"))).alias(
            "late_gmv"
        ),
    )


def aggregate_sales_by_city(trades: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate daily sales by each buyer's first registered city, using an empty string if it is unknown."""
    user_cities = first_per_group(
        drop_null_rows(filter_inserts(users), "id").select("id", "seq", "city"),
        ["id"],
        ["seq"],
    )
    buyers = _preaggregate_daily(
        trades, F.col("user_id").cast("string").alias("id")
    ).join(user_cities, "id", "left")
    return _roll_up_totals(
        buyers, [F.coalesce("city", F.lit("")).alias("city"), "day"], "buyers"
    )


def aggregate_sales_by_outcome(
    trades: DataFrame, orders: DataFrame, timeout_seconds: int = PAY_TIMEOUT_SECONDS
) -> DataFrame:
    """Aggregate daily booked sales by order outcome, using ``unknown`` for orders missing from the order feed."""
    orders_by_day = _preaggregate_daily(trades, F.col("order_id")).join(
        classify_orders(orders, timeout_seconds), "order_id", "left"
    )
    outcome = F.coalesce("result_msg", F.lit("unknown")).alias("outcome")
    return _roll_up_totals(orders_by_day, ["day", outcome], "n_orders")


def rank_products(trades: DataFrame, size: int = HOUR, n: int = 5) -> DataFrame:
    """Return the top ``n`` products by sales in each tumbling window."""
    products = drop_null_rows(filter_inserts(trades), "p_id").groupBy(
        window_end("ts", size), "p_id"
    )
    sales = products.agg(
        F.sum("buy_count").alias("units"), F.sum("total_price").alias("gmv")
    )
    ranked = top_n(sales, ["window_end"], [F.desc("gmv"), "p_id"], n)
    return ranked.select(
        "window_end", "row_num", "p_id", "units", F.col("gmv").cast("double")
    )


def audit_gmv_metric(records: DataFrame) -> DataFrame:
    """Reconcile the live GMV metric with true GMV per day, given all records of each message.

    The live metric reads only a message's first record and counts it again on redelivery. True GMV uses
    each trade's earliest record, regardless of its position in the message.
    """
    daily_trades = (
        filter_inserts(records)
        .groupBy("id", calendar_day("ts"))
        .agg(
            F.sum(F.when(F.col("place") == 0, F.col("total_price")).otherwise(0)).alias(
                "reported"
            ),
            F.min(F.struct("seq", "place", "total_price")).alias("first"),
        )
    )
    is_original = F.col("first") == F.min("first").over(Window.partitionBy("id"))
    daily_trades = daily_trades.withColumn(
        "original", F.when(is_original, F.col("first.total_price")).otherwise(0)
    )
    unread_amount = F.when(F.col("first.place") > 0, F.col("original")).otherwise(0)
    return daily_trades.groupBy("day").agg(
        _sum_amounts(F.col("reported")).alias("reported_gmv"),
        _sum_amounts(F.col("original")).alias("true_gmv"),
        _sum_amounts(F.col("reported") - F.col("original") + unread_amount).alias(
            "resent_gmv"
        ),
        _sum_amounts(unread_amount).alias("unread_gmv"),
    )


def _sum_amounts(amounts: Column) -> Column:
    return F.coalesce(F.sum(amounts), F.lit(0)).cast("double")


def _preaggregate_daily(trades: DataFrame, key: Column) -> DataFrame:
    """Pre-aggregate trades to one row per key and day, so hot keys don't skew the subsequent join."""
    grouped = filter_inserts(trades).groupBy(key, calendar_day("ts"))
    return grouped.agg(F.count("*").alias("trades"), F.sum("total_price").alias("gmv"))


def _roll_up_totals(
    daily_totals: DataFrame, group_cols: list[Column | str], count_alias: str
) -> DataFrame:
    aggregations = [
        F.sum("trades").alias("trades"),
        F.count("*").alias(count_alias),
        _sum_amounts(F.col("gmv")).alias("gmv"),
    ]
    return daily_totals.groupBy(*group_cols).agg(*aggregations)
