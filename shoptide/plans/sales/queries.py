"""Sales and registration queries over a folder of stored feeds."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.plans.sales import analysis, history, jobs, replicas
from shoptide.session import new_scratch_locations
from shoptide.sources import stored
from shoptide.sources.feeds import TRADE_RECORDS


def business_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest published values for registrations per city, total sales, and ten-second sales."""
    sources = stored.source(folder, "user_changes"), stored.source(
        folder, "trade_changes"
    )
    return jobs.business_metrics_job(spark, *sources, *new_scratch_locations(spark))


def sales_window_publish_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish sales once per ten-second window, in window order, and return the topic's messages."""
    return jobs.sales_windows_job(
        spark,
        stored.source(folder, "trade_changes"),
        *new_scratch_locations(spark),
        finish=True
    )


def registrations_running_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Return the running registration count for each new user's city."""
    return jobs.registrations_job(
        spark, stored.source(folder, "user_changes"), *new_scratch_locations(spark)
    )


def gmv_running_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cumulative site-wide sales message published for each new trade."""
    return jobs.running_sales_job(
        spark, stored.source(folder, "trade_changes"), *new_scratch_locations(spark)
    )


def user_table_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the user table after applying all inserts, updates and deletes."""
    return replicas.user_table_job(
        spark, stored.source(folder, "user_changes"), *new_scratch_locations(spark)
    )


def user_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SCD type 2 user history, with each version's ``seq`` validity range."""
    return history.user_history_job(
        spark, stored.source(folder, "user_changes"), *new_scratch_locations(spark)
    )


def trade_table_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed trade table after applying all inserts, updates and deletes."""
    return replicas.trade_table_job(
        spark, stored.source(folder, "trade_changes"), *new_scratch_locations(spark)
    )


def net_gmv_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly sales by order status, adjusted for redelivered, repriced and deleted trades."""
    return replicas.net_sales_job(
        spark, stored.source(folder, "trade_changes"), *new_scratch_locations(spark)
    )


def gmv_running(spark: SparkSession, folder: str) -> DataFrame:
    """Return cumulative site-wide sales after each new trade."""
    return analysis.running_sales(stored.records(spark, folder, "trade_changes"))


def gmv_ten_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales per ten-second window including late trades, and the amount the live metric missed."""
    return analysis.restate_window_sales(stored.records(spark, folder, "trade_changes"))


def gmv_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily sales and buyer counts by the buyer's registration city."""
    trades = stored.records(spark, folder, "trade_changes")
    users = stored.records(spark, folder, "user_changes")
    return analysis.aggregate_sales_by_city(trades, users)


def gmv_by_order_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily booked sales by order outcome, such as paid, paid late or timed out."""
    trades = stored.records(spark, folder, "trade_changes")
    orders = stored.records(spark, folder, "order_log")
    return analysis.aggregate_sales_by_outcome(trades, orders)


def top_products_by_gmv(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five products by sales in each hour."""
    return analysis.rank_products(stored.records(spark, folder, "trade_changes"))


def gmv_metric_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the live sales metric's daily error from double-counted redeliveries and skipped batched records."""
    return analysis.audit_gmv_metric(
        stored.records(spark, folder, "trade_changes", TRADE_RECORDS)
    )
