"""Read the shop's feeds from a data directory containing one ``<table>.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.sources import feeds
from shoptide.sources.readers import Source, read_records

_TABLES = {
    "behavior_log": ("table", feeds.BEHAVIOR),
    "market_events": ("table", feeds.MARKET),
    "ad_click_log": ("table", feeds.AD_CLICK),
    "login_log": ("table", feeds.LOGIN),
    "order_log": ("table", feeds.ORDER),
    "receipt_log": ("table", feeds.RECEIPT),
    "behavior_messages": ("lines", feeds.BEHAVIOR),
    "access_log": ("lines", feeds.ACCESS),
    "user_changes": ("lines", feeds.USER),
    "trade_changes": ("lines", feeds.TRADE),
    "csv_lines": ("mixed", None),
}


def source(data_dir: str, table: str) -> Source:
    """Return the Source for a table in ``data_dir``, for use as a job input."""
    kind, _ = _TABLES[table]
    return Source(kind, f"{data_dir}/{table}.parquet")


def records(
    spark: SparkSession, data_dir: str, table: str, feed: feeds.Feed | None = None
) -> DataFrame:
    """Read the valid records of a table in ``data_dir``, parsed as ``feed`` or the table's default feed."""
    _, default_feed = _TABLES[table]
    return read_records(spark, feed or default_feed, source(data_dir, table))
