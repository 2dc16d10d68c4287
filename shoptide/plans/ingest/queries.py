"""Queries that run the ingest jobs on a directory of stored feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.plans.ingest import analysis, jobs
from shoptide.session import new_scratch_dir, new_scratch_locations
from shoptide.sources import stored

_RAW_TABLES = {
    "behavior": "behavior_messages",
    "access": "access_log",
    "user": "user_changes",
    "trade": "trade_changes",
    "ad_click": "csv_lines",
    "login": "csv_lines",
    "order": "csv_lines",
    "receipt": "csv_lines",
}
_EVENT_TIME_TABLES = (
    "behavior_log",
    "ad_click_log",
    "login_log",
    "order_log",
    "receipt_log",
)


def _ingest_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    df = jobs.ingest_job(
        spark,
        feed,
        stored.source(data_dir, _RAW_TABLES[feed]),
        *new_scratch_locations(spark)
    )
    return df.withColumn("ts", F.timestamp_seconds("ts")) if "ts" in df.columns else df


def behavior_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw behaviour lines into typed records, flagging malformed lines."""
    return _ingest_feed(spark, data_dir, "behavior")


def ad_click_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw ad click lines into typed records, flagging malformed lines."""
    return _ingest_feed(spark, data_dir, "ad_click")


def login_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw login lines into typed records, flagging malformed lines."""
    return _ingest_feed(spark, data_dir, "login")


def order_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw order lines into typed records, flagging malformed lines. Empty transaction ids are preserved."""
    return _ingest_feed(spark, data_dir, "order")


def receipt_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw receipt lines into typed records, flagging malformed lines."""
    return _ingest_feed(spark, data_dir, "receipt")


def access_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse access log lines into typed records, flagging page requests and malformed lines."""
    return _ingest_feed(spark, data_dir, "access")


def user_change_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the first record of each user change message. Malformed messages yield null fields."""
    return _ingest_feed(spark, data_dir, "user").drop("place")


def trade_change_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and cast the first record of each trade change message. Malformed messages yield null fields."""
    trades = (
        _ingest_feed(spark, data_dir, "trade")
        .drop("place")
        .withColumnRenamed("ts", "create_time")
    )
    return trades.withColumn("total_price", F.col("total_price").cast("double"))


def strict_feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first malformed record of each raw feed and the number of records preceding it."""
    sources = {
        feed: stored.source(data_dir, table) for feed, table in _RAW_TABLES.items()
    }
    return jobs.strict_validation_job(spark, sources, new_scratch_dir(spark))


def feed_disorder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lateness of out-of-order events in each typed feed."""
    return analysis.profile_event_lateness(
        {table: stored.records(spark, data_dir, table) for table in _EVENT_TIME_TABLES}
    )


def behavior_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the behaviour lines to the hot-item topic and return its messages."""
    return jobs.publish_job(
        spark, stored.source(data_dir, "behavior_messages"), new_scratch_dir(spark)
    )


def behavior_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered events in the behaviour stream."""
    return jobs.deduplicate_job(
        spark, stored.source(data_dir, "behavior_log"), *new_scratch_locations(spark)
    )
