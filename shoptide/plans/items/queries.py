"""Queries that run the item rankings on a directory of stored feeds."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.plans.items import analysis, forecast, jobs
from shoptide.session import new_scratch_locations
from shoptide.sources import stored


def hot_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw messages and rank the five most viewed items of the last hour, every five minutes."""
    return jobs.hot_items_job(
        spark,
        stored.source(data_dir, "behavior_messages"),
        *new_scratch_locations(spark)
    )


def hot_items_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the hot-item ranking from the SQL job's additions and retractions."""
    return jobs.hot_items_sql_job(
        spark, stored.source(data_dir, "behavior_log"), *new_scratch_locations(spark)
    )


def behavior_view_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hot items with one SQL statement over the union of stored behaviour events and topic messages."""
    sources = stored.source(data_dir, "behavior_log"), stored.source(
        data_dir, "behavior_messages"
    )
    return jobs.behavior_sql_job(spark, sources)


def item_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each item's views over the last hour, every five minutes."""
    return analysis.count_item_views(stored.records(spark, data_dir, "behavior_log"))


def hot_items_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the hot-item ranking as one text report per window."""
    return analysis.reports(
        analysis.hot_items(stored.records(spark, data_dir, "behavior_log"))
    )


def hot_items_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hot-item ranking changelog, with one set of changes per hour of high-watermark progress."""
    return analysis.build_ranking_changelog(
        stored.records(spark, data_dir, "behavior_log")
    )


def hot_items_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most viewed items per category over the last hour, every five minutes."""
    return analysis.rank_items_by_category(
        stored.records(spark, data_dir, "behavior_log")
    )


def hot_items_by_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five items with the most distinct visitors over the last hour, every five minutes."""
    return analysis.rank_items_by_visitors(
        stored.records(spark, data_dir, "behavior_log")
    )


def hot_item_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each item's streaks of consecutive windows in the hot-item ranking."""
    return analysis.find_ranking_streaks(
        analysis.hot_items(stored.records(spark, data_dir, "behavior_log"))
    )


def trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five items with the largest hour-over-hour view growth, every five minutes."""
    return analysis.rank_trending_items(stored.records(spark, data_dir, "behavior_log"))


def hot_items_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items with at least one percent of an hour's views, using a sketch instead of exact per-item counts."""
    return analysis.find_frequent_items(stored.records(spark, data_dir, "behavior_log"))


def item_views_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-hour views for the items viewed in the latest hour."""
    return forecast.forecast_views(stored.records(spark, data_dir, "behavior_log"))
