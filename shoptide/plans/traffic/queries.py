"""Traffic metric queries that run on a directory of stored feeds."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.plans.traffic import analysis, jobs, visits, warehouse
from shoptide.session import new_scratch_dir, new_scratch_locations
from shoptide.sources import stored


def page_views_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count site-wide page views per hour."""
    return jobs.page_views_job(
        spark, stored.source(folder, "behavior_log"), *new_scratch_locations(spark)
    )


def unique_visitors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact distinct visitor count per hour."""
    return jobs.unique_visitors_job(
        spark, stored.source(folder, "behavior_log"), *new_scratch_locations(spark)
    )


def unique_visitors_bitmap_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct visitors per hour using a fixed-size bitmap."""
    return jobs.bitmap_visitors_job(
        spark, stored.source(folder, "behavior_log"), *new_scratch_locations(spark)
    )


def unique_visitors_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute page views and approximate distinct visitors per hour, using memory independent of cardinality."""
    return jobs.estimated_visitors_job(
        spark, stored.source(folder, "behavior_log"), *new_scratch_locations(spark)
    )


def unique_visitors_running(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hour's running bitmap visitor count after each page view."""
    return analysis.count_running_visitors(
        stored.records(spark, folder, "behavior_log")
    )


def unique_visitors_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """Count page views and exact distinct visitors over a one-hour window that slides every five minutes."""
    return analysis.count_sliding_visitors(
        stored.records(spark, folder, "behavior_log")
    )


def bitmap_undercount_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the hourly visitor undercount caused by bitmap collisions."""
    return analysis.compute_bitmap_undercount(
        stored.records(spark, folder, "behavior_log")
    )


def visitor_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each user's events with a 30-minute inactivity gap and return per-session metrics."""
    return visits.sessions_job(
        spark, stored.source(folder, "behavior_log"), *new_scratch_locations(spark)
    )


def visitor_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Group visitors into cohorts by first page view date and count how many return on each later day."""
    return analysis.retention(stored.records(spark, folder, "behavior_log"))


def traffic_hourly_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the behaviour feed into the hourly traffic table in three batches and return the table."""
    behavior_source = stored.source(folder, "behavior_log")
    return warehouse.traffic_merge_job(
        spark, behavior_source, new_scratch_dir(spark), deliveries=3
    )


def visitor_summary_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up stored hourly summaries into estimated daily distinct visitors per category."""
    return warehouse.visitor_summary_job(
        spark, stored.source(folder, "behavior_log"), new_scratch_dir(spark)
    )
