"""Page statistics queries over a folder of stored feeds."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.plans.pages import analysis, jobs, lateness
from shoptide.session import new_scratch_locations
from shoptide.sources import stored


def hot_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three pages per five-minute window (five-second slide), with one minute of allowed lateness."""
    return jobs.hot_pages_job(
        spark, stored.source(folder, "access_log"), *new_scratch_locations(spark)
    )


def hot_pages_live_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return every ranking published to the live display, both at window end and after late updates."""
    return jobs.live_pages_job(
        spark,
        stored.source(folder, "access_log"),
        *new_scratch_locations(spark),
        finish=True
    )


def late_page_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the page requests that exceeded the allowed lateness for all of their ranking windows."""
    return jobs.late_requests_job(
        spark, stored.source(folder, "access_log"), *new_scratch_locations(spark)
    )


def page_view_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count requests per page and five-minute window (five-second slide), including late records."""
    return analysis.count_page_requests(stored.records(spark, folder, "access_log"))


def hot_pages_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hot-page ranking as one text report per window, including late records."""
    return analysis.reports(
        analysis.hot_pages(stored.records(spark, folder, "access_log"))
    )


def page_count_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Return the page counts corrected by late records during the one-minute grace period."""
    return lateness.find_count_corrections(stored.records(spark, folder, "access_log"))


def page_traffic_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's request count, distinct client count and peak five-minute window."""
    return analysis.find_traffic_peaks(stored.records(spark, folder, "access_log"))


def page_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Score pages with PageRank over visitors' page transitions."""
    return analysis.compute_page_importance(stored.records(spark, folder, "access_log"))
