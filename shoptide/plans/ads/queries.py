"""Queries that run the ad click analyses on a folder of stored feeds."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.plans.ads import analysis, anomalies, jobs
from shoptide.session import new_scratch_dir, new_scratch_locations
from shoptide.sources import stored


def ad_clicks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count billable clicks per province in a one-hour window sliding every five seconds."""
    return jobs.ad_clicks_job(
        spark,
        stored.source(folder, "ad_click_log"),
        *new_scratch_locations(spark),
        finish=True
    )


def ad_blacklist_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Return one warning per user, ad and day with more than 100 clicks."""
    return jobs.ad_blacklist_job(
        spark, stored.source(folder, "ad_click_log"), *new_scratch_locations(spark)
    )


def ad_clicks_passed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the billable clicks: each user's first 100 per ad and day."""
    return jobs.billable_clicks_job(
        spark, stored.source(folder, "ad_click_log"), new_scratch_dir(spark)
    )


def ad_fraud_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Count billable clicks and clicks dropped by the daily limit, per ad and day."""
    return analysis.compute_fraud_impact(stored.records(spark, folder, "ad_click_log"))


def top_ads_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five ads by billable clicks per province and hour."""
    return analysis.rank_top_ads(
        analysis.filter_billable_clicks(stored.records(spark, folder, "ad_click_log"))
    )


def ad_click_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count purchases per ad, attributing each to the buyer's last billable click in the preceding hour."""
    billable_clicks = analysis.filter_billable_clicks(
        stored.records(spark, folder, "ad_click_log")
    )
    return analysis.attribute_purchases(
        billable_clicks, stored.records(spark, folder, "behavior_log")
    )


def click_fraud_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a click anomaly score for each user who stays within the daily limit."""
    return anomalies.compute_fraud_scores(stored.records(spark, folder, "ad_click_log"))
