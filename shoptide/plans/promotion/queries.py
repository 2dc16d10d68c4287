"""Promotion statistics queries over a folder of stored feeds."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.plans.promotion import analysis, jobs
from shoptide.session import new_scratch_locations
from shoptide.sources import stored


def market_channel_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count promotion events per channel, behaviour and one-day window (five-second slide)."""
    source = stored.source(folder, "market_events")
    return jobs.market_channel_job(
        spark, source, *new_scratch_locations(spark), finish=True
    )


def channel_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count devices per channel that convert from view to download to install within a day."""
    return analysis.compute_funnel(stored.records(spark, folder, "market_events"))
