"""Conversion funnel from app view to install."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.functions.times import DAY
from shoptide.operators.patterns import match_stages


def compute_funnel(events: DataFrame, conversion_window: int = DAY) -> DataFrame:
    """Count devices per channel that view, download, then install less than ``conversion_window`` after first view."""
    device_keys = ["user_id", "channel"]
    funnel_events = events.select(
        *device_keys, "behavior", F.timestamp_millis("ts_ms").alias("time")
    ).distinct()
    attempts = match_stages(
        funnel_events,
        device_keys,
        "behavior",
        ["view", "download", "install"],
        conversion_window,
        time="time",
        ties=[],
    )
    first_attempts = attempts.groupBy(*device_keys).agg(
        F.min_by("steps_matched", "time").alias("steps")
    )
    counts = first_attempts.groupBy("channel").agg(
        F.count("*").alias("viewers"),
        F.count_if(F.col("steps") >= 2).alias("downloaders"),
        F.count_if(F.col("steps") >= 3).alias("installers"),
    )
    return counts.withColumn("install_rate", F.col("installers") / F.col("viewers"))
