"""Page view and visitor analytics over stored behaviour events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptide.functions.bitmaps import BITMAP_BITS, bitmap_position
from shoptide.functions.times import HOUR, MILLIS, MINUTE, calendar_day, window_end
from shoptide.operators.frames import drop_null_rows
from shoptide.operators.sliding import SlidingWindow
from shoptide.operators.timeline import Timeline, running_total

# Each HyperLogLog (HLL) sketch has 2**14 registers: about 8 KB, with a standard error of 0.8%.
SKETCH_PRECISION = 14


def views(behavior: DataFrame, *required_cols: str) -> DataFrame:
    """Return the page view events with non-null ``ts`` and ``required_cols``."""
    return drop_null_rows(behavior, "ts", *required_cols).filter(
        F.col("behavior") == "pv"
    )


def build_visitor_sketch() -> Column:
    """Build a mergeable, bounded-size HLL sketch aggregate for estimating distinct users."""
    return F.hll_sketch_agg("user_id", SKETCH_PRECISION)


def count_sliding_visitors(
    behavior: DataFrame, windows: SlidingWindow = SlidingWindow(HOUR, 5 * MINUTE)
) -> DataFrame:
    """Count page views (``pv``) and exact distinct visitors (``uv``) per sliding window."""
    spans = windows.distinct_spans(
        views(behavior), [], F.col("user_id"), "uv", pv=F.count("*")
    )
    return windows.totals(spans, [], ["pv", "uv"]).select("window_end", "pv", "uv")


def count_running_visitors(
    behavior: DataFrame, size: int = HOUR, bits: int = BITMAP_BITS
) -> DataFrame:
    """Return the running visitor count after each page view, as the number of bits set in its window's bitmap."""
    page_views = views(behavior, "user_id").select(
        "seq", window_end("ts", size), "user_id"
    )
    first_view_per_user = page_views.groupBy("window_end", "user_id").agg(
        F.min("seq").alias("seq")
    )
    first_view_per_bit = first_view_per_user.groupBy(
        "window_end", bitmap_position(F.col("user_id"), bits)
    ).agg(F.min("seq").alias("seq"))
    # Union in a marker row that sorts just before the view that first sets each bit. Bot traffic would skew a join.
    merged = (
        page_views.withColumn("is_view", F.lit(1))
        .drop("user_id")
        .unionByName(
            first_view_per_bit.select("seq", "window_end", F.lit(0).alias("is_view"))
        )
    )
    running_counts = (
        Timeline(merged, ["window_end"], ["seq", "is_view"])
        .scan(uv=running_total(1 - F.col("is_view")))
        .rows
    )
    return running_counts.filter(F.col("is_view") == 1).drop("is_view")


def compute_bitmap_undercount(
    behavior: DataFrame, size: int = HOUR, bits: int = BITMAP_BITS
) -> DataFrame:
    """Count the visitors per window that the bitmap misses because of user id hash collisions."""
    visitors = (
        views(behavior, "user_id").select(window_end("ts", size), "user_id").distinct()
    )
    positions = visitors.groupBy(
        "window_end", bitmap_position(F.col("user_id"), bits).alias("position")
    ).count()
    counts = positions.groupBy("window_end").agg(
        F.sum("count").alias("exact_uv"), F.count("*").alias("bitmap_uv")
    )
    return counts.withColumn("missed", F.col("exact_uv") - F.col("bitmap_uv"))


def retention(behavior: DataFrame) -> DataFrame:
    """Compute visitor retention by cohort (day of first page view, in shop local time) and ``days_later``."""
    user_days = (
        views(behavior, "user_id").select("user_id", calendar_day("ts")).distinct()
    )
    user_days = user_days.withColumn(
        "cohort_day", F.min("day").over(Window.partitionBy("user_id"))
    )
    cohort_activity = user_days.groupBy(
        "cohort_day", F.datediff("day", "cohort_day").alias("days_later")
    )
    cohort_activity = cohort_activity.agg(F.count("*").alias("visitors"))
    cohort_size = F.max("visitors").over(Window.partitionBy("cohort_day"))
    retention_rate = (F.col("visitors") / cohort_size).alias("retention")
    return cohort_activity.select(
        "cohort_day",
        "days_later",
        cohort_size.alias("cohort_size"),
        "visitors",
        retention_rate,
    )


def build_hourly_summaries(behavior: DataFrame) -> DataFrame:
    """Compute the page view count and an HLL visitor sketch per category and hour."""
    grouped = views(behavior, "user_id", "category_id").groupBy(
        "category_id", window_end("ts", HOUR)
    )
    return grouped.agg(
        F.count("*").alias("pv"), build_visitor_sketch().alias("visitors")
    )


def estimate_daily_visitors(summaries: DataFrame) -> DataFrame:
    """Roll up ``build_hourly_summaries`` into views and estimated distinct visitors per category and shop-local day."""
    grouped = summaries.groupBy(
        "category_id", calendar_day(F.col("window_end") / MILLIS - HOUR)
    )
    return grouped.agg(
        F.count("*").alias("n_hours"),
        F.sum("pv").alias("pv"),
        F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("uv_estimate"),
    )
