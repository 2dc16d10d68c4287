"""Streaming jobs that count page views and visitors per hour.

Counts are tracked in the state store and upserted into ``counts`` by window end as they change. All
late rows are counted unless ``max_lateness`` is set, which also lets Spark evict state for old windows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions.bitmaps import BITMAP_BITS, bitmap_position
from shoptide.functions.times import HOUR, MILLIS
from shoptide.plans.traffic.analysis import views, build_visitor_sketch
from shoptide.sinks.tables import Layout
from shoptide.sources.feeds import BEHAVIOR
from shoptide.sources.readers import Source
from shoptide.streaming.job import FeedInput, Job
from shoptide.streaming.state import add_to_totals
from shoptide.streaming.windows import deduplicate_keys, assign_windows, with_window_end

PAGE_VIEWS = Layout("counts", "window_end bigint, cnt bigint", key=("window_end",))
VISITORS = Layout("counts", "window_end bigint, uv bigint", key=("window_end",))
VISITOR_ESTIMATES = Layout(
    "counts", "window_end bigint, pv bigint, uv_estimate bigint", key=("window_end",)
)
SEGMENT_COUNTS = Layout(
    "segments",
    "window_end bigint, segment bigint, uv bigint",
    key=("window_end", "segment"),
    time="window_end",
    per_second=MILLIS,
)


def page_views_job(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    *,
    size: int = HOUR,
    max_lateness: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count site-wide page views per hour from the behaviour feed.

    Partial aggregation before the shuffle prevents the current hour from becoming a hot key.
    """
    with Job(spark, "page_views", output, checkpoint, every, size=size) as job:
        counts = job.table(PAGE_VIEWS)
        views_by_window = _read_windowed_views(job, source, size, max_lateness).groupBy(
            "window"
        )
        job.each_update(
            with_window_end(views_by_window.agg(F.count("*").alias("cnt"))),
            counts.upsert,
        )
    return counts.read()


def unique_visitors_job(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    *,
    size: int = HOUR,
    max_lateness: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Compute the exact distinct visitor count per hour from the behaviour feed.

    The state has one entry per hour and user, partitioned across all tasks, rather than one set per hour.
    """
    with Job(spark, "unique_visitors", output, checkpoint, every, size=size) as job:
        counts = job.table(VISITORS)

        def update_counts(new_visitors: DataFrame, batch_id: int) -> None:
            add_to_totals(
                counts,
                new_visitors.groupBy("window_end").agg(F.count("*").alias("uv")),
                ["uv"],
                batch_id,
            )

        page_views = _read_windowed_views(job, source, size, max_lateness, "user_id")
        job.each_update(
            with_window_end(deduplicate_keys(page_views, ["window", "user_id"])),
            update_counts,
        )
    return counts.read()


def bitmap_visitors_job(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    *,
    size: int = HOUR,
    bits: int = BITMAP_BITS,
    max_lateness: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count visitors per hour using a fixed-size bitmap instead of storing user ids.

    Users whose ids hash to the same bit are counted once. The state holds each bitmap as 4 KB segments and
    stores only those with at least one bit set.
    """
    with Job(
        spark, "bitmap_visitors", output, checkpoint, every, size=size, bits=bits
    ) as job:
        counts = job.table(VISITORS)
        segments = job.state(SEGMENT_COUNTS)

        def update_counts(updated_segments: DataFrame, batch_id: int) -> None:
            segments.upsert(updated_segments, batch_id)
            retractions = segments.around(
                updated_segments, batch_id, SEGMENT_COUNTS.key
            ).withColumn("uv", -F.col("uv"))
            add_to_totals(
                counts,
                updated_segments.unionByName(retractions).drop("segment"),
                ["uv"],
                batch_id,
            )

        # Spark's bitmap functions expect 1-based bit numbers.
        page_views = _read_windowed_views(job, source, size, max_lateness, "user_id")
        hashed_views = page_views.withColumn(
            "bit", bitmap_position(F.col("user_id"), bits) + 1
        )
        set_bit_count = F.bitmap_count(
            F.bitmap_construct_agg(F.bitmap_bit_position("bit"))
        )
        bitmaps = hashed_views.groupBy(
            F.bitmap_bucket_number("bit").alias("segment"), "window"
        ).agg(set_bit_count.alias("uv"))
        job.each_update(with_window_end(bitmaps), update_counts)
    return counts.read()


def estimated_visitors_job(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    *,
    size: int = HOUR,
    max_lateness: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count page views and estimate distinct visitors per hour, using one bounded-size HLL sketch for each hour."""
    with Job(spark, "estimated_visitors", output, checkpoint, every, size=size) as job:
        counts = job.table(VISITOR_ESTIMATES)
        views_by_window = _read_windowed_views(
            job, source, size, max_lateness, "user_id"
        ).groupBy("window")
        estimates = views_by_window.agg(
            F.count("*").alias("pv"),
            F.hll_sketch_estimate(build_visitor_sketch()).alias("uv_estimate"),
        )
        job.each_update(with_window_end(estimates), counts.upsert)
    return counts.read()


def _read_windowed_views(
    job: Job,
    source: Source | str,
    size: int,
    max_lateness: int | None,
    *required_cols: str,
) -> DataFrame:
    (behavior,) = job.streams(
        FeedInput(BEHAVIOR, source, [*required_cols, "behavior", "ts"])
    )
    return assign_windows(views(behavior), size, max_lateness=max_lateness)
