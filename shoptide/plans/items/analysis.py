"""Item rankings over stored behaviour events. Windows default to one hour, sliding every five minutes."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptide.functions.times import HOUR, MILLIS, MINUTE, window_end
from shoptide.operators.changes import ADD, RETRACT
from shoptide.operators.ranking import (
    top_n_by_count,
    compute_ranking_history,
    format_ranking_reports,
    top_n,
)
from shoptide.operators.sliding import SlidingWindow
from shoptide.operators.timeline import with_high_watermark
from shoptide.plans.traffic.analysis import views
from shoptide.session import get_shuffle_partitions

HOT_ITEM_WINDOWS = SlidingWindow(HOUR, 5 * MINUTE)
TOP_N = 5

# One line of the ranking report. The Chinese labels after the rank mean "item id" and "popularity".
REPORT_LINE_FORMAT = "NO.%s:\t商品ID = %s\t热度 = %s\n"

# An item's count changes only when a slide's views enter or leave the window, so a running sum gives the intervals
# of window ends, [since, until), over which it is constant. Items sharing an interval keep their relative order in all
# its windows, so only the top N per interval can be ranked, and only those are exploded to one row per window.
_RANKING_SQL_TEMPLATE = """
    WITH slides AS (
        SELECT item_id, ts - pmod(ts, :slide) + :slide AS first_end, {views} AS views
        FROM IDENTIFIER(:view)
        WHERE {counted} AND item_id IS NOT NULL AND ts IS NOT NULL
        GROUP BY item_id, first_end
    ), stretches AS (
        SELECT item_id, since, lead(since) OVER in_order AS until, sum(gain) OVER in_order AS cnt
        FROM slides
        LATERAL VIEW stack(2, first_end, views, first_end + :size, -views) AS since, gain
        WINDOW in_order AS (PARTITION BY item_id ORDER BY since)
    ), contenders AS (
        SELECT *, row_number() OVER (PARTITION BY since, until ORDER BY cnt DESC, item_id) AS place
        FROM stretches
        WHERE cnt > 0 AND since < until
    ), ranked AS (
        SELECT *, row_number() OVER (PARTITION BY end_second ORDER BY cnt DESC, item_id) AS row_num
        FROM contenders
        LATERAL VIEW explode(sequence(since, until - :slide, :slide)) AS end_second
        WHERE place <= :top
    )
    SELECT item_id, end_second * 1000 AS window_end, cnt, row_num
    FROM ranked
    WHERE row_num <= :top
"""
# A single statement that filters, windows, counts and ranks a view of unaggregated behaviour rows.
RANKING_SQL = _RANKING_SQL_TEMPLATE.format(views="count(*)", counted="behavior = 'pv'")
# The same ranking over pre-aggregated rows with a `views` count, as stored by the streaming job.
PREAGGREGATED_RANKING_SQL = _RANKING_SQL_TEMPLATE.format(
    views="sum(views)", counted="views > 0"
)


def count_item_views(
    behavior: DataFrame, windows: SlidingWindow = HOT_ITEM_WINDOWS
) -> DataFrame:
    """Count views per item and window."""
    return windows.counts(views(behavior, "item_id"), ["item_id"])


def hot_items(
    behavior: DataFrame, windows: SlidingWindow = HOT_ITEM_WINDOWS, top: int = TOP_N
) -> DataFrame:
    """Return the most viewed items per window."""
    return top_n_by_count(count_item_views(behavior, windows), "item_id", top)


def rank_items_with_sql(
    spark: SparkSession,
    view_name: str,
    windows: SlidingWindow = HOT_ITEM_WINDOWS,
    top: int = TOP_N,
    statement: str = RANKING_SQL,
) -> DataFrame:
    """Compute the hot-item ranking by running an SQL statement on the named view or table."""
    return spark.sql(
        statement,
        args={
            "view": view_name,
            "size": windows.size,
            "slide": windows.slide,
            "top": top,
        },
    )


def reports(rankings: DataFrame) -> DataFrame:
    """Format each window's ranking as a text report."""
    return format_ranking_reports(rankings, "item_id", REPORT_LINE_FORMAT)


def rank_items_by_category(
    behavior: DataFrame, windows: SlidingWindow = HOT_ITEM_WINDOWS, top: int = TOP_N
) -> DataFrame:
    """Return the most viewed items per window and category, using the category recorded on each view event."""
    counts = windows.counts(
        views(behavior, "item_id", "category_id"), ["category_id", "item_id"]
    )
    return top_n_by_count(counts, "item_id", top, ["window_end", "category_id"])


def rank_items_by_visitors(
    behavior: DataFrame, windows: SlidingWindow = HOT_ITEM_WINDOWS, top: int = TOP_N
) -> DataFrame:
    """Rank items by distinct visitors per window, so repeat views from reloads and bots don't inflate the ranking."""
    spans = windows.distinct_spans(
        views(behavior, "user_id", "item_id"), ["item_id"], F.col("user_id"), "visitors"
    )
    totals = windows.totals(spans, ["item_id"], ["visitors", "cnt"])
    ranked = top_n(totals, ["window_end"], [F.desc("visitors"), "item_id"], top)
    return ranked.select("window_end", "row_num", "item_id", "visitors", "cnt")


def rank_trending_items(
    behavior: DataFrame, windows: SlidingWindow = HOT_ITEM_WINDOWS, top: int = TOP_N
) -> DataFrame:
    """Rank items by view growth relative to the window that ends where the current one starts."""
    # Count views as `cnt` for one window length and as `prev_cnt` for the next to avoid a self-join.
    current_span = F.struct("since", "until", "cnt", F.lit(0).alias("prev_cnt"))
    shifted_span = F.struct(
        F.col("until").alias("since"),
        (F.col("until") + windows.size).alias("until"),
        F.lit(0).alias("cnt"),
        F.col("cnt").alias("prev_cnt"),
    )
    spans = windows.spans(views(behavior, "item_id"), ["item_id"]).select(
        "item_id", F.inline(F.array(current_span, shifted_span))
    )
    growth = F.col("cnt") - F.col("prev_cnt")
    growing_items = windows.totals(spans, ["item_id"], ["cnt", "prev_cnt"]).filter(
        growth > 0
    )
    ranked = top_n(growing_items, ["window_end"], [growth.desc(), "item_id"], top)
    return ranked.select("window_end", "row_num", "item_id", "cnt", "prev_cnt")


def find_ranking_streaks(
    rankings: DataFrame, windows: SlidingWindow = HOT_ITEM_WINDOWS
) -> DataFrame:
    """Find the streaks of consecutive windows in which each item was ranked.

    Uses gaps and islands: an item has at most one entry per window, so within a streak its window end
    and row number advance together, and their difference identifies the streak.
    """
    row_number = (
        F.row_number()
        .over(Window.partitionBy("item_id").orderBy("window_end"))
        .cast("bigint")
    )
    streaks = rankings.withColumn(
        "run", F.col("window_end") - row_number * windows.slide * MILLIS
    )
    return (
        streaks.groupBy("item_id", "run")
        .agg(
            F.min("window_end").alias("first_window_end"),
            F.max("window_end").alias("last_window_end"),
            F.count("*").alias("n_windows"),
            F.min("row_num").alias("best_rank"),
            F.max("cnt").alias("peak_cnt"),
        )
        .drop("run")
    )


def build_ranking_changelog(
    behavior: DataFrame,
    windows: SlidingWindow = HOT_ITEM_WINDOWS,
    top: int = TOP_N,
    step_seconds: int = HOUR,
) -> DataFrame:
    """Return the ranking additions and retractions for each ``step_seconds`` advance of the high watermark."""
    watermarked = with_high_watermark(
        views(behavior, "item_id").select("seq", "item_id", "ts")
    )
    views_with_step = watermarked.withColumn(
        "step", F.floor(F.greatest("high_water", "ts") / step_seconds)
    )
    # There are few spans per item, so repartition by item before exploding them. Later steps reuse this shuffle.
    num_partitions = get_shuffle_partitions(behavior.sparkSession)
    spans = windows.spans(views_with_step, ["item_id", "step"]).repartition(
        num_partitions, "item_id"
    )
    count_deltas = (
        windows.windows(spans)
        .groupBy("item_id", "window_end", "step")
        .agg(F.sum("cnt").alias("cnt"))
    )
    changes = F.create_map(
        F.lit(RETRACT),
        F.array_except("before", "after"),
        F.lit(ADD),
        F.array_except("after", "before"),
    )
    history = compute_ranking_history(count_deltas, "item_id", top).select(
        "*", F.explode(changes).alias("op", "entries")
    )
    return history.select("step", "op", "window_end", F.inline("entries"))


def find_frequent_items(
    behavior: DataFrame, min_share: float = 0.01, window_size: int = HOUR
) -> DataFrame:
    """Find items with at least ``min_share`` of a tumbling window's views, using a fixed-size sketch per window.

    The sketch overestimates by less than a fifth of ``min_share``, so every qualifying item is returned
    and no item below half of ``min_share`` is.
    """
    sketch = F.call_function(
        "approx_top_k",
        "item_id",
        F.lit(math.ceil(2 / min_share)),
        F.lit(math.ceil(20 / min_share)),
    )
    views_by_window = views(behavior, "item_id").groupBy(window_end("ts", window_size))
    sketches = views_by_window.agg(
        F.count("*").alias("hour_views"), sketch.alias("found")
    )
    candidates = sketches.select(
        "*", F.inline("found").alias("item_id", "cnt_estimate")
    )
    frequent_items = candidates.filter(
        F.col("cnt_estimate") >= 0.75 * min_share * F.col("hour_views")
    )
    return frequent_items.select("window_end", "item_id", "hour_views", "cnt_estimate")
