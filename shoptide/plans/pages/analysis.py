"""Page statistics over parsed access logs. Windows default to five minutes, sliding every five seconds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.functions.times import MILLIS, MINUTE
from shoptide.operators.graphs import page_rank
from shoptide.operators.ranking import (
    first_per_group,
    top_n_by_count,
    format_ranking_reports,
)
from shoptide.operators.sliding import SlidingWindow
from shoptide.operators.timeline import Timeline, previous_non_null
from shoptide.session import truncate_lineage

HOT_PAGE_WINDOWS = SlidingWindow(5 * MINUTE, 5)
TOP_N = 3

# One line of the ranking report: the rank, then the Chinese labels for "page URL" and "popularity".
REPORT_LINE_FORMAT = "NO%s: \t页面URL = %s\t热门度 = %s\n"


def count_page_requests(
    logs: DataFrame, windows: SlidingWindow = HOT_PAGE_WINDOWS
) -> DataFrame:
    """Count requests per page and window, including all late records."""
    return windows.counts(logs.filter("is_page"), ["url"])


def hot_pages(
    logs: DataFrame, windows: SlidingWindow = HOT_PAGE_WINDOWS, top_n: int = TOP_N
) -> DataFrame:
    """Return the ``top_n`` most requested pages per window."""
    return rank_pages(windows.spans(logs.filter("is_page"), ["url"]), windows, top_n)


def rank_pages(spans: DataFrame, windows: SlidingWindow, top_n: int) -> DataFrame:
    """Return the ``top_n`` most requested pages per window, given request counts as window spans."""
    return top_n_by_count(
        windows.totals(windows.contenders(spans, "url", top_n), ["url"]), "url", top_n
    )


def reports(rankings: DataFrame) -> DataFrame:
    """Format each window's ranking as a text report."""
    return format_ranking_reports(rankings, "url", REPORT_LINE_FORMAT)


def find_traffic_peaks(
    logs: DataFrame, windows: SlidingWindow = HOT_PAGE_WINDOWS
) -> DataFrame:
    """Return each page's request count, distinct client count and peak window (the earliest on ties)."""
    requests = truncate_lineage(logs.filter("is_page").select("url", "ip", "ts"))
    totals = requests.groupBy("url").agg(
        F.count("*").alias("requests"), F.count_distinct("ip").alias("clients")
    )
    peaks = first_per_group(
        windows.stretches(windows.spans(requests, ["url"]), ["url"]),
        ["url"],
        [F.desc("cnt"), "since"],
    )
    peak_end = (F.col("since") * MILLIS).alias("peak_window_end")
    return totals.join(
        peaks.select("url", F.col("cnt").alias("peak_cnt"), peak_end), "url"
    )


def count_page_transitions(
    requests: DataFrame, max_gap: int = 30 * MINUTE
) -> DataFrame:
    """Count direct client transitions from ``url`` to a different ``next_url`` in under ``max_gap`` seconds."""
    visits = (
        Timeline(requests, ["ip"], ["ts", "seq"])
        .scan(before=previous_non_null(F.struct("url", "ts")))
        .rows
    )
    transitions = visits.filter(
        (F.col("before.url") != F.col("url"))
        & (F.col("ts") - F.col("before.ts") < max_gap)
    )
    return transitions.groupBy(
        F.col("before.url").alias("url"), F.col("url").alias("next_url")
    ).count()


def compute_page_importance(
    logs: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each page's request count and its PageRank ``score`` over the page transition graph."""
    requests = truncate_lineage(logs.filter("is_page").select("seq", "ip", "url", "ts"))
    pages = truncate_lineage(
        requests.groupBy(F.col("url").alias("node")).agg(F.count("*").alias("requests"))
    )
    scored = page_rank(
        pages,
        count_page_transitions(requests).toDF("node", "target", "weight"),
        iterations,
        damping,
    )
    return scored.withColumnRenamed("node", "url")
