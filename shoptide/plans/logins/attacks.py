"""Detection of attacks that are only visible across multiple accounts or feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.functions.times import MINUTE
from shoptide.operators.frames import drop_null_rows, union_all
from shoptide.operators.graphs import find_connected_components
from shoptide.operators.skew import salted_lookup_join
from shoptide.operators.sliding import SlidingWindow
from shoptide.plans.ads.analysis import DAILY_LIMIT, count_daily_clicks
from shoptide.plans.logins.analysis import (
    FAIL_CONDITION,
    RAPID_FAIL_SECONDS,
    REQUIRED_COLUMNS,
    SUCCESS_CONDITION,
    find_rapid_fails,
)
from shoptide.plans.sales.analysis import filter_inserts
from shoptide.session import truncate_lineage


def detect_password_spraying(
    logins: DataFrame,
    windows: SlidingWindow = SlidingWindow(5 * MINUTE, MINUTE),
    min_users: int = 10,
) -> DataFrame:
    """Return each IP address and window with failed logins on at least ``min_users`` distinct accounts."""
    is_fail = F.expr(FAIL_CONDITION)
    is_success = F.expr(SUCCESS_CONDITION)
    spans = windows.distinct_spans(
        drop_null_rows(logins, *REQUIRED_COLUMNS, "ip").filter(is_fail | is_success),
        ["ip"],
        F.when(is_fail, F.col("user_id")),
        "failed_users",
        fails=F.count_if(is_fail),
        successes=F.count_if(is_success),
    )
    metric_cols = ["failed_users", "fails", "successes"]
    flagged_windows = windows.totals(spans, ["ip"], metric_cols).filter(
        F.col("failed_users") >= min_users
    )
    return flagged_windows.select("ip", "window_end", *metric_cols)


def find_attack_rings(logins: DataFrame, within: int = RAPID_FAIL_SECONDS) -> DataFrame:
    """Group users into rings: connected components of users and IPs linked by rapid failures, keyed by minimum user ID."""
    user_ips = find_rapid_fails(logins, within).select(
        "user_id", F.explode(F.array("before.ip", "ip")).alias("ip")
    )
    edges = truncate_lineage(drop_null_rows(user_ips, "ip").distinct())

    # Represent each IP by its minimum user ID, which gives a user-only graph with no more edges than the user-IP graph.
    edges = truncate_lineage(
        salted_lookup_join(
            edges, edges.groupBy("ip").agg(F.min("user_id").alias("anchor")), ["ip"]
        )
    )
    components = find_connected_components(
        edges.select("user_id", "anchor").toDF("node", "other")
    ).toDF("user_id", "root")

    users = edges.groupBy("user_id").agg(
        F.count_if(F.col("user_id") == F.col("anchor")).alias("own_ips")
    )
    ring_members = truncate_lineage(
        users.join(components, "user_id", "left").withColumn(
            "ring_id", F.coalesce("root", "user_id")
        )
    )
    ring_sizes = ring_members.groupBy("ring_id").agg(
        F.count("*").alias("ring_users"), F.sum("own_ips").alias("ring_ips")
    )
    return salted_lookup_join(ring_members, ring_sizes, ["ring_id"]).select(
        "user_id", "ring_id", "ring_users", "ring_ips"
    )


def find_risky_users(
    clicks: DataFrame, logins: DataFrame, trades: DataFrame, limit: int = DAILY_LIMIT
) -> DataFrame:
    """Return users with a click-fraud or login warning, along with their warning counts, trade count and GMV."""
    signal_dfs = [
        count_daily_clicks(clicks)
        .filter(F.col("clicks") > limit)
        .select("user_id", F.lit(1).alias("ad_warning")),
        find_rapid_fails(logins).select("user_id", F.lit(1).alias("login_warning")),
        filter_inserts(trades).select("user_id", "total_price"),
    ]
    totals = (
        union_all(signal_dfs)
        .groupBy("user_id")
        .agg(
            F.count("ad_warning").alias("ad_warnings"),
            F.count("login_warning").alias("login_warnings"),
            F.count("total_price").alias("trades"),
            F.coalesce(F.sum("total_price"), F.lit(0)).cast("double").alias("gmv"),
        )
    )
    return totals.filter(F.col("ad_warnings") + F.col("login_warnings") > 0)
