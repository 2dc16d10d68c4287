"""Check the physical plan optimizations that keep queries efficient on large inputs."""

import re

from shoptide.operators.periods import Periods
from shoptide.plans.ads.analysis import filter_billable_clicks
from shoptide.plans.items.queries import item_view_counts
from shoptide.plans.pages.queries import page_view_counts
from shoptide.plans.sales.queries import gmv_running, top_products_by_gmv
from shoptide.sinks.tables import Layout, Table
from shoptide.sources import stored


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, crowded, capsys):
    plan = get_query_plan(item_view_counts(spark, str(crowded)), capsys)
    pushed_filters = re.search(r"PushedFilters: (.*)", plan).group(1)
    assert (
        "EqualTo(behavior,pv)" in pushed_filters and "IsNotNull(ts)" in pushed_filters
    )
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts:bigint>" in plan


def test_raw_text_is_parsed_once(spark, crowded, capsys):
    assert (
        get_query_plan(page_view_counts(spark, str(crowded)), capsys).count("split(")
        == 1
    )
    assert (
        get_query_plan(top_products_by_gmv(spark, str(crowded)), capsys).count(
            "from_json(StructField(list"
        )
        == 1
    )


def test_click_limit_is_applied_before_shuffle(spark, crowded, capsys):
    plan = get_query_plan(
        filter_billable_clicks(stored.records(spark, str(crowded), "ad_click_log")),
        capsys,
    )
    assert "row_number(), 100, Partial" in plan


def test_global_running_total_is_partitioned_by_slice(spark, crowded, capsys):
    assert "direct_shuffle_partition_id(_slice" in get_query_plan(
        gmv_running(spark, str(crowded)), capsys
    )


def test_time_range_filter_prunes_partitions_and_row_groups(spark, tmp_path, capsys):
    table = Table(spark, str(tmp_path), Layout("events", "ts bigint", time="ts"))
    table.write(spark.range(0, 300_000, 50_000).toDF("ts"), 0)
    plan = get_query_plan(table.read(during=Periods([(90_000, 110_000)])), capsys)
    assert (
        re.search(r"PartitionFilters: .*epoch_day#\w+ >= 1", plan)
        and "GreaterThanOrEqual(ts,90000)" in plan
    )
