"""Check sketch error bounds on inputs large enough to fill the sketches to capacity."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from shoptide.plans.items.queries import hot_items_approx
from shoptide.plans.orders.queries import pay_latency_quantiles
from shoptide.plans.traffic.jobs import estimated_visitors_job
from shoptide.plans.traffic.warehouse import visitor_summary_job
from shoptide.sinks.tables import Table
from shoptide.sources import feeds
from tests.made_up import MIDNIGHT, write_tables
from tests.support import make_arrow_table, append_file_atomically, rows_of, run_sql

HOUR_END = "(ts // 3600 + 1) * 3600000"
PAGE_VIEWS_SQL = "FROM behavior_log WHERE behavior = 'pv' AND ts IS NOT NULL"


@pytest.fixture(scope="module")
def behavior() -> pa.Table:
    rng, size = np.random.default_rng(0), 400_000
    columns = {
        "user_id": rng.integers(-(10**5), 10**5, size) * 10**9,
        "item_id": np.where(
            rng.random(size) < 0.4,
            rng.geometric(0.07, size),
            rng.integers(100, 10**6, size),
        ),
        "category_id": rng.geometric(0.8, size).astype("int32"),
        "behavior": rng.choice(["pv", "buy"], size, p=[0.9, 0.1]),
        "ts": (MIDNIGHT + rng.laplace(0, 2500, size)).astype("int64"),
    }
    with_nulls = {
        name: pa.array(values, mask=rng.random(size) < 0.01)
        for name, values in columns.items()
    }
    return pa.table({"seq": np.arange(size), **with_nulls})


@pytest.fixture(scope="module")
def folder(behavior, tmp_path_factory):
    return write_tables({"behavior_log": behavior}, tmp_path_factory.mktemp("busy"))


def assert_visitors_close(result_df, expected):
    actual, expected = rows_of(result_df), rows_of(expected)
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], rel=0.05, abs=2
    )
    assert (
        min(row[-1] for row in actual) >= 1
        and max(row[-1] for row in expected) > 50_000
    )


def test_streaming_visitor_estimates_survive_restart(spark, behavior, folder, tmp_path):
    for batch in (behavior[:150_000], behavior[150_000:]):
        result_df = estimated_visitors_job(
            spark,
            append_file_atomically(tmp_path / "in", batch),
            tmp_path / "out",
            tmp_path / "state",
        )
    sql = f"SELECT {HOUR_END}, count(*), count(DISTINCT user_id) {PAGE_VIEWS_SQL} AND user_id IS NOT NULL GROUP BY 1"
    assert_visitors_close(result_df, run_sql(folder, sql))


def test_daily_visitors_roll_up_from_compact_hourly_sketches(spark, folder, tmp_path):
    for _ in range(2):
        result_df = visitor_summary_job(
            spark, str(folder / "behavior_log.parquet"), str(tmp_path)
        )
    sql = f"""
        SELECT category_id, DATE '1970-01-01' + ((ts + 28800) // 86400)::INT, count(DISTINCT ts // 3600), count(*),
               count(DISTINCT user_id)
        {PAGE_VIEWS_SQL} AND user_id IS NOT NULL AND category_id IS NOT NULL GROUP BY 1, 2
    """
    assert_visitors_close(result_df, run_sql(folder, sql))
    assert (
        max(
            len(row.visitors)
            for row in Table.open(spark, tmp_path / "summaries").read().collect()
        )
        < 20_000
    )


def test_frequent_items_are_within_error_bounds(spark, folder):
    sql = f"SELECT {HOUR_END}, item_id, count(*) {PAGE_VIEWS_SQL} AND item_id IS NOT NULL GROUP BY 1, 2"
    counts, totals = {}, Counter()
    for hour, item, count in rows_of(run_sql(folder, sql)):
        counts[hour, item] = count
        totals[hour] += count

    actual = {
        (hour, item): rest
        for hour, item, *rest in rows_of(hot_items_approx(spark, str(folder)))
    }
    assert actual.keys() >= {
        (hour, item)
        for (hour, item), count in counts.items()
        if count >= 0.01 * totals[hour]
    }
    for (hour, item), (total_views, estimate) in actual.items():
        assert total_views == totals[hour]
        assert (
            counts[hour, item]
            >= 0.005 * total_views
            >= abs(estimate - counts[hour, item])
        )


def test_pay_latency_quantiles_are_within_rank_error(spark, tmp_path):
    rng, events, delays = (
        np.random.default_rng(1),
        [(-1, "create", "", 5), (None, "pay", "", 5)],
        defaultdict(list),
    )
    for order in range(70_000):
        create_ts, delay = (
            MIDNIGHT + int(rng.exponential(1500)),
            int(rng.lognormal(5, 1)) - 20,
        )
        delays[(create_ts // 3600 + 1) * 3_600_000].append(delay)
        events += [
            (order, "create", "", create_ts),
            *[(order, "pay", "t", create_ts + delay + lag) for lag in (0, 999)],
        ]
    write_tables(
        {
            "order_log": make_arrow_table(
                feeds.ORDER.schema, [(n, *e) for n, e in enumerate(events)]
            )
        },
        tmp_path,
    )

    actual = rows_of(pay_latency_quantiles(spark, str(tmp_path)))
    assert [row[:2] for row in actual] == sorted(
        (hour, len(values)) for hour, values in delays.items()
    )
    for hour, _, *percentiles in actual:
        values = np.array(delays[hour])
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            assert (
                value in values
                and np.mean(values < value) - 0.005
                <= quantile
                <= np.mean(values <= value) + 0.005
            )
