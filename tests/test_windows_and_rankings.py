import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shoptide.operators.periods import Periods
from shoptide.operators.ranking import top_n_by_count, compute_ranking_history, top_n
from shoptide.operators.sliding import SlidingWindow
from shoptide.plans.items.analysis import rank_items_with_sql, reports
from tests.support import frame, in_order, rows_of, stages_run


@pytest.mark.parametrize(("size", "slide"), [(7, 7), (60, 5), (2500, 1)])
def test_sliding_totals_match_brute_force_counts(spark, size, slide):
    rng = random.Random(size)
    events = [
        (rng.choice("aab"), rng.choice([1, 2, 3, None]), rng.randrange(-300, 5000))
        for _ in range(200)
    ]
    members_by_group = defaultdict(list)
    for key, member, ts in events:
        for window_end in range(ts + 1, ts + size + 1):
            if window_end % slide == 0:
                members_by_group[key, window_end * 1000].append(member)

    windows = SlidingWindow(size, slide)
    spans_df = windows.distinct_spans(
        frame(spark, "key string, m int, ts bigint", events),
        ["key"],
        F.col("m"),
        "members",
    )
    totals_df = windows.totals(spans_df, ["key"], ["cnt", "members"]).select(
        "key", "window_end", "cnt", "members"
    )
    assert rows_of(totals_df) == in_order(
        (*group_key, len(members), len(set(members) - {None}))
        for group_key, members in members_by_group.items()
    )


@pytest.mark.parametrize(("size", "slide"), [(10, 3), (0, 5), (10, 0)])
def test_window_size_must_be_positive_multiple_of_slide(size, slide):
    with pytest.raises(ValueError):
        SlidingWindow(size, slide)


def test_candidate_pruning_preserves_top_n_and_reduces_row_count(spark):
    rng = random.Random(3)
    windows = SlidingWindow(60, 5)
    events = [
        (rng.randrange(4) if rng.random() < 0.5 else rng.randrange(500), ts // 4)
        for ts in range(2400)
    ]
    events += [(rng.randrange(9), rng.randrange(600, 3000)) for _ in range(400)]
    spans_df = windows.spans(frame(spark, "item int, ts bigint", events), ["item"])
    unpruned_df, pruned_df = (
        windows.totals(df, ["item"])
        for df in (spans_df, windows.contenders(spans_df, "item", 3))
    )
    assert rows_of(top_n_by_count(pruned_df, "item", 3)) == rows_of(
        top_n_by_count(unpruned_df, "item", 3)
    )
    assert pruned_df.count() < unpruned_df.count() / 3


@pytest.mark.parametrize(
    ("size", "slide", "top"), [(7, 7, 1), (60, 5, 3), (300, 1, 40)]
)
def test_ranking_sql_matches_brute_force_ranking(spark, size, slide, top):
    rng = random.Random(size)
    items = [None, *range(-3, 30)]
    behaviors = ["pv", "pv", "pv", "PV", "", None]
    events = [
        (rng.choice(items), rng.choice(behaviors), rng.randrange(-100, 200))
        for _ in range(900)
    ]
    events += [
        *events[:200],
        (1, "pv", None),
        (2, "pv", 2100),
        (2, "pv", 2100 + size),
        (2, "pv", 2100 + 3 * size),
    ]
    counts = defaultdict(Counter)
    for item, behavior, ts in events:
        if behavior == "pv" and None not in (item, ts):
            for window_end in range(ts // slide * slide + slide, ts + size + 1, slide):
                counts[window_end * 1000][item] += 1
    expected = [
        (item, window_end, cnt, rank)
        for window_end, view_counts in counts.items()
        for rank, (item, cnt) in enumerate(
            sorted(view_counts.items(), key=lambda entry: (-entry[1], entry[0]))[:top],
            1,
        )
    ]

    for rows, ranking in ((events, expected), ([], [])):
        frame(
            spark, "item_id bigint, behavior string, ts bigint", rows
        ).createOrReplaceTempView("odd_views")
        assert rows_of(
            rank_items_with_sql(spark, "odd_views", SlidingWindow(size, slide), top)
        ) == in_order(ranking)


def test_ranking_sql_does_not_shuffle_one_row_per_item_and_window(spark):
    views = [(item, "pv", item % 3000) for item in range(20_000)]
    frame(
        spark, "item_id bigint, behavior string, ts bigint", views
    ).createOrReplaceTempView("long_tail")
    with stages_run(spark) as stages:
        assert len(rows_of(rank_items_with_sql(spark, "long_tail"))) == 21 * 5
    assert max(stage.shuffleWriteRecords() for stage in stages) <= 2 * len(views)


def test_top_n_above_window_group_limit_threshold(spark):
    df = spark.range(9000, numPartitions=3).selectExpr("id % 2 AS parity", "id")
    expected = [
        (number % 2, number, (8999 - number) // 2 + 1) for number in range(6600, 9000)
    ]
    assert rows_of(top_n(df, ["parity"], [F.desc("id")], 1200)) == in_order(expected)


def test_ranking_history_matches_full_recomputation_at_each_step(spark):
    rng = random.Random(5)
    increments = [
        (0, step, item, rng.randint(1, 3))
        for step in range(40)
        for item in rng.sample("abcdefghij", 1 + step % 6)
    ]
    counts = Counter()
    previous_ranking = []
    expected = {}
    for step in range(40):
        counts.update(
            {
                item: increment
                for _, event_step, item, increment in increments
                if event_step == step
            }
        )
        current_ranking = sorted(
            counts.items(), key=lambda entry: (-entry[1], entry[0])
        )[:2]
        if current_ranking != previous_ranking:
            expected[step] = previous_ranking = current_ranking

    history_df = compute_ranking_history(
        frame(
            spark, "window_end bigint, step bigint, item string, cnt bigint", increments
        ),
        "item",
        2,
    )
    assert {
        row.step: [(entry.item, entry.cnt) for entry in row.after]
        for row in history_df.collect()
    } == expected


def test_report_text(spark):
    rows = [(300_000, 9, 2), (300_000, 5_000_000_001, 1234)]
    counts_df = frame(spark, "window_end bigint, item_id bigint, cnt bigint", rows)
    assert reports(top_n_by_count(counts_df, "item_id", 5)).first().report == (
        "窗口结束时间：1970-01-01 00:05:00.0\n"
        "NO.1:\t商品ID = 5000000001\t热度 = 1234\n"
        "NO.2:\t商品ID = 9\t热度 = 2\n"
        "\n==================================\n\n"
    )


def test_periods_merge_to_bounded_range_count_and_preserve_coverage():
    assert Periods([]).widened(5).ranges == []
    assert Periods([(20, 30), (0, 10), (10, 12)]).ranges == [(0, 12), (20, 30)]
    assert Periods([(20, 30), (0, 10)]).widened(5).ranges == [(-5, 35)]
    input_ranges = [(number**2, number**2 + 1) for number in range(500)]
    merged_ranges = Periods(input_ranges).ranges
    assert len(merged_ranges) == 16 and merged_ranges[-1] == input_ranges[-1]
    assert all(
        any(start <= low and high <= stop for start, stop in merged_ranges)
        for low, high in input_ranges
    )
