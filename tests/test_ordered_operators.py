"""Compare the order-sensitive operators with sequential per-key reference implementations."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from shoptide.operators import joins
from shoptide.operators.episodes import group_into_episodes
from shoptide.operators.patterns import Step, match_sequence
from shoptide.operators.timeline import (
    Timeline,
    next_non_null,
    max_before,
    latest,
    previous_non_null,
    running_total,
)
from tests.support import frame, in_order, rows_of

pytestmark = pytest.mark.usefixtures("fine_shares")

SCHEMA = "key string, ts bigint, seq bigint, kind string"


def generate_skewed_events(seed, kinds="abc", count=1200, span=900):
    """Generate skewed events: a fifth share the hot key and one timestamp, and about half the rest use that key."""
    rng = random.Random(seed)
    key_ts_pairs = [("hot", span // 2)] * (count // 5)
    key_ts_pairs += [
        (rng.choice(["hot", f"k{rng.randrange(12)}"]), rng.randrange(span))
        for _ in range(4 * count // 5)
    ]
    seqs = rng.sample(range(-count, 9 * count), count)
    return [
        (*key_ts, seq, rng.choice(kinds)) for key_ts, seq in zip(key_ts_pairs, seqs)
    ]


def group_by_key(events, order=lambda event: event[1:3]):
    return [
        sorted(group, key=order)
        for _, group in groupby(in_order(events), key=lambda event: event[0])
    ]


@pytest.mark.parametrize("keys", [["key"], []])
def test_scans_carry_state_across_slices(spark, keys):
    rng = random.Random(0)
    events = [
        (
            None if key == "hot" or not keys else key,
            ts,
            seq,
            rng.randrange(-9, 99) if rng.random() < 0.03 else None,
        )
        for key, ts, seq, _ in generate_skewed_events(0)
    ]
    expected = []
    for key_events in group_by_key(events):
        values = [event[3] for event in key_events]
        for pos, event in enumerate(key_events):
            preceding, inclusive, following = (
                [value for value in part if value is not None]
                for part in (values[:pos], values[: pos + 1], values[pos + 1 :])
            )
            nearest = [
                part[i] if part else None
                for part, i in ((preceding, -1), (inclusive, -1), (following, 0))
            ]
            expected.append(
                (
                    *event,
                    sum(inclusive) if inclusive else None,
                    max(preceding, default=None),
                    *nearest,
                )
            )

    x = F.col("x")
    timeline = Timeline(
        frame(spark, "key string, ts bigint, seq bigint, x bigint", events),
        keys,
        ["ts", "seq"],
    )
    scanned = (
        timeline.scan(a=running_total(x), b=max_before(x), c=previous_non_null(x))
        .scan(d=latest(x))
        .scan(e=next_non_null(x))
    )
    assert rows_of(scanned.rows) == in_order(expected)


@pytest.mark.parametrize(
    ("kinds", "span", "length"),
    [("aaab", 900, 2), ("a", 1500, 2), ("a" * 400 + "b", 6000, 9), ("a", 9000, 700)],
)
def test_episodes_match_reference(spark, kinds, span, length):
    events = generate_skewed_events(1, kinds, span=span)
    gaps = random.Random(1).choices([1, 1, 2], k=1500)
    events += [
        ("steady", sum(gaps[:pos]), 10**6 + pos, "a") for pos in range(len(gaps))
    ]
    episodes = []
    for key_events in group_by_key(events):
        current = None
        for key, ts, seq, kind in key_events:
            if current and (current["cancelled"] or ts > current["first_ts"] + length):
                current = None
            if current and kind == "a":
                current.update(last_ts=ts, members=current["members"] + 1)
            elif current:
                current["cancelled"] = True
            elif kind == "a":
                current = dict(
                    key=key,
                    first_seq=seq,
                    first_ts=ts,
                    last_ts=ts,
                    members=1,
                    cancelled=False,
                )
                episodes.append(current)

    result_df = group_into_episodes(
        frame(spark, SCHEMA, events), ["key"], F.col("kind") == "a", length
    )
    assert rows_of(result_df.select(*episodes[0])) == in_order(
        tuple(episode.values()) for episode in episodes
    )


def test_month_long_burst_is_distributed_across_tasks(spark):
    events_df = spark.range(0, 30 * 86_400, 30).selectExpr(
        "'attack' AS key", "id AS ts", "id AS seq"
    )
    result_df = group_into_episodes(events_df, ["key"], F.lit(True), length=60)
    assert rows_of(result_df.groupBy(F.col("first_ts") % 90, "members").count()) == [
        (0, 3, 30 * 960)
    ]
    assert (
        "REPARTITION_BY_COL"
        not in result_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("pattern", ["ab", "aA", "abCaB"])
def test_sequences_match_reference(spark, pattern):
    """Each letter in ``pattern`` is a step; uppercase steps require strict contiguity."""
    events, expected = generate_skewed_events(2), []
    for key_events in group_by_key(events):
        for pos, (_, start, seq, kind) in enumerate(key_events):
            if kind != pattern[0]:
                continue
            steps_matched = 1
            outcome = "timeout"
            last_event = None
            for _, ts, next_seq, next_kind in (
                event for event in key_events[pos + 1 :] if event[1] - start < 40
            ):
                if next_kind == pattern[steps_matched].lower():
                    steps_matched += 1
                elif pattern[steps_matched].isupper():
                    outcome = "broken"
                    break
                if steps_matched == len(pattern):
                    outcome, last_event = "matched", (ts, next_seq)
                    break
            expected.append((seq, steps_matched, outcome, last_event))

    steps = [
        Step(f"s{n}", F.col("kind") == letter.lower(), letter.isupper())
        for n, letter in enumerate(pattern)
    ]
    result_df = match_sequence(
        frame(spark, SCHEMA, events), ["key"], steps, within=40, values=["seq"]
    )
    assert rows_of(
        result_df.select("seq", "steps_matched", "outcome", steps[-1].name)
    ) == in_order(expected)


def make_join_inputs(spark, events):
    events_df = frame(spark, SCHEMA, events)
    return [events_df.filter(F.col("kind") == kind).drop("kind") for kind in "ab"]


def test_one_to_one_join_matches_reference(spark):
    events = generate_skewed_events(3, "ab")
    pairs = []
    for key_events in group_by_key(
        events, order=lambda event: (event[1], event[3], event[2])
    ):
        pending = {}
        for key, ts, seq, kind in key_events:
            other = "a" if kind == "b" else "b"
            if (
                kind in pending
                or other not in pending
                or ts - pending[other][0] > {"a": 5, "b": 3}[other]
            ):
                pending = {"key": key}
                pairs.append(pending)
            pending[kind] = (ts, seq)

    result_df = joins.match_one_to_one(
        *make_join_inputs(spark, events), ["key"], left_waits=5, right_waits=3
    )
    assert rows_of(result_df) == in_order(
        (pair["key"], pair.get("a"), pair.get("b")) for pair in pairs
    )


@pytest.mark.parametrize(("lower", "upper"), [(-1, 5), (-30, -30)])
def test_interval_joins_match_reference(spark, lower, upper):
    events = generate_skewed_events(4, "ab")
    matches_by_event = {
        (key, ts, seq): [
            b[1:3]
            for b in events
            if b[3] == "b" and b[0] == key and lower <= b[1] - ts <= upper
        ]
        for key, ts, seq, kind in events
        if kind == "a"
    }
    left_df, right_df = make_join_inputs(
        spark, [*events, (None, 40, 10**6, "a"), (None, 40 + lower, 10**6 + 1, "b")]
    )
    matches_by_event[None, 40, 10**6] = []

    pairs = [
        (event[0], event[1:], match)
        for event, matches in matches_by_event.items()
        for match in matches
    ]
    assert rows_of(
        joins.interval_join(left_df, right_df, ["key"], lower, upper)
    ) == in_order(pairs)
    first_matches = [
        (*event, min(matches)[0] if matches else None)
        for event, matches in matches_by_event.items()
    ]
    assert rows_of(
        joins.with_first_match_in_interval(left_df, right_df, ["key"], lower, upper)
    ) == in_order(first_matches)


def test_hot_key_in_single_input_partition_is_distributed_across_tasks(spark):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "0 AS ts", "id AS seq"
    )
    df = df.repartition(16, "key")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        scanned_df = (
            Timeline(df, ["key"], ["ts", "seq"]).scan(n=running_total(F.lit(1))).rows
        )
        partition_stats = (
            scanned_df.groupBy(F.spark_partition_id())
            .agg(F.count_if(F.col("key") == -1), F.max("n"))
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(row[1] for row in partition_stats) < 5_000
    assert max(row[2] for row in partition_stats) == 10_000
