import random
from collections import Counter

from pyspark.sql import functions as F

from shoptide.llm.prefix_sums import PrefixSums
from tests.support import frame, in_order, rows_of


def test_splits_hot_keys_across_ranges_and_preserves_prefix_sums(spark, fine_shares):
    rng = random.Random(0)
    rows = [(i % 2, rng.getrandbits(64) - 2**63, i % 7) for i in range(2000)]
    # Two hot sort keys fall in the same range, with unique keys before, between and after them.
    rows += (
        [(0, 10, 1 + i % 2) for i in range(1500)]
        + [(0, 12, 3)] * 900
        + [(0, 9, 5), (0, 11, 5), (0, 13, 5)]
    )
    expected, totals = [], Counter()
    for group, sort_key, size in sorted(rows):
        expected.append((group, sort_key, size, totals[group]))
        totals[group] += size

    input_df = frame(spark, "group int, draw bigint, size int", rows).repartition(8)
    sums = PrefixSums(input_df, ["group"], F.col("size"), ties=["size"])
    assert sums.largest_range <= len(rows) / 16
    assert rows_of(sums.rows("before")) == in_order(expected)
    assert dict(rows_of(sums.totals())) == totals
