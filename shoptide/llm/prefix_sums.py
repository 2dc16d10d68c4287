"""Prefix sums in pseudorandom hash order, distributed evenly across tasks regardless of group skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from shoptide.session import truncate_lineage, get_shuffle_partitions

_RANGES_PER_TASK = 4
# In a small table a range can exceed the average rows per task by chance. Ranges up to this size aren't worth splitting.
_MIN_RANGE_SIZE = 256


class PrefixSums:
    """Per-group prefix sums, ordered by the ``lead`` columns, then the ``draw`` column, then ``ties``.

    ``draw`` is a uniform 64-bit hash, so its leading bits partition each group into equal-sized ranges without
    sampling. Rows are sorted within their range, and only the range totals are summed per group. The ``group_cols``
    and ``lead`` columns must not be null; wrap nullable ones in a struct. The input is scanned twice.

    A row duplicated often enough to skew its range is split across additional ranges, which doesn't affect the sums.
    Rows that tie on every sort key are ordered arbitrarily, or by ``serial``, a column of row ids in storage order.
    """

    def __init__(
        self,
        df: DataFrame,
        group_cols: Sequence[str],
        amount: Column,
        lead: Sequence[str] = (),
        ties: Sequence[str] = (),
        serial: str | None = None,
    ):
        num_tasks = get_shuffle_partitions(df.sparkSession)
        range_bits = (_RANGES_PER_TASK * num_tasks).bit_length()
        self._groups = list(group_cols)
        self._order = [*lead, "_range"]
        self._order_in_range = ["draw", *ties, serial] if serial else ["draw", *ties]
        self._rows = df.withColumns(
            {
                "_range": F.shiftright("draw", 64 - range_bits),
                "_amount": amount.cast("long"),
            }
        )
        self._ranges, self.largest_range, row_count = self._sum_ranges()

        skew_threshold = max(row_count // num_tasks, _MIN_RANGE_SIZE)
        if self.largest_range > skew_threshold:
            self._rows = _split_hot_hashes(self._rows, ties, skew_threshold // 2)
            self._ranges, self.largest_range, _ = self._sum_ranges()

    def totals(self) -> DataFrame:
        """Return the ``total`` amount for each group."""
        return self._ranges.groupBy(*self._groups).agg(F.sum("_amount").alias("total"))

    def rows(self, output_col: str, facts: DataFrame | None = None) -> DataFrame:
        """Add ``output_col``, the sum of the amounts of all preceding rows in the group.

        ``facts`` has one row per group. It is joined to the rows through the ranges, so no join has a hot key.
        """
        range_keys = [*self._groups, *self._order]
        offsets = self._ranges.select(
            *range_keys,
            _exclusive_prefix_sum(self._groups, self._order).alias("_start")
        )
        if facts is not None:
            offsets = offsets.join(facts, self._groups, "left")
        prefix_sum = F.col("_start") + _exclusive_prefix_sum(
            range_keys, self._order_in_range
        )
        return (
            self._rows.join(offsets, range_keys)
            .withColumn(output_col, prefix_sum)
            .drop("_range", "_amount", "_start")
        )

    def _sum_ranges(self) -> tuple[DataFrame, int, int]:
        """Return the per-range totals, the row count of the largest range and the total row count."""
        ranges = self._rows.groupBy(*self._groups, *self._order)
        stats = Observation()
        ranges = ranges.agg(
            F.sum("_amount").alias("_amount"), F.count("*").alias("_count")
        )
        ranges = truncate_lineage(
            ranges.observe(
                stats, F.max("_count").alias("largest"), F.sum("_count").alias("all")
            )
        )
        return ranges, stats.get["largest"] or 0, stats.get["all"] or 0


def with_group_index(
    df: DataFrame,
    group_cols: Sequence[str],
    output_col: str,
    ties: Sequence[str] = (),
    serial: str | None = None,
) -> DataFrame:
    """Add a contiguous zero-based row index within each group, ordered by the ``draw`` column."""
    return PrefixSums(df, group_cols, F.lit(1), ties=ties, serial=serial).rows(
        output_col
    )


def _split_hot_hashes(df: DataFrame, ties: Sequence[str], max_rows: int) -> DataFrame:
    """Split each hash with more than ``max_rows`` rows into one range per ``ties`` value and partition.

    With ``max_rows`` at half the average rows per task, at most two hashes per task are collected. The result is
    materialized because rows may land in different partitions when recomputed.
    """
    hot_counts = df.groupBy("draw").count().filter(F.col("count") > max_rows)
    hot_hashes = F.lit([row.draw for row in hot_counts.collect()]).cast("array<bigint>")
    num_preceding = F.size(
        F.filter(hot_hashes, lambda hot_hash: hot_hash < F.col("draw"))
    )
    # Null for rows without a hot hash, so that they sort before the rows of the next hot hash.
    subrange = F.when(
        F.array_contains(hot_hashes, F.col("draw")),
        F.struct(*ties, F.spark_partition_id()),
    )
    return truncate_lineage(
        df.withColumn("_range", F.struct("_range", num_preceding, subrange))
    )


def _exclusive_prefix_sum(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("_amount").over(window) - F.col("_amount")
