"""Ordered per-key scans that stay parallel under skew, even if a single key holds all the data.

``Window.partitionBy(key).orderBy(...)`` sorts each key in a single task. A Timeline samples its
input, range-partitions hot keys into slices of consecutive rows, and runs the window per key and slice.
The state needed from other slices (their sum, maximum or last value) is aggregated to one
row per slice and joined back. Without hot keys, this reduces to a regular window function.
"""

import copy
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from shoptide.operators.skew import SAMPLES_PER_SPLIT, key_hash, sample_rows
from shoptide.session import truncate_lineage, get_shuffle_partitions

_last_non_null = partial(F.last, ignorenulls=True)


@dataclass(frozen=True)
class Scan:
    """A running ``fold`` of ``value`` over preceding or following rows. ``merge`` combines partial results, nearest first."""

    value: Column
    fold: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    inclusive: bool = False
    backwards: bool = False

    def over_slice(self, sort_key: Column) -> Column:
        """Return the fold over a whole slice as an aggregate that is independent of input order."""
        if self.fold is not _last_non_null:
            return self.fold(self.value)
        agg_func = F.min_by if self.backwards else F.max_by
        return agg_func(self.value, F.when(self.value.isNotNull(), sort_key))

    def frame(
        self, partition_cols: Sequence[str], order: Sequence[str], inclusive: bool
    ) -> WindowSpec:
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(F.desc if self.backwards else F.asc, order)
        )
        return window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)


def running_total(value: Column) -> Scan:
    """Return a scan for the cumulative sum, including the current row."""
    return Scan(value, F.sum, lambda a, b: F.coalesce(a + b, a, b), inclusive=True)


def max_before(value: Column) -> Scan:
    """Return a scan for the maximum over all preceding rows."""
    return Scan(value, F.max, F.greatest)


def max_after(value: Column) -> Scan:
    """Return a scan for the maximum over all following rows."""
    return Scan(value, F.max, F.greatest, backwards=True)


def previous_non_null(value: Column) -> Scan:
    """Return a scan for the last non-null value before the current row."""
    return Scan(value, _last_non_null, F.coalesce)


def latest(value: Column) -> Scan:
    """Return a scan that forward-fills nulls with the last non-null value."""
    return Scan(value, _last_non_null, F.coalesce, inclusive=True)


def next_non_null(value: Column) -> Scan:
    """Return a scan for the first non-null value after the current row."""
    return Scan(value, _last_non_null, F.coalesce, backwards=True)


class Timeline:
    """Each key's rows in ascending ``order``. The ``order`` columns must uniquely identify a row within its key.

    The input is read once for sampling, once for the scan, and once more if a key is hot. Pass it through
    ``truncate_lineage`` first if it is expensive to compute.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self._keys, self._order = list(keys), list(order)
        self._rows, self._is_hot = df, None
        # The most recent scans and their cross-slice state, which has not been merged yet.
        self._scans: dict[str, Scan] = {}
        self._carried: DataFrame | None = None

        sort_cols = [key_hash(keys).alias("_key"), *order]
        sort_keys_df = df.select(*sort_cols)
        boundaries = _compute_range_boundaries(sample_rows(sort_keys_df))
        if boundaries:
            self._is_hot = key_hash(keys).isin(
                sorted({boundary[0] for boundary in boundaries})
            )
            sliced = _with_range_index(
                df,
                F.when(self._is_hot, F.struct(*sort_cols)),
                boundaries,
                sort_keys_df.schema,
            )
            # The slice index also determines the partition: round-robin for hot slices, by hash for other keys.
            self._rows = sliced.withColumn(
                "_slice", F.coalesce("_slice", F.hash(key_hash(keys)))
            )

    @property
    def rows(self) -> DataFrame:
        """The input DataFrame with the columns added by the scans."""
        return self._merged(self._carried).drop("_slice")

    def scan(self, **scans: Scan) -> "Timeline":
        """Add one column per scan. Chained calls can reference these columns and do not reshuffle the rows."""
        df, partition_cols = self._rows, self._keys
        if self._carried is not None:
            # Materialize this small table so later scans do not recompute it from the input.
            df, partition_cols = self._merged(truncate_lineage(self._carried)), [
                *self._keys,
                "_slice",
            ]
        elif self._is_hot is not None:
            # Repartition explicitly, or the window would accept input partitioned by the key alone.
            df = df.repartitionById(get_shuffle_partitions(df.sparkSession), "_slice")
            partition_cols = [*self._keys, "_slice"]
        scanned = copy.copy(self)
        scanned._rows = df.withColumns(
            {
                name: scan.fold(scan.value).over(
                    scan.frame(partition_cols, self._order, scan.inclusive)
                )
                for name, scan in scans.items()
            }
        )
        if self._is_hot is not None:
            scanned._scans, scanned._carried = scans, self._over_other_slices(df, scans)
        return scanned

    def _over_other_slices(self, df: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        """For each slice of a hot key, aggregate the scans over the key's preceding or following slices.

        The result has one row per range boundary plus one per hot key. That is at most ``2 * MAX_SPLITS`` rows
        regardless of input size, so it is safe to window and broadcast.
        """
        partial_aggs = [
            scan.over_slice(F.struct(*self._order)).alias(name)
            for name, scan in scans.items()
        ]
        cross_slice_aggs = [
            scan.fold(F.col(name))
            .over(scan.frame(self._keys, ["_slice"], inclusive=False))
            .alias(name)
            for name, scan in scans.items()
        ]
        slices = (
            df.filter(self._is_hot).groupBy(*self._keys, "_slice").agg(*partial_aggs)
        )
        return slices.select(
            F.struct(*self._keys, "_slice").alias("_place"),
            F.struct(*cross_slice_aggs).alias("_carried"),
        )

    def _merged(self, cross_slice_df: DataFrame | None) -> DataFrame:
        """Return the rows with the most recent scans' per-slice and cross-slice results merged."""
        if cross_slice_df is None:
            return self._rows
        joined = self._rows.join(
            F.broadcast(cross_slice_df),
            F.struct(*self._keys, "_slice") == F.col("_place"),
            "left",
        )
        merged_cols = {
            name: scan.merge(F.col(name), F.col("_carried")[name])
            for name, scan in self._scans.items()
        }
        return joined.withColumns(merged_cols).drop("_place", "_carried")


def with_high_watermark(events: DataFrame) -> DataFrame:
    """Add ``high_water``, the maximum ``ts`` among rows with a smaller ``seq``; null for the first row."""
    return Timeline(events, [], ["seq"]).scan(high_water=max_before(F.col("ts"))).rows


def with_global_row_number(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``position``, a 1-based global row number. The ``order`` columns must uniquely identify a row."""
    return Timeline(df, [], order).scan(position=running_total(F.lit(1))).rows


def _compute_range_boundaries(sample: list[tuple]) -> list[tuple]:
    """Sort the sample and return a range boundary after every ``SAMPLES_PER_SPLIT`` samples of the same key."""
    sorted_sample = sorted(
        sample, key=lambda row: [(value is not None, value) for value in row]
    )
    samples_by_key = groupby(sorted_sample, key=lambda row: row[0])
    return [
        boundary
        for _, rows in samples_by_key
        for boundary in list(rows)[SAMPLES_PER_SPLIT::SAMPLES_PER_SPLIT]
    ]


def _with_range_index(
    df: DataFrame, sort_key: Column, boundaries: list[tuple], schema: StructType
) -> DataFrame:
    """Add ``_slice``, the number of ascending ``boundaries`` at or below ``sort_key``, or null for a null key.

    Uses a binary search that resolves one bit per projection, which unlike a fold stays in whole-stage codegen.
    """
    df = df.withColumns(
        {"_position": sort_key, "_slice": F.when(sort_key.isNotNull(), 0)}
    )
    for bit in reversed(range(len(boundaries).bit_length())):
        pivots = [
            dict(zip(schema.names, boundary))
            for boundary in boundaries[2**bit - 1 :: 2 ** (bit + 1)]
        ]
        pivot = F.get(
            F.from_json(F.lit(json.dumps(pivots, default=str)), ArrayType(schema)),
            F.col("_slice"),
        )
        df = df.withColumn(
            "_slice",
            F.col("_slice") * 2 + F.when(pivot <= F.col("_position"), 1).otherwise(0),
        )
    return df.drop("_position")
