"""Hot key detection and salted joins for skewed data."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.session import get_shuffle_partitions

# A split is the portion of a table that one task should process. A key is hot if its rows exceed one split.
MAX_SPLITS = 8192
SAMPLES_PER_SPLIT = 32


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns. Supports keys of any type and an empty key list."""
    return F.xxhash64(F.lit(0), *keys)


def sample_rows(df: DataFrame) -> list[tuple]:
    """Collect a uniform, deterministic sample of the distinct rows in one pass, without needing a row count.

    Rows are hashed into a fixed number of buckets and one row is taken from each, so at most
    ``MAX_SPLITS * SAMPLES_PER_SPLIT`` rows are collected.
    """
    num_splits = min(2 * get_shuffle_partitions(df.sparkSession), MAX_SPLITS)
    hashed = df.withColumn("_draw", F.xxhash64(*df.columns))
    buckets = hashed.groupBy(F.pmod("_draw", F.lit(num_splits * SAMPLES_PER_SPLIT)))
    return [
        tuple(row[1:])
        for row in buckets.agg(
            *[F.min_by(name, "_draw") for name in df.columns]
        ).collect()
    ]


class Salting:
    """Salts the hot keys on one side of a join, whose rows must be distinct. Other keys are not split."""

    def __init__(self, df: DataFrame, keys: Sequence[str], salt_col: str = "_salt"):
        self.keys, self.column = list(keys), salt_col
        sample = sample_rows(
            df.select(key_hash(keys).alias("key"), F.xxhash64(*df.columns).alias("row"))
        )
        key_counts = Counter(key for key, _ in sample)
        hot_key_entries = [
            f"{key}L, {-(-count // SAMPLES_PER_SPLIT)}"
            for key, count in key_counts.items()
            if count > SAMPLES_PER_SPLIT
        ]
        self._parts = F.lit(1)
        if hot_key_entries:
            self._parts = F.coalesce(
                F.try_element_at(
                    F.expr(f"map({', '.join(hot_key_entries)})"), key_hash(keys)
                ),
                F.lit(1),
            )

    def scatter(self, df: DataFrame) -> DataFrame:
        """Assign each row of the skewed side one of its key's salt values."""
        return df.withColumn(self.column, F.pmod(F.hash(*df.columns), self._parts))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row of the other side once per salt value of its key."""
        return df.withColumn(
            self.column, F.explode(F.sequence(F.lit(0), self._parts - 1))
        )

    def join(self, skewed_df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
        """Join ``skewed_df`` to ``lookup_df``, which has one row per key."""
        return (
            self.scatter(skewed_df)
            .join(self.replicate(lookup_df), [*self.keys, self.column], how)
            .drop(self.column)
        )


def salted_lookup_join(
    skewed_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join ``skewed_df`` (distinct rows) to ``lookup_df`` (one row per key), salting any hot keys."""
    return Salting(skewed_df, keys).join(skewed_df, lookup_df, "left")


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join two DataFrames of distinct rows, salting hot keys on either or both sides."""
    left_salting = Salting(left, keys, "_left_salt")
    right_salting = Salting(right, keys, "_right_salt")
    salt_cols = [left_salting.column, right_salting.column]
    left = right_salting.replicate(left_salting.scatter(left))
    right = left_salting.replicate(right_salting.scatter(right))
    return left.join(right, [*keys, *salt_cols]).drop(*salt_cols)
