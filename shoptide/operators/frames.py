"""Helpers for creating, filtering and unioning DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_BROADCAST_KEYS = 1_000_000


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return (
        spark.range(0)
        .selectExpr(f"inline(CAST(NULL AS array<struct<{schema}>>))")
        .limit(0)
    )


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return df.filter(
        " AND ".join(["true", *(f"`{name}` IS NOT NULL" for name in columns)])
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def broadcast_if_small(
    keys_df: DataFrame, max_rows: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Add a broadcast hint to a narrow key table of at most ``max_rows`` rows to avoid a shuffle. Triggers a count."""
    return F.broadcast(keys_df) if keys_df.count() <= max_rows else keys_df
