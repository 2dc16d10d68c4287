"""Changelog helpers. The ``op`` column marks each row as added or retracted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ADD = "+"
RETRACT = "-"


def to_changelog(df: DataFrame, present: Column | None = None) -> DataFrame:
    """Mark rows as added. If ``present`` is given, rows where it is false or null are marked as retracted."""
    return df.withColumn(
        "op", F.lit(ADD) if present is None else F.when(present, ADD).otherwise(RETRACT)
    )


def get_added_rows(changelog: DataFrame) -> DataFrame:
    """Return the rows added by a changelog, without the ``op`` column."""
    return changelog.filter(F.col("op") == ADD).drop("op")


def compute_changelog(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the changelog from ``old_df`` to ``new_df``, omitting unchanged rows. Each must have distinct rows."""
    combined_df = new_df.withColumn("_weight", F.lit(1)).unionByName(
        old_df.withColumn("_weight", F.lit(-1))
    )
    diff_df = (
        combined_df.groupBy(*new_df.columns)
        .agg(F.sum("_weight").alias("_weight"))
        .filter(F.col("_weight") != 0)
    )
    return to_changelog(diff_df, F.col("_weight") > 0).drop("_weight")
