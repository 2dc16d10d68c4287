"""Text formatting for published metric updates."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def metric_text(metric: Column, key: Column, value: Column) -> Column:
    """Format as ``(metric,key,value)``, with one or two fixed-point decimals: ``3.0``, ``12.5``, ``0.07``."""
    formatted_value = F.regexp_replace(
        value.cast("decimal(38, 2)").cast("string"), r"0\z", ""
    )
    return F.concat(
        F.lit("("), metric, F.lit(","), key, F.lit(","), formatted_value, F.lit(")")
    )
