"""Event sequence matching per user and item."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.functions.times import HOUR, MINUTE
from shoptide.operators.patterns import MATCHED, TIMEOUT, match_stages

USER_ITEM_KEYS = ("user_id", "item_id")
CART_TIMEOUT_SECONDS = 15 * MINUTE


def find_purchase_sequences(
    behavior: DataFrame, within_seconds: int = HOUR
) -> DataFrame:
    """Find view, add-to-cart and purchase sequences completed in less than ``within_seconds``."""
    attempts = match_stages(
        behavior, USER_ITEM_KEYS, "behavior", ["pv", "cart", "buy"], within_seconds
    )
    return attempts.filter(F.col("outcome") == MATCHED).select(
        "seq",
        *USER_ITEM_KEYS,
        F.col("ts").alias("view_ts"),
        F.col("cart.ts").alias("cart_ts"),
        F.col("buy.ts").alias("buy_ts"),
    )


def find_cart_timeouts(
    behavior: DataFrame, timeout_seconds: int = CART_TIMEOUT_SECONDS
) -> DataFrame:
    """Return cart events with no matching purchase in less than ``timeout_seconds``, with their timeout timestamps."""
    attempts = match_stages(
        behavior, USER_ITEM_KEYS, "behavior", ["cart", "buy"], timeout_seconds
    )
    abandoned = attempts.filter(F.col("outcome") == TIMEOUT)
    return abandoned.select(
        "seq", *USER_ITEM_KEYS, (F.col("ts") + timeout_seconds).alias("timeout_ts")
    )
