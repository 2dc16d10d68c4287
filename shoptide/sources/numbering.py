"""Assign ``seq``, the arrival-order sequence number, to text file lines and Kafka messages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptide.operators.frames import broadcast_if_small
from shoptide.operators.timeline import Timeline, max_before, with_global_row_number
from shoptide.session import truncate_lineage

ROWS_PER_LOAD = 10**12
MOST_BROADCAST_BLOCKS = 100_000


def build_global_seq(position: Column, load_id: int) -> Column:
    """Convert a position within a load to a ``seq`` that is unique across loads. Fails if the load is too large."""
    overflow_error = F.raise_error(
        f"a batch can't number {ROWS_PER_LOAD} rows or more; take the input in smaller ones"
    )
    return (
        F.when(position < ROWS_PER_LOAD, position + load_id * ROWS_PER_LOAD)
        .otherwise(overflow_error)
        .alias("seq")
    )


def number_lines(
    lines: DataFrame, load_id: int = 0, per_file: bool = False
) -> DataFrame:
    """Return ``seq``, ``text`` and ``file`` for lines with a file ``block`` column, oldest file first, in line order.

    If a ``feed`` column is present, it is preserved and lines are numbered per feed. Each task sorts at most one
    block (whose size Spark limits) or the list of blocks. Lines are not sorted at all if they have a ``read_order``
    column that is consecutive within each block and deterministic across passes.
    """
    feed_cols = ["feed"] if "feed" in lines.columns else []
    block_keys = [*feed_cols, "block"]
    block_window = Window.partitionBy(
        *feed_cols, *["block.file_path"] if per_file else []
    ).orderBy("block")
    block_offset = (F.sum("count").over(block_window) - F.col("count")).alias("start")
    if "read_order" in lines.columns:
        blocks = lines.groupBy(*block_keys).agg(
            F.count("*").alias("count"), F.min("read_order").alias("first")
        )
        blocks = broadcast_if_small(
            truncate_lineage(blocks.select(*block_keys, "first", block_offset)),
            MOST_BROADCAST_BLOCKS,
        )
        lines = lines.join(blocks, block_keys).withColumn(
            "place", F.col("read_order") - F.col("first") + 1
        )
    else:
        blocks = lines.groupBy(*block_keys).count().select(*block_keys, block_offset)
        row_in_block = F.row_number().over(
            Window.partitionBy(*block_keys).orderBy("read_order")
        )
        lines = lines.withColumn(
            "read_order", F.monotonically_increasing_id()
        ).withColumn("place", row_in_block)
        lines = lines.join(blocks, block_keys)
    seq = build_global_seq(F.col("start") + F.col("place"), load_id)
    return lines.select(*feed_cols, seq, "text", F.col("block.file_path").alias("file"))


def number_kafka_messages(messages: DataFrame, load_id: int = 0) -> DataFrame:
    """Return ``seq`` and ``text`` for Kafka messages, ordered by timestamp and by offset within each partition.

    Offsets are not comparable across partitions. Timestamps may be set by the producer and can go backwards, so
    each message is ordered by the running maximum timestamp of its partition.
    """
    df = messages.selectExpr(
        "partition",
        "offset",
        "unix_millis(timestamp) AS arrived",
        "string(value) AS text",
    )
    df = (
        Timeline(df, ["partition"], ["offset"])
        .scan(earlier=max_before(F.col("arrived")))
        .rows
    )
    df = df.withColumn("arrived", F.greatest("arrived", "earlier"))
    df = with_global_row_number(df, ["arrived", "partition", "offset"])
    return df.select(build_global_seq(F.col("position"), load_id), "text")
