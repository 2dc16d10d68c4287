"""Process a backlog in ``seq`` order, regardless of how its rows are distributed across files or partitions.

Spark limits batch size by reading a subset of files, or of each partition's messages, which does not preserve arrival
order. Order-dependent jobs therefore read all available data and commit it in ``seq`` ranges.
"""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.operators.frames import union_all
from shoptide.sources.readers import Source

# Maps each Spark batch limit option to the aggregate it caps over a batch's files or messages.
_LIMIT_AGGREGATES = {
    "maxfilespertrigger": "count(*)",
    "maxbytespertrigger": "sum(file_size)",
    "maxoffsetspertrigger": "count(*)",
}


def get_batch_limits(source: Source) -> dict[str, str]:
    return {
        name: value
        for name, value in source.options.items()
        if name.lower() in _LIMIT_AGGREGATES
    }


def without_limits(source: Source) -> Source:
    """Return the source without batch limits. Text sources keep theirs because lines are numbered in read order."""
    options = {
        name: value
        for name, value in source.options.items()
        if name.lower() not in _LIMIT_AGGREGATES
    }
    return source if source.kind == "text" else replace(source, options=options)


def count_required_batches(raw_df: DataFrame, source: Source) -> int:
    """Return the number of batches needed to read these rows within the source's batch limits."""
    if without_limits(source) == source:
        return 1
    files_or_messages = (
        raw_df if source.kind == "kafka" else raw_df.select("part.*").distinct()
    )
    count_exprs = [
        f"ceil({_LIMIT_AGGREGATES[name.lower()]} / {int(limit)})"
        for name, limit in get_batch_limits(source).items()
    ]
    return max(
        count or 1 for count in files_or_messages.selectExpr(*count_exprs).first()
    )


def plan_seq_ranges(
    feed_dfs: Mapping[str, DataFrame], num_ranges: int, last_seq: Mapping[str, int]
) -> tuple[dict, dict]:
    """Return, per feed, the upper bound of every ``seq`` range except the last, and the highest ``seq`` seen so far.

    Raises ValueError for rows at or below their feed's ``last_seq``, as they would change results already emitted.
    """
    quantiles = [index / num_ranges for index in range(1, num_ranges)]
    split_points = (
        F.percentile_approx("seq", quantiles, 100 * num_ranges)
        if quantiles
        else F.array()
    )
    seq_df = union_all(
        df.select(F.lit(feed).alias("feed"), "seq") for feed, df in feed_dfs.items()
    )
    upper_bounds, new_last_seq = {}, dict(last_seq)
    for feed, min_seq, max_seq, bounds in (
        seq_df.groupBy("feed").agg(F.min("seq"), F.max("seq"), split_points).collect()
    ):
        if feed in last_seq and min_seq <= last_seq[feed]:
            raise ValueError(
                f"the {feed} feed is out of order: seq {min_seq} was delivered after {last_seq[feed]} had been taken. "
                "Start with a new checkpoint and output, or withdraw the file and go on with ignoreMissingFiles=true."
            )
        upper_bounds[feed], new_last_seq[feed] = bounds, max_seq
    return upper_bounds, new_last_seq


def in_seq_range(upper_bounds: list[int], index: int) -> Column:
    """Return whether a row's ``seq`` falls in the range at ``index``, as planned by ``plan_seq_ranges``."""
    above_lower = (
        F.col("seq") > upper_bounds[index - 1]
        if 0 < index <= len(upper_bounds)
        else F.lit(True)
    )
    return (
        above_lower & (F.col("seq") <= upper_bounds[index])
        if index < len(upper_bounds)
        else above_lower
    )
