"""Top-N per group, ranking history and report formatting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptide.functions.times import format_utc_timestamp

# Heading and footer of a ranking report. The heading translates to "window end time".
REPORT_HEADING = "窗口结束时间："
REPORT_FOOTER = "\n==================================\n\n"


def top_n(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank: str = "row_num",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in the column named by ``rank``.

    Each task keeps only its local top ``n`` per group before the shuffle, so a skewed group is never sent
    in full to one task. Spark does this automatically up to a threshold; above it, it is done explicitly.
    """
    if n < 1:
        raise ValueError(f"a ranking needs at least one place, not {n}")

    def rank_and_limit(
        candidates: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates.withColumn(rank, row_number).filter(F.col(rank) <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(
            df.withColumn("_task", F.spark_partition_id()), [*group_cols, "_task"]
        ).drop("_task", rank)
    return rank_and_limit(df, group_cols)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n(df, group_cols, order, 1, rank="_rank").drop("_rank")


def top_n_by_count(
    counts: DataFrame,
    item_col: str,
    n: int,
    group_cols: Sequence[str] = ("window_end",),
) -> DataFrame:
    """Return the ``n`` items with the highest ``cnt`` per group, breaking ties by ascending item."""
    return top_n(counts, group_cols, [F.desc("cnt"), item_col], n).select(
        *group_cols, "row_num", item_col, "cnt"
    )


def format_ranking_reports(
    rankings: DataFrame,
    item_col: str,
    line_format: str,
    group_cols: Sequence[str] = ("window_end",),
) -> DataFrame:
    """Format each ranking as a ``report`` string. ``line_format`` takes the rank, the item and its count."""
    entry = F.struct(
        "row_num",
        F.format_string(line_format, "row_num", item_col, "cnt").alias("line"),
    )
    lines = F.array_join(F.sort_array(F.collect_list(entry))["line"], "")
    report = F.concat(
        F.lit(REPORT_HEADING),
        format_utc_timestamp("window_end"),
        F.lit("\n"),
        lines,
        F.lit(REPORT_FOOTER),
    )
    return rankings.groupBy(*group_cols).agg(report.alias("report"))


def compute_ranking_history(increments: DataFrame, item_col: str, n: int) -> DataFrame:
    """Replay each window's ranking from the per-item count increments (``cnt``) at each ``step``.

    For each step that changed the ranking, returns ``window_end``, ``step`` and the ``before`` and ``after``
    rankings as arrays of ``(row_num, item, cnt)``. Counts only increase, so a step's ranking can only contain
    items from the previous ranking and the top ``n`` updated items. Replaying a window therefore
    needs only ``n`` entries per step, regardless of the number of items.
    """
    running_window = (
        Window.partitionBy(item_col, "window_end")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    candidates = top_n_by_count(
        increments.withColumn("cnt", F.sum("cnt").over(running_window)),
        item_col,
        n,
        ["window_end", "step"],
    )
    entries = F.collect_list(F.struct("row_num", item_col, "cnt")).alias("entries")
    steps = candidates.groupBy("window_end", "step").agg(entries)
    windows = steps.groupBy("window_end").agg(
        F.sort_array(F.collect_list(F.struct("step", "entries"))).alias("steps")
    )

    def apply_step(history: Column, step: Column) -> Column:
        before = F.coalesce(F.try_element_at(history, F.lit(-1))["after"], F.array())
        retained_entries = F.filter(
            before,
            lambda entry: ~F.array_contains(step["entries"][item_col], entry[item_col]),
        )
        after = _rerank(F.concat(retained_entries, step["entries"]), item_col, n)
        change = F.struct(
            step["step"].alias("step"), before.alias("before"), after.alias("after")
        )
        return F.when(after == before, history).otherwise(
            F.concat(history, F.array(change))
        )

    ranking_type = steps.schema["entries"].dataType.simpleString()
    empty_history = F.array().cast(
        f"array<struct<step: bigint, before: {ranking_type}, after: {ranking_type}>>"
    )
    return windows.select(
        "window_end", F.inline(F.aggregate("steps", empty_history, apply_step))
    )


def _rerank(entries: Column, item_col: str, n: int) -> Column:
    sorted_entries = F.sort_array(
        F.transform(
            entries,
            lambda e: F.struct((-e["cnt"]).alias("lack"), e[item_col].alias(item_col)),
        )
    )
    return F.transform(
        F.slice(sorted_entries, 1, n),
        lambda e, index: F.struct(
            (index + 1).alias("row_num"),
            e[item_col].alias(item_col),
            (-e["lack"]).alias("cnt"),
        ),
    )
