"""Jobs that incrementally maintain the hot-item ranking or query behaviour events with SQL."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions.times import MILLIS, floor_to
from shoptide.operators.frames import union_all
from shoptide.operators.periods import Periods
from shoptide.operators.ranking import top_n_by_count
from shoptide.operators.sliding import SlidingWindow
from shoptide.plans.items import analysis
from shoptide.plans.items.analysis import HOT_ITEM_WINDOWS, TOP_N
from shoptide.plans.traffic.analysis import views
from shoptide.session import get_shuffle_partitions
from shoptide.sinks.tables import Layout
from shoptide.sources.feeds import BEHAVIOR
from shoptide.sources.readers import Source, read_records
from shoptide.streaming.job import FeedInput, Job
from shoptide.streaming.rankings import RankingTables, build_ranking_layout
from shoptide.streaming.windows import assign_windows, with_window_end

VIEWS_PER_SLIDE = Layout("views", "item_id bigint, ts bigint, views bigint")


def hot_items_job(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    *,
    size: int = HOT_ITEM_WINDOWS.size,
    slide: int = HOT_ITEM_WINDOWS.slide,
    top: int = TOP_N,
    max_lateness: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Rank the most viewed items of the last hour, every five minutes, from raw behaviour messages.

    Writes ``rankings``, ``reports`` and ``quarantine``, and returns the rankings. Counts are kept in Spark's state
    store. They only increase, so a window's new ranking needs only its previous ranking and the updated counts.
    """
    with Job(
        spark, "hot_items", output, checkpoint, every, size=size, slide=slide, top=top
    ) as job:
        tables = RankingTables(job, "item_id bigint", analysis.reports)

        def update_rankings(updated_counts: DataFrame, batch_id: int) -> None:
            previous_rankings = tables.rankings.around(
                updated_counts, batch_id, ["window_end"]
            )
            candidates = top_n_by_count(updated_counts, "item_id", top).unionByName(
                previous_rankings
            )
            counts = candidates.groupBy("window_end", "item_id").agg(
                F.max("cnt").alias("cnt")
            )
            tables.replace(
                top_n_by_count(counts, "item_id", top), previous_rankings, batch_id
            )

        messages = FeedInput(BEHAVIOR, source, ["item_id", "ts"], kind="lines")
        (slide_counts,) = job.staged(
            lambda behavior: [_count_views_per_slide(behavior, slide)],
            [VIEWS_PER_SLIDE],
            messages,
        )
        groups = assign_windows(slide_counts, size, slide, max_lateness).groupBy(
            "window", "item_id"
        )
        job.each_update(
            with_window_end(groups.agg(F.sum("views").alias("cnt"))), update_rankings
        )
    return tables.rankings.read()


def hot_items_sql_job(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    *,
    size: int = HOT_ITEM_WINDOWS.size,
    slide: int = HOT_ITEM_WINDOWS.slide,
    top: int = TOP_N,
    every: str | None = None,
) -> DataFrame:
    """Rank hot items with one SQL statement over the behaviour stream, emitting additions and retractions.

    Each batch runs the statement over the windows and items whose rank it can affect, and
    writes the changes to ``rankings``. Returns the rankings with all changes applied.
    """
    windows = SlidingWindow(size, slide)
    with Job(
        spark,
        "hot_items_sql",
        output,
        checkpoint,
        every,
        size=size,
        slide=slide,
        top=top,
    ) as job:
        slide_counts = job.state(replace(VIEWS_PER_SLIDE, time="ts"))
        rankings = job.table(build_ranking_layout("item_id bigint"))
        view_name = f"item_views_of_{job.id}"

        def update_rankings(behavior: DataFrame, batch_id: int) -> None:
            slide_counts.write(_count_views_per_slide(behavior, slide), batch_id)
            batch_counts = slide_counts.batch(batch_id)
            affected_periods = Periods.of(batch_counts).widened(size)
            previous_rankings = rankings.read(batch_id, affected_periods)
            candidates = (
                batch_counts.select("item_id")
                .union(previous_rankings.select("item_id"))
                .distinct()
            )
            previous_counts = slide_counts.read(
                batch_id, affected_periods.widened(size)
            ).join(candidates, "item_id", "left_semi")
            # An item has one row per slide and batch, so it is cheaper to shuffle before expanding into windows.
            item_views = batch_counts.unionByName(previous_counts).repartition(
                get_shuffle_partitions(spark), "item_id"
            )
            item_views.createOrReplaceTempView(view_name)
            ranked = analysis.rank_items_with_sql(
                spark, view_name, windows, top, analysis.PREAGGREGATED_RANKING_SQL
            )
            rankings.replace(
                ranked.filter(affected_periods.cover("window_end", MILLIS)),
                batch_id,
                previous_rankings,
            )
            spark.catalog.dropTempView(view_name)

        job.each_batch(
            update_rankings, FeedInput(BEHAVIOR, source, ["item_id", "behavior", "ts"])
        )
    return rankings.read().select("item_id", "window_end", "cnt", "row_num")


def behavior_sql_job(
    spark: SparkSession,
    sources: Sequence[Source | str],
    *,
    statement: str | None = None,
    view: str = "behavior",
    size: int = HOT_ITEM_WINDOWS.size,
    slide: int = HOT_ITEM_WINDOWS.slide,
    top: int = TOP_N,
) -> DataFrame:
    """Run custom SQL, by default the hot-item ranking, on the union of behaviour tables, files and topics.

    The temp view has ``user_id``, ``item_id``, ``category_id``, ``behavior`` and ``ts`` for every stored row and
    well-formed line, and stays registered. The statement may use ``:view``, ``:size``, ``:slide`` and ``:top``.
    """
    events = union_all(
        read_records(spark, BEHAVIOR, source).drop("seq") for source in sources
    )
    events.createOrReplaceTempView(view)
    return analysis.rank_items_with_sql(
        spark, view, SlidingWindow(size, slide), top, statement or analysis.RANKING_SQL
    )


def _count_views_per_slide(behavior: DataFrame, slide: int) -> DataFrame:
    views_by_slide = views(behavior).groupBy("item_id", floor_to("ts", slide))
    return views_by_slide.agg(F.max("ts").alias("ts"), F.count("*").alias("views"))
