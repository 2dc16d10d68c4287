"""Streaming jobs that publish business metrics as ``(metric,key,value)`` messages.

``sink`` selects the sink type: ``kafka``, ``folder`` or ``console``. ``destination`` is the Kafka bootstrap servers
or the broker folder, which defaults to the job's ``output``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions.metrics import metric_text
from shoptide.functions.times import MILLIS, window_end
from shoptide.operators.frames import drop_null_rows, union_all
from shoptide.operators.timeline import (
    Timeline,
    next_non_null,
    running_total,
    with_global_row_number,
)
from shoptide.plans.sales.analysis import (
    LIVE_WINDOW_SECONDS,
    filter_inserts,
    is_late_for_window,
)
from shoptide.session import cached
from shoptide.sinks.tables import Layout
from shoptide.sinks.topics import Topic, header, open_topic
from shoptide.sources.feeds import TRADE, USER
from shoptide.sources.numbering import build_global_seq
from shoptide.sources.readers import Source
from shoptide.streaming.job import BatchMetadataLog, FeedInput, Job
from shoptide.streaming.state import RowWatermarkTracker, CarryoverState, add_to_totals

# Metric names and fixed keys that dashboards depend on. The keys translate to "site-wide sales" and "past 10 s".
REGISTRATIONS_METRIC = "MAccRegisterUserCntPerCity"
TOTAL_SALES = "MAccTradePrice"
TOTAL_SALES_KEY = "全站成交额"
RECENT_SALES = "lastTenSec_GMV"
RECENT_SALES_KEY = "过去10s"

METRIC_VALUES = Layout(
    "values",
    "metric string, metric_key string, window_end bigint, value decimal(28, 2)",
    key=("metric", "metric_key", "window_end"),
    time="window_end",
    per_second=MILLIS,
)
RUNNING_TOTALS = Layout(
    "totals", "metric_key string, value decimal(28, 2)", key=("metric_key",)
)
OPEN_WINDOWS = Layout("open_windows", "window_end bigint, gmv decimal(28, 2)")
UPDATES = Layout(
    "updates", "seq bigint, metric_key string, value decimal(28, 2), metric_text string"
)


def business_metrics_job(
    spark: SparkSession,
    users: Source | str,
    trades: Source | str,
    output: str,
    checkpoint: str,
    *,
    sink: str = "folder",
    destination: str | None = None,
    topic: str = "metrics",
    every: str | None = None,
) -> DataFrame:
    """Compute registrations per city, total sales, and ten-second sales from user and trade change messages.

    Each batch publishes its updated values with the headers ``seq`` and ``window_end``. Windows are published in order
    from a single task; city counts and total sales are published in parallel. The ten-second metric drops trades that
    arrive after their window has closed. Writes ``values`` and ``quarantine``, and returns the latest values.
    """
    metrics_topic = open_topic(spark, sink, destination, topic, default_folder=output)
    with Job(spark, "business_metrics", output, checkpoint, every) as job:
        watermark = RowWatermarkTracker(job)
        metric_values = job.table(METRIC_VALUES)

        def update_metrics(
            user_changes: DataFrame, trade_changes: DataFrame, batch_id: int
        ) -> None:
            sales = filter_inserts(trade_changes).select("seq", "ts", "total_price")
            price = F.col("total_price")
            on_time_sales = watermark.stamp(sales, batch_id).filter(
                ~is_late_for_window(LIVE_WINDOW_SECONDS)
            )
            increments = (
                _to_metric_increments(
                    _filter_registrations(user_changes),
                    REGISTRATIONS_METRIC,
                    F.col("city"),
                    F.lit(1),
                )
                .union(
                    _to_metric_increments(
                        sales, TOTAL_SALES, F.lit(TOTAL_SALES_KEY), price
                    )
                )
                .union(
                    _to_metric_increments(
                        on_time_sales,
                        RECENT_SALES,
                        F.lit(RECENT_SALES_KEY),
                        price,
                        window_end("ts", LIVE_WINDOW_SECONDS),
                    )
                )
            )
            add_to_totals(metric_values, increments, ["value"], batch_id)
            messages = with_global_row_number(
                metric_values.batch(batch_id), ["window_end", "metric", "metric_key"]
            ).select(
                build_global_seq(F.col("position"), batch_id),
                "window_end",
                F.concat_ws("/", F.lit(batch_id), *METRIC_VALUES.key).alias(
                    "message_id"
                ),
                metric_text(F.col("metric"), F.col("metric_key"), F.col("value")).alias(
                    "text"
                ),
            )
            metrics_topic.publish(
                messages,
                job.id,
                batch_id,
                in_order=F.col("text").startswith(f"({RECENT_SALES},"),
            )

        job.each_batch(
            update_metrics,
            FeedInput(USER, users, kind="lines"),
            FeedInput(TRADE, trades, kind="lines"),
            in_order=True,
        )
    return metric_values.read().withColumn("value", F.col("value").cast("double"))


def sales_windows_job(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    *,
    size: int = LIVE_WINDOW_SECONDS,
    sink: str = "folder",
    destination: str | None = None,
    topic: str = "recent_sales",
    every: str | None = None,
    finish: bool = False,
) -> DataFrame:
    """Publish sales per ten-second window exactly once and in order, so the topic ends with the latest window.

    A window closes on the first trade timestamped after its end, or at the end of the input if ``finish`` is set;
    late trades are dropped. Each message has the headers ``position`` (consecutive, starting at 1), ``window_end``
    and ``closed_seq`` (the trade that closed the window). Returns the messages as read back from the topic.
    """
    sales_topic = open_topic(spark, sink, destination, topic, default_folder=output)
    with Job(
        spark, "sales_windows", output, checkpoint, every, finish, size=size
    ) as job:
        watermark = RowWatermarkTracker(job)
        open_windows = CarryoverState(job, OPEN_WINDOWS)
        sent_counts = BatchMetadataLog(job, "sent")

        def publish_closed_windows(changes: DataFrame, batch_id: int) -> None:
            prices = filter_inserts(changes).selectExpr(
                "seq", "ts", "total_price AS gmv"
            )
            with cached(watermark.stamp(prices, batch_id)) as trades:
                on_time_sales = trades.filter(~is_late_for_window(size)).select(
                    window_end("ts", size), "gmv"
                )
                windows = (
                    on_time_sales.union(open_windows.take(batch_id))
                    .groupBy("window_end")
                    .agg(F.sum("gmv").alias("gmv"))
                )
                is_closed = watermark.is_past(
                    F.col("window_end") / MILLIS, batch_id + 1
                )
                open_windows.leave(windows.filter(~is_closed), batch_id)
                closed_windows = windows.filter(is_closed)
                last_position = sent_counts.get(batch_id - 1, 0)
                sent_counts.record(
                    batch_id, lambda: last_position + closed_windows.count()
                )
                sales_topic.publish(
                    _build_window_messages(closed_windows, trades, last_position),
                    job.id,
                    batch_id,
                    in_order=True,
                )

        job.each_batch(
            publish_closed_windows,
            FeedInput(TRADE, source, kind="lines"),
            in_order=True,
        )
    text = F.col("value").cast("string")
    return sales_topic.read().select(
        *[
            header(name).cast("bigint").alias(name)
            for name in ("position", "window_end", "closed_seq")
        ],
        F.regexp_extract(text, r",([^,]*)\)$", 1).cast("double").alias("gmv"),
        text.alias("metric_text"),
    )


def registrations_job(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    *,
    sink: str = "folder",
    destination: str | None = None,
    topic: str = "metrics",
    every: str | None = None,
) -> DataFrame:
    """For each new user, publish the running registration count for their city.

    The messages are also written to ``updates`` and returned.
    """
    metrics_topic = open_topic(spark, sink, destination, topic, default_folder=output)
    with Job(spark, "registrations", output, checkpoint, every) as job:
        metric = _RunningMetric(job, REGISTRATIONS_METRIC, metrics_topic)

        def count_registrations(changes: DataFrame, batch_id: int) -> None:
            metric.add(
                _filter_registrations(changes), F.col("city"), F.lit(1), batch_id
            )

        job.each_batch(
            count_registrations, FeedInput(USER, source, kind="lines"), in_order=True
        )
    return metric.updates.read().selectExpr(
        "seq", "metric_key AS city", "bigint(value) AS registered", "metric_text"
    )


def running_sales_job(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    *,
    sink: str = "folder",
    destination: str | None = None,
    topic: str = "metrics",
    every: str | None = None,
) -> DataFrame:
    """For each new trade, publish the running total of site-wide sales.

    The messages are also written to ``updates`` and returned.
    """
    metrics_topic = open_topic(spark, sink, destination, topic, default_folder=output)
    with Job(spark, "running_sales", output, checkpoint, every) as job:
        metric = _RunningMetric(job, TOTAL_SALES, metrics_topic)

        def accumulate_sales(changes: DataFrame, batch_id: int) -> None:
            metric.add(
                filter_inserts(changes),
                F.lit(TOTAL_SALES_KEY),
                F.col("total_price"),
                batch_id,
            )

        job.each_batch(
            accumulate_sales, FeedInput(TRADE, source, kind="lines"), in_order=True
        )
    return metric.updates.read().selectExpr(
        "seq", "double(value) AS gmv", "metric_text"
    )


class _RunningMetric:
    """Maintains running totals per key in arrival order and publishes an update for every record."""

    def __init__(self, job: Job, name: str, topic: Topic):
        self._name = name
        self._topic = topic
        self._producer = job.id
        self._totals = job.state(RUNNING_TOTALS)
        self.updates = job.table(UPDATES)

    def add(
        self, records: DataFrame, key: Column, amount: Column, batch_id: int
    ) -> None:
        increments = records.select(
            "seq", key.alias("metric_key"), amount.alias("value")
        )
        # A key's stored total has a null seq, so it sorts before the batch's records.
        amounts = union_all(
            [increments, self._totals.around(increments, batch_id, ["metric_key"])]
        )
        running_totals = (
            Timeline(amounts, ["metric_key"], ["seq"])
            .scan(value=running_total(F.col("value")))
            .rows
        )
        text = metric_text(F.lit(self._name), F.col("metric_key"), F.col("value"))
        self.updates.write(
            drop_null_rows(running_totals, "seq").withColumn("metric_text", text),
            batch_id,
        )

        batch_updates = self.updates.batch(batch_id)
        self._totals.upsert(
            batch_updates.groupBy("metric_key").agg(
                F.max_by("value", "seq").alias("value")
            ),
            batch_id,
        )
        messages = batch_updates.selectExpr(
            "seq", "seq AS message_id", "metric_text AS text"
        )
        self._topic.publish(messages, self._producer, batch_id)


def _build_window_messages(
    closed_windows: DataFrame, trades: DataFrame, last_position: int
) -> DataFrame:
    """Build one message per closed window, numbered from ``last_position + 1``.

    Only trades that advance the watermark can close a window, and those trades are in event-time order. When they
    are merged with the windows by time, the first trade after each window is therefore the one that closed it.
    """
    watermark_advances = trades.filter("high_water IS NULL OR ts > high_water").select(
        "seq", (F.col("ts") * MILLIS - 1).alias("at")
    )
    timeline = Timeline(
        union_all(
            [closed_windows.withColumn("at", F.col("window_end")), watermark_advances]
        ),
        [],
        ["at"],
    )
    is_window = F.isnotnull("window_end")
    rows = timeline.scan(
        closed_seq=next_non_null(F.col("seq")),
        count=running_total(is_window.cast("int")),
    ).rows
    position = F.col("count") + last_position
    text = metric_text(
        F.lit(RECENT_SALES), F.lit(RECENT_SALES_KEY), F.col("gmv")
    ).alias("text")
    position_cols = [position.alias(name) for name in ("seq", "message_id", "position")]
    return rows.filter(is_window).select(
        *position_cols, "window_end", "closed_seq", text
    )


def _filter_registrations(changes: DataFrame) -> DataFrame:
    return drop_null_rows(filter_inserts(changes), "city")


def _to_metric_increments(
    df: DataFrame,
    metric: str,
    key: Column,
    value: Column,
    window_end_col: Column | None = None,
) -> DataFrame:
    window_end_col = F.lit(0) if window_end_col is None else window_end_col
    return df.select(F.lit(metric), key, window_end_col, value).toDF(
        "metric", "metric_key", "window_end", "value"
    )
