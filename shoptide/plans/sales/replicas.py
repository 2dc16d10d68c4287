"""Change data capture (CDC) streaming jobs that apply the database's inserts, updates and deletes.

The jobs read every record in a message. For each id, the change with the highest ``seq`` takes precedence regardless
of its batch, so redelivered or out-of-order batches never restore a stale row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions.times import HOUR, MILLIS, window_end
from shoptide.operators.changes import ADD, to_changelog
from shoptide.operators.ranking import first_per_group
from shoptide.sinks.tables import Layout
from shoptide.sources.feeds import TRADE_RECORDS, USER_RECORDS
from shoptide.sources.readers import Source
from shoptide.streaming.job import FeedInput, Job
from shoptide.streaming.state import add_to_totals
from shoptide.streaming.windows import track_distinct_values

USERS = Layout(
    "users",
    "id string, user_name string, city string, last_seq bigint",
    key=("id",),
    version="last_seq",
)
TRADES = Layout(
    "trades",
    "id bigint, order_id bigint, buy_count int, p_id string, total_price decimal(14, 2), create_time timestamp, "
    "user_id bigint, order_status string, last_seq bigint",
    key=("id",),
    version="last_seq",
)
BOOKINGS = Layout(
    "bookings",
    "id bigint, last_seq bigint, live boolean, window_end bigint, order_status string, gmv decimal(14, 2)",
)
NET_SALES = Layout(
    "totals",
    "window_end bigint, order_status string, trades bigint, gmv decimal(28, 2)",
    key=("window_end", "order_status"),
    time="window_end",
    per_second=MILLIS,
)


def last_changes(records: DataFrame) -> DataFrame:
    """Return the latest change per id, by ``seq`` then position in the message, as a changelog with ``last_seq``."""
    changes = records.filter(F.col("change_type").isin("INSERT", "UPDATE", "DELETE"))
    latest = first_per_group(
        changes, ["id"], [F.desc("seq"), F.desc("place")]
    ).withColumnRenamed("seq", "last_seq")
    return to_changelog(latest, F.col("change_type") != "DELETE")


def user_table_job(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    *,
    every: str | None = None,
) -> DataFrame:
    """Apply changes to the ``users`` table. Malformed messages and records without an id go to ``quarantine``."""
    with Job(spark, "user_table", output, checkpoint, every) as job:
        users = job.table(USERS)

        def merge_changes(records: DataFrame, batch_id: int) -> None:
            users.write(last_changes(records), batch_id)

        job.each_batch(
            merge_changes, FeedInput(USER_RECORDS, source, ["id"], kind="lines")
        )
    return users.read()


def trade_table_job(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    *,
    every: str | None = None,
) -> DataFrame:
    """Apply changes to the typed ``trades`` table. Malformed messages and invalid records go to ``quarantine``."""
    with Job(spark, "trade_table", output, checkpoint, every) as job:
        trades = job.table(TRADES)

        def merge_changes(records: DataFrame, batch_id: int) -> None:
            trades.write(
                last_changes(records).withColumn(
                    "create_time", F.timestamp_seconds("ts")
                ),
                batch_id,
            )

        job.each_batch(merge_changes, FeedInput(TRADE_RECORDS, source, kind="lines"))
    return trades.read().withColumn("total_price", F.col("total_price").cast("double"))


def net_sales_job(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    *,
    size: int = HOUR,
    every: str | None = None,
) -> DataFrame:
    """Maintain hourly sales by order status in ``totals``, adjusting for redelivered, repriced and deleted trades.

    A changed trade is retracted from its previous total and added to its new one. A total with no remaining
    trades is deleted. The state store holds each trade's bookings, at most one per batch, so a
    batch reads only the affected trades and totals.
    """

    def build_bookings(records: DataFrame) -> list[DataFrame]:
        group_cols = {
            "window_end": window_end("ts", size),
            "order_status": F.coalesce("order_status", F.lit("")),
        }
        return [
            last_changes(records).withColumns(
                group_cols | {"live": F.col("op") == ADD, "gmv": F.col("total_price")}
            )
        ]

    def build_deltas(trades: DataFrame, state_col: str, sign: int) -> DataFrame:
        latest_booking = F.array_max(
            F.transform(state_col, lambda booking: booking.dropFields("batch_time"))
        )
        active_bookings = trades.select(F.inline(F.array(latest_booking))).filter(
            "live"
        )
        return active_bookings.withColumns(
            {"trades": F.lit(sign), "gmv": F.col("gmv") * sign}
        ).select(*totals.columns)

    def update_totals(trades: DataFrame, batch_id: int) -> None:
        deltas = build_deltas(trades, "after", 1).union(
            build_deltas(trades, "before", -1)
        )
        add_to_totals(
            totals, deltas, ["trades", "gmv"], batch_id, keep=F.col("trades") > 0
        )

    with Job(spark, "net_sales", output, checkpoint, every, size=size) as job:
        totals = job.table(NET_SALES)
        (changes,) = job.staged(
            build_bookings, [BOOKINGS], FeedInput(TRADE_RECORDS, source, kind="lines")
        )
        job.each_update(
            track_distinct_values(changes, ["id"], changes.columns[1:]), update_totals
        )
    return totals.read().withColumn("gmv", F.col("gmv").cast("double"))
