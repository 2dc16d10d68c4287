"""Jobs that turn raw feeds into clean tables and topics."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.operators.frames import union_all
from shoptide.session import truncate_lineage
from shoptide.sinks.tables import Layout, Table
from shoptide.sinks.topics import FolderTopic, open_topic
from shoptide.sources.feeds import BEHAVIOR, get_feed
from shoptide.sources.readers import Source, read_texts
from shoptide.streaming.job import QUARANTINE, FeedInput, Job
from shoptide.streaming.windows import deduplicate_keys, with_event_time

ACCEPTED = Layout("accepted", "seq bigint, feed string, line string")
FAILURES = Layout(
    "failures", "feed string, seq bigint, reason string, text string", key=("feed",)
)
DISTINCT_EVENTS = Layout(
    "events",
    "user_id bigint, item_id bigint, category_id int, behavior string, ts bigint",
)


def ingest_job(
    spark: SparkSession,
    feed: str,
    source: Source | str,
    output: str,
    checkpoint: str,
    *,
    every: str | None = None,
) -> DataFrame:
    """Load a feed's raw lines or messages into a typed table, and quarantine malformed ones.

    Writes ``records``, which other jobs can read as a ``table`` source, and ``quarantine``. A rerun
    processes only new files. Returns one row per line, with ``ok`` false and null fields if it was malformed.
    """
    feed_spec = get_feed(feed)
    with Job(spark, "ingest", output, checkpoint, every, feed=feed) as job:
        records = job.table(Layout("records", feed_spec.schema))
        job.each_batch(records.write, FeedInput(feed_spec, source, kind="lines"))
    valid = records.read().select("seq", F.lit(True).alias("ok"), *feed_spec.fields)
    malformed = job.table(QUARANTINE).read().select("seq", F.lit(False).alias("ok"))
    return valid.unionByName(malformed, allowMissingColumns=True)


def strict_validation_job(
    spark: SparkSession, sources: Mapping[str, Source | str], output: str
) -> DataFrame:
    """Accept each feed only up to its first malformed record, and report that record.

    ``sources`` maps feed names to their raw sources. Writes ``accepted``, which other jobs can read as a
    ``mixed`` source, and ``failures``. Once the record is fixed, a rerun accepts the records that follow it.
    Returns the counts per feed.
    """
    feeds = {name: get_feed(name) for name in sources}
    raw_lines = {
        name: read_texts(spark, feeds[name], Source.of(source, "lines"))
        for name, source in sources.items()
    }
    decoded = _union_feeds(
        {
            name: feeds[name].decode(df).select("seq", "reason", "text")
            for name, df in raw_lines.items()
        }
    )
    summary = truncate_lineage(
        decoded.groupBy("feed").agg(
            F.count("*").alias("n_rows"),
            F.count("reason").alias("n_bad"),
            F.min(F.when(F.isnotnull("reason"), F.col("seq"))).alias("first_bad_seq"),
        )
    )

    # There is only one cutoff per feed. Inline them as literals so the filters are pushed down to the source scans.
    cutoff_seq = F.lit(None).cast("bigint")
    for row in summary.collect():
        cutoff_seq = F.when(F.col("feed") == row.feed, row.first_bad_seq).otherwise(
            cutoff_seq
        )
    Table(spark, output, FAILURES).replace(decoded.filter(F.col("seq") == cutoff_seq))

    accepted = Table(spark, output, ACCEPTED)
    valid_lines = (
        _union_feeds(raw_lines)
        .filter(cutoff_seq.isNull() | (F.col("seq") < cutoff_seq))
        .withColumnRenamed("text", "line")
    )
    accepted.write(
        valid_lines.join(accepted.read(), ["feed", "seq"], "left_anti"),
        accepted.next_batch(),
    )
    counts = valid_lines.groupBy("feed").agg(F.count("*").alias("n_accepted"))
    return summary.join(counts, "feed", "left").fillna(0, ["n_accepted"])


def publish_job(
    spark: SparkSession,
    source: Source | str,
    destination: str,
    *,
    topic: str = "hotitems",
    sink: str = "folder",
) -> DataFrame:
    """Publish each behavior line to a topic as one message without a key, unmodified and unvalidated.

    ``destination`` is the Kafka bootstrap servers or the broker folder. Returns the topic's messages as a consumer
    would read them from the earliest offset.
    """
    target = open_topic(spark, sink, destination, topic)
    producer_id = f"publish-{uuid.uuid4().hex}"
    lines = read_texts(spark, BEHAVIOR, Source.of(source, "lines")).filter(
        F.isnotnull("text")
    )
    if isinstance(target, FolderTopic):
        lines = target.queued(lines)
    target.publish(
        lines.withColumn("message_id", F.col("seq")), producer_id, batch_id=0
    )
    return target.read().select(
        "topic", F.col("value").cast("string"), F.octet_length("value").alias("n_bytes")
    )


def deduplicate_job(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    *,
    max_lateness: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate behavior events and write them to ``events``.

    ``max_lateness`` sets a watermark delay in seconds: older state is evicted and rows that late are dropped.
    """
    with Job(spark, "deduplicate", output, checkpoint, every) as job:
        table = job.table(DISTINCT_EVENTS)
        (events,) = job.streams(FeedInput(BEHAVIOR, source, ["ts"]))
        deduplicated = deduplicate_keys(
            with_event_time(events, max_lateness), [*table.columns, "event_time"]
        )
        job.each_update(deduplicated, table.write)
    return table.read()


def _union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        df.select(F.lit(name).alias("feed"), "*") for name, df in feeds.items()
    )
