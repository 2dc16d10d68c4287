"""Message topic sinks: Kafka, a file-based broker substitute, or the console."""

from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.files import Location
from shoptide.operators.frames import create_empty_df, union_all
from shoptide.sinks.console import format_labelled_line, print_lines
from shoptide.sinks.tables import Layout, Table

_MESSAGE_SCHEMA = "seq bigint, topic string, key binary, value binary, headers array<struct<key:string, value:binary>>"


class Topic(Protocol):
    def publish(
        self,
        messages: DataFrame,
        producer: str,
        batch_id: int,
        in_order: Column | bool = False,
    ) -> None:
        """Publish one message with a null key for each row of ``seq``, ``message_id`` and ``text``.

        ``seq`` and any extra columns become headers, so that consumers can restore the order of messages sent by
        parallel tasks. With ``in_order``, a single task sends them in ``seq`` order, which is intended for a few rows
        per window or key. If ``in_order`` is a predicate, only matching messages go through that task.
        """

    def read(self) -> DataFrame:
        """Read the ``topic``, ``key``, ``value`` and ``headers`` of all retained messages, from the earliest offset."""


def to_kafka_records(
    messages: DataFrame, topic: str, producer: str, in_order: bool = False
) -> DataFrame:
    """Convert messages to the Kafka sink schema, with a UTF-8 value and ``producer/message_id`` as the first header."""
    header_values = {"message_id": F.concat_ws("/", F.lit(producer), "message_id")}
    header_values |= {
        name: F.col(name).cast("string")
        for name in messages.columns
        if name not in ("message_id", "text")
    }
    headers = [
        F.struct(F.lit(name).alias("key"), value.cast("binary").alias("value"))
        for name, value in header_values.items()
    ]
    records = messages.select(
        "seq",
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.col("text").cast("binary").alias("value"),
        F.array(*headers).alias("headers"),
    )
    return records.repartition(1).sortWithinPartitions("seq") if in_order else records


def to_partitioned_kafka_records(
    messages: DataFrame, topic: str, producer: str, in_order: Column | bool = False
) -> DataFrame:
    """Apply ``to_kafka_records`` and add ``partition``: 0 for ``in_order`` messages, else null to let Kafka assign it."""
    if isinstance(in_order, Column):
        needs_ordering = in_order.eqNullSafe(True)
        return union_all(
            [
                to_partitioned_kafka_records(
                    messages.filter(needs_ordering == ordered), topic, producer, ordered
                )
                for ordered in (False, True)
            ]
        )
    # Kafka guarantees ordering only within a partition.
    partition = F.lit(0 if in_order else None).cast("int")
    return to_kafka_records(messages, topic, producer, in_order).withColumn(
        "partition", partition
    )


def header(name: str) -> Column:
    """Extract the named header as a string from messages read from a topic."""
    return F.try_element_at(F.map_from_entries("headers"), F.lit(name)).cast("string")


class KafkaTopic:
    """Kafka sink with at-least-once delivery: a failed batch is resent with the same ``message_id`` headers."""

    def __init__(self, spark: SparkSession, bootstrap_servers: str, name: str):
        self.spark, self.name = spark, name
        self.options = {"kafka.bootstrap.servers": bootstrap_servers}

    def publish(
        self,
        messages: DataFrame,
        producer: str,
        batch_id: int,
        in_order: Column | bool = False,
    ) -> None:
        records = to_partitioned_kafka_records(
            messages, self.name, producer, in_order
        ).drop("seq")
        records.write.format("kafka").options(**self.options).save()

    def read(self) -> DataFrame:
        return (
            self.spark.read.format("kafka")
            .options(**self.options, subscribe=self.name, includeHeaders=True)
            .load()
        )


class FolderTopic:
    """File-based sink with exactly-once delivery to ``<broker_dir>/<name>``, readable by jobs as a ``topic`` source."""

    def __init__(self, spark: SparkSession, broker_dir: str, name: str):
        self.spark, self.name = spark, name
        self.location = Location(spark, f"{broker_dir}/{name}")

    def publish(
        self,
        messages: DataFrame,
        producer: str,
        batch_id: int,
        in_order: Column | bool = False,
    ) -> None:
        table = Table(self.spark, self.location.path, Layout(producer, _MESSAGE_SCHEMA))
        table.write(
            to_partitioned_kafka_records(messages, self.name, producer, in_order),
            batch_id,
        )

    def read(self) -> DataFrame:
        if not self.location.exists():
            return create_empty_df(self.spark, _MESSAGE_SCHEMA)
        return self.spark.read.schema(_MESSAGE_SCHEMA).parquet(
            self.location.path, recursiveFileLookup=True
        )

    def queued(self, messages: DataFrame) -> DataFrame:
        """Shift the ``seq`` of new messages to start after the topic's maximum, keeping it unique across loads."""
        max_existing_seq = (
            self.read().agg(F.max("seq")).first()[0] if self.location.exists() else None
        )
        if max_existing_seq is None:
            return messages
        min_new_seq = messages.agg(F.min("seq")).first()[0]
        return messages.withColumn(
            "seq", F.col("seq") - F.lit(min_new_seq) + max_existing_seq + 1
        )


class ConsoleTopic:
    """Console sink that prints messages in order, prefixed with the topic name. A retried batch is printed again."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name

    def publish(
        self,
        messages: DataFrame,
        producer: str,
        batch_id: int,
        in_order: Column | bool = False,
    ) -> None:
        print_lines(
            messages.orderBy("seq").select(
                format_labelled_line(F.lit(self.name), F.col("text"))
            )
        )

    def read(self) -> DataFrame:
        return create_empty_df(self.spark, _MESSAGE_SCHEMA)


_TOPIC_CLASSES = {"kafka": KafkaTopic, "folder": FolderTopic}


def open_topic(
    spark: SparkSession,
    sink: str,
    destination: str | None,
    name: str,
    default_folder: str | None = None,
) -> Topic:
    """Open topic ``name`` on the given ``sink``. ``destination`` is the Kafka bootstrap servers or broker directory."""
    if sink == "console":
        return ConsoleTopic(spark, name)
    if sink not in _TOPIC_CLASSES:
        raise ValueError(
            f"unknown sink {sink!r}; choose from {', '.join(_TOPIC_CLASSES)}, console"
        )
    destination = destination or (default_folder if sink == "folder" else None)
    if not destination:
        raise ValueError(f"the {sink} sink needs a destination")
    return _TOPIC_CLASSES[sink](spark, destination, name)
