"""Batch and streaming readers for feeds stored in tables, text files or topics."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.files import Location
from shoptide.sources.feeds import Feed
from shoptide.sources.numbering import number_kafka_messages, number_lines

SOURCE_KINDS = ("table", "lines", "mixed", "text", "topic", "kafka")

# By default, a file stream ignores files more than a week older than the newest file it has read.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Source:
    """A feed's source configuration. ``options``, such as ``maxFilesPerTrigger``, are passed to the Spark reader.

    * ``table``: Parquet with the feed's typed columns;
    * ``lines``: Parquet with ``seq`` and the raw ``line`` or ``message``;
    * ``mixed``: Parquet with ``seq``, ``feed`` and ``line``, containing multiple feeds;
    * ``text``: plain text or headerless CSV files, one record per line;
    * ``topic``: a topic directory written by the ``folder`` sink;
    * ``kafka``: ``servers/topic``, read from the earliest offset.
    """

    kind: str
    location: str
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if self.kind not in SOURCE_KINDS:
            raise ValueError(
                f"unknown kind of source {self.kind!r}; choose from {', '.join(SOURCE_KINDS)}"
            )

    @classmethod
    def of(cls, source: "Source | str", default_kind: str = "table") -> "Source":
        """Accept a Source, ``kind:location?option=value``, or a bare location of ``default_kind``."""
        if isinstance(source, Source):
            return source
        match = re.fullmatch(
            rf"(?:({'|'.join(SOURCE_KINDS)}):)?(.*?)(?:\?([\w.]+=.*))?", str(source)
        )
        kind, location, options = match.groups()
        return cls(kind or default_kind, location, dict(parse_qsl(options)))


def read_raw(
    spark: SparkSession,
    feed: Feed,
    source: Source,
    streaming: bool = False,
    parts: bool = False,
) -> DataFrame:
    """Read a source without parsing. With ``parts``, Parquet rows get a ``part`` column with file path and size."""
    if source.kind == "kafka":
        reader = spark.readStream if streaming else spark.read
        messages = reader.format("kafka").options(**build_kafka_options(source)).load()
        return messages.select("topic", "partition", "offset", "timestamp", "value")
    if source.kind == "text":
        block = F.struct(
            "_metadata.file_modification_time",
            "_metadata.file_path",
            "_metadata.file_block_start",
        )
        lines = _read_files(spark, source, "text", "value string", streaming)
        return lines.select(block.alias("block"), F.col("value").alias("text"))

    metadata_cols = (
        [F.struct("_metadata.file_path", "_metadata.file_size").alias("part")]
        if parts
        else []
    )
    if source.kind == "table":
        return _read_files(spark, source, "parquet", feed.schema, streaming).select(
            *feed.columns, *metadata_cols
        )
    if source.kind == "mixed":
        lines = _read_files(
            spark, source, "parquet", "seq bigint, feed string, line string", streaming
        )
        return lines.filter(F.col("feed") == feed.name).select(
            "seq", F.col("line").alias("text"), *metadata_cols
        )
    payload_col, data_type = (
        ("value", "binary") if source.kind == "topic" else (feed.text_column, "string")
    )
    lines = _read_files(
        spark, source, "parquet", f"seq bigint, {payload_col} {data_type}", streaming
    )
    return lines.select(
        "seq", F.col(payload_col).cast("string").alias("text"), *metadata_cols
    )


def with_seq(raw_df: DataFrame, source: Source, load_id: int = 0) -> DataFrame:
    """Add ``seq`` to ``read_raw`` output if the source has none. A higher ``load_id`` yields higher values."""
    if source.kind == "text":
        return number_lines(raw_df, load_id)
    return number_kafka_messages(raw_df, load_id) if source.kind == "kafka" else raw_df


def parse_and_validate(
    df: DataFrame, feed: Feed, required_fields: Sequence[str] = ()
) -> DataFrame:
    """Parse sequenced rows into typed fields, setting ``reason``, ``text`` and source ``file`` on rejected rows.

    A row is rejected if it is malformed or any of ``required_fields`` is null. ``file`` is only set for text files.
    """
    null_string = F.lit(None).cast("string")
    if "text" not in df.columns:
        as_json = F.to_json(F.struct(*feed.fields), {"ignoreNullFields": "false"})
        df = df.withColumns(
            {"reason": null_string, "text": as_json, "file": null_string}
        )
    elif "file" not in df.columns:
        df = feed.decode(df).withColumn("file", null_string)
    else:
        # Decoders pass `seq` through unchanged, so pack `file` into it.
        df = feed.decode(df.withColumn("seq", F.struct("seq", "file")))
        df = df.withColumns({"file": F.col("seq.file"), "seq": F.col("seq.seq")})
    reason = F.coalesce(
        "reason", *[F.when(F.isnull(name), f"null {name}") for name in required_fields]
    )
    diagnostic_cols = [
        F.when(reason.isNotNull(), F.col(name)).alias(name) for name in ("text", "file")
    ]
    return df.select(*feed.columns, reason.alias("reason"), *diagnostic_cols)


def read_feed(
    spark: SparkSession, feed: Feed, source: Source, required_fields: Sequence[str] = ()
) -> DataFrame:
    """Batch-read a feed's valid and rejected rows, as returned by ``parse_and_validate``."""
    return parse_and_validate(
        with_seq(read_raw(spark, feed, source), source), feed, required_fields
    )


def read_records(
    spark: SparkSession, feed: Feed, source: Source | str, default_kind: str = "table"
) -> DataFrame:
    """Batch-read a feed's valid records."""
    return (
        read_feed(spark, feed, Source.of(source, default_kind))
        .filter(F.isnull("reason"))
        .select(*feed.columns)
    )


def read_texts(spark: SparkSession, feed: Feed, source: Source) -> DataFrame:
    """Batch-read a feed's raw records as ``seq`` and ``text``."""
    if source.kind == "table":
        raise ValueError("a table source has no raw text to read")
    return with_seq(read_raw(spark, feed, source), source).select("seq", "text")


def parse_with_stable_ids(raw_df: DataFrame, feed: Feed, source: Source) -> DataFrame:
    """Return the valid records in ``read_raw`` output, with an ``origin`` and ``seq`` that are stable across reads.

    These are the file path and line number for text files, or the topic partition and offset for Kafka. Other
    sources already provide a ``seq`` that is unique across the feed, so their origin is empty.
    """
    if source.kind == "text":
        df = number_lines(raw_df, per_file=True).withColumnRenamed("file", "origin")
    elif source.kind == "kafka":
        df = raw_df.selectExpr(
            "concat_ws('/', topic, partition) AS origin",
            "offset AS seq",
            "string(value) AS text",
        )
    else:
        return (
            parse_and_validate(raw_df, feed)
            .filter(F.isnull("reason"))
            .select(F.lit("").alias("origin"), *feed.columns)
        )
    records = feed.decode(df.withColumn("seq", F.struct("origin", "seq")))
    return records.filter(F.isnull("reason")).select("seq.*", *feed.fields)


def build_kafka_options(source: Source) -> dict[str, str]:
    servers, _, topic = source.location.removeprefix("//").rpartition("/")
    if not servers or not topic:
        raise ValueError(f"a Kafka source is servers/topic, not {source.location!r}")
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        **source.options,
    }


def _read_files(
    spark: SparkSession, source: Source, file_format: str, schema: str, streaming: bool
) -> DataFrame:
    location = source.location
    reader = (
        spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
        if streaming
        else spark.read
    )
    if streaming and Location(spark, location).is_file():
        # File streams require a directory or glob, so convert a single file path to a glob.
        location = f"{location[:-1]}[{location[-1]}]"
    options = {
        "recursiveFileLookup": source.kind in ("text", "topic"),
        **source.options,
    }
    return reader.format(file_format).schema(schema).options(**options).load(location)
