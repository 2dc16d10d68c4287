"""Run a job's streaming queries and manage its output and checkpoint directories."""

import uuid
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptide.files import Location
from shoptide.operators.frames import drop_null_rows, create_empty_df, union_all
from shoptide.session import cached, run_concurrently, streaming_defaults
from shoptide.sinks.tables import Layout, Table
from shoptide.sources.feeds import Feed
from shoptide.sources.readers import Source, parse_and_validate, read_raw, with_seq
from shoptide.streaming import ordering

QUARANTINE = Layout(
    "quarantine", "feed string, seq bigint, reason string, text string, file string"
)

_JOB_NOTE, _END_NOTE = "_job.json", "_end.json"


@dataclass(frozen=True)
class FeedInput:
    """An input feed. Rows with a null ``required`` field are quarantined; a bare path is a source of ``kind``."""

    feed: Feed
    source: Source | str
    required: Sequence[str] = ()
    kind: str = "table"

    @property
    def origin(self) -> Source:
        return Source.of(self.source, self.kind)


class BatchMetadataLog:
    """Stores a small JSON value per batch, computed once and reused if the batch is retried."""

    def __init__(self, job: "Job", name: str):
        self._folder = Location(job.spark, f"{job.checkpoint}/notes/{name}")

    def get(self, batch_id: int, default: Any = None) -> Any:
        entry = self._folder.read_note(f"{batch_id}.json") if batch_id >= 0 else None
        return default if entry is None else entry["value"]

    def record(self, batch_id: int, compute_value: Callable[[], Any]) -> Any:
        if not (self._folder / f"{batch_id}.json").exists():
            self._folder.write_note(f"{batch_id}.json", {"value": compute_value()})
        return self.get(batch_id)


class Job:
    """Context manager for starting streaming queries and awaiting their termination on exit.

    By default, the job processes all available data and stops; rerunning it with the same directories resumes
    from the checkpoint. With a trigger interval ``every``, such as ``"10 seconds"``, it keeps running. ``finish``
    marks the end of input: the last batch flushes all pending results, and any further rows are rejected.
    ``parameters`` are the settings that the job's state depends on, and must not change between runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        output: str,
        checkpoint: str,
        every: str | None,
        finish: bool = False,
        **parameters,
    ):
        if every and finish:
            raise ValueError(
                "a job that keeps running has no end of its input to finish at"
            )
        self.spark, self.name = spark, name
        self.output = str(output)
        self.checkpoint = str(checkpoint)
        self._every, self._finish = every, finish
        self._queries: list[StreamingQuery] = []
        # Only the first run is guaranteed to have no uncommitted batch to replay before the new rows.
        self._takes_all_at_once = not Location(
            spark, f"{self.checkpoint}/{_JOB_NOTE}"
        ).exists()
        self.id = self._claim_folders({"job": name, "parameters": parameters})
        self._end = Location(spark, self.checkpoint).read_note(_END_NOTE)

    def __enter__(self) -> "Job":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        try:
            running = self._queries if exc_value is None else []
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            for query in self._queries:
                query.stop()

    def table(self, spec: Layout) -> Table:
        """Return a result table in the output directory."""
        return Table(self.spark, self.output, spec)

    def state(self, spec: Layout) -> Table:
        """Return an internal state table in the checkpoint directory."""
        return Table(self.spark, f"{self.checkpoint}/tables", spec)

    def has_ended(self, batch_id: int) -> bool:
        """Return whether the input is complete once this batch has been processed."""
        return self._end is not None and batch_id >= self._end["last_batch"]

    def each_batch(
        self, handler: Callable[..., None], *inputs: FeedInput, in_order: bool = False
    ) -> None:
        """Call ``handler(records, ..., batch_id)`` with each input's valid records, and quarantine the rest.

        A failed batch is retried with the same records and batch ID. With ``in_order``, every batch has higher
        ``seq`` values than earlier batches, and out-of-order input that would violate this fails the job.
        """
        query = self._start_batches("main", handler, inputs, in_order)
        empty_dfs = (
            [create_empty_df(self.spark, inp.feed.schema) for inp in inputs]
            if self._finish
            else []
        )
        self._end_after(
            query,
            lambda batch_id: handler(*empty_dfs, batch_id),
            self.table(QUARANTINE).next_batch,
        )

    def streams(self, *inputs: FeedInput) -> list[DataFrame]:
        """Stream each input's valid records for stateful operators. A separate query quarantines the rest."""
        if any(inp.origin.kind != "table" for inp in inputs):
            specs = [
                Layout(f"decoded_{inp.feed.name}", inp.feed.schema) for inp in inputs
            ]
            return self.staged(lambda *records: records, specs, *inputs)
        # Typed Parquet needs no decoding. The main query prunes columns; the quarantine query skips data without nulls.
        valid_dfs, rejected_dfs = [], []
        for inp in inputs:
            df = self._stream(inp.feed, inp.origin)
            has_null = " OR ".join(
                ["false", *(f"`{name}` IS NULL" for name in inp.required)]
            )
            valid_dfs.append(drop_null_rows(df, *inp.required))
            rejected_dfs.append(
                _tag_with_feed(
                    parse_and_validate(df.filter(has_null), inp.feed, inp.required),
                    inp.feed,
                )
            )
        self._start(
            "quarantine",
            _select_rejected_rows(union_all(rejected_dfs)),
            self.table(QUARANTINE).write,
        )
        return valid_dfs

    def staged(
        self, transform: Callable, specs: Sequence[Layout], *inputs: FeedInput
    ) -> list[DataFrame]:
        """Like ``streams``, but read from staging tables holding the output of ``transform(records, ...)``."""
        tables = [self.state(spec) for spec in specs]

        def write_staging_tables(*args) -> None:
            *records, batch_id = args
            for table, df in zip(tables, transform(*records)):
                table.write(df, batch_id)

        for table in tables:
            table.location.make_folder()
        query = self._start_batches("staging", write_staging_tables, inputs)
        if not self._every:
            query.awaitTermination()
        return [table.stream() for table in tables]

    def each_update(
        self, results: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``handler(batch_df, batch_id)`` with the rows updated by each batch of a stateful stream."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._begin(batch_id, takes_the_rest=True)
            # Spark commits a partition's state only once it is fully consumed, which a retried batch might skip.
            with cached(batch_df, eager=True):
                handler(batch_df, batch_id)

        def count_committed_batches() -> int:
            commits = Location(self.spark, f"{self.checkpoint}/main/commits").names()
            return max((int(name) + 1 for name in commits if name.isdigit()), default=0)

        def flush(batch_id: int) -> None:
            handler(
                create_empty_df(self.spark, results.schema.toNullable().toDDL()),
                batch_id,
            )

        self._end_after(
            self._start("main", results, process_batch, "update"),
            flush,
            count_committed_batches,
        )

    def _start_batches(
        self,
        name: str,
        handler: Callable,
        inputs: Sequence[FeedInput],
        in_order: bool = False,
    ) -> StreamingQuery:
        def process_load(df: DataFrame, load_id: int) -> None:
            # Assigning `seq` takes several passes, so cache Kafka messages to avoid refetching them from the broker.
            with (
                cached(df)
                if any(inp.origin.kind == "kafka" for inp in inputs)
                else nullcontext()
            ):
                if in_order:
                    self._take_in_ranges(handler, inputs, df, load_id)
                    return
                if name == "main":
                    self._begin(load_id, takes_the_rest=True)
                if len(inputs) > 1 and all(inp.origin.kind == "text" for inp in inputs):
                    self._take_batch(
                        handler,
                        inputs,
                        _validate_single_pass(inputs, df, load_id),
                        load_id,
                    )
                else:
                    self._take_batch(
                        handler,
                        inputs,
                        _validate_per_input(inputs, _assign_seq(inputs, df, load_id)),
                        load_id,
                    )

        def read_tagged_stream(inp: FeedInput) -> DataFrame:
            source = ordering.without_limits(inp.origin) if in_order else inp.origin
            return _tag_with_feed(
                self._stream(inp.feed, source, parts=source != inp.origin), inp.feed
            )

        return self._start(
            name, union_all(map(read_tagged_stream, inputs)), process_load
        )

    def _take_in_ranges(
        self,
        handler: Callable,
        inputs: Sequence[FeedInput],
        batch_df: DataFrame,
        load_id: int,
    ) -> None:
        """Process a Spark micro-batch as one or more batches of ascending ``seq``, skipping completed ones."""
        plan_log = BatchMetadataLog(self, "ranges")
        commit_log = BatchMetadataLog(self, "done")
        feed_dfs = {
            inp.feed.name: df
            for inp, df in zip(inputs, _assign_seq(inputs, batch_df, load_id))
        }
        previous_plan = plan_log.get(load_id - 1, {"batches": 0, "last_seq": {}})

        def plan_load() -> dict:
            num_batches = max(
                ordering.count_required_batches(
                    _select_feed_rows(batch_df, inp.feed), inp.origin
                )
                for inp in inputs
            )
            upper_bounds, last_seq = ordering.plan_seq_ranges(
                feed_dfs, num_batches, previous_plan["last_seq"]
            )
            return {
                "batches": previous_plan["batches"] + num_batches,
                "ends": upper_bounds,
                "last_seq": last_seq,
            }

        plan = plan_log.record(load_id, plan_load)
        for index, batch_id in enumerate(
            range(previous_plan["batches"], plan["batches"])
        ):
            self._begin(batch_id, takes_the_rest=batch_id + 1 == plan["batches"])
            range_dfs = [
                df.filter(ordering.in_seq_range(plan["ends"].get(feed, []), index))
                for feed, df in feed_dfs.items()
            ]
            commit_log.record(
                batch_id,
                partial(
                    self._take_batch,
                    handler,
                    inputs,
                    _validate_per_input(inputs, range_dfs),
                    batch_id,
                ),
            )

    def _take_batch(
        self,
        handler: Callable,
        inputs: Sequence[FeedInput],
        batch_df: DataFrame,
        batch_id: int,
    ) -> None:
        def quarantine_rejected_rows() -> None:
            self.table(QUARANTINE).write(_select_rejected_rows(batch_df), batch_id)

        def process_valid_rows() -> None:
            valid_df = batch_df.filter(F.isnull("reason"))
            handler(
                *[_select_feed_rows(valid_df, inp.feed) for inp in inputs], batch_id
            )

        # Rereading typed Parquet is as fast as reading a cache. Raw text is decoded and cached by the first write.
        if all(inp.origin.kind == "table" for inp in inputs):
            run_concurrently(self.spark, process_valid_rows, quarantine_rejected_rows)
        else:
            with cached(batch_df):
                quarantine_rejected_rows()
                process_valid_rows()

    def _stream(self, feed: Feed, source: Source, parts: bool = False) -> DataFrame:
        self._takes_all_at_once &= not ordering.get_batch_limits(source)
        return read_raw(self.spark, feed, source, streaming=True, parts=parts)

    def _start(
        self, name: str, stream: DataFrame, handler: Callable, mode: str = "append"
    ) -> StreamingQuery:
        writer = (
            stream.writeStream.queryName(f"{self.id}_{name}")
            .outputMode(mode)
            .trigger(**trigger(self._every))
        )
        with streaming_defaults(self.spark):
            query = writer.foreachBatch(handler).start(
                checkpointLocation=f"{self.checkpoint}/{name}"
            )
        self._queries.append(query)
        return query

    def _begin(self, batch_id: int, takes_the_rest: bool) -> None:
        """Write the end-of-input marker if this batch is known to be the last, and reject data past that marker."""
        if (
            self._end is None
            and self._finish
            and self._takes_all_at_once
            and takes_the_rest
        ):
            self._note_end(last_batch=batch_id, batches_with_rows=batch_id + 1)
        if self._end is not None and batch_id >= self._end["batches_with_rows"]:
            raise ValueError(
                f"the input of {self.checkpoint} was declared finished, yet more of it has come"
            )

    def _end_after(
        self,
        query: StreamingQuery,
        flush: Callable[[int], None],
        count_batches: Callable[[], int],
    ) -> None:
        """With ``finish``, await the query and run a final empty batch unless a data batch was marked as the last."""
        if not self._finish:
            return
        query.awaitTermination()
        if self._end is None:
            self._note_end(
                last_batch=(num_batches := count_batches()),
                batches_with_rows=num_batches,
            )
        if self._end["last_batch"] == self._end["batches_with_rows"]:
            flush(self._end["last_batch"])

    def _note_end(self, **end_marker: int) -> None:
        Location(self.spark, self.checkpoint).write_note(_END_NOTE, end_marker)
        self._end = end_marker

    def _claim_folders(self, job_config: dict) -> str:
        """Bind the output directory to the checkpoint, since batch IDs are only meaningful for that pair."""
        output = Location(self.spark, self.output)
        checkpoint = Location(self.spark, self.checkpoint)
        output_meta = output.read_note(_JOB_NOTE)
        checkpoint_meta = checkpoint.read_note(_JOB_NOTE)
        if output_meta is not None and output_meta != checkpoint_meta:
            raise ValueError(
                f"{self.output} was written with another checkpoint than {self.checkpoint}"
            )
        if checkpoint_meta is None:
            checkpoint_meta = job_config | {"id": f"{self.name}_{uuid.uuid4().hex}"}
            checkpoint.write_note(_JOB_NOTE, checkpoint_meta)
        elif checkpoint_meta | job_config != checkpoint_meta:
            raise ValueError(
                f"{self.checkpoint} belongs to {checkpoint_meta['job']} with the parameters {checkpoint_meta['parameters']}"
            )
        if output.read_note(_JOB_NOTE) is None:
            if (checkpoint / "main").exists():
                raise ValueError(
                    f"{self.checkpoint} has been used with another output than {self.output}"
                )
            output.write_note(_JOB_NOTE, checkpoint_meta)
        return checkpoint_meta["id"]


def trigger(every: str | None) -> dict:
    """Return trigger options: ``processingTime`` if an interval is given, otherwise ``availableNow``."""
    return {"processingTime": every} if every else {"availableNow": True}


def _assign_seq(
    inputs: Sequence[FeedInput], batch_df: DataFrame, load_id: int
) -> list[DataFrame]:
    """Split a batch into one DataFrame per input, each with a ``seq`` column."""
    return [
        with_seq(_select_feed_rows(batch_df, inp.feed), inp.origin, load_id)
        for inp in inputs
    ]


def _validate_per_input(
    inputs: Sequence[FeedInput], sequenced_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Parse and validate each input's sequenced rows, then union the results."""
    return union_all(
        _tag_with_feed(parse_and_validate(df, inp.feed, inp.required), inp.feed)
        for df, inp in zip(sequenced_dfs, inputs)
    )


def _validate_single_pass(
    inputs: Sequence[FeedInput], batch_df: DataFrame, load_id: int
) -> DataFrame:
    """Sequence, parse and validate a batch of text files without splitting it by feed.

    Spark can't push filters down into a micro-batch, so each per-feed pass would scan the files of every feed.
    """
    lines = batch_df.select(
        "feed", F.coalesce(*[inp.feed.name for inp in inputs]).alias("line")
    )
    # A batch's partitions are fixed, so these IDs are deterministic across passes.
    lines = lines.select(
        "feed", "line.*", F.monotonically_increasing_id().alias("read_order")
    )
    df = with_seq(lines, inputs[0].origin, load_id)
    reason_cols = [f"{inp.feed.name}_reason" for inp in inputs]
    for inp, reason_col in zip(inputs, reason_cols):
        # Each decoder sees only its own feed's text. It passes `seq` through unchanged, so pack the whole row into it.
        when_feed_matches = partial(F.when, F.col("seq.feed") == inp.feed.name)
        text_df = df.select(F.struct("*").alias("seq")).withColumn(
            "text", when_feed_matches(F.col("seq.text"))
        )
        record = when_feed_matches(F.struct("seq.seq", *inp.feed.fields)).alias(
            inp.feed.name
        )
        df = parse_and_validate(text_df, inp.feed, inp.required).select(
            "seq.*", record, when_feed_matches(F.col("reason")).alias(reason_col)
        )
    df = df.withColumn("reason", F.coalesce(*reason_cols)).drop(*reason_cols)
    return df.withColumns(
        {name: F.when(F.isnotnull("reason"), F.col(name)) for name in ("text", "file")}
    )


def _tag_with_feed(df: DataFrame, feed: Feed) -> DataFrame:
    """Tag rows with the feed name and nest their columns in a struct so they can be unioned with other feeds."""
    shared_cols = [
        name for name in ("seq", "reason", "text", "file") if "reason" in df.columns
    ]
    nested_cols = feed.columns if shared_cols else df.columns
    return df.select(
        F.lit(feed.name).alias("feed"),
        *shared_cols,
        F.struct(*nested_cols).alias(feed.name),
    )


def _select_feed_rows(df: DataFrame, feed: Feed) -> DataFrame:
    return df.filter(F.col("feed") == feed.name).select(f"{feed.name}.*")


def _select_rejected_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.isnotnull("reason")).select(
        "feed", "seq", "reason", "text", "file"
    )
