"""Parquet tables with exactly-once writes per batch ID.

Each batch is written to a hidden staging directory and then renamed to ``batch=N``, so commits are
atomic and a batch replayed after a failure is detected and skipped. Data is never overwritten.
A keyed table stores a changelog, which is resolved to the latest change per key on read.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptide.files import Location
from shoptide.functions.times import DAY
from shoptide.operators.changes import (
    ADD,
    get_added_rows,
    to_changelog,
    compute_changelog,
)
from shoptide.operators.frames import create_empty_df, union_all
from shoptide.operators.periods import Periods
from shoptide.operators.ranking import first_per_group

# Batches are periodically copied into compacted directories so that a long-running job opens few files. For a keyed
# table with no time column, the top compaction level is a snapshot that incorporates the previous snapshot.
BATCHES_PER_FOLDER = (1024, 32, 1)

_LAYOUT_NOTE = "_layout.json"


@dataclass(frozen=True)
class Layout:
    """A table's name, schema and storage layout.

    ``key`` enables updates; without one the table is append-only. Changes to a key are ordered by
    ``version``, if set, and then by batch. ``time`` names an epoch time column, in ``per_second``
    units per second, used to partition and sort files so that reads can be pruned by time range.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    version: str | None = None
    time: str | None = None
    per_second: int = 1


class Table:
    """A Parquet table under ``folder`` with the given layout. Assumes a single writer that numbers batches from 0."""

    def __init__(self, spark: SparkSession, folder: str, layout: Layout):
        self.spark, self.layout = spark, layout
        self.location = Location(spark, f"{folder}/{layout.name}")
        self._stored_schema = layout.schema + (", op string" if layout.key else "")
        self._stored_fields = StructType.fromDDL(self._stored_schema).fields
        self._folder_sizes = BATCHES_PER_FOLDER if layout.key or layout.time else (1,)
        self._snapshot_size = (
            BATCHES_PER_FOLDER[0] if layout.key and not layout.time else None
        )
        self.columns = [
            field.name for field in self._stored_fields if field.name != "op"
        ]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Table":
        """Open the existing table at ``path`` using its stored layout metadata."""
        location = Location(spark, path)
        metadata = location.read_note(_LAYOUT_NOTE)
        if metadata is None:
            raise FileNotFoundError(f"there is no table at {path}")
        folder, _, name = location.path.rpartition("/")
        return cls(
            spark,
            folder or ".",
            Layout(**metadata | {"name": name, "key": tuple(metadata["key"])}),
        )

    def next_batch(self) -> int:
        """Return the next batch ID, which equals the number of committed batches."""
        dir_names = self._parent(self._folder_sizes[0]).names()
        count = max(
            (
                int(name.removeprefix("batch=")) + 1
                for name in dir_names
                if name.startswith("batch=")
            ),
            default=0,
        )
        for size in self._folder_sizes[1:]:
            while self._folder(size, last=count + size - 1).exists():
                count += size
        return count

    def write(self, df: DataFrame, batch_id: int) -> Location | None:
        """Append a batch of rows, or of changes for a keyed table. Return its directory, or None if already committed."""
        if batch_id == 0 and not (self.location / _LAYOUT_NOTE).exists():
            self.location.write_note(_LAYOUT_NOTE, asdict(self.layout))
        for size, source_size in reversed(
            list(zip(self._folder_sizes, self._folder_sizes[1:]))
        ):
            if (
                batch_id
                and batch_id % size == 0
                and not self._folder(size, batch_id - 1).exists()
            ):
                log = self._load(source_size, batch_id - size, batch_id)
                if size == self._snapshot_size:
                    log = log.unionByName(self._load(size, 0, batch_id - size))
                compacted = (
                    self.last_changes(log)
                    if self.layout.key
                    else log.repartitionByRange(self.layout.time)
                )
                self._store(compacted, self._folder(size, batch_id - 1))
        batch_dir = self._folder(1, batch_id)
        if batch_dir.exists():
            return None
        self._store(df, batch_dir)
        return batch_dir

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert rows, replacing any existing rows with the same key."""
        self.write(to_changelog(df), batch_id)

    def replace(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        old_df: DataFrame | None = None,
    ) -> None:
        """Replace the stored rows in ``old_df`` (by default, the whole table) with ``df``, writing only the diff."""
        batch_id = self.next_batch() if batch_id is None else batch_id
        if batch_id == 0:
            self.upsert(df, batch_id)
        else:
            old_df = self.read(before=batch_id) if old_df is None else old_df
            self.write(compute_changelog(old_df, df.select(*self.columns)), batch_id)

    def read(
        self, before: int | None = None, during: Periods | None = None
    ) -> DataFrame:
        """Read the table, optionally as it was prior to batch ``before`` or filtered to the time ranges in ``during``."""
        before = self.next_batch() if before is None else before
        return self.rows_of(self.log(before, during), before)

    def around(
        self, df: DataFrame, before: int, keys: Sequence[str], reach: int = 0
    ) -> DataFrame:
        """Look up rows matching ``df`` on ``keys``, as they were prior to batch ``before``. Assumes few rows per key.

        If the table has a time column, only the time ranges of ``df``, padded by ``reach`` seconds each side, are read.
        """
        if before == 0:
            return self.read(before)
        periods = None
        if self.layout.time:
            periods = Periods.of(
                df, F.col(self.layout.time) / self.layout.per_second
            ).widened(reach)
        return self.rows_of(
            self.log(before, periods).join(
                df.select(*keys).distinct(), [*keys], "left_semi"
            ),
            before,
        )

    def batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by a single batch."""
        return self._load(1, batch_id, batch_id + 1).drop("batch", "epoch_day")

    def stream(self) -> DataFrame:
        """Read committed batches as a streaming DataFrame."""
        return self.spark.readStream.schema(self._stored_schema).parquet(
            self.location.path, recursiveFileLookup=True
        )

    def log(self, before: int, during: Periods | None = None) -> DataFrame:
        """Read the rows written prior to batch ``before``, including ``batch`` and, for keyed tables, ``op``."""
        level_dfs, start = [], 0
        for size in self._folder_sizes:
            # The latest batch has not been compacted yet.
            stop = before if size == 1 else max(before - 1, 0) // size * size
            if start < stop or size == 1:
                level_dfs.append(self._load(size, start, stop))
            start = stop
        df = union_all(level_dfs)
        if during is not None:
            df = df.filter(
                during.overlap("epoch_day", DAY)
                & during.cover(self.layout.time, self.layout.per_second)
            )
        return df.drop("epoch_day")

    def rows_of(self, log: DataFrame, before: int) -> DataFrame:
        """Apply the changes in ``log(before)``, or a subset of them, and return the resulting rows."""
        if self.layout.key:
            log = get_added_rows(log if before <= 1 else self.last_changes(log))
        return log.select(*self.columns)

    def last_changes(self, log: DataFrame) -> DataFrame:
        """Return the latest change per key in ``log``. Within a batch, additions take precedence over retractions."""
        newest_first = [F.desc(name) for name in (self.layout.version, "batch") if name]
        return first_per_group(
            log, self.layout.key, [*newest_first, F.col("op") != ADD]
        )

    def _parent(self, size: int) -> Location:
        return self.location if size == 1 else self.location / f"_merged_{size}"

    def _folder(self, size: int, last: int) -> Location:
        return self._parent(size) / f"batch={last}"

    def _store(self, df: DataFrame, folder: Location) -> None:
        df = df.selectExpr(
            *[
                f"CAST({f.name} AS {f.dataType.simpleString()})"
                for f in self._stored_fields
            ]
        )
        writer = df.write
        if self.layout.time:
            df = df.withColumn(
                "epoch_day",
                F.floor(F.col(self.layout.time) / (DAY * self.layout.per_second)),
            )
            writer = df.sortWithinPartitions(
                "epoch_day", self.layout.time
            ).write.partitionBy("epoch_day")
        staging_dir = self.location.draft()
        # The rename commits the batch, so no _SUCCESS marker is needed.
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(staging_dir.path)
        staging_dir.publish_as(folder)

    def _load(self, size: int, start: int, stop: int) -> DataFrame:
        base_path = self._parent(size).path
        paths = [
            f"{base_path}/batch={last}" for last in range(start + size - 1, stop, size)
        ]
        paths = paths[-1:] if size == self._snapshot_size else paths
        schema = f"{self._stored_schema}, batch bigint, epoch_day bigint"
        if not paths:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema).option("basePath", base_path).parquet(*paths)
        )
