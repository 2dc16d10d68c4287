"""Helpers for building small test inputs and comparing results."""

import importlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, suppress
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from shoptide.sinks.tables import Table
from shoptide.sinks.topics import FolderTopic

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


@contextmanager
def checked_ahead(request, check: Callable[[str], None]) -> Iterator[dict[str, Future]]:
    """Submit ``check(name)`` to a thread pool for each selected test that uses the requesting fixture.

    Spark jobs on small inputs are mostly idle, so running the cases sequentially would take several times as long.
    """
    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        try:
            yield {name: pool.submit(check, name) for name in names}
        finally:
            pool.shutdown(cancel_futures=True)


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of each Spark stage that ran in the block."""
    context = spark.sparkContext._jsc.sc()
    stages = []
    first_stage_id = context.dagScheduler().nextStageId()
    yield stages
    context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, context.dagScheduler().nextStageId()):
        # In a long-running session, skipped stages are quickly evicted from the status store.
        with suppress(Py4JJavaError):
            stages.append(context.statusStore().lastStageAttempt(stage_id))


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in (field.split() for field in schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def append_file_atomically(folder: Path, table: pa.Table) -> str:
    """Atomically write a table to a new Parquet part file in the folder."""
    folder.mkdir(parents=True, exist_ok=True)
    target = folder / f"part-{len(list(folder.iterdir()))}.parquet"
    pq.write_table(table, folder / "_draft")
    (folder / "_draft").rename(target)
    return str(folder)


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as sorted tuples, converting timezone-aware timestamps to naive UTC."""

    def normalize(value):
        if isinstance(value, datetime) and value.tzinfo:
            return value.astimezone(timezone.utc).replace(tzinfo=None)
        return (
            tuple(map(normalize, value.values())) if isinstance(value, dict) else value
        )

    table = result.toArrow() if isinstance(result, DataFrame) else result
    return in_order(
        tuple(map(normalize, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    )


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


class JobHarness:
    """Rerun a job after each input batch, reusing its input, output and checkpoint directories."""

    def __init__(self, spark, folder: Path):
        self.spark, self.folder = spark, folder

    def run(self, job, *deliveries, **parameters):
        sources = [
            append_file_atomically(self.folder / f"in{n}", make_arrow_table(*batch))
            for n, batch in enumerate(deliveries)
        ]
        return rows_of(
            job(
                self.spark,
                *sources,
                self.folder / "out",
                self.folder / "state",
                **parameters,
            )
        )

    def table(self, name: str) -> Table:
        return Table.open(self.spark, self.folder / "out" / name)

    def messages(self, topic: str) -> list[str]:
        messages_df = FolderTopic(self.spark, str(self.folder / "out"), topic).read()
        return [
            value.decode() for _, value in rows_of(messages_df.select("seq", "value"))
        ]

    def changes(self, name: str, *columns: str) -> list[list[tuple]]:
        """Return a keyed table's changelog per batch, asserting that every retraction matches an existing row."""
        table, row_counts = self.table(name), Counter()
        for batch_id in range(table.next_batch()):
            for *row, op in rows_of(table.batch(batch_id)):
                row_counts[tuple(row)] += 1 if op == "+" else -1
            assert set(row_counts.values()) <= {0, 1}
        return [
            rows_of(table.batch(batch_id).select("op", *columns))
            for batch_id in range(table.next_batch())
        ]


def run_sql(folder: Path, sql: str) -> pa.Table:
    """Run a DuckDB query with the folder's Parquet tables registered as views."""
    with duckdb.connect() as conn:
        for path in folder.glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(conn.sql(sql))


def plain_sql(query: Callable) -> str | None:
    """Return the reference SQL for a query, or None if it has no exact SQL equivalent."""
    module = importlib.import_module(query.__module__.replace(".queries", ".plain_sql"))
    return getattr(module, query.__name__.upper(), None)


def assert_tables_equal(result: DataFrame, expected: pa.Table) -> None:
    """Assert equal columns, types and rows (including duplicates), with a small tolerance for floating-point values."""
    assert result.columns == expected.column_names
    sort_keys = [(name, "ascending") for name in result.columns]
    actual_rows = result.toArrow().sort_by(sort_keys)
    expected_rows = expected.sort_by(sort_keys)
    if len(actual_rows) != len(expected_rows) or not all(
        map(_same_values, actual_rows.columns, expected_rows.columns)
    ):
        actual_rows = Counter(rows_of(actual_rows))
        expected_rows = Counter(rows_of(expected_rows))
        raise AssertionError(
            f"extra: {list(actual_rows - expected_rows)[:5]}\nmissing: {list(expected_rows - actual_rows)[:5]}"
        )


def _same_values(found: pa.ChunkedArray, wanted: pa.ChunkedArray) -> bool:
    if pa.types.is_floating(found.type):
        return np.allclose(
            found.to_numpy(), wanted.to_numpy(), rtol=1e-11, atol=0, equal_nan=True
        )
    return found.equals(
        wanted.cast(found.type) if pa.types.is_timestamp(found.type) else wanted
    )
