"""Test that streaming results are unaffected by batching, arrival order, restarts and crashes."""

import random
import threading

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from shoptide.cli import get_registered_queries
from shoptide.sinks import tables
from tests.streaming_cases import CASES, QUARANTINE_QUERIES
from tests.support import (
    assert_tables_equal,
    checked_ahead,
    append_file_atomically,
    plain_sql,
    run_sql,
)


def split_into_three_batches(table: pa.Table, in_seq_order: bool) -> list[pa.Table]:
    """Split the table into two large batches and a small one that leaves most results unchanged."""
    num_rows = table.num_rows
    table = (
        table.sort_by("seq")
        if in_seq_order
        else table.take(random.Random(num_rows).sample(range(num_rows), num_rows))
    )
    return [
        table[: num_rows // 2],
        table[num_rows // 2 : num_rows - 12],
        table[num_rows - 12 :],
    ]


@pytest.fixture(scope="module")
def power():
    """Yield a thread-local flag for failure injection.

    While a thread sets ``fails``, its jobs write all of a batch's outputs, then fail before Spark commits the batch.
    """
    failure_flag = threading.local()
    original_foreach_batch = DataStreamWriter.foreachBatch

    def patched_foreach_batch(writer, handler):
        def handle_and_fail(batch_df, batch_id):
            handler(batch_df, batch_id)
            if batch_df.columns != ["feed", "seq", "reason", "text", "file"]:
                raise RuntimeError("the power went out")

        return original_foreach_batch(
            writer,
            handle_and_fail if getattr(failure_flag, "fails", False) else handler,
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataStreamWriter, "foreachBatch", patched_foreach_batch)
        yield failure_flag


@pytest.fixture(scope="module")
def restarted(request, spark, crowded, power, tmp_path_factory):
    root = tmp_path_factory.mktemp("restarts")

    def check(name):
        case, case_dir = CASES[name], root / name
        inputs = {
            table: pq.read_table(crowded / f"{table}.parquet") for table in case.tables
        }
        batches_by_table = {
            table: split_into_three_batches(rows, case.needs_seq_order)
            for table, rows in inputs.items()
        }

        def append_batch_and_run(batch_index: int, crash: bool = False):
            power.fails = crash
            sources = [
                append_file_atomically(case_dir / table, batches[batch_index])
                for table, batches in batches_by_table.items()
            ]
            finish_kwargs = (
                {"finish": True} if case.needs_finish and batch_index == 2 else {}
            )
            return case.job(
                spark,
                *sources,
                str(case_dir / "output"),
                str(case_dir / "checkpoint"),
                **finish_kwargs,
            )

        append_batch_and_run(0)
        with pytest.raises(StreamingQueryException, match="the power went out"):
            append_batch_and_run(1, crash=True)
        result = append_batch_and_run(2)

        expected = run_sql(crowded, plain_sql(get_registered_queries()[name]))
        assert expected.num_rows
        assert_tables_equal(result, expected)

        quarantine_df = (
            tables.Table.open(spark, case_dir / "output" / "quarantine")
            .read()
            .filter("reason IS NOT NULL")
        )
        assert_tables_equal(
            quarantine_df.select("seq"),
            run_sql(crowded, " UNION ALL ".join(QUARANTINE_QUERIES[name])),
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tables, "BATCHES_PER_FOLDER", (2, 1))
        with checked_ahead(request, check) as checks:
            yield checks


@pytest.mark.parametrize("name", CASES)
def test_job_recovers_from_crash_before_batch_commit(restarted, name):
    restarted[name].result()


@pytest.fixture(scope="module")
def from_a_backlog(request, spark, crowded, tmp_path_factory):
    root = tmp_path_factory.mktemp("backlogs")

    def check(name):
        case, case_dir = CASES[name], root / name
        for table in case.tables:
            rows = pq.read_table(crowded / f"{table}.parquet").sort_by("seq")
            for start in (1, 0):
                append_file_atomically(case_dir / table, rows[start::2])
        sources = [f"{case_dir / table}?maxFilesPerTrigger=1" for table in case.tables]
        finish_kwargs = {"finish": True} if case.needs_finish else {}
        result = case.job(
            spark,
            *sources,
            str(case_dir / "output"),
            str(case_dir / "checkpoint"),
            **finish_kwargs,
        )

        assert_tables_equal(
            result, run_sql(crowded, plain_sql(get_registered_queries()[name]))
        )
        assert (
            tables.Table.open(spark, case_dir / "output" / "quarantine").next_batch()
            == 2
        )

    with checked_ahead(request, check) as checks:
        yield checks


@pytest.mark.parametrize(
    "name", [name for name, case in CASES.items() if case.needs_seq_order]
)
def test_interleaved_backlog_files_are_committed_in_seq_ranges(from_a_backlog, name):
    from_a_backlog[name].result()
