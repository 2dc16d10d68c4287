import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shoptide.operators.periods import Periods
from shoptide.sinks import tables
from shoptide.sinks.tables import Layout, Table
from tests.support import frame, rows_of

SCHEMA = "id bigint, ts bigint"
KEYED_LAYOUT = Layout("things", SCHEMA, key=("id",), time="ts")


def test_batch_writes_are_idempotent_and_atomic(spark, tmp_path):
    table = Table(spark, str(tmp_path), Layout("things", SCHEMA))
    assert rows_of(table.read()) == []
    with pytest.raises(PySparkException):
        table.write(
            spark.range(4, numPartitions=4).withColumn("ts", 1 / (F.col("id") - 3)), 0
        )
    assert table.next_batch() == 0

    assert table.write(frame(spark, SCHEMA, [(1, 1)]), 0)
    assert not table.write(frame(spark, SCHEMA, [(1, 1)]), 0)
    assert rows_of(table.read()) == [(1, 1)]
    assert rows_of(spark.read.parquet(table.location.path)) == [(1, 1, 0)]


def test_replace_writes_only_changed_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path), KEYED_LAYOUT)
    initial_rows = [(1, 10), (2, 20), (3, 30)]
    updated_rows = [(1, 10), (2, 900_000), (4, -40)]
    for rows in (initial_rows, updated_rows, updated_rows):
        table.replace(frame(spark, SCHEMA, rows))

    assert rows_of(table.batch(1)) == [
        (2, 20, "-"),
        (2, 900_000, "+"),
        (3, 30, "-"),
        (4, -40, "+"),
    ]
    assert rows_of(table.batch(2)) == []
    assert rows_of(table.read(before=1)) == initial_rows
    assert rows_of(table.read(during=Periods([(-40, 100)]))) == [(1, 10), (4, -40)]
    assert rows_of(Table.open(spark, table.location.path).read()) == updated_rows


def test_changelog_can_be_read_as_stream(spark, tmp_path):
    table = Table(spark, str(tmp_path), KEYED_LAYOUT)
    received_batches = []
    for rows in ([(1, 10)], [(1, 20)]):
        table.replace(frame(spark, SCHEMA, rows))
        writer = table.stream().writeStream.foreachBatch(
            lambda changes_df, _: received_batches.append(rows_of(changes_df))
        )
        writer.trigger(availableNow=True).start(
            checkpointLocation=str(tmp_path / "follower")
        ).awaitTermination()
    assert received_batches == [[(1, 10, "+")], [(1, 10, "-"), (1, 20, "+")]]


def test_compaction_preserves_results_and_reduces_input_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "BATCHES_PER_FOLDER", (4, 2, 1))
    table = Table(
        spark, str(tmp_path), Layout("things", SCHEMA, key=("id",), version="ts")
    )
    changes = [
        (1, 5, "+"),
        (2, 5, "+"),
        (1, 9, "-"),
        (3, 1, "+"),
        (1, 7, "+"),
        (2, 6, "+"),
        (2, 4, "+"),
    ]
    for batch_id, change in enumerate(changes):
        assert table.next_batch() == batch_id
        table.write(frame(spark, f"{SCHEMA}, op string", [change]), batch_id)

    assert rows_of(table.read()) == [(2, 6), (3, 1)]
    assert rows_of(table.read(before=4)) == [(2, 5), (3, 1)]
    assert len(table.read().inputFiles()) == 3


def test_upserted_table_is_read_from_latest_snapshot_and_subsequent_changes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "BATCHES_PER_FOLDER", (2, 1))
    table = Table(spark, str(tmp_path), Layout("things", SCHEMA, key=("id",)))
    for batch_id in range(9):
        table.upsert(frame(spark, SCHEMA, [(min(batch_id, 2), batch_id)]), batch_id)

    assert rows_of(table.read()) == [(0, 0), (1, 1), (2, 8)]
    input_dirs = {
        file.split("/things/")[1].rpartition("/")[0]
        for file in table.read().inputFiles()
    }
    assert input_dirs == {"_merged_2/batch=7", "batch=8"}
