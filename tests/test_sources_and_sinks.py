"""Test text files, topics and job chaining. Input lines are synthetic, and some are deliberately malformed."""

import os

import pytest
from pyspark.errors import PySparkException

from shoptide.plans.ingest.jobs import ingest_job, publish_job, strict_validation_job
from shoptide.plans.ingest.landing import landing_job
from shoptide.plans.items.jobs import hot_items_job
from shoptide.plans.logins.jobs import login_immediate_job
from shoptide.plans.orders.jobs import print_orders_job
from shoptide.plans.sales.jobs import business_metrics_job
from shoptide.plans.traffic.warehouse import merge_traffic_batch
from shoptide.sinks.tables import Table
from shoptide.sinks.topics import (
    to_kafka_records,
    open_topic,
    to_partitioned_kafka_records,
)
from shoptide.sources import feeds, numbering
from shoptide.sources.numbering import number_kafka_messages
from shoptide.sources.readers import (
    Source,
    parse_with_stable_ids,
    build_kafka_options,
    read_feed,
    read_texts,
)
from shoptide.streaming.job import QUARANTINE, FeedInput, Job
from tests.made_up import LINE_SCHEMA, MIDNIGHT, make_access_log_line, make_cdc_message
from tests.support import (
    make_arrow_table,
    append_file_atomically,
    frame,
    rows_of,
    stages_run,
)


@pytest.mark.parametrize(
    ("text", "source"),
    [
        ("s3a://shop/logins", Source("table", "s3a://shop/logins")),
        (
            "text:hdfs://host:8020/in/day-??",
            Source("text", "hdfs://host:8020/in/day-??"),
        ),
        (
            "lines:/in?maxFilesPerTrigger=2&a.b=c",
            Source("lines", "/in", {"maxFilesPerTrigger": "2", "a.b": "c"}),
        ),
    ],
)
def test_source_is_parsed_from_string(text, source):
    assert Source.of(text) == source


def test_kafka_options_default_to_earliest_offset(spark):
    options = build_kafka_options(Source.of("kafka://a:9092,b:9092/hotitems"))
    assert options == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "hotitems",
        "startingOffsets": "earliest",
    }
    with pytest.raises(ValueError):
        build_kafka_options(Source("kafka", "hotitems"))


def make_kafka_df(spark, rows):
    messages_df = frame(
        spark, "partition int, offset bigint, millis bigint, value string", rows
    )
    cast_exprs = "timestamp_millis(millis) AS timestamp", "binary(value)"
    return messages_df.selectExpr("'t' AS topic", "partition", "offset", *cast_exprs)


def test_kafka_offset_skew_does_not_cause_late_rows(spark):
    messages_df = make_kafka_df(
        spark, [(n % 2, n // 2 + 100 * (n % 2), n, str(n)) for n in range(1, 1001)]
    )
    assert rows_of(number_kafka_messages(messages_df)) == [
        (n, str(n)) for n in range(1, 1001)
    ]


def test_kafka_partition_order_is_preserved_with_out_of_order_timestamps(spark):
    messages_df = make_kafka_df(
        spark, [(0, 0, 20, "a"), (0, 1, 5, "c"), (1, 0, 10, "ü")]
    )
    assert [text for _, text in rows_of(number_kafka_messages(messages_df))] == [
        "ü",
        "a",
        "c",
    ]


def test_traffic_merge_includes_lagging_kafka_partition(spark, tmp_path):
    leading_message = (0, 500, 1, "1,1,1,pv,10")
    lagging_message = (1, 3, 2, "2,1,1,pv,10")
    for messages in ([leading_message], [leading_message, lagging_message]):
        records_df = parse_with_stable_ids(
            make_kafka_df(spark, messages), feeds.BEHAVIOR, Source("kafka", "broker/t")
        )
        traffic_df = merge_traffic_batch(records_df, str(tmp_path))
    assert rows_of(traffic_df) == [(3_600_000, 2, 0, 0, 2, 0)]


def test_numbering_rejects_oversized_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(numbering, "ROWS_PER_LOAD", 3)
    (tmp_path / "a.csv").write_text("a\nb\nc\n")
    lines_df = read_texts(spark, feeds.LOGIN, Source("text", str(tmp_path)))
    for numbered_df in (
        lines_df,
        number_kafka_messages(
            make_kafka_df(spark, [(2**16 + n, 0, 0, "") for n in range(3)])
        ),
    ):
        with pytest.raises(PySparkException, match="can't number 3 rows"):
            numbered_df.collect()


def test_kafka_records_have_id_and_seq_headers_and_no_key(spark):
    messages_df = frame(
        spark, "seq bigint, message_id bigint, text string", [(1, 7, "热")]
    )
    record = to_kafka_records(messages_df, "t", "job").first()
    assert (record.topic, record.key, bytes(record.value)) == ("t", None, "热".encode())
    assert [(header.key, bytes(header.value)) for header in record.headers] == [
        ("message_id", b"job/7"),
        ("seq", b"1"),
    ]


def test_only_ordered_messages_are_assigned_to_partition_zero(spark):
    messages_df = frame(
        spark,
        "seq bigint, message_id bigint, text string",
        [(1, 1, "a"), (2, 2, "b"), (3, 3, None)],
    )
    records_df = to_partitioned_kafka_records(
        messages_df, "t", "job", in_order=messages_df.text == "b"
    )
    assert rows_of(records_df.select("seq", "partition")) == [
        (1, None),
        (2, 0),
        (3, None),
    ]


def test_console_sink_prints_every_message_with_label_prefix(spark, capsys):
    messages_df = frame(
        spark,
        "seq bigint, text string",
        [(seq, f"(a,b,{seq}.0)") for seq in reversed(range(100))],
    )
    open_topic(spark, "console", None, "metrics").publish(messages_df, "producer", 0)
    assert capsys.readouterr().out.splitlines() == [
        f"metrics> (a,b,{seq}.0)" for seq in range(100)
    ]


def test_order_outcomes_are_printed_with_label_prefixes(spark, tmp_path, capsys):
    (tmp_path / "a.csv").write_text(
        "007,create,,10\n7,pay,t,909\n8,create,,10\n8,create,,10\n8,pay\n"
    )
    print_orders_job(
        spark,
        f"text:{tmp_path}/a.csv",
        str(tmp_path / "out"),
        paid_label="ok",
        timeout_label="gone",
    )
    timeout_line = "gone> OrderResult(8,timeout : +910000)"
    assert sorted(capsys.readouterr().out.splitlines()) == [
        timeout_line,
        timeout_line,
        "ok> OrderResult(7,payed successfully)",
    ]
    assert Table.open(spark, tmp_path / "out/quarantine").read().first()[:4] == (
        "order",
        5,
        "too few fields",
        "8,pay",
    )


def test_landing_loads_each_file_once_even_with_identical_content(spark, tmp_path):
    (tmp_path / "in/login").mkdir(parents=True)
    for name in ("a.csv", "b.csv", "b.csv"):
        (tmp_path / "in/login" / name).write_text("07,ip,fail,1\n\n7,ip,fail,2\n")
        totals_df = landing_job(
            spark,
            tmp_path / "in",
            tmp_path / "out",
            tmp_path / "state",
            feeds=["login", "order"],
        )
    assert rows_of(totals_df) == [("login", 0, 2, 0), ("login", 3_600_000, 4, 1)]
    quarantine_df = Table.open(spark, tmp_path / "out/quarantine").read()
    assert rows_of(quarantine_df.selectExpr("right(file, 5)", "text", "reason")) == [
        ("a.csv", "", "too few fields"),
        ("b.csv", "", "too few fields"),
    ]


def test_landing_scans_twice_regardless_of_feed_count_and_never_shuffles_lines(
    spark, tmp_path
):
    lines = {"login": "7,ip,fail,1", "order": "7,create,,1", "receipt": "t,card,1"}
    for feed, line in lines.items():
        (tmp_path / "in" / feed).mkdir(parents=True)
        (tmp_path / "in" / feed / "a.csv").write_text(f"{line}\n" * 500)
    with stages_run(spark) as stages:
        totals_df = landing_job(
            spark,
            tmp_path / "in",
            tmp_path / "out",
            tmp_path / "state",
            feeds=list(lines),
        )
    assert rows_of(totals_df) == [(feed, 3_600_000, 500, 1) for feed in lines]
    assert [
        stage.inputRecords() for stage in stages if stage.inputRecords() >= 500
    ] == [1500, 1500]
    assert max(stage.shuffleWriteRecords() for stage in stages) <= len(lines)


def test_landing_empty_files_stores_no_rows_but_advances_seq_range(spark, tmp_path):
    def write_and_ingest(name, text):
        (tmp_path / "in/order" / name).write_text(text)
        return rows_of(
            landing_job(spark, tmp_path / "in", tmp_path / "out", tmp_path / "state")
        )

    (tmp_path / "in/order").mkdir(parents=True)
    assert write_and_ingest("a.csv", "") == []
    assert write_and_ingest("b.csv", "\n7,create,,1") == [
        ("order", 0, 1, 0),
        ("order", 3_600_000, 1, 1),
    ]
    orders_df = Table.open(spark, tmp_path / "out/order").read()
    assert rows_of(orders_df) == [(numbering.ROWS_PER_LOAD + 2, 7, "create", "", 1)]


def test_text_feeds_in_one_batch_are_numbered_and_validated_independently(
    spark, tmp_path
):
    user_messages = [
        make_cdc_message("INSERT", {"id": "1"}, {"city": "a"}, {"id": "2"}),
        "{",
    ]
    lines = [
        "7,ip,fail,1",
        "7,ip,fail,1",
        "",
        ",,,",
        "t,热,5",
        make_access_log_line(MIDNIGHT, "/"),
        *user_messages,
    ]
    for mtime, (name, copies) in enumerate(
        {"x/b": 20, "x/a": 1, "x/empty": 0, "x/c": 1, "y/a": 9}.items(), 1
    ):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("\n".join(lines * copies), encoding="utf-8")
        os.utime(tmp_path / name, (mtime, mtime))
    source_x, source_y = (Source("text", str(tmp_path / folder)) for folder in "xy")
    inputs = [
        FeedInput(feeds.LOGIN, source_x),
        FeedInput(feeds.USER_RECORDS, source_y, ["id"]),
        FeedInput(feeds.ACCESS, source_x),
    ]
    records_per_feed = []

    # Split some files into several blocks and pack others into a single task.
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "2000",
        "spark.sql.files.openCostInBytes": "1",
    }
    for key, value in split_conf.items():
        spark.conf.set(key, value)
    try:
        with Job(spark, "texts", tmp_path / "out", tmp_path / "state", None) as job:
            job.each_batch(
                lambda *batch_args: records_per_feed.extend(
                    map(rows_of, batch_args[:-1])
                ),
                *inputs,
            )
    finally:
        for key in split_conf:
            spark.conf.unset(key)

    for feed_input, records in zip(inputs, records_per_feed, strict=True):
        single_feed_df = read_feed(
            spark, feed_input.feed, feed_input.origin, feed_input.required
        )
        assert records and records == rows_of(
            single_feed_df.filter("reason IS NULL").select(*feed_input.feed.columns)
        )
        rejected_df = (
            job.table(QUARANTINE)
            .read()
            .filter(f"feed = '{feed_input.feed.name}'")
            .drop("feed")
        )
        assert rows_of(rejected_df) == rows_of(
            single_feed_df.filter("reason IS NOT NULL").select(*rejected_df.columns)
        )


@pytest.mark.parametrize(
    ("sink", "complaint"),
    [("hbase", "unknown sink 'hbase'"), ("kafka", "needs a destination")],
)
def test_invalid_sink_is_rejected_before_any_write(spark, tmp_path, sink, complaint):
    with pytest.raises(ValueError, match=complaint):
        business_metrics_job(
            spark, "users", "trades", tmp_path / "out", tmp_path / "state", sink=sink
        )
    assert not list(tmp_path.iterdir())


def test_lines_are_numbered_consecutively_across_blocks_and_files(spark, tmp_path):
    for file_index, name in enumerate(["b.csv", "a.csv"]):
        (tmp_path / name).write_text(
            "".join(f"{file_index * 500 + line}\n" for line in range(1, 501))
        )
        os.utime(tmp_path / name, (file_index + 1, file_index + 1))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        numbered_rows = rows_of(
            read_texts(spark, feeds.LOGIN, Source("text", str(tmp_path)))
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert numbered_rows == [(line, str(line)) for line in range(1, 1001)]


def test_csv_files_are_ingested_once_and_consumed_by_downstream_job(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "logins"
    landing_dir.mkdir()
    files = {"a.csv": "1,ip,fail,100\nuser,ip,type,ts\n", "b.csv": "1,,fail,101"}
    for name in ("a.csv", "b.csv", "b.csv"):
        (landing_dir / name).write_text(files[name])
        ingested_df = ingest_job(
            spark, "login", f"text:{landing_dir}", output_dir, tmp_path / "ingest_state"
        )

    assert [row[1:] for row in rows_of(ingested_df)] == [
        (True, 1, "ip", "fail", 100),
        (False, None, None, None, None),
        (True, 1, "", "fail", 101),
    ]
    rejected_header = (
        "login",
        2,
        "bad user_id",
        "user,ip,type,ts",
        f"file:{landing_dir}/a.csv",
    )
    assert rows_of(Table.open(spark, output_dir / "quarantine").read()) == [
        rejected_header
    ]
    warnings_df = login_immediate_job(
        spark, output_dir / "records", tmp_path / "warnings", tmp_path / "warning_state"
    )
    assert [row[1:] for row in rows_of(warnings_df)] == [
        (1, 100, 101, "login fail 2 times in 2s")
    ]


def test_hot_items_job_builds_ranking_and_report_from_published_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_text("1,7,1,pv,10\n2,7,1,pv,11\n2,8,1,pv,12\n")
    (tmp_path / "b.csv").write_text("2,8,1,buy,13\nnonsense\n")
    assert (
        publish_job(spark, f"text:{tmp_path}/a.csv", str(tmp_path / "broker")).count()
        == 3
    )
    assert (
        publish_job(spark, f"text:{tmp_path}/b.csv", str(tmp_path / "broker")).count()
        == 5
    )

    output_dir = tmp_path / "out"
    ranking_df = hot_items_job(
        spark,
        f"topic:{tmp_path}/broker/hotitems",
        output_dir,
        tmp_path / "state",
        size=60,
        slide=60,
    )
    assert rows_of(ranking_df) == [(60_000, 1, 7, 2), (60_000, 2, 8, 1)]
    assert (
        "NO.2:\t商品ID = 8\t热度 = 1\n"
        in Table.open(spark, output_dir / "reports").read().first().report
    )
    quarantine_df = Table.open(spark, output_dir / "quarantine").read()
    assert rows_of(quarantine_df) == [
        ("behavior", 5, "too few fields", "nonsense", None)
    ]


def test_strict_validation_passes_after_invalid_record_is_fixed(spark, tmp_path):
    def validate(second_line):
        source = append_file_atomically(
            tmp_path / second_line,
            make_arrow_table(
                LINE_SCHEMA, [(3, "c,x,3"), (1, "a,x,1"), (2, second_line)]
            ),
        )
        summary_df = strict_validation_job(
            spark, {"receipt": source}, str(tmp_path / "out")
        )
        accepted_df, failures_df = (
            Table.open(spark, tmp_path / "out" / name).read()
            for name in ("accepted", "failures")
        )
        return (
            rows_of(summary_df),
            [seq for seq, *_ in rows_of(accepted_df)],
            rows_of(failures_df),
        )

    assert validate("b,x") == (
        [("receipt", 3, 1, 2, 1)],
        [1],
        [("receipt", 2, "too few fields", "b,x")],
    )
    assert validate("b,x,2") == ([("receipt", 3, 0, None, 3)], [1, 2, 3], [])
