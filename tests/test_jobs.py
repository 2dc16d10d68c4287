"""Tests for incremental job behavior: retractions, published messages, late data and state eviction."""

import threading
import time
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from shoptide.plans.ads.jobs import ad_clicks_job, billable_clicks_job
from shoptide.plans.ingest.jobs import ingest_job
from shoptide.plans.items import plain_sql as item_sql
from shoptide.plans.items.jobs import behavior_sql_job, hot_items_sql_job
from shoptide.plans.logins.jobs import login_timer_job
from shoptide.plans.pages.jobs import hot_pages_job, late_requests_job, live_pages_job
from shoptide.plans.payments.jobs import reconcile_job
from shoptide.plans.promotion.jobs import market_channel_job
from shoptide.plans.sales.history import user_history_job, users_as_of
from shoptide.plans.sales.jobs import (
    business_metrics_job,
    registrations_job,
    sales_windows_job,
)
from shoptide.plans.traffic.jobs import unique_visitors_job
from shoptide.plans.traffic.visits import sessions_job
from shoptide.plans.traffic.warehouse import merge_traffic_batch, traffic_merge_job
from shoptide.sinks.tables import Table
from shoptide.sinks.topics import FolderTopic, header
from shoptide.sources.feeds import AD_CLICK, BEHAVIOR, LOGIN, MARKET, ORDER, RECEIPT
from shoptide.streaming.job import Job
from tests.made_up import (
    LINE_SCHEMA,
    MESSAGE_SCHEMA,
    MIDNIGHT,
    make_access_log_line,
    make_cdc_message,
    make_trade_record,
)
from tests.support import (
    make_arrow_table,
    assert_tables_equal,
    append_file_atomically,
    frame,
    rows_of,
    run_sql,
    stages_run,
)


def test_checkpoint_is_bound_to_job_name_output_and_parameters(spark, tmp_path):
    def make_job(name="a", output="out", checkpoint="state", size=1):
        return Job(
            spark, name, tmp_path / output, tmp_path / checkpoint, None, size=size
        )

    assert make_job().id == make_job().id
    (tmp_path / "state" / "main").mkdir()
    for overrides in (
        {"name": "b"},
        {"size": 2},
        {"checkpoint": "other"},
        {"output": "other"},
    ):
        with pytest.raises(ValueError):
            make_job(**overrides)


def test_job_with_trigger_interval_keeps_ingesting_new_files(spark, tmp_path):
    source_dir = tmp_path / "in"
    records_dir = tmp_path / "out" / "records"
    source_dir.mkdir()
    job_args = (
        spark,
        "receipt",
        f"text:{source_dir}",
        tmp_path / "out",
        tmp_path / "state",
    )
    job_thread = threading.Thread(
        target=ingest_job, args=job_args, kwargs={"every": "200 milliseconds"}
    )
    job_thread.start()
    try:
        for batch_id in range(2):
            (source_dir / "_draft").write_text(f"tx{batch_id},card,{batch_id}\n")
            (source_dir / "_draft").rename(source_dir / f"{batch_id}.csv")
            deadline = time.monotonic() + 120
            while (
                not (records_dir / f"batch={batch_id}").exists()
                and time.monotonic() < deadline
            ):
                time.sleep(0.1)
    finally:
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        job_thread.join()
    assert [row[1] for row in rows_of(Table.open(spark, records_dir).read())] == [
        "tx0",
        "tx1",
    ]


def test_every_retraction_cancels_prior_insert(stage):
    for seq, items in enumerate([[1, 1, 2], [3, 3, 3], [2]]):
        views = [(10 * seq + n, 1, item, 1, "pv", 10) for n, item in enumerate(items)]
        ranking = stage.run(
            hot_items_sql_job, (BEHAVIOR.schema, views), size=60, slide=60, top=2
        )
    net_counts = Counter()
    for batch_id in range(3):
        for *entry, op in rows_of(stage.table("rankings").batch(batch_id)):
            net_counts[tuple(entry)] += 1 if op == "+" else -1
        assert set(net_counts.values()) <= {0, 1}
    assert ranking == [(1, 60_000, 2, 2), (3, 60_000, 3, 1)]
    assert set(+net_counts) == {(60_000, 1, 3, 3), (60_000, 2, 1, 2)}
    assert rows_of(stage.table("rankings").batch(2)) == []


def test_late_login_failure_shifts_all_subsequent_episodes(stage):
    start = MIDNIGHT + 3590
    stage.run(
        login_timer_job,
        (LOGIN.schema, [(n, 1, "ip", "fail", start + n) for n in range(1, 300)]),
    )
    warnings = stage.run(
        login_timer_job, (LOGIN.schema, [(300, 1, "ip", "fail", start)])
    )
    assert warnings == [
        (1, start + n, start + n + 2, "login fail in 2s for 3 times.")
        for n in range(0, 300, 3)
    ]


def test_late_payment_rematches_all_subsequent_receipts(stage):
    start = MIDNIGHT + 3590
    payments = [(n, n, "pay", "", start + 4 * n) for n in range(100)]
    receipts = [(n, "", "card", start + 4 * n + 2) for n in range(100)]
    before = stage.run(
        reconcile_job, (ORDER.schema, payments[1:]), (RECEIPT.schema, receipts)
    )
    assert [(row[2], row[5]) for row in before] == [
        *((n + 1, n) for n in range(99)),
        (None, 99),
    ]
    after = stage.run(reconcile_job, (ORDER.schema, payments[:1]), (RECEIPT.schema, []))
    assert [(row[0], row[2], row[5]) for row in after] == [
        ("matched", n, n) for n in range(100)
    ]


def test_late_click_pushes_previously_accepted_click_over_limit(stage):
    options = {"limit": 1, "size": 5, "slide": 5}
    counts = stage.run(
        ad_clicks_job, (AD_CLICK.schema, [(1, 7, 8, "north", "", 20)]), **options
    )
    assert counts == [("1970-01-01 00:00:25.0", "north", 1)]
    late_clicks = [(2, 7, 8, "south", "", 10), (3, None, 8, "", "", 1)]
    counts = stage.run(ad_clicks_job, (AD_CLICK.schema, late_clicks), **options)
    assert counts == [("1970-01-01 00:00:15.0", "south", 1)]
    assert [row[3:] for row in rows_of(stage.table("blacklist").read())] == [
        (20, "Click ad over 1 times today.")
    ]
    assert [row[:3] for row in rows_of(stage.table("quarantine").read())] == [
        ("ad_click", 3, "null user_id")
    ]


def test_billable_clicks_job_is_idempotent(spark, crowded, tmp_path):
    first, second = (
        rows_of(billable_clicks_job(spark, crowded / "ad_click_log.parquet", tmp_path))
        for _ in range(2)
    )
    assert (
        first == second
        and len(first) == spark.read.parquet(str(tmp_path / "billable_clicks")).count()
    )


def test_page_window_state_is_evicted_after_grace_period(spark, tmp_path):
    for seq, (ts, url) in enumerate([(100, "/old"), (1000, "/new"), (101, "/old")]):
        source = append_file_atomically(
            tmp_path / "in",
            make_arrow_table(LINE_SCHEMA, [(seq, make_access_log_line(ts, url))]),
        )
        time.sleep(0.02)
    rankings_df = hot_pages_job(
        spark,
        f"{source}?maxFilesPerTrigger=1",
        tmp_path / "out",
        tmp_path / "state",
        size=5,
    )

    assert rows_of(rankings_df) == [(105_000, 1, "/old", 1), (1_005_000, 1, "/new", 1)]
    reports = rows_of(Table.open(spark, tmp_path / "out/reports").read())
    assert [report.splitlines()[:2] for _, report in reports] == [
        ["窗口结束时间：1970-01-01 00:01:45.0", "NO1: \t页面URL = /old\t热门度 = 1"],
        ["窗口结束时间：1970-01-01 00:16:45.0", "NO1: \t页面URL = /new\t热门度 = 1"],
    ]
    late_df = Table.open(spark, tmp_path / "out/late_requests").read()
    assert rows_of(late_df.select("url", "ts", "watermark")) == [("/old", 101, 999)]
    state_df = spark.read.parquet(str(tmp_path / "state/tables/open_tallies"))
    assert rows_of(state_df.select("batch", "url")) == [(1, "/new"), (2, "/new")]


def test_live_ranking_is_published_at_window_end_and_on_each_update(stage):
    def send_request(seq, ts, url):
        stage.run(
            live_pages_job,
            (LINE_SCHEMA, [(seq, make_access_log_line(ts, url))]),
            size=5,
        )
        return [report.splitlines()[1:-3] for report in stage.messages("display")]

    initial_ranking = ["NO1: \t页面URL = /a\t热门度 = 1"]
    assert send_request(1, 100, "/a") == []
    assert send_request(2, 106, "/style.css") == [initial_ranking]
    assert send_request(3, 104, "/b") == [
        initial_ranking,
        [*initial_ranking, "NO2: \t页面URL = /b\t热门度 = 1"],
    ]


def test_metric_updates_are_published_as_text(stage):
    def run_batch(seq, price, ts, cities):
        users = [(seq, make_cdc_message("INSERT", {"city": city})) for city in cities]
        trades = [(seq, make_cdc_message("INSERT", make_trade_record(seq, price, ts)))]
        stage.run(
            business_metrics_job, (MESSAGE_SCHEMA, users), (MESSAGE_SCHEMA, trades)
        )

    run_batch(1, "0.10", MIDNIGHT + 11, ["上海"])
    run_batch(2, "0.20", MIDNIGHT, [])
    assert stage.messages("metrics") == [
        "(MAccRegisterUserCntPerCity,上海,1.0)",
        "(MAccTradePrice,全站成交额,0.1)",
        "(lastTenSec_GMV,过去10s,0.1)",
        "(MAccTradePrice,全站成交额,0.3)",
    ]


def test_max_lateness_closes_old_windows(stage):
    def run_batch(*views):
        rows = [(user, user, 1, 1, "pv", ts) for user, ts in views]
        return stage.run(
            unique_visitors_job, (BEHAVIOR.schema, rows), size=100, max_lateness=50
        )

    assert run_batch((1, 110), (2, 290), (3, 320)) == [
        (200_000, 1),
        (300_000, 1),
        (400_000, 1),
    ]
    assert run_batch((4, 110), (5, 290)) == [(200_000, 1), (300_000, 2), (400_000, 1)]


def test_cache_loss_mid_batch_does_not_double_count_visitors(spark, stage, monkeypatch):
    original_write = Table.write

    def unpersist_then_write(*args):
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        return original_write(*args)

    monkeypatch.setattr(Table, "write", unpersist_then_write)
    for users, expected in [([1, 2], 2), ([2, 3], 3), ([1, 3, 4], 4)]:
        views = [(user, user, 1, 1, "pv", 10) for user in users]
        assert stage.run(unique_visitors_job, (BEHAVIOR.schema, views)) == [
            (3_600_000, expected)
        ]


def test_traffic_merge_is_idempotent_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    rows = [
        (1, 7, 1, 1, "pv", 10),
        (2, 7, 1, 1, None, 4000),
        (3, 7, 1, 1, "pv", 20),
        (4, 8, 1, 1, "buy", 30),
    ]
    merge_traffic_batch(frame(spark, BEHAVIOR.schema, rows[:2]), str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            "shoptide.plans.traffic.warehouse.add_to_totals", lambda *_: 1 / 0
        )
        merge_traffic_batch(frame(spark, BEHAVIOR.schema, rows[2:]), str(tmp_path))
    for _ in range(2):
        merged_df = merge_traffic_batch(
            frame(spark, BEHAVIOR.schema, rows[1:]), str(tmp_path)
        )

    assert rows_of(merged_df) == [
        (3_600_000, 2, 0, 1, 1, 1),
        (7_200_000, 0, 0, 0, 0, 0),
    ]
    traffic = Table.open(spark, tmp_path / "traffic")
    assert [
        [row[0] for row in rows_of(traffic.batch(batch_id))] for batch_id in (1, 2)
    ] == [[3_600_000], []]


def test_text_loads_are_deduplicated_by_source_file(spark, tmp_path):
    def load(file_name):
        return rows_of(
            traffic_merge_job(
                spark, f"text:{tmp_path}/in/{file_name}", str(tmp_path / "out")
            )
        )

    (tmp_path / "in").mkdir()
    for file_name, users in [("a.csv", range(3)), ("b.csv", range(3, 7))]:
        (tmp_path / "in" / file_name).write_text(
            "".join(f"{user},1,1,pv,10\n" for user in users)
        )
    assert load("a.csv") == [(3_600_000, 3, 0, 0, 3, 0)]
    assert load("b.csv") == load("a.csv") == load("") == [(3_600_000, 7, 0, 0, 7, 0)]


def test_traffic_merge_accepts_out_of_order_batch(spark, tmp_path):
    for seq in (9, 2):
        merged_df = merge_traffic_batch(
            frame(spark, BEHAVIOR.schema, [(seq, seq, 1, 1, "pv", 10)]), str(tmp_path)
        )
    assert rows_of(merged_df) == [(3_600_000, 2, 0, 0, 2, 0)]


def test_order_sensitive_job_rejects_out_of_order_batch(stage):
    stage.run(late_requests_job, (LINE_SCHEMA, [(5, make_access_log_line(100, "/"))]))
    with pytest.raises(StreamingQueryException, match="seq 4 was delivered after 5"):
        stage.run(
            late_requests_job,
            (
                LINE_SCHEMA,
                [
                    (4, make_access_log_line(100, "/")),
                    (6, make_access_log_line(100, "/")),
                ],
            ),
        )


def test_metric_messages_are_numbered_in_window_order(spark, stage):
    trades = [
        (n, make_cdc_message("INSERT", make_trade_record(n, "1", MIDNIGHT + 10 * n)))
        for n in range(150)
    ]
    for batch in (trades[:100], trades[100:]):
        stage.run(business_metrics_job, (MESSAGE_SCHEMA, []), (MESSAGE_SCHEMA, batch))
    messages_df = FolderTopic(spark, str(stage.folder / "out"), "metrics").read()
    published = rows_of(
        messages_df.select(
            *[header(name).cast("bigint").alias(name) for name in ("seq", "window_end")]
        )
    )
    assert len(dict(published)) == len(published) == 152
    assert [end for _, end in published if end] == [
        (MIDNIGHT + 10 * n + 10) * 1000 for n in range(150)
    ]


def test_only_window_messages_are_written_in_order_by_single_task(
    spark, stage, fine_shares
):
    users = [(n, make_cdc_message("INSERT", {"city": f"city {n}"})) for n in range(400)]
    trades = [
        (n, make_cdc_message("INSERT", make_trade_record(n, "1", MIDNIGHT + 10 * n)))
        for n in range(50)
    ]
    # AQE would otherwise coalesce this small input into a single partition.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        stage.run(
            business_metrics_job, (MESSAGE_SCHEMA, users), (MESSAGE_SCHEMA, trades)
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    messages_df = FolderTopic(spark, str(stage.folder / "out"), "metrics").read()
    window_end = header("window_end").cast("bigint").alias("window_end")
    published = rows_of(
        messages_df.select(
            "_metadata.file_path", "_metadata.row_index", "seq", window_end
        )
    )
    assert len({seq for _, _, seq, _ in published}) == len(published) == 451
    assert len({file for file, _, _, end in published if not end}) > 1
    assert len({file for file, _, _, end in published if end}) == 1
    assert [end for *_, end in published if end] == [
        (MIDNIGHT + 10 * n + 10) * 1000 for n in range(50)
    ]


def test_each_registration_is_published_and_malformed_message_is_quarantined(stage):
    changes = [
        (seq, make_cdc_message("INSERT", {"city": city}))
        for seq, city in enumerate("aba")
    ]
    stage.run(registrations_job, (MESSAGE_SCHEMA, [*changes, (3, "{")]))
    assert stage.messages("metrics") == [
        f"(MAccRegisterUserCntPerCity,{suffix})"
        for suffix in ("a,1.0", "b,1.0", "a,2.0")
    ]
    assert rows_of(stage.table("quarantine").read()) == [
        ("user", 3, "unreadable message", "{", None)
    ]


def test_sales_window_is_published_once_on_close_or_end_of_input(stage):
    def run_batch(*trades, **options):
        messages = [
            (seq, make_cdc_message("INSERT", make_trade_record(seq, "1.5", ts)))
            for seq, ts in trades
        ]
        return [
            row[:4]
            for row in stage.run(
                sales_windows_job, (MESSAGE_SCHEMA, messages), **options
            )
        ]

    assert run_batch((1, 101), (2, 110)) == []
    assert run_batch((3, 109), (4, 111), (5, 109)) == [(1, 110_000, 4, 3.0)]
    assert run_batch(finish=True) == [(1, 110_000, 4, 3.0), (2, 120_000, None, 3.0)]
    with pytest.raises(StreamingQueryException, match="declared finished"):
        run_batch((6, 200))


def test_sliding_window_is_written_only_on_close_or_late_update(stage):
    def run_batch(ts, **options):
        batch = MARKET.schema, [(None, "d", "view", "ad", ts * 1000)]
        counts = stage.run(market_channel_job, batch, size=20, **options)
        return [row[-1] for row in counts]

    assert run_batch(1) == [1, 1, 1, 1]
    assert run_batch(10) == [1, 1, 2, 2, 1, 1]
    assert run_batch(9) == [1, 2, 3, 3, 2, 1]
    assert run_batch(14, finish=True) == [1, 2, 4, 4, 3, 2]
    counts_table = stage.table("counts")
    written = [
        rows_of(counts_table.batch(batch_id).selectExpr("end_ms div 1000", "cnt"))
        for batch_id in range(5)
    ]
    assert written == [
        [],
        [(5, 1), (10, 1)],
        [(10, 2)],
        [],
        [(15, 4), (20, 4), (25, 3), (30, 2)],
    ]


def test_late_event_merges_two_sessions(stage):
    def run_batch(*events):
        return stage.run(
            sessions_job,
            (
                BEHAVIOR.schema,
                [(ts, 1, item, 1, behavior, ts) for ts, item, behavior in events],
            ),
        )

    assert run_batch((100, 7, "pv"), (1900, 7, "buy")) == [
        (1, 100, 100, 1, 1, 0, 0, 1, 7),
        (1, 1900, 1900, 1, 0, 0, 1, 1, 7),
    ]
    assert run_batch((101, None, None), (99, 8, "cart")) == [
        (1, 99, 1900, 4, 1, 1, 1, 2, 8)
    ]
    assert stage.changes("sessions", "start_ts")[1] == [
        ("+", 99),
        ("-", 100),
        ("-", 1900),
    ]


@pytest.mark.parametrize("users", [1, 500])
def test_events_are_scanned_once_for_sessions_and_once_for_quarantine(
    spark, stage, users
):
    events = [(seq, seq % users, seq, 1, "pv", seq // 2) for seq in range(3000)]
    with stages_run(spark) as spark_stages:
        assert len(stage.run(sessions_job, (BEHAVIOR.schema, events))) == users
    assert [spark_stage.inputRecords() for spark_stage in spark_stages].count(
        len(events)
    ) == 2


def test_sessions_handle_duplicates_nulls_and_empty_batches(stage):
    def run_batch(*events):
        return stage.run(sessions_job, (BEHAVIOR.schema, events))

    view = (2, 1, 7, 1, "pv", -5)
    event_with_nulls = (1, 1, None, None, None, -5)
    assert run_batch() == []
    assert run_batch(view, view, event_with_nulls, (3, None, 7, 1, "pv", 0)) == [
        (1, -5, -5, 3, 2, 0, 0, 1, None)
    ]
    assert run_batch((4, 1, 7, 1, "pv", None)) == [(1, -5, -5, 3, 2, 0, 0, 1, None)]
    assert run_batch((2, 1, 8, 1, "", 1794)) == [(1, -5, 1794, 4, 2, 0, 0, 2, None)]
    assert rows_of(stage.table("quarantine").read().select("seq", "reason")) == [
        (3, "null user_id"),
        (4, "null ts"),
    ]


def test_user_history_supports_point_in_time_lookup(spark, stage):
    changes = [
        ("INSERT", "a"),
        ("UPDATE", "a"),
        ("UPDATE", "b"),
        ("DELETE", "b"),
        ("INSERT", "b"),
    ]
    messages = [
        (seq, make_cdc_message(op, {"id": "1", "city": city}))
        for seq, (op, city) in enumerate(changes)
    ]
    stage.run(user_history_job, (MESSAGE_SCHEMA, messages[:4]))
    versions = stage.run(user_history_job, (MESSAGE_SCHEMA, messages[4:]))
    assert versions == [
        ("1", 1, None, "a", 0, 2),
        ("1", 2, None, "b", 2, 3),
        ("1", 3, None, "b", 4, None),
    ]
    cities = [
        [row.city for row in users_as_of(spark, stage.folder / "out", seq).collect()]
        for seq in range(-1, 5)
    ]
    assert cities == [[], ["a"], ["a"], ["b"], [], ["b"]]


def test_default_ranking_and_custom_sql_run_on_behavior_view(spark, crowded):
    sources = [crowded / "behavior_log.parquet"]
    assert_tables_equal(
        behavior_sql_job(spark, sources, view="plain"),
        run_sql(crowded, item_sql.HOT_ITEMS_SQL_JOB),
    )
    count_sql = "SELECT count(*) AS n, count(ts) AS timed FROM "
    custom_df = behavior_sql_job(
        spark, sources, statement=count_sql + "plain", view="plain"
    )
    assert_tables_equal(custom_df, run_sql(crowded, count_sql + "behavior_log"))
