"""Test cases that map each streaming query to its job and input tables."""

from collections.abc import Callable
from dataclasses import dataclass

from shoptide.plans.ads import jobs as ads
from shoptide.plans.alerts import board
from shoptide.plans.ingest import jobs as ingest
from shoptide.plans.ingest.plain_sql import (
    ACCESS_LINES,
    BEHAVIOR_LINES,
    TRADE_RECORDS,
    USER_RECORDS,
)
from shoptide.plans.items import jobs as items
from shoptide.plans.journeys import jobs as journeys
from shoptide.plans.logins import jobs as logins
from shoptide.plans.logins.analysis import FAIL_CONDITION, SUCCESS_CONDITION
from shoptide.plans.orders import jobs as orders
from shoptide.plans.pages import jobs as pages
from shoptide.plans.payments import jobs as payments
from shoptide.plans.promotion import jobs as promotion
from shoptide.plans.sales import jobs as sales
from shoptide.plans.sales import history, replicas
from shoptide.plans.traffic import jobs as traffic
from shoptide.plans.traffic import visits


@dataclass(frozen=True)
class StreamingCase:
    job: Callable
    tables: list[str]
    needs_seq_order: bool = False
    needs_finish: bool = False


def login_guesses(spark, source, output, checkpoint, **options):
    steps = {
        "fail": FAIL_CONDITION,
        "again": FAIL_CONDITION,
        "success": SUCCESS_CONDITION,
    }
    options |= {"strict": ["again"], "required": ["event_type"]}
    attempts_df = journeys.final_pattern_job(
        spark, "login", source, output, checkpoint, ["user_id"], steps, 60, **options
    )
    return attempts_df.select("seq", "user_id", "steps_matched", "outcome", "ended_ts")


CASES = {
    "hot_items_job": StreamingCase(items.hot_items_job, ["behavior_messages"]),
    "hot_items_sql_job": StreamingCase(items.hot_items_sql_job, ["behavior_log"]),
    "hot_pages_job": StreamingCase(
        pages.hot_pages_job, ["access_log"], needs_seq_order=True
    ),
    "hot_pages_live_refresh": StreamingCase(
        pages.live_pages_job, ["access_log"], needs_seq_order=True, needs_finish=True
    ),
    "late_page_requests": StreamingCase(
        pages.late_requests_job, ["access_log"], needs_seq_order=True
    ),
    "page_views_job": StreamingCase(traffic.page_views_job, ["behavior_log"]),
    "unique_visitors_job": StreamingCase(traffic.unique_visitors_job, ["behavior_log"]),
    "unique_visitors_bitmap_job": StreamingCase(
        traffic.bitmap_visitors_job, ["behavior_log"]
    ),
    "ad_clicks_job": StreamingCase(ads.ad_clicks_job, ["ad_click_log"]),
    "ad_blacklist_warnings": StreamingCase(ads.ad_blacklist_job, ["ad_click_log"]),
    "market_channel_job": StreamingCase(
        promotion.market_channel_job, ["market_events"]
    ),
    "login_fail_timer_job": StreamingCase(logins.login_timer_job, ["login_log"]),
    "login_fail_immediate_job": StreamingCase(
        logins.login_immediate_job, ["login_log"]
    ),
    "login_fail_pattern_job": StreamingCase(
        logins.login_pattern_job, ["login_log"], needs_seq_order=True
    ),
    "order_timeout_job": StreamingCase(orders.order_timeout_job, ["order_log"]),
    "order_status_job": StreamingCase(orders.order_status_job, ["order_log"]),
    "payment_reconcile_job": StreamingCase(
        payments.reconcile_job, ["order_log", "receipt_log"]
    ),
    "payment_interval_join_job": StreamingCase(
        payments.interval_join_job, ["order_log", "receipt_log"]
    ),
    "late_receipt_ledger": StreamingCase(
        payments.ledger_job, ["order_log", "receipt_log"]
    ),
    "business_metrics_job": StreamingCase(
        sales.business_metrics_job,
        ["user_changes", "trade_changes"],
        needs_seq_order=True,
    ),
    "registrations_running_by_city": StreamingCase(
        sales.registrations_job, ["user_changes"], needs_seq_order=True
    ),
    "gmv_running_messages": StreamingCase(
        sales.running_sales_job, ["trade_changes"], needs_seq_order=True
    ),
    "user_table_upsert": StreamingCase(replicas.user_table_job, ["user_changes"]),
    "trade_table_upsert": StreamingCase(replicas.trade_table_job, ["trade_changes"]),
    "net_gmv_stream": StreamingCase(replicas.net_sales_job, ["trade_changes"]),
    "cart_timeout_stream": StreamingCase(journeys.cart_timeout_job, ["behavior_log"]),
    "deadline_board_job": StreamingCase(
        board.deadline_board_job, ["order_log", "receipt_log", "behavior_log"]
    ),
    "sales_window_publish_job": StreamingCase(
        sales.sales_windows_job,
        ["trade_changes"],
        needs_seq_order=True,
        needs_finish=True,
    ),
    "pattern_stream_job": StreamingCase(
        login_guesses, ["login_log"], needs_seq_order=True, needs_finish=True
    ),
    "visitor_sessions_job": StreamingCase(visits.sessions_job, ["behavior_log"]),
    "user_history_job": StreamingCase(
        history.user_history_job, ["user_changes"], needs_seq_order=True
    ),
    "behavior_dedup_stream": StreamingCase(ingest.deduplicate_job, ["behavior_log"]),
}


def _null_rows_sql(table: str, *columns: str) -> str:
    return f"SELECT seq FROM {table} WHERE {' OR '.join(f'{name} IS NULL' for name in columns)}"


def _malformed_rows_sql(parsed_relation: str, condition: str = "NOT ok") -> str:
    return f"SELECT seq FROM {parsed_relation} WHERE {condition}"


_INVALID_LOGINS_SQL = _null_rows_sql("login_log", "user_id", "event_type", "ts")
_INVALID_ORDERS_SQL = _null_rows_sql("order_log", "order_id", "event_type", "ts")
_INVALID_PAYMENTS_SQL = [
    f"{_INVALID_ORDERS_SQL} OR tx_id IS NULL",
    _null_rows_sql("receipt_log", "tx_id", "pay_channel", "ts"),
]
_INVALID_VISITS_SQL = _null_rows_sql("behavior_log", "user_id", "behavior", "ts")
_INVALID_CLICKS_SQL = _null_rows_sql("ad_click_log", "user_id", "ad_id", "ts")
_FIRST_USERS, _FIRST_TRADES = (
    _malformed_rows_sql(relation, "place = 0 AND NOT ok")
    for relation in (USER_RECORDS, TRADE_RECORDS)
)

# DuckDB queries that select the rows each job is expected to quarantine.
QUARANTINE_QUERIES = {
    "hot_items_job": [_malformed_rows_sql(BEHAVIOR_LINES)],
    "hot_items_sql_job": [_null_rows_sql("behavior_log", "item_id", "behavior", "ts")],
    **dict.fromkeys(
        ["hot_pages_job", "hot_pages_live_refresh", "late_page_requests"],
        [_malformed_rows_sql(ACCESS_LINES)],
    ),
    "page_views_job": [_null_rows_sql("behavior_log", "behavior", "ts")],
    **dict.fromkeys(
        ["unique_visitors_job", "unique_visitors_bitmap_job"], [_INVALID_VISITS_SQL]
    ),
    **dict.fromkeys(["ad_clicks_job", "ad_blacklist_warnings"], [_INVALID_CLICKS_SQL]),
    "market_channel_job": [
        _null_rows_sql(
            "(SELECT *, NULL::BIGINT seq FROM market_events)",
            "behavior",
            "channel",
            "ts_ms",
        )
    ],
    **dict.fromkeys(
        ["login_fail_timer_job", "login_fail_immediate_job"], [_INVALID_LOGINS_SQL]
    ),
    **dict.fromkeys(
        ["login_fail_pattern_job", "pattern_stream_job"], [_INVALID_LOGINS_SQL]
    ),
    **dict.fromkeys(["order_timeout_job", "order_status_job"], [_INVALID_ORDERS_SQL]),
    **dict.fromkeys(
        ["payment_reconcile_job", "payment_interval_join_job", "late_receipt_ledger"],
        _INVALID_PAYMENTS_SQL,
    ),
    "business_metrics_job": [_FIRST_USERS, _FIRST_TRADES],
    "registrations_running_by_city": [_FIRST_USERS],
    **dict.fromkeys(
        ["gmv_running_messages", "sales_window_publish_job"], [_FIRST_TRADES]
    ),
    **dict.fromkeys(
        ["user_table_upsert", "user_history_job"],
        [_malformed_rows_sql(USER_RECORDS, "id IS NULL")],
    ),
    **dict.fromkeys(
        ["trade_table_upsert", "net_gmv_stream"], [_malformed_rows_sql(TRADE_RECORDS)]
    ),
    "cart_timeout_stream": [f"{_INVALID_VISITS_SQL} OR item_id IS NULL"],
    "deadline_board_job": [
        _null_rows_sql(table, "ts") for table in CASES["deadline_board_job"].tables
    ],
    "visitor_sessions_job": [_null_rows_sql("behavior_log", "user_id", "ts")],
    "behavior_dedup_stream": [_null_rows_sql("behavior_log", "ts")],
}
