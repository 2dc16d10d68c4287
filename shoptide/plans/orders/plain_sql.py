"""DuckDB SQL versions of the order analyses that have exact results."""

from shoptide.plans.ingest.plain_sql import ORDER_LINES

ORDER_TIMES = """(
    SELECT order_id, min(ts) FILTER (event_type = 'create') AS create_ts, min(ts) FILTER (event_type = 'pay') AS pay_ts,
           first(tx_id ORDER BY ts, seq) FILTER (event_type = 'pay') AS tx_id
    FROM order_log WHERE event_type IN ('create', 'pay') AND order_id IS NOT NULL AND ts IS NOT NULL GROUP BY order_id
)"""


def _create_outcomes_sql(events: str) -> str:
    return f"""
        SELECT seq, order_id, if(paid, 'payed', 'timeout') AS tag,
               if(paid, 'payed successfully', 'timeout : +' || (ts + 900) * 1000) AS result_msg
        FROM (
            SELECT *, EXISTS (
                FROM {events} p WHERE p.event_type = 'pay' AND p.order_id = c.order_id AND p.ts - c.ts BETWEEN 0 AND 899
            ) AS paid
            FROM {events} c WHERE event_type = 'create' AND order_id IS NOT NULL AND ts IS NOT NULL
        )
    """


ORDER_TIMEOUT_JOB = _create_outcomes_sql("order_log")

LABELLED_PRINT_JOB = f"""
    SELECT tag AS label, tag || '> OrderResult(' || order_id || ',' || result_msg || ')' AS line
    FROM ({_create_outcomes_sql(f"(FROM {ORDER_LINES} WHERE ok)")})
"""

ORDER_STATUS_JOB = f"""
    SELECT order_id, if(pay_ts < create_ts + 900, 'payed', 'timeout') AS tag,
           CASE WHEN pay_ts < create_ts + 900 THEN 'payed successfully'
                WHEN pay_ts >= create_ts + 900 THEN 'payed but already timeout'
                WHEN pay_ts IS NULL THEN 'order timeout'
                ELSE 'payed but not found create log' END AS result_msg
    FROM {ORDER_TIMES}
"""

OPEN_ORDERS_BACKLOG = f"""
    SELECT minute_ts, count(*) AS open_orders,
           count(*) FILTER (pay_ts IS NULL OR pay_ts >= create_ts + 900) AS timing_out
    FROM (SELECT *, (create_ts // 60 + unnest(range(17))) * 60 AS minute_ts FROM {ORDER_TIMES})
    WHERE minute_ts >= create_ts AND minute_ts < create_ts + 900 AND (pay_ts IS NULL OR pay_ts > minute_ts) GROUP BY ALL
"""
