"""The deadline board and alerts in DuckDB SQL, matching each event against the full feed."""

from shoptide.plans.payments.plain_sql import PAYS, RECEIPTS

DEADLINE_BOARD_JOB = """
    WITH clocks AS (
        SELECT *, CASE WHEN orders < receipts THEN orders WHEN orders >= receipts THEN receipts END AS payments
        FROM (SELECT max(ts) AS orders FROM order_log), (SELECT max(ts) AS behavior FROM behavior_log),
             (SELECT max(ts) AS receipts FROM receipt_log)
    ), items AS (
        SELECT 'create' AS kind, seq, ts + 900 AS deadline_ts, (SELECT orders FROM clocks) AS clock FROM order_log e
        WHERE event_type = 'create' AND NOT EXISTS (
            FROM order_log a WHERE a.event_type = 'pay' AND a.order_id = e.order_id AND a.ts - e.ts BETWEEN 0 AND 899
        )
        UNION ALL SELECT 'cart', seq, ts + 900, (SELECT clocks.behavior FROM clocks) FROM behavior_log e
        WHERE behavior = 'cart' AND NOT EXISTS (
            FROM behavior_log a WHERE a.behavior = 'buy' AND a.user_id = e.user_id AND a.item_id = e.item_id
                                  AND a.ts - e.ts BETWEEN 0 AND 899
        )
        UNION ALL SELECT 'pay', seq, ts + 5, (SELECT payments FROM clocks) FROM order_log e
        WHERE event_type = 'pay'
          AND NOT EXISTS (FROM receipt_log a WHERE a.tx_id = e.tx_id AND a.ts - e.ts BETWEEN -3 AND 5)
        UNION ALL SELECT 'receipt', seq, ts + 3, (SELECT payments FROM clocks) FROM receipt_log e
        WHERE NOT EXISTS (
            FROM order_log a WHERE a.event_type = 'pay' AND a.tx_id = e.tx_id AND e.ts - a.ts BETWEEN -3 AND 5
        )
    )
    SELECT kind, seq, deadline_ts, if(clock > deadline_ts, 'expired', 'waiting') AS state
    FROM items WHERE deadline_ts IS NOT NULL
"""

ORDER_DEADLINE_ALERTS = """
    WITH seconds AS (
        SELECT order_id, event_type, ts, count(*) AS events FROM order_log
        WHERE order_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
    ), pays AS (
        FROM seconds WHERE event_type = 'pay'
    ), openings AS (
        FROM seconds c WHERE event_type = 'create' AND NOT EXISTS (
            FROM seconds e WHERE e.event_type = 'create' AND e.order_id = c.order_id AND c.ts - e.ts BETWEEN 1 AND 899
        )
    )
    SELECT order_id, ts AS create_ts, NULL::BIGINT AS pay_ts, events, 'order timeout' AS result_msg FROM openings c
    WHERE NOT EXISTS (FROM pays p WHERE p.order_id = c.order_id AND abs(p.ts - c.ts) < 900)
    UNION ALL SELECT order_id, NULL, ts, events, 'payed but not found create log' FROM pays p
    WHERE NOT EXISTS (FROM openings c WHERE p.order_id = c.order_id AND abs(p.ts - c.ts) < 900)
"""

LOGIN_BURST_ALERTS = """
    SELECT user_id, min(ts) AS first_fail_time, max(ts) AS last_fail_time, count(*) AS fails
    FROM (
        SELECT *, ts - dense_rank() OVER (PARTITION BY user_id ORDER BY ts) AS burst
        FROM login_log WHERE event_type = 'fail' AND user_id IS NOT NULL AND ts IS NOT NULL
    ) GROUP BY user_id, burst HAVING fails >= 2
"""

PAYMENT_GAP_ALERTS = f"""
    SELECT 'unmatched-pay' AS tag, tx_id, seq, ts FROM {PAYS} p
    WHERE NOT EXISTS (FROM {RECEIPTS} r WHERE r.tx_id = p.tx_id AND r.ts - p.ts BETWEEN -3 AND 5)
    UNION ALL SELECT 'unmatched-receipt', tx_id, seq, ts FROM {RECEIPTS} r
    WHERE NOT EXISTS (FROM {PAYS} p WHERE r.tx_id = p.tx_id AND r.ts - p.ts BETWEEN -3 AND 5)
"""
