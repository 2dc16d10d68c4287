"""DuckDB SQL equivalents of the payment analyses, using plain joins on the transaction ID."""

from shoptide.plans.orders.plain_sql import ORDER_TIMES

PAYS = """(
    SELECT seq, order_id, tx_id, ts FROM order_log
    WHERE event_type = 'pay' AND order_id IS NOT NULL AND tx_id IS NOT NULL AND ts IS NOT NULL
)"""
RECEIPTS = """(
    SELECT seq, tx_id, pay_channel, ts FROM receipt_log
    WHERE tx_id IS NOT NULL AND pay_channel IS NOT NULL AND ts IS NOT NULL
)"""
_IN_TIME = "r.tx_id = p.tx_id AND r.ts - p.ts BETWEEN -3 AND 5"

PAYMENT_RECONCILE_JOB = f"""
    WITH merged AS (
        SELECT *, false AS is_receipt FROM {PAYS} UNION ALL BY NAME SELECT *, true AS is_receipt FROM {RECEIPTS}
    ), linked AS (
        SELECT *, row_number() OVER tx AS place,
               lag(is_receipt) OVER tx <> is_receipt AND ts - lag(ts) OVER tx <= if(is_receipt, 5, 3) AS fits
        FROM merged WINDOW tx AS (PARTITION BY tx_id ORDER BY ts, is_receipt, seq)
    ), chained AS (
        SELECT *, max(if(fits, 0, place)) OVER (PARTITION BY tx_id ORDER BY place) AS chain FROM linked
    )
    SELECT CASE WHEN count(*) = 2 THEN 'matched' WHEN bool_or(is_receipt) THEN 'unmatched-receipt'
                ELSE 'unmatched-pay' END AS tag,
           tx_id, min(seq) FILTER (NOT is_receipt) AS pay_seq, min(order_id) AS order_id,
           min(ts) FILTER (NOT is_receipt) AS pay_ts, min(seq) FILTER (is_receipt) AS receipt_seq,
           min(pay_channel) AS pay_channel, min(ts) FILTER (is_receipt) AS receipt_ts
    FROM chained GROUP BY tx_id, chain, (place - chain) // 2
"""

PAYMENT_INTERVAL_JOIN_JOB = f"""
    SELECT p.tx_id, p.seq AS pay_seq, order_id, p.ts AS pay_ts, r.seq AS receipt_seq, pay_channel, r.ts AS receipt_ts
    FROM {PAYS} p JOIN {RECEIPTS} r ON r.tx_id = p.tx_id AND r.ts - p.ts BETWEEN -1 AND 5
"""

LATE_RECEIPT_LEDGER = f"""
    SELECT tx_id, coalesce(pays, 0) AS pays, coalesce(receipts, 0) AS receipts, pay_ts, receipt_ts,
           CASE WHEN receipt_ts IS NULL THEN 'awaiting_receipt' WHEN pay_ts IS NULL THEN 'awaiting_pay'
                WHEN receipt_ts - pay_ts BETWEEN -3 AND 5 THEN 'closed' ELSE 'closed_off_time' END AS state
    FROM (SELECT tx_id, count(*) AS pays, min(ts) AS pay_ts FROM {PAYS} GROUP BY ALL)
    FULL JOIN (SELECT tx_id, count(*) AS receipts, min(ts) AS receipt_ts FROM {RECEIPTS} GROUP BY ALL) USING (tx_id)
"""

UNMATCHED_PAYS = (
    f"SELECT * FROM {PAYS} p WHERE NOT EXISTS (FROM {RECEIPTS} r WHERE {_IN_TIME})"
)

UNMATCHED_RECEIPTS = (
    f"SELECT * FROM {RECEIPTS} r WHERE NOT EXISTS (FROM {PAYS} p WHERE {_IN_TIME})"
)

RECONCILIATION_BY_CHANNEL = f"""
    SELECT pay_channel, day, count(*) AS receipts, count(*) FILTER (close) AS in_time,
           count(*) FILTER (known AND NOT close) AS off_time, count(*) FILTER (NOT known) AS no_pay,
           in_time / receipts AS match_rate
    FROM (
        SELECT pay_channel, DATE '1970-01-01' + ((ts + 28800) // 86400)::INT AS day,
               EXISTS (FROM {PAYS} p WHERE {_IN_TIME}) AS close, tx_id IN (SELECT tx_id FROM {PAYS}) AS known
        FROM {RECEIPTS} r
    ) GROUP BY pay_channel, day
"""

ORDER_SETTLEMENT = f"""
    SELECT *, CASE WHEN pay_ts IS NULL THEN 'unpaid' WHEN create_ts IS NULL THEN 'no_create'
                   WHEN pay_ts >= create_ts + 900 THEN 'paid_late' WHEN receipt_ts IS NULL THEN 'unconfirmed'
                   ELSE 'settled' END AS state
    FROM (
        SELECT *, (
            SELECT min(ts) FROM receipt_log r WHERE r.tx_id = o.tx_id AND ts - pay_ts BETWEEN -3 AND 5
        ) AS receipt_ts FROM {ORDER_TIMES} o
    )
"""

DOUBLE_PAID_ORDERS = f"""
    SELECT order_id, count(DISTINCT tx_id) AS n_tx, count(DISTINCT tx_id) FILTER (received) AS n_received,
           min(ts) AS first_pay_ts, max(ts) AS last_pay_ts
    FROM (SELECT *, tx_id IN (SELECT tx_id FROM receipt_log) AS received FROM {PAYS} WHERE tx_id <> '')
    GROUP BY order_id HAVING n_tx >= 2
"""
