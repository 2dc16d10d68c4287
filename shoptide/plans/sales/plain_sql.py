"""DuckDB SQL equivalents of the sales and registration queries."""

from shoptide.plans.ingest.plain_sql import TRADE_RECORDS, USER_RECORDS
from shoptide.plans.orders.plain_sql import ORDER_STATUS_JOB

_TRADES = f"""(
    SELECT *, DATE '1970-01-01' + ((ts + 28800) // 86400)::INT AS day,
           (floor(ts / 3600)::BIGINT + 1) * 3600000 AS hour_end,
           (floor(ts / 10)::BIGINT + 1) * 10000 AS ten_seconds_end
    FROM {TRADE_RECORDS} WHERE ok
)"""
NEW_TRADES = f"""(
    SELECT *, max(ts) OVER (ORDER BY seq) * 1000 > ten_seconds_end AS late
    FROM {_TRADES} WHERE place = 0 AND change_type = 'INSERT'
)"""
_NEW_USERS = (
    f"(SELECT * FROM {USER_RECORDS} WHERE ok AND place = 0 AND change_type = 'INSERT')"
)


def _latest_records_sql(records: str) -> str:
    return f"""(
        SELECT * FROM {records} WHERE ok AND id IS NOT NULL AND change_type IN ('INSERT', 'UPDATE', 'DELETE')
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, place DESC) = 1 AND change_type <> 'DELETE'
    )"""


BUSINESS_METRICS_JOB = f"""
    SELECT 'MAccRegisterUserCntPerCity' AS metric, city AS metric_key, 0::BIGINT AS window_end,
           count(*)::DOUBLE AS value
    FROM {_NEW_USERS} WHERE city IS NOT NULL GROUP BY city
    UNION ALL SELECT 'MAccTradePrice', '全站成交额', 0, sum(total_price)::DOUBLE FROM {NEW_TRADES} HAVING count(*) > 0
    UNION ALL SELECT 'lastTenSec_GMV', '过去10s', ten_seconds_end, sum(total_price)::DOUBLE
    FROM {NEW_TRADES} WHERE NOT late GROUP BY ten_seconds_end
"""

SALES_WINDOW_PUBLISH_JOB = f"""
    WITH trades AS MATERIALIZED {NEW_TRADES}, windows AS (
        SELECT ten_seconds_end AS window_end, sum(total_price)::DOUBLE AS gmv FROM trades WHERE NOT late GROUP BY ALL
    )
    SELECT row_number() OVER (ORDER BY window_end) AS position, window_end,
           (SELECT min(seq) FROM trades WHERE ts * 1000 > window_end) AS closed_seq,
           gmv, '(lastTenSec_GMV,过去10s,' || gmv || ')' AS metric_text
    FROM windows
"""

REGISTRATIONS_RUNNING_BY_CITY = f"""
    SELECT *, '(MAccRegisterUserCntPerCity,' || city || ',' || registered || '.0)' AS metric_text
    FROM (SELECT seq, city, count(*) OVER (PARTITION BY city ORDER BY seq) AS registered FROM {_NEW_USERS})
    WHERE city IS NOT NULL
"""

GMV_RUNNING_MESSAGES = f"""
    SELECT seq, total::DOUBLE AS gmv, '(MAccTradePrice,全站成交额,' || total::DOUBLE || ')' AS metric_text
    FROM (SELECT seq, sum(total_price) OVER (ORDER BY seq) AS total FROM {NEW_TRADES})
"""

USER_TABLE_UPSERT = f"SELECT id, user_name, city, seq AS last_seq FROM {_latest_records_sql(USER_RECORDS)}"

USER_HISTORY_JOB = f"""
    WITH changes AS (
        SELECT id, seq, user_name, city, if(change_type = 'DELETE', 'gone', to_json([user_name, city])::TEXT) AS state
        FROM {USER_RECORDS} WHERE ok AND id IS NOT NULL AND change_type IN ('INSERT', 'UPDATE', 'DELETE')
        QUALIFY row_number() OVER (PARTITION BY id, seq ORDER BY place DESC) = 1
    ), spans AS (
        SELECT *, lead(seq) OVER (PARTITION BY id ORDER BY seq) AS to_seq
        FROM (FROM changes QUALIFY state <> lag(state, 1, 'gone') OVER (PARTITION BY id ORDER BY seq))
    )
    SELECT id, row_number() OVER (PARTITION BY id ORDER BY seq)::INT AS version, user_name, city,
           seq AS from_seq, to_seq
    FROM spans WHERE state <> 'gone'
"""

TRADE_TABLE_UPSERT = f"""
    SELECT id, order_id, buy_count, p_id, total_price::DOUBLE AS total_price,
           make_timestamp(ts * 1000000) AS create_time, user_id, order_status, seq AS last_seq
    FROM {_latest_records_sql(_TRADES)}
"""

NET_GMV_STREAM = f"""
    SELECT hour_end AS window_end, coalesce(order_status, '') AS order_status, count(*) AS trades,
           sum(total_price)::DOUBLE AS gmv
    FROM {_latest_records_sql(_TRADES)} GROUP BY ALL
"""

GMV_RUNNING = f"""
    SELECT seq, id AS trade_id, total_price::DOUBLE AS total_price, sum(total_price) OVER (ORDER BY seq)::DOUBLE AS gmv
    FROM {NEW_TRADES}
"""

GMV_TEN_SECONDS = f"""
    SELECT ten_seconds_end AS window_end, count(*) AS trades, sum(total_price)::DOUBLE AS gmv,
           count(*) FILTER (late) AS late_trades, sum(if(late, total_price, 0))::DOUBLE AS late_gmv
    FROM {NEW_TRADES} GROUP BY ALL
"""

GMV_BY_CITY = f"""
    SELECT coalesce(home, '') AS city, day, count(*) AS trades, count(DISTINCT user_id) AS buyers,
           sum(total_price)::DOUBLE AS gmv
    FROM {NEW_TRADES} t
    LEFT JOIN (SELECT id, first(city ORDER BY seq) AS home FROM {_NEW_USERS} GROUP BY id) u ON u.id = t.user_id::TEXT
    GROUP BY ALL
"""

GMV_BY_ORDER_OUTCOME = f"""
    SELECT day, coalesce(result_msg, 'unknown') AS outcome, count(*) AS trades, count(DISTINCT order_id) AS n_orders,
           sum(total_price)::DOUBLE AS gmv
    FROM {NEW_TRADES} LEFT JOIN ({ORDER_STATUS_JOB}) USING (order_id) GROUP BY ALL
"""

TOP_PRODUCTS_BY_GMV = f"""
    SELECT hour_end AS window_end,
           row_number() OVER (PARTITION BY hour_end ORDER BY sum(total_price) DESC, p_id)::INT AS row_num,
           p_id, sum(buy_count)::BIGINT AS units, sum(total_price)::DOUBLE AS gmv
    FROM {NEW_TRADES} WHERE p_id IS NOT NULL GROUP BY hour_end, p_id QUALIFY row_num <= 5
"""

GMV_METRIC_AUDIT = f"""
    SELECT day, sum(if(place = 0, total_price, 0))::DOUBLE AS reported_gmv,
           sum(if(original, total_price, 0))::DOUBLE AS true_gmv,
           sum(if(place = 0 AND NOT original, total_price, 0))::DOUBLE AS resent_gmv,
           sum(if(place > 0 AND original, total_price, 0))::DOUBLE AS unread_gmv
    FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq, place) = 1 AS original
        FROM {_TRADES} WHERE change_type = 'INSERT'
    ) GROUP BY day
"""
