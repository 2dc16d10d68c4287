"""DuckDB SQL versions of the journey analyses, which match sequences by looking up each next step."""


def _events_sql(behavior: str) -> str:
    not_null_filter = "user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL"
    return f"(SELECT * FROM behavior_log WHERE behavior = '{behavior}' AND {not_null_filter})"


PURCHASE_SEQUENCE = f"""
    SELECT v.seq, v.user_id, v.item_id, v.ts AS view_ts, c.ts AS cart_ts, b.ts AS buy_ts
    FROM {_events_sql("pv")} v
    ASOF JOIN {_events_sql("cart")} c ON c.user_id = v.user_id AND c.item_id = v.item_id AND v.ts <= c.ts
    ASOF JOIN {_events_sql("buy")} b ON b.user_id = v.user_id AND b.item_id = v.item_id AND c.ts <= b.ts
    WHERE b.ts - v.ts < 3600
"""

CART_TIMEOUT_STREAM = f"""
    SELECT seq, user_id, item_id, ts + 900 AS timeout_ts FROM {_events_sql("cart")} c
    WHERE NOT EXISTS (
        FROM {_events_sql("buy")} b WHERE b.user_id = c.user_id AND b.item_id = c.item_id AND b.ts - c.ts BETWEEN 0 AND 899
    )
"""

EVENT_SEQUENCE_MATCH = """
    WITH ordered AS MATERIALIZED (
        SELECT event_id, user_id, event_type, epoch_us(ts) AS micros,
               row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id, event_type) AS place
        FROM events WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND ts IS NOT NULL
    ), attempts AS (
        SELECT *, micros + 86400000000 AS deadline, (
            SELECT min(v.place) FROM ordered v
            WHERE v.user_id = s.user_id AND v.place > s.place AND v.event_type = 'view'
              AND v.micros < s.micros + 86400000000
        ) AS view_place
        FROM ordered s WHERE event_type = 'signup'
    )
    SELECT a.event_id, a.user_id,
           CASE WHEN view_place IS NULL THEN 1 WHEN n.event_type = 'click' THEN 3 ELSE 2 END AS steps_matched,
           CASE WHEN n.event_type = 'click' THEN 'matched' WHEN n.place IS NULL THEN 'timeout'
                ELSE 'broken' END AS outcome
    FROM attempts a LEFT JOIN ordered n ON n.user_id = a.user_id AND n.place = view_place + 1 AND n.micros < deadline
"""

PATTERN_STREAM_JOB = """
    WITH timely AS (
        FROM login_log WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND ts IS NOT NULL
        QUALIFY max(ts) OVER (ORDER BY seq) - ts < 3
    ), ordered AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) AS place FROM timely
    ), attempts AS (
        SELECT s.*, n.event_type AS next_type, n.ts AS next_ts, (
            SELECT min(t.ts) FROM ordered t
            WHERE n.event_type = 'fail' AND t.user_id = s.user_id AND t.place > n.place AND t.event_type = 'success'
              AND t.ts < s.ts + 60
        ) AS success_ts
        FROM ordered s LEFT JOIN ordered n ON n.user_id = s.user_id AND n.place = s.place + 1 AND n.ts < s.ts + 60
        WHERE s.event_type = 'fail'
    )
    SELECT seq, user_id, if(success_ts IS NOT NULL, 3, if(next_type = 'fail', 2, 1)) AS steps_matched,
           if(success_ts IS NOT NULL, 'matched', if(next_type <> 'fail', 'broken', 'timeout')) AS outcome,
           coalesce(success_ts, if(next_type <> 'fail', next_ts, ts + 60)) AS ended_ts
    FROM attempts
"""
