"""DuckDB SQL equivalents of the exact traffic count queries."""

_HOURLY = "(SELECT *, (ts // 3600 + 1) * 3600000 AS window_end FROM behavior_log WHERE ts IS NOT NULL)"

_VISITS = f"""(
    SELECT *, list_reduce(
        list_transform(string_split(user_id::TEXT, ''), lambda digit: ascii(digit)::BIGINT),
        lambda hash, code: (12 * hash + code) % 536870912
    ) AS position
    FROM {_HOURLY} WHERE behavior = 'pv' AND user_id IS NOT NULL
)"""

PAGE_VIEWS_JOB = f"SELECT window_end, count(*) AS cnt FROM {_HOURLY} WHERE behavior = 'pv' GROUP BY ALL"

UNIQUE_VISITORS_JOB = (
    f"SELECT window_end, count(DISTINCT user_id) AS uv FROM {_VISITS} GROUP BY ALL"
)

UNIQUE_VISITORS_BITMAP_JOB = (
    f"SELECT window_end, count(DISTINCT position) AS uv FROM {_VISITS} GROUP BY ALL"
)

UNIQUE_VISITORS_RUNNING = f"""
    SELECT seq, window_end, count(DISTINCT position) OVER (PARTITION BY window_end ORDER BY seq) AS uv FROM {_VISITS}
"""

UNIQUE_VISITORS_SLIDING = """
    SELECT window_end, count(*) AS pv, count(DISTINCT user_id) AS uv
    FROM (
        SELECT user_id, (ts // 300 + unnest(range(1, 13))) * 300000 AS window_end
        FROM behavior_log WHERE behavior = 'pv' AND ts IS NOT NULL
    ) GROUP BY ALL
"""

BITMAP_UNDERCOUNT_AUDIT = f"""
    SELECT window_end, count(DISTINCT user_id) AS exact_uv, count(DISTINCT position) AS bitmap_uv,
           exact_uv - bitmap_uv AS missed
    FROM {_VISITS} GROUP BY window_end
"""

TRAFFIC_HOURLY_MERGE = f"""
    SELECT window_end, count(*) FILTER (behavior = 'pv') AS pv, count(*) FILTER (behavior = 'cart') AS carts,
           count(*) FILTER (behavior = 'buy') AS buys, count(DISTINCT user_id) FILTER (behavior = 'pv') AS uv,
           count(DISTINCT user_id) FILTER (behavior = 'buy') AS buyers
    FROM {_HOURLY} GROUP BY window_end
"""

VISITOR_SESSIONS_JOB = """
    SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_events,
           count(*) FILTER (behavior = 'pv') AS pv, count(*) FILTER (behavior = 'cart') AS carts,
           count(*) FILTER (behavior = 'buy') AS buys, count(DISTINCT item_id) AS n_items,
           first(item_id ORDER BY ts, seq) AS entry_item_id
    FROM (
        SELECT *, count(*) FILTER (pause >= 1800) OVER (PARTITION BY user_id ORDER BY ts, seq) AS visit
        FROM (
            SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) AS pause
            FROM behavior_log WHERE user_id IS NOT NULL AND ts IS NOT NULL
        )
    ) GROUP BY user_id, visit
"""

VISITOR_RETENTION = """
    WITH days AS (
        SELECT DISTINCT user_id, DATE '1970-01-01' + ((ts + 28800) // 86400)::INT AS day
        FROM behavior_log WHERE behavior = 'pv' AND user_id IS NOT NULL AND ts IS NOT NULL
    ), cohorts AS (
        SELECT user_id, min(day) AS cohort_day, count(*) OVER (PARTITION BY min(day)) AS cohort_size
        FROM days GROUP BY user_id
    )
    SELECT cohort_day, (day - cohort_day)::INT AS days_later, cohort_size, count(*) AS visitors,
           visitors / cohort_size AS retention
    FROM days JOIN cohorts USING (user_id) GROUP BY cohort_day, day, cohort_size
"""
