"""DuckDB SQL for the item rankings. Each view event is exploded into its twelve sliding windows."""

from shoptide.plans.ingest.plain_sql import BEHAVIOR_LINES

_VIEWS = "(SELECT * FROM behavior_log WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL)"


def _windowed_sql(views_sql: str) -> str:
    return f"(SELECT *, (ts // 300 + unnest(range(1, 13))) * 300000 AS window_end FROM {views_sql})"


def _ranking_sql(views_sql: str) -> str:
    return f"""
        SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, item_id)::INT AS row_num,
               item_id, count(*) AS cnt
        FROM {_windowed_sql(views_sql)} GROUP BY window_end, item_id QUALIFY row_num <= 5
    """


HOT_ITEMS_JOB = _ranking_sql(
    f"(SELECT * FROM {BEHAVIOR_LINES} WHERE ok AND behavior = 'pv')"
)

HOT_ITEMS_SQL_JOB = (
    f"SELECT item_id, window_end, cnt, row_num FROM ({_ranking_sql(_VIEWS)})"
)

_ALL_VIEWS = f"""(
    SELECT item_id, ts FROM {_VIEWS} UNION ALL SELECT item_id, ts FROM {BEHAVIOR_LINES} WHERE ok AND behavior = 'pv'
)"""
BEHAVIOR_VIEW_SQL = (
    f"SELECT item_id, window_end, cnt, row_num FROM ({_ranking_sql(_ALL_VIEWS)})"
)

ITEM_VIEW_COUNTS = f"SELECT item_id, window_end, count(*) AS cnt FROM {_windowed_sql(_VIEWS)} GROUP BY ALL"

HOT_ITEMS_REPORT = f"""
    SELECT window_end,
           '窗口结束时间：' || strftime(epoch_ms(window_end), '%Y-%m-%d %H:%M:%S.0') || '\n'
           || string_agg('NO.' || row_num || ':\t商品ID = ' || item_id || '\t热度 = ' || cnt || '\n', '' ORDER BY row_num)
           || '\n' || repeat('=', 34) || '\n\n' AS report
    FROM ({_ranking_sql(_VIEWS)}) GROUP BY window_end
"""

HOT_ITEMS_CHANGELOG = f"""
    WITH gains AS (
        SELECT window_end, item_id, step, count(*) AS cnt
        FROM {_windowed_sql(f"(SELECT *, max(ts) OVER (ORDER BY seq) // 3600 AS step FROM {_VIEWS})")} GROUP BY ALL
    ), steps AS (
        SELECT *, lead(step) OVER (PARTITION BY window_end ORDER BY step) AS next_step
        FROM (SELECT DISTINCT window_end, step FROM gains)
    ), rankings AS (
        SELECT s.step, next_step, s.window_end, item_id, sum(cnt)::BIGINT AS cnt,
               row_number() OVER (PARTITION BY s.window_end, s.step ORDER BY sum(cnt) DESC, item_id)::INT AS row_num
        FROM steps s JOIN gains g ON g.window_end = s.window_end AND g.step <= s.step
        GROUP BY s.step, next_step, s.window_end, item_id QUALIFY row_num <= 5
    ), newer AS (SELECT step, window_end, row_num, item_id, cnt FROM rankings),
    older AS (SELECT next_step AS step, window_end, row_num, item_id, cnt FROM rankings WHERE next_step IS NOT NULL)
    SELECT step, '+' AS op, window_end, row_num, item_id, cnt FROM (FROM newer EXCEPT FROM older)
    UNION ALL SELECT step, '-', window_end, row_num, item_id, cnt FROM (FROM older EXCEPT FROM newer)
"""

HOT_ITEMS_BY_CATEGORY = f"""
    SELECT window_end, category_id,
           row_number() OVER (PARTITION BY window_end, category_id ORDER BY count(*) DESC, item_id)::INT AS row_num,
           item_id, count(*) AS cnt
    FROM {_windowed_sql(_VIEWS)} WHERE category_id IS NOT NULL
    GROUP BY window_end, category_id, item_id QUALIFY row_num <= 5
"""

HOT_ITEMS_BY_VISITORS = f"""
    SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY visitors DESC, item_id)::INT AS row_num,
           item_id, visitors, cnt
    FROM (
        SELECT window_end, item_id, count(DISTINCT user_id) AS visitors, count(*) AS cnt
        FROM {_windowed_sql(_VIEWS)} WHERE user_id IS NOT NULL GROUP BY ALL
    ) QUALIFY row_num <= 5
"""

HOT_ITEM_STREAKS = f"""
    WITH marked AS (
        SELECT *, lag(window_end) OVER (PARTITION BY item_id ORDER BY window_end) = window_end - 300000 AS goes_on
        FROM ({_ranking_sql(_VIEWS)})
    )
    SELECT item_id, min(window_end) AS first_window_end, max(window_end) AS last_window_end, count(*) AS n_windows,
           min(row_num) AS best_rank, max(cnt) AS peak_cnt
    FROM (SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY item_id ORDER BY window_end) AS streak FROM marked)
    GROUP BY item_id, streak
"""

TRENDING_ITEMS = f"""
    WITH counts AS ({ITEM_VIEW_COUNTS})
    SELECT window_end,
           row_number() OVER (PARTITION BY window_end ORDER BY cnt - prev_cnt DESC, item_id)::INT AS row_num,
           item_id, cnt, prev_cnt
    FROM (
        SELECT a.*, coalesce(b.cnt, 0) AS prev_cnt
        FROM counts a LEFT JOIN counts b ON b.item_id = a.item_id AND b.window_end = a.window_end - 3600000
    ) WHERE cnt > prev_cnt QUALIFY row_num <= 5
"""
