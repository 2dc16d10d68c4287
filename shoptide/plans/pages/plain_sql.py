"""DuckDB SQL equivalents of the page statistics, with each request exploded into its sixty sliding windows."""

from shoptide.plans.ingest.plain_sql import ACCESS_LINES

_REQUESTS = f"""(
    SELECT * FROM (
        SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS watermark
        FROM {ACCESS_LINES} WHERE ok
    ) WHERE is_page
)"""

_WINDOWED = f"""(
    SELECT *, end_second * 1000 AS window_end, coalesce(greatest(watermark - end_second + 1, 0), 0) AS overdue
    FROM (SELECT *, (ts // 5 + unnest(range(1, 61))) * 5 AS end_second FROM {_REQUESTS})
)"""


def _ranking_sql(predicate: str) -> str:
    return f"""
        SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, url)::INT AS row_num,
               url, count(*) AS cnt
        FROM {_WINDOWED} WHERE {predicate} GROUP BY window_end, url QUALIFY row_num <= 3
    """


HOT_PAGES_JOB = _ranking_sql("overdue <= 60")

HOT_PAGES_LIVE_REFRESH = f"""
    WITH gains AS (
        SELECT window_end, url, overdue, count(*) AS cnt FROM {_WINDOWED} WHERE overdue <= 60 GROUP BY ALL
    ), counts AS (
        SELECT r.window_end, r.overdue AS revision, url, sum(cnt)::BIGINT AS cnt
        FROM (SELECT DISTINCT window_end, overdue FROM gains) r
        JOIN gains g ON g.window_end = r.window_end AND g.overdue <= r.overdue GROUP BY ALL
    ), rankings AS (
        SELECT window_end, revision, list({{'url': url, 'cnt': cnt}} ORDER BY cnt DESC, url)[:3] AS entries
        FROM counts GROUP BY ALL
    )
    SELECT window_end, revision::INT AS revision, generate_subscripts(entries, 1)::INT AS row_num,
           unnest(entries, recursive := true)
    FROM (FROM rankings QUALIFY entries IS DISTINCT FROM lag(entries) OVER (PARTITION BY window_end ORDER BY revision))
"""

LATE_PAGE_REQUESTS = f"""
    SELECT seq, ip, user_id, url, ts, watermark FROM {_REQUESTS} WHERE ts // 5 * 5 + 360 <= watermark
"""

PAGE_VIEW_COUNTS = (
    f"SELECT url, window_end, count(*) AS cnt FROM {_WINDOWED} GROUP BY ALL"
)

HOT_PAGES_REPORT = f"""
    SELECT window_end,
           '窗口结束时间：' || strftime(epoch_ms(window_end), '%Y-%m-%d %H:%M:%S.0') || '\n'
           || string_agg('NO' || row_num || ': \t页面URL = ' || url || '\t热门度 = ' || cnt || '\n', '' ORDER BY row_num)
           || '\n' || repeat('=', 34) || '\n\n' AS report
    FROM ({_ranking_sql("true")}) GROUP BY window_end
"""

PAGE_COUNT_CORRECTIONS = f"""
    SELECT url, window_end, count(*) FILTER (overdue = 0) AS first_cnt, count(*) AS final_cnt
    FROM {_WINDOWED} WHERE overdue <= 60 GROUP BY ALL HAVING final_cnt > first_cnt
"""

PAGE_TRAFFIC_PEAKS = f"""
    SELECT url, requests, clients, cnt AS peak_cnt, window_end AS peak_window_end
    FROM (SELECT url, count(*) AS requests, count(DISTINCT ip) AS clients FROM {_REQUESTS} GROUP BY url)
    JOIN ({PAGE_VIEW_COUNTS}) USING (url)
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY cnt DESC, window_end) = 1
"""

PAGE_IMPORTANCE = f"""
    WITH RECURSIVE pages AS MATERIALIZED (
        SELECT url, count(*) AS requests, count(*) OVER () AS n FROM {_REQUESTS} GROUP BY url
    ), links AS MATERIALIZED (
        SELECT url, target, count(*) / sum(count(*)) OVER (PARTITION BY url) AS share
        FROM (
            SELECT url, lead(url) OVER visit AS target, lead(ts) OVER visit - ts AS pause
            FROM {_REQUESTS} WINDOW visit AS (PARTITION BY ip ORDER BY ts, seq)
        ) WHERE target <> url AND pause < 1800 GROUP BY url, target
    ), scores AS (
        SELECT 0 AS iteration, url, requests, 1 / n AS score FROM pages
        UNION ALL
        SELECT s.iteration + 1, s.url, s.requests,
               (0.15 + 0.85 * sum(if(s.url IN (SELECT url FROM links), 0, s.score)) OVER ()) / n
               + 0.85 * coalesce(received, 0)
        FROM scores s JOIN pages USING (url)
        LEFT JOIN (SELECT target, sum(score * share) AS received FROM scores JOIN links USING (url) GROUP BY target)
               ON target = s.url
        WHERE s.iteration < 20
    )
    SELECT url, requests, score FROM scores WHERE iteration = 20
"""
