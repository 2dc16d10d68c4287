"""The ad click analyses in DuckDB SQL, based on row numbers over all clicks per user, ad and day."""

NUMBERED_CLICKS = """(
    SELECT *, DATE '1970-01-01' + ((ts + 28800) // 86400)::INT AS day,
           row_number() OVER (PARTITION BY user_id, ad_id, (ts + 28800) // 86400 ORDER BY ts, seq) AS nth
    FROM ad_click_log WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND ts IS NOT NULL
)"""

AD_CLICKS_PASSED = f"SELECT seq, user_id, ad_id, province, city, ts, day FROM {NUMBERED_CLICKS} WHERE nth <= 100"

AD_CLICKS_JOB = f"""
    WITH panes AS (
        SELECT province, ts // 5 AS pane, count(*) AS clicks
        FROM ({AD_CLICKS_PASSED}) WHERE province IS NOT NULL GROUP BY ALL
    ), grid AS (
        SELECT DISTINCT province, unnest(range(hour * 720, hour * 720 + 1440)) AS pane
        FROM (SELECT DISTINCT province, pane // 720 AS hour FROM panes)
    )
    SELECT strftime(epoch_ms((pane + 1) * 5000), '%Y-%m-%d %H:%M:%S.0') AS window_end, province,
           sum(clicks) OVER (PARTITION BY province ORDER BY pane RANGE 719 PRECEDING)::BIGINT AS cnt
    FROM grid LEFT JOIN panes USING (province, pane) QUALIFY cnt > 0
"""

AD_BLACKLIST_WARNINGS = f"""
    SELECT user_id, ad_id, day, ts AS warned_ts, 'Click ad over 100 times today.' AS msg
    FROM {NUMBERED_CLICKS} WHERE nth = 101
"""

AD_FRAUD_IMPACT = f"""
    SELECT ad_id, day, count(*) AS n_clicks, count(*) FILTER (nth <= 100) AS passed,
           count(*) FILTER (nth > 100) AS dropped, count(DISTINCT user_id) AS n_users,
           count(*) FILTER (nth = 101) AS blacklisted_users
    FROM {NUMBERED_CLICKS} GROUP BY ALL
"""

TOP_ADS_BY_PROVINCE = f"""
    SELECT window_end, province,
           row_number() OVER (PARTITION BY window_end, province ORDER BY count(*) DESC, ad_id)::INT AS row_num,
           ad_id, count(*) AS cnt
    FROM (SELECT *, (ts // 3600 + 1) * 3600000 AS window_end FROM ({AD_CLICKS_PASSED}) WHERE province IS NOT NULL)
    GROUP BY window_end, province, ad_id QUALIFY row_num <= 5
"""

AD_CLICK_ATTRIBUTION = f"""
    WITH clicks AS ({AD_CLICKS_PASSED}), credits AS (
        SELECT c.ad_id, b.user_id
        FROM behavior_log b JOIN clicks c ON c.user_id = b.user_id AND b.ts - c.ts BETWEEN 0 AND 3599
        WHERE b.behavior = 'buy' QUALIFY row_number() OVER (PARTITION BY b.seq ORDER BY c.ts DESC, c.seq DESC) = 1
    )
    SELECT ad_id, passed, count(user_id) AS purchases, count(DISTINCT user_id) AS buyers
    FROM (SELECT ad_id, count(*) AS passed FROM clicks GROUP BY ad_id) LEFT JOIN credits USING (ad_id) GROUP BY ALL
"""
