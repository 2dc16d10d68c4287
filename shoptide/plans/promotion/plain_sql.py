"""DuckDB SQL equivalents of the promotion statistics."""

MARKET_CHANNEL_JOB = """
    WITH panes AS (
        SELECT channel, behavior, ts_ms // 5000 AS pane, count(*) AS events FROM market_events
        WHERE behavior <> 'uninstall' AND channel IS NOT NULL AND ts_ms IS NOT NULL GROUP BY ALL
    ), grid AS (
        SELECT DISTINCT channel, behavior, unnest(range(day * 17280, day * 17280 + 34560)) AS pane
        FROM (SELECT DISTINCT channel, behavior, pane // 17280 AS day FROM panes)
    )
    SELECT strftime(epoch_ms((pane + 1) * 5000 - 86400000), '%Y-%m-%d %H:%M:%S.0') AS window_start,
           strftime(epoch_ms((pane + 1) * 5000), '%Y-%m-%d %H:%M:%S.0') AS window_end, channel, behavior,
           sum(events) OVER (PARTITION BY channel, behavior ORDER BY pane RANGE 17279 PRECEDING)::BIGINT AS cnt
    FROM grid LEFT JOIN panes USING (channel, behavior, pane) QUALIFY cnt > 0
"""

CHANNEL_FUNNEL = """
    WITH viewed AS (
        SELECT user_id, channel, min(ts_ms) AS view_ms FROM market_events
        WHERE behavior = 'view' AND user_id IS NOT NULL AND channel IS NOT NULL AND ts_ms IS NOT NULL GROUP BY ALL
    ), downloaded AS (
        SELECT *, (
            SELECT min(ts_ms) FROM market_events e
            WHERE e.user_id = v.user_id AND e.channel = v.channel AND behavior = 'download'
              AND ts_ms >= view_ms AND ts_ms < view_ms + 86400000
        ) AS download_ms FROM viewed v
    ), installed AS (
        SELECT *, (
            SELECT min(ts_ms) FROM market_events e
            WHERE e.user_id = d.user_id AND e.channel = d.channel AND behavior = 'install'
              AND ts_ms >= download_ms AND ts_ms < view_ms + 86400000
        ) AS install_ms FROM downloaded d
    )
    SELECT channel, count(*) AS viewers, count(download_ms) AS downloaders, count(install_ms) AS installers,
           installers / viewers AS install_rate
    FROM installed GROUP BY channel
"""
