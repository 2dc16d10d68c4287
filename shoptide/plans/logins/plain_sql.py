"""DuckDB SQL versions of the login analyses, using a single window over each user's attempts."""

from shoptide.plans.ads.plain_sql import NUMBERED_CLICKS
from shoptide.plans.sales.plain_sql import NEW_TRADES

_ATTEMPTS = """(
    SELECT *, event_type = 'fail' AS failed FROM login_log
    WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND ts IS NOT NULL
)"""


def _ordered_attempts_sql(attempts: str = _ATTEMPTS, order: str = "ts, seq") -> str:
    return f"""(
        SELECT *, row_number() OVER own AS place, lag(ts) OVER own AS ts_before, lag(ip) OVER own AS ip_before,
               coalesce(failed AND lag(failed) OVER own AND ts - lag(ts) OVER own < 2, false) AS rapid,
               coalesce(lead(event_type) OVER own = 'success' AND lead(ts) OVER own - ts < 2, false) AS got_in
        FROM {attempts} WINDOW own AS (PARTITION BY user_id ORDER BY {order})
    )"""


def _warnings_sql(attempts: str, message: str) -> str:
    return f"""
        SELECT seq, user_id, ts_before AS first_fail_time, ts AS last_fail_time, '{message}' AS warning_msg
        FROM {_ordered_attempts_sql(attempts)} WHERE rapid
    """


LOGIN_FAIL_TIMER_JOB = f"""
    WITH RECURSIVE attempts AS MATERIALIZED (
        SELECT *,
               coalesce(lag(failed) OVER (PARTITION BY user_id ORDER BY place) AND ts - ts_before <= 2, false) AS close
        FROM {_ordered_attempts_sql()}
    ), walk AS (
        SELECT user_id, place, ts, failed, seq AS opener, ts AS opened FROM attempts WHERE failed AND NOT close
        UNION ALL
        SELECT a.user_id, a.place, a.ts, a.failed,
               if(a.ts <= opened + 2, opener, a.seq), if(a.ts <= opened + 2, opened, a.ts)
        FROM walk w JOIN attempts a ON a.user_id = w.user_id AND a.place = w.place + 1 AND a.close
    )
    SELECT user_id, opened AS first_fail_time, max(ts) AS last_fail_time,
           'login fail in 2s for ' || count(*) || ' times.' AS warning_msg
    FROM walk GROUP BY user_id, opener, opened HAVING bool_and(failed) AND count(*) >= 2
"""

LOGIN_FAIL_IMMEDIATE_JOB = _warnings_sql(_ATTEMPTS, "login fail 2 times in 2s")

LOGIN_FAIL_PATTERN_JOB = _warnings_sql(
    f"(FROM {_ATTEMPTS} QUALIFY max(ts) OVER (ORDER BY seq) < ts + 3)", "login fail"
)

LOGIN_TAKEOVER_SEQUENCE = f"""
    SELECT seq, user_id, ip, min(ts) OVER four AS first_fail_time, ts AS success_time FROM {_ATTEMPTS}
    WINDOW four AS (PARTITION BY user_id ORDER BY ts, seq ROWS 3 PRECEDING)
    QUALIFY list(event_type) OVER four = ['fail', 'fail', 'fail', 'success'] AND success_time - first_fail_time < 60
"""

LOGIN_FAIL_INCIDENTS = f"""
    SELECT arg_min(seq, place) AS first_seq, user_id, min(ts) AS first_fail_time, max(ts) AS last_fail_time,
           count(*) AS fails, count(DISTINCT ip) AS n_ips, arg_max(got_in, place) AS breached
    FROM (SELECT *, count(*) FILTER (NOT rapid) OVER (PARTITION BY user_id ORDER BY place) AS chain FROM {_ordered_attempts_sql()})
    GROUP BY user_id, chain HAVING count(*) >= 2
"""

LOGIN_ALERT_ORDER_AUDIT = f"""
    SELECT seq, t.user_id, t.ts, t.rapid AS by_time, a.rapid AS by_arrival
    FROM {_ordered_attempts_sql()} t JOIN {_ordered_attempts_sql(order="seq")} a USING (seq) WHERE t.rapid OR a.rapid
"""

LOGIN_SPRAY_BY_IP = f"""
    SELECT ip, window_end, count(DISTINCT user_id) FILTER (failed) AS failed_users, count(*) FILTER (failed) AS fails,
           count(*) FILTER (event_type = 'success') AS successes
    FROM (SELECT *, (ts // 60 + unnest(range(1, 6))) * 60000 AS window_end FROM {_ATTEMPTS} WHERE ip IS NOT NULL)
    GROUP BY ALL HAVING failed_users >= 10
"""

LOGIN_ATTACK_RINGS = f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT DISTINCT * FROM (SELECT user_id, unnest([ip, ip_before]) AS ip FROM {_ordered_attempts_sql()} WHERE rapid)
        WHERE ip IS NOT NULL
    ), reached AS (
        SELECT ip, min(user_id) AS user_id FROM links GROUP BY ip
        UNION
        SELECT onward.ip, r.user_id
        FROM reached r JOIN links via ON via.ip = r.ip JOIN links onward ON onward.user_id = via.user_id
        WHERE via.user_id >= r.user_id
    )
    SELECT DISTINCT user_id, ring_id, count(DISTINCT user_id) OVER ring AS ring_users,
           count(DISTINCT ip) OVER ring AS ring_ips
    FROM links JOIN (SELECT ip, min(user_id) AS ring_id FROM reached GROUP BY ip) USING (ip)
    WINDOW ring AS (PARTITION BY ring_id)
"""

RISKY_USERS = f"""
    SELECT user_id, coalesce(ad_warnings, 0) AS ad_warnings, coalesce(login_warnings, 0) AS login_warnings,
           coalesce(trades, 0) AS trades, coalesce(gmv, 0)::DOUBLE AS gmv
    FROM (SELECT user_id, count(*) AS ad_warnings FROM {NUMBERED_CLICKS} WHERE nth = 101 GROUP BY ALL)
    FULL JOIN (SELECT user_id, count(*) AS login_warnings FROM {_ordered_attempts_sql()} WHERE rapid GROUP BY ALL) USING (user_id)
    LEFT JOIN (SELECT user_id, count(*) AS trades, sum(total_price) AS gmv FROM {NEW_TRADES} GROUP BY ALL)
        USING (user_id)
"""
