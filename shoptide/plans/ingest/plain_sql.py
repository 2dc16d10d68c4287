"""DuckDB SQL for the feed decoders and ingest results. SQL in other packages builds on these decoded feeds."""


def _parse_integer_sql(expr: str, data_type: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS {data_type}) END"


def _parse_datetime_sql(expr: str, time_format: str) -> str:
    parsed = f"try_strptime({expr}, '{time_format}')"
    is_valid = f"strftime({parsed}, '{time_format}') = {expr} AND year({parsed}) BETWEEN 1970 AND 2105"
    return f"CASE WHEN {is_valid} THEN epoch({parsed})::BIGINT END"


def _parse_csv_sql(source_sql: str, **fields: str) -> str:
    typed_columns = []
    for position, (name, data_type) in enumerate(fields.items(), 1):
        part = f"parts[{position}]"
        typed_columns.append(
            f"{part if data_type == 'TEXT' else _parse_integer_sql(part, data_type)} AS {name}"
        )
    all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in fields)
    return f"""(
        SELECT *, {all_not_null} AND ts BETWEEN 0 AND 4294967295 AS ok
        FROM (SELECT seq, {", ".join(typed_columns)} FROM (SELECT seq, string_split(line, ',') AS parts FROM {source_sql}))
    )"""


def _change_records_sql(table: str) -> str:
    """Build SQL that explodes change messages into one row per record. A malformed message yields one null record."""
    return f"""(
        SELECT seq, change_type, generate_subscripts(records, 1) - 1 AS place, unnest(records) AS record
        FROM (
            SELECT seq, doc ->> '$.type' AS change_type,
                   CASE WHEN json_type(doc, '$.data') = 'ARRAY'
                             AND list_distinct(json_type(doc, '$.data[*]')) = ['OBJECT']
                        THEN json_extract(doc, '$.data[*]') ELSE [NULL] END AS records
            FROM (SELECT seq, CASE WHEN json_valid(message) THEN message END AS doc FROM {table})
        )
    )"""


def _select_decoded_sql(decoded_sql: str, *columns: str) -> str:
    """Build a SELECT on a decoded feed that nulls the fields of invalid rows. Columns may be ``expression AS name``."""
    expr_aliases = [
        (column.split(" AS ")[0], column.split(" AS ")[-1]) for column in columns
    ]
    fields = ", ".join(
        f"CASE WHEN ok THEN {expr} END AS {alias}" for expr, alias in expr_aliases
    )
    return f"SELECT seq, ok, {fields} FROM {decoded_sql}"


BEHAVIOR_LINES = _parse_csv_sql(
    "behavior_messages",
    user_id="BIGINT",
    item_id="BIGINT",
    category_id="INT",
    behavior="TEXT",
    ts="BIGINT",
)
AD_CLICK_LINES = _parse_csv_sql(
    "csv_lines WHERE feed = 'ad_click'",
    user_id="BIGINT",
    ad_id="BIGINT",
    province="TEXT",
    city="TEXT",
    ts="BIGINT",
)
LOGIN_LINES = _parse_csv_sql(
    "csv_lines WHERE feed = 'login'",
    user_id="BIGINT",
    ip="TEXT",
    event_type="TEXT",
    ts="BIGINT",
)
ORDER_LINES = _parse_csv_sql(
    "csv_lines WHERE feed = 'order'",
    order_id="BIGINT",
    event_type="TEXT",
    tx_id="TEXT",
    ts="BIGINT",
)
RECEIPT_LINES = _parse_csv_sql(
    "csv_lines WHERE feed = 'receipt'", tx_id="TEXT", pay_channel="TEXT", ts="BIGINT"
)

ACCESS_LINES = f"""(
    SELECT *, url IS NOT NULL AND ts IS NOT NULL AS ok,
           method = 'GET' AND NOT (suffix(url, '.css') OR suffix(url, '.js') OR suffix(url, '.ico')) AS is_page
    FROM (
        SELECT seq, parts[1] AS ip, parts[2] AS user_id, {_parse_datetime_sql("parts[4]", "%d/%m/%Y:%H:%M:%S")} AS ts,
               parts[6] AS method, parts[7] AS url
        FROM (SELECT seq, string_split(line, ' ') AS parts FROM access_log)
    )
)"""

USER_RECORDS = f"""(
    SELECT seq, change_type, place, record IS NOT NULL AS ok,
           record ->> '$.id' AS id, record ->> '$.user_name' AS user_name, record ->> '$.city' AS city
    FROM {_change_records_sql("user_changes")}
)"""

TRADE_RECORDS = f"""(
    SELECT *, id IS NOT NULL AND order_id IS NOT NULL AND buy_count IS NOT NULL AND user_id IS NOT NULL
              AND total_price IS NOT NULL AND ts IS NOT NULL AS ok
    FROM (
        SELECT seq, change_type, place, record ->> '$.p_id' AS p_id, record ->> '$.order_status' AS order_status,
               {_parse_integer_sql("(record ->> '$.id')")} AS id,
               {_parse_integer_sql("(record ->> '$.order_id')")} AS order_id,
               {_parse_integer_sql("(record ->> '$.buy_count')", "INT")} AS buy_count,
               {_parse_integer_sql("(record ->> '$.user_id')")} AS user_id,
               {_parse_datetime_sql("(record ->> '$.create_time')", "%Y-%m-%d %H:%M:%S")} - 28800 AS ts,
               CASE WHEN regexp_full_match(record ->> '$.total_price', '[+-]?[0-9]{{1,12}}([.][0-9]{{1,2}})?')
                    THEN try_cast(record ->> '$.total_price' AS DECIMAL(14, 2)) END AS total_price
        FROM {_change_records_sql("trade_changes")}
    )
)"""

_FIRST_USER_RECORDS = f"(SELECT * FROM {USER_RECORDS} WHERE place = 0)"
_FIRST_TRADE_RECORDS = f"(SELECT * FROM {TRADE_RECORDS} WHERE place = 0)"
_TIMESTAMP_EXPR = "make_timestamp(ts * 1000000)"

BEHAVIOR_INGEST = _select_decoded_sql(
    BEHAVIOR_LINES,
    "user_id",
    "item_id",
    "category_id",
    "behavior",
    f"{_TIMESTAMP_EXPR} AS ts",
)
AD_CLICK_INGEST = _select_decoded_sql(
    AD_CLICK_LINES, "user_id", "ad_id", "province", "city", f"{_TIMESTAMP_EXPR} AS ts"
)
LOGIN_INGEST = _select_decoded_sql(
    LOGIN_LINES, "user_id", "ip", "event_type", f"{_TIMESTAMP_EXPR} AS ts"
)
ORDER_INGEST = _select_decoded_sql(
    ORDER_LINES, "order_id", "event_type", "tx_id", f"{_TIMESTAMP_EXPR} AS ts"
)
RECEIPT_INGEST = _select_decoded_sql(
    RECEIPT_LINES, "tx_id", "pay_channel", f"{_TIMESTAMP_EXPR} AS ts"
)
ACCESS_LOG_INGEST = _select_decoded_sql(
    ACCESS_LINES,
    "ip",
    "user_id",
    f"{_TIMESTAMP_EXPR} AS ts",
    "method",
    "url",
    "is_page",
)
USER_CHANGE_DECODE = _select_decoded_sql(
    _FIRST_USER_RECORDS, "change_type", "id", "user_name", "city"
)
TRADE_CHANGE_DECODE = _select_decoded_sql(
    _FIRST_TRADE_RECORDS,
    "change_type",
    "id",
    "order_id",
    "buy_count",
    "p_id",
    "total_price::DOUBLE AS total_price",
    f"{_TIMESTAMP_EXPR} AS create_time",
    "user_id",
    "order_status",
)

STRICT_FEED_VALIDATION = f"""
    WITH checked AS (
        SELECT 'behavior' AS feed, seq, ok FROM {BEHAVIOR_LINES}
        UNION ALL SELECT 'access', seq, ok FROM {ACCESS_LINES}
        UNION ALL SELECT 'user', seq, ok FROM {_FIRST_USER_RECORDS}
        UNION ALL SELECT 'trade', seq, ok FROM {_FIRST_TRADE_RECORDS}
        UNION ALL SELECT 'ad_click', seq, ok FROM {AD_CLICK_LINES}
        UNION ALL SELECT 'login', seq, ok FROM {LOGIN_LINES}
        UNION ALL SELECT 'order', seq, ok FROM {ORDER_LINES}
        UNION ALL SELECT 'receipt', seq, ok FROM {RECEIPT_LINES}
    )
    SELECT feed, count(*) AS n_rows, count(*) FILTER (NOT ok) AS n_bad, min(seq) FILTER (NOT ok) AS first_bad_seq,
           count(*) FILTER (sound) AS n_accepted
    FROM (SELECT *, bool_and(ok) OVER (PARTITION BY feed ORDER BY seq) AS sound FROM checked)
    GROUP BY feed
"""

FEED_DISORDER_PROFILE = """
    WITH arrivals AS (
        SELECT 'behavior_log' AS feed, seq, ts FROM behavior_log
        UNION ALL SELECT 'ad_click_log', seq, ts FROM ad_click_log
        UNION ALL SELECT 'login_log', seq, ts FROM login_log
        UNION ALL SELECT 'order_log', seq, ts FROM order_log
        UNION ALL SELECT 'receipt_log', seq, ts FROM receipt_log
    )
    SELECT feed, count(*) AS n_rows, count(*) FILTER (lag > 0) AS over_0s, count(*) FILTER (lag > 1) AS over_1s,
           count(*) FILTER (lag > 3) AS over_3s, count(*) FILTER (lag > 60) AS over_60s, max(lag) AS max_lag
    FROM (SELECT feed, max(ts) OVER (PARTITION BY feed ORDER BY seq) - ts AS lag FROM arrivals WHERE ts IS NOT NULL)
    GROUP BY feed
"""

BEHAVIOR_PUBLISH_JOB = """
    SELECT 'hotitems' AS topic, line AS value, strlen(line)::INT AS n_bytes
    FROM behavior_messages WHERE line IS NOT NULL
"""

BEHAVIOR_DEDUP_STREAM = """
    SELECT DISTINCT user_id, item_id, category_id, behavior, ts FROM behavior_log WHERE ts IS NOT NULL
"""
