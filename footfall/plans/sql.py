"""DuckDB SQL fragments shared by the reference queries."""

USABLE_TS = "ts BETWEEN 0 AND 9999999999"
IS_VIEW = f"behavior = 'pv' AND {USABLE_TS}"
FIELDS = "user_id, item_id, category_id, behavior, ts"

HOUR_END = "(ts // 3600 + 1) * 3600000"
SLIDING_END = "(floor(ts / 300)::BIGINT + unnest(range(1, 13))) * 300000"
EVENT_DATE = "DATE '1970-01-01' + (ts // 86400)::INTEGER"

VISITOR_BIT_OFFSET = """
    list_reduce([ascii(c)::BIGINT FOR c IN string_split(user_id::VARCHAR, '')],
                lambda h, c: (h * 61 + c) % 536870912)"""

VIEWS = f"(FROM behavior_log WHERE {IS_VIEW})"
USER_VIEWS = f"(FROM {VIEWS} WHERE user_id IS NOT NULL)"
ITEM_VIEWS = f"(FROM {VIEWS} WHERE item_id IS NOT NULL)"


def build_parse_sql(source: str, text_column: str) -> str:
    """Build SQL that parses ``text_column`` into five event fields and a ``reason`` if invalid."""

    def parse_integer(position: int, data_type: str) -> str:
        is_integer = f"regexp_full_match(parts[{position}], '[+-]?[0-9]+')"
        return f"if({is_integer}, try_cast(parts[{position}] AS {data_type}), NULL)"

    return f"""(
        SELECT *, {parse_integer(1, "BIGINT")} AS user_id, {parse_integer(2, "BIGINT")} AS item_id,
               {parse_integer(3, "INTEGER")} AS category_id, parts[4] AS behavior,
               {parse_integer(5, "BIGINT")} AS ts,
               CASE WHEN len(parts) < 5 THEN 'too_few_fields'
                    WHEN user_id IS NULL THEN 'bad_user_id'
                    WHEN item_id IS NULL THEN 'bad_item_id'
                    WHEN category_id IS NULL THEN 'bad_category_id'
                    WHEN ts IS NULL THEN 'bad_ts' END AS reason
        FROM (SELECT *, string_split({text_column}, ',') AS parts FROM {source}))"""


def build_top_items_sql(windowed_views: str) -> str:
    """Build SQL for the top five items by row count per ``window_end``."""
    return f"""(
        SELECT window_end, item_id, count(*) AS cnt,
               row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS row_num
        FROM {windowed_views} WHERE item_id IS NOT NULL
        GROUP BY window_end, item_id QUALIFY row_num <= 5)"""


def build_sliding_ranking_sql(views: str) -> str:
    """Build SQL for the top five items in one-hour windows sliding every five minutes."""
    return build_top_items_sql(
        f"(SELECT item_id, {SLIDING_END} AS window_end FROM {views})"
    )


def build_report_sql(views: str) -> str:
    """Build SQL for a text ``report`` of each window in :func:`build_sliding_ranking_sql`."""
    return f"""(
        SELECT window_end,
               repeat('=', 35) || chr(10)
               || '窗口结束时间：' || strftime(epoch_ms(window_end), '%Y-%m-%d %H:%M:%S.0') || chr(10)
               || string_agg(printf('NO %d: 商品ID = %d 热门度 = %d', row_num, item_id, cnt),
                             chr(10) ORDER BY row_num) || chr(10)
               || repeat('=', 31) || chr(10) || chr(10) AS report
        FROM {build_sliding_ranking_sql(views)} GROUP BY window_end)"""


def build_hourly_traffic_sql(views: str) -> str:
    """Build SQL for hourly page views (``pv``) and unique visitors (``uv``)."""
    return f"""(
        SELECT {HOUR_END} AS window_end, count(*) AS pv, count(DISTINCT user_id) AS uv
        FROM {views} GROUP BY ALL)"""


RANKING = build_sliding_ranking_sql(VIEWS)

PARSED_LINES = build_parse_sql("log_lines", "line_text")
LINE_VIEWS = f"(FROM {PARSED_LINES} WHERE reason IS NULL AND {IS_VIEW})"

DEDUPLICATED_MESSAGES = """(
    SELECT DISTINCT partition_no, msg_offset, msg_value, appended_at FROM topic_messages
    WHERE topic = 'hotitems')"""
PARSED_MESSAGES = build_parse_sql(DEDUPLICATED_MESSAGES, "msg_value")
MESSAGE_VIEWS = f"(FROM {PARSED_MESSAGES} WHERE reason IS NULL AND {IS_VIEW})"
