"""Format events and results as the text that downstream consumers expect."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.time import (
    DAY,
    HOUR,
    MILLIS,
    MINUTE,
    epoch_day_to_date,
    period_index,
)

# Ranking report templates. The labels mean "window end time", "item ID" and "popularity".
REPORT_HEADER = "===================================\n窗口结束时间：%s\n"
REPORT_ENTRY = "NO %s: 商品ID = %s 热门度 = %s\n"
REPORT_FOOTER = "===============================\n\n"

# Single-line record templates.
TRAFFIC_RECORD = "PageViewCount{url='%s', windowEnd=%s, count=%s}"
ITEM_COUNT_RECORD = "ItemViewCount{itemId=%s, windowEnd=%s, count=%s}"
EVENT_RECORD = (
    "UserBehavior{userId=%s, itemId=%s, categoryId=%s, behavior='%s', timestamp=%s}"
)
CHANGE_RECORD = "(%s,%s,%s,%s,%s)"

# Field order of a change record after the is_add flag. "table_sql" is the job that uses a counts
# table, and "sql" is the single-statement job.
CHANGE_FIELDS = {
    "table_sql": ("item_id", "window_end", "cnt", "row_num"),
    "sql": ("item_id", "cnt", "window_end", "row_num"),
}


def format_utc_timestamp(epoch_millis: str) -> Column:
    """Format epoch milliseconds as UTC with second precision, e.g. ``2024-01-01 00:05:00.0``."""
    seconds = period_index(MILLIS, epoch_millis)
    return F.format_string(
        "%s %02d:%02d:%02d.0",
        epoch_day_to_date(period_index(DAY, seconds)).cast("string"),
        F.pmod(period_index(HOUR, seconds), 24),
        F.pmod(period_index(MINUTE, seconds), 60),
        F.pmod(seconds, 60),
    )


def format_ranking_report(entries: Column) -> Column:
    """Format the report for ``window_end`` from ``(rank, item_id, cnt)`` entries sorted by rank."""
    lines = F.transform(
        entries, lambda e: F.format_string(REPORT_ENTRY, e.rank, e.item_id, e.cnt)
    )
    header = F.format_string(REPORT_HEADER, format_utc_timestamp("window_end"))
    return F.concat(header, F.array_join(lines, ""), F.lit(REPORT_FOOTER))


def format_traffic_record() -> Column:
    """Format a page-view or visitor count as a single line."""
    return F.format_string(TRAFFIC_RECORD, "metric", "window_end", "cnt")


def format_item_count_record() -> Column:
    """Format an item's view count for a window as a single line."""
    return F.format_string(ITEM_COUNT_RECORD, "item_id", "window_end", "cnt")


def format_event_record() -> Column:
    """Format a parsed event as a single line."""
    return F.format_string(
        EVENT_RECORD, "user_id", "item_id", "category_id", "behavior", "ts"
    )


def format_change_record(job: str) -> Column:
    """Format a ranking addition or retraction as a single line in the given SQL job's layout."""
    fields = (
        format_utc_timestamp(name) if name == "window_end" else name
        for name in CHANGE_FIELDS[job]
    )
    return F.format_string(CHANGE_RECORD, "is_add", *fields)
