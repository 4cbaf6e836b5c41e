"""Audits of the input feeds: data quality, message loss and incomplete publishing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.bitmap import word_index, bitmap_word_agg
from footfall.functions.rows import explode_rows
from footfall.functions.time import (
    DAY,
    MILLIS,
    MINUTE,
    epoch_day_to_date,
    has_usable_ts,
    period_index,
)
from footfall.operators.events import BEHAVIORS, filter_usable_events
from footfall.operators.ordered import accumulate_over_time, with_lag
from footfall.sources.tables import EVENT_FIELDS
from footfall.sources.topics import DEFAULT_TOPIC
from footfall.storage import materialize

_TOPIC_PARTITION_KEY = ("topic", "partition_no")


def profile_data_quality(events: DataFrame) -> DataFrame:
    """Count null fields, invalid values and duplicate events per arrival date.

    The duplicate count is the day's row count minus the events first seen that day, which avoids
    sorting the duplicates.
    """
    error_conditions = {
        "null_user": F.col("user_id").isNull(),
        "null_item": F.col("item_id").isNull(),
        "null_category": F.col("category_id").isNull(),
        "bad_ts": F.col("ts").isNull() | ~has_usable_ts(),
        "odd_behavior": F.col("behavior").isNull()
        | ~F.col("behavior").isin(*BEHAVIORS),
    }
    arrival_date = epoch_day_to_date(period_index(DAY, F.unix_seconds("received_at")))
    events_with_date = events.withColumn("received_date", arrival_date)
    daily_counts = events_with_date.groupBy("received_date").agg(
        F.count("*").alias("row_count"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in error_conditions.items()
        ),
    )
    first_seen_counts = (
        events_with_date.groupBy(*EVENT_FIELDS)
        .agg(F.min("received_date").alias("received_date"))
        .groupBy("received_date")
        .agg(F.count("*").alias("originals"))
    )
    return (
        daily_counts.join(first_seen_counts, "received_date", "left")
        .withColumn("repeats", F.col("row_count") - F.coalesce("originals", F.lit(0)))
        .drop("originals")
    )


def find_arrival_gaps(events: DataFrame, min_seconds: int = 10 * MINUTE) -> DataFrame:
    """Find gaps of at least ``min_seconds`` between consecutive arrivals.

    Such a gap cannot fit inside a time bucket of that length, so it is enough to compare each
    bucket's first arrival with the last arrival before it.
    """
    period_start_ms = F.col("period") * (min_seconds * MILLIS)
    period_ms = min_seconds * MILLIS
    boundaries = (
        events.groupBy(
            period_index(min_seconds, F.unix_seconds("received_at")).alias("period")
        )
        .agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
        .select(
            explode_rows(
                {
                    "time": period_start_ms,
                    "silent_from": None,
                    "silent_until": F.col("first"),
                },
                {
                    "time": period_start_ms + period_ms,
                    "silent_from": F.col("last"),
                    "silent_until": None,
                },
            )
        )
    )
    gap_seconds = F.expr(
        "(unix_micros(silent_until) - unix_micros(silent_from)) div 1000000"
    )
    return (
        accumulate_over_time(materialize(boundaries), "time", "silent_from", F.max)
        .select("silent_from", "silent_until", gap_seconds.alias("seconds"))
        .filter(F.col("seconds") >= min_seconds)
    )


def find_category_changes(events: DataFrame) -> DataFrame:
    """Find events whose category differs from that of the same item's previous event."""
    history = filter_usable_events(events, "item_id", "category_id").select(
        "item_id", "ts", "log_id", "category_id"
    )
    return (
        with_lag(history, "item_id", ["ts", "log_id"], ["category_id"])
        .filter("category_id != previous_category_id")
        .select("log_id", "item_id", "ts", "previous_category_id", "category_id")
    )


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report the fetched offset range, gaps and redeliveries for each topic partition.

    Offsets are packed into 64-bit words before the shuffle. The words are then merged into
    progressively wider ranges, at most 2^20 at a time, so no task has to sort a whole partition.
    """
    offset_ranges = (
        messages.groupBy(*_TOPIC_PARTITION_KEY, word_index("msg_offset"))
        .agg(
            bitmap_word_agg("msg_offset"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.count("*").alias("deliveries"),
        )
        .withColumn("messages", F.bit_count("word"))
        .withColumn("redelivered", F.col("deliveries") - F.col("messages"))
        .withColumn(
            "longest_gap",
            F.expr("length(array_max(split(btrim(bin(word), '0'), '1')))"),
        )
    )
    for width_log2 in (26, 46):
        offset_ranges = offset_ranges.withColumn(
            "block", F.shiftright("first_offset", width_log2)
        )
        offset_ranges = _merge_offset_ranges(
            offset_ranges, *_TOPIC_PARTITION_KEY, "block"
        )
    return _merge_offset_ranges(offset_ranges, *_TOPIC_PARTITION_KEY)


def _merge_offset_ranges(offset_ranges: DataFrame, *group_cols: str) -> DataFrame:
    previous_end = F.lag("last_offset").over(
        Window.partitionBy(*group_cols).orderBy("first_offset")
    )
    first = F.min("first_offset")
    last = F.max("last_offset")
    message_count = F.sum("messages")
    return (
        offset_ranges.withColumn("gap_before", F.col("first_offset") - previous_end - 1)
        .groupBy(*group_cols)
        .agg(
            first.alias("first_offset"),
            last.alias("last_offset"),
            message_count.alias("messages"),
            F.sum("redelivered").alias("redelivered"),
            (last - first - (message_count - 1)).alias("missing_offsets"),
            F.max(F.greatest("longest_gap", "gap_before")).alias("longest_gap"),
        )
    )


def reconcile(
    lines: DataFrame, messages: DataFrame, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Count each log file's lines that were never published, or published more often than logged.

    Identical lines are aggregated before the shuffle, leaving one row per line text and file.
    """
    published = (
        messages.filter((F.col("topic") == topic) & F.col("msg_value").isNotNull())
        .select("partition_no", "msg_offset", F.col("msg_value").alias("line_text"))
        .distinct()
    )
    text_window = Window.partitionBy("line_text")
    line_counts = (
        lines.unionByName(published, allowMissingColumns=True)
        .groupBy("line_text", "file_name")
        .agg(
            F.count("line_no").alias("lines"),
            F.count("msg_offset").alias("messages"),
            F.min("line_no").alias("first_line_no"),
        )
        .withColumn("times_logged", F.sum("lines").over(text_window))
        .withColumn("times_sent", F.sum("messages").over(text_window))
    )
    is_missing = F.col("times_sent") == 0
    is_duplicated = F.col("times_sent") > F.col("times_logged")
    return (
        line_counts.filter("lines > 0")
        .groupBy("file_name")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum(F.when(is_missing, F.col("lines")).otherwise(0)).alias(
                "missing_lines"
            ),
            F.min(F.when(is_missing, F.col("first_line_no"))).alias(
                "first_missing_line_no"
            ),
            F.sum(F.when(is_duplicated, F.col("lines")).otherwise(0)).alias(
                "oversent_lines"
            ),
        )
    )
