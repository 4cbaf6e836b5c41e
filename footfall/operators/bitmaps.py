"""Approximate unique visitor counts using fixed-size bitmaps.

Each user sets one bit, and colliding users count once, so the estimates never exceed the exact
counts. A bitmap is stored as a table of its non-zero 64-bit words, so it is cheap when sparse,
bounded in size, and distributed across all tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.bitmap import (
    SIZE_LOG2,
    visitor_bit_offset,
    word_index,
    bitmap_word_agg,
)
from footfall.functions.rows import explode_rows
from footfall.functions.time import (
    DAY,
    HOUR,
    MILLIS,
    epoch_day_to_date,
    period_index,
    window_end,
)
from footfall.operators.events import filter_views
from footfall.operators.ordered import with_row_number
from footfall.operators.ranking import top_n
from footfall.operators.traffic import as_metric
from footfall.storage import materialize

CANDIDATE_SIZES_LOG2 = (8, 12, 16, 20, 24, SIZE_LOG2)


def build_visitor_bitmaps(
    events: DataFrame, window_size: int = HOUR, size_log2: int = SIZE_LOG2
) -> DataFrame:
    """Build a visitor bitmap for each tumbling window: ``window_end, word_no, word``."""
    return (
        filter_views(events, "user_id")
        .select(window_end(window_size), visitor_bit_offset(size_log2))
        .groupBy("window_end", word_index("bit_offset"))
        .agg(bitmap_word_agg("bit_offset"))
    )


def count_bitmap_visitors(
    events: DataFrame, window_size: int = HOUR, size_log2: int = SIZE_LOG2
) -> DataFrame:
    """Estimate unique visitors per tumbling window by counting set bits."""
    windows = build_visitor_bitmaps(events, window_size, size_log2).groupBy(
        "window_end"
    )
    return as_metric(windows.agg(F.sum(F.bit_count("word")).alias("cnt")), "uv")


def count_daily_visitors(bitmaps: DataFrame) -> DataFrame:
    """Estimate daily unique visitors and how many of them also visited the previous day.

    Expects hourly bitmaps from :func:`build_visitor_bitmaps`.
    """
    day = period_index(DAY * MILLIS, F.col("window_end") - 1)
    word = F.col("word")
    returning_bits = F.col("today").bitwiseAND(F.col("yesterday"))
    return (
        bitmaps.select(
            "word_no",
            explode_rows(
                {"day": day, "today": word, "yesterday": 0},
                {"day": day + 1, "today": 0, "yesterday": word},
            ),
        )
        .groupBy("day", "word_no")
        .agg(F.bit_or("today").alias("today"), F.bit_or("yesterday").alias("yesterday"))
        .filter("today != 0")
        .groupBy(epoch_day_to_date("day").alias("event_date"))
        .agg(
            F.sum(F.bit_count("today")).alias("cnt"),
            F.sum(F.bit_count(returning_bits)).alias("returning_cnt"),
        )
    )


def compute_bit_offsets(events: DataFrame, size_log2: int = SIZE_LOG2) -> DataFrame:
    """Return each visitor's bit offset and how many visitors share it, to expose collisions."""
    users = filter_views(events, "user_id").select("user_id").distinct()
    offsets = materialize(users.select("user_id", visitor_bit_offset(size_log2)))
    users_per_bit = offsets.groupBy("bit_offset").agg(
        F.count("*").alias("users_on_bit")
    )
    return offsets.join(users_per_bit, "bit_offset").select(
        "user_id", "bit_offset", "users_on_bit"
    )


def count_running_visitors(
    events: DataFrame, window_size: int = HOUR, size_log2: int = SIZE_LOG2
) -> DataFrame:
    """Return each window's running visitor count in arrival order, one row per newly set bit."""
    arrival_order = ["received_at", "log_id"]
    view_bits = filter_views(events, "user_id").select(
        window_end(window_size),
        visitor_bit_offset(size_log2),
        "user_id",
        *arrival_order
    )
    first_views = top_n(view_bits, ["bit_offset", "window_end"], arrival_order, 1)
    first_views = materialize(
        first_views.select("window_end", "user_id", *arrival_order)
    )
    return with_row_number(first_views, "window_end", arrival_order, "cnt").select(
        "window_end", "cnt", "log_id", "user_id"
    )


def compare_bitmap_sizes(
    events: DataFrame,
    window_size: int = HOUR,
    sizes_log2: Sequence[int] = CANDIDATE_SIZES_LOG2,
) -> DataFrame:
    """Compute the share of unique visitors lost to collisions, per window and bitmap size.

    Users who collide at any size also collide at the smallest, so a single shuffle by their offset
    in the smallest bitmap works for all sizes.
    """
    exact_uv = F.col("exact_uv")
    bitmap_uv = F.col("bitmap_uv")
    offset_at_size = F.expr("bit_offset % shiftleft(1L, size_log2)")
    return (
        filter_views(events, "user_id")
        .select(window_end(window_size), "user_id")
        .distinct()
        .select("window_end", visitor_bit_offset(max(sizes_log2)))
        .withColumn("shard", F.col("bit_offset") % 2 ** min(sizes_log2))
        .repartition("window_end", "shard")
        .withColumn("size_log2", F.explode(F.lit(list(sizes_log2))))
        .groupBy("window_end", "shard", "size_log2", offset_at_size)
        .count()
        .groupBy("window_end", "size_log2")
        .agg(F.sum("count").alias("exact_uv"), F.count("*").alias("bitmap_uv"))
        .withColumn("lost_share", (exact_uv - bitmap_uv) / exact_uv)
    )
