"""Stateful operators shared by the streaming jobs.

All are implemented as aggregations, so rows are partially aggregated before the shuffle and a hot
key reaches the state store as one row per task. Spark's ``dropDuplicates`` would shuffle all
duplicates to a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.events import VIEW, is_behavior
from footfall.streaming.job import StreamJob


def time_window(size: int, slide: int | None = None) -> Column:
    """Build a tumbling or sliding window over ``event_time``."""
    return F.window("event_time", f"{size} seconds", f"{slide or size} seconds")


def emit_closed_windows(
    watermarked: DataFrame, size: int, slide: int | None = None
) -> DataFrame:
    """Emit each non-empty ``window`` once, when it closes."""
    return watermarked.groupBy(time_window(size, slide)).count().select("window")


def count_views_by_window(
    watermarked: DataFrame, window: Column, *keys: str
) -> DataFrame:
    """Count views by window and keys, emitting ``window_end, *keys, cnt`` when the window closes.

    Non-view events only advance the watermark. They are grouped under null keys, where ``cnt``
    may be 0.
    """
    is_view = is_behavior(VIEW)
    return (
        watermarked.groupBy(
            window, *(F.when(is_view, F.col(key)).alias(key) for key in keys)
        )
        .agg(F.count_if(is_view).alias("cnt"))
        .select(F.unix_millis("window.end").alias("window_end"), *keys, "cnt")
    )


def compute_running_counts(
    job: StreamJob, stream: DataFrame, *keys: Column | str
) -> DataFrame:
    """Compute a running row count (``cnt``) and an ``is_new`` flag per key, for update mode."""
    grouped = job.remember_by(with_batch_time(stream), *keys)
    return grouped.agg(F.count("*").alias("cnt"), is_new())


def deduplicate_stream(
    job: StreamJob, stream: DataFrame, *keys: Column | str
) -> DataFrame:
    """Emit each key only in the micro-batch where it first appears, for update mode."""
    return (
        job.remember_by(with_batch_time(stream), *keys).agg(is_new()).filter("is_new")
    )


def with_batch_time(stream: DataFrame) -> DataFrame:
    """Add the micro-batch start time as ``batch_time``, which is stable across replays."""
    return stream.withColumn("batch_time", F.current_timestamp())


def is_new() -> Column:
    """Return an aggregate that is true if the key first appeared in the current micro-batch."""
    return (F.min("batch_time") == F.max("batch_time")).alias("is_new")
