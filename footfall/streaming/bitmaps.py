"""Streaming unique visitor counts backed by a bitmap.

The state stores only the bitmap's non-zero 64-bit words, distributed across all tasks. A window
therefore needs at most one state row per 64 bits of the bitmap.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.bitmap import (
    SIZE_LOG2,
    visitor_bit_offset,
    word_index,
    bitmap_word_agg,
)
from footfall.functions.text import format_traffic_record
from footfall.functions.time import HOUR, window_end
from footfall.operators.events import VIEW, is_behavior, filter_views
from footfall.operators.ordered import explode_range
from footfall.operators.traffic import METRIC_SCHEMA, as_metric
from footfall.sinks.tables import SEED_BATCH
from footfall.storage import materialize
from footfall.streaming.feed import resolve_event_source
from footfall.streaming.ingest import create_log_feed
from footfall.streaming.job import Flow, StreamJob, resumable, whole_batch
from footfall.streaming.state import time_window

LATEST_COUNTS_SCHEMA = "window_end bigint, cnt bigint"


@resumable
def running_visitors(
    job: StreamJob, size: int = HOUR, size_log2: int = SIZE_LOG2
) -> DataFrame:
    """Read log files and emit a window's visitor count each time a view sets a new bit.

    Counts are appended to ``counts``, and ``latest`` holds the current count per window. A
    window's bitmap is evicted from the state when the window closes.
    """
    counts_table = job.table("counts", METRIC_SCHEMA)
    latest_table = job.keyed_table("latest", LATEST_COUNTS_SCHEMA, "window_end")

    def write_batch(words: DataFrame, batch_id: int) -> None:
        deltas = _compute_bit_count_deltas(job, words, batch_id)
        previous_counts = latest_table.read(
            before=batch_id, matching=deltas.select("window_end")
        )
        count_ranges = deltas.join(previous_counts, "window_end", "left").selectExpr(
            "window_end",
            "coalesce(cnt, 0) AS before",
            "coalesce(cnt, 0) + gain AS after",
        )
        latest_table.upsert(count_ranges.withColumnRenamed("after", "cnt"), batch_id)
        running_counts = explode_range(
            count_ranges, F.col("before") + 1, F.col("after"), "cnt"
        )
        if counts_table.commit(as_metric(running_counts, "uv"), batch_id):
            job.echo(counts_table, batch_id, format_traffic_record(), "cnt")

    feed = create_log_feed(job, window_end(size))
    words = (
        feed.watermarked()
        .withColumn(
            "bit_offset", F.when(is_behavior(VIEW), visitor_bit_offset(size_log2))
        )
        .groupBy(time_window(size), word_index("bit_offset"))
        .agg(bitmap_word_agg("bit_offset"))
        .filter("word IS NOT NULL")
        .select(F.unix_millis("window.end").alias("window_end"), "word_no", "word")
    )
    feed.run(Flow("words", words, write_batch, "update", whole_batch))
    return counts_table.read()


@resumable
def latest_visitors(
    job: StreamJob, initial: str = "", size_log2: int = SIZE_LOG2
) -> DataFrame:
    """Read typed events and upsert hourly bitmap visitor counts into the ``latest`` table.

    The table is seeded from the Parquet table of ``window_end, cnt`` at ``initial``. Streaming
    counts overwrite the seed rows rather than add to them, and ``outcome`` records whether a row
    was kept, replaced or inserted. Late events are still counted.
    """
    latest_table = job.keyed_table(
        "latest", f"{LATEST_COUNTS_SCHEMA}, outcome string", "window_end"
    )
    if initial:
        seed_counts = job.spark.read.parquet(initial).withColumn(
            "outcome", F.lit("kept")
        )
        latest_table.upsert(seed_counts, SEED_BATCH)

    def write_batch(words: DataFrame, batch_id: int) -> None:
        deltas = _compute_bit_count_deltas(job, words, batch_id)
        previous_counts = latest_table.read(
            before=batch_id, matching=deltas.select("window_end")
        )
        previous_outcome = F.col("outcome")
        base_count = F.when(previous_outcome != "kept", F.col("cnt")).otherwise(0)
        outcome = F.when(
            previous_outcome.isin("kept", "replaced"), "replaced"
        ).otherwise("inserted")
        updated_counts = deltas.join(previous_counts, "window_end", "left").select(
            "window_end",
            (base_count + F.col("gain")).alias("cnt"),
            outcome.alias("outcome"),
        )
        latest_table.upsert(updated_counts, batch_id)

    source = resolve_event_source(job)
    bit_offsets = filter_views(source.events(), "user_id").select(
        "ts", visitor_bit_offset(size_log2)
    )
    words = job.remember_by(bit_offsets, window_end(), word_index("bit_offset"))
    source.run(
        Flow(
            "words",
            words.agg(bitmap_word_agg("bit_offset")),
            write_batch,
            "update",
            whole_batch,
        )
    )
    return latest_table.read()


def _compute_bit_count_deltas(
    job: StreamJob, words: DataFrame, batch_id: int
) -> DataFrame:
    """Upsert the bit counts of updated words and return the windows with a ``gain`` in set bits."""
    key_cols = ["window_end", "word_no"]
    table = job.keyed_table(
        "word_counts", "window_end bigint, word_no bigint, bits int", *key_cols
    )
    counts = words.select(*key_cols, F.bit_count("word").alias("bits"))
    previous_counts = table.read(before=batch_id, matching=counts.select(key_cols))
    table.upsert(counts, batch_id)
    deltas = counts.union(previous_counts.withColumn("bits", -F.col("bits")))
    return materialize(
        deltas.groupBy("window_end").agg(F.sum("bits").alias("gain")).filter("gain > 0")
    )
