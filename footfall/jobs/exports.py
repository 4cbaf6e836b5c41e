"""Export events and results as text files. The output directory must not already exist."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.rows import explode_rows
from footfall.functions.text import (
    CHANGE_FIELDS,
    format_change_record,
    format_item_count_record,
)
from footfall.functions.time import HOUR, LAST_HOUR, SlidingWindow
from footfall.operators.hot_items import hot_items, item_counts
from footfall.operators.lines import render_lines
from footfall.operators.ranking import TOP_N
from footfall.operators.traffic import build_traffic_records
from footfall.storage import materialize


def export_lines(events: DataFrame, output: str) -> DataFrame:
    """Write events as log lines that round-trip losslessly, and return them with their text.

    Log files are written to ``lines``. Events that cannot be serialized as a log line are written
    to the ``unexportable`` table.
    """
    rendered = render_lines(events)
    exported = rendered.filter("reason IS NULL").drop("reason")
    exported.select("line_text").write.text(f"{output}/lines")
    rendered.filter("reason IS NOT NULL").drop("line_text").write.parquet(
        f"{output}/unexportable"
    )
    return exported


def export_traffic(events: DataFrame, output: str, size: int = HOUR) -> DataFrame:
    """Write page views and visitors per window as text records, one per line, and return them."""
    records = materialize(build_traffic_records(events, size))
    records.sortWithinPartitions("window_end", "metric").select("report").write.text(
        output
    )
    return records


def export_item_counts(
    events: DataFrame, output: str, window: SlidingWindow = LAST_HOUR
) -> None:
    """Write view counts per item and sliding window as text records, one per line."""
    item_counts(events, window).select(format_item_count_record()).write.text(output)


def export_rankings(
    events: DataFrame, output: str, window: SlidingWindow = LAST_HOUR, n: int = TOP_N
) -> DataFrame:
    """Write the final rankings in both SQL jobs' formats, partitioned by job, and return them."""
    job_rows = (
        {"job": job, "record": format_change_record(job)} for job in CHANGE_FIELDS
    )
    records = (
        materialize(hot_items(events, window, n))
        .withColumn("is_add", F.lit(True))
        .select("window_end", "row_num", explode_rows(*job_rows))
        .select("job", "window_end", "row_num", "record")
    )
    sorted_records = records.sortWithinPartitions("job", "window_end", "row_num")
    sorted_records.select("job", "record").write.partitionBy("job").text(output)
    return records
