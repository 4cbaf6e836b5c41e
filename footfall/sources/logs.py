"""Readers for raw click logs in text files or Parquet archives with one row per line.

Text files may use CR, LF or CRLF line endings. A byte order mark at the start of a file is
stripped from the first line.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.sources.tables import SCHEMAS, stream_files
from footfall.storage import broadcast_if_small, materialize

LOG_FORMATS = ("text", "parquet")

_BLOCK_KEYS = ["file_name", "block_start"]


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read log text files with each line's ``file_name`` and ``line_text``.

    Pass the result to :func:`number_lines` to add line numbers.
    """
    return _with_file_metadata(spark.read.text(path))


def stream_log(
    spark: SparkSession, path: str, log_format: str = "text", batch_limit: int = 0
) -> DataFrame:
    """Stream log lines with their ``file_name`` and ``line_text``.

    Pass a micro-batch to :func:`number_lines` to add line numbers.
    """
    if log_format == "text":
        return _with_file_metadata(
            stream_files(spark, path, "text", "value string", batch_limit)
        )
    if log_format == "parquet":
        return stream_files(spark, path, "parquet", SCHEMAS["log_lines"], batch_limit)
    raise ValueError(f"log_format must be one of {LOG_FORMATS}, not {log_format!r}")


def number_lines(lines: DataFrame, predicate: Column) -> DataFrame:
    """Return the lines matching ``predicate`` as ``file_name, line_no, line_text``.

    ``lines`` must come directly from the reader. Archived lines are already numbered. For text
    files, a task reads each block in order, so the line number is the position within the block
    plus the line count of the preceding blocks. A single pass computes both, aggregating
    non-matching lines into one count per block.
    """
    if "line_no" in lines.columns:
        return lines.filter(predicate)
    line_counts = materialize(
        with_read_order(lines)
        .groupBy(
            *_BLOCK_KEYS,
            F.when(predicate, F.struct("read_order", "line_text")).alias("line"),
        )
        .agg(F.count("*").alias("size"), F.max("read_order").alias("read_order"))
    )
    return (
        line_counts.filter("line IS NOT NULL")
        .join(_compute_line_offsets(line_counts, F.sum("size")), _BLOCK_KEYS)
        .selectExpr("file_name", "line.read_order + shift AS line_no", "line.line_text")
    )


def with_read_order(lines: DataFrame) -> DataFrame:
    """Add ``read_order`` at read time so :func:`with_line_numbers` works after materialization."""
    if "line_no" in lines.columns:
        return lines
    return lines.withColumn("read_order", F.monotonically_increasing_id())


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add ``line_no`` to the materialized, unfiltered output of :func:`with_read_order`."""
    if "line_no" in lines.columns:
        return lines
    offsets = broadcast_if_small(_compute_line_offsets(lines, F.count("*")))
    return lines.join(offsets, _BLOCK_KEYS).withColumn(
        "line_no", F.expr("read_order + shift")
    )


def _compute_line_offsets(lines: DataFrame, line_count: Column) -> DataFrame:
    """Compute each file block's offset (``shift``) from ``read_order`` to line number."""
    running_count = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    return (
        lines.groupBy(*_BLOCK_KEYS)
        .agg(line_count.alias("size"), F.max("read_order").alias("last_read"))
        .select(*_BLOCK_KEYS, (running_count - F.col("last_read")).alias("shift"))
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line_text"),
    )
