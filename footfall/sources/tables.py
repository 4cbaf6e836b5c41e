"""Schemas and readers for the source Parquet tables."""

import re

from pyspark.sql import DataFrame, SparkSession

from footfall.storage import Location

# The five event fields, in the order they appear in a log line.
EVENT_FIELD_TYPES = {
    "user_id": "bigint",
    "item_id": "bigint",
    "category_id": "int",
    "behavior": "string",
    "ts": "bigint",
}
EVENT_FIELDS = tuple(EVENT_FIELD_TYPES)
EVENT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in EVENT_FIELD_TYPES.items()
)

SCHEMAS = {
    "behavior_log": f"log_id bigint, {EVENT_SCHEMA}, received_at timestamp_ltz",
    "behavior_backfill": f"{EVENT_SCHEMA}, received_at timestamp_ltz",
    "log_lines": "file_name string, line_no bigint, line_text string",
    "topic_messages": (
        "topic string, partition_no bigint, msg_offset bigint,"
        " msg_key string, msg_value string, appended_at timestamp_ltz"
    ),
    "uv_store": "window_end bigint, cnt bigint",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``, using its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(get_table_path(data_dir, name))


def stream_files(
    spark: SparkSession, path: str, file_format: str, schema: str, batch_limit: int = 0
) -> DataFrame:
    """Stream a file, directory or glob, reading up to ``batch_limit`` files per micro-batch."""
    if Location(spark, path).is_file():
        # File streams only accept directories and globs, so use a glob matching just this file.
        parent_dir, separator, name = path.rpartition("/")
        path = (
            parent_dir
            + separator
            + "{"
            + re.sub(r"[][{}*?,\\]", r"\\\g<0>", name)
            + "}"
        )
    # By default, Spark skips new files modified more than a week before the latest file.
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .option("maxFileAge", "36500d")
    )
    if batch_limit:
        reader = reader.option("maxFilesPerTrigger", batch_limit)
    return reader.load(path)
