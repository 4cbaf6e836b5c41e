"""Batch and streaming input helpers for the named queries."""

from pyspark.sql import DataFrame, SparkSession

from footfall.sources.tables import read_table, get_table_path
from footfall.storage import new_shared_folder
from footfall.streaming.job import StreamJob


def read_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored events from the ``behavior_log`` table."""
    return read_table(spark, data_dir, "behavior_log")


def create_stream_job(spark: SparkSession, data_dir: str, table_name: str) -> StreamJob:
    """Create a streaming job that processes all available data in a table."""
    output_dir = new_shared_folder(spark, "job")
    return StreamJob(
        spark, get_table_path(data_dir, table_name), output_dir, log_format="parquet"
    )
