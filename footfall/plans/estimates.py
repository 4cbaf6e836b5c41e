"""Approximate aggregations using bounded-memory sketches."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import summaries
from footfall.operators import sketches
from footfall.plans.inputs import read_event_log
from footfall.storage import new_shared_folder


def uv_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly unique visitors, avoiding the bitmap's undercount at high cardinality."""
    return sketches.estimate_unique_visitors(read_event_log(spark, data_dir))


def uv_sketch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly unique visitors per category from stored daily sketches."""
    output_dir = new_shared_folder(spark, "sketches")
    return summaries.roll_up_sketches(read_event_log(spark, data_dir), output_dir)


def hot_items_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters with at least 1% of daily views and estimate their counts."""
    return sketches.find_heavy_hitters(read_event_log(spark, data_dir))


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly quantiles of event arrival delay."""
    return sketches.estimate_arrival_delay_quantiles(read_event_log(spark, data_dir))


def category_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pairwise visitor overlap among the twenty most viewed categories."""
    return sketches.estimate_category_overlap(read_event_log(spark, data_dir))
