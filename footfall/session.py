"""Spark session creation and configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from math import ceil

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Target rows per task. Grouping or sorting this many narrow rows takes tens of megabytes.
TASK_ROWS = 500_000

# Let identical codegen stages reuse one compiled class regardless of their position in a plan.
SHARE_COMPILED_CODE = {"spark.sql.codegen.useIdInClassName": "false"}

# Micro-batches rebuild the same plans repeatedly, so cache their compiled code and skip
# capturing a Python call site for every column expression.
SESSION_DEFAULTS = SHARE_COMPILED_CODE | {
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The library also works with sessions created elsewhere."""
    options = SESSION_DEFAULTS | dict(conf or {})
    builder = SparkSession.builder.appName("footfall").config(map=options)
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, defaulting to one per core in local mode."""
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def estimate_shuffle_partitions(spark: SparkSession, row_count: int) -> int:
    """Return a shuffle partition count that scales with ``row_count`` to limit rows per task."""
    return max(get_shuffle_partitions(spark), ceil(row_count / TASK_ROWS))


@contextmanager
def settings(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Override Spark settings within a ``with`` block and restore the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
