"""Column expressions and DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.storage import broadcast_if_small, materialize

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Below this input size per core, a scan may produce too few partitions to use every core.
SCAN_BYTES_PER_CORE = 4 << 20


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def tokenize_words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens. Null text returns an empty array."""
    return F.regexp_extract_all(F.lower(null_to_empty(text)), F.lit(WORD_PATTERN), 0)


def document_key(id_col: str, text_col: str) -> Column:
    """Build a document key that handles null or duplicate ids. Sorts by ``id``, nulls last."""
    return F.struct(
        F.isnull(id_col).alias("unnamed"),
        F.col(id_col).alias("id"),
        F.xxhash64(null_to_empty(text_col)).alias("text_hash"),
    )


def private_name(label: str) -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"{label}_{uuid.uuid4().hex}"


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition small inputs across all cores before expensive work; leave large ones as is."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())
    return (
        df.repartition(num_cores)
        if size_bytes < num_cores * SCAN_BYTES_PER_CORE
        else df
    )


def add_row_index(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], index_col: str
) -> DataFrame:
    """Add ``index_col``, a zero-based row number within each group, ordered by ``order_cols``.

    Unlike a window function, this splits a large group across tasks even if all its sort keys are
    equal. Rows are range-partitioned and numbered within each partition, then offset by the group's
    row count in preceding partitions. Nulls form their own group and sort first.
    """
    source_partition_col, partition_col, row_id_col = map(
        private_name, ("origin", "part", "serial")
    )
    partitioned = materialize(
        df.withColumn(source_partition_col, F.spark_partition_id())
        .repartitionByRange(*group_cols, *order_cols, source_partition_col)
        .sortWithinPartitions(*group_cols, *order_cols)
        .drop(source_partition_col)
        .withColumns(
            {
                partition_col: F.spark_partition_id(),
                row_id_col: F.monotonically_increasing_id(),
            }
        )
    )
    join_key_col, min_id_col, count_col, offset_col = map(
        private_name, ("run", "first", "size", "shift")
    )
    preceding_count = F.sum(count_col).over(
        Window.partitionBy(*group_cols).orderBy(partition_col)
    ) - F.col(count_col)
    offsets = (
        partitioned.groupBy(*group_cols, partition_col)
        .agg(F.min(row_id_col).alias(min_id_col), F.count("*").alias(count_col))
        .select(
            F.struct(*group_cols, partition_col).alias(join_key_col),
            (preceding_count - F.col(min_id_col)).alias(offset_col),
        )
    )
    return (
        partitioned.join(
            broadcast_if_small(offsets),
            F.struct(*group_cols, partition_col) == F.col(join_key_col),
        )
        .withColumn(index_col, F.col(row_id_col) + F.col(offset_col))
        .drop(partition_col, row_id_col, join_key_col, offset_col)
    )
