"""Order-dependent calculations that stay parallel under data skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.time import DAY, MILLIS, period_index
from footfall.session import get_shuffle_partitions
from footfall.storage import materialize

# Up to this row count, sorting a group in a single task is faster than splitting it.
HOT_GROUP_ROWS = 250_000

# Maximum number of range values exploded from a single row.
RANGE_BLOCK = 65_536


def with_row_number(
    df: DataFrame, key: str, order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number within each non-null ``key``, sorted ascending by ``order_by``."""
    regular_df, hot_df = _split_hot_groups(df, key, order_by)
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    regular_result = regular_df.withColumn(name, row_number.cast("bigint"))
    if hot_df is None:
        return regular_result

    row_offset = F.sum("count").over(Window.partitionBy(key).orderBy("slice")) - F.col(
        "count"
    )
    offsets = (
        hot_df.groupBy(key, "slice")
        .count()
        .select(key, "slice", row_offset.alias("start"))
    )
    slice_row_number = F.row_number().over(
        Window.partitionBy(key, "slice").orderBy(*order_by)
    )
    hot_result = _join_slices(hot_df, offsets, key).withColumn(
        name, F.col("start") + slice_row_number
    )
    return regular_result.unionByName(hot_result.select(regular_result.columns))


def with_lag(
    df: DataFrame, key: str, order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous_<column>`` from the preceding row of the same key, or null for the first row.

    The key and the lagged columns must not contain nulls.
    """
    regular_df, hot_df = _split_hot_groups(df, key, order_by)
    key_window = Window.partitionBy(key).orderBy(*order_by)
    regular_result = regular_df.withColumns(
        {f"previous_{c}": F.lag(c).over(key_window) for c in columns}
    )
    if hot_df is None:
        return regular_result

    previous_slice_tails = (
        hot_df.groupBy(key, "slice")
        .agg(F.max_by(F.struct(*columns), F.struct(*order_by)).alias("tail"))
        .withColumn(
            "tail", F.lag("tail").over(Window.partitionBy(key).orderBy("slice"))
        )
    )
    slice_window = Window.partitionBy(key, "slice").orderBy(*order_by)
    hot_result = _join_slices(hot_df, previous_slice_tails, key).withColumns(
        {
            f"previous_{c}": F.coalesce(F.lag(c).over(slice_window), f"tail.{c}")
            for c in columns
        }
    )
    return regular_result.unionByName(hot_result.select(regular_result.columns))


def _split_hot_groups(
    df: DataFrame, key: str, order_by: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split off the largest hot groups, if any, and range-partition them into ordered ``slice``s.

    The number of hot groups is capped at the shuffle partition count, since every remaining group
    is then smaller than an average partition.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    group_sizes = df.groupBy(key).count().filter(F.col("count") > HOT_GROUP_ROWS)
    hot_keys = [
        row[key]
        for row in group_sizes.orderBy(F.desc("count")).limit(num_partitions).collect()
    ]
    if not hot_keys:
        return df, None
    is_hot = F.col(key).isin(hot_keys)
    hot_df = df.filter(is_hot).repartitionByRange(num_partitions, key, *order_by)
    # Range boundaries are non-deterministic across evaluations, so materialize the slices.
    return df.filter(~is_hot), materialize(
        hot_df.withColumn("slice", F.spark_partition_id())
    )


def _join_slices(hot_df: DataFrame, summaries: DataFrame, key: str) -> DataFrame:
    """Repartition to one task per slice and broadcast join the slice summaries.

    The total number of summary rows is at most twice the partition count.
    """
    repartitioned = hot_df.repartitionById(
        get_shuffle_partitions(hot_df.sparkSession), "slice"
    )
    return repartitioned.join(F.broadcast(summaries), [key, "slice"])


def accumulate_over_time(
    df: DataFrame,
    time: str,
    value_col: str,
    agg_func: Callable[[str], Column],
    backwards: bool = False,
) -> DataFrame:
    """Replace ``value_col`` with its running sum, minimum or maximum over ``time`` (epoch millis).

    Days are processed in parallel, each seeded with a row that aggregates all preceding days.
    Only these seed rows, one per day, are processed sequentially.
    """
    sort_order = F.desc_nulls_first if backwards else F.asc_nulls_first
    df_with_day = df.withColumn("day", period_index(DAY * MILLIS, time))
    preceding_days_window = Window.orderBy(sort_order("day")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    intraday_window = Window.partitionBy("day").orderBy(sort_order(time))
    seed_rows = (
        df_with_day.groupBy("day")
        .agg(agg_func(value_col).alias(value_col))
        .withColumn(value_col, agg_func(value_col).over(preceding_days_window))
    )
    return (
        df_with_day.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(value_col, agg_func(value_col).over(intraday_window))
        .filter(F.col(time).isNotNull())
        .drop("day")
    )


def explode_range(df: DataFrame, first: Column, last: Column, name: str) -> DataFrame:
    """Emit one row per integer from ``first`` to ``last``, splitting long ranges across tasks."""
    start = F.col("block_start")
    blocks = df.filter(first <= last).withColumn(
        "block_start", F.explode(F.sequence(first, last, F.lit(RANGE_BLOCK)))
    )
    return (
        blocks.repartition(get_shuffle_partitions(df.sparkSession), *blocks.columns)
        .withColumn(
            name, F.explode(F.sequence(start, F.least(start + (RANGE_BLOCK - 1), last)))
        )
        .drop("block_start")
    )
