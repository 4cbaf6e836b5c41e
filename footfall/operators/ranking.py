"""Top-N rankings and changelogs between them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOP_N = 5


def top_n(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per group, with a 1-based ``row_num``.

    Spark applies the limit map-side before the shuffle, so no single task receives all of a large
    group. This holds for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000).
    """
    if n < 1:
        raise ValueError(f"a ranking needs at least one place, not {n}")
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    ranked = df.withColumn("row_num", row_number).filter(F.col("row_num") <= n)
    return ranked.withColumn("row_num", F.col("row_num").cast("bigint"))


def compute_changelog(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the retractions (``is_add`` false) and additions from ``old_df`` to ``new_df``."""
    retracted = old_df.withColumn("sign", F.lit(-1))
    added = new_df.withColumn("sign", F.lit(1))
    return (
        retracted.unionByName(added)
        .groupBy(*old_df.columns)
        .agg(F.sum("sign").alias("net"))
        .filter("net != 0")
        .select((F.col("net") > 0).alias("is_add"), *old_df.columns)
    )
