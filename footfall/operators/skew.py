"""Detect hot keys that have too many rows for a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.session import get_shuffle_partitions

BUCKETS_PER_PARTITION = 64

# A bucket is hot if its row count exceeds this fraction of an average shuffle partition.
HOT_SHARE = 1 / 12


def split_hot_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame, int]:
    """Split rows by key frequency into ``(hot_df, regular_df, regular_count)``.

    Rows are counted per hash bucket, so the data collected to the driver does not grow with key
    cardinality. No hot key is missed, but regular keys in the same bucket are also treated as hot.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    bucket = F.pmod(F.xxhash64(key), F.lit(BUCKETS_PER_PARTITION * num_partitions))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    threshold = HOT_SHARE * sum(bucket_sizes.values()) / num_partitions
    is_hot = bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold]
    )
    regular_count = sum(size for size in bucket_sizes.values() if size <= threshold)
    return df.filter(is_hot), df.filter(~is_hot), regular_count
