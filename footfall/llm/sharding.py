"""Weighted sharding by rendezvous hashing, which minimises data movement when shards change."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.frames import add_row_index


def rendezvous_shard(key: Column, shards: int | Sequence[float]) -> Column:
    """Return the shard for a key, given a number of equal shards or a sequence of shard weights.

    The key is hashed with each shard, and the highest-scoring shard wins (Thaler and Ravishankar,
    1998). The score ``weight / -ln(uniform)`` assigns keys in proportion to weight. Scores are
    independent, so adding a shard or raising its weight only moves keys to it, and setting a weight
    to 0 moves only that shard's keys. Keys of any type are hashed as strings; null is a valid key.
    """
    weights = (
        [1.0] * shards
        if isinstance(shards, int)
        else [float(weight) for weight in shards]
    )
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("need finite weights of at least 0, and one above 0")

    def score_shard(weight: Column, shard: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key.cast("string"), shard), 12) + 0.5
        ) / 2.0**52
        return F.struct((weight / -F.ln(uniform)).alias("draw"), shard.alias("shard"))

    return F.array_max(F.transform(F.lit(weights), score_shard))["shard"]


def assign_shards(
    df: DataFrame,
    shards: int | Sequence[float],
    key_col: str = "doc_id",
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Add each record's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by key and then ``tie_breakers``, nulls first; remaining ties, such as
    duplicates, get consecutive slots in nondeterministic order. Equal keys share a shard, as do
    null keys. No shard is forced through a single task. All rows, regardless of size, and all
    columns are preserved; existing output columns are overwritten. Empty input returns no rows.
    """
    sharded = df.withColumn("shard", rendezvous_shard(F.col(key_col), shards))
    return add_row_index(sharded, ["shard"], [key_col, *tie_breakers], "slot")


def write_shards(
    df: DataFrame, path: str, shards: int | Sequence[float], key_col: str = "doc_id"
) -> None:
    """Write a new Parquet table partitioned by ``shard``, with each file sorted by ``slot``."""
    sharded = assign_shards(df, shards, key_col).sortWithinPartitions("shard", "slot")
    sharded.write.partitionBy("shard").parquet(path)
