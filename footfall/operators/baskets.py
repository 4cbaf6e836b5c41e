"""Market basket analysis of items bought together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.rows import explode_rows
from footfall.functions.time import DAY, period_index
from footfall.operators.events import BUY, is_behavior, filter_usable_events
from footfall.storage import broadcast_if_small, materialize

# Baskets with more items than this are not exploded into all their item pairs.
MAX_PAIRED_ITEMS = 64

_PAIR = ["item_id", "other_item_id"]


def find_co_purchases(events: DataFrame) -> DataFrame:
    """Return ``item_id, other_item_id, baskets, confidence, lift`` for pairs in multiple baskets.

    A basket is one user's purchases on one day, and baskets of every size are included.
    ``confidence`` is the share of the item's baskets that contain the other item, and ``lift`` is
    confidence divided by the other item's share of all baskets. Each pair appears in both
    directions.
    """
    basket_items = materialize(
        filter_usable_events(events, "user_id", "item_id")
        .filter(is_behavior(BUY))
        .select(
            F.struct("user_id", period_index(DAY).alias("day")).alias("basket"),
            "item_id",
        )
        .distinct()
    )
    basket_sizes = materialize(basket_items.groupBy("basket").count())
    large_baskets = broadcast_if_small(
        basket_sizes.filter(F.col("count") > MAX_PAIRED_ITEMS).select("basket")
    )
    item, other = map(F.col, _PAIR)
    pairs = (
        basket_items.join(large_baskets, "basket", "anti")
        .groupBy("basket")
        .agg(F.collect_list("item_id").alias("items"))
        .withColumn("item_id", F.explode("items"))
        .withColumn("other_item_id", F.explode("items"))
        .filter(item < other)
        .groupBy(_PAIR)
        .agg(F.count("*").alias("baskets"))
    )
    if not large_baskets.isEmpty():
        pairs = _add_large_basket_counts(
            materialize(pairs),
            materialize(basket_items.join(large_baskets, "basket", "semi")),
        )

    item_counts = broadcast_if_small(basket_items.groupBy("item_id").count())
    confidence = F.col("baskets") / F.col("item_baskets")
    lift = confidence * basket_sizes.count() / F.col("other_baskets")
    return (
        pairs.filter("baskets >= 2")
        .select(
            "baskets",
            explode_rows(
                *(dict(zip(_PAIR, p)) for p in ((item, other), (other, item)))
            ),
        )
        .join(item_counts.toDF("item_id", "item_baskets"), "item_id")
        .join(item_counts.toDF("other_item_id", "other_baskets"), "other_item_id")
        .select(*_PAIR, "baskets", confidence.alias("confidence"), lift.alias("lift"))
    )


def _add_large_basket_counts(pairs: DataFrame, basket_items: DataFrame) -> DataFrame:
    """Add large baskets to the pair counts, only for pairs that also occur in a second basket.

    If the second basket is small, the pair is already in ``pairs``. Otherwise it comes from the
    intersection of two large baskets. Every pair in such an intersection belongs in the result, so
    no unnecessary candidates are generated.
    """
    shared_items = materialize(
        basket_items.join(basket_items.toDF("second", "item_id"), "item_id").filter(
            "basket < second"
        )
    )
    shared_pairs = shared_items.join(
        shared_items.withColumnRenamed(*_PAIR), ["basket", "second"]
    )
    candidates = (
        shared_pairs.filter("item_id < other_item_id")
        .select(_PAIR)
        .union(pairs.select(_PAIR))
    )
    return (
        candidates.distinct()
        .join(basket_items, "item_id")
        .join(basket_items.toDF("basket", "other_item_id"), ["basket", "other_item_id"])
        .select(*_PAIR, F.lit(1).alias("baskets"))
        .union(pairs)
        .groupBy(_PAIR)
        .agg(F.sum("baskets").alias("baskets"))
    )
