"""Personalized recommendations of items that a user has not viewed yet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.events import filter_views
from footfall.operators.ordered import explode_range, with_row_number
from footfall.operators.ranking import top_n
from footfall.session import estimate_shuffle_partitions
from footfall.storage import broadcast_if_small, materialize

# The `shelf` column holds a category id or one of these out-of-range sentinels: one for the global
# ranking of all items, the other for items without a category.
GLOBAL_CATEGORY_ID = 2**32
UNCATEGORISED_ID = 2**32 + 1

# To limit skew, candidates are salted (`lane`) for users who viewed more than this many items.
LANE_ITEMS = 50_000


def recommend_items(
    events: DataFrame, cutoff: int, n: int = 10, prior_items: float = 5.0
) -> DataFrame:
    """Return the top ``n`` unseen items for every user with views before ``cutoff``.

    The model assumes a user picks a category by affinity, then an item in proportion to its viewer
    count. Affinity is the category distribution of the user's viewed items, smoothed with
    ``prior_items`` pseudo-counts from the global distribution.

    The result is exact without scoring every user-item pair. The ranking within a category is the
    same for all users, so the only candidates are the top ``n`` unseen items in each category the
    user has viewed and in the global ranking.
    """
    user_items = materialize(
        filter_views(events, "user_id", "item_id")
        .filter(F.col("ts") < cutoff)
        .groupBy("user_id", "item_id")
        .agg(F.max("category_id").alias("category_id"))
    )
    item_stats = materialize(_compute_item_stats(user_items))
    item_count, total_viewers = item_stats.agg(F.count("*"), F.sum("viewers")).first()

    affinities = materialize(
        user_items.join(broadcast_if_small(item_stats, item_count), "item_id")
        .select(
            "user_id",
            F.explode(F.array("category", F.lit(GLOBAL_CATEGORY_ID))).alias("shelf"),
        )
        .groupBy("user_id", "shelf")
        .agg(F.count("*").alias("items_seen"))
    )
    rank_limits = affinities.groupBy("shelf").agg(
        (F.max("items_seen") + n).alias("depth")
    )
    ranked_items = _rank_items_by_popularity(item_stats).join(
        broadcast_if_small(rank_limits), "shelf"
    )
    eligible_items = broadcast_if_small(
        ranked_items.filter("place <= depth").drop("depth")
    )
    # Each viewed item adds three rows: its own, one category candidate and one global candidate.
    row_count = 3 * (total_viewers or 0) + n * affinities.count()
    skewed_users = broadcast_if_small(
        affinities.filter(
            (F.col("shelf") == GLOBAL_CATEGORY_ID) & (F.col("items_seen") > LANE_ITEMS)
        ).select("user_id", F.ceil(F.col("items_seen") / LANE_ITEMS).alias("lanes"))
    )

    affinity_score = F.when(
        F.col("shelf") != GLOBAL_CATEGORY_ID, F.col("items_seen") * F.col("shelf_share")
    )
    prior_score = F.col("viewers") * (prior_items / (total_viewers or 1))
    candidates = (
        explode_range(affinities, F.lit(1), F.col("items_seen") + n, "place")
        .join(eligible_items, ["shelf", "place"])
        .select(
            "user_id",
            "item_id",
            (affinity_score.otherwise(0.0) + prior_score).alias("score"),
        )
        .union(user_items.select("user_id", "item_id", F.lit(None)))
        .join(skewed_users, "user_id", "left")
        .withColumn(
            "lane", F.pmod(F.xxhash64("item_id"), F.coalesce("lanes", F.lit(1)))
        )
        # Keep each salt bucket in one task, which emits at most the bucket's top n rows.
        .repartition(
            estimate_shuffle_partitions(events.sparkSession, row_count),
            "user_id",
            "lane",
        )
        .groupBy("user_id", "lane", "item_id")
        .agg(
            F.max("score").alias("score"),
            F.bool_or(F.col("score").isNull()).alias("was_seen"),
        )
        .filter("NOT was_seen")
    )
    recommendations = top_n(candidates, ["user_id"], [F.desc("score"), "item_id"], n)
    return recommendations.select("user_id", "row_num", "item_id")


def _compute_item_stats(user_items: DataFrame) -> DataFrame:
    """Return each item's number of ``viewers`` and its most frequent known ``category``."""
    category = F.coalesce("category_id", F.lit(UNCATEGORISED_ID)).alias("category")
    has_category = F.col("category") != UNCATEGORISED_ID
    return (
        user_items.groupBy("item_id", category)
        .count()
        .groupBy("item_id")
        .agg(
            F.sum("count").alias("viewers"),
            F.max_by("category", F.struct(has_category, "count", "category")).alias(
                "category"
            ),
        )
    )


def _rank_items_by_popularity(item_stats: DataFrame) -> DataFrame:
    """Return each item's rank (``place``) and viewer share, within its category and globally."""
    category_items = item_stats.select(
        F.explode(F.array("category", F.lit(GLOBAL_CATEGORY_ID))).alias("shelf"),
        "item_id",
        "viewers",
        (-F.col("viewers")).alias("obscurity"),
    )
    totals = category_items.groupBy("shelf").agg(
        F.sum("viewers").alias("shelf_viewers")
    )
    return (
        with_row_number(category_items, "shelf", ["obscurity", "item_id"], "place")
        .join(broadcast_if_small(totals), "shelf")
        .withColumn("shelf_share", F.col("viewers") / F.col("shelf_viewers"))
        .select("shelf", "place", "item_id", "viewers", "shelf_share")
    )
