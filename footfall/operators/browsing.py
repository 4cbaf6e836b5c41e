"""Sessionization and item-to-item navigation analysis."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.time import DAY, MINUTE, epoch_day_to_date, period_index
from footfall.operators import graphs
from footfall.operators.events import (
    BUY,
    VIEW,
    is_behavior,
    filter_usable_events,
    filter_views,
)
from footfall.operators.ordered import with_lag
from footfall.operators.ranking import TOP_N, top_n
from footfall.storage import broadcast_if_small, materialize

# Session timeout: a longer period of inactivity ends a visit.
VISIT_GAP = 30 * MINUTE


def sessionize_events(events: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """Group each user's events into visits separated by more than ``gap`` seconds of inactivity.

    A time bucket of that length cannot span two visits. Events are therefore pre-aggregated to one
    row per user and bucket before the shuffle, and only those rows are sorted.
    """
    count_cols = ("event_count", "view_count", "buy_count")
    user_window = Window.partitionBy("user_id").orderBy("first_ts")
    is_new_visit = F.col("first_ts") - F.lag("last_ts").over(user_window) > gap
    return (
        filter_usable_events(events, "user_id")
        .groupBy("user_id", period_index(gap))
        .agg(*visit_aggregates())
        .withColumn("follows_silence", is_new_visit)
        .withColumn("visit", F.count_if("follows_silence").over(user_window))
        .groupBy("user_id", "visit")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            *(F.sum(name).alias(name) for name in count_cols),
        )
        .drop("visit")
    )


def visit_aggregates() -> list[Column]:
    """Return the aggregate expressions for a visit. ``event_count`` excludes null users."""
    return [
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("user_id").alias("event_count"),
        F.count_if(is_behavior(VIEW)).alias("view_count"),
        F.count_if(is_behavior(BUY)).alias("buy_count"),
    ]


def compute_visit_quality(events: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """Compute visit count, mean depth and duration, and bounce and conversion rates by start date."""
    visit_count = F.count("*")
    return (
        sessionize_events(events, gap)
        .groupBy(epoch_day_to_date(period_index(DAY, "first_ts")).alias("event_date"))
        .agg(
            visit_count.alias("visits"),
            F.avg("view_count").alias("views_per_visit"),
            F.avg(F.col("last_ts") - F.col("first_ts")).alias("seconds_per_visit"),
            (F.count_if(F.col("event_count") == 1) / visit_count).alias("bounce_share"),
            (F.count_if(F.col("buy_count") > 0) / visit_count).alias("buying_share"),
        )
    )


def count_item_transitions(events: DataFrame, max_gap: int = VISIT_GAP) -> DataFrame:
    """Count consecutive views of different items by the same user: ``item_id, next_item_id, cnt``."""
    views = filter_views(events, "user_id", "item_id").select(
        "user_id", "ts", "log_id", "item_id"
    )
    return (
        with_lag(views, "user_id", ["ts", "log_id"], ["ts", "item_id"])
        .filter(F.col("item_id") != F.col("previous_item_id"))
        .filter(F.col("ts") - F.col("previous_ts") <= max_gap)
        .select(
            F.col("previous_item_id").alias("item_id"),
            F.col("item_id").alias("next_item_id"),
        )
        .groupBy("item_id", "next_item_id")
        .agg(F.count("*").alias("cnt"))
    )


def next_viewed_items(events: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return each item's top ``n`` next-viewed items and their share of its outgoing transitions."""
    transitions = count_item_transitions(events)
    totals = transitions.groupBy("item_id").agg(F.sum("cnt").alias("all_steps"))
    share = (F.col("cnt") / F.col("all_steps")).alias("step_share")
    return (
        top_n(transitions, ["item_id"], [F.desc("cnt"), "next_item_id"], n)
        .join(totals, "item_id")
        .select("item_id", "next_item_id", "cnt", share, "row_num")
    )


def compute_item_page_rank(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank on the item transition graph. Page reloads cannot inflate a score."""
    edges = count_item_transitions(events).toDF("source", "target", "weight")
    return graphs.page_rank(edges, iterations, damping).toDF("item_id", "score")


def cluster_co_viewed_items(
    events: DataFrame, min_transitions: int = 2, share_denominator: int = 10
) -> DataFrame:
    """Cluster items linked by frequent transitions: ``item_id, group_id, group_size``.

    Two items are linked if the transitions between them number at least ``min_transitions`` and
    make up at least ``1 / share_denominator`` of each item's incoming and outgoing transitions.
    Each group is a connected component, identified by its smallest item id.
    """
    pair_cols = ("item_id", "next_item_id")
    pairs = materialize(
        count_item_transitions(events)
        .groupBy(
            F.least(*pair_cols).alias("source"), F.greatest(*pair_cols).alias("target")
        )
        .agg(F.sum("cnt").alias("cnt"))
    )
    weighted_degrees = broadcast_if_small(
        pairs.select(F.explode(F.array("source", "target")).alias("item_id"), "cnt")
        .groupBy("item_id")
        .agg(F.sum("cnt").alias("all_steps"))
    )
    edges = pairs.filter(F.col("cnt") >= min_transitions)
    for endpoint in ("source", "target"):
        edges = edges.join(
            weighted_degrees.withColumnRenamed("item_id", endpoint), endpoint
        )
        edges = edges.filter(
            F.col("cnt") * share_denominator >= F.col("all_steps")
        ).drop("all_steps")

    components = graphs.connected_components(edges).withColumnRenamed("node", "item_id")
    items = filter_views(events, "user_id", "item_id").select("item_id").distinct()
    return items.join(components, "item_id", "left").select(
        "item_id",
        F.coalesce("component", "item_id").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )
