"""Bot detection based on bursts of page views."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.time import DAY, MINUTE, period_index, window_end
from footfall.operators.events import filter_views
from footfall.storage import broadcast_if_small

# A user with at least this many views in one clock minute is treated as a bot.
MIN_BURST_VIEWS = 20


def find_bursts(events: DataFrame, min_burst_views: int = MIN_BURST_VIEWS) -> DataFrame:
    """Find one-minute windows in which a user has at least ``min_burst_views`` views.

    Return ``window_end, user_id, cnt, item_count``. Distinct items are counted only for the few
    windows that reach the threshold.
    """
    keys = ["window_end", "user_id"]
    views = filter_views(events, "user_id").select(
        window_end(MINUTE), "user_id", "item_id"
    )
    bursts = (
        views.groupBy(*keys)
        .agg(F.count("*").alias("cnt"))
        .filter(F.col("cnt") >= min_burst_views)
    )
    return (
        views.join(broadcast_if_small(bursts), keys)
        .groupBy(*keys, "cnt")
        .agg(F.count_distinct("item_id").alias("item_count"))
    )


def exclude_crawler_views(
    events: DataFrame, min_burst_views: int = MIN_BURST_VIEWS
) -> DataFrame:
    """Return page views, excluding all of a user's views on any UTC day when they had a burst."""
    views = filter_views(events).withColumn("day", period_index(DAY))
    crawler_days = (
        views.filter("user_id IS NOT NULL")
        .groupBy("user_id", "day", period_index(MINUTE))
        .count()
        .filter(F.col("count") >= min_burst_views)
        .select("user_id", "day")
        .distinct()
    )
    return views.join(
        broadcast_if_small(crawler_days), ["user_id", "day"], "anti"
    ).select(events.columns)
