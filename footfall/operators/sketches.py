"""Approximate aggregations: each task shuffles one mergeable sketch per group instead of rows."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.time import (
    DAY,
    HOUR,
    epoch_day_to_date,
    period_index,
    window_end,
)
from footfall.operators.events import filter_usable_events, filter_views
from footfall.operators.traffic import as_metric

# With 2^14 buckets or entries, distinct counts have a standard error of about 0.8%.
PRECISION_LOG2 = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000


def estimate_unique_visitors(events: DataFrame, window_size: int = HOUR) -> DataFrame:
    """Estimate unique visitors per tumbling window with a HyperLogLog sketch of at most 16 KiB."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", PRECISION_LOG2))
    views_by_window = filter_views(events, "user_id").groupBy(window_end(window_size))
    return as_metric(views_by_window.agg(estimate.alias("cnt")), "uv")


def build_daily_category_sketches(events: DataFrame) -> DataFrame:
    """Count views by known users and build a mergeable user sketch per day and category."""
    return (
        filter_views(events, "user_id", "category_id")
        .groupBy(
            epoch_day_to_date(period_index(DAY)).alias("event_date"), "category_id"
        )
        .agg(
            F.count("*").alias("pv"),
            F.hll_sketch_agg("user_id", PRECISION_LOG2).alias("sketch"),
        )
    )


def estimate_weekly_category_visitors(sketches: DataFrame) -> DataFrame:
    """Merge the output of :func:`build_daily_category_sketches` into weeks starting on Monday."""
    week_start = F.date_sub("event_date", F.weekday("event_date")).alias("week_start")
    return sketches.groupBy(week_start, "category_id").agg(
        F.sum("pv").alias("pv"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("uv"),
    )


def find_heavy_hitters(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Find items with at least ``share`` of each day's views, using a frequent-items sketch.

    The sketch is sized to keep its error below ``0.1 * share``. A cutoff of ``0.75 * share``
    therefore gives no false negatives and excludes all items below ``0.5 * share``.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must lie above 0 and at most at 1, not {share}")
    frequent_items = F.expr(
        f"approx_top_k(item_id, {ceil(2 / share)}, {ceil(40 / share)})"
    )
    return (
        filter_views(events, "item_id")
        .groupBy(epoch_day_to_date(period_index(DAY)).alias("event_date"))
        .agg(frequent_items.alias("frequent"), F.count("*").alias("day_views"))
        .select("event_date", F.inline("frequent").alias("item_id", "cnt"), "day_views")
        .filter(F.col("cnt") >= F.col("day_views") * (0.75 * share))
    )


def estimate_arrival_delay_quantiles(
    events: DataFrame, window_size: int = HOUR
) -> DataFrame:
    """Estimate the p50, p95 and p99 arrival delay in seconds per arrival-time window."""
    arrival_ts = F.unix_seconds("received_at")
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    delays = F.percentile_approx(
        arrival_ts - F.col("ts"), list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        filter_usable_events(events)
        .groupBy(window_end(window_size, arrival_ts))
        .agg(
            F.count("*").alias("row_count"),
            *(delays[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def estimate_category_overlap(events: DataFrame, n: int = 20) -> DataFrame:
    """Estimate pairwise visitor union and intersection sizes for the ``n`` most viewed categories.

    A single pass builds a theta sketch per category. Pairs are formed from the top ``n`` sketches,
    which avoids a user-level self-join.
    """
    top_categories = (
        filter_views(events, "user_id", "category_id")
        .groupBy("category_id")
        .agg(
            F.count("*").alias("pv"),
            F.theta_sketch_agg("user_id", PRECISION_LOG2).alias("users"),
        )
        .orderBy(F.desc("pv"), "category_id")
        .limit(n)
    )
    pairs = (
        top_categories.agg(
            F.collect_list(F.struct("category_id", "users")).alias("leading")
        )
        .select("leading", F.explode("leading").alias("a"))
        .select("a", F.explode("leading").alias("b"))
        .filter("a.category_id < b.category_id")
    )
    union_uv = F.theta_sketch_estimate(
        F.theta_union("a.users", "b.users", PRECISION_LOG2)
    )
    intersection_uv = F.theta_sketch_estimate(
        F.theta_intersection("a.users", "b.users")
    )
    return pairs.select(
        F.col("a.category_id").alias("category_a"),
        F.col("b.category_id").alias("category_b"),
        union_uv.alias("either_uv"),
        F.least(intersection_uv, union_uv).alias("both_uv"),
    )
