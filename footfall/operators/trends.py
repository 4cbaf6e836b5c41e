"""Item popularity trends, view concentration and purchases by rank."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.rows import explode_rows
from footfall.functions.time import (
    DAY,
    HOUR,
    LAST_HOUR,
    MILLIS,
    SlidingWindow,
    epoch_day_to_date,
    period_index,
    window_end,
)
from footfall.operators.events import (
    BUY,
    is_behavior,
    filter_usable_events,
    filter_views,
)
from footfall.operators.ranking import TOP_N, top_n
from footfall.storage import broadcast_if_small, materialize

# Scores that decay below this threshold are reported as zero.
NEGLIGIBLE_SCORE = 1e-100


def find_rank_changes(
    ranking: DataFrame, window: SlidingWindow = LAST_HOUR
) -> DataFrame:
    """Find items that enter, leave, rise or fall in the ranking between consecutive windows."""
    end = F.col("window_end")
    current_rank = F.col("row_num")
    previous_rank = F.col("previous_row_num")
    movement = (
        F.when(previous_rank.isNull(), "enter")
        .when(current_rank.isNull(), "leave")
        .when(current_rank < previous_rank, "up")
        .otherwise("down")
    )
    return (
        ranking.select(
            "item_id",
            explode_rows(
                {"window_end": end, "now": current_rank, "before": None},
                {"window_end": end + window.step, "now": None, "before": current_rank},
            ),
        )
        .groupBy("window_end", "item_id")
        .agg(F.max("now").alias("row_num"), F.max("before").alias("previous_row_num"))
        .filter(~current_rank.eqNullSafe(previous_rank))
        .withColumn("movement", movement)
    )


def find_ranking_streaks(
    ranking: DataFrame, window: SlidingWindow = LAST_HOUR
) -> DataFrame:
    """Return one row per streak of consecutive windows in which an item is ranked."""
    appearance_index = F.row_number().over(
        Window.partitionBy("item_id").orderBy("window_end")
    )
    return (
        ranking.withColumn(
            "streak",
            F.col("window_end") - appearance_index.cast("bigint") * window.step,
        )
        .groupBy("item_id", "streak")
        .agg(
            F.min("window_end").alias("first_window_end"),
            F.max("window_end").alias("last_window_end"),
            F.count("*").alias("window_count"),
            F.min("row_num").alias("best_row_num"),
            F.max("cnt").alias("peak_cnt"),
        )
        .drop("streak")
    )


def count_purchases_by_rank(
    events: DataFrame, ranking: DataFrame, window: SlidingWindow = LAST_HOUR
) -> DataFrame:
    """Count daily purchases by the item's rank in the latest closed window (0 if unranked)."""
    last_window_end = (window.first_end() - window.step).alias("window_end")
    purchases = (
        filter_usable_events(events)
        .filter(is_behavior(BUY))
        .select(last_window_end, "item_id", "user_id", "ts")
    )
    return (
        purchases.join(
            broadcast_if_small(ranking.drop("cnt")), ["window_end", "item_id"], "left"
        )
        .groupBy(
            epoch_day_to_date(period_index(DAY)).alias("event_date"),
            F.coalesce("row_num", F.lit(0)).alias("row_num"),
        )
        .agg(
            F.count("*").alias("buy_count"), F.count_distinct("user_id").alias("buyers")
        )
    )


def find_trending_items(
    events: DataFrame, window_size: int = HOUR, n: int = TOP_N
) -> DataFrame:
    """Rank items in each tumbling window by view growth over the immediately preceding window."""
    item_window = Window.partitionBy("item_id").orderBy("window_end")
    is_consecutive = (
        F.lag("window_end").over(item_window)
        == F.col("window_end") - window_size * MILLIS
    )
    previous_count = F.when(is_consecutive, F.lag("cnt").over(item_window)).otherwise(0)
    gains = (
        filter_views(events, "item_id")
        .groupBy(window_end(window_size), "item_id")
        .agg(F.count("*").alias("cnt"))
        .withColumn("previous_cnt", previous_count)
        .withColumn("gain", F.col("cnt") - F.col("previous_cnt"))
    )
    return top_n(
        gains.filter("gain > 0"), ["window_end"], [F.desc("gain"), "item_id"], n
    )


def detect_surges(
    events: DataFrame,
    window: SlidingWindow = LAST_HOUR,
    min_viewers: int = 5,
    factor: int = 6,
) -> DataFrame:
    """Detect panes where an item's unique viewers reach ``factor`` times ``expected_uv``.

    The ``expected_uv`` baseline is the item's mean viewers per pane over the preceding window,
    with add-one smoothing to keep it nonzero. It is scaled up when traffic to other items grows,
    so outage recovery and site-wide sales are not flagged. Panes following a window with no
    traffic are skipped. Counting unique viewers keeps one user's reloads from triggering a surge.
    """
    num_panes = window.size // window.pane
    pane_millis = window.pane * MILLIS
    uv = F.col("uv")
    recent_uv = F.col("recent")
    pane_offset = F.col("ahead")
    item_counts = materialize(
        filter_views(events, "user_id", "item_id")
        .groupBy(window_end(window.pane), "item_id")
        .agg(F.count_distinct("user_id").alias("uv"))
    )
    site_totals = (
        item_counts.groupBy("window_end")
        .agg(F.sum(uv).alias("uv"))
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(num_panes))))
        .groupBy(
            (F.col("window_end") + pane_offset.cast("bigint") * pane_millis).alias(
                "window_end"
            )
        )
        .agg(
            F.sum(F.when(pane_offset == 0, uv)).alias("site_uv"),
            F.sum(F.when(pane_offset > 0, uv)).alias("site_recent"),
        )
        .dropna()
    )
    item_window = Window.partitionBy("item_id").orderBy("window_end")
    lookback_window = item_window.rangeBetween(-num_panes * pane_millis, -pane_millis)
    other_traffic_ratio = (F.col("site_uv") - uv) / (
        F.col("site_recent") - recent_uv + 1
    )
    expected_uv = F.greatest(
        (recent_uv + 1) / num_panes, (recent_uv + 1) * other_traffic_ratio
    )
    return (
        item_counts.withColumn("recent", F.zeroifnull(F.sum(uv).over(lookback_window)))
        .filter(uv >= min_viewers)
        .join(broadcast_if_small(site_totals), "window_end")
        .filter(uv >= factor * expected_uv)
        .select("window_end", "item_id", "uv", expected_uv.alias("expected_uv"))
    )


def compute_decayed_popularity(events: DataFrame, half_life: int = DAY) -> DataFrame:
    """Score items by exponentially decayed view count, measuring age from the latest view."""
    views = filter_views(events, "item_id")
    latest_ts = views.select(F.max("ts")).scalar()
    score = F.sum("weight")
    return (
        views.withColumn("weight", F.pow(0.5, (latest_ts - F.col("ts")) / half_life))
        .groupBy("item_id")
        .agg(
            F.count("*").alias("cnt"),
            F.max("ts").alias("last_ts"),
            F.when(score < NEGLIGIBLE_SCORE, 0.0).otherwise(score).alias("score"),
        )
    )


def compute_view_concentration(events: DataFrame) -> DataFrame:
    """Compute the daily top-five view share and number of items covering 50% and 90% of views.

    Items with equal counts are interchangeable, so only a histogram of the counts is sorted. A
    day with ``v`` views has at most ``sqrt(2 v)`` distinct counts.
    """
    cnt = F.col("cnt")
    item_count = F.col("items")
    pv = F.col("pv")
    day_window = Window.partitionBy("day")
    cumulative_window = day_window.orderBy(F.desc("cnt"))
    histogram = (
        filter_views(events, "item_id")
        .groupBy(period_index(DAY).alias("day"), "item_id")
        .agg(F.count("*").alias("cnt"))
        .groupBy("day", "cnt")
        .agg(F.count("*").alias("items"))
        .withColumns(
            {
                "pv": F.sum(cnt * item_count).over(day_window),
                "items_above": F.sum(item_count).over(cumulative_window) - item_count,
                "views_above": F.sum(cnt * item_count).over(cumulative_window)
                - cnt * item_count,
            }
        )
    )

    def count_items_covering(percent: int) -> Column:
        remaining_views = F.expr(f"(pv * {percent} + 99) div 100 - views_above")
        return F.max(
            F.when(
                remaining_views > 0,
                F.col("items_above") + F.ceil(remaining_views / cnt),
            )
        )

    items_in_top_five = F.greatest(
        F.least(item_count, 5 - F.col("items_above")), F.lit(0)
    )
    return (
        histogram.groupBy("day", "pv")
        .agg(
            F.sum(item_count).alias("item_count"),
            (F.sum(items_in_top_five * cnt) / pv).alias("top_five_share"),
            count_items_covering(50).alias("items_for_half"),
            count_items_covering(90).alias("items_for_ninety"),
        )
        .withColumn("day", epoch_day_to_date("day"))
        .withColumnRenamed("day", "event_date")
    )
