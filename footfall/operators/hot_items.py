"""The most viewed items and categories per window.

All rankings sort by the metric descending and break ties by id ascending.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.text import format_ranking_report
from footfall.functions.time import DAY, HOUR, LAST_HOUR, SlidingWindow, window_end
from footfall.operators import sliding
from footfall.operators.events import BEHAVIORS, filter_usable_events, filter_views
from footfall.operators.ranking import TOP_N, top_n
from footfall.operators.skew import split_hot_keys
from footfall.session import estimate_shuffle_partitions
from footfall.storage import broadcast_if_small

LAST_DAY = SlidingWindow(size=DAY, slide=HOUR)


def item_counts(events: DataFrame, window: SlidingWindow = LAST_HOUR) -> DataFrame:
    """Count views per item and window, omitting zero counts: ``window_end, item_id, cnt``."""
    spans = sliding.build_count_spans(
        filter_views(events, "item_id"), window, ["item_id"]
    )
    return sliding.explode_windows(
        sliding.sum_overlapping_spans(spans, window, ["item_id"]), window
    )


def hot_items(
    events: DataFrame, window: SlidingWindow = LAST_HOUR, n: int = TOP_N
) -> DataFrame:
    """Return the ``n`` most viewed items per window: ``window_end, item_id, cnt, row_num``."""
    return rank_items(filter_views(events), window, n)


def rank_items(
    df: DataFrame, window: SlidingWindow = LAST_HOUR, n: int = TOP_N
) -> DataFrame:
    """Rank items like :func:`hot_items`, counting all rows with an ``item_id`` by their ``ts``."""
    spans = sliding.build_count_spans(
        df.filter("item_id IS NOT NULL"), window, ["item_id"]
    )
    return rank_totals(
        sliding.sum_overlapping_spans(spans, window, ["item_id"]), window, n
    )


def rank_totals(totals: DataFrame, window: SlidingWindow, n: int) -> DataFrame:
    """Rank items per window by the ``cnt`` of their non-overlapping spans."""
    return sliding.top_n_per_window(totals, window, [F.desc("cnt"), "item_id"], n)


def rank_counts(counts: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` items per window from the output of :func:`item_counts`."""
    return top_n(counts, ["window_end"], [F.desc("cnt"), "item_id"], n)


def prune_item_counts(counts: DataFrame, n: int = TOP_N) -> DataFrame:
    """Prune rows that cannot reach the top ``n`` from a stored :func:`item_counts` table.

    Pruning needs no sort and reduces the rows a ranking must sort without changing its result.
    Each window's items are hashed into ``n`` buckets, and a row is dropped only if every bucket
    contains a row that outranks it.
    """
    bucket = F.pmod(F.xxhash64("item_id"), F.lit(n)).alias("lane")
    thresholds = (
        counts.groupBy("window_end", bucket)
        .agg(F.max("cnt").alias("cnt"), F.min("item_id").alias("item_id"))
        .groupBy("window_end")
        .agg(
            F.count("*").alias("lanes"),
            F.min("cnt").alias("least_cnt"),
            F.max("item_id").alias("last_item"),
        )
        .filter(F.col("lanes") == n)
        .drop("lanes")
    )
    # A single-view item ranks below every smaller id, so windows with many ties are pruned too.
    is_outranked = F.expr("cnt < least_cnt OR (cnt = 1 AND item_id > last_item)")
    return (
        counts.join(broadcast_if_small(thresholds), "window_end", "left")
        .filter(~is_outranked.eqNullSafe(True))
        .select(counts.columns)
    )


def build_ranking_reports(ranking: DataFrame) -> DataFrame:
    """Format a ranking as one text ``report`` per window."""
    entry = F.struct(F.col("row_num").alias("rank"), "item_id", "cnt")
    entries = F.sort_array(F.collect_list(entry))
    return ranking.groupBy("window_end").agg(
        format_ranking_report(entries).alias("report")
    )


def rank_categories(
    events: DataFrame, window: SlidingWindow = LAST_HOUR, n: int = TOP_N
) -> DataFrame:
    """Return the most viewed categories per window, with their share of its categorised views."""
    spans = sliding.build_count_spans(
        filter_views(events, "category_id"), window, ["category_id"]
    )
    totals = sliding.sum_overlapping_spans(spans, window, ["category_id"])
    ranking = sliding.top_n_per_window(
        totals, window, [F.desc("cnt"), "category_id"], n
    )
    site_totals = sliding.sum_by_window(spans, window, ["cnt"]).withColumnRenamed(
        "cnt", "all_views"
    )
    share = (F.col("cnt") / F.col("all_views")).alias("view_share")
    return ranking.join(site_totals, "window_end").select(
        "window_end", "category_id", "cnt", share, "row_num"
    )


def rank_items_per_category(
    events: DataFrame, window_size: int = HOUR, n: int = TOP_N
) -> DataFrame:
    """Return the most viewed items per category and tumbling window."""
    counts = (
        filter_views(events, "item_id", "category_id")
        .groupBy(window_end(window_size), "category_id", "item_id")
        .agg(F.count("*").alias("cnt"))
    )
    return top_n(counts, ["window_end", "category_id"], [F.desc("cnt"), "item_id"], n)


def rank_items_by_visitors(
    events: DataFrame, window: SlidingWindow = LAST_HOUR, n: int = TOP_N
) -> DataFrame:
    """Rank items by unique visitors per window, so page reloads cannot inflate the ranking.

    A first pass over the events detects hot keys: items too large for one task. Only those are
    also partitioned by user; the rest are aggregated after a single shuffle by item.
    """

    def compute_totals(views: DataFrame, num_partitions: int = 0) -> DataFrame:
        spans = sliding.build_visitor_spans(views, window, ["item_id"], num_partitions)
        return sliding.sum_overlapping_spans(
            spans, window, ["item_id"], ["uv", "pv"], num_partitions
        )

    hot_df, regular_df, regular_count = split_hot_keys(
        filter_views(events, "user_id", "item_id"), "item_id"
    )
    # A task's sorts buffer up to four rows per view: two span boundaries and two totals.
    num_partitions = estimate_shuffle_partitions(events.sparkSession, 4 * regular_count)
    totals = compute_totals(hot_df).unionByName(
        compute_totals(regular_df, num_partitions)
    )
    return sliding.top_n_per_window(totals, window, [F.desc("uv"), "item_id"], n)


def rank_items_by_behavior(
    events: DataFrame, window: SlidingWindow = LAST_DAY, n: int = 10
) -> DataFrame:
    """Rank the most viewed, carted, saved and purchased items separately for each window."""
    keys = ["behavior", "item_id"]
    actions = filter_usable_events(events, "item_id").filter(
        F.col("behavior").isin(*BEHAVIORS)
    )
    totals = sliding.sum_overlapping_spans(
        sliding.build_count_spans(actions, window, keys), window, keys
    )
    return sliding.top_n_per_window(
        totals, window, [F.desc("cnt"), "item_id"], n, ["behavior"]
    )
