"""Sliding-window aggregation without copying every event into each of its windows.

A *span* is a row whose values apply to all windows ending from ``first_end`` to ``last_end``.
Events with the same key and windows are pre-aggregated into one span before any shuffle, so even
the hottest key has at most one span per pane. Spans are exploded into individual windows only in
the final step.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.rows import explode_rows
from footfall.functions.time import SlidingWindow, period_index
from footfall.operators.ranking import top_n
from footfall.session import get_shuffle_partitions

SPAN_COLUMNS = ("first_end", "last_end")


def build_count_spans(
    events: DataFrame, window: SlidingWindow, keys: Sequence[str]
) -> DataFrame:
    """Aggregate events into spans, with the event count per key in ``cnt``."""
    return events.groupBy(*keys, window.first_end(), window.last_end()).agg(
        F.count("*").alias("cnt")
    )


def build_visitor_spans(
    events: DataFrame,
    window: SlidingWindow,
    keys: Sequence[str],
    num_partitions: int = 0,
) -> DataFrame:
    """Build spans that sum to the events (``pv``) and distinct users (``uv``) per key and window.

    A user's pane counts as a visit only in windows not covered by their previous pane, which makes
    the distinct count additive.

    By default, events are pre-aggregated, which takes three shuffles and handles keys of any size.
    If each key's events fit in one task, pass ``num_partitions`` to shuffle only once, by key.
    :func:`sum_overlapping_spans` reuses that partitioning when given the same partition count.
    """
    first_end = F.col("first_end")
    first_new = F.col("first_new")
    users = F.col("users")
    previous_end = F.lag("last_end").over(
        Window.partitionBy(*keys, "user_id").orderBy(*SPAN_COLUMNS)
    )
    first_uncovered_end = F.when(previous_end >= first_end, previous_end + window.step)
    if num_partitions:
        # Truncating ts to the pane start keeps the event in the same windows and compresses better.
        pane_start = (period_index(window.pane) * window.pane).alias("ts")
        visits = (
            events.select(*keys, "user_id", pane_start)
            .repartition(num_partitions, *keys)
            .select(*keys, "user_id", window.first_end(), window.last_end())
            .withColumn("first_new", first_uncovered_end)
            .withColumns(
                {"views": F.lit(1), "users": F.isnotnull("user_id").cast("int")}
            )
        )
    else:
        visits = (
            build_count_spans(events, window, [*keys, "user_id"])
            .withColumn("first_new", first_uncovered_end)
            .groupBy(*keys, *SPAN_COLUMNS, "first_new")
            .agg(F.sum("cnt").alias("views"), F.count("user_id").alias("users"))
        )
    full_span_uv = F.when(first_new.isNull(), users).otherwise(0)
    spans = explode_rows(
        {"first_end": first_end, "pv": F.col("views"), "uv": full_span_uv},
        {"first_end": first_new, "pv": 0, "uv": users},
    )
    return visits.select(*keys, "last_end", spans).filter("first_end <= last_end")


def sum_overlapping_spans(
    spans: DataFrame,
    window: SlidingWindow,
    keys: Sequence[str],
    value_cols: Sequence[str] = ("cnt",),
    num_partitions: int = 0,
) -> DataFrame:
    """Sum each key's overlapping spans into non-overlapping spans of window totals.

    Totals change only at span boundaries, so a running sum over the boundaries (a sweep line)
    avoids generating one row per window. Spans where the first value column is zero are dropped.
    Rows are repartitioned by key into ``num_partitions``, which defaults to the session's shuffle
    partition count.
    """
    start_deltas = {"edge": F.col("first_end")} | {
        name: F.col(name) for name in value_cols
    }
    end_deltas = {"edge": F.col("last_end") + window.step} | {
        name: -F.col(name) for name in value_cols
    }
    key_window = Window.partitionBy(*keys).orderBy("edge")
    cumulative_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        spans.repartition(
            num_partitions or get_shuffle_partitions(spans.sparkSession), *keys
        )
        .select(*keys, explode_rows(start_deltas, end_deltas))
        .select(
            *keys,
            F.col("edge").alias("first_end"),
            (F.lead("edge").over(key_window) - window.step).alias("last_end"),
            *(F.sum(name).over(cumulative_window).alias(name) for name in value_cols),
        )
        .filter(f"first_end <= last_end AND {value_cols[0]} > 0")
    )


def explode_windows(spans: DataFrame, window: SlidingWindow) -> DataFrame:
    """Explode each span into one row per ``window_end``."""
    window_ends = F.explode(F.sequence(*SPAN_COLUMNS, F.lit(window.step))).alias(
        "window_end"
    )
    return spans.select(
        window_ends, *(name for name in spans.columns if name not in SPAN_COLUMNS)
    )


def sum_by_window(
    spans: DataFrame, window: SlidingWindow, value_cols: Sequence[str]
) -> DataFrame:
    """Sum ``value_cols`` per window across all keys."""
    sums = [F.sum(name).alias(name) for name in value_cols]
    return (
        explode_windows(spans.groupBy(*SPAN_COLUMNS).agg(*sums), window)
        .groupBy("window_end")
        .agg(*sums)
    )


def top_n_per_window(
    totals: DataFrame,
    window: SlidingWindow,
    order_by: Sequence[Column | str],
    n: int,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``n`` rows per window and group from :func:`sum_overlapping_spans` output.

    A row outranked by ``n`` others with the same span cannot reach the top ``n`` in any of its
    windows. This long tail is pruned before the spans are exploded, and the result remains exact.
    """
    candidates = top_n(totals, [*SPAN_COLUMNS, *group_by], order_by, n).drop("row_num")
    return top_n(
        explode_windows(candidates, window), ["window_end", *group_by], order_by, n
    )
