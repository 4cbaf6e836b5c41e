"""Simulate how a streaming job drops late events, using the stored arrival times.

When an event arrives, the watermark is the maximum event time among strictly earlier arrivals.
Computing it per row would require a global sort. However, the watermark reaches a deadline exactly
when the first event with an event time at or after that deadline arrives, so a small lookup table
of those arrival times is enough to classify every row.
"""

from collections.abc import Sequence
from math import gcd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.rows import explode_rows
from footfall.functions.time import (
    DAY,
    HOUR,
    LAST_HOUR,
    MILLIS,
    MINUTE,
    SlidingWindow,
    period_index,
    window_end,
)
from footfall.operators.events import filter_usable_events, filter_views
from footfall.operators.hot_items import rank_totals
from footfall.operators.ordered import accumulate_over_time
from footfall.operators.ranking import TOP_N
from footfall.operators.sliding import sum_overlapping_spans
from footfall.storage import broadcast_if_small, materialize

ALLOWED_LATENESS_OPTIONS = (0, 10, MINUTE, 10 * MINUTE, HOUR, DAY)


def count_missed_deadlines(
    events: DataFrame, window_size: int, offsets: Sequence[int]
) -> DataFrame:
    """Return views with their tumbling ``window_end`` and the number of deadlines ``missed``.

    Each entry in ``offsets`` defines one deadline, in seconds after the end of the view's window.
    """
    granularity = gcd(window_size, *offsets)
    first_arrivals = materialize(
        filter_usable_events(events)
        .groupBy((period_index(granularity) * (granularity * MILLIS)).alias("time"))
        .agg(F.min("received_at").alias("passed_at"))
    )
    deadlines = (
        first_arrivals.select(window_end(window_size, F.col("time") / MILLIS))
        .distinct()
        .withColumn("wait", F.explode(F.lit(list(offsets)).cast("array<bigint>")))
        .withColumn("time", F.col("window_end") + F.col("wait") * MILLIS)
    )
    timeline = first_arrivals.unionByName(deadlines, allowMissingColumns=True)
    expiry_aggs = [
        F.min(F.when(F.col("wait") == offset, F.col("passed_at"))) for offset in offsets
    ]
    expiry_times = (
        accumulate_over_time(timeline, "time", "passed_at", F.min, backwards=True)
        .filter("wait IS NOT NULL")
        .groupBy("window_end")
        .agg(F.array(*expiry_aggs).alias("passed_at"))
    )
    missed_sql = " + ".join(
        f"if(passed_at[{i}] < received_at, 1L, 0L)" for i in range(len(offsets))
    )
    return (
        filter_views(events)
        .select("*", window_end(window_size))
        .join(broadcast_if_small(expiry_times), "window_end", "left")
        .withColumn("missed", F.expr(missed_sql))
        .drop("passed_at")
    )


def simulate_streaming_traffic(
    events: DataFrame, window_size: int = HOUR, allowed_lateness: int = 0
) -> DataFrame:
    """Count on-time views and visitors per window, plus the views dropped after it closed."""
    is_on_time = F.col("missed") == 0
    return (
        count_missed_deadlines(events, window_size, [allowed_lateness])
        .groupBy("window_end")
        .agg(
            F.count_if(is_on_time).alias("pv"),
            F.count_distinct(F.when(is_on_time, F.col("user_id"))).alias("uv"),
            F.count_if(~is_on_time).alias("late_views"),
        )
    )


def simulate_streaming_hot_items(
    events: DataFrame, window: SlidingWindow = LAST_HOUR, n: int = TOP_N
) -> DataFrame:
    """Rank items as a streaming job would, counting late views only in windows still open."""
    return rank_totals(
        sum_overlapping_spans(
            build_open_window_spans(events, window), window, ["item_id"]
        ),
        window,
        n,
    )


def build_open_window_spans(
    events: DataFrame, window: SlidingWindow, allowed_lateness: int = 0
) -> DataFrame:
    """Build per-item count spans covering the windows that were open when each view arrived."""
    if window.size % window.slide:
        raise ValueError("the window size must be a multiple of the slide")
    offsets = range(allowed_lateness, allowed_lateness + window.size, window.slide)
    views_with_lateness = count_missed_deadlines(events, window.slide, offsets)
    first_open_end = (F.col("window_end") + F.col("missed") * window.step).alias(
        "first_end"
    )
    return (
        views_with_lateness.filter("item_id IS NOT NULL")
        .groupBy("item_id", first_open_end, window.last_end())
        .agg(F.count("*").alias("cnt"))
        .filter("first_end <= last_end")
    )


def compare_allowed_lateness(
    events: DataFrame,
    window_size: int = HOUR,
    allowances: Sequence[int] = ALLOWED_LATENESS_OPTIONS,
) -> DataFrame:
    """Count the dropped views and affected windows for each allowed lateness setting."""
    allowances = sorted(set(allowances))
    window_counts = (
        count_missed_deadlines(events, window_size, allowances)
        .groupBy("window_end")
        .agg(
            F.count("*").alias("pv"),
            *(
                F.count_if(F.col("missed") > index).alias(f"late_{allowance}")
                for index, allowance in enumerate(allowances)
            ),
        )
    )
    summary_rows = [
        {
            "allowance_seconds": F.lit(allowance).cast("bigint"),
            "late_views": F.coalesce(F.sum(f"late_{allowance}"), F.lit(0)),
            "hours_affected": F.count_if(F.col(f"late_{allowance}") > 0),
            "late_share": F.sum(f"late_{allowance}") / F.sum("pv"),
        }
        for allowance in allowances
    ]
    return window_counts.select(explode_rows(*summary_rows))
