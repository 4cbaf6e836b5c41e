"""Page views and exact visitor counts."""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.rows import explode_rows
from footfall.functions.text import format_traffic_record
from footfall.functions.time import (
    DAY,
    HOUR,
    LAST_HOUR,
    MILLIS,
    SlidingWindow,
    period_index,
    window_end,
)
from footfall.operators import sliding
from footfall.operators.events import VIEW, filter_views
from footfall.session import estimate_shuffle_partitions
from footfall.sources.tables import EVENT_FIELDS

METRIC_SCHEMA = "metric string, window_end bigint, cnt bigint"


def as_metric(counts: DataFrame, metric: str) -> DataFrame:
    """Label per-window counts with a metric name: ``metric, window_end, cnt``."""
    return counts.select(F.lit(metric).alias("metric"), "window_end", "cnt")


def page_views(events: DataFrame, window_size: int = HOUR) -> DataFrame:
    """Count page views per non-empty tumbling window."""
    counts = (
        filter_views(events)
        .groupBy(window_end(window_size))
        .agg(F.count("*").alias("cnt"))
    )
    return as_metric(counts, "pv")


def unique_visitors(events: DataFrame, window_size: int = HOUR) -> DataFrame:
    """Return the exact unique visitor count per non-empty tumbling window.

    Spark deduplicates by window and user first, so a high-traffic window is spread over all tasks.
    """
    views_by_window = filter_views(events, "user_id").groupBy(window_end(window_size))
    return as_metric(
        views_by_window.agg(F.count_distinct("user_id").alias("cnt")), "uv"
    )


def compute_traffic(events: DataFrame, window_size: int = HOUR) -> DataFrame:
    """Count page views and unique visitors per tumbling window: ``window_end, pv, uv``."""
    views_by_window = filter_views(events).groupBy(window_end(window_size))
    return views_by_window.agg(
        F.count("*").alias("pv"), F.count_distinct("user_id").alias("uv")
    )


def compute_page_view_partials(
    events: DataFrame, window_size: int = HOUR, num_buckets: int = 10
) -> DataFrame:
    """Count views per window as salted ``partials``, their ``running`` sums and the total.

    The salt bucket is a hash of ``log_id``, so hot users or items cannot skew the buckets and the
    assignment is deterministic across task retries.
    """
    bucket = F.pmod(F.xxhash64("log_id"), num_buckets).alias("bucket")
    partials = [
        F.count_if(F.col("bucket") == bucket_id) for bucket_id in range(num_buckets)
    ]
    return (
        filter_views(events)
        .select(window_end(window_size), bucket)
        .groupBy("window_end")
        .agg(
            F.array(*partials).alias("partials"),
            F.array(*accumulate(partials)).alias("running"),
            F.count("*").alias("cnt"),
        )
    )


def build_traffic_records(events: DataFrame, window_size: int = HOUR) -> DataFrame:
    """Format views and visitors per window as one-line records: ``metric, window_end, report``."""
    metric_rows = explode_rows(
        {"metric": "pv", "cnt": F.col("pv")}, {"metric": "uv", "cnt": F.col("uv")}
    )
    return (
        compute_traffic(events, window_size)
        .select("window_end", metric_rows)
        .filter("cnt > 0")
        .select("metric", "window_end", format_traffic_record().alias("report"))
    )


def compute_combined_traffic(
    feeds: Sequence[DataFrame], window_size: int = HOUR
) -> DataFrame:
    """Union overlapping feeds, deduplicate their events and apply :func:`compute_traffic`."""
    all_views = reduce(
        DataFrame.union, (filter_views(feed).select(*EVENT_FIELDS) for feed in feeds)
    )
    # The behavior column is constant, so exclude it from the shuffle.
    return compute_traffic(
        all_views.drop("behavior").distinct().withColumn("behavior", F.lit(VIEW)),
        window_size,
    )


def compute_sliding_traffic(
    events: DataFrame, window: SlidingWindow = LAST_HOUR
) -> DataFrame:
    """Count page views and exact unique visitors per sliding window: ``window_end, pv, uv``."""
    spans = sliding.build_visitor_spans(filter_views(events), window, keys=[])
    return sliding.sum_by_window(spans, window, ["pv", "uv"])


def compute_traffic_rollup(events: DataFrame) -> DataFrame:
    """Roll up exact views and visitors by hour, by day and overall, per category and site-wide.

    A user is counted only in their first active hour of each period. This makes visitor counts
    additive over hours at every grain, so no task has to hold a set of users in memory.
    """
    hour = F.col("hour")
    day = period_index(DAY // HOUR, "hour")

    def flag_first_visits(*keys: str) -> Column:
        previous_hour = F.lag("hour").over(
            Window.partitionBy("user_id", *keys).orderBy("hour")
        )
        is_first = F.isnull(previous_hour)
        return F.struct(
            (is_first | (previous_hour < hour)).alias("hour"),
            (is_first | (previous_hour < day * (DAY // HOUR))).alias("day"),
            is_first.alias("all"),
        )

    period_starts = {
        "hour": hour * (HOUR * MILLIS),
        "day": day * (DAY * MILLIS),
        "all": 0,
    }
    category = F.coalesce(F.col("category_id").cast("string"), F.lit("unknown"))
    uv_aggs, rollup_rows = [], []
    for scope, label in {"category": category, "site": "site"}.items():
        for grain, start in period_starts.items():
            name = f"{scope}_{grain}"
            uv_aggs.append(
                F.count(F.when(F.col(scope)[grain], F.col("user_id"))).alias(name)
            )
            rollup_rows.append(
                dict(grain=grain, period_start=start, category=label, uv=F.col(name))
            )
    views = filter_views(events)
    return (
        views.groupBy(period_index(HOUR).alias("hour"), "category_id", "user_id")
        .count()
        .repartition(
            estimate_shuffle_partitions(events.sparkSession, views.count()), "user_id"
        )
        .withColumns(
            {"category": flag_first_visits("category_id"), "site": flag_first_visits()}
        )
        .groupBy("hour", "category_id")
        .agg(F.sum("count").alias("pv"), *uv_aggs)
        .select("pv", explode_rows(*rollup_rows))
        .groupBy("grain", "period_start", "category")
        .agg(F.sum("pv").alias("pv"), F.sum("uv").alias("uv"))
    )


def detect_traffic_anomalies(events: DataFrame, factor: float = 2) -> DataFrame:
    """Find hours whose views differ by ``factor`` from that hour's median over the past seven days.

    Empty hours count as zero, so an outage is reported as a drop. Hours that end after the latest
    arrival are incomplete and are excluded.
    """
    lookback_days = 7
    pv = F.col("pv")
    baseline = F.col("baseline")
    days_later = F.col("days_later")
    past_week_counts = F.sort_array(
        F.collect_list(F.when(days_later > 0, F.col("cnt"))), asc=False
    )
    latest_arrival = events.select(F.unix_millis(F.max("received_at"))).scalar()
    anomaly_type = F.when(pv >= baseline * factor, "spike").when(
        pv * factor <= baseline, "drop"
    )
    return (
        page_views(events)
        .withColumn("days_later", F.explode(F.sequence(F.lit(0), F.lit(lookback_days))))
        .groupBy(
            (F.col("window_end") + days_later * (DAY * MILLIS)).alias("window_end")
        )
        .agg(
            F.sum(F.when(days_later == 0, F.col("cnt")).otherwise(0)).alias("pv"),
            F.get(past_week_counts, lookback_days // 2).alias("baseline"),
        )
        .withColumn("kind", anomaly_type)
        .filter(F.col("kind").isNotNull() & (F.col("window_end") <= latest_arrival))
    )
