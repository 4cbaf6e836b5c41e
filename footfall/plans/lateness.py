"""Impact of dropped late events on streaming results."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import lateness
from footfall.plans import sql
from footfall.plans.inputs import read_event_log

# Page views with the job's watermark (epoch milliseconds) at the time each one arrived.
_CLOCKED_VIEWS = f"""(
    WITH clocks AS (
        SELECT received_at,
               1000 * max(max(ts)) OVER (
                   ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
        FROM behavior_log WHERE {sql.USABLE_TS} GROUP BY received_at)
    SELECT user_id, item_id, ts, coalesce(clock, -1) AS clock
    FROM {sql.VIEWS} JOIN clocks USING (received_at))"""


def traffic_late_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a streaming job's hourly page views, unique visitors and dropped late views."""
    return lateness.simulate_streaming_traffic(read_event_log(spark, data_dir))


TRAFFIC_LATE_DROPPED_SQL = f"""
    SELECT window_end, count(*) FILTER (clock < window_end) AS pv,
           count(DISTINCT user_id) FILTER (clock < window_end) AS uv,
           count(*) FILTER (clock >= window_end) AS late_views
    FROM (SELECT *, {sql.HOUR_END} AS window_end FROM {_CLOCKED_VIEWS}) GROUP BY ALL"""


def hot_items_late_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a streaming hot item ranking, counting late views only in open windows."""
    return lateness.simulate_streaming_hot_items(read_event_log(spark, data_dir))


HOT_ITEMS_LATE_DROPPED_SQL = f"""
    WITH counted AS (
        FROM (SELECT *, {sql.SLIDING_END} AS window_end FROM {_CLOCKED_VIEWS})
        WHERE clock < window_end)
    SELECT * FROM {sql.build_top_items_sql("counted")}"""


def lateness_allowance_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare page views dropped from hourly windows across six allowed lateness settings."""
    return lateness.compare_allowed_lateness(read_event_log(spark, data_dir))


LATENESS_ALLOWANCE_TRADEOFF_SQL = f"""
    WITH views AS (SELECT *, {sql.HOUR_END} AS window_end FROM {_CLOCKED_VIEWS})
    SELECT allowance_seconds, count(window_end) AS late_views,
           count(DISTINCT window_end) AS hours_affected,
           late_views / (SELECT nullif(count(*), 0) FROM views) AS late_share
    FROM (SELECT unnest([0, 10, 60, 600, 3600, 86400])::BIGINT AS allowance_seconds)
    LEFT JOIN views ON clock - window_end >= allowance_seconds * 1000
    GROUP BY allowance_seconds"""
