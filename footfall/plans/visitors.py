"""Query plans for exact and bitmap-based unique visitor counts."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import summaries
from footfall.operators import audience, bitmaps, traffic
from footfall.plans import sql
from footfall.plans.inputs import read_event_log, create_stream_job
from footfall.sources.tables import get_table_path
from footfall.storage import new_shared_folder
from footfall.streaming import bitmaps as bitmap_streams
from footfall.streaming import traffic as traffic_streams

_BITS = f"""(
    SELECT *, {sql.HOUR_END} AS window_end, {sql.VISITOR_BIT_OFFSET} AS bit_offset
    FROM {sql.USER_VIEWS})"""
_VISIT_DAYS = (
    f"(SELECT DISTINCT user_id, {sql.EVENT_DATE} AS visit_date FROM {sql.USER_VIEWS})"
)


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact number of unique visitors per hour."""
    return traffic.unique_visitors(read_event_log(spark, data_dir))


UNIQUE_VISITORS_SQL = f"""
    SELECT 'uv' AS metric, window_end, uv AS cnt FROM {sql.build_hourly_traffic_sql(sql.USER_VIEWS)}"""


def unique_visitors_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw log and emit one final, exact unique visitor count per hour."""
    return traffic_streams.unique_visitors(
        create_stream_job(spark, data_dir, "log_lines")
    )


UNIQUE_VISITORS_STREAM_SQL = f"""
    SELECT 'uv' AS metric, window_end, uv AS cnt FROM {sql.build_hourly_traffic_sql(sql.LINE_VIEWS)}"""


def unique_visitors_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact view and visitor counts over one-hour windows sliding every five minutes."""
    return traffic.compute_sliding_traffic(read_event_log(spark, data_dir))


UNIQUE_VISITORS_SLIDING_SQL = f"""
    SELECT window_end, count(*) AS pv, count(DISTINCT user_id) AS uv
    FROM (SELECT user_id, {sql.SLIDING_END} AS window_end FROM {sql.VIEWS}) GROUP BY ALL"""


def new_visitors_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events and emit hourly counts of new, returning and cumulative unique visitors."""
    return traffic_streams.new_visitors(
        create_stream_job(spark, data_dir, "behavior_log")
    )


NEW_VISITORS_STREAM_SQL = f"""
    WITH visits AS (SELECT DISTINCT user_id, {sql.HOUR_END} AS window_end FROM {sql.USER_VIEWS})
    SELECT window_end, count(*) FILTER (is_first) AS new_visitors,
           count(*) FILTER (NOT is_first) AS returning_visitors,
           (sum(new_visitors) OVER (ORDER BY window_end))::BIGINT AS total_visitors
    FROM (SELECT *, window_end = min(window_end) OVER (PARTITION BY user_id) AS is_first
          FROM visits)
    GROUP BY window_end"""


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, rolling weekly and rolling monthly active users (DAU, WAU, MAU)."""
    return audience.count_rolling_visitors(read_event_log(spark, data_dir))


ACTIVE_USERS_ROLLING_SQL = f"""
    WITH visits AS {_VISIT_DAYS}
    SELECT event_date, count(*) FILTER (visit_date = event_date) AS daily_uv,
           count(DISTINCT user_id) FILTER (visit_date > event_date - 7) AS weekly_uv,
           count(DISTINCT user_id) AS monthly_uv, daily_uv / monthly_uv AS stickiness
    FROM (SELECT DISTINCT visit_date AS event_date FROM visits)
    JOIN visits ON visit_date BETWEEN event_date - 29 AND event_date
    GROUP BY event_date"""


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-N retention for each daily cohort of new visitors."""
    return audience.compute_retention_cohorts(read_event_log(spark, data_dir))


RETENTION_COHORTS_SQL = f"""
    WITH visits AS {_VISIT_DAYS}, members AS (
        SELECT user_id, min(visit_date) AS cohort_date,
               count(*) OVER (PARTITION BY cohort_date) AS cohort_size
        FROM visits GROUP BY user_id)
    SELECT cohort_date, visit_date - cohort_date AS day_offset, count(*) AS visitors, cohort_size,
           visitors / cohort_size AS retention
    FROM visits JOIN members USING (user_id) GROUP BY cohort_date, day_offset, cohort_size"""


def uv_bitmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly unique visitors by counting the set bits in the visitor bitmap."""
    return bitmaps.count_bitmap_visitors(read_event_log(spark, data_dir))


UV_BITMAP_SQL = f"""
    SELECT 'uv' AS metric, window_end, count(DISTINCT bit_offset) AS cnt
    FROM {_BITS} GROUP BY window_end"""


def uv_bitmap_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's bit offset and the number of visitors that share it."""
    return bitmaps.compute_bit_offsets(read_event_log(spark, data_dir))


UV_BITMAP_OFFSETS_SQL = f"""
    SELECT *, count(*) OVER (PARTITION BY bit_offset) AS users_on_bit
    FROM (SELECT DISTINCT user_id, bit_offset FROM {_BITS})"""


def uv_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hour's running bitmap count, with the view that caused each increment."""
    return bitmaps.count_running_visitors(read_event_log(spark, data_dir))


UV_RUNNING_SQL = f"""
    WITH firsts AS (
        SELECT DISTINCT ON (window_end, bit_offset) * FROM {_BITS} ORDER BY received_at, log_id)
    SELECT window_end,
           row_number() OVER (PARTITION BY window_end ORDER BY received_at, log_id) AS cnt,
           log_id, user_id
    FROM firsts"""


def uv_bitmap_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly visitor estimates for six bitmap sizes against the exact count."""
    return bitmaps.compare_bitmap_sizes(read_event_log(spark, data_dir))


UV_BITMAP_SIZING_SQL = f"""
    SELECT window_end, size_log2, count(DISTINCT user_id) AS exact_uv,
           count(DISTINCT bit_offset % (1 << size_log2)) AS bitmap_uv,
           (exact_uv - bitmap_uv) / exact_uv AS lost_share
    FROM (SELECT *, unnest([8, 12, 16, 20, 24, 29]) AS size_log2 FROM {_BITS})
    GROUP BY window_end, size_log2"""


def uv_bitmap_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored hourly bitmaps into daily visitors and day-over-day returning visitors."""
    output_dir = new_shared_folder(spark, "bitmaps")
    return summaries.roll_up_bitmaps(read_event_log(spark, data_dir), output_dir)


UV_BITMAP_DAILY_SQL = f"""
    WITH days AS (SELECT DISTINCT {sql.EVENT_DATE} AS event_date, bit_offset FROM {_BITS})
    SELECT d.event_date, count(*) AS cnt, count(p.bit_offset) AS returning_cnt
    FROM days d LEFT JOIN days p ON p.bit_offset = d.bit_offset AND p.event_date = d.event_date - 1
    GROUP BY ALL"""


def uv_bitmap_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw log and emit a running hourly bitmap count, one row per newly set bit."""
    return bitmap_streams.running_visitors(
        create_stream_job(spark, data_dir, "log_lines")
    )


UV_BITMAP_STREAM_SQL = f"""
    SELECT 'uv' AS metric, window_end, row_number() OVER (PARTITION BY window_end) AS cnt
    FROM (SELECT DISTINCT {sql.HOUR_END} AS window_end, {sql.VISITOR_BIT_OFFSET} FROM {sql.LINE_VIEWS})"""


def uv_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streaming hourly bitmap counts into a copy of the stored visitor count table."""
    job = create_stream_job(spark, data_dir, "behavior_log")
    return bitmap_streams.latest_visitors(
        job, initial=get_table_path(data_dir, "uv_store")
    )


UV_LATEST_SQL = f"""
    SELECT window_end, coalesce(fresh.cnt, uv_store.cnt) AS cnt,
           CASE WHEN fresh.window_end IS NULL THEN 'kept'
                WHEN uv_store.window_end IS NULL THEN 'inserted' ELSE 'replaced' END AS outcome
    FROM uv_store FULL JOIN ({UV_BITMAP_SQL}) fresh USING (window_end)"""
