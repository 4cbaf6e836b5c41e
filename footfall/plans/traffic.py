"""Query plans for page views and combined page-view and visitor metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.jobs import exports
from footfall.operators import traffic as batch
from footfall.operators.lines import parse_valid_events
from footfall.plans import sql
from footfall.plans.inputs import read_event_log, create_stream_job
from footfall.sources.tables import read_table
from footfall.sources.topics import DEFAULT_TOPIC
from footfall.storage import new_shared_folder
from footfall.streaming import traffic as streams


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views per hour."""
    return batch.page_views(read_event_log(spark, data_dir))


PAGE_VIEWS_SQL = f"SELECT 'pv' AS metric, window_end, pv AS cnt FROM {sql.build_hourly_traffic_sql(sql.VIEWS)}"


def page_views_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly page views as ten balanced partial counts, with running sums and the total."""
    return batch.compute_page_view_partials(read_event_log(spark, data_dir))


def page_views_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw log and emit one final page-view count per hour."""
    return streams.page_views(create_stream_job(spark, data_dir, "log_lines"))


PAGE_VIEWS_STREAM_SQL = f"""
    SELECT 'pv' AS metric, window_end, pv AS cnt FROM {sql.build_hourly_traffic_sql(sql.LINE_VIEWS)}"""


def traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export hourly page-view and visitor counts as single-line text records."""
    return exports.export_traffic(
        read_event_log(spark, data_dir), new_shared_folder(spark, "report")
    )


TRAFFIC_REPORT_SQL = f"""
    SELECT metric, window_end,
           printf('PageViewCount{{url=''%s'', windowEnd=%d, count=%d}}', metric, window_end, cnt)
               AS report
    FROM {sql.build_hourly_traffic_sql(sql.VIEWS)} UNPIVOT (cnt FOR metric IN (pv, uv)) WHERE cnt > 0"""


def traffic_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly page views and visitors, deduplicating events across all four feeds."""
    messages = read_table(spark, data_dir, "topic_messages").filter(
        F.col("topic") == DEFAULT_TOPIC
    )
    return batch.compute_combined_traffic(
        [
            read_event_log(spark, data_dir),
            read_table(spark, data_dir, "behavior_backfill"),
            parse_valid_events(read_table(spark, data_dir, "log_lines")),
            parse_valid_events(messages, "msg_value"),
        ]
    )


TRAFFIC_ALL_FEEDS_SQL = f"""
    WITH feeds AS (
        SELECT {sql.FIELDS} FROM {sql.VIEWS}
        UNION SELECT {sql.FIELDS} FROM behavior_backfill WHERE {sql.IS_VIEW}
        UNION SELECT {sql.FIELDS} FROM {sql.LINE_VIEWS}
        UNION SELECT {sql.FIELDS} FROM {sql.MESSAGE_VIEWS})
    SELECT * FROM {sql.build_hourly_traffic_sql("feeds")}"""


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up exact views and visitors by hour, day and all time, per category and site-wide."""
    return batch.compute_traffic_rollup(read_event_log(spark, data_dir))


TRAFFIC_ROLLUP_SQL = f"""
    WITH by_period AS (
        SELECT *, unnest(['hour', 'day', 'all']) AS grain,
               unnest([ts // 3600 * 3600000, ts // 86400 * 86400000, 0]) AS period_start
        FROM {sql.VIEWS})
    SELECT grain, period_start, category, count(*) AS pv, count(DISTINCT user_id) AS uv
    FROM (SELECT *, unnest([coalesce(category_id::VARCHAR, 'unknown'), 'site']) AS category
          FROM by_period)
    GROUP BY ALL"""


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly page-view spikes, drops and outages against the past week's baseline."""
    return batch.detect_traffic_anomalies(read_event_log(spark, data_dir))


TRAFFIC_ANOMALIES_SQL = f"""
    WITH hours AS {sql.build_hourly_traffic_sql(sql.VIEWS)},
    candidates AS (
        SELECT DISTINCT window_end + unnest(range(1, 8)) * 86400000 AS window_end FROM hours
    ), baselines AS (
        SELECT c.window_end, median(coalesce(pv, 0))::BIGINT AS baseline
        FROM (SELECT *, window_end - unnest(range(1, 8)) * 86400000 AS earlier FROM candidates) c
        LEFT JOIN hours ON hours.window_end = earlier GROUP BY ALL
    ), compared AS (
        SELECT window_end, coalesce(pv, 0) AS pv, baseline
        FROM baselines LEFT JOIN hours USING (window_end))
    SELECT *, CASE WHEN pv >= 2 * baseline THEN 'spike'
                   WHEN 2 * pv <= baseline THEN 'drop' END AS kind
    FROM compared
    WHERE baseline > 0 AND kind IS NOT NULL
      AND window_end * 1000 <= (SELECT max(epoch_us(received_at)) FROM behavior_log)"""


def traffic_running_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events and emit each hour's running view and visitor counts every five minutes."""
    return streams.running_traffic(create_stream_job(spark, data_dir, "behavior_log"))


TRAFFIC_RUNNING_STREAM_SQL = f"""
    WITH slotted AS (
        SELECT user_id, {sql.HOUR_END} AS window_end, (ts // 300 + 1) * 300000 AS slot_end
        FROM {sql.VIEWS})
    SELECT s.window_end, s.slot_end, count(*) AS pv, count(DISTINCT user_id) AS uv
    FROM (SELECT DISTINCT window_end, slot_end FROM slotted) s
    JOIN slotted v ON v.window_end = s.window_end AND v.slot_end <= s.slot_end
    GROUP BY ALL"""


def hourly_dashboard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events into an hourly table of page views, visitors and the most viewed item."""
    return streams.dashboard(create_stream_job(spark, data_dir, "behavior_log"))


HOURLY_DASHBOARD_STREAM_SQL = f"""
    WITH by_hour AS (SELECT item_id, {sql.HOUR_END} AS window_end FROM {sql.VIEWS})
    SELECT window_end, pv, uv, pv / nullif(uv, 0) AS views_per_visitor,
           item_id AS top_item_id, cnt AS top_item_views
    FROM {sql.build_hourly_traffic_sql(sql.VIEWS)}
    LEFT JOIN (FROM {sql.build_top_items_sql("by_hour")} WHERE row_num = 1) USING (window_end)"""
