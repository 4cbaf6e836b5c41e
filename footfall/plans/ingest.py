"""Event ingestion, export and data quality audits."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import exports
from footfall.operators import audits, events
from footfall.plans import sql
from footfall.plans.inputs import read_event_log, create_stream_job
from footfall.sources.tables import read_table
from footfall.storage import new_shared_folder
from footfall.streaming import ingest


def ingest_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid raw log lines into a typed event table."""
    return ingest.load_log(create_stream_job(spark, data_dir, "log_lines"))


INGEST_LOG_SQL = f"""
    SELECT {sql.FIELDS},
           CASE WHEN {sql.USABLE_TS} THEN make_timestamp(ts * 1000000) END AS event_time
    FROM {sql.PARSED_LINES} WHERE reason IS NULL"""


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid raw log lines with their source location and first validation error."""
    return ingest.quarantine(create_stream_job(spark, data_dir, "log_lines"))


INGEST_REJECTS_SQL = f"""
    SELECT file_name, line_no, line_text, reason FROM {sql.PARSED_LINES} WHERE reason IS NOT NULL"""


def ingest_strict_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only log files with no invalid lines and report each file's load status."""
    return ingest.load_clean_files(create_stream_job(spark, data_dir, "log_lines"))


INGEST_STRICT_FILES_SQL = f"""
    SELECT file_name, count(*) AS line_count, count(reason) AS bad_lines,
           min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line_no,
           if(bad_lines = 0, 'loaded', 'failed') AS status,
           if(bad_lines = 0, line_count, 0) AS loaded_rows
    FROM {sql.PARSED_LINES} GROUP BY file_name"""


def ingest_fail_fast_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each log file up to its first malformed line and report the validation error."""
    return ingest.load_until_invalid(create_stream_job(spark, data_dir, "log_lines"))


INGEST_FAIL_FAST_STREAM_SQL = f"""
    WITH reached AS (
        FROM {sql.PARSED_LINES}
        QUALIFY count(reason) OVER (PARTITION BY file_name ORDER BY line_no
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0)
    SELECT file_name, line_no, {sql.FIELDS}, reason FROM reached WHERE reason IS NULL
    UNION ALL BY NAME
    SELECT file_name, line_no, reason FROM reached WHERE reason IS NOT NULL"""


def filter_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the log ID, user ID, item ID and event time of each page view."""
    return events.select_view_columns(read_event_log(spark, data_dir))


FILTER_VIEWS_SQL = f"""
    SELECT log_id, user_id, item_id, make_timestamp(ts * 1000000) AS event_time FROM {sql.VIEWS}"""


def dedupe_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events into a table, deduplicating client retries."""
    return ingest.dedupe_events(create_stream_job(spark, data_dir, "behavior_log"))


DEDUPE_EVENTS_STREAM_SQL = (
    f"SELECT DISTINCT {sql.FIELDS} FROM behavior_log WHERE {sql.USABLE_TS}"
)


def export_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export stored events as log files for replay."""
    exported = exports.export_lines(
        read_event_log(spark, data_dir), new_shared_folder(spark, "export")
    )
    return exported.select("log_id", "line_text")


EXPORT_LOG_LINES_SQL = r"""
    SELECT log_id, user_id || ',' || item_id || ',' || category_id || ',' || behavior || ',' || ts
               AS line_text
    FROM behavior_log WHERE line_text IS NOT NULL AND NOT regexp_matches(behavior, '[,\r\n]')"""


def publish_log_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each raw log line as a null-key message to a table that simulates the topic."""
    return ingest.publish_log(create_stream_job(spark, data_dir, "log_lines"))


PUBLISH_LOG_TO_TOPIC_SQL = """
    SELECT 'hotitems' AS topic, NULL::VARCHAR AS key, line_text AS value FROM log_lines"""


def ingest_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic into a typed event table, one row per valid message."""
    return ingest.consume_topic(create_stream_job(spark, data_dir, "topic_messages"))


INGEST_TOPIC_STREAM_SQL = f"""
    SELECT partition_no, msg_offset, {sql.FIELDS} FROM {sql.PARSED_MESSAGES} WHERE reason IS NULL"""


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each topic partition for missing and redelivered offsets."""
    return audits.audit_offsets(read_table(spark, data_dir, "topic_messages"))


TOPIC_OFFSET_AUDIT_SQL = """
    SELECT topic, partition_no, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
           count(*) AS messages, sum(copies - 1)::BIGINT AS redelivered,
           coalesce(sum(gap), 0)::BIGINT AS missing_offsets, coalesce(max(gap), 0) AS longest_gap
    FROM (
        SELECT topic, partition_no, msg_offset, count(*) AS copies,
               msg_offset - lag(msg_offset) OVER same_partition - 1 AS gap
        FROM topic_messages GROUP BY topic, partition_no, msg_offset
        WINDOW same_partition AS (PARTITION BY topic, partition_no ORDER BY msg_offset))
    GROUP BY ALL"""


def publish_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each log file against the topic, counting missing and over-published lines."""
    return audits.reconcile(
        read_table(spark, data_dir, "log_lines"),
        read_table(spark, data_dir, "topic_messages"),
    )


PUBLISH_RECONCILIATION_SQL = f"""
    SELECT file_name, count(*) AS line_count, count(*) FILTER (sent IS NULL) AS missing_lines,
           min(line_no) FILTER (sent IS NULL) AS first_missing_line_no,
           count(*) FILTER (sent > logged) AS oversent_lines
    FROM (SELECT *, count(*) OVER (PARTITION BY line_text) AS logged FROM log_lines)
    LEFT JOIN (SELECT msg_value, count(*) AS sent FROM {sql.DEDUPLICATED_MESSAGES} GROUP BY ALL)
        ON line_text = msg_value
    GROUP BY ALL"""


def log_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null fields, invalid values and duplicate events per arrival date."""
    return audits.profile_data_quality(read_event_log(spark, data_dir))


LOG_QUALITY_PROFILE_SQL = f"""
    SELECT make_timestamp(epoch_us(received_at))::DATE AS received_date, count(*) AS row_count,
           count(*) FILTER (user_id IS NULL) AS null_user,
           count(*) FILTER (item_id IS NULL) AS null_item,
           count(*) FILTER (category_id IS NULL) AS null_category,
           count(*) FILTER (({sql.USABLE_TS}) IS NOT TRUE) AS bad_ts,
           count(*) FILTER ((behavior IN ('pv', 'cart', 'fav', 'buy')) IS NOT TRUE) AS odd_behavior,
           count(*) FILTER (copy_no > 1) AS repeats
    FROM (
        SELECT *, row_number() OVER (PARTITION BY {sql.FIELDS} ORDER BY received_at, log_id)
                      AS copy_no
        FROM behavior_log)
    GROUP BY ALL"""


def feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event arrival gaps of at least ten minutes to identify periods to backfill."""
    return audits.find_arrival_gaps(read_event_log(spark, data_dir))


FEED_SILENCES_SQL = """
    SELECT make_timestamp(previous) AS silent_from, make_timestamp(arrival) AS silent_until,
           (arrival - previous) // 1000000 AS seconds
    FROM (SELECT epoch_us(received_at) AS arrival, lag(arrival) OVER (ORDER BY arrival) AS previous
          FROM behavior_log)
    WHERE seconds >= 600"""


def item_category_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when items changed category, to explain sudden shifts in category metrics."""
    return audits.find_category_changes(read_event_log(spark, data_dir))


ITEM_CATEGORY_CHANGES_SQL = f"""
    SELECT log_id, item_id, ts,
           lag(category_id) OVER (PARTITION BY item_id ORDER BY ts, log_id) AS previous_category_id,
           category_id
    FROM behavior_log WHERE item_id IS NOT NULL AND category_id IS NOT NULL AND {sql.USABLE_TS}
    QUALIFY category_id != previous_category_id"""
