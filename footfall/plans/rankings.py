"""Batch and streaming hot item rankings."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import exports
from footfall.operators import bursts
from footfall.operators import hot_items as batch
from footfall.plans import sql
from footfall.plans.inputs import read_event_log, create_stream_job
from footfall.sources.feeds import extract_feed_views
from footfall.sources.tables import read_table
from footfall.storage import new_shared_folder
from footfall.streaming import hot_items as streams


def item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per item in one-hour windows sliding every five minutes."""
    return batch.item_counts(read_event_log(spark, data_dir))


ITEM_COUNTS_SQL = f"""
    SELECT window_end, item_id, count(*) AS cnt
    FROM (SELECT item_id, {sql.SLIDING_END} AS window_end FROM {sql.ITEM_VIEWS}) GROUP BY ALL"""


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five items by views in one-hour windows sliding every five minutes."""
    return batch.hot_items(read_event_log(spark, data_dir))


HOT_ITEMS_SQL = f"SELECT * FROM {sql.RANKING}"


def hot_items_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one text report of the hot items per window from stored events."""
    return batch.build_ranking_reports(batch.hot_items(read_event_log(spark, data_dir)))


HOT_ITEMS_REPORT_SQL = f"SELECT * FROM {sql.build_report_sql(sql.VIEWS)}"


def hot_items_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one text report of the hot items per window from the raw log stream."""
    return streams.report(create_stream_job(spark, data_dir, "log_lines"))


HOT_ITEMS_REPORT_STREAM_SQL = f"SELECT * FROM {sql.build_report_sql(sql.LINE_VIEWS)}"


def hot_items_table_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw log into an item count table, rank it with SQL and write a changelog."""
    ranking = streams.counts_and_ranking(
        create_stream_job(spark, data_dir, "log_lines")
    )
    return ranking.select("item_id", "window_end", "cnt", "row_num")


HOT_ITEMS_TABLE_SQL_SQL = f"""
    SELECT item_id, window_end, cnt, row_num FROM {sql.build_sliding_ranking_sql(sql.LINE_VIEWS)}"""


def hot_items_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items from the raw log stream with a single SQL statement and write a changelog."""
    ranking = streams.sql_ranking(create_stream_job(spark, data_dir, "log_lines"))
    return ranking.select("item_id", "cnt", "window_end", "row_num")


HOT_ITEMS_SQL_SQL = f"SELECT item_id, cnt, window_end, row_num FROM {sql.build_sliding_ranking_sql(sql.LINE_VIEWS)}"


def sql_ranking_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the final rankings as text records for both SQL jobs, in each job's field order."""
    return exports.export_rankings(
        read_event_log(spark, data_dir), new_shared_folder(spark, "records")
    )


SQL_RANKING_RECORDS_SQL = f"""
    SELECT job, window_end, row_num,
           printf('(true,%d,%s,%d)', item_id,
                  if(job = 'sql', cnt || ',' || ends, ends || ',' || cnt), row_num) AS record
    FROM (SELECT *, unnest(['table_sql', 'sql']) AS job,
                 strftime(epoch_ms(window_end), '%Y-%m-%d %H:%M:%S.0') AS ends
          FROM {sql.RANKING})"""


def hot_items_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hot items directly from the topic, deduplicating redelivered messages."""
    return streams.topic_ranking(create_stream_job(spark, data_dir, "topic_messages"))


HOT_ITEMS_TOPIC_STREAM_SQL = (
    f"SELECT * FROM {sql.build_sliding_ranking_sql(sql.MESSAGE_VIEWS)}"
)


def hot_items_topic_late_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items from the topic in arrival order, counting late views only in open windows."""
    return streams.arrival_ranking(create_stream_job(spark, data_dir, "topic_messages"))


HOT_ITEMS_TOPIC_LATE_STREAM_SQL = f"""
    WITH clocked AS (
        SELECT *, max(ts) OVER (ORDER BY epoch_us(appended_at)
                                RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
        FROM {sql.PARSED_MESSAGES} WHERE reason IS NULL AND {sql.USABLE_TS}
    ), counted AS (
        FROM (SELECT *, {sql.SLIDING_END} AS window_end FROM clocked WHERE behavior = 'pv')
        WHERE coalesce(clock, -1) * 1000 < window_end)
    SELECT * FROM {sql.build_top_items_sql("counted")}"""


def hot_items_live_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events into a live hot item leaderboard that also applies late events."""
    return streams.live_board(create_stream_job(spark, data_dir, "behavior_log"))


HOT_ITEMS_LIVE_STREAM_SQL = HOT_ITEMS_SQL


def hot_items_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hot items from a generic event feed that stores the item ID in JSON properties."""
    return batch.rank_items(extract_feed_views(read_table(spark, data_dir, "events")))


_FEED_VIEWS = """(
    SELECT floor(epoch(ts))::BIGINT AS ts,
           if(json_type(member) IN ('BIGINT', 'UBIGINT'), try_cast(member AS BIGINT), NULL)
               AS item_id
    FROM (SELECT ts, try_cast(props AS JSON) -> '$.k' AS member FROM events
          WHERE event_type = 'view' AND ts IS NOT NULL))"""

HOT_ITEMS_FROM_EVENTS_SQL = (
    f"SELECT * FROM {sql.build_sliding_ranking_sql(_FEED_VIEWS)}"
)


def hot_items_without_crawlers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hot items, excluding a user's views on days with crawler-like view bursts."""
    return batch.rank_items(
        bursts.exclude_crawler_views(read_event_log(spark, data_dir))
    )


_HUMAN_VIEWS = f"""(
    FROM {sql.VIEWS} v ANTI JOIN (
        SELECT user_id, ts // 86400 AS day_no FROM {sql.USER_VIEWS}
        GROUP BY user_id, day_no, ts // 60 HAVING count(*) >= 20
    ) crawlers ON v.user_id = crawlers.user_id AND v.ts // 86400 = day_no)"""

HOT_ITEMS_WITHOUT_CRAWLERS_SQL = (
    f"SELECT * FROM {sql.build_sliding_ranking_sql(_HUMAN_VIEWS)}"
)


def hot_items_by_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five items by unique visitors in one-hour windows sliding every five minutes."""
    return batch.rank_items_by_visitors(read_event_log(spark, data_dir))


HOT_ITEMS_BY_VISITORS_SQL = f"""
    SELECT window_end, item_id, count(DISTINCT user_id) AS uv, count(*) AS pv,
           row_number() OVER (PARTITION BY window_end ORDER BY uv DESC, item_id) AS row_num
    FROM (SELECT *, {sql.SLIDING_END} AS window_end FROM {sql.USER_VIEWS})
    WHERE item_id IS NOT NULL GROUP BY window_end, item_id QUALIFY row_num <= 5"""


def hot_items_by_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten items per behavior type in one-day windows sliding every hour."""
    return batch.rank_items_by_behavior(read_event_log(spark, data_dir))


HOT_ITEMS_BY_BEHAVIOR_SQL = f"""
    SELECT window_end, behavior, item_id, count(*) AS cnt,
           row_number() OVER (PARTITION BY window_end, behavior ORDER BY cnt DESC, item_id)
               AS row_num
    FROM (SELECT *, (ts // 3600 + unnest(range(1, 25))) * 3600000 AS window_end
          FROM behavior_log WHERE {sql.USABLE_TS})
    WHERE item_id IS NOT NULL AND behavior IN ('pv', 'cart', 'fav', 'buy')
    GROUP BY window_end, behavior, item_id QUALIFY row_num <= 10"""


def hot_items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five items by views per category and hour."""
    return batch.rank_items_per_category(read_event_log(spark, data_dir))


HOT_ITEMS_PER_CATEGORY_SQL = f"""
    SELECT window_end, category_id, item_id, count(*) AS cnt,
           row_number() OVER (PARTITION BY window_end, category_id ORDER BY cnt DESC, item_id)
               AS row_num
    FROM (SELECT *, {sql.HOUR_END} AS window_end FROM {sql.ITEM_VIEWS})
    WHERE category_id IS NOT NULL GROUP BY window_end, category_id, item_id QUALIFY row_num <= 5"""


def hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five categories by view share in one-hour windows sliding every five minutes."""
    return batch.rank_categories(read_event_log(spark, data_dir))


HOT_CATEGORIES_SQL = f"""
    SELECT window_end, category_id, count(*) AS cnt,
           cnt / sum(cnt) OVER (PARTITION BY window_end) AS view_share,
           row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, category_id) AS row_num
    FROM (SELECT *, {sql.SLIDING_END} AS window_end FROM {sql.VIEWS})
    WHERE category_id IS NOT NULL GROUP BY window_end, category_id QUALIFY row_num <= 5"""
