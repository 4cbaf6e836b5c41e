"""User journey analysis: sessions, view bursts, carts and item-to-item transitions."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import baskets, browsing, shopping
from footfall.plans import sql
from footfall.plans.inputs import read_event_log, create_stream_job
from footfall.streaming import users

_ACTIONS = f"""(
    FROM behavior_log WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND {sql.USABLE_TS})"""

_STEPS = f"""(
    SELECT item_id, next_item_id, count(*) AS cnt
    FROM (SELECT item_id, lead(item_id) OVER trail AS next_item_id, lead(ts) OVER trail - ts AS gap
          FROM {_ACTIONS} WHERE behavior = 'pv'
          WINDOW trail AS (PARTITION BY user_id ORDER BY ts, log_id))
    WHERE item_id != next_item_id AND gap <= 1800 GROUP BY ALL)"""


def user_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the event stream with a 30-minute inactivity gap."""
    return users.sessions(create_stream_job(spark, data_dir, "behavior_log"))


USER_SESSIONS_STREAM_SQL = f"""
    WITH gaps AS (
        SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS gap
        FROM behavior_log WHERE user_id IS NOT NULL AND {sql.USABLE_TS})
    SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS event_count,
           count(*) FILTER (behavior = 'pv') AS view_count,
           count(*) FILTER (behavior = 'buy') AS buy_count
    FROM (SELECT *, sum(if(gap > 1800, 1, 0)) OVER (PARTITION BY user_id ORDER BY ts) AS visit
          FROM gaps)
    GROUP BY user_id, visit"""


def visit_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily visit count, average depth and duration, and bounce and conversion rates."""
    return browsing.compute_visit_quality(read_event_log(spark, data_dir))


VISIT_QUALITY_SQL = f"""
    SELECT DATE '1970-01-01' + (first_ts // 86400)::INTEGER AS event_date, count(*) AS visits,
           avg(view_count) AS views_per_visit, avg(last_ts - first_ts) AS seconds_per_visit,
           avg((event_count = 1)::INTEGER) AS bounce_share,
           avg((buy_count > 0)::INTEGER) AS buying_share
    FROM ({USER_SESSIONS_STREAM_SQL}) GROUP BY ALL"""


def view_burst_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit streaming alerts for users with 20 or more views in a one-minute window."""
    return users.burst_alerts(create_stream_job(spark, data_dir, "behavior_log"))


VIEW_BURST_ALERTS_STREAM_SQL = f"""
    SELECT (ts // 60 + 1) * 60000 AS window_end, user_id, count(*) AS cnt,
           count(DISTINCT item_id) AS item_count
    FROM {sql.USER_VIEWS} GROUP BY ALL HAVING cnt >= 20"""


def abandoned_carts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect cart additions in the event stream with no matching purchase within an hour."""
    return users.abandoned_carts(create_stream_job(spark, data_dir, "behavior_log"))


ABANDONED_CARTS_STREAM_SQL = f"""
    SELECT log_id, user_id, item_id, ts FROM {_ACTIONS} cart
    WHERE behavior = 'cart' AND NOT EXISTS (
        FROM {_ACTIONS} buy
        WHERE buy.behavior = 'buy' AND buy.user_id = cart.user_id AND buy.item_id = cart.item_id
          AND buy.ts BETWEEN cart.ts AND cart.ts + 3600)"""


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users at each stage of the view, cart and purchase funnel for each item."""
    return shopping.compute_conversion_funnel(read_event_log(spark, data_dir))


CONVERSION_FUNNEL_SQL = f"""
    WITH actions AS (SELECT DISTINCT user_id, item_id, behavior, ts FROM {_ACTIONS})
    SELECT v.item_id, count(DISTINCT v.user_id) AS viewers, count(DISTINCT c.user_id) AS carters,
           count(DISTINCT b.user_id) AS buyers, buyers / viewers AS conversion
    FROM (FROM actions WHERE behavior = 'pv') v
    LEFT JOIN (FROM actions WHERE behavior = 'cart') c
        ON c.user_id = v.user_id AND c.item_id = v.item_id AND c.ts >= v.ts
    LEFT JOIN (FROM actions WHERE behavior = 'buy') b
        ON b.user_id = c.user_id AND b.item_id = c.item_id AND b.ts >= c.ts
    GROUP BY v.item_id"""


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs that co-occur in multiple baskets, with their confidence and lift."""
    return baskets.find_co_purchases(read_event_log(spark, data_dir))


ITEMS_BOUGHT_TOGETHER_SQL = f"""
    WITH contents AS (
        SELECT *, count(*) OVER (PARTITION BY item_id) AS popularity
        FROM (SELECT DISTINCT [user_id, ts // 86400] AS basket, item_id
              FROM {_ACTIONS} WHERE behavior = 'buy'))
    SELECT a.item_id, b.item_id AS other_item_id, count(*) AS baskets,
           baskets / a.popularity AS confidence,
           confidence / b.popularity * (SELECT count(DISTINCT basket) FROM contents) AS lift
    FROM contents a JOIN contents b ON a.basket = b.basket AND a.item_id != b.item_id
    GROUP BY a.item_id, b.item_id, a.popularity, b.popularity HAVING baskets >= 2"""


def next_viewed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five items most often viewed directly after each item."""
    return browsing.next_viewed_items(read_event_log(spark, data_dir))


NEXT_VIEWED_ITEMS_SQL = f"""
    SELECT *, cnt / sum(cnt) OVER (PARTITION BY item_id) AS step_share,
           row_number() OVER (PARTITION BY item_id ORDER BY cnt DESC, next_item_id) AS row_num
    FROM {_STEPS} QUALIFY row_num <= 5"""


def item_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score items with PageRank over the item transition graph."""
    return browsing.compute_item_page_rank(read_event_log(spark, data_dir))


def item_browse_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster items that visitors frequently navigate between, such as product variants."""
    return browsing.cluster_co_viewed_items(read_event_log(spark, data_dir))


ITEM_BROWSE_GROUPS_SQL = f"""
    WITH RECURSIVE steps AS {_STEPS}, pairs AS (
        SELECT item_id AS a, next_item_id AS b, sum(cnt) AS cnt,
               sum(sum(cnt)) OVER (PARTITION BY item_id) AS all_steps
        FROM (FROM steps UNION ALL SELECT next_item_id, item_id, cnt FROM steps)
        GROUP BY item_id, next_item_id
    ), strong AS (
        SELECT a, b FROM pairs WHERE cnt >= 2 AND cnt * 10 >= all_steps
    ), links AS (
        FROM strong INTERSECT SELECT b, a FROM strong
    ), reach AS (
        SELECT DISTINCT item_id, item_id AS member FROM {_ACTIONS} WHERE behavior = 'pv'
        UNION SELECT item_id, b FROM reach JOIN links ON a = member)
    SELECT item_id, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL"""
