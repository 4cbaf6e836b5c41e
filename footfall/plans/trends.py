"""Query plans for item popularity trends."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import trends
from footfall.operators.hot_items import hot_items
from footfall.plans import sql
from footfall.plans.inputs import read_event_log


def hot_items_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items that enter, leave, rise or fall in the top five between consecutive windows."""
    return trends.find_rank_changes(hot_items(read_event_log(spark, data_dir)))


HOT_ITEMS_RANK_MOVES_SQL = f"""
    WITH ranking AS {sql.RANKING}
    SELECT window_end, item_id, row_num, previous_row_num,
           CASE WHEN previous_row_num IS NULL THEN 'enter' WHEN row_num IS NULL THEN 'leave'
                WHEN row_num < previous_row_num THEN 'up' ELSE 'down' END AS movement
    FROM ranking FULL JOIN (
        SELECT window_end + 300000 AS window_end, item_id, row_num AS previous_row_num FROM ranking
    ) USING (window_end, item_id)
    WHERE row_num IS DISTINCT FROM previous_row_num"""


def hot_items_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each item's streaks of consecutive windows in the top five."""
    return trends.find_ranking_streaks(hot_items(read_event_log(spark, data_dir)))


HOT_ITEMS_STREAKS_SQL = f"""
    WITH marked AS (
        SELECT *, window_end - lag(window_end) OVER (PARTITION BY item_id ORDER BY window_end)
                      IS DISTINCT FROM 300000 AS opens
        FROM {sql.RANKING})
    SELECT item_id, first_window_end, max(window_end) AS last_window_end, count(*) AS window_count,
           min(row_num) AS best_row_num, max(cnt) AS peak_cnt
    FROM (SELECT *, max(if(opens, window_end, NULL)) OVER (PARTITION BY item_id ORDER BY window_end)
                        AS first_window_end
          FROM marked)
    GROUP BY ALL"""


def hot_item_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily purchases by the item's hot-items rank at the time of purchase."""
    events = read_event_log(spark, data_dir)
    return trends.count_purchases_by_rank(events, hot_items(events))


HOT_ITEM_PURCHASES_SQL = f"""
    SELECT {sql.EVENT_DATE} AS event_date, coalesce(r.row_num, 0) AS row_num,
           count(*) AS buy_count, count(DISTINCT user_id) AS buyers
    FROM (FROM behavior_log WHERE behavior = 'buy' AND {sql.USABLE_TS}) b
    LEFT JOIN {sql.RANKING} r ON r.item_id = b.item_id AND r.window_end = b.ts // 300 * 300000
    GROUP BY 1, 2"""


def trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each hour's five items with the largest hour-over-hour increase in views."""
    return trends.find_trending_items(read_event_log(spark, data_dir))


TRENDING_ITEMS_SQL = f"""
    WITH hours AS (
        SELECT {sql.HOUR_END} AS window_end, item_id, count(*) AS cnt
        FROM {sql.ITEM_VIEWS} GROUP BY ALL)
    SELECT h.*, coalesce(p.cnt, 0) AS previous_cnt, h.cnt - previous_cnt AS gain,
           row_number() OVER (PARTITION BY h.window_end ORDER BY gain DESC, h.item_id) AS row_num
    FROM hours h
    LEFT JOIN hours p ON p.item_id = h.item_id AND p.window_end = h.window_end - 3600000
    WHERE gain > 0 QUALIFY row_num <= 5"""


def item_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect five-minute windows in which an item's visitors surge sixfold, as in a flash sale."""
    return trends.detect_surges(read_event_log(spark, data_dir))


ITEM_SURGES_SQL = f"""
    WITH panes AS (
        SELECT (ts // 300 + 1) * 300000 AS window_end, item_id, count(DISTINCT user_id) AS uv
        FROM {sql.ITEM_VIEWS} GROUP BY ALL
    ), context AS (
        SELECT pane.*,
               coalesce(sum(o.uv) FILTER (same_item AND NOT same_time), 0) AS recent,
               coalesce(sum(o.uv) FILTER (NOT same_item AND same_time), 0) AS others_now,
               coalesce(sum(o.uv) FILTER (NOT same_item AND NOT same_time), 0) AS others_before
        FROM panes pane JOIN panes o ON pane.window_end - o.window_end BETWEEN 0 AND 3600000,
             (SELECT o.item_id = pane.item_id, o.window_end = pane.window_end)
                 AS compared(same_item, same_time)
        WHERE pane.uv >= 5 GROUP BY ALL)
    SELECT window_end, item_id, uv,
           greatest((recent + 1) / 12, (recent + 1) * (others_now / (others_before + 1)))
               AS expected_uv
    FROM context WHERE recent + others_before > 0 AND uv >= 6 * expected_uv"""


def item_popularity_decayed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each item's current popularity using exponential decay with a one-day half-life."""
    return trends.compute_decayed_popularity(read_event_log(spark, data_dir))


ITEM_POPULARITY_DECAYED_SQL = f"""
    SELECT item_id, count(*) AS cnt, max(ts) AS last_ts,
           if(sum(weight) < 1e-100, 0, sum(weight)) AS score
    FROM (SELECT *, pow(0.5, (max(ts) OVER () - ts) / 86400) AS weight FROM {sql.ITEM_VIEWS})
    GROUP BY ALL"""


def view_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how daily views are distributed between the top items and the long tail."""
    return trends.compute_view_concentration(read_event_log(spark, data_dir))


VIEW_CONCENTRATION_SQL = f"""
    WITH items AS (
        SELECT {sql.EVENT_DATE} AS event_date, item_id, count(*) AS cnt
        FROM {sql.ITEM_VIEWS} GROUP BY ALL
    ), places AS (
        SELECT *, row_number() OVER best_first AS place, sum(cnt) OVER best_first AS covered,
               (sum(cnt) OVER (PARTITION BY event_date))::BIGINT AS pv
        FROM items WINDOW best_first AS (PARTITION BY event_date ORDER BY cnt DESC, item_id))
    SELECT event_date, pv, count(*) AS item_count,
           sum(cnt) FILTER (place <= 5) / pv AS top_five_share,
           min(place) FILTER (covered * 2 >= pv) AS items_for_half,
           min(place) FILTER (covered * 10 >= pv * 9) AS items_for_ninety
    FROM places GROUP BY event_date, pv"""
