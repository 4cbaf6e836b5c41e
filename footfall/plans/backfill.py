"""Backfill queries that correct stored tables after late uploads."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import backfill
from footfall.plans import sql
from footfall.plans.inputs import read_event_log
from footfall.sources.tables import read_table
from footfall.storage import new_shared_folder


def _build_job_arguments(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, str]:
    uploads = read_table(spark, data_dir, "behavior_backfill")
    return (
        read_event_log(spark, data_dir),
        uploads,
        new_shared_folder(spark, "backfill"),
    )


def merge_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late uploads into a copy of the event table, inserting only missing events."""
    return backfill.merge_uploads(*_build_job_arguments(spark, data_dir))


MERGE_BACKFILL_SQL = f"""
    SELECT {sql.FIELDS}, 'log' AS origin FROM behavior_log
    UNION ALL
    SELECT *, 'backfill'
    FROM (SELECT {sql.FIELDS} FROM behavior_backfill
          EXCEPT SELECT {sql.FIELDS} FROM behavior_log)"""

_MERGED_VIEWS = f"(FROM ({MERGE_BACKFILL_SQL}) WHERE {sql.IS_VIEW})"


def traffic_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the hourly traffic table with late uploads and return the changed hours."""
    return backfill.restate_traffic(*_build_job_arguments(spark, data_dir))


TRAFFIC_RESTATEMENT_SQL = f"""
    SELECT window_end, coalesce(logged.pv, 0) AS pv_before, merged.pv AS pv_after,
           coalesce(logged.uv, 0) AS uv_before, merged.uv AS uv_after
    FROM {sql.build_hourly_traffic_sql(_MERGED_VIEWS)} merged
    LEFT JOIN {sql.build_hourly_traffic_sql(sql.VIEWS)} logged USING (window_end)
    WHERE pv_after > pv_before"""


def hot_items_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retractions and additions that apply late uploads to the stored ranking."""
    return backfill.revise_ranking(*_build_job_arguments(spark, data_dir))


HOT_ITEMS_CHANGELOG_SQL = f"""
    WITH logged AS {sql.RANKING}, merged AS {sql.build_sliding_ranking_sql(_MERGED_VIEWS)}
    SELECT false AS is_add, * FROM (FROM logged EXCEPT FROM merged)
    UNION ALL
    SELECT true, * FROM (FROM merged EXCEPT FROM logged)"""
