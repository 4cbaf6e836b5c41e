"""Test that micro-batch streaming jobs produce exact results after a crash and restart."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from footfall.plans.catalog import QUERIES
from footfall.sinks.tables import BatchTable, KeyedTable
from footfall.streaming import bitmaps, hot_items, ingest, traffic, users
from footfall.streaming.job import StreamJob
from tests import odd_data
from tests.support import StreamInputDir, assert_same_table, connect_duckdb

JOBS = [
    ("hot_items_report_stream", "log_lines", hot_items.report),
    ("hot_items_table_sql", "log_lines", hot_items.counts_and_ranking),
    ("hot_items_sql", "log_lines", hot_items.sql_ranking),
    ("page_views_stream", "log_lines", traffic.page_views),
    ("unique_visitors_stream", "log_lines", traffic.unique_visitors),
    ("uv_bitmap_stream", "log_lines", bitmaps.running_visitors),
    ("hot_items_topic_stream", "topic_messages", hot_items.topic_ranking),
    ("hot_items_topic_late_stream", "topic_messages", hot_items.arrival_ranking),
    ("view_burst_alerts_stream", "behavior_log", users.burst_alerts),
    ("user_sessions_stream", "behavior_log", users.sessions),
    ("abandoned_carts_stream", "behavior_log", users.abandoned_carts),
    ("ingest_log", "log_lines", ingest.load_log),
    ("publish_log_to_topic", "log_lines", ingest.publish_log),
    ("ingest_topic_stream", "topic_messages", ingest.consume_topic),
    ("dedupe_events_stream", "behavior_log", ingest.dedupe_events),
    ("hot_items_live_stream", "behavior_log", hot_items.live_board),
    ("traffic_running_stream", "behavior_log", traffic.running_traffic),
    ("hourly_dashboard_stream", "behavior_log", traffic.dashboard),
    ("new_visitors_stream", "behavior_log", traffic.new_visitors),
]

# A crash after a commit to one of these tables would occur before any result is written.
AUXILIARY_TABLES = ("rejects", "dead_letters", "untimed", "offsets", "backlog")


@pytest.fixture
def check_recovery(spark, odd_tables, tmp_path, monkeypatch):
    """Return a function that crashes a job just after a commit, reruns it and checks the result.

    The input rows arrive out of order across three files.
    """
    monkeypatch.setattr(KeyedTable, "GENERATION", 2)
    original_commit = BatchTable.commit

    def assert_recovers(
        name, table, run, crashes_after=lambda path: not path.endswith(AUXILIARY_TABLES)
    ):
        def commit_and_crash(target, rows, batch_id, note=None):
            committed = original_commit(target, rows, batch_id, note)
            if batch_id >= 1 and crashes_after(target.folder.path):
                raise OSError("simulated crash")
            return committed

        input_dir = StreamInputDir(tmp_path / "in")
        rows = odd_data.tables()[table]
        for file_index in range(3):
            input_dir.add_rows(table, rows[file_index::3])
        output_path = str(tmp_path / "out")
        job = StreamJob(
            spark,
            input_dir.path,
            output_path,
            "parquet",
            batch_limit=1,
            slice_bytes=50_000,
        )
        with monkeypatch.context() as patch:
            patch.setattr(BatchTable, "commit", commit_and_crash)
            with pytest.raises(StreamingQueryException, match="simulated crash"):
                run(job)

        expected = connect_duckdb(odd_tables).sql(QUERIES[name].sql).to_arrow_table()
        assert_same_table(run(job).select(expected.column_names).toArrow(), expected)

    return assert_recovers


@pytest.mark.parametrize("name, table, run", JOBS, ids=[case[0] for case in JOBS])
def test_job_recovers(check_recovery, name, table, run):
    check_recovery(name, table, run)


@pytest.mark.parametrize("step", ["offsets", "backlog"])
def test_job_recovers_from_crash_during_ingestion(check_recovery, step):
    case = "hot_items_topic_stream", "topic_messages", hot_items.topic_ranking
    check_recovery(*case, crashes_after=lambda path: path.endswith(step))


def test_upserts_into_existing_table_recover(check_recovery, odd_tables):
    run = partial(bitmaps.latest_visitors, initial=f"{odd_tables}/uv_store.parquet")
    check_recovery("uv_latest", "behavior_log", run)
