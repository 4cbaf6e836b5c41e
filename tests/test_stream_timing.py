"""Tests for output timing, dropped records and termination of file-based streaming jobs."""

import os
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from footfall import storage
from footfall.functions.time import SlidingWindow
from footfall.operators.hot_items import hot_items as batch_hot_items
from footfall.operators.hot_items import item_counts
from footfall.plans.traffic import PAGE_VIEWS_STREAM_SQL
from footfall.storage import Location
from footfall.streaming import bitmaps, hot_items, ingest, traffic, users
from footfall.streaming.job import REQUIRED_STREAM_CONF, StreamJob
from tests import golden
from tests.support import (
    T0,
    StreamInputDir,
    to_multiset,
    connect_duckdb,
    make_event,
    make_events_df,
    line,
    to_epoch_millis,
)


@pytest.fixture
def inbox(tmp_path):
    return StreamInputDir(tmp_path / "in")


@pytest.fixture
def job(spark, inbox, tmp_path):
    return StreamJob(spark, inbox.path, str(tmp_path / "out"), until="caught-up")


def with_until_end(job):
    return replace(job, until="end")


def table(job, name):
    return job.spark.read.parquet(f"{job.output}/{name}")


def test_any_behavior_closes_window_and_end_of_input_flushes_rest(inbox, job):
    inbox.add_log([make_event(1, 10, 5), make_event(1, 10, 3599)])
    assert traffic.page_views(job).collect() == []
    inbox.add_log([make_event(2, 10, 3600, "buy")])
    assert to_multiset(traffic.page_views(job)) == to_multiset(
        [("pv", to_epoch_millis(3600), 2)]
    )
    inbox.add_log([make_event(3, 10, 7200)])
    expected = to_multiset(
        [("pv", to_epoch_millis(3600), 2), ("pv", to_epoch_millis(10_800), 1)]
    )
    assert to_multiset(traffic.page_views(with_until_end(job))) == expected
    assert to_multiset(traffic.page_views(with_until_end(job))) == expected


def test_finalized_job_rejects_new_input(inbox, job):
    inbox.add_log([make_event(1, 10, 5)])
    traffic.page_views(with_until_end(job))
    inbox.add_log([make_event(1, 10, 90_000)])
    with pytest.raises(StreamingQueryException, match="closed all its windows"):
        traffic.page_views(job)


@pytest.mark.parametrize("batch_limit", [0, 1])
def test_interrupted_run_resumes_without_data_loss(spark, inbox, job, batch_limit):
    for hour in range(4):
        inbox.add_log([make_event(1, 10, hour * 3600)])
    bounded_job = replace(job, until="end", batch_limit=batch_limit)
    with ThreadPoolExecutor() as pool:
        first_run = pool.submit(traffic.page_views, bounded_job)
        while len(queries := spark.streams.active) < 1 and not first_run.done():
            time.sleep(0.02)
        for query in queries:
            query.stop()
    assert traffic.page_views(bounded_job).count() == 4


@pytest.mark.parametrize(
    "run, row_count",
    [(traffic.page_views, 2), (hot_items.sql_ranking, 95)],
)
def test_restart_emits_pending_final_windows(inbox, job, monkeypatch, run, row_count):
    inbox.add_log(golden.EVENTS)
    with monkeypatch.context() as patch:
        patch.setitem(
            REQUIRED_STREAM_CONF,
            "spark.sql.streaming.noDataMicroBatches.enabled",
            False,
        )
        assert run(with_until_end(job)).count() == 0
    for _ in range(2):
        assert run(with_until_end(job)).count() == row_count


def test_resume_requires_same_job_and_parameters(job):
    traffic.page_views(job)
    traffic.page_views(job, size=3600)
    with pytest.raises(ValueError, match=r"begun by page_views\(size=3600\)"):
        traffic.page_views(job, size=60)
    with pytest.raises(ValueError, match="cannot resume as unique_visitors"):
        traffic.unique_visitors(job)


def test_job_rejects_existing_tables_without_checkpoint(spark, job):
    job.table("totals", "id bigint").commit(spark.range(1), 0)
    with pytest.raises(ValueError, match="no checkpoint"):
        traffic.page_views(job)


def test_new_file_with_old_modification_time_is_loaded(inbox, job):
    inbox.add_log([make_event(1, 10, 0)])
    ingest.load_log(job)
    os.utime(inbox.add_log([make_event(2, 10, 0)]), (0, T0 - 400 * 86_400))
    assert ingest.load_log(job).count() == 2


def test_single_file_input_ignores_sibling_files(inbox, job):
    inbox.add_lines(["other"]).rename(f"{inbox.path}/b.csv")
    input_file = inbox.add_lines(["chosen"]).rename(f"{inbox.path}/a 1,b.csv")
    assert [
        row.value
        for row in ingest.publish_log(replace(job, input=str(input_file))).collect()
    ] == ["chosen"]


@pytest.mark.parametrize(
    "run, rows_per_view",
    [
        (ingest.dedupe_events, 1),
        (traffic.running_traffic, 1),
        (traffic.dashboard, 1),
        (traffic.new_visitors, 1),
        (bitmaps.latest_visitors, 1),
        (hot_items.live_board, 12),
    ],
)
def test_only_events_older_than_horizon_go_to_late_table(
    inbox, job, caplog, run, rows_per_view
):
    job_with_horizon = replace(job, horizon=86_400)
    inbox.add_events([make_event(1, 10, 0)])
    run(job_with_horizon)
    inbox.add_events([make_event(2, 10, -86_400), make_event(3, 10, -2 * 86_400)])
    assert run(job_with_horizon).count() == 2 * rows_per_view
    assert to_multiset(table(job, "late").select("batch_id", "user_id")) == to_multiset(
        [(1, 3)]
    )
    assert "1 late events" in caplog.text


def test_job_cleans_up_staging_data_in_shared_folder(
    spark, inbox, job, tmp_path, monkeypatch
):
    folder_ids = count()
    monkeypatch.setattr(
        storage, "new_shared_folder", lambda *_: f"{tmp_path}/shared/{next(folder_ids)}"
    )
    inbox.add_log(golden.EVENTS)
    assert to_multiset(traffic.unique_visitors(with_until_end(job))) == to_multiset(
        golden.EXPECTED_VISITORS
    )
    assert list((tmp_path / "shared").iterdir()) == []


def test_far_future_event_is_counted_without_closing_windows(inbox, job):
    inbox.add_log([make_event(1, 10, 5), (2, 10, 1, "pv", 9_999_999_999)])
    assert traffic.page_views(job).collect() == []
    inbox.add_log([make_event(3, 10, 6)])
    expected = [("pv", to_epoch_millis(3600), 2), ("pv", 10_000_000_800_000, 1)]
    assert to_multiset(traffic.page_views(with_until_end(job))) == to_multiset(expected)


def test_future_dated_event_is_counted_when_its_window_closes(inbox, job, monkeypatch):
    inbox.add_log([make_event(1, 10, 5), make_event(2, 10, 3700)])
    with monkeypatch.context() as patch:
        patch.setattr(
            F, "current_timestamp", lambda: F.timestamp_seconds(F.lit(T0 + 10))
        )
        assert traffic.page_views(job).collect() == []
    inbox.add_log([make_event(3, 10, 20), make_event(3, 10, 7200)])
    assert to_multiset(traffic.page_views(job)) == to_multiset(
        [("pv", to_epoch_millis(3600), 2), ("pv", to_epoch_millis(7200), 1)]
    )


def test_watermark_delay_keeps_window_open(inbox, job):
    job_with_delay = replace(job, delay=600)
    inbox.add_log([make_event(1, 10, 5), make_event(2, 10, 4199)])
    assert traffic.unique_visitors(job_with_delay).collect() == []
    inbox.add_log([make_event(3, 10, 6), make_event(2, 10, 4200)])
    assert to_multiset(traffic.unique_visitors(job_with_delay)) == to_multiset(
        [("uv", to_epoch_millis(3600), 2)]
    )


def messages(events, first_offset=0, appended_at=0):
    events_with_offsets = enumerate(events, first_offset)
    return [
        ("hotitems", 0, offset, None, line(fields), appended_at)
        for offset, fields in events_with_offsets
    ]


def test_windows_close_across_event_time_gap(inbox, job):
    inbox.add_log([make_event(1, 10, 0), make_event(2, 10, 7200)])
    window_ends = [(to_epoch_millis(300 * n),) for n in range(1, 13)]
    assert to_multiset(hot_items.report(job).select("window_end")) == to_multiset(
        window_ends
    )


@pytest.mark.parametrize(
    "run",
    [hot_items.counts_and_ranking, hot_items.sql_ranking, hot_items.topic_ranking],
)
def test_late_view_is_counted_only_in_open_windows(inbox, job, run):
    def write_input(events, first_offset):
        if run is hot_items.topic_ranking:
            inbox.add_rows("topic_messages", messages(events, first_offset) * 2)
        else:
            inbox.add_log(events)

    write_input([make_event(1, 10, 0), make_event(1, 10, 301, "buy")], 0)
    assert run(job).count() == 1
    write_input(
        [make_event(2, 20, 299), make_event(3, 30, -3300), make_event(4, 40, 300)], 2
    )
    windows_per_item = Counter(
        row.item_id for row in run(with_until_end(job)).collect()
    )
    assert windows_per_item == {10: 12, 20: 11, 40: 12}
    assert to_multiset(table(job, "late").select("item_id")) == to_multiset(
        [(20,), (30,)]
    )


def test_messages_with_same_append_time_do_not_make_each_other_late(inbox, job):
    inbox.add_rows(
        "topic_messages", messages([make_event(1, 10, 700, "buy")], 0, appended_at=5)
    )
    assert hot_items.arrival_ranking(job).isEmpty()
    inbox.add_rows("topic_messages", messages([make_event(2, 30, 0)], 2, appended_at=6))
    inbox.add_rows("topic_messages", messages([make_event(2, 20, 0)], 1, appended_at=5))
    assert Counter(row.item_id for row in hot_items.arrival_ranking(job).collect()) == {
        20: 2
    }
    ranking = hot_items.arrival_ranking(with_until_end(job)).collect()
    assert Counter(row.item_id for row in ranking) == {20: 12, 30: 10}


@pytest.mark.parametrize("batch_limit", [0, 1, 5])
def test_backlog_of_overlapping_files_is_processed_without_data_loss(
    inbox, job, small_tables, batch_limit
):
    conn = connect_duckdb(small_tables)
    lines_by_file_sql = (
        "SELECT list(line_text ORDER BY line_no) FROM log_lines GROUP BY file_name"
    )
    for (lines,) in conn.sql(lines_by_file_sql).fetchall():
        inbox.add_lines(lines)
    totals = traffic.page_views(replace(job, until="end", batch_limit=batch_limit))
    assert to_multiset(totals) == to_multiset(
        conn.sql(PAGE_VIEWS_STREAM_SQL).fetchall()
    )


def test_window_state_is_evicted_per_time_slice(inbox, job):
    inbox.add_log([make_event(1, 10, day * 86_400) for day in (3, 1, 2, 0)])
    assert (
        traffic.unique_visitors(replace(job, until="end", slice_bytes=1)).count() == 4
    )
    batch_ids = [
        row.batch_id for row in table(job, "totals").sort("window_end").collect()
    ]
    assert batch_ids[0] < batch_ids[1] < batch_ids[2] < batch_ids[3]


def test_crash_during_slice_assembly_causes_no_data_loss(inbox, job, monkeypatch):
    sliced_job = replace(job, until="end", batch_limit=1, slice_bytes=1)
    original_rename = Location.rename

    def rename_and_crash(source, target):
        original_rename(source, target)
        if "/draft/" in target.path:
            raise OSError("simulated crash")

    for user in (1, 2):
        inbox.add_log(
            [make_event(user, 10, 2 * 86_400), make_event(user, 10, 2 * 86_400 + 7200)]
        )
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="simulated crash"
    ):
        patch.setattr(Location, "rename", rename_and_crash)
        traffic.page_views(sliced_job)
    inbox.add_log([make_event(3, 10, 0), make_event(3, 10, 86_400)])
    assert [row.cnt for row in sorted(traffic.page_views(sliced_job).collect())] == [
        1,
        1,
        2,
        2,
    ]


def test_event_view_excludes_synthetic_events(spark, inbox, job):
    inbox.add_log([make_event(1, 10, 0), make_event(2, 10, 60, "buy")])
    hot_items.sql_ranking(with_until_end(job))
    event_stats = spark.sql(
        "SELECT count(*), unix_seconds(max(event_time)) FROM item_events"
    )
    writer = (
        event_stats.writeStream.format("memory")
        .queryName("own_statement")
        .outputMode("complete")
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert to_multiset(spark.table("own_statement")) == to_multiset([(2, T0 + 60)])


def test_item_counts_are_exposed_as_sql_view(spark, inbox, job):
    inbox.add_log(golden.EVENTS)
    hot_items.counts_and_ranking(with_until_end(job), view="my_counts")
    assert to_multiset(spark.sql("FROM my_counts")) == to_multiset(
        item_counts(make_events_df(spark, golden.EVENTS))
    )


@pytest.mark.parametrize(
    "window", [SlidingWindow(1000, 300), SlidingWindow(7200, 240)], ids=str
)
def test_streaming_matches_batch_for_custom_windows(
    spark, inbox, job, tmp_path, window
):
    expected = to_multiset(
        batch_hot_items(make_events_df(spark, golden.EVENTS), window, 2)
    )
    inbox.add_log(golden.EVENTS)
    assert (
        to_multiset(hot_items.counts_and_ranking(with_until_end(job), window, 2))
        == expected
    )

    # The live leaderboard reads the ingest job's output table.
    ingest.load_log(replace(job, output=f"{tmp_path}/loaded"))
    live_job = StreamJob(
        spark, f"{tmp_path}/loaded/events/batch_id=*", f"{tmp_path}/live"
    )
    assert to_multiset(hot_items.live_board(live_job, window, 2)) == expected


def test_bitmap_counts_are_emitted_before_window_closes(inbox, job):
    inbox.add_log([make_event(1386072, 10, 1), make_event(5, 10, 2)])
    assert to_multiset(bitmaps.running_visitors(job).select("cnt")) == to_multiset(
        [(1,), (2,)]
    )
    inbox.add_log(
        [
            make_event(3000800, 10, 3),
            make_event(5, 10, 4),
            make_event(6, 10, 5),
            make_event(7, 10, 6, "buy"),
        ]
    )
    assert to_multiset(bitmaps.running_visitors(job).select("cnt")) == to_multiset(
        [(1,), (2,), (3,)]
    )
    latest_table = job.keyed_table(
        "latest", "window_end bigint, cnt bigint", "window_end"
    )
    assert to_multiset(latest_table.read()) == to_multiset([(to_epoch_millis(3600), 3)])


def test_dense_window_keeps_one_state_row_per_bitmap_word(spark, inbox, job):
    inbox.add_log([make_event(user, 10, 1) for user in range(5000)])
    assert bitmaps.running_visitors(job, size_log2=8).count() == 256
    assert (
        spark.read.format("statestore").load(f"{job.output}/_checkpoints/words").count()
        == 4
    )


def test_live_board_retracts_superseded_rows(inbox, job):
    inbox.add_events([make_event(1, 10, 100)])
    assert hot_items.live_board(job, n=1).count() == 12
    inbox.add_events([make_event(1, 20, 0), make_event(2, 20, 1)])
    hot_items.live_board(job, n=1)
    changes = table(job, "changelog").filter(f"window_end = {to_epoch_millis(300)}")
    assert to_multiset(
        changes.select("batch_id", "is_add", "item_id", "cnt")
    ) == to_multiset([(0, True, 10, 1), (1, False, 10, 1), (1, True, 20, 2)])


def test_session_continues_when_inactivity_equals_gap(inbox, job):
    inbox.add_events([make_event(1, 10, 0), make_event(2, 10, 1800)])
    assert users.sessions(job).collect() == []
    inbox.add_events([make_event(1, 10, 1800, "buy"), make_event(1, 10, 3601)])
    assert to_multiset(users.sessions(job)) == to_multiset(
        [(1, T0, T0 + 1800, 2, 1, 1), (2, T0 + 1800, T0 + 1800, 1, 1, 0)]
    )


def test_cart_is_abandoned_only_after_full_hour(inbox, job):
    carts = [make_event(1, 10, 899, "cart"), make_event(2, 10, 899, "cart")]
    inbox.add_events([*carts, make_event(3, 10, 4499, "buy")])
    assert users.abandoned_carts(job).collect() == []
    inbox.add_events([make_event(1, 10, 4499, "buy"), make_event(2, 10, 4500, "buy")])
    assert to_multiset(users.abandoned_carts(job)) == to_multiset(
        [(2, 2, 10, T0 + 899)]
    )


def test_rerun_loads_only_new_files_and_quarantines_malformed_lines(inbox, job):
    # The malformed lines are synthetic test data.
    first_file = inbox.add_lines(
        ["not a line", line(make_event(1, 10, 0)), "", "1,2,3,pv,x"]
    )
    ingest.load_log(job)
    inbox.add_log([make_event(2, 10, 1)])
    assert to_multiset(ingest.load_log(job).drop("event_time")) == to_multiset(
        [make_event(1, 10, 0), make_event(2, 10, 1)]
    )
    rejects = table(job, "rejects").collect()
    assert all(row.file_name.endswith(first_file.name) for row in rejects)
    assert sorted((row.line_no, row.reason) for row in rejects) == [
        (1, "too_few_fields"),
        (3, "too_few_fields"),
        (4, "bad_ts"),
    ]


def test_dead_letters_are_deduplicated_on_redelivery(inbox, job):
    # The malformed messages are synthetic test data.
    values = [line(make_event(1, 10, 0)), "1,2,3,pv,4\n", None]
    topic_messages = [
        ("hotitems", 0, offset, None, value, 0) for offset, value in enumerate(values)
    ]
    for _ in range(2):
        inbox.add_rows("topic_messages", topic_messages)
        consumed = ingest.consume_topic(job)
        assert to_multiset(consumed) == to_multiset([(0, 0, *make_event(1, 10, 0))])
    dead_letters = table(job, "dead_letters").select("msg_offset", "reason")
    assert to_multiset(dead_letters) == to_multiset([(1, "bad_ts"), (2, "no_text")])
    assert set(table(job, "offsets").select("word_no", "word").collect()) == {
        (0, 0b111)
    }


def test_events_with_invalid_timestamps_are_quarantined(inbox, job):
    inbox.add_events([(1, 10, 1, "pv", ts) for ts in (None, -1, 0, 0, 10**10)])
    assert to_multiset(ingest.dedupe_events(job).select("ts")) == to_multiset([(0,)])
    assert to_multiset(table(job, "untimed").select("log_id")) == to_multiset(
        [(1,), (2,), (5,)]
    )


def test_strict_load_rejects_entire_file_with_malformed_line(inbox, job):
    # The malformed line is synthetic test data.
    inbox.add_lines([line(make_event(1, 10, 0)), "1,2,x,pv,4"])
    inbox.add_log([make_event(2, 10, 1), make_event(2, 10, 1)])
    for _ in range(2):
        load_statuses = ingest.load_clean_files(job).drop("file_name")
        assert to_multiset(load_statuses) == to_multiset(
            [(2, 1, 2, "failed", 0), (2, 0, None, "loaded", 2)]
        )
        assert [row.user_id for row in table(job, "events").collect()] == [2, 2]


def test_multipart_file_gets_single_load_status(inbox, job):
    # The malformed line is synthetic test data.
    parquet_job = replace(job, log_format="parquet", batch_limit=1)
    inbox.add_rows("log_lines", [("a", 1, line(make_event(1, 10, 0)))])
    inbox.add_rows("log_lines", [("a", 2, "broken")])
    assert to_multiset(ingest.load_clean_files(parquet_job)) == to_multiset(
        [("a", 2, 1, 2, "failed", 0)]
    )
    inbox.add_rows("log_lines", [("a", 3, line(make_event(1, 10, 0)))])
    with pytest.raises(StreamingQueryException, match="has had its verdict"):
        ingest.load_clean_files(parquet_job)
    assert table(job, "events").isEmpty()


def test_fail_fast_load_keeps_rows_before_error_and_fails_on_rerun(inbox, job):
    # The malformed lines are synthetic test data.
    malformed_file = inbox.add_lines(
        [line(make_event(1, 10, 0)), "1,2,x,pv,4", line(make_event(9, 10, 0)), ""]
    )
    for expected in (
        [(1, 1), (2, 1), (2, 2)],
        [(1, 1), (2, 1), (2, 2), (2, 1), (2, 2)],
    ):
        inbox.add_log([make_event(2, 10, 1)] * 2)
        with pytest.raises(
            ingest.MalformedLogError, match=f"{malformed_file.name}:2: bad_category_id"
        ):
            ingest.load_or_fail(job)
        assert to_multiset(
            table(job, "events").select("user_id", "line_no")
        ) == to_multiset(expected)


def test_strict_job_fails_on_malformed_line(inbox, job):
    strict_job = replace(job, strict=True)
    inbox.add_log([make_event(1, 10, 0), make_event(1, 10, 3600)])
    assert traffic.page_views(strict_job).count() == 1
    # The malformed line is synthetic test data.
    inbox.add_lines(["1,2,x,pv,4"])
    with pytest.raises(StreamingQueryException, match="bad_category_id"):
        traffic.page_views(strict_job)


def test_long_running_job_processes_new_files_until_stopped(
    spark, inbox, job, tmp_path
):
    totals = job.table("totals", "metric string, window_end bigint, cnt bigint")
    staged_file = StreamInputDir(tmp_path / "drafts").add_log(
        [make_event(1, 10, 0), make_event(1, 10, 3600)]
    )
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            traffic.page_views, replace(job, until="stopped", trigger_seconds=1)
        )
        try:
            deadline = time.monotonic() + 120
            while len(spark.streams.active) < 2 and time.monotonic() < deadline:
                time.sleep(0.2)
            staged_file.rename(f"{inbox.path}/{staged_file.name}")
            while (
                not (totals.next_batch_id() or future.done())
                and time.monotonic() < deadline
            ):
                time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.stop()
        assert to_multiset(future.result()) == to_multiset(
            [("pv", to_epoch_millis(3600), 1)]
        )
