"""Tests that streaming state does not grow with the number of users and items in a window."""

from dataclasses import replace

import pytest
from pyspark.sql.streaming import StreamingQuery

from footfall.operators.hot_items import hot_items
from footfall.streaming.hot_items import sql_ranking
from footfall.streaming.job import StreamJob
from footfall.streaming.users import burst_alerts
from tests.support import (
    StreamInputDir,
    to_multiset,
    make_event,
    make_events_df,
    to_epoch_millis,
)


@pytest.fixture
def state_updates(monkeypatch):
    """Collect the number of state rows updated per operator and micro-batch as queries stop."""
    updates, original_stop = [], StreamingQuery.stop

    def record_and_stop(query):
        for progress in query.recentProgress:
            updates.extend(
                operator.numRowsUpdated for operator in progress.stateOperators
            )
        original_stop(query)

    monkeypatch.setattr(StreamingQuery, "stop", record_and_stop)
    return updates


def test_sql_ranking_keeps_one_state_row_per_window(spark, tmp_path, state_updates):
    inbox = StreamInputDir(tmp_path / "in")
    job = StreamJob(
        spark, inbox.path, str(tmp_path / "out"), until="caught-up", delay=60
    )
    first_batch = [make_event(1, item, 0) for item in range(100)] + [
        make_event(1, 1, 330, "buy")
    ]
    second_batch = [make_event(2, 77, 299), make_event(2, 78, 300)]
    inbox.add_log(first_batch)
    assert sql_ranking(job).isEmpty()
    inbox.add_log(second_batch)
    expected = hot_items(make_events_df(spark, first_batch + second_batch))
    assert to_multiset(
        sql_ranking(replace(job, until="end")).select(expected.columns)
    ) == to_multiset(expected)
    assert max(state_updates) == 13


def test_burst_alerts_keep_one_state_row_per_minute(spark, tmp_path, state_updates):
    inbox = StreamInputDir(tmp_path / "in")
    job = StreamJob(spark, inbox.path, str(tmp_path / "out"), until="caught-up")
    inbox.add_events(
        [make_event(user, item, item) for user in range(10) for item in range(19)]
    )
    assert burst_alerts(job).isEmpty()
    inbox.add_events([make_event(1, None, 59), make_event(2, 1, 60)])
    expected = to_multiset([(to_epoch_millis(60), 1, 20, 19)])
    assert to_multiset(burst_alerts(job)) == expected
    late_events = [make_event(3, 1, 30)] * 20
    inbox.add_events(late_events + [make_event(2, 1, 61)] * 19)
    expected += to_multiset([(to_epoch_millis(120), 2, 20, 1)])
    assert to_multiset(burst_alerts(replace(job, until="end"))) == expected
    assert max(state_updates) == 2
