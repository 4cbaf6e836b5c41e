"""Test the live leaderboard's shuffle volume and handling of edge-case rows."""

import random
from dataclasses import replace

import pytest

from footfall.operators.hot_items import hot_items
from footfall.streaming.hot_items import live_board
from footfall.streaming.job import StreamJob
from tests.support import (
    T0,
    StreamInputDir,
    to_multiset,
    make_event,
    make_events_df,
    get_shuffle_metrics,
)


def patch_block_key_order(monkeypatch):
    monkeypatch.setattr("footfall.streaming.hot_items.BLOCK_KEYS", ("block", "item_id"))


@pytest.fixture
def leaders_of(spark, tmp_path, monkeypatch):
    """Return a function that builds the live ranking as a batch query to expose its shuffles."""

    def build_batch_ranking(events):
        flows = []
        monkeypatch.setattr(StreamJob, "events", lambda _: events)
        monkeypatch.setattr(StreamJob, "run", lambda _, flow: flows.append(flow))
        live_board(StreamJob(spark, "unread", str(tmp_path / "out")))
        (flow,) = flows
        return flow.summarize(flow.stream)

    return build_batch_ranking


def test_items_with_varied_counts_are_pruned_before_ranking_shuffle(spark, leaders_of):
    rng = random.Random(1)
    views = [
        make_event(1, item, rng.randrange(3600))
        for item in range(10_000)
        for _ in range(8)
    ]
    events = make_events_df(spark, views)
    ranking = leaders_of(events)
    assert to_multiset(ranking) == to_multiset(hot_items(events))
    *_, ranking_shuffle, state_shuffle = get_shuffle_metrics(ranking)
    assert ranking_shuffle.rows < state_shuffle.rows / 5


def test_item_first_key_order_reduces_state_shuffle_bytes(
    spark, leaders_of, monkeypatch
):
    rng = random.Random(1)
    events = make_events_df(
        spark, [make_event(1, rng.randrange(10**6), n // 3) for n in range(30_000)]
    )

    def measure_state_shuffle_bytes():
        ranking = leaders_of(events)
        ranking.collect()
        return get_shuffle_metrics(ranking)[-1].bytes

    item_first_bytes = measure_state_shuffle_bytes()
    patch_block_key_order(monkeypatch)
    assert item_first_bytes < 0.85 * measure_state_shuffle_bytes()


@pytest.mark.parametrize("horizon", [0, 86_400])
def test_resumes_from_state_with_different_key_order(
    spark, tmp_path, monkeypatch, horizon
):
    input_dir = StreamInputDir(tmp_path / "in")
    job = StreamJob(
        spark, input_dir.path, str(tmp_path / "out"), until="caught-up", horizon=horizon
    )
    views = [make_event(1, 10, 0), make_event(1, 20, 600)]
    input_dir.add_events(views)
    with monkeypatch.context() as patch:
        patch_block_key_order(patch)
        live_board(job)
    input_dir.add_events(views)
    assert to_multiset(live_board(job)) == to_multiset(
        hot_items(make_events_df(spark, views * 2))
    )


def test_matches_batch_ranking_with_nulls_duplicates_and_gaps(spark, tmp_path):
    input_dir = StreamInputDir(tmp_path / "in")
    job = StreamJob(spark, input_dir.path, str(tmp_path / "out"), until="caught-up")
    invalid_events = [
        make_event(1, None, 0),
        make_event(1, 9, 0, None),
        (1, 9, 1, "pv", None),
    ]
    invalid_events += [(1, 9, 1, "pv", -1), (1, 9, 1, "pv", T0 * 1000)]
    input_dir.add_events(invalid_events)
    assert live_board(job, n=2).isEmpty()

    # Item 1 has the same count before and after a gap, and item 2 before and after a peak.
    initial_events = [
        make_event(None, 1, 0),
        make_event(1, 1, 4500),
        make_event(1, 2, 900),
        make_event(1, 2, 3900),
    ]
    late_events = [make_event(2, 3, 300)] * 2 + [
        make_event(2, 4, 0),
        (2, 4, None, "pv", 0),
    ]
    input_dir.add_events(initial_events)
    live_board(job, n=2)
    input_dir.add_events(late_events)
    expected = hot_items(
        make_events_df(spark, invalid_events + initial_events + late_events), n=2
    )
    assert to_multiset(live_board(replace(job, until="end"), n=2)) == to_multiset(
        expected
    )
