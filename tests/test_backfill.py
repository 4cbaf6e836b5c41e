"""Tests for the backfill jobs: stored output, idempotency and recovery after interruption."""

import pytest

from footfall.jobs import backfill
from footfall.operators.hot_items import hot_items
from footfall.operators.traffic import compute_traffic
from footfall.sinks.boards import RankingSink
from tests import golden
from tests.support import to_multiset, make_event, make_events_df, to_epoch_millis

BACKFILL_EVENTS = [
    make_event(7, 60, 1501),
    make_event(1, 60, 1502),
    make_event(None, 80, 20_000),
    (1, 1, None, "pv", None),
]


@pytest.fixture
def events(spark):
    return make_events_df(spark, golden.EVENTS)


@pytest.fixture
def uploads(spark):
    return make_events_df(spark, BACKFILL_EVENTS * 2 + golden.EVENTS[:3])


@pytest.fixture
def merged(spark):
    return make_events_df(spark, golden.EVENTS + BACKFILL_EVENTS)


def test_merge_uploads_is_idempotent(events, uploads, tmp_path):
    expected = [(*e, "log") for e in golden.EVENTS] + [
        (*e, "backfill") for e in BACKFILL_EVENTS
    ]
    for _ in range(2):
        assert to_multiset(
            backfill.merge_uploads(events, uploads, str(tmp_path))
        ) == to_multiset(expected)


def test_restate_traffic_applies_corrections_once(events, uploads, merged, tmp_path):
    changes_df = backfill.restate_traffic(events, uploads, str(tmp_path))
    assert to_multiset(changes_df) == to_multiset(
        [(golden.FIRST_HOUR, 9, 11, 5, 6), (to_epoch_millis(21_600), 0, 1, 0, 0)]
    )
    assert backfill.restate_traffic(events, uploads, str(tmp_path)).collect() == []
    assert to_multiset(
        backfill.get_or_create_traffic_table(events, str(tmp_path)).read()
    ) == to_multiset(compute_traffic(merged))


def test_interrupted_revision_completes_on_retry_without_new_changes(
    spark, events, uploads, merged, tmp_path, monkeypatch
):
    def interrupt_apply(self, batch_id):
        raise InterruptedError

    sink = RankingSink(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(RankingSink, "apply", interrupt_apply)
        backfill.revise_ranking(events, uploads, str(tmp_path))
    assert to_multiset(sink.read()) == to_multiset(hot_items(events))

    assert backfill.revise_ranking(events, uploads, str(tmp_path)).collect() == []
    assert to_multiset(sink.read()) == to_multiset(hot_items(merged))
