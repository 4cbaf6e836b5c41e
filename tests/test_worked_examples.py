"""Tests that compare operator output on small synthetic datasets with hand-computed results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from footfall.functions.time import DAY, HOUR, SlidingWindow
from footfall.operators import (
    audience,
    audits,
    baskets,
    browsing,
    lateness,
    shopping,
    trends,
)
from footfall.operators.traffic import detect_traffic_anomalies
from footfall.sinks.boards import RANKING_SCHEMA
from tests.support import (
    T0,
    to_multiset,
    make_event,
    make_events_df,
    make_df,
    to_epoch_millis,
)

NEW_YEAR = date(2024, 1, 1)
NEXT_DAY = date(2024, 1, 2)


@pytest.fixture
def log(spark):
    return lambda *events: make_events_df(spark, events)


@pytest.fixture
def received(spark):
    """Return a factory that builds an events DataFrame from (fields, arrival) pairs.

    Arrival times are in seconds after T0.
    """

    def build(*pairs):
        rows = [
            (log_id, *fields, (T0 + arrival) * 10**6)
            for log_id, (fields, arrival) in enumerate(pairs)
        ]
        return make_df(spark, "behavior_log", rows)

    return build


@pytest.fixture
def ranking(spark):
    rows = [
        (300, 10, 5, 1),
        (300, 20, 4, 2),
        (600, 20, 7, 1),
        (600, 10, 6, 2),
        (1200, 10, 1, 1),
    ]
    return spark.createDataFrame(
        [(to_epoch_millis(end), *rest) for end, *rest in rows], RANKING_SCHEMA
    )


def make_item_views(item, pane, viewer_count):
    return [make_event(user, item, 300 * pane) for user in range(viewer_count)]


def make_steady_traffic(panes):
    return [
        view
        for pane in panes
        for view in make_item_views(1, pane, 10) + make_item_views(2, pane, 20)
    ]


def test_surge_detection_flags_flash_sales_but_not_reloads(log):
    sale_views = make_item_views(3, 5, 11) + make_item_views(3, 14, 6)
    reloads = [make_event(1, 4, 300 * 15)] * 50
    surges = trends.detect_surges(
        log(*make_steady_traffic(range(-12, 16)), *sale_views, *reloads)
    )
    assert to_multiset(surges) == to_multiset(
        [(to_epoch_millis(1800), 3, 11, 1 / 12), (to_epoch_millis(4500), 3, 6, 1.0)]
    )


@pytest.mark.parametrize("strays", [[], [make_event(1, 9, 300 * 35)]])
def test_surge_detection_ignores_outage_recovery(log, strays):
    assert trends.detect_surges(
        log(*make_steady_traffic([*range(14), *range(40, 54)]), *strays)
    ).isEmpty()


def test_rank_changes(ranking):
    expected = [
        (300, 10, 1, None, "enter"),
        (300, 20, 2, None, "enter"),
        (600, 20, 1, 2, "up"),
        (600, 10, 2, 1, "down"),
        (900, 20, None, 1, "leave"),
        (900, 10, None, 2, "leave"),
        (1200, 10, 1, None, "enter"),
        (1500, 10, None, 1, "leave"),
    ]
    assert to_multiset(trends.find_rank_changes(ranking)) == to_multiset(
        [(to_epoch_millis(end), *rest) for end, *rest in expected]
    )


def test_ranking_streaks(ranking):
    assert to_multiset(trends.find_ranking_streaks(ranking)) == to_multiset(
        [
            (10, to_epoch_millis(300), to_epoch_millis(600), 2, 1, 6),
            (20, to_epoch_millis(300), to_epoch_millis(600), 2, 1, 7),
            (10, to_epoch_millis(1200), to_epoch_millis(1200), 1, 1, 1),
        ]
    )


def test_purchases_by_rank(log, ranking):
    purchases = [(1, 10, 299), (1, 10, 300), (1, 20, 600), (2, 10, 899), (3, 10, 900)]
    result = trends.count_purchases_by_rank(
        log(*(make_event(*purchase, "buy") for purchase in purchases)), ranking
    )
    assert to_multiset(result) == to_multiset(
        [(NEW_YEAR, 0, 2, 2), (NEW_YEAR, 1, 2, 1), (NEW_YEAR, 2, 1, 1)]
    )


def test_trending_items(log):
    views = [(10, 0), (10, 1), (10, 1), (10, 1), (20, 0), (20, 1), (10, 3)]
    result = trends.find_trending_items(
        log(*(make_event(1, item, hour * HOUR) for item, hour in views))
    )
    assert to_multiset(result) == to_multiset(
        [
            (to_epoch_millis(HOUR), 10, 1, 0, 1, 1),
            (to_epoch_millis(HOUR), 20, 1, 0, 1, 2),
            (to_epoch_millis(2 * HOUR), 10, 3, 1, 2, 1),
            (to_epoch_millis(4 * HOUR), 10, 1, 0, 1, 1),
        ]
    )


def test_decayed_popularity(log):
    events = log(
        make_event(1, 10, 0), make_event(1, 10, DAY), make_event(1, 20, 2 * DAY)
    )
    expected = [(10, 2, T0 + DAY, 0.75), (20, 1, T0 + 2 * DAY, 1.0)]
    assert to_multiset(trends.compute_decayed_popularity(events)) == to_multiset(
        expected
    )


def test_view_concentration(log):
    counts = [8, 3, 2, 2, 1, 1, 1, 1, 1]
    events = log(
        *(
            view
            for item, view_count in enumerate(counts)
            for view in make_item_views(item, 0, view_count)
        )
    )
    assert to_multiset(trends.compute_view_concentration(events)) == to_multiset(
        [(NEW_YEAR, 20, 9, 0.8, 2, 7)]
    )


def test_traffic_anomalies(received):
    baseline_times = [
        day * DAY + hour * HOUR for day in range(4) for hour in range(3)
    ] * 2
    last_day_times = [4 * DAY] * 4 + [4 * DAY + 2 * HOUR] * 3
    events = received(
        *((make_event(1, 10, ts), ts + HOUR) for ts in baseline_times + last_day_times)
    )
    assert to_multiset(detect_traffic_anomalies(events)) == to_multiset(
        [
            (to_epoch_millis(4 * DAY + HOUR), 4, 2, "spike"),
            (to_epoch_millis(4 * DAY + 2 * HOUR), 0, 2, "drop"),
        ]
    )


def test_late_data_simulations(log):
    events = log(
        make_event(1, 10, 0),
        make_event(1, 10, 3660, "buy"),
        make_event(2, 20, 3599),
        make_event(2, 20, 3600),
    )
    assert to_multiset(lateness.simulate_streaming_traffic(events)) == to_multiset(
        [(to_epoch_millis(HOUR), 1, 1, 1), (to_epoch_millis(2 * HOUR), 1, 1, 0)]
    )
    assert to_multiset(
        lateness.compare_allowed_lateness(events, allowances=[60, 61])
    ) == to_multiset([(60, 1, 1, 1 / 3), (61, 0, 0, 0.0)])
    counts = [(1800, 10, 1), (3600, 10, 1), (5400, 20, 2), (7200, 20, 1)]
    assert to_multiset(
        lateness.simulate_streaming_hot_items(events, SlidingWindow(HOUR, 1800))
    ) == to_multiset(
        [
            (to_epoch_millis(end), item, view_count, 1)
            for end, item, view_count in counts
        ]
    )


def test_arrival_gaps(received):
    gaps = audits.find_arrival_gaps(
        received(
            *((make_event(1, 10, 0), arrival) for arrival in (0, 599, 1199, 3 * DAY))
        )
    )
    gap_bounds = (F.unix_seconds(name) - T0 for name in ("silent_from", "silent_until"))
    expected = [(599, 1199, 600), (1199, 3 * DAY, 3 * DAY - 1199)]
    assert to_multiset(gaps.select(*gap_bounds, "seconds")) == to_multiset(expected)


def test_category_changes(log):
    history = [(5, 2), (0, 1), (6, None), (7, 2), (7, 1)]
    events = log(
        *(make_event(1, 10, ts, category=category) for ts, category in history)
    )
    expected = [(1, 10, T0 + 5, 1, 2), (5, 10, T0 + 7, 2, 1)]
    assert to_multiset(audits.find_category_changes(events)) == to_multiset(expected)


def test_data_quality_profile(received):
    valid = make_event(1, 10, 0)
    invalid = (None, None, None, "PV", -1)
    assert to_multiset(
        audits.profile_data_quality(
            received((valid, 0), (invalid, 1), (invalid, 2), (valid, DAY))
        )
    ) == to_multiset([(NEW_YEAR, 3, 2, 2, 2, 2, 2, 1), (NEXT_DAY, 1, 0, 0, 0, 0, 0, 1)])


def test_offset_audit(spark):
    rows = [("t", 0, offset, None, "", 0) for offset in (3, 4, 4, 9, 200)]
    audit = audits.audit_offsets(make_df(spark, "topic_messages", rows))
    assert to_multiset(audit) == to_multiset([("t", 0, 3, 200, 4, 1, 194, 190)])


def test_reconciliation(spark):
    lines = [("a", 1, "x"), ("a", 2, "lost"), ("a", 3, "y"), ("b", 1, "x")]
    messages = [
        ("hotitems", 0, offset, None, text, 0)
        for offset, text in zip((0, 1, 1, 2, 3), "xxxyy")
    ]
    tables = make_df(spark, "log_lines", lines), make_df(
        spark, "topic_messages", messages
    )
    assert to_multiset(audits.reconcile(*tables)) == to_multiset(
        [("a", 3, 1, 2, 1), ("b", 1, 0, None, 0)]
    )


def test_visit_quality(log):
    first_visit = [
        make_event(1, 10, 0),
        make_event(1, 10, 1800),
        make_event(1, 10, 2000, "buy"),
    ]
    events = log(
        *first_visit,
        make_event(1, 10, 3801),
        make_event(2, 10, DAY - 1),
        make_event(3, 10, 0, "fav")
    )
    assert to_multiset(browsing.compute_visit_quality(events)) == to_multiset(
        [(NEW_YEAR, 4, 1.0, 500.0, 0.75, 0.25)]
    )


def test_conversion_funnel(log):
    journeys = ["pv cart cart buy", "pv buy cart", "cart pv buy", "pv", "cart buy"]
    steps = [
        (user, *step)
        for user, journey in enumerate(journeys)
        for step in enumerate(journey.split())
    ]
    events = log(
        *(make_event(user, 10, ts, behavior) for user, ts, behavior in steps),
        make_event(1, 20, 0)
    )
    assert to_multiset(shopping.compute_conversion_funnel(events)) == to_multiset(
        [(10, 4, 2, 1, 0.25), (20, 1, 0, 0, 0.0)]
    )


def test_retention_cohorts(log):
    visits = [(1, 0), (1, 0), (2, 0), (1, 2), (3, 1), (3, 2)]
    cohorts = audience.compute_retention_cohorts(
        log(*(make_event(user, 10, day * DAY) for user, day in visits))
    )
    assert to_multiset(cohorts) == to_multiset(
        [
            (NEW_YEAR, 0, 2, 2, 1.0),
            (NEW_YEAR, 2, 1, 2, 0.5),
            (NEXT_DAY, 0, 1, 1, 1.0),
            (NEXT_DAY, 1, 1, 1, 1.0),
        ]
    )


@pytest.mark.parametrize("max_paired_items", [0, 2, 64])
def test_co_purchases(log, monkeypatch, max_paired_items):
    monkeypatch.setattr(baskets, "MAX_PAIRED_ITEMS", max_paired_items)
    purchases = {
        (1, 0): [1, 2, 2],
        (1, DAY): [1, 2, 3, 4],
        (2, 0): [3, 4, 5],
        (3, 0): [1],
    }
    events = log(
        *(
            make_event(user, item, ts, "buy")
            for user, ts in purchases
            for item in purchases[user, ts]
        )
    )
    assert to_multiset(baskets.find_co_purchases(events)) == to_multiset(
        [
            (1, 2, 2, 2 / 3, 4 / 3),
            (2, 1, 2, 1.0, 4 / 3),
            (3, 4, 2, 1.0, 2.0),
            (4, 3, 2, 1.0, 2.0),
        ]
    )
