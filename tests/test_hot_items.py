"""Test sliding-window counts and rankings."""

from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.functions.time import SlidingWindow, event_time
from footfall.jobs.exports import export_item_counts
from footfall.operators import hot_items, traffic
from footfall.streaming.hot_items import RANK_COUNTS_STATEMENT, RANK_STREAM_STATEMENT
from tests import golden
from tests.support import to_multiset, make_events_df, to_epoch_millis

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)

windows = st.integers(1, 7).flatmap(
    lambda slide: st.integers(slide, 25).map(lambda size: SlidingWindow(size, slide))
)
view_lists = st.lists(
    st.tuples(
        st.integers(1, 3),
        st.integers(1, 6),
        st.just(1),
        st.just("pv"),
        st.integers(0, 60),
    ),
    min_size=25,
    max_size=60,
)


def brute_force_viewers_by_window(views, window):
    """Group the user ID of each view by window end and item, checking every window."""
    viewers = defaultdict(lambda: defaultdict(list))
    for start in range(-window.size * window.slide, 61, window.slide):
        for user, item, _, _, ts in views:
            if start <= ts < start + window.size:
                viewers[(start + window.size) * 1000][item].append(user)
    return viewers


def test_golden_counts_and_rankings(spark):
    events = make_events_df(spark, golden.EVENTS)
    counts = hot_items.item_counts(events).collect()
    assert (len(counts), sum(row.cnt for row in counts)) == (105, 12 * 13)

    ranking = hot_items.hot_items(events).orderBy("row_num").collect()
    assert len(ranking) == 95
    for window_end, expected in golden.EXPECTED_RANKINGS.items():
        assert [
            (row.item_id, row.cnt) for row in ranking if row.window_end == window_end
        ] == expected


def test_golden_report(spark):
    ranking = hot_items.hot_items(make_events_df(spark, golden.EVENTS))
    reports = dict(hot_items.build_ranking_reports(ranking).collect())
    assert len(reports) == 24
    assert reports[to_epoch_millis(300)] == golden.EXPECTED_FIRST_REPORT


def test_both_sql_statements_match_batch_ranking(spark):
    events = make_events_df(spark, golden.EVENTS).withColumn("event_time", event_time())
    expected = hot_items.hot_items(events)
    from_counts = spark.sql(
        RANK_COUNTS_STATEMENT, counts=hot_items.item_counts(events), n=5
    )
    from_events = spark.sql(
        RANK_STREAM_STATEMENT, view=events, size=3600, slide=300, n=5, shards=3
    )
    for ranking in (from_counts, from_events):
        assert to_multiset(ranking.select(expected.columns)) == to_multiset(expected)


def test_exports_item_counts_as_text(spark, tmp_path):
    export_item_counts(make_events_df(spark, golden.EVENTS), str(tmp_path / "counts"))
    records = [row.value for row in spark.read.text(str(tmp_path / "counts")).collect()]
    assert len(records) == 105
    assert "ItemViewCount{itemId=10, windowEnd=1704067500000, count=2}" in records


@few_examples
@given(views=view_lists, window=windows, n=st.integers(1, 3))
def test_ranking_matches_brute_force(spark, views, window, n):
    expected = []
    for window_end, viewers_by_item in brute_force_viewers_by_window(
        views, window
    ).items():
        top_items = sorted(
            viewers_by_item, key=lambda item: (-len(viewers_by_item[item]), item)
        )[:n]
        expected += [
            (window_end, item, len(viewers_by_item[item]), rank)
            for rank, item in enumerate(top_items, 1)
        ]
    assert to_multiset(
        hot_items.hot_items(make_events_df(spark, views), window, n)
    ) == Counter(expected)


@few_examples
@given(views=view_lists, window=windows)
def test_sliding_traffic_matches_brute_force(spark, views, window):
    expected = []
    for window_end, viewers_by_item in brute_force_viewers_by_window(
        views, window
    ).items():
        users = [user for viewers in viewers_by_item.values() for user in viewers]
        expected.append((window_end, len(users), len(set(users))))
    assert to_multiset(
        traffic.compute_sliding_traffic(make_events_df(spark, views), window)
    ) == Counter(expected)


@pytest.mark.parametrize("size, slide", [(60, 0), (60, 61), (-5, -5)])
def test_rejects_invalid_window_size_or_slide(size, slide):
    with pytest.raises(ValueError):
        SlidingWindow(size, slide)
