"""Tests for page view counts, exact unique visitor counts and the visitor bitmap."""

import random
from collections import defaultdict
from itertools import accumulate

import pytest

from footfall import session
from footfall.functions.bitmap import visitor_bit_offset
from footfall.jobs.exports import export_traffic
from footfall.operators import bitmaps, traffic
from footfall.sources.tables import read_table
from tests import golden
from tests.support import to_multiset, make_event, make_events_df, get_shuffle_metrics

EXPECTED_BIT_OFFSETS = {
    0: 48,
    42: 3222,
    -7: 2800,
    543462: 398203944,
    1386072: 506989027,
    3000800: 506989027,
    2**63 - 1: 206843804,
    None: None,
}


def compute_bit_offsets(spark, users, **kwargs):
    events = make_events_df(spark, [make_event(user, 1, 0) for user in users])
    return dict(events.select("user_id", visitor_bit_offset(**kwargs)).collect())


def test_totals_match_golden_data(spark):
    events = make_events_df(spark, golden.EVENTS)
    assert to_multiset(traffic.page_views(events)) == to_multiset(
        golden.EXPECTED_PAGE_VIEWS
    )
    assert to_multiset(traffic.unique_visitors(events)) == to_multiset(
        golden.EXPECTED_VISITORS
    )
    assert to_multiset(bitmaps.count_bitmap_visitors(events)) == to_multiset(
        golden.EXPECTED_BITMAP_VISITORS
    )


def test_bit_offsets_match_known_values(spark):
    assert compute_bit_offsets(spark, EXPECTED_BIT_OFFSETS) == EXPECTED_BIT_OFFSETS


@pytest.mark.parametrize("size_log2", [1, 29, 32])
def test_bit_offsets_match_reference_hash_for_all_id_lengths(spark, size_log2):
    rng = random.Random(0)
    magnitudes = [
        10**n + delta for n in range(19) for delta in (-1, 0, rng.randrange(10**n))
    ]
    users = [*magnitudes, *(-magnitude for magnitude in magnitudes), -(2**63)]
    assert compute_bit_offsets(spark, users, size_log2=size_log2) == {
        user: sum(ord(c) * 61**power for power, c in enumerate(reversed(str(user))))
        % 2**size_log2
        for user in users
    }


def test_partial_counts_are_balanced_for_duplicate_views(spark):
    (row,) = traffic.compute_page_view_partials(
        make_events_df(spark, [make_event(1, 1, 0)] * 1000)
    ).collect()
    assert len(row.partials) == 10 and max(row.partials) <= 200
    assert row.cnt == sum(row.partials) == 1000


def test_partial_counts_sum_to_page_view_totals(spark, odd_tables):
    events = read_table(spark, odd_tables, "behavior_log")
    rows = traffic.compute_page_view_partials(events).collect()
    assert all(row.running == list(accumulate(row.partials)) for row in rows)
    assert to_multiset(
        [("pv", row.window_end, row.running[-1]) for row in rows]
    ) == to_multiset(traffic.page_views(events))


def test_traffic_records_are_written_one_per_line(spark, tmp_path):
    export_traffic(make_events_df(spark, golden.EVENTS), str(tmp_path / "report"))
    assert sorted(
        row.value for row in spark.read.text(str(tmp_path / "report")).collect()
    ) == [
        "PageViewCount{url='pv', windowEnd=1704070800000, count=9}",
        "PageViewCount{url='pv', windowEnd=1704074400000, count=4}",
        "PageViewCount{url='uv', windowEnd=1704070800000, count=5}",
        "PageViewCount{url='uv', windowEnd=1704074400000, count=3}",
    ]


def test_rollup_avoids_row_explosion_and_limits_task_size(spark, monkeypatch):
    rng = random.Random(4)
    users = [None, *range(300)]
    categories = [None, 1, 2]
    hours = [0, 1, 23, 24, 25, 72]
    events = [
        make_event(
            rng.choice(users),
            1,
            rng.choice(hours) * 3600,
            category=rng.choice(categories),
        )
        for _ in range(2000)
    ]
    viewers = defaultdict(list)
    for user, _, category, _, ts in events:
        for grain, period_start in {
            "hour": ts,
            "day": ts - ts % 86_400,
            "all": 0,
        }.items():
            for category_label in (str(category or "unknown"), "site"):
                viewers[grain, period_start * 1000, category_label].append(user)
    expected = to_multiset(
        [(*key, len(ids), len(set(ids) - {None})) for key, ids in viewers.items()]
    )
    rollup = traffic.compute_traffic_rollup(make_events_df(spark, events))
    assert to_multiset(rollup) == expected
    assert max(shuffle.rows for shuffle in get_shuffle_metrics(rollup)) <= len(events)

    monkeypatch.setattr(session, "TASK_ROWS", 100)
    rollup = traffic.compute_traffic_rollup(make_events_df(spark, events))
    assert to_multiset(rollup) == expected
    assert max(shuffle.partitions for shuffle in get_shuffle_metrics(rollup)) == 20
