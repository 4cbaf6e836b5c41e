"""Tests for ranking by unique visitors, which aggregates skewed and non-skewed items separately."""

import random
from collections import Counter

import pytest

from footfall import session
from footfall.functions.time import SlidingWindow
from footfall.operators import skew
from footfall.operators.hot_items import rank_items_by_visitors
from tests.odd_data import LONG_MAX, LONG_MIN
from tests.support import to_multiset, make_events_df, get_shuffle_metrics
from tests.test_hot_items import brute_force_viewers_by_window

VIEW_COUNT = 30_000


def measure_ranking_shuffles(spark, user_expr, item_expr):
    """Rank 30 minutes of generated views and return the shuffle metrics.

    ``user_expr`` and ``item_expr`` are SQL expressions over a sequential ``id`` column.
    """
    events = spark.range(0, VIEW_COUNT, 1, 4).selectExpr(
        f"{user_expr} AS user_id",
        f"{item_expr} AS item_id",
        "'pv' AS behavior",
        "id % 1801 AS ts",
    )
    ranking = rank_items_by_visitors(events)
    ranking.collect()
    return get_shuffle_metrics(ranking)


def get_widest_shuffle(shuffles):
    return max(shuffles, key=lambda shuffle: shuffle.partitions)


def test_views_of_non_skewed_items_are_shuffled_once(spark):
    shuffles = measure_ranking_shuffles(spark, "id", "id % 10000")
    assert sum(shuffle.rows for shuffle in shuffles) < 1.5 * VIEW_COUNT


def test_shuffle_partitions_scale_with_view_count(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 4000)
    item_shuffle = get_widest_shuffle(
        measure_ranking_shuffles(spark, "id", "id % 10000")
    )
    assert item_shuffle.rows / item_shuffle.partitions == 1000


@pytest.mark.parametrize(
    "user", ["id", "if(id % 3 = 0, 7, id)"], ids=["crowd", "reloads"]
)
def test_skewed_item_is_excluded_from_item_shuffle(spark, monkeypatch, user):
    monkeypatch.setattr(session, "TASK_ROWS", 4000)
    item_shuffle = get_widest_shuffle(
        measure_ranking_shuffles(spark, user, "if(id % 3 = 0, 0, id)")
    )
    assert 0.6 * VIEW_COUNT < item_shuffle.rows <= 2 / 3 * VIEW_COUNT


@pytest.mark.parametrize(
    "hot_share", [0, 0.5, 99], ids=["all_hot", "one_hot", "none_hot"]
)
@pytest.mark.parametrize(
    "window", [SlidingWindow(12, 4), SlidingWindow(10, 6)], ids=str
)
def test_ranking_matches_brute_force_with_nulls_duplicates_and_edge_cases(
    spark, monkeypatch, window, hot_share
):
    monkeypatch.setattr(skew, "HOT_SHARE", hot_share)
    rng = random.Random(1)
    users = [LONG_MIN, -1, 0, 1, 2, LONG_MAX]
    items = [LONG_MIN, LONG_MAX, *range(18), *[7] * 10]
    views = [
        (rng.choice(users), rng.choice(items), 1, "pv", n % 61) for n in range(300)
    ]
    views += views[:100]
    invalid_events = [(None, 3, 1, "pv", 5), (1, None, 1, "pv", 5), (1, 3, 1, None, 5)]
    invalid_events += [(9, 3, 1, "pv", ts) for ts in (None, -1, LONG_MIN, LONG_MAX)]

    expected = Counter()
    for end, viewers in brute_force_viewers_by_window(views, window).items():
        totals = sorted(
            (-len(set(user_ids)), item, len(user_ids))
            for item, user_ids in viewers.items()
        )
        expected.update(
            (end, item, -neg_uv, pv, rank)
            for rank, (neg_uv, item, pv) in enumerate(totals[:5], 1)
        )
    assert (
        to_multiset(
            rank_items_by_visitors(
                make_events_df(spark, views + invalid_events), window
            )
        )
        == expected
    )
    assert rank_items_by_visitors(
        make_events_df(spark, invalid_events), window
    ).isEmpty()
