"""Test the ML models for accuracy on held-out days, data leakage and edge-case handling."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall import session
from footfall.models.crawlers import compute_crawler_scores
from footfall.models.forecast import category_forecast
from footfall.models.propensity import purchase_propensity
from footfall.models.recommendations import recommend_items
from footfall.models.segments import segment_users
from footfall.operators import ordered
from footfall.operators.events import filter_usable_events, filter_views
from footfall.plans.predictions import CUTOFF
from footfall.sources.tables import read_table
from tests.support import (
    T0,
    to_multiset,
    make_event,
    make_events_df,
    make_df,
    make_log_rows,
    get_shuffle_metrics,
)

DAY = 86400
ODD_CUTOFF = T0 + 7 * DAY


@pytest.fixture(scope="module")
def events(spark, small_tables):
    return read_table(spark, small_tables, "behavior_log")


@pytest.fixture(scope="module")
def odd_events(spark, odd_tables):
    return read_table(spark, odd_tables, "behavior_log")


def group_items_by_user(events):
    items_by_user = defaultdict(set)
    for user, item in (
        filter_views(events, "user_id", "item_id")
        .select("user_id", "item_id")
        .collect()
    ):
        items_by_user[user].add(item)
    return items_by_user


def group_recommendations_by_user(recommendations):
    recs_by_user = defaultdict(list)
    for row in sorted(recommendations.collect()):
        recs_by_user[row.user_id].append(row.item_id)
        assert row.row_num == len(recs_by_user[row.user_id])
    return recs_by_user


def test_propensity_meets_auc_and_brier_score_thresholds(events):
    users = purchase_propensity(events, CUTOFF).toPandas()
    positives = users.bought.sum()
    negatives = (~users.bought).sum()
    auc = (users.score.rank()[users.bought].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )
    assert auc >= 0.75
    assert ((users.score - users.bought) ** 2).mean() < users.bought.var(ddof=0)


def test_propensity_scores_and_labels_all_known_users(odd_events):
    rows = filter_usable_events(odd_events, "user_id").collect()
    buyers = {
        r.user_id
        for r in rows
        if r.behavior == "buy" and 0 <= r.ts - ODD_CUTOFF < 3 * DAY
    }
    users = purchase_propensity(odd_events, ODD_CUTOFF).collect()
    assert {u.user_id: u.bought for u in users} == {
        r.user_id: r.user_id in buyers for r in rows if r.ts < ODD_CUTOFF
    }
    assert all(0 <= user.score <= 1 for user in users)


def test_recommendations_beat_popularity_baseline(events):
    seen = group_items_by_user(events.where(F.col("ts") < CUTOFF))
    holdout = group_items_by_user(events.where(F.col("ts") >= CUTOFF))
    viewer_counts = Counter(item for items in seen.values() for item in items)
    popular_items = sorted(viewer_counts, key=lambda item: (-viewer_counts[item], item))
    recs_by_user = group_recommendations_by_user(recommend_items(events, CUTOFF))

    hits = sum(not holdout[user].isdisjoint(recs_by_user[user]) for user in seen)
    baseline_hits = sum(
        not holdout[user].isdisjoint(
            [item for item in popular_items if item not in seen[user]][:10]
        )
        for user in seen
    )
    assert hits > 1.1 * baseline_hits


def test_recommendations_are_full_lists_of_unseen_items(odd_events):
    seen = group_items_by_user(odd_events.where(F.col("ts") < ODD_CUTOFF))
    all_items = set().union(*seen.values())
    recs_by_user = group_recommendations_by_user(
        recommend_items(odd_events, ODD_CUTOFF)
    )
    assert set(recs_by_user) <= set(seen)
    for user, items in seen.items():
        assert set(recs_by_user[user]) <= all_items - items
        assert (
            len(recs_by_user[user])
            == len(set(recs_by_user[user]))
            == min(10, len(all_items - items))
        )


@pytest.mark.parametrize("hot_group_rows", [3, 1000])
def test_recommendations_match_brute_force_scoring(spark, monkeypatch, hot_group_rows):
    monkeypatch.setattr(ordered, "HOT_GROUP_ROWS", hot_group_rows)
    rng = random.Random(5)
    seen = {
        user: {int(rng.expovariate(0.05)) for _ in range(user)} for user in range(1, 40)
    }
    views = [
        make_event(user, item, -1, category=item % 7)
        for user in seen
        for item in seen[user]
    ]
    viewer_counts = Counter(item for items in seen.values() for item in items)
    category_counts = Counter(item % 7 for item in viewer_counts.elements())

    def score(user, item):
        seen_in_category = sum(other % 7 == item % 7 for other in seen[user])
        return viewer_counts[item] * (
            seen_in_category / category_counts[item % 7] + 5 / len(views)
        )

    recs_by_user = group_recommendations_by_user(
        recommend_items(make_events_df(spark, views), T0, n=4)
    )
    for user, items in seen.items():
        expected_scores = sorted(
            (score(user, item) for item in viewer_counts.keys() - items), reverse=True
        )
        assert [score(user, item) for item in recs_by_user[user]] == pytest.approx(
            expected_scores[:4]
        )


def test_candidates_are_pruned_to_top_n_in_bounded_partitions(spark, monkeypatch):
    views = [
        make_event(u, (u * 7 + k) % 90, -1, category=u % 3)
        for u in range(30)
        for k in range(20)
    ]
    unsharded = recommend_items(make_events_df(spark, views), T0, n=4)
    expected = to_multiset(unsharded)
    assert get_shuffle_metrics(unsharded)[0].rows == 30 * 4

    monkeypatch.setattr(session, "TASK_ROWS", 100)
    monkeypatch.setattr("footfall.models.recommendations.LANE_ITEMS", 6)
    sharded = recommend_items(make_events_df(spark, views), T0, n=4)
    assert to_multiset(sharded) == expected
    top_n_shuffle, candidate_shuffle, *_ = get_shuffle_metrics(sharded)
    assert top_n_shuffle.rows > 30 * 4
    assert candidate_shuffle.rows / candidate_shuffle.partitions <= 100


def test_forecast_beats_zero_and_previous_day_baselines(events):
    views = filter_views(events).collect()
    hourly_counts = Counter(
        (row.category_id, (row.ts // 3600 + 1) * 3_600_000) for row in views
    )
    rows = category_forecast(events, CUTOFF).collect()
    assert all(row.actual == hourly_counts[row[:2]] for row in rows)

    def sum_squared_errors(predict):
        return sum((predict(row) - row.actual) ** 2 for row in rows)

    previous_day_error = sum_squared_errors(
        lambda row: hourly_counts[row.category_id, row.window_end - DAY * 1000]
    )
    assert sum_squared_errors(lambda row: row.forecast) < min(
        sum_squared_errors(lambda row: 0), previous_day_error
    )


@pytest.mark.parametrize("days_ago", [28, 1400])
def test_forecast_learns_from_old_history(events, days_ago):
    ts = F.col("ts")
    backdated_events = events.withColumn(
        "ts", F.when(ts < CUTOFF, ts - days_ago * DAY).otherwise(ts)
    )
    error_exprs = "sum(pow(forecast - actual, 2))", "sum(pow(actual, 2))"
    error, zero_baseline_error = (
        category_forecast(backdated_events, CUTOFF).selectExpr(*error_exprs).first()
    )
    recent_history_error, _ = (
        category_forecast(events, CUTOFF).selectExpr(*error_exprs).first()
    )
    assert error < min(zero_baseline_error, 1.05 * recent_history_error)


def test_forecast_covers_every_known_category(spark):
    history = [
        (1, 1, 7, "pv", 0),
        make_event(1, 1, -10, category=8),
        make_event(1, 1, -5, category=None),
    ]
    future = [make_event(1, 1, 0, category=8), make_event(1, 1, 0, category=9)]
    rows = category_forecast(make_events_df(spark, history + future), T0).collect()
    assert Counter(row.category_id for row in rows) == {7: 24, 8: 24}
    assert all(0 <= row.forecast < 10 for row in rows)
    assert sum(row.actual for row in rows) == 1


@pytest.mark.parametrize(
    "model", [purchase_propensity, recommend_items, category_forecast]
)
def test_models_ignore_events_at_or_after_cutoff(events, model):
    with_holdout = model(events, CUTOFF).drop("bought", "actual")
    without_holdout = model(events.where(F.col("ts") < CUTOFF), CUTOFF).drop(
        "bought", "actual"
    )
    assert to_multiset(with_holdout) == to_multiset(without_holdout)


def test_segments_are_compact_and_non_empty(events):
    users = segment_users(events).toPandas().sort_values(["view_count", "user_id"])
    features = np.log1p(
        users[["view_count", "cart_count", "fav_count", "buy_count"]].to_numpy()
    )
    segments = [features[users.segment == segment_id] for segment_id in range(5)]
    assert all(len(segment) for segment in segments)

    def compute_inertia(clusters):
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )

    distances = [
        np.linalg.norm(features - segment.mean(axis=0), axis=1) for segment in segments
    ]
    assert (np.argmin(distances, axis=0) == users.segment).mean() >= 0.95
    assert compute_inertia(segments) < compute_inertia(np.array_split(features, 5))


def test_segments_with_few_distinct_users(spark):
    event_rows = [
        (1, 1, 1, "pv", None),
        (2, None, None, "pv", -1),
        make_event(3, 1, 0, "PV"),
    ]
    event_rows += [make_event(4, 1, 0, "buy")] * 3 + [make_event(None, 1, 0)]
    assert to_multiset(segment_users(make_events_df(spark, event_rows))) == to_multiset(
        [(3, 0, 0, 0, 0, 0), (1, 1, 0, 0, 0, 1), (2, 1, 0, 0, 0, 1), (4, 0, 0, 0, 3, 2)]
    )


def test_flags_fast_and_slow_crawlers(spark, events):
    # Three synthetic crawlers: one fast, one slow and regular, and one with random intervals.
    rng = random.Random(4)
    timestamps = {
        -101: [CUTOFF + n // 2 for n in range(300)],
        -102: [CUTOFF + 600 * n + rng.randrange(20) for n in range(200)],
        -103: [CUTOFF + rng.randrange(3 * DAY) for _ in range(800)],
    }
    crawler_views = [
        (user, rng.randrange(999), 1, "pv", ts)
        for user in timestamps
        for ts in timestamps[user]
    ]
    crawlers = make_df(
        spark, "behavior_log", make_log_rows(crawler_views, first_id=10**9)
    )

    rows = compute_crawler_scores(events.union(crawlers)).collect()
    flagged = {row.user_id for row in rows if row.is_crawler}
    assert flagged >= set(timestamps)
    assert len(flagged) <= 0.01 * len(rows)
    assert all(
        0 <= row.score <= 1 and row.is_crawler == (row.score >= 0.5) for row in rows
    )


def test_flags_human_paced_crawlers_by_view_pattern(spark, events):
    # Three synthetic crawlers: one polls a single item, one scans a category in bursts,
    # and one views a different category each time.
    rng = random.Random(7)
    item_polls = [
        (-101, 10**6, 1, "pv", CUTOFF + 120 * n + rng.randrange(3)) for n in range(25)
    ]
    category_scan = [
        (-102, 2 * 10**6 + n, 2, "pv", CUTOFF + 40 * n + DAY * (n // 15))
        for n in range(45)
    ]
    site_scan = [
        (-103, 3 * 10**6 + n, n, "pv", CUTOFF + rng.randrange(3 * DAY))
        for n in range(45)
    ]
    crawlers = make_df(
        spark,
        "behavior_log",
        make_log_rows(item_polls + category_scan + site_scan, first_id=10**9),
    )
    flagged = compute_crawler_scores(events.union(crawlers)).where(
        "is_crawler AND user_id < -100"
    )
    assert {row.user_id for row in flagged.collect()} == {-101, -102, -103}


def test_low_volume_crawler_scores_above_low_volume_users(spark):
    # Synthetic users with 12 events each. User 0 views at a fixed interval.
    rng = random.Random(2)
    event_rows = [make_event(0, 1, 7200 * n) for n in range(12)]
    for user in range(1, 60):
        timestamps = accumulate(int(rng.lognormvariate(4, 1.5)) for _ in range(12))
        event_rows += [
            make_event(user, 1, ts, rng.choice(["pv"] * 8 + ["cart"]))
            for ts in timestamps
        ]
    scores = dict(
        compute_crawler_scores(make_events_df(spark, event_rows))
        .select("user_id", "score")
        .collect()
    )
    assert scores.pop(0) > 2 * max(scores.values())


def test_every_user_with_valid_timestamp_gets_crawler_score(odd_events):
    counts = Counter(
        row.user_id for row in filter_usable_events(odd_events, "user_id").collect()
    )
    rows = compute_crawler_scores(odd_events).collect()
    assert {row.user_id: row.event_count for row in rows} == counts
    assert all(0 <= row.score <= 1 for row in rows)
