"""Tests for ranking the item counts table without sorting its long tail."""

import random

import pytest

from footfall.operators.hot_items import hot_items, prune_item_counts, rank_counts
from footfall.streaming.hot_items import COUNTS_SCHEMA, counts_and_ranking
from footfall.streaming.job import StreamJob
from tests.odd_data import LONG_MAX, LONG_MIN
from tests.support import StreamInputDir, to_multiset, make_event, make_events_df


@pytest.mark.parametrize("popular_items", [0, 50])
def test_long_tail_is_pruned_before_ranking_sql(
    spark, tmp_path, monkeypatch, popular_items
):
    input_row_counts, original_sql = [], spark.sql

    def spy_sql(statement, counts, n):
        input_row_counts.append(counts.count())
        return original_sql(statement, counts=counts, n=n)

    monkeypatch.setattr(spark, "sql", spy_sql)
    views = [make_event(1, item, 0) for item in range(2000)]
    views += [
        make_event(1, 1000 + item, 0)
        for item in range(popular_items)
        for _ in range(item)
    ]
    input_dir = StreamInputDir(tmp_path / "in")
    input_dir.add_log(views)
    ranking_df = counts_and_ranking(
        StreamJob(spark, input_dir.path, str(tmp_path / "out"))
    )
    assert to_multiset(ranking_df) == to_multiset(
        hot_items(make_events_df(spark, views))
    )
    assert spark.table("closed_item_counts").count() == 12 * 2000
    assert 0 < sum(input_row_counts) <= 12 * 50


@pytest.mark.parametrize("n", [1, 2, 5])
def test_pruning_preserves_ranking_with_ties_nulls_duplicates_and_small_windows(
    spark, n
):
    rng = random.Random(n)
    items = [None, LONG_MIN, LONG_MAX, *range(-10, 30)]
    rows = [
        (window_end, item, rng.randint(1, 1 + (window_end or 0) % 4))
        for window_end in [None, *range(200)]
        for item in rng.choices(items, k=rng.choice([1, n, n + 1, 40]))
    ]
    counts_df = spark.createDataFrame(rows, COUNTS_SCHEMA)
    assert to_multiset(rank_counts(prune_item_counts(counts_df, n), n)) == to_multiset(
        rank_counts(counts_df, n)
    )
    assert prune_item_counts(counts_df.limit(0), n).isEmpty()
