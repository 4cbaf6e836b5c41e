"""Test the code paths for skewed keys and for lookup tables too large to broadcast."""

import random

import pytest
from pyspark.sql import functions as F

from footfall import storage
from footfall.operators import baskets, ordered, shopping
from footfall.plans.catalog import QUERIES
from footfall.session import settings
from tests.support import (
    assert_same_table,
    to_multiset,
    connect_duckdb,
    make_event,
    make_events_df,
)


@pytest.fixture
def everything_is_large(spark, monkeypatch):
    monkeypatch.setattr(ordered, "HOT_GROUP_ROWS", 3)
    monkeypatch.setattr(ordered, "RANGE_BLOCK", 4)
    monkeypatch.setattr(baskets, "MAX_PAIRED_ITEMS", 2)
    monkeypatch.setattr(storage, "MAX_BROADCAST_ROWS", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def lopsided(spark):
    """Return skewed events: one user has most rows, nearly all in one second; the rest have few."""
    rng = random.Random(1)
    events = [
        make_event(1, rng.randrange(9), rng.choice([5] * 8 + [0, 9]))
        for _ in range(400)
    ]
    events += [
        make_event(rng.randrange(2, 40), rng.randrange(9), rng.randrange(9))
        for _ in range(120)
    ]
    rng.shuffle(events)
    return make_events_df(spark, events)


def group_sorted_events_by_user(events):
    events_by_user = {}
    for row in sorted(events.collect(), key=lambda row: (row.ts, row.log_id)):
        events_by_user.setdefault(row.user_id, []).append(row)
    return events_by_user.values()


@pytest.mark.usefixtures("everything_is_large")
class TestLargeInputs:
    def test_row_numbers_continue_across_slices(self, lopsided):
        numbered = ordered.with_row_number(
            lopsided, "user_id", ["ts", "log_id"], "position"
        )
        assert dict(numbered.select("log_id", "position").collect()) == {
            row.log_id: position
            for user_events in group_sorted_events_by_user(lopsided)
            for position, row in enumerate(user_events, 1)
        }

    def test_lag_finds_previous_row_across_slices(self, lopsided):
        lagged = ordered.with_lag(lopsided, "user_id", ["ts", "log_id"], ["log_id"])
        assert dict(lagged.select("log_id", "previous_log_id").collect()) == {
            row.log_id: previous and previous.log_id
            for user_events in group_sorted_events_by_user(lopsided)
            for previous, row in zip([None, *user_events], user_events)
        }

    def test_exploded_ranges_are_complete_across_blocks(self, spark):
        exploded = ordered.explode_range(spark.range(11), F.lit(1), F.col("id"), "n")
        assert to_multiset(exploded) == to_multiset(
            [(last, n) for last in range(11) for n in range(1, last + 1)]
        )

    @pytest.mark.parametrize(
        "name",
        [
            "uv_running",
            "next_viewed_items",
            "items_bought_together",
            "item_browse_groups",
            "hot_items_late_dropped",
            "hot_items_without_crawlers",
            "traffic_restatement",
        ],
    )
    def test_query_matches_reference_sql(self, spark, odd_tables, name):
        query = QUERIES[name]
        expected = connect_duckdb(odd_tables).sql(query.sql).to_arrow_table()
        assert_same_table(query.run(spark, odd_tables).toArrow(), expected)


def test_only_small_lookups_are_broadcast(spark, monkeypatch, capsys):
    monkeypatch.setattr(storage, "MAX_BROADCAST_ROWS", 10)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for num_rows, is_broadcast in ((10, True), (11, False)):
            spark.range(100).join(
                storage.broadcast_if_small(spark.range(num_rows)), "id"
            ).explain()
            assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


def test_abandoned_carts_uses_skew_join_for_hot_key(spark):
    events = spark.range(0, 30_000, 1, 8).selectExpr(
        "id AS log_id",
        "if(id % 10 = 0, id, 7) AS user_id",
        "1L AS item_id",
        "if(id % 100 = 0, 'buy', 'cart') AS behavior",
        "5L AS ts",
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    with settings(spark, skew_join_conf):
        abandoned = shopping.find_abandoned_carts(events)
        assert len(abandoned.collect()) == 29_700
    assert "skew=true" in abandoned._jdf.queryExecution().executedPlan().toString()
