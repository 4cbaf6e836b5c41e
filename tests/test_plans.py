"""Test the physical plan properties that the core queries need in order to scale."""

import re

import pytest

from footfall.plans.catalog import QUERIES


@pytest.fixture
def plan_of(spark, tiny_tables, capsys):
    def explain(name):
        QUERIES[name].run(spark, tiny_tables).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name, columns, shuffles",
    [
        ("filter_views", {"log_id", "user_id", "item_id"}, 0),
        ("page_views", set(), 1),
        ("page_views_partials", {"log_id"}, 1),
        ("uv_approx", {"user_id"}, 1),
        ("unique_visitors", {"user_id"}, 2),
        ("uv_bitmap", {"user_id"}, 2),
        ("item_counts", {"item_id"}, 2),
        ("hot_items", {"item_id"}, 4),
    ],
)
def test_plan_has_one_pruned_scan_and_expected_shuffle_count(
    plan_of, name, columns, shuffles
):
    plan = plan_of(name)
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", schema)) == columns | {"behavior", "ts"}
    assert "EqualTo(behavior,pv)" in plan
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == shuffles
    assert not re.search("SinglePartition|Python|Cartesian|NestedLoop", plan)


def test_ranking_applies_partial_top_n_before_each_shuffle(plan_of):
    assert plan_of("hot_items").count("row_number(), 5, Partial") == 2


def test_each_line_is_split_once(plan_of):
    assert plan_of("traffic_all_feeds").count("split(line_text") == 1
