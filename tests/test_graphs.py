"""Test PageRank and connected components against pure Python reference results."""

import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from footfall import storage
from footfall.operators import graphs
from footfall.plans.journeys import item_importance
from footfall.session import settings
from tests.support import to_multiset, connect_duckdb, get_shuffle_metrics


def count_item_transitions(data_dir):
    views = connect_duckdb(data_dir).sql(
        """SELECT user_id, ts, item_id FROM behavior_log
           WHERE behavior = 'pv' AND ts BETWEEN 0 AND 9999999999
             AND user_id IS NOT NULL AND item_id IS NOT NULL
           ORDER BY user_id, ts, log_id"""
    )
    return Counter(
        (item, next_item)
        for (user, ts, item), (next_user, next_ts, next_item) in pairwise(
            views.fetchall()
        )
        if user == next_user and item != next_item and next_ts - ts <= 1800
    )


def compute_reference_page_rank(weights, iterations):
    nodes = {node for edge in weights for node in edge}
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes, sum(scores[n] for n in nodes - set(out_weights)) / len(nodes)
        )
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


@pytest.mark.parametrize("tables", ["tiny_tables", "odd_tables"])
def test_item_importance_matches_reference_page_rank(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scores = dict(item_importance(spark, data_dir).collect())
    assert scores == pytest.approx(
        compute_reference_page_rank(count_item_transitions(data_dir), 20), rel=1e-10
    )


@pytest.mark.parametrize("max_broadcast_rows", [0, 100])
def test_page_rank_redistributes_dangling_node_scores(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(storage, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    weights = {(1, 2): 3, (1, 0): 1, (2, 3): 1, (3, 2): 5, (3, 4): 2, (5, 4): 1}
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges = spark.createDataFrame(rows, "source long, target long, weight long")
    scores = dict(graphs.page_rank(edges, 7, 0.85).collect())
    assert scores == pytest.approx(compute_reference_page_rank(weights, 7), rel=1e-10)
    assert sum(scores.values()) == pytest.approx(1)


def test_large_graph_buckets_edges_and_splits_high_degree_nodes(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(storage, "MAX_BROADCAST_ROWS", 10)
    monkeypatch.setattr(graphs, "BLOCK_EDGES", 8)
    weights = {(0, leaf): leaf for leaf in range(1, 40)} | {
        (n, n // 3): 2 for n in range(1, 30)
    }
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges = spark.createDataFrame(rows, "source long, target long, weight long")
    tables_before = spark.catalog.listTables()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        scores = graphs.page_rank(edges, 6, 0.85)
        scores.explain()
        assert dict(scores.collect()) == pytest.approx(
            compute_reference_page_rank(weights, 6), rel=1e-10
        )
    plan = capsys.readouterr().out
    assert re.findall(r"Exchange hashpartitioning\S*?(\w+)#", plan) == [
        "node",
        "sender",
    ]
    assert "Bucketed: true" in plan
    assert spark.catalog.listTables() == tables_before


def test_large_graph_iteration_shuffles_arrays_not_edges(spark, monkeypatch):
    monkeypatch.setattr(storage, "MAX_BROADCAST_ROWS", 10)
    rng = random.Random(3)
    weights = {
        (rng.randrange(900), rng.randrange(50, 999)): rng.randint(1, 4)
        for _ in range(9000)
    }
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges = spark.createDataFrame(rows, "source long, target long, weight long")
    scores = graphs.page_rank(edges, 3, 0.85)
    assert dict(scores.collect()) == pytest.approx(
        compute_reference_page_rank(weights, 3), rel=1e-10
    )
    _, *iteration_shuffles = get_shuffle_metrics(scores)
    assert 0 < max(shuffle.rows for shuffle in iteration_shuffles) < 999


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = random.Random(2).sample(range(100, 400), 300)
    rows = [
        *pairwise(chain),
        *((1000, leaf) for leaf in range(1001, 1020)),
        (-1, -(2**63)),
    ]
    edges = spark.createDataFrame(rows, "source long, target long")
    assert to_multiset(graphs.connected_components(edges)) == to_multiset(
        [
            (node, min(members), len(members))
            for members in (chain, range(1000, 1020), (-1, -(2**63)))
            for node in members
        ]
    )
