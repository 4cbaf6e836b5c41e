import math

import numpy as np
import pytest

from footfall.llm import neighbours, queries
from footfall.llm.multiprobe import BucketIndex, HashFamily
from footfall.llm.neighbours import measure_recall, find_nearest_neighbours
from tests.llm.corpus import read_table_rows
from tests.support import to_multiset

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def generate_clustered_vectors(count, dimensions=24):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(count // 40, dimensions))
    return centres[np.arange(count) % len(centres)] + 0.2 * rng.normal(
        size=(count, dimensions)
    )


def test_probing_starts_at_query_buckets_and_scans_small_fraction_of_clustered_data():
    vectors = generate_clustered_vectors(8000)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ground_truth = np.argsort(-(vectors[:200] @ vectors.T))[:, :10]
    family = HashFamily(24, 1.0, 8).tuned(
        vectors[:100], list(vectors[ground_truth[:100]]), 0.97
    )
    held_out = vectors[100:200]
    buckets = BucketIndex(family.bucket_keys(vectors).ravel(), np.full(len(vectors), 8))
    candidates = list(map(buckets.visit, family.probe_keys(held_out)))
    assert (
        np.mean(
            [
                np.isin(true_ids, rows)
                for true_ids, rows in zip(ground_truth[100:], candidates)
            ]
        )
        > 0.9
    )
    assert np.mean([len(rows) for rows in candidates]) < 0.05 * len(vectors)
    assert family.probes > 8
    assert (
        np.sort(family.probe_keys(held_out)[:, :8])
        == np.sort(family.bucket_keys(held_out))
    ).all()


def test_recall_across_many_cells_with_varying_norms(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VALUES", 40_000)
    matrix = generate_clustered_vectors(2000) * np.random.default_rng(1).uniform(
        0.2, 3, (2000, 1)
    )
    vectors_df = spark.createDataFrame(list(enumerate(matrix.tolist())), VECTOR_SCHEMA)
    query_df = vectors_df.filter("vec_id < 500")
    exact_df = find_nearest_neighbours(vectors_df, query_df, 5, tuning=None)
    scores = matrix[:500] @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    expected = [
        (q, rank + 1, v) for (q, rank), v in np.ndenumerate(np.argsort(-scores)[:, :5])
    ]
    assert to_multiset(exact_df.drop("score")) == to_multiset(expected)
    assert (
        measure_recall(find_nearest_neighbours(vectors_df, query_df, 5), exact_df)
        >= 0.9
    )


def test_nearest_neighbour_search_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (2, [1.0, 1.0]),
    ]
    rows += [(4, [-5.0]), (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA).selectExpr(
        "*", "1 AS id", "1 AS score"
    )
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 10"), 20
    )
    assert to_multiset(result_df) == to_multiset(
        [(0, 1, 2, 4.0), (0, 2, 3, 4.0), (0, 3, 4, -5.0)]
    )
    assert find_nearest_neighbours(vectors_df.limit(0), vectors_df, 3).isEmpty()
    assert find_nearest_neighbours(vectors_df, vectors_df.limit(0), 3).isEmpty()


def test_duplicates_in_hot_bucket_break_ties_by_smallest_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VALUES", 2000)
    vectors_df = spark.createDataFrame(
        [(n, generate_clustered_vectors(40)[0].tolist()) for n in range(300)],
        VECTOR_SCHEMA,
    )
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id IN (1, 200)"), 2
    ).drop("score")
    assert to_multiset(result_df) == to_multiset(
        [(1, 1, 0), (1, 2, 2), (200, 1, 0), (200, 2, 1)]
    )


def test_query_against_brute_force(spark, small_tables):
    rows = read_table_rows(small_tables, "embeddings")
    vectors = {row["vec_id"]: np.array(row["embedding"]) for row in rows}
    result_df = queries.embedding_neighbours(spark, small_tables)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    scores = {(row.query_id, row.vec_id): row.score for row in result_df.collect()}
    exact_pairs = {
        (q, neighbour_id)
        for q in vectors
        if q % 20 == 0
        for neighbour_id in sorted(
            vectors.keys() - {q}, key=lambda v: vectors[v] @ vectors[q]
        )[-20:]
    }
    assert len(scores) == len(exact_pairs) and len(
        exact_pairs & scores.keys()
    ) >= 0.9 * len(exact_pairs)
    assert scores == pytest.approx(
        {(q, v): vectors[q] @ vectors[v] for q, v in scores}, rel=1e-12
    )
