"""Nearest neighbour search by inner product.

The buckets of all hash tables are partitioned into cells, whose number scales with the data. Each
vector is routed to the cells of its buckets and each query to the cells it probes, so shuffle size
is linear in the vectors and the queries rather than in their product. Each cell deduplicates a
query's candidates and scores them exactly, and the top k across cells are kept. A cell skewed by a
hot bucket is split into blocks.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from footfall.llm.batches import (
    Batches,
    split_batches,
    flat,
    map_batches,
    to_list_array,
    ship_package,
)
from footfall.llm.frames import repartition_if_small
from footfall.llm.multiprobe import BucketIndex, HashFamily
from footfall.session import get_shuffle_partitions
from footfall.storage import broadcast_if_small, materialize

# Approximate maximum number of values (components and keys) in one block of vectors or queries.
BLOCK_VALUES = 1 << 23

# Number of vector components hashed or scored at a time, sized to fit in the CPU cache.
CHUNK_VALUES = 1 << 15


@dataclass(frozen=True)
class TuningConfig:
    """Settings for tuning the index to a target ``recall`` on ``sample`` sampled queries."""

    recall: float = 0.97
    tables: int = 8
    sample: int = 128


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    tuning: TuningConfig | None = TuningConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` matches by inner product as ``query_id, rank, id_col, score``.

    Scores are exact, in double precision, and ties go to the smaller id. A query never matches the
    row with its own id. Queries with fewer than ``k`` candidates fall back to brute-force search,
    which is used for all queries if ``tuning`` is None. A query therefore has fewer than ``k``
    results only if there are no more rows to match.

    Ids must be integers. Rows with a null id are dropped, as are vectors that are null, empty or
    all zero, or contain a null or non-finite component. Rows are deduplicated by id, keeping the
    vector that sorts last. Shorter vectors are zero-padded. Empty input returns no rows, and other
    columns are ignored.
    """
    search = _NeighbourSearch(_select_valid_vectors(vectors, id_col, vector_col), k)
    queries = _select_valid_vectors(queries, id_col, vector_col)
    family = search.tune(queries, tuning) if tuning else None
    top_k = search.best(queries, family)
    if family:
        top_k = materialize(top_k)
        complete = top_k.filter(F.col("rank") == k).select("query_id")
        fallback = materialize(queries.join(complete.toDF("id"), "id", "left_anti"))
        if not fallback.isEmpty():
            top_k = top_k.join(complete, "query_id", "left_semi").union(
                search.best(fallback, None)
            )
    return top_k.withColumnRenamed("id", id_col)


def measure_recall(
    approx: DataFrame, exact: DataFrame, id_col: str = "vec_id"
) -> float:
    """Return the fraction of exact neighbours present in ``approx``, or 1 if there are none."""
    total = exact.count()
    return (
        exact.join(approx, ["query_id", id_col], "left_semi").count() / total
        if total
        else 1.0
    )


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    norm = F.aggregate("vector", F.lit(0.0), lambda acc, value: F.hypot(acc, value))
    return materialize(
        df.select(
            F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
        )
        .filter(
            F.forall("vector", lambda value: F.abs(value) < math.inf)
            & F.isnotnull("id")
        )
        .filter(F.exists("vector", lambda value: value != 0))
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .withColumns({"norm": norm, "dimensions": F.size("vector")})
    )


class _NeighbourSearch:
    def __init__(self, vectors: DataFrame, k: int):
        if k < 1:
            raise ValueError("k must be at least 1")
        self._vectors, self._k = vectors, k
        stats = vectors.agg(F.count("*"), F.max("dimensions"), F.max("norm")).first()
        self._count = stats[0]
        self._dimensions = stats[1] or 1
        self._max_norm = stats[2]

    def tune(self, queries: DataFrame, tuning: TuningConfig) -> HashFamily | None:
        """Tune a hash family on a sample of the queries and their exact nearest neighbours."""
        sample = materialize(
            queries.orderBy(F.xxhash64("id"), "id").limit(tuning.sample)
        )
        exact = F.broadcast(self.best(sample, None)).join(self._vectors, "id").toArrow()
        if not len(exact):
            return None
        query_ids = exact["query_id"].to_numpy()
        vectors = _to_matrix(exact, self._dimensions)
        sample = sample.toArrow()
        neighbours = [
            vectors[query_ids == query_id] for query_id in sample["id"].to_numpy()
        ]
        family = HashFamily(self._dimensions, self._max_norm, tuning.tables)
        return family.tuned(
            _to_query_matrix(sample, self._dimensions), neighbours, tuning.recall
        )

    def best(self, queries: DataFrame, family: HashFamily | None) -> DataFrame:
        """Return each query's top k LSH candidates, or its exact top k if ``family`` is None."""
        ship_package(queries.sparkSession)
        index_df = self._routed(self._vectors, family, probing=False)
        probe_df = self._routed(queries, family, probing=True)
        value_count = F.sum(F.size("keys") + self._dimensions)
        blocks, query_blocks = (
            df.groupBy("cell").agg(F.ceil(value_count / BLOCK_VALUES).alias(name))
            for df, name in ((index_df, "blocks"), (probe_df, "query_blocks"))
        )
        block_counts = broadcast_if_small(blocks.join(query_blocks, "cell"))

        def salt(df: DataFrame, salt_col: str, replica_col: str) -> GroupedData:
            return (
                df.join(block_counts, "cell")
                .withColumn(salt_col, F.pmod(F.hash("id"), F.col(f"{salt_col}s")))
                .withColumn(
                    replica_col,
                    F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1)),
                )
                .selectExpr(
                    "array(cell, block, query_block) AS pair", "id", "vector", "keys"
                )
                .repartition(get_shuffle_partitions(df.sparkSession), "pair")
                .groupBy("pair")
            )

        left = salt(index_df, "block", "query_block")
        right = salt(probe_df, "query_block", "block")
        search_block = _make_block_search(self._dimensions, self._k)
        scored = (
            left.cogroup(right)
            .applyInArrow(search_block, "query_id long, id long, score double")
            .dropDuplicates(["query_id", "id"])
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        rank = F.row_number().over(rank_window).alias("rank")
        return scored.select("query_id", rank, "id", "score").filter(
            F.col("rank") <= self._k
        )

    def _routed(
        self, df: DataFrame, family: HashFamily | None, probing: bool
    ) -> DataFrame:
        """Replicate rows to the cells of their buckets or probes, as ``id, vector, cell, keys``."""
        if family is None:
            # A plain literal would turn the joins on the cell into nested loop joins.
            return df.selectExpr(
                "id", "vector", "explode(array(0L)) AS cell", "array(0L) keys"
            )
        dimensions = self._dimensions
        cell_count = math.ceil(
            1.25 * self._count * family.tables * (dimensions + 1) / BLOCK_VALUES
        )

        def route_batches(batches: Batches) -> Batches:
            for batch in split_batches(
                batches, "vector", min(CHUNK_VALUES, 256 * dimensions)
            ):
                table = pa.table(batch)
                if probing:
                    keys = family.probe_keys(_to_query_matrix(table, dimensions))
                else:
                    keys = family.bucket_keys(_to_matrix(table, dimensions))
                row_cells = (
                    np.arange(len(batch))[:, None] * cell_count + keys % cell_count
                ).ravel()
                distinct, counts = np.unique(row_cells, return_counts=True)
                yield (
                    batch.take(distinct // cell_count)
                    .append_column("cell", pa.array(distinct % cell_count))
                    .append_column(
                        "keys",
                        to_list_array(keys.ravel()[np.argsort(row_cells)], counts),
                    )
                )

        df = repartition_if_small(df).select("id", "vector")
        schema = f"id long, vector {df.dtypes[1][1]}, cell long, keys array<long>"
        return map_batches(df, route_batches, schema)


def _make_block_search(
    dimensions: int, k: int
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search_block(block: pa.Table, queries: pa.Table) -> pa.Table:
        block, queries = block.sort_by("id"), (
            queries if len(block) else queries.slice(0, 0)
        )
        ids = block["id"].to_numpy()
        vectors = _to_matrix(block, dimensions)
        bucket_index = BucketIndex(*flat(block["keys"].combine_chunks()))
        results = [(ids[:0], ids[:0], np.empty(0))]
        query_rows = zip(
            queries["id"].to_numpy(), _to_matrix(queries, dimensions), queries["keys"]
        )
        for query_id, query, probes in query_rows:
            rows = bucket_index.visit(probes.values.to_numpy())
            rows = rows[ids[rows] != query_id]
            chunks = np.array_split(rows, 1 + len(rows) * dimensions // CHUNK_VALUES)
            # Unlike matmul, einsum sums every row in the same order, so duplicate vectors tie.
            scores = np.concatenate(
                [np.einsum("ij,j", vectors.take(c, 0), query) for c in chunks]
            )
            if len(rows) > k:
                meets_cutoff = scores >= np.partition(scores, -k)[-k]
                rows = rows[meets_cutoff]
                scores = scores[meets_cutoff]
            top_k = np.argsort(-scores, kind="stable")[:k]
            results.append(
                (np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k])
            )
        return pa.table(
            [np.concatenate(col) for col in zip(*results)], ["query_id", "id", "score"]
        )

    return search_block


def _to_matrix(table: pa.Table, dimensions: int) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to the longest indexed vector's length."""
    values, lengths = flat(table["vector"].combine_chunks())
    matrix = np.zeros((len(table), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :dimensions]


def _to_query_matrix(queries: pa.Table, dimensions: int) -> np.ndarray:
    """Like :func:`_to_matrix`, but replace queries truncated to all zeros with a unit vector."""
    matrix = _to_matrix(queries, dimensions)
    matrix[~matrix.any(axis=1), 0] = 1
    return matrix
