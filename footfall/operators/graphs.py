"""Graph algorithms over edge tables with ``source`` and ``target`` columns."""

from math import ceil, isqrt, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.rows import explode_rows
from footfall.session import SHARE_COMPILED_CODE, settings, get_shuffle_partitions
from footfall.storage import broadcast_if_small, fits_broadcast, materialize

# Iterations between materializations, which also bounds recomputation after an executor is lost.
STORE_EVERY = 5

# To limit skew, a source with more edges than this is salted across several rows of tiles.
BLOCK_EDGES = 100_000

# Approximate maximum number of edges per tile when partitioning a large graph.
TILE_EDGES = 2_000_000


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Run a fixed number of PageRank iterations on edges with a ``weight``; return ``node, score``.

    Dangling nodes (those with no outgoing edges) distribute their score uniformly. Their total
    score is tracked in one extra row, a virtual node with a null id, which receives whatever they
    receive and redistributes it on their behalf. This keeps each iteration to one weighted sum.
    """
    edges = materialize(edges)
    nodes = materialize(
        edges.select(
            explode_rows(
                {"node": F.col("source"), "weight": F.col("weight")},
                {"node": F.col("target"), "weight": 0},
            )
        )
        .groupBy("node")
        .agg(F.sum("weight").alias("outflow"))
    )
    node_count, dangling_count = nodes.selectExpr(
        "count(*)", "count_if(outflow = 0)"
    ).first()
    if node_count == 0:
        return nodes.select("node", F.lit(0.0).alias("score"))

    uniform_score = F.when(
        F.col("node").isNull(), dangling_count / node_count
    ).otherwise(1 / node_count)
    virtual_node = edges.sparkSession.range(1).select(F.lit(None).alias("node"))
    scores = nodes.select("node").union(virtual_node).withColumn("score", uniform_score)
    virtual_weight = (
        F.when(F.col("node").isNull(), dangling_count).otherwise(1).alias("weight")
    )
    virtual_edges = scores.select(F.lit(None).alias("source"), "node", virtual_weight)
    transitions = _build_transition_weights(edges, nodes, dangling_count)
    if iterations > 0 and fits_broadcast(node_count + 1):
        outflows = transitions.join(
            F.broadcast(nodes.toDF("source", "outflow")), "source"
        )
        outflows = outflows.unionByName(
            virtual_edges.withColumn("outflow", F.lit(node_count))
        )
        shares = outflows.selectExpr("source", "node", "weight / outflow AS share")
        scores = _page_rank_broadcast(
            shares, scores, uniform_score, iterations, damping
        )
    elif iterations > 0:
        tiles, routing_table = _tiles(
            transitions.unionByName(virtual_edges), edges.count() + node_count
        )
        scores = _page_rank_tiled(
            tiles, routing_table, uniform_score, iterations, damping
        )
    return scores.filter("node IS NOT NULL")


def _build_transition_weights(
    edges: DataFrame, nodes: DataFrame, dangling_count: int
) -> DataFrame:
    """Return ``source, node, weight``; edges into dangling nodes also go to the virtual node."""
    dangling_nodes = nodes.filter("outflow = 0").toDF("target", "onward")
    receivers = F.when(F.col("onward") == 0, F.array("target", F.lit(None))).otherwise(
        F.array("target")
    )
    return edges.join(
        broadcast_if_small(dangling_nodes, dangling_count), "target", "left"
    ).select("source", F.explode(receivers).alias("node"), "weight")


def _page_rank_broadcast(
    shares: DataFrame,
    scores: DataFrame,
    uniform_score: Column,
    iterations: int,
    damping: float,
) -> DataFrame:
    """Run PageRank on a graph small enough to broadcast all scores."""
    # Sort by target node so that contributions are combined map-side before each shuffle.
    shares = materialize(shares.sort("node", "source"))
    join_condition = F.col("source").eqNullSafe(F.col("sender"))
    incoming_score = F.sum(F.col("score") * F.col("share"))
    new_score = ((1 - damping) * uniform_score + damping * incoming_score).alias(
        "score"
    )
    with settings(shares.sparkSession, SHARE_COMPILED_CODE):
        for iteration in range(1, iterations + 1):
            contributions = shares.join(
                F.broadcast(scores.toDF("sender", "score")), join_condition
            )
            scores = contributions.groupBy("node").agg(new_score)
            if iteration % STORE_EVERY == 0:
                scores = materialize(scores)
    return scores


def _tiles(
    transitions: DataFrame, transition_count: int
) -> tuple[DataFrame, DataFrame]:
    """Materialize the transitions as a square grid of tiles, plus a node-to-tile routing table.

    This is 2D edge partitioning: a transition's ``sender`` is the tile in its source's row and its
    target's column, so a node touches few tiles regardless of its degree. The routing table has one
    entry per node, tile and direction, stored in the node's partition (``home``). Node partitions
    and tiles exchange values in a fixed order, indexed by ``slot``.
    """
    spark = transitions.sparkSession
    cores = spark.sparkContext.defaultParallelism
    grid_size = max(ceil(sqrt(transition_count / TILE_EDGES)), isqrt(cores))
    partition_keys = F.lit(
        _find_balanced_partition_keys(spark, grid_size * grid_size)
    ).cast("array<long>")

    def hash_bucket(name: str) -> Column:
        return F.pmod(F.xxhash64(name), grid_size * grid_size)

    def slot_index(name: str) -> Column:
        return (
            F.dense_rank().over(
                Window.partitionBy("sender").orderBy(hash_bucket(name), name)
            )
            - 1
        )

    salt_counts = transitions.groupBy("source").agg(F.ceil(F.count("*") / BLOCK_EDGES))
    hubs = broadcast_if_small(salt_counts.toDF("hub", "blocks").filter("blocks > 1"))
    salt = F.pmod(F.hash("node"), F.coalesce("blocks", F.lit(1)))
    tile_key = partition_keys[
        (hash_bucket("source") + salt) % grid_size * grid_size
        + hash_bucket("node") % grid_size
    ]
    node_partition_key = partition_keys[hash_bucket("node")]
    tiles = materialize(
        transitions.join(hubs, F.col("source").eqNullSafe(F.col("hub")), "left")
        .select(
            tile_key.alias("sender"), F.col("weight").cast("double"), "source", "node"
        )
        .repartition(get_shuffle_partitions(spark), "sender")
        .withColumns({"source_slot": slot_index("source"), "slot": slot_index("node")}),
        bucket_by="sender",
    )
    endpoints = explode_rows(
        {"sends": True, "end": F.col("source")}, {"sends": False, "end": F.col("node")}
    )
    node_index = F.dense_rank().over(Window.partitionBy("home").orderBy("node")) - 1
    route_slot = (
        F.row_number().over(
            Window.partitionBy("home", "sends").orderBy("sender", "node")
        )
        - 1
    )
    # Edges into the virtual node duplicate those into dangling nodes, so they add no outflow.
    outflow = (
        F.when(F.col("node").isNull(), 0.0).otherwise(F.col("weight")).alias("weight")
    )
    routing_table = materialize(
        tiles.select("sender", outflow, endpoints)
        .groupBy("sender", "sends", F.col("end").alias("node"))
        .agg(F.sum("weight").alias("weight"))
        .withColumn("home", node_partition_key)
        .repartition(get_shuffle_partitions(spark), "home")
        .withColumns({"number": node_index, "slot": route_slot}),
        bucket_by="home",
    )
    return tiles.withColumn("home", node_partition_key).drop("source"), routing_table


def _find_balanced_partition_keys(spark: SparkSession, count: int) -> list[int]:
    """Return ``count`` ascending keys that spread a few large groups evenly across a shuffle."""
    partition = F.pmod(F.hash("id"), get_shuffle_partitions(spark))
    rank_in_partition = F.row_number().over(Window.partitionBy(partition).orderBy("id"))
    keys = (
        spark.range(8 * count)
        .withColumn("turn", rank_in_partition)
        .sort("turn", "id")
        .take(count)
    )
    return sorted(row.id for row in keys)


def _page_rank_tiled(
    tiles: DataFrame,
    routing_table: DataFrame,
    uniform_score: Column,
    iterations: int,
    damping: float,
) -> DataFrame:
    """Run PageRank on a graph of any size, shuffling only value arrays, not tiles or routes."""

    # Nested functions are pickled by value, so executors do not need the package installed.
    def to_arrays(table: pa.Table, *names: str) -> list[np.ndarray]:
        return [table[name].to_numpy() for name in names]

    def pack(rows: pa.Table, values: np.ndarray, destination_col: str) -> pa.Table:
        """Sum the values by slot and pack them into one message per destination."""
        slots, destinations = to_arrays(rows, "slot", destination_col)
        sums = np.bincount(slots, values).astype(float)
        slot_to_row = np.empty(len(sums), np.int64)
        slot_to_row[slots] = np.arange(len(slots))
        starts = np.flatnonzero(np.diff(destinations[slot_to_row], prepend=-1))
        messages = pa.ListArray.from_arrays(
            np.append(starts, len(sums)).astype(np.int32), sums
        )
        return (
            rows.select(["home", "sender"])
            .take(slot_to_row[starts])
            .append_column("values", messages)
        )

    def unpack(messages: pa.Table, origin_col: str) -> np.ndarray:
        return (
            messages.sort_by(origin_col)["values"].combine_chunks().flatten().to_numpy()
        )

    def scatter_scores(routes: pa.Table, scores: np.ndarray) -> pa.Table:
        is_source, node_index, weight = to_arrays(routes, "sends", "number", "weight")
        outflow = np.bincount(node_index[is_source], weight[is_source])[
            node_index[is_source]
        ]
        return pack(routes.filter(is_source), scores[is_source] / outflow, "sender")

    def scatter_initial_scores(routes: pa.Table) -> pa.Table:
        return scatter_scores(routes, routes["even_share"].to_numpy())

    def update_scores(routes: pa.Table, messages: pa.Table) -> pa.Table:
        is_source, node_index, slot, uniform = to_arrays(
            routes, "sends", "number", "slot", "even_share"
        )
        incoming_scores = np.bincount(
            node_index[~is_source], unpack(messages, "sender")[slot[~is_source]]
        )
        return scatter_scores(
            routes, (1 - damping) * uniform + damping * incoming_scores[node_index]
        )

    def compute_contributions(tile: pa.Table, messages: pa.Table) -> np.ndarray:
        source_slot, weight = to_arrays(tile, "source_slot", "weight")
        return unpack(messages, "home")[source_slot] * weight

    def pack_contributions(tile: pa.Table, messages: pa.Table) -> pa.Table:
        return pack(tile, compute_contributions(tile, messages), "home")

    def emit_contribution_rows(tile: pa.Table, messages: pa.Table) -> pa.Table:
        return pa.table(
            {"node": tile["node"], "amount": compute_contributions(tile, messages)}
        )

    schema = "home long, sender long, values array<double>"
    node_groups = (
        routing_table.withColumn("even_share", uniform_score)
        .drop("node")
        .groupBy("home")
    )
    tile_groups = tiles.drop("node").groupBy("sender")
    score_messages = node_groups.applyInArrow(scatter_initial_scores, schema)
    for iteration in range(1, iterations):
        contributions = tile_groups.cogroup(
            score_messages.groupBy("sender")
        ).applyInArrow(pack_contributions, schema)
        score_messages = node_groups.cogroup(
            contributions.groupBy("home")
        ).applyInArrow(update_scores, schema)
        if iteration % STORE_EVERY == 0:
            score_messages = materialize(score_messages)

    row_schema = tiles.select("node", F.col("weight").alias("amount")).schema
    final_cogroup = tiles.groupBy("sender").cogroup(score_messages.groupBy("sender"))
    score = (1 - damping) * uniform_score + damping * F.sum("amount")
    return (
        final_cogroup.applyInArrow(emit_contribution_rows, row_schema)
        .groupBy("node")
        .agg(score.alias("score"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component, size`` for the endpoints of undirected edges without self-loops.

    A component is identified by its smallest node. Each contraction round merges every node into
    the neighbour with the lowest hash, unless its own hash is lower. The graph shrinks by a constant
    factor in expectation, so even a long chain takes logarithmically many rounds (Bögeholz, Brand
    and Todor, "In-database connected component analysis", 2020).
    """
    source, target = F.col("source"), F.col("target")
    edges = materialize(edges.select(source, target))
    edge_count = edges.count()
    contractions = []
    while edge_count or not contractions:
        priority = F.xxhash64(F.lit(len(contractions)), "candidate")
        endpoints = F.explode(F.array(source, target))
        leaders = materialize(
            edges.withColumn("node", endpoints)
            .withColumn("candidate", endpoints)
            .groupBy("node")
            .agg(F.min_by("candidate", priority).alias("leader"))
        )
        contractions.append((leaders, 2 * edge_count))
        lookup = broadcast_if_small(leaders, 2 * edge_count)
        edges = materialize(
            edges.join(lookup.toDF("source", "a"), "source")
            .join(lookup.toDF("target", "b"), "target")
            .filter("a != b")
            .select(
                F.least("a", "b").alias("source"), F.greatest("a", "b").alias("target")
            )
            .distinct()
        )
        edge_count = edges.count()

    # Resolve roots from the last round backwards, so each join is bounded by that round's size.
    roots, root_count = contractions.pop()
    for leaders, leader_count in reversed(contractions):
        root_lookup = broadcast_if_small(roots.toDF("leader", "root"), root_count)
        roots = leaders.join(root_lookup, "leader", "left").select(
            "node", F.coalesce("root", "leader")
        )
        root_count = leader_count
    members = materialize(roots.toDF("node", "root"))
    components = members.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return members.join(broadcast_if_small(components), "root").drop("root")
