"""Self-join documents on the Jaccard similarity of their word n-grams.

Documents with identical n-gram sets are first deduplicated into one node. Nodes are bucketed by
MinHash band, and only texts that share a bucket are re-read and compared on their full sets. Large
buckets are split into blocks, and each pair of blocks forms a tile. Links are never materialized as
rows: each tile emits a link count and a connected component representative per node.

A large group of near-duplicates would create a hot bucket in almost every band. These nodes are
grouped into a hot cluster (the ``crowd`` column) and verified once instead. Core nodes, which are
close to the cluster's consensus set, are guaranteed to link to each other by the triangle
inequality, so only pairs involving the remaining (fringe) nodes need tiles.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import (
    Batches,
    split_batches,
    flat,
    map_batches,
    to_list_array,
)
from footfall.llm.frames import (
    document_key,
    null_to_empty,
    private_name,
    repartition_if_small,
    tokenize_words,
)
from footfall.llm.minhash import Banding, jaccard_matrix, build_ngram_sets
from footfall.operators.graphs import connected_components
from footfall.session import get_shuffle_partitions
from footfall.storage import broadcast_if_small, materialize

# Upper bounds on the average size of a block within a bucket. A tile is a pair of blocks.
BLOCK_NODES = 256
BLOCK_NGRAMS = 1 << 19

# Words hashed per batch, sized to stay in the CPU cache across all permutations.
BATCH_WORDS = 1 << 16

_BUCKET = ["band", "bucket"]
_Lookup = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold for linking two documents, and the target recall at that threshold.

    The false negative rate is far lower above the threshold: 1 in 10^11 at 0.9 with the defaults.
    """

    ngram_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 288

    @property
    def banding(self) -> Banding:
        return Banding.for_recall(self.threshold, self.recall, self.max_hashes)


def jaccard_join(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group near-duplicate documents and return ``id_col, class_id, n_links`` for every row.

    ``n_links`` counts the other rows whose similarity to this row meets the threshold. A class is a
    connected component of the link graph, identified by its smallest id. Words are case-insensitive
    alphanumeric tokens; n-grams are compared by 64-bit hash over the full text.

    Texts shorter than an n-gram link only to texts with the same words. Texts with no words link
    only to identical texts, with null treated as empty. Duplicate rows count as ordinary copies.
    Rows with a null or duplicate id are each matched on their own text; a class with only null ids
    has a null ``class_id``. Empty input returns no rows, and other columns are ignored.
    """
    return _classes(documents, similarity, id_col, text_col).select(
        F.col("key.id").alias(id_col), F.col("head.id").alias("class_id"), "n_links"
    )


def deduplicate_by_similarity(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`jaccard_join` class, with all its columns.

    If several rows share that id and text, exactly one is kept.
    """
    key_col = private_name("key")
    is_head_col = private_name("is_head")
    duplicate_keys = materialize(
        _classes(documents, similarity, id_col, text_col)
        .filter("n_links > 0")
        .groupBy(
            F.col("key").alias(key_col),
            (F.col("key") == F.col("head")).alias(is_head_col),
        )
        .count()
        .filter(~F.col(is_head_col) | (F.col("count") > 1))
    )
    duplicate_count, duplicate_head_count = duplicate_keys.agg(
        F.count("*"), F.count_if(is_head_col)
    ).first()
    join_condition = document_key(id_col, text_col) == F.col(key_col)
    unique_docs = documents.join(
        broadcast_if_small(duplicate_keys.select(key_col), duplicate_count),
        join_condition,
        "anti",
    )
    if not duplicate_head_count:
        return unique_docs
    duplicate_heads = broadcast_if_small(
        duplicate_keys.filter(F.col(is_head_col)).select(key_col), duplicate_head_count
    )
    return unique_docs.union(
        documents.join(duplicate_heads, join_condition)
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def _classes(
    documents: DataFrame, similarity: SimilarityConfig, id_col: str, text_col: str
) -> DataFrame:
    """Return ``key, head, n_links`` for every row; ``head`` is the smallest key in its class."""
    columns = document_key(id_col, text_col).alias("key"), null_to_empty(
        text_col
    ).alias("text")
    hashed_docs = (
        repartition_if_small(documents)
        .select(*columns)
        .select("key", _hash_words().alias("words"))
    )
    schema = (
        f"key {hashed_docs.dtypes[0][1]}, digest binary, ngrams long, bands array<long>"
    )
    sketch_fn = partial(
        _compute_sketches, n=similarity.ngram_words, banding=similarity.banding
    )
    sketches = materialize(map_batches(hashed_docs, sketch_fn, schema))
    nodes = materialize(
        sketches.groupBy("digest")
        .agg(
            F.min("key").alias("key"),
            F.count("*").alias("copies"),
            F.first("ngrams").alias("ngrams"),
            F.first("bands").alias("bands"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    texts = documents.select(*columns)
    members, core_links = _resolve_hot_clusters(
        _find_bucket_members(nodes), texts, similarity
    )
    verify_fn = partial(_verify_candidates, similarity=similarity)
    link_summaries = materialize(
        map_batches(
            _tiles(members, texts), verify_fn, "source long, target long, links long"
        )
        .union(core_links)
        .groupBy("source", "target")
        .agg(F.sum("links").alias("links"))
    )
    link_counts = link_summaries.groupBy(F.col("source").alias("node")).agg(
        F.sum("links").alias("links")
    )
    components = connected_components(link_summaries.filter("source != target")).join(
        link_counts, "node"
    )
    linked_nodes = materialize(
        nodes.join(
            broadcast_if_small(components, link_summaries.count()), "node", "left"
        )
        .selectExpr(
            "digest",
            "key",
            "coalesce(component, node) AS component",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
        .filter("n_links > 0")
    )
    representatives = linked_nodes.groupBy("component").agg(F.min("key").alias("head"))
    linked_count = linked_nodes.count()
    classes = linked_nodes.join(
        broadcast_if_small(representatives, linked_count), "component"
    ).drop("key", "component")
    return sketches.join(
        broadcast_if_small(classes, linked_count), "digest", "left"
    ).selectExpr(
        "key", "coalesce(head, key) AS head", "coalesce(n_links, 0) AS n_links"
    )


def _hash_words() -> Column:
    tokens = F.when(
        F.col("text").rlike(r"[\p{L}\p{N}]"), tokenize_words("text")
    ).otherwise(F.array("text"))
    return F.transform(tokens, lambda token: F.xxhash64(token))


def _compute_sketches(batches: Batches, n: int, banding: Banding) -> Batches:
    for batch in split_batches(batches, "words", BATCH_WORDS):
        ngram_sets = build_ngram_sets(*flat(batch["words"]), n)
        yield pa.record_batch(
            {
                "key": batch["key"],
                "digest": [xxhash.xxh3_128_digest(ngrams) for ngrams in ngram_sets],
                "ngrams": [len(ngrams) for ngrams in ngram_sets],
                "bands": to_list_array(
                    banding.band_hashes(ngram_sets).ravel(),
                    [banding.bands] * len(ngram_sets),
                ),
            }
        )


def _find_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return one row per node in each multi-node bucket, with its ``earlier`` band hashes."""
    node_bands = nodes.select("*", F.posexplode("bands").alias("band", "bucket"))
    buckets = (
        node_bands.groupBy(_BUCKET)
        .agg(
            F.count("*").alias("size"),
            _block_count().alias("blocks"),
            F.min("node").alias("first_member"),
            F.bit_xor(F.xxhash64("node")).alias("members"),
        )
        .filter("size > 1")
        # Near-duplicates collide in many bands. Of buckets with identical members, keep the first.
        .groupBy("size", "blocks", "first_member", "members")
        .agg(F.min("band").alias("band"), F.min_by("bucket", "band").alias("bucket"))
        .drop("members")
    )
    return materialize(
        node_bands.join(broadcast_if_small(buckets), _BUCKET)
        .withColumns(
            {
                "earlier": F.slice("bands", 1, F.col("band")),
                "block": _block_id("blocks"),
            }
        )
        .drop("digest", "bands")
    )


def _block_count() -> Column:
    """Return an aggregate expression for the number of blocks to split a group's nodes into."""
    required_blocks = F.greatest(
        F.count("*") / BLOCK_NODES, F.sum("ngrams") / BLOCK_NGRAMS
    )
    return F.least(F.ceil(required_blocks), F.count("*"))


def _block_id(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(block_count_col))


def _resolve_hot_clusters(
    members: DataFrame, documents: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the members that still need verification, and link summaries for the cluster cores.

    Each cluster acts as a bucket in a band that precedes all others, so any clustering is correct.
    """
    hot_members = members.filter(F.col("size") > BLOCK_NODES)
    if not (hot_count := hot_members.count()):
        return members, members.limit(0).select("node", "node", "copies")
    # This row count is an upper bound for any table with one row per hot bucket or cluster.
    maybe_broadcast = partial(broadcast_if_small, row_count=hot_count // BLOCK_NODES)
    clusters = _find_hot_clusters(hot_members, maybe_broadcast)
    core_flags = _flag_core_nodes(clusters, documents, similarity, maybe_broadcast)
    clusters = materialize(clusters.join(core_flags, "node", "left").fillna(False))
    in_core = F.col("in_core")
    cluster_stats = (
        clusters.groupBy("crowd", in_core)
        .agg(_block_count(), F.sum("copies"), F.min("node"))
        .toDF("crowd", "in_core", "blocks", "rows", "node")
        .groupBy("crowd")
        .agg(
            F.sum(F.when(in_core, 0).otherwise(F.col("blocks"))).alias("fringe_blocks"),
            F.sum(F.when(in_core, F.col("blocks")).otherwise(0)).alias("core_blocks"),
            F.sum(F.when(in_core, F.col("rows"))).alias("core_rows"),
            F.min(F.when(in_core, F.col("node"))).alias("core_node"),
        )
    )
    nodes_with_stats = clusters.join(maybe_broadcast(cluster_stats), "crowd")
    core_links = nodes_with_stats.filter(in_core).selectExpr(
        "node", "core_node", "core_rows - copies AS links"
    )
    # Core blocks are numbered after the fringe blocks and are paired only with fringe blocks.
    fringe_blocks = F.col("fringe_blocks")
    block = F.when(in_core, fringe_blocks + _block_id("core_blocks")).otherwise(
        _block_id("fringe_blocks")
    )
    cluster_members = nodes_with_stats.filter(fringe_blocks > 0).select(
        "key",
        "node",
        "copies",
        F.lit(-1).alias("band"),
        F.col("crowd").alias("bucket"),
        F.array().cast("array<long>").alias("earlier"),
        block.alias("block"),
        (fringe_blocks + F.when(in_core, 0).otherwise(F.col("core_blocks"))).alias(
            "blocks"
        ),
    )

    cluster_label = F.coalesce("crowd", -1 - F.col("node"))
    node_labels = broadcast_if_small(clusters.select("node", "crowd"), clusters.count())
    labelled_members = members.join(node_labels, "node", "left")
    bucket_flags = labelled_members.groupBy(_BUCKET).agg(
        (F.min(cluster_label) == F.max(cluster_label)).alias("in_one_crowd")
    )
    bucket_members = (
        labelled_members.join(
            broadcast_if_small(bucket_flags.filter("in_one_crowd")), _BUCKET, "anti"
        )
        .withColumn("earlier", F.array_prepend("earlier", cluster_label))
        .select(cluster_members.columns)
    )
    return materialize(bucket_members.union(cluster_members)), core_links.filter(
        "links > 0"
    )


def _find_hot_clusters(hot_members: DataFrame, maybe_broadcast: _Lookup) -> DataFrame:
    """Cluster the nodes of overlapping hot buckets where a single all-pairs comparison is cheaper."""
    node_labels = hot_members.groupBy("node").agg(F.min("first_member").alias("crowd"))
    bucket_labels = (
        hot_members.join(node_labels, "node")
        .groupBy(_BUCKET)
        .agg(F.min("crowd").alias("crowd"))
    )
    nodes = materialize(
        hot_members.join(maybe_broadcast(bucket_labels), _BUCKET)
        .groupBy("node", "key", "copies", "ngrams")
        .agg(F.min("crowd").alias("crowd"), F.sum("size").alias("partners"))
    )
    costs = nodes.groupBy("crowd").agg(
        (F.count("*") <= F.avg("partners")).alias("cheaper")
    )
    return nodes.join(maybe_broadcast(costs.filter("cheaper")), "crowd", "semi")


def _flag_core_nodes(
    clusters: DataFrame,
    documents: DataFrame,
    similarity: SimilarityConfig,
    maybe_broadcast: _Lookup,
) -> DataFrame:
    """Return ``node, in_core``, flagging nodes that are close to their cluster's consensus set.

    The consensus set holds the n-grams found in a majority of the cluster's nodes. A core node's
    Jaccard distance to it is less than half of ``1 - threshold``.
    """
    n, tokens = similarity.ngram_words, F.col("words")
    starts = F.sequence(F.lit(1), F.greatest(F.size(tokens) - n + 1, F.lit(1)))
    ngrams = F.array_distinct(
        F.transform(starts, lambda start: F.xxhash64(F.slice(tokens, start, n)))
    )
    node_ngrams = materialize(
        clusters.join(_lookup_node_texts(clusters, documents), "node")
        .withColumn("words", _hash_words())
        .select("crowd", "node", "ngrams", F.explode(ngrams).alias("ngram"))
    )
    majority_thresholds = clusters.groupBy("crowd").agg(
        (F.count("*") / 2).alias("half")
    )
    ngram_counts = node_ngrams.groupBy("crowd", "ngram").count()
    consensus = materialize(
        ngram_counts.join(maybe_broadcast(majority_thresholds), "crowd").filter(
            "count > half"
        )
    )
    consensus_sizes = consensus.groupBy("crowd").agg(F.count("*").alias("consensus"))
    distance = 1 - F.expr("count / (ngrams + consensus - count)")
    return (
        node_ngrams.join(
            broadcast_if_small(consensus, consensus.count()), ["crowd", "ngram"], "semi"
        )
        .groupBy("crowd", "node", "ngrams")
        .count()
        .join(maybe_broadcast(consensus_sizes), "crowd")
        .select(
            "node", (2 * distance < 1 - similarity.threshold - 1e-9).alias("in_core")
        )
    )


def _lookup_node_texts(nodes: DataFrame, documents: DataFrame) -> DataFrame:
    """Return one ``node, text`` row per distinct node."""
    node_keys = broadcast_if_small(
        nodes.select("key", "node").distinct(), nodes.count()
    )
    return (
        documents.join(node_keys, "key").select("node", "text").dropDuplicates(["node"])
    )


def _tiles(members: DataFrame, documents: DataFrame) -> DataFrame:
    """Pair each member's block with the first ``blocks`` blocks, then partition and sort by tile."""
    block = F.col("block")
    other_block = F.col("other")
    low_block = F.least(block, other_block)
    high_block = F.greatest(block, other_block)
    tile = F.array(*_BUCKET, low_block, high_block)
    # Assign a bucket's tiles to consecutive partitions; hash partitioning would cause collisions.
    num_partitions = get_shuffle_partitions(members.sparkSession)
    partition_id = F.pmod(
        F.hash(*_BUCKET) + F.shiftright(high_block * (high_block + 1), 1) + low_block,
        F.lit(num_partitions),
    )
    return (
        members.join(_lookup_node_texts(members, documents), "node")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(tile.alias("tile"), "block", "node", "copies", "earlier", "text")
        .repartitionById(num_partitions, partition_id.cast("int"))
        .sortWithinPartitions("tile", "node")
        .withColumn("words", _hash_words())
        .drop("text")
    )


class _TileMember(NamedTuple):
    tile: list[int]
    block: int
    node: int
    copies: int
    earlier: np.ndarray
    ngrams: np.ndarray


def _verify_candidates(batches: Batches, similarity: SimilarityConfig) -> Batches:
    buffer, buffer_size = [], 0
    for _, members in groupby(
        _iter_tile_members(batches, similarity.ngram_words), attrgetter("tile")
    ):
        buffer.append(_compute_tile_links(list(members), similarity.threshold))
        buffer_size += 1 + buffer[-1].shape[1]
        if buffer_size >= BATCH_WORDS:
            yield pa.record_batch(
                list(np.hstack(buffer)), ["source", "target", "links"]
            )
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.record_batch(list(np.hstack(buffer)), ["source", "target", "links"])


def _iter_tile_members(batches: Batches, n: int) -> Iterator[_TileMember]:
    for batch in split_batches(batches, "words", BATCH_WORDS):
        band_hashes, lengths = flat(batch["earlier"])
        yield from map(
            _TileMember,
            *(batch[name].tolist() for name in ("tile", "block", "node", "copies")),
            np.split(band_hashes.copy(), np.cumsum(lengths[:-1])),
            build_ngram_sets(*flat(batch["words"]), n),
        )


def _compute_tile_links(members: list[_TileMember], threshold: float) -> np.ndarray:
    """Return a 3-row array: linked nodes, the smallest node in each one's component, link counts.

    Each pair is counted only once, in the tile for its two blocks in the first band it shares.
    """
    tiles, blocks, nodes, copies, earlier_bands, ngram_sets = zip(*members)
    blocks = np.array(blocks)
    nodes = np.array(nodes)
    earlier_bands = np.array(earlier_bands).T.copy()
    *_, low_block, high_block = tiles[0]
    join_sides = nodes if low_block == high_block else blocks
    adjacency = (join_sides[:, None] != join_sides) & (
        jaccard_matrix(list(ngram_sets)) >= threshold
    )
    if not adjacency.any():
        return np.empty((3, 0), np.int64)
    labels = np.arange(len(nodes))
    while (
        (min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
        < labels
    ).any():
        labels = min_labels[min_labels]
    for band in earlier_bands:
        adjacency &= band[:, None] != band
    return np.array([nodes, nodes[labels], adjacency @ np.array(copies)])[
        :, adjacency.any(axis=1)
    ]
