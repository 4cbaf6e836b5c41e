"""Detect benchmark contamination in training documents using only built-in Spark functions.

Each document is split into sliding windows, sized to match the benchmark items, and each window is
fingerprinted with SimHash. A multi-index over the item fingerprints returns all candidates within
a Hamming radius, which are then verified by exact weighted shingle similarity. The corpus is
scanned without a shuffle: only candidate passages are shuffled.
"""

from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm import simhash
from footfall.llm.frames import (
    document_key,
    add_row_index,
    private_name,
    repartition_if_small,
    tokenize_words,
)
from footfall.storage import MAX_BROADCAST_ROWS, broadcast_if_small, materialize

# Documents are fingerprinted in overlapping chunks, each covering this many window start positions.
STRETCH = 512
SHORT_WORD_BYTES = 3

# Maximum fingerprints across all buckets. A larger index is broadcast in shards, one scan per shard.
MAX_INDEX_ENTRIES = 2 * MAX_BROADCAST_ROWS


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match criteria and SimHash candidate search settings for leak detection.

    Changing one word in a 24-word window flips six bits on average, so the default radius is about
    twice that. ``blocks`` does not affect results: more blocks give a smaller, less selective index.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 11
    blocks: int = 6

    def __post_init__(self) -> None:
        if self.shingle_words < 2:
            raise ValueError("a shingle needs at least two words")


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``id_col, item_id, first_word, similarity`` for each item found in each document.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Matching ignores case, punctuation and
    whitespace. ``similarity`` is the fraction of the item's shingle weight found in the item-length
    passage at ``first_word`` (zero-based), extended by an eighth of its length on each side. Each
    shingle is weighted by 1 / (number of items containing it), which downweights shared wording.

    An exact copy of an item is always found, regardless of position. An edited copy is found if
    one of its window fingerprints is within the radius and the passage meets ``min_similarity``.

    Null or empty texts and items shorter than a shingle never match; empty input returns no rows.
    Texts are never truncated. Items with identical words are deduplicated to the smallest id. Rows
    with the same id, including null, are grouped and report their best passage, with ties broken
    by earliest position. Other columns are ignored.
    """
    keyed_docs = repartition_if_small(documents).select(
        F.col(id_col).alias("document"), F.col(text_col).alias("text")
    )
    return _match_benchmark_items(keyed_docs, benchmark, config).withColumnRenamed(
        "document", id_col
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop rows whose own text matches an item under :func:`find_leaks`, preserving all columns."""
    join_key = document_key(id_col, text_col)
    leaked_col = private_name("leaked")
    keyed_docs = repartition_if_small(documents).select(
        join_key.alias("document"), F.col(text_col).alias("text")
    )
    leaked_keys = _match_benchmark_items(keyed_docs, benchmark, config).select(
        F.col("document").alias(leaked_col)
    )
    return documents.join(
        broadcast_if_small(leaked_keys), join_key == F.col(leaked_col), "left_anti"
    )


def _match_benchmark_items(
    documents: DataFrame, benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    items = materialize(
        benchmark.groupBy(tokenize_words("text").alias("words"))
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("length", F.size("words"))
        .filter(F.col("length") >= config.shingle_words)
        .withColumn("item", F.monotonically_increasing_id())
    )

    def score_passage(passage: Column) -> Column:
        passage_shingles = _build_shingles(passage, config.shingle_words)
        matched_weight = F.aggregate(
            "shingles_by_weight",
            F.lit(0.0),
            lambda acc, s: acc
            + s.weight * F.size(F.array_intersect(s.shingles, passage_shingles)),
        )
        return F.round(matched_weight / F.col("total_weight"), 12)

    # Margins capture words shifted out of the passage by insertions. The score without margins
    # breaks ties between candidate positions.
    match = F.struct(
        score_passage(F.concat("margin_before", "passage", "margin_after")).alias(
            "similarity"
        ),
        score_passage(F.col("passage")).alias("fit"),
        (-F.greatest("first_word", F.lit(0))).cast("long").alias("earliness"),
    )
    return (
        _find_candidates(documents, items, config)
        .join(_build_weighted_shingles(items, config.shingle_words), "item")
        .groupBy("document", "item_id")
        .agg(F.max(match).alias("best"))
        .filter(F.col("best.similarity") >= config.min_similarity)
        .selectExpr(
            "document", "item_id", "-best.earliness AS first_word", "best.similarity"
        )
    )


def _find_candidates(
    documents: DataFrame, items: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Return the item-length ``passage`` and its margins for each window match within the radius."""
    min_length, max_length = items.agg(F.min("length"), F.max("length")).first()
    min_length = min_length or 0
    max_length = max_length or 0
    # Align window boundaries to multiples of this many words so that many windows share a start.
    alignment = max(1, min(4, min_length // 3))
    item_windows = _build_item_windows(items, alignment)
    shape_counts = item_windows.groupBy("shape").count().collect()
    strides = dict(sorted(row.shape for row in shape_counts)) or {alignment: alignment}
    index_entries = materialize(_compute_item_fingerprints(item_windows, strides))
    doc_windows = _build_document_windows(
        documents, strides, alignment, max_length + max_length // 8
    )

    hasher = simhash.MultiIndexHasher(config.radius, config.blocks)
    fingerprint = F.col("code")
    size_units = F.expr(f"size div {alignment}")
    probes = doc_windows.withColumn("units", size_units).withColumn(
        "key", F.explode(hasher.probe_keys(fingerprint, F.col("units")))
    )
    passage_start = F.col("at") - F.col("offset")
    passage_end = passage_start + F.col("length")
    margin = F.shiftright("length", 3)

    def slice_words(start: Column, stop: Column) -> Column:
        start, stop = (F.greatest(bound, F.lit(0)) for bound in (start, stop))
        return F.slice("words", start + 1, stop - start)

    def probe_index(shard: DataFrame) -> DataFrame:
        keyed_entries = shard.select(
            fingerprint,
            F.explode(hasher.index_keys(fingerprint, size_units)).alias("key"),
        )
        # Store each bucket as one row of fingerprints only, for memory locality when probing.
        buckets = keyed_entries.groupBy("key").agg(
            F.collect_set(fingerprint).alias("targets")
        )
        return (
            probes.join(F.broadcast(buckets), "key")
            .withColumn("target", F.explode("targets"))
            .filter(
                simhash.hamming_distance(fingerprint, F.col("target")) <= hasher.radius
            )
            .join(
                F.broadcast(shard.withColumnRenamed("code", "target")),
                ["size", "target"],
            )
            .select(
                "document",
                "item",
                (F.col("skipped") + passage_start).alias("first_word"),
                slice_words(passage_start - margin, passage_start).alias(
                    "margin_before"
                ),
                slice_words(passage_start, passage_end).alias("passage"),
                slice_words(passage_end, passage_end + margin).alias("margin_after"),
            )
        )

    entry_count = sum(row["count"] for row in shape_counts)
    shard_size = max(1, MAX_INDEX_ENTRIES // hasher.keys_per_entry)
    if entry_count <= shard_size:
        return probe_index(index_entries).distinct()
    numbered_entries = add_row_index(index_entries, [], ["item", "offset"], "entry")
    shard_candidates = (
        materialize(
            probe_index(
                numbered_entries.filter(
                    F.col("entry").between(start, start + shard_size - 1)
                )
            )
        )
        for start in range(0, entry_count, shard_size)
    )
    return reduce(DataFrame.union, shard_candidates).distinct()


def window_shapes(alignment: int) -> list[tuple[int, int]]:
    """Return the supported window ``(size, stride)`` pairs; stride is about a quarter of size.

    Each item uses the largest shape for which ``size + stride`` fits within its length. At any
    position in a document, the item then fully contains one such window plus the following word.
    """
    shapes, size = [], alignment
    while size <= simhash.MAX_WINDOW:
        stride = max(1, size // 4 // alignment) * alignment
        shapes.append((size, stride))
        size += stride
    return shapes


def _build_item_windows(items: DataFrame, alignment: int) -> DataFrame:
    """Return each item's window ``shape`` at every ``offset`` where a document window may start."""
    shapes = (
        F.struct(F.lit(size).alias("size"), F.lit(stride).alias("stride"))
        for size, stride in window_shapes(alignment)
    )
    eligible_shapes = F.filter(
        F.array(*shapes), lambda s: s["size"] + s["stride"] <= F.col("length")
    )
    return (
        items.withColumn("shape", F.element_at(eligible_shapes, -1)).withColumn(
            "offset", F.expr("explode(sequence(0, length - shape.size - 1))")
        )
        # Items several times longer than the largest window are indexed as consecutive windows.
        .filter("offset % shape.size < 2 * shape.stride")
    )


def _compute_item_fingerprints(
    item_windows: DataFrame, sizes: Collection[int]
) -> DataFrame:
    hashes = _hash_words(F.col("offset"), F.col("shape.size"))
    window_starts = item_windows.withColumn("hashes", hashes).withColumn(
        "first", F.lit(0)
    )
    return (
        simhash.compute_fingerprints(window_starts, sizes)
        .filter("size = shape.size")
        .select("item", "length", "offset", "size", "code")
    )


def _build_document_windows(
    documents: DataFrame, strides: dict[int, int], alignment: int, context_words: int
) -> DataFrame:
    """Return one row per window with its ``size``, ``code`` and position (``at``) in ``words``.

    ``words`` holds the window's chunk plus ``context_words`` on each side, starting at document
    offset ``skipped``. Spark's generated code passes it by reference, avoiding a copy per window.
    """
    chunk_start, left_context, window_start, size = map(
        F.col, ("start", "lead", "first", "size")
    )
    context_start = F.greatest(chunk_start - context_words, F.lit(0))
    last_start = F.least(F.size("hashes"), F.lit(STRETCH - 1))
    window_starts = (
        documents.select("document", tokenize_words("text").alias("words"))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), F.size("words"), F.lit(STRETCH)))
        )
        .select(
            "document",
            context_start.alias("skipped"),
            (chunk_start - context_start).alias("lead"),
            F.slice(
                "words", context_start + 1, STRETCH + alignment + 2 * context_words
            ).alias("words"),
        )
        .withColumn("hashes", _hash_words(left_context, STRETCH + max(strides)))
        .withColumn(
            "first", F.explode(F.sequence(F.lit(0), last_start, F.lit(alignment)))
        )
    )
    stride = F.get(F.lit([strides.get(n, 1) for n in range(max(strides) + 1)]), size)
    return (
        simhash.compute_fingerprints(window_starts, strides)
        .filter((window_start % stride == 0) & (window_start + size < F.size("hashes")))
        .select(
            "document",
            "skipped",
            "words",
            (left_context + window_start).alias("at"),
            "size",
            "code",
        )
    )


def _build_weighted_shingles(items: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per item with its distinct shingles grouped by weight."""
    shingle = F.explode(
        F.array_distinct(_build_shingles(F.col("words"), shingle_words))
    )
    shingles = items.select("item", "item_id", shingle.alias("shingle"))
    shared_shingles = materialize(
        shingles.groupBy("shingle").count().filter("count > 1")
    )
    return (
        shingles.join(shared_shingles, "shingle", "left")
        .groupBy("item", "item_id", (1 / F.coalesce("count", F.lit(1))).alias("weight"))
        .agg(F.collect_list("shingle").alias("shingles"))
        .groupBy("item", "item_id")
        .agg(
            F.collect_list(F.struct("weight", "shingles")).alias("shingles_by_weight"),
            F.sum(F.col("weight") * F.size("shingles")).alias("total_weight"),
        )
    )


def _hash_words(start: Column, count: Column | int) -> Column:
    """Return SimHash feature hashes for ``count`` elements of ``words``, beginning at ``start``.

    Short words are frequent enough to bias all fingerprints towards each other, so each one is
    hashed together with the following word.
    """

    def hash_word(word: Column, index: Column) -> Column:
        is_short = F.octet_length(word) <= SHORT_WORD_BYTES
        return F.xxhash64(word, F.when(is_short, F.get("words", start + index + 1)))

    return F.transform(F.slice("words", start + 1, count), hash_word)


def _build_shingles(tokens: Column, size: int) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size(tokens) - size + 1, F.lit(1)))
    return F.transform(
        starts, lambda start: F.array_join(F.slice(tokens, start, size), " ")
    )
