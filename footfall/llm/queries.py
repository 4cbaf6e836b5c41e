"""Corpus queries over a directory of tables, each a function of (spark, data_dir)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import pieces, warc
from footfall.llm.batches import resolve_tokenizer_path
from footfall.llm.decontamination import find_leaks
from footfall.llm.frames import null_to_empty
from footfall.llm.jaccard import jaccard_join
from footfall.llm.languages import fit_language_model, identify_languages
from footfall.llm.neighbours import find_nearest_neighbours
from footfall.llm.sharding import assign_shards, rendezvous_shard
from footfall.llm.token_counts import count_tokens
from footfall.llm.url_rules import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from footfall.sources.tables import read_table
from footfall.storage import new_shared_folder, materialize

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 512
SHARDS = 24
NEIGHBOURS = 20
QUERY_STRIDE = 20
FOLDS = 5
URL_RULES = [
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
]


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item, with the item, position and overlap."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_leaks(read_table(spark, data_dir, "documents"), benchmark)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of linked documents."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the token limit."""
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(texts, resolve_tokenizer_path(BYTE_VOCABULARY)).select(
        "doc_id",
        F.octet_length(null_to_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard if one more shard were added."""
    content = null_to_empty("text").cast("binary")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + 8).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = assign_shards(records, SHARDS, tie_breakers=["size", "text_crc32"])
    return sharded.withColumn(
        "grown_shard", rendezvous_shard(F.col("doc_id"), SHARDS + 1)
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return find_nearest_neighbours(vectors, queries, NEIGHBOURS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with one of five folds held out."""
    fold = F.crc32(F.col("doc_id").cast("string")) % FOLDS
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", fold == 0
    )
    model = fit_language_model(documents.filter(~F.col("held_out")))
    predictions = identify_languages(
        documents.select("doc_id", "held_out", "text"), model
    )
    return predictions.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        F.to_json("lang_shares").alias("lang_shares"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, and the matching rule."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rules = F.array(
        *(F.struct(*map(F.lit, rule)).cast(RULE_SCHEMA) for rule in URL_RULES)
    )
    return apply_url_rules(pages, spark.range(0, 1, 1, 1).select(F.inline(rules))).drop(
        "url"
    )


URL_VERDICTS_SQL = f"""
    WITH rules(action, rule_host, rule_path) AS (VALUES {", ".join(map(str, URL_RULES))}),
    parts AS (
        SELECT page_id,
            translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages)
    SELECT page_id, host, path, rule, coalesce(action, '{ALLOW}') AS verdict
    FROM parts LEFT JOIN LATERAL (
        SELECT rule_host || rule_path AS rule, action FROM rules
        WHERE ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
        ORDER BY length(rule) DESC LIMIT 1) ON true
"""


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's piece count and SHA-256 digests of its ids and decoded text."""
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pieces.encode(
        texts, resolve_tokenizer_path(PIECE_MODEL), decoded_col="decoded"
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return each page's record metadata."""
    path = new_shared_folder(spark, "archive")
    warc.write_archive(read_table(spark, data_dir, "pages"), path)
    records = materialize(
        warc.read_archive(spark, path)
        .withColumn("payload_bytes", F.length("payload").cast("long"))
        .drop("payload", "url")
    )
    return warc.with_responses(
        records, ["page_id", "payload_bytes", "payload_digest"]
    ).select(
        "page_id",
        "response.payload_bytes",
        "response.payload_digest",
        "record_type",
        F.when(F.col("record_type") == warc.REVISIT, F.col("response.page_id")).alias(
            "refers_to"
        ),
    )
