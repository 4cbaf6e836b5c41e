"""Pipeline that cleans raw documents and tokenizes them into a training corpus.

Each stage consumes the output of the previous one. ``run`` materializes each result as Parquet
under ``spark.checkpoint.dir`` to avoid recomputation. All stages pass through extra columns,
regardless of their names, and return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import pieces
from footfall.llm.batches import resolve_tokenizer_path
from footfall.llm.decontamination import drop_contaminated
from footfall.llm.frames import null_to_empty, private_name
from footfall.llm.jaccard import deduplicate_by_similarity
from footfall.llm.languages import fit_language_model, filter_by_language_score
from footfall.llm.queries import PIECE_MODEL
from footfall.sources.tables import read_table
from footfall.storage import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language model on the ``lang`` labels and keep documents mostly in one such language.

    Null texts, empty texts and texts without letters are dropped. If no row has a ``lang``, all
    rows are dropped. Each text is scored independently and without truncation, so nulls in other
    columns and duplicate rows do not affect it. Documents tied between two languages are kept.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate documents, comparing their full texts.

    Each group keeps the row with the smallest id (nulls last), and identical rows collapse to one.
    Null and empty texts are treated as duplicates of each other.
    """
    return deduplicate_by_similarity(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item anywhere in their text.

    Null and empty texts are kept. Each row is checked on its own text, including duplicate rows
    and rows with a null or non-unique id.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each full text with its SentencePiece ``ids``, and add ``n_tokens`` and ``lossless``.

    ``lossless`` is true if the ids decode to exactly the original text. Null text is treated as
    empty and yields no ids. All rows are kept, and existing columns with these three names are
    overwritten.
    """
    decoded_col = private_name("decoded")
    encoded = pieces.encode(
        docs, resolve_tokenizer_path(PIECE_MODEL), decoded_col=decoded_col
    )
    lossless = F.col(decoded_col) == null_to_empty("text")
    summary_cols = {"n_tokens": F.size("ids").cast("long"), "lossless": lossless}
    return encoded.withColumns(summary_cols).drop("text", decoded_col)


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
