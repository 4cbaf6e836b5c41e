from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from footfall.llm.batches import resolve_tokenizer_path
from footfall.llm.queries import PIECE_MODEL
from footfall.sources.tables import read_table
from footfall.storage import materialize
from tests.llm.corpus import join_words, generate_words, read_table_rows
from tests.support import to_multiset


def test_each_stage_removes_expected_documents(spark, tiny_tables):
    source_df = read_table(spark, tiny_tables, "documents")
    rows = read_table_rows(tiny_tables, "documents")
    words = " ".join(row["text"] for row in rows if row["lang"] == "en").split()[::-7]
    clean_text = " ".join(words[:300])
    filler_text = " ".join(words[300:900])
    benchmark_text = read_table_rows(tiny_tables, "benchmark")[0]["text"]
    injected_by_stage = {
        "language_id": {-1: None, -2: "12345 !!!", -3: "совсем другой язык " * 20},
        "near_duplicates": {-4: clean_text, -5: f"{clean_text} the end"},
        "decontamination": {-6: f"{filler_text} {benchmark_text}"},
        "never": {-9: clean_text},
    }
    injected_rows = [
        (doc_id, text, None, None, None)
        for texts in injected_by_stage.values()
        for doc_id, text in texts.items()
    ]
    docs_df = source_df.union(spark.createDataFrame(injected_rows, source_df.schema))
    remaining_ids = {row[0] for row in injected_rows}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == source_df.columns
        docs_df = materialize(stage(spark, docs_df, tiny_tables))
        remaining_ids -= set(injected_by_stage.get(name, ()))
        assert {
            row.doc_id for row in docs_df.filter("doc_id < 0").collect()
        } == remaining_ids

    retained_row = docs_df.filter("doc_id = -9").first()
    tokenizer = SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))
    assert retained_row.ids == tokenizer.encode(clean_text) and retained_row.lossless
    assert docs_df.count() > 0.8 * len(rows)


def test_all_stages_handle_edge_cases_and_column_name_collisions(spark, tiny_tables):
    duplicate_text = join_words(generate_words(1, 50))
    null_id_text = join_words(generate_words(2, 50))
    long_text = join_words(generate_words(3, 120_000))
    rows = [
        (1, duplicate_text, "xx"),
        (1, duplicate_text, "xx"),
        (None, null_id_text, "xx"),
        (1, long_text, "xx"),
    ]
    rows += [(2, "", "xx"), (None, None, None)]
    colliding_cols = [
        "score",
        "lang_pred",
        "key",
        "node",
        "count",
        "document",
        "words",
        "decoded",
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs_df = docs_df.selectExpr(
        "*", *(f"'mine' AS {name}" for name in [*colliding_cols, "ids"])
    )
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, tiny_tables))
    expected = [
        (doc_id, True, *["mine"] * len(colliding_cols)) for doc_id in (1, 1, None)
    ]
    assert to_multiset(
        docs_df.select("doc_id", "lossless", *colliding_cols)
    ) == to_multiset(expected)


def test_empty_corpus_produces_empty_output(spark, tiny_tables, tmp_path):
    for name in ("documents", "benchmark"):
        read_table(spark, tiny_tables, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
