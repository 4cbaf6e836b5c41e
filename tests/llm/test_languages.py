import random
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from footfall.llm import queries
from footfall.llm.languages import (
    fit_language_model,
    predict_languages,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.corpus import read_table_rows
from tests.support import to_multiset

# Three synthetic languages.
SYLLABLES = {
    "ka": "ka ki ku ta ti na",
    "ol": "ol or om bro dro sto",
    "ze": "ze fe ve sch pf ñe",
}


def generate_text(lang, length, seed=0):
    choose = random.Random(seed).choices
    return " ".join(
        "".join(choose(SYLLABLES[lang].split(), k=3)) for _ in range(length)
    )[:length]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(lang, 3000, seed), lang)
        for lang in SYLLABLES
        for seed in range(1, 6)
    ]
    rows += [(None, "ka"), ("no label", None), ("123", "digits")]
    return fit_language_model(spark.createDataFrame(rows, "text string, lang string"))


def test_model_learns_only_labels_with_alphabetic_text(model):
    assert model.languages == ("ka", "ol", "ze")


@pytest.mark.parametrize(
    "lengths",
    [{"ol": 900}, {"ka": 600, "ze": 1400}, {"ka": 2000, "ol": 1200, "ze": 800}],
)
def test_predicts_languages_and_their_proportions(model, lengths):
    text = " ".join(generate_text(lang, length) for lang, length in lengths.items())
    expected = {
        lang: length / sum(lengths.values()) for lang, length in lengths.items()
    }
    ((lang, score, shares),) = predict_languages([text], model)
    assert dict(shares) == pytest.approx(expected, abs=0.02)
    assert (lang, score) == (
        max(lengths, key=lengths.get),
        pytest.approx(dict(shares)[lang]),
    )


def test_penalty_suppresses_single_foreign_word(model):
    text = f"{generate_text('ka', 500)} {generate_text('ze', 9)} {generate_text('ka', 500)}"
    assert predict_languages([text], model) == [("ka", 1.0, [("ka", 1.0)])]


def test_predictions_are_independent_of_batching(model):
    texts = [
        generate_text(lang, n) + generate_text("ka", n % 50)
        for lang in SYLLABLES
        for n in range(1, 120)
    ]
    assert predict_languages(texts, model) == [
        predict_languages([text], model)[0] for text in texts
    ]


def test_language_identification_handles_edge_cases(spark, documents, model):
    long_text = generate_text("ka", 10_000) * 60 + generate_text("ze", 10_000) * 140
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 ½"),
        (4, "совсем другой язык " * 9),
        (5, long_text),
    ]
    rows += [(None, generate_text("ol", 200))] * 2
    docs_df = documents(rows, ["score", "guess"])
    identified_df = identify_languages(docs_df, model)
    expected = (
        [(n, "und", 0.0) for n in (1, 2, 3)]
        + [(5, "ze", 0.7)]
        + [(None, "ol", 1.0)] * 2
    )
    known_df = identified_df.filter("NOT doc_id <=> 4")
    assert to_multiset(
        known_df.selectExpr("doc_id", "lang_pred", "round(score, 2)")
    ) == to_multiset(expected)
    unseen_lang_row = identified_df.filter("doc_id = 4").first()
    assert unseen_lang_row.lang_pred in SYLLABLES
    assert (unseen_lang_row.score, unseen_lang_row.lang_shares) == (0, {"und": 1})
    assert to_multiset(filter_by_language_score(docs_df, model)) == to_multiset(
        [(*row, "mine", "mine") for row in rows[4:]]
    )
    assert identify_languages(documents([]), model).isEmpty()
    empty_model = fit_language_model(
        spark.createDataFrame([], "text string, lang string")
    )
    assert predict_languages(["text"], empty_model) == [("und", 0.0, [])]


def test_held_out_accuracy_without_label_leakage(spark, small_tables, tmp_path):
    rows = read_table_rows(small_tables, "documents")
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in rows
        if crc32(b"%d" % row["doc_id"]) % 5 == 0
    }
    masked_rows = [
        row | {"lang": "hidden"} if row["doc_id"] in true_labels else row
        for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(masked_rows), tmp_path / "documents.parquet")
    result = queries.document_languages(spark, str(tmp_path)).collect()
    predictions = {row.doc_id: row.lang_pred for row in result if row.held_out}
    assert len(result) == len(rows) and all(0 <= row.score <= 1 for row in result)
    assert predictions.keys() == true_labels.keys()
    assert len(predictions.items() & true_labels.items()) >= 0.98 * len(true_labels)
