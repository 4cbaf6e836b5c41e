"""Identify the languages in a document and estimate their proportions.

Each document is modelled as a mixture (Lui, Lau and Baldwin, 2014): every short span is drawn from
one language, with a likelihood given by that language's character n-grams. Expectation-maximisation
estimates the proportions, and a language is added only if its likelihood gain exceeds a penalty.
An extra component with a uniform n-gram distribution accounts for unknown languages.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from footfall.llm.batches import Batches, split_batches, map_batches, decode_strings
from footfall.llm.frames import private_name, repartition_if_small

UNDETERMINED = "und"

# Character n-grams of length 1 to ORDERS are counted in 2 ** BUCKET_BITS hash buckets.
ORDERS = 4
BUCKET_BITS = 17
SPAN = 16

# Limits the size of the broadcast model to 128 MiB.
MAX_LANGUAGES = 256

BATCH_BYTES = 1 << 20
EM_ITERATIONS = 16

# Each additional language must improve the log-likelihood by PENALTY * log(1 + span count).
PENALTY = 4.0

# Caps one span's log-likelihood evidence against a language, since names and noise fit no language.
MAX_EVIDENCE = 12.0

_PADDING_BUCKET = 1 << BUCKET_BITS
_PREDICTION_TYPE = pa.struct(
    {
        "lang": pa.string(),
        "score": pa.float64(),
        "shares": pa.map_(pa.string(), pa.float64()),
    }
)


@dataclass(frozen=True)
class LanguageModel:
    """N-gram log-likelihood ratios per bucket and language, relative to a uniform distribution."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray


def fit_language_model(
    labelled_docs: DataFrame, text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel:
    """Fit an n-gram model on all rows with a label and at least one letter, including duplicates.

    Counts are pre-aggregated per task, so shuffle and model size are bounded by the bucket count.
    """
    examples = labelled_docs.select(
        F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    )
    distinct_labels = examples.select("lang").dropna().distinct()
    labels = sorted(row.lang for row in distinct_labels.take(MAX_LANGUAGES + 1))
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} values")

    def count_ngrams(batches: Batches) -> Batches:
        totals: dict[str, np.ndarray] = {}
        for batch in split_batches(batches, "text", BATCH_BYTES):
            langs, texts = batch["lang"].tolist(), decode_strings(batch["text"])
            for lang in set(langs):
                encoded_texts = [
                    _encode_letters(text)
                    for text, label in zip(texts, langs)
                    if label == lang
                ]
                for buckets in _iter_ngram_buckets(
                    np.concatenate(encoded_texts), 1 << 14
                ):
                    bucket_counts = np.bincount(
                        buckets.ravel(), minlength=_PADDING_BUCKET + 1
                    )[:_PADDING_BUCKET]
                    totals[lang] = totals.get(lang, 0) + bucket_counts
        for lang, total in totals.items():
            used_buckets = np.flatnonzero(total)
            yield pa.record_batch(
                {
                    "cell": used_buckets * len(labels) + labels.index(lang),
                    "n": total[used_buckets],
                }
            )

    partial_sums = map_batches(
        repartition_if_small(examples.dropna()), count_ngrams, "cell long, n long"
    )
    sums = partial_sums.groupBy("cell").sum("n").toArrow()
    counts = np.zeros((_PADDING_BUCKET + 1, len(labels)), np.float32)
    counts.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    has_ngrams = counts.any(axis=0)
    counts = counts[:, has_ngrams]
    # Witten-Bell smoothing: the weight for unseen n-grams equals the number of distinct seen ones.
    num_distinct = np.count_nonzero(counts, axis=0)
    total = counts.sum(axis=0, dtype=np.float64)
    ratios = (counts * _PADDING_BUCKET + np.float32(num_distinct)) / np.float32(
        total + num_distinct
    )
    ratios[_PADDING_BUCKET] = 1
    languages = tuple(
        label for label, is_trained in zip(labels, has_ngrams) if is_trained
    )
    return LanguageModel(languages, np.ascontiguousarray(np.log(ratios)))


def identify_languages(
    documents: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_shares``, based only on each row's full text.

    ``lang_shares`` maps detected languages to their proportions, using ``und`` for text that
    matches no known language. ``lang_pred`` is the known language with the largest proportion, with
    ties broken by likelihood and then by name. ``score`` is that proportion multiplied by the
    probability that the language is not one excluded from the mixture, which matters for short texts.

    Null texts, texts with no letters, and all texts if the model is empty get ``und`` with score 0
    and no shares. All rows, including duplicates, and all columns are preserved; existing columns
    with an output name are overwritten. Empty input returns no rows.
    """
    predictions, prediction_col = _add_predictions(documents, model, text_col)
    output_fields = {"lang_pred": "lang", "score": "score", "lang_shares": "shares"}
    return predictions.withColumns(
        {name: F.col(prediction_col)[field] for name, field in output_fields.items()}
    ).drop(prediction_col)


def filter_by_language_score(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows, unchanged, that :func:`identify_languages` identifies with at least ``min_score``."""
    predictions, prediction_col = _add_predictions(documents, model, text_col)
    is_identified = (F.col(prediction_col).lang != UNDETERMINED) & (
        F.col(prediction_col).score >= min_score
    )
    return predictions.where(is_identified).drop(prediction_col)


def _add_predictions(
    documents: DataFrame, model: LanguageModel, text_col: str
) -> tuple[DataFrame, str]:
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    prediction_col = private_name("guess")
    batch_bytes = BATCH_BYTES // (1 + len(model.languages) // 16)

    def predict_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, text_col, batch_bytes):
            predictions = predict_languages(
                decode_strings(batch[text_col]), broadcast_model.value
            )
            yield batch.append_column(
                prediction_col, pa.array(predictions, _PREDICTION_TYPE)
            )

    schema = StructType(list(documents.schema)).add(
        prediction_col, from_arrow_type(_PREDICTION_TYPE)
    )
    return (
        map_batches(repartition_if_small(documents), predict_batches, schema),
        prediction_col,
    )


def predict_languages(
    texts: list[str], model: LanguageModel
) -> list[tuple[str, float, list]]:
    """Return ``(language, score, shares)`` for each text in a batch."""
    predictions = [(UNDETERMINED, 0.0, [])] * len(texts)
    encoded_texts = {
        row_idx: codes
        for row_idx, text in enumerate(texts)
        if (codes := _encode_letters(text)).any()
    }
    if not encoded_texts or not model.languages:
        return predictions
    span_counts = np.array([len(codes) // SPAN for codes in encoded_texts.values()])
    span_log_likelihoods = _compute_span_log_likelihoods(
        np.concatenate(list(encoded_texts.values())), model
    )
    log_likelihoods = np.add.reduceat(
        span_log_likelihoods,
        np.cumsum(span_counts) - span_counts,
        axis=1,
        dtype=np.float64,
    )
    shares = _select_mixture(np.exp(span_log_likelihoods), span_counts, log_likelihoods)

    known_shares = shares[:-1]
    known_log_likelihoods = log_likelihoods[:-1]
    doc_indices = np.arange(len(span_counts))
    best_langs = np.where(
        known_shares == known_shares.max(axis=0), known_log_likelihoods, -np.inf
    ).argmax(axis=0)
    odds_against = np.exp(
        np.minimum(log_likelihoods - log_likelihoods[best_langs, doc_indices], 50)
    ) * (shares == 0)
    scores = np.minimum(
        shares[best_langs, doc_indices] / (1 + odds_against.sum(axis=0)), 1
    ).round(6)
    labels = (*model.languages, UNDETERMINED)
    for row_idx, lang_idx, score, doc_shares in zip(
        encoded_texts, best_langs, scores.tolist(), shares.T.round(6).tolist()
    ):
        codes = {label: share for label, share in zip(labels, doc_shares) if share}
        predictions[row_idx] = labels[lang_idx], score, list(codes.items())
    return predictions


def _select_mixture(
    likelihoods: np.ndarray, span_counts: np.ndarray, doc_log_likelihoods: np.ndarray
) -> np.ndarray:
    """Return proportions by component and document for the mixture with the best penalised likelihood.

    Candidates are the best single component and the top two, three, ... components ranked by
    proportion in the full mixture. The full mixture also bounds the gain from adding components.
    """
    components = np.arange(len(doc_log_likelihoods))[:, None]
    shares = (components == doc_log_likelihoods.argmax(axis=0)).astype(np.float64)
    best_scores = doc_log_likelihoods.max(axis=0)
    penalty = PENALTY * np.log1p(span_counts)
    full_shares, upper_bound = _run_em(likelihoods, span_counts, np.ones_like(shares))
    ranks = np.argsort(np.argsort(-full_shares, axis=0, kind="stable"), axis=0)
    for num_extra in range(1, len(doc_log_likelihoods)):
        can_improve = upper_bound - num_extra * penalty > best_scores
        if not can_improve.any():
            break
        active_likelihoods = likelihoods.compress(
            np.repeat(can_improve, span_counts), axis=1
        )
        fitted_shares, scores = _run_em(
            active_likelihoods,
            span_counts[can_improve],
            ranks[:, can_improve] <= num_extra,
        )
        scores -= num_extra * penalty[can_improve]
        improved = scores > best_scores[can_improve]
        doc_indices = np.flatnonzero(can_improve)[improved]
        shares[:, doc_indices], best_scores[doc_indices] = (
            fitted_shares[:, improved],
            scores[improved],
        )
    return shares


def _run_em(
    likelihoods: np.ndarray, span_counts: np.ndarray, component_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run expectation-maximisation on a document batch; return proportions and log-likelihoods."""
    starts = np.cumsum(span_counts) - span_counts
    shares = np.float32(component_mask / component_mask.sum(axis=0))
    for _ in range(EM_ITERATIONS):
        joint = np.repeat(shares, span_counts, axis=1) * likelihoods
        shares = np.add.reduceat(
            joint / joint.sum(axis=0), starts, axis=1
        ) / np.float32(span_counts)
    marginal = (np.repeat(shares, span_counts, axis=1) * likelihoods).sum(axis=0)
    return shares, np.add.reduceat(np.log(marginal), starts, dtype=np.float64)


def _compute_span_log_likelihoods(
    code_points: np.ndarray, model: LanguageModel
) -> np.ndarray:
    """Return log-likelihoods by component and span, relative to each span's maximum; ``und`` is last."""
    span_sums = [
        model.log_ratios.take(buckets, axis=0).sum(axis=0)
        for buckets in _iter_ngram_buckets(
            code_points, (1 << 13) // len(model.languages)
        )
    ]
    # All n-gram orders cover the same characters, so average them to avoid overcounting.
    log_likelihoods = np.pad(
        np.concatenate(span_sums) / ORDERS, ((0, 0), (0, 1))
    ).T.copy()
    return np.maximum(log_likelihoods - log_likelihoods.max(axis=0), -MAX_EVIDENCE)


def _iter_ngram_buckets(
    code_points: np.ndarray, spans_per_chunk: int
) -> Iterator[np.ndarray]:
    """Yield n-gram hash buckets in chunks, with one column for the n-grams ending in each span."""
    code_points = np.pad(code_points, (ORDERS - 1, 0))
    for start in range(0, len(code_points) - ORDERS + 1, spans_per_chunk * SPAN):
        chunk = code_points[start : start + spans_per_chunk * SPAN + ORDERS - 1]
        size = len(chunk) - ORDERS + 1
        hashes = np.zeros(size, np.uint32)
        buckets = np.empty((ORDERS, size), np.uint32)
        for lag in range(ORDERS):
            hashes += chunk[ORDERS - 1 - lag :][:size] + 1
            hashes *= np.uint32(0x9E3779B1)
            np.right_shift(hashes, 32 - BUCKET_BITS, buckets[lag])
        buckets[:, np.flatnonzero(chunk[-size:] | chunk[-size - 1 : -1] == 0)] = (
            _PADDING_BUCKET
        )
        yield buckets.reshape(ORDERS, -1, SPAN).transpose(0, 2, 1).reshape(
            ORDERS * SPAN, -1
        )


def _encode_letters(text: str) -> np.ndarray:
    """Encode letters as lowercase code points with 0 between words, zero-padded to whole spans.

    The padding is long enough that no n-gram crosses the boundary between concatenated texts.
    """
    codes = _build_lowercase_table().take(
        np.frombuffer(f" {text}".encode("utf-32-le"), "<u4")
    )
    codes = codes[1:].compress(codes[1:] | codes[:-1] != 0)
    padded = np.zeros(
        len(codes) + ORDERS - 1 + (1 - ORDERS - len(codes)) % SPAN, np.uint32
    )
    padded[: len(codes)] = codes
    return padded


@cache
def _build_lowercase_table() -> np.ndarray:
    table = np.zeros(0x110000, np.uint32)
    letters = np.flatnonzero(
        np.strings.isalpha(np.arange(0x110000, dtype=np.uint32).view("U1"))
    )
    table[letters] = [ord(chr(code).lower()[0]) for code in letters.tolist()]
    return table
