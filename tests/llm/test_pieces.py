import struct
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from footfall.llm import pieces, queries
from footfall.llm.batches import resolve_tokenizer_path
from footfall.llm.pieces import PieceCodec
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    join_words,
    generate_words,
    read_table_rows,
)
from tests.support import to_multiset

UNIGRAM, BPE = 1, 2


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def codec(library):
    return PieceCodec(library.serialized_model_proto())


def build_sentencepiece_model(model_type, scores):
    """Build a serialised model containing ``<unk>`` and the given pieces, without byte fallback."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    entries = [encode_field(1, b"<unk>") + b"\x18\x02"]
    entries += [
        encode_field(1, p.encode()) + b"\x15" + struct.pack("<f", s)
        for p, s in scores.items()
    ]
    return b"".join(encode_field(1, entry) for entry in entries) + encode_field(
        2, bytes([0x18, model_type])
    )


@settings(deadline=None, max_examples=300)
@given(st.text() | st.text(" ▁\nthe-=.aé中1"))
def test_encode_matches_sentencepiece(codec, library, text):
    assert codec.encode(["", text])[1].tolist() == library.encode(text)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(0, 300) | st.integers(0, 31_999)))
def test_decode_matches_sentencepiece(codec, library, ids):
    assert codec.decode(np.array(ids, np.int32)) == library.decode(ids)


def test_encode_handles_ties_unknown_characters_and_pieces_spanning_spaces(monkeypatch):
    monkeypatch.setattr(pieces, "MAX_SEGMENTS", 1)
    scores = {"aa": -1, "ab": -1, "b▁": -2, "b▁a": -3, "a": -4, "b": -4, "▁": -4}
    model = build_sentencepiece_model(BPE, scores)
    codec = PieceCodec(model)
    library = SentencePieceProcessor(model_proto=model)
    for text in ("aaab", "aab b a", "a??!b ?", "b  ab"):
        assert codec.encode(["", text])[1].tolist() == library.encode(text)


def test_only_long_or_out_of_vocabulary_segments_are_merged_individually(
    library, monkeypatch
):
    merged_segments = []
    original_merge = PieceCodec._merge
    monkeypatch.setattr(
        PieceCodec,
        "_merge",
        lambda self, s: merged_segments.append(s) or original_merge(self, s),
    )
    # Synthetic texts: plain words, one very long word, and an out-of-vocabulary character.
    texts = ["unremarkable words, side by side", "", "ab" * 100, "a\U00013000"]
    encoded = PieceCodec(library.serialized_model_proto()).encode(texts)
    assert [ids.tolist() for ids in encoded] == library.encode(texts)
    assert merged_segments == ["▁" + "ab" * 100, "\U00013000"]


def test_unigram_model_fails_parity_check():
    model = build_sentencepiece_model(
        UNIGRAM, {"abc": -1, "a": -4, "b": -4, "c": -4, "▁": -4}
    )
    with pytest.raises(ValueError, match="differ from the library"):
        PieceCodec(model).encode(["", "abc"])


def test_encode_handles_edge_cases(documents, path, library):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "again"),
        (None, "again"),
        (0, join_words(generate_words(0, 150_000))),
    ]
    encoded_df = pieces.encode(
        documents(rows, ["ids", "decoded"]), path, decoded_col="back"
    )
    result = encoded_df.collect()
    assert to_multiset([row[:2] for row in result]) == to_multiset(rows)
    for row in result:
        assert row.ids == library.encode(row.text or "")
        assert (row.back, row.decoded) == (library.decode(row.ids), "mine")
    assert pieces.decode(pieces.encode(documents([]), path), path).isEmpty()


def test_decode_handles_edge_cases(spark, path, library):
    ids = library.encode("two words")
    rows = [(1, None), (2, []), (3, [1, ids[0], None, *ids[1:], 2]), (4, [99_999])]
    decoded_df = pieces.decode(
        spark.createDataFrame(rows, "n int, ids array<long>"), path
    )
    expected = [
        (1, ""),
        (2, ""),
        (3, "two words"),
        (4, library.decode([library.unk_id()])),
    ]
    assert to_multiset(decoded_df.select("n", "text")) == to_multiset(expected)


def test_piece_digests_query_matches_sentencepiece(spark, small_tables, library):
    expected = []
    for row in read_table_rows(small_tables, "documents"):
        ids = library.encode(row["text"])
        texts = ",".join(map(str, ids)), library.decode(ids)
        expected.append(
            (row["doc_id"], len(ids), *(sha256(t.encode()).hexdigest() for t in texts))
        )
    assert to_multiset(queries.piece_digests(spark, small_tables)) == to_multiset(
        expected
    )
