import random
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from footfall.llm import queries, token_counts
from footfall.llm.batches import resolve_tokenizer_path
from footfall.llm.token_counts import TokenCounter, count_tokens, read_vocabulary
from footfall.llm.transducers import MergeTransducer, scan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    join_words,
    generate_words,
    read_table_rows,
)
from tests.support import to_multiset

FRAGMENTS = [
    *"'strevlmdS a1!é中😀\n\t\xa0-=\0",
    "  ",
    "the",
    "<|endoftext|>",
    "<|endof",
]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.BYTE_VOCABULARY)


@pytest.fixture(scope="module")
def counter(path):
    return TokenCounter(read_vocabulary(path))


@pytest.fixture(scope="module")
def library_count(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_scan_handles_state_that_depends_on_all_previous_symbols():
    symbols = np.random.default_rng(0).integers(7, size=5000)
    states, outputs = scan(
        lambda state, symbol: ((state + symbol) % 7, state), symbols, start=3
    )
    expected = [total % 7 for total in accumulate(symbols.tolist(), initial=3)]
    assert (states.tolist(), outputs.tolist()) == (expected[1:], expected[:-1])


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_counts_match_reference_tokenizer(counter, library_count, texts):
    assert counter.count(texts).tolist() == list(map(library_count, texts))


def test_state_is_preserved_across_blocks_and_cache_eviction(
    counter, library_count, monkeypatch
):
    monkeypatch.setattr(token_counts, "BLOCK", 37)
    monkeypatch.setattr(MergeTransducer, "MAX_STATES", 50)
    texts = ["".join(random.Random(n).choices(FRAGMENTS, k=n * 40)) for n in range(8)]
    assert counter.count(texts).tolist() == list(map(library_count, texts))


def test_count_tokens_handles_edge_cases(documents, path, library_count):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "again"),
        (None, "again"),
        (0, "ab " * 500_000),
    ]
    rows.append((1, join_words(generate_words(0, 5000))))
    counts_df = count_tokens(documents(rows, ["n_tokens", "tokens"]), path)
    assert to_multiset(counts_df) == to_multiset(
        [(*row, library_count(row[1]), "mine") for row in rows]
    )
    assert count_tokens(documents([]), path).isEmpty()


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary(resolve_tokenizer_path("word_bpe_49k.json"))


def test_token_counts_query_matches_reference_tokenizer(
    spark, small_tables, library_count
):
    expected = [
        (
            row["doc_id"],
            len(row["text"].encode()),
            count := library_count(row["text"]),
            count > 512,
        )
        for row in read_table_rows(small_tables, "documents")
    ]
    assert to_multiset(queries.token_counts(spark, small_tables)) == to_multiset(
        expected
    )
