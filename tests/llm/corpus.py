"""Synthetic text for testing the corpus operators."""

import random
import string

import pyarrow.parquet as pq

DOCUMENT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t ",
    "  leading and trailing  ",
    "it's  we'll 'tis they'RE'll'l'v",
    "nul\0byte",
    "ünïcödé 中文字符 😀👍🏽 ﬁ ▁already",
    "a<|endoftext|> <|endoftext|><s></s><unk><0x41>",
    "1234567890" * 30,
    "-" * 3001 + " " * 500 + "a" * 5003,
]


def generate_words(seed, num_words):
    """Generate ``num_words`` random words. In practice, different seeds give disjoint words."""
    choices = random.Random(seed).choices
    return ["".join(choices(string.ascii_lowercase, k=7)) for _ in range(num_words)]


def replace_words(words, *positions):
    """Return a copy of ``words`` with the words at ``positions`` replaced."""
    return [f"new{i}" if i in positions else word for i, word in enumerate(words)]


def join_words(*word_lists):
    return " ".join(word for words in word_lists for word in words)


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
