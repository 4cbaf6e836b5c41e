import random
import re

import pytest
from pyspark.sql import functions as F

from footfall.llm import decontamination, queries, simhash
from footfall.llm.decontamination import drop_contaminated, find_leaks
from tests.llm.corpus import replace_words, join_words, generate_words, read_table_rows
from tests.support import to_multiset


@pytest.fixture
def benchmark(spark):
    return lambda rows: spark.createDataFrame(list(rows), "item_id long, text string")


@pytest.mark.parametrize("sizes", [(4, 12, 60), (1, 2, 3, 7, 15, 22, 32, 63)])
def test_fingerprints_match_bitwise_majority_per_window(spark, sizes):
    hashes = [random.Random(n).getrandbits(64) - 2**63 for n in range(100)] + [-1] * 100
    starts = range(0, 200, 3)
    df = spark.createDataFrame(
        [(hashes, start) for start in starts], "hashes array<long>, first int"
    )

    def compute_majority_bits(start, size):
        bit_counts = [
            sum(h >> bit & 1 for h in hashes[start : start + size]) for bit in range(64)
        ]
        return sum((2 * count > size) << bit for bit, count in enumerate(bit_counts))

    fingerprints = (
        simhash.compute_fingerprints(df, sizes)
        .select("first", "size", "code")
        .collect()
    )
    expected = [
        (start, size, compute_majority_bits(start, size))
        for start in starts
        for size in sizes
    ]
    assert (
        sorted((start, size, code % 2**64) for start, size, code in fingerprints)
        == expected
    )


@pytest.mark.parametrize("radius, blocks", [(3, 4), (7, 4), (5, 3), (11, 6)])
def test_multi_index_matches_fingerprints_within_hamming_radius(spark, radius, blocks):
    rng = random.Random(1)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), radius)) for _ in range(2000)
    ]
    pairs = [
        (rng.getrandbits(64) - 2**63, (mask + 2**63) % 2**64 - 2**63)
        for mask in flip_masks
    ]
    hasher = simhash.MultiIndexHasher(radius, blocks)
    size = F.lit(8)
    code = F.col("code")
    flipped_code = F.expr("code ^ flip")
    keys_overlap = F.arrays_overlap(
        hasher.probe_keys(code, size), hasher.index_keys(flipped_code, size)
    )
    assert (
        spark.createDataFrame(pairs, "code long, flip long")
        .filter(~keys_overlap)
        .isEmpty()
    )


@pytest.mark.parametrize(
    "lengths", [(5, 6, 9, 40), (11, 14, 15), (12, 39, 40, 71, 72, 700)]
)
def test_finds_item_at_any_offset(documents, benchmark, lengths):
    items = {length: generate_words(length, length) for length in lengths}
    starts = [*range(13), *range(495, 520), 1023]
    cases = [
        (item_id, start, suffix_len)
        for item_id in items
        for start in starts
        for suffix_len in (0, 9)
    ]
    texts = [
        join_words(
            generate_words("a", start), items[item_id], generate_words("b", suffix_len)
        )
        for item_id, start, suffix_len in cases
    ]
    leaks = find_leaks(
        documents(enumerate(texts)), benchmark((n, join_words(items[n])) for n in items)
    )
    assert to_multiset(leaks) == to_multiset(
        [
            (doc_id, item_id, start, 1.0)
            for doc_id, (item_id, start, _) in enumerate(cases)
        ]
    )


def test_applies_similarity_threshold_and_downweights_shared_text(
    documents, benchmark, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_INDEX_ENTRIES", 4000)
    item = generate_words("item", 54)
    shared_prefix = generate_words("stem", 50)
    questions = [
        (10 + n, join_words(shared_prefix, generate_words(n, 4))) for n in range(5)
    ]
    texts = {
        1: join_words(
            generate_words(1, 30), replace_words(item, 20), generate_words(2, 30)
        ),
        2: "…" + "!!\n".join(item).upper(),
        3: join_words(item[:30], generate_words(3, 30)),
        4: join_words(item[::-1]),
        5: join_words(shared_prefix, generate_words("other ending", 20)),
        6: questions[2][1],
    }
    leaks = find_leaks(
        documents(texts.items()), benchmark([(1, join_words(item)), *questions])
    )
    assert to_multiset(leaks) == to_multiset(
        [(1, 1, 30, 0.9), (2, 1, 0, 1.0), (6, 12, 0, 1.0)]
    )


def test_finds_items_with_single_word_edits(documents, benchmark):
    items = {length: generate_words(length, length) for length in range(30, 62, 2)}
    cases = [
        (
            item_id,
            join_words(
                generate_words("before", 20 + i), variant, generate_words("after", 20)
            ),
        )
        for item_id, words in items.items()
        for i in range(0, len(words), 2)
        for variant in (
            replace_words(words, i),
            [*words[:i], "added", *words[i:]],
            words[:i] + words[i + 1 :],
        )
    ]
    df = documents((doc_id, text) for doc_id, (_, text) in enumerate(cases))
    leaks = find_leaks(
        df, benchmark((n, join_words(items[n])) for n in items)
    ).collect()
    assert all(row.item_id == cases[row.doc_id][0] for row in leaks)
    assert len(leaks) >= 0.995 * len(cases)


def test_edge_case_rows(documents, benchmark):
    item = join_words(generate_words("item", 20))
    null_id_item = join_words(generate_words("unnamed", 20))
    items = benchmark(
        [(7, item), (3, item), (3, item), (None, null_id_item), (8, None), (9, "a b")]
    )
    clean_rows = [(1, None), (2, ""), (3, "a b"), (4, "clean"), (None, "clean too")]
    contaminated_rows = [
        (4, item),
        (4, item),
        (None, null_id_item),
        (5, f"{join_words(generate_words(0, 100_000))} {item}"),
    ]
    df = documents(
        clean_rows + contaminated_rows, ["document", "item_id", "words", "similarity"]
    )
    expected = [(4, 3, 0, 1.0), (None, None, 0, 1.0), (5, 3, 100_000, 1.0)]
    assert to_multiset(find_leaks(df, items)) == to_multiset(expected)
    assert to_multiset(drop_contaminated(df, items)) == to_multiset(
        [(*row, *["mine"] * 4) for row in clean_rows]
    )


def test_empty_tables(documents, benchmark):
    rows = [(1, join_words(generate_words(1, 20)))]
    assert find_leaks(documents([]), benchmark(rows)).isEmpty()
    assert to_multiset(
        drop_contaminated(documents(rows), benchmark([]))
    ) == to_multiset(rows)


def test_query_matches_substring_search(spark, small_tables, capsys):
    def read_normalized_texts(table_name, id_col):
        rows = read_table_rows(small_tables, table_name)
        return {
            row[id_col]: re.sub(r"[\W_]+", " ", f" {row['text'].lower()} ")
            for row in rows
        }

    texts = read_normalized_texts("documents", "doc_id")
    items = read_normalized_texts("benchmark", "item_id")
    expected = [
        (doc_id, item_id)
        for doc_id in texts
        for item_id in items
        if items[item_id] in texts[doc_id]
    ]
    leaks = queries.benchmark_leaks(spark, small_tables)
    assert expected and to_multiset(leaks.select("doc_id", "item_id")) == to_multiset(
        expected
    )
    leaks.explain()
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", capsys.readouterr().out)
