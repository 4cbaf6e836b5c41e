import random
import re
from itertools import combinations

import numpy as np
import pytest

from footfall.llm import jaccard, minhash, queries
from footfall.llm.jaccard import (
    SimilarityConfig,
    jaccard_join,
    deduplicate_by_similarity,
)
from footfall.llm.minhash import Banding, jaccard_matrix, build_ngram_sets
from tests.llm.corpus import replace_words, join_words, generate_words, read_table_rows
from tests.support import to_multiset


def brute_force_clusters(texts):
    ngram_sets = {}
    for doc_id, text in texts.items():
        words = re.findall(r"[^\W_]+", text.lower())
        ngram_sets[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        }
    degrees, clusters = dict.fromkeys(texts, 0), {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        overlap = len(ngram_sets[a] & ngram_sets[b])
        if 5 * overlap >= 4 * (len(ngram_sets[a]) + len(ngram_sets[b]) - overlap):
            degrees[a] += 1
            degrees[b] += 1
            clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    return [(doc_id, min(clusters[doc_id]), degrees[doc_id]) for doc_id in texts]


def test_banding_meets_target_recall():
    assert SimilarityConfig().banding.recall(0.8) >= 0.9999
    banding = Banding.for_recall(0.8, 0.9, 100)
    word_hashes = np.random.default_rng(0).integers(2**62, size=(4000, 100))
    left, right = (
        banding.band_hashes(build_ngram_sets(hashes.ravel(), np.full(4000, 90), 1))
        for hashes in (word_hashes[:, :90], word_hashes[:, 10:])
    )
    assert (left == right).any(axis=1).mean() == pytest.approx(
        banding.recall(0.8), abs=0.02
    )
    with pytest.raises(ValueError):
        Banding.for_recall(0.01, 0.9999, 16)


def test_jaccard_matrix_accumulates_overlaps_across_chunks(monkeypatch):
    monkeypatch.setattr(minhash, "MATRIX_CELLS", 20)
    sets = [set(random.Random(n).sample(range(60), 5 + 7 * n)) for n in range(6)]
    expected = [[len(a & b) / len(a | b) for a in sets] for b in sets]
    assert (
        jaccard_matrix([np.array(sorted(s), np.uint64) for s in sets]).tolist()
        == expected
    )


@pytest.mark.parametrize("block_nodes", [256, 16, 1])
def test_degrees_and_clusters_match_brute_force(documents, monkeypatch, block_nodes):
    monkeypatch.setattr(jaccard, "BLOCK_NODES", block_nodes)
    base = generate_words("base", 150)
    chain = generate_words("chain", 400)
    rng = random.Random(0)
    texts = [
        join_words(replace_words(base, *rng.sample(range(150), rng.randrange(4))))
        for _ in range(120)
    ]
    texts += [join_words(chain[start : start + 94]) for start in range(0, 300, 10)]
    texts += [join_words(generate_words("edge", length)) for length in (104, 84, 67)]
    texts += [join_words(base[:20], generate_words(n, 30)) for n in range(50)]
    texts = dict(enumerate(texts))
    assert to_multiset(jaccard_join(documents(texts.items()))) == to_multiset(
        brute_force_clusters(texts)
    )


def test_dense_cluster_is_linked_without_tiling(documents, monkeypatch):
    tile_row_counts = []
    original_tiles = jaccard._tiles

    def tiles_spy(*args):
        tile_row_counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    monkeypatch.setattr(jaccard, "_tiles", tiles_spy)
    base = generate_words("base", 150)
    texts = [
        join_words(base[: n % 150], [f"x{n}"], base[n % 150 + 1 :]) for n in range(3000)
    ]
    result = jaccard_join(documents(enumerate(texts + texts[:5])))
    assert to_multiset(result) == to_multiset(
        [(doc_id, 0, 3004) for doc_id in range(3005)]
    )
    assert tile_row_counts == [0]


def test_edge_case_rows(documents):
    long_doc = generate_words("long", 200_000)
    text = join_words(generate_words(1, 40))
    other_text = join_words(generate_words(2, 40))
    cases = [
        (1, None, 1, 1),
        (2, "", 1, 1),
        (3, "?!", 3, 0),
        (4, "Two words", 4, 1),
        (5, "two, WORDS.", 4, 1),
        (6, text, 6, 2),
        (6, text, 6, 2),
        (None, text, 6, 2),
        (6, other_text, 6, 0),
        (None, "on its own", None, 0),
        (7, join_words(long_doc), 7, 1),
        (8, join_words(replace_words(long_doc, 199_000)), 7, 1),
        (9, join_words(long_doc[:100_000], generate_words("tail", 100_000)), 9, 0),
    ]
    df = documents([row[:2] for row in cases], ["key", "class_id", "count"])
    assert to_multiset(jaccard_join(df)) == to_multiset(
        [(row[0], *row[2:]) for row in cases]
    )
    expected_deduplicated = [
        (*cases[i][:2], *["mine"] * 3) for i in (0, 2, 3, 5, 8, 9, 10, 12)
    ]
    assert to_multiset(deduplicate_by_similarity(df)) == to_multiset(
        expected_deduplicated
    )


def test_empty_table(documents):
    assert jaccard_join(documents([])).isEmpty()


def test_query_matches_brute_force(spark, tiny_tables):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(tiny_tables, "documents")
    }
    assert to_multiset(queries.similar_documents(spark, tiny_tables)) == to_multiset(
        brute_force_clusters(texts)
    )
