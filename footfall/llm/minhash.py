"""Compute n-gram sets, MinHash bands and exact Jaccard similarities for a batch of texts."""

import math
from typing import NamedTuple

import numpy as np

# Maximum cells in each chunk of the binary incidence matrix used to compute intersection sizes.
MATRIX_CELLS = 1 << 22

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class Banding(NamedTuple):
    """LSH banding of ``bands * rows`` MinHash values. Sets that match in any band are candidates."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding that achieves ``recall`` for pairs at ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("need a threshold in (0, 1] and a recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def band_hashes(self, ngram_sets: list[np.ndarray]) -> np.ndarray:
        """Return one row of ``bands`` hashes per set."""
        values = (np.concatenate(ngram_sets) >> 32).astype(np.uint32)
        starts = np.cumsum([0, *map(len, ngram_sets[:-1])])
        # Multiplying by an odd number permutes the 32-bit values.
        multipliers = (
            _mix64(np.arange(1, math.prod(self) + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        hashes = np.zeros((self.bands, len(ngram_sets)), np.uint64)
        permuted = np.empty_like(values)
        for row in multipliers.reshape(self.rows, self.bands):
            min_hashes = [
                np.minimum.reduceat(np.multiply(values, m, permuted), starts)
                for m in row
            ]
            hashes = _mix64(hashes + np.array(min_hashes))
        return hashes.T.astype(np.int64)


def build_ngram_sets(
    word_hashes: np.ndarray, lengths: np.ndarray, n: int
) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit n-gram hashes from concatenated word hashes.

    A text with fewer than ``n`` words yields a single n-gram. Every text needs at least one word.
    """
    padded = np.insert(
        word_hashes.view(np.uint64), np.repeat(np.cumsum(lengths), n - 1), 0
    )
    ngrams = np.zeros(len(padded) - n + 1, np.uint64)
    for offset in range(n):
        ngrams *= _GOLDEN_RATIO
        ngrams += padded[offset : offset + len(ngrams)]
    ngrams = _mix64(ngrams)
    starts = np.cumsum(lengths + n - 1) - (lengths + n - 1)
    ends = starts + np.maximum(lengths - n + 1, 1)
    return [
        _distinct(ngrams[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def jaccard_matrix(ngram_sets: list[np.ndarray]) -> np.ndarray:
    """Compute the exact pairwise Jaccard similarity matrix."""
    sizes = np.array([len(values) for values in ngram_sets])
    values = np.concatenate(ngram_sets)
    order = np.argsort(values)
    is_duplicate = np.diff(values[order]) == 0
    equals_prev = np.append(False, is_duplicate)
    equals_next = np.append(is_duplicate, False)
    # Only n-grams that appear in at least two sets get a matrix column.
    is_shared = equals_prev | equals_next
    set_indices = np.repeat(np.arange(len(ngram_sets)), sizes)[order[is_shared]]
    columns = np.cumsum(~equals_prev[is_shared]) - 1
    column_count = columns[-1] + 1 if len(columns) else 0

    intersections = np.zeros((len(ngram_sets), len(ngram_sets)))
    chunk_width = max(1, MATRIX_CELLS // len(ngram_sets))
    for start in range(0, column_count, chunk_width):
        cells = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros(
            (len(ngram_sets), min(chunk_width, column_count - start)), np.float32
        )
        incidence[set_indices[cells], columns[cells] - start] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, sizes)
    return intersections / (sizes[:, None] + sizes - intersections)


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_new = np.ones(len(values), bool)
    is_new[1:] = values[1:] != values[:-1]
    return values[is_new]


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to 64-bit values."""
    for shift in (32, 29):
        values = (values ^ (values >> shift)) * _GOLDEN_RATIO
    return values ^ (values >> 32)
