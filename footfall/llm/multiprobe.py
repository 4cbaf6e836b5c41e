"""Multi-probe locality-sensitive hashing (LSH) with 2-stable projections, for inner product search.

The hash family follows Datar, Immorlica, Indyk and Mirrokni (2004), and the probing follows Lv,
Josephson, Wang, Charikar and Li (2007). An extra coordinate maps all vectors onto the unit sphere,
where the largest inner product is the smallest distance (Neyshabur and Srebro, 2015).
"""

from dataclasses import dataclass, replace
from functools import cache
from heapq import heappop, heappush
from typing import Self

import numpy as np

# Maximum perturbations per table, and the candidate numbers of hashes per table for tuning.
PERTURBATIONS = 256
HASH_COUNTS = (32, 24, 20, 16, 14, 12, 10, 8, 6, 4, 2, 1)

# Slot width as a multiple of the neighbour distance at the target recall quantile.
WIDTH_FACTOR = 3.0


@dataclass(frozen=True)
class HashFamily:
    """LSH tables of ``hashes`` quantised projections each; a query looks up ``probes`` buckets."""

    dimensions: int
    max_norm: float
    tables: int
    hashes: int = 1
    width: float = 8.0
    probes: int = 0

    def bucket_keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table. Keys differ across tables."""
        return self._keys(np.floor(self._project(self._lift(vectors))))

    def probe_keys(self, queries: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each query across all tables, most promising first.

        An adjacent bucket is less likely to hold neighbours as the squared distance from the query
        to its slot grows. A perturbation's score sums these distances over the hashes it changes.
        """
        positions = self._project(self._lift_queries(queries))
        slots = np.floor(positions)
        sq_distances = (
            np.concatenate([positions - slots, slots + 1 - positions], axis=2) ** 2
        )
        multipliers = _generate_hash_parameters(
            self.dimensions, self.tables, self.hashes
        )[2][:, 1:]
        key_deltas = np.hstack([-multipliers, multipliers]).astype(np.float64)[None]
        order = np.argsort(sq_distances, axis=2)
        masks = _build_perturbation_sets(self.hashes)
        scores = (np.take_along_axis(sq_distances, order, 2) @ masks).reshape(
            len(queries), -1
        )
        key_offsets = (np.take_along_axis(key_deltas, order, 2) @ masks).astype(
            np.int64
        )
        keys = (self._keys(slots)[:, :, None] + key_offsets).reshape(len(queries), -1)
        return np.take_along_axis(keys, np.argsort(scores, axis=1)[:, : self.probes], 1)

    def tuned(
        self, queries: np.ndarray, neighbours: list[np.ndarray], recall: float
    ) -> Self:
        """Return the most selective family that reaches the target ``recall`` on these queries."""
        augmented = zip(self._lift_queries(queries), map(self._lift, neighbours))
        distances = np.concatenate(
            [np.linalg.norm(vecs - q, axis=1) for q, vecs in augmented]
        )
        width = WIDTH_FACTOR * max(float(np.quantile(distances, recall)), 1e-3)
        max_probes = self.tables * PERTURBATIONS
        for hashes in HASH_COUNTS:
            family = replace(self, hashes=hashes, width=width, probes=max_probes)
            hit_ranks = []
            for probes, vecs in zip(family.probe_keys(queries).tolist(), neighbours):
                ranks = dict(zip(probes, range(1, max_probes + 1)))
                buckets = family.bucket_keys(vecs).tolist()
                hit_ranks += [
                    min(ranks.get(k, max_probes + 1) for k in keys) for keys in buckets
                ]
            if (
                required_probes := np.quantile(hit_ranks, recall, method="higher")
            ) <= max_probes:
                return replace(family, probes=max(int(required_probes), self.tables))
        return family

    def _lift(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.max_norm
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def _lift_queries(self, queries: np.ndarray) -> np.ndarray:
        return np.pad(
            queries / np.hypot.reduce(abs(queries), axis=1)[:, None], ((0, 0), (0, 1))
        )

    def _project(self, points: np.ndarray) -> np.ndarray:
        directions, offsets, _ = _generate_hash_parameters(
            self.dimensions, self.tables, self.hashes
        )
        return (points @ directions / self.width + offsets).reshape(
            -1, self.tables, self.hashes
        )

    def _keys(self, slots: np.ndarray) -> np.ndarray:
        """Combine slots linearly into bucket keys, so a perturbation only adds an offset."""
        multipliers = _generate_hash_parameters(
            self.dimensions, self.tables, self.hashes
        )[2]
        return (slots.astype(np.int64) * multipliers[:, 1:]).sum(axis=2) + multipliers[
            :, 0
        ]


class BucketIndex:
    """Inverted index from bucket key to rows; row i has ``counts[i]`` consecutive ``keys``."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        order = np.argsort(keys)
        self._keys, self._sizes = np.unique(keys[order], return_counts=True)
        self._ends = np.cumsum(self._sizes)
        self._rows = np.repeat(np.arange(len(counts)), counts)[order]
        self._row_count = len(counts)

    def visit(self, probes: np.ndarray) -> np.ndarray:
        """Return the sorted, distinct indices of the rows in the probed buckets."""
        positions = np.searchsorted(self._keys, probes) % len(self._keys)
        hits = positions[self._keys[positions] == probes]
        sizes = self._sizes[hits]
        offsets = np.repeat(self._ends[hits] - np.cumsum(sizes), sizes)
        is_candidate = np.zeros(self._row_count, bool)
        is_candidate[self._rows[offsets + np.arange(len(offsets))]] = True
        return np.flatnonzero(is_candidate)


@cache
def _generate_hash_parameters(
    dimensions: int, tables: int, hashes: int
) -> tuple[np.ndarray, ...]:
    """Generate directions, offsets, and key multipliers small enough to sum exactly as floats."""
    rng = np.random.RandomState(0)
    return (
        rng.standard_normal((dimensions + 1, tables * hashes)),
        rng.random_sample(tables * hashes),
        rng.randint(1 << 47, size=(tables, hashes + 1), dtype=np.int64),
    )


@cache
def _build_perturbation_sets(hashes: int) -> np.ndarray:
    """Return the perturbation sets with the lowest expected scores as columns of a 0/1 matrix.

    Row ``j`` is a query's j-th nearest slot boundary; rows ``j`` and ``-1 - j`` share a hash.
    """
    rank = np.arange(1, hashes + 1)
    near_scores = rank * (rank + 1) / (4 * (hashes + 1) * (hashes + 2))
    expected_scores = np.concatenate(
        [near_scores, (1 - rank / (hashes + 1) + near_scores)[::-1]]
    )
    sets, heap = [()], [(expected_scores[0], (0,))]
    while heap and len(sets) < PERTURBATIONS:
        _, indices = heappop(heap)
        if not any(2 * hashes - 1 - index in indices for index in indices):
            sets.append(indices)
        if (next_index := indices[-1] + 1) < 2 * hashes:
            for successor in (*indices[:-1], next_index), (*indices, next_index):
                heappush(heap, (expected_scores[list(successor)].sum(), successor))
    return np.array(
        [[row in indices for indices in sets] for row in range(2 * hashes)], float
    )
