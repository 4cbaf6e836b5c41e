"""64-bit SimHash fingerprints of word windows, and their multi-index keys, in built-in functions.

Every word votes on each bit with its own hash, and a window's fingerprint holds the majorities.
The 64 vote counters are bit-sliced: one long holds the lowest binary digit of them all, another
the next digit, and so on. A few bitwise operations then count a word's 64 votes at once, in
generated code, and windows that start at the same word share their counting.
"""

from collections.abc import Collection
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Counting more words than this would generate a method too long for the JVM to compile.
MAX_WINDOW = 63

# Words counted in one projection. Its expressions repeat their carries, so it has to stay small.
_WORDS_PER_STEP = 4


def compute_fingerprints(starts: DataFrame, sizes: Collection[int]) -> DataFrame:
    """Each row once for every ``size``, with the ``code`` of so many ``hashes`` from ``first`` on.

    A bit is set if more than half of the hashes have it. Those beyond the array's end count as 0.
    """
    rows, kept, digits, counted = starts, list(starts.columns), [], 0
    for count in sorted({*sizes, *range(_WORDS_PER_STEP, max(sizes), _WORDS_PER_STEP)}):
        votes = [
            f"coalesce(get(hashes, first + {place}), 0L)"
            for place in range(counted, count)
        ]
        sums = _add(digits, votes)
        digits, counted = [
            f"digit{place}" for place in range(count.bit_length())
        ], count
        rows = rows.selectExpr(
            *kept, *(f"{total} AS {name}" for total, name in zip(sums, digits))
        )
        if count in sizes:
            rows = rows.selectExpr(
                "*", f"{_exceeds_limit_sql(digits, count // 2)} AS code{count}"
            )
            kept.append(f"code{count}")
    codes = ", ".join(f"struct({size} AS size, code{size} AS code)" for size in sizes)
    return rows.selectExpr(*starts.columns, f"inline(array({codes}))")


def _add(digits: list[str], votes: list[str]) -> list[str]:
    """SQL for the counters' digits, lowest first, with each bit of ``votes`` added to its own."""
    if not votes:
        return digits
    total, *terms = digits[:1] + votes
    carries = []
    for a, b in zip(terms[::2], terms[1::2]):
        carries.append(f"(({a} & {b}) | (({a} ^ {b}) & {total}))")
        total = f"(({a} ^ {b}) ^ {total})"
    if len(terms) % 2:
        carries.append(f"({terms[-1]} & {total})")
        total = f"({terms[-1]} ^ {total})"
    return [total, *_add(digits[1:], carries)]


def _exceeds_limit_sql(digits: list[str], limit: int) -> str:
    """SQL for a long with a bit for each counter, set if that holds more than ``limit``."""
    above = "0L"
    for place, digit in enumerate(digits):
        above = f"({digit} & {above})" if limit >> place & 1 else f"({digit} | {above})"
    return above


def hamming_distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


class MultiIndexHasher:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) for a search within ``radius`` bits.

    Two fingerprints that close differ in at most ``radius // blocks`` bits of one of their blocks.
    So one of the ``probe_keys`` of either is certain to be among the ``index_keys`` of the other.
    """

    def __init__(self, radius: int, blocks: int):
        if radius < 0 or not 2 <= blocks <= 64:
            raise ValueError("need a radius of at least 0, and 2 to 64 blocks")
        self.radius = radius
        edges = [64 * block // blocks for block in range(blocks + 1)]
        self._spans = [(start, end - start) for start, end in zip(edges, edges[1:])]
        self._width = -(-64 // blocks)
        self._flips = [
            sum(1 << bit for bit in bits)
            for count in range(radius // blocks + 1)
            for bits in combinations(range(self._width), count)
        ]
        self.keys_per_entry = blocks * len(self._flips)

    def probe_keys(self, code: Column, group: Column) -> Column:
        """A key for each block. Fingerprints of different groups never share one.

        Consecutive groups have consecutive keys, which a broadcast join looks up without hashing.
        """
        return F.array(
            *(
                F.shiftleft(group.cast("long") * len(self._spans) + block, self._width)
                + F.shiftrightunsigned(code, start).bitwiseAND((1 << width) - 1)
                for block, (start, width) in enumerate(self._spans)
            )
        )

    def index_keys(self, code: Column, group: Column) -> Column:
        def variants(key: Column) -> Column:
            return F.transform(F.lit(self._flips), lambda flip: key.bitwiseXOR(flip))

        return F.flatten(F.transform(self.probe_keys(code, group), variants))
