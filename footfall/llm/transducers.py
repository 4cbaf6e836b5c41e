"""A byte-level BPE tokenizer as two deterministic transducers, run by a parallel prefix scan.

The split transducer reads character classes and flags the pre-token boundaries defined by the
tokenizer's split pattern. The merge transducer reads the flagged bytes and outputs the number of
tokens emitted by each transition.
"""

import sys
from array import array
from collections.abc import Callable, Sequence
from enum import IntEnum

import numpy as np

# Vectorized transition function: (states, symbols) -> (next states, outputs), one element per run.
Step = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

CHUNK = 128
LOOKBACK = 16


def scan(
    step: Step, symbols: np.ndarray, start: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the state and output after each symbol, processing all chunks in parallel.

    Each chunk has a map from entry states to exit states. It is seeded with an entry state
    predicted from the preceding symbols and extended until it covers every exit state of the
    previous chunk. Composing the maps then gives each chunk's actual entry state.
    """
    chunks = np.pad(symbols, (0, -len(symbols) % CHUNK)).reshape(-1, CHUNK)
    predicted_states = _run_chunks(
        step, chunks[:-1, -LOOKBACK:], np.zeros(len(chunks) - 1, np.int64)
    )[0][:, -1]
    # A run packs a chunk index into the high 32 bits and an entry state into the low 32 bits.
    pending = np.arange(len(chunks)) << 32 | np.append(start, predicted_states)
    upper_bound = len(chunks) << 32
    runs = pending[:0]
    successors = pending[:0]
    traces = []
    lookahead = 1
    while len(pending):
        traces.append(_run_chunks(step, chunks[pending >> 32], pending & 0xFFFFFFFF))
        next_runs = (pending >> 32) + 1 << 32 | traces[-1][0][:, -1]
        runs = np.append(runs, pending)
        successors = np.append(successors, next_runs)
        missing = np.setdiff1d(next_runs[next_runs < upper_bound], runs)
        # In long repetitive input, subsequent chunks are likely to be missing the same entry state.
        candidates = (missing[:, None] + (np.arange(lookahead) << 32)).ravel()
        pending = np.setdiff1d(candidates[candidates < upper_bound], runs)
        lookahead = min(2 * lookahead, 1 + len(chunks) // max(len(missing), 1))
    selected = _resolve_chunk_runs(runs, successors, len(chunks))
    states, outputs = (
        np.concatenate(part)[selected].ravel()[: len(symbols)] for part in zip(*traces)
    )
    return states, outputs


def _run_chunks(
    step: Step, chunks: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    columns = chunks.T.copy()
    states = np.empty(columns.shape, np.int32)
    outputs = np.empty(columns.shape, np.int16)
    for position, column in enumerate(columns):
        state, outputs[position] = step(state, column)
        states[position] = state
    return states.T, outputs.T


def _resolve_chunk_runs(
    runs: np.ndarray, successors: np.ndarray, chunk_count: int
) -> np.ndarray:
    """Return each chunk's run index on the path from the first run, via a Hillis-Steele scan."""
    order = np.argsort(runs)
    chunk_ids = runs[order] >> 32
    offsets = np.searchsorted(chunk_ids, np.arange(chunk_count + 1))
    slots = np.arange(len(runs)) - offsets[chunk_ids]
    maps = np.zeros((chunk_count, slots.max() + 1), np.int64)
    maps[chunk_ids, slots] = (
        np.searchsorted(runs[order], successors[order]) - offsets[chunk_ids + 1]
    )
    for power in range(chunk_count.bit_length()):
        stride = 1 << power
        maps[stride:] = np.take_along_axis(maps[stride:], maps[:-stride], axis=1)
    return order[offsets[:-1] + np.append(0, maps[:-1, 0])]


# Letters in the contractions 's 't 'm 'd 're 've 'll have dedicated character classes.
Char = IntEnum(
    "Char", "MARK DIGIT SPACE BLANK APOSTROPHE BORDER LETTER STMD RV E L", start=0
)
_Split = IntEnum(
    "_Split", "FRESH LETTERS DIGITS MARKS SPACE BLANK QUOTE WANT_E WANT_L", start=0
)

CUT_HERE, CUT_BEFORE_LAST = 1, 2


def _split_transition(state: _Split, char: Char) -> tuple[_Split, int]:
    """Return the next state and split flags for one character.

    Implements the pattern ``'s|'t|'re|'ve|'m|'ll|'d| ?letters| ?digits| ?marks|spaces``. The last
    character of a whitespace run is left for the next match, unless a text boundary follows.
    """
    if state in (_Split.WANT_E, _Split.WANT_L):
        if char == (Char.E if state == _Split.WANT_E else Char.L):
            return _Split.FRESH, 0
        next_state, flags = _split_transition(_Split.LETTERS, char)
        return next_state, flags | CUT_BEFORE_LAST
    if state == _Split.QUOTE:
        suffixes = {
            Char.STMD: _Split.FRESH,
            Char.RV: _Split.WANT_E,
            Char.L: _Split.WANT_L,
        }
        return (
            (suffixes[char], 0)
            if char in suffixes
            else _split_transition(_Split.MARKS, char)
        )
    if char == Char.BORDER:
        return _Split.FRESH, CUT_HERE
    in_whitespace = state in (_Split.SPACE, _Split.BLANK)
    if char in (Char.SPACE, Char.BLANK):
        return _Split[char.name], 0 if in_whitespace else CUT_HERE
    char_state = _Split.DIGITS if char == Char.DIGIT else _Split.MARKS
    char_state = _Split.LETTERS if char >= Char.LETTER else char_state
    if in_whitespace:
        next_state, flags = (
            _split_transition(_Split.FRESH, char)
            if state == _Split.BLANK
            else (char_state, 0)
        )
        return next_state, flags | CUT_BEFORE_LAST
    if state == char_state:
        return char_state, 0
    return _Split.QUOTE if char == Char.APOSTROPHE else char_state, CUT_HERE


_SPLIT_TARGETS, _SPLIT_CUTS = np.array(
    [_split_transition(s, c) for s in _Split for c in Char]
).T.copy()


def split_step(states: np.ndarray, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Advance the split transducer, which outputs ``CUT_HERE`` and ``CUT_BEFORE_LAST`` flags."""
    transitions = states * len(Char) + chars
    return _SPLIT_TARGETS.take(transitions), _SPLIT_CUTS.take(transitions)


class MergeTransducer:
    """Counts BPE tokens in a byte stream, where ``PIECE_START`` flags each pre-token's first byte.

    Every prefix of a pre-token has a unique tokenization in which all adjacent tokens satisfy
    ``_stay_apart``. A state lists the candidate partial tokens, each as its current trie node, the
    previous token, and the number of preceding tokens not yet emitted. A transition emits the
    minimum of that number across candidates. The state space is finite but too large to enumerate,
    so transitions are compiled lazily and the cache is cleared when it grows too large.
    """

    PIECE_START = 256
    MAX_STATES = 600_000
    MAX_TRANSITIONS = 2_000_000

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]):
        """Build the merge table and trie. Token IDs follow merge order, after the 256 bytes."""
        ids = {bytes([byte]): byte for byte in range(256)}
        self._halves: list[tuple[int, ...]] = [()] * 256
        self._merged: dict[int, int] = {}
        reachable = [True] * 256
        for left, right in merges:
            if left not in ids or right not in ids or left + right in ids:
                raise ValueError(
                    "each token must come from one merge of two earlier tokens"
                )
            a, b = ids[left], ids[right]
            reachable.append(reachable[a] and reachable[b] and self._stay_apart(a, b))
            ids[left + right] = self._merged[a << 32 | b] = len(self._halves)
            self._halves.append((a, b))

        self._children: dict[int, int] = {}
        self._token_at: dict[int, int] = {}
        for token in (token for token, token_id in ids.items() if reachable[token_id]):
            node = 0
            for byte in token:
                node = self._children.setdefault(
                    node << 8 | byte, len(self._children) + 1
                )
            self._token_at[node] = ids[token]
        self._inner_nodes = {edge >> 8 for edge in self._children}
        self._forget()

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        start_flags = symbols >> 8
        flushed_counts = self._owed.take(states) * start_flags
        transitions = self._transitions.get(
            states * (1 - start_flags) << 8 | symbols & 255
        )
        return transitions >> 16, flushed_counts + (transitions & 0xFFFF)

    def make_room(self, state: int) -> int:
        """Clear the cache if it exceeds its limits, and return the current ID of ``state``."""
        candidates = self._states[state]
        if (
            len(self._states) > self.MAX_STATES
            or self._transitions.size > self.MAX_TRANSITIONS
        ):
            self._forget()
        return self._number(array("i", candidates))

    def _forget(self) -> None:
        self._states: list[bytes] = []
        self._numbers: dict[bytes, int] = {}
        self._owed = np.zeros(1024, np.int16)
        self._transitions = _LazyHashTable(self._compile)
        self._number(array("i", (0, -1, 0)))

    def _number(self, candidates: array) -> int:
        packed = candidates.tobytes()
        state = self._numbers.setdefault(packed, len(self._states))
        if state == len(self._states):
            self._states.append(packed)
            if state == len(self._owed):
                self._owed = np.pad(self._owed, (0, state))
            self._owed[state] = candidates[-1]
        return state

    def _compile(self, state_and_byte: int) -> int:
        """Compile one transition, packed as ``next_state << 16 | num_emitted``."""
        byte = state_and_byte & 255
        fields = iter(array("i", self._states[state_and_byte >> 8]))
        candidates, new_candidate = [], None
        for node, prev_token, count in zip(fields, fields, fields):
            if (child := self._children.get(node << 8 | byte)) is None:
                continue
            if child in self._inner_nodes:
                candidates += child, prev_token, count
            if (
                new_candidate is None
                and (token := self._token_at.get(child)) is not None
            ):
                if prev_token < 0 or self._stay_apart(prev_token, token):
                    new_candidate = 0, token, count + 1
        candidates += new_candidate
        if num_emitted := min(candidates[2::3]):
            candidates[2::3] = [count - num_emitted for count in candidates[2::3]]
        return self._number(array("i", candidates)) << 16 | num_emitted

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE builds two adjacent tokens without merging across their boundary.

        Undoes their merges in reverse order. For merges of equal rank, the left one applies first.
        """
        rank_limit = sys.maxsize
        while self._merged.get(left << 32 | right, rank_limit) >= rank_limit:
            if left > right and left > 255:
                rank_limit, left = left, self._halves[left][1]
            elif right > 255:
                rank_limit = right + 1
                right = self._halves[right][0]
            else:
                return True
        return False


class _LazyHashTable:
    """A vectorized hash table of non-negative integers that computes missing values on lookup."""

    def __init__(self, compute: Callable[[int], int]):
        self.size = 0
        self._compute = compute
        self._entries = np.full((1 << 16, 2), -1)

    def get(self, keys: np.ndarray) -> np.ndarray:
        stored_keys, values = self._entries.take(self._slots(keys), axis=0).T
        if len(misses := np.flatnonzero(stored_keys < 0)):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            new_entries = np.column_stack(
                [new_keys, list(map(self._compute, new_keys.tolist()))]
            )
            values[misses] = new_entries[inverse, 1]
            self.size += len(new_entries)
            if 2 * self.size > len(self._entries):
                new_entries = np.concatenate(
                    [new_entries, self._entries[self._entries[:, 0] >= 0]]
                )
                self._entries = np.full((2 << self.size.bit_length(), 2), -1)
            while len(new_entries):
                slots, first_indices = np.unique(
                    self._slots(new_entries[:, 0]), return_index=True
                )
                self._entries[slots] = new_entries[first_indices]
                new_entries = np.delete(new_entries, first_indices, axis=0)
        return values

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, or the empty slot where it would be inserted."""
        flat_entries = self._entries.ravel()
        mask = len(self._entries) - 1
        slots = keys * 0x1E3779B97F4A7C15 >> 36 & mask
        stored_keys = flat_entries.take(2 * slots)
        collisions = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(collisions):
            probe_keys = keys[collisions]
            slots[collisions] = next_slots = (
                slots[collisions] + (probe_keys >> 7 | 1) & mask
            )
            stored_keys = flat_entries.take(2 * next_slots)
            collisions = collisions[(stored_keys != probe_keys) & (stored_keys >= 0)]
        return slots
