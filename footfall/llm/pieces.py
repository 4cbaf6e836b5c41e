"""Encoding and decoding with a SentencePiece BPE model.

The ``sentencepiece`` library loads the model and normalises text. Merging and decoding are
implemented here, and every encoded batch is validated against the library before it is emitted.
"""

import re
import sys
from array import array
from collections.abc import Collection, Iterator
from heapq import heapify, heappop, heappush
from itertools import filterfalse
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType
from sentencepiece import SentencePieceProcessor

from footfall.llm.batches import (
    Batches,
    split_batches,
    flat,
    map_batches,
    to_list_array,
    decode_strings,
)
from footfall.llm.frames import private_name, repartition_if_small

BATCH_BYTES = 1 << 20

# Limits of the per-task segment cache: number of entries and total characters.
MAX_SEGMENTS = 300_000
MAX_SEGMENT_CHARS = 4_000_000

# Segments of up to this many characters use the vectorised merge; longer ones merge individually.
SHORT_SEGMENT = 48

# Validate every nth text of a batch end to end, in addition to every newly merged segment.
CHECK_EVERY = 32

_SPACE = "▁"

# Group id of a prefix character, which joins the segment that follows it.
_LEADS = -1

# A normalizer_spec field with no character map, dummy prefix or whitespace trimming. Appending it
# to a serialised model overrides the model's own spec, so segments are encoded verbatim.
_NO_NORMALISATION = bytes([0x1A, 6, 0x12, 0, 0x18, 0, 0x20, 0])


def encode(
    documents: DataFrame,
    model_path: str,
    text_col: str = "text",
    ids_col: str = "ids",
    decoded_col: str | None = None,
) -> DataFrame:
    """Add the piece ids of each full text and, if ``decoded_col`` is given, the decoded text.

    The ids match the library's, without BOS/EOS ids or sampling; a mismatch in any batch fails the
    job. Among pairs with equal scores, the leftmost merges first.

    A null or empty text has no ids and decodes to the empty string. All rows, including duplicates,
    and all columns are preserved; existing output columns are overwritten. Empty input returns no
    rows.
    """
    model = documents.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())
    tmp_ids = private_name("ids")
    tmp_text = private_name("decoded")

    def encode_batches(batches: Batches) -> Batches:
        codec = PieceCodec(model.value)
        for batch in split_batches(batches, text_col, BATCH_BYTES):
            encoded = codec.encode(decode_strings(batch[text_col]))
            batch = batch.append_column(
                tmp_ids, to_list_array(np.concatenate(encoded), map(len, encoded))
            )
            if decoded_col:
                batch = batch.append_column(
                    tmp_text, pa.array(map(codec.decode, encoded), "string")
                )
            yield batch

    schema = StructType(list(documents.schema)).add(tmp_ids, ArrayType(IntegerType()))
    outputs = {ids_col: F.col(tmp_ids)}
    if decoded_col:
        schema.add(tmp_text, "string")
        outputs[decoded_col] = F.col(tmp_text)
    return (
        map_batches(repartition_if_small(documents), encode_batches, schema)
        .withColumns(outputs)
        .drop(tmp_ids, tmp_text)
    )


def decode(
    df: DataFrame, model_path: str, ids_col: str = "ids", text_col: str = "text"
) -> DataFrame:
    """Decode each row's piece ids into ``text_col``, overwriting the column if it exists.

    A null array decodes to the empty string and null ids are skipped. Control ids produce no text,
    and each invalid UTF-8 byte becomes U+FFFD. Out-of-vocabulary ids are treated as unknown.
    """
    model = df.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())
    tmp_ids = private_name("ids")
    tmp_text = private_name("decoded")

    def decode_batches(batches: Batches) -> Batches:
        codec = PieceCodec(model.value)
        for batch in split_batches(batches, tmp_ids, BATCH_BYTES):
            values, lengths = flat(batch[tmp_ids])
            texts = map(codec.decode, np.split(values, np.cumsum(lengths[:-1])))
            yield batch.drop_columns(tmp_ids).append_column(
                tmp_text, pa.array(texts, "string")
            )

    schema = StructType(list(df.schema)).add(tmp_text, "string")
    decoded = map_batches(
        df.withColumn(tmp_ids, F.array_compact(ids_col)), decode_batches, schema
    )
    return decoded.withColumn(text_col, F.col(tmp_text)).drop(tmp_text)


class PieceCodec:
    """Encoder and decoder for one SentencePiece model.

    Text is split at boundaries that no piece can span. Each new segment is merged once and cached.
    """

    def __init__(self, model: bytes):
        sp = self._library = SentencePieceProcessor(model_proto=model)
        self._verbatim = SentencePieceProcessor(model_proto=model + _NO_NORMALISATION)
        self._unknown = sp.unk_id()
        self._ids: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        surfaces = []
        for piece_id, piece in enumerate(sp.id_to_piece(list(range(sp.vocab_size())))):
            if sp.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[surfaces[-1][0]] = piece_id
            elif sp.is_control(piece_id) or piece_id == self._unknown:
                surfaces.append(sp.decode([piece_id]).encode())
            else:
                surfaces.append(piece.replace(_SPACE, " ").encode())
                self._ids[piece] = piece_id
        self._costs = {
            piece: -sp.get_score(piece_id) for piece, piece_id in self._ids.items()
        }
        self._surfaces = np.array(surfaces, object)
        self._is_control = self._surfaces == b""
        self._has_dummy_prefix = sp.normalize("a").startswith(_SPACE)
        self._families = _families(self._ids)
        self._known = _SegmentCache()

        self._char_ids = np.full(sys.maxunicode + 1, -1, np.int32)
        for piece in (piece for piece in self._ids if len(piece) == 1):
            self._char_ids[ord(piece)] = self._ids[piece]
        pairs = {
            self._ids[piece[:split]] << 32 | self._ids[piece[split:]]: piece
            for piece in self._ids
            for split in range(1, len(piece))
            if piece[:split] in self._ids and piece[split:] in self._ids
        }
        self._pairs = pd.Index(list(pairs), np.int64)
        self._pair_ids = np.array(
            [self._ids[piece] for piece in pairs.values()], np.int64
        )
        # Looking up an unmergeable pair returns index -1, which selects the trailing infinite cost.
        self._pair_costs = np.array([*map(self._costs.get, pairs.values()), np.inf])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        segments, offsets = self._segments(self._library.normalize(texts))
        distinct = segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        new_entries = dict(
            self._merge_all([*filterfalse(self._known.__contains__, distinct)])
        )
        self._known.learn(new_entries)
        packed = pa.array([*map(self._known.get, distinct)], "large_binary").take(
            segments.indices
        )
        by_text = pa.LargeListArray.from_arrays(offsets, packed)
        joined = pc.binary_join(by_text, pa.scalar(b"", packed.type))
        encoded = [np.frombuffer(ids, np.int32) for ids in joined.tolist()]
        self._known.make_room()
        new_segments = list(new_entries)
        new_ids = list(new_entries.values())
        sample = [ids.tolist() for ids in encoded[::CHECK_EVERY]]
        if (
            (
                new_segments
                and self._verbatim.encode(new_segments, num_threads=1) != new_ids
            )
            or self._library.encode(texts[::CHECK_EVERY], num_threads=1) != sample
            or [*map(self._library.decode, sample)]
            != [*map(self.decode, encoded[::CHECK_EVERY])]
        ):
            raise ValueError(
                "pieces differ from the library's: is this a plain BPE model?"
            )
        return encoded

    def decode(self, ids: np.ndarray) -> str:
        ids = np.where((ids < 0) | (ids >= len(self._surfaces)), self._unknown, ids)
        surfaces = self._surfaces.take(ids).tolist()
        is_control = self._is_control.take(ids)
        if is_control.all():
            return ""
        first = is_control.argmin()
        if (
            self._has_dummy_prefix
            and self._library.id_to_piece(int(ids[first]))[0] == _SPACE
        ):
            surfaces[first] = surfaces[first][1:]
        bounds = [0, *np.flatnonzero(is_control), len(ids)]
        return "".join(
            _decode_utf8(b"".join(surfaces[a:b])) for a, b in zip(bounds, bounds[1:])
        )

    def _segments(self, texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts into runs of one character group; return the runs and each text's offset."""
        joined = "".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        group_ids = self._families[_to_code_points(joined)]
        is_boundary = np.zeros(len(joined) + 1, bool)
        is_boundary[1:-1] = (group_ids[1:] != group_ids[:-1]) & (
            group_ids[:-1] != _LEADS
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        raw = joined.encode()
        char_starts = np.flatnonzero(np.frombuffer(raw + b" ", np.uint8) & 0xC0 != 0x80)
        buffers = pa.py_buffer(char_starts[boundaries]), pa.py_buffer(raw)
        segments = pa.LargeStringArray.from_buffers(len(boundaries) - 1, *buffers)
        return segments.dictionary_encode(), np.searchsorted(boundaries, text_offsets)

    def _merge_all(self, segments: list[str]) -> Iterator[tuple[str, list[int]]]:
        """Yield each segment with its piece ids, in no particular order.

        Short segments of in-vocabulary characters are merged as rows of a matrix. In each step,
        every row merges its best pair or is emitted, and segments one character shorter are added.
        """
        lengths = np.fromiter(map(len, segments), np.int64, len(segments))
        starts = np.cumsum(lengths) - lengths
        char_ids = self._char_ids[_to_code_points("".join(segments))]
        can_vectorise = (lengths <= SHORT_SEGMENT) & (
            np.minimum.reduceat(char_ids, starts) >= 0
        )
        texts = np.array(segments, object)
        yield from (
            (segment, self._merge(segment)) for segment in texts[~can_vectorise]
        )

        max_width = lengths[can_vectorise].max(initial=1)
        indices = np.empty(0, np.int64)
        rows = np.empty((0, max_width), np.int64)
        for width in range(max_width, 0, -1):
            new_indices = np.flatnonzero(can_vectorise & (lengths == width))
            indices = np.concatenate([indices, new_indices])
            rows = np.concatenate(
                [rows, char_ids[starts[new_indices, None] + np.arange(width)]]
            )
            keys = rows[:, :-1] << 32 | rows[:, 1:]
            pairs = self._pairs.get_indexer(keys.ravel()).reshape(keys.shape)
            can_merge = (pairs >= 0).any(axis=1)
            yield from zip(texts[indices[~can_merge]], rows[~can_merge].tolist())
            if width > 1:
                indices = indices[can_merge]
                rows = rows[can_merge]
                pairs = pairs[can_merge]
                row_idx = np.arange(len(rows))
                best_pos = self._pair_costs[pairs].argmin(axis=1)
                rows[row_idx, best_pos] = self._pair_ids[pairs[row_idx, best_pos]]
                rows = rows[np.arange(width) != best_pos[:, None] + 1].reshape(
                    -1, width - 1
                )

    def _merge(self, segment: str) -> list[int]:
        """Apply BPE merges to one segment using a priority queue, highest score first."""
        get_cost, length = self._costs.get, len(segment)
        # ends[i]: end of the symbol starting at i, or 0. starts[i]: start of the one ending at i.
        ends = list(range(1, length + 1))
        starts = list(range(-1, length))
        heap = [
            (cost, start, start + 2)
            for start in range(length - 1)
            if (cost := get_cost(segment[start : start + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = ends[start]
            if not 0 < middle < end or ends[middle] != end:
                continue
            ends[start], ends[middle], starts[end] = end, 0, start
            if start and (cost := get_cost(segment[starts[start] : end])) is not None:
                heappush(heap, (cost, starts[start], end))
            if (
                end < length
                and (cost := get_cost(segment[start : ends[end]])) is not None
            ):
                heappush(heap, (cost, start, ends[end]))

        ids, start = [], 0
        for end in filter(None, ends):
            symbol, start = segment[start:end], end
            if symbol in self._ids:
                ids.append(self._ids[symbol])
            elif self._byte_ids:
                ids.extend(self._byte_ids[byte] for byte in symbol.encode())
            elif ids[-1:] != [self._unknown]:
                ids.append(self._unknown)
        return ids


class _SegmentCache(dict):
    """Cache of packed piece ids, keyed by segment."""

    _chars = 0

    def learn(self, entries: dict[str, list[int]]) -> None:
        self.update(
            {segment: array("i", ids).tobytes() for segment, ids in entries.items()}
        )
        self._chars += sum(map(len, entries))

    def make_room(self) -> None:
        """Evict the newest quarter of a full cache, as frequent segments tend to appear early."""
        if len(self) > MAX_SEGMENTS or self._chars > MAX_SEGMENT_CHARS:
            while (
                len(self) > 0.75 * MAX_SEGMENTS
                or self._chars > 0.75 * MAX_SEGMENT_CHARS
            ):
                self._chars -= len(self.popitem()[0])


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _families(pieces: Collection[str]) -> np.ndarray:
    """Map each code point to the id of its character group.

    A group is a connected component of characters that co-occur in pieces, such as one script.
    If spaces occur only at the start of pieces, they connect nothing and only prefix a segment.
    Characters that appear in no piece form a separate group.
    """
    prefix = "" if any(_SPACE in piece.lstrip(_SPACE) for piece in pieces) else _SPACE
    group_by_char: dict[str, set[str]] = {}
    for piece in pieces:
        body = piece.lstrip(prefix)
        if body and not group_by_char.get(body[0], set()).issuperset(body):
            group = set(body).union(*(group_by_char.get(char, ()) for char in body))
            group_by_char.update(dict.fromkeys(group, group))
    group_ids = np.zeros(sys.maxunicode + 1, np.int32)
    for group_id, (char, group) in enumerate(group_by_char.items(), 1):
        if not group_ids[ord(char)]:
            group_ids[_to_code_points("".join(group))] = group_id
    group_ids[_to_code_points(prefix)] = _LEADS
    return group_ids


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", raw.decode(errors="surrogateescape"))
