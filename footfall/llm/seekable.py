"""Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table is a skippable frame, so any Zstandard decoder can decompress the whole file.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers for the seek table's skippable frame and its footer.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1

_UINT32_PAIR = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_CHECKSUM_FLAG = 0x80


class FrameWriter:
    """Writes compressed frames to a stream and appends the seek table on :meth:`finish`."""

    def __init__(self, stream: BinaryIO, level: int = 3):
        self.frames = 0
        self._stream = stream
        self._table = bytearray()
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)

    def write(self, content: bytes) -> None:
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._table += _UINT32_PAIR.pack(len(frame), len(content))
        self.frames += 1

    def finish(self) -> None:
        seek_table = self._table + _FOOTER.pack(self.frames, 0, _FOOTER_MAGIC)
        self._stream.write(
            _UINT32_PAIR.pack(_SEEK_TABLE_MAGIC, len(seek_table)) + seek_table
        )


class FrameReader:
    """Provides random access to the individual frames of a stream."""

    def __init__(self, stream: BinaryIO):
        stream.seek(-_FOOTER.size, 2)
        self.frames, flags, magic = _FOOTER.unpack(stream.read(_FOOTER.size))
        if magic != _FOOTER_MAGIC:
            raise ValueError("the file does not end in a seek table")
        entry = struct.Struct("<III") if flags & _CHECKSUM_FLAG else _UINT32_PAIR
        stream.seek(-_FOOTER.size - self.frames * entry.size, 2)
        sizes = (
            fields[0]
            for fields in entry.iter_unpack(stream.read(self.frames * entry.size))
        )
        self._starts = list(accumulate(sizes, initial=0))
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()

    def read(self, frame_index: int) -> bytes:
        start, end = self._starts[frame_index : frame_index + 2]
        self._stream.seek(start)
        return self._decompressor.decompress(self._stream.read(end - start))
