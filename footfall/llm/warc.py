"""Read and write web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive is a directory. ``bundles`` contains ``.warc.zst`` files, whose records are grouped into
independent frames. ``index`` is a Parquet table that maps each record ID to its bundle, frame and
offset within the frame, so reading a record decompresses only one frame. The index is committed by
Spark and is the source of truth for the archive: orphaned bundles from failed tasks are never read.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm.batches import Batches, split_batches, map_batches
from footfall.llm.frames import null_to_empty
from footfall.llm.seekable import FrameReader, FrameWriter
from footfall.session import get_shuffle_partitions
from footfall.storage import Location, broadcast_if_small, materialize, temporary_stages

RESPONSE, REVISIT = "response", "revisit"

# Consecutive frames of a bundle per read range. Each task reads one or more ranges.
FRAMES_PER_READ = 4

# The standard WARC profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Uncompressed sizes at which frames and bundles roll over. Records are never split."""

    frame_bytes: int = 256 << 10
    bundle_bytes: int = 1 << 30
    level: int = 3


def write_archive(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    layout: ArchiveLayout = ArchiveLayout(),
    captured_at: datetime | None = None,
) -> None:
    """Write one record per ``page_id, url, html`` row to a new archive.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest ID
    becomes a response record, and the rest, including duplicate rows, become revisit records that
    refer to it. Null IDs sort last, and ties are broken by URL.

    Null HTML is written as an empty payload. The header for a null ID or URL is omitted, and
    whitespace and control characters in URLs are percent-encoded. A payload may far exceed the
    target frame size. Empty input produces an empty archive, and other columns are ignored.

    Executors must be able to access ``path`` through both Arrow's and Spark's file systems.
    """
    archive = Location(pages.sparkSession, path)
    payload = null_to_empty("html").cast("binary")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with temporary_stages():
        hashed_pages = materialize(
            pages.select(
                F.monotonically_increasing_id().alias("row"),
                F.col("page_id").cast("long"),
                "url",
                payload.alias("payload"),
                F.length(payload).alias("size"),
                F.unhex(F.sha1(payload)).alias("sha1"),
                # SHA-1 has known collisions, so compare a second hash when deduplicating.
                F.xxhash64(payload).alias("check"),
            )
        )
        sort_key = F.struct(F.isnull("page_id"), "page_id", "url", "row")
        originals = (
            hashed_pages.where(F.col("size") >= min_revisit_bytes)
            .groupBy("sha1", "check")
            .agg(F.min(sort_key)["row"].alias("original"), F.count("*").alias("copies"))
            .where("copies > 1")
            .drop("copies")
        )
        joined_df = hashed_pages.join(
            broadcast_if_small(originals), ["sha1", "check"], "left"
        )
        writer = _BundleWriter((archive / "bundles").uri, uuid.uuid4(), date, layout)
        index = map_batches(joined_df, writer.write, from_arrow_schema(_INDEX_SCHEMA))
        index.write.parquet((archive / "index").path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive index: one ``record_id, page_id, bundle, frame, offset`` row per record."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(f"{path}/index")


def read_archive(
    spark: SparkSession, path: str, index: DataFrame | None = None
) -> DataFrame:
    """Read all archive records, or those listed in ``index``, loading only the required frames.

    The columns are ``record_id, page_id, url, record_type, refers_to_record, payload_digest`` and
    ``payload``, which is null for revisit records. A payload digest mismatch fails the job.
    """
    frames = (
        (read_index(spark, path) if index is None else index)
        .groupBy("bundle", "frame")
        .agg(F.collect_set("offset").alias("offsets"))
        .repartition(
            get_shuffle_partitions(spark),
            "bundle",
            F.floor(F.col("frame") / FRAMES_PER_READ),
        )
        .sortWithinPartitions("bundle", "frame")
    )
    read_partition = partial(
        _read_frames, folder_uri=(Location(spark, path) / "bundles").uri
    )
    return map_batches(frames, read_partition, from_arrow_schema(_RECORD_SCHEMA))


def with_responses(
    records: DataFrame, columns: Iterable[str] = ("payload",)
) -> DataFrame:
    """Add a ``response`` struct of ``columns`` from the record that stores each row's payload."""
    responses = records.where(F.col("record_type") == RESPONSE).select(
        F.col("record_id").alias("response_id"), F.struct(*columns).alias("response")
    )
    join_key = F.coalesce("refers_to_record", "record_id")
    return records.join(responses, join_key == F.col("response_id"), "left").drop(
        "response_id"
    )


@dataclass(frozen=True)
class _BundleWriter:
    folder_uri: str
    namespace: uuid.UUID
    date: str
    layout: ArchiveLayout

    def write(self, batches: Batches) -> Batches:
        """Write pages to bundles named uniquely per task attempt, and yield their index entries."""
        fs, folder = FileSystem.from_uri(self.folder_uri)
        small_batches = split_batches(batches, "payload", self.layout.frame_bytes)
        pages = chain.from_iterable(batch.to_pylist() for batch in small_batches)
        for first_page in pages:
            filename = f"{uuid.uuid4().hex}.warc.zst"
            fs.create_dir(folder)
            with fs.open_output_stream(f"{folder}/{filename}.open") as stream:
                writer = FrameWriter(stream, self.layout.level)
                yield from self._fill(writer, filename, chain([first_page], pages))
                writer.finish()
            fs.move(f"{folder}/{filename}.open", f"{folder}/{filename}")

    def _fill(self, writer: FrameWriter, bundle: str, pages: Iterator[dict]) -> Batches:
        headers = {"WARC-Filename": bundle, "Content-Type": "application/warc-fields"}
        fields = b"software: footfall\r\nformat: WARC File Format 1.1\r\n"
        writer.write(self._record("warcinfo", self._record_id(bundle), headers, fields))
        bytes_written = 0
        while bytes_written < self.layout.bundle_bytes:
            buffer, entries = bytearray(), []
            for page in pages:
                record_id = self._record_id(page["row"])
                entries.append(
                    (record_id, page["page_id"], bundle, writer.frames, len(buffer))
                )
                buffer += self._page_record(record_id, page)
                if len(buffer) >= self.layout.frame_bytes:
                    break
            if not entries:
                return
            writer.write(buffer)
            bytes_written += len(buffer)
            yield pa.record_batch(list(zip(*entries)), schema=_INDEX_SCHEMA)

    def _page_record(self, record_id: str, page: dict) -> bytes:
        url = page["url"] and re.sub(
            r"[\s\x00-\x1f\x7f]", lambda m: quote(m[0]), page["url"]
        )
        headers = {
            "WARC-Target-URI": url,
            "WARC-Page-ID": page["page_id"],
            "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['sha1']).decode()}",
            "Content-Type": "application/http; msgtype=response",
        }
        http_headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        http_headers += b"Content-Length: %d%b" % (page["size"], _BLANK_LINE)
        if page["original"] in (None, page["row"]):
            return self._record(
                RESPONSE, record_id, headers, http_headers + page["payload"]
            )
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = self._record_id(page["original"])
        return self._record(REVISIT, record_id, headers, http_headers)

    def _record(
        self, record_type: str, record_id: str, headers: dict, block: bytes
    ) -> bytes:
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": self.date,
        } | headers
        lines = [
            f"{name}: {value}" for name, value in headers.items() if value is not None
        ]
        header_text = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
        return header_text.encode() + _BLANK_LINE + block + _BLANK_LINE

    def _record_id(self, name: int | str) -> str:
        return f"<{uuid.uuid5(self.namespace, str(name)).urn}>"


def _read_frames(batches: Batches, folder_uri: str) -> Batches:
    fs, folder = FileSystem.from_uri(folder_uri)
    small_batches = split_batches(batches, "offsets", 1 << 16)
    requested_frames = chain.from_iterable(batch.to_pylist() for batch in small_batches)
    for bundle, frames in groupby(requested_frames, itemgetter("bundle")):
        with fs.open_input_file(f"{folder}/{bundle}") as stream:
            reader = FrameReader(stream)
            for frame in frames:
                content = reader.read(frame["frame"])
                records = [
                    _parse_record(content, offset)
                    for offset in sorted(frame["offsets"])
                ]
                yield pa.record_batch(list(zip(*records)), schema=_RECORD_SCHEMA)


def _parse_record(content: bytes, offset: int) -> tuple:
    header_end = content.index(_BLANK_LINE, offset)
    version, *lines = content[offset:header_end].decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError(f"no record starts at offset {offset} of its frame")
    headers = dict(line.split(": ", 1) for line in lines)
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = None
    if headers["WARC-Type"] == RESPONSE:
        start = header_end + len(_BLANK_LINE)
        payload = content[start : start + int(headers["Content-Length"])].partition(
            _BLANK_LINE
        )[2]
        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"the payload of {headers['WARC-Record-ID']} is damaged")
    return (
        headers["WARC-Record-ID"],
        int(headers["WARC-Page-ID"]) if "WARC-Page-ID" in headers else None,
        headers.get("WARC-Target-URI"),
        headers["WARC-Type"],
        headers.get("WARC-Refers-To"),
        digest,
        payload,
    )
