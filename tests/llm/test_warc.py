import base64
import hashlib
import io
import struct

import pytest
import zstandard

from footfall.llm import queries
from footfall.llm.seekable import FrameReader, FrameWriter
from footfall.llm.warc import (
    ArchiveLayout,
    read_archive,
    read_index,
    with_responses,
    write_archive,
)
from tests.llm.corpus import join_words, generate_words, read_table_rows
from tests.support import to_multiset

PAGE_SCHEMA = "page_id long, url string, html string"


def test_seekable_files_are_plain_zstandard_with_a_footer():
    stream = io.BytesIO()
    writer = FrameWriter(stream)
    for content in (b"first", b"second" * 1000, b"third"):
        writer.write(content)
    writer.finish()
    zstd_reader = zstandard.ZstdDecompressor().stream_reader(
        stream.getvalue(), read_across_frames=True
    )
    assert zstd_reader.read() == b"first" + b"second" * 1000 + b"third"
    assert struct.unpack("<IIBI", stream.getvalue()[-13:]) == (5, 3, 0, 0x8F92EAB1)
    assert FrameReader(stream).read(2) == b"third"
    with pytest.raises(ValueError, match="seek table"):
        FrameReader(io.BytesIO(stream.getvalue()[:-1]))


def test_record_lookup_reads_only_its_frame(spark, tmp_path):
    rows = [
        (n, f"http://example.com/{n}", join_words(generate_words(n, 100)))
        for n in range(200)
    ]
    pages_df = spark.createDataFrame(rows, PAGE_SCHEMA).coalesce(1)
    write_archive(
        pages_df,
        str(tmp_path),
        layout=ArchiveLayout(frame_bytes=5000, bundle_bytes=50_000),
    )
    index_df = read_index(spark, str(tmp_path))
    target_entry = index_df.filter("frame = 5 AND offset > 0").first()
    assert index_df.select("bundle").distinct().count() > 3
    assert to_multiset(
        read_archive(spark, str(tmp_path)).select("page_id", "url", "payload")
    ) == to_multiset([(page_id, url, html.encode()) for page_id, url, html in rows])

    # Deliberately corrupt the first frames of the bundle.
    bundle_path = tmp_path / "bundles" / target_entry.bundle
    bundle_path.write_bytes(bytes(2000) + bundle_path.read_bytes()[2000:])
    target_index_df = index_df.filter(index_df.record_id == target_entry.record_id)
    (record,) = read_archive(spark, str(tmp_path), target_index_df).collect()
    assert record.payload.decode() == rows[target_entry.page_id][2]


def test_archive_handles_edge_cases_and_revisit_records(spark, tmp_path):
    warc_like_html = "ä\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    long_html = "x" * 3_000_000
    cases = [
        ((5, "u", warc_like_html), "u", "revisit", 2),
        (
            (2, "a b\r\nWARC-Type: x", warc_like_html),
            "a%20b%0D%0AWARC-Type:%20x",
            "response",
            2,
        ),
        ((None, None, warc_like_html), None, "revisit", 2),
        ((3, "", long_html), "", "response", 3),
        ((3, "", long_html), "", "revisit", 3),
        ((6, "u", None), "u", "response", 6),
        ((7, "u", ""), "u", "response", 7),
    ]
    pages_df = spark.createDataFrame([case[0] for case in cases], PAGE_SCHEMA)
    path = str(tmp_path / "with space")
    write_archive(
        pages_df.selectExpr("*", "1 AS row", "2 AS payload"), path, min_revisit_bytes=1
    )
    records_df = with_responses(read_archive(spark, path), ["page_id", "payload"])
    assert to_multiset(
        records_df.select("page_id", "url", "record_type", "response.*")
    ) == to_multiset(
        [
            (page_id, *record, (html or "").encode())
            for (page_id, _, html), *record in cases
        ]
    )


def test_empty_table(spark, tmp_path):
    write_archive(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).isEmpty()


def test_archived_pages_query(spark, small_tables, tmp_path):
    rows = [tuple(row.values()) for row in read_table_rows(small_tables, "pages")]
    rows += [
        (10**6, "copy", rows[3][2]),
        (10**6 + 1, None, None),
        (10**6 + 2, None, ""),
    ]
    spark.createDataFrame(rows, PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    expected, first_id_by_payload = [], {}
    for page_id, _, html in sorted(rows):
        payload = (html or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record = ("response", None) if first_id == page_id else ("revisit", first_id)
        expected.append((page_id, len(payload), digest, *record))
    assert to_multiset(queries.archived_pages(spark, str(tmp_path))) == to_multiset(
        expected
    )
