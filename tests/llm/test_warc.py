"""Test WARC round trips and parsing of hand-built archives. All pages and corrupt records are synthetic."""

import gzip
import random

import pytest
from pyspark.errors import AnalysisException

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_words, with_conflicting_columns
from visitodds.llm.definitions import ARCHIVED_PAGES_SQL
from visitodds.llm.queries import archived_pages
from visitodds.llm.warc import (
    ArchiveLayout,
    _strip_trailing_zero,
    read_archives,
    resolve_revisits,
    write_archives,
)
from visitodds.llm.warc_records import (
    CorruptRecordError,
    decode_chunks,
    encode_chunks,
    parse_archive,
)

PAGE_SCHEMA = "page_id long, url string, html string"
HTTP_CONTENT_TYPE_HEADER = "Content-Type: application/http; msgtype=response"
CHUNKED_RESPONSE_HEADERS = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE_HEADERS += (
    b"4;note\r\nWiki\r\nA\r\n0\r\n\r\npedia\r\n0\r\nA: b\r\n\r\n"
)


def make_warc_record(block: bytes, *headers: str) -> bytes:
    header_text = "\r\n".join(["WARC/1.0", *headers, f"content-length: {len(block)}"])
    return header_text.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def segments(record_id: str, block: bytes, total: int | None = None) -> list[bytes]:
    """Split a response into 7-byte WARC segments, so boundaries fall within every part of its HTTP framing."""
    first_block, *continuation_blocks = (
        block[start : start + 7] for start in range(0, len(block), 7)
    )
    records = [
        make_warc_record(
            first_block,
            "WARC-Type: response",
            f"WARC-Record-ID: {record_id}",
            HTTP_CONTENT_TYPE_HEADER,
            "WARC-Segment-Number: 1",
        )
    ]
    for segment_number, segment_block in enumerate(continuation_blocks, 2):
        headers = [
            "WARC-Type: continuation",
            f"WARC-Segment-Origin-ID: {record_id}",
            f"WARC-Segment-Number: {segment_number}",
        ]
        if segment_number > len(continuation_blocks):
            headers.append(f"WARC-Segment-Total-Length: {total or len(block)}")
        records.append(make_warc_record(segment_block, *headers))
    return records


def test_archived_sample_pages_match_sql(spark, medium_dir):
    assert_matches_sql(
        archived_pages(spark, medium_dir), ARCHIVED_PAGES_SQL, medium_dir
    )


def test_duplicates_of_at_least_1000_bytes_become_revisits_of_max_page_id(
    spark, as_if_large, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *["é" * 500] * 60,
        *["s" * 999] * 2,
        *[" ".join(generate_words(1, 9000))] * 3,
    ]
    pages_df = spark.createDataFrame(
        [(page_id, None, text) for page_id, text in enumerate(texts)], PAGE_SCHEMA
    )
    with_conflicting_columns(pages_df, "digest", "payload", "original").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert_matches_sql(
        archived_pages(spark, str(tmp_path)), ARCHIVED_PAGES_SQL, tmp_path
    )


def test_segmented_pages_round_trip_across_multiple_files(spark, tmp_path):
    long_html = " ".join(generate_words(1, 3000))
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n0\r\n\r\n"
    pages = [
        (1, "http://a.example/é", long_html),
        (2, "", long_html),
        (2, "", long_html),
        (None, None, long_html),
        (3, "x", warc_like_html),
    ]
    pages += [(3, "x", long_html + "!"), (-4, "x", None)]
    layout = ArchiveLayout(segment_bytes=900, chunk_bytes=77, file_bytes=4000)
    archive_dir = tmp_path / "archives"
    write_archives(
        spark.createDataFrame([*pages, (5, "a b\r\nWARC-Type: x", "")], PAGE_SCHEMA),
        str(archive_dir),
        layout,
    )

    records_df = read_archives(spark, str(archive_dir))
    resolved_df = resolve_revisits(records_df).select(
        "page_id", "url", "payload", "refers_to", "error"
    )
    expected = [
        (page_id, url, (html or "").encode(), 2 if page_id == 1 else None, None)
        for page_id, url, html in pages
    ]
    assert_same_rows(
        resolved_df.collect(),
        [*expected, (5, "a%20b%0D%0AWARC-Type:%20x", b"", None, None)],
    )

    contents = [
        gzip.decompress(file.read_bytes()) for file in archive_dir.glob("*.warc.gz")
    ]
    assert len(contents) > 10 and all(
        content.startswith(b"WARC/1.1\r\n") for content in contents if content
    )
    assert (
        max(
            len(record.block)
            for content in contents
            for record in parse_archive(content)
        )
        == 900
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_archives(spark.createDataFrame([], PAGE_SCHEMA), str(archive_dir))


def test_handles_out_of_order_duplicate_and_corrupt_segments(spark, tmp_path):
    gap_segments = segments("gap", CHUNKED_RESPONSE_HEADERS)
    altered_segments = segments("altered", CHUNKED_RESPONSE_HEADERS)
    records = [
        *segments("whole", CHUNKED_RESPONSE_HEADERS),
        *segments("whole", CHUNKED_RESPONSE_HEADERS)[1:],
        *segments("too short", CHUNKED_RESPONSE_HEADERS, total=500),
    ]
    records += [
        *gap_segments[:4],
        *gap_segments[5:],
        *segments("headless", CHUNKED_RESPONSE_HEADERS)[1:],
        *segments("endless", CHUNKED_RESPONSE_HEADERS)[:-1],
    ]
    records += [
        *altered_segments,
        segments("altered", CHUNKED_RESPONSE_HEADERS.lower())[2],
        *segments("unframed", CHUNKED_RESPONSE_HEADERS.replace(b"4;", b"5;")),
    ]
    records += [
        make_warc_record(
            b"text",
            "WARC-Record-ID: plain",
            "WARC-Type: resource",
            "Note: folded",
            " line",
        )
    ]
    records += [
        make_warc_record(
            b"HTTP/1.1 200 OK\r\n\r\nbody",
            "WARC-Record-ID: forged",
            HTTP_CONTENT_TYPE_HEADER,
            "WARC-Payload-Digest: sha1:AB",
        )
    ]
    random.Random(1).shuffle(records)
    (tmp_path / "one.warc").write_bytes(
        b"".join(records[::2]) + make_warc_record(b"cut off here")[:-9]
    )
    (tmp_path / "two.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::2])))
    (tmp_path / "three.warc.gz").write_bytes(
        gzip.compress(make_warc_record(b"ok", "WARC-Record-ID: early"))
        + b"\x1f\x8b\x08"
    )
    assert_same_rows(
        read_archives(spark, str(tmp_path))
        .select("record_id", "payload", "error")
        .collect(),
        [
            ("whole", b"Wiki0\r\n\r\npedia", None),
            ("plain", b"text", None),
            ("early", b"ok", None),
            ("too short", None, "the segments don't have the stated total length"),
            ("gap", None, "segment 5 is missing"),
            ("headless", None, "segment 1 is missing"),
            ("endless", None, "the last segment is missing"),
            ("altered", None, "segment 3 has two versions"),
            ("unframed", None, "the chunked framing is broken"),
            ("forged", None, "the payload doesn't have the stated digest"),
            (None, None, "the archive ends within a record"),
            (None, None, "the gzip data is broken"),
        ],
    )


def test_empty_input_round_trips(spark, tmp_path):
    write_archives(spark.createDataFrame([], PAGE_SCHEMA), f"{tmp_path}/archives")
    assert read_archives(spark, f"{tmp_path}/archives").collect() == []


@pytest.mark.parametrize("size", [0, 1, 15, 16, 17, 1000])
def test_chunked_encoding_round_trips_and_detects_missing_terminator(size):
    payload = random.Random(size).randbytes(size)
    assert decode_chunks(encode_chunks(payload, 16)) == payload
    with pytest.raises(CorruptRecordError):
        decode_chunks(encode_chunks(payload, 16)[:-5])


@pytest.mark.parametrize("size", [10, 1 << 24])
def test_row_separator_completes_gzip_trailer(size):
    assert gzip.decompress(
        _strip_trailing_zero(gzip.compress(bytes(size))) + b"\0"
    ) == bytes(size)
