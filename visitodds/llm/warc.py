"""Write web pages to WARC archives and read them back, reassembling segmented records.

I/O goes through Spark's built-in data sources, so any file system works and only output from successful task attempts
is committed. On read, only the segments of segmented records are shuffled, partitioned by origin ID.
"""

from __future__ import annotations

import base64
import datetime
import gzip
import hashlib
import re
from collections.abc import Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, sha2, when
from pyspark.sql.pandas.types import from_arrow_schema

from visitodds.errors import StoredTableError
from visitodds.llm.execution import BATCH_BYTES, Batches, checkpoint, map_batches
from visitodds.llm.warc_records import (
    CorruptRecordError,
    Record,
    encode_chunks,
    join_segments,
    parse_archive,
)
from visitodds.operators.skew import skew_join
from visitodds.sources import files

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_PLACEHOLDER_URL = "about:invalid"
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES = 1 << 20

_TEXT_FIELDS = (
    "file",
    "record_id",
    "record_type",
    "page_id",
    "url",
    "refers_to_record",
    "error",
)
_RECORD_SCHEMA = pa.schema(
    [*((name, pa.string()) for name in _TEXT_FIELDS), ("payload", pa.binary())]
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "origin": pa.string(),
        "number": pa.int64(),
        "file": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "block": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Size settings in bytes: minimum payload to deduplicate, maximum segment and chunk sizes, and target file size.

    Each read task loads an entire file, so keep the file size well below executor memory.
    """

    revisit_bytes: int = 1000
    segment_bytes: int = 16 << 10
    chunk_bytes: int = 4 << 10
    file_bytes: int = 16 << 20


DEFAULT_LAYOUT = ArchiveLayout()


def write_archives(
    pages: DataFrame, output_dir: str, layout: ArchiveLayout = DEFAULT_LAYOUT
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row to ``*.warc.gz`` files in a new directory.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Payloads of at least ``revisit_bytes`` are
    deduplicated: the page with the highest ID is written as a response and the others as revisit records. Rows with a
    null ID are always responses, and duplicate rows each produce a record. Spaces and control characters in URLs are
    percent-encoded. Other columns are ignored, and empty input produces an empty archive.
    """
    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(nvl(html, '')) AS payload",
    )
    can_deduplicate = (length("payload") >= layout.revisit_bytes) & col(
        "page_id"
    ).isNotNull()
    with_digests = payloads.withColumn(
        "digest", when(can_deduplicate, sha2("payload", 256))
    )
    with_originals = with_digests.join(
        _find_revisits(with_digests), ["page_id", "digest"], "left"
    )
    written_at = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    batch_bytes = min(_BATCH_BYTES, layout.file_bytes)

    def serialise(batches: Batches) -> Batches:
        records = (
            _build_page_record(*row, written_at, layout.chunk_bytes)
            for row in _rows(batches)
        )
        members = (
            segment.compressed()
            for record in records
            for segment in record.segments(layout.segment_bytes)
        )
        for member_batch in _batch_by_size(
            ((member, len(member)) for member in members), batch_bytes
        ):
            yield pa.record_batch(
                {"run": [_strip_trailing_zero(b"".join(member_batch))]}
            )

    content = map_batches(
        with_originals.select("page_id", "url", "payload", "original"),
        serialise,
        "run binary",
    )
    writer = content.selectExpr("string(run)").write.option(
        "maxRecordsPerFile", layout.file_bytes // batch_bytes
    )
    writer.text(output_dir, compression="none", lineSep="\0")
    _rename_to_warc(pages.sparkSession, output_dir)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read plain or gzipped WARC files from a path, returning one row per record.

    The columns are ``file``, ``record_id``, ``record_type``, ``page_id`` (if ``write_archives`` stored one), ``url``,
    ``refers_to_record``, ``error`` and ``payload``. Segments may be spread across files in any order: they are grouped
    by origin ID, sorted by number and validated against their total length before the transfer encoding is decoded.
    Revisit records have a null payload; see ``resolve_revisits``. Corrupt records also have a null payload, with the
    reason in ``error``. A corrupt file yields the records before the corruption, plus one error row. Records are not
    deduplicated.
    """
    archives = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .select("path", "content")
    )
    record_ddl, segment_ddl = (
        from_arrow_schema(schema).toDDL()
        for schema in (_RECORD_SCHEMA, _SEGMENT_SCHEMA)
    )
    unsegmented = map_batches(
        archives,
        lambda batches: _to_record_batches(
            _read_unsegmented_records(batches), _RECORD_SCHEMA
        ),
        record_ddl,
    )
    segments = map_batches(
        archives,
        lambda batches: _to_record_batches(_read_segments(batches), _SEGMENT_SCHEMA),
        segment_ddl,
    )
    sorted_segments = segments.repartition("origin").sortWithinPartitions(
        "origin", "number", "file"
    )
    reassembled = map_batches(
        sorted_segments,
        lambda batches: _to_record_batches(
            _reassemble_records(batches), _RECORD_SCHEMA
        ),
        record_ddl,
    )
    return unsegmented.union(reassembled).withColumn(
        "page_id", col("page_id").try_cast("long")
    )


def resolve_revisits(
    records: DataFrame, columns: Iterable[str] = ("payload",)
) -> DataFrame:
    """Populate each revisit's ``columns`` from the response it references, and add that page ID as ``refers_to``.

    Only revisits and their referenced responses are joined. Values are null if the response is not in ``records``.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses = records.where("record_type = 'response' AND error IS NULL").select(
        col("record_id").alias("refers_to_record"),
        col("page_id").alias("refers_to"),
        *columns,
    )
    revisits = records.where(is_revisit).drop("refers_to", *responses.columns[2:])
    resolved = skew_join(
        revisits,
        responses.dropDuplicates(["refers_to_record"]),
        "refers_to_record",
        "left",
    )
    return (
        records.where(~is_revisit)
        .withColumn("refers_to", lit(None).cast("long"))
        .unionByName(resolved)
    )


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Find duplicate pages, treating the highest ID per digest as the ``original``. Payloads are not shuffled."""
    digests = checkpoint(pages.select("page_id", "digest"), "payload-digests").where(
        "digest IS NOT NULL"
    )
    id_ranges = digests.groupBy("digest").agg(
        F.max("page_id").alias("original"), F.min("page_id").alias("first")
    )
    duplicates = skew_join(
        digests, id_ranges.where("first < original").drop("first"), "digest", "inner"
    )
    return checkpoint(duplicates.where("page_id < original").distinct(), "revisits")


def _build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
    written_at: str,
    chunk_bytes: int,
) -> Record:
    digest = hashlib.sha1(payload).digest()
    target_uri = (
        _PLACEHOLDER_URL
        if url is None
        else _INVALID_HEADER_CHARS.sub(lambda match: quote(match[0]), url)
    )
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}:{digest.hex()}>",
        "WARC-Date": written_at,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Content-Type": "application/http;msgtype=response",
    }
    if page_id is not None:
        fields["Page-ID"] = str(page_id)
    if original_id is None:
        return Record(
            fields,
            _HTTP_HEADERS
            + b"Transfer-Encoding: chunked\r\n\r\n"
            + encode_chunks(payload, chunk_bytes),
        )
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": f"<urn:page:{original_id}:{digest.hex()}>",
    }
    return Record(fields, _HTTP_HEADERS + b"Content-Length: %d\r\n\r\n" % len(payload))


def _strip_trailing_zero(members: bytes) -> bytes:
    """Strip the trailing zero byte, which Spark's text writer adds back as the line separator.

    A gzip member ends with the most significant byte of its uncompressed size, which is zero below 16 MiB. If the last
    member is larger, an empty member is appended first.
    """
    return (
        members if members.endswith(b"\0") else members + gzip.compress(b"", mtime=0)
    )[:-1]


def _rename_to_warc(spark: SparkSession, output_dir: str) -> None:
    for name in files.list_child_names(spark, output_dir):
        stem = f"{output_dir}/{name.removesuffix('.txt')}"
        if name.endswith(".txt") and not files.rename(
            spark, f"{stem}.txt", f"{stem}.warc.gz"
        ):
            raise StoredTableError(f"{stem}.txt could not be renamed.")


def _rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _batch_by_size(
    sized_items: Iterable[tuple[object, int]], target_bytes: int
) -> Iterator[list]:
    """Group consecutive items into batches, flushing each once its total size reaches ``target_bytes``."""
    batch, batch_bytes = [], 0
    for item, size in sized_items:
        batch.append(item)
        batch_bytes += size
        if batch_bytes >= target_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _to_record_batches(rows: Iterable[tuple], schema: pa.Schema) -> Batches:
    """Convert rows to Arrow batches of bounded size, assuming only the last column holds large values."""
    for batch in _batch_by_size(
        ((row, 512 + len(row[-1] or b"")) for row in rows), BATCH_BYTES
    ):
        yield pa.record_batch(
            [list(column) for column in zip(*batch, strict=True)], schema=schema
        )


def _record_to_row(file: str, record: Record, error: str | None = None) -> tuple:
    fields, payload = record.fields, None
    if not error and fields.get("warc-type") != "revisit":
        try:
            payload = record.payload()
        except CorruptRecordError as exc:
            error = str(exc)
    field_names = (
        "warc-record-id",
        "warc-type",
        "page-id",
        "warc-target-uri",
        "warc-refers-to",
    )
    record_id, record_type, page_id, url, refers_to = map(fields.get, field_names)
    return (
        file,
        record_id,
        record_type,
        page_id,
        None if url == _PLACEHOLDER_URL else url,
        refers_to,
        error,
        payload,
    )


def _get_segment_origin_id(record: Record) -> str | None:
    """Return the ID of the record this segment belongs to, or None if the record is not segmented."""
    segment_id = (
        record.fields.get("warc-record-id")
        if "warc-segment-number" in record.fields
        else None
    )
    return record.fields.get("warc-segment-origin-id", segment_id)


def _read_unsegmented_records(archives: Batches) -> Iterator[tuple]:
    for file, content in _rows(archives):
        try:
            yield from (
                _record_to_row(file, record)
                for record in parse_archive(content)
                if not _get_segment_origin_id(record)
            )
        except CorruptRecordError as exc:
            yield _record_to_row(file, Record({}, b""), str(exc))


def _read_segments(archives: Batches) -> Iterator[tuple]:
    """Yield each file's segments up to the first parse error, which ``_read_unsegmented_records`` reports."""
    for file, content in _rows(archives):
        with suppress(CorruptRecordError):
            for record in filter(_get_segment_origin_id, parse_archive(content)):
                yield _get_segment_origin_id(record), record.number(
                    "warc-segment-number"
                ), file, record.fields, record.block


def _reassemble_records(segments: Batches) -> Iterator[tuple]:
    for origin_id, rows in groupby(_rows(segments), key=itemgetter(0)):
        yield from _reassemble_segment_group(origin_id, rows)


def _reassemble_segment_group(origin_id: str, rows: Iterable[tuple]) -> Iterator[tuple]:
    """Yield one reassembled record per copy of the first segment. Duplicate blocks are kept in memory only once."""
    first_segments, segments = [], {}
    for _, number, file, fields, block in rows:
        segments.setdefault((number, block), Record(dict(fields), block))
        if number == 1:
            first_segments.append((file, dict(fields)))
    try:
        block, error = join_segments(segments.values()), None
    except CorruptRecordError as exc:
        block, error = b"", str(exc)
    for source_file, fields in first_segments or [
        (file, {"warc-record-id": origin_id})
    ]:
        yield _record_to_row(source_file, Record(fields, block), error)
