"""Write and index WARC archives, and read selected records by byte range.

Each record is a separate gzip member, so it can be fetched by offset and length. The index is a
Parquet table; filter it to read only the byte ranges of the matching records. Archives written by
this module are indexed on write, and crawler archives are indexed in one pass by `index_warc`.
"""

import base64
import gzip
import hashlib
import re
import string
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    sha1,
    substring_index,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from offermill.frames import get_shuffle_partitions
from offermill.llm.tables import Batches, lookup, map_batches
from offermill.storage.files import ManagedFolder

_ENTRY_FIELDS = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
    ("refers_to", pa.int64()),
    ("payload_digest", pa.string()),
    ("payload_bytes", pa.int64()),
]
_INDEX_SCHEMA = pa.schema(
    [
        *_ENTRY_FIELDS,
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
    ]
)
_RECORD_SCHEMA = pa.schema([*_ENTRY_FIELDS, ("payload", pa.binary())])

# The standard WARC profile URI for a revisit record with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_BATCH_ROWS = 256
_SCAN_BYTES = 16 << 10
_BUFFER_BYTES = 1 << 20

type Fields = dict[str, Any]


def write_warc(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime | None = None,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) in a new ``folder`` and return the index.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Identical payloads are
    deduplicated: pages with the highest ID become ``response`` records and the rest become
    ``revisit`` records that refer to them. Null IDs rank lowest. A null URL is written as
    ``about:blank``. Output rolls over to a new file once the current one reaches ``file_bytes``.

    Each task attempt writes its own files, and only successful attempts are indexed. Executor loss
    can therefore leave orphan files, but never duplicate records in the index.
    """
    spark = pages.sparkSession
    ManagedFolder(spark, folder)
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        payload.alias("payload"),
        unhex(sha1(payload)).alias("sha1"),
    )
    duplicates = (
        hashed_pages.groupBy("sha1")
        .agg(F.max("page_id").alias("original"), count("*").alias("pages"))
        .where(col("pages") > 1)
    )
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    annotated_pages = hashed_pages.join(
        lookup(duplicates.drop("pages")), "sha1", "left"
    )
    return _write_index(
        annotated_pages,
        partial(_write_files, folder, date, file_bytes),
        f"{folder}/index",
    )


def index_warc(spark: SparkSession, folder: str, index_path: str) -> DataFrame:
    """Index the ``*.warc.gz`` files in ``folder``, write the index to a new path and return it.

    Each record with a target URL gets a row. ``page_id`` is null unless the record was written by
    `write_warc`. Tasks stream their files, holding one record in memory at a time. The job fails
    if a file is truncated, corrupt or not compressed per record.
    """
    files = spark.read.load(folder, "binaryFile", pathGlobFilter="*.warc.gz")
    file_names = files.select(substring_index("path", "/", -1).alias("file"))
    return _write_index(file_names, partial(_scan_files, folder), index_path)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: each record's page, URL, type, digest, file, offset and length."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_records(
    entries: DataFrame,
    folder: str,
    split_bytes: int = 1 << 20,
    gap_bytes: int = 64 << 10,
) -> DataFrame:
    """Fetch and parse the records for the given index ``entries``. Revisits have a null payload.

    Files are distributed to tasks in splits of ``split_bytes``. Within a split, records at most
    ``gap_bytes`` apart are coalesced into a single read. A digest mismatch fails the job.
    Payloads are returned as archived, without decoding HTTP transfer or content encodings.
    """
    sorted_entries = (
        entries.select("file", "offset", "length")
        .withColumn("stretch", floor(col("offset") / split_bytes))
        .repartition(get_shuffle_partitions(entries.sparkSession), "file", "stretch")
        .sortWithinPartitions("file", "offset")
    )
    fetch = partial(_read_ranges, folder, gap_bytes)
    return map_batches(sorted_entries, fetch, from_arrow_schema(_RECORD_SCHEMA))


def read_pages(
    entries: DataFrame, folder: str, index: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for the given index ``entries``, resolving revisits.

    Each payload is fetched once, whether or not its response record is in ``entries``. Responses
    are looked up in ``index`` (default: the folder's index); ``html`` is null if none matches.
    """
    index = read_index(entries.sparkSession, folder) if index is None else index
    responses = (
        index.where(col("record_type") == "response")
        .join(lookup(entries.select("payload_digest").distinct()), "payload_digest")
        .dropDuplicates(["payload_digest"])
    )
    payloads = read_records(responses, folder).select("payload_digest", "payload")
    return entries.join(payloads, "payload_digest", "left").select(
        "page_id", "url", col("payload").cast("string").alias("html")
    )


def coalesce_ranges(
    entries: Iterable[Fields], gap_bytes: int
) -> Iterator[list[Fields]]:
    """Group one file's index entries, sorted by offset, so that each group needs a single read."""
    group: list[Fields] = []
    for entry in entries:
        if group and (
            entry["stretch"] != group[-1]["stretch"]
            or entry["offset"] - group[-1]["offset"] - group[-1]["length"] > gap_bytes
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _write_index(
    table: DataFrame,
    build_entries: Callable[[Iterator[Fields]], Iterator[Fields]],
    path: str,
) -> DataFrame:
    """Apply ``build_entries`` to each partition, write the index to ``path`` and read it back."""

    def build_batches(batches: Batches) -> Batches:
        for rows in batched(build_entries(_rows(batches)), _BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(list(rows), _INDEX_SCHEMA)

    index = map_batches(table, build_batches, from_arrow_schema(_INDEX_SCHEMA))
    index.write.parquet(path)
    return table.sparkSession.read.schema(index.schema).parquet(path)


def _write_files(
    folder: str, date: str, file_bytes: int, pages: Iterator[Fields]
) -> Iterator[Fields]:
    filesystem, root = _resolve_filesystem(folder)
    for first_page in pages:
        file_name = f"pages-{uuid.uuid4().hex}.warc.gz"
        offset = 0
        with filesystem.open_output_stream(
            f"{root}/{file_name}", None, _BUFFER_BYTES
        ) as archive:
            offset += archive.write(_build_warcinfo_record(file_name, date))
            for page in chain([first_page], pages):
                entry, member = _build_page_record(page, date)
                yield entry | {
                    "file": file_name,
                    "offset": offset,
                    "length": len(member),
                }
                offset += archive.write(member)
                if offset >= file_bytes:
                    break


def _scan_files(folder: str, files: Iterator[Fields]) -> Iterator[Fields]:
    filesystem, root = _resolve_filesystem(folder)
    for file in files:
        with filesystem.open_input_stream(
            f"{root}/{file['file']}", None, _BUFFER_BYTES
        ) as archive:
            offset = 0
            for length, content in _iter_gzip_members(archive):
                entry = _parse_record(content)
                del entry["payload"]
                if entry["url"] is not None:
                    yield entry | file | {"offset": offset, "length": length}
                offset += length


def _iter_gzip_members(stream: pa.NativeFile) -> Iterator[tuple[int, bytes]]:
    """Yield the compressed length and decompressed content of each gzip member."""
    buffer = b""
    while buffer := buffer or stream.read(_SCAN_BYTES):
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        length = len(buffer)
        parts = [decompressor.decompress(buffer)]
        while not decompressor.eof:
            if not (chunk := stream.read(_SCAN_BYTES)):
                raise ValueError("the archive ends inside a record")
            length += len(chunk)
            parts.append(decompressor.decompress(chunk))
        buffer = decompressor.unused_data
        yield length - len(buffer), b"".join(parts)


def _read_ranges(folder: str, gap_bytes: int, batches: Batches) -> Batches:
    filesystem, root = _resolve_filesystem(folder)
    for file_name, entries in groupby(_rows(batches), itemgetter("file")):
        with filesystem.open_input_file(f"{root}/{file_name}") as archive:
            for group in coalesce_ranges(entries, gap_bytes):
                start, stop = (
                    group[0]["offset"],
                    group[-1]["offset"] + group[-1]["length"],
                )
                data = memoryview(archive.read_at(stop - start, start))
                members = (
                    data[entry["offset"] - start :][: entry["length"]]
                    for entry in group
                )
                records = [_parse_record(gzip.decompress(member)) for member in members]
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _rows(batches: Batches) -> Iterator[Fields]:
    for batch in batches:
        for start in range(0, batch.num_rows, _BATCH_ROWS):
            yield from batch.slice(start, _BATCH_ROWS).to_pylist()


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:") or "://" not in folder:
        return fs.LocalFileSystem(), folder.removeprefix("file://").removeprefix(
            "file:"
        )
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _build_warcinfo_record(file_name: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: offermill\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: Fields, date: str) -> tuple[Fields, bytes]:
    """Build the index entry and compressed WARC record for a page."""
    page_id = page["page_id"]
    payload = page["payload"]
    digest = base64.b32encode(page["sha1"]).decode()
    refers_to = None if page["original"] == page_id else page["original"]
    entry = {
        "page_id": page_id,
        "url": page["url"],
        "record_type": "response" if refers_to is None else "revisit",
        "refers_to": refers_to,
        "payload_digest": digest,
        "payload_bytes": len(payload),
    }
    headers = {
        "WARC-Type": entry["record_type"],
        "WARC-Record-ID": _record_id(f"{page_id} {digest}"),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    http_headers = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    if refers_to is None:
        return entry, _build_gzip_member(headers, http_headers + payload)
    headers |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(f"{refers_to} {digest}"),
        "Refers-To-Page-ID": refers_to,
    }
    return entry, _build_gzip_member(headers, http_headers)


def _parse_record(content: bytes) -> Fields:
    headers, body = _parse_message(content)
    content_length = int(headers["content-length"])
    record_id = headers["warc-record-id"]
    block = body[:content_length]
    is_revisit = headers["warc-type"] == "revisit"
    if len(block) < content_length or body[content_length:].strip():
        raise ValueError(f"record {record_id} does not fill a gzip member of its own")
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = _parse_message(block) if is_http else ({}, block)
    digest = headers.get("warc-payload-digest")
    # Crawlers disagree on whether the digest of a chunked payload includes the chunk framing.
    can_verify_payload = not is_revisit and "transfer-encoding" not in http_headers
    if _has_digest_mismatch(headers.get("warc-block-digest"), block) or (
        can_verify_payload and _has_digest_mismatch(digest, payload)
    ):
        raise ValueError(f"record {record_id} does not match its digest")
    digest = digest if digest or is_revisit else _compute_digest(payload)
    url = headers.get("warc-target-uri")
    return {
        "page_id": _parse_int_field(headers, "page-id"),
        # Some WARC 1.0 writers wrap the URL in angle brackets.
        "url": url and (url.strip("<>") if content.startswith(b"WARC/1.0") else url),
        "record_type": headers["warc-type"],
        "refers_to": _parse_int_field(headers, "refers-to-page-id"),
        "payload_digest": digest and digest.partition(":")[2],
        "payload_bytes": (
            _parse_int_field(http_headers, "content-length")
            if is_revisit
            else len(payload)
        ),
        "payload": None if is_revisit else payload,
    }


def _parse_int_field(headers: Fields, name: str) -> int | None:
    value = headers.get(name, "")
    return int(value) if re.fullmatch("-?[0-9]+", value) else None


def _has_digest_mismatch(expected: str | None, content: bytes) -> bool:
    """Return whether ``content`` fails to match an ``algorithm:value`` digest in base32 or hex.

    A missing digest or unsupported algorithm does not count as a mismatch.
    """
    algorithm, _, value = (expected or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    actual = hashlib.new(algorithm, content).digest()
    encodings = actual.hex(), base64.b32encode(actual).decode().lower().rstrip("=")
    return value.rstrip("=") not in encodings


def _build_gzip_member(headers: Fields, block: bytes) -> bytes:
    headers = headers | {
        "WARC-Block-Digest": _compute_digest(block),
        "Content-Length": len(block),
    }
    return gzip.compress(
        _format_headers("WARC/1.1", headers) + block + _BLANK_LINE,
        compresslevel=3,
        mtime=0,
    )


def _format_headers(start_line: str, headers: Fields) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_message(message: bytes) -> tuple[Fields, bytes]:
    """Parse a WARC or HTTP message into its headers, keyed by lowercase name, and its body."""
    head, *body = re.split(rb"\n\r?\n", message, maxsplit=1)
    lines = (
        line.partition(":") for line in head.decode(errors="replace").split("\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, b"".join(body)


def _compute_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, name).urn}>"
