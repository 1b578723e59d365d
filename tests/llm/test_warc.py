"""Archives are valid WARC, the index matches their records, and pages round-trip unchanged."""

import base64
import gzip
import hashlib
import re

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from offermill.frames import create_literal_df
from offermill.llm import warc
from offermill.llm.queries import archive_round_trip
from tests.llm.corpus import prose
from tests.support import assert_same_rows, fetch_sql_rows

PAGES = [
    (1, "http://a.example/é x\r\nWARC-Type: forged", "<p>é😀</p>\r\n\r\nWARC/1.1\r\n"),
    (2, None, None),
    (0, "", ""),
    (4, "http://long.example/", prose(4, 200_000)),
    (5, "http://twice.example/", "twice"),
    (5, "http://twice.example/", "twice"),
    (None, "http://none.example/", "twice"),
    (None, "http://none.example/", "alone"),
    *((i, f"http://hot.example/{i}", "the same") for i in range(10, 400)),
]


def pages(spark, rows):
    df = create_literal_df(spark, rows, "page_id long, url string, html string")
    return df.withColumns(
        {name: lit(1) for name in ("payload", "sha1", "original", "file")}
    )


def expected_records(rows):
    max_id_by_html = {}
    for page_id, _, html in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        max_id_by_html[html or ""] = page_id
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = max_id_by_html[html or ""]
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, *type_and_ref


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    warc_dir = tmp_path_factory.mktemp("warc") / "with space"
    return warc_dir, warc.write_warc(
        pages(spark, PAGES), str(warc_dir), file_bytes=5000
    )


def test_round_trip_report_matches_expected_records(spark, medium_dir):
    rows = fetch_sql_rows(medium_dir, "SELECT page_id, url, html FROM pages")
    records_df = archive_round_trip(spark, medium_dir).drop("url")
    assert_same_rows(records_df, list(expected_records(rows)))


def test_identical_payloads_are_deduplicated(archive):
    warc_dir, index_df = archive
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    for df in (index_df, warc.read_records(index_df, str(warc_dir))):
        assert_same_rows(df.select(*columns), list(expected_records(PAGES)))


def test_pages_round_trip_even_when_response_record_is_filtered_out(archive):
    warc_dir, index_df = archive
    null_as_empty = [(page_id, url, html or "") for page_id, url, html in PAGES]
    assert_same_rows(warc.read_pages(index_df, str(warc_dir)), null_as_empty)
    selected_df = warc.read_pages(
        index_df.where("page_id IN (1, 10, 300)"), str(warc_dir)
    )
    assert_same_rows(selected_df, [page for page in PAGES if page[0] in (1, 10, 300)])


def test_sequential_read_finds_all_records_and_revisit_targets(archive):
    records = []
    for file in archive[0].glob("*.warc.gz"):
        remaining = gzip.decompress(file.read_bytes())
        assert remaining.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            records.append(dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode())))
            remaining = remaining[int(records[-1]["Content-Length"]) :]
            assert remaining.startswith(b"\r\n\r\n")
            remaining = remaining[4:]
    response_ids = {
        rec["WARC-Record-ID"] for rec in records if rec["WARC-Type"] == "response"
    }
    assert {
        rec["WARC-Refers-To"] for rec in records if rec["WARC-Type"] == "revisit"
    } < response_ids
    assert sum(rec["WARC-Type"] in ("response", "revisit") for rec in records) == len(
        PAGES
    )


def test_coalesces_only_nearby_ranges_in_same_segment():
    locations = [(0, 0), (10, 0), (25, 0), (60, 0), (70, 1)]
    entries = [
        {"offset": offset, "length": 10, "stretch": segment}
        for offset, segment in locations
    ]
    groups = warc.coalesce_ranges(entries, gap_bytes=5)
    assert [[entry["offset"] for entry in group] for group in groups] == [
        [0, 10, 25],
        [60],
        [70],
    ]


def test_rejects_existing_output_dir_and_corrupt_record(spark, tmp_path):
    warc_dir = tmp_path / "archive"
    index_df = warc.write_warc(pages(spark, PAGES[:1]), str(warc_dir))
    with pytest.raises(FileExistsError):
        warc.write_warc(pages(spark, PAGES[:1]), str(warc_dir))
    file = warc_dir / index_df.first().file
    # Simulate corruption at the end of the record.
    file.write_bytes(file.read_bytes()[:-30] + bytes(30))
    with pytest.raises(PythonException):
        warc.read_records(index_df, str(warc_dir)).collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    warc_dir = str(tmp_path / "archive")
    assert (
        warc.read_pages(warc.write_warc(pages(spark, []), warc_dir), warc_dir).collect()
        == []
    )


def make_external_warc_records():
    """Build synthetic, uncompressed WARC 1.0 records that mimic third-party crawler output."""

    def make_record(record_type, block, *fields):
        lines = [
            "WARC/1.0",
            f"warc-type:{record_type}",
            f"WARC-Record-ID: <urn:test:{len(block)}>",
        ]
        header = "\r\n".join([*lines, *fields, f"content-length: {len(block)}"])
        return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    def make_http_record(record_type, host, block, *fields):
        uri_field = f"WARC-Target-URI: <http://{host}.example/>"
        return make_record(
            record_type, block, uri_field, "Content-Type: application/http", *fields
        )

    digest = f"WARC-Payload-Digest: sha256:{hashlib.sha256(b'first').hexdigest()}"
    return [
        make_record("warcinfo", b"software: made up"),
        make_http_record("request", "a", b"GET / HTTP/1.1\r\n\r\n"),
        make_http_record(
            "response", "a", b"HTTP/1.1 200 OK\r\nServer: \xe9\r\n\r\nfirst", digest
        ),
        make_http_record(
            "response", "b", b"HTTP/1.0 200 OK\n\n" + prose(1, 50_000).encode()
        ),
        make_http_record("revisit", "c", b"", digest),
        make_http_record(
            "revisit",
            "d",
            b"HTTP/1.1 200 OK\r\n\r\n",
            "WARC-Payload-Digest: sha1:ELSEWHERE",
        ),
    ]


def test_rebuilt_index_matches_written_index(spark, archive, tmp_path):
    warc_dir, index_df = archive
    rebuilt_df = warc.index_warc(spark, str(warc_dir), str(tmp_path / "index"))
    assert_same_rows(rebuilt_df.drop("url"), index_df.drop("url").collect())


def test_indexes_and_reads_external_archive(spark, tmp_path):
    (tmp_path / "a crawl.warc.gz").write_bytes(
        b"".join(map(gzip.compress, make_external_warc_records()))
    )
    index_df = warc.index_warc(spark, str(tmp_path), str(tmp_path / "offsets"))
    assert_same_rows(
        warc.read_pages(
            index_df.where("record_type != 'request'"), str(tmp_path), index_df
        ),
        [
            (None, "http://a.example/", "first"),
            (None, "http://b.example/", prose(1, 50_000)),
            (None, "http://c.example/", "first"),
            (None, "http://d.example/", None),
        ],
    )


@pytest.mark.parametrize(
    "complaint", ["ends inside", "member of its own", "match its digest"]
)
def test_indexing_rejects_invalid_archive(spark, tmp_path, complaint):
    records = make_external_warc_records()
    # Simulate a truncated file, a file compressed as one gzip member, and a modified payload.
    invalid_archives = {
        "ends inside": gzip.compress(records[2])[:-5],
        "member of its own": gzip.compress(b"".join(records)),
        "match its digest": gzip.compress(records[2].replace(b"first", b"other")),
    }
    (tmp_path / "broken.warc.gz").write_bytes(invalid_archives[complaint])
    with pytest.raises(PythonException, match=complaint):
        warc.index_warc(spark, str(tmp_path), str(tmp_path / "offsets"))
