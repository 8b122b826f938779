"""Tests for writing, reading and assembling WARC archives. All pages and records are synthetic."""

import gzip
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest

from tests.llm.support import sort_rows, collect_sorted, table
from tillhouse.llm.warc import (
    assemble_captures,
    list_archives,
    read_archives,
    write_archives,
)
from tillhouse.llm.warc_records import read_records


def make_warc_record(
    record_id: str, record_type: str, *concurrent_to: str, block: bytes = b""
) -> bytes:
    link_headers = "".join(
        f"WARC-Concurrent-To: <{linked_id}>\r\n" for linked_id in concurrent_to
    )
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\n{link_headers}"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_pages_round_trip_with_duplicates_stored_as_revisits(spark, tmp_path):
    at_limit_html = "é" * 50
    below_limit_html = "x" * 99
    large_html = "WARC/1.1\r\n\r\n" * 400_000
    pages = [
        (7, "http://a.example/x?y=1", at_limit_html),
        (3, "http://a.example/ä b\r\nWARC-Type: forged", at_limit_html),
        (None, "http://[broken", at_limit_html),
        (4, None, below_limit_html),
        (5, "", below_limit_html),
        (6, "http://b.example", None),
        (8, "http://b.example/huge", large_html),
        (8, "http://b.example/huge", large_html),
    ]
    pages_df = table(spark, pages, "page_id long, url string, html string")
    files_df = write_archives(pages_df, str(tmp_path / "new crawl"), file_bytes=2000)
    captures = assemble_captures(read_archives(files_df)).collect()

    captures_by_page = {
        capture.related[0].fields.get("page-id"): capture for capture in captures
    }
    assert len(captures) == len(captures_by_page) == 7
    for page_id, _, html in pages:
        capture, payload = (
            captures_by_page[page_id and str(page_id)],
            (html or "").encode(),
        )
        is_duplicate = page_id in (7, None)
        payload_record = capture.original if is_duplicate else capture.response
        assert capture.response.record_type == (
            "revisit" if is_duplicate else "response"
        )
        assert capture.response.payload == (b"" if is_duplicate else payload)
        assert payload_record.payload_bytes == len(payload)
        assert payload_record.payload_digest == sha256(payload).hexdigest()
    assert captures_by_page["7"].original.capture_id == captures_by_page["3"].capture_id
    assert captures_by_page["7"].request.start_line == "GET /x?y=1 HTTP/1.1"

    archives = [
        gzip.decompress(path.read_bytes()) for path in tmp_path.rglob("*.warc.gz")
    ]
    assert len(archives) == files_df.count() > 2
    assert all(
        data.startswith(b"WARC/1.1\r\nWARC-Type: request\r\n") for data in archives
    )
    assert (
        read_archives(list_archives(spark, str(tmp_path / "new crawl"))).count() == 24
    )


def test_links_are_resolved_in_both_directions_and_across_files(spark, tmp_path: Path):
    first_file_records = [
        make_warc_record("info", "warcinfo"),
        make_warc_record("q1", "request", "r1"),
        make_warc_record("q2", "request"),
        make_warc_record("m3", "metadata", "q3"),
        make_warc_record("lost", "request", "nowhere"),
        make_warc_record("both", "metadata", "r2", "r1"),
    ]
    second_file_records = [
        make_warc_record("r1", "response"),
        make_warc_record("r1", "response"),
        make_warc_record("r2", "response", "q2"),
        make_warc_record("q3", "request", "r3"),
        make_warc_record("r3", "resource"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(first_file_records))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(second_file_records)))
    captures_df = assemble_captures(read_archives(list_archives(spark, str(tmp_path))))
    assert collect_sorted(
        captures_df,
        "capture_id",
        "response.record_type",
        "request.record_id",
        "related.record_id",
    ) == sort_rows(
        [
            ("<r1>", "response", "<q1>", ["<both>"]),
            ("<r2>", "response", "<q2>", []),
            ("<r3>", "resource", "<q3>", ["<m3>"]),
            ("<lost>", None, "<lost>", []),
        ]
    )


def test_capture_with_many_related_records_is_split_into_parts(spark, tmp_path):
    metadata_records = [
        make_warc_record(f"m{i}", "metadata", "hot") for i in range(200)
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join([make_warc_record("hot", "response"), *metadata_records])
    )
    records_df = read_archives(list_archives(spark, str(tmp_path)))
    parts = assemble_captures(records_df, max_related=20).collect()
    assert {part.capture_id for part in parts} == {"<hot>"}
    assert [part.part for part in parts if part.response] == [0]
    assert sum(len(part.related) for part in parts) == 200
    assert max(len(part.related) for part in parts) < 40


# These inputs are deliberately corrupted.
@pytest.mark.parametrize(
    "data",
    [
        make_warc_record("a", "resource")
        + make_warc_record("b", "resource", block=b"x" * 50)[:-20],
        make_warc_record("a", "resource") + b"no version\r\n",
        gzip.compress(make_warc_record("a", "resource"))
        + gzip.compress(make_warc_record("b", "resource"))[:30],
        gzip.compress(make_warc_record("a", "resource")) + b"no gzip member",
    ],
    ids=["cut record", "junk", "cut member", "junk after gzip"],
)
def test_corruption_is_reported_after_valid_records(data):
    records = read_records(pa.BufferReader(data), "file", payloads=False)
    assert [record.record_type for record in records] == ["resource", "unreadable"]
