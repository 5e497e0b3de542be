"""Tests for reading and writing WARC files. All pages and file corruption are synthetic."""

import base64
import gzip
import hashlib
import io
import random
import tracemalloc
from itertools import accumulate

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    random_text,
    sha256,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillsight.llm import warc_records
from tillsight.llm.warc import read_archives, write_archives
from tillsight.llm.warc_records import gzip_record, read_records
from tillsight.sources.literals import create_literal_df

VALID_RECORD = gzip_record({"WARC-Type": "resource"}, b"intact")


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "page_id long, url string, html string")
    )


def read_statuses(*members):
    return [record.status for record in read_records(io.BytesIO(b"".join(members)))]


def replace_in_gzip_member(member, old, new):
    return gzip.compress(gzip.decompress(member).replace(old, new))


@pytest.mark.parametrize("piece_bytes", [1, 3, 2**16])
@pytest.mark.parametrize("read_bytes", [1, 7, len(VALID_RECORD), 2**14])
def test_records_are_framed_by_length_regardless_of_buffer_size(
    monkeypatch, read_bytes, piece_bytes
):
    monkeypatch.setattr(warc_records, "READ_BYTES", read_bytes)
    monkeypatch.setattr(warc_records, "PIECE_BYTES", piece_bytes)
    blocks = [
        b"intact",
        b"",
        b"\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
        VALID_RECORD,
        random.Random(0).randbytes(9000),
    ]
    members = [gzip_record({"WARC-Type": "resource"}, block) for block in blocks]
    records = list(read_records(io.BytesIO(b"".join(members))))
    assert [(record.status, record.payload) for record in records] == [
        ("ok", block) for block in blocks
    ]
    assert [record.offset for record in records] == [
        0,
        *accumulate(map(len, members[:-1])),
    ]


@pytest.mark.parametrize(
    ("member", "status"),
    [
        (
            replace_in_gzip_member(VALID_RECORD, b"intact", b"intacT"),
            "bad_block_digest",
        ),
        (
            replace_in_gzip_member(VALID_RECORD, b"Length: 6", b"Length: 5"),
            "bad_length",
        ),
        (
            replace_in_gzip_member(VALID_RECORD, b"Length: 6", b"Length: 600000000000"),
            "bad_length",
        ),
        (
            replace_in_gzip_member(VALID_RECORD, b"Length: 6", b"Length: six"),
            "bad_header",
        ),
        (
            gzip_record({"Remark": "x" * warc_records.MAX_HEADER_BYTES}, b"intact"),
            "bad_header",
        ),
        (
            gzip_record(
                {"Content-Type": "application/http"},
                b"x" * (warc_records.MAX_HEADER_BYTES + 1),
            ),
            "bad_header",
        ),
        (gzip.compress(b"no record"), "bad_header"),
        (
            gzip_record({"WARC-Payload-Digest": "sha256:00"}, b"intact"),
            "bad_payload_digest",
        ),
        (VALID_RECORD[:-8] + bytes(8), "corrupt_gzip"),
        (b"stray bytes", "corrupt_gzip"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_and_continues_reading(member, status):
    assert read_statuses(VALID_RECORD, member, VALID_RECORD) == ["ok", status, "ok"]


def test_handles_truncated_and_empty_files():
    assert read_statuses(VALID_RECORD, VALID_RECORD[:40]) == ["ok", "truncated"]
    assert read_statuses() == []


def test_detects_truncation_at_every_offset():
    assert {
        tuple(read_statuses(VALID_RECORD, VALID_RECORD[:offset]))
        for offset in range(1, len(VALID_RECORD))
    } == {("ok", "truncated")}


@pytest.mark.parametrize("understated", [False, True])
def test_verifies_large_member_with_bounded_memory(understated):
    block = bytes(2**25)
    member = gzip_record({"WARC-Type": "resource"}, block)
    if understated:
        member = replace_in_gzip_member(
            member, b"Length: %d" % len(block), b"Length: 9"
        )
    archive = io.BytesIO(member + VALID_RECORD)
    tracemalloc.start()
    try:
        large_record, next_record = read_records(archive, keep_payloads=understated)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    expected = (
        ("bad_length", None, None)
        if understated
        else ("ok", len(block), hashlib.sha256(block).hexdigest())
    )
    assert (
        large_record.status,
        large_record.payload_bytes,
        large_record.payload_digest,
    ) == expected
    assert (next_record.status, next_record.offset) == ("ok", len(member))
    assert peak_bytes < 2**20


def test_verifies_base32_digests_from_other_writers():
    headers = {
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(hashlib.sha1(b"body").digest()).decode(),
    }
    members = [
        gzip_record(headers, b"HTTP/1.1 200 OK\r\n\r\n" + body)
        for body in (b"body", b"bodY")
    ]
    assert read_statuses(*members) == ["ok", "bad_payload_digest"]


def test_edge_case_pages_round_trip_through_valid_gzip_files(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "a\r\n\r\nb", random_text(0, 300_000)]
    archive_dir = tmp_path / "my archives"
    rows = [(page_id, "x\r\nWARC-Type: é", text) for page_id, text in enumerate(texts)]
    write_archives(make_pages_df(spark, rows), archive_dir, archive_bytes=1)
    records_df = read_archives(spark, str(archive_dir))
    assert collect_sorted_rows(
        records_df.select("page_id", "payload", "payload_digest")
    ) == [
        (page_id, (text or "").encode(), sha256(text or ""))
        for page_id, text in enumerate(texts)
    ]
    metadata_df = records_df.select("status", "record_type", "url").distinct()
    assert collect_sorted_rows(metadata_df) == [
        ("ok", "response", "x%0D%0AWARC-Type:%20%C3%A9")
    ]
    version_lines = [
        gzip.decompress(path.read_bytes())[:10] for path in archive_dir.glob("*")
    ]
    assert version_lines == [b"WARC/1.1\r\n"] * len(texts)


@pytest.mark.parametrize("session", ["spark", "spark_without_broadcasts"])
def test_duplicates_of_at_least_100_bytes_become_revisits_of_min_page_id(
    request, session, tmp_path
):
    spark = request.getfixturevalue(session)
    large_html = "é" * 50
    small_html = "a" * 99
    rows = [
        (9, None, large_html),
        (4, "u", large_html),
        (4, "u", large_html),
        (None, "u", large_html),
        (1, "u", small_html),
        (2, "u", small_html),
    ]
    write_archives(make_pages_df(spark, rows), tmp_path / "out")
    records_df = read_archives(spark, str(tmp_path / "out"))
    assert collect_sorted_rows(
        records_df.select(
            "page_id", "record_type", "refers_to", "payload_bytes", "payload_digest"
        )
    ) == [
        (None, "revisit", 4, 100, sha256(large_html)),
        (1, "response", None, 99, sha256(small_html)),
        (2, "response", None, 99, sha256(small_html)),
        *[(4, "response", None, 100, sha256(large_html))] * 2,
        (9, "revisit", 4, 100, sha256(large_html)),
    ]
    by_id = {row.page_id: row for row in records_df.collect()}
    assert (
        by_id[9].payload is None
        and by_id[9].headers["warc-refers-to"] == by_id[4].headers["warc-record-id"]
    )
    with pytest.raises(FileExistsError):
        write_archives(make_pages_df(spark, rows), tmp_path / "out")
