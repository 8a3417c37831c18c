import base64
import gzip
import hashlib
import random

import pyarrow as pa
import pytest

from spinney.llm.queries import warc_round_trip
from spinney.llm.warc_reader import CorruptArchiveError, read_byte_range, read_warc
from spinney.llm.warc_writer import write_warc
from spinney.operators import joins
from tests.helpers import records
from tests.llm.corpora import sorted_tuples, text, with_clashing_columns

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)


def pages(spark, rows):
    return with_clashing_columns(
        spark,
        pa.Table.from_pylist(
            [dict(zip(PAGES_SCHEMA.names, row)) for row in rows], PAGES_SCHEMA
        ),
    )


def payload_length_and_digest(html):
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def member(block, level=6):
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: {len(block)}\r\n\r\n"
    return gzip.compress(header.encode() + block + b"\r\n\r\n", level)


def read_in_ranges(path, range_bytes):
    starts = range(0, path.stat().st_size, range_bytes)
    return [
        record["payload"]
        for start in starts
        for record in read_byte_range(str(path), start, start + range_bytes)
    ]


@pytest.mark.parametrize("step", [1, 2, 7, 100, 10**6])
def test_reads_each_record_once_and_ignores_nested_archives(tmp_path, step):
    blocks = [
        b"",
        b"\x1f\x8b\x08" * 9,
        member(b"inner") * 3,
        gzip.compress(b"WARC/1.0 but no record"),
        b"last",
    ]
    (path := tmp_path / "a.warc.gz").write_bytes(
        b"".join(member(block, level=0) for block in blocks)
    )
    assert read_in_ranges(path, step) == blocks


def test_reads_records_spanning_multiple_byte_ranges(tmp_path):
    blocks = [
        random.Random(size).randbytes(size)
        for size in (10, 3_000_000, 70_000, 5, 8_192)
    ]
    (path := tmp_path / "a.warc.gz").write_bytes(b"".join(map(member, blocks)))
    assert read_in_ranges(path, 50_000) == blocks


@pytest.mark.parametrize("step", [10, 90, 10**6])
@pytest.mark.parametrize("damaged", range(4))
def test_corrupt_archive_raises_error(tmp_path, step, damaged):
    # Deliberately truncate one gzip member.
    members = [
        member(b"block")[: -3 if index == damaged else None] for index in range(4)
    ]
    (path := tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    with pytest.raises(CorruptArchiveError):
        read_in_ranges(path, step)


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_edge_case_pages_round_trip_with_duplicates_as_revisits(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    edge_case_html = "é😀\r\n\r\nWARC/1.1\r\n\x00"
    long_html = text(400_000, 1)
    responses = [
        (-1, None, None),
        (2, "u", edge_case_html),
        (2, "u", edge_case_html),
        (None, "u", edge_case_html),
        (3, "", long_html),
    ]
    revisits = [
        (0, "u", "", -1),
        (9, "u", long_html, 3),
        *((n, "u", edge_case_html, 2) for n in range(10, 300)),
    ]
    output_dir = tmp_path / "with space"
    write_warc(pages(spark, responses + revisits), output_dir, file_bytes=20_000)
    (output_dir / "part-of-a-lost-task.warc.gz").write_bytes(member(b"stray"))

    columns = (
        "page_id",
        "url",
        "record_type",
        "refers_to",
        "string(payload)",
        "payload_bytes",
        "payload_digest",
    )
    expected = [
        (*page, "response", None, html or "", *payload_length_and_digest(html))
        for *page, html in responses
    ]
    expected += [
        (*page, "revisit", original_id, None, *payload_length_and_digest(html))
        for *page, html, original_id in revisits
    ]
    warc_df = read_warc(spark, output_dir, split_bytes=300_000)
    assert sorted_tuples(warc_df.selectExpr(*columns).collect()) == sorted_tuples(
        expected
    )
    headers = [row.headers for row in warc_df.select("headers").collect()]
    referenced_ids = {
        fields["warc-refers-to"]
        for fields in headers
        if fields["warc-type"] == "revisit"
    }
    assert referenced_ids <= {
        fields["warc-record-id"]
        for fields in headers
        if fields["warc-type"] == "response"
    }


def test_skips_dedup_for_small_payloads_and_prevents_header_injection(spark, tmp_path):
    rows = [
        (1, "a b\r\nWARC-Type: x", "abc"),
        (2, "u", "abc"),
        (3, "u", "abcd"),
        (4, "u", "abcd"),
    ]
    write_warc(pages(spark, rows), tmp_path, min_revisit_bytes=4)
    actual = sorted(
        read_warc(spark, tmp_path).select("page_id", "url", "refers_to").collect()
    )
    assert actual == [
        (1, "a%20b%0D%0AWARC-Type:%20x", None),
        (2, "u", None),
        (3, "u", None),
        (4, "u", 3),
    ]
    with pytest.raises(FileExistsError):
        write_warc(pages(spark, rows), tmp_path)


def test_reads_third_party_archives_without_manifest(spark, tmp_path):
    (tmp_path / "a b.warc.gz").write_bytes(member(b"one") + member(b"two"))
    (tmp_path / "empty.warc.gz").touch()
    assert sorted(
        row.payload for row in read_warc(spark, tmp_path, split_bytes=60).collect()
    ) == [b"one", b"two"]


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_warc(pages(spark, []), tmp_path)
    assert read_warc(spark, tmp_path).collect() == []


def test_round_trip_query_preserves_all_pages(spark, small_dir):
    expected = (
        (page["page_id"], *payload_length_and_digest(page["html"]), "response", None)
        for page in records(small_dir, "pages")
    )
    assert sorted_tuples(warc_round_trip(spark, small_dir).collect()) == sorted_tuples(
        expected
    )
