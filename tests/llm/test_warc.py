"""Tests for WARC round trips and for parsing synthetic archives, including deliberately corrupted ones."""

import base64
import gzip
import hashlib
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from accessgov.llm import jobs
from accessgov.llm.statements import ARCHIVED_PAGES
from accessgov.llm.warc import read_archives, resolve_revisits, write_archives
from accessgov.llm.warc_format import encode_chunked, extract_http_payload
from tests.helpers import bag, make_df
from tests.llm.corpus import (
    SCHEMAS,
    run_corpus_sql,
    with_conflicting_columns,
    write_corpus,
)

CHUNKED_RESPONSE_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
RECORD_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\n0\r\n\r\nWARC/1."


def make_warc_record(block, **headers):
    header_lines = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in headers.items()
    )
    record_header = f"WARC/1.0\r\n{header_lines}Content-Type:\r\n application/http\r\nContent-Length: {len(block)}\r\n\r\n"
    return record_header.encode() + block + b"\r\n\r\n"


def segments(record_id, block, segment_size, declared_length=None):
    parts = [
        block[start : start + segment_size]
        for start in range(0, len(block), segment_size)
    ]
    total_length_header = {"Segment_Total_Length": declared_length or len(block)}
    return [
        make_warc_record(
            parts[0], Type="response", Record_ID=record_id, Segment_Number=1
        )
    ] + [
        make_warc_record(
            part,
            Type="continuation",
            Segment_Origin_ID=record_id,
            Segment_Number=n,
            **(total_length_header if n == len(parts) else {}),
        )
        for n, part in enumerate(parts[1:], 2)
    ]


def test_archived_pages_matches_reference_sql(spark, sample_dir):
    assert bag(jobs.archived_pages(spark, sample_dir)) == bag(
        run_corpus_sql(sample_dir, ARCHIVED_PAGES)
    )


def test_resolves_revisits_of_skewed_payload_on_large_table_code_paths(
    spark, as_if_large, tmp_path
):
    pages = [
        (n, f"http://a/{n}", ["é" * 20_000, None, "", f"own {n}"][n % 4])
        for n in range(60, 0, -1)
    ]
    data_dir = write_corpus(tmp_path, pages=pages + pages[-8:])
    assert bag(jobs.archived_pages(spark, data_dir)) == bag(
        run_corpus_sql(data_dir, ARCHIVED_PAGES)
    )


def test_round_trip_preserves_edge_case_pages(spark, tmp_path):
    pages = [
        (1, "http://a/WARC/1.1\r\nb c", RECORD_LIKE_PAYLOAD * 9),
        (2, None, "試\x00\U0001f600" * 150_000),
        (3, "http://c", None),
        (4, "http://d", ""),
        (None, "http://e", RECORD_LIKE_PAYLOAD * 9),
    ]
    pages_df = with_conflicting_columns(make_df(spark, SCHEMAS["pages"], pages))
    archive_dir = tmp_path / "archives"
    write_archives(
        pages_df,
        str(archive_dir),
        revisit_from_bytes=1,
        segment_bytes=333,
        chunk_bytes=100,
    )
    records = resolve_revisits(read_archives(spark, str(archive_dir))).collect()
    assert bag(
        (row.url, row.record_type, row.payload, row.problem) for row in records
    ) == bag(
        (url, record_type, (page[2] or "").encode(), None)
        for page, url, record_type in zip(
            pages,
            [
                "http://a/WARC/1.1%0D%0Ab%20c",
                "about:blank",
                "http://c",
                "http://d",
                "http://e",
            ],
            ["response"] * 4 + ["revisit"],
        )
    )
    for row in records:
        assert (
            row.headers["warc-payload-digest"]
            == "sha1:" + base64.b32encode(hashlib.sha1(row.payload).digest()).decode()
        )
    assert max(row.segments for row in records) > 3_000
    archive_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in archive_dir.glob("*.gz")
    )
    assert archive_bytes.startswith(
        b"WARC/1.1\r\nWARC-Type: "
    ) and archive_bytes.endswith(b"\r\n\r\n")


def test_reassembles_segments_across_archives_and_reports_corrupt_records(
    spark, tmp_path
):
    payload = Random(0).randbytes(900)
    block = CHUNKED_RESPONSE_HEADERS + encode_chunked(payload, 64)
    valid_segments = segments("good", block, 80)
    records = [
        *valid_segments,
        valid_segments[3],
        *segments("short", block, 80, 7),
        *segments("headless", block, 80)[1:],
    ]
    records += [*segments("endless", block, 80)[:-1], *segments("gap", block, 80)[::2]]
    records += [*segments("twice", block, 80), segments("twice", block[::-1], 80)[1]]
    records += [
        make_warc_record(block[:-9], Type="response", Record_ID="cut"),
        b"WARC/1.x junk",
    ]
    Random(1).shuffle(records)
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records[::2])))
    (tmp_path / "b.warc").write_bytes(
        b"".join(records[1::2]) + make_warc_record(block, Record_ID="last")[:-50]
    )

    result_df = read_archives(spark, str(tmp_path)).select(
        "record_id", "payload", "problem"
    )
    assert bag(result_df) == bag(
        [
            ("good", payload, None),
            ("short", None, "wrong total length"),
            (None, None, "missing segment"),
            ("endless", None, "missing segment"),
            ("gap", None, "missing segment"),
            ("twice", None, "conflicting segments"),
            ("cut", None, "broken HTTP framing"),
            (None, None, "not a record"),
            ("last", None, "wrong content length"),
        ]
    )


@given(st.binary(max_size=200), st.integers(1, 50))
def test_chunked_encoding_round_trips(payload, chunk_size):
    assert (
        extract_http_payload(
            CHUNKED_RESPONSE_HEADERS + encode_chunked(payload, chunk_size)
        )
        == payload
    )


@pytest.mark.parametrize(
    ("message", "payload"),
    [
        (
            CHUNKED_RESPONSE_HEADERS
            + b"a;name=value\r\n0123456789\r\n1 \r\nx\r\n000\r\nTrailer: y\r\n\r\n",
            b"0123456789x",
        ),
        (b"HTTP/1.1 200 OK\r\n\r\n1\r\nx\r\n0\r\n\r\n", b"1\r\nx\r\n0\r\n\r\n"),
        (CHUNKED_RESPONSE_HEADERS + b"1\r\nxy\r\n0\r\n\r\n", None),
        (CHUNKED_RESPONSE_HEADERS + b"-1\r\nx\r\n", None),
        (b"HTTP/1.1 200 OK", None),
    ],
)
def test_http_framing_edge_cases(message, payload):
    assert extract_http_payload(message) == payload


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert jobs.archived_pages(spark, write_corpus(tmp_path)).collect() == []
