"""Tests for WARC parsing, URL canonicalization, and revisit resolution. All records are synthetic."""

import gzip
import io
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.revisits import resolve_revisits
from tablesync.llm.urls import canonical_url
from tablesync.llm.warc import parse_records, read_warc, split_records


def make_warc_record(
    record_id: str,
    warc_type: str,
    url: str | None,
    offset_seconds: int | None,
    content: bytes,
    *extra_headers: str,
) -> bytes:
    date = (
        "never"
        if offset_seconds is None
        else f"2024-03-01T12:{offset_seconds // 60:02}:{offset_seconds % 60:02}Z"
    )
    header_lines = [
        "WARC/1.1",
        f"WARC-Type: {warc_type}",
        f"WARC-Record-ID: {record_id}",
        f"warc-date: {date}",
        *extra_headers,
    ]
    header_lines += [f"WARC-Target-URI: {url}"] * (url is not None) + [
        f"Content-Length: {len(content)}",
        "",
        "",
    ]
    return "\r\n".join(header_lines).encode() + content


def make_http_response(status: int, *headers: str, body: bytes = b"") -> bytes:
    return "\r\n".join([f"HTTP/1.1 {status} Words", *headers, "", ""]).encode() + body


def make_response_record(
    record_id: str, url: str | None, offset_seconds: int | None, *headers: str
) -> bytes:
    return make_warc_record(
        record_id,
        "response",
        url,
        offset_seconds,
        make_http_response(200, *headers, body=record_id.encode()),
    )


def make_revisit_record(
    record_id: str, url: str | None, offset_seconds: int | None, *headers: str
) -> bytes:
    return make_warc_record(
        record_id, "revisit", url, offset_seconds, make_http_response(304, *headers)
    )


def parse_raw_records(spark: SparkSession, records: list[bytes | None]) -> DataFrame:
    return parse_records(
        spark.createDataFrame(
            [(record, "other") for record in records], "record binary, head string"
        )
    )


def test_read_warc_returns_one_row_per_record(spark, tmp_path):
    bodies = [b"\xff\x00\r\n\r\nWARC/1.1\r\n", b"", "é".encode() * 500_000]
    records = [
        make_warc_record(
            f"r{i}",
            "response",
            "<http://a.example/>",
            i,
            make_http_response(200, body=bodies[i]),
        )
        for i in range(3)
    ]
    (tmp_path / "whole.warc.gz").write_bytes(
        b"".join(gzip.compress(record + b"\r\n\r\n") for record in records)
    )
    (tmp_path / "cut off.warc").write_bytes(
        b"stray line\r\n" + b"\r\n\r\n".join(records)[:-10]
    )
    rows = parse_records(read_warc(spark, str(tmp_path))).collect()
    assert {(row.url, row.status, row.warc_type) for row in rows} == {
        ("http://a.example/", 200, "response")
    }
    expected = [(body, False) for body in [*bodies, *bodies[:2]]] + [
        (bodies[2][:-10], True)
    ]
    assert sorted((row.payload, row.truncated) for row in rows) == sorted(expected)


def test_gzip_truncated_at_any_offset_returns_preceding_records():
    records = [make_response_record(f"r{i}", "http://a.example/", i) for i in range(3)]
    members = [gzip.compress(record + b"\r\n\r\n") for record in records]
    for n_complete, member in enumerate(members):
        for offset in range(len(member) + 1):
            actual = list(
                split_records(
                    io.BytesIO(b"".join(members[:n_complete]) + member[:offset])
                )
            )
            assert actual[:n_complete] == records[:n_complete]
            assert records[n_complete].startswith(b"".join(actual[n_complete:]))
    assert actual == records


def test_reads_large_records_from_single_and_multi_member_gzip(spark, tmp_path):
    bodies = [
        random.Random(seed).randbytes(200_000) + bytes(9 * 1024**2) for seed in range(3)
    ]
    records = [
        make_warc_record(f"r{i}", "resource", None, i, body)
        for i, body in enumerate(bodies)
    ]
    (tmp_path / "as one.warc.gz").write_bytes(gzip.compress(b"\r\n\r\n".join(records)))
    (tmp_path / "each.warc.gz").write_bytes(
        gzip.compress(b"").join(map(gzip.compress, records))
    )
    assert sorted(
        read_warc(spark, str(tmp_path)).toArrow()["record"].to_pylist()
    ) == sorted(records * 2)


def test_record_shorter_than_content_length_is_flagged_truncated(spark, tmp_path):
    response = make_http_response(200, body=random.Random(1).randbytes(5000))
    record = make_warc_record("r", "response", "http://a.example/", 1, response)
    (tmp_path / "overstated.warc").write_bytes(
        record.replace(b"Length: %d" % len(response), b"Length: %d" % 10**14)
    )
    (tmp_path / "cut off.warc.gz").write_bytes(gzip.compress(record)[:-1000])
    rows = parse_records(read_warc(spark, str(tmp_path))).collect()
    assert [(row.status, row.truncated) for row in rows] == [(200, True)] * 2


def test_corrupt_archive_error_includes_file_name(spark, tmp_path):
    member = gzip.compress(make_response_record("r", "http://a.example/", 1))
    (tmp_path / "broken.warc.gz").write_bytes(member + b"not gzip" + member)
    with pytest.raises(PythonException, match="broken.warc.gz is damaged"):
        read_warc(spark, str(tmp_path)).collect()


def test_canonical_url_normalizes_url_variants(spark):
    cases = {
        "HTTPS://user:x@WWW.Example.org:443/Path/?b=2&utm_source=x&a=1#top": "example.org/Path?a=1&b=2",
        " http://example.org. ": "example.org",
        "http://example.org:8080?utm_medium=y": "example.org:8080",
        "http://m.example.org/a@b#c?d": "m.example.org/a@b",
        "mailto:someone@example.org": None,
        "": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in cases], "url string")
    assert dict(urls_df.select("url", canonical_url(F.col("url"))).collect()) == cases


def test_revisits_check_cache_validators_and_merge_only_allowed_headers(spark):
    etag_url = "http://a.example/p"
    last_modified_url = "http://b.example/"
    original_headers = [
        'ETag: "1"',
        "Content-Length: 3",
        "Vary: a",
        "Vary: b",
        "Server: old",
        "X-Hop: old",
    ]
    revisit_headers = [
        'etag: W/"1"',
        "Content-Length: 0",
        "Vary: c,\r\n d",
        "Connection: close, X-Hop",
        "X-Hop: new",
        "Age: 1",
    ]
    records = [
        *[make_response_record("old", etag_url, 1, *original_headers)] * 2,
        make_warc_record("error", "response", etag_url, 2, make_http_response(500)),
        make_warc_record(
            "partial",
            "response",
            etag_url,
            2,
            make_http_response(200),
            "WARC-Truncated: length",
        ),
        make_warc_record("request", "request", etag_url, 2, b"GET /p HTTP/1.1\r\n\r\n"),
        make_warc_record(
            "same payload",
            "revisit",
            etag_url,
            3,
            make_http_response(200),
            "WARC-Profile: x/identical-payload-digest",
        ),
        *[
            make_revisit_record(
                "merged", "https://www.a.example/p/#x", 3, *revisit_headers
            )
        ]
        * 2,
        make_revisit_record("changed", etag_url, 4, 'ETag: "2"'),
        make_revisit_record("same time", etag_url, 1, 'ETag: "1"'),
        make_warc_record(
            "no message",
            "revisit",
            etag_url,
            5,
            b"",
            "WARC-Profile: x/server-not-modified",
        ),
        make_response_record("dated", last_modified_url, 1, "Last-Modified: Monday"),
        make_revisit_record(
            "same date", last_modified_url, 2, "Last-Modified: Monday", 'ETag: "new"'
        ),
        make_revisit_record(
            "other date", last_modified_url, 2, "Last-Modified: Tuesday"
        ),
        *[
            make_response_record("nowhere", None, 1),
            make_revisit_record("no url", None, 2),
            make_revisit_record("no time", etag_url, None),
        ],
        *[None, b"", b"\xff not a record"],
    ]
    rows = resolve_revisits(
        parse_raw_records(spark, records).withColumn("capture", F.lit("other"))
    ).collect()
    assert sorted(
        (row.record_id, row.outcome, row.original_id, row.payload) for row in rows
    ) == [
        ("changed", "validator_mismatch", "old", None),
        *[("merged", "validated", "old", b"old")] * 2,
        ("no message", "unvalidated", "old", b"old"),
        ("no time", "no_original", None, None),
        ("no url", "no_original", None, None),
        ("other date", "validator_mismatch", "dated", None),
        ("same date", "validated", "dated", b"dated"),
        ("same time", "no_original", None, None),
    ]
    assert [
        tuple(header)
        for header in next(row.headers for row in rows if row.record_id == "merged")
    ] == [
        *[("content-length", "3"), ("server", "old"), ("x-hop", "old")],
        *[("etag", 'W/"1"'), ("vary", "c, d"), ("age", "1")],
    ]


def test_revisits_with_skewed_urls_match_brute_force_search(spark, as_if_large):
    rng = random.Random(0)
    urls = ["http://hot.example/"] * 8 + ["http://b.example/", "http://c.example/"]
    captures = [(rng.randrange(99), f"r{i}", rng.choice(urls)) for i in range(440)]
    responses, revisits = captures[:40], captures[40:]
    records = [
        make_response_record(record_id, url, offset_seconds)
        for offset_seconds, record_id, url in responses
    ]
    records += [
        make_revisit_record(record_id, url, offset_seconds)
        for offset_seconds, record_id, url in revisits
    ]
    expected = {
        record_id: max(
            (
                response
                for response in responses
                if response[2] == url and response[0] < offset_seconds
            ),
            default=(0, None),
        )[1]
        for offset_seconds, record_id, url in revisits
    }
    rows = resolve_revisits(parse_raw_records(spark, records)).collect()
    assert len(rows) == len(revisits)
    assert {
        row.record_id: row.payload and row.payload.decode() for row in rows
    } == expected


def test_empty_input_returns_no_revisits(spark):
    assert resolve_revisits(parse_raw_records(spark, [])).collect() == []
