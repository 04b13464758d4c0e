"""Tests for derived WARC records and archive round trips. All pages and records, valid or corrupt, are synthetic."""

import base64
import gzip
import hashlib
import json
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farelake.llm import warc_format
from farelake.llm.html_text import parse_page
from farelake.llm.warc import derive_records, read_archives, write_archives
from farelake.llm.warc_format import (
    Message,
    decode_text,
    decode_http_body,
    parse_record,
)
from tests.support.rows import collect_multiset, collect_records, table

PAGE = """<!DOCTYPE html><html><head><meta name=author content='A &amp; B'><title>Caf&eacute; list</title>
<style>p{margin:0}</style><script src="/t.js">var t="</p>";</script></head><body><!-- <p>hidden -->
<ul><li><a title="a>b" href="/one?x=1&amp;y=2">First <b>link</b></a><li>1 < 2</ul><p>Two
   words<br>gone</P></body>"""
PAGE_TEXT = "Café list\nFirst link\n1 < 2\nTwo words\ngone"


def sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_response_record(
    record_no: int,
    body: bytes,
    headers: str = "Content-Type: text/html",
    warc_type: str = "response",
) -> bytes:
    block = (
        f"HTTP/1.1 200 OK\r\n{headers}\r\nSet-Cookie: a\r\nSet-Cookie: b\r\n\r\n".encode()
        + body
    )
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {warc_type}\r\nWARC-Record-ID: <urn:test:{record_no}>\r\n"
        "WARC-Date: 2024-06-01T00:00:00Z\r\n"
        f"WARC-Target-URI: http://example.org/{record_no}\r\nWARC-Block-Digest: {sha1(block)}\r\n"
        f"WARC-Payload-Digest: {sha1(body)}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def collect_derived_records(spark, *sources: bytes | None) -> list[dict]:
    source_df = table(
        spark, "number long, record binary", list(enumerate(sources))
    ).withColumn("warc_type", F.lit("clash"))
    return collect_records(
        derive_records(source_df, carry=["number"]).orderBy("number", "warc_type")
    )


def test_parse_page_extracts_text_title_metadata_and_links():
    assert parse_page(PAGE) == (
        PAGE_TEXT,
        "Café list",
        [{"name": "author", "content": "A & B"}],
        [
            {"path": "SCRIPT@/src", "url": "/t.js"},
            {"path": "A@/href", "url": "/one?x=1&y=2", "text": "First link"},
        ],
    )


@pytest.mark.parametrize(
    "opening", ["<a ", '<a b="', "<!--", "<script>", "<a b='c' ", "</"]
)
def test_parses_unclosed_markup_in_linear_time(opening):
    assert parse_page("text" + opening * 100_000).text == "text"


def test_derived_records_are_linked_and_preserve_source_headers_and_digests(spark):
    source = make_response_record(7, PAGE.encode())
    rows = collect_derived_records(spark, source)
    conversion, metadata = (parse_record(row["record"]) for row in rows)
    assert conversion.body.decode() == PAGE_TEXT
    assert (
        metadata.by_name()["warc-concurrent-to"]
        == conversion.by_name()["warc-record-id"]
        != rows[1]["record_id"]
    )
    for row, record in zip(rows, (conversion, metadata)):
        fields = record.by_name()
        assert (fields["warc-type"], fields["warc-record-id"]) == (
            row["warc_type"],
            row["record_id"],
        )
        assert fields["warc-refers-to"] == row["refers_to"] == "<urn:test:7>"
        assert (fields["warc-target-uri"], fields["warc-date"]) == (
            "http://example.org/7",
            "2024-06-01T00:00:00Z",
        )
        assert fields["warc-block-digest"] == row["block_digest"] == sha1(record.body)
        assert (row["source_payload_digest"], row["source_is_intact"]) == (
            sha1(PAGE.encode()),
            True,
        )

    envelope = json.loads(metadata.body)["Envelope"]
    http = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert envelope["WARC-Header-Metadata"] == dict(parse_record(source).fields)
    assert (http["Response-Message"]["Status"], http["Headers"]["Set-Cookie"]) == (
        "200",
        ["a", "b"],
    )
    assert (http["Entity-Digest"], http["HTML-Metadata"]["Head"]["Title"]) == (
        sha1(PAGE.encode()),
        "Café list",
    )


def test_decodes_transfer_encoding_compression_and_charsets(spark):
    compressed = gzip.compress("<p>Grüße".encode())
    chunked = b"5\r\n%b\r\n%x;note\r\n%b\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    rows = collect_derived_records(
        spark,
        make_response_record(
            0,
            chunked,
            "Content-Type: text/html\r\nContent-Encoding: gzip\r\nTransfer-Encoding: chunked",
        ),
        make_response_record(
            1,
            "Grüße".encode("latin-1"),
            "content-type: text/plain;\r\n charset=ISO-8859-1",
        ),
        make_response_record(
            2,
            "<meta charset=cp850>Grüße".encode("cp850"),
            "Content-Type: text/html; charset=unheard-of",
        ),
        make_response_record(3, "<p>Grüße".encode("utf-16"), "Server: untyped"),
    )
    assert [
        parse_record(row["record"]).body.decode()
        for row in rows
        if row["warc_type"] == "conversion"
    ] == ["Grüße"] * 4


COMPRESSED_PAGES = [
    ("br", pa.compress(PAGE.encode(), "brotli", asbytes=True)),
    ("zstd", pa.compress(PAGE.encode(), "zstd", asbytes=True)),
    ("deflate", zlib.compress(PAGE.encode())),
    ("deflate", zlib.compress(PAGE.encode())[2:-4]),
    ("gzip", gzip.compress(PAGE.encode())),
    (
        "GZIP, identity, br",
        pa.compress(gzip.compress(PAGE.encode()), "brotli", asbytes=True),
    ),
]


@pytest.mark.parametrize(
    "coding, body", COMPRESSED_PAGES, ids=[coding for coding, _ in COMPRESSED_PAGES]
)
def test_decompresses_body_and_rejects_truncated_or_oversized_payloads(
    coding, body, monkeypatch
):
    response = Message("HTTP/1.1 200 OK", [("Content-Encoding", coding)], body)
    assert decode_http_body(response) == PAGE.encode()
    with pytest.raises(ValueError, match="unpack"):
        decode_http_body(response._replace(body=body[:-20]))
    monkeypatch.setattr(warc_format, "MAX_UNPACKED_BYTES", 100)
    with pytest.raises(ValueError, match="unpack"):
        decode_http_body(response)


def test_decompresses_multi_member_gzip_body():
    body = gzip.compress(b"first ") + gzip.compress(b"second")
    assert (
        decode_http_body(
            Message("HTTP/1.1 200 OK", [("Content-Encoding", "gzip")], body)
        )
        == b"first second"
    )


def test_latin_1_charset_is_decoded_as_windows_1252():
    assert (
        decode_text("“5 €”".encode("cp1252"), "text/html; charset=ISO-8859-1")
        == "“5 €”"
    )


def test_warc_truncated_header_propagates_to_conversion_record(spark):
    source = make_response_record(1, b"<p>the first half").replace(
        b"WARC-Date", b"WARC-Truncated: length\r\nWARC-Date"
    )
    truncation_reasons = [
        parse_record(row["record"]).by_name().get("warc-truncated")
        for row in collect_derived_records(spark, source)
    ]
    assert truncation_reasons == ["length", None]


def test_handles_malformed_and_edge_case_records(spark):
    sources = [
        None,
        make_response_record(1, b"<p>cut off")[:-9],
        make_response_record(2, b"", warc_type="request"),
        make_response_record(3, b"\x89PNG", "Content-Type: image/png"),
        make_response_record(
            4, b"not gzip", "Content-Type: text/html\r\nContent-Encoding: gzip"
        ),
        make_response_record(5, b"before").replace(b"before", b"after!"),
        make_response_record(6, b""),
        make_response_record(6, b""),
        make_response_record(8, b"<p>word " * 300_000),
    ]
    rows = collect_derived_records(spark, *sources)
    assert collect_multiset(rows, "number") == {
        0: 1,
        1: 1,
        3: 1,
        4: 1,
        5: 2,
        6: 2,
        7: 2,
        8: 2,
    }
    assert {row["number"] for row in rows if row["problem"]} == {0, 1, 4}
    assert {row["number"] for row in rows if row["source_is_intact"] is False} == {5}
    conversions = {
        row["number"]: row["record"] for row in rows if row["warc_type"] == "conversion"
    }
    assert conversions[6] == conversions[7] and parse_record(conversions[6]).body == b""
    assert parse_record(conversions[8]).body.count(b"word") == 300_000
    assert collect_derived_records(spark) == []


def test_archives_round_trip_and_corrupt_file_does_not_affect_others(spark, tmp_path):
    sources = [
        make_response_record(
            record_no, f"<p>page é {record_no}\r\n\r\nWARC/1.0".encode()
        )
        for record_no in range(5)
    ]
    (crawl_dir := tmp_path / "the crawl").mkdir()
    (crawl_dir / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, sources[:3])))
    (crawl_dir / "b 1%.warc").write_bytes(b"".join(sources[3:]) + sources[0][:-20])
    source_df = read_archives(spark, str(crawl_dir))
    assert collect_multiset(source_df, "record", "problem") == Counter(
        [*((source, None) for source in sources), (None, "the record is cut off")]
    )

    derived_df = derive_records(source_df)
    write_archives(derived_df, str(tmp_path / "derived"))
    assert collect_multiset(
        read_archives(spark, str(tmp_path / "derived")), "record"
    ) == collect_multiset(derived_df.dropna(subset="record"), "record")
    assert len(list((tmp_path / "derived").glob("warc_type=*"))) == 2
