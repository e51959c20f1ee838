"""Tests for WARC archives and derived records. All pages and corrupt records are synthetic."""

import base64
import gzip
import hashlib
import json
import zlib
from datetime import UTC, datetime
from email.parser import BytesHeaderParser

import pytest
import zstandard

from shardwright import CommitConflict
from shardwright.llm import warc, warc_format
from shardwright.llm.markup import parse_page
from tests.comparison import explain_plan, rows
from tests.llm.corpus import generate_prose, with_conflicting_columns

CAPTURES_SCHEMA = (
    "page bigint, url string, fetched_at timestamp, http_head string, body binary"
)
FETCHED_AT = datetime(2024, 3, 10, 12, 0, 0, 500, tzinfo=UTC)
HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nSet-Cookie: a\r\nSet-Cookie: b"
)
PAGE_HTML = """<!DOCTYPE html><html><head><meta charset="utf-8"><TITLE>Fish &amp; chips</TITLE>
<style>p { margin: 0 }</style><script src=/t.js>var end = "</p>";</script></head>
<body><!-- <p>hidden</p> --><h1>Café   menu</h1><p title="a > b">One <b>bo</b>ld
line<br>1 < 2 &lt;i&gt;</p><a href="/next?a=1&amp;b=2">Next <i>page</i></a>"""
PAGE_TEXT = "Café menu\nOne bold line\n1 < 2 <i>\nNext page"


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def parse_warc_record(record):
    """Validate a WARC record and return its headers and block, using the standard library's header parser."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, _, fields = head.partition(b"\r\n")
    headers = BytesHeaderParser().parsebytes(fields)
    assert (
        version == b"WARC/1.1" and rest[int(headers["Content-Length"]) :] == b"\r\n\r\n"
    )
    assert headers["WARC-Block-Digest"] == sha1(rest[:-4])
    return headers, rest[:-4]


@pytest.fixture(scope="module")
def responses(table):
    def make_responses(*heads_and_bodies):
        captures = [
            (page, "https://a.example/", FETCHED_AT, *parts)
            for page, parts in enumerate(heads_and_bodies)
        ]
        return warc.build_response_records(
            with_conflicting_columns(table(captures, CAPTURES_SCHEMA)), "page"
        )

    return make_responses


def test_parse_page_extracts_visible_text_title_and_links():
    page = parse_page(PAGE_HTML)
    assert (page.text, page.title, page.metas) == (
        PAGE_TEXT,
        "Fish & chips",
        [{"charset": "utf-8"}],
    )
    assert page.links == [
        {"path": "SCRIPT@/src", "url": "/t.js"},
        {"path": "A@/href", "url": "/next?a=1&b=2", "text": "Next page"},
    ]


def test_preformatted_text_preserves_line_breaks():
    assert parse_page("a\nb<pre>c\n<b>d</b>\n</pre>e\nf").text == "a b\nc\nd\ne f"


@pytest.mark.parametrize(
    "opening",
    ["<", "<a ", "<a b='", '<a "', "<!--", "<!", "<script>", "<title ", "<a href=x>"],
)
def test_unclosed_markup_is_parsed_in_linear_time(opening):
    assert parse_page("start " + opening * 100_000).text.startswith("start")


def test_derived_records_reference_response_and_preserve_headers_and_digests(responses):
    records = responses((HTTP_HEAD, PAGE_HTML.encode()))
    derived = warc.derive_records(with_conflicting_columns(records), "page")
    source, block = parse_warc_record(rows(records, "record")[0][0])
    (conversion, text), (metadata, metadata_json) = (
        parse_warc_record(record) for _, record in rows(derived, "warc_type", "record")
    )

    assert (
        text.decode() == PAGE_TEXT
        and metadata["WARC-Concurrent-To"] == conversion["WARC-Record-ID"]
    )
    assert (
        len({headers["WARC-Record-ID"] for headers in (source, conversion, metadata)})
        == 3
    )
    for headers in (conversion, metadata):
        assert headers["WARC-Refers-To"] == source["WARC-Record-ID"]
        assert (headers["WARC-Target-URI"], headers["WARC-Date"]) == (
            "https://a.example/",
            "2024-03-10T12:00:00Z",
        )
        assert headers["WARC-Source-Block-Digest"] == sha1(block)
        assert (
            headers["WARC-Source-Payload-Digest"]
            == source["WARC-Payload-Digest"]
            == sha1(PAGE_HTML.encode())
        )

    envelope = json.loads(metadata_json)["Envelope"]
    http_metadata = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert envelope["WARC-Header-Metadata"] == dict(source)
    assert http_metadata["Headers"] == {
        "Content-Type": "text/html",
        "Set-Cookie": ["a", "b"],
    }
    assert http_metadata["HTML-Metadata"]["Head"]["Title"] == "Fish & chips"
    assert explain_plan(derived).count("Exchange") == explain_plan(records).count(
        "Exchange"
    )


def test_decodes_bodies_according_to_headers(responses):
    compressed = gzip.compress("<p>é</p>".encode())
    status_line = "HTTP/1.1 200 OK\r\n"
    chunked = b"5;x\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    records = responses(
        (status_line + "Transfer-Encoding: chunked\r\ncontent-encoding: gzip", chunked),
        (status_line + "Content-Type: text/html;\r\n charset=ISO-8859-1", b"\xe9"),
        (status_line, b"<meta charset=latin-1>\xe9"),
        (status_line + "Content-Type: text/plain; charset=unheard-of", "<é>".encode()),
        (status_line, None),
        (status_line, b"<p>long</p>" * 300_000),
        (status_line + "Content-Type: image/png", b"\x89PNG"),
    )
    derived = warc.derive_records(records, "page")
    texts = rows(derived.filter("warc_type = 'conversion'"), "page", "content")
    assert texts == list(
        enumerate(["é", "é", "é", "<é>", "", "\n".join(["long"] * 300_000)])
    )
    assert derived.filter("warc_type = 'metadata'").count() == 7


@pytest.mark.parametrize(
    "header, body, text",
    [
        ("Content-Encoding: deflate", zlib.compress(b"with header"), "with header"),
        ("Content-Encoding: deflate", zlib.compress(b"bare", wbits=-15), "bare"),
        (
            "Content-Encoding: gzip, zstd",
            zstandard.compress(gzip.compress(b"twice")),
            "twice",
        ),
        ("Content-Encoding: gzip\r\nTransfer-Encoding: chunked", b"", ""),
        ("Content-Type: text/html; charset=ISO-8859-1", b"\x93quoted\x94", "“quoted”"),
        ("Content-Type: text/html; charset=ISO-8859-1", "é".encode("utf-16"), "é"),
        ("Content-Type: text/html; charset=ISO-8859-1", "é".encode("utf-8-sig"), "é"),
        ("Content-Type: text/html; charset=GB2312", "朱镕基".encode("gbk"), "朱镕基"),
    ],
    ids=[
        "zlib",
        "bare_deflate",
        "two_codings",
        "no_body",
        "windows_quotes",
        "utf16_mark",
        "utf8_mark",
        "gbk",
    ],
)
def test_body_decoding_matches_browsers(header, body, text):
    response = warc_format.Message.parse(
        f"HTTP/1.1 200 OK\r\n{header}\r\n\r\n".encode() + body, "HTTP"
    )
    assert warc_format.decode_body(response) == text


@pytest.mark.parametrize(
    "coding, compress", [("gzip", gzip.compress), ("zstd", zstandard.compress)]
)
def test_rejects_decompression_bombs_and_truncated_bodies(
    monkeypatch, coding, compress
):
    monkeypatch.setattr(warc_format, "MAX_INFLATED_BYTES", 1000)
    for body, reason in (
        (compress(bytes(10**6)), "too large"),
        (compress(b"short")[:-3], "cut off"),
    ):
        with pytest.raises(warc_format.MalformedRecord, match=reason):
            warc_format.decode_body(
                warc_format.Message(
                    "HTTP/1.1 200 OK", [("Content-Encoding", coding)], body
                )
            )


@pytest.mark.parametrize(
    "coding, compress", [("gzip", gzip.compress), ("zstd", zstandard.compress)]
)
def test_decompresses_all_members_and_ignores_trailing_bytes(coding, compress):
    parts = [
        generate_prose(seed, word_count)
        for seed, word_count in enumerate([3, 0, 5000, 1])
    ]
    body = b"".join(compress(part.encode()) for part in parts) + b"\r\n"
    response = warc_format.Message(
        "HTTP/1.1 200 OK", [("Content-Encoding", coding)], body
    )
    assert warc_format.decode_body(response) == "".join(parts)


def test_utf16_meta_charset_falls_back_to_utf8():
    page = '<meta charset="UTF-16">é'
    assert (
        warc_format.decode_body(
            warc_format.Message("HTTP/1.1 200 OK", [], page.encode())
        )
        == page
    )


def test_parses_arbitrarily_long_numeric_character_references():
    page = parse_page(
        f"&#{'9' * 5000}; &#{'0' * 5000}65;&#233;<a href='&#{'1' * 5000}'>"
    )
    assert (page.text, page.links[0]["url"]) == ("\ufffd Aé", "\ufffd")


def test_every_valid_response_produces_a_metadata_record(table):
    chunked_head = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    cases = [
        (
            {"Content-Type": "text/dns"},
            b"20240310120000\na.example. 300 IN A 192.0.2.1",
        ),
        ({}, b"HTTP/1.1 200 OK\r\nContent-Encoding: br\r\n\r\n..."),
        ({"WARC-Truncated": "length"}, chunked_head + b"ff\r\ncut sho"),
        (
            {"WARC-Payload-Digest": sha1(b"whole")},
            chunked_head + b"5\r\nwhole\r\n0\r\n\r\n",
        ),
    ]
    records = [
        (
            n,
            warc_format.format_record(
                {
                    "WARC-Type": "response",
                    "WARC-Record-ID": f"<{n}>",
                    **extra_headers,
                }.items(),
                block,
            ),
        )
        for n, (extra_headers, block) in enumerate(cases)
    ]
    derived = warc.derive_records(table(records, "n int, record binary"), "n")
    metadata_rows = rows(derived.filter("warc_type = 'metadata'"), "refers_to", "error")
    assert metadata_rows == [
        ("<0>", None),
        ("<1>", "unknown content coding br"),
        ("<2>", None),
        ("<3>", None),
    ]
    conversions = [
        parse_warc_record(record)
        for _, record in rows(derived.filter("warc_type = 'conversion'"), "n", "record")
    ]
    assert [(headers["WARC-Truncated"], text) for headers, text in conversions] == [
        ("length", b"cut sho"),
        (None, b"whole"),
    ]


def test_reports_malformed_records_and_skips_non_response_types(table, responses):
    ((valid_record,),) = rows(responses((HTTP_HEAD, b"text")), "record")
    malformed_records = [
        record
        for _, record in rows(
            responses((None, b""), (HTTP_HEAD + "\r\nContent-Encoding: gzip", b"plain"))
        )
    ]
    records = [
        None,
        b"junk",
        valid_record[:-9],
        valid_record.replace(b"text\r\n", b"tekst\r"),
        *malformed_records,
    ]
    records += [
        valid_record.replace(b"Type: response", b"Type: request"),
        valid_record,
        valid_record,
    ]
    input_rows = [(min(n, 7), record) for n, record in enumerate(records)]
    derived = warc.derive_records(table(input_rows, "n int, record binary"), "n")
    assert rows(derived, "n", "coalesce(error, warc_type)") == [
        (0, "no WARC header"),
        (1, "no WARC header"),
        (2, "the block is cut off"),
        (3, "WARC-Block-Digest does not match"),
        (4, "no HTTP header"),
        (5, "the compressed body is broken"),
        *[(7, "conversion")] * 2,
        *[(7, "metadata")] * 2,
    ]


def test_prevents_url_header_injection_and_allows_null_url(table):
    captures = table(
        [
            (1, "x\r\nWARC-Type: forged", FETCHED_AT, HTTP_HEAD, b""),
            (None, None, None, HTTP_HEAD, b""),
        ],
        CAPTURES_SCHEMA,
    )
    derived = warc.derive_records(warc.build_response_records(captures, "page"), "page")
    assert set(rows(derived, "page", "target_uri", "error")) == {
        (1, "x  WARC-Type: forged", None),
        (None, None, None),
    }


def test_archive_round_trip_preserves_records(spark, responses, tmp_path):
    records = responses(
        (HTTP_HEAD, b"\r\n\r\nWARC/1.1\r\n"),
        (HTTP_HEAD, bytes(range(256)) * 9000),
        *[(HTTP_HEAD, PAGE_HTML.encode())] * 9,
    )
    records = records.select("record").union(
        warc.derive_records(records, "page").select("record")
    )
    paths = warc.write_archives(records, str(tmp_path / "two words"))
    assert rows(warc.read_archives(spark, paths), "record") == rows(records)
    with pytest.raises(CommitConflict):
        warc.write_archives(records, str(tmp_path / "two words"))


def test_empty_input_produces_no_records_or_files(spark, responses, tmp_path):
    paths = warc.write_archives(warc.derive_records(responses(), "page"), str(tmp_path))
    assert paths == [] and rows(warc.read_archives(spark, paths)) == []
