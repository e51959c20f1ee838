"""Parse and serialize individual WARC records (ISO 28500), and decode the HTTP responses they contain."""

from __future__ import annotations

import base64
import codecs
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from typing import BinaryIO

import zstandard

VERSION = "WARC/1.1"
# Reject bodies that decompress beyond this size, so a single response cannot exhaust a task's memory.
MAX_INFLATED_BYTES = 128 * 1024 * 1024
# A chunk this small decompresses to at most 32 MB, which bounds how far the limit can be overshot.
_DECOMPRESS_CHUNK_BYTES = 1024
# Magic bytes of a gzip member and a Zstandard frame. A body may concatenate several of them.
_COMPRESSION_MAGIC_BYTES = (b"\x1f\x8b\x08", b"\x28\xb5\x2f\xfd")

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Maps declared charsets to the supersets that browsers decode them with (WHATWG Encoding Standard).
_CHARSET_OVERRIDES = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "iso8859-9": "cp1254",
    "gb2312": "gb18030",
    "gbk": "gb18030",
    "shift_jis": "cp932",
    "euc_kr": "cp949",
}


class MalformedRecord(ValueError):
    """Raised when a WARC record or its HTTP response cannot be read."""


@dataclass(frozen=True)
class Message:
    """A WARC record or HTTP response, consisting of a start line, headers and a body."""

    first_line: str
    headers: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes, protocol: str) -> Message:
        separator = _BLANK_LINE.search(data)
        if not separator or not data.startswith(f"{protocol}/".encode()):
            raise MalformedRecord(f"no {protocol} header")
        first_line, *lines = re.sub(
            r"\r?\n[ \t]+", " ", data[: separator.start()].decode(errors="replace")
        ).split("\n")
        fields = (line.partition(":") for line in lines)
        headers = [(name.strip(), value.strip()) for name, _, value in fields]
        return cls(first_line.strip(), headers, data[separator.end() :])

    def get(self, name: str, default: str | None = None) -> str | None:
        lower_name = name.lower()
        return next(
            (value for key, value in self.headers if key.lower() == lower_name), default
        )

    def header_map(self) -> dict[str, str | list[str]]:
        """Return all headers as a dict. Repeated headers map to a list of their values."""
        values_by_name: dict[str, list[str]] = {}
        for name, value in self.headers:
            values_by_name.setdefault(name, []).append(value)
        return {
            name: values if len(values) > 1 else values[0]
            for name, values in values_by_name.items()
        }


def parse_record(data: bytes) -> Message:
    record = Message.parse(data, "WARC")
    length = _content_length(record)
    if len(record.body) < length:
        raise MalformedRecord("the block is cut off")
    return Message(record.first_line, record.headers, record.body[:length])


def format_record(headers: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers set to None and replacing line breaks in headers with spaces."""
    lines = [
        f"{name}: {value}".replace("\r", " ").replace("\n", " ")
        for name, value in headers
        if value is not None
    ]
    return (
        "\r\n".join([VERSION, *lines, f"Content-Length: {len(block)}", "", ""]).encode()
        + block
        + b"\r\n\r\n"
    )


def split_records(stream: BinaryIO) -> Iterator[bytes]:
    """Yield each record in an archive. Records are delimited by Content-Length, regardless of block contents."""
    header = b""
    for line in stream:
        if line.strip():
            header += line
        elif header:
            yield header + line + stream.read(
                _content_length(Message.parse(header + line, "WARC"))
            ) + b"\r\n\r\n"
            header = b""
    if header:
        yield header


def record_id(*parts: str | None) -> str:
    """Return a deterministic id derived from `parts`, so task retries produce identical records."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts))}>"


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(declared_digest: str, data: bytes) -> bool:
    """Return whether an `algorithm:value` digest (base32 or hex) matches `data`. Unknown algorithms always pass."""
    algorithm, _, value = declared_digest.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    actual = hashlib.new(algorithm, data).digest()
    return value.rstrip("=") in (
        actual.hex(),
        base64.b32encode(actual).decode().lower().rstrip("="),
    )


def extract_payload(response: Message, truncated: bool = False) -> bytes:
    """Return the response body with its transfer encoding removed. If `truncated`, the body may end at any point."""
    is_chunked = "chunked" in response.get("Transfer-Encoding", "").lower()
    return (
        _decode_chunked_body(response.body, truncated)
        if is_chunked and response.body
        else response.body
    )


def decode_body(response: Message, truncated: bool = False) -> str:
    """Decompress the payload returned by `extract_payload` and decode it as text."""
    body = extract_payload(response, truncated)
    for encoding in reversed(
        response.get("Content-Encoding", "").lower().replace(",", " ").split()
    ):
        if body and encoding != "identity":
            body = _decompress(body, encoding, truncated)
    try:
        return body.decode(_detect_charset(response, body), "replace")
    except (LookupError, UnicodeError):
        return body.decode(errors="replace")


def _detect_charset(response: Message, body: bytes) -> str:
    """Detect the charset from the BOM, then the Content-Type header, then a declaration in the first 1 KB."""
    for bom, name in _BYTE_ORDER_MARKS.items():
        if body.startswith(bom):
            return name
    header_match = _CHARSET.search(response.get("Content-Type", "").encode())
    charset_match = header_match or _CHARSET.search(body, 0, 1024)
    name = codecs.lookup(charset_match[1].decode()).name if charset_match else "utf-8"
    # If the in-page declaration is readable as ASCII, the page cannot be UTF-16 or UTF-32.
    if not header_match and name.startswith(("utf-16", "utf-32")):
        return "utf-8"
    return _CHARSET_OVERRIDES.get(name, name)


def _content_length(record: Message) -> int:
    length = record.get("Content-Length", "")
    if not re.fullmatch("[0-9]{1,18}", length):
        raise MalformedRecord("no content length")
    return int(length)


def _decode_chunked_body(body: bytes, truncated: bool) -> bytes:
    stream, chunks = io.BytesIO(body), []
    while size_match := re.match(rb"[0-9a-fA-F]{1,15}(?=[;\s])", stream.readline()):
        if not int(size_match[0], 16):
            return b"".join(chunks)
        chunks.append(stream.read(int(size_match[0], 16)))
        stream.readline()
    if truncated and not stream.read(1):
        return b"".join(chunks)
    raise MalformedRecord("the chunked body is broken")


def _decompress(body: bytes, encoding: str, truncated: bool) -> bytes:
    for make_decompressor in _get_decompressors(encoding):
        with suppress(zlib.error, zstandard.ZstdError):
            stream, decompressed, decompressor = (
                io.BytesIO(body),
                bytearray(),
                make_decompressor(),
            )
            while not decompressor.eof and (
                chunk := stream.read(_DECOMPRESS_CHUNK_BYTES)
            ):
                decompressed += decompressor.decompress(chunk)
                if len(decompressed) > MAX_INFLATED_BYTES:
                    raise MalformedRecord("the compressed body is too large")
                if decompressor.eof and body.startswith(
                    _COMPRESSION_MAGIC_BYTES,
                    end := stream.tell() - len(decompressor.unused_data),
                ):
                    stream.seek(end)
                    decompressor = make_decompressor()
            if not (decompressor.eof or truncated):
                raise MalformedRecord("the compressed body is cut off")
            return bytes(decompressed)
    raise MalformedRecord("the compressed body is broken")


def _get_decompressors(encoding: str) -> list[Callable]:
    """Return decompressor factories for a content encoding. Servers send `deflate` with or without a zlib header."""
    if encoding in ("gzip", "x-gzip"):
        return [partial(zlib.decompressobj, zlib.MAX_WBITS | 32)]
    if encoding == "deflate":
        return [
            partial(zlib.decompressobj, wbits)
            for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS)
        ]
    if encoding == "zstd":
        return [zstandard.ZstdDecompressor().decompressobj]
    raise MalformedRecord(f"unknown content coding {encoding}")
