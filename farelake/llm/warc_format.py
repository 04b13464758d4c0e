"""Parse and serialize WARC records (ISO 28500) and decode the HTTP responses they contain."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from typing import BinaryIO, NamedTuple

import pyarrow as pa

VERSION = "WARC/1.1"
RECORD_END = b"\r\n\r\n"

# Guards against decompression bombs. A body that decompresses to more than this is rejected, not truncated.
MAX_UNPACKED_BYTES = 256 * 2**20

_HEAD_END = re.compile(rb"\r?\n\r?\n")
_FOLD = re.compile(r"\r?\n[ \t]+")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w:.-]+)""", re.IGNORECASE)
_CHUNK_HEAD = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]+)[^\n]*\n")
# HTTP content encodings that Arrow can decompress, mapped to Arrow codec names.
_CODECS = {"gzip": "gzip", "x-gzip": "gzip", "br": "brotli", "zstd": "zstd"}
# Browsers decode pages with these labels as Windows-1252, and authors rely on its quotes, dashes and euro sign.
_WINDOWS_1252_LABELS = ("ascii", "us-ascii", "iso-8859-1", "iso8859-1", "latin1")
_BYTE_ORDER_MARKS = {
    b"\xef\xbb\xbf": "utf-8-sig",
    b"\xff\xfe": "utf-16",
    b"\xfe\xff": "utf-16",
}


class Message(NamedTuple):
    """A WARC record or HTTP message, consisting of a start line, ordered header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    def by_name(self) -> dict[str, str]:
        """Return the first value of each header, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.fields)}

    def as_json(self) -> dict[str, str | list[str]]:
        """Return all headers keyed by their original names. Repeated headers map to a list of values."""
        headers: dict[str, list[str]] = {}
        for name, value in self.fields:
            headers.setdefault(name, []).append(value)
        return {
            name: values[0] if len(values) == 1 else values
            for name, values in headers.items()
        }


def parse_message(data: bytes) -> Message:
    """Parse a message, splitting headers from body at the first blank line. Without one, the body is empty."""
    header, *body = _HEAD_END.split(data, 1)
    try:
        text = header.decode()
    except UnicodeDecodeError:
        text = header.decode("latin-1")
    first_line, *lines = _FOLD.sub(" ", text).split("\n")
    fields = [
        (name.strip(), value.strip())
        for name, colon, value in (line.partition(":") for line in lines)
        if colon
    ]
    return Message(first_line.strip(), fields, b"".join(body))


def parse_record(data: bytes) -> Message:
    """Parse a WARC record, using its content block as the body. Raises ValueError if it is invalid or truncated."""
    record = parse_message(data)
    length = _block_length(record)
    if length > len(record.body):
        raise ValueError("the record is cut off")
    return record._replace(body=record.body[:length])


def build_record(fields: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a WARC record with its Content-Length, omitting None fields and escaping line breaks in values."""
    lines = (f"{name}: {value}" for name, value in fields if value is not None)
    lines = [line.replace("\r", "%0D").replace("\n", "%0A") for line in lines]
    return (
        "\r\n".join([VERSION, *lines, f"Content-Length: {len(block)}", "", ""]).encode()
        + block
        + RECORD_END
    )


def split_records(archive: BinaryIO) -> Iterator[bytes]:
    """Yield the records of a decompressed archive. Raises ValueError at the first invalid or truncated record."""
    header = b""
    while line := archive.readline(2**20):
        if line.strip():
            header += line
            if not header.startswith(b"WARC/"):
                raise ValueError("not a WARC record")
        elif header:
            length = _block_length(parse_message(header))
            if len(block := archive.read(length)) < length:
                break
            yield header + line + block + RECORD_END
            header = b""
    if header:
        raise ValueError("the record is cut off")


def digest(data: bytes) -> str:
    """Return the SHA-1 digest in the `sha1:<base32>` format used by web archives."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(expected: str | None, data: bytes) -> bool | None:
    """Verify `data` against a hex or base32 `algorithm:value` digest. Returns None if it is missing or unsupported."""
    algorithm, _, value = (expected or "").lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    return value == actual.hex() or value.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def record_id(name: str) -> str:
    """Return a deterministic record ID for `name`, so task retries and reruns produce the same ID."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def decode_http_body(response: Message) -> bytes:
    """Return the dechunked, decompressed body of an HTTP response. Raises ValueError if decoding fails."""
    headers, body = response.by_name(), response.body
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _dechunk(body)
    for encoding in reversed(
        headers.get("content-encoding", "").lower().replace(",", " ").split()
    ):
        if body and encoding != "identity":
            body = _decompress(body, encoding)
    return body


def decode_text(body: bytes, content_type: str) -> str:
    """Decode `body` using the charset from its BOM, content type or first 1,024 bytes, falling back to UTF-8."""
    bom_encodings = [
        encoding for bom, encoding in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    ]
    charsets = (
        match[1].decode()
        for data in (content_type.encode(), body[:1024])
        if (match := _CHARSET.search(data))
    )
    for label in bom_encodings or charsets:
        encoding = "cp1252" if label.lower() in _WINDOWS_1252_LABELS else label
        try:
            return body.decode(encoding, "replace").encode(errors="replace").decode()
        except (LookupError, UnicodeError):
            continue
    return body.decode(errors="replace")


def _block_length(record: Message) -> int:
    length = record.by_name().get("content-length", "")
    if not record.first_line.startswith("WARC/") or not re.fullmatch(
        "[0-9]{1,18}", length
    ):
        raise ValueError("not a WARC record")
    return int(length)


def _decompress(body: bytes, encoding: str) -> bytes:
    """Decompress one content encoding. Servers often mislabel gzip, zlib and raw deflate, so all three are tried."""
    if encoding in _CODECS:
        with suppress(OSError), pa.CompressedInputStream(
            pa.BufferReader(body), _CODECS[encoding]
        ) as stream:
            decompressed = bytearray()
            while chunk := stream.read(2**16):
                decompressed += chunk
                if len(decompressed) > MAX_UNPACKED_BYTES:
                    raise ValueError(
                        f"the body unpacks to more than {MAX_UNPACKED_BYTES} bytes"
                    )
            return bytes(decompressed)
    if encoding in ("gzip", "x-gzip", "deflate"):
        for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
            with suppress(zlib.error):
                decompressor = zlib.decompressobj(wbits)
                inflated = decompressor.decompress(body, MAX_UNPACKED_BYTES)
                if decompressor.eof:
                    return inflated
    raise ValueError(f"the body cannot be unpacked from {encoding}")


def _dechunk(body: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Some crawlers dechunk the body but keep the header, so a body without valid chunk framing is returned unchanged.
    """
    chunks, offset = [], 0
    while chunk_header := _CHUNK_HEAD.match(body, offset):
        if not (size := int(chunk_header[1], 16)):
            return b"".join(chunks)
        offset = min(chunk_header.end() + size, len(body))
        chunks.append(body[chunk_header.end() : offset])
    return body
