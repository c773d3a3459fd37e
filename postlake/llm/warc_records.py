"""Encode and decode WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

_LINE_END = b"\r\n"
_BLANK_LINE = 2 * _LINE_END
_GZIP_FORMAT = zlib.MAX_WBITS | 16
_COMPRESSION_LEVEL = 3
_READ_BYTES = 8192


@dataclass(frozen=True)
class Record:
    """A WARC record: header fields keyed by lowercase name, content block and archive byte range."""

    fields: Mapping[str, str]
    block: bytes
    offset: int
    length: int

    @property
    def payload(self) -> bytes:
        """The content block without its HTTP status line and headers."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def payload_digest(payload: bytes) -> str:
    return encode_base32(hashlib.sha1(payload).digest())


def compress_gzip_member(data: bytes) -> bytes:
    return zlib.compress(data, _COMPRESSION_LEVEL, _GZIP_FORMAT)


def build_http_record(
    fields: Mapping[str, object], payload_bytes: int, body: bytes
) -> bytes:
    """Build a gzipped WARC record for an HTML response, omitting fields whose value is None.

    A revisit record has HTTP headers but an empty body.
    """
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": payload_bytes,
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers) + body
    content_fields = {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return compress_gzip_member(
        _encode_headers("WARC/1.1", {**fields, **content_fields}) + block + _BLANK_LINE
    )


def _encode_headers(start_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def read_records(archive: bytes) -> Iterator[Record]:
    """Yield the records in an archive, raising ``ValueError`` if one is truncated or corrupt."""
    view, offset = memoryview(archive), 0
    while offset < len(view):
        data, end = _decompress_member(view, offset)
        if data:
            header, _, rest = data.partition(_BLANK_LINE)
            version, *lines = header.decode(errors="replace").split("\r\n")
            pairs = (line.partition(":") for line in lines)
            fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
            size = int(fields.get("content-length", -1))
            if (
                not version.startswith("WARC/")
                or size < 0
                or rest[size:] != _BLANK_LINE
            ):
                raise ValueError(
                    f"the gzip member at byte {offset} is not one WARC record"
                )
            yield Record(fields, rest[:size], offset, end - offset)
        offset = end


def _decompress_member(view: memoryview, offset: int) -> tuple[bytes, int]:
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    parts = []
    position = offset
    try:
        while not decompressor.eof and (
            chunk := view[position : position + _READ_BYTES]
        ):
            parts.append(decompressor.decompress(chunk))
            position += len(chunk)
    except zlib.error as error:
        raise ValueError(f"the gzip member at byte {offset} is damaged") from error
    if not decompressor.eof:
        raise ValueError(f"the gzip member at byte {offset} is cut off")
    return b"".join(parts), position - len(decompressor.unused_data)
