"""Encode and decode WARC 1.1 (ISO 28500) records, one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import Any, BinaryIO
from urllib.parse import quote, urlsplit

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Placeholder for a missing URL, since every capture requires a target URI.
NO_URL = "about:blank"

_GZIP_WBITS = 31
_READ_BYTES = 1 << 13
_INVALID_HEADER_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")
_DEFAULT_PORTS = {"http": 80, "https": 443}


def encode_record(page: Mapping[str, Any], level: int) -> bytes:
    """Encode a page as a gzipped record: a revisit if it has an ``original``, else a response."""
    original = page["original"]
    digest = page["digest"]
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {page['payload_bytes']}\r\n\r\n"
    )
    block = http_header.encode() + (b"" if original else page["payload"])
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page, digest),
        "WARC-Date": page["date"],
        "WARC-Target-URI": _target(page["url"]),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, digest),
            "WARC-Refers-To-Target-URI": _target(original["url"]),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    record = f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"
    return compressor.compress(record) + compressor.flush()


def iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield each gzip member's offset, compressed length and content. Raises if truncated."""
    offset, data = 0, b""
    while data := data or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        length = len(data)
        parts = [decompressor.decompress(data)]
        while not decompressor.eof:
            if not (data := stream.read(_READ_BYTES)):
                raise ValueError(f"the record at byte {offset} is cut off")
            parts.append(decompressor.decompress(data))
            length += len(data)
        data = decompressor.unused_data
        yield offset, length - len(data), b"".join(parts)
        offset += length - len(data)


def decode_record(record: bytes) -> dict[str, Any] | None:
    """Parse a response or revisit record into a capture. Returns ``None`` for other record types.

    A response's size and digest are computed from its ``payload``, and the digest is validated
    against the header. A revisit has no payload and declares the size and digest of the original.
    """
    header, _, body = record.partition(b"\r\n\r\n")
    fields = _fields(header)
    if fields["warc-type"] not in ("response", "revisit"):
        return None
    http_header, _, payload = body[: int(fields["content-length"])].partition(
        b"\r\n\r\n"
    )
    size = len(payload)
    digest = hashlib.sha1(payload).hexdigest()
    header_digest = base64.b32decode(
        fields.get("warc-payload-digest", "").removeprefix("sha1:")
    ).hex()
    if fields["warc-type"] == "revisit":
        size = _parse_optional_int(_fields(http_header).get("content-length"))
        digest = header_digest
        payload = None
    elif header_digest and header_digest != digest:
        raise ValueError(
            f"the payload of {fields['warc-record-id']} does not have its digest"
        )
    return {
        "url_key": url_key(fields["warc-target-uri"]),
        "date": fields["warc-date"],
        "page_id": _parse_optional_int(fields.get("page-id")),
        "url": fields["warc-target-uri"],
        "record_type": fields["warc-type"],
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": _parse_optional_int(fields.get("refers-to-page-id")),
    }


def url_key(url: str) -> str:
    """The sort-friendly form of a URL, such as ``com,example)/a?x=1&y=2``.

    Scheme, user, ``www``, a default port and the fragment are dropped, the query is sorted, and
    all is lower-cased. Text that has no host is only lower-cased.
    """
    try:
        parts = urlsplit(url.lower())
        host, port = parts.hostname, parts.port
    except ValueError:
        host = None
    if not host:
        return url.lower()
    key = ",".join(reversed(host.removeprefix("www.").strip(".").split(".")))
    if port not in (None, _DEFAULT_PORTS.get(parts.scheme)):
        key += f":{port}"
    query = "&".join(sorted(parts.query.split("&")))
    return f"{key}){parts.path or '/'}{query and '?'}{query}"


def _make_record_id(page: Mapping[str, Any], digest: str) -> str:
    name = f"{page['page_id']} {page['date']} {digest} {_target(page['url'])}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target(url: str | None) -> str:
    return _INVALID_HEADER_CHAR_PATTERN.sub(
        lambda match: quote(match[0]), url or NO_URL
    )


def _fields(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
