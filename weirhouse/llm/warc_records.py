"""Serialize and parse WARC 1.1 records and the HTTP responses they contain."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from urllib.parse import quote

RECORD_MARKER = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_HTTP_CONTENT_TYPE = "application/http; msgtype=response"
_HTTP_RESPONSE_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_CHUNK_BYTES = 4096

_CHUNKED_HEADER_PATTERN = re.compile(
    rb"^transfer-encoding:.*chunked\s*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_UNSAFE_URI_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7F]")


def build_page_records(page: Mapping, date: str, segment_bytes: int) -> Iterator[bytes]:
    """Yield a revisit record if ``refers_to`` is set, otherwise a response and any continuations."""
    record_id = _format_uuid_urn(page["record_id"])
    url = page["url"] and _UNSAFE_URI_CHAR_PATTERN.sub(
        lambda match: quote(match[0]), page["url"]
    )
    common_headers = {"WARC-Date": date, "WARC-Target-URI": url}
    page_headers = {
        "WARC-Record-ID": record_id,
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(page["digest"])).decode(),
        "Page-ID": page["page_id"],
        "Content-Type": _HTTP_CONTENT_TYPE,
    }
    if page["refers_to"]:
        revisit_headers = {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _format_uuid_urn(page["refers_to"]),
        }
        yield record(
            "revisit",
            common_headers | page_headers | revisit_headers,
            _HTTP_RESPONSE_HEADER,
        )
        return
    block = _HTTP_RESPONSE_HEADER + encode_chunked(page["payload"])
    for segment_number, start in enumerate(range(0, len(block), segment_bytes), 1):
        end = start + segment_bytes
        continuation_headers = {
            "WARC-Record-ID": _format_uuid_urn(
                uuid.uuid5(uuid.UUID(page["record_id"]), str(segment_number)).hex
            ),
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Total-Length": len(block) if end >= len(block) else None,
        }
        record_type, type_headers = (
            ("continuation", continuation_headers)
            if start
            else ("response", page_headers)
        )
        segment_headers = {
            "WARC-Segment-Number": (
                segment_number if len(block) > segment_bytes else None
            )
        }
        yield record(
            record_type,
            common_headers | type_headers | segment_headers,
            block[start:end],
        )


def record(record_type: str, headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one WARC record, omitting headers whose value is ``None``."""
    headers = {"WARC-Type": record_type, **headers, "Content-Length": len(block)}
    lines = (
        f"\r\n{name}: {value}" for name, value in headers.items() if value is not None
    )
    return b"".join(
        [
            RECORD_MARKER,
            b"1.1",
            "".join(lines).encode(),
            _BLANK_LINE,
            block,
            _BLANK_LINE,
        ]
    )


def parse_records(fragments: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, block)`` for each record in files that were split on ``RECORD_MARKER``.

    Header names are lowercased. The marker can also occur inside a record, so only
    ``Content-Length`` determines where a record ends.
    """

    def read_next_fragment() -> bytes:
        if (fragment := next(fragments, None)) is None:
            raise ValueError("An archive ends within a record.")
        return RECORD_MARKER + fragment

    for buffer in map(bytearray, filter(None, fragments)):
        while (header_end := buffer.find(_BLANK_LINE)) < 0:
            buffer += read_next_fragment()
        lines = buffer[:header_end].decode(errors="replace").split("\r\n")[1:]
        parts = (line.partition(":") for line in lines)
        headers = {name.lower(): value.strip(" \t") for name, _, value in parts}
        start = header_end + len(_BLANK_LINE)
        end = start + int(headers.get("content-length", 0))
        while len(buffer) < end + len(_BLANK_LINE):
            buffer += read_next_fragment()
        if buffer[end:].strip(b"\r\n"):
            raise ValueError(
                f"Record {headers.get('warc-record-id')} is not as long as it says."
            )
        yield headers, bytes(buffer[start:end])


def encode_chunked(payload: bytes) -> bytes:
    """Encode ``payload`` with HTTP chunked transfer encoding."""
    chunks = [
        payload[offset : offset + _CHUNK_BYTES]
        for offset in range(0, len(payload), _CHUNK_BYTES)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def decode_chunked(body: bytes) -> bytes:
    """Decode a chunked HTTP ``body``, discarding chunk extensions and trailers."""
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, offset):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[size_match.end() : end])
        offset = end + 2
    raise ValueError("broken chunked framing")


def extract_http_payload(block: bytes, declared_digest: str | None) -> bytes:
    """Return the HTTP response body, verifying it against ``declared_digest`` if that is SHA-1."""
    header, _, body = block.partition(_BLANK_LINE)
    payload = decode_chunked(body) if _CHUNKED_HEADER_PATTERN.search(header) else body
    algorithm, _, expected_digest = (declared_digest or "").upper().partition(":")
    digest = hashlib.sha1(payload).digest()
    encoded_digests = base64.b32encode(digest).decode(), digest.hex().upper()
    if algorithm == "SHA1" and expected_digest not in encoded_digests:
        raise ValueError("wrong payload digest")
    return payload


def _format_uuid_urn(uuid_hex: str) -> str:
    return f"<{uuid.UUID(uuid_hex).urn}>"
