"""Serialize and parse WARC 1.1 records and their ``.warc.zst`` framing, following the IIPC specifications."""

from __future__ import annotations

import base64
import hashlib
import io
import string
import struct
import uuid
from collections.abc import Iterator, Mapping
from typing import Any, BinaryIO
from urllib.parse import quote

import zstandard

# Magic numbers of the skippable dictionary frame and of a standard Zstandard frame.
DICTIONARY_MAGIC = 0x184D2A5D
FRAME_MAGIC = zstandard.FRAME_HEADER
SKIPPABLE_HEADER_FORMAT = "<II"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLANK_LINE = b"\r\n\r\n"

RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "payload binary"
)


def render_record(page: Mapping[str, Any], date: str) -> bytes:
    """Serialize a page as a response record, or as a revisit record without the payload if ``refers_to`` is set."""
    payload = page["payload"]
    original_page_id = page.get("refers_to")
    digest = f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_header = _render_header("HTTP/1.1 200 OK", http_fields)
    block = http_header + payload if original_page_id is None else http_header
    fields = {
        "WARC-Type": "response" if original_page_id is None else "revisit",
        "WARC-Record-ID": _make_record_id(page["page_id"], page["url"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
    }
    if original_page_id is not None:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(
                original_page_id, page["refers_to_url"], digest, date
            ),
            "WARC-Refers-To-Target-URI": _encode_uri(page["refers_to_url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original_page_id,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _render_header("WARC/1.1", fields) + block + BLANK_LINE


def parse_records(stream: BinaryIO) -> Iterator[dict[str, Any]]:
    """Parse an uncompressed stream into `RECORD_SCHEMA` rows, raising on a truncated or corrupt record."""
    while fields := _read_header(stream):
        block = io.BytesIO(stream.read(int(fields["Content-Length"])))
        if stream.read(len(BLANK_LINE)) != BLANK_LINE:
            raise ValueError(f"record {fields['WARC-Record-ID']} is cut short")
        declared_bytes = int(_read_header(block)["Content-Length"])
        payload = block.read() if fields["WARC-Type"] == "response" else None
        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
        if payload is not None and hashlib.sha1(payload).digest() != digest:
            raise ValueError(
                f"the payload of record {fields['WARC-Record-ID']} doesn't match its digest"
            )
        page_id, refers_to = (
            fields.get(name) for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
        )
        yield {
            "page_id": page_id and int(page_id),
            "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"],
            "refers_to": refers_to and int(refers_to),
            "payload_bytes": declared_bytes if payload is None else len(payload),
            "payload_digest": digest.hex(),
            "payload": payload,
        }


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Compress the dictionary and wrap it in the skippable frame that starts a file."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return (
        struct.pack(SKIPPABLE_HEADER_FORMAT, DICTIONARY_MAGIC, len(compressed))
        + compressed
    )


def read_dictionary_frame(file: BinaryIO) -> zstandard.ZstdDecompressor:
    """Read a file's leading dictionary frame and return a decompressor for the records that follow."""
    magic, size = struct.unpack(
        SKIPPABLE_HEADER_FORMAT, file.read(struct.calcsize(SKIPPABLE_HEADER_FORMAT))
    )
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the file doesn't start with a dictionary frame")
    dictionary = file.read(size)
    if dictionary.startswith(FRAME_MAGIC):
        dictionary = zstandard.decompress(dictionary)
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )


def _render_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE


def _read_header(stream: BinaryIO) -> dict[str, str]:
    stream.readline()
    lines = iter(lambda: stream.readline().removesuffix(b"\r\n"), b"")
    return dict(line.decode().split(": ", 1) for line in lines)


def _encode_uri(url: str | None) -> str:
    """Percent-encode a URL so that a line break in it cannot inject a header."""
    return quote(url or "about:blank", safe=string.punctuation)


def _make_record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"
