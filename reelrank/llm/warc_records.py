"""Format and parse WARC 1.1 records: a ``response`` for a page, or a ``revisit`` for a duplicate payload."""

from __future__ import annotations

import hashlib
import string
from collections.abc import Mapping
from typing import Any
from urllib.parse import quote

from reelrank.llm.zstd_files import CorruptFileError

# The version line and the revisit profile, as defined by the WARC standard.
VERSION = b"WARC/1.1"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

NO_URL = "about:blank"

_ID_PREFIX = "<urn:x-page:"
_BLANK_LINE = b"\r\n\r\n"


def format_record(page: Mapping[str, Any], date: str) -> bytes:
    """Serialize a ``page_id, url, payload, payload_bytes, payload_digest`` row as a WARC record.

    A row with ``refers_to`` and ``refers_to_url`` becomes a revisit record, with HTTP headers but no payload.
    """
    is_revisit = page.get("refers_to") is not None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    block = _format_headers(b"HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else page["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"{_ID_PREFIX}{page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": _percent_encode_url(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
    }
    if is_revisit:
        fields["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = f"{_ID_PREFIX}{page['refers_to']}>"
        fields["WARC-Refers-To-Target-URI"] = _percent_encode_url(page["refers_to_url"])
        fields["WARC-Refers-To-Date"] = date
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers(VERSION, fields) + block + _BLANK_LINE


def parse_record(record: bytes) -> dict[str, Any]:
    """Parse a record written by ``format_record``, validating a response's payload against its digest."""
    warc_headers, _, body = record.partition(_BLANK_LINE)
    version, *lines = warc_headers.split(b"\r\n")
    fields = _fields(lines)
    block = body.removesuffix(_BLANK_LINE)
    if version != VERSION or fields.get("Content-Length") != str(len(block)):
        raise CorruptFileError("A frame does not hold exactly one WARC record.")

    http_headers, _, payload = block.partition(_BLANK_LINE)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    is_revisit = fields["WARC-Type"] == "revisit"
    if not is_revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise CorruptFileError(
            f"The payload of {fields['WARC-Record-ID']} does not match its digest."
        )
    return {
        "page_id": _parse_page_id(fields["WARC-Record-ID"]),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": _parse_page_id(fields["WARC-Refers-To"]) if is_revisit else None,
        "payload_bytes": (
            int(_fields(http_headers.splitlines()[1:])["Content-Length"])
            if is_revisit
            else len(payload)
        ),
        "payload_digest": digest,
        "payload": None if is_revisit else payload,
    }


def _format_headers(first_line: bytes, fields: Mapping[str, object]) -> bytes:
    return (
        first_line
        + "".join(f"\r\n{name}: {value}" for name, value in fields.items()).encode()
        + _BLANK_LINE
    )


def _fields(lines: list[bytes]) -> dict[str, str]:
    return {
        name: value
        for name, _, value in (line.decode().partition(": ") for line in lines)
    }


def _percent_encode_url(url: str | None) -> str:
    """Percent-encode whitespace, control and non-ASCII characters so the URL is safe to use in a header."""
    return quote(url, safe=string.punctuation) if url else NO_URL


def _parse_page_id(record_id: str) -> int:
    return int(record_id.removeprefix(_ID_PREFIX).removesuffix(">"))
