"""Serialize and parse WARC 1.1 (ISO 28500) records: HTTP responses and revisits that reference an identical payload."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
# The standard WARC profile for a revisit whose payload is identical to that of the referenced record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URI = "about:blank"
_UNSAFE_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_BLANK_LINE = b"\r\n\r\n"


class Page(NamedTuple):
    """The id and URL of a captured page."""

    page_id: int | None
    url: str | None


class Record(NamedTuple):
    """A response record with its payload, or a revisit record that references the ``original`` page instead."""

    page: Page
    date: str
    digest: str
    payload: bytes
    original: Page | None

    @property
    def record_type(self) -> str:
        """The WARC record type, ``response`` or ``revisit``."""
        return RESPONSE if self.original is None else REVISIT


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(record: Record, archive_id: uuid.UUID) -> bytes:
    """Serialize a record to bytes. A revisit includes the HTTP headers but omits the payload."""
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(record.payload)}"
    block = (
        http_headers.encode()
        + _BLANK_LINE
        + (b"" if record.original else record.payload)
    )
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": _record_id(archive_id, record.page, record.digest),
        "WARC-Date": record.date,
        "WARC-Target-URI": _to_target_uri(record.page.url),
        "WARC-Payload-Digest": f"sha1:{record.digest}",
        "Page-ID": record.page.page_id,
    }
    if record.original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(archive_id, record.original, record.digest),
            "WARC-Refers-To-Target-URI": _to_target_uri(record.original.url),
            "WARC-Refers-To-Date": record.date,
            "Refers-To-Page-ID": record.original.page_id,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join([b"WARC/1.1", header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(content: bytes) -> Record:
    """Parse the output of ``format_record``. Raise ``ValueError`` unless it is exactly one complete record."""
    header, _, body = content.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields.get("Content-Length", -1))
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError("not a whole WARC record")
    is_revisit = fields["WARC-Type"] == REVISIT
    return Record(
        _parse_page(fields.get("Page-ID"), fields["WARC-Target-URI"]),
        fields["WARC-Date"],
        fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        body[body.index(_BLANK_LINE) + len(_BLANK_LINE) : length],
        (
            _parse_page(
                fields.get("Refers-To-Page-ID"), fields["WARC-Refers-To-Target-URI"]
            )
            if is_revisit
            else None
        ),
    )


def _record_id(archive_id: uuid.UUID, page: Page, digest: str) -> str:
    """Return a deterministic record id, so a task writing a revisit can derive it without reading the response."""
    return f"<{uuid.uuid5(archive_id, f'{page.page_id} {digest} {page.url}').urn}>"


def _to_target_uri(url: str | None) -> str:
    return (
        _UNSAFE_URI_CHARS.sub(lambda match: quote(match[0]), url)
        if url
        else _PLACEHOLDER_URI
    )


def _parse_page(page_id: str | None, uri: str) -> Page:
    return Page(
        None if page_id is None else int(page_id),
        None if uri == _PLACEHOLDER_URI else uri,
    )
