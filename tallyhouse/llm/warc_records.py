"""WARC 1.1 records (ISO 28500), each stored as a separate gzip member to allow random access."""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from typing import NamedTuple

VERSION = "WARC/1.1"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Custom header fields: a record's page id, and the id of the page whose payload a revisit shares.
PAGE_ID = "Page-Id"
REFERS_TO_PAGE_ID = "Refers-To-Page-Id"
BLANK_LINE = b"\r\n\r\n"
GZIP_LEVEL = 4


class Page(NamedTuple):
    """One capture of a page. ``uri`` and ``date`` are in WARC header format."""

    page_id: int | None
    uri: str
    date: str

    def record_id(self, digest: str) -> str:
        """Return a deterministic id, so a revisit can reference a response from another task."""
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, (*self, digest)))).urn}>"


class Record(NamedTuple):
    """A record's header fields and content block. Fields set to None are not written."""

    fields: dict[str, object]
    block: bytes

    @classmethod
    def unpack(cls, member: bytes) -> Record:
        """Parse a gzip member. Raises ``ValueError`` unless it contains exactly one record."""
        header, _, rest = gzip.decompress(member).partition(BLANK_LINE)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields.get("Content-Length", 0))
        if version != VERSION or rest[length:] != BLANK_LINE:
            raise ValueError("Not a complete WARC record")
        return cls(fields, rest[:length])

    def pack(self) -> bytes:
        """Serialize the record as a gzip member."""
        fields = {**self.fields, "Content-Length": len(self.block)}
        lines = [
            f"{name}: {value}" for name, value in fields.items() if value is not None
        ]
        header = "\r\n".join([VERSION, *lines]).encode()
        return gzip.compress(
            BLANK_LINE.join([header, self.block, b""]), GZIP_LEVEL, mtime=0
        )

    def number(self, name: str) -> int | None:
        """Return a header field as an integer, or None if it is missing."""
        return int(self.fields[name]) if name in self.fields else None

    def payload(self) -> bytes:
        """Return the response body. Raises ``ValueError`` if it does not match its digest."""
        body = self.block.partition(BLANK_LINE)[2]
        if (
            _format_digest(hashlib.sha1(body).hexdigest())
            != self.fields["WARC-Payload-Digest"]
        ):
            raise ValueError(
                f"The payload of {self.fields['WARC-Record-ID']} is damaged"
            )
        return body


def build_warcinfo_record(file_name: str, date: str) -> Record:
    """Build the warcinfo record that starts a WARC file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return Record(fields, b"software: tallyhouse\r\nformat: WARC File Format 1.1\r\n")


def build_response_record(page: Page, digest: str, payload: bytes) -> Record:
    """Build a response record for a page. ``digest`` is the hexadecimal SHA-1 of ``payload``."""
    return Record(
        _fields("response", page, digest), _build_http_header(len(payload)) + payload
    )


def build_revisit_record(
    page: Page, digest: str, content_length: int, original: Page
) -> Record:
    """Build a revisit record for a page whose payload is stored with ``original``."""
    reference_fields = {
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original.record_id(digest),
        "WARC-Refers-To-Target-URI": original.uri,
        "WARC-Refers-To-Date": original.date,
        REFERS_TO_PAGE_ID: original.page_id,
    }
    return Record(
        _fields("revisit", page, digest) | reference_fields,
        _build_http_header(content_length),
    )


def _fields(record_type: str, page: Page, digest: str) -> dict[str, object]:
    return {
        "WARC-Type": record_type,
        "WARC-Record-ID": page.record_id(digest),
        "WARC-Date": page.date,
        "WARC-Target-URI": page.uri,
        "WARC-Payload-Digest": _format_digest(digest),
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID: page.page_id,
    }


def _format_digest(digest: str) -> str:
    return f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}"


def _build_http_header(content_length: int) -> bytes:
    template = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    return template % content_length + BLANK_LINE
