"""Serialization and parsing of WARC 1.1 records (ISO 28500)."""

import hashlib
import string
import uuid
from base64 import b32encode
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"

_DOUBLE_CRLF = b"\r\n\r\n"


class Page(NamedTuple):
    """The source page of a record. Either field may be None."""

    page_id: int | None
    url: str | None

    @property
    def target(self) -> str:
        """The URL percent-encoded for use in a header: ASCII only, with no spaces or line breaks."""
        return quote(self.url or NO_URL, safe=string.punctuation)

    def record_id(self, date: str, digest: str) -> str:
        """Return a deterministic record id, so that a revisit can reference a response written by another task."""
        return _urn(f"{self.target} {self.page_id} {date} {digest}")


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, the conventional format in web archives."""
    return b32encode(hashlib.sha1(payload).digest()).decode()


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of a file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _urn(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: taplake\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page: Page, date: str, payload: bytes, digest: str, original: Page | None
) -> bytes:
    """Build a ``response`` with the payload or, if ``original`` is given, a ``revisit`` with only the HTTP headers."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
        + _DOUBLE_CRLF
    )
    headers = {
        "WARC-Type": RESPONSE if original is None else REVISIT,
        "WARC-Record-ID": page.record_id(date, digest),
        "WARC-Date": date,
        "WARC-Target-URI": page.target,
        "WARC-Page-ID": page.page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None:
        return _serialize_record(headers, block + payload)
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id(date, digest),
        "WARC-Refers-To-Target-URI": original.target,
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original.page_id,
    }
    return _serialize_record(headers | revisit_headers, block)


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse one complete HTTP response record into its WARC headers and the payload after its HTTP headers."""
    raw_headers, _, rest = record.partition(_DOUBLE_CRLF)
    version, *lines = raw_headers.decode().split("\r\n")
    headers = {
        name: value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(headers.get("Content-Length", -1))
    if not version.startswith("WARC/") or length < 0 or rest[length:] != _DOUBLE_CRLF:
        raise ValueError(f"not one whole WARC record: {record[:60]!r}")
    return headers, rest[:length].partition(_DOUBLE_CRLF)[2]


def _serialize_record(headers: dict[str, object], block: bytes) -> bytes:
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"".join(
        [
            f"WARC/1.1\r\n{lines}Content-Length: {len(block)}".encode(),
            _DOUBLE_CRLF,
            block,
            _DOUBLE_CRLF,
        ]
    )


def _urn(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
