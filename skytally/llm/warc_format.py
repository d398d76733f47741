"""Serialize and parse individual WARC 1.1 (ISO 28500) records."""

from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"

_BLANK_LINE = b"\r\n\r\n"
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"


def encode_uri(url: str | None) -> str:
    """Percent-encode a URL for use in a header, or return ``about:blank`` if it is missing."""
    return quote(url, safe=_URI_SAFE_CHARS) if url else "about:blank"


def build_http_headers(payload_bytes: int) -> bytes:
    """Build the HTTP response headers for an HTML payload of the given size."""
    template = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    return template % payload_bytes + _BLANK_LINE


def split_http_message(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into headers (including the terminating blank line) and payload."""
    headers, blank_line, payload = block.partition(_BLANK_LINE)
    return headers + blank_line, payload


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is None."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_text = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (with lowercased names) and content block.

    Raises ValueError if a record is malformed or truncated.
    """
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        headers: dict[str, str] = {}
        name = ""
        while field := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
            if name and field[0] in " \t":
                headers[name] += f" {field.strip()}"
            else:
                name = field.partition(":")[0].lower()
                headers[name] = field.partition(":")[2].strip()
        length = int(headers.get("content-length", ""))
        block = stream.read(length)
        if len(block) != length:
            raise ValueError(f"record {headers.get('warc-record-id')} is cut off")
        yield headers, block
