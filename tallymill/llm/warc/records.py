"""WARC record format: a version line, header fields, a blank line, and a content block of Content-Length bytes."""

import base64
import hashlib
from collections.abc import Iterator, Mapping
from urllib.parse import quote

from pyarrow import fs

VERSION_PREFIX = b"WARC/1."
HEAD_END = b"\r\n\r\n"
PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow filesystem and a path within it."""
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


def digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_head(start_line: str, headers: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header section, omitting headers whose value is None."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + HEAD_END


def parse_head(raw_headers: bytes) -> tuple[str, dict[str, str]]:
    """Parse a header section (without its trailing blank line) into the start line and headers by lowercase name."""
    start_line, *lines = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    headers = (line.partition(":") for line in lines)
    return start_line, {
        name.strip().lower(): value.strip() for name, colon, value in headers if colon
    }


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers and content block. Raise ValueError if `data` is malformed or truncated."""
    offset = 0
    while offset < len(data):
        header_end = data.index(HEAD_END, offset)
        _, headers = parse_head(data[offset:header_end])
        start = header_end + len(HEAD_END)
        end = start + int(headers.get("content-length", "-1"))
        has_valid_framing = (
            data.startswith(VERSION_PREFIX, offset)
            and end >= start
            and data.startswith(HEAD_END, end)
        )
        if not has_valid_framing or "warc-type" not in headers:
            raise ValueError("Not a WARC record.")
        yield headers, data[start:end]
        offset = end + len(HEAD_END)
