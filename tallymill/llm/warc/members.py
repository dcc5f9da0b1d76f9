"""Locate the gzip members of an archive from any byte offset, without an index.

The three-byte gzip signature can occur by chance, so a candidate must decompress to complete records with a valid
checksum. That alone is not enough: a nested archive is incompressible, so deflate stores its members verbatim. Stored
blocks are limited to 64 KB, so a candidate is accepted only if it starts a chain of contiguous members that exceeds
that size or reaches the end of the file.
"""

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

from tallymill.llm.warc.records import VERSION_PREFIX, parse_records

_MAGIC = b"\x1f\x8b\x08"
_GZIP_FRAMING = 16 + zlib.MAX_WBITS
_MAX_STORED_BLOCK_BYTES = 2**16
_FEED_BYTES = 2**13
_FETCH_BYTES = 2**20


class Member(NamedTuple):
    """A gzip member's byte range, with the header fields and content block of each of its records."""

    start: int
    end: int
    records: list[tuple[dict[str, str], bytes]]


class Archive:
    """A buffered reader for the gzip members of an open WARC file."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._file = file
        self._name = name
        self._size = file.size()
        self._fetched_at, self._fetched = 0, b""

    def members(
        self, start: int, end: int, skip_damaged: bool = False
    ) -> Iterator[Member]:
        """Yield the members that start in the byte range [start, end), even if they extend past it.

        Also validates that the next range can resume where this one stops, so any corruption is detected by some range
        and raises ValueError. With `skip_damaged`, reading resumes after the corrupt data, and up to 64 KB before it
        may also be lost.
        """
        offset = self._next_start(start, end) if start else 0
        while offset < end:
            member = self._member_at(offset)
            if not skip_damaged and (
                member is None
                or member.end >= end
                and not self._opens_chain(member.end)
            ):
                raise ValueError(
                    f"{self._name} is damaged at or shortly after byte {offset}."
                )
            if member:
                yield member
            offset = member.end if member else self._next_start(offset + 1, end)

    def _next_start(self, offset: int, end: int) -> int:
        while offset < end:
            magic_index = self._read(offset).find(_MAGIC)
            if magic_index >= 0 and self._opens_chain(offset + magic_index):
                return offset + magic_index
            offset += (
                magic_index + 1 if magic_index >= 0 else _FEED_BYTES - len(_MAGIC) + 1
            )
        return end

    def _opens_chain(self, start: int) -> bool:
        offset = start
        while offset < min(start + _MAX_STORED_BLOCK_BYTES, self._size):
            if (member := self._member_at(offset)) is None:
                return False
            offset = member.end
        return True

    def _member_at(self, start: int) -> Member | None:
        decompressor = zlib.decompressobj(_GZIP_FRAMING)
        content = bytearray()
        offset = start
        try:
            while not decompressor.eof:
                if not (chunk := self._read(offset)) or not VERSION_PREFIX.startswith(
                    content[: len(VERSION_PREFIX)]
                ):
                    return None
                content += decompressor.decompress(chunk)
                offset += len(chunk)
            return Member(
                start,
                offset - len(decompressor.unused_data),
                list(parse_records(bytes(content))),
            )
        except (zlib.error, ValueError):
            return None

    def _read(self, offset: int) -> bytes:
        end = min(offset + _FEED_BYTES, self._size)
        if offset < self._fetched_at or end > self._fetched_at + len(self._fetched):
            self._fetched_at, self._fetched = offset, self._file.read_at(
                _FETCH_BYTES, offset
            )
        return self._fetched[offset - self._fetched_at : end - self._fetched_at]
