"""Task-level I/O for ``.warc.gz`` files, which consist of concatenated gzip members with one record each."""

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_CONTENT_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*(\d{1,18})", re.IGNORECASE)
_MAX_HEADER_BYTES = 64 << 20
# Deflate stores incompressible data verbatim, in blocks of at most this size.
_MAX_STORED_BLOCK = 65_535
_STEP_BYTES, _BUFFER_BYTES = 16 << 10, 4 << 20


class CorruptArchiveError(OSError):
    """Raised when an archive contains bytes that are not part of a valid record."""


class WarcRecord(NamedTuple):
    offset: int
    end: int
    header: bytes
    block: bytes


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow filesystem and the path within it."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))


def gzip_member(record: bytes, level: int) -> bytes:
    return zlib.compress(record, level, _GZIP_FORMAT)


class WarcReader:
    """Reads WARC records starting from any byte offset, without an index."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._file = file
        self._name = name
        self._size = file.size()
        self._buffer, self._buffer_start = b"", 0

    def records(
        self, start: int, end: int, skip_damaged: bool = False
    ) -> Iterator[WarcRecord]:
        """Yield each record whose gzip member starts in ``[start, end)``, even if it extends past ``end``."""
        end = min(end, self._size)
        offset = self._first_record(start, end) if start else 0
        while offset is not None and offset < end:
            if record := self._record_at(offset):
                yield record
                offset = record.end
            elif skip_damaged:
                offset = self._first_record(offset + 1, end)
            else:
                break
        # The next split skips leading bytes it can't validate, so corruption at the boundary must be detected here.
        if offset is not None and not skip_damaged and not self._continues_from(offset):
            raise CorruptArchiveError(
                f"{self._name} has no valid record at, or shortly after, byte {offset}"
            )

    def _first_record(self, start: int, end: int) -> int | None:
        offset = start
        while offset < end:
            magic_pos = self._bytes_at(offset).find(GZIP_MAGIC)
            if magic_pos < 0:
                offset += _STEP_BYTES - len(GZIP_MAGIC) + 1
            elif offset + magic_pos < end and self._continues_from(offset + magic_pos):
                return offset + magic_pos
            else:
                offset += magic_pos + 1
        return None

    def _continues_from(self, start: int) -> bool:
        """Check that contiguous valid records run from ``start`` to EOF, or span more than the largest stored block.

        One valid record is not enough: a payload may itself be an archive, which deflate then stores verbatim.
        """
        offset = start
        while offset < self._size and offset - start <= _MAX_STORED_BLOCK:
            if not (record := self._record_at(offset)):
                return False
            offset = record.end
        return True

    def _record_at(self, start: int) -> WarcRecord | None:
        """Decode the gzip member at ``start``, or return None if its WARC header, length or checksum is invalid."""
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        content = bytearray()
        offset = start
        header_end, block_end = -1, _MAX_HEADER_BYTES
        while not decompressor.eof:
            compressed = self._bytes_at(offset)
            try:
                content += decompressor.decompress(compressed)
            except zlib.error:
                return None
            offset += len(compressed) - len(decompressor.unused_data)
            if header_end < 0 and (header_end := content.find(BLANK_LINE)) >= 0:
                if not (length_match := _CONTENT_LENGTH.search(content, 0, header_end)):
                    return None
                block_end = header_end + len(BLANK_LINE) + int(length_match[1])
            if (
                not compressed
                or not b"WARC/".startswith(content[:5])
                or len(content) > block_end + len(BLANK_LINE)
            ):
                return None
        if header_end < 0 or len(content) < block_end:
            return None
        view = memoryview(content)
        return WarcRecord(
            start,
            offset,
            bytes(view[:header_end]),
            bytes(view[header_end + len(BLANK_LINE) : block_end]),
        )

    def _bytes_at(self, offset: int) -> bytes:
        chunk_end = min(offset + _STEP_BYTES, self._size)
        if offset < self._buffer_start or chunk_end > self._buffer_start + len(
            self._buffer
        ):
            self._buffer = self._file.read_at(
                min(_BUFFER_BYTES, self._size - offset), offset
            )
            self._buffer_start = offset
        return self._buffer[
            offset - self._buffer_start : chunk_end - self._buffer_start
        ]
