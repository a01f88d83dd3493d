"""Stream reader for plain or gzipped archives, with lookahead and recovery from corrupt gzip members."""

import io
import zlib
from collections.abc import Iterator
from typing import BinaryIO

# The gzip magic number, followed by its only compression method (deflate).
_GZIP_MAGIC = b"\x1f\x8b\x08"
_READ_BYTES = 256 * 1024
# Deflate's maximum compression ratio is about 1000:1, so a chunk decompresses to about 16 MiB at most.
_COMPRESSED_CHUNK_BYTES = 16 * 1024


class CorruptGzipMemberError(Exception):
    """Raised when a gzip member cannot be decompressed. The stream resumes at the next member."""


def _find_next_member(raw: BinaryIO, start: int) -> int | None:
    """Return the offset of the first gzip magic bytes at or after `start`, or None if there are none."""
    while True:
        raw.seek(start)
        window = raw.read(_COMPRESSED_CHUNK_BYTES + len(_GZIP_MAGIC) - 1)
        if (index := window.find(_GZIP_MAGIC)) >= 0:
            return start + index
        if len(window) <= _COMPRESSED_CHUNK_BYTES:
            return None
        start += _COMPRESSED_CHUNK_BYTES


def _decompress_member(raw: BinaryIO, start: int) -> Iterator[bytes]:
    """Yield a member's decompressed chunks. The last one requires a valid checksum, unless the file is truncated."""
    raw.seek(start)
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    pending = b""
    while not decompressor.eof and (compressed := raw.read(_COMPRESSED_CHUNK_BYTES)):
        if chunk := decompressor.decompress(compressed):
            yield pending
            pending = chunk
    if decompressor.eof or _find_next_member(raw, start + 1) is None:
        yield pending
    if not decompressor.eof:
        raise zlib.error("The member has no end.")
    raw.seek(-len(decompressor.unused_data), io.SEEK_CUR)


def _decompress_members(raw: BinaryIO) -> Iterator[bytes | None]:
    """Yield the decompressed chunks of all members, and None for each corrupt one. Skip zero padding between them."""
    while first_byte := raw.read(1):
        if first_byte == b"\0":
            continue
        start = raw.tell() - 1
        try:
            yield from filter(None, _decompress_member(raw, start))
        except zlib.error:
            yield None
            if (start := _find_next_member(raw, start + 1)) is None:
                return
            raw.seek(start)


class ArchiveStream:
    """Decompressed byte stream over a seekable file. `offset` counts consumed bytes; peeking does not advance it.

    Any read or peek that reaches a corrupt member discards the lookahead buffer and raises `CorruptGzipMemberError`.
    """

    def __init__(self, file: BinaryIO):
        raw = io.BufferedReader(file, _READ_BYTES)
        is_gzipped = raw.peek().startswith(_GZIP_MAGIC)
        self._pieces = (
            _decompress_members(raw)
            if is_gzipped
            else iter(lambda: raw.read(_READ_BYTES), b"")
        )
        self._ahead = bytearray()
        self.offset = 0

    def holds(self, length: int) -> bool:
        """Return whether at least `length` bytes remain. An invalid length never buffers more than the file's data."""
        while len(self._ahead) < length:
            if not self._read_on():
                return False
        return True

    def line_at(self, start: int) -> bytes:
        """Peek at the bytes from relative offset `start` through the next line feed. Return empty bytes at EOF."""
        search_start = start
        while not (end := self._ahead.find(b"\n", search_start) + 1):
            search_start = max(start, len(self._ahead))
            if not self._read_on():
                return bytes(self._ahead[start:])
        return bytes(self._ahead[start:end])

    def take(self, length: int) -> bytes:
        """Consume and return up to `length` bytes from the lookahead buffer."""
        data = bytes(memoryview(self._ahead)[:length])
        del self._ahead[:length]
        self.offset += len(data)
        return data

    def take_line(self) -> bytes:
        return self.take(len(self.line_at(0)))

    def _read_on(self) -> bool:
        chunk = next(self._pieces, b"")
        if chunk is None:
            self.take(len(self._ahead))
            raise CorruptGzipMemberError
        self._ahead += chunk
        return bool(chunk)
