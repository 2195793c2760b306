"""Encode and parse WARC 1.1 records (ISO 28500), either uncompressed or with one gzip member per record."""

import io
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

Headers = dict[str, str]

GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with one extra field, "ML", whose eight bytes hold the member's length. Other readers ignore the field.
SIZED_GZIP_HEADER = (
    GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff" + b"\x0c\x00" + b"ML\x08\x00"
)
LENGTH_BYTES = 8
COMPRESSION_LEVEL = 1
HEADER_BYTES = 512
READ_BYTES = 8192


class WarcError(ValueError):
    """Raised when an archive is truncated or malformed."""


def encode_record(headers: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialise a record with a computed `Content-Length`. Null headers are omitted, and CR/LF in headers is escaped."""
    lines = (
        f"{name}: {value}"
        for name, value in headers
        if value is not None and name.lower() != "content-length"
    )
    escaped = (line.replace("\r", "%0D").replace("\n", "%0A") for line in lines)
    header_text = "\r\n".join(["WARC/1.1", *escaped, f"Content-Length: {len(block)}"])
    return b"".join([header_text.encode(), b"\r\n\r\n", block, b"\r\n\r\n"])


def gzip_member(record: bytes) -> bytes:
    """Compress a record into a gzip member that stores its own length, so readers can skip it without decompressing."""
    body = zlib.compress(record, COMPRESSION_LEVEL, -zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)
    length = len(SIZED_GZIP_HEADER) + LENGTH_BYTES + len(body) + len(trailer)
    return b"".join(
        [SIZED_GZIP_HEADER, length.to_bytes(LENGTH_BYTES, "little"), body, trailer]
    )


def scan_records(
    file: BinaryIO, needs_block: Callable[[Headers], bool]
) -> Iterator[tuple[Headers, bytes | None]]:
    """Yield each record's headers, with lowercased names, and its block, or None if `needs_block` returns false.

    Unneeded blocks are skipped with a seek, unless they are in a gzip member that does not store its length.
    """
    while True:
        start = file.tell()
        prefix = file.read(len(SIZED_GZIP_HEADER) + LENGTH_BYTES)
        if not prefix:
            return
        file.seek(start)
        stream = (
            io.BufferedReader(_GzipMemberReader(file), HEADER_BYTES)
            if prefix.startswith(GZIP_MAGIC)
            else file
        )
        while (headers := _read_headers(stream)) is not None:
            length = int(headers["content-length"])
            if needs_block(headers):
                yield headers, _read_exactly(stream, length)
                continue
            yield headers, None
            if prefix.startswith(SIZED_GZIP_HEADER):
                file.seek(start)
                _skip(file, int.from_bytes(prefix[-LENGTH_BYTES:], "little"))
                break
            _skip(stream, length)


def extract_payload(headers: Headers, block: bytes) -> bytes:
    """Return the raw body if the block is an HTTP message, otherwise the whole block."""
    return (
        block.partition(b"\r\n\r\n")[2]
        if headers.get("content-type", "").startswith("application/http")
        else block
    )


class _GzipMemberReader(io.RawIOBase):
    """Decompresses the gzip member at the file's current position. At EOF, the file is positioned just after it."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        decompressed = b""
        while not decompressed and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(READ_BYTES)
            if not compressed:
                raise WarcError("the file ends inside a gzip member")
            decompressed = self._inflater.decompress(compressed, len(buffer))
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)


def _read_headers(stream: BinaryIO) -> Headers | None:
    while (line := stream.readline(READ_BYTES)) in (b"\r\n", b"\n"):
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise WarcError(f"a record starts with {line[:20]!r}")
    headers, name = {}, ""
    while header_line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if header_line[0] in " \t" and name:
            headers[name] += " " + header_line.strip()
        else:
            name, _, value = header_line.partition(":")
            name = name.lower()
            headers[name] = value.strip()
    if not headers.get("content-length", "").isdecimal():
        raise WarcError("a record has no Content-Length")
    return headers


def _read_exactly(stream: BinaryIO, num_bytes: int) -> bytes:
    content = stream.read(num_bytes)
    if len(content) < num_bytes:
        raise WarcError("the file ends inside a record")
    return content


def _skip(stream: BinaryIO, num_bytes: int) -> None:
    if stream.seekable() and num_bytes:
        stream.seek(num_bytes - 1, io.SEEK_CUR)
        num_bytes = 1
    while num_bytes:
        num_bytes -= len(_read_exactly(stream, min(num_bytes, READ_BYTES)))
