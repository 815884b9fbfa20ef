"""Read and write WARC records (ISO 28500), uncompressed or as one gzip member per record."""

import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b"
_RECORD_END = b"\r\n\r\n"

# A gzip header with one extra field, "LN", holding the member's compressed and uncompressed sizes.
# Other readers ignore the field; ours uses it to skip a member without decompressing it.
_MEMBER_HEADER = (
    _GZIP_MAGIC + b"\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sH", 20, b"LN", 16)
)
_LENGTHS_FORMAT = "<QQ"
_HEADER_SIZE = len(_MEMBER_HEADER) + struct.calcsize(_LENGTHS_FORMAT)

_LINE_CHUNK_BYTES = 512
_CHUNK_BYTES = 1 << 16
_MAX_LINE_BYTES = 1 << 26


class CorruptArchive(ValueError):
    """Raised when a file is not a WARC archive, or is corrupt or truncated."""


def encode_record(
    headers: Iterable[tuple[str, str]], block: bytes, level: int
) -> bytes:
    """Encode a record as a gzip member, adding ``Content-Length`` and escaping CR/LF in headers."""
    fields = [
        (name, value) for name, value in headers if name.lower() != "content-length"
    ]
    lines = [
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in [*fields, ("Content-Length", len(block))]
        if value is not None
    ]
    record = "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + _RECORD_END
    compressed = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)
    lengths = struct.pack(
        _LENGTHS_FORMAT, _HEADER_SIZE + len(compressed) + len(trailer), len(record)
    )
    return b"".join((_MEMBER_HEADER, lengths, compressed, trailer))


def read_records(
    file: BinaryIO, should_read_block: Callable[[dict[str, str]], bool]
) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield each record's headers (names lowercased) and its block, or ``None`` if skipped."""
    stream = _Stream(file)
    while line := stream.line():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchive(f"A record starts with {line[:40]!r}")
        headers = _read_headers(stream)
        if not headers.get("content-length", "").isdecimal():
            raise CorruptArchive("A record has no valid Content-Length")
        size = int(headers["content-length"])
        yield headers, (
            stream.take(size) if should_read_block(headers) else stream.skip(size)
        )


def _read_headers(stream: "_Stream") -> dict[str, str]:
    """Parse headers, joining folded lines with a space and repeated headers with a comma."""
    headers, name = {}, None
    while line := stream.line().decode(errors="replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name, value = name.lower(), value.strip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


class _Stream:
    """Buffered reader over a seekable file that decompresses on demand."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._file_size = file.seek(0, 2)
        file.seek(0)
        self._compressed = file.read(2) == _GZIP_MAGIC
        file.seek(0)
        self._buffer = bytearray()
        self._inflater = None
        self._input = b""
        # End offset of the current gzip member, if known, and its remaining uncompressed bytes.
        self._member_end = None
        self._member_rest = 0

    def line(self) -> bytes:
        scanned = 0
        while (end := self._buffer.find(b"\n", scanned)) < 0:
            scanned = len(self._buffer)
            if scanned > _MAX_LINE_BYTES:
                raise CorruptArchive("A header line does not end")
            if not self._fill(max(_LINE_CHUNK_BYTES, scanned)):
                return self.take(scanned)
        return self.take(end + 1)

    def take(self, size: int) -> bytes:
        while len(self._buffer) < size:
            if not self._fill(size - len(self._buffer)):
                raise CorruptArchive("The file ends inside a record")
        data = bytes(self._buffer[:size])
        del self._buffer[:size]
        return data

    def skip(self, size: int) -> None:
        size -= len(self.take(min(size, len(self._buffer))))
        if not self._compressed:
            self._jump(self._file.tell() + size)
        elif (
            self._inflater
            and self._member_end
            and self._member_rest == size + len(_RECORD_END)
        ):
            self._inflater = None
            self._jump(self._member_end)
        else:
            for start in range(0, size, _CHUNK_BYTES):
                self.take(min(_CHUNK_BYTES, size - start))

    def _jump(self, position: int) -> None:
        if position > self._file_size:
            raise CorruptArchive("The file ends inside a record")
        self._file.seek(position)

    def _fill(self, size: int) -> bool:
        """Read up to ``size`` bytes into the buffer. Return ``False`` at end of file."""
        chunk = self._inflate(size) if self._compressed else self._file.read(size)
        self._buffer += chunk
        return bool(chunk)

    def _inflate(self, size: int) -> bytes:
        chunk = b""
        while not chunk and (self._inflater or self._open_member()):
            compressed = self._input or self._file.read(min(size, _CHUNK_BYTES))
            try:
                chunk = self._inflater.decompress(compressed, size)
            except zlib.error as error:
                raise CorruptArchive(str(error)) from error
            self._input = self._inflater.unconsumed_tail
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), 1)
                self._inflater = None
            elif not chunk and not compressed:
                raise CorruptArchive("The file ends inside a gzip member")
        self._member_rest -= len(chunk)
        return chunk

    def _open_member(self) -> bool:
        start = self._file.tell()
        self._input, self._member_end = self._file.read(_HEADER_SIZE), None
        if len(self._input) == _HEADER_SIZE and self._input.startswith(_MEMBER_HEADER):
            member_size, self._member_rest = struct.unpack_from(
                _LENGTHS_FORMAT, self._input, len(_MEMBER_HEADER)
            )
            self._member_end = start + member_size
        if self._input:
            self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        return bool(self._input)
