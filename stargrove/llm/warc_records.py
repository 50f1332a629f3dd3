"""Read and write WARC 1.1 records (ISO 28500), uncompressed or with one gzip member per record.

Members written by this module store their length in the gzip ``sl`` (skip length) extra field,
which lets a reader skip a record after decompressing only its header.
"""

import gzip
import io
import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from contextlib import suppress
from typing import BinaryIO
from urllib.parse import quote

# Guard against decompression bombs: a few malicious kilobytes could exhaust a task's memory.
LARGEST_INFLATED_BYTES = 2**28

_LINE_END = b"\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with a single extra field holding two lengths: that of the whole member and that
# of the uncompressed record.
_MEMBER_HEADER_FORMAT = "<4s6x6sII"
_MEMBER_HEADER_BYTES = struct.calcsize(_MEMBER_HEADER_FORMAT)
_HAS_EXTRA = _GZIP_MAGIC + b"\x08\x04"
_SKIP_LENGTHS = b"\x0c\x00sl\x08\x00"
_MAX_HEADER_LINE_BYTES = 2**20
_MEMBER_START = _GZIP_MAGIC + b"\x08"
# Deflate stores incompressible data verbatim, in blocks of at most this size.
_MAX_STORED_BLOCK_BYTES = 2**16
_BUFFER_BYTES = 2**18
_TRUNCATED_MESSAGE = "the archive ends within a record"


class Record:
    """A WARC record whose header is parsed eagerly and whose content block is read lazily."""

    def __init__(self, stream: BinaryIO, version_line: bytes) -> None:
        if not version_line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version_line[:40]!r}")
        self.headers, _ = _read_fields(stream)
        self.unread = int(self.headers.get("content-length", ""))
        if self.unread < 0:
            raise ValueError("a record declares a negative length")
        self._stream = stream

    def read_http_head(self) -> tuple[int | None, dict[str, str]]:
        """Read the HTTP status and headers, or return ``(None, {})`` for a non-HTTP record."""
        if (
            not self.headers.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return None, {}
        first_line = self._stream.readline(min(self.unread, _MAX_HEADER_LINE_BYTES))
        fields, bytes_read = _read_fields(self._stream, self.unread - len(first_line))
        self.unread -= len(first_line) + bytes_read
        status = b"".join(first_line.split()[1:2])
        return int(status) if len(status) == 3 and status.isdigit() else None, fields

    def read_rest(self) -> bytes:
        """Read the remaining bytes of the record's content block."""
        data = self._stream.read(self.unread)
        if len(data) < self.unread:
            raise EOFError(_TRUNCATED_MESSAGE)
        self.unread = 0
        return data


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Yield records from a seekable archive. Each is readable only until the iterator advances."""
    start, file_size = 0, file.seek(0, io.SEEK_END)
    while member_length := _read_skip_length(file, start):
        if start + member_length > file_size:
            raise EOFError(_TRUNCATED_MESSAGE)
        yield from _iter_records(
            io.BufferedReader(_GzipMember(file), 512), only_first=True
        )
        start += member_length
    file.seek(start)
    is_compressed = file.read(2) == _GZIP_MAGIC
    file.seek(start)
    yield from _iter_records(gzip.GzipFile(fileobj=file) if is_compressed else file)


def read_records_in_range(file: BinaryIO, start: int, stop: int) -> Iterator[Record]:
    """Yield the records in a byte range. Ranges that partition a file yield each record once.

    Both boundaries advance to the next gzip member that starts a record. An archive without such
    members is therefore read entirely by the range that starts at offset 0.
    """
    file = io.BufferedReader(file, _BUFFER_BYTES)
    file_size = file.seek(0, io.SEEK_END)
    aligned_start = start and _find_next_record(file, start, stop)
    if aligned_start < stop:
        file_slice = _FileSlice(
            file, aligned_start, _find_next_record(file, stop, file_size)
        )
        yield from read_records(io.BufferedReader(file_slice, _BUFFER_BYTES))


def decode_body(body: bytes, http_headers: Mapping[str, str]) -> bytes:
    """Decode an HTTP body's chunked transfer encoding and gzip or zlib content encoding.

    An encoding is left in place if it is malformed or decompresses to more than
    ``LARGEST_INFLATED_BYTES``.
    """
    if "chunked" in http_headers.get("transfer-encoding", "").lower():
        with suppress(OverflowError, ValueError):
            body = b"".join(_iter_http_chunks(io.BytesIO(body)))
    if http_headers.get("content-encoding", "").lower() in (
        "gzip",
        "x-gzip",
        "deflate",
    ):
        decompressor = zlib.decompressobj(32 + zlib.MAX_WBITS)
        with suppress(zlib.error):
            decompressed = decompressor.decompress(body, LARGEST_INFLATED_BYTES)
            body = decompressed if decompressor.eof else body
    return body


def encode_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, omitting ``None`` values and escaping line breaks."""
    escapes = {ord(char): quote(char) for char in "\r\n"}
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    lines = (line if line.isprintable() else line.translate(escapes) for line in lines)
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def compress_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize and compress a record as a single gzip member."""
    record = (
        encode_header("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + 2 * _LINE_END
    )
    compressed = zlib.compress(record, level, -zlib.MAX_WBITS)
    body = compressed + struct.pack("<II", zlib.crc32(record), len(record))
    lengths = (_MEMBER_HEADER_BYTES + len(body), len(record))
    return (
        struct.pack(_MEMBER_HEADER_FORMAT, _HAS_EXTRA, _SKIP_LENGTHS, *lengths) + body
    )


class _GzipMember(io.RawIOBase):
    """A stream that lazily decompresses the gzip member at a file's current position."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not (data or self._inflater.eof):
            compressed = self._inflater.unconsumed_tail or self._file.read(
                max(len(buffer), 4096)
            )
            data = self._inflater.decompress(compressed, len(buffer))
            if not (compressed or data):
                raise EOFError(_TRUNCATED_MESSAGE)
        buffer[: len(data)] = data
        return len(data)

    def skip(self) -> None:
        """Validate the rest of the member and position the file immediately after it."""
        while self.read(io.DEFAULT_BUFFER_SIZE):
            pass
        self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)


class _FileSlice(io.RawIOBase):
    """A seekable, file-like view of the byte range ``[start, stop)``."""

    def __init__(self, file: BinaryIO, start: int, stop: int) -> None:
        self._file = file
        self._start = start
        self._stop = stop
        file.seek(start)

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        origin = (self._start, self._file.tell(), self._stop)[whence]
        return self._file.seek(origin + offset) - self._start

    def readinto(self, buffer: memoryview) -> int:
        return self._file.readinto(buffer[: max(self._stop - self._file.tell(), 0)])


def _find_next_record(file: io.BufferedReader, start: int, stop: int) -> int:
    """Return the first offset in ``[start, stop)`` where a member starts a record, or ``stop``."""
    file.seek(0)
    if file.read(2) == _GZIP_MAGIC:
        for offset in range(start, stop, _BUFFER_BYTES):
            file.seek(offset)
            window = file.read(
                min(_BUFFER_BYTES, stop - offset) + len(_MEMBER_START) - 1
            )
            for match in re.finditer(_MEMBER_START, window):
                if _is_record_start(file, offset + match.start()):
                    return offset + match.start()
    return stop


def _is_record_start(file: io.BufferedReader, start: int) -> bool:
    """Check that ``start`` begins a top-level record, not one from an archive nested in a payload.

    A nested archive appears verbatim only within a deflate stored block. To rule that out, require
    consecutive valid members that span more than one such block or reach the end of the file.
    """
    file.seek(start)
    try:
        if io.BufferedReader(_GzipMember(file), 512).read(5) != b"WARC/":
            return False
        file.seek(start)
        while file.tell() - start <= _MAX_STORED_BLOCK_BYTES and file.peek(1):
            _GzipMember(file).skip()
    except (EOFError, zlib.error):
        return False
    return True


def _read_skip_length(file: BinaryIO, start: int) -> int:
    """Return the skip length of the member at ``start`` (0 if absent) and rewind to ``start``."""
    file.seek(start)
    header = file.read(_MEMBER_HEADER_BYTES).ljust(_MEMBER_HEADER_BYTES)
    file.seek(start)
    flags, extra, length, _ = struct.unpack(_MEMBER_HEADER_FORMAT, header)
    return length if (flags, extra) == (_HAS_EXTRA, _SKIP_LENGTHS) else 0


def _iter_records(stream: BinaryIO, only_first: bool = False) -> Iterator[Record]:
    while line := stream.readline(_MAX_HEADER_LINE_BYTES):
        if line.strip():
            record = Record(stream, line)
            yield record
            if record.unread:
                if only_first:
                    return
                # Seeking past EOF does not raise, so read the last byte to detect truncation.
                stream.seek(record.unread - 1, io.SEEK_CUR)
                if not stream.read(1):
                    raise EOFError(_TRUNCATED_MESSAGE)


def _read_fields(
    stream: BinaryIO, max_bytes: int = 2**63 - 1
) -> tuple[dict[str, str], int]:
    """Parse headers up to a blank line; return them by lowercase name, with the byte count."""
    fields, name, bytes_read = {}, "", 0
    while line := stream.readline(max_bytes - bytes_read):
        bytes_read += len(line)
        text = line.decode(errors="replace").strip(" \t\r\n")
        if not text:
            break
        if line[0] in b" \t" and name:
            fields[name] += f" {text}"
        else:
            name, _, value = text.partition(":")
            name, value = name.lower(), value.lstrip(" \t")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields, bytes_read


def _iter_http_chunks(body: BinaryIO) -> Iterator[bytes]:
    while chunk_size := int(body.readline().partition(b";")[0], 16):
        yield body.read(chunk_size)
        body.readline()
