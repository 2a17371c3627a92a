"""Encode WARC records (ISO 28500) as gzip members and read them from any file offset."""

import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_FORMAT = 16 + zlib.MAX_WBITS
VERSION_START = b"WARC/"
BLANK_LINE = b"\r\n\r\n"
REQUIRED_FIELDS = {"warc-type", "warc-record-id", "content-length"}

# Bytes fetched per storage request, and bytes scanned or decompressed per step.
FETCH_BYTES = 1 << 21
READ_BYTES = 1 << 14

# An archive nested in a payload can appear verbatim in a stored (uncompressed) DEFLATE block. Such
# a block holds at most this many bytes, so a longer contiguous run of members must be top-level.
MAX_STORED_BLOCK_BYTES = 65_535


class CorruptArchiveError(ValueError):
    """Raised when a record is followed by neither a valid record nor the end of the file."""


@dataclass(frozen=True)
class Record:
    """A WARC record's byte range, header fields (keyed by lower-case name) and content block."""

    offset: int
    end: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The block without its HTTP header. Transfer and content encodings are not decoded."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block


class _ReadAheadBuffer:
    """Buffers large reads so that small reads do not each cost a request to remote storage."""

    def __init__(self, file: pa.NativeFile):
        self.size = file.size()
        self._file, self._start, self._data = file, 0, b""

    def read_at(self, n_bytes: int, offset: int) -> bytes:
        if offset < self._start or min(offset + n_bytes, self.size) > self._start + len(
            self._data
        ):
            self._start, self._data = offset, self._file.read_at(FETCH_BYTES, offset)
        return self._data[offset - self._start : offset - self._start + n_bytes]


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as one gzip member.

    Null fields are omitted, and line breaks within fields are percent-encoded.
    """
    fields = {**fields, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    escaped_lines = (line.replace("\r", "%0D").replace("\n", "%0A") for line in lines)
    header = "\r\n".join(["WARC/1.1", *escaped_lines])
    compressor = zlib.compressobj(wbits=GZIP_FORMAT)
    return (
        compressor.compress(header.encode() + BLANK_LINE + block + BLANK_LINE)
        + compressor.flush()
    )


def read_records_in_range(
    archive: pa.NativeFile, start: int, end: int
) -> Iterator[Record]:
    """Yield the records that start in the byte range ``[start, end)``.

    Reads slightly past ``end`` to report corruption just after the range. The next split would
    mistake the records before the corruption for a nested archive and silently skip them.
    """
    file = _ReadAheadBuffer(archive)
    position = _find_first_record_offset(file, start, end) if start else 0
    if position is None:
        return
    for record in _iter_consecutive_records(file, position):
        if record.offset >= end:
            break
        position = record.end
        yield record
    if position < min(end, file.size) or not _is_top_level_record(file, position):
        raise CorruptArchiveError(
            f"no valid record follows, at or shortly after byte {position}"
        )


def _find_first_record_offset(
    file: _ReadAheadBuffer, start: int, end: int
) -> int | None:
    for offset in range(start, end, READ_BYTES):
        chunk = file.read_at(
            min(READ_BYTES, end - offset) + len(GZIP_MAGIC) - 1, offset
        )
        magic_index = -1
        while (magic_index := chunk.find(GZIP_MAGIC, magic_index + 1)) >= 0:
            if _is_top_level_record(file, offset + magic_index):
                return offset + magic_index
    return None


def _is_top_level_record(file: _ReadAheadBuffer, offset: int) -> bool:
    min_end = min(offset + MAX_STORED_BLOCK_BYTES + 1, file.size)
    return offset == min_end or any(
        record.end >= min_end for record in _iter_consecutive_records(file, offset)
    )


def _iter_consecutive_records(file: _ReadAheadBuffer, offset: int) -> Iterator[Record]:
    """Yield consecutive records from ``offset``, stopping at invalid data or end of file."""
    leftover = b""
    while True:
        decompressor = zlib.decompressobj(GZIP_FORMAT)
        content = bytearray()
        position = offset
        while not decompressor.eof:
            chunk = leftover or file.read_at(READ_BYTES, position)
            leftover = b""
            position += len(chunk)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return
            if not chunk or not VERSION_START.startswith(content[: len(VERSION_START)]):
                return
        leftover = decompressor.unused_data
        record = _parse_record(bytes(content), offset, position - len(leftover))
        if record is None:
            return
        yield record
        offset = record.end


def _parse_record(content: bytes, offset: int, end: int) -> Record | None:
    header, _, body = content.partition(BLANK_LINE)
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
    if not REQUIRED_FIELDS <= fields.keys() or not fields["content-length"].isdecimal():
        return None
    length = int(fields["content-length"])
    has_valid_length = length <= len(body) and not body[length:].strip(b"\r\n")
    return Record(offset, end, fields, body[:length]) if has_valid_length else None
