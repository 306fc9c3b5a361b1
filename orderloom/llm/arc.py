"""Reader for versions 1 and 2 of the ARC format, the predecessor of WARC."""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

# Record header fields, keyed by the version that the file declares.
HEADER_FIELDS = {
    1: ("url", "ip", "date", "content_type", "length"),
    2: (
        "url",
        "ip",
        "date",
        "content_type",
        "status",
        "checksum",
        "location",
        "offset",
        "filename",
        "length",
    ),
}
# Old crawlers left spaces in URLs and content types.
_SPACED_FIELD_PATTERN = rb"[^ \n]*(?: [^ \n]*)*?"
_FIELD_PATTERNS = {
    "url": _SPACED_FIELD_PATTERN,
    "date": rb"\d{4,17}",
    "content_type": _SPACED_FIELD_PATTERN,
    "length": rb"\d{1,18}",
}
_HEADER_PATTERNS = {
    version: re.compile(
        b" ".join(b"(%s)" % _FIELD_PATTERNS.get(name, rb"\S+") for name in names)
        + rb"\r?\n"
    )
    for version, names in HEADER_FIELDS.items()
}
_FILEDESC_PREFIX = "filedesc:"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_BUFFER_BYTES = 1 << 15
_READ_BYTES = 1 << 24


class ArcRecord(NamedTuple):
    """A record's header fields and content block. ``fields`` is empty for bytes outside any record."""

    fields: dict[str, str]
    block: bytes
    truncated: bool = False

    @property
    def describes_file(self) -> bool:
        return self.fields.get("url", "").startswith(_FILEDESC_PREFIX)


def open_archive(content: bytes) -> BinaryIO:
    """Open a stream over an archive that is uncompressed, gzipped as a whole or gzipped per record."""
    stream = io.BytesIO(content)
    return (
        io.BufferedReader(_MultiMemberGzipReader(stream), _BUFFER_BYTES)
        if content.startswith(b"\x1f\x8b")
        else stream
    )


class _MultiMemberGzipReader(io.RawIOBase):
    """Read concatenated gzip members as one stream. With one member per record, ``gzip.GzipFile`` is twice as slow."""

    def __init__(self, source: BinaryIO) -> None:
        self._source = source
        self._member = zlib.decompressobj(_GZIP_FORMAT)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while True:
            unconsumed = (
                self._member.unused_data
                if self._member.eof
                else self._member.unconsumed_tail
            )
            compressed = unconsumed or self._source.read(_BUFFER_BYTES)
            if self._member.eof:
                if not compressed:
                    return 0
                self._member = zlib.decompressobj(_GZIP_FORMAT)
            if data := self._member.decompress(compressed, len(buffer)):
                buffer[: len(data)] = data
                return len(data)
            if not compressed and not self._member.eof:
                raise EOFError("the archive ends inside a gzip member")


def iter_arc_records(content: bytes) -> Iterator[ArcRecord]:
    """Yield the records of an ARC file, reading each block to its declared length regardless of content.

    Each ``filedesc`` record sets the version of subsequent headers, so files may be concatenated. After
    malformed data, parsing resumes at the next header line. A decompression failure yields a truncated record.
    """
    stream = open_archive(content)
    version = 1
    unparsed = bytearray()
    try:
        while line := stream.readline():
            fields = _parse_header(line, version)
            if fields is None:
                unparsed += line
                continue
            if unparsed.strip():
                yield ArcRecord({}, bytes(unparsed))
            unparsed.clear()
            record = ArcRecord(fields, *_block(stream, int(fields["length"])))
            if record.describes_file:
                version = 2 if record.block.startswith(b"2 ") else 1
            yield record
    except (EOFError, zlib.error):
        yield ArcRecord({}, bytes(unparsed), truncated=True)
    else:
        if unparsed.strip():
            yield ArcRecord({}, bytes(unparsed))


def _parse_header(line: bytes, version: int) -> dict[str, str] | None:
    """Parse a header line. A ``filedesc`` header precedes its version declaration, so both layouts are tried."""
    if not line.rstrip()[-1:].isdigit():
        return None
    for layout in (2, 1) if line.startswith(_FILEDESC_PREFIX.encode()) else (version,):
        if match := _HEADER_PATTERNS[layout].fullmatch(line):
            return {
                name: value.decode(errors="replace")
                for name, value in zip(HEADER_FIELDS[layout], match.groups())
            }
    return None


def _block(stream: BinaryIO, length: int) -> tuple[bytes, bool]:
    """Return ``(block, truncated)``, reading in chunks so a corrupt length allocates no more than the file holds."""
    block = bytearray()
    try:
        while len(block) < length and (
            chunk := stream.read1(min(length - len(block), _READ_BYTES))
        ):
            block += chunk
    except (EOFError, zlib.error):
        return bytes(block), True
    return bytes(block), len(block) < length
