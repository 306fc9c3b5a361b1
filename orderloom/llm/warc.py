"""Read and write WARC 1.1 files (ISO 28500)."""

from __future__ import annotations

import gzip
import re
from base64 import b32encode
from collections.abc import Iterator, Mapping
from hashlib import sha1

from pyspark.sql import DataFrame, SparkSession

from orderloom.llm.arc import open_archive
from orderloom.llm.tasks import Rows, map_rows

_GZIP_LEVEL = 1
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")
_RECORD_END = b"\r\n\r\n"

# Maps ``read_warc`` output columns to WARC header fields.
_HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
    "truncated": "warc-truncated",
}


def digest(data: bytes) -> str:
    return "sha1:" + b32encode(sha1(data).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its head (including the blank line) and payload. Non-HTTP blocks are all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = match.end() if (match := _HTTP_HEADER_END.search(block)) else len(block)
    return block[:end], block[end:]


def format_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers set to None and adding the block digest and content length."""
    fields = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + _RECORD_END


def gzip_member(record: bytes) -> bytes:
    """Compress a record as a separate gzip member so that readers can seek to it.

    The result always ends with a zero byte, as ``write_members`` requires.
    """
    member = gzip.compress(record, _GZIP_LEVEL, mtime=0)
    # A member ends with its uncompressed size, whose last byte is zero below 16 MiB. Otherwise, append an empty member.
    return member if member.endswith(b"\0") else member + gzip.compress(b"", mtime=0)


def write_members(members: DataFrame, output_dir: str) -> None:
    """Write the gzip ``member`` column as one archive per partition, using Spark's default part file names.

    Using Spark's text writer makes the output atomic on any file system, regardless of task retries.
    Each member's trailing zero byte doubles as the line separator.
    """
    lines = members.selectExpr(
        "CAST(substring(member, 1, length(member) - 1) AS string)"
    )
    lines.write.text(output_dir, lineSep="\0")


def read_archive_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read the ``path`` and ``content`` of each file.

    A task holds one file at a time, still compressed. Spark limits each file to 2 GB.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(input_dir)
        .select("path", "content")
    )


def iter_warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers, keyed by lowercase name, and its content block."""
    stream = open_archive(content)
    while line := stream.readline():
        if line.strip():
            if not line.startswith(b"WARC/"):
                raise ValueError(f"expected a WARC record, found {line[:40]!r}")
            fields = (
                field.decode().partition(":")
                for field in iter(lambda: stream.readline().strip(), b"")
            )
            headers = {name.lower(): value.strip() for name, _, value in fields}
            yield headers, stream.read(int(headers["content-length"]))


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read WARC files into one row per record, with its main headers, ``http_head`` and ``payload``.

    ``intact`` is false if the record has a block digest that does not match its content.
    """

    def parse_files(files: Rows) -> Rows:
        for path, content in files:
            for headers, block in iter_warc_records(content):
                head, payload = split_http(block)
                intact = headers.get("warc-block-digest") in (None, digest(block))
                yield path, *map(headers.get, _HEADER_COLUMNS.values()), head.decode(
                    "latin-1"
                ), payload, intact

    fields = ", ".join(
        f"{name} string" for name in ("path", *_HEADER_COLUMNS, "http_head")
    )
    return map_rows(
        read_archive_files(spark, input_dir),
        parse_files,
        f"{fields}, payload binary, intact boolean",
    )
