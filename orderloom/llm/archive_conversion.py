"""Convert directories of legacy ARC files to WARC, deduplicating payloads.

The files are read twice. The first pass extracts capture metadata without the payloads and finds the
duplicates. The second converts each file in record order, using its list of duplicate captures.
"""

from __future__ import annotations

import re
import uuid
from datetime import datetime
from hashlib import sha1
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.arc import ArcRecord, iter_arc_records
from orderloom.llm.corpus import settled
from orderloom.llm.tasks import Rows, map_rows
from orderloom.llm.warc import (
    read_archive_files,
    digest,
    format_record,
    gzip_member,
    split_http,
    write_members,
)
from orderloom.operators.keys import first_per_key, skew_join
from orderloom.sources.scratch import materialize

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"
_UNSAFE_URI_CHARS = re.compile(r"[\x00-\x20\x7F]")


def convert_archives(
    spark: SparkSession,
    arc_dir: str,
    warc_dir: str,
    min_revisit_bytes: int = 0,
    prefer: Column | None = None,
) -> None:
    """Convert all ARC files under ``arc_dir`` to WARC files in ``warc_dir``, which must not exist.

    A ``filedesc`` record becomes a ``warcinfo`` record, an HTTP or DNS capture a ``response``, and any other a
    ``resource``. HTTP captures with identical payloads of at least ``min_revisit_bytes`` are deduplicated: one
    remains a response and the rest become ``revisit`` records that keep their own HTTP headers. ``prefer`` is
    the sort order that selects the original, over ``url``, ``date`` and ``http_head`` (default: earliest first).
    Ties, including identical records, are broken by file path and record index. Record ids are derived from
    the same two values, so reruns are deterministic.

    Bytes outside any record are preserved in ``metadata`` records. A block shorter than declared is marked as
    truncated and is never the target of a revisit. Invalid dates fall back to 1970-01-01. Empty payloads
    and empty files get no special handling.
    """
    files = read_archive_files(spark, arc_dir)
    revisits_df = _revisits(
        files, min_revisit_bytes, F.asc("date") if prefer is None else prefer
    )
    write_members(
        map_rows(
            files.join(revisits_df, "path", "left"), _convert_files, "member binary"
        ),
        warc_dir,
    )


@settled
def _revisits(files: DataFrame, min_bytes: int, prefer: Column) -> DataFrame:
    """Return, per file, the ``number`` of each duplicate capture with the original's id, URL and date."""
    schema = "path string, number bigint, id string, url string, date string, http_head string, payload binary"
    captures_df = materialize(
        map_rows(files, lambda rows: _extract_captures(rows, min_bytes), schema),
        "captures",
    )
    originals_df = first_per_key(
        captures_df, ["payload"], [prefer, "path", "number"]
    ).select("payload", "id", "url", "date")
    joined_df = skew_join(
        captures_df.selectExpr("path", "number", "id AS own", "payload"),
        originals_df,
        "payload",
    )
    originals_agg = F.collect_list(F.struct("number", "id", "url", "date")).alias(
        "originals"
    )
    return joined_df.filter("own != id").groupBy("path").agg(originals_agg)


def _extract_captures(files: Rows, min_bytes: int) -> Rows:
    for path, content in files:
        for index, record in enumerate(iter_arc_records(content)):
            http_head, payload = split_http(record.block)
            if (
                record.fields
                and http_head
                and not record.truncated
                and len(payload) >= min_bytes
            ):
                metadata = (
                    path,
                    index,
                    _make_record_id(path, index),
                    _format_target_uri(record),
                    _format_warc_date(record),
                )
                yield *metadata, http_head.decode("latin-1"), sha1(payload).digest()


def _convert_files(files: Rows) -> Rows:
    for path, content, revisits in files:
        originals_by_index = {
            original["number"]: original for original in revisits or ()
        }
        warcinfo_id = None
        for index, record in enumerate(iter_arc_records(content)):
            headers, block = _to_warc_fields_and_block(
                record, originals_by_index.get(index)
            )
            headers |= {
                "WARC-Record-ID": _make_record_id(path, index),
                "WARC-Date": _format_warc_date(record),
            }
            if record.describes_file:
                warcinfo_id = headers["WARC-Record-ID"]
            else:
                headers |= {
                    "WARC-Warcinfo-ID": warcinfo_id,
                    "WARC-Truncated": "unspecified" if record.truncated else None,
                }
            yield (gzip_member(format_record(headers, block)),)


def _to_warc_fields_and_block(
    record: ArcRecord, original: dict | None
) -> tuple[dict[str, str | None], bytes]:
    """Return the type-specific WARC header fields and the content block for a record."""
    if not record.fields:
        return {
            "WARC-Type": "metadata",
            "Content-Type": "application/octet-stream",
        }, record.block
    if record.describes_file:
        description = " ".join(record.block.decode(errors="replace").split())
        info = f"format: WARC File Format 1.1\r\nconverted-from: {_format_target_uri(record)}\r\ndescription: {description}\r\n"
        return {
            "WARC-Type": "warcinfo",
            "Content-Type": "application/warc-fields",
        }, info.encode()

    http_head, payload = split_http(record.block)
    ip_address = record.fields["ip"]
    headers = {
        "WARC-Type": (
            "response"
            if http_head or record.fields["url"].startswith("dns:")
            else "resource"
        ),
        "WARC-Target-URI": _format_target_uri(record),
        "WARC-IP-Address": None if ip_address in ("-", "0.0.0.0") else ip_address,
        "WARC-Payload-Digest": digest(payload),
        "Content-Type": (
            _HTTP_RESPONSE_CONTENT_TYPE if http_head else record.fields["content_type"]
        ),
    }
    if original is None:
        return headers, record.block
    return (
        headers
        | {
            "WARC-Type": "revisit",
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original["id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
        },
        http_head,
    )


def _make_record_id(path: str, index: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{index}').urn}>"


def _format_target_uri(record: ArcRecord) -> str:
    return _UNSAFE_URI_CHARS.sub(lambda match: quote(match[0]), record.fields["url"])


def _format_warc_date(record: ArcRecord) -> str:
    """Convert a 14-digit UTC ARC date to ISO 8601. Old crawlers wrote fewer digits, and some added milliseconds."""
    digits = record.fields.get("date", "")[:14]
    digits += "00000101000000"[len(digits) :]
    try:
        return datetime.fromisoformat(f"{digits[:8]}T{digits[8:]}").isoformat() + "Z"
    except ValueError:
        return _UNKNOWN_DATE
