"""Tests for ARC parsing and conversion to WARC. All captures and corrupt inputs are synthetic."""

import gzip
from base64 import b32encode
from hashlib import sha1

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from orderloom.llm.arc import iter_arc_records
from orderloom.llm.archive_conversion import convert_archives
from orderloom.llm.warc import gzip_member, read_warc
from tests.support import assert_same_rows

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"


def make_arc_record(
    url: str,
    block: bytes,
    version: int = 1,
    date: str = "19961104142103",
    kind: str = "text/html",
) -> bytes:
    v2_fields = (
        " 200 fac069150613fe55599cc7fa88aa089d - 209 old.arc" if version == 2 else ""
    )
    return (
        f"{url} 192.0.2.7 {date} {kind}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def description(version: int) -> bytes:
    return make_arc_record(
        "filedesc://old.arc",
        f"{version} 0 Test\nURL IP-address\n".encode(),
        version,
        kind="text/plain",
    )


@pytest.fixture
def convert(spark, tmp_path):
    def run_conversion(files: dict[str, bytes], **options):
        (tmp_path / "arc").mkdir(exist_ok=True)
        for name, content in files.items():
            (tmp_path / "arc" / name).write_bytes(content)
        convert_archives(
            spark, str(tmp_path / "arc"), str(tmp_path / "warc"), **options
        )
        return read_warc(spark, str(tmp_path / "warc"))

    return run_conversion


def test_filedesc_record_sets_header_format_for_subsequent_records():
    content = (
        description(2)
        + make_arc_record("http://a.example/x y", b"one", 2)
        + description(1)
        + make_arc_record("dns:b", b"two")
    )
    _, v2_record, _, v1_record = iter_arc_records(content)
    assert (v2_record.fields["url"], v2_record.fields["offset"], v2_record.block) == (
        "http://a.example/x y",
        "209",
        b"one",
    )
    assert (list(v1_record.fields), v1_record.block) == (
        ["url", "ip", "date", "content_type", "length"],
        b"two",
    )


def test_declared_length_determines_block_boundary():
    nested_records = (
        b"\n\n"
        + description(2)
        + make_arc_record("http://inner.example/", b"\xff\x00", 2)
    )
    blocks = [
        record.block
        for record in iter_arc_records(
            make_arc_record("ftp://a.example/", nested_records)
            + make_arc_record("ftp://b/", b"")
        )
    ]
    assert blocks == [nested_records, b""]


def test_reports_corrupt_records_and_resumes_parsing():
    truncated_record = make_arc_record("http://b.example/", b"12345").replace(
        b" 5\n", b" 999999999999\n"
    )
    records = list(
        iter_arc_records(
            b"noise\n" + make_arc_record("http://a.example/", b"ok") + truncated_record
        )
    )
    assert [
        (bool(record.fields), record.block, record.truncated) for record in records
    ] == [
        (False, b"noise\n", False),
        (True, b"ok", False),
        (True, b"12345\n", True),
    ]
    valid_record, corrupt_record = iter_arc_records(
        gzip.compress(description(1)) + b"\x1f\x8b garbled"
    )
    assert valid_record.describes_file and corrupt_record.truncated


def test_preserves_payloads_and_converts_duplicates_to_revisits(convert, tmp_path):
    large_payload = bytes(range(256)) * 9000
    plain_records = [
        description(1),
        make_arc_record("http://late.example/", HTTP_HEADER + b"same", date="20010203"),
        make_arc_record("dns:a", b"same"),
    ]
    gzip_records = [
        description(2),
        make_arc_record("http://early.example/a b", HTTP_HEADER + b"same", 2),
        make_arc_record(
            "http://long.example/",
            HTTP_HEADER + large_payload,
            2,
            date="19961399000000",
        ),
        *[make_arc_record("http://empty.example/", HTTP_HEADER, 2)] * 2,
        make_arc_record("ftp://file.example/", b"same", 2),
        b"stray bytes\n",
    ]
    records = convert(
        {
            "a.arc": b"".join(plain_records),
            "b.arc.gz": b"".join(map(gzip.compress, gzip_records)),
            "c.arc": b"",
        }
    )
    capture_date = "1996-11-04T14:21:03Z"
    fallback_date = "1970-01-01T00:00:00Z"
    assert_same_rows(
        records.filter("record_type != 'warcinfo'").select(
            "target_uri", "record_type", "date", "payload"
        ),
        [
            ("http://late.example/", "revisit", "2001-02-03T00:00:00Z", b""),
            ("dns:a", "response", capture_date, b"same"),
            ("http://early.example/a%20b", "response", capture_date, b"same"),
            ("http://long.example/", "response", fallback_date, large_payload),
            ("http://empty.example/", "response", capture_date, b""),
            ("http://empty.example/", "revisit", capture_date, b""),
            ("ftp://file.example/", "resource", capture_date, b"same"),
            (None, "metadata", fallback_date, b"\nstray bytes\n"),
        ],
    )
    records_by_id = {row.record_id: row for row in records.collect()}
    assert len(records_by_id) == 10 and all(
        row.intact for row in records_by_id.values()
    )
    revisit = next(
        row
        for row in records_by_id.values()
        if row.target_uri == "http://late.example/"
    )
    assert records_by_id[revisit.refers_to].target_uri == "http://early.example/a%20b"
    assert (
        revisit.payload_digest == "sha1:" + b32encode(sha1(b"same").digest()).decode()
    )
    assert revisit.http_head == HTTP_HEADER.decode()
    for file in (tmp_path / "warc").glob("part-*"):
        content = gzip.decompress(file.read_bytes())
        assert (
            not content
            or content.startswith(b"WARC/1.1\r\n")
            and content.endswith(b"\r\n\r\n")
        )


def test_preferred_original_and_min_revisit_size_are_configurable(convert):
    captures = [
        make_arc_record(f"http://{host}/{len(body)}", HTTP_HEADER + body)
        for host in "ab"
        for body in (b"123", b"1234")
    ]
    records = convert(
        {"a.arc": b"".join(captures)}, min_revisit_bytes=4, prefer=F.desc("url")
    )
    assert_same_rows(
        records.filter("record_type = 'revisit'").select("target_uri"),
        [("http://a/4",)],
    )


def test_empty_input_yields_no_records_and_existing_output_is_not_overwritten(convert):
    assert convert({}).isEmpty()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        convert({})


def test_gzip_member_ends_with_separator_regardless_of_size():
    for content in (b"", bytes(1 << 24)):
        member = gzip_member(content)
        assert member.endswith(b"\0") and gzip.decompress(member) == content
