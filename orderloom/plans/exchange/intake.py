"""Parse raw file lines into staged records and prepare them for loading into the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.keys import union_all, semi_join
from orderloom.operators.ordering import RowCounter, number_rows
from orderloom.schema import FEED_TYPES, FILE_LINES, STAGING, Table
from orderloom.sources.csv_files import parse_feed_lines
from orderloom.sources.scratch import materialize
from orderloom.sources.warehouse import Warehouse, append

# Senders reuse file names, so the key includes a content hash as well as the file name and line number.
_LINE_KEY = ("file_name", "line_no", "text_hash")
STAGED_RECORDS = Table.of(
    "staged_records",
    _LINE_KEY,
    file_name="string",
    line_no="bigint",
    text_hash="bigint",
    **FEED_TYPES,
)
MALFORMED_LINES = Table("malformed_lines", FILE_LINES.fields, FILE_LINES.key)


def stage_file_lines(warehouse: Warehouse, file_lines: DataFrame) -> DataFrame:
    """Stage well-formed records and quarantine malformed lines with their raw text.

    Lines are deduplicated within and across runs. Different text under an existing file name and line
    number is treated as a new line. Returns the newly parsed lines, both well-formed and malformed.
    """
    staged, malformed = map(
        warehouse.recover().read_or_empty, (STAGED_RECORDS, MALFORMED_LINES)
    )
    existing_keys = union_all(
        lines.select(*_LINE_KEY) for lines in (staged, _keyed(malformed))
    )
    new_lines = _keyed(file_lines.distinct()).join(
        existing_keys, list(_LINE_KEY), "left_anti"
    )
    parsed = parse_feed_lines(new_lines).selectExpr(
        "* EXCEPT (line_text)", "IF(well_formed, NULL, line_text) AS line_text"
    )
    parsed = materialize(parsed, "parsed-lines")
    warehouse.commit(
        append(STAGED_RECORDS, parsed.filter("well_formed")),
        append(MALFORMED_LINES, parsed.filter("NOT well_formed")),
    )
    return parsed.drop("line_text", "text_hash")


def build_delivery_from_files(warehouse: Warehouse, file_lines: DataFrame) -> DataFrame:
    """Stage the given files and return all their well-formed records as a feed ready to load.

    Records are sequenced by file name and line number. They are read from the staging table, so a run
    that failed between staging and loading is safe to retry.
    """
    stage_file_lines(warehouse, file_lines)
    records = semi_join(warehouse.read(STAGED_RECORDS), _keyed(file_lines), _LINE_KEY)
    numbered = number_rows(records, STAGED_RECORDS.key, RowCounter("src_seq"))
    return STAGING.conform(numbered.withColumn("sent_at", F.lit(None)))


def _keyed(lines: DataFrame) -> DataFrame:
    return lines.withColumn("text_hash", F.xxhash64("line_text"))
