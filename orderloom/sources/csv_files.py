"""Lossless CSV reading and writing, and parsing of raw CSV feed lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.ordering import OrderedGroups, running_count
from orderloom.schema import FEED_COLUMNS, FILE_LINES

# By default, Spark escapes with a backslash and trims the padding from formatted amounts.
_CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}
_CSV_FILE_OPTIONS = {
    **_CSV_DIALECT,
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
}

# Fields may contain line breaks, so files are not splittable on read. This limit keeps each file small.
RECORDS_PER_FILE = 1_000_000

_HEADER_PATTERN = r'\A(ORDER_REF(,|\z)|"ORDER_REF(",|"?\z))'
_FIELD_PATTERN = r'(?>"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_RECORD_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(FEED_COLUMNS) - 1}}}\z"
)


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV with a header, nulls as empty fields, quotes escaped by doubling, and whitespace preserved."""
    rows.write.options(**_CSV_FILE_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE).csv(
        path
    )


def read_csv(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read CSV written by :func:`write_csv`. A header that does not match the schema is an error."""
    return (
        spark.read.schema(ddl)
        .options(
            **_CSV_FILE_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
        )
        .csv(path)
    )


def read_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every line of the text files in a folder, with its ``file_name`` and ``line_no``.

    A large file is read in several splits, so lines are ordered by split offset, then by position within the split.
    """
    lines_df = spark.read.text(folder).select(
        "_metadata.file_path",
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line_text"),
    )
    lines_by_file = OrderedGroups.of(
        lines_df, ["file_path"], ["file_block_start", "position"]
    )
    return FILE_LINES.conform(lines_by_file.with_running(line_no=running_count()).rows)


def is_record() -> Column:
    """Return a predicate that is false or null for empty lines and CSV headers anywhere in a file."""
    return (F.col("line_text") != "") & ~F.col("line_text").rlike(_HEADER_PATTERN)


def parse_feed_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each record's ``line_text`` into the feed columns, and add a ``well_formed`` flag.

    A record is well formed if it has exactly one field per column. Otherwise the columns are null,
    since fields cannot be reliably mapped to them. Only well-formed lines reach the CSV parser,
    which would fail the whole job on a line that exceeds its column limit.
    """
    line = F.col("line_text")
    # An unterminated quoted field extends to the end of the line.
    terminated_line = F.concat(line, F.lit('"'))
    validated_line = (
        F.when(line.rlike(_RECORD_PATTERN), line)
        .when(terminated_line.rlike(_RECORD_PATTERN), terminated_line)
        .otherwise("")
    )
    record = F.from_csv(
        "_checked", ", ".join(f"{name} string" for name in FEED_COLUMNS), _CSV_DIALECT
    )
    return (
        lines_df.filter(is_record())
        .withColumn("_checked", validated_line)
        .withColumn("_record", F.explode(F.array(record)))
        .selectExpr(
            *lines_df.columns,
            "_checked != '' AS well_formed",
            *(f"nullif(_record.{name}, '') AS {name}" for name in FEED_COLUMNS),
        )
    )
