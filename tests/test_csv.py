"""Tests for CSV round trips and line parsing, covering all short combinations of special characters."""

import csv
from itertools import product
from pathlib import Path

from orderloom.plans.exchange.exports import export_csv
from orderloom.plans.exchange.intake import (
    MALFORMED_LINES,
    STAGED_RECORDS,
    stage_file_lines,
)
from orderloom.schema import FILE_LINES, ORDERS, Table
from orderloom.session import settings
from orderloom.sources.csv_files import (
    parse_feed_lines,
    read_csv,
    read_file_lines,
    write_csv,
)
from orderloom.sources.dataset import Dataset
from tests.support import assert_same_rows, make_dataframe

TEXTS_TABLE = Table.of("texts", first="string", id="bigint", last="string")


def generate_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(1, max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def test_special_characters_round_trip_with_spark_and_python_readers(spark, tmp_path):
    rows = [
        (text, index, text)
        for index, text in enumerate([None, *generate_strings('",\\\n\r \t#📦', 4)])
    ]
    path = tmp_path / "texts"
    write_csv(make_dataframe(spark, TEXTS_TABLE, rows), str(path))
    assert_same_rows(read_csv(spark, str(path), TEXTS_TABLE.ddl), rows)

    records = []
    for csv_path in Path(path).glob("*.csv"):
        with csv_path.open(newline="", encoding="utf-8") as csv_file:
            header, *data_rows = csv.reader(csv_file)
        assert header == TEXTS_TABLE.columns
        records += [
            (first or None, int(index), last or None)
            for first, index, last in data_rows
        ]
    assert_same_rows(records, rows)


def test_round_trip_preserves_date_and_amount_types(spark, sample_dir, tmp_path):
    orders_df = Dataset(spark, sample_dir).orders
    write_csv(orders_df, str(tmp_path / "orders"))
    assert_same_rows(read_csv(spark, str(tmp_path / "orders"), ORDERS.ddl), orders_df)


def test_export_overwrites_previous_export(spark, warehouse):
    export_csv(
        warehouse, {"texts": make_dataframe(spark, TEXTS_TABLE, [("old", 1, None)])}
    )
    exported_df = export_csv(
        warehouse, {"texts": make_dataframe(spark, TEXTS_TABLE, [("  new", -2, None)])}
    )
    assert_same_rows(exported_df, [("texts", "  new", "  new|-2|")])


def test_parses_quoted_fields_with_or_without_final_closing_quote(spark):
    cases = []
    for text in ["", *generate_strings('",\\ a', 4)]:
        unclosed_field = '"' + text.replace('"', '""')
        cases += [
            (f'{unclosed_field}"{"," * 16}{unclosed_field}{suffix}', text or None)
            for suffix in ('"', "")
        ]
    parsed_df = parse_feed_lines(
        make_dataframe(
            spark,
            FILE_LINES,
            [("f", index, line) for index, (line, _) in enumerate(cases)],
        )
    )
    expected = [(line, True, value, value) for line, value in cases]
    assert_same_rows(
        parsed_df.select(
            "line_text", "well_formed", "order_ref", "invoice_description"
        ),
        expected,
    )


def test_line_numbers_are_consecutive_across_file_splits(
    spark, tmp_path, many_partitions
):
    files = {
        "long.csv": [str(number) * (number % 4) for number in range(2000)],
        "short.csv": ["b", "", "a"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines))
    expected = [
        (name, *numbered_line)
        for name, lines in files.items()
        for numbered_line in enumerate(lines, start=1)
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        assert_same_rows(read_file_lines(spark, str(tmp_path)), expected)


def test_lines_are_staged_or_quarantined_once_across_runs(spark, warehouse):
    lines = [
        ("a.csv", 1, "ORDER_REF,ORDER_DATE"),
        ("a.csv", 2, "PO1" + "," * 16),
        ("a.csv", 3, "PO2,cut off"),
    ]
    stage_file_lines(warehouse, make_dataframe(spark, FILE_LINES, lines * 2))
    stage_file_lines(
        warehouse,
        make_dataframe(spark, FILE_LINES, [*lines, ("b.csv", 2, "PO3" + "," * 16)]),
    )
    assert_same_rows(
        warehouse.read(STAGED_RECORDS).select("file_name", "order_ref"),
        [("a.csv", "PO1"), ("b.csv", "PO3")],
    )
    assert_same_rows(warehouse.read(MALFORMED_LINES), [lines[2]])


def test_malformed_lines_are_quarantined_regardless_of_length(spark, warehouse):
    malformed_lines = [
        "x," * 21_000,
        'a"b' + "," * 21_000 + '"' + "," * 16,
        '"a"b' + "," * 21_000,
    ]
    lines = [
        ("a.csv", line_no, text)
        for line_no, text in enumerate(
            [*malformed_lines, '"' + ',""' * 21_000 + '"' + "," * 16]
        )
    ]
    stage_file_lines(warehouse, make_dataframe(spark, FILE_LINES, lines))
    assert_same_rows(warehouse.read(MALFORMED_LINES), lines[:3])
    assert_same_rows(
        warehouse.read(STAGED_RECORDS).select("order_ref"), [(',"' * 21_000,)]
    )
