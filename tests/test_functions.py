"""Tests for cleansing and formatting functions against hand-computed results. Malformed inputs are synthetic."""

from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderloom.functions import display
from orderloom.functions.amounts import booked_invoice_text, parse_amount, repair_slip
from orderloom.functions.contacts import with_contact_numbers
from orderloom.functions.dates import parse_day_first
from orderloom.functions.refs import order_number, row_kind
from orderloom.functions.text import folded, title_case
from tests.support import rows_of


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each key of ``cases`` to its value."""

    def assert_outputs(column_fn, cases: dict) -> None:
        input_rows = [key if isinstance(key, tuple) else (key,) for key in cases]
        input_df = spark.createDataFrame(
            pa.table(
                {f"c{index}": column for index, column in enumerate(zip(*input_rows))}
            )
        )
        output_rows = rows_of(input_df.select(column_fn(*map(F.col, input_df.columns))))
        assert {key: output for key, (output,) in zip(cases, output_rows)} == cases

    return assert_outputs


def test_amounts_are_rounded_half_away_from_zero(check):
    check(
        parse_amount,
        {
            "12,500": 12500,
            " 12.5 ": 13,
            "-12.5": -13,
            "+0.4" + "9" * 50: 0,
            "0" * 50 + "7": 7,
            ", 1,": 1,
        },
    )


def test_amounts_have_at_most_twenty_digits(check):
    check(
        parse_amount,
        {"9" * 20: 10**20 - 1, "9" * 20 + ".5": None, "1" + "0" * 20: None},
    )


def test_invalid_amounts_parse_to_null(check):
    check(
        parse_amount,
        dict.fromkeys(
            [
                None,
                "",
                "1e3",
                "5.",
                ".5",
                "(5)",
                "$5",
                "1 000",
                "5\n",
                "\t5",
                "١٢",
                "1S",
            ]
        ),
    )


def test_only_first_matching_typo_rule_is_applied(check):
    check(
        repair_slip,
        {
            "S,S00": "5,500",
            "4,ooo": "4,000",
            "I0I": "101",
            "S,ooo": "5,ooo",
            "Io": "I0",
            "1O": "1O",
            None: None,
        },
    )


def test_mistyped_invoice_amount_falls_back_to_line_amount(check):
    cases = {
        ("2,000", "4,ooo"): "2,000",
        ("2,ooo", "4,ooo"): "4,000",
        ("2,ooo", "4,S00"): "4,S00",
        (None, "4"): None,
    }
    check(booked_invoice_text, cases)


def test_dates_are_parsed_day_first_in_supported_formats(check):
    date_strings = [
        "05/03/2022",
        "5-mar-2022",
        "05.03.2022",
        "5 March 2022",
        " 5/MAR.2022 ",
    ]
    check(
        parse_day_first,
        dict.fromkeys(date_strings, date(2022, 3, 5))
        | {"1/1/0001": date.min, "10 oct 1582": date(1582, 10, 10)},
    )


def test_invalid_dates_parse_to_null(check):
    invalid_dates = [
        "31/02/2022",
        "29 feb 1500",
        "04/03/22",
        "2022-03-05",
        "05032022",
        "03/13/2022",
        "1/1/0000",
        "1 Sept 2022",
        "",
    ]
    check(parse_day_first, dict.fromkeys(invalid_dates))


def test_contact_numbers_are_split_into_mobile_and_phone(spark):
    cases = [
        ("5.111.2222, 333 4444", "51112222", "333 4444"),
        ("2o1o000, 59990000", "59990000", "2010000"),
        ("S7770000", "57770000", None),
        ("2010000,3020000,59990000", "3020000", "2010000"),
        (",,5111 2222,,333", "51112222", "333"),
        (" 5.1", None, " 51"),
        (" , 5.1", "51", None),
        ("So", None, "S0"),
        ("...", None, None),
        (None, None, None),
    ]
    input_df = spark.createDataFrame(
        pa.table({"supp_contact_number": [case[0] for case in cases]})
    )
    assert rows_of(with_contact_numbers(input_df)) == cases


def test_rows_are_classified_by_ref_length_and_total(spark):
    input_table = pa.table(
        {
            "order_ref": ["PO101", "PO101", "PO101-1", "PO1", None],
            "order_total_amount": ["1", "", "1", "1", "1"],
        }
    )
    kinds_df = spark.createDataFrame(input_table).select(row_kind(ref_len=5))
    assert [kind for (kind,) in rows_of(kinds_df)] == [
        "header",
        "other",
        "line",
        "other",
        "other",
    ]


def test_order_number_is_extracted_only_from_valid_refs(check):
    check(
        order_number,
        {
            "PO0000000007": 7,
            "PO9999999999": 9_999_999_999,
            "po0000000007": None,
            "PO007": None,
        },
    )


def test_title_case_starts_words_after_non_alphanumeric_characters(check):
    check(
        title_case,
        {
            "O'NEIL A.B.C. 3M": "O'Neil A.B.C. 3m",
            " acme-WEST ": " Acme-West ",
            "ÉCLAIR СКЛАД": "Éclair Склад",
            "": "",
        },
    )


def test_text_normalisation_preserves_accents(check):
    check(folded, {"É.clair & Co. 4": "ÉCLAIRCO4", "--": ""})


def test_default_money_format(check):
    cases = {
        0: "          .00",
        -12: "       -12.00",
        -9_999_999: "-9,999,999.00",
        10_000_000: "#############",
        None: None,
    }
    check(display.money_text, cases)


def test_wide_money_format(check):
    cases = {
        0: "          0.00",
        10_000_000: " 10,000,000.00",
        -100_000_000: "##############",
    }
    check(lambda amount: display.money_text(amount, display.WIDE_MONEY), cases)


def test_dates_are_formatted_in_english(check):
    check(display.month_text, {date(2022, 1, 31): "JAN-2022"})
    check(display.long_date_text, {date(2022, 3, 5): "March 5, 2022"})


def test_only_standard_length_phone_numbers_are_hyphenated(check):
    check(
        display.mobile_text, {"51112222": "5111-2222", "3334444": "3334444", None: None}
    )
    check(display.phone_text, {"3334444": "333-4444", "333 4444": "333 4444"})
