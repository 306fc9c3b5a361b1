"""End-to-end tests, from feed to reports, for a small delivery with five-character order references.

Expected results were calculated by hand. The suppliers and their data entry errors are synthetic.
"""

from datetime import date

import pytest

from orderloom.functions.dates import Period
from orderloom.plans.reports.details import DETAIL_VIEW, publish_detail_views
from orderloom.plans.reports.ranking import get_nth_highest_order
from orderloom.plans.reports.refresh import RANKED_ORDER_FOLDER, load_and_refresh
from orderloom.plans.reports.suppliers import supplier_report
from orderloom.schema import (
    INVOICE_REPORT,
    PAYMENTS,
    QUARANTINE,
    REPORT_TABLES,
    STAGING,
    STORED_TABLES,
    SUPPLIER_REPORT,
    SUPPLIERS,
)
from orderloom.sources.warehouse import Warehouse
from tests.feeds import supplier
from tests.support import assert_same_rows, to_row_multiset, make_dataframe, rows_of

ACME = supplier("ACME-WEST LTD", supp_contact_number="5.111.2222, 333 4444")
BOLT = supplier("BOLT CO.", supp_contact_number="2o1o000, 59990000")
CORE = supplier("CORE INC", supp_contact_number="S7770000")


def order(supplier_fields: dict, *values: str | None) -> dict:
    return supplier_fields | dict(
        zip(
            (
                "order_ref",
                "order_date",
                "order_total_amount",
                "order_description",
                "order_status",
            ),
            values,
        )
    )


def item(supplier_fields: dict, *values: str) -> dict:
    line_columns = (
        "order_ref",
        "order_description",
        "order_status",
        "order_line_amount",
    )
    invoice_columns = ("invoice_reference", "invoice_status", "invoice_amount")
    return supplier_fields | dict(
        zip(line_columns + invoice_columns, values), invoice_date="10/09/2022"
    )


FEED = [
    order(ACME, "PO101", "05/03/2022", "9,000", "Fixings", "Open"),
    item(ACME, "PO101-1", "Nut", "Received", "1,S00", "INV_A", "Paid", "1,500"),
    item(ACME, "PO101-2", "Washer", "Received", "1,500", "INV_A", "Paid", "1,500"),
    item(ACME, "PO101-1", "Nut", "Received", "1500", "INV_Z", "Pending", "700"),
    item(ACME, "PO101-3", "Rod", "Received", "4,ooo", "INV_B", "Pending", "2,ooo"),
    order(ACME, "PO102", "31-AUG-2022", "9,000", "Pipes", "Closed"),
    item(ACME, "PO102-1", "Pipe", "Received", "I00", "INV_C", "Paid", "100"),
    order(BOLT, "PO103", "01-09-2022", "20,000", "Motors", "Open"),
    item(BOLT, "PO103-1", "Motor", "Received", "20,000", "INV_D", "Paid", "20,000"),
    order(BOLT, "PO104", "01/01/2022", "50,000", "Pumps", "Open"),
    item(BOLT, "PO104-1", "Pump", "Cancelled", "50,000"),
    order(BOLT, "PO105", "01/01/2022", "600", "Fuses", "Closed"),
    item(BOLT, "PO105-1", "Fuse", "Received", "600", "INV_E", "Paid", "600"),
    order(CORE, "PO106", "01/02/2022", None, "Draft", "Open"),
    item(CORE, "PO106-1", "Sketch", "Received", "S,ooo"),
]


def run_worked_example(warehouse: Warehouse, corrected: bool = False) -> Warehouse:
    staging_df = make_dataframe(
        warehouse.spark,
        STAGING,
        [row | {"src_seq": seq} for seq, row in enumerate(FEED, start=1)],
    )
    load_and_refresh(
        warehouse.create_tables(), staging_df, "example", ref_len=5, corrected=corrected
    )
    return warehouse


@pytest.fixture(scope="module")
def loaded(spark) -> Warehouse:
    return run_worked_example(Warehouse(spark))


def test_load_populates_stored_tables(loaded):
    assert [loaded.read(table).count() for table in STORED_TABLES] == [3, 5, 7, 6]
    phone_numbers_df = loaded.read(SUPPLIERS).select(
        "supplier_id", "supp_mobile_number", "supp_phone_number"
    )
    assert_same_rows(
        phone_numbers_df,
        [
            (1, "51112222", "333 4444"),
            (2, "59990000", "2010000"),
            (3, "57770000", None),
        ],
    )
    payment_keys_df = loaded.read(PAYMENTS).select("payment_id", "order_line_id")
    assert_same_rows(payment_keys_df, [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 7)])


def test_quarantine_records_raw_values_and_all_rejection_reasons(loaded):
    quarantine_df = loaded.read(QUARANTINE).select(
        "delivery", "src_seq", "target_table", "order_line_amount", "reason"
    )
    expected_reason = "order_line_amount: bad_amount; order_ref: unknown_order"
    assert rows_of(quarantine_df) == [
        ("example", 15, "order_lines", "S,ooo", expected_reason)
    ]


def test_detail_view_is_sorted_and_queryable_with_sql(spark, loaded):
    publish_detail_views(loaded.stored(), ref_len=5)
    assert rows_of(spark.sql(f"SELECT order_reference FROM {DETAIL_VIEW}")) == [
        (101,),
        (101,),
        (102,),
        (103,),
        (105,),
    ]


def test_invoice_report_matches_expected_rows(loaded):
    expected = [
        (
            101,
            "MAR-2022",
            "Acme-West Ltd",
            "     9,000.00",
            "Open",
            "INV_A",
            "     1,500.00",
            "OK",
        ),
        (
            101,
            "MAR-2022",
            "Acme-West Ltd",
            "     9,000.00",
            "Open",
            "INV_B",
            "     4,000.00",
            "To follow up",
        ),
        (
            102,
            "AUG-2022",
            "Acme-West Ltd",
            "     9,000.00",
            "Closed",
            "INV_C",
            "       100.00",
            "OK",
        ),
        (
            103,
            "SEP-2022",
            "Bolt Co.",
            "    20,000.00",
            "Open",
            "INV_D",
            "    20,000.00",
            "OK",
        ),
        (
            105,
            "JAN-2022",
            "Bolt Co.",
            "       600.00",
            "Closed",
            "INV_E",
            "       600.00",
            "OK",
        ),
    ]
    assert_same_rows(loaded.read(INVOICE_REPORT), expected)


def test_ranked_order_report_matches_expected_text(spark, loaded):
    assert [
        line
        for (line,) in rows_of(spark.read.text(loaded.folder / RANKED_ORDER_FOLDER))
    ] == [
        "The Second Highest Order Detail is displayed below: ",
        "Order_Reference: 101",
        "ORDER_PERIOD: March 5, 2022",
        "SUPPLIER_NAME: ACME-WEST LTD",
        "ORDER_TOTAL_AMOUNT:      9,000.00",
        "Order_Status: Open",
        "INVOICE_REFERENCES: INV_A|INV_B",
    ]


@pytest.mark.parametrize(
    ("position", "expected"), [(1, [(103,)]), (3, [(102,)]), (5, [])]
)
def test_get_nth_highest_order_returns_requested_rank(loaded, position, expected):
    order_df = get_nth_highest_order(
        publish_detail_views(loaded.stored(), ref_len=5), position
    )
    assert rows_of(order_df.select("order_reference")) == expected


def test_supplier_report_matches_expected_rows(loaded):
    assert rows_of(loaded.read(SUPPLIER_REPORT)) == [
        ("Acme-West Ltd", "Desk", "5111-2222", "333 4444", 2, "      9,000.00", 9000),
        ("Bolt Co.", "Desk", "5999-0000", "201-0000", 1, "        600.00", 600),
    ]


def test_supplier_report_filters_by_custom_period(loaded):
    stored_tables = loaded.stored()
    report_date = date(2022, 9, 1)
    report_df = supplier_report(
        publish_detail_views(stored_tables, ref_len=5),
        stored_tables.suppliers,
        Period(report_date, report_date),
    )
    assert rows_of(report_df.select("supplier_name", "total_value")) == [
        ("Bolt Co.", 20_000)
    ]


def test_load_and_refresh_is_idempotent(loaded):
    tables = (*STORED_TABLES, *REPORT_TABLES, QUARANTINE)
    rows_before = [to_row_multiset(loaded.read(table)) for table in tables]
    run_worked_example(loaded)
    assert [to_row_multiset(loaded.read(table)) for table in tables] == rows_before


def test_corrected_rules_produce_accurate_totals(spark):
    warehouse = run_worked_example(Warehouse(spark), corrected=True)
    totals = dict(
        rows_of(
            warehouse.read(INVOICE_REPORT).selectExpr(
                "invoice_reference", "trim(invoice_total_amount)"
            )
        )
    )
    assert (totals["INV_A"], totals["INV_B"]) == ("3,000.00", "2,000.00")
    assert (
        warehouse.read(SUPPLIER_REPORT).filter("total_orders = 2").first().total_value
        == 18_000
    )
