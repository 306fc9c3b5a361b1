"""Test edge cases in the standard reports."""

from orderloom.plans.reports.details import build_order_details
from orderloom.plans.reports.invoices import invoice_report
from orderloom.plans.reports.suppliers import supplier_report
from orderloom.schema import STORED_TABLES, StoredTables
from tests.stored import line, order, payment, supplier
from tests.support import assert_same_rows, make_dataframe


def stored(spark, *table_rows) -> StoredTables:
    return StoredTables(
        *(
            make_dataframe(spark, table, rows)
            for table, rows in zip(STORED_TABLES, table_rows)
        )
    )


def test_supplier_report_keeps_orders_when_title_casing_is_lossy(spark):
    tables = stored(
        spark, [supplier(1, "DEMİR LTD")], [order(1)], [line(1, 1)], [payment(1, 1)]
    )
    report = supplier_report(build_order_details(tables), tables.suppliers)
    assert_same_rows(
        report.select("supplier_contact_name", "total_orders", "total_value"),
        [("Desk", 1, 1000)],
    )


def test_corrected_report_does_not_merge_equal_payments_with_null_invoice(spark):
    payments = [
        payment(1, 1, invoice=None),
        payment(2, 1, invoice=None),
        payment(3, 1),
        payment(4, 1),
    ]
    tables = stored(spark, [supplier(1)], [order(1)], [line(1, 1)], payments)
    report = invoice_report(build_order_details(tables, corrected=True))
    totals = report.selectExpr("invoice_reference", "trim(invoice_total_amount)")
    assert_same_rows(totals, [(None, "100.00"), (None, "100.00"), ("INV_1", "200.00")])
