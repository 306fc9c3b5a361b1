"""Tests for control totals of a single load and of multiple loads computed in one scan."""

from orderloom.plans.migration.load import compute_control_totals
from orderloom.schema import LINES, PAYMENTS, STORED_TABLES
from orderloom.sources.warehouse import append
from tests.stored import line, payment
from tests.support import assert_same_rows, make_dataframe, rows_of

UNCHANGED_TABLE_TOTALS = [
    ("suppliers", 0, 0, None, None),
    ("purchase_orders", 0, 0, 0, None),
]


def test_control_totals_cover_successive_edge_case_loads_in_one_scan(spark, warehouse):
    # Synthetic rows with null ids, null amounts and duplicate ids.
    max_amount = 10**20 - 1
    lines_df = make_dataframe(
        spark,
        LINES,
        [line(-3, 1, max_amount), line(-3, 1, max_amount), line(None, 2, None)],
    )
    payments_df = make_dataframe(spark, PAYMENTS, [payment(None, None, None)])
    first_load_id = warehouse.create_tables(STORED_TABLES).commit(
        append(LINES, lines_df)
    )
    expected_first = [
        *UNCHANGED_TABLE_TOTALS,
        ("order_lines", 3, 3, 2 * max_amount, -3),
        ("invoice_payments", 0, 0, 0, None),
    ]
    assert rows_of(compute_control_totals(warehouse, first_load_id)) == expected_first

    second_load_id = warehouse.commit(
        append(LINES, make_dataframe(spark, LINES, [line(7, 3)])),
        append(PAYMENTS, payments_df),
    )
    expected_second = [
        *UNCHANGED_TABLE_TOTALS,
        ("order_lines", 1, 4, 100, 7),
        ("invoice_payments", 1, 1, 0, None),
    ]
    expected_unchanged = [
        *UNCHANGED_TABLE_TOTALS,
        ("order_lines", 0, 4, 0, 7),
        ("invoice_payments", 0, 1, 0, None),
    ]
    assert rows_of(compute_control_totals(warehouse, None)) == expected_unchanged

    totals_df = compute_control_totals(
        warehouse, first_load_id, second_load_id, warehouse.commit()
    )
    assert totals_df._jdf.queryExecution().executedPlan().toString().count(
        "FileScan"
    ) == len(STORED_TABLES)
    runs = enumerate([expected_first, expected_second, expected_unchanged], start=1)
    assert_same_rows(
        totals_df, [(run_no, *row) for run_no, rows in runs for row in rows]
    )
