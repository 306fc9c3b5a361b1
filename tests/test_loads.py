"""Tests for multi-load jobs against the equivalent SQL loads, and for strict load rejection rules."""

import re
from datetime import date

import pytest

from orderloom.definitions import build_sql_definition
from orderloom.plans.exchange.queries import load_order_files
from orderloom.plans.maintenance.statuses import merge_payment_statuses
from orderloom.plans.maintenance.suppliers import (
    SUPPLIER_ID_MAP,
    merge_duplicates,
    upsert_details,
)
from orderloom.plans.migration import queries
from orderloom.plans.migration.catch_up import (
    recover_invoices,
    replay_quarantined_lines,
)
from orderloom.plans.migration.load import (
    REFUSALS,
    DeliveryRefused,
    find_fatal_rows,
    migrate,
    migrate_strictly,
)
from orderloom.plans.migration.plan import LoadPlan
from orderloom.plans.migration.withdrawal import roll_back_load
from orderloom.plans.reports.details import build_order_details
from orderloom.plans.reports.invoices import invoice_report
from orderloom.plans.reports.queries import load_and_report, refresh_invoice_report
from orderloom.plans.reports.refresh import update_invoice_report
from orderloom.schema import (
    INVOICE_REPORT,
    LINES,
    ORDERS,
    PAYMENTS,
    QUARANTINE,
    STAGING,
    STORED_TABLES,
    SUPPLIERS,
)
from orderloom.sources.dataset import Dataset
from orderloom.sources.warehouse import Warehouse, replace
from tests.feeds import header, line, ref
from tests.support import (
    DuckDBReference,
    assert_same_rows,
    to_row_multiset,
    make_dataframe,
    rows_of,
    write_dataset,
)


def test_initial_load_matches_sql_reference(spark, awkward_dir):
    reference = DuckDBReference(awkward_dir)
    for table in STORED_TABLES:
        reference.keep(table.name, f"FROM {table.name} WHERE false")
    reference.load()
    expected = reference.rows("""
        SELECT order_line_id, l.order_ref, order_line_amount, order_date, supplier_id, supplier_name,
               payment_id, invoice_amount
        FROM order_lines l JOIN purchase_orders o ON o.order_ref = l.order_parent_ref
        JOIN suppliers USING (supplier_id) LEFT JOIN invoice_payments USING (order_line_id)
        """)
    assert_same_rows(queries.migrate_first_load(spark, awkward_dir), expected)


def compute_expected_control_totals(
    reference: DuckDBReference, staging_table: str
) -> list[tuple]:
    """Load a staging table in DuckDB and compute control totals from the pre- and post-load aggregates."""
    totals_sql = """
        SELECT 'suppliers', count(*), NULL, max(supplier_id) FROM suppliers
        UNION ALL SELECT 'purchase_orders', count(*), sum(order_total_amount), NULL FROM purchase_orders
        UNION ALL SELECT 'order_lines', count(*), sum(order_line_amount), max(order_line_id) FROM order_lines
        UNION ALL SELECT 'invoice_payments', count(*), sum(invoice_amount), max(payment_id) FROM invoice_payments
    """
    totals_before = reference.rows(totals_sql)
    reference.load(staging_table)
    return [
        (
            name,
            count - count_before,
            count,
            None if amount is None else amount - amount_before,
            max_id,
        )
        for (name, count, amount, max_id), (_, count_before, amount_before, _) in zip(
            reference.rows(totals_sql), totals_before
        )
    ]


def test_control_totals_of_successive_deliveries(spark, awkward_dir):
    reference = DuckDBReference(awkward_dir)
    runs = enumerate(
        ["order_staging", "order_staging_next", "order_staging_next"], start=1
    )
    expected = [
        (run_no, *row)
        for run_no, staging_table in runs
        for row in compute_expected_control_totals(reference, staging_table)
    ]
    assert [row[2] for row in expected[8:]] == [0, 0, 0, 0]
    totals_df = queries.migrate_next_delivery(spark, awkward_dir)
    assert totals_df._jdf.queryExecution().executedPlan().toString().count(
        "FileScan"
    ) == len(STORED_TABLES)
    assert_same_rows(totals_df, expected)


def test_every_source_row_has_an_outcome(spark, awkward_dir):
    outcomes = rows_of(queries.migrate_row_outcomes(spark, awkward_dir))
    assert_same_rows(
        [row[:4] for row in outcomes], DuckDBReference(awkward_dir).result("row_fates")
    )
    assert all(bool(row[4]) == ("rejected" in row[2:4]) for row in outcomes)


def test_rejected_rows_are_quarantined_with_raw_values(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    reference = DuckDBReference(awkward_dir)
    reference.keep("fates", build_sql_definition("row_fates"))
    expected = reference.rows("""
        SELECT 'suppliers', s.* FROM order_staging s JOIN fates USING (src_seq) WHERE supplier_outcome = 'rejected'
        UNION ALL
        SELECT if(row_kind = 'line', 'order_lines', 'purchase_orders'), s.*
        FROM order_staging s JOIN fates USING (src_seq) WHERE row_outcome = 'rejected'
        """)
    assert_same_rows(
        LoadPlan(dataset.staging, dataset.stored())
        .rejected()
        .select("target_table", *STAGING.columns),
        expected,
    )


def test_orphan_lines_are_replayed_after_next_delivery(spark, awkward_dir):
    reference = DuckDBReference(awkward_dir)
    valid_seqs, loadable_seqs = (
        set(reference.result(name)["src_seq"].to_pylist())
        for name in ("valid_lines", "fit_lines")
    )
    reference.keep(
        "held",
        f"FROM order_staging WHERE src_seq IN {sorted(valid_seqs - loadable_seqs)}",
    )
    reference.load()
    reference.load("order_staging_next")
    reference.keep("order_staging", "FROM held")
    expected = reference.rows(f"""
        SELECT src_seq, order_ref,
               CASE WHEN order_ref[:12] NOT IN (SELECT order_ref FROM purchase_orders) THEN 'waiting'
                    WHEN order_line_id IS NULL THEN 'repeat' ELSE 'added' END,
               order_line_id, payment_id
        FROM held LEFT JOIN ({build_sql_definition("assign_ids")}) USING (src_seq)
        """)
    assert {"waiting", "added"} <= {row[2] for row in expected}
    assert_same_rows(queries.replay_orphan_lines(spark, awkward_dir), expected)


def test_replay_removes_only_resolved_lines_from_quarantine(spark, warehouse):
    early_feed = [line(1, 1), line(2, 1), line(3, 2), line(4, 1, order_status="?")]
    migrate(
        warehouse.create_tables(), make_dataframe(spark, STAGING, early_feed), "early"
    )
    migrate(
        warehouse, make_dataframe(spark, STAGING, [line(1, 3), header(2, 1)]), "late"
    )
    outcomes_df = replay_quarantined_lines(warehouse, "early").select(
        "src_seq", "outcome", "payment_id"
    )
    assert_same_rows(
        outcomes_df, [(1, "added", 1), (2, "repeat", None), (3, "waiting", None)]
    )
    assert_same_rows(
        warehouse.read(QUARANTINE).select("delivery", "src_seq"),
        [("early", 3), ("early", 4), ("late", 1)],
    )


def test_invoice_recovery_is_idempotent(spark, warehouse):
    feed = [
        header(1, 1),
        line(2, 1),
        line(3, 1, invoice_reference="INV_2"),
        line(4, 1, invoice_reference="INV_2"),
    ]
    staging_df = make_dataframe(spark, STAGING, feed)
    migrate(warehouse.create_tables(), staging_df, "feed")
    assert recover_invoices(warehouse, staging_df).count() == 1
    assert recover_invoices(warehouse, staging_df).count() == 0
    payments_df = warehouse.read(PAYMENTS).select(
        "payment_id", "invoice_reference", "order_line_id"
    )
    assert_same_rows(payments_df, [(1, "INV_1", 1), (2, "INV_2", 1)])


STORED_ROWS = {
    "suppliers": [
        (index, name, "Desk", "Road", None, None, "a@b.example")
        for index, name in enumerate(["ACME LTD", "TWIN", "TWIN"])
    ],
    "purchase_orders": [(ref(1), date(2022, 1, 1), 0, 5, "Tools", "Open")],
    "order_lines": [(1, f"{ref(1)}-1", ref(1), "Hammer", "Received", 100)],
}
NON_FATAL_ROWS = [
    header(10, 1, order_date="?", supp_email="?"),
    line(11, 1, order_status="?"),
    line(12, 2, supplier_name="NEW"),
    header(13, 2),
    header(14, 2, order_status="?", supplier_name="NEW", supp_address=None),
    line(15, 2, invoice_date="?"),
]
FATAL_ROWS_BY_TABLE = {
    "suppliers": [
        header(20, 1, supp_contact_name=""),
        header(21, 1, supp_contact_name=""),
        line(1, 1, supplier_name="NEW", supp_email="?"),
    ],
    "purchase_orders": [
        header(22, 1, supplier_name="TWIN"),
        header(2, 2, order_date="?"),
    ],
    "order_lines": [
        line(23, 1, order_description=None),
        line(24, 1, order_line_amount="?"),
        line(25, 9),
        line(3, 2, invoice_status="?"),
    ],
}


@pytest.fixture(scope="module")
def strict_dir(tmp_path_factory) -> str:
    invalid_feed = NON_FATAL_ROWS + [
        row for rows in FATAL_ROWS_BY_TABLE.values() for row in rows
    ]
    return write_dataset(
        tmp_path_factory.mktemp("strict"),
        **STORED_ROWS,
        order_staging=invalid_feed,
        order_staging_next=NON_FATAL_ROWS,
    )


def test_validation_errors_in_duplicate_rows_are_not_fatal(spark, strict_dir):
    dataset = Dataset(spark, strict_dir)
    assert find_fatal_rows(LoadPlan(dataset.next_staging, dataset.stored())).isEmpty()


def test_fatal_rows_match_sql_definition(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    fatal_df = find_fatal_rows(LoadPlan(dataset.staging, dataset.stored()))
    assert_same_rows(
        fatal_df.select("src_seq", "target_table"),
        DuckDBReference(awkward_dir).result("fatal_feed_rows"),
    )


def test_rejected_delivery_records_fatal_rows(spark, strict_dir):
    dataset = Dataset(spark, strict_dir)
    warehouse = Warehouse.copy_of(dataset)
    with pytest.raises(DeliveryRefused):
        migrate_strictly(warehouse, dataset.staging, "faulty")
    expected = [
        (row["src_seq"], table)
        for table, rows in FATAL_ROWS_BY_TABLE.items()
        for row in rows
    ]
    assert_same_rows(
        warehouse.read(REFUSALS).select("src_seq", "target_table"), expected
    )


@pytest.mark.parametrize("bad_headers", [[], [header(30, 3, order_date="?")]])
def test_strict_load_compares_line_keys_once(
    spark, strict_dir, written_plans, bad_headers
):
    # Synthetic feed with lines missing a key, exact duplicate rows and a duplicate of an invalid line.
    feed = (
        NON_FATAL_ROWS
        + 2 * FATAL_ROWS_BY_TABLE["order_lines"]
        + [line(26, 1, order_description=None), line(27, 9)]
        + bad_headers
    )
    warehouse = Warehouse.copy_of(Dataset(spark, strict_dir))
    with pytest.raises(DeliveryRefused):
        migrate_strictly(warehouse, make_dataframe(spark, STAGING, feed), "faulty")
    expected = [(seq, LINES.name) for seq in (3, 23, 24, 25, 26)] + [
        (30, ORDERS.name)
    ] * len(bad_headers)
    assert_same_rows(
        warehouse.read(REFUSALS).select("src_seq", "target_table"), expected
    )

    (comparison_plan,) = (
        plan
        for plan in written_plans
        if re.search(r"hashpartitioning\(.*order_line_amount", plan)
    )
    assigns_ids = "monotonically_increasing_id" in comparison_plan
    assert assigns_ids == (not bad_headers)


def test_strict_load_is_atomic(spark, strict_dir):
    counts_before = dict(zip((table.name for table in STORED_TABLES), (3, 1, 1, 0)))
    expected = [
        ("order_staging", name, False, count, count)
        for name, count in counts_before.items()
    ]
    expected += [
        ("order_staging_next", name, True, count, count + 1)
        for name, count in counts_before.items()
    ]
    assert_same_rows(queries.migrate_all_or_nothing(spark, strict_dir), expected)


def test_small_delivery_prunes_stored_keys_to_its_orders(spark, tmp_path):
    orders = [
        (ref(order_no), date(2022, 1, 1), 0, 5, "Tools", "Open")
        for order_no in range(100)
    ]
    lines = [
        (order_no, f"{ref(order_no)}-1", ref(0), "Hammer", "Received", 100)
        for order_no in range(100)
    ]
    feed = [header(1, 7), line(2, 7), line(3, 8, order_description="Saw"), line(4, 100)]
    dataset = Dataset(
        spark,
        write_dataset(
            tmp_path, purchase_orders=orders, order_lines=lines, order_staging=feed
        ),
    )
    plan = LoadPlan(dataset.staging, dataset.stored())
    assert plan.stored_keys(LINES).count() == plan.stored_keys(ORDERS).count() == 2
    assert plan.new_rows(ORDERS).isEmpty()
    assert rows_of(plan.new_rows(LINES).select("src_seq", "order_line_id")) == [
        (3, 100)
    ]


def test_feed_with_null_src_seq_is_rejected(spark, empty_dir):
    plan = LoadPlan(
        make_dataframe(spark, STAGING, [header(None, 1)]),
        Dataset(spark, empty_dir).stored(),
    )
    with pytest.raises(ValueError, match="src_seq"):
        plan.new_rows(ORDERS)


def test_files_are_loaded_in_file_name_and_line_number_order(spark, awkward_dir):
    reference = DuckDBReference(awkward_dir)
    reference.keep(
        "files",
        f"""
        SELECT row_number() OVER (ORDER BY file_name, line_no) AS src_seq,
               * EXCLUDE (file_name, line_no, well_formed), NULL::TIMESTAMP AS sent_at
        FROM ({build_sql_definition("ingest_order_files")}) WHERE well_formed
        """,
    )
    assert_same_rows(
        load_order_files(spark, awkward_dir),
        compute_expected_control_totals(reference, "files"),
    )


def test_load_and_report(spark, awkward_dir, tmp_path):
    reference = DuckDBReference(awkward_dir)
    reference.load()
    assert_same_rows(
        load_and_report(spark, awkward_dir, str(tmp_path)),
        reference.result("order_invoice_report"),
    )
    report_df = spark.read.parquet(str(tmp_path / "supplier_order_report")).drop("load")
    assert_same_rows(report_df, reference.result("supplier_order_report"))


def test_report_refresh_returns_added_and_removed_rows(spark, awkward_dir):
    reference = DuckDBReference(awkward_dir)
    old_rows = to_row_multiset(reference.result("order_invoice_report"))
    reference.load("order_staging_next")
    new_rows = to_row_multiset(reference.result("order_invoice_report"))
    assert old_rows - new_rows
    expected = [("added", *row) for row in (new_rows - old_rows).elements()]
    expected += [("removed", *row) for row in (old_rows - new_rows).elements()]
    assert_same_rows(refresh_invoice_report(spark, awkward_dir), expected)


def test_status_merge_propagates_to_stored_report_and_is_idempotent(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    warehouse = Warehouse.copy_of(dataset)
    warehouse.commit(
        replace(INVOICE_REPORT, invoice_report(build_order_details(dataset.stored())))
    )
    updated_count = merge_payment_statuses(
        warehouse, dataset.lines, dataset.staging
    ).count()
    assert (
        warehouse.read(PAYMENTS).exceptAll(dataset.payments).count()
        == updated_count
        > 0
    )
    status_columns = ("invoice_status", "invoice_hold_reason")
    assert_same_rows(
        warehouse.read(PAYMENTS).drop(*status_columns),
        dataset.payments.drop(*status_columns),
    )

    update_invoice_report(warehouse, warehouse.folder.children("_done")[-1])
    assert_same_rows(
        warehouse.read(INVOICE_REPORT),
        invoice_report(build_order_details(warehouse.stored())),
    )
    assert merge_payment_statuses(warehouse, dataset.lines, dataset.staging).isEmpty()


def test_supplier_details_upsert_is_idempotent(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    warehouse = Warehouse.copy_of(dataset, [SUPPLIERS])
    assert not upsert_details(warehouse, dataset.staging).isEmpty()
    assert upsert_details(warehouse, dataset.staging).isEmpty()


def test_supplier_deduplication_reassigns_orders_without_data_loss(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    warehouse = Warehouse.copy_of(dataset, [SUPPLIERS, ORDERS])
    merge_duplicates(warehouse)
    supplier_id_map = dict(rows_of(warehouse.read(SUPPLIER_ID_MAP)))
    orders = rows_of(dataset.orders)
    assert any(order[2] in supplier_id_map for order in orders)
    assert_same_rows(
        warehouse.read(ORDERS),
        [
            (*order[:2], supplier_id_map.get(order[2], order[2]), *order[3:])
            for order in orders
        ],
    )


def test_rollback_preserves_rows_referenced_or_resent_by_later_delivery(
    spark, tmp_path
):
    first_feed = [
        header(1, 1),
        line(2, 1),
        header(3, 2, supplier_name="GONE"),
        header(4, 3, supplier_name="BACK"),
    ]
    second_feed = [
        line(1, 1, order_description="Saw"),
        header(2, 3, supplier_name="BACK"),
    ]
    outcomes = {1: "kept", 2: "removed", 3: "removed"}
    expected = [
        ("invoice_payments", "1", "removed"),
        ("order_lines", "1", "removed"),
        *(
            ("purchase_orders", ref(order_no), outcome)
            for order_no, outcome in outcomes.items()
        ),
        *(
            ("suppliers", str(supplier_id), outcome)
            for supplier_id, outcome in outcomes.items()
        ),
        ("suppliers", "2", "reloaded"),
        ("purchase_orders", ref(3), "reloaded"),
    ]
    data_dir = write_dataset(
        tmp_path, order_staging=first_feed, order_staging_next=second_feed
    )
    assert_same_rows(queries.withdraw_delivery(spark, data_dir), expected)


@pytest.mark.parametrize("merged", [(), (LINES, SUPPLIERS)])
def test_rollback_anti_joins_by_id_only_in_merged_tables(
    spark, warehouse, written_plans, merged
):
    first_feed = [
        header(1, 1),
        line(2, 1),
        header(3, 2, supplier_name="GONE"),
        line(4, 2, supplier_name="GONE"),
    ]
    load_id = migrate(
        warehouse.create_tables(STORED_TABLES),
        make_dataframe(spark, STAGING, first_feed),
        "first",
    )
    instalment_df = make_dataframe(
        spark, PAYMENTS, [{"payment_id": 3, "order_line_id": 1}]
    )
    warehouse.commit(
        warehouse.upsert(PAYMENTS, instalment_df),
        *(
            replace(merged_table, warehouse.read(merged_table))
            for merged_table in merged
        ),
    )
    written_plans.clear()

    expected = [(PAYMENTS.name, "1", "removed"), (PAYMENTS.name, "2", "removed")]
    for table, format_key in ((LINES, str), (ORDERS, ref), (SUPPLIERS, str)):
        expected += [
            (table.name, format_key(1), "kept"),
            (table.name, format_key(2), "removed"),
        ]
    assert_same_rows(roll_back_load(warehouse, load_id), expected)
    remaining_ids = [
        rows_of(warehouse.read(table).select(table.id_column))
        for table in STORED_TABLES
    ]
    assert remaining_ids == [[(1,)], [(ref(1),)], [(1,)], [(3,)]]
    assert not any("hashpartitioning(payment_id" in plan for plan in written_plans)
    assert any("LeftAnti" in plan for plan in written_plans) == bool(merged)
