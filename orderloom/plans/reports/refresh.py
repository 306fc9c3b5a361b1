"""Full and incremental refresh of the persisted reports from the stored tables."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import REPORT_PERIOD, Period
from orderloom.functions.refs import order_number
from orderloom.operators.keys import union_all, semi_join
from orderloom.plans.migration.load import migrate
from orderloom.plans.reports.details import build_order_details, publish_detail_views
from orderloom.plans.reports.invoices import invoice_report
from orderloom.plans.reports.ranking import (
    DEFAULT_POSITION,
    format_ranked_order_lines,
    get_nth_highest_order,
)
from orderloom.plans.reports.suppliers import supplier_report
from orderloom.schema import (
    INVOICE_REPORT,
    LINES,
    ORDERS,
    PAYMENTS,
    REF_LEN,
    SUPPLIER_REPORT,
    SUPPLIERS,
    Table,
)
from orderloom.session import sized_for
from orderloom.sources.scratch import materialize, scratch_scope
from orderloom.sources.warehouse import (
    LOAD_COLUMN,
    Warehouse,
    Write,
    replace,
    replace_files,
)

RANKED_ORDER_FOLDER = "ranked_order"


def build_ranked_order_write(lines: DataFrame) -> Write:
    """Build a ``Write`` that saves the seven lines of the ranked-order report as a single text file."""
    sorted_lines = (
        lines.repartition(1).sortWithinPartitions("line_no").select("line_text")
    )
    return replace_files(RANKED_ORDER_FOLDER, sorted_lines.write.text)


def refresh_reports(
    warehouse: Warehouse,
    ref_len: int = REF_LEN,
    position: int = DEFAULT_POSITION,
    period: Period = REPORT_PERIOD,
    corrected: bool = False,
) -> None:
    """Publish the detail view, materialize it once, and overwrite all three reports in a single commit."""
    tables = warehouse.recover().stored()
    with scratch_scope(warehouse.spark), sized_for(
        warehouse.spark, tables.lines.count() + tables.payments.count()
    ):
        details = materialize(
            publish_detail_views(tables, ref_len, corrected), "details"
        )
        warehouse.commit(
            replace(INVOICE_REPORT, invoice_report(details)),
            replace(
                SUPPLIER_REPORT,
                supplier_report(details, tables.suppliers, period, corrected),
            ),
            build_ranked_order_write(
                format_ranked_order_lines(
                    get_nth_highest_order(details, position), position
                )
            ),
        )


def load_and_refresh(
    warehouse: Warehouse,
    staging: DataFrame,
    delivery_name: str,
    ref_len: int = REF_LEN,
    position: int = DEFAULT_POSITION,
    period: Period = REPORT_PERIOD,
    corrected: bool = False,
) -> None:
    """Run the full pipeline: load a delivery, then refresh the detail view and the reports. Idempotent."""
    migrate(warehouse, staging, delivery_name, ref_len=ref_len, corrected=corrected)
    refresh_reports(warehouse, ref_len, position, period, corrected)


def update_invoice_report(
    warehouse: Warehouse, load_id: str, ref_len: int = REF_LEN, corrected: bool = False
) -> DataFrame:
    """Incrementally update the persisted invoice report for one load, and return the changed rows.

    Only orders affected by the load are recomputed, and only the report's load partitions that contain
    a changed order are rewritten. The result matches a full rebuild.
    """
    tables = warehouse.recover().stored()
    affected_orders = materialize(
        _find_affected_orders(warehouse, load_id), "touched-orders"
    )
    filtered_tables = dataclasses.replace(
        tables,
        orders=tables.orders.join(affected_orders, "order_ref", "left_semi"),
        lines=tables.lines.join(
            affected_orders.toDF("order_parent_ref"), "order_parent_ref", "left_semi"
        ),
    )
    new_rows = materialize(
        invoice_report(build_order_details(filtered_tables, ref_len, corrected)),
        "new-report-rows",
    )
    affected_keys = affected_orders.select(
        order_number(F.col("order_ref"), ref_len).alias("order_reference")
    )
    old_rows = warehouse.read(INVOICE_REPORT).join(
        affected_keys, "order_reference", "left_semi"
    )

    added = new_rows.exceptAll(old_rows).select(
        F.lit("added").alias("change_type"), "*"
    )
    removed = old_rows.exceptAll(new_rows).select(
        F.lit("removed").alias("change_type"), "*"
    )
    changes = materialize(added.unionByName(removed), "report-changes")
    changed_keys = changes.select("order_reference")
    warehouse.commit(
        warehouse.exchange(
            INVOICE_REPORT,
            changed_keys,
            semi_join(new_rows, changed_keys, changed_keys.columns),
        )
    )
    return changes


def _find_affected_orders(warehouse: Warehouse, load_id: str) -> DataFrame:
    """Return the refs of orders whose supplier, order, line or payment rows were written by the load."""

    def read_load_rows(table: Table) -> DataFrame:
        return warehouse.read_with_load(table).filter(F.col(LOAD_COLUMN) == load_id)

    payment_lines = semi_join(
        warehouse.read(LINES), read_load_rows(PAYMENTS), ["order_line_id"]
    )
    supplier_orders = warehouse.read(ORDERS).join(
        read_load_rows(SUPPLIERS), "supplier_id", "left_semi"
    )
    return union_all(
        [
            *(
                orders.select("order_ref")
                for orders in (read_load_rows(ORDERS), supplier_orders)
            ),
            *(
                lines.selectExpr("order_parent_ref AS order_ref")
                for lines in (read_load_rows(LINES), payment_lines)
            ),
        ]
    ).distinct()
