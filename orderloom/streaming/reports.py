"""Reports updated incrementally from the payment stream.

Each micro-batch is deduplicated against earlier ones, and only new rows are added to the running totals.
Joins run inside the micro-batch, where adaptive query execution can split a skewed line or order key; AQE
is disabled in stateful streaming queries. Suppliers, orders and lines are a snapshot taken at job start.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.amounts import total
from orderloom.functions.dates import REPORT_PERIOD, Period
from orderloom.functions.refs import order_number
from orderloom.operators.keys import IncrementSize, top_per_key
from orderloom.plans.joins import get_invoiced_order_refs
from orderloom.plans.reports.details import build_order_details
from orderloom.plans.reports.invoices import (
    aggregate_invoice_metrics,
    with_report_columns,
)
from orderloom.schema import (
    INVOICE_REPORT,
    MONEY,
    MONEY_TOTAL,
    REF_LEN,
    StoredTables,
    Table,
)
from orderloom.sources.scratch import materialize
from orderloom.sources.warehouse import Warehouse, Write, append_sorted
from orderloom.streaming.sink import LiveTable, start_job

_METRIC_TYPES = {
    "row_count": "bigint",
    "paid_count": "bigint",
    "pending_count": "bigint",
    "invoice_total": MONEY_TOTAL,
}

SEEN_DETAILS = Table.of(
    "seen_details",
    order_reference="bigint",
    invoice_reference="string",
    invoice_amount=MONEY,
    invoice_status="string",
)
LIVE_INVOICE_REPORT = LiveTable(
    Table.of(
        "live_invoice_report",
        ("order_reference", "invoice_reference", "loose_payment"),
        **INVOICE_REPORT.types,
        loose_payment="string",
        **_METRIC_TYPES,
    )
)
COUNTED_ORDERS = Table.of("counted_orders", order_ref="string")
LIVE_SUPPLIER_REPORT = LiveTable(
    Table.of(
        "live_supplier_report",
        ("supplier_id",),
        supplier_id="bigint",
        total_orders="bigint",
        total_value=MONEY_TOTAL,
        second_highest_total=MONEY,
        highest_total=MONEY,
    )
)


def start_invoice_report_stream(
    payments: DataFrame,
    warehouse: Warehouse,
    stored: StoredTables,
    ref_len: int = REF_LEN,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the invoice report in ``live_invoice_report``, deduplicating payments across micro-batches."""
    stored_line_count = stored.lines.count()

    def build_writes(batch_df: DataFrame, batch_id: int) -> list[Write]:
        prune = IncrementSize(batch_df.count(), stored_line_count).narrow
        lines = prune(stored.lines, "order_line_id", batch_df.select("order_line_id"))
        orders = prune(stored.orders, "order_ref", lines.select("order_parent_ref"))
        order_numbers = lines.select(
            order_number(F.col("order_parent_ref"), ref_len).alias("number")
        )
        seen_details = prune(
            warehouse.read_or_empty(SEEN_DETAILS), "order_reference", order_numbers
        )
        details = build_order_details(
            StoredTables(stored.suppliers, orders, lines, batch_df), ref_len
        )
        new_details = materialize(
            _join_null_safe(details, seen_details, SEEN_DETAILS.columns, "left_anti"),
            "unseen-details",
        )

        join_keys = LIVE_INVOICE_REPORT.table.key
        previous_metrics = LIVE_INVOICE_REPORT.read(
            warehouse, new_details.select("order_reference")
        )
        joined_metrics = _join_null_safe(
            aggregate_invoice_metrics(new_details),
            previous_metrics.select(
                *join_keys, F.struct(*_METRIC_TYPES).alias("before")
            ),
            join_keys,
            "left",
        )
        updated_metrics = joined_metrics.withColumns(
            {
                name: F.expr(f"{name} + coalesce(before.{name}, 0)")
                for name in _METRIC_TYPES
            }
        )
        return [
            append_sorted(SEEN_DETAILS, new_details, "order_reference"),
            LIVE_INVOICE_REPORT.update(
                warehouse, with_report_columns(updated_metrics), batch_id
            ),
        ]

    projected_payments = payments.select(
        "order_line_id", "invoice_reference", "invoice_amount", "invoice_status"
    )
    return start_job(
        "invoice-report", projected_payments, warehouse, build_writes, every
    )


def _join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join on a struct of the join keys so that nulls compare equal."""
    key_struct = F.struct(*join_keys)
    return (
        left.withColumn("_key", key_struct)
        .join(right.withColumn("_key", key_struct).drop(*join_keys), "_key", how)
        .drop("_key")
    )


def start_supplier_report_stream(
    payments: DataFrame,
    warehouse: Warehouse,
    stored: StoredTables,
    period: Period = REPORT_PERIOD,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each supplier's invoiced order count, total value and top two order totals in ``live_supplier_report``.

    Each order in the period is counted once, when its first payment arrives.
    """
    orders = stored.orders.filter(F.col("order_date").between(*period))
    orders = orders.select("order_ref", "supplier_id", "order_total_amount")
    stored_line_count = stored.lines.count()

    def build_writes(batch_df: DataFrame, batch_id: int) -> list[Write]:
        prune = IncrementSize(batch_df.count(), stored_line_count).narrow
        invoiced_refs = get_invoiced_order_refs(
            prune(stored.lines, "order_line_id", batch_df), batch_df
        )
        counted_refs = prune(
            warehouse.read_or_empty(COUNTED_ORDERS), "order_ref", invoiced_refs
        )
        new_refs = invoiced_refs.join(counted_refs, "order_ref", "left_anti")
        new_orders = materialize(
            prune(orders, "order_ref", invoiced_refs).join(new_refs, "order_ref"),
            "starting-orders",
        )

        # Unpivot each supplier's previous metrics into two rows, one per top total, to represent its earlier orders.
        previous_metrics = LIVE_SUPPLIER_REPORT.read(
            warehouse, new_orders.select("supplier_id")
        ).selectExpr(
            "supplier_id",
            "stack(2, highest_total, total_orders, total_value, second_highest_total, NULL, NULL)"
            " AS (size, orders, value)",
        )
        new_metrics = new_orders.selectExpr(
            "supplier_id",
            "order_total_amount AS size",
            "1 AS orders",
            "order_total_amount AS value",
        )
        return [
            append_sorted(COUNTED_ORDERS, new_orders, "order_ref"),
            LIVE_SUPPLIER_REPORT.update(
                warehouse,
                _aggregate_supplier_metrics(previous_metrics.unionByName(new_metrics)),
                batch_id,
            ),
        ]

    return start_job(
        "supplier-report",
        payments.select("order_line_id"),
        warehouse,
        build_writes,
        every,
    )


def _aggregate_supplier_metrics(partial_metrics: DataFrame) -> DataFrame:
    totals = partial_metrics.groupBy("supplier_id").agg(
        F.sum("orders").alias("total_orders"), total("value").alias("total_value")
    )
    top_totals = (
        top_per_key(partial_metrics, ["supplier_id"], [F.desc("size")], 2)
        .groupBy("supplier_id")
        .agg(
            F.max("size").alias("highest_total"),
            F.expr("max(IF(row_num = 2, size, NULL))").alias("second_highest_total"),
        )
    )
    return totals.join(top_totals, "supplier_id")
