"""Merge status updates from re-sent headers and invoices into stored orders and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.refs import is_header, is_invoiced
from orderloom.operators.keys import last_per_key, skew_join
from orderloom.plans.migration.feed import parse_line_keys
from orderloom.schema import (
    LINES,
    ORDER_STATUSES,
    ORDERS,
    PAYMENT_STATUSES,
    PAYMENTS,
    REF_LEN,
    Table,
)
from orderloom.sources.scratch import materialize
from orderloom.sources.warehouse import Warehouse, append

STATUS_LOG = Table.of(
    "order_status_log",
    order_ref="string",
    order_status="string",
    status_sent_at="timestamp_ntz",
)


def get_status_timestamps(warehouse: Warehouse) -> DataFrame:
    """Return the latest ``status_sent_at`` for each order in the status log."""
    return (
        warehouse.read_or_empty(STATUS_LOG)
        .groupBy("order_ref")
        .agg(F.max("status_sent_at").alias("status_sent_at"))
    )


def merge_order_statuses(
    warehouse: Warehouse, staging: DataFrame, ref_len: int = REF_LEN
) -> None:
    """Update stored orders with the status of their most recently sent header.

    Applied updates are logged with their ``sent_at``, so a late-arriving header never overwrites a
    newer one from an earlier delivery. Null timestamps sort first, and ties go to the later arrival.
    """
    headers = staging.filter(
        is_header(ref_len) & F.col("order_status").isin(*ORDER_STATUSES)
    )
    incoming = headers.select(
        "order_ref", "sent_at", "src_seq", F.col("order_status").alias("new_status")
    )
    latest = last_per_key(incoming, ORDERS.key, ["sent_at", "src_seq"])
    updates = (
        latest.join(warehouse.recover().read(ORDERS), "order_ref")
        .join(get_status_timestamps(warehouse), "order_ref", "left")
        .filter(
            F.col("status_sent_at").isNull()
            | (F.col("sent_at") >= F.col("status_sent_at"))
        )
        .withColumns(
            {
                "changed": F.col("new_status") != F.col("order_status"),
                "order_status": F.col("new_status"),
                "status_sent_at": F.col("sent_at"),
            }
        )
    )
    updates = materialize(updates, "order-statuses")
    warehouse.commit(
        warehouse.upsert(ORDERS, updates.filter("changed")), append(STATUS_LOG, updates)
    )


def merge_payment_statuses(
    warehouse: Warehouse, lines: DataFrame, staging: DataFrame, ref_len: int = REF_LEN
) -> DataFrame:
    """Update stored payments with the latest status and hold reason for their line and invoice.

    Returns the payments that changed, with their ``old_status``.
    """
    invoice_key = [*LINES.key, "invoice_reference"]
    status_struct = F.struct("invoice_status", "invoice_hold_reason")
    incoming = parse_line_keys(staging, ref_len).filter(
        is_invoiced() & F.col("invoice_status").isin(*PAYMENT_STATUSES)
    )
    latest = last_per_key(
        incoming.select(*invoice_key, "src_seq", status_struct.alias("sent")),
        invoice_key,
    )

    payments = (
        warehouse.recover()
        .read(PAYMENTS)
        .join(lines.select("order_line_id", *LINES.key), "order_line_id")
    )
    updates = (
        skew_join(payments, latest, invoice_key)
        .filter(status_struct != F.col("sent"))
        .withColumns(
            {
                "old_status": F.col("invoice_status"),
                "invoice_status": F.col("sent.invoice_status"),
                "invoice_hold_reason": F.col("sent.invoice_hold_reason"),
            }
        )
    )
    updates = materialize(
        updates.select(*PAYMENTS.columns, "old_status"), "payment-statuses"
    )
    warehouse.commit(warehouse.upsert(PAYMENTS, updates))
    return updates
