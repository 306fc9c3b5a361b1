"""Backfill rows that an earlier load skipped: orphaned lines and additional invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.refs import is_invoiced, parent_ref
from orderloom.operators.keys import first_per_new_key, skew_join, semi_join
from orderloom.operators.ordering import RowCounter, number_rows
from orderloom.plans.migration.feed import parse_lines, normalize_feed
from orderloom.plans.migration.load import build_append_writes
from orderloom.plans.migration.plan import LoadPlan, highest_id
from orderloom.plans.migration.rules import (
    UNKNOWN_ORDER,
    is_valid,
    line_rules,
    with_rejection_reason,
)
from orderloom.schema import (
    LINES,
    ORDERS,
    PAYMENTS,
    QUARANTINE,
    REF_LEN,
    STAGING,
    StoredTables,
)
from orderloom.sources.scratch import materialize
from orderloom.sources.warehouse import Warehouse, append


def replay_quarantined_lines(
    warehouse: Warehouse, delivery: str, ref_len: int = REF_LEN, corrected: bool = False
) -> DataFrame:
    """Reprocess a delivery's lines that were quarantined only because their order was missing.

    Returns each replayed line with its ``outcome`` and any new ids. ``added`` and ``repeat`` lines are removed
    from quarantine in the same commit as the load; ``waiting`` lines remain for the next replay.
    """
    quarantine = warehouse.recover().read(QUARANTINE)
    orphaned_lines = quarantine.filter(
        (F.col("delivery") == delivery) & (F.col("reason") == UNKNOWN_ORDER)
    )
    plan = LoadPlan(
        STAGING.conform(orphaned_lines), warehouse.stored(), ref_len, corrected
    )

    new_ids = plan.new_rows(LINES).select("src_seq", "order_line_id", "payment_id")
    outcome = (
        F.when(~is_valid(), "waiting")
        .when(F.col("order_line_id").isNotNull(), "added")
        .otherwise("repeat")
    )
    outcomes = plan.lines.join(new_ids, "src_seq", "left").select(
        "src_seq", "order_ref", outcome.alias("outcome"), "order_line_id", "payment_id"
    )
    outcomes = materialize(outcomes, "replayed")
    resolved_lines = orphaned_lines.join(
        outcomes.filter(F.col("outcome") != "waiting"), "src_seq", "left_semi"
    )
    warehouse.commit(
        *build_append_writes(plan),
        warehouse.exchange(QUARANTINE, resolved_lines.select(*QUARANTINE.key)),
    )
    return outcomes


def find_missing_invoices(
    staging: DataFrame,
    stored: StoredTables,
    ref_len: int = REF_LEN,
    corrected: bool = False,
) -> DataFrame:
    """Return the first valid feed row of each invoice that has no payment on any stored line with its line key."""
    invoice_key = [*LINES.key, "invoice_reference"]
    invoice_columns = [name for name in PAYMENTS.columns if name in STAGING.columns]
    invoiced = parse_lines(normalize_feed(staging), ref_len, corrected).filter(
        is_invoiced()
    )
    valid = (
        with_rejection_reason(invoiced, line_rules(ref_len))
        .filter(is_valid())
        .select("src_seq", *LINES.key, *invoice_columns)
    )
    existing_keys = stored.payments.join(stored.lines, "order_line_id").select(
        *invoice_key
    )
    new_invoices = materialize(
        first_per_new_key(valid, existing_keys, invoice_key), "unknown-invoices"
    )

    orders = stored.orders.selectExpr("order_ref AS order_parent_ref")
    matched_invoices = new_invoices.withColumn(
        "order_parent_ref", parent_ref(ref_len)
    ).join(orders, "order_parent_ref")
    return with_line_ids(
        matched_invoices, semi_join(stored.lines, new_invoices, LINES.key)
    )


def with_line_ids(df: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the lowest ``order_line_id`` for each row's line key, dropping unmatched rows."""
    return skew_join(
        df,
        lines.groupBy(*LINES.key).agg(F.min("order_line_id").alias("order_line_id")),
        LINES.key,
    )


def recover_invoices(
    warehouse: Warehouse,
    staging: DataFrame,
    ref_len: int = REF_LEN,
    corrected: bool = False,
) -> DataFrame:
    """Append and return payments for the instalments and late invoices skipped when the delivery was loaded."""
    stored = warehouse.recover().stored((ORDERS, LINES, PAYMENTS))
    missing_invoices = find_missing_invoices(staging, stored, ref_len, corrected)
    max_id = stored.payments.agg(highest_id(PAYMENTS)).first()[0] or 0
    new_payments = number_rows(
        missing_invoices, ["src_seq"], RowCounter("payment_id", max_id + 1)
    )
    warehouse.commit(append(PAYMENTS, new_payments))
    return new_payments
