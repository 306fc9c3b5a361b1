"""Load audit reports: per-row outcomes, and values that the insert-only rules discard or misstate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.amounts import (
    has_amount_typo,
    parse_amount,
    repair_slip,
    total,
)
from orderloom.functions.refs import row_kind
from orderloom.functions.text import empty_to_null
from orderloom.plans.migration.plan import LoadPlan
from orderloom.plans.migration.rules import UNKNOWN_ORDER, is_valid
from orderloom.schema import LINES, MONEY_TOTAL, ORDERS, PAYMENTS, SUPPLIERS, Table


def classify_row_outcomes(plan: LoadPlan) -> DataFrame:
    """Return each feed row's load outcome as a supplier and as a header or line.

    An outcome is ``rejected``, ``stored`` (key existed before the load), ``added`` or ``repeat`` (duplicate
    within the delivery). Rows that are neither header nor line are ``ignored``.
    """
    supplier_outcomes = _classify_table_outcomes(
        plan, SUPPLIERS, plan.supplier_rows, row_kind(plan.ref_len).alias("row_kind")
    )
    row_outcomes = _classify_table_outcomes(plan, ORDERS, plan.headers).unionByName(
        _classify_table_outcomes(plan, LINES, plan.lines)
    )
    reasons = F.concat_ws("; ", "supplier.reason", "row.reason")
    return (
        supplier_outcomes.alias("supplier")
        .join(row_outcomes.alias("row"), "src_seq", "left")
        .select(
            "src_seq",
            "row_kind",
            F.col("supplier.fate").alias("supplier_outcome"),
            F.coalesce("row.fate", F.lit("ignored")).alias("row_outcome"),
            F.nullif(reasons, F.lit("")).alias("reason"),
        )
    )


def _classify_table_outcomes(
    plan: LoadPlan, table: Table, validated: DataFrame, *extra_columns: Column
) -> DataFrame:
    # A valid row's key is either inserted by this load or already exists, so the stored table is not needed.
    inserted_keys = plan.new_rows(table).select(
        *table.key, F.col("src_seq").alias("added_by")
    )
    outcome = (
        F.when(~is_valid(), "rejected")
        .when(F.col("added_by").isNull(), "stored")
        .when(F.col("added_by") == F.col("src_seq"), "added")
        .otherwise("repeat")
    )
    reason = F.when(~is_valid(), F.col("reason")).alias("reason")
    return validated.join(inserted_keys, list(table.key), "left").select(
        "src_seq", outcome.alias("fate"), reason, *extra_columns
    )


def summarize_rejects_by_supplier(plan: LoadPlan) -> DataFrame:
    """Return the rejected row count, rejection rate and rejected line total for each supplier name with rejects."""
    is_rejected_line = F.col("target_table") == LINES.name
    reject_totals = (
        plan.rejected()
        .groupBy(empty_to_null(F.col("supplier_name")).alias("supplier_name"))
        .agg(
            F.count_distinct("src_seq").alias("rejected_rows"),
            F.count_if(F.col("reason") == UNKNOWN_ORDER).alias("awaiting_order"),
            total(
                parse_amount(repair_slip(F.col("order_line_amount"))), is_rejected_line
            ).alias("held_amount"),
        )
    )
    feed_counts = plan.feed.groupBy(F.col("supplier_name").alias("sender")).agg(
        F.count("*").alias("sent_rows")
    )
    return (
        reject_totals.join(
            feed_counts, F.col("supplier_name").eqNullSafe(F.col("sender"))
        )
        .withColumn("rejected_share", F.col("rejected_rows") / F.col("sent_rows"))
        .drop("sender")
    )


def find_header_conflicts(plan: LoadPlan) -> DataFrame:
    """Compare valid headers with the post-load orders and return one row per header and mismatched column."""
    compare_columns = [name for name in ORDERS.columns if name not in ORDERS.key]
    retained = plan.after(ORDERS).select(
        "order_ref", F.struct(*compare_columns).alias("kept")
    )
    incoming = plan.headers.filter(is_valid()).select(
        "src_seq", "order_ref", F.struct(*compare_columns).alias("offered")
    )
    comparisons = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("order_ref"),
            F.col("kept")[name].cast("string").alias("kept_value"),
            F.col("offered")[name].cast("string").alias("offered_value"),
        )
        for name in compare_columns
    ]
    return (
        incoming.join(retained, "order_ref")
        .filter(F.col("offered") != F.col("kept"))
        .select("src_seq", F.inline(F.array(*comparisons)))
        .filter(F.col("kept_value") != F.col("offered_value"))
    )


def find_substituted_amounts(plan: LoadPlan) -> DataFrame:
    """Return new payments whose substituted line amount differs from the corrected invoice amount."""
    raw_amount = F.col("invoice_amount")
    mistyped = plan.staging.filter(has_amount_typo(raw_amount)).select(
        "src_seq",
        raw_amount.alias("raw_invoice_amount"),
        parse_amount(repair_slip(raw_amount)).alias("corrected_amount"),
    )
    loaded_amount = F.col("invoice_amount")
    corrected_amount = F.col("corrected_amount")
    return (
        plan.new_rows(PAYMENTS)
        .join(mistyped, "src_seq")
        .filter(~loaded_amount.eqNullSafe(corrected_amount))
        .select(
            "payment_id",
            "src_seq",
            "order_ref",
            "raw_invoice_amount",
            loaded_amount.alias("loaded_amount"),
            corrected_amount,
            (loaded_amount - corrected_amount).cast(MONEY_TOTAL).alias("overstated_by"),
        )
    )
