"""Pending invoice ageing, hold reasons, and supplier statements and scorecards."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.amounts import null_to_zero, total
from orderloom.functions.dates import REPORT_PERIOD
from orderloom.functions.text import empty_to_null
from orderloom.operators.keys import skew_join
from orderloom.operators.ordering import (
    OrderedGroups,
    quantile_from_cumulative_counts,
    running_count,
    running_sum,
)
from orderloom.plans.joins import select_line_columns, join_orders_to_payments
from orderloom.schema import CANCELLED, MONEY, MONEY_TOTAL, PENDING, StoredTables, Table

STATEMENTS = Table.of(
    "supplier_statement",
    payment_id="bigint",
    supplier_id="bigint",
    entry_no="bigint",
    order_ref="string",
    invoice_date="date",
    invoice_amount=MONEY,
    invoiced_to_date=MONEY_TOTAL,
    pending_to_date=MONEY_TOTAL,
    invoiced_last_30_days=MONEY_TOTAL,
)

NO_REASON = "(none)"


def compute_ageing(
    orders: DataFrame,
    lines: DataFrame,
    payments: DataFrame,
    as_of: date = REPORT_PERIOD.end,
) -> DataFrame:
    """Sum each supplier's pending amounts on ``as_of`` into 30-day buckets by invoice age."""
    pending = payments.filter(
        (F.col("invoice_status") == PENDING) & (F.col("invoice_date") <= as_of)
    )
    age = F.datediff(F.lit(as_of), "invoice_date")
    buckets = {
        "days_0_30": age <= 30,
        "days_31_60": age.between(31, 60),
        "days_61_90": age.between(61, 90),
        "days_over_90": age > 90,
    }
    return (
        join_orders_to_payments(orders, lines, pending)
        .groupBy("supplier_id")
        .agg(
            F.count("*").alias("pending_count"),
            F.max(age).alias("oldest_days"),
            *(
                total("invoice_amount", condition).alias(bucket)
                for bucket, condition in buckets.items()
            ),
        )
    )


def summarize_hold_reasons(payments: DataFrame) -> DataFrame:
    """Aggregate pending payments by month and hold reason, with each reason's share of the monthly count."""
    reason = F.coalesce(
        empty_to_null(F.lower(F.trim("invoice_hold_reason"))), F.lit(NO_REASON)
    )
    month = F.trunc("invoice_date", "month")
    pending = payments.filter(F.col("invoice_status") == PENDING).withColumn(
        "invoice_month", month
    )
    per_reason = pending.groupBy("invoice_month", reason.alias("hold_reason")).agg(
        F.count("*").alias("payment_count"),
        F.count_distinct("invoice_reference").alias("invoice_count"),
        total("invoice_amount").alias("pending_amount"),
    )
    # Free-text reasons could make a monthly window partition too large. Broadcast the few monthly counts instead.
    per_month = pending.groupBy("invoice_month").agg(F.count("*").alias("month_count"))
    return (
        per_reason.join(F.broadcast(per_month), "invoice_month")
        .withColumn("payment_share", F.col("payment_count") / F.col("month_count"))
        .drop("month_count")
    )


def build_supplier_statements(
    orders: DataFrame, lines: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return each supplier's payments numbered in date order, with running invoiced and pending balances."""
    entries = join_orders_to_payments(orders, lines, payments).select(
        "supplier_id",
        "invoice_date",
        "payment_id",
        "order_ref",
        "invoice_amount",
        (F.col("invoice_status") == PENDING).alias("pending"),
    )
    accounts = OrderedGroups.of(
        entries, ["supplier_id"], ["invoice_date", "payment_id"]
    )
    amount = F.col("invoice_amount").cast(MONEY_TOTAL)
    balances = accounts.with_running(
        entry_no=running_count(),
        invoiced_to_date=running_sum(amount),
        pending_to_date=running_sum(F.when(F.col("pending"), amount)),
    )
    # There is one row per supplier and day, so window partition size is bounded by the date range.
    last_30_days = (
        Window.partitionBy("supplier_id")
        .orderBy(F.unix_date("invoice_date"))
        .rangeBetween(-29, 0)
    )
    rolling_totals = (
        accounts.rows.groupBy("supplier_id", "invoice_date")
        .agg(total(amount).alias("invoiced"))
        .select(
            "supplier_id",
            "invoice_date",
            F.sum("invoiced").over(last_30_days).alias("invoiced_last_30_days"),
        )
    )
    return STATEMENTS.conform(
        skew_join(
            balances.rows, rolling_totals, ["supplier_id", "invoice_date"], "left"
        )
    )


def build_supplier_scorecard(stored: StoredTables) -> DataFrame:
    """Compute each supplier's volumes, shares of cancelled lines and pending payments, and invoicing lag."""
    per_order = (
        select_line_columns(stored.lines)
        .groupBy("order_ref")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(F.col("line_status") == CANCELLED).alias("cancelled"),
        )
    )
    order_metrics = (
        stored.orders.join(per_order, "order_ref", "left")
        .groupBy("supplier_id")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("lines").alias("line_count"),
            (F.sum("cancelled") / F.sum("lines")).alias("cancelled_share"),
        )
    )
    # Lags are whole days, so each supplier's histogram is bounded by the date range and the percentiles are exact.
    lag_histogram = (
        join_orders_to_payments(stored.orders, stored.lines, stored.payments)
        .groupBy("supplier_id", F.datediff("invoice_date", "order_date").alias("lag"))
        .agg(
            F.count("*").alias("payments"),
            F.count_if(F.col("invoice_status") == PENDING).alias("pending"),
        )
    )
    supplier_window = Window.partitionBy("supplier_id")
    cumulative_count = F.col("reached")
    total_count = F.col("size")
    invoice_metrics = (
        lag_histogram.withColumns(
            {
                "reached": F.sum("payments").over(supplier_window.orderBy("lag")),
                "size": F.sum("payments").over(supplier_window),
            }
        )
        .groupBy("supplier_id")
        .agg(
            F.sum("payments").alias("payment_count"),
            (F.sum("pending") / F.sum("payments")).alias("pending_share"),
            quantile_from_cumulative_counts(
                "lag", cumulative_count, total_count, Fraction(1, 2)
            ).alias("median_lag_days"),
            quantile_from_cumulative_counts(
                "lag", cumulative_count, total_count, Fraction(9, 10)
            ).alias("p90_lag_days"),
        )
    )
    return (
        stored.suppliers.join(order_metrics, "supplier_id", "left")
        .join(invoice_metrics, "supplier_id", "left")
        .select(
            "supplier_id",
            *(
                null_to_zero(name).alias(name)
                for name in ("order_count", "line_count", "payment_count")
            ),
            "cancelled_share",
            "pending_share",
            "median_lag_days",
            "p90_lag_days",
        )
    )
