"""Three-way matching of ordered, received and invoiced amounts.

Payments are aggregated per line, and lines per order, before each join. This prevents join fan-out and
reduces a skewed line or order key to a single row.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.amounts import null_to_zero, total
from orderloom.functions.dates import REPORT_PERIOD
from orderloom.plans.joins import select_line_columns
from orderloom.schema import CANCELLED, MONEY, PAID, RECEIVED


def reconcile_order_amounts(
    orders: DataFrame, lines: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute each order's received, cancelled, invoiced and paid amounts, and their variances."""
    billed = payments.groupBy("order_line_id").agg(
        total("invoice_amount").alias("invoiced"),
        total("invoice_amount", F.col("invoice_status") == PAID).alias("paid"),
    )
    aggregations = {
        "line_count": F.count("*"),
        "received_amount": total("order_line_amount", F.col("line_status") == RECEIVED),
        "cancelled_amount": total(
            "order_line_amount", F.col("line_status") == CANCELLED
        ),
        "invoiced_amount": total("invoiced"),
        "paid_amount": total("paid"),
    }
    per_order = (
        select_line_columns(lines)
        .join(billed, "order_line_id", "left")
        .groupBy("order_ref")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    return (
        orders.join(per_order, "order_ref", "left")
        .select(
            "order_ref",
            "order_total_amount",
            *(null_to_zero(name).alias(name) for name in aggregations),
        )
        .selectExpr(
            "*",
            "order_total_amount - received_amount - cancelled_amount AS total_gap",
            "received_amount - invoiced_amount AS invoice_gap",
        )
    )


def find_overbilled_lines(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Find lines invoiced for more than their amount. Cancelled lines have an allowed amount of zero."""
    billed = payments.groupBy("order_line_id").agg(
        F.count("*").alias("payment_count"),
        total("invoice_amount").alias("invoiced_amount"),
    )
    allowed_amount = (
        F.when(F.col("order_status") == CANCELLED, 0)
        .otherwise(F.col("order_line_amount"))
        .cast(MONEY)
    )
    return (
        lines.join(billed, "order_line_id")
        .select(
            "order_line_id",
            "order_parent_ref",
            "payment_count",
            allowed_amount.alias("allowed_amount"),
            "invoiced_amount",
        )
        .withColumn("excess_amount", F.col("invoiced_amount") - F.col("allowed_amount"))
        .filter(F.col("excess_amount") > 0)
    )


def find_uninvoiced_orders(
    orders: DataFrame, lines: DataFrame, payments: DataFrame
) -> DataFrame:
    """Find orders that have no payments, with the reason for each."""
    billed = payments.select("order_line_id", F.lit(True).alias("billed")).distinct()
    per_order = (
        select_line_columns(lines)
        .join(billed, "order_line_id", "left")
        .groupBy("order_ref")
        .agg(
            F.count("*").alias("line_count"),
            F.bool_or("billed").alias("billed"),
            F.bool_and(F.col("line_status") == CANCELLED).alias("all_cancelled"),
        )
    )
    reason = (
        F.when(F.col("line_count").isNull(), "no lines")
        .when(F.col("all_cancelled"), "all cancelled")
        .otherwise("awaiting invoice")
    )
    return (
        orders.join(per_order, "order_ref", "left")
        .filter(F.col("billed").isNull())
        .select(
            "order_ref",
            "supplier_id",
            "order_date",
            "order_total_amount",
            "order_status",
            null_to_zero("line_count").alias("line_count"),
            reason.alias("reason"),
        )
    )


def compute_accruals(
    orders: DataFrame,
    lines: DataFrame,
    payments: DataFrame,
    cut_off: date = REPORT_PERIOD.end,
) -> DataFrame:
    """Sum amounts received but not invoiced per supplier as of ``cut_off``. Overbilled lines do not offset the total."""
    billed = (
        payments.filter(F.col("invoice_date") <= cut_off)
        .groupBy("order_line_id")
        .agg(total("invoice_amount").alias("invoiced"))
    )
    per_order = (
        select_line_columns(lines)
        .filter(F.col("line_status") == RECEIVED)
        .join(billed, "order_line_id", "left")
        .withColumn("remainder", F.col("order_line_amount") - null_to_zero("invoiced"))
        .filter(F.col("remainder") > 0)
        .groupBy("order_ref")
        .agg(F.count("*").alias("line_count"), total("remainder").alias("remainder"))
    )
    return (
        per_order.join(orders.filter(F.col("order_date") <= cut_off), "order_ref")
        .groupBy("supplier_id")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.count("*").alias("order_count"),
            total("remainder").alias("accrued_amount"),
            F.min("order_date").alias("oldest_order_date"),
        )
    )


def compute_daily_commitments(
    orders: DataFrame, lines: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute daily open commitments: the line count, order count and amount awaiting a first invoice.

    Each open interval becomes a positive delta on its start date and a negative delta on its end date, rather
    than one row per day. The only unpartitioned window runs over the calendar, whose size is independent of
    data volume.
    """
    first_invoices = payments.groupBy("order_line_id").agg(
        F.min("invoice_date").alias("invoiced_on")
    )
    open_intervals = (
        select_line_columns(lines)
        .filter(F.col("line_status") != CANCELLED)
        .join(first_invoices, "order_line_id", "left")
        .groupBy("order_ref", "invoiced_on")
        .agg(F.count("*").alias("lines"), total("order_line_amount").alias("amount"))
        .join(orders, "order_ref")
        .filter(
            F.col("invoiced_on").isNull() | (F.col("invoiced_on") > F.col("order_date"))
        )
    )
    # An order stays open until its last line is invoiced. Each window partition has at most one row per day.
    is_last_interval = (
        F.row_number().over(
            Window.partitionBy("order_ref").orderBy(
                F.col("invoiced_on").desc_nulls_first()
            )
        )
        == 1
    )
    measures = ("lines", "orders", "amount")
    daily_deltas = (
        open_intervals.withColumn("orders", is_last_interval.cast("bigint"))
        .selectExpr(
            *measures,
            "stack(2, order_date, 1, invoiced_on, -1) AS (calendar_day, sign)",
        )
        .groupBy("calendar_day")
        .agg(*(F.sum(F.col(name) * F.col("sign")).alias(name) for name in measures))
    )
    date_range = orders.agg(
        F.sequence(
            F.unix_date(F.min("order_date")), F.unix_date(F.max("order_date"))
        ).alias("days")
    )
    calendar = date_range.select(F.explode("days").alias("day")).select(
        F.date_from_unix_date("day").alias("calendar_day")
    )
    cumulative_window = Window.orderBy("calendar_day")
    return calendar.join(daily_deltas, "calendar_day", "left").select(
        "calendar_day",
        *(
            null_to_zero(F.sum(name).over(cumulative_window)).alias(f"waiting_{name}")
            for name in measures
        ),
    )
