"""Totals and follow-up actions per order and invoice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.amounts import total
from orderloom.functions.display import money_text, month_text
from orderloom.plans.joins import join_orders_to_payments
from orderloom.plans.reports.details import ORDER_COLUMNS
from orderloom.schema import INVOICE_REPORT, PAID, PENDING

# Invoice follow-up actions for the purchasing office.
OK = "OK"
TO_FOLLOW_UP = "To follow up"
TO_VERIFY = "To verify"


def status_counts(count_column: str = "row_count") -> list[Column]:
    """Return aggregate expressions for the row count, ``paid_count`` and ``pending_count``."""
    status = F.col("invoice_status")
    return [
        F.count("*").alias(count_column),
        F.count_if(status == PAID).alias("paid_count"),
        F.count_if(status == PENDING).alias("pending_count"),
    ]


def action(count_column: str = "row_count") -> Column:
    """Derive the action: ``OK`` if all rows are paid, ``TO_FOLLOW_UP`` if any is pending, else ``TO_VERIFY``."""
    return (
        F.when(F.col("paid_count") == F.col(count_column), OK)
        .when(F.col("pending_count") > 0, TO_FOLLOW_UP)
        .otherwise(TO_VERIFY)
    )


def aggregate_invoice_metrics(details: DataFrame) -> DataFrame:
    """Aggregate status counts and ``invoice_total`` per order and invoice.

    Detail rows with a null invoice ref belong to no invoice. Within an order they are grouped by
    ``loose_payment``, a key built from amount and status, so only identical rows share a group.
    """
    fallback_key = F.when(
        F.col("invoice_reference").isNull(),
        F.concat_ws(" ", "invoice_amount", "invoice_status"),
    )
    return details.groupBy(
        *ORDER_COLUMNS, "invoice_reference", fallback_key.alias("loose_payment")
    ).agg(
        *status_counts(),
        total("invoice_amount").alias("invoice_total"),
        F.max("invoice_amount").alias("largest_amount"),
    )


def with_report_columns(metrics: DataFrame) -> DataFrame:
    """Format invoice metrics for the report and add the action. Rows with no invoice ref need no follow-up."""
    report_columns = {
        "order_period": month_text(F.col("order_period")),
        "order_total_amount": money_text(F.col("order_total_amount")),
        "invoice_total_amount": money_text(F.col("invoice_total")),
        "action": F.when(F.col("invoice_reference").isNull(), OK).otherwise(action()),
    }
    return metrics.withColumns(report_columns)


def invoice_report(details: DataFrame) -> DataFrame:
    """Build the report of totals and actions per order and invoice. Rows with no invoice ref are listed individually."""
    repeat_count = F.when(
        F.col("invoice_reference").isNull(), F.col("row_count")
    ).otherwise(1)
    metrics = aggregate_invoice_metrics(details).withColumn(
        "payment", F.explode(F.sequence(F.lit(1), repeat_count))
    )
    row_total = F.when(repeat_count > 1, F.col("largest_amount")).otherwise(
        F.col("invoice_total")
    )
    return INVOICE_REPORT.conform(
        with_report_columns(metrics.withColumn("invoice_total", row_total))
    )


def compute_corrected_invoice_totals(
    orders: DataFrame, lines: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute invoice totals over all payments, and the amount by which deduplication understates them."""
    payment_groups = (
        join_orders_to_payments(orders, lines, payments)
        .filter(F.col("invoice_reference").isNotNull())
        .groupBy("order_ref", "invoice_reference", "invoice_amount", "invoice_status")
        .agg(
            *status_counts("payment_count"), total("invoice_amount").alias("all_copies")
        )
    )
    return (
        payment_groups.groupBy("order_ref", "invoice_reference")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("payment_count", "paid_count", "pending_count")
            ),
            total("all_copies").alias("invoice_total"),
            (total("all_copies") - total("invoice_amount")).alias("understated_by"),
        )
        .withColumn("action", action("payment_count"))
    )
