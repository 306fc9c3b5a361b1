"""Audit tests: duplicate payments, split orders, amount outliers and sampling for manual review."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.amounts import total
from orderloom.functions.text import article, spend_category
from orderloom.operators.keys import skew_join
from orderloom.operators.ordering import OrderedGroups, exact_quantiles, running_sum
from orderloom.plans.joins import join_orders_to_payments
from orderloom.schema import MONEY_TOTAL


def find_possible_duplicate_payments(
    orders: DataFrame, lines: DataFrame, payments: DataFrame, within_days: int = 30
) -> DataFrame:
    """Find payments dated at most ``within_days`` days after one with the same supplier, article and amount.

    Each payment is compared only with the previous one, so the cost is linear in the number of duplicates.
    """
    charges = join_orders_to_payments(
        orders, lines, payments.filter(F.col("invoice_amount") > 0)
    )
    payment_columns = (
        "invoice_date",
        "payment_id",
        "order_line_id",
        "invoice_reference",
    )
    candidates = charges.select(
        "supplier_id",
        "invoice_amount",
        article(F.col("line_description")).alias("article"),
        *payment_columns,
    )
    payment_groups = OrderedGroups.of(
        candidates,
        ["supplier_id", "invoice_amount", "article"],
        ["invoice_date", "payment_id"],
    )
    return (
        payment_groups.with_previous("previous", F.struct(*payment_columns))
        .rows.selectExpr(
            "payment_id",
            "previous.payment_id AS previous_payment_id",
            "supplier_id",
            "invoice_amount",
            "datediff(invoice_date, previous.invoice_date) AS days_apart",
            "order_line_id = previous.order_line_id AS same_line",
            "coalesce(invoice_reference = previous.invoice_reference, false) AS same_invoice",
        )
        .filter(F.col("days_apart") <= within_days)
    )


def find_possible_split_orders(
    orders: DataFrame, approval_limit: int = 50_000, window_days: int = 7
) -> DataFrame:
    """Find orders that are individually below the approval limit but reach it in total.

    Returns one row per supplier, category and end date of a qualifying ``window_days``-day rolling window.
    Orders are pre-aggregated by day, so window partition size is bounded by the date range.
    """
    daily_totals = (
        orders.filter(
            (F.col("order_total_amount") > 0)
            & (F.col("order_total_amount") < approval_limit)
        )
        .groupBy(
            "supplier_id",
            spend_category(F.col("order_description")).alias("category"),
            "order_date",
        )
        .agg(F.count("*").alias("orders"), total("order_total_amount").alias("amount"))
    )
    rolling_window = (
        Window.partitionBy("supplier_id", "category")
        .orderBy(F.unix_date("order_date"))
        .rangeBetween(1 - window_days, 0)
    )
    return daily_totals.select(
        "supplier_id",
        "category",
        F.min("order_date").over(rolling_window).alias("first_date"),
        F.col("order_date").alias("last_date"),
        F.sum("orders").over(rolling_window).alias("order_count"),
        F.sum("amount").over(rolling_window).alias("combined_amount"),
    ).filter(F.col("combined_amount") >= approval_limit)


def find_amount_outliers(
    lines: DataFrame, factor: int = 20, min_lines: int = 10
) -> DataFrame:
    """Find lines whose amount is at least ``factor`` times above or below the exact median for their article."""
    amount = F.col("order_line_amount")
    median = F.col("median_amount")
    positive_lines = lines.filter(amount > 0).select(
        "order_line_id", article(F.col("order_description")).alias("article"), amount
    )
    article_medians = exact_quantiles(
        positive_lines,
        ["article"],
        "order_line_amount",
        {"median_amount": Fraction(1, 2)},
    )
    return (
        skew_join(
            positive_lines,
            article_medians.filter(F.col("row_count") >= min_lines),
            "article",
        )
        .filter((amount >= median * factor) | (amount * factor <= median))
        .select(
            "order_line_id",
            "article",
            amount,
            median,
            F.col("row_count").alias("article_lines"),
        )
    )


def draw_monetary_unit_sample(
    payments: DataFrame, interval: int = 250_000
) -> DataFrame:
    """Select the payments containing every ``interval``-th monetary unit, accumulated in payment ID order.

    Larger payments are more likely to be selected, and the sample is deterministic.
    """
    charges = payments.filter(F.col("invoice_amount") > 0).select(
        "payment_id", "invoice_amount"
    )
    running_totals = OrderedGroups.of(charges, [], ["payment_id"]).with_running(
        running_amount=running_sum(F.col("invoice_amount").cast(MONEY_TOTAL))
    )
    # Count from the last sampling point before the payment so the quotient fits in a bigint.
    hits = F.expr(
        f"((running_amount - invoice_amount) % {interval:d} + invoice_amount) DIV {interval:d}"
    )
    return running_totals.rows.withColumn("hits", hits).filter(F.col("hits") > 0)
