"""Invoiced orders ranked by total: the full ranking, the nth-highest order, and its text report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.display import long_date_text, money_text
from orderloom.operators.ordering import RowCounter, nth_row, number_rows
from orderloom.plans.reports.details import ORDER_COLUMNS

DEFAULT_POSITION = 2

# Orders with equal totals get distinct ranks; ties are broken by ascending order number.
_RANK_SORT_COLUMNS = ("negated_total", "order_reference")

# Title and line labels for the text report.
TITLE_TEMPLATE = "The {place} Order Detail is displayed below: "
RANK_LABELS = {1: "Highest", 2: "Second Highest", 3: "Third Highest"}
LABELS = (
    "Order_Reference",
    "ORDER_PERIOD",
    "SUPPLIER_NAME",
    "ORDER_TOTAL_AMOUNT",
    "Order_Status",
    "INVOICE_REFERENCES",
)


def invoiced_orders(details: DataFrame) -> DataFrame:
    """Return one row per order in the detail view, with the supplier name uppercased."""
    return (
        details.select(*ORDER_COLUMNS)
        .distinct()
        .withColumn("supplier_name", F.upper("supplier_name"))
    )


def aggregate_order_invoices(details: DataFrame) -> DataFrame:
    """Count and list the distinct invoice refs per order, and uppercase the supplier name.

    Refs are deduplicated first, so each group's aggregation buffer holds only the text it outputs.
    """
    invoice_refs = F.expr(
        "listagg(invoice_reference, '|') WITHIN GROUP (ORDER BY invoice_reference)"
    )
    return (
        details.select(*ORDER_COLUMNS, "invoice_reference")
        .distinct()
        .groupBy(*ORDER_COLUMNS)
        .agg(
            F.count("invoice_reference").alias("invoice_count"),
            invoice_refs.alias("invoice_references"),
        )
        .withColumn("supplier_name", F.upper("supplier_name"))
    )


def rank_orders_by_total(details: DataFrame) -> DataFrame:
    """Rank invoiced orders by descending total, starting at 1."""
    orders = aggregate_order_invoices(details).drop(
        "order_ref", "order_period", "order_status"
    )
    return number_rows(
        _with_sort_key(orders), _RANK_SORT_COLUMNS, RowCounter("row_num")
    ).select(
        "order_reference",
        "row_num",
        F.col("order_total_amount").alias("order_total"),
        "supplier_name",
        "invoice_count",
        "invoice_references",
    )


def get_nth_highest_order(
    details: DataFrame, position: int = DEFAULT_POSITION
) -> DataFrame:
    """Return the invoiced order ranked at ``position`` by total, or an empty DataFrame if there are too few orders.

    The order is looked up first so that only its own lines are read to list its invoices.
    """
    totals = details.select(
        "order_ref", "order_reference", "order_total_amount"
    ).distinct()
    nth_order = nth_row(_with_sort_key(totals), _RANK_SORT_COLUMNS, position).first()
    order_details = details.filter(
        F.col("order_ref") == (nth_order.order_ref if nth_order else None)
    )
    return aggregate_order_invoices(order_details).select(
        "order_reference",
        long_date_text(F.col("order_period")).alias("order_period"),
        "supplier_name",
        money_text(F.col("order_total_amount")).alias("order_total_amount"),
        "order_status",
        "invoice_references",
    )


def format_ranked_order_lines(
    order: DataFrame, position: int = DEFAULT_POSITION
) -> DataFrame:
    """Format the result of :func:`get_nth_highest_order` as a title and one ``label: value`` line per column."""
    title = TITLE_TEMPLATE.format(
        place=RANK_LABELS.get(position, f"No. {position} Highest")
    )
    lines = [
        F.concat_ws("", F.lit(f"{label}: "), F.col(label.lower()).cast("string"))
        for label in LABELS
    ]
    return order.select(
        F.posexplode(F.array(F.lit(title), *lines)).alias("offset", "line_text")
    ).select((F.col("offset") + 1).alias("line_no"), "line_text")


def _with_sort_key(orders: DataFrame) -> DataFrame:
    return orders.withColumn("negated_total", -F.col("order_total_amount"))
