"""Inner joins between the stored tables, shared across jobs. Unmatched rows are dropped.

Both sides of each join are plain scans, so adaptive query execution can split skewed line or order keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def select_line_columns(lines: DataFrame) -> DataFrame:
    """Alias line columns to avoid collisions with order columns. ``order_ref`` is the parent order's join key."""
    return lines.selectExpr(
        "order_line_id",
        "order_parent_ref AS order_ref",
        "order_description AS line_description",
        "order_status AS line_status",
        "order_line_amount",
    )


def join_orders_to_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Join each line to its parent order."""
    return select_line_columns(lines).join(orders, "order_ref")


def join_lines_to_payments(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Join each payment to its order line."""
    return payments.join(select_line_columns(lines), "order_line_id")


def get_invoiced_order_refs(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the distinct ``order_ref`` values of lines that have a payment."""
    return (
        join_lines_to_payments(lines, payments.select("order_line_id").distinct())
        .select("order_ref")
        .distinct()
    )


def join_orders_to_payments(
    orders: DataFrame, lines: DataFrame, payments: DataFrame
) -> DataFrame:
    """Join each payment to its order line and that line's parent order."""
    return join_lines_to_payments(lines, payments).join(orders, "order_ref")
