"""The detail view: payments joined to their orders and suppliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.display import money_text
from orderloom.functions.refs import order_number
from orderloom.functions.text import title_case
from orderloom.schema import REF_LEN, StoredTables

DETAIL_VIEW = "purchase_order_details"
NUMERIC_DETAIL_VIEW = "purchase_order_details_numeric"

ORDER_COLUMNS = (
    "order_ref",
    "order_reference",
    "order_period",
    "supplier_name",
    "order_total_amount",
    "order_status",
)
PAYMENT_COLUMNS = ("invoice_reference", "invoice_amount", "invoice_status")


def build_payment_details(tables: StoredTables, ref_len: int = REF_LEN) -> DataFrame:
    """Return one row per payment that joins to a line, an order with a well-formed ref, and a supplier.

    Lines join to orders on the stored ``order_ref``, so a filter on that column is pushed down to both scans.
    """
    supplier_names = tables.suppliers.select(
        "supplier_id", title_case(F.col("supplier_name")).alias("supplier_name")
    )
    # Without the explode, Spark would propagate the ref format filter across the join and evaluate it on every line.
    order_reference = F.explode(F.array(order_number(F.col("order_ref"), ref_len)))
    orders = tables.orders.withColumn("order_reference", order_reference).filter(
        "order_reference IS NOT NULL"
    )
    orders = orders.withColumnRenamed("order_date", "order_period")
    lines = tables.lines.selectExpr("order_line_id", "order_parent_ref AS order_ref")
    # Join on order_ref last so that the report aggregations reuse its partitioning.
    return (
        tables.payments.join(lines, "order_line_id")
        .join(orders.join(supplier_names, "supplier_id"), "order_ref")
        .select(*ORDER_COLUMNS, *PAYMENT_COLUMNS)
    )


def build_order_details(
    tables: StoredTables, ref_len: int = REF_LEN, corrected: bool = False
) -> DataFrame:
    """Build the detail view rows, with a numeric order total and the stored ``order_ref``.

    The standard view deduplicates payments on order, invoice, amount and status,
    which can understate an invoice. With ``corrected``, payments are not deduplicated.
    """
    details = build_payment_details(tables, ref_len)
    return details if corrected else details.distinct()


def format_details(details: DataFrame) -> DataFrame:
    """Sort detail rows by order and format the order total for display.

    The sort key includes the payment columns so that a very large order is not sorted by a single task.
    """
    sorted_details = details.drop("order_ref").orderBy(
        "order_reference", *PAYMENT_COLUMNS
    )
    return sorted_details.withColumn(
        "order_total_amount", money_text(F.col("order_total_amount"))
    )


def publish_detail_views(
    tables: StoredTables, ref_len: int = REF_LEN, corrected: bool = False
) -> DataFrame:
    """Register the numeric and formatted details as temp views for SQL users, and return the numeric view.

    The money format overflows at ten million, so reports are computed from the numeric view.
    """
    spark = tables.orders.sparkSession
    build_order_details(tables, ref_len, corrected).createOrReplaceTempView(
        NUMERIC_DETAIL_VIEW
    )
    details = spark.table(NUMERIC_DETAIL_VIEW)
    format_details(details).createOrReplaceTempView(DETAIL_VIEW)
    return details
