"""Intermediate report steps as read-only queries, for tracing a reported value back to its source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions import display, refs
from orderloom.functions.dates import REPORT_PERIOD, Period
from orderloom.functions.text import title_case
from orderloom.plans.reports.details import build_order_details, build_payment_details
from orderloom.plans.reports.invoices import action, aggregate_invoice_metrics
from orderloom.plans.reports.ranking import invoiced_orders, aggregate_order_invoices
from orderloom.plans.reports.suppliers import aggregate_by_supplier_name, with_contacts
from orderloom.sources.dataset import Dataset

_INVOICE_KEY = ("order_reference", "invoice_reference")


def orders_between(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Return orders dated within the period, inclusive of both bounds."""
    return Dataset(spark, data_dir).orders.filter(F.col("order_date").between(*period))


def order_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's number as shown in the reports, or null if the reports exclude the order."""
    order_reference = refs.order_number(F.col("order_ref"))
    return Dataset(spark, data_dir).orders.select(
        "order_ref", order_reference.alias("order_reference")
    )


def format_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's total in the narrow and wide money formats."""
    amount = F.col("order_total_amount")
    return Dataset(spark, data_dir).orders.select(
        "order_ref",
        display.money_text(amount).alias("narrow_text"),
        display.money_text(amount, display.WIDE_MONEY).alias("wide_text"),
    )


def format_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each order's month for the invoice report."""
    formatted_month = display.month_text(F.col("order_date"))
    return Dataset(spark, data_dir).orders.select(
        "order_ref", formatted_month.alias("order_period")
    )


def format_long_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each order's date for the ranked-order report."""
    formatted_date = display.long_date_text(F.col("order_date"))
    return Dataset(spark, data_dir).orders.select(
        "order_ref", formatted_date.alias("order_period")
    )


def supplier_casing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's name in title case for the detail view and in uppercase for the ranking."""
    title_name = title_case(F.col("supplier_name"))
    suppliers = Dataset(spark, data_dir).suppliers
    return suppliers.select("supplier_id", title_name.alias("title_name")).withColumn(
        "upper_name", F.upper("title_name")
    )


def format_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each supplier's mobile and phone numbers for the supplier report."""
    return Dataset(spark, data_dir).suppliers.select(
        "supplier_id",
        display.mobile_text(F.col("supp_mobile_number")).alias("supplier_contact1"),
        display.phone_text(F.col("supp_phone_number")).alias("supplier_contact2"),
    )


def join_order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments joined to their orders and suppliers, before deduplication."""
    return build_payment_details(Dataset(spark, data_dir).stored()).drop("order_ref")


def distinct_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated detail rows, with the order total still numeric."""
    return _load_order_details(spark, data_dir).drop("order_ref")


def invoice_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, paid and pending detail rows per order and invoice."""
    return _load_invoice_metrics(spark, data_dir).select(
        *_INVOICE_KEY, "row_count", "paid_count", "pending_count"
    )


def invoice_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the follow-up action per order and invoice."""
    return _load_invoice_metrics(spark, data_dir).select(
        *_INVOICE_KEY, action().alias("action")
    )


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric total per order and invoice, including pending amounts."""
    return _load_invoice_metrics(spark, data_dir).select(*_INVOICE_KEY, "invoice_total")


def collapse_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order included in the ranking."""
    return invoiced_orders(_load_order_details(spark, data_dir)).drop("order_ref")


def invoice_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoiced order's distinct invoice refs as a sorted, pipe-delimited string."""
    return aggregate_order_invoices(_load_order_details(spark, data_dir)).select(
        "order_reference", "invoice_references"
    )


def join_supplier_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each supplier name in the detail view to its contacts, as the supplier report does."""
    supplier_names = (
        _load_order_details(spark, data_dir).select("supplier_name").distinct()
    )
    return with_contacts(supplier_names, Dataset(spark, data_dir).suppliers)


def supplier_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invoiced orders in the report period per supplier name."""
    return aggregate_by_supplier_name(_load_order_details(spark, data_dir)).select(
        "supplier_name", "total_orders"
    )


def supplier_order_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the distinct totals of the invoiced orders in the report period per supplier name."""
    return aggregate_by_supplier_name(_load_order_details(spark, data_dir)).select(
        "supplier_name", "total_value"
    )


def _load_order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_order_details(Dataset(spark, data_dir).stored())


def _load_invoice_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_invoice_metrics(
        _load_order_details(spark, data_dir).filter(
            F.col("invoice_reference").isNotNull()
        )
    )
