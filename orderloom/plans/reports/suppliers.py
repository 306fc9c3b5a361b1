"""Order counts and totals per supplier for a period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.amounts import null_to_zero, total
from orderloom.functions.dates import REPORT_PERIOD, Period
from orderloom.functions.display import WIDE_MONEY, mobile_text, money_text, phone_text
from orderloom.functions.text import title_case
from orderloom.operators.keys import skew_join
from orderloom.plans.joins import get_invoiced_order_refs
from orderloom.schema import SUPPLIER_REPORT, StoredTables


def aggregate_by_supplier_name(
    details: DataFrame, period: Period = REPORT_PERIOD, corrected: bool = False
) -> DataFrame:
    """Compute ``total_orders`` and ``total_value`` of the period's invoiced orders per supplier display name.

    By default, ``total_value`` sums distinct order totals only. With ``corrected``, it includes every order.
    """
    period_details = details.filter(F.col("order_period").between(*period))
    orders = period_details.select(
        "order_ref", "supplier_name", "order_total_amount"
    ).distinct()
    orders_by_total = orders.groupBy("supplier_name", "order_total_amount").agg(
        F.count("*").alias("orders"), total("order_total_amount").alias("all_orders")
    )
    return orders_by_total.groupBy("supplier_name").agg(
        F.sum("orders").alias("total_orders"),
        total("all_orders" if corrected else "order_total_amount").alias("total_value"),
    )


def with_contacts(df: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Join supplier display names to their contacts case-insensitively, returning one row per distinct contact.

    Title-casing can change a name's uppercase form (e.g. the dotted I), so stored names are title-cased too.
    """
    join_key = F.upper(title_case(F.col("supplier_name"))).alias("name_key")
    contacts = suppliers.select(
        join_key, "supp_contact_name", "supp_mobile_number", "supp_phone_number"
    )
    keyed_df = df.withColumn("name_key", F.upper("supplier_name"))
    return skew_join(contacts.distinct(), keyed_df, "name_key").drop("name_key")


def supplier_report(
    details: DataFrame,
    suppliers: DataFrame,
    period: Period = REPORT_PERIOD,
    corrected: bool = False,
) -> DataFrame:
    """Build the supplier report: one row per contact, with the order count and total for its supplier name."""
    report_columns = {
        "supplier_contact_name": F.col("supp_contact_name"),
        "supplier_contact1": mobile_text(F.col("supp_mobile_number")),
        "supplier_contact2": phone_text(F.col("supp_phone_number")),
        "order_total_amount": money_text(F.col("total_value"), WIDE_MONEY),
    }
    report_rows = with_contacts(
        aggregate_by_supplier_name(details, period, corrected), suppliers
    )
    return sort_by_order_count(
        SUPPLIER_REPORT.conform(report_rows.withColumns(report_columns))
    )


def sort_by_order_count(report: DataFrame) -> DataFrame:
    """Sort by descending order count, with tie-breakers to avoid skew from the many single-order suppliers."""
    return report.orderBy(
        F.col("total_orders").desc(),
        "supplier_name",
        "supplier_contact_name",
        "supplier_contact1",
    )


def compute_corrected_supplier_totals(
    tables: StoredTables, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Compute the period's total and invoiced order metrics for every supplier record, counting each order once."""
    invoiced_refs = get_invoiced_order_refs(tables.lines, tables.payments).withColumn(
        "invoiced", F.lit(True)
    )
    metrics = {
        "total_orders": F.count("*"),
        "total_value": total("order_total_amount"),
        "invoiced_orders": F.count("invoiced"),
        "invoiced_value": total("order_total_amount", F.col("invoiced")),
    }
    supplier_totals = (
        tables.orders.filter(F.col("order_date").between(*period))
        .join(invoiced_refs, "order_ref", "left")
        .groupBy("supplier_id")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    return tables.suppliers.join(supplier_totals, "supplier_id", "left").select(
        "supplier_id",
        "supplier_name",
        "supp_contact_name",
        *(null_to_zero(name).alias(name) for name in metrics),
    )
