"""Report queries over a dataset's stored tables. Report tables are written to a scratch warehouse by default."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.dates import REPORT_PERIOD, Period
from orderloom.plans.migration.load import migrate
from orderloom.plans.reports.details import DETAIL_VIEW, publish_detail_views
from orderloom.plans.reports.invoices import (
    invoice_report,
    compute_corrected_invoice_totals,
)
from orderloom.plans.reports.ranking import (
    DEFAULT_POSITION,
    format_ranked_order_lines,
    get_nth_highest_order,
    rank_orders_by_total,
)
from orderloom.plans.reports.refresh import (
    load_and_refresh,
    build_ranked_order_write,
    update_invoice_report,
)
from orderloom.plans.reports.suppliers import (
    sort_by_order_count,
    supplier_report,
    compute_corrected_supplier_totals,
)
from orderloom.schema import (
    INVOICE_REPORT,
    NEXT_STAGING,
    REF_LEN,
    STAGING,
    SUPPLIER_REPORT,
)
from orderloom.sources.dataset import Dataset
from orderloom.sources.scratch import materialize
from orderloom.sources.warehouse import Warehouse, replace


def purchase_order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the detail view of orders, suppliers and payments, and return it sorted by order."""
    publish_detail_views(Dataset(spark, data_dir).stored())
    return spark.table(DETAIL_VIEW)


def order_invoice_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite and return the invoice report: totals and follow-up actions per order and invoice."""
    warehouse = Warehouse(spark, output_dir).recover()
    warehouse.commit(
        replace(
            INVOICE_REPORT,
            invoice_report(publish_detail_views(Dataset(spark, data_dir).stored())),
        )
    )
    return warehouse.read(INVOICE_REPORT)


def order_invoice_report_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoice totals over all payments, and the amount by which the standard report understates them."""
    dataset = Dataset(spark, data_dir)
    return compute_corrected_invoice_totals(
        dataset.orders, dataset.lines, dataset.payments
    )


def rank_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank invoiced orders by total and list each order's invoices."""
    return rank_orders_by_total(publish_detail_views(Dataset(spark, data_dir).stored()))


def second_highest_order(
    spark: SparkSession, data_dir: str, position: int = DEFAULT_POSITION
) -> DataFrame:
    """Return the invoiced order ranked at ``position`` by total (second highest by default), with its invoices."""
    return get_nth_highest_order(
        publish_detail_views(Dataset(spark, data_dir).stored()), position
    )


def second_highest_order_text(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    position: int = DEFAULT_POSITION,
) -> DataFrame:
    """Write the ranked order to a text file as labelled lines, and return the lines."""
    lines = materialize(
        format_ranked_order_lines(
            second_highest_order(spark, data_dir, position), position
        ),
        "ranked-order",
    )
    Warehouse(spark, output_dir).recover().commit(build_ranked_order_write(lines))
    return lines.orderBy("line_no")


def supplier_order_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = REPORT_PERIOD,
) -> DataFrame:
    """Overwrite the supplier report of contacts, order counts and totals, and return it by descending order count."""
    tables = Dataset(spark, data_dir).stored()
    warehouse = Warehouse(spark, output_dir).recover()
    warehouse.commit(
        replace(
            SUPPLIER_REPORT,
            supplier_report(publish_detail_views(tables), tables.suppliers, period),
        )
    )
    return sort_by_order_count(warehouse.read(SUPPLIER_REPORT))


def supplier_order_report_corrected(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Return every supplier record with its corrected order count and amount for the period."""
    return compute_corrected_supplier_totals(Dataset(spark, data_dir).stored(), period)


def load_and_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ref_len: int = REF_LEN,
    position: int = DEFAULT_POSITION,
    period: Period = REPORT_PERIOD,
) -> DataFrame:
    """Load the feed, publish the detail view, refresh all three reports, and return the invoice report.

    A new output directory is seeded from the dataset's stored tables; an existing warehouse uses its own tables.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir).import_tables(dataset)
    load_and_refresh(
        warehouse, dataset.staging, STAGING.name, ref_len, position, period
    )
    return warehouse.read(INVOICE_REPORT)


def refresh_invoice_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the invoice report, load the next delivery, update the report incrementally, and return the changes."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.copy_of(dataset)
    warehouse.commit(
        replace(
            INVOICE_REPORT, invoice_report(publish_detail_views(warehouse.stored()))
        )
    )
    load_id = migrate(warehouse, dataset.next_staging, NEXT_STAGING.name)
    return update_invoice_report(warehouse, load_id)
