"""Run the streaming jobs by replaying a dataset's tables in chunks.

A job stops after each chunk and resumes from its checkpoint for the next, as it would on a schedule.
Each function returns the job's final output table.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.plans.migration.feed import SUPPLIER_COLUMNS
from orderloom.schema import INVOICE_REPORT, LINES, ORDERS, PAYMENTS, STAGING, SUPPLIERS
from orderloom.sources.dataset import Dataset
from orderloom.sources.streams import replay
from orderloom.sources.warehouse import LOAD_COLUMN, Warehouse
from orderloom.streaming import loading, monitors, reports


def stream_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the four tables and return each new line joined to its payments, order and supplier."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.copy_of(dataset)
    for stream in replay(dataset.staging, STAGING):
        loading.start_streaming_migration(stream, warehouse).awaitTermination()

    is_streamed = F.col(LOAD_COLUMN).startswith(loading.MIGRATION_JOB)
    lines, payments = (
        warehouse.read_with_load(table).filter(is_streamed)
        for table in (LINES, PAYMENTS)
    )
    orders = warehouse.read(ORDERS).join(warehouse.read(SUPPLIERS), "supplier_id")
    return (
        lines.join(payments, "order_line_id", "left")
        .join(
            orders.selectExpr(
                "order_ref AS order_parent_ref", "order_date", "supplier_name"
            ),
            "order_parent_ref",
        )
        .select(
            *LINES.key,
            "order_status",
            "order_date",
            "supplier_name",
            "invoice_reference",
            "invoice_amount",
        )
    )


def stream_new_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed order lines, keeping the first occurrence and excluding lines already stored."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark)
    for stream in _replay_without_suppliers(dataset):
        loading.start_line_deduplication(
            stream, warehouse, dataset.lines
        ).awaitTermination()
    return warehouse.read_or_empty(loading.NEW_LINES)


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly volume and data quality metrics for the feed."""
    warehouse = Warehouse(spark)
    for stream in _replay_without_suppliers(Dataset(spark, data_dir)):
        monitors.start_quality_monitor(stream, warehouse).awaitTermination()
    return monitors.HOURLY_QUALITY.read(warehouse)


def stream_header_line_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each line to its order's headers sent within 24 hours of it, keeping unmatched lines."""
    warehouse = Warehouse(spark)
    for stream in _replay_without_suppliers(Dataset(spark, data_dir)):
        monitors.start_line_header_matching(stream, warehouse).awaitTermination()
    return monitors.LINE_MATCHES.read(warehouse).drop("sent_at")


def stream_invoice_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag invoices for follow-up or verification based on the latest statuses in the feed."""
    warehouse = Warehouse(spark)
    for stream in _replay_without_suppliers(Dataset(spark, data_dir)):
        monitors.start_invoice_monitor(stream, warehouse).awaitTermination()
    return monitors.INVOICE_ACTIONS.read(warehouse)


def stream_invoice_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the invoice report incrementally from the payment stream."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark)
    for stream in replay(dataset.payments, PAYMENTS):
        reports.start_invoice_report_stream(
            stream, warehouse, dataset.stored((SUPPLIERS, ORDERS, LINES))
        ).awaitTermination()
    return INVOICE_REPORT.conform(reports.LIVE_INVOICE_REPORT.read(warehouse))


def stream_supplier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate each supplier's invoiced orders in the report period from the payment stream."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark)
    for stream in replay(dataset.payments, PAYMENTS):
        reports.start_supplier_report_stream(
            stream, warehouse, dataset.stored((ORDERS, LINES))
        ).awaitTermination()
    return reports.LIVE_SUPPLIER_REPORT.read(warehouse).drop("highest_total")


def _replay_without_suppliers(dataset: Dataset) -> Iterator[DataFrame]:
    """Replay the feed without copying the supplier columns (most of its size), for jobs that never read them."""
    return replay(dataset.staging.drop(*SUPPLIER_COLUMNS), STAGING)
