"""File ingestion and export entry points for a dataset. Output goes to a scratch warehouse by default."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans.exchange.exports import export_csv
from orderloom.plans.exchange.intake import build_delivery_from_files, stage_file_lines
from orderloom.plans.migration.load import compute_control_totals, migrate
from orderloom.plans.reports.details import (
    DETAIL_VIEW,
    format_details,
    publish_detail_views,
)
from orderloom.plans.reports.invoices import invoice_report
from orderloom.plans.reports.suppliers import supplier_report
from orderloom.schema import FILE_LINES, INVOICE_REPORT, STORED_TABLES, SUPPLIER_REPORT
from orderloom.sources.dataset import Dataset
from orderloom.sources.scratch import materialize
from orderloom.sources.warehouse import Warehouse


def ingest_order_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse delivered CSV files into the feed schema and quarantine malformed lines."""
    return stage_file_lines(
        Warehouse(spark, output_dir), Dataset(spark, data_dir).read(FILE_LINES)
    )


def load_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load delivered CSV files into a copy of the four stored tables and return the control totals."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.copy_of(dataset)
    load_id = migrate(
        warehouse,
        build_delivery_from_files(warehouse, dataset.read(FILE_LINES)),
        FILE_LINES.name,
    )
    return compute_control_totals(warehouse, load_id)


def export_tables_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the four stored tables as CSV and return the exported records."""
    dataset = Dataset(spark, data_dir)
    tables = {table.name: dataset.read(table) for table in STORED_TABLES}
    return export_csv(Warehouse(spark, output_dir), tables).withColumnRenamed(
        "name", "table_name"
    )


def export_reports_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the detail view and both report tables as CSV, preserving padding, and return the records."""
    stored = Dataset(spark, data_dir).stored()
    details = materialize(publish_detail_views(stored), "details")
    reports = {
        DETAIL_VIEW: format_details(details),
        INVOICE_REPORT.name: invoice_report(details),
        SUPPLIER_REPORT.name: supplier_report(details, stored.suppliers),
    }
    return export_csv(Warehouse(spark, output_dir), reports).selectExpr(
        "name AS report_name", "field_values"
    )
