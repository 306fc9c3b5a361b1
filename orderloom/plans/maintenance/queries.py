"""Maintenance jobs, each run against a scratch copy of a dataset's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans.maintenance.statuses import (
    merge_order_statuses,
    merge_payment_statuses,
    get_status_timestamps,
)
from orderloom.plans.maintenance.suppliers import (
    SUPPLIER_DETAIL_HISTORY,
    build_detail_history,
    merge_duplicates,
    summarize_supplier_merge,
    upsert_details,
)
from orderloom.schema import ORDERS, PAYMENTS, SUPPLIERS
from orderloom.sources.dataset import Dataset
from orderloom.sources.warehouse import Warehouse, replace


def upsert_supplier_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's latest supplier details and return the supplier table with each row's outcome."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.copy_of(dataset, [SUPPLIERS])
    outcomes = upsert_details(warehouse, dataset.staging)
    return (
        warehouse.read(SUPPLIERS)
        .join(outcomes, "supplier_id", "left")
        .fillna({"outcome": "unchanged"})
    )


def merge_duplicate_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate suppliers ignoring case, spacing and punctuation, reassign their orders, and return the survivors."""
    warehouse = Warehouse.copy_of(Dataset(spark, data_dir), [SUPPLIERS, ORDERS])
    id_map = merge_duplicates(warehouse)
    return summarize_supplier_merge(
        warehouse.read(SUPPLIERS), warehouse.read(ORDERS), id_map
    )


def supplier_detail_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of each supplier's address, contact number and email."""
    warehouse = Warehouse(spark, output_dir).recover()
    warehouse.commit(
        replace(
            SUPPLIER_DETAIL_HISTORY,
            build_detail_history(Dataset(spark, data_dir).staging),
        )
    )
    return warehouse.read(SUPPLIER_DETAIL_HISTORY)


def merge_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both deliveries' header statuses into the stored orders and return each order's old and new status."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.copy_of(dataset, [ORDERS])
    for staging in (dataset.staging, dataset.next_staging):
        merge_order_statuses(warehouse, staging)
    return (
        dataset.orders.selectExpr("order_ref", "order_status AS old_status")
        .join(warehouse.read(ORDERS).select("order_ref", "order_status"), "order_ref")
        .join(get_status_timestamps(warehouse), "order_ref", "left")
    )


def merge_payment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge re-sent invoice statuses and hold reasons into the stored payments and return the changes."""
    dataset = Dataset(spark, data_dir)
    updates = merge_payment_statuses(
        Warehouse.copy_of(dataset, [PAYMENTS]), dataset.lines, dataset.staging
    )
    return updates.select(
        "payment_id", "old_status", "invoice_status", "invoice_hold_reason"
    )
