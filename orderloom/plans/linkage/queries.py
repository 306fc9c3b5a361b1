"""Record linkage over a dataset's stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans.linkage import groups
from orderloom.sources.dataset import Dataset


def supplier_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group supplier records into firms by shared name, email or phone number, with each firm's total spend."""
    dataset = Dataset(spark, data_dir)
    return groups.group_suppliers_by_firm(dataset.suppliers, dataset.orders)


def shared_invoice_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of orders that must be settled together because they share invoices."""
    dataset = Dataset(spark, data_dir)
    return groups.find_settlement_groups(dataset.lines, dataset.payments)


def similar_supplier_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find supplier names that are likely misspellings of each other."""
    return groups.find_similar_supplier_names(Dataset(spark, data_dir).suppliers)
