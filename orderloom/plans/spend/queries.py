"""Spend analysis over a dataset's stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans.spend import breakdowns, estimates
from orderloom.sources.dataset import Dataset


def supplier_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly order counts and spend per supplier, with month-over-month change and year-to-date spend."""
    return breakdowns.aggregate_monthly_supplier_spend(Dataset(spark, data_dir).orders)


def spend_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order spend by year, category and status, with all subtotals."""
    return breakdowns.build_spend_cube(Dataset(spark, data_dir).orders)


def supplier_spend_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank suppliers by spend in the report period and assign ABC classes."""
    return breakdowns.assign_abc_classes(Dataset(spark, data_dir).orders)


def top_orders_per_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's top two invoiced orders by total amount."""
    dataset = Dataset(spark, data_dir)
    return breakdowns.get_top_orders_by_supplier(
        dataset.orders, dataset.lines, dataset.payments
    )


def articles_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return article pairs that are frequently ordered together, as candidates for bundled purchasing."""
    return breakdowns.find_frequent_article_pairs(Dataset(spark, data_dir).lines)


def approx_period_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct supplier, order and invoice counts per month, and distinct suppliers year to date."""
    dataset = Dataset(spark, data_dir)
    return estimates.estimate_monthly_distinct_counts(
        dataset.orders, dataset.lines, dataset.payments
    )


def approx_invoice_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of invoice amounts per year and status."""
    return estimates.estimate_invoice_quantiles(Dataset(spark, data_dir).payments)
