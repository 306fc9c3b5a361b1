"""Accounts-payable reports over a dataset's stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans.payables import audit, follow_up, matching
from orderloom.sources.dataset import Dataset
from orderloom.sources.warehouse import Warehouse, replace


def reconcile_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's total with its received, invoiced and paid amounts."""
    dataset = Dataset(spark, data_dir)
    return matching.reconcile_order_amounts(
        dataset.orders, dataset.lines, dataset.payments
    )


def overbilled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines invoiced for more than their amount, or invoiced despite being cancelled."""
    dataset = Dataset(spark, data_dir)
    return matching.find_overbilled_lines(dataset.lines, dataset.payments)


def uninvoiced_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that have no invoice and are therefore missing from the standard reports."""
    dataset = Dataset(spark, data_dir)
    return matching.find_uninvoiced_orders(
        dataset.orders, dataset.lines, dataset.payments
    )


def received_not_invoiced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's period-end accrual for goods received but not invoiced by the cut-off."""
    dataset = Dataset(spark, data_dir)
    return matching.compute_accruals(dataset.orders, dataset.lines, dataset.payments)


def open_commitment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily line count, order count and amount awaiting a first invoice."""
    dataset = Dataset(spark, data_dir)
    return matching.compute_daily_commitments(
        dataset.orders, dataset.lines, dataset.payments
    )


def pending_invoice_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's pending amounts by ageing bucket at period end."""
    dataset = Dataset(spark, data_dir)
    return follow_up.compute_ageing(dataset.orders, dataset.lines, dataset.payments)


def hold_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending payment counts and amounts by month and hold reason."""
    return follow_up.summarize_hold_reasons(Dataset(spark, data_dir).payments)


def supplier_statement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every supplier's statement of payments, with running balances."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir).recover()
    warehouse.commit(
        replace(
            follow_up.STATEMENTS,
            follow_up.build_supplier_statements(
                dataset.orders, dataset.lines, dataset.payments
            ),
        )
    )
    return warehouse.read(follow_up.STATEMENTS)


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancellation, pending payment and invoicing lag metrics for each supplier."""
    return follow_up.build_supplier_scorecard(Dataset(spark, data_dir).stored())


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments that repeat the same supplier, article and amount within 30 days."""
    dataset = Dataset(spark, data_dir)
    return audit.find_possible_duplicate_payments(
        dataset.orders, dataset.lines, dataset.payments
    )


def split_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of orders to one supplier that are each below 50,000 but reach it in total within a week."""
    return audit.find_possible_split_orders(Dataset(spark, data_dir).orders)


def line_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line amounts far enough from their article's median to suggest data entry errors."""
    return audit.find_amount_outliers(Dataset(spark, data_dir).lines)


def audit_sample_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic audit sample of payments, weighted by amount."""
    return audit.draw_monetary_unit_sample(Dataset(spark, data_dir).payments)
