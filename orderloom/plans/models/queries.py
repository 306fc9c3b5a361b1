"""Queries that train and apply models on a dataset. Predictive models train on rows up to a cut-off date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans.models.categories import predict_line_categories
from orderloom.plans.models.forecast import forecast_spend
from orderloom.plans.models.payments import (
    predict_invoice_lags,
    predict_pending_probability,
)
from orderloom.plans.models.repairs import build_repair_suggestions
from orderloom.plans.models.segments import cluster_suppliers
from orderloom.plans.models.supplier_matching import supplier_matches
from orderloom.sources.dataset import Dataset


def predict_pending_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each recent payment will be pending, so follow-up can start early."""
    data = Dataset(spark, data_dir)
    return predict_pending_probability(data.orders, data.lines, data.payments)


def predict_invoice_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the days to first invoice for each recent order, for cash flow planning."""
    data = Dataset(spark, data_dir)
    return predict_invoice_lags(data.orders, data.lines, data.payments)


def classify_line_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the spend category of each recent order line from its description."""
    data = Dataset(spark, data_dir)
    return predict_line_categories(data.orders, data.lines)


def segment_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster suppliers into five segments by order recency, frequency and monetary value (RFM)."""
    return cluster_suppliers(Dataset(spark, data_dir).orders)


def forecast_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast order spend per category for the next three months, with a prediction interval."""
    return forecast_spend(Dataset(spark, data_dir).orders)


def match_new_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each new supplier in the feed to the existing supplier it most likely duplicates."""
    data = Dataset(spark, data_dir)
    return supplier_matches(data.staging, data.suppliers)


def suggest_reject_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a correction, with a rationale, for each amount, date and status that the load cannot parse."""
    return build_repair_suggestions(Dataset(spark, data_dir).staging)
