"""Cleansing, validation and profiling queries over a dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans.quality import checks, cleansing, profile
from orderloom.schema import LINES, ORDERS, PAYMENTS, SUPPLIERS
from orderloom.sources.dataset import Dataset


def split_contact_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each feed row's contact numbers and split them into mobile and phone."""
    return cleansing.clean_contact_numbers(Dataset(spark, data_dir).staging)


def repair_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feed row's amounts, correcting letters mistyped for digits."""
    return cleansing.amounts(Dataset(spark, data_dir).staging)


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feed row's order and invoice dates using the supported day-first formats."""
    return cleansing.dates(Dataset(spark, data_dir).staging)


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing required values in the feed."""
    return checks.find_missing_values(Dataset(spark, data_dir).staging)


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed values that exceed their column width or cannot be parsed as a date or an amount."""
    return checks.find_type_violations(Dataset(spark, data_dir).staging)


def check_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statuses outside the allowed values in the feed and the stored tables."""
    dataset = Dataset(spark, data_dir)
    return checks.find_invalid_statuses(
        dataset.staging, dataset.stored((ORDERS, LINES, PAYMENTS))
    )


def check_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed supplier emails in the feed and the supplier table."""
    dataset = Dataset(spark, data_dir)
    return checks.find_invalid_emails(dataset.staging, dataset.suppliers)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate supplier, order and line keys."""
    dataset = Dataset(spark, data_dir)
    return checks.find_duplicate_keys(
        dataset.staging, dataset.stored((SUPPLIERS, LINES))
    )


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed lines with no parent order and referential integrity violations in the stored tables."""
    dataset = Dataset(spark, data_dir)
    return checks.find_orphan_rows(dataset.staging, dataset.stored())


def profile_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed column by row kind: missing values, cardinality, max length and most frequent value."""
    return profile.profile_columns(Dataset(spark, data_dir).staging)


def frequent_line_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return articles that appear on at least 0.5% of the feed's lines, with estimated counts."""
    return profile.find_frequent_articles(Dataset(spark, data_dir).staging)
