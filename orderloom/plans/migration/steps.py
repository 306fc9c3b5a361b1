"""Read-only queries for individual load steps, for debugging where a row is dropped or changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.refs import is_invoiced
from orderloom.operators.keys import first_per_key, anti_join
from orderloom.plans.migration.catch_up import with_line_ids
from orderloom.plans.migration.feed import (
    parse_headers,
    parse_lines,
    parse_suppliers,
    normalize_feed,
    parse_line_keys,
)
from orderloom.plans.migration.plan import LoadPlan
from orderloom.schema import LINES, ORDERS, PAYMENTS, STAGING, SUPPLIERS, Table
from orderloom.sources.dataset import Dataset


def staging_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed conformed to the staging schema, with empty strings converted to null."""
    return STAGING.conform(_read_feed(spark, data_dir))


def header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed order headers before validation."""
    return _select_target_columns(ORDERS, parse_headers(_read_feed(spark, data_dir)))


def line_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed order lines with their parent order ref and repaired amount."""
    return _select_target_columns(LINES, parse_lines(_read_feed(spark, data_dir)))


def invoiced_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment columns of invoiced lines as they would be loaded."""
    return _select_target_columns(
        PAYMENTS, parse_lines(_read_feed(spark, data_dir)).filter(is_invoiced())
    )


def first_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row per supplier and contact, whether or not it is valid."""
    keyed_rows = _read_feed(spark, data_dir).dropna(subset=list(SUPPLIERS.key))
    return first_per_key(
        _select_target_columns(SUPPLIERS, parse_suppliers(keyed_rows)), SUPPLIERS.key
    )


def first_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first header per order, whether or not it is valid."""
    return first_per_key(header_rows(spark, data_dir), ORDERS.key)


def first_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row per line ref, description and parsed amount, whether or not it is valid."""
    return first_per_key(
        _select_target_columns(
            LINES, parse_line_keys(Dataset(spark, data_dir).staging)
        ),
        LINES.key,
    )


def new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed lines whose key is not yet in the line table, including duplicates."""
    data = Dataset(spark, data_dir)
    return _select_target_columns(
        LINES, anti_join(parse_line_keys(data.staging), data.lines, LINES.key)
    )


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate keys the load would assign, in arrival order, to new lines and their payments."""
    data = Dataset(spark, data_dir)
    return (
        LoadPlan(data.staging, data.stored())
        .new_rows(LINES)
        .select("src_seq", "order_line_id", "payment_id")
    )


def lookup_supplier_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each header's lowest matching supplier id and match count, across existing and new suppliers."""
    data = Dataset(spark, data_dir)
    headers = LoadPlan(data.staging, data.stored((SUPPLIERS,))).headers
    return headers.select("src_seq", "order_ref", "supplier_id", "supplier_matches")


def lookup_line_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoiced feed lines that match an existing line, with that line's id."""
    data = Dataset(spark, data_dir)
    invoiced = parse_line_keys(data.staging).filter(is_invoiced())
    return with_line_ids(invoiced, data.lines).select(
        "src_seq", "invoice_reference", "order_line_id"
    )


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_feed(Dataset(spark, data_dir).staging)


def _select_target_columns(table: Table, df: DataFrame) -> DataFrame:
    return df.select("src_seq", *(name for name in table.columns if name in df.columns))
