"""Checks for the declared constraints. Each returns the violating rows, or an empty result for valid data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.refs import is_header, is_line, parent_ref
from orderloom.operators.keys import union_all, anti_join
from orderloom.plans.migration import rules
from orderloom.plans.migration.feed import (
    parse_headers,
    parse_lines,
    parse_suppliers,
    normalize_feed,
)
from orderloom.schema import (
    EMAIL_PATTERN,
    FOREIGN_KEYS,
    LINES,
    ORDERS,
    REF_LEN,
    STAGING,
    STORED_TABLES,
    SUPPLIERS,
    StoredTables,
    Table,
)


def find_feed_violations(
    staging: DataFrame, rule_names: Sequence[str], ref_len: int = REF_LEN
) -> DataFrame:
    """Find violations of the named load rules across all feed rows, including duplicates."""
    feed = normalize_feed(staging)
    rule_sets = (
        (parse_suppliers(feed), rules.supplier_rules()),
        (parse_headers(feed, ref_len), rules.header_rules(ref_len)),
        (parse_lines(feed, ref_len), rules.line_rules(ref_len)),
    )
    checks = (
        (df, [rule for rule in entity_rules if rule.name in rule_names])
        for df, entity_rules in rule_sets
    )
    return union_all(
        rules.find_violations(df, selected_rules)
        for df, selected_rules in checks
        if selected_rules
    )


def find_missing_values(staging: DataFrame, ref_len: int = REF_LEN) -> DataFrame:
    """Find required values that are null or empty, with the target table that requires them."""
    return find_feed_violations(staging, [rules.MISSING], ref_len).select(
        "src_seq", "column_name", "target_table"
    )


def find_type_violations(staging: DataFrame, ref_len: int = REF_LEN) -> DataFrame:
    """Find values that exceed their column width or cannot be parsed as a date or amount."""
    rule_names = [rules.TOO_WIDE, rules.BAD_DATE, rules.BAD_AMOUNT]
    return find_feed_violations(staging, rule_names, ref_len).select(
        "src_seq", "column_name", "rule", "value"
    )


def find_invalid_statuses(
    staging: DataFrame, stored: StoredTables, ref_len: int = REF_LEN
) -> DataFrame:
    """Find statuses outside the allowed values in the feed and the stored tables."""
    feed_violations = find_feed_violations(staging, [rules.BAD_STATUS], ref_len).select(
        *_row_identifier_columns(STAGING), "column_name", "value"
    )
    table_violations = [
        stored.rows_of(table)
        .filter(~F.col(field.name).isin(*field.allowed))
        .select(
            *_row_identifier_columns(table),
            F.lit(field.name).alias("column_name"),
            F.col(field.name).alias("value"),
        )
        for table in STORED_TABLES
        for field in table.fields
        if field.allowed
    ]
    return union_all([feed_violations, *table_violations])


def find_invalid_emails(staging: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Find emails that lack an ``@`` with a dot after it. Missing emails are reported by :func:`find_missing_values`."""
    email = F.col("supp_email")
    return union_all(
        df.filter((email != "") & ~email.like(EMAIL_PATTERN)).select(
            *_row_identifier_columns(table), email.alias("value")
        )
        for table, df in ((STAGING, staging), (SUPPLIERS, suppliers))
    )


def find_duplicate_keys(
    staging: DataFrame, stored: StoredTables, ref_len: int = REF_LEN
) -> DataFrame:
    """Find lookup keys that are duplicated within a table. Feed amounts are compared numerically."""
    feed = normalize_feed(staging)
    return union_all(
        [
            _find_table_duplicates(
                stored.suppliers, SUPPLIERS, "supplier_key", SUPPLIERS.key
            ),
            _find_table_duplicates(stored.lines, LINES, "line_key", LINES.key),
            _find_table_duplicates(
                parse_headers(feed, ref_len), STAGING, "order_key", ORDERS.key
            ),
            _find_table_duplicates(
                parse_lines(feed, ref_len), STAGING, "line_key", LINES.key
            ),
        ]
    )


def _find_table_duplicates(
    df: DataFrame, table: Table, rule: str, key: Sequence[str]
) -> DataFrame:
    has_complete_key = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in key))
    return (
        df.groupBy(*key)
        .agg(
            F.min(table.id_column).alias("first_id"),
            F.max(table.id_column).alias("last_id"),
            F.count_if(has_complete_key).alias("row_count"),
        )
        .filter(F.col("row_count") > 1)
        .select(
            F.lit(table.name).alias("table_name"),
            F.lit(rule).alias("rule"),
            "first_id",
            "last_id",
            "row_count",
        )
    )


def find_orphan_rows(
    staging: DataFrame, stored: StoredTables, ref_len: int = REF_LEN
) -> DataFrame:
    """Find rows whose direct parent is missing. Any feed header counts as a parent, even if it is invalid."""
    known_order_refs = stored.orders.select("order_ref").unionByName(
        staging.filter(is_header(ref_len)).select("order_ref")
    )
    feed_lines = staging.filter(is_line(ref_len)).select(
        *_row_identifier_columns(STAGING), parent_ref(ref_len).alias("missing_key")
    )
    violations = [
        anti_join(feed_lines, known_order_refs.toDF("missing_key"), ["missing_key"])
    ]
    for child, column, parent in FOREIGN_KEYS:
        parent_keys = stored.rows_of(parent).select(
            F.col(parent.id_column).alias(column)
        )
        orphans = stored.rows_of(child).join(parent_keys, column, "left_anti")
        violations.append(
            orphans.select(
                *_row_identifier_columns(child),
                F.col(column).cast("string").alias("missing_key"),
            )
        )
    return union_all(violations).select("table_name", "row_key", "missing_key")


def _row_identifier_columns(table: Table) -> list[Column]:
    return [
        F.lit(table.name).alias("table_name"),
        F.col(table.id_column).cast("string").alias("row_key"),
    ]
