"""Validation rules for feed rows, derived from the constraints of their target tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.schema import (
    LINES,
    MONEY,
    ORDERS,
    PAYMENTS,
    REF_LEN,
    STAGING,
    SUPPLIERS,
    Field,
    Table,
)

MISSING, TOO_WIDE = "missing", "too_wide"
BAD_DATE = "bad_date"
BAD_AMOUNT = "bad_amount"
BAD_STATUS = "bad_status"
BAD_FORMAT = "bad_format"

UNKNOWN_SUPPLIER = "supplier_name: unknown_supplier"
AMBIGUOUS_SUPPLIER = "supplier_name: ambiguous_supplier"
UNKNOWN_ORDER = "order_ref: unknown_order"

_PARSE_ERROR_BY_TYPE = {"date": BAD_DATE, MONEY: BAD_AMOUNT}
_SOURCE_COLUMN = {
    **{name: name for name in STAGING.columns},
    "supp_mobile_number": "supp_contact_number",
    "supp_phone_number": "supp_contact_number",
}


class ValidationRule(NamedTuple):
    """A constraint of ``table`` on one feed ``column``.

    ``text`` names the raw value column in a parsed row. ``broken`` is a SQL predicate that is true on violation.
    """

    table: Table
    column: str
    text: str
    name: str
    broken: str

    @property
    def reason(self) -> str:
        return f"{self.column}: {self.name}"


def supplier_rules() -> list[ValidationRule]:
    return _build_table_rules(SUPPLIERS, REF_LEN)


def header_rules(ref_len: int = REF_LEN) -> list[ValidationRule]:
    return _build_table_rules(ORDERS, ref_len)


def line_rules(ref_len: int = REF_LEN) -> list[ValidationRule]:
    """Return line rules plus payment rules for invoiced lines, since a line and its payment pass or fail together."""
    return _build_table_rules(LINES, ref_len) + [
        rule._replace(broken=f"invoice_reference IS NOT NULL AND ({rule.broken})")
        for rule in _build_table_rules(PAYMENTS, ref_len)
    ]


def _build_table_rules(table: Table, ref_len: int) -> list[ValidationRule]:
    """Build one rule per feed column and error type, skipping ids and foreign keys not sourced from the feed."""
    rules: dict[str, ValidationRule] = {}
    for field in table.fields:
        if field.name in _SOURCE_COLUMN:
            for name, predicate in _iter_field_checks(field, ref_len):
                rule = ValidationRule(
                    table,
                    _SOURCE_COLUMN[field.name],
                    _get_raw_column_name(field),
                    name,
                    predicate,
                )
                if existing_rule := rules.get(rule.reason):
                    rule = rule._replace(
                        broken=f"{existing_rule.broken} OR {predicate}"
                    )
                rules[rule.reason] = rule
    return list(rules.values())


def _get_raw_column_name(field: Field) -> str:
    """Return the name of the column that holds a field's raw text in a parsed row."""
    return (
        f"{field.name}_text"
        if field.type in _PARSE_ERROR_BY_TYPE
        else _SOURCE_COLUMN[field.name]
    )


def _iter_field_checks(field: Field, ref_len: int) -> Iterator[tuple[str, str]]:
    if field.required:
        yield MISSING, f"{_get_raw_column_name(field)} IS NULL"
    if field.type in _PARSE_ERROR_BY_TYPE:
        yield _PARSE_ERROR_BY_TYPE[
            field.type
        ], f"{_get_raw_column_name(field)} IS NOT NULL AND {field.name} IS NULL"
    if (width := field.max_width(ref_len)) is not None:
        yield TOO_WIDE, f"length({field.name}) > {width}"
    if field.allowed:
        yield BAD_STATUS, f"{field.name} NOT IN ({', '.join(map(repr, field.allowed))})"
    if field.pattern:
        yield BAD_FORMAT, f"{field.name} NOT LIKE '{field.pattern}'"


def with_rejection_reason(
    df: DataFrame, rules: Iterable[ValidationRule], *extra_reasons: Column
) -> DataFrame:
    """Add a ``reason`` column listing violated rules and any ``extra_reasons``, or an empty string if valid."""
    rule_reasons = [
        F.expr(f"IF({rule.broken}, '{rule.reason}', NULL)") for rule in rules
    ]
    # The explode blocks predicate pushdown. Without it, a filter on the reason would be pushed
    # below the parsing step and would reparse each value for every rule that references it.
    return df.withColumn(
        "reason", F.explode(F.array(F.concat_ws("; ", *rule_reasons, *extra_reasons)))
    )


def is_valid() -> Column:
    return F.col("reason") == ""


def find_violations(df: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    """Return one row per feed row and violated rule, with the raw value."""
    map_entries = ", ".join(
        f"'{rule.reason}', named_struct('column_name', '{rule.column}', 'rule', '{rule.name}',"
        f" 'target_table', '{rule.table.name}', 'value', {rule.text})"
        for rule in rules
    )
    invalid = with_rejection_reason(df, rules).filter(~is_valid())
    return invalid.selectExpr(
        "src_seq",
        f"inline(transform(split(reason, '; '), fault -> map({map_entries})[fault]))",
    )
