"""Parse the flat feed into suppliers, order headers and order lines.

Each parser uses the target table's column names and types, and keeps the raw text of a parsed
column as ``<column>_text``. Unparseable values become null here and are caught by the validation rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.amounts import booked_invoice_text, parse_amount, repair_slip
from orderloom.functions.contacts import with_contact_numbers
from orderloom.functions.dates import parse_day_first
from orderloom.functions.refs import is_header, is_line, parent_ref
from orderloom.schema import FEED_COLUMNS, REF_LEN

SUPPLIER_COLUMNS = (
    "supplier_name",
    "supp_contact_name",
    "supp_address",
    "supp_contact_number",
    "supp_email",
)


def normalize_feed(staging: DataFrame) -> DataFrame:
    """Replace empty strings in the feed columns with null."""
    select_exprs = [
        f"nullif({name}, '') AS {name}" if name in FEED_COLUMNS else f"`{name}`"
        for name in staging.columns
    ]
    return staging.selectExpr(*select_exprs)


def parse_suppliers(feed: DataFrame) -> DataFrame:
    """Parse supplier contact numbers on all rows, since every row type carries supplier details."""
    return with_contact_numbers(feed)


def parse_headers(feed: DataFrame, ref_len: int = REF_LEN) -> DataFrame:
    """Return header rows with the order date and total parsed. Typos in the total are not corrected."""
    parsed_columns = {
        **_raw_text_columns("order_date", "order_total_amount"),
        "order_date": parse_day_first(F.col("order_date")),
        "order_total_amount": parse_amount(F.col("order_total_amount")),
    }
    return feed.filter(is_header(ref_len)).withColumns(parsed_columns)


def parse_lines(
    feed: DataFrame, ref_len: int = REF_LEN, corrected: bool = False
) -> DataFrame:
    """Return line rows with their parent order ref, cleaned amounts and parsed invoice date.

    With ``corrected``, a mistyped invoice amount is repaired rather than replaced by the line amount.
    """
    line_amount = F.col("order_line_amount")
    invoice_amount = F.col("invoice_amount")
    cleaned_columns = {
        **_raw_text_columns("order_line_amount", "invoice_amount", "invoice_date"),
        "order_line_amount": repair_slip(line_amount),
        "invoice_amount": (
            repair_slip(invoice_amount)
            if corrected
            else booked_invoice_text(invoice_amount, line_amount)
        ),
    }
    parsed_columns = {
        "order_parent_ref": parent_ref(ref_len),
        "order_line_amount": parse_amount(line_amount),
        "invoice_amount": parse_amount(invoice_amount),
        "invoice_date": parse_day_first(F.col("invoice_date")),
    }
    return (
        feed.filter(is_line(ref_len))
        .withColumns(cleaned_columns)
        .withColumns(parsed_columns)
    )


def parse_line_keys(staging: DataFrame, ref_len: int = REF_LEN) -> DataFrame:
    """Return lines with the description and parseable amount that their key requires. Only that amount is parsed."""
    parsed_columns = {
        "order_parent_ref": parent_ref(ref_len),
        "order_line_amount": parse_amount(repair_slip(F.col("order_line_amount"))),
    }
    lines = normalize_feed(staging).filter(is_line(ref_len)).withColumns(parsed_columns)
    return lines.filter(
        "order_description IS NOT NULL AND order_line_amount IS NOT NULL"
    )


def _raw_text_columns(*columns: str) -> dict[str, Column]:
    return {f"{name}_text": F.col(name) for name in columns}
