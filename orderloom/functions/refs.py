"""Classify feed rows as order headers or lines, and parse order refs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.schema import REF_LEN

ORDER_PREFIX = "PO"
HEADER, LINE, OTHER = "header", "line", "other"


def is_header(ref_len: int = REF_LEN) -> Column:
    """Match feed rows with a ref of exactly ``ref_len`` characters and a non-empty order total."""
    return (F.length("order_ref") == ref_len) & (F.col("order_total_amount") != "")


def is_line(ref_len: int = REF_LEN) -> Column:
    """Match feed rows whose ref has a suffix after the order ref."""
    return F.length("order_ref") > ref_len


def is_invoiced() -> Column:
    """Match rows with a non-empty invoice reference, regardless of status."""
    return F.col("invoice_reference") != ""


def row_kind(ref_len: int = REF_LEN) -> Column:
    return (
        F.when(is_header(ref_len), HEADER).when(is_line(ref_len), LINE).otherwise(OTHER)
    )


def parent_ref(ref_len: int = REF_LEN) -> Column:
    """Return the ref of a line's parent order."""
    return F.substring("order_ref", 1, ref_len)


def order_number(ref: Column, ref_len: int = REF_LEN) -> Column:
    """Parse the order number (``PO0000000007`` becomes 7). Returns null unless the prefix and digit count match."""
    num_digits = ref_len - len(ORDER_PREFIX)
    is_valid = ref.rlike(rf"\A{ORDER_PREFIX}[0-9]{{{num_digits}}}\z")
    return F.when(
        is_valid, F.substring(ref, len(ORDER_PREFIX) + 1, num_digits).try_cast("bigint")
    )
