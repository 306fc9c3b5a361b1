"""Format money, dates and contact numbers for reports. Formatting always comes after arithmetic."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class MoneyFormat(NamedTuple):
    """A fixed-width money format: column width, smallest magnitude that overflows, and the text shown for zero."""

    width: int
    overflow: int
    zero: str


NARROW_MONEY = MoneyFormat(width=13, overflow=10_000_000, zero=".00")
WIDE_MONEY = MoneyFormat(width=14, overflow=100_000_000, zero="0.00")


def money_text(amount: Column, style: MoneyFormat = NARROW_MONEY) -> Column:
    """Format an amount right-aligned with thousands separators and two decimals, or as all ``#`` on overflow."""
    return (
        F.when(F.abs(amount) >= style.overflow, "#" * style.width)
        .when(amount == 0, style.zero.rjust(style.width))
        .otherwise(
            F.lpad(F.format_number(amount.try_cast("bigint"), 2), style.width, " ")
        )
    )


def month_text(day: Column) -> Column:
    """Format a date as ``JAN-2022``."""
    return F.upper(F.date_format(day, "MMM-yyyy"))


def long_date_text(day: Column) -> Column:
    """Format a date as ``March 5, 2022``."""
    return F.date_format(day, "MMMM d, yyyy")


def mobile_text(number: Column) -> Column:
    """Format a mobile number as ``5111-2222``. Numbers of any other length are returned unchanged."""
    return _hyphenate(number, 4, 4)


def phone_text(number: Column) -> Column:
    """Format a phone number as ``333-4444``. Numbers of any other length are returned unchanged."""
    return _hyphenate(number, 3, 4)


def _hyphenate(number: Column, prefix_len: int, suffix_len: int) -> Column:
    hyphenated = F.concat_ws(
        "-",
        F.substring(number, 1, prefix_len),
        F.substring(number, prefix_len + 1, suffix_len),
    )
    return F.when(F.length(number) == prefix_len + suffix_len, hyphenated).otherwise(
        number
    )
