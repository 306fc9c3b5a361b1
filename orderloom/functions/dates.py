"""Day-first date parsing and reporting period helpers."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Period(NamedTuple):
    """An inclusive date range."""

    start: date
    end: date


REPORT_PERIOD = Period(date(2022, 1, 1), date(2022, 8, 31))


def _build_day_first_pattern(month_pattern: str) -> str:
    return rf"\A *([0-9]{{1,2}})[-/. ]({month_pattern})[-/. ](?!0000)([0-9]{{4}}) *\z"


_NUMERIC_MONTH_PATTERN = _build_day_first_pattern("[0-9]{1,2}")
_SHORT_MONTH_PATTERN = _build_day_first_pattern("[A-Za-z]{3}")
_FULL_MONTH_PATTERN = _build_day_first_pattern("[A-Za-z]{4,9}")


def parse_day_first(text: Column) -> Column:
    """Parse day-first dates such as ``05/03/2022``, ``5-mar-2022`` or ``5 March 2022``.

    Returns null for invalid dates, two-digit years, year-first dates and dates without separators.
    """

    def to_year_first(pattern: str) -> Column:
        return F.regexp_replace(text, pattern, "$3-$2-$1")

    return (
        F.when(
            text.rlike(_NUMERIC_MONTH_PATTERN),
            to_year_first(_NUMERIC_MONTH_PATTERN).try_cast("date"),
        )
        .when(
            text.rlike(_SHORT_MONTH_PATTERN),
            F.try_to_date(to_year_first(_SHORT_MONTH_PATTERN), "yyyy-MMM-d"),
        )
        .when(
            text.rlike(_FULL_MONTH_PATTERN),
            F.try_to_date(to_year_first(_FULL_MONTH_PATTERN), "yyyy-MMMM-d"),
        )
    )


def month_sequence(start: Column | str, end: Column | str) -> Column:
    """Return the month start dates from ``start`` to ``end`` inclusive. Both must be the first of a month."""
    month_diff = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    return F.transform(
        F.sequence(F.lit(0), month_diff), lambda offset: F.add_months(start, offset)
    )
