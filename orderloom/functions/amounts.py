"""Parse and aggregate manually entered amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.text import replace_by_first_matching_rule
from orderloom.schema import MONEY, MONEY_TOTAL

# Letters mistyped in place of digits, in order of precedence.
AMOUNT_TYPO_FIXES = (("S", "5"), ("o", "0"), ("I", "1"))

# Stricter than Spark's cast, which also accepts exponents, tabs and non-ASCII digits.
_PLAIN_NUMBER_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"


def parse_amount(text: Column) -> Column:
    """Parse to whole units, rounding half away from zero (``12,500.50`` becomes 12501). Null beyond 20 digits."""
    number = F.replace(text, F.lit(","), F.lit(""))
    return F.when(number.rlike(_PLAIN_NUMBER_PATTERN), number.try_cast(MONEY))


def has_amount_typo(text: Column) -> Column:
    return text.rlike("|".join(letter for letter, _ in AMOUNT_TYPO_FIXES))


def repair_slip(text: Column) -> Column:
    """Apply the first matching typo fix. Text with two kinds of typo, such as ``S,ooo``, remains unparseable."""
    return replace_by_first_matching_rule(text, AMOUNT_TYPO_FIXES)


def booked_invoice_text(invoice_text: Column, line_text: Column) -> Column:
    """Return the amount text that the standard load uses to book a payment.

    An invoice amount with a typo is not trusted: the line amount is used instead, after applying the
    fix that matched the invoice amount. The two amounts can differ, so this can misstate a payment.
    """
    return replace_by_first_matching_rule(
        line_text, AMOUNT_TYPO_FIXES, chosen_by=invoice_text
    )


def total(amount: Column | str, condition: Column | None = None) -> Column:
    """Return an exact sum aggregate over the rows matching ``condition``, or 0 if there are none."""
    widened_amount = (F.col(amount) if isinstance(amount, str) else amount).cast(
        MONEY_TOTAL
    )
    return null_to_zero(
        F.sum(
            widened_amount if condition is None else F.when(condition, widened_amount)
        )
    )


def null_to_zero(number: Column | str) -> Column:
    return F.coalesce(number, F.lit(0))
