"""Clean manually entered lists of contact numbers and split them into mobile and phone columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import empty_to_null, replace_by_first_matching_rule

# Typo fixes for contact numbers, in order of precedence, and the first digit of a mobile number.
CONTACT_TYPO_FIXES = ((".", ""), ("o", "0"), ("S", "5"), (" ", ""))
MOBILE_PREFIX = "5"


def clean_contacts(text: Column) -> Column:
    """Repair one kind of slip: ``5.111.2222, 333 4444`` loses its dots but keeps its spaces."""
    return empty_to_null(replace_by_first_matching_rule(text, CONTACT_TYPO_FIXES))


def with_contact_numbers(
    df: DataFrame, source_col: str = "supp_contact_number"
) -> DataFrame:
    """Add ``supp_mobile_number`` and ``supp_phone_number`` from the first two listed numbers.

    Only the first number is classified; the second fills the remaining column. Numbers in a list
    are trimmed, while a single number is not. The steps are separate projections so that
    each is computed once per row.
    """
    cleaned = F.col("_cleaned")
    first = F.col("_first")
    second = F.col("_second")
    first_listed = F.trim(F.regexp_extract(cleaned, "([^,]+)", 1))
    second_listed = F.trim(F.regexp_extract(cleaned, "[^,],+([^,]+)", 1))
    first_is_mobile = first.startswith(MOBILE_PREFIX)
    return (
        df.withColumn("_cleaned", clean_contacts(F.col(source_col)))
        .withColumns(
            {
                "_first": empty_to_null(
                    F.when(cleaned.contains(","), first_listed).otherwise(cleaned)
                ),
                "_second": empty_to_null(second_listed),
            }
        )
        .withColumns(
            {
                "supp_mobile_number": F.when(first_is_mobile, first).otherwise(second),
                "supp_phone_number": F.when(first_is_mobile, second).otherwise(first),
            }
        )
        .drop("_cleaned", "_first", "_second")
    )
