"""Apply the load's cleansing rules to every feed row, regardless of record type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.amounts import booked_invoice_text, parse_amount, repair_slip
from orderloom.functions.contacts import clean_contacts, with_contact_numbers
from orderloom.functions.dates import parse_day_first


def clean_contact_numbers(staging: DataFrame) -> DataFrame:
    cleaned = clean_contacts(F.col("supp_contact_number")).alias("cleaned")
    return with_contact_numbers(staging).select(
        "src_seq", cleaned, "supp_mobile_number", "supp_phone_number"
    )


def amounts(staging: DataFrame) -> DataFrame:
    """Parse the order, line and invoice amounts as booked, plus the invoice amount repaired independently."""
    line_amount = F.col("order_line_amount")
    invoice_amount = F.col("invoice_amount")
    amount_strings = {
        "order_total": F.col("order_total_amount"),
        "line_amount": repair_slip(line_amount),
        "invoice_amount": booked_invoice_text(invoice_amount, line_amount),
        "invoice_amount_corrected": repair_slip(invoice_amount),
    }
    return staging.withColumns(amount_strings).select(
        "src_seq", *(parse_amount(F.col(name)).alias(name) for name in amount_strings)
    )


def dates(staging: DataFrame) -> DataFrame:
    return staging.select(
        "src_seq",
        *(
            parse_day_first(F.col(name)).alias(name)
            for name in ("order_date", "invoice_date")
        ),
    )
