"""Factory functions for feed rows. All names, addresses and numbers are synthetic test data."""

from __future__ import annotations


def ref(number: int) -> str:
    return f"PO{number:010d}"


def supplier(name: str = "ACME LTD", **overrides) -> dict:
    return {
        "supplier_name": name,
        "supp_contact_name": "Desk",
        "supp_address": "1 Main Road",
        "supp_contact_number": "51112222",
        "supp_email": "desk@firm.example",
        **overrides,
    }


def header(seq: int, order: int, **overrides) -> dict:
    return {
        **supplier(),
        "src_seq": seq,
        "order_ref": ref(order),
        "order_date": "05/03/2022",
        "order_total_amount": "1,000",
        "order_description": "Tools",
        "order_status": "Open",
        **overrides,
    }


def line(seq: int, order: int, **overrides) -> dict:
    return {
        **supplier(),
        "src_seq": seq,
        "order_ref": f"{ref(order)}-1",
        "order_description": "Hammer",
        "order_status": "Received",
        "order_line_amount": "100",
        "invoice_reference": "INV_1",
        "invoice_date": "10/09/2022",
        "invoice_status": "Paid",
        "invoice_amount": "100",
        **overrides,
    }
