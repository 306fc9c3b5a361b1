"""Row factories for the stored tables. All names and addresses are synthetic."""

from __future__ import annotations

from datetime import date

from tests.feeds import ref

MARCH_DATE = date(2022, 3, 5)


def supplier(
    supplier_id: int, name="ACME LTD", email=None, mobile=None, phone=None
) -> tuple:
    email_address = f"desk@firm{supplier_id}.example" if email is None else email
    return supplier_id, name, "Desk", "1 Main Road", mobile, phone, email_address


def order(
    number: int,
    supplier_id=1,
    total=1000,
    day=MARCH_DATE,
    category="Tools",
    status="Open",
) -> tuple:
    return ref(number), day, supplier_id, total, category, status


def line(
    line_id: int, number: int, amount=100, article="Hammer", status="Received"
) -> tuple:
    return line_id, f"{ref(number)}-1", ref(number), article, status, amount


def payment(
    payment_id: int,
    line_id: int,
    amount=100,
    day=MARCH_DATE,
    status="Paid",
    invoice="INV_1",
    reason=None,
) -> tuple:
    return payment_id, invoice, line_id, day, status, reason, amount, None
