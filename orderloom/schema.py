"""Schemas and constraints for the feed, the stored tables and the report tables.

Parquet enforces none of the constraints declared here. The load derives its validation rules from
them, and the quality checks use the same declarations, so each constraint is defined once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

REF_LEN = 12
"""Length of an order ref: ``PO`` and ten digits. A line ref is an order ref plus a suffix."""

MONEY = "decimal(20,0)"
MONEY_TOTAL = "decimal(38,0)"

# Allowed status values for orders, lines and payments. Matching is case- and whitespace-sensitive.
OPEN, CLOSED = ORDER_STATUSES = ("Open", "Closed")
RECEIVED, CANCELLED = LINE_STATUSES = ("Received", "Cancelled")
PAID, PENDING = PAYMENT_STATUSES = ("Paid", "Pending")

# SQL LIKE pattern for a valid email address.
EMAIL_PATTERN = "%@%.%"


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    A column that embeds an order ref declares ``width_beyond_ref`` instead of ``width``, so that
    its maximum length depends on the configured ref length.
    """

    name: str
    type: str = "string"
    required: bool = False
    width: int | None = None
    width_beyond_ref: int | None = None
    allowed: tuple[str, ...] = ()
    pattern: str | None = None

    def max_width(self, ref_len: int) -> int | None:
        return (
            self.width
            if self.width_beyond_ref is None
            else ref_len + self.width_beyond_ref
        )


@dataclass(frozen=True)
class Table:
    """A table name and schema. ``key`` lists the columns that identify a row."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()

    @classmethod
    def of(cls, name: str, key: tuple[str, ...] = (), /, **types: str) -> Table:
        """Declare a table without constraints from ``column=type`` pairs."""
        return cls(
            name, tuple(Field(column, dtype) for column, dtype in types.items()), key
        )

    @property
    def types(self) -> dict[str, str]:
        return {field.name: field.type for field in self.fields}

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def id_column(self) -> str:
        return self.fields[0].name

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.types.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns in order and cast them to the declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.types.items()
            )
        )


# The feed's string columns, in source file order.
FEED_COLUMNS = (
    "order_ref",
    "order_date",
    "supplier_name",
    "supp_contact_name",
    "supp_address",
    "supp_contact_number",
    "supp_email",
    "order_total_amount",
    "order_description",
    "order_status",
    "order_line_amount",
    "invoice_reference",
    "invoice_date",
    "invoice_status",
    "invoice_hold_reason",
    "invoice_amount",
    "invoice_description",
)
FEED_TYPES = dict.fromkeys(FEED_COLUMNS, "string")

STAGING = Table.of(
    "order_staging",
    ("src_seq",),
    src_seq="bigint",
    **FEED_TYPES,
    sent_at="timestamp_ntz",
)
NEXT_STAGING = Table("order_staging_next", STAGING.fields, STAGING.key)
FILE_LINES = Table.of(
    "order_file_lines",
    ("file_name", "line_no"),
    file_name="string",
    line_no="bigint",
    line_text="string",
)
QUARANTINE = Table.of(
    "quarantine",
    ("delivery", "src_seq", "target_table"),
    delivery="string",
    target_table="string",
    reason="string",
    **STAGING.types,
)

SUPPLIERS = Table(
    "suppliers",
    (
        Field("supplier_id", "bigint", required=True),
        Field("supplier_name", required=True, width=100),
        Field("supp_contact_name", required=True, width=100),
        Field("supp_address", required=True, width=200),
        Field("supp_mobile_number", width=15),
        Field("supp_phone_number", width=15),
        Field("supp_email", required=True, width=50, pattern=EMAIL_PATTERN),
    ),
    key=("supplier_name", "supp_contact_name"),
)
ORDERS = Table(
    "purchase_orders",
    (
        Field("order_ref", required=True, width_beyond_ref=0),
        Field("order_date", "date", required=True),
        Field("supplier_id", "bigint", required=True),
        Field("order_total_amount", MONEY, required=True),
        Field("order_description", required=True, width=100),
        Field("order_status", required=True, allowed=ORDER_STATUSES),
    ),
    key=("order_ref",),
)
LINES = Table(
    "order_lines",
    (
        Field("order_line_id", "bigint", required=True),
        Field("order_ref", required=True, width_beyond_ref=2),
        Field("order_parent_ref", required=True, width_beyond_ref=0),
        Field("order_description", required=True, width=100),
        Field("order_status", required=True, allowed=LINE_STATUSES),
        Field("order_line_amount", MONEY, required=True),
    ),
    key=("order_ref", "order_description", "order_line_amount"),
)
PAYMENTS = Table(
    "invoice_payments",
    (
        Field("payment_id", "bigint", required=True),
        Field("invoice_reference", width_beyond_ref=10),
        Field("order_line_id", "bigint", required=True),
        Field("invoice_date", "date", required=True),
        Field("invoice_status", required=True, allowed=PAYMENT_STATUSES),
        Field("invoice_hold_reason", width=100),
        Field("invoice_amount", MONEY, required=True),
        Field("invoice_description", width=50),
    ),
    key=("payment_id",),
)

STORED_TABLES = (SUPPLIERS, ORDERS, LINES, PAYMENTS)
"""The four stored tables in dependency order, parents first."""

FOREIGN_KEYS = (
    (ORDERS, "supplier_id", SUPPLIERS),
    (LINES, "order_parent_ref", ORDERS),
    (PAYMENTS, "order_line_id", LINES),
)
"""(child table, foreign key column, parent table) tuples. Each key references the parent's first column."""

INVOICE_REPORT = Table.of(
    "order_invoice_report",
    order_reference="bigint",
    order_period="string",
    supplier_name="string",
    order_total_amount="string",
    order_status="string",
    invoice_reference="string",
    invoice_total_amount="string",
    action="string",
)
SUPPLIER_REPORT = Table.of(
    "supplier_order_report",
    supplier_name="string",
    supplier_contact_name="string",
    supplier_contact1="string",
    supplier_contact2="string",
    total_orders="bigint",
    order_total_amount="string",
    total_value=MONEY_TOTAL,
)
REPORT_TABLES = (INVOICE_REPORT, SUPPLIER_REPORT)


@dataclass(frozen=True)
class StoredTables:
    """A snapshot of the stored tables. Tables that a job does not read may be omitted."""

    suppliers: DataFrame | None = None
    orders: DataFrame | None = None
    lines: DataFrame | None = None
    payments: DataFrame | None = None

    def rows_of(self, table: Table) -> DataFrame:
        return (self.suppliers, self.orders, self.lines, self.payments)[
            STORED_TABLES.index(table)
        ]
