"""A small edge-case dataset, sampled from low-cardinality values so that keys collide.

All data is synthetic, and much of it is deliberately corrupted. It has orphaned foreign keys,
unknown statuses, extreme amounts and dates, special characters, and skew: one supplier and one order
each account for about a third of the rows.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from orderloom.schema import FEED_COLUMNS
from tests.feeds import ref

MAX_AMOUNT = 10**20 - 1

NAMES = [
    *(
        "ACME LTD",
        "acme ltd",
        " ACME LTD ",
        "A.C.M.E. LTD",
        "ACEM LTD",
        "D'ULVO-KEV 4X",
        "ÉCLAIR СКЛАД 商行",
    ),
    *(
        "ECLAIR СКЛАД 商行",
        "📦 BOX",
        "📦 BOY",
        "--",
        "++",
        'SAY "HI", INC',
        "A\\B",
        "N" * 100,
    ),
    *(f"FIRM {letter * 3}" for letter in "ABCDEFGH"),
]
ARTICLES = [
    "Nut",
    "nut",
    " Nut ",
    "Bolt",
    'Pipe 3/4"',
    "Line\nbreak",
    "Café 📦",
    "\tTab",
    "Rod, steel",
    "C:\\",
    " ",
]
STORED_AMOUNTS = [
    0,
    1,
    -12,
    100,
    100,
    100,
    500,
    1500,
    1500,
    250_000,
    9_999_999,
    10_000_000,
    -10_000_000,
    MAX_AMOUNT,
]
AMOUNTS = [
    "100",
    "1,500",
    "1,S00",
    "I00",
    "5oo",
    " 500 ",
    "99.5",
    "-12.49",
    "+100",
    "0",
    str(MAX_AMOUNT),
]
BAD_AMOUNTS = [
    None,
    "",
    " ",
    "S,ooo",
    "1e3",
    "5.",
    ".5",
    "١٢",
    "100\n",
    "\t100",
    "$5",
    "1 0",
    f"{MAX_AMOUNT}.5",
    "1" * 45,
]
DATES = [
    "05/03/2022",
    "5-mar-2022",
    "31.08.2022",
    " 1 September 2022 ",
    "1/1-2022",
    "29/FEB/2020",
    "1/1/0001",
]
BAD_DATES = [
    None,
    "",
    "31/02/2022",
    "4/3/22",
    "2022-03-05",
    "05032022",
    "1/1/0000",
    "5  3 2022",
    "1 Sept 2022",
    "1/1/2022\n",
]
CONTACT_NUMBERS = [
    None,
    "",
    ".",
    ",",
    " , 5.1",
    "5.111.2222, 333 4444",
    "2o1o000,,59990000,1",
    "S7770000",
    " 5o ",
    "1" * 15,
]
INVOICE_REFERENCES = [
    "INV_1",
    "INV_1.10",
    "INV_1.2",
    "inv_1",
    "INV_é",
    "INV_📦",
    "INV_\uffee",
    "I" * 22,
]
HOLD_REASONS = [None, None, "", " ", "Price", " PRICE ", "(none)"]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    generator = _EdgeCaseGenerator(seed)
    suppliers = [generator.supplier(3 * index + 1) for index in range(24)]
    order_refs = [
        *(ref(number) for number in range(1, 41)),
        "po0000000041",
        "PO00000042",
        "PO000000004x",
    ]
    lines = [
        generator.line(2 * index + 5, [*order_refs[5:], ref(45), ref(99)])
        for index in range(300)
    ]
    near_limit_orders = [
        (ref(100 + day), date(2022, 3, day), 7, amount, "Tools", "Open")
        for day, amount in [
            (1, 49_999),
            (7, 1),
            (8, 25_000),
            (9, 50_000),
            (14, 25_000),
            (15, 24_999),
        ]
    ]
    return {
        "suppliers": suppliers,
        "purchase_orders": [generator.order(order_ref) for order_ref in order_refs]
        + near_limit_orders,
        "order_lines": lines,
        "invoice_payments": [generator.payment(3 * index - 9) for index in range(350)],
        "order_staging": [
            generator.feed_row(7 * index - 100, lines, range(30, 70))
            for index in range(900)
        ],
        "order_staging_next": [
            generator.feed_row(7 * index, lines, range(35, 80)) for index in range(300)
        ],
        "order_file_lines": generator.file_lines(lines),
    }


class _EdgeCaseGenerator(random.Random):
    def mostly(
        self, common_values: list, rare_values: list, rare_probability: float = 0.05
    ):
        return self.choice(
            rare_values if self.random() < rare_probability else common_values
        )

    def hot(self, values: list):
        return self.mostly(values, values[:1], 1 / 3)

    def day(self) -> date:
        boundary_dates = [
            date(2021, 12, 31),
            date(2022, 1, 1),
            date(2022, 8, 31),
            date(2022, 9, 1),
        ]
        return self.mostly(
            [date(2022, 5, 1) + timedelta(self.randrange(170))], boundary_dates, 0.25
        )

    def supplier(self, supplier_id: int) -> tuple:
        phone_numbers = [
            None,
            None,
            "",
            " ",
            "333 4444",
            "3334444",
            *(str(self.randrange(10**6, 6 * 10**7)) for _ in range(12)),
        ]
        email = self.mostly(
            [f"{supplier_id}@firm.example"],
            ["a@b.example", " A@B.example", "a.b@c", "", "@."],
            0.3,
        )
        name = self.mostly(NAMES[:-4], ["", "N" * 102, "N" * 103], 0.1)
        return (
            supplier_id,
            name,
            self.choice(["Desk", "desk", "Bo"]),
            "1, Road",
            *self.choices(phone_numbers, k=2),
            email,
        )

    def order(self, order_ref: str) -> tuple:
        description = self.choice(
            ["Tools", "Tools, site 2", "tools", ",", "", "Food\r\nand drink"]
        )
        status = self.mostly(["Open", "Closed"], ["open", "", "Draft"], 0.1)
        return (
            order_ref,
            self.day(),
            self.hot([*range(1, 70, 6), 71, 999]),
            self.choice(STORED_AMOUNTS),
            description,
            status,
        )

    def line(self, line_id: int, order_refs: list[str]) -> tuple:
        parent_ref = self.hot(order_refs)
        status = self.mostly(
            ["Received"], ["Cancelled", "Cancelled", "cancelled", ""], 0.25
        )
        line_ref = f"{self.mostly([parent_ref], order_refs)}-{self.choice('12')}"
        return (
            line_id,
            line_ref,
            parent_ref,
            self.hot(ARTICLES),
            status,
            self.choice(STORED_AMOUNTS),
        )

    def payment(self, payment_id: int) -> tuple:
        line_id = self.hot([*range(5, 400, 2), 604, 605, 9999])
        invoice_ref = self.mostly(
            [f"INV_{line_id}", f"INV_{line_id}.2", None], [*INVOICE_REFERENCES, ""], 0.1
        )
        status = self.mostly(
            ["Paid", "Paid", "Pending"], ["paid", "Disputed", ""], 0.15
        )
        description = self.choice([None, 'See "B"', " padded "])
        return (
            payment_id,
            invoice_ref,
            line_id,
            self.day(),
            status,
            self.choice(HOLD_REASONS),
            self.choice(STORED_AMOUNTS),
            description,
        )

    def feed_row(
        self, seq: int, stored_lines: list[tuple], order_numbers: range
    ) -> dict:
        is_header = self.random() < 0.25
        order_ref = ref(
            self.hot(list(order_numbers[:-8] if is_header else order_numbers))
        )
        # Hour boundaries, plus or minus a microsecond, around the start of daylight saving time.
        sent_at = datetime(2023, 3, 10, 2) + timedelta(
            hours=6 * self.randrange(20), microseconds=self.choice([0, 0, 1, -1])
        )
        statuses = ["Open", "Closed"] if is_header else ["Received", "Cancelled"]
        row = {
            "src_seq": seq,
            "order_ref": self.mostly(
                [order_ref] if is_header else [f"{order_ref}-1", f"{order_ref}-📦"],
                [
                    None,
                    "",
                    "PO1",
                    order_ref.lower(),
                    f"{order_ref} ",
                    f"{order_ref}-10",
                ],
            ),
            "order_date": self.mostly(DATES, BAD_DATES, 0.15),
            "supplier_name": self.mostly(
                [self.hot(NAMES[::-1])], [None, "", "N" * 101, f"LATE {seq % 3}"], 0.1
            ),
            "supp_contact_name": self.mostly(
                ["Desk"], ["desk", "Bo", "Bo", None, "C" * 101], 0.2
            ),
            "supp_address": self.mostly(
                ["1, Road"],
                ["2, Lane", "2, Lane", " ", None, "", "A" * 200, "A" * 201],
                0.3,
            ),
            "supp_contact_number": self.mostly(
                ["51112222"], [*CONTACT_NUMBERS, "1" * 16, "5, " + "1" * 16], 0.3
            ),
            "supp_email": self.mostly(
                ["a@b.example"],
                ["@.", "@\n.", "a.b@c", None, "", "e" * 47 + "@b.c"],
                0.2,
            ),
            "order_total_amount": self.mostly(
                AMOUNTS if is_header else [None, ""], BAD_AMOUNTS, 0.1
            ),
            "order_description": self.mostly(
                [self.hot(ARTICLES)], [None, "", "📦" * 100, "D" * 101]
            ),
            "order_status": self.mostly(
                statuses, [None, "", "Open", "Received", "closed", "Open "]
            ),
            "order_line_amount": self.mostly(AMOUNTS, BAD_AMOUNTS, 0.1),
            "invoice_reference": self.mostly(
                INVOICE_REFERENCES, [None, None, "", "I" * 23], 0.25
            ),
            "invoice_date": self.mostly(DATES, BAD_DATES),
            "invoice_status": self.mostly(["Paid", "Pending"], [None, "", "paid"], 0.1),
            "invoice_hold_reason": self.mostly(HOLD_REASONS, ["H" * 100, "H" * 101]),
            "invoice_amount": self.mostly(AMOUNTS, BAD_AMOUNTS, 0.1),
            "invoice_description": self.mostly(
                [None, "Deposit"], ["", "R" * 50, "R" * 51]
            ),
            "sent_at": self.mostly([sent_at], [None, datetime(1969, 12, 31, 23, 30)]),
        }
        if not is_header and self.random() < 0.2:
            line_id, line_ref, _, description, _, amount = self.hot(stored_lines)
            row.update(
                order_ref=line_ref,
                order_description=description,
                order_line_amount=f"{amount:,}",
            )
            row.update(invoice_reference=self.choice([f"INV_{line_id}", "INV_LATE"]))
        return row

    def file_lines(self, stored_lines: list[tuple]) -> list[tuple]:
        def format_csv_field(value: str | None) -> str:
            text = (value or "").replace("\n", " ")
            return (
                '"' + text.replace('"', '""') + '"'
                if set(text) & set(',"') or self.random() < 0.2
                else text
            )

        lines = []
        for file_name in ("a.csv", "b 1+1=2%.csv", "_dir/ü:.csv", ""):
            for line_no in range(1, 60):
                row = self.feed_row(0, stored_lines, range(1, 20))
                text = ",".join(
                    format_csv_field(row[column]) for column in FEED_COLUMNS
                )
                header_lines = [
                    "ORDER_REF,ORDER_DATE",
                    '"ORDER_REF","X"',
                    "ORDER_REF",
                    '"ORDER_REF',
                    "ORDER_REFS," + text,
                ]
                malformed_lines = [
                    None,
                    "",
                    " ",
                    text[: self.randrange(len(text))],
                    text + ",",
                    "#" + text.lstrip('"').replace('"', ""),
                ]
                edge_case_lines = [
                    "," * 16,
                    "," * 16 + '"open, to the end',
                    "," * 16 + '"',
                    "," * 16 + '"a""',
                    "," * 15,
                ]
                lines.append(
                    (
                        file_name,
                        line_no,
                        self.mostly(
                            [text],
                            [*header_lines, *malformed_lines, *edge_case_lines],
                            0.5,
                        ),
                    )
                )
        return lines + lines[:70]
