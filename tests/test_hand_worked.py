"""Boundary tests for business rules against hand-computed results. All rows are synthetic."""

from datetime import date, timedelta

import pytest

from orderloom.plans.linkage import queries as linkage
from orderloom.plans.payables import queries as payables
from orderloom.plans.quality import queries as quality
from orderloom.plans.spend import queries as spend
from tests import feeds
from tests.feeds import ref
from tests.stored import MARCH_DATE, line, order, payment, supplier
from tests.support import assert_same_rows, write_dataset

CUTOFF_DATE = date(2022, 8, 31)


def after(days: int, start: date = MARCH_DATE) -> date:
    return start + timedelta(days)


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query on the given tables and asserts it returns the expected rows."""

    def assert_query_result(
        query, expected, suppliers=(), orders=(), lines=(), payments=(), feed=()
    ) -> None:
        tables = {
            "purchase_orders": orders,
            "order_lines": lines,
            "invoice_payments": payments,
            "order_staging": feed,
        }
        assert_same_rows(
            query(spark, write_dataset(tmp_path, suppliers=suppliers, **tables)),
            expected,
        )

    return assert_query_result


def test_reconciliation_counts_line_with_multiple_payments_once(check):
    check(
        payables.reconcile_orders,
        [
            (ref(1), 1000, 3, 600, 150, 700, 600, 250, -100),
            (ref(2), 40, 0, 0, 0, 0, 0, 40, 0),
        ],
        orders=[order(1, total=1000), order(2, total=40)],
        lines=[
            line(1, 1, 600),
            line(2, 1, 150, status="Cancelled"),
            line(3, 1, 9, status="received"),
        ],
        payments=[
            payment(1, 1, 300),
            payment(2, 1, 300),
            payment(3, 2, 100, status="Pending", invoice=None),
        ],
    )


def test_line_is_overbilled_only_when_invoices_exceed_its_amount(check):
    check(
        payables.overbilled_lines,
        [(2, ref(1), 2, 100, 101, 1), (3, ref(1), 1, 0, 5, 5)],
        lines=[
            line(1, 1, 100),
            line(2, 1, 100),
            line(3, 1, 100, status="Cancelled"),
            line(4, 1, 100),
        ],
        payments=[
            payment(payment_id, *payment_args)
            for payment_id, payment_args in enumerate(
                [(1, 100), (2, 100), (2, 1), (3, 5), (4, 150), (4, -50), (9, 7)]
            )
        ],
    )


def test_uninvoiced_orders_include_reason(check):
    check(
        payables.uninvoiced_orders,
        [
            (ref(1), 1, MARCH_DATE, 1000, "Open", 0, "no lines"),
            (ref(2), 1, MARCH_DATE, 1000, "Open", 1, "all cancelled"),
            (ref(3), 1, MARCH_DATE, 1000, "Open", 2, "awaiting invoice"),
        ],
        orders=[order(order_no) for order_no in (1, 2, 3, 4)],
        lines=[
            line(1, 2, status="Cancelled"),
            line(2, 3, status="Cancelled"),
            line(3, 3),
            line(4, 4),
            line(5, 4),
        ],
        payments=[payment(1, 4, invoice=None, status="Pending")],
    )


def test_accrual_includes_cutoff_date_and_is_not_offset_by_overbilling(check):
    check(
        payables.received_not_invoiced,
        [(1, 2, 2, 170, MARCH_DATE)],
        orders=[
            order(1),
            order(2, day=CUTOFF_DATE),
            order(3, day=after(1, CUTOFF_DATE)),
        ],
        lines=[
            line(1, 1),
            line(2, 1),
            line(3, 2),
            line(4, 3),
            line(5, 1, status="Cancelled"),
        ],
        payments=[
            payment(1, 1, 30, CUTOFF_DATE),
            payment(2, 2, 500),
            payment(3, 3, 100, after(1, CUTOFF_DATE)),
        ],
    )


def test_commitment_is_open_from_order_date_until_day_before_first_invoice(check):
    check(
        payables.open_commitment_daily,
        [
            (MARCH_DATE, 2, 1, 30),
            (after(1), 1, 1, 20),
            (after(2), 0, 0, 0),
            (after(3), 1, 1, 7),
        ],
        orders=[order(1), order(2, day=after(3))],
        lines=[
            line(1, 1, 10),
            line(2, 1, 20),
            line(3, 1, status="Cancelled"),
            line(4, 2, 7),
            line(5, 2),
        ],
        payments=[
            payment(1, 1, day=after(1)),
            payment(2, 2, day=after(2)),
            payment(3, 2, day=after(9)),
            payment(4, 5),
        ],
    )


def test_ageing_buckets_end_on_days_30_60_and_90(check):
    amount_by_age = {0: 1, 30: 2, 31: 4, 60: 8, 61: 16, 90: 32, 91: 64, -1: 128}
    pending_payments = [
        payment(age, 1, amount, after(-age, CUTOFF_DATE), "Pending")
        for age, amount in amount_by_age.items()
    ]
    check(
        payables.pending_invoice_ageing,
        [(1, 7, 91, 3, 12, 48, 64)],
        orders=[order(1)],
        lines=[line(1, 1)],
        payments=[*pending_payments, payment(200, 1, 256)],
    )


def test_hold_reasons_ignore_case_and_surrounding_spaces(check):
    reasons = [" Price ", "price", "  ", None]
    held_payments = [
        payment(payment_id, 1, 10, status="Pending", reason=reason)
        for payment_id, reason in enumerate(reasons)
    ]
    check(
        payables.hold_reason_summary,
        [
            (date(2022, 3, 1), "price", 2, 1, 20, 0.4),
            (date(2022, 3, 1), "(none)", 3, 1, 25, 0.6),
        ],
        payments=[
            *held_payments,
            payment(8, 1, 5, status="Pending", invoice=None),
            payment(9, 1, reason="price"),
        ],
    )


def test_statement_rolling_window_includes_preceding_29_days(check):
    check(
        payables.supplier_statement,
        [
            (9, 1, 1, ref(1), MARCH_DATE, 1, 1, 0, 1),
            (2, 1, 2, ref(1), after(29), 10, 11, 10, 111),
            (3, 1, 3, ref(1), after(29), 100, 111, 10, 111),
            (1, 1, 4, ref(1), after(30), 1000, 1111, 10, 1110),
        ],
        orders=[order(1)],
        lines=[line(1, 1)],
        payments=[
            payment(9, 1, 1),
            payment(3, 1, 100, after(29)),
            payment(2, 1, 10, after(29), "Pending"),
            payment(1, 1, 1000, after(30)),
        ],
    )


def test_scorecard_quantiles_round_rank_up(check):
    paid_payments = [
        payment(payment_id, 1, day=after(lag_days))
        for payment_id, lag_days in enumerate([-2, 5, 7])
    ]
    check(
        payables.supplier_scorecard,
        [(1, 2, 2, 4, 0.5, 0.25, 5, 40), (2, 0, 0, 0, None, None, None, None)],
        suppliers=[supplier(1), supplier(2)],
        orders=[order(1), order(2)],
        lines=[line(1, 1), line(2, 1, status="Cancelled")],
        payments=[*paid_payments, payment(9, 1, day=after(40), status="Pending")],
    )


def test_duplicate_payment_is_flagged_within_30_days_of_previous_payment(check):
    check(
        payables.duplicate_payments,
        [(2, 1, 1, 100, 30, False, True), (4, 3, 1, 100, 0, True, False)],
        orders=[order(1), order(2, supplier_id=2)],
        lines=[line(1, 1), line(2, 1, article=" HAMMER"), line(3, 2)],
        payments=[
            payment(1, 1),
            payment(2, 2, day=after(30)),
            payment(3, 1, day=after(61), invoice=None),
            payment(4, 1, day=after(61), invoice=None),
            payment(5, 3),
            payment(6, 1, 0),
            payment(7, 1, 0),
        ],
    )


def test_split_orders_are_flagged_when_total_reaches_limit_within_seven_days(check):
    orders_by_supplier = {
        1: [(0, 49_999), (6, 1)],
        2: [(0, 49_999), (7, 1)],
        3: [(0, 49_998), (1, 1)],
        4: [(0, 50_000), (1, 1)],
    }
    check(
        payables.split_orders,
        [(1, "Tools", MARCH_DATE, after(6), 2, 50_000)],
        orders=[
            order(10 * supplier_id + day, supplier_id, total, after(day))
            for supplier_id, orders in orders_by_supplier.items()
            for day, total in orders
        ],
    )


def test_outliers_differ_from_median_by_factor_of_at_least_20(check):
    amounts = [5, 6, 100, 100, 100, 101, 101, 101, 1999, 2000, 0]
    undersized_group = [
        line(20 + index, 1, amount, "Saw")
        for index, amount in enumerate([1] * 8 + [999])
    ]
    check(
        payables.line_amount_outliers,
        [(0, "hammer", 5, 100, 10), (9, "hammer", 2000, 100, 10)],
        lines=[
            *(line(line_id, 1, amount) for line_id, amount in enumerate(amounts)),
            *undersized_group,
        ],
    )


def test_audit_sample_includes_payment_when_running_total_equals_sampling_point(check):
    check(
        payables.audit_sample_payments,
        [(1, 1, 250_000, 1), (4, 749_999, 1_000_000, 3)],
        payments=[
            payment(payment_id, 1, amount)
            for payment_id, amount in enumerate([249_999, 1, -7, 1, 749_999, 249_999])
        ],
    )


def test_monthly_spend_fills_missing_months_and_resets_ytd_in_january(check):
    november = date(2021, 11, 30)
    january = date(2022, 1, 1)
    check(
        spend.supplier_monthly_spend,
        [
            (1, date(2021, 11, 1), 2, 30, None, 30),
            (1, date(2021, 12, 1), 0, 0, -30, 30),
            (1, january, 1, 5, 5, 5),
        ],
        orders=[
            order(1, 1, 10, november),
            order(2, 1, 20, november),
            order(3, 1, 5, january),
        ],
    )


def test_subtotals_cover_all_eight_grouping_sets(check):
    status_subtotals = [
        ("Open", 2, 2, 30, 20),
        ("Closed", 1, 1, 5, 5),
        (None, 3, 2, 35, 20),
    ]
    check(
        spend.spend_subtotals,
        [
            (year, category, *subtotal)
            for year in ("2022", None)
            for category in ("Tools", None)
            for subtotal in status_subtotals
        ],
        orders=[
            order(1, 1, 10),
            order(2, 2, 20, category="Tools, urgent"),
            order(3, 1, 5, status="Closed"),
        ],
    )


def test_spend_classes_change_at_exactly_80_and_95_percent(check):
    total_by_supplier = {1: 79, 2: 1, 3: 0}
    check(
        spend.supplier_spend_classes,
        [
            (1, 80, 1, 0.8, "A"),
            (4, 15, 2, 0.95, "B"),
            (5, 4, 3, 0.99, "C"),
            (2, 1, 4, 1.0, "C"),
        ],
        orders=[
            *(
                order(supplier_id, supplier_id, total)
                for supplier_id, total in total_by_supplier.items()
            ),
            order(4, 4, 15, date(2022, 1, 1)),
            order(5, 5, 4),
            order(6, 1, 1, CUTOFF_DATE),
            order(7, 2, 500, after(1, CUTOFF_DATE)),
        ],
    )


def test_top_orders_exclude_uninvoiced_orders_and_break_ties_by_ref(check):
    check(
        spend.top_orders_per_supplier,
        [(1, 1, ref(4), MARCH_DATE, 60, 0), (1, 2, ref(2), MARCH_DATE, 50, 1)],
        orders=[
            order(1, total=99),
            order(2, total=50),
            order(3, total=50),
            order(4, total=60),
        ],
        lines=[line(order_no, order_no) for order_no in (1, 2, 3, 4)],
        payments=[
            payment(1, 2),
            payment(2, 2),
            payment(3, 3),
            payment(4, 4, invoice=None),
        ],
    )


def test_article_pairs_require_at_least_five_shared_orders(check):
    order_articles = [
        (order_no, article)
        for order_no in range(5)
        for article in ("Nails", " hammer", "HAMMER")
    ]
    order_articles += [(order_no, "Saw") for order_no in (0, 1, 2, 3, 5)]
    lines = [
        line(line_id, order_no, article=article)
        for line_id, (order_no, article) in enumerate(order_articles)
    ]
    check(
        spend.articles_ordered_together,
        [("hammer", "nails", 5, 5, 5, 1.2)],
        lines=[
            *lines,
            line(98, 4, article="Saw", status="Cancelled"),
            line(99, 6, status="Cancelled"),
        ],
    )


def test_identity_groups_link_transitively_by_name_email_and_phone(check):
    check(
        linkage.supplier_identity_groups,
        [
            (1, 1, 4, 30),
            (2, 1, 4, 30),
            (3, 1, 4, 30),
            (4, 1, 4, 30),
            (5, 5, 1, 0),
            (6, 6, 1, 0),
        ],
        suppliers=[
            supplier(1, "Acme "),
            supplier(2, "ACME", email="desk@firm.example"),
            supplier(3, "Third", email=" DESK@firm.example", mobile="211 2222"),
            supplier(4, "Fourth", phone="2112222"),
            supplier(5, "Fifth", email="", phone=" "),
            supplier(6, "Sixth", email="", phone=" "),
        ],
        orders=[order(1, 1, 10), order(2, 4, 20)],
    )


def test_invoice_groups_link_transitively_by_non_null_refs(check):
    invoices = [(1, "A"), (2, "A"), (2, "B"), (3, "B"), (3, None), (4, None), (5, "a")]
    paid_payments = [
        payment(payment_id, line_id, invoice=invoice)
        for payment_id, (line_id, invoice) in enumerate(invoices)
    ]
    check(
        linkage.shared_invoice_groups,
        [(ref(order_no), ref(1), 3, 507, 7) for order_no in (1, 2, 3)],
        lines=[line(order_no, order_no) for order_no in range(1, 6)],
        payments=[*paid_payments, payment(9, 1, 7, status="Pending", invoice="C")],
    )


def test_similar_names_have_edit_distance_at_most_two(check):
    check(
        linkage.similar_supplier_names,
        [("ACME", "ACNE", 1), ("ACME", "CAME", 2)],
        suppliers=[
            supplier(*id_and_name)
            for id_and_name in enumerate(["Acme", " ACME", "acne", "CAME", "ACME LTD"])
        ],
    )


def test_required_fields_depend_on_row_kind(check):
    check(
        quality.check_required,
        [
            (1, "supp_email", "suppliers"),
            (1, "order_date", "purchase_orders"),
            (2, "invoice_date", "invoice_payments"),
        ],
        feed=[
            feeds.header(1, 1, supp_email="", order_date=None, order_description=" "),
            feeds.line(2, 1, invoice_date=""),
            feeds.line(3, 1, invoice_reference="", invoice_date=None),
            feeds.header(4, 1, order_total_amount="", order_date=None),
        ],
    )


def test_type_check_allows_max_length_and_one_kind_of_typo(check):
    check(
        quality.check_types,
        [
            (2, "supplier_name", "too_wide", "é" * 101),
            (2, "order_date", "bad_date", "29/02/2022"),
            (4, "order_line_amount", "bad_amount", "S,ooo"),
        ],
        feed=[
            feeds.header(1, 1, supplier_name="é" * 100, order_date="29/02/2020"),
            feeds.header(2, 1, supplier_name="é" * 101, order_date="29/02/2022"),
            feeds.line(3, 1, order_line_amount="1,S00"),
            feeds.line(4, 1, order_line_amount="S,ooo"),
        ],
    )


def test_status_must_exactly_match_an_allowed_value_for_its_table(check):
    check(
        quality.check_status,
        [
            ("order_staging", "1", "order_status", "Received"),
            ("order_staging", "2", "invoice_status", "paid"),
            ("purchase_orders", ref(2), "order_status", "Open "),
            ("order_lines", "7", "order_status", "Open"),
            ("invoice_payments", "8", "invoice_status", "Held"),
        ],
        feed=[
            feeds.header(1, 1, order_status="Received"),
            feeds.line(2, 1, invoice_status="paid"),
            feeds.line(
                3, 1, order_status="", invoice_reference=None, invoice_status="?"
            ),
        ],
        orders=[order(1), order(2, status="Open ")],
        lines=[line(7, 1, status="Open")],
        payments=[payment(8, 7, status="Held")],
    )


def test_email_requires_dot_after_at_sign(check):
    check(
        quality.check_email,
        [("order_staging", "1", "a.b@c"), ("suppliers", "5", "nobody.example")],
        feed=[
            feeds.header(seq, 1, supp_email=email)
            for seq, email in enumerate(["@.", "a.b@c", ""])
        ],
        suppliers=[supplier(4), supplier(5, email="nobody.example")],
    )


def test_duplicate_keys_match_on_repaired_amount_and_exact_text(check):
    check(
        quality.check_unique,
        [
            ("suppliers", "supplier_key", 1, 3, 2),
            ("order_lines", "line_key", 4, 6, 2),
            ("order_staging", "order_key", 1, 2, 2),
            ("order_staging", "line_key", 3, 4, 2),
        ],
        suppliers=[supplier(1, "ACME"), supplier(2, "Acme"), supplier(3, "ACME")],
        lines=[line(4, 1), line(5, 1, 101), line(6, 1)],
        feed=[
            feeds.header(1, 1),
            feeds.header(2, 1),
            *(
                feeds.line(seq, 1, order_line_amount=raw_amount)
                for seq, raw_amount in enumerate(["1,S00", "1500", "?", "?"], 3)
            ),
        ],
    )


def test_referential_integrity_checks_only_direct_parent(check):
    check(
        quality.check_references,
        [
            ("order_staging", "4", ref(7)),
            ("purchase_orders", ref(1), "1"),
            ("order_lines", "2", ref(5)),
            ("invoice_payments", "2", "9"),
        ],
        feed=[
            feeds.line(1, 1),
            feeds.line(2, 5),
            feeds.header(3, 5, order_date="?"),
            feeds.line(4, 7),
        ],
        orders=[order(1)],
        lines=[line(1, 1), line(2, 5)],
        payments=[payment(1, 2), payment(2, 9)],
    )
