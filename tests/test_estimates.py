"""Check that sketch-based estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from orderloom.definitions import build_sql_definition
from orderloom.plans.quality.queries import frequent_line_descriptions
from orderloom.plans.spend.queries import (
    approx_invoice_quantiles,
    approx_period_distincts,
)
from tests.support import DuckDBReference, rows_of


@pytest.fixture(params=["large sample", "awkward_dir", "empty_dir"])
def data_dir(request, samples) -> str:
    return (
        str(samples / "sf0.1")
        if request.param == "large sample"
        else request.getfixturevalue(request.param)
    )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact_rows = DuckDBReference(data_dir).rows(f"""
        WITH facts AS (
            SELECT *, date_trunc('month', invoice_date)::DATE AS month FROM ({build_sql_definition("payment_facts")})
        )
        SELECT month, count(*),
               count(DISTINCT supplier_id), count(DISTINCT order_ref), count(DISTINCT invoice_reference),
               (SELECT count(DISTINCT supplier_id) FROM facts WHERE year(month) = year(f.month) AND month <= f.month)
        FROM facts f GROUP BY month ORDER BY month
        """)
    for approx_row, exact_row in zip(
        sorted(rows_of(approx_period_distincts(spark, data_dir))),
        exact_rows,
        strict=True,
    ):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.03, abs=1)


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    exact_rows = DuckDBReference(data_dir).rows(
        "SELECT year(invoice_date), invoice_status, list_sort(list(invoice_amount)) FROM invoice_payments GROUP BY ALL"
    )
    approx_rows = sorted(rows_of(approx_invoice_quantiles(spark, data_dir)))
    for approx_row, (year, status, amounts) in zip(
        approx_rows, sorted(exact_rows), strict=True
    ):
        assert approx_row[:3] == (year, status, len(amounts))
        rank_tolerance = 0.001 * len(amounts) + 1
        for quantile, amount in zip((0.5, 0.9, 0.99), approx_row[3:], strict=True):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * len(amounts)
                <= max_rank + rank_tolerance
            )


def test_frequent_article_counts_are_within_tolerance(spark, data_dir):
    exact_counts = dict(DuckDBReference(data_dir).rows("""
            SELECT lower(trim(order_description, ' ')) AS article, count(*) FROM order_staging
            WHERE length(order_ref) > 12 AND article <> '' GROUP BY article
            """))
    total_lines = sum(exact_counts.values())
    approx_counts = dict(rows_of(frequent_line_descriptions(spark, data_dir)))
    assert {
        article
        for article, count in exact_counts.items()
        if count >= 0.005 * total_lines
    } <= set(approx_counts)
    for article, estimate in approx_counts.items():
        assert exact_counts[article] >= 0.004 * total_lines
        assert abs(estimate - exact_counts[article]) <= 0.001 * total_lines
