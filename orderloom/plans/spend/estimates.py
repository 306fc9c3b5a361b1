"""Approximate aggregates from fixed-size sketches, trading exact multi-pass results for a single pass."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.ordering import exact_quantiles
from orderloom.plans.joins import join_orders_to_payments
from orderloom.schema import MONEY
from orderloom.sources.scratch import materialize

QUANTILES = {
    "p50_amount": Fraction(1, 2),
    "p90_amount": Fraction(9, 10),
    "p99_amount": Fraction(99, 100),
}

_HLL_BITS = 14
_QUANTILE_ACCURACY = 1_000
_MAX_EXACT_DOUBLE_INT = 2.0**53


def estimate_monthly_distinct_counts(
    orders: DataFrame, lines: DataFrame, payments: DataFrame
) -> DataFrame:
    """Estimate distinct supplier, order and invoice counts per invoice month, with a standard error under 1%.

    The year-to-date estimate merges the monthly supplier HyperLogLog sketches, so payments are scanned once.
    """
    sketch_columns = {
        "supplier": "supplier_id",
        "order": "order_ref",
        "invoice": "invoice_reference",
    }
    monthly_sketches = (
        join_orders_to_payments(orders, lines, payments)
        .groupBy(F.trunc("invoice_date", "month").alias("invoice_month"))
        .agg(
            F.count("*").alias("payment_count"),
            *(
                F.hll_sketch_agg(column, _HLL_BITS).alias(name)
                for name, column in sketch_columns.items()
            ),
        )
    )
    ytd_window = Window.partitionBy(F.year("invoice_month")).orderBy("invoice_month")
    return monthly_sketches.select(
        "invoice_month",
        "payment_count",
        *(
            F.hll_sketch_estimate(name).alias(f"{name}_estimate")
            for name in sketch_columns
        ),
        F.hll_sketch_estimate(F.hll_union_agg("supplier").over(ytd_window)).alias(
            "supplier_estimate_ytd"
        ),
    )


def estimate_invoice_quantiles(payments: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of invoice amounts per year and status, without interpolation.

    The rank error is at most 0.1% of the group size. Spark's sketch uses doubles, so the rare
    groups whose estimates are too large to represent exactly as a double fall back to exact quantiles.
    """
    group_keys = ["invoice_year", "invoice_status"]
    amounts = payments.select(
        F.year("invoice_date").alias("invoice_year"), "invoice_status", "invoice_amount"
    )
    approx_quantiles = F.percentile_approx(
        F.col("invoice_amount").cast("double"),
        [float(q) for q in QUANTILES.values()],
        _QUANTILE_ACCURACY,
    )
    group_stats = amounts.groupBy(*group_keys).agg(
        F.count("*").alias("payment_count"), approx_quantiles.alias("estimates")
    )
    group_stats = materialize(group_stats, "quantiles")

    exceeds_precision = F.exists(
        "estimates", lambda estimate: F.abs(estimate) >= _MAX_EXACT_DOUBLE_INT
    )
    approx_result = group_stats.filter(~exceeds_precision).select(
        *group_keys,
        "payment_count",
        *(
            F.col("estimates")[index].cast("bigint").cast(MONEY).alias(name)
            for index, name in enumerate(QUANTILES)
        ),
    )
    if group_stats.filter(exceeds_precision).isEmpty():
        return approx_result
    exact_result = exact_quantiles(
        amounts.join(group_stats.filter(exceeds_precision), group_keys, "left_semi"),
        group_keys,
        "invoice_amount",
        QUANTILES,
    )
    return approx_result.unionByName(
        exact_result.withColumnRenamed("row_count", "payment_count")
    )
