"""Forecast order spend per category."""

from __future__ import annotations

import calendar
import math
from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.amounts import total
from orderloom.functions.text import spend_category
from orderloom.plans.models.fitting import STABLE_DIGITS
from orderloom.schema import MONEY_TOTAL
from orderloom.sources.scratch import materialize

HALF_LIFE_MONTHS = 18

# A period counts as active if it averages at least this fraction of the typical monthly order count.
_LOW_ACTIVITY_RATIO = 0.1
# Log-scale standard deviations of the prior on annual trend and seasonality, and of the monthly noise.
_USUAL_EFFECT, _MONTHLY_NOISE = 0.2, 0.1
_TREND_YEARS = 5
_OUTLIER_DEVIATIONS = 2.5
_IRLS_ITERATIONS = 20
_Z_80_PERCENT = 1.2816


class OrderHistory(NamedTuple):
    """Observed months, indexed from year 0, with the order count and elapsed fraction of each."""

    months: np.ndarray
    orders: np.ndarray
    elapsed: np.ndarray

    @property
    def last(self) -> int:
        return int(self.months[-1])

    @property
    def recency(self) -> np.ndarray:
        return 0.5 ** ((self.last - self.months) / HALF_LIFE_MONTHS)


def forecast_spend(
    orders: DataFrame, horizon: int = 3, as_of: date | None = None
) -> DataFrame:
    """Forecast spend per category for the months after ``as_of``, with a nominal 80% prediction interval.

    The model trains on all orders up to ``as_of``; ``later_orders`` counts the rest. ``as_of`` defaults to
    the last day of the active ordering period, which is robust to a few orders with a mistyped year.

    Individual large orders make monthly spend too noisy to estimate trend and seasonality per category, so
    both are fitted to the total monthly order count. Each category then gets a single level: its spend per
    unit of that activity. Both fits downweight outlier months. The interval includes the category's
    variance but not the error in the activity estimate, so it tends to be too narrow.
    """
    as_of = as_of or _find_active_period_end(orders)
    monthly = materialize(_aggregate_monthly_spend(orders, as_of), "monthly-spend")
    history = _build_order_history(monthly, as_of)
    coefs = _fit_activity(history)

    month = F.col("month")
    angle = month % 12 * (math.pi / 6)
    terms = ((month - history.last) / 12, F.sin(angle), F.cos(angle))
    activity = F.exp(sum(float(coef) * term for coef, term in zip(coefs, terms)))
    expected = F.col("level") * activity
    margin = _Z_80_PERCENT * F.sqrt(
        F.col("scatter") * activity + F.col("level_variance") * activity**2
    )
    return (
        _fit_levels(monthly, history, coefs)
        .withColumn(
            "month",
            F.explode(
                F.sequence(F.lit(history.last + 1), F.lit(history.last + horizon))
            ),
        )
        .select(
            "category",
            F.make_date(F.floor(month / 12), month % 12 + 1, F.lit(1)).alias(
                "forecast_month"
            ),
            expected.cast(MONEY_TOTAL).alias("forecast_spend"),
            F.greatest(expected - margin, F.least(expected, F.lit(0.0)))
            .cast(MONEY_TOTAL)
            .alias("low_spend"),
            (expected + margin).cast(MONEY_TOTAL).alias("high_spend"),
            "active_months",
            "later_orders",
        )
    )


def _month_index() -> Column:
    return F.year("order_date") * 12 + F.month("order_date") - 1


def _find_active_period_end(orders: DataFrame) -> date:
    """Return the last order date in the active period. Collects at most one row per month to the driver."""
    by_month = orders.filter("order_date IS NOT NULL").groupBy(_month_index())
    rows = sorted(
        by_month.agg(F.count("*"), F.max(F.dayofmonth("order_date"))).collect()
    )
    if not rows:
        return date.min
    months, counts, days = np.array(rows).T
    _, end_idx = _find_active_span(months, counts)
    return date(months[end_idx] // 12, months[end_idx] % 12 + 1, days[end_idx])


def _find_active_span(months: np.ndarray, counts: np.ndarray) -> tuple[int, int]:
    """Return the start and end indices of the span whose order count most exceeds the low-activity threshold."""
    cumulative_counts = np.cumsum(counts)
    q1_idx, median_idx, q3_idx = np.searchsorted(
        cumulative_counts, cumulative_counts[-1] * np.array([0.25, 0.5, 0.75])
    )
    threshold = (
        _LOW_ACTIVITY_RATIO
        * counts[q1_idx : q3_idx + 1].sum()
        / (months[q3_idx] - months[q1_idx] + 1)
    )
    excess = cumulative_counts - threshold * months
    return np.argmin((excess - counts)[: median_idx + 1]), median_idx + np.argmax(
        excess[median_idx:]
    )


def _aggregate_monthly_spend(orders: DataFrame, as_of: date) -> DataFrame:
    """Aggregate orders by category and month, grouping orders after ``as_of`` under a null month."""
    category = spend_category(F.col("order_description"))
    month = F.when(
        F.col("order_date") <= F.lit(as_of.isoformat()).cast("date"), _month_index()
    )
    return orders.groupBy(category.alias("category"), month.alias("month")).agg(
        F.count("*").alias("orders"),
        total("order_total_amount").cast("double").alias("spend"),
        F.sum(F.col("order_total_amount").cast("double") ** 2).alias("squared_totals"),
    )


def _build_order_history(monthly: DataFrame, as_of: date) -> OrderHistory:
    """Build the monthly order counts, zero-filling missing months only from the start of the active period."""
    counts = dict(
        monthly.filter("month IS NOT NULL")
        .groupBy("month")
        .agg(F.sum("orders"))
        .collect()
    )
    first_month = last_month = as_of.year * 12 + as_of.month - 1
    if counts:
        first_month = sorted(counts)[
            _find_active_span(*np.array(sorted(counts.items())).T)[0]
        ]
    months = np.array(sorted({*counts, *range(first_month, last_month + 1)}))
    elapsed = np.where(
        months == last_month,
        as_of.day / calendar.monthrange(as_of.year, as_of.month)[1],
        1.0,
    )
    return OrderHistory(
        months, np.array([counts.get(month, 0) for month in months]), elapsed
    )


def _build_design_matrix(history: OrderHistory) -> np.ndarray:
    """Build trend and seasonal features. The trend saturates in the distant past to limit outlier leverage."""
    angle = history.months % 12 * (math.pi / 6)
    years = _TREND_YEARS * np.tanh((history.months - history.last) / 12 / _TREND_YEARS)
    return np.column_stack([years, np.sin(angle), np.cos(angle)])


def _fit_activity(history: OrderHistory) -> np.ndarray:
    """Fit trend and seasonality coefficients to log monthly order counts using robust ridge regression.

    The penalty shrinks coefficients toward zero until enough months support them, so one model handles any
    history length. Trend and seasonality change slowly, so their weights decay half as fast as those of the levels.
    """
    design = np.column_stack(
        [np.ones(len(history.months)), _build_design_matrix(history)]
    )
    log_orders = np.log(history.orders / history.elapsed + 0.5)
    precision = np.sqrt(history.recency) / (
        _MONTHLY_NOISE**2 + 1 / (history.orders + 0.5)
    )
    penalty = np.diag([0, 1, 1, 1]) / _USUAL_EFFECT**2
    coefs = np.array([np.median(log_orders), 0, 0, 0])
    for _ in range(_IRLS_ITERATIONS):
        squared_z_scores = (log_orders - design @ coefs) ** 2 / (
            _MONTHLY_NOISE**2 + np.exp(-design @ coefs)
        )
        weights = precision / (1 + squared_z_scores / _OUTLIER_DEVIATIONS**2)
        coefs = np.linalg.solve(
            design.T * weights @ design + penalty, design.T * weights @ log_orders
        )
    return coefs[1:].round(STABLE_DIGITS)


def _fit_levels(
    monthly: DataFrame, history: OrderHistory, coefs: np.ndarray
) -> DataFrame:
    """Estimate each category's spend (``level``) and variance (``scatter``) per unit of activity.

    Recent months get more weight. The level is a Huber estimate: outlier months are downweighted by their distance
    from the category median. Months without orders contribute nothing to a category's sums, so they need no rows.
    """
    weights = history.recency
    exposures = np.exp(_build_design_matrix(history) @ coefs) * history.elapsed
    total_weight = float(weights.sum())
    total_exposure = float(weights @ exposures)
    # Small enough to broadcast: at most one row per month.
    months = monthly.sparkSession.range(1).select(
        F.inline(
            F.arrays_zip(
                *(F.lit(values) for values in (history.months, weights, exposures))
            )
        )
    )
    weighted = monthly.join(
        F.broadcast(months.toDF("month", "weight", "exposure")), "month", "left"
    )

    weight = F.col("weight")
    exposure = F.col("exposure")
    window = Window.partitionBy("category")
    rate = F.col("spend") / exposure
    weighted = weighted.withColumn("usual", F.median(rate).over(window)).withColumn(
        "off", F.abs(rate - F.col("usual"))
    )
    threshold = _OUTLIER_DEVIATIONS * (F.abs("usual") + F.median("off").over(window))
    weighted = weighted.withColumn(
        "doubt",
        F.when(F.col("off") > threshold, 1 - threshold / F.col("off")).otherwise(0.0),
    )

    orders, spend, squared_totals = (
        F.sum(weight * F.col(name)) for name in ("orders", "spend", "squared_totals")
    )
    monthly_variance = (
        F.sum(weight * F.col("spend") * rate) - spend**2 / total_exposure
    ) / total_weight
    # Even a stable category has sampling variance from which orders fall into a given month.
    sampling_variance = (
        squared_totals - F.try_divide(spend**2, orders)
    ) / total_exposure
    dispersion = F.greatest(monthly_variance, sampling_variance, F.lit(0.0))
    excluded_spend, excluded_exposure = (
        F.sum(weight * F.col("doubt") * F.col(name)) for name in ("spend", "exposure")
    )
    return weighted.groupBy("category").agg(
        F.coalesce(
            F.try_divide(spend - excluded_spend, total_exposure - excluded_exposure),
            F.lit(0.0),
        ).alias("level"),
        dispersion.alias("scatter"),
        (dispersion / total_exposure).alias("level_variance"),
        F.count("month").alias("active_months"),
        F.sum(F.when(F.isnull("month"), F.col("orders")).otherwise(0)).alias(
            "later_orders"
        ),
    )
