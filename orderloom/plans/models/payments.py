"""Predict which payments will be pending and the lag from an order to its first invoice."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.amounts import null_to_zero
from orderloom.functions.text import spend_category
from orderloom.operators.keys import skew_join
from orderloom.plans.joins import join_lines_to_payments, join_orders_to_payments
from orderloom.plans.models.fitting import (
    TRAINING_CUT_OFF,
    fit_probability,
    deterministic_sum,
)
from orderloom.schema import OPEN, PENDING
from orderloom.sources.scratch import materialize

# Prior strength: the row count at which a group's own data has the same weight as the prior mean.
_RATE_PRIOR_ROWS = 50
_LAG_PRIOR_ROWS = {"category": 10, "supplier_id": 1}


def predict_pending_probability(
    orders: DataFrame,
    lines: DataFrame,
    payments: DataFrame,
    cut_off: date = TRAINING_CUT_OFF,
) -> DataFrame:
    """Predict the probability that each payment after the cut-off is pending, training on earlier payments.

    The model is a logistic regression on the payment's size, whether it is a partial payment, whether
    its order is open, and the historical pending rates of its supplier and category.
    """
    is_training = F.col("invoice_date") <= cut_off
    base_features = {
        "size": F.log1p(F.abs(F.col("invoice_amount").cast("double"))),
        "part_payment": (F.col("invoice_amount") < F.col("order_line_amount")).cast(
            "int"
        ),
        "order_open": (F.col("order_status") == OPEN).cast("int"),
    }
    examples = join_orders_to_payments(orders, lines, payments).select(
        "payment_id",
        "order_ref",
        "supplier_id",
        spend_category(F.col("order_description")).alias("category"),
        F.when(is_training, (F.col("invoice_status") == PENDING).cast("int")).alias(
            "pending"
        ),
        *(feature.alias(name) for name, feature in base_features.items()),
    )
    examples = materialize(
        _with_historical_pending_rates(materialize(examples, "payment-examples")),
        "payment-features",
    )
    features = [
        F.col(name) for name in (*base_features, "supplier_id_rate", "category_rate")
    ]
    score = fit_probability(examples.filter("pending IS NOT NULL"), features, "pending")
    return examples.filter("pending IS NULL").select(
        "payment_id", score.alias("pending_score")
    )


def _with_historical_pending_rates(examples: DataFrame) -> DataFrame:
    """Target-encode supplier and category as their smoothed pending rate minus the global rate.

    Each row's own order is excluded to prevent target leakage, since payments on an order share invoices.
    """
    training = examples.filter("pending IS NOT NULL")
    global_rate = training.agg(F.avg("pending")).first()[0] or 0.0
    counts = F.struct(F.count("*").alias("rows"), F.sum("pending").alias("pending"))
    for key in ("order_ref", "supplier_id", "category"):
        examples = skew_join(
            examples,
            training.groupBy(key).agg(counts.alias(f"{key}_tally")),
            key,
            "left",
        )

    def compute_excess_rate(key: str) -> Column:
        row_count, pending_count = (
            null_to_zero(f"{key}_tally.{name}")
            - null_to_zero(f"order_ref_tally.{name}")
            for name in ("rows", "pending")
        )
        return (pending_count - row_count * global_rate) / (
            row_count + _RATE_PRIOR_ROWS
        )

    rates = {
        f"{key}_rate": compute_excess_rate(key) for key in ("supplier_id", "category")
    }
    return examples.withColumns(rates).drop(
        "order_ref",
        "supplier_id",
        "category",
        "order_ref_tally",
        "supplier_id_tally",
        "category_tally",
    )


def predict_invoice_lags(
    orders: DataFrame,
    lines: DataFrame,
    payments: DataFrame,
    cut_off: date = TRAINING_CUT_OFF,
) -> DataFrame:
    """Predict the days to first invoice for each order dated after the cut-off.

    The log lag is modelled as a global mean plus a category effect plus a supplier effect.
    Effects based on few orders are shrunk toward zero, so an unseen supplier falls back to
    its category's lag. The log transform targets the typical lag rather than the long tail.
    """
    first_invoice_date = F.min("invoice_date").alias("invoice_date")
    first_invoices = (
        join_lines_to_payments(
            lines, payments.groupBy("order_line_id").agg(first_invoice_date)
        )
        .groupBy("order_ref")
        .agg(first_invoice_date)
    )
    categorised = orders.withColumn(
        "category", spend_category(F.col("order_description"))
    )
    log_lag = F.log1p(F.greatest(F.datediff("invoice_date", "order_date"), F.lit(0)))
    training = categorised.filter(F.col("order_date") <= cut_off).join(
        first_invoices, "order_ref"
    )
    # The sum and count per category and supplier are sufficient statistics for the effects.
    lag_stats = training.groupBy(*_LAG_PRIOR_ROWS).agg(
        deterministic_sum(log_lag).alias("log_lags"), F.count("*").alias("orders")
    )
    lag_stats = materialize(lag_stats, "lag-cells")

    global_mean = F.lit(
        lag_stats.agg(deterministic_sum(F.col("log_lags")) / F.sum("orders")).first()[0]
        or 0.0
    )
    lag_stats = lag_stats.withColumn("estimate", global_mean)
    scored = categorised.filter(F.col("order_date") > cut_off).withColumn(
        "estimate", global_mean
    )
    for key, prior_rows in _LAG_PRIOR_ROWS.items():
        residual = deterministic_sum(
            F.col("log_lags") - F.col("orders") * F.col("estimate")
        )
        effects = lag_stats.groupBy(key).agg(
            (residual / (F.sum("orders") + prior_rows)).alias("effect")
        )
        lag_stats = _with_effect(lag_stats, effects, key)
        scored = _with_effect(scored, effects, key)
    return scored.select("order_ref", F.expm1("estimate").alias("predicted_lag_days"))


def _with_effect(df: DataFrame, effects: DataFrame, join_key: str) -> DataFrame:
    joined = skew_join(df, effects, join_key, "left")
    return joined.withColumn(
        "estimate", F.col("estimate") + null_to_zero("effect")
    ).drop("effect")
