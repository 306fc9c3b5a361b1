"""Exact breakdowns of order spend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.amounts import null_to_zero, total
from orderloom.functions.dates import REPORT_PERIOD, Period, month_sequence
from orderloom.functions.text import article, spend_category
from orderloom.operators.baskets import find_frequent_pairs
from orderloom.operators.keys import top_per_key
from orderloom.operators.ordering import OrderedGroups, running_count, running_sum
from orderloom.plans.joins import join_lines_to_payments
from orderloom.schema import CANCELLED

# A supplier qualifies for a class if all higher-ranked suppliers account for less than this percentage of total spend.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95


def aggregate_monthly_supplier_spend(orders: DataFrame) -> DataFrame:
    """Compute zero-filled monthly order counts and spend per supplier, with month-over-month change and YTD spend.

    The windows run over one row per month and share a single shuffle by supplier.
    """
    monthly_totals = orders.groupBy(
        "supplier_id", F.trunc("order_date", "month").alias("active_month")
    ).agg(F.count("*").alias("order_count"), total("order_total_amount").alias("spend"))
    next_active_month = F.lead("active_month").over(
        Window.partitionBy("supplier_id").orderBy("active_month")
    )
    has_orders = F.col("order_month") == F.col("active_month")
    gap_filled_totals = (
        monthly_totals.withColumn(
            "until", F.coalesce(F.add_months(next_active_month, -1), "active_month")
        )
        .withColumn("order_month", F.explode(month_sequence("active_month", "until")))
        .select(
            "supplier_id",
            "order_month",
            *(
                null_to_zero(F.when(has_orders, F.col(name))).alias(name)
                for name in ("order_count", "spend")
            ),
        )
    )
    supplier_window = Window.partitionBy("supplier_id").orderBy("order_month")
    ytd_window = Window.partitionBy("supplier_id", F.year("order_month")).orderBy(
        "order_month"
    )
    return gap_filled_totals.withColumns(
        {
            "spend_change": F.col("spend") - F.lag("spend").over(supplier_window),
            "year_to_date": F.sum("spend").over(ytd_window),
        }
    )


def build_spend_cube(orders: DataFrame) -> DataFrame:
    """Build a spend cube over year, category and status. Rolled-up dimensions are null.

    Orders are pre-aggregated per supplier so that the cube expands those aggregates rather than every order.
    """
    dimensions = {
        "order_year": F.year("order_date").cast("string"),
        "category": spend_category(F.col("order_description")),
        "order_status": F.col("order_status"),
    }
    return (
        orders.withColumns(dimensions)
        .groupBy(*dimensions, "supplier_id")
        .agg(
            F.count("*").alias("orders"),
            total("order_total_amount").alias("spend"),
            F.max("order_total_amount").alias("largest"),
        )
        .cube(*dimensions)
        .agg(
            F.sum("orders").alias("order_count"),
            F.count_distinct("supplier_id").alias("supplier_count"),
            total("spend").alias("spend"),
            F.max("largest").alias("largest_order"),
        )
    )


def assign_abc_classes(orders: DataFrame, period: Period = REPORT_PERIOD) -> DataFrame:
    """Rank suppliers with positive spend in the period, highest first, and assign ABC classes by cumulative share."""
    supplier_spend = (
        orders.filter(F.col("order_date").between(*period))
        .groupBy("supplier_id")
        .agg(total("order_total_amount").alias("spend"))
        .filter(F.col("spend") > 0)
    )
    ranking = OrderedGroups.of(
        supplier_spend.withColumn("descending", -F.col("spend")),
        [],
        ["descending", "supplier_id"],
    )
    total_spend = ranking.rows.agg(F.sum("spend")).scalar()
    ranked = ranking.with_running(
        spend_rank=running_count(), so_far=running_sum(F.col("spend"))
    ).rows

    def is_prior_share_below(percent: int) -> Column:
        return (F.col("so_far") - F.col("spend")) * 100 < F.col("all_spend") * percent

    spend_class = (
        F.when(is_prior_share_below(CLASS_A_PERCENT), "A")
        .when(is_prior_share_below(CLASS_B_PERCENT), "B")
        .otherwise("C")
    )
    return ranked.withColumn("all_spend", total_spend).select(
        "supplier_id",
        "spend",
        "spend_rank",
        (F.col("so_far").cast("double") / F.col("all_spend").cast("double")).alias(
            "cumulative_share"
        ),
        spend_class.alias("spend_class"),
    )


def get_top_orders_by_supplier(
    orders: DataFrame, lines: DataFrame, payments: DataFrame, top_n: int = 2
) -> DataFrame:
    """Return each supplier's ``top_n`` invoiced orders by total amount."""
    invoice_counts = (
        join_lines_to_payments(lines, payments)
        .groupBy("order_ref")
        .agg(F.count_distinct("invoice_reference").alias("invoice_count"))
    )
    sort_columns = [F.desc("order_total_amount"), "order_ref"]
    top_orders = top_per_key(
        orders.join(invoice_counts, "order_ref"), ["supplier_id"], sort_columns, top_n
    )
    return top_orders.select(
        "supplier_id",
        "row_num",
        "order_ref",
        "order_date",
        "order_total_amount",
        "invoice_count",
    )


def find_frequent_article_pairs(lines: DataFrame, min_orders: int = 5) -> DataFrame:
    """Return article pairs that co-occur in at least ``min_orders`` orders, with their lift."""
    basket_items = lines.filter(F.col("order_status") != CANCELLED).select(
        F.col("order_parent_ref").alias("basket"),
        article(F.col("order_description")).alias("item"),
    )
    return find_frequent_pairs(basket_items, min_orders).toDF(
        "article_a", "article_b", "pair_orders", "orders_a", "orders_b", "lift"
    )
