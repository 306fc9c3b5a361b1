"""Transitive grouping of suppliers and orders by shared values, and fuzzy matching of supplier names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.amounts import total
from orderloom.functions.text import empty_to_null
from orderloom.operators.components import group_by_shared_tokens
from orderloom.operators.keys import skew_join
from orderloom.operators.similarity import find_similar_pairs
from orderloom.plans.joins import join_lines_to_payments
from orderloom.schema import PENDING
from orderloom.sources.scratch import materialize


def group_suppliers_by_firm(suppliers: DataFrame, orders: DataFrame) -> DataFrame:
    """Assign each supplier to a firm: the records transitively linked by a shared name, email or phone number."""
    identifiers = [
        ("name", F.upper(F.trim("supplier_name"))),
        ("email", F.upper(F.trim("supp_email"))),
        ("number", F.replace("supp_mobile_number", F.lit(" "))),
        ("number", F.replace("supp_phone_number", F.lit(" "))),
    ]
    tokens = F.array(
        *(
            F.concat(F.lit(f"{kind}:"), empty_to_null(value))
            for kind, value in identifiers
        )
    )
    roots = group_by_shared_tokens(
        suppliers.select(
            F.col("supplier_id").alias("member"), F.explode(tokens).alias("token")
        )
    )

    supplier_spend = orders.groupBy("supplier_id").agg(
        total("order_total_amount").alias("spend")
    )
    members = suppliers.join(
        roots.toDF("supplier_id", "root"), "supplier_id", "left"
    ).select("supplier_id", F.coalesce("root", "supplier_id").alias("group_id"))
    firm_totals = (
        members.join(supplier_spend, "supplier_id", "left")
        .groupBy("group_id")
        .agg(F.count("*").alias("group_size"), total("spend").alias("group_spend"))
    )
    return skew_join(members, firm_totals, "group_id").select(
        "supplier_id", "group_id", "group_size", "group_spend"
    )


def find_settlement_groups(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Return orders linked by shared invoices, with their group's size and invoiced and pending totals."""
    amount_aggs = [
        total("invoice_amount").alias("invoiced"),
        total("invoice_amount", F.col("invoice_status") == PENDING).alias("pending"),
    ]
    invoices = (
        join_lines_to_payments(lines, payments)
        .groupBy("order_ref", "invoice_reference")
        .agg(*amount_aggs)
    )
    invoices = materialize(invoices, "order-invoices")
    roots = group_by_shared_tokens(
        invoices.selectExpr("order_ref AS member", "invoice_reference AS token")
    )

    members = roots.union(roots.select("root", "root").distinct()).toDF(
        "order_ref", "group_ref"
    )
    order_totals = invoices.groupBy("order_ref").agg(
        total("invoiced").alias("invoiced"), total("pending").alias("pending")
    )
    group_totals = (
        members.join(order_totals, "order_ref")
        .groupBy("group_ref")
        .agg(
            F.count("*").alias("group_orders"),
            total("invoiced").alias("group_invoiced"),
            total("pending").alias("group_pending"),
        )
    )
    return skew_join(members, group_totals, "group_ref").select(
        "order_ref", *group_totals.columns
    )


def find_similar_supplier_names(suppliers: DataFrame) -> DataFrame:
    """Find supplier name pairs with an edit distance of 1 or 2, ignoring case and surrounding spaces."""
    names = suppliers.select(F.upper(F.trim("supplier_name")).alias("text"))
    return find_similar_pairs(names).toDF("name_a", "name_b", "distance")
