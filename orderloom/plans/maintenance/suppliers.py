"""Supplier upserts, deduplication and change history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.amounts import null_to_zero
from orderloom.functions.text import folded
from orderloom.operators.keys import last_per_key, skew_join
from orderloom.operators.ordering import OrderedGroups, running_count
from orderloom.plans.migration.feed import SUPPLIER_COLUMNS, normalize_feed
from orderloom.plans.migration.plan import LoadPlan, validate_suppliers
from orderloom.plans.migration.rules import is_valid
from orderloom.schema import ORDERS, SUPPLIERS, Table
from orderloom.sources.scratch import materialize
from orderloom.sources.warehouse import Warehouse, append

SUPPLIER_ID_MAP = Table.of(
    "supplier_id_map", old_supplier_id="bigint", supplier_id="bigint"
)
SUPPLIER_DETAIL_HISTORY = Table.of(
    "supplier_detail_history",
    supplier_name="string",
    supp_contact_name="string",
    version_no="bigint",
    supp_address="string",
    supp_contact_number="string",
    supp_email="string",
    valid_from="timestamp_ntz",
    valid_to="timestamp_ntz",
    row_count="bigint",
)

_PHONE_COLUMNS = ("supp_mobile_number", "supp_phone_number")
_DETAIL_COLUMNS = ("supp_address", *_PHONE_COLUMNS, "supp_email")


def upsert_details(warehouse: Warehouse, staging: DataFrame) -> DataFrame:
    """Upsert each supplier's details from its latest valid feed row.

    Returns the ``supplier_id`` and ``outcome`` of the rows that were ``updated`` or ``inserted``. New
    suppliers get the ids that a load of the same feed would assign.
    """
    plan = LoadPlan(staging, warehouse.recover().stored([SUPPLIERS]))
    distinct_suppliers = staging.groupBy(*SUPPLIER_COLUMNS).agg(
        F.max("src_seq").alias("src_seq")
    )
    valid = validate_suppliers(normalize_feed(distinct_suppliers)).filter(is_valid())
    latest = last_per_key(
        valid.select(
            "src_seq", *SUPPLIERS.key, F.struct(*_DETAIL_COLUMNS).alias("latest")
        ),
        SUPPLIERS.key,
    )

    existing_suppliers = plan.stored.suppliers.withColumn("outcome", F.lit("updated"))
    new_suppliers = SUPPLIERS.conform(plan.new_rows(SUPPLIERS)).withColumn(
        "outcome", F.lit("inserted")
    )
    changes = (
        skew_join(existing_suppliers.unionByName(new_suppliers), latest, SUPPLIERS.key)
        .filter(
            (F.col("outcome") == "inserted")
            | (F.struct(*_DETAIL_COLUMNS) != F.col("latest"))
        )
        .select("supplier_id", *SUPPLIERS.key, "latest.*", "outcome")
    )
    changes = materialize(changes, "supplier-changes")
    warehouse.commit(warehouse.upsert(SUPPLIERS, changes))
    return changes.select("supplier_id", "outcome")


def merge_duplicates(warehouse: Warehouse) -> DataFrame:
    """Merge suppliers whose keys differ only in case, spacing or punctuation into the one with the lowest id.

    The surviving record's null phone numbers are filled from the oldest duplicate that has a value, and
    orders are reassigned to it. Suppliers, orders and the id map are updated in one commit. Returns the
    mapping from each retired ``old_supplier_id`` to the surviving ``supplier_id``.
    """
    name, contact = (folded(F.col(column)) for column in SUPPLIERS.key)
    blank_key_id = F.when((name == "") | (contact == ""), F.col("supplier_id"))
    suppliers = (
        warehouse.recover()
        .read(SUPPLIERS)
        .withColumn("likeness", F.concat_ws(" ", name, contact, blank_key_id))
    )

    def first_non_null(column: str) -> Column:
        return F.min_by(
            column, F.when(F.col(column).isNotNull(), F.col("supplier_id"))
        ).alias(column)

    duplicate_groups = (
        suppliers.groupBy("likeness")
        .agg(
            F.min("supplier_id").alias("survivor"),
            F.count("*").alias("members"),
            *map(first_non_null, _PHONE_COLUMNS),
        )
        .filter(F.col("members") > 1)
    )
    duplicates = materialize(
        skew_join(suppliers.drop(*_PHONE_COLUMNS), duplicate_groups, "likeness"),
        "duplicate-suppliers",
    )
    is_survivor = F.col("supplier_id") == F.col("survivor")
    id_map = duplicates.filter(~is_survivor).selectExpr(
        "supplier_id AS old_supplier_id", "survivor AS supplier_id"
    )

    orders = warehouse.read(ORDERS).withColumnRenamed("supplier_id", "old_supplier_id")
    retired_ids = id_map.selectExpr("old_supplier_id AS supplier_id")
    warehouse.commit(
        warehouse.exchange(ORDERS, retired_ids, orders.join(id_map, "old_supplier_id")),
        warehouse.exchange(
            SUPPLIERS, duplicates.select("supplier_id"), duplicates.filter(is_survivor)
        ),
        append(SUPPLIER_ID_MAP, id_map),
    )
    return id_map


def summarize_supplier_merge(
    suppliers: DataFrame, orders: DataFrame, id_map: DataFrame
) -> DataFrame:
    """Return each surviving supplier with its merged record count (including itself) and its order count."""
    duplicate_counts = id_map.groupBy("supplier_id").agg(F.count("*").alias("absorbed"))
    order_counts = orders.groupBy("supplier_id").agg(F.count("*").alias("orders"))
    return (
        suppliers.join(duplicate_counts, "supplier_id", "left")
        .join(order_counts, "supplier_id", "left")
        .select(
            *SUPPLIERS.columns,
            (null_to_zero("absorbed") + 1).alias("merged_count"),
            null_to_zero("orders").alias("order_count"),
        )
    )


def build_detail_history(staging: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each supplier's address, contact number and email, ordered by ``sent_at``.

    Consecutive rows with equal details form one version. Only its first row is kept, and its row count
    is derived from the next version's position, so even a heavily skewed supplier is spread over many tasks.
    """
    details = F.struct(
        *(name for name in SUPPLIER_COLUMNS if name not in SUPPLIERS.key)
    )
    feed = normalize_feed(staging).dropna(subset=[*SUPPLIERS.key, "sent_at"])
    detail_rows = feed.select(
        *SUPPLIERS.key, "sent_at", "src_seq", details.alias("details")
    )
    ordered_groups = OrderedGroups.of(
        detail_rows, SUPPLIERS.key, ["sent_at", "src_seq"]
    )
    row_counts = ordered_groups.rows.groupBy(*SUPPLIERS.key).agg(
        F.count("*").alias("rows")
    )
    versions = (
        ordered_groups.with_running(position=running_count())
        .with_previous("before", F.col("details"))
        .keep(~F.col("details").eqNullSafe(F.col("before")))
        .with_running(version_no=running_count())
        .with_next("following", F.struct("sent_at", "position"))
    )
    return SUPPLIER_DETAIL_HISTORY.conform(
        skew_join(versions.rows, row_counts, SUPPLIERS.key).select(
            *SUPPLIERS.key,
            "version_no",
            "details.*",
            F.col("sent_at").alias("valid_from"),
            F.col("following.sent_at").alias("valid_to"),
            (
                F.coalesce("following.position", F.col("rows") + 1) - F.col("position")
            ).alias("row_count"),
        )
    )
