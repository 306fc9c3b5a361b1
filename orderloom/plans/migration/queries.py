"""Dry-run migrations: each runs on a temporary copy of a dataset's tables and leaves the dataset unchanged."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.keys import union_all
from orderloom.plans.migration import audit
from orderloom.plans.migration.catch_up import (
    recover_invoices,
    replay_quarantined_lines,
)
from orderloom.plans.migration.load import (
    DeliveryRefused,
    compute_control_totals,
    migrate,
    migrate_strictly,
    prepare_load,
    build_quarantine_write,
)
from orderloom.plans.migration.plan import LoadPlan
from orderloom.plans.migration.withdrawal import (
    format_rollback_outcomes,
    roll_back_load,
)
from orderloom.schema import (
    LINES,
    NEXT_STAGING,
    ORDERS,
    PAYMENTS,
    STAGING,
    STORED_TABLES,
    SUPPLIERS,
    Table,
)
from orderloom.session import run_concurrently, sized_for
from orderloom.sources.dataset import Dataset
from orderloom.sources.warehouse import LOAD_COLUMN, Warehouse


def migrate_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed and return the supplier table, with cleaned contact numbers and new ids."""
    return _load_through_table(SUPPLIERS, Dataset(spark, data_dir))


def migrate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed's headers and return the order table, with parsed values and supplier ids."""
    return _load_through_table(ORDERS, Dataset(spark, data_dir))


def migrate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed and return the deduplicated line table, with repaired amounts and new ids."""
    return _load_through_table(LINES, Dataset(spark, data_dir))


def migrate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full load and return the payment table, with one payment added per new invoiced line."""
    return _load_through_table(PAYMENTS, Dataset(spark, data_dir))


def _load_through_table(table: Table, data: Dataset) -> DataFrame:
    tables_to_load = STORED_TABLES[: STORED_TABLES.index(table) + 1]
    warehouse = Warehouse.copy_of(data, tables_to_load)
    migrate(warehouse, data.staging, STAGING.name, tables_to_load)
    return warehouse.read(table)


def migrate_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load into an empty warehouse and join each line to its order, supplier and payment."""
    warehouse = Warehouse(spark).create_tables()
    migrate(warehouse, Dataset(spark, data_dir).staging, STAGING.name)
    loaded = warehouse.stored()
    orders = loaded.orders.join(loaded.suppliers, "supplier_id").withColumnRenamed(
        "order_ref", "order_parent_ref"
    )
    return (
        loaded.lines.join(loaded.payments, "order_line_id", "left")
        .join(orders, "order_parent_ref")
        .select(
            "order_line_id",
            "order_ref",
            "order_line_amount",
            "order_date",
            "supplier_id",
            "supplier_name",
            "payment_id",
            "invoice_amount",
        )
    )


def migrate_next_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both deliveries in order, rerun the second, and return the control totals of each run."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.copy_of(data)
    deliveries = (STAGING, NEXT_STAGING, NEXT_STAGING)
    load_ids = [
        migrate(warehouse, data.read(delivery), delivery.name)
        for delivery in deliveries
    ]
    return compute_control_totals(warehouse, *load_ids)


def migrate_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt an atomic load of each delivery on its own copy, and return row counts before and after."""
    data = Dataset(spark, data_dir)

    def try_load(delivery: Table) -> DataFrame:
        warehouse = Warehouse.copy_of(data)
        try:
            load_id = migrate_strictly(warehouse, data.read(delivery), delivery.name)
        except DeliveryRefused:
            load_id = None
        return compute_control_totals(warehouse, load_id).select(
            F.lit(delivery.name).alias("delivery"),
            "table_name",
            F.lit(load_id is not None).alias("accepted"),
            (F.col("rows_after") - F.col("rows_added")).alias("rows_before"),
            "rows_after",
        )

    # The loads share the session config, so size it for both before either starts.
    with sized_for(
        spark,
        sum(
            data.read(table).count()
            for table in (STAGING, NEXT_STAGING, SUPPLIERS, ORDERS, LINES)
        ),
    ):
        return union_all(
            run_concurrently(
                spark,
                [partial(try_load, delivery) for delivery in (STAGING, NEXT_STAGING)],
            )
        )


def migrate_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load between lines and payments, recover it in a second run, and return the added lines."""
    data = Dataset(spark, data_dir)
    first_run = Warehouse.copy_of(data)
    load_id = prepare_load(first_run, data.staging, STAGING.name)
    first_run.publish(load_id, only=(SUPPLIERS, ORDERS, LINES))

    second_run = Warehouse(spark, first_run.folder.location).recover()
    added_lines = second_run.read_with_load(LINES).filter(F.col(LOAD_COLUMN) == load_id)
    return added_lines.join(
        second_run.read_with_load(PAYMENTS), [LOAD_COLUMN, "order_line_id"], "left"
    ).select(
        "order_line_id",
        "order_ref",
        "order_line_amount",
        "payment_id",
        "invoice_reference",
        "invoice_amount",
    )


def migrate_row_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each feed row as added, stored, repeated, ignored or rejected, and quarantine the rejected rows."""
    data = Dataset(spark, data_dir)
    plan = LoadPlan(data.staging, data.stored((SUPPLIERS, ORDERS, LINES)))
    warehouse = Warehouse(spark)
    warehouse.commit(build_quarantine_write(warehouse, plan.rejected(), STAGING.name))
    return audit.classify_row_outcomes(plan)


def rejects_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows and amounts the load would reject by supplier, to show whom to ask for corrections."""
    data = Dataset(spark, data_dir)
    return audit.summarize_rejects_by_supplier(
        LoadPlan(data.staging, data.stored((SUPPLIERS, ORDERS, LINES)))
    )


def conflicting_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order updates that the load discards because it keeps only the first header."""
    data = Dataset(spark, data_dir)
    return audit.find_header_conflicts(
        LoadPlan(data.staging, data.stored((SUPPLIERS, ORDERS)))
    )


def substituted_invoice_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new payments that are incorrect because a malformed invoice amount fell back to the line amount."""
    data = Dataset(spark, data_dir)
    return audit.find_substituted_amounts(LoadPlan(data.staging, data.stored()))


def recover_lost_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, then backfill and return the invoices it dropped because their line already existed."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.copy_of(data)
    migrate(warehouse, data.staging, STAGING.name)
    return recover_invoices(warehouse, data.staging).select(
        "order_line_id",
        "invoice_reference",
        "src_seq",
        "invoice_date",
        "invoice_status",
        "invoice_amount",
    )


def replay_orphan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both deliveries, then replay lines from the first that were quarantined for a missing order."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.copy_of(data)
    for delivery in (STAGING, NEXT_STAGING):
        migrate(warehouse, data.read(delivery), delivery.name)
    return replay_quarantined_lines(warehouse, STAGING.name)


def withdraw_delivery(
    spark: SparkSession, data_dir: str, rollback_delivery: Table = STAGING
) -> DataFrame:
    """Load both deliveries, roll one back, reload any later one, and report the removed, kept and reloaded rows."""
    data = Dataset(spark, data_dir)
    deliveries = [STAGING, NEXT_STAGING]
    warehouse = Warehouse.copy_of(data)
    load_ids = {
        delivery: migrate(warehouse, data.read(delivery), delivery.name)
        for delivery in deliveries
    }
    outcomes = [roll_back_load(warehouse, load_ids[rollback_delivery])]
    for later_delivery in deliveries[deliveries.index(rollback_delivery) + 1 :]:
        load_id = migrate(warehouse, data.read(later_delivery), later_delivery.name)
        for table in STORED_TABLES:
            reloaded = warehouse.written_by(table, load_id).withColumn(
                "outcome", F.lit("reloaded")
            )
            outcomes.append(format_rollback_outcomes(table, reloaded))
    return union_all(outcomes)
