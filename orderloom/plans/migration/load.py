"""Run a load in lenient mode, which quarantines invalid rows, or in strict, all-or-nothing mode."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.amounts import total
from orderloom.operators.keys import first_per_new_key, union_all
from orderloom.plans.migration.plan import (
    LoadPlan,
    StrictPlan,
    format_rejected_rows,
    highest_id,
    has_null_key,
)
from orderloom.plans.migration.rules import AMBIGUOUS_SUPPLIER, is_valid
from orderloom.schema import (
    LINES,
    MONEY,
    MONEY_TOTAL,
    ORDERS,
    QUARANTINE,
    REF_LEN,
    STORED_TABLES,
    SUPPLIERS,
    Table,
)
from orderloom.sources.scratch import materialize, scratch_scope
from orderloom.sources.warehouse import LOAD_COLUMN, Warehouse, Write, append

REFUSALS = Table("refusals", QUARANTINE.fields, QUARANTINE.key)


class DeliveryRefused(Exception):
    """Raised when a strict load finds fatal rows. The rows are recorded in the ``refusals`` table."""


def prepare_load(
    warehouse: Warehouse,
    staging: DataFrame,
    delivery: str,
    tables: Sequence[Table] = STORED_TABLES,
    ref_len: int = REF_LEN,
    corrected: bool = False,
) -> str:
    """Validate a delivery and stage its new and rejected rows for publishing. Returns the load id."""
    plan = LoadPlan(staging, warehouse.recover().stored(tables), ref_len, corrected)
    with scratch_scope(warehouse.spark):
        return warehouse.prepare(
            *build_append_writes(plan),
            build_quarantine_write(warehouse, plan.rejected(), delivery),
        )


def migrate(
    warehouse: Warehouse,
    staging: DataFrame,
    delivery: str,
    tables: Sequence[Table] = STORED_TABLES,
    ref_len: int = REF_LEN,
    corrected: bool = False,
) -> str:
    """Append a delivery's new rows, parent tables first, and quarantine invalid rows under the delivery name.

    Any load left unfinished by an earlier run is completed first. The load is idempotent: rerunning
    a delivery changes neither the tables nor the quarantine. Returns the load id.
    """
    load_id = prepare_load(warehouse, staging, delivery, tables, ref_len, corrected)
    warehouse.publish(load_id)
    return load_id


def migrate_strictly(
    warehouse: Warehouse,
    staging: DataFrame,
    delivery: str,
    ref_len: int = REF_LEN,
    corrected: bool = False,
) -> str:
    """Load a whole delivery, or raise :class:`DeliveryRefused` and leave the four target tables unchanged."""
    plan = StrictPlan(staging, warehouse.recover().stored(), ref_len, corrected)
    with scratch_scope(warehouse.spark):
        fatal_rows = find_fatal_rows(plan)
        if fatal_rows.isEmpty():
            return warehouse.commit(*build_append_writes(plan))
        warehouse.commit(
            build_quarantine_write(warehouse, fatal_rows, delivery, REFUSALS)
        )
    raise DeliveryRefused(
        f"delivery {delivery} was refused; the table {REFUSALS.name} lists the rows at fault"
    )


def build_append_writes(plan: LoadPlan) -> list[Write]:
    return [append(table, plan.new_rows(table)) for table in plan.tables]


def build_quarantine_write(
    warehouse: Warehouse, rejected: DataFrame, delivery: str, table: Table = QUARANTINE
) -> Write:
    """Build an append of the rejected rows not already quarantined by an earlier load of the same delivery."""
    incoming = rejected.withColumn("delivery", F.lit(delivery))
    existing = warehouse.read_or_empty(table).filter(F.col("delivery") == delivery)
    return append(table, incoming.join(existing, list(table.key), "left_anti"))


def find_fatal_rows(plan: LoadPlan) -> DataFrame:
    """Return the raw rows that abort a strict load, with ``target_table`` and ``reason``.

    A row is fatal if its key or supplier lookup fails, or if it is invalid and the first occurrence
    of a new key. Validation errors in duplicates are harmless and ignored. The result is backed
    by scratch tables, so it is cheap to reuse.
    """
    fatal_parents = materialize(_find_fatal_parent_rows(plan), "fatal-parents")
    if isinstance(plan, StrictPlan) and fatal_parents.isEmpty():
        # The load may still succeed, so reuse the pass that assigns line ids to find invalid lines.
        fatal_lines = plan.screened(LINES).filter(~is_valid())
    else:
        fatal_lines = plan.unfit_first_lines()
    return fatal_parents.unionByName(format_rejected_rows(fatal_lines, LINES))


def _find_fatal_parent_rows(plan: LoadPlan) -> DataFrame:
    lookup_failure_conditions = {
        SUPPLIERS: has_null_key(SUPPLIERS),
        ORDERS: F.col("reason").contains(AMBIGUOUS_SUPPLIER),
    }
    fatal_dfs = []
    for table, lookup_failed in lookup_failure_conditions.items():
        validated = plan.screened(table).select("src_seq", "reason", "sent", *table.key)
        invalid_first_rows = first_per_new_key(
            validated, plan.stored_keys(table), table.key
        ).filter(~is_valid() & ~lookup_failed)
        fatal_dfs += [
            format_rejected_rows(invalid_first_rows, table),
            format_rejected_rows(validated.filter(lookup_failed), table),
        ]
    return union_all(fatal_dfs)


def compute_control_totals(
    warehouse: Warehouse, load_id: str | None, *later_ids: str
) -> DataFrame:
    """Compute per-table control totals from the written files: what a load added and the state after it.

    Subsequent loads, passed in load order as ``later_ids``, are aggregated in the same scan and identified
    by a leading ``run_no`` column. Rows from any other load count as pre-existing.
    """
    load_col = F.col(LOAD_COLUMN)
    load_ids = [load_id, *later_ids]

    def build_run_totals(table: Table, run_no: int) -> Column:
        amount_column = next(
            (name for name, data_type in table.types.items() if data_type == MONEY),
            None,
        )
        current_id, *remaining_ids = load_ids[run_no - 1 :]
        is_added = load_col == current_id
        is_present = ~load_col.isin(remaining_ids)
        max_id = (
            F.max(F.when(is_present, F.col(table.id_column)))
            if remaining_ids and table != ORDERS
            else highest_id(table)
        )
        return F.struct(
            F.lit(run_no).alias("run_no"),
            F.lit(table.name).alias("table_name"),
            F.count_if(is_added).alias("rows_added"),
            F.count_if(is_present).alias("rows_after"),
            (total(amount_column, is_added) if amount_column else F.lit(None))
            .cast(MONEY_TOTAL)
            .alias("amount_added"),
            max_id.alias("highest_id"),
        )

    def compute_table_totals(table: Table) -> DataFrame:
        run_totals = F.array(
            *(build_run_totals(table, run_no) for run_no in range(1, len(load_ids) + 1))
        )
        return (
            warehouse.read_with_load(table)
            .agg(run_totals.alias("runs"))
            .select(F.inline("runs"))
        )

    totals = union_all(map(compute_table_totals, STORED_TABLES))
    return totals if later_ids else totals.drop("run_no")
