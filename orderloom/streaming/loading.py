"""Streaming ingestion: stage files, deduplicate order lines, and load the feed into the four stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.refs import is_header, is_line, parent_ref
from orderloom.operators.keys import (
    IncrementSize,
    first_per_new_key,
    first_per_key,
    build_key_range_filter,
    union_all,
    semi_join,
)
from orderloom.plans.migration.feed import parse_line_keys
from orderloom.plans.migration.plan import LoadPlan
from orderloom.plans.migration.rules import UNKNOWN_ORDER, UNKNOWN_SUPPLIER, is_valid
from orderloom.schema import (
    FEED_TYPES,
    LINES,
    MONEY,
    ORDERS,
    PAYMENTS,
    QUARANTINE,
    REF_LEN,
    STAGING,
    SUPPLIERS,
    Table,
)
from orderloom.sources.csv_files import parse_feed_lines
from orderloom.sources.scratch import materialize
from orderloom.sources.warehouse import Warehouse, Write, append, append_sorted
from orderloom.streaming.sink import LiveTable, start_job

LANDED_RECORDS = Table.of("landed_records", file_name="string", **FEED_TYPES)
LANDED_MALFORMED = Table.of(
    "landed_malformed_lines", file_name="string", line_text="string"
)
NEW_LINES = Table.of(
    "new_lines",
    order_ref="string",
    order_description="string",
    order_line_amount=MONEY,
    src_seq="bigint",
    invoice_reference="string",
)
HELD_ROWS = Table("held_rows", STAGING.fields, STAGING.key)
ORDER_SOURCES = LiveTable(
    Table.of("order_sources", ORDERS.key, order_ref="string", src_seq="bigint")
)

MIGRATION_JOB = "migration"


def stage_files(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Stage well-formed records from incoming CSV files, and quarantine malformed lines."""

    def build_writes(parsed_df: DataFrame, _: int) -> list[Write]:
        return [
            append(LANDED_RECORDS, parsed_df.filter("well_formed")),
            append(LANDED_MALFORMED, parsed_df.filter("NOT well_formed")),
        ]

    return start_job(
        "stage-files", parse_feed_lines(lines), warehouse, build_writes, every
    )


def summarize_staged_files(warehouse: Warehouse, ref_len: int = REF_LEN) -> DataFrame:
    """Count staged rows, malformed rows, order headers and order lines per file ingested by :func:`stage_files`."""
    staged_df = warehouse.read_or_empty(LANDED_RECORDS).withColumn(
        "staged", F.lit(True)
    )
    malformed_df = warehouse.read_or_empty(LANDED_MALFORMED).withColumn(
        "staged", F.lit(False)
    )
    return (
        staged_df.unionByName(malformed_df, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.count_if("staged").alias("staged_rows"),
            F.count_if(~F.col("staged")).alias("malformed_rows"),
            F.count_if(is_header(ref_len)).alias("header_rows"),
            F.count_if(is_line(ref_len)).alias("line_rows"),
        )
    )


def start_line_deduplication(
    staging: DataFrame,
    warehouse: Warehouse,
    stored_lines_df: DataFrame,
    ref_len: int = REF_LEN,
    every: str | None = None,
) -> StreamingQuery:
    """Append the first occurrence of each order line that is not already stored to ``new_lines``.

    The output table serves as the deduplication state. A streaming ``dropDuplicates`` would store every key
    a second time, shuffle all duplicates of a line to one task, and keep an arbitrary one of them.
    """

    def build_writes(batch_df: DataFrame, _: int) -> list[Write]:
        existing_keys_df = union_all(
            df.select(*LINES.key)
            for df in (stored_lines_df, warehouse.read_or_empty(NEW_LINES))
        )
        existing_keys_df = IncrementSize(
            batch_df.count(), existing_keys_df.count()
        ).narrow(existing_keys_df, "order_ref", batch_df.select("order_ref"))
        new_lines_df = first_per_new_key(
            NEW_LINES.conform(parse_line_keys(batch_df, ref_len)),
            existing_keys_df,
            LINES.key,
        )
        return [append_sorted(NEW_LINES, new_lines_df, "order_ref")]

    return start_job(
        "new-lines", staging.select(*NEW_LINES.columns), warehouse, build_writes, every
    )


def start_streaming_migration(
    staging: DataFrame,
    warehouse: Warehouse,
    ref_len: int = REF_LEN,
    corrected: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Load a feed that arrives in ``src_seq`` order, producing the same rows as a single batch load.

    Rows rejected only for a missing parent stay unchanged in ``held_rows`` until a batch references that parent.
    Other invalid rows are quarantined.
    """

    def build_writes(batch_df: DataFrame, batch_id: int) -> list[Write]:
        released_df = _find_releasable_rows(
            warehouse.read_or_empty(HELD_ROWS), batch_df, ref_len
        )
        plan = LoadPlan(
            materialize(released_df.unionByName(batch_df), "batch"),
            warehouse.stored(),
            ref_len,
            corrected,
        )
        rejected_df = materialize(plan.rejected(), "rejected")
        # A released row's supplier validation failures were already quarantined when it first arrived.
        quarantined_keys_df = released_df.select(
            "src_seq", F.lit(SUPPLIERS.name).alias("target_table")
        )
        invalid_df = rejected_df.filter(~_is_awaiting_parent()).join(
            quarantined_keys_df, quarantined_keys_df.columns, "left_anti"
        )
        return [
            append(SUPPLIERS, plan.new_rows(SUPPLIERS)),
            *_build_order_writes(warehouse, plan, released_df, batch_id),
            append(LINES, plan.new_rows(LINES)),
            append(PAYMENTS, plan.new_rows(PAYMENTS)),
            append(QUARANTINE, invalid_df.withColumn("delivery", F.lit(MIGRATION_JOB))),
            warehouse.exchange(
                HELD_ROWS,
                released_df.select("src_seq"),
                rejected_df.filter(_is_awaiting_parent()),
            ),
        ]

    return start_job(MIGRATION_JOB, staging, warehouse, build_writes, every)


def _find_releasable_rows(
    held_df: DataFrame, batch_df: DataFrame, ref_len: int
) -> DataFrame:
    """Return held headers whose supplier is in the batch, plus held lines of those orders or the batch's orders.

    Spark decodes all columns of a micro-batch each time it is used, so the parent keys are extracted
    in a single pass, and only if there are held rows. The result is cheap to re-read.
    """
    if held_df.isEmpty():
        return held_df.limit(0)
    header_ref = F.when(is_header(ref_len), F.col("order_ref")).alias("order_ref")
    parent_keys_df = materialize(
        batch_df.select(*SUPPLIERS.key, header_ref).distinct(), "named-parents"
    )
    headers_df = materialize(
        semi_join(held_df.filter(is_header(ref_len)), parent_keys_df, SUPPLIERS.key),
        "released-headers",
    )
    order_refs_df = union_all(
        df.selectExpr("order_ref AS order_parent_ref")
        for df in (headers_df, parent_keys_df)
    ).dropna()
    lines = held_df.filter(
        is_line(ref_len) & build_key_range_filter("order_ref", order_refs_df)
    )
    lines = semi_join(
        lines.withColumn("order_parent_ref", parent_ref(ref_len)),
        order_refs_df,
        order_refs_df.columns,
    )
    return materialize(
        STAGING.conform(headers_df).unionByName(STAGING.conform(lines)), "released"
    )


def _is_awaiting_parent() -> Column:
    """Match rows rejected only for a missing order, or for a missing supplier whose key is valid for a later load."""
    key_fields = (field for field in SUPPLIERS.fields if field.name in SUPPLIERS.key)
    has_valid_supplier_key = F.expr(
        " AND ".join(
            f"length({field.name}) BETWEEN 1 AND {field.width}" for field in key_fields
        )
    )
    reason = F.col("reason")
    return (reason == UNKNOWN_ORDER) | (
        (reason == UNKNOWN_SUPPLIER) & has_valid_supplier_key.eqNullSafe(True)
    )


def _build_order_writes(
    warehouse: Warehouse, plan: LoadPlan, released_df: DataFrame, batch_id: int
) -> list[Write]:
    """Build writes that insert the batch's new orders and update those superseded by a released header.

    While a header is held for a missing supplier, a later header for the same order may be loaded. A single
    batch load would keep the earlier header, so it replaces the stored order once it becomes valid.
    """
    orders_df = plan.new_rows(ORDERS)
    write = append(ORDERS, orders_df)
    released_headers_df = released_df.filter(is_header(plan.ref_len))
    if not released_headers_df.join(
        plan.new_rows(SUPPLIERS), list(SUPPLIERS.key), "left_semi"
    ).isEmpty():
        sources_df = ORDER_SOURCES.read(
            warehouse, released_headers_df.select("order_ref")
        ).toDF("order_ref", "source_seq")
        first_headers_df = first_per_key(
            plan.headers.filter(is_valid()).select(*orders_df.columns), ORDERS.key
        )
        superseding_df = (
            first_headers_df.join(sources_df, "order_ref")
            .filter("src_seq < source_seq")
            .drop("source_seq")
        )
        updates_df = materialize(superseding_df, "revised-orders")
        orders_df = orders_df.unionByName(updates_df)
        write = warehouse.exchange(ORDERS, updates_df.select("order_ref"), orders_df)
    return [write, ORDER_SOURCES.update(warehouse, orders_df, batch_id)]
