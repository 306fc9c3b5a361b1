"""Streaming monitors for feed data quality, lines without a header, and invoice statuses."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.amounts import has_amount_typo, parse_amount, repair_slip
from orderloom.functions.dates import parse_day_first
from orderloom.functions.refs import is_header, is_invoiced, is_line, parent_ref
from orderloom.operators.keys import last_per_key, skew_join
from orderloom.operators.proximity import find_nearby_events
from orderloom.plans.migration.feed import parse_line_keys
from orderloom.plans.reports.invoices import action, status_counts
from orderloom.schema import LINES, MONEY, REF_LEN, Table
from orderloom.session import settings, get_shuffle_partitions
from orderloom.sources.scratch import materialize
from orderloom.sources.warehouse import Warehouse, Write
from orderloom.streaming.sink import LiveTable, start_job

_INVOICE_KEY = ("order_parent_ref", "invoice_reference")
_HOURLY_STATE_PARTITIONS = 16

HOURLY_QUALITY = LiveTable(
    Table.of(
        "feed_quality",
        ("hour_start",),
        hour_start="timestamp_ntz",
        row_count="bigint",
        header_rows="bigint",
        line_rows="bigint",
        bad_amounts="bigint",
        repaired_amounts="bigint",
        bad_dates="bigint",
    )
)
SENT_HEADERS = LiveTable(
    Table.of(
        "sent_headers",
        ("src_seq",),
        src_seq="bigint",
        order_parent_ref="string",
        sent_at="timestamp_ntz",
    ),
    sorted_by="order_parent_ref",
)
LINE_MATCHES = LiveTable(
    Table.of(
        "line_matches",
        ("src_seq",),
        **SENT_HEADERS.table.types,
        header_seq="bigint",
        header_count="bigint",
    ),
    sorted_by="order_parent_ref",
)
INVOICE_ENTRIES = LiveTable(
    Table.of(
        "invoice_entries",
        (*_INVOICE_KEY, *LINES.key),
        order_parent_ref="string",
        invoice_reference="string",
        order_ref="string",
        order_description="string",
        order_line_amount=MONEY,
        invoice_status="string",
        sent_at="timestamp_ntz",
        src_seq="bigint",
    )
)
INVOICE_ACTIONS = LiveTable(
    Table.of(
        "invoice_actions",
        _INVOICE_KEY,
        order_parent_ref="string",
        invoice_reference="string",
        entry_count="bigint",
        paid_count="bigint",
        pending_count="bigint",
        action="string",
    )
)


def start_quality_monitor(
    staging: DataFrame,
    warehouse: Warehouse,
    ref_len: int = REF_LEN,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain counts of rows, repaired amounts and unparseable values per ``sent_at`` hour in ``feed_quality``."""
    raw_amount = F.col("order_line_amount")
    is_parseable = parse_amount(repair_slip(raw_amount)).isNotNull()
    rows = staging.filter(F.col("sent_at").isNotNull()).withColumn(
        "readable", is_parseable
    )
    hourly_metrics = rows.groupBy(F.window("sent_at", "1 hour")).agg(
        F.count("*").alias("row_count"),
        F.count_if(is_header(ref_len)).alias("header_rows"),
        F.count_if(is_line(ref_len)).alias("line_rows"),
        F.count_if(is_line(ref_len) & ~F.col("readable")).alias("bad_amounts"),
        F.count_if(
            is_line(ref_len) & F.col("readable") & has_amount_typo(raw_amount)
        ).alias("repaired_amounts"),
        F.count_if(
            is_header(ref_len) & parse_day_first(F.col("order_date")).isNull()
        ).alias("bad_dates"),
    )

    def build_writes(batch_df: DataFrame, batch_id: int) -> list[Write]:
        return [
            HOURLY_QUALITY.update(
                warehouse,
                batch_df.withColumn("hour_start", F.col("window.start")),
                batch_id,
            )
        ]

    # The state is one row per hour, so it does not need a state store for each of the session's shuffle partitions.
    spark = staging.sparkSession
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": str(
                min(get_shuffle_partitions(spark), _HOURLY_STATE_PARTITIONS)
            )
        },
    ):
        return start_job("feed-quality", hourly_metrics, warehouse, build_writes, every)


def start_line_header_matching(
    staging: DataFrame,
    warehouse: Warehouse,
    tolerance: timedelta = timedelta(hours=24),
    ref_len: int = REF_LEN,
    every: str | None = None,
) -> StreamingQuery:
    """Match each line to its order's headers sent within ``tolerance`` and upsert the result into ``line_matches``.

    A line is written immediately, even if unmatched, and updated whenever a matching header arrives.
    A stream-stream outer join could do neither without a watermark that drops late rows.
    """
    rows = staging.filter(
        F.col("sent_at").isNotNull() & (is_header(ref_len) | is_line(ref_len))
    ).select(
        "src_seq",
        parent_ref(ref_len).alias("order_parent_ref"),
        "sent_at",
        is_line(ref_len).alias("is_line"),
    )

    def build_writes(batch_df: DataFrame, batch_id: int) -> list[Write]:
        new_lines, new_headers = (
            SENT_HEADERS.table.conform(batch_df.filter(condition))
            for condition in ("is_line", "NOT is_line")
        )
        time_ranges = new_headers.groupBy("order_parent_ref").agg(
            F.min("sent_at").alias("first"), F.max("sent_at").alias("last")
        )
        existing_lines = skew_join(
            LINE_MATCHES.read(warehouse, time_ranges.select("order_parent_ref")),
            time_ranges,
            "order_parent_ref",
        )
        lines_to_rematch = existing_lines.filter(
            F.col("sent_at").between(
                F.col("first") - tolerance, F.col("last") + tolerance
            )
        )
        lines = SENT_HEADERS.table.conform(lines_to_rematch).unionByName(new_lines)
        headers = SENT_HEADERS.read(
            warehouse, batch_df.select("order_parent_ref")
        ).unionByName(new_headers)

        event_exprs = ("src_seq AS id", "order_parent_ref AS key", "sent_at AS time")
        matches = find_nearby_events(
            lines.selectExpr(*event_exprs), headers.selectExpr(*event_exprs), tolerance
        )
        return [
            SENT_HEADERS.update(warehouse, new_headers, batch_id),
            LINE_MATCHES.update(
                warehouse, matches.toDF(*LINE_MATCHES.table.columns), batch_id
            ),
        ]

    return start_job("line-matches", rows, warehouse, build_writes, every)


def start_invoice_monitor(
    staging: DataFrame,
    warehouse: Warehouse,
    ref_len: int = REF_LEN,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the action for each invoice in ``invoice_actions``, based on the latest status of its entries.

    An entry is an (invoice, order line) pair. Each micro-batch re-aggregates only the invoices it contains.
    """
    entries = INVOICE_ENTRIES.table.conform(
        parse_line_keys(staging, ref_len).filter(is_invoiced())
    )

    def build_writes(batch_df: DataFrame, batch_id: int) -> list[Write]:
        existing_entries = INVOICE_ENTRIES.read(
            warehouse, batch_df.select(*_INVOICE_KEY)
        )
        combined_entries = existing_entries.withColumn(
            "arrived", F.lit(False)
        ).unionByName(batch_df.withColumn("arrived", F.lit(True)))
        latest_entries = materialize(
            last_per_key(
                combined_entries, INVOICE_ENTRIES.table.key, ["sent_at", "src_seq"]
            ),
            "entries",
        )
        invoices = latest_entries.groupBy(*_INVOICE_KEY).agg(
            *status_counts("entry_count")
        )
        return [
            INVOICE_ENTRIES.update(
                warehouse, latest_entries.filter("arrived"), batch_id
            ),
            INVOICE_ACTIONS.update(
                warehouse,
                invoices.withColumn("action", action("entry_count")),
                batch_id,
            ),
        ]

    return start_job("invoice-actions", entries, warehouse, build_writes, every)
