"""Compute the rows that a delivery would insert, without modifying the stored tables."""

from __future__ import annotations

from contextlib import AbstractContextManager
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from orderloom.functions.refs import is_invoiced, is_line, parent_ref
from orderloom.operators.keys import (
    IncrementSize,
    first_per_new_key,
    skew_join,
    union_all,
)
from orderloom.operators.ordering import (
    RowCounter,
    compute_range_boundaries,
    number_rows,
)
from orderloom.plans.migration import rules
from orderloom.plans.migration.feed import (
    parse_headers,
    parse_lines,
    parse_suppliers,
    normalize_feed,
)
from orderloom.plans.migration.rules import is_valid, with_rejection_reason
from orderloom.schema import (
    FEED_COLUMNS,
    LINES,
    ORDERS,
    PAYMENTS,
    REF_LEN,
    STAGING,
    STORED_TABLES,
    SUPPLIERS,
    StoredTables,
    Table,
)
from orderloom.session import sized_for
from orderloom.sources.scratch import materialize


class LoadPlan:
    """Validation results for every row of a delivery, and the rows to insert into each table.

    The load is insert-only. Valid rows with a new key are deduplicated by keeping the lowest
    ``src_seq``, and new ids continue from the highest stored id in ``src_seq`` order. A row is valid
    if it satisfies its table's constraints and its parent is already stored or appears anywhere in
    the delivery. Results do not depend on how the input is partitioned.

    Each step is computed lazily, so ``stored`` may hold any prefix of the tables in parent-first order.
    """

    def __init__(
        self,
        staging: DataFrame,
        stored: StoredTables,
        ref_len: int = REF_LEN,
        corrected: bool = False,
    ) -> None:
        self.staging = staging
        self.feed = normalize_feed(
            staging.withColumn(
                "sent", F.struct(F.array(*FEED_COLUMNS).alias("texts"), "sent_at")
            )
        )
        self.stored = stored
        self.ref_len = ref_len
        self.corrected = corrected
        self.tables = [
            table for table in STORED_TABLES if stored.rows_of(table) is not None
        ]

    @cached_property
    def supplier_rows(self) -> DataFrame:
        """Every feed row parsed as a supplier, with its rejection ``reason``."""
        return validate_suppliers(self.feed)

    @cached_property
    def headers(self) -> DataFrame:
        """The parsed headers, with their ``supplier_id`` and rejection ``reason``."""
        supplier_lookup = (
            self.after(SUPPLIERS)
            .groupBy(*SUPPLIERS.key)
            .agg(
                F.min("supplier_id").alias("supplier_id"),
                F.count("*").alias("supplier_matches"),
            )
        )
        return with_rejection_reason(
            skew_join(
                parse_headers(self.feed, self.ref_len),
                supplier_lookup,
                SUPPLIERS.key,
                "left",
            ),
            rules.header_rules(self.ref_len),
            F.when(F.col("supplier_id").isNull(), rules.UNKNOWN_SUPPLIER),
            F.when(F.col("supplier_matches") > 1, rules.AMBIGUOUS_SUPPLIER),
        )

    @cached_property
    def lines(self) -> DataFrame:
        """The parsed lines, with their rejection ``reason``.

        Lines are joined to the set of missing order refs rather than the order table. That set is materialized
        first and is normally tiny, in which case Spark broadcasts it and the lines are not shuffled.
        """
        parent_refs = self.staging.filter(is_line(self.ref_len)).select(
            parent_ref(self.ref_len).alias("order_ref")
        )
        known_refs = self.stored_keys(ORDERS).unionByName(
            self.new_rows(ORDERS).select("order_ref")
        )
        missing_refs = parent_refs.distinct().join(known_refs, "order_ref", "left_anti")
        with self._sized_for(ORDERS):
            missing_refs = materialize(
                missing_refs.selectExpr(
                    "order_ref AS order_parent_ref", "true AS orphan"
                ),
                "absent-orders",
            )
        return with_rejection_reason(
            parse_lines(self.feed, self.ref_len, self.corrected).join(
                missing_refs, "order_parent_ref", "left"
            ),
            rules.line_rules(self.ref_len),
            F.when(F.col("orphan"), rules.UNKNOWN_ORDER),
        )

    def screened(self, table: Table) -> DataFrame:
        """Return a table's deduplicated new rows and its invalid rows, materialized as a scratch table.

        Lines include their payment columns, and invalid rows keep the raw record in ``sent``.
        """
        if table == SUPPLIERS:
            return self._screened_suppliers
        return self._screened_headers if table == ORDERS else self._screened_lines

    def new_rows(self, table: Table) -> DataFrame:
        """Return the rows to insert into a table, with their ids and source ``src_seq``.

        A payment is only inserted together with a new line. Later invoices for an existing line are skipped.
        """
        return self.screened(table).filter(
            is_valid() & is_invoiced() if table == PAYMENTS else is_valid()
        )

    def after(self, table: Table) -> DataFrame:
        """Return a table's contents as they will be after the load."""
        return self.stored.rows_of(table).unionByName(
            table.conform(self.new_rows(table))
        )

    def rejected(self) -> DataFrame:
        """Return the raw invalid rows, with a ``reason`` for each ``target_table`` that rejects them."""
        validated_tables = (table for table in self.tables if table != PAYMENTS)
        return union_all(
            format_rejected_rows(self.screened(table).filter(~is_valid()), table)
            for table in validated_tables
        )

    def unfit_first_lines(self) -> DataFrame:
        """Materialize invalid lines that have a null key or are the first occurrence of a new key. No ids are assigned."""
        first_lines = self._without_repeats(
            LINES,
            _include_invalid_in_dedup(
                _build_dedup_candidates(self.lines, list(LINES.key))
            ),
        )
        with self._sized_for(LINES):
            return materialize(first_lines.filter(~is_valid()), "unfit-lines")

    def stored_keys(self, table: Table) -> DataFrame:
        """Return the stored keys that the delivery must be checked against."""
        keys = self.stored.rows_of(table).select(*table.key)
        if table == SUPPLIERS:
            return keys
        increment_size = IncrementSize(
            self._extents[STAGING.name].size, self._extents[table.name].size
        )
        return increment_size.narrow(
            keys,
            "order_ref",
            self.staging.select(parent_ref(self.ref_len)),
            self.ref_len,
        )

    @cached_property
    def _screened_suppliers(self) -> DataFrame:
        # Nearly all supplier rows are exact duplicates, which a hash aggregate removes without sorting.
        candidates = _build_dedup_candidates(self.supplier_rows, SUPPLIERS.columns)
        distinct_suppliers = candidates.groupBy(
            *candidates.drop("src_seq").columns
        ).agg(F.min("src_seq").alias("src_seq"))
        candidates = self._without_repeats(SUPPLIERS, distinct_suppliers)
        with self._sized_for(SUPPLIERS):
            return number_rows(
                candidates,
                ["src_seq"],
                RowCounter("supplier_id", self._next_id(SUPPLIERS), is_valid()),
            )

    @cached_property
    def _screened_headers(self) -> DataFrame:
        with self._sized_for(ORDERS):
            return materialize(
                self._without_repeats(
                    ORDERS, _build_dedup_candidates(self.headers, ORDERS.columns)
                ),
                "headers",
            )

    @cached_property
    def _screened_lines(self) -> DataFrame:
        deduplicated = self._without_repeats(
            LINES, _build_dedup_candidates(self.lines, LINES.columns + PAYMENTS.columns)
        )
        counters = [RowCounter("order_line_id", self._next_id(LINES), is_valid())]
        if PAYMENTS in self.tables:
            # The last counter determines the order in which the rows are written.
            counters.insert(
                0,
                RowCounter(
                    "payment_id", self._next_id(PAYMENTS), is_valid() & is_invoiced()
                ),
            )
        boundaries = compute_range_boundaries(
            self.staging, "src_seq", self._extents[STAGING.name].size
        )
        with self._sized_for(LINES):
            return number_rows(deduplicated, ["src_seq"], *counters, cuts=boundaries)

    def _sized_for(self, table: Table) -> AbstractContextManager:
        """Return a context manager that sizes shuffles for joining the delivery to a stored table."""
        return sized_for(
            self.staging.sparkSession,
            self._extents[STAGING.name].size + self._extents[table.name].size,
        )

    def _without_repeats(self, table: Table, df: DataFrame) -> DataFrame:
        return first_per_new_key(
            df, self.stored_keys(table), [*table.key, "alone"]
        ).drop("alone")

    @cached_property
    def _extents(self) -> dict[str, Row]:
        """The row count (``size``) and max id (``highest``) of the delivery and each stored table, computed in one job."""
        dfs_by_table = {
            STAGING: self.staging,
            **{table: self.stored.rows_of(table) for table in self.tables},
        }
        table_stats = union_all(
            df.agg(
                F.lit(table.name).alias("name"),
                F.count("*").alias("size"),
                F.count_if(F.isnull(table.id_column)).alias("unnumbered"),
                highest_id(table).alias("highest"),
            )
            for table, df in dfs_by_table.items()
        )
        stats_by_name = {row.name: row for row in table_stats.collect()}
        if stats_by_name[STAGING.name].unnumbered:
            raise ValueError(
                "every feed row needs a src_seq, which decides which of its repeats is loaded"
            )
        return stats_by_name

    def _next_id(self, table: Table) -> int:
        return (self._extents[table.name].highest or 0) + 1


class StrictPlan(LoadPlan):
    """An all-or-nothing load plan that keeps the first line for each new key, whether or not it is valid.

    If any retained line is invalid, the delivery is rejected; otherwise the lines match those of a :class:`LoadPlan`.
    One pass therefore yields both the new and the fatal lines. Suppliers and headers are deduplicated as usual,
    since their child rows are validated against the first valid row.
    """

    def _without_repeats(self, table: Table, df: DataFrame) -> DataFrame:
        return super()._without_repeats(
            table, _include_invalid_in_dedup(df) if table == LINES else df
        )


def has_null_key(table: Table) -> Column:
    return F.expr(" OR ".join(f"{name} IS NULL" for name in table.key))


def highest_id(table: Table) -> Column:
    """Return an aggregate for the max id. It is null for an empty table and for orders, which are keyed by ref."""
    return F.lit(None).cast("bigint") if table == ORDERS else F.max(table.id_column)


def validate_suppliers(feed: DataFrame) -> DataFrame:
    return with_rejection_reason(parse_suppliers(feed), rules.supplier_rules())


def format_rejected_rows(rejected: DataFrame, table: Table) -> DataFrame:
    """Restore rejected rows to their raw feed columns, with their ``target_table`` and ``reason``."""
    raw_exprs = (
        f"sent.texts[{index}] AS {name}" for index, name in enumerate(FEED_COLUMNS)
    )
    return rejected.selectExpr(
        "src_seq",
        *raw_exprs,
        "sent.sent_at AS sent_at",
        f"'{table.name}' AS target_table",
        "reason",
    )


def _build_dedup_candidates(
    validated: DataFrame, target_columns: list[str]
) -> DataFrame:
    """Give each invalid row a unique deduplication key (``alone``), so one pass yields both new and invalid rows."""
    columns = [name for name in validated.columns if name in target_columns]
    invalid_row_exprs = (
        "IF(reason = '', NULL, src_seq) AS alone",
        "IF(reason = '', NULL, sent) AS sent",
    )
    return validated.selectExpr("src_seq", "reason", *columns, *invalid_row_exprs)


def _include_invalid_in_dedup(lines: DataFrame) -> DataFrame:
    """Include invalid lines in deduplication by key. Only lines with a null key keep a unique ``alone`` value."""
    return lines.withColumn("alone", F.when(has_null_key(LINES), F.col("src_seq")))
