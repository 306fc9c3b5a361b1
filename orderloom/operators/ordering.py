"""Row numbers, running aggregates and lag/lead over groups too large for a single task.

A window function sends each group to a single task. These operators instead range-partition on the
group and sort columns, splitting a large group into consecutive *blocks*. Each block is processed
independently, and per-block summaries carry results across block boundaries. Block IDs depend on
sampled boundaries, so they are materialized before use to keep them stable.

The sort order must be unique within a group, and its columns must not be null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderloom.operators.keys import skew_join
from orderloom.session import estimate_task_count
from orderloom.sources.scratch import materialize

_BLOCK_COLUMN = "_block"
_POSITION_BITS = 33
# Maximum block size as a multiple of the target rows per task, since sampled boundaries are never even.
_OVERSIZE_FACTOR = 2
_MIN_BLOCK_ROWS = 10_000
_SAMPLES_PER_BLOCK = 500


class RowCounter(NamedTuple):
    """A column of consecutive numbers from ``start``, for all rows or only those matching ``where``."""

    name: str
    start: int = 1
    where: Column | None = None


def compute_range_boundaries(df: DataFrame, column: str, row_count: int) -> list[int]:
    """Return ascending boundaries that split an integer column into even blocks, or none for a small input."""
    block_count = max(
        estimate_task_count(row_count),
        min(
            df.sparkSession.sparkContext.defaultParallelism,
            row_count // _MIN_BLOCK_ROWS,
        ),
    )
    if block_count == 1:
        return []
    sample = df.select(column).sample(
        min(_SAMPLES_PER_BLOCK * block_count / row_count, 1.0), seed=0
    )
    boundaries = F.percentile_approx(
        column,
        [block_id / block_count for block_id in range(1, block_count)],
        20 * block_count,
    )
    return sorted(set(sample.agg(boundaries).first()[0] or ()))


def number_rows(
    df: DataFrame, order: Sequence[str], *counters: RowCounter, cuts: Sequence[int] = ()
) -> DataFrame:
    """Add gapless row numbers in ascending order, using one shuffle for any number of counters.

    Rows excluded by a counter get null. The result is materialized, so it is cheap to reread.

    Spark evaluates the input twice, first to sample the range boundaries. Pass ascending boundaries for the
    first sort column as ``cuts`` to skip the sampling. They affect block sizes but not the row numbers.
    """
    # The low bits of this ID are the zero-based row index within the partition.
    position = F.monotonically_increasing_id().bitwiseAND((1 << _POSITION_BITS) - 1)
    partitioned = (
        _partition_by_boundaries(df, order[0], cuts)
        if cuts
        else df.repartitionByRange(*order)
    )
    for name, _, condition in counters:
        is_counted = F.lit(True) if condition is None else condition
        skipped_last = F.when(is_counted, F.col(order[0])).asc_nulls_last()
        partitioned = partitioned.sortWithinPartitions(
            skipped_last, *order[1:]
        ).withColumn(name, position)
        partitioned = partitioned.withColumn(name, F.when(is_counted, F.col(name)))
    partitioned = materialize(
        partitioned.withColumn(_BLOCK_COLUMN, F.spark_partition_id()), "numbered"
    )

    # Collects only one row of counts per shuffle partition.
    counts = (
        partitioned.groupBy(_BLOCK_COLUMN)
        .agg(*(F.count(counter.name).alias(counter.name) for counter in counters))
        .collect()
    )
    block_ids = range(max((row[_BLOCK_COLUMN] for row in counts), default=0))
    row_numbers = {}
    for counter in counters:
        block_sizes = {row[_BLOCK_COLUMN]: row[counter.name] for row in counts}
        offsets = accumulate(
            (block_sizes.get(block_id, 0) for block_id in block_ids),
            initial=counter.start,
        )
        row_numbers[counter.name] = _int_array_literal(offsets)[
            F.col(_BLOCK_COLUMN)
        ] + F.col(counter.name)
    return partitioned.withColumns(row_numbers).drop(_BLOCK_COLUMN)


def _partition_by_boundaries(
    df: DataFrame, column: str, cuts: Sequence[int]
) -> DataFrame:
    """Range-partition by binary search: a row's partition ID is the number of boundaries below its value."""
    assigned = df.withColumn(_BLOCK_COLUMN, F.lit(0))
    boundaries = _int_array_literal(cuts)
    for bit in reversed(range(len(cuts).bit_length())):
        candidate_block = F.col(_BLOCK_COLUMN) + (1 << bit)
        exceeds_boundary = F.get(boundaries, candidate_block - 1) < F.col(column)
        assigned = assigned.withColumn(
            _BLOCK_COLUMN,
            F.when(exceeds_boundary, candidate_block).otherwise(F.col(_BLOCK_COLUMN)),
        )
    return assigned.repartitionById(len(cuts) + 1, _BLOCK_COLUMN).drop(_BLOCK_COLUMN)


def _int_array_literal(values: Iterable[int]) -> Column:
    """Build a constant array that is passed to Spark as a single literal, regardless of length."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def nth_row(df: DataFrame, order: Sequence[str], position: int) -> DataFrame:
    """Return the row at a 1-based position in ascending order, or no row if there are too few."""
    if position < 1:
        raise ValueError("positions count from 1")
    if position <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        top_rows = df.orderBy(*order).limit(position)
        numbered = top_rows.withColumn(
            "_position", F.row_number().over(Window.orderBy(*order))
        )
    else:
        numbered = number_rows(df, order, RowCounter("_position"))
    return numbered.filter(F.col("_position") == position).drop("_position")


class RunningAggregate(NamedTuple):
    """A cumulative aggregate up to the current row, with a function to combine two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Define a cumulative sum that is 0 until the first non-null value."""
    return RunningAggregate(
        value,
        F.sum,
        lambda left, right: F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0)),
    )


def running_count() -> RunningAggregate:
    return running_sum(F.lit(1))


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least)


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows in ascending order, range-partitioned into blocks."""

    blocks: DataFrame
    group: tuple[str, ...]
    order: tuple[str, ...]
    block_count: int

    @classmethod
    def of(
        cls, df: DataFrame, group: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Partition rows into blocks. Sizes are known only after writing, so repartition if any is oversized."""
        blocks, sizes = _materialise_blocks(df.repartitionByRange(*group, *order))
        if estimate_task_count(max(sizes.values(), default=0)) > _OVERSIZE_FACTOR:
            blocks, sizes = _materialise_blocks(
                blocks.repartitionByRange(
                    estimate_task_count(sum(sizes.values())), *group, *order
                )
            )
        return cls(blocks, tuple(group), tuple(order), max(sizes, default=0) + 1)

    @property
    def rows(self) -> DataFrame:
        return self.blocks.drop(_BLOCK_COLUMN)

    def keep(self, condition: Column) -> OrderedGroups:
        """Filter each group to the rows matching ``condition``."""
        return replace(
            self, blocks=materialize(self.blocks.filter(condition), "blocks")
        )

    def with_running(self, **specs: RunningAggregate) -> OrderedGroups:
        """Add a column for each running aggregate."""
        running_window = self._in_block().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        aggregates = {name: spec.aggregate(spec.value) for name, spec in specs.items()}
        block_results = self._block_per_task().withColumns(
            {name: value.over(running_window) for name, value in aggregates.items()}
        )

        subtotals = self.blocks.groupBy(
            _BLOCK_COLUMN, self._group_key().alias("_group")
        ).agg(
            F.struct(*(value.alias(name) for name, value in aggregates.items())).alias(
                "_part"
            )
        )
        carry_over = {
            name: spec.aggregate(F.col("_part")[name]) for name, spec in specs.items()
        }
        combined = {
            name: spec.combine(F.col(name), F.col("_carried")[name])
            for name, spec in specs.items()
        }
        joined = self._with_carried(block_results, subtotals, carry_over, F.asc)
        return replace(self, blocks=joined.withColumns(combined).drop("_carried"))

    def with_previous(self, name: str, value: Column) -> OrderedGroups:
        """Add the previous row's value (lag), or null for a group's first row."""
        return self._with_neighbour(name, value, F.lag, F.max, F.asc)

    def with_next(self, name: str, value: Column) -> OrderedGroups:
        """Add the next row's value (lead), or null for a group's last row."""
        return self._with_neighbour(name, value, F.lead, F.min, F.desc)

    def _with_neighbour(
        self,
        name: str,
        value: Column,
        offset_fn: Callable,
        boundary_agg: Callable,
        direction: Callable,
    ) -> OrderedGroups:
        """Apply ``offset_fn`` within a block, falling back to ``boundary_agg`` over earlier blocks in ``direction``."""
        # Wrap the value in a struct to distinguish a null value from having no adjacent row in the block.
        block_results = self._block_per_task().withColumn(
            "_local", offset_fn(F.struct(value.alias("value"))).over(self._in_block())
        )
        sortable_value = F.struct(*self.order, value.alias("value"))
        partials = self.blocks.select(
            _BLOCK_COLUMN,
            self._group_key().alias("_group"),
            sortable_value.alias("_part"),
        )
        joined = self._with_carried(
            block_results, partials, {"row": boundary_agg("_part")}, direction
        )
        adjacent_value = F.when(
            F.isnull("_local"), F.col("_carried.row.value")
        ).otherwise(F.col("_local.value"))
        return replace(
            self,
            blocks=joined.withColumn(name, adjacent_value).drop("_local", "_carried"),
        )

    def _with_carried(
        self,
        df: DataFrame,
        partials: DataFrame,
        aggregates: Mapping[str, Column],
        direction: Callable,
    ) -> DataFrame:
        """Add ``_carried``: aggregates of the group's ``_part`` values over earlier blocks in ``direction``.

        Only a block's first and last groups can span a block boundary. Two partial results per block are
        therefore enough, so the block count bounds the size of both the window and the broadcast.
        """
        keyed_partial = F.struct("_group", "_part")
        boundary_partials = partials.groupBy(_BLOCK_COLUMN).agg(
            F.array_distinct(F.array(F.min(keyed_partial), F.max(keyed_partial))).alias(
                "_edges"
            )
        )
        preceding_blocks = (
            Window.partitionBy("_group")
            .orderBy(direction("_edge_block"))
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        carry_over = (
            boundary_partials.select(
                F.col(_BLOCK_COLUMN).alias("_edge_block"), F.inline("_edges")
            )
            .withColumn(
                "_carried",
                F.struct(
                    *(
                        value.over(preceding_blocks).alias(name)
                        for name, value in aggregates.items()
                    )
                ),
            )
            .drop("_part")
            .distinct()
        )
        join_condition = (F.col(_BLOCK_COLUMN) == F.col("_edge_block")) & (
            self._group_key() == F.col("_group")
        )
        return df.join(F.broadcast(carry_over), join_condition, "left").drop(
            "_edge_block", "_group"
        )

    def _block_per_task(self) -> DataFrame:
        """Give each block its own partition. Hash partitioning would give some tasks several blocks and others none."""
        return self.blocks.repartitionById(self.block_count, _BLOCK_COLUMN)

    def _in_block(self) -> WindowSpec:
        return Window.partitionBy(_BLOCK_COLUMN, *self.group).orderBy(*self.order)

    def _group_key(self) -> Column:
        """Return the group key as a struct so that equality is null-safe."""
        return F.struct(*self.group) if self.group else F.lit(0)


def _materialise_blocks(partitioned: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """Materialize each partition as a block, and return the result with the row count per block."""
    blocks = materialize(
        partitioned.withColumn(_BLOCK_COLUMN, F.spark_partition_id()), "blocks"
    )
    return blocks, dict(blocks.groupBy(_BLOCK_COLUMN).count().collect())


def exact_quantiles(
    df: DataFrame,
    group: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return each group's ``row_count`` and, for each quantile q, the value at position ceil(q * n).

    Builds a histogram first, so only distinct values are sorted and no group is collected in one task.
    """
    histogram = OrderedGroups.of(
        df.groupBy(*group, value_col).agg(F.count("*").alias("_copies")),
        group,
        [value_col],
    )
    group_sizes = histogram.rows.groupBy(*group).agg(
        F.sum("_copies").alias("row_count")
    )
    cumulative = skew_join(
        histogram.with_running(_reached=running_sum(F.col("_copies"))).rows,
        group_sizes,
        group,
    )
    return cumulative.groupBy(*group, "row_count").agg(
        *(
            quantile_from_cumulative_counts(
                value_col, F.col("_reached"), F.col("row_count"), q
            ).alias(name)
            for name, q in quantiles.items()
        )
    )


def quantile_from_cumulative_counts(
    value_col: str, cumulative_count: Column, group_size: Column, quantile: Fraction
) -> Column:
    """Build an aggregate for the lowest value whose cumulative count is at least ``quantile * group_size``."""
    return F.min(
        F.when(
            cumulative_count * quantile.denominator >= group_size * quantile.numerator,
            F.col(value_col),
        )
    )
