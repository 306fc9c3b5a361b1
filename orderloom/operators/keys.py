"""Deduplication by key and skew-tolerant joins."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from math import ceil
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.session import get_shuffle_partitions

ARRIVAL_ORDER = ("src_seq",)

# An increment is small if the history has at least this many times as many rows.
SMALL_INCREMENT_RATIO = 20
MAX_BROADCAST_KEYS = 2_000_000

# Keys that differ only in their last digits share a bucket. Buckets are merged into at most _MAX_RANGES scan ranges.
_KEY_BUCKET_DIGITS = 3
_MAX_KEY_BUCKETS = 100_000
_MAX_RANGES = 64
_MAX_UNICODE_CHAR = "\U0010ffff"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition round-robin before a step that is far more expensive than its input size suggests."""
    return df.repartition(get_shuffle_partitions(df.sparkSession))


def top_per_key(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows per key in sort order, numbered from 1 in ``row_num``.

    Spark applies the limit within each input task before the shuffle, as a partial
    ``WindowGroupLimit``. A hot key therefore shuffles only a few rows per task.
    """
    row_num = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order))
    return df.withColumn("row_num", row_num).filter(F.col("row_num") <= count)


def first_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order: Sequence[Column | str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Deduplicate by key, keeping the first row (in arrival order by default)."""
    return top_per_key(df, key_cols, order, 1).drop("row_num")


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Deduplicate by key, keeping the last row (in arrival order by default). Nulls sort as earliest."""
    return first_per_key(df, key_cols, [F.desc_nulls_last(name) for name in order])


def first_per_new_key(
    df: DataFrame, stored_keys: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the first row to arrive for each key not yet stored: insert-if-absent in one shuffle.

    Stored keys are unioned in with a null ``src_seq``, so they sort before all incoming rows. Key
    columns missing from ``stored_keys`` are treated as null.
    """
    candidates = df.unionByName(stored_keys, allowMissingColumns=True)
    return first_per_key(candidates, key_cols).filter("src_seq IS NOT NULL")


def skew_join(
    df: DataFrame, aggregated: DataFrame, on: Sequence[str] | str, how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to an aggregate grouped by the join key.

    Adaptive query execution splits a hot key across tasks only when both sides come directly from a
    shuffle, which is not true of a side still partitioned by its grouping key. Rebalancing the
    aggregate adds that shuffle and provides size statistics, so it is broadcast if it is small.
    """
    return df.join(
        aggregated.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def semi_join(df: DataFrame, other: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other``. Either side may have any number of duplicate keys."""
    return skew_join(df, other.select(*key_cols).distinct(), key_cols, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``other``. A key containing a null never matches."""
    return skew_join(df, other.select(*key_cols).distinct(), key_cols, "left_anti")


def build_key_range_filter(column: str, lookup_keys: DataFrame) -> Column:
    """Build a predicate matching at least the rows where ``column`` equals a value in ``lookup_keys``.

    String values also match as prefixes. The predicate is a few simple ranges, so it is pushed down to the
    Parquet scan. If the table is sorted by the column, only row groups and pages near the keys are read.
    """
    lookup_keys, value, is_string = (
        lookup_keys.toDF("value"),
        F.col("value"),
        lookup_keys.dtypes[0][1] == "string",
    )
    bucket = (
        F.left(value, F.length(value) - _KEY_BUCKET_DIGITS)
        if is_string
        else F.floor(value / 10**_KEY_BUCKET_DIGITS)
    )
    bucket_bounds = (
        lookup_keys.dropna()
        .groupBy(bucket)
        .agg(F.min(value), F.max(value))
        .limit(_MAX_KEY_BUCKETS + 1)
        .collect()
    )
    if len(bucket_bounds) > _MAX_KEY_BUCKETS:
        return F.lit(True)
    bucket_bounds = sorted(
        (low, high + _MAX_UNICODE_CHAR if is_string else high)
        for _, low, high in bucket_bounds
    )
    chunk_size = ceil(len(bucket_bounds) / _MAX_RANGES) or 1
    chunks = (
        bucket_bounds[start : start + chunk_size]
        for start in range(0, len(bucket_bounds), chunk_size)
    )
    predicates = (
        F.col(column).between(chunk[0][0], max(high for _, high in chunk))
        for chunk in chunks
    )
    return reduce(or_, predicates, F.lit(False))


class IncrementSize(NamedTuple):
    """Row counts of a delivery or micro-batch and of the history it is compared against."""

    rows: int
    history_rows: int

    def narrow(
        self,
        history: DataFrame,
        column: str,
        lookup_keys: DataFrame,
        prefix: int | None = None,
    ) -> DataFrame:
        """Prune the history for a small increment to avoid a full scan and shuffle.

        ``lookup_keys`` contains values of the column, or of its first ``prefix`` characters. It has at most
        one distinct value per increment row, which bounds the broadcast size. Non-matching rows may
        remain, so this is only a prefilter and never replaces a join.
        """
        if self.rows > self.history_rows // SMALL_INCREMENT_RATIO:
            return history
        pruned = history.filter(build_key_range_filter(column, lookup_keys))
        if self.rows > MAX_BROADCAST_KEYS:
            return pruned
        join_key = column if prefix is None else F.substring(column, 1, prefix)
        key_hashes = lookup_keys.select(
            F.xxhash64(*lookup_keys.columns).alias("_wanted")
        ).distinct()
        return pruned.join(
            F.broadcast(key_hashes),
            F.xxhash64(join_key) == F.col("_wanted"),
            "left_semi",
        )
