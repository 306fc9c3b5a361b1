"""Exact byte-level n-gram counts, and the per-bit odds derived from them.

An *n-gram* is one integer encoding a context's length, all its bytes and the next byte, so contexts never collide.
The number of n-grams grows with the corpus, so they are neither collected nor broadcast. Instead, each *block* of texts
lists its distinct n-grams. The lists are hash-partitioned by context into *buckets*, and each bucket sums the counts
and returns the odds for each list.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from orderloom.llm.tasks import Rows, map_rows, pack_array, release_memory, unpack_array
from orderloom.llm.words import GOLDEN_GAMMA, distinct, mix64
from orderloom.session import settings, get_shuffle_partitions
from orderloom.sources.scratch import materialize

# Context length of each predictor, in bytes.
NGRAM_ORDERS = (2, 3, 4, 6)
HISTORY_BYTES = 7
NGRAM_LIST_SCHEMA = "size bigint, grams binary, counts binary"

# Marks the start and end of a text. This byte never occurs in UTF-8.
_MARKER_BYTE = b"\xff"
_PRIOR_COUNT = 0.3
ODDS_SCALE = 12
_NGRAMS_PER_BUCKET = 1 << 20
_NGRAMS_PER_CHUNK = 1 << 15
# By default Parquet buffers 100 rows per page regardless of their size, and it compresses each page off-heap.
_SMALL_PAGE_OPTIONS = {"parquet.page.size.row.check.min": "1"}


class NgramCounts(NamedTuple):
    """Distinct n-grams in ascending order, with their counts in the training texts."""

    grams: np.ndarray
    counts: np.ndarray

    def packed(self) -> tuple[int, bytes, bytes]:
        """Serialize to the columns of ``NGRAM_LIST_SCHEMA``."""
        return (
            len(self.grams),
            _pack_planes(np.diff(self.grams, prepend=np.uint64(0))),
            _pack_planes(self.counts),
        )


def unpacked(grams: bytes, counts: bytes) -> NgramCounts:
    return NgramCounts(
        _unpack_planes(grams).cumsum(), _unpack_planes(counts).view(np.int64)
    )


def marked(text: bytes) -> bytes:
    return _MARKER_BYTE * HISTORY_BYTES + text + _MARKER_BYTE


def extract_ngrams(rows: np.ndarray) -> np.ndarray:
    """Return the highest-order n-gram ending at each byte, skipping the first ``HISTORY_BYTES`` of each row."""
    windows = np.ndarray(
        (len(rows), rows.shape[1] - HISTORY_BYTES),
        ">u8",
        rows,
        strides=(rows.shape[1], 1),
    )
    return _truncate_ngrams(windows, NGRAM_ORDERS[-1])


def count_ngrams(texts: list[bytes], is_training: bool = True) -> NgramCounts:
    """Count the highest-order n-grams of one or more texts. N-grams of non-training texts get a count of 0."""
    stream = np.frombuffer(b"".join(map(marked, texts)), np.uint8)
    text_mask = np.repeat(
        [False, True] * len(texts),
        [size for text in texts for size in (HISTORY_BYTES, len(text) + 1)],
    )
    grams, counts = np.unique(
        extract_ngrams(stream[None])[0][text_mask[HISTORY_BYTES:]], return_counts=True
    )
    return NgramCounts(grams, counts * is_training)


def added(ngram_lists: Sequence[NgramCounts]) -> NgramCounts:
    grams, counts = map(np.concatenate, zip(*ngram_lists))
    sort_order = grams.argsort(kind="stable")
    grams = grams[sort_order]
    counts = counts[sort_order]
    starts = _run_starts(grams)
    return NgramCounts(grams[starts], np.add.reduceat(counts, starts))


def merge_counts(total: NgramCounts, updates: NgramCounts) -> NgramCounts:
    """Merge a short list of counts into a long one without sorting. ``total`` must be non-empty, and is mutated."""
    indices = total.grams.searchsorted(updates.grams)
    is_new = total.grams.take(indices, mode="clip") != updates.grams
    total.counts[indices[~is_new]] += updates.counts[~is_new]
    return NgramCounts(
        *(
            np.insert(old, indices[is_new], new[is_new])
            for old, new in zip(total, updates)
        )
    )


class PerfectHashIndex:
    """A perfect hash from distinct n-grams to their indices. Colliding n-grams go to an overflow table."""

    def __init__(self, grams: np.ndarray) -> None:
        bits = (2 * len(grams)).bit_length()
        self._shift = np.uint64(64 - bits)
        self._table = np.zeros(1 << bits, np.int32)
        self._moved = self._fill(grams)
        self._further = (
            PerfectHashIndex(grams[self._moved] * GOLDEN_GAMMA)
            if len(self._moved)
            else None
        )

    def of(self, grams: np.ndarray) -> np.ndarray:
        """Look up the index of each n-gram. Unknown n-grams get an arbitrary index."""
        hashes = grams * GOLDEN_GAMMA
        indices = self._table.take((hashes >> self._shift).view(np.int64))
        if len(collisions := (indices < 0).nonzero()[0]):
            indices[collisions] = self._moved.take(
                self._further.of(hashes.take(collisions))
            )
        return indices

    def _fill(self, grams: np.ndarray) -> np.ndarray:
        """Insert the collision-free n-grams and return the indices of those that collide."""
        slots = np.empty(len(grams), np.uint32)
        indices = np.arange(len(grams), dtype=np.int32)
        for chunk in _chunk_slices(len(grams)):
            slots[chunk] = grams[chunk] * GOLDEN_GAMMA >> self._shift
        self._table[slots] = indices
        self._table[slots[self._table[slots] != indices]] = -1
        return indices[self._table[slots] < 0]


def write_blocks(blocks: DataFrame) -> DataFrame:
    """Materialize rows with the ``NGRAM_LIST_SCHEMA`` columns, adding a ``block`` id and a ``task`` partition id."""
    id_columns = {
        "task": F.spark_partition_id(),
        "block": F.monotonically_increasing_id(),
    }
    with settings(blocks.sparkSession, _SMALL_PAGE_OPTIONS):
        return materialize(blocks.withColumns(id_columns), "gram-blocks")


def aggregate_ngram_counts(blocks: DataFrame) -> DataFrame:
    """Sum counts across blocks, returning new blocks in which each training n-gram appears exactly once."""
    num_buckets = _bucket_count(blocks)

    def split_by_bucket(rows: Rows) -> Rows:
        for row in rows:
            grams, counts = unpacked(*row)
            grams = grams[counts > 0]
            counts = counts[counts > 0]
            for bucket, indices in (
                _assign_buckets(grams, num_buckets) if len(grams) else ()
            ):
                yield bucket, *NgramCounts(grams[indices], counts[indices]).packed()

    def sum_counts(table: pa.Table) -> pa.Table:
        return pa.table(
            [[value] for value in added(_lists(table)).packed()],
            ["size", "grams", "counts"],
        )

    bucketed = map_rows(
        blocks.select("grams", "counts"),
        split_by_bucket,
        f"bucket int, {NGRAM_LIST_SCHEMA}",
    )
    return write_blocks(
        _group_by_partition_number(bucketed, "bucket").applyInArrow(
            sum_counts, NGRAM_LIST_SCHEMA
        )
    )


def map_with_odds(
    blocks: DataFrame,
    func: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
    schema: str,
    left_out: int = 0,
) -> DataFrame:
    """Apply ``func`` to each stored block, its n-grams and their odds, computed from the counts across all blocks.

    The odds have a row per n-gram and a column per order. Each value packs the log-odds of eight bits as signed bytes.
    An n-gram's odds exclude ``left_out`` of its own occurrences.
    """
    num_buckets = _bucket_count(blocks)

    def process_block(block: pa.Table, bucket_odds: pa.Table) -> pa.Table:
        return func(
            block,
            *_gather_block_odds(
                block["grams"][0].as_py(),
                bucket_odds.sort_by("bucket")["odds"].to_pylist(),
                num_buckets,
            ),
        )

    bucket_odds = _compute_bucket_odds(blocks, num_buckets, left_out)
    return (
        _group_by_partition_number(blocks, "task", "block")
        .cogroup(_group_by_partition_number(bucket_odds, "task", "block"))
        .applyInArrow(process_block, schema)
    )


def stream_with_odds(
    stored_blocks: DataFrame,
    make_mapper: Callable[[np.ndarray, np.ndarray], Callable[..., Iterable[tuple]]],
    schema: str,
) -> DataFrame:
    """Streaming variant of ``map_with_odds``, for blocks whose contents are too large to shuffle as one row.

    The contents are stored in *parts*: rows without an n-gram list that directly precede their block's list row.
    ``make_mapper`` takes a block's n-grams and odds, and returns the function applied to each part's content columns.
    """
    blocks = select_ngram_lists(stored_blocks)
    num_buckets = _bucket_count(blocks)
    content_columns = stored_blocks.drop(
        "task", "block", "size", "grams", "counts"
    ).columns

    def process_partition(rows: Rows) -> Rows:
        bucket_odds, mapper = [], None
        for odds, grams, *part in rows:
            if odds is not None:
                bucket_odds.append(odds)
                mapper = None
            elif grams is not None:
                bucket_odds, mapper = [], make_mapper(
                    *_gather_block_odds(grams, bucket_odds, num_buckets)
                )
                release_memory()
            else:
                yield from mapper(*part)
        del mapper
        release_memory()

    rows = stored_blocks.unionByName(
        _compute_bucket_odds(blocks, num_buckets), allowMissingColumns=True
    )
    partitioned = rows.repartitionById(
        get_shuffle_partitions(stored_blocks.sparkSession), "task"
    )
    # In descending id order, each block's bucket odds come first, then its n-gram list, then its parts.
    sorted_rows = partitioned.sortWithinPartitions(
        F.desc("block"), F.asc_nulls_last("bucket")
    )
    return map_rows(
        sorted_rows.select("odds", "grams", *content_columns), process_partition, schema
    )


def select_ngram_lists(stored_blocks: DataFrame) -> DataFrame:
    """Return the n-gram list rows of stored blocks, filtering out their content parts."""
    return stored_blocks.filter("size IS NOT NULL")


def _compute_bucket_odds(
    blocks: DataFrame, num_buckets: int, left_out: int = 0
) -> DataFrame:
    """Compute the n-gram ``odds`` for each ``block`` and ``bucket``."""

    def split_by_bucket(rows: Rows) -> Rows:
        for task, block, *packed_counts in rows:
            grams, counts = _count_all_orders(*unpacked(*packed_counts))
            for bucket, indices in _assign_buckets(grams, num_buckets):
                yield bucket, task, block, *NgramCounts(
                    grams[indices], counts[indices]
                ).packed()
            del grams, counts, indices
            release_memory()

    def compute_odds(table: pa.Table) -> pa.Table:
        ngram_lists = _lists(table)
        total = added(ngram_lists)
        odds = _log_odds(total, left_out)
        index = PerfectHashIndex(total.grams)
        packed_odds = pa.array(
            [
                _pack_planes(odds[index.of(ngram_list.grams)])
                for ngram_list in ngram_lists
            ]
        )
        return table.select(["task", "block", "bucket"]).append_column(
            "odds", packed_odds
        )

    ngram_lists = blocks.select("task", "block", "grams", "counts")
    bucketed = map_rows(
        ngram_lists,
        split_by_bucket,
        f"bucket int, task int, block bigint, {NGRAM_LIST_SCHEMA}",
    )
    return _group_by_partition_number(bucketed, "bucket").applyInArrow(
        compute_odds, "task int, block bigint, bucket int, odds binary"
    )


def _bucket_count(blocks: DataFrame) -> int:
    """Return a bucket count that scales with the corpus, so that bucket size stays bounded."""
    num_ngrams = blocks.agg(F.sum("size")).first()[0] or 0
    return max(
        get_shuffle_partitions(blocks.sparkSession),
        ceil(num_ngrams / _NGRAMS_PER_BUCKET),
    )


def _group_by_partition_number(
    df: DataFrame, partition_column: str, *extra_keys: str
) -> GroupedData:
    """Repartition directly by id, then group. Groups are few and large, so hash partitioning would cause skew."""
    return df.repartitionById(
        get_shuffle_partitions(df.sparkSession), partition_column
    ).groupBy(partition_column, *extra_keys)


def _lists(table: pa.Table) -> list[NgramCounts]:
    return list(map(unpacked, table["grams"].to_pylist(), table["counts"].to_pylist()))


def _truncate_ngrams(grams: np.ndarray, order: int) -> np.ndarray:
    truncated = grams & np.uint64((256 << 8 * order) - 1)
    truncated |= np.uint64(order << 56)
    return truncated


def _expand_to_all_orders(
    longest_grams: np.ndarray,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the sorted distinct n-grams of all orders and, per order, the index of each input n-gram's suffix."""
    grams_by_order, indices_by_order = [longest_grams], [
        np.arange(len(longest_grams), dtype=np.int32)
    ]
    for order in NGRAM_ORDERS[-2::-1]:
        suffixes = _truncate_ngrams(grams_by_order[0], order)
        grams_by_order.insert(0, distinct(suffixes))
        indices_by_order = [
            PerfectHashIndex(grams_by_order[0]).of(suffixes)[indices_by_order[0]],
            *(indices + len(grams_by_order[0]) for indices in indices_by_order),
        ]
    return np.concatenate(grams_by_order), indices_by_order


def _count_all_orders(longest_grams: np.ndarray, counts: np.ndarray) -> NgramCounts:
    grams, indices_by_order = _expand_to_all_orders(longest_grams)
    totals = np.zeros(len(grams), np.int64)
    for indices in indices_by_order:
        np.add.at(totals, indices, counts)
    return NgramCounts(grams, totals)


def _assign_buckets(
    grams: np.ndarray, num_buckets: int
) -> list[tuple[int, np.ndarray]]:
    """Hash n-grams by context and return (bucket, n-gram indices) for each non-empty bucket, in ascending order."""
    bucket_ids = np.empty(len(grams), np.min_scalar_type(num_buckets))
    for chunk in _chunk_slices(len(grams)):
        bucket_ids[chunk] = mix64(grams[chunk] >> np.uint64(8)) % np.uint64(num_buckets)
    sort_order = bucket_ids.argsort(kind="stable")
    return [
        (int(bucket_ids[indices[0]]), indices)
        for indices in np.split(sort_order, _run_starts(bucket_ids[sort_order])[1:])
    ]


def _gather_block_odds(
    packed_grams: bytes, bucket_odds: list[bytes], num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's n-grams and their odds for each order. ``bucket_odds`` must be sorted by bucket."""
    longest_grams = _unpack_planes(packed_grams).cumsum()
    grams, indices_by_order = _expand_to_all_orders(longest_grams)
    aligned_odds = _align_bucket_odds(grams, bucket_odds, num_buckets)
    del grams
    release_memory()
    odds = np.empty((len(longest_grams), len(NGRAM_ORDERS)), np.uint64)
    for chunk in _chunk_slices(len(longest_grams)):
        for column, indices in zip(odds[chunk].T, indices_by_order):
            column[:] = aligned_odds.take(indices[chunk])
    return longest_grams, odds


def _align_bucket_odds(
    grams: np.ndarray, bucket_odds: list[bytes], num_buckets: int
) -> np.ndarray:
    """Align per-bucket odds with ``grams``. The odds omit their n-grams, so the bucket assignment is recomputed."""
    aligned_odds = np.empty(len(grams), np.uint64)
    for (_, indices), odds in zip(
        _assign_buckets(grams, num_buckets), bucket_odds, strict=True
    ):
        aligned_odds[indices] = _unpack_planes(odds)
    return aligned_odds


def _chunk_slices(size: int) -> Iterator[slice]:
    """Return slices for processing a block's n-grams in chunks, which keeps intermediate arrays small."""
    return (
        slice(start, start + _NGRAMS_PER_CHUNK)
        for start in range(0, size, _NGRAMS_PER_CHUNK)
    )


def _log_odds(total: NgramCounts, left_out: int) -> np.ndarray:
    """Return the log-odds of each bit in every n-gram's last byte, packed as eight signed bytes."""
    odds = np.empty((len(total.grams), 8), np.int8)
    match_counts = total.counts
    for suffix_bits in range(1, 9):
        starts = _run_starts(total.grams >> np.uint64(suffix_bits))
        prefix_counts = np.repeat(
            np.add.reduceat(total.counts, starts), np.diff(starts, append=len(odds))
        )
        ratio = (match_counts - left_out + _PRIOR_COUNT) / (
            prefix_counts - match_counts + _PRIOR_COUNT
        )
        odds[:, -suffix_bits] = np.clip(np.rint(np.log(ratio) * ODDS_SCALE), -127, 127)
        match_counts = prefix_counts
    return odds.view(np.uint64).ravel()


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))


def _pack_planes(values: np.ndarray) -> bytes:
    """Pack 8-byte values as byte planes (all first bytes, then all second bytes, etc.), which compress far better."""
    return pack_array(values.view(np.uint8).reshape(-1, 8).T.copy())


def _unpack_planes(packed: bytes) -> np.ndarray:
    return (
        np.stack(unpack_array(packed, np.uint8).reshape(8, -1), axis=1)
        .view(np.uint64)
        .ravel()
    )
