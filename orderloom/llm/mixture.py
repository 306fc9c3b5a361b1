"""Mix sources by target weight into shards that together form a uniform shuffle of blocks.

1. Each source's documents are concatenated in random order and repeated until they reach its target.
   The resulting sequence is split into the source's quota of equal-sized blocks.
2. A binary tree distributes the quotas across shards. Each node samples its left child's blocks from its own
   using the multivariate hypergeometric distribution, so all quotas and shard sizes are met exactly.
3. Each shard is assigned a range of draw indices per source. A keyed permutation maps indices to blocks, so
   no two shards get the same block. Each shard is then shuffled independently.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from fractions import Fraction
from math import ceil
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.llm.corpus import (
    WHITESPACE_CHARS,
    metadata_hash,
    make_document_key,
    row_struct,
    text_or_empty,
)
from orderloom.llm.tasks import Rows, map_rows
from orderloom.llm.words import mix64
from orderloom.operators.keys import first_per_key
from orderloom.operators.ordering import OrderedGroups, running_sum
from orderloom.session import get_shuffle_partitions
from orderloom.sources.scratch import materialize

MAX_SOURCES = 100_000
# The largest population that NumPy's multivariate hypergeometric sampler supports.
MAX_BLOCKS = 10**9 - 1
_SHARDS_PER_SUBTREE = 256
_FEISTEL_STEPS = 4

Weights = Mapping[str | None, float]


class Mixture(NamedTuple):
    """The input DataFrame, its rows as numbered ``entries``, and the ``draws`` that assign sampled copies to shards."""

    input: DataFrame
    entries: DataFrame
    draws: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's ``doc_id``, ``size``, ``source_size``, source ``target`` and words sampled (``taken``)."""
        copy_counts = self.draws.groupBy("entry").agg(F.count("*").alias("copies"))
        sampled_words = (F.col("size") * F.coalesce("copies", F.lit(0))).alias("taken")
        return self.entries.join(copy_counts, "entry", "left").select(
            "key.doc_id", "size", "source_size", "target", sampled_words
        )

    def documents(self) -> DataFrame:
        """Return each sampled copy with all its columns, adding or replacing ``shard``, ``position`` and ``epoch``."""
        unique_rows = first_per_key(_keyed(self.input), ["key"], ["key"])
        # Hash partitioning by shard would give some tasks several shards and others none.
        sampled = self.draws.join(unique_rows, "key").repartitionById(
            get_shuffle_partitions(unique_rows.sparkSession), "shard"
        )
        shard_window = Window.partitionBy("shard").orderBy(
            "chance", "source_number", "offset"
        )
        positioned = sampled.withColumn(
            "position", F.row_number().over(shard_window) - 1
        )
        added_cols = ("shard", "position", "epoch")
        return positioned.select(
            F.col("row").dropFields(*added_cols).alias("row"), *added_cols
        ).select("row.*", *added_cols)


def mix_sources(
    documents: DataFrame,
    weights: Weights | Callable[[Sequence[str | None]], Weights],
    budget: float = 1.0,
    max_repeats: int = 3,
    block_words: int = 32_768,
    shard_blocks: int = 32,
    seed: int = 0,
) -> Mixture:
    """Allocate ``budget`` times the corpus word count across the values of ``source``, by weight.

    ``weights`` may be a callable that receives the sources in code-point order with null last. Sources
    without a weight are not sampled. Each target is capped at ``max_repeats`` times the source's size, and
    the excess is redistributed. Documents are sampled whole and at most ``max_repeats`` times, which brings
    each source within half a document of its target. Results are deterministic regardless of input partitioning.

    Null is a valid source. A text that is null or has no words has size 0 and is never sampled.
    Ids may be null, and duplicate rows count as separate documents. Empty input produces empty output.
    """
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(f"[^{WHITESPACE_CHARS}]+"))
        .cast("bigint")
        .alias("size")
    )
    doc_sizes = _keyed(documents, F.col("source").cast("string"), word_count).drop(
        "row"
    )
    doc_sizes = materialize(
        doc_sizes.withColumn("entry", F.monotonically_increasing_id()), "entries"
    )
    source_sizes = dict(
        doc_sizes.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    )
    if len(source_sizes) > MAX_SOURCES:
        raise ValueError(f"a mixture has at most {MAX_SOURCES} sources")
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    targets = compute_capped_targets(
        source_sizes,
        weights(names) if callable(weights) else weights,
        budget,
        max_repeats,
    )
    quotas = [ceil(targets[name] / block_words) for name in names]
    if sum(quotas) > MAX_BLOCKS:
        raise ValueError(
            f"a mixture has at most {MAX_BLOCKS} blocks; raise block_words"
        )

    spark = documents.sparkSession
    sources = spark.createDataFrame(
        [
            (name, index, source_sizes[name], float(targets[name]), quotas[index])
            for index, name in enumerate(names)
        ],
        "name string, source_number int, source_size bigint, target double, quota bigint",
    )
    entries = doc_sizes.join(
        F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))
    ).drop("name", "source")
    draws = _select_epoch_copies(entries, seed).join(
        _assign_blocks_to_shards(spark, quotas, shard_blocks, seed),
        ["source_number", "block"],
    )
    return Mixture(
        documents,
        entries,
        draws.withColumn("chance", F.xxhash64("source_number", "offset", F.lit(seed))),
    )


def compute_capped_targets(
    sizes: Mapping, weights: Weights, budget: float, max_repeats: int
) -> dict[str | None, Fraction]:
    """Allocate each source its weighted share of the remaining budget, in the order the sources reach their caps."""
    if budget < 0 or min(weights.values(), default=0) < 0:
        raise ValueError("the budget and the weights cannot be negative")
    active_weights = {
        name: Fraction(weights[name]) for name in sizes if weights.get(name)
    }
    remaining_words = Fraction(budget) * sum(sizes.values())
    remaining_weight = sum(active_weights.values())
    targets = dict.fromkeys(sizes, Fraction(0))
    for name in sorted(
        active_weights, key=lambda name: sizes[name] / active_weights[name]
    ):
        targets[name] = min(
            remaining_words * active_weights[name] / remaining_weight,
            Fraction(max_repeats * sizes[name]),
        )
        remaining_words = remaining_words - targets[name]
        remaining_weight = remaining_weight - active_weights[name]
    return targets


def split_quotas(
    quotas: np.ndarray, num_shards: int, shard_range: range, seed: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each shard in ``shard_range`` with its per-source draw offsets and counts. Shard sizes differ by at most one.

    Each node is seeded by its position in the tree, so any task can compute any shard independently.
    """
    total_blocks = int(quotas.sum())
    stack = [(0, num_shards, np.zeros_like(quotas), quotas)]
    while stack:
        low, high, offsets, counts = stack.pop()
        if low >= shard_range.stop or high <= shard_range.start:
            continue
        if high - low == 1:
            yield low, offsets, counts
            continue
        middle = (low + high) // 2
        left_capacity = (
            total_blocks * middle // num_shards - total_blocks * low // num_shards
        )
        left_counts = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(counts, left_capacity)
        stack += [
            (middle, high, offsets + left_counts, counts - left_counts),
            (low, middle, offsets, left_counts),
        ]


def permute_indices(indices: np.ndarray, size: int, key: Sequence[int]) -> np.ndarray:
    """Map ``indices`` through a keyed permutation of ``range(size)``, using a Feistel network with cycle walking."""
    half_bits = np.uint64((size.bit_length() + 1) // 2)
    mask = (np.uint64(1) << half_bits) - np.uint64(1)
    round_keys = np.random.SeedSequence(key).generate_state(_FEISTEL_STEPS, np.uint64)
    permuted = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = permuted[pending] >> half_bits
        right = permuted[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ mix64(right + round_key) & mask
        permuted[pending] = left << half_bits | right
        pending = pending[permuted[pending] >= size]
    return permuted.astype(np.int64)


def _keyed(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Pack each record into a ``row`` struct and add a ``key`` that matches only when all columns are equal."""
    row = F.col("row")
    key = make_document_key(row["doc_id"], F.xxhash64(row["text"], metadata_hash(row)))
    return documents.select(row_struct(), *extra_cols).withColumn("key", key)


def _select_epoch_copies(entries: DataFrame, seed: int) -> DataFrame:
    """Select the copies that fit within each source's target, plus the best-fitting extra copy if it reduces the error.

    Each output row includes its ``epoch``, ``offset`` and ``block``.
    """
    eligible = entries.filter("size > 0 AND quota > 0").withColumn(
        "place", F.xxhash64("key", F.lit(seed))
    )
    cumulative = (
        OrderedGroups.of(eligible, ["source_number"], ["place", "entry"])
        .with_running(end=running_sum(F.col("size")))
        .rows
    )
    epochs = F.sequence(
        F.lit(0), (F.ceil(F.col("target") / F.col("source_size")) - 1).cast("int")
    )
    copies = cumulative.withColumn("epoch", F.explode(epochs)).withColumn(
        "end", F.expr("epoch * source_size + end")
    )
    copies = materialize(
        copies.withColumn("offset", F.col("end") - F.col("size")), "tapes"
    )

    # At most one copy per source crosses the target boundary.
    cutoffs = copies.filter("offset < target AND end > target").select(
        "source_number", "offset"
    )
    overflow = (
        copies.filter("end > target")
        .drop("offset")
        .join(F.broadcast(cutoffs), "source_number")
    )
    best_fit_order = [F.expr("abs(offset + size - target)"), "end"]
    best_fit = first_per_key(
        overflow.filter("offset + size / 2 < target"), ["source_number"], best_fit_order
    )
    block = F.expr("least(floor(offset / target * quota), quota - 1)").alias("block")
    selected = copies.filter("end <= target").unionByName(best_fit)
    return selected.select("entry", "key", "source_number", "epoch", "offset", block)


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: Sequence[int], shard_blocks: int, seed: int
) -> DataFrame:
    """Return one row per source and block with its assigned ``shard``."""
    num_shards = ceil(sum(quotas) / shard_blocks)

    def assign_blocks(subtrees: Rows) -> Rows:
        for (start,) in subtrees:
            shard_range = range(start, start + _SHARDS_PER_SUBTREE)
            for shard, offsets, counts in split_quotas(
                np.array(quotas), num_shards, shard_range, seed
            ):
                for source in np.flatnonzero(counts).tolist():
                    blocks = permute_indices(
                        offsets[source] + np.arange(counts[source]),
                        quotas[source],
                        [seed, source],
                    )
                    yield from ((source, block, shard) for block in blocks.tolist())

    num_partitions = (
        min(
            ceil(num_shards / _SHARDS_PER_SUBTREE),
            spark.sparkContext.defaultParallelism,
        )
        or 1
    )
    subtrees = spark.range(0, num_shards, _SHARDS_PER_SUBTREE, num_partitions)
    return map_rows(
        subtrees, assign_blocks, "source_number int, block bigint, shard int"
    )
