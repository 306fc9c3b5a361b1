"""Near-duplicate detection using an exact Jaccard similarity join on word shingles and connected components.

Count-vector R-trees find and verify the pairs (``count_tree``). A corpus does not fit in one tree, so the
sets are first split into overlapping *candidate groups* such that every similar pair shares a group:

1. Shingles are globally ordered, rarest first. Similar sets share a shingle in their *prefixes*.
2. Sets that share a prefix shingle are assigned to the candidate group of the set with the lowest handle.
3. A first tree, built on short count vectors, prunes members that cannot match any other. Only the
   remaining members have their shingles sent to a second tree, which verifies the candidate pairs.
4. Large groups are split into tiles. Adjacent tiles are joined first, which connects a large cluster of
   near duplicates in linear time. Only sets outside that cluster are compared with the remaining tiles.
"""

from __future__ import annotations

from fractions import Fraction
from hashlib import blake2b
from itertools import groupby, pairwise
from math import ceil

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.corpus import (
    document_key,
    filter_documents_by_keys,
    lowest_id_first,
    settled,
)
from orderloom.llm.count_tree import (
    merge_similar_groups,
    build_count_vectors,
    collect_group_members,
    find_candidate_groups,
    build_short_vector,
)
from orderloom.llm.tasks import Rows, apply_text_udf, map_rows, aggregate_cell_counts
from orderloom.llm.words import distinct, hash_word_ngrams, split_words
from orderloom.operators.components import connected_components
from orderloom.operators.keys import first_per_key, skew_join, semi_join
from orderloom.session import get_shuffle_partitions
from orderloom.sources.scratch import materialize

TILE_SHINGLES = 500_000
# Per-set overhead added to the shingle count when sizing tiles. It bounds the number of sets in a tile.
_SET_WEIGHT = 256
# Groups that fit in one task are still split for parallelism, using this maximum tile count and target sets per tile.
_SHARED_TILES, _SHARED_TILE_SETS = 16, 128
_SKETCH_CELLS = 1 << 21
_LENGTH_BITS = 6


def find_near_duplicates(
    documents: DataFrame,
    words: int = 5,
    similarity: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each input row.

    A document's shingles are its distinct n-grams of ``words`` words, with A-Z lowercased; a shorter text
    is a single shingle. Two documents are linked if their Jaccard similarity is at least ``similarity``, and
    each connected component is identified by its lowest id. Shingles are compared by length and hash.

    A text that is null or has no words is never linked. A component's id is null only if all its document ids
    are null. Identical rows count as duplicates and are each returned. Texts are never truncated.
    Other columns are ignored, and empty input produces empty output.
    """
    members = _members(documents, words, similarity, tile_shingles)
    return members.select(
        "key.doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    documents: DataFrame,
    words: int = 5,
    similarity: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return the lowest-id row of each ``find_near_duplicates`` component, with all columns unchanged."""
    return filter_documents_by_keys(
        documents,
        _members(documents, words, similarity, tile_shingles).filter("key = first"),
    )


def build_shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order. Long shingles, which tend to be rare, sort first."""
    hashes, lengths, offsets = split_words(texts)
    shingles = _hash_shingles(hashes, lengths, width)
    return [
        (
            distinct(shingles[start : end - width + 1])
            if end - start >= width
            else _hash_shingles(
                hashes[start:end], lengths[start:end], max(end - start, 1)
            )
        )
        for start, end in pairwise(offsets.tolist())
    ]


def _hash_shingles(hashes: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    ends = np.concatenate([[0], np.cumsum(lengths)])
    inverted_lengths = np.maximum(
        (1 << _LENGTH_BITS) - 1 - (ends[width:] - ends[:-width]), 0
    ).astype(np.uint64)
    return inverted_lengths << np.uint64(64 - _LENGTH_BITS) | hash_word_ngrams(
        hashes, width
    ) >> np.uint64(_LENGTH_BITS)


@settled
def _members(
    documents: DataFrame, words: int, similarity: float, tile_shingles: int
) -> DataFrame:
    """Map each row's ``key`` to the ``first`` key of its component. Identical shingle sets are joined only once."""
    if words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "a shingle has at least one word, and the similarity lies above 0 and at most at 1"
        )
    threshold = Fraction(similarity).limit_denominator(1_000_000)
    signatures = materialize(
        _compute_signatures(documents, words, threshold), "signatures"
    )
    non_empty_docs = signatures.filter("n_shingles > 0").drop("prefix", "point")
    candidate_groups = _refine_candidate_groups(
        _build_candidate_groups(signatures, threshold),
        signatures,
        threshold,
        tile_shingles,
    )
    components = _find_components(
        documents, non_empty_docs, candidate_groups, words, threshold, tile_shingles
    )

    members = materialize(
        _with_roots(non_empty_docs, components).select("key", "n_shingles", "root"),
        "rooted",
    )
    representatives = first_per_key(members, ["root"], lowest_id_first()).select(
        "root", F.col("key").alias("first")
    )
    summary = representatives.join(
        members.groupBy("root").agg(F.count("*").alias("component_size")), "root"
    )
    empty_docs = signatures.filter("n_shingles = 0").selectExpr(
        "key", "n_shingles", "key AS first", "1L AS component_size"
    )
    return skew_join(members, summary, "root").drop("root").unionByName(empty_docs)


def _compute_signatures(
    documents: DataFrame, words: int, threshold: Fraction
) -> DataFrame:
    """Compute each row's set size, 128-bit ``set_id``, prefix and short count vector.

    The global shingle order used for prefixes does not affect which documents are linked.
    """

    def to_sketch_cells(shingles: np.ndarray) -> np.ndarray:
        return shingles.view(np.int64) & (_SKETCH_CELLS - 1)

    counts = aggregate_cell_counts(
        documents,
        _SKETCH_CELLS,
        lambda texts: [
            to_sketch_cells(np.concatenate(build_shingle_sets(texts, words)))
        ],
    )
    frequency_levels = documents.sparkSession.sparkContext.broadcast(
        _frequency_levels(counts)
    )

    def select_prefix(shingles: np.ndarray) -> np.ndarray:
        rarest_first = np.argsort(
            frequency_levels.value[to_sketch_cells(shingles)], kind="stable"
        )
        return shingles[
            rarest_first[: len(shingles) - ceil(threshold * len(shingles)) + 1]
        ].view(np.int64)

    def compute_batch_signatures(texts: list[bytes]) -> tuple[list, ...]:
        sets = build_shingle_sets(texts, words)
        set_ids = [blake2b(shingles, digest_size=16).digest() for shingles in sets]
        return (
            [*map(len, sets)],
            set_ids,
            [*map(select_prefix, sets)],
            [build_short_vector(shingles).tobytes() for shingles in sets],
        )

    signature = apply_text_udf(
        compute_batch_signatures,
        "n_shingles bigint, set_id binary, prefix array<bigint>, point binary",
    )
    signatures = documents.select(document_key(), signature.alias("signature")).select(
        "key", "signature.*"
    )
    return signatures.withColumn("handle", F.xxhash64("set_id"))


def _frequency_levels(counts: np.ndarray) -> np.ndarray:
    """Bucket sketch counts on a log scale: 0 for counts within the noise floor, plus one per doubling above it."""
    median = np.median(counts)
    return np.log2(
        1 + np.maximum(counts - median, 0) / (2 + 3 * np.sqrt(median))
    ).astype(np.uint8)


def _build_candidate_groups(signatures: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per candidate group member, with the group's ``leader`` and the set's ``handle``.

    The first common shingle of two similar sets falls in an even shorter prefix of the smaller set, its *core*.
    Shingles that appear in no core can therefore be skipped.
    """
    overlap_ratio = 2 * threshold / (1 + threshold)
    in_core = F.expr(
        f"place <= n_shingles * {overlap_ratio.denominator - overlap_ratio.numerator} DIV {overlap_ratio.denominator}"
    )
    postings = signatures.select(
        "handle", "n_shingles", F.posexplode("prefix").alias("place", "shingle")
    )
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(
            F.min("handle").alias("leader"),
            F.max("handle").alias("last"),
            F.bool_or(in_core).alias("in_a_core"),
        )
        .filter("leader < last AND in_a_core")
        .select("shingle", "leader")
    )
    matched_postings = postings.join(materialize(shared_shingles, "shared"), "shingle")
    return materialize(
        matched_postings.select("leader", "handle").distinct(), "neighbourhoods"
    )


def _refine_candidate_groups(
    candidate_groups: DataFrame,
    signatures: DataFrame,
    threshold: Fraction,
    tile_shingles: int,
) -> DataFrame:
    """Split candidate groups into subgroups connected by count-vector similarity. Large groups pass through unchanged."""

    def split_groups(rows: Rows) -> Rows:
        for _, members in groupby(rows, lambda row: row[0]):
            _, handles, packed_vectors = zip(*members)
            for subgroup in find_candidate_groups(
                [np.frombuffer(packed, np.int32) for packed in packed_vectors],
                threshold,
            ):
                leader = min(handles[member] for member in subgroup)
                yield from ((leader, handles[member]) for member in subgroup)

    max_group_size = 2 * min(_SHARED_TILE_SETS, tile_shingles // _SET_WEIGHT)
    large_group_keys = materialize(
        candidate_groups.groupBy("leader")
        .count()
        .filter(F.col("count") > max_group_size),
        "crowds",
    )
    large_groups, small_groups = (
        candidate_groups.join(large_group_keys, "leader", how)
        for how in ("left_semi", "left_anti")
    )
    with_vectors = small_groups.join(
        signatures.select("handle", "point").distinct(), "handle"
    )
    partitioned = _repartition_by_group(
        with_vectors.select("leader", "handle", "point"), "leader"
    )
    subgroups = map_rows(partitioned, split_groups, "leader bigint, handle bigint")
    return materialize(subgroups.unionByName(large_groups).distinct(), "screened")


def _find_components(
    documents: DataFrame,
    non_empty_docs: DataFrame,
    candidate_groups: DataFrame,
    words: int,
    threshold: Fraction,
    tile_shingles: int,
) -> DataFrame:
    """Return each set that is linked to another as a ``member``, with the ``root`` of its connected component."""
    candidates = first_per_key(
        semi_join(non_empty_docs, candidate_groups, ["handle"]),
        ["set_id"],
        lowest_id_first(),
    )
    texts = first_per_key(
        documents.select(document_key(), "text"), ["key"], ["key"]
    ).join(candidates, "key")
    packed = apply_text_udf(
        lambda batch: [
            [shingles.tobytes() for shingles in build_shingle_sets(batch, words)]
        ],
        "shingles binary",
    )
    weight = (F.col("n_shingles") + _SET_WEIGHT).alias("weight")
    sets = materialize(
        texts.select("handle", "set_id", weight, packed["shingles"].alias("shingles")),
        "sets",
    )

    members = candidate_groups.join(sets.drop("shingles"), "handle").drop("handle")
    members = materialize(
        skew_join(
            members, members.groupBy("leader").agg(_tile_count(tile_shingles)), "leader"
        ),
        "seats",
    )
    components = connected_components(
        _links(_pair_adjacent_tiles(members), sets, threshold)
    )
    large_groups = members.filter("tiles > 2")
    if large_groups.isEmpty():
        return components
    extra_edges = _links(
        _pair_remaining_tiles(
            _with_roots(large_groups.drop("tiles"), components), tile_shingles
        ),
        sets,
        threshold,
    )
    return connected_components(components.unionByName(extra_edges).distinct())


def _tile_count(tile_shingles: int) -> Column:
    """Return the number of tiles needed for memory or for parallelism, whichever is greater.

    The count for parallelism is capped because a set may be replicated to every tile.
    """
    parallel_tiles = F.least(
        F.ceil(F.count("*") / _SHARED_TILE_SETS), F.lit(_SHARED_TILES)
    )
    return F.greatest(F.ceil(F.sum("weight") / tile_shingles), parallel_tiles).alias(
        "tiles"
    )


def _pair_adjacent_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles n and n + 1 to cell n, so a candidate group of one or two tiles forms a single cell."""
    tile = F.pmod(F.xxhash64("set_id", "leader"), "tiles")
    last_cell = F.greatest(F.col("tiles") - 2, F.lit(0))
    cells = F.array_distinct(
        F.array(F.greatest(tile - 1, F.lit(0)), F.least(tile, last_cell))
    )
    return members.select(
        "leader",
        F.explode(cells).alias("cell"),
        "set_id",
        F.col("set_id").alias("root"),
    )


def _pair_remaining_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Tile each group's largest component (by weight) separately, and pair each remaining tile with all other tiles."""
    weights = members.groupBy("leader", "root").agg(F.sum("weight").alias("weight"))
    largest_components = first_per_key(
        weights, ["leader"], [F.desc("weight"), "root"]
    ).selectExpr("leader", "root AS mass")
    members = materialize(
        skew_join(members, largest_components, "leader").withColumn(
            "in_mass", F.expr("root = mass")
        ),
        "seats",
    )
    tile_counts = (
        members.groupBy("leader", "in_mass")
        .agg(_tile_count(tile_shingles))
        .groupBy("leader")
        .agg(
            F.sum("tiles").alias("tiles"),
            F.sum(F.when(~F.col("in_mass"), F.col("tiles"))).alias("rest"),
        )
    )
    set_hash = F.xxhash64("set_id")
    num_remaining = F.col("rest")
    num_tiles = F.col("tiles")
    tile = F.when(
        F.col("in_mass"), num_remaining + F.pmod(set_hash, num_tiles - num_remaining)
    ).otherwise(F.pmod(set_hash, num_remaining))
    partner_tiles = F.sequence(
        F.lit(0), F.when(F.col("in_mass"), num_remaining).otherwise(num_tiles) - 1
    )
    tiled = skew_join(members, tile_counts.filter("rest > 0"), "leader").withColumn(
        "tile", tile
    )
    paired = tiled.withColumn("partner", F.explode(partner_tiles)).filter(
        "partner != tile"
    )
    cell = F.least("tile", "partner") * num_tiles + F.greatest("tile", "partner")
    return paired.select("leader", cell.alias("cell"), "set_id", "root")


def _links(cells: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return edges connecting similar sets, using one tree per cell. Sets with the same ``root`` are already connected."""

    def find_edges(rows: Rows) -> Rows:
        for _, cell_rows in groupby(rows, lambda row: row[:2]):
            _, _, roots, packed_sets = zip(*cell_rows)
            index_by_root = {root: index for index, root in enumerate(roots)}
            shingles = [np.frombuffer(packed, np.uint64) for packed in packed_sets]
            groups = merge_similar_groups(
                build_count_vectors(shingles),
                [index_by_root[root] for root in roots],
                threshold,
                shingles,
            )
            yield from (
                (member, min_root)
                for min_root, *others in collect_group_members(roots, groups)
                for member in others
            )

    with_shingles = cells.join(sets, "set_id").select(
        "leader", "cell", "root", "shingles"
    )
    return map_rows(
        _repartition_by_group(with_shingles, "leader", "cell"),
        find_edges,
        "member binary, root binary",
    ).distinct()


def _repartition_by_group(df: DataFrame, *group_cols: str) -> DataFrame:
    """Co-locate each group's rows, using all shuffle partitions because the work is CPU-heavy for its data size.

    ``leader`` is already a hash. Its cells go to consecutive partitions, as rehashing would put several in one.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partition_id = (
        sum(F.pmod(name, F.lit(num_partitions)) for name in group_cols) % num_partitions
    )
    return df.repartitionById(
        num_partitions, partition_id.cast("int")
    ).sortWithinPartitions(*group_cols)


def _with_roots(sets: DataFrame, components: DataFrame) -> DataFrame:
    joined = sets.join(
        components.withColumnRenamed("member", "set_id"), "set_id", "left"
    )
    return joined.withColumn("root", F.coalesce("root", "set_id"))
