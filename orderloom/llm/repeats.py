"""Exact substring deduplication: remove every long substring that occurs more than once in a corpus.

Repeats are detected with suffix arrays (``bwt``). To distribute the work, texts are first split into *pieces*:

1. Each sliding window of the minimum length has an *anchor* (minimizer): its substring with the lowest hash.
   Identical windows have the same anchor at the same offset. A piece covers consecutive windows sharing an anchor.
2. Pieces are bucketed by anchor into *families*, so all occurrences of a window fall in the same family.
   Identical pieces are deduplicated and carry a copy count.
3. Families too large for one task are split by keying on progressively longer substrings of their windows.
4. Each task batches whole families into collections and builds one suffix array per collection.
"""

from __future__ import annotations

import io
import tempfile
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise
from typing import BinaryIO

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from orderloom.llm.bwt import SuffixArray, build_suffix_array
from orderloom.llm.corpus import document_key, settled, text_or_empty
from orderloom.llm.tasks import CHUNK_BYTES, Rows, chunked, apply_text_udf, map_rows
from orderloom.llm.words import GOLDEN_GAMMA, MIX_MULTIPLIER, sliding_uint64_view
from orderloom.operators.keys import first_per_key, skew_join, union_all
from orderloom.session import get_shuffle_partitions
from orderloom.sources.folders import Folder
from orderloom.sources.scratch import materialize, new_scratch_path

MAX_FAMILY_PIECES = 256
_PIECES_PER_COLLECTION = 2048
_MIN_ANCHOR_BYTES = 8
_MAX_WINDOW_BYTES = 2000
_SPLIT_FANOUT = 4
_POSITION_MASK = np.uint64(0xFFFFFFFF)

# ``lead`` is the anchor's offset in the piece; ``reach`` is the end offset of the last of its consecutive ``copies``.
_PIECE_FIELDS = ("family", "variant", "start", "length", "lead", "reach", "copies")


def remove_repeats(
    documents: DataFrame, min_bytes: int = 400, family_pieces: int = MAX_FAMILY_PIECES
) -> DataFrame:
    """Remove repeated substrings, returning ``doc_id``, ``n_bytes``, removed ``spans`` and ``kept`` bytes per row.

    A byte of the UTF-8 text is removed if it is part of a ``min_bytes``-long substring that also occurs elsewhere
    in the input, including overlapping occurrences in the same text. All occurrences are removed. Spans are maximal
    ``[start, end)`` ranges of removed bytes; they may split a multi-byte character, so ``kept`` is binary.

    Null text is treated as empty, and malformed UTF-8 is replaced with U+FFFD. Ids do not affect matching and
    may be null. Duplicate rows count as repeats of each other. Texts are never truncated. Other columns are
    ignored, and empty input produces empty output.
    """
    if not _MIN_ANCHOR_BYTES <= min_bytes <= _MAX_WINDOW_BYTES:
        raise ValueError(
            f"min_bytes lies between {_MIN_ANCHOR_BYTES} and {_MAX_WINDOW_BYTES}"
        )
    texts = documents.select(
        document_key(), F.make_valid_utf8(text_or_empty()).cast("binary").alias("text")
    )
    with_spans = texts.join(
        _repeated_spans(texts, min_bytes, family_pieces), "key", "left"
    )
    spans = F.coalesce("spans", F.array().cast(with_spans.schema["spans"].dataType))
    retained_segments = F.zip_with(
        F.array_prepend(spans["end"], 0),
        F.array_append(spans["start"], F.length("text")),
        lambda start, end: F.substring("text", start + 1, end - start).cast("string"),
    )
    return with_spans.select(
        "key.doc_id",
        F.length("text").cast("bigint").alias("n_bytes"),
        spans.alias("spans"),
        F.array_join(retained_segments, "").cast("binary").alias("kept"),
    )


@settled
def _repeated_spans(texts: DataFrame, window: int, family_pieces: int) -> DataFrame:
    """Return the ``key`` and merged ``spans`` of each text that contains a repeated substring."""
    duplicate_spans, members = _deduplicate_pieces(
        _find_candidate_pieces(texts, window)
    )
    members = _with_content(members, texts)
    span_dfs, bounded_dfs = [duplicate_spans], []
    for bin_width in _bin_widths(window):
        members = materialize(members, "members")
        bounded_dfs.append(members.filter(F.col("members") <= family_pieces))
        oversized = members.filter(F.col("members") > family_pieces)
        if oversized.isEmpty():
            break
        duplicate_spans, members = _deduplicate_pieces(
            _split_families(oversized, window, bin_width)
        )
        span_dfs.append(duplicate_spans)

    def merge_partition(rows: Rows) -> Rows:
        for key, spans in groupby(rows, lambda row: row[:2]):
            yield *key, _merge_spans(row[2:] for row in spans)

    spans = union_all(
        [*span_dfs, _search_suffix_arrays(union_all(bounded_dfs), window)]
    ).distinct()
    sorted_spans = spans.repartition("doc_id", "text_hash").sortWithinPartitions(
        "text_hash", "doc_id", "start"
    )
    merged = map_rows(
        sorted_spans,
        merge_partition,
        "doc_id bigint, text_hash bigint, spans array<struct<start: int, end: int>>",
    )
    return merged.select(F.struct("doc_id", "text_hash").alias("key"), "spans")


def _anchor_bytes(window: int) -> int:
    """Return the anchor length for a window size.

    Longer anchors produce more pieces, while shorter ones put more unrelated pieces in the same family.
    """
    return max(window // 2, _MIN_ANCHOR_BYTES)


def _find_candidate_pieces(texts: DataFrame, window: int) -> DataFrame:
    """Return the pieces whose family occurs more than once, without their content."""
    fields = ", ".join(f"{name} array<bigint>" for name in _PIECE_FIELDS)
    pieces_col = apply_text_udf(
        lambda chunk: list(zip(*(_cut_into_pieces(text, window) for text in chunk))),
        fields,
    )
    piece_arrays = texts.select("key", pieces_col.alias("cuts")).select("key", "cuts.*")
    pieces = materialize(
        piece_arrays.select("key", F.inline(F.arrays_zip(*_PIECE_FIELDS))), "pieces"
    )
    families = (
        pieces.groupBy("family")
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 1")
    )
    return skew_join(pieces, families.select("family"), "family", "left_semi")


def _cut_into_pieces(text: bytes, window: int) -> np.ndarray:
    """Split a text into pieces, returning an array with one row per field and one column per piece.

    Very long texts are processed in overlapping chunks.
    """
    anchor_bytes = _anchor_bytes(window)
    pieces: list[list[int]] = []
    for offset in range(0, len(text) - window + 1, CHUNK_BYTES):
        chunk = text[offset : offset + CHUNK_BYTES + window - 1]
        hashes = sliding_uint64_view(chunk) * GOLDEN_GAMMA
        for shift in _doubling_shifts(8, anchor_bytes):
            hashes ^= hashes >> np.uint64(29)
            hashes = hashes[:-shift] * MIX_MULTIPLIER + hashes[shift:]
        minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        for shift in _doubling_shifts(1, window - anchor_bytes + 1):
            minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])

        starts = [0, *(np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1).tolist()]
        anchors = (minimizers[starts] & _POSITION_MASK).view(np.int64)
        families = hashes[anchors].view(np.int64).tolist()
        for (start, stop), anchor_pos, family in zip(
            pairwise([*starts, len(minimizers)]), anchors.tolist(), families
        ):
            end = stop + window - 1
            content_hash = xxh3_64_intdigest(chunk[start:end]) >> 1
            if pieces and pieces[-1][1] == content_hash:
                pieces[-1][-2:] = offset + end, pieces[-1][-1] + 1
            else:
                pieces.append(
                    [
                        family,
                        content_hash,
                        offset + start,
                        end - start,
                        anchor_pos - start,
                        offset + end,
                        1,
                    ]
                )
    return np.array(pieces, np.int64).reshape(-1, len(_PIECE_FIELDS)).T


def _doubling_shifts(width: int, target: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding aggregate from ``width`` to ``target`` by combining it with itself."""
    while width < target:
        yield (shift := min(width, target - width))
        width += shift


def _deduplicate_pieces(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the spans of exact duplicate pieces, and the distinct pieces of families that still need searching."""
    pieces = materialize(pieces, "pieces")
    dedup_keys = ["family", "variant"]
    copy_counts = pieces.groupBy(dedup_keys).agg(F.sum("copies").alias("copies"))
    distinct_pieces = first_per_key(
        pieces.drop("copies", "reach"), dedup_keys, ["key", "start"]
    )
    variants = materialize(distinct_pieces.join(copy_counts, dedup_keys), "variants")
    duplicates = pieces.join(variants.filter("copies > 1"), dedup_keys, "left_semi")
    families = variants.groupBy("family").agg(
        F.count("*").alias("members"), F.min("copies").alias("fewest")
    )
    unresolved = families.filter("members > 1 AND fewest = 1").drop("fewest")
    return duplicates.selectExpr("key.*", "start", "reach AS end"), skew_join(
        variants, unresolved, "family"
    ).drop("variant")


def _with_content(members: DataFrame, texts: DataFrame) -> DataFrame:
    pieces_by_key = members.groupBy("key").agg(
        F.collect_list(F.struct(*members.drop("key").columns)).alias("pieces")
    )
    joined = first_per_key(texts, ["key"], ["key"]).join(pieces_by_key, "key")
    enriched = F.transform(
        "pieces",
        lambda piece: piece.withField(
            "content", _part("text", piece.start, piece.length)
        ),
    )
    return joined.select("key", F.inline(enriched)).drop("length")


def _part(col_name: str, start: Column, length: Column) -> Column:
    return F.substring(col_name, (start + 1).cast("int"), length.cast("int"))


def _bin_widths(window: int) -> list[int]:
    """Return bin widths as descending powers of four. At width 1, each family is one window and is fully resolved."""
    widths = [1]
    while widths[-1] * _SPLIT_FANOUT <= window - _anchor_bytes(window):
        widths.append(widths[-1] * _SPLIT_FANOUT)
    return widths[::-1]


def _split_families(members: DataFrame, window: int, bin_width: int) -> DataFrame:
    """Split pieces and regroup them into smaller families, keeping identical windows in the same family.

    Windows are binned by anchor offset. All windows in a bin cover the same byte range around the anchor,
    so that substring can be added to the family key.
    """
    lead = F.col("lead")
    max_anchor_offset = F.lit(window - _anchor_bytes(window))
    min_lead = lead - (F.length("content") - window)
    binned = members.withColumn(
        "bin",
        F.explode(F.sequence(F.floor(min_lead / bin_width), F.floor(lead / bin_width))),
    )
    low = F.col("bin") * bin_width
    high = F.least((F.col("bin") + 1) * bin_width - 1, max_anchor_offset)
    first_start = lead - F.least(lead, high)
    last_start = lead - F.greatest(min_lead, low)
    split_pieces = binned.select(
        "key",
        F.xxhash64(
            "family", "bin", _part("content", lead - low, window - high + low)
        ).alias("family"),
        (F.col("start") + first_start).alias("start"),
        (F.col("start") + last_start + window).alias("reach"),
        (lead - first_start).alias("lead"),
        "copies",
        _part("content", first_start, last_start - first_start + window).alias(
            "content"
        ),
    )
    return split_pieces.withColumn("variant", F.xxhash64("content"))


def _search_suffix_arrays(members: DataFrame, window: int) -> DataFrame:
    """Use suffix arrays to find repeated spans in pieces that have no exact duplicate."""
    spark = members.sparkSession
    folder = Folder(spark, new_scratch_path(spark, "transforms"))
    folder.make()
    location = folder.location

    def search_partition(rows: Rows) -> Rows:
        families = (list(family) for _, family in groupby(rows, lambda row: row[0]))
        with _open_scratch_file(location) as source, _open_scratch_file(
            location
        ) as target:
            for collection in chunked(families, _PIECES_PER_COLLECTION):
                _, contents, copies, doc_ids, text_hashes, offsets = zip(
                    *chain.from_iterable(collection)
                )
                for index, start, end in _find_repeated_runs(
                    build_suffix_array(contents, (source, target)), window
                ):
                    if copies[index] == 1:
                        yield doc_ids[index], text_hashes[index], offsets[
                            index
                        ] + start, offsets[index] + end

    pieces = members.select("family", "content", "copies", "key.*", "start")
    partitioned = pieces.repartition(
        get_shuffle_partitions(spark), "family"
    ).sortWithinPartitions("family")
    return map_rows(
        partitioned,
        search_partition,
        "doc_id bigint, text_hash bigint, start bigint, end bigint",
    )


def _open_scratch_file(location: str) -> BinaryIO:
    """Open an anonymous temporary file in the job's shared scratch directory.

    Falls back to an in-memory buffer, which grows to a few megabytes, if the directory is not mounted locally.
    """
    if location.startswith("file:"):
        return tempfile.TemporaryFile(dir=location.removeprefix("file:"))
    return io.BytesIO()


def _find_repeated_runs(
    suffixes: SuffixArray, window: int
) -> Iterator[tuple[int, int, int]]:
    """Return ``(string index, start, end)`` for each run of repeated windows.

    A window is repeated if its suffix shares a prefix of at least ``window`` bytes with a neighbour in sorted order.
    """
    is_repeated = suffixes.common_prefix >= window
    is_repeated[:-1] |= is_repeated[1:]
    positions = np.sort(
        suffixes.string[is_repeated].astype(np.int64) << 32
        | suffixes.start[is_repeated]
    )
    starts = positions[np.diff(positions, prepend=-2) != 1]
    ends = positions[np.diff(positions, append=-2) != 1]
    return zip(
        (starts >> 32).tolist(),
        starts.astype(np.int32).tolist(),
        (ends.astype(np.int32) + window).tolist(),
    )


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by ascending start."""
    merged: list[tuple[int, int]] = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged
