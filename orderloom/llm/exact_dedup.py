"""Exact deduplication using in-memory cuckoo-filter indexes of text digests.

Texts are aggregated in two stages. A map-side combine merges nearby duplicates, so even a text that makes
up a third of the corpus produces only a few rows per task. The remaining duplicates are merged after a
shuffle by digest. Digests are evicted once no later row can match them, which bounds memory usage.
"""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.corpus import (
    WHITESPACE_CHARS,
    document_key,
    filter_documents_by_keys,
    settled,
    text_or_empty,
)
from orderloom.llm.cuckoo import CuckooIndex, Entry
from orderloom.llm.tasks import Rows, map_rows
from orderloom.operators.keys import skew_join

MAX_INDEX_BYTES = 32 << 20
_ENTRY_BYTES = 400
# Digests that are equal after this right shift form a range. The second stage processes ranges sequentially.
_RANGE_SHIFT = 52


@dataclass(eq=False)
class _DuplicateGroup(Entry):
    keep_id: int | None
    size: int


def find_exact_duplicates(
    documents: DataFrame, live_bytes: int = MAX_INDEX_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Texts are compared after collapsing each run of ASCII whitespace to a single space. Exactly one row
    is kept per distinct text: the one with the lowest id.

    Null text is treated as empty, and null ids sort last. Duplicate rows are each counted and returned.
    Texts are never truncated. Other columns are ignored, and empty input produces empty output.
    """
    return _verdicts(documents, live_bytes).drop("key")


def drop_exact_duplicates(
    documents: DataFrame, live_bytes: int = MAX_INDEX_BYTES
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all columns unchanged."""
    return filter_documents_by_keys(
        documents, _verdicts(documents, live_bytes).filter("kept")
    )


def _normalise_whitespace() -> Column:
    """Collapse whitespace runs and cast to binary. The regex skips single spaces to avoid most replacements."""
    return F.regexp_replace(
        text_or_empty(), rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]", " "
    ).cast("binary")


@settled
def _verdicts(documents: DataFrame, live_bytes: int) -> DataFrame:
    # Count rows with the same id and text per task, then explode them again so exactly one can be ranked first.
    hashed = documents.select(
        document_key(),
        F.sha2(_normalise_whitespace(), 256).alias("text_sha256"),
        F.spark_partition_id().alias("task"),
    )
    row_number = F.row_number().over(
        Window.partitionBy("text_sha256", "key.doc_id").orderBy("key.text_hash", "task")
    )
    ranked = (
        hashed.groupBy(hashed.columns)
        .agg(F.count("*").alias("rows"))
        .withColumn("place", row_number)
    )
    joined = skew_join(ranked, _group_by_text(documents, live_bytes), "text_sha256")
    return joined.withColumn("copy", F.explode(F.sequence(F.lit(1), "rows"))).select(
        "key",
        "key.doc_id",
        "keep_id",
        "group_size",
        F.expr("key.doc_id <=> keep_id AND place = 1 AND copy = 1").alias("kept"),
        "text_sha256",
    )


def _group_by_text(documents: DataFrame, live_bytes: int) -> DataFrame:
    """Return one row per distinct normalised text, with its hash, lowest id and row count."""

    def finalise_groups(rows: Rows) -> Rows:
        return (
            (sha256(content).hexdigest(), keep_id, size)
            for _, content, keep_id, size in _merge_duplicates(rows, live_bytes)
        )

    normalised = documents.select(
        _normalise_whitespace().alias("content"), F.col("doc_id").cast("bigint")
    )
    hashed = normalised.select(
        F.xxhash64("content").alias("digest"),
        "content",
        "doc_id",
        F.lit(1).alias("size"),
    )
    schema = "digest bigint, content binary, keep_id bigint, size bigint"
    partial_groups = map_rows(
        hashed, lambda rows: _merge_duplicates(rows, live_bytes), schema
    )
    sorted_by_range = partial_groups.repartition("digest").sortWithinPartitions(
        F.shiftright("digest", _RANGE_SHIFT)
    )
    return map_rows(
        sorted_by_range,
        finalise_groups,
        "text_sha256 string, keep_id bigint, group_size bigint",
    )


def _merge_duplicates(rows: Rows, live_bytes: int) -> Rows:
    """Merge rows with equal content. Above ``live_bytes``, evict the oldest groups unless in the current digest range."""
    index = CuckooIndex()
    live_groups = deque()
    used_bytes = 0
    for digest, content, keep_id, size in rows:
        if group := index.find(digest, content):
            group.size += size
            group.keep_id = min({group.keep_id, keep_id} - {None}, default=None)
            continue
        live_groups.append(_DuplicateGroup(digest, content, keep_id, size))
        index.insert(live_groups[-1])
        used_bytes += len(content) + _ENTRY_BYTES
        while (
            used_bytes > live_bytes
            and live_groups[0].digest >> _RANGE_SHIFT != digest >> _RANGE_SHIFT
        ):
            group = live_groups.popleft()
            index.delete(group)
            used_bytes -= len(group.content) + _ENTRY_BYTES
            yield group.digest, group.content, group.keep_id, group.size
    yield from (
        (group.digest, group.content, group.keep_id, group.size)
        for group in live_groups
    )
