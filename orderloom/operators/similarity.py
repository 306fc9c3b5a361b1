"""String similarity self-join for edit distances up to two, without an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.keys import repartition_evenly
from orderloom.sources.scratch import materialize

MAX_EDITS = 2
LONG_TEXT_THRESHOLD = 100


def find_similar_pairs(
    texts: DataFrame, long_text_threshold: int = LONG_TEXT_THRESHOLD
) -> DataFrame:
    """Find every pair ``text_a < text_b`` in the ``text`` column with an edit ``distance`` of 1 or 2.

    Candidates are joined on blocking keys that any such pair must share, then verified by Levenshtein
    distance, so there are no false negatives or false positives.
    """
    distinct_texts = materialize(
        texts.select("text").dropna().distinct().withColumn("id", F.xxhash64("text")),
        "texts",
    )
    deletion_keys = _build_deletion_keys(
        repartition_evenly(
            distinct_texts.filter(F.length("text") <= long_text_threshold + MAX_EDITS)
        )
    )
    index_keys, probe_keys = _build_segment_keys(
        distinct_texts.filter(F.length("text") > long_text_threshold)
    )
    return (
        _find_candidate_pairs(deletion_keys, deletion_keys)
        .unionByName(_find_candidate_pairs(index_keys, probe_keys))
        .distinct()
        .join(distinct_texts.toDF("one", "id_a"), "id_a")
        .join(distinct_texts.toDF("other", "id_b"), "id_b")
        .select(
            F.least("one", "other").alias("text_a"),
            F.greatest("one", "other").alias("text_b"),
            F.levenshtein("one", "other", MAX_EDITS).alias("distance"),
        )
        .filter(F.col("distance") > 0)
    )


def _find_candidate_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Find ID pairs that share a blocking key. The keys are far larger than the input and must not be broadcast."""
    return (
        left.toDF("id_a", "key")
        .join(right.toDF("id_b", "key").hint("merge"), "key")
        .filter("id_a < id_b")
        .drop("key")
    )


def _build_deletion_keys(texts: DataFrame) -> DataFrame:
    """Build blocking keys by hashing each variant of a string with up to two characters deleted.

    Two strings within two edits always share a variant. Strings that share one are nearly identical,
    so a common word such as ``LTD`` never creates a large bucket. In a run of repeated characters
    only the first is deleted, since the others would produce the same variant.
    """
    return (
        texts.selectExpr("*", "explode(sequence(1, length(text) + 1)) AS first")
        .filter("first = 1 OR substr(text, first, 1) <> substr(text, first - 1, 1)")
        .selectExpr("id", "first", "overlay(text, '', first, 1) AS shorter")
        .selectExpr("*", "explode(sequence(first, length(shorter) + 1)) AS second")
        .filter(
            "second = first OR substr(shorter, second, 1) <> substr(shorter, second - 1, 1)"
        )
        .selectExpr("id", "xxhash64(overlay(shorter, '', second, 1)) AS key")
    )


def _build_segment_keys(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build index keys for each string's three segments, and probe keys for those a similar string could have.

    The number of deletion keys is quadratic in string length, so long strings are blocked on segments instead.
    Two edits leave at least one of the three segments intact, shifted by at most two positions.
    """
    segments = texts.selectExpr("*", f"explode(sequence(0, {MAX_EDITS})) AS part")
    offsets_sql = f"explode(sequence(-{MAX_EDITS}, {MAX_EDITS}))"

    def build_key_sql(length: str, shift: str) -> str:
        width = f"(({length}) DIV {MAX_EDITS + 1})"
        return f"xxhash64({length}, part, substr(text, 1 + part * {width} + {shift}, {width})) AS key"

    index_keys = segments.selectExpr("id", build_key_sql("length(text)", "0"))
    probe_keys = (
        segments.selectExpr("*", f"{offsets_sql} AS growth")
        .selectExpr("*", f"{offsets_sql} AS shift")
        .selectExpr("id", build_key_sql("length(text) + growth", "shift"))
    )
    return index_keys, probe_keys
