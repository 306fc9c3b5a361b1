"""Data profiling for a staged delivery before it is loaded."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.refs import is_line, row_kind
from orderloom.functions.text import article
from orderloom.schema import FEED_COLUMNS, REF_LEN

_SKETCH_MERGE_GROUPS = 256


def profile_columns(staging: DataFrame, ref_len: int = REF_LEN) -> DataFrame:
    """Compute exact statistics per text column and row kind in a single scan.

    Values are pre-aggregated before the shuffle, so a heavily skewed value shuffles only one row per task.
    """
    value, frequency = F.col("value"), F.col("copies")
    is_non_empty = value != ""
    return (
        staging.select(row_kind(ref_len).alias("row_kind"), *FEED_COLUMNS)
        .unpivot("row_kind", list(FEED_COLUMNS), "column_name", "value")
        .groupBy("row_kind", "column_name", "value")
        .agg(F.count("*").alias("copies"))
        .groupBy("row_kind", "column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(value.isNull(), frequency).otherwise(0)).alias("null_count"),
            F.sum(F.when(value == "", frequency).otherwise(0)).alias("empty_count"),
            F.count_if(is_non_empty).alias("distinct_count"),
            F.max(F.when(is_non_empty, F.length(value))).alias("max_length"),
            F.min(F.when(is_non_empty, F.struct(-frequency, value)))["value"].alias(
                "top_value"
            ),
        )
    )


def find_frequent_articles(
    staging: DataFrame, min_support: float = 0.005, ref_len: int = REF_LEN
) -> DataFrame:
    """Return articles whose share of the feed's lines is at least ``min_support``, with estimated line counts.

    Each task builds a fixed-size frequent-items sketch, so the long tail of rare articles is never
    shuffled. The sketch is sized to keep the error below 10% of ``min_support``: there are no false
    negatives, and no article below 80% of ``min_support`` is reported.
    """
    threshold = 0.9 * min_support
    max_items_tracked = math.ceil(50 / min_support)
    top_k = math.ceil(1.25 / min_support)
    articles = staging.filter(
        is_line(ref_len) & (F.trim("order_description") != "")
    ).select(
        article(F.col("order_description")).alias("article"),
        (F.spark_partition_id() % _SKETCH_MERGE_GROUPS).alias("merger"),
    )
    # Aggregate in two stages so that no single task merges the sketches of all input tasks.
    sketches = articles.groupBy("merger").agg(
        F.expr(f"approx_top_k_accumulate(article, {max_items_tracked})").alias(
            "sketch"
        ),
        F.count("*").alias("lines"),
    )
    # Group by a constant because a global aggregate cannot combine sketches on empty input.
    top_articles = sketches.groupBy(F.lit(True)).agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
        ).alias("leaders"),
        F.sum("lines").alias("lines"),
    )
    return (
        top_articles.select(
            "lines", F.inline("leaders").alias("article", "line_estimate")
        )
        .filter(F.col("line_estimate") >= threshold * F.col("lines"))
        .drop("lines")
    )
