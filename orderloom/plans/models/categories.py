"""Classify order lines into spend categories using only their descriptions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import article, spend_category, words
from orderloom.operators.keys import skew_join
from orderloom.plans.joins import join_orders_to_lines
from orderloom.plans.models.fitting import TRAINING_CUT_OFF, deterministic_sum
from orderloom.sources.scratch import materialize

# Smoothing halves the purity of a term seen on this many lines and barely affects very common terms.
_SMOOTHING_LINES = 3


def predict_line_categories(
    orders: DataFrame, lines: DataFrame, cut_off: date = TRAINING_CUT_OFF
) -> DataFrame:
    """Predict the category of each line ordered after the cut-off from earlier lines with the same terms.

    Each unigram and bigram votes for its most frequent category, with a weight that increases with
    its class purity. The model is a DataFrame with one row per term, so neither the vocabulary
    nor the free-text categories have to fit in memory. Descriptions with no known term fall back
    to the most common category.
    """
    labelled = join_orders_to_lines(orders, lines).select(
        "order_line_id",
        "order_date",
        article(F.upper("line_description")).alias("article"),
        spend_category(F.col("order_description")).alias("category"),
    )
    training = (
        labelled.filter(F.col("order_date") <= cut_off)
        .groupBy("article", "category")
        .agg(F.count("*").alias("lines"))
    )
    unlabelled = materialize(
        labelled.filter(F.col("order_date") > cut_off).select(
            "order_line_id", "article"
        ),
        "unlabelled",
    )

    term_counts = (
        _explode_terms(training)
        .groupBy("term", "category")
        .agg(F.sum("lines").alias("lines"))
    )
    purity = F.max("lines") / (F.sum("lines") + _SMOOTHING_LINES)
    vote_weight = F.when(F.col("term") == "", 0.0).otherwise(purity**3)
    term_votes = term_counts.groupBy("term").agg(
        _top_category("lines").alias("category"), vote_weight.alias("vote")
    )
    predictions = (
        skew_join(
            _explode_terms(unlabelled.select("article").distinct()), term_votes, "term"
        )
        .groupBy("article", "category")
        .agg(deterministic_sum(F.col("vote")).alias("votes"))
        .groupBy("article")
        .agg(_top_category("votes").alias("predicted_category"))
    )
    return skew_join(unlabelled, predictions, "article", "left").select(
        "order_line_id", "predicted_category"
    )


def _explode_terms(df: DataFrame) -> DataFrame:
    """Explode each article into its distinct unigrams and bigrams, plus an empty fallback term."""
    bigrams_sql = (
        "transform(words, (word, index) -> concat_ws(' ', word, get(words, index + 1)))"
    )
    return df.withColumn("words", words(F.col("article"))).selectExpr(
        *df.columns,
        f"explode(array_distinct(concat(array(''), words, {bigrams_sql}))) AS term",
    )


def _top_category(score_col: str) -> Column:
    return F.min_by("category", F.struct(-F.col(score_col), "category"))
