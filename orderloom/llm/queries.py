"""Queries that apply the corpus operators to the tables in a dataset directory and report on every input row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.context_mixing import text_probabilities
from orderloom.llm.corpus import document_key, in_fold, read_table
from orderloom.llm.decontamination import find_contamination
from orderloom.llm.exact_dedup import find_exact_duplicates
from orderloom.llm.language import fit_language_model, predict_language
from orderloom.llm.mixture import Weights, mix_sources
from orderloom.llm.near_dedup import find_near_duplicates
from orderloom.llm.perspectives import rotate_perspectives
from orderloom.llm.quality import fit_quality_model, quality_score
from orderloom.llm.repeats import remove_repeats
from orderloom.llm.unigrams import unigram_scores


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated substrings of at least 400 bytes and report removal statistics per document."""
    return remove_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=400
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those that share at least 90% of their three-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), words=3, similarity=0.9
    )


def dialogue_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each conversation into one masked training example per participant."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))


def identical_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace and identify the one to keep from each group."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out the labels of one third of the documents from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    score = quality_score(fit_quality_model(documents, labels))
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under context mixing and a unigram baseline, holding out one seventh."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(7, 2)
    mixing_scores = text_probabilities(documents, ~held_out)
    scored = documents.select(document_key(), held_out.alias("held_out")).join(
        mixing_scores, "key"
    )
    return scored.join(unigram_scores(documents, ~held_out), "key").select(
        "key.doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def rotating_weights(sources: Sequence[str | None]) -> Weights:
    """Assign the weights 1, 2 and 3 to the sources in round-robin order."""
    return {source: index % 3 + 1 for index, source in enumerate(sources)}


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are used in a corpus-sized mixture with round-robin source weights."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return mix_sources(documents, rotating_weights).usage()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one quarter of the documents from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    language = predict_language(fit_language_model(documents.filter(~held_out)))
    predictions = documents.select(
        "doc_id", held_out.alias("held_out"), language.alias("language")
    )
    return predictions.select("doc_id", "held_out", "language.*")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and summarize the matching items."""
    overlap = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        F.size("hit").cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit") > 0).alias("contaminated"),
    )
