"""Build a training mix from raw documents: language ID, exact and near deduplication, decontamination, mixing.

Each stage consumes the full output of the previous one. The first four only filter rows, so extra columns pass
through them unchanged. Empty input produces empty output, and no stage truncates text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.llm.corpus import read_table
from orderloom.llm.decontamination import drop_contaminated
from orderloom.llm.exact_dedup import drop_exact_duplicates
from orderloom.llm.language import drop_unidentified, fit_language_model
from orderloom.llm.mixture import mix_sources
from orderloom.llm.near_dedup import drop_near_duplicates
from orderloom.llm.queries import rotating_weights
from orderloom.sources.scratch import materialize_job


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on labelled rows, then drop texts that are null, have no letters or match no language."""
    return drop_unidentified(docs, fit_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the row with the lowest id (nulls last)."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts at 80% five-word shingle similarity and keep the lowest id. Texts without words never match."""
    return drop_near_duplicates(docs, words=5, similarity=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text shares a word 10-gram with a benchmark item. Texts without words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy, with ``shard``, ``position`` and ``epoch``. Texts without words are dropped."""
    return mix_sources(docs, rotating_weights).documents()


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_job(spark, name, lambda: stage(spark, docs, sf_dir))
    return docs
