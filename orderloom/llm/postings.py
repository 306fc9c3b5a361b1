"""Positional inverted index with phrase and proximity search, implemented with DataFrame functions only.

Candidate start positions come from the phrase's rarest term: its positions minus its offset in the phrase.
Intersecting them with the shifted postings of the second rarest term prunes nearly all candidates, so the
postings of common terms are only looked up for the remaining documents.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.corpus import document_key, text_or_empty
from orderloom.session import settings
from orderloom.sources.scratch import materialize

# Matches runs of non-alphanumeric ASCII characters.
_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Maximum number of 64-bit values to broadcast when filtering the index scan.
MAX_BROADCAST_VALUES = 2_000_000
_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


def tokenize_text() -> Column:
    """Split ``text`` into words, defined as runs of ASCII alphanumeric or non-ASCII characters."""
    return F.array_remove(F.split(text_or_empty(), _SEPARATOR_PATTERN), "")


def term_of(word: Column) -> Column:
    """Return the 64-bit hash of a word after lowercasing ASCII letters only."""
    ascii_lower = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return F.xxhash64(
        F.when(F.length(word) == F.octet_length(word), F.lower(word)).otherwise(
            ascii_lower
        )
    )


class PositionalIndex(NamedTuple):
    """Inverted index with one ``postings`` row per word: ``term``, ``doc_id``, ``text_hash`` and ``position``.

    A sentinel posting with a null term marks the end of each document. The table can be saved and searched later.
    """

    postings: DataFrame
    broadcast_values: int = MAX_BROADCAST_VALUES

    def documents(self) -> DataFrame:
        """Return the ``key`` and ``n_words`` of each indexed row."""
        return self._keyed(self.postings.filter("term IS NULL")).select(
            "key", F.expr("bigint(position) AS n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Match the ``terms`` of each distinct ``phrase``, returning ``key``, ``phrase``, ``start`` and ``positions``.

        A ``slop`` of 0 returns exact matches only. Otherwise each term may be up to ``slop`` words from its
        expected position relative to the rarest term, and ``exact`` is true if no term needed any slop.
        """
        ranked_terms = materialize(self._rarest_first(phrases), "plan")
        rarest = ranked_terms.filter("rank = 1")
        rarest_hits = self._lists(rarest).join(rarest, "term")
        starts = rarest_hits.select(
            "key", "phrase", (F.col("position") - F.col("offset")).alias("start")
        ).distinct()
        second_rarest = ranked_terms.filter("rank = least(2, length)")
        candidates = _match_term_offsets(
            starts, second_rarest, self._lists(second_rarest), slop
        ).select(starts.columns)
        candidates = materialize(candidates, "starts")
        matches = _match_term_offsets(
            candidates, ranked_terms, self._lists(ranked_terms, candidates), slop
        ).filter("size(offsets) = length")
        return matches.select(
            *starts.columns, "positions", F.expr("size(in_place) = length AS exact")
        )

    def _rarest_first(self, phrases: DataFrame) -> DataFrame:
        """Return one row per phrase term, with its ``offset`` and its ``rank`` by ascending corpus frequency."""
        terms = phrases.select(
            "phrase",
            F.size("terms").alias("length"),
            F.posexplode("terms").alias("offset", "term"),
        )
        frequencies = self._lists(terms).groupBy("term").count()
        by_rarity = Window.partitionBy("phrase").orderBy(
            F.asc_nulls_first("count"), "offset"
        )
        return (
            terms.join(frequencies, "term", "left")
            .withColumn("rank", F.row_number().over(by_rarity))
            .drop("count")
        )

    def _lists(self, terms: DataFrame, documents: DataFrame | None = None) -> DataFrame:
        """Prefilter postings by term and, optionally, by document.

        The result may be a superset: filters too large to broadcast are left to the downstream join.
        """
        postings = self._thinned(self.postings, F.col("term"), terms.select("term"))
        if documents is not None:
            postings = self._thinned(
                postings, F.col("text_hash"), documents.select("key.text_hash")
            )
        return self._keyed(postings)

    def _thinned(
        self, postings: DataFrame, join_key: Column, filter_values: DataFrame
    ) -> DataFrame:
        filter_values = filter_values.toDF("wanted").distinct()
        if filter_values.count() > self.broadcast_values:
            return postings
        return postings.join(
            F.broadcast(filter_values), join_key == F.col("wanted"), "left_semi"
        )

    @staticmethod
    def _keyed(postings: DataFrame) -> DataFrame:
        return postings.select(
            "term", F.struct("doc_id", "text_hash").alias("key"), "position"
        )


def build_index(
    documents: DataFrame, broadcast_values: int = MAX_BROADCAST_VALUES
) -> PositionalIndex:
    """Build and materialize the postings for every word in ``text``, without a shuffle."""
    words_with_sentinel = F.concat(tokenize_text(), F.array(F.lit(None).cast("string")))
    tokenized = documents.select(
        document_key(), words_with_sentinel.alias("words")
    ).select("key.*", "words")
    words = tokenized.select(
        "doc_id", "text_hash", F.posexplode_outer("words").alias("position", "word")
    )
    term = F.when(F.col("word").isNotNull(), term_of(F.col("word"))).alias("term")
    postings = words.select(term, "doc_id", "text_hash", "position")
    with settings(documents.sparkSession, _COMPRESSION_CONF):
        return PositionalIndex(materialize(postings, "postings"), broadcast_values)


def _match_term_offsets(
    starts: DataFrame, terms: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Return the candidate starts where at least one term matches within ``slop`` words.

    ``offsets`` lists the matched terms, and ``in_place`` lists those matched at their exact position.
    """
    shifts = F.explode(F.sequence(F.lit(-slop), F.lit(slop)))
    expected = starts.join(terms, "phrase").withColumn("shift", shifts)
    hits = expected.withColumn("position", F.expr("start + offset + shift")).join(
        postings, ["key", "position", "term"]
    )
    return hits.groupBy(*starts.columns, "length").agg(
        F.collect_set("offset").alias("offsets"),
        F.collect_set(F.when(F.col("shift") == 0, F.col("offset"))).alias("in_place"),
        F.sort_array(F.collect_set("position")).alias("positions"),
    )
