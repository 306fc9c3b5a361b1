"""Detect benchmark contamination in a training corpus using only DataFrame functions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.corpus import document_key, settled, row_struct
from orderloom.llm.postings import (
    MAX_BROADCAST_VALUES,
    build_index,
    term_of,
    tokenize_text,
)
from orderloom.sources.scratch import materialize


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 0,
    broadcast_values: int = MAX_BROADCAST_VALUES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, matched word positions (``hit``) and matching benchmark ``items``.

    A window is ``window`` consecutive words of a benchmark item's ``text``, or all the words of a shorter
    item. A word matches if it is part of any occurrence of a window; see ``PositionalIndex.search`` for
    ``slop``. ``items`` holds the distinct ``item_id`` values as sorted strings.

    Null text is treated as empty in both inputs. An item with a null id can match but is not listed, and items
    that share a window are all listed. Document ids may be null, and duplicate rows are preserved. Texts are
    never truncated. Other columns are ignored, and an empty benchmark produces no matches.
    """
    return _hits(documents, benchmark, window, slop, broadcast_values).select(
        "key.doc_id", "n_words", "hit", "items"
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return the rows in which ``find_contamination`` finds no match, with all columns unchanged."""
    hits = _hits(documents, benchmark, window, slop, MAX_BROADCAST_VALUES)
    contaminated_keys = materialize(
        hits.filter("size(hit) > 0").select("key").distinct(), "leaks"
    )
    return (
        documents.select(document_key(), row_struct())
        .join(contaminated_keys, "key", "left_anti")
        .select("row.*")
    )


@settled
def _hits(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int,
    slop: int,
    broadcast_values: int,
) -> DataFrame:
    if window < 1 or slop < 0:
        raise ValueError(
            "a window has at least one word, and the slop cannot be negative"
        )
    windows = materialize(_build_benchmark_windows(benchmark, window), "windows")
    index = build_index(documents, broadcast_values)
    matches = materialize(
        index.search(windows.drop("item").distinct(), slop), "matches"
    )

    matched_positions = matches.select("key", F.explode("positions").alias("position"))
    positions_by_doc = matched_positions.groupBy("key").agg(
        F.sort_array(F.collect_set("position")).alias("hit")
    )
    matched_items = (
        matches.select("key", "phrase").distinct().join(windows.drop("terms"), "phrase")
    )
    items_by_doc = matched_items.groupBy("key").agg(
        F.sort_array(F.collect_set("item")).alias("items")
    )
    hits = index.documents().join(
        materialize(positions_by_doc.join(items_by_doc, "key"), "hits"), "key", "left"
    )
    return hits.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("hit", "items")}
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the ``terms`` of each distinct window per ``item``. Identical windows share a ``phrase`` hash."""
    terms = F.transform(tokenize_text(), term_of).alias("terms")
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item"), terms
    ).filter("size(terms) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("terms") - window + 1, F.lit(1)))
    windows = F.transform(starts, lambda start: F.slice("terms", start, window))
    return (
        items.select("item", F.explode(windows).alias("terms"))
        .distinct()
        .withColumn("phrase", F.xxhash64("terms"))
    )
