"""Tests for phrase search and contamination detection against a brute-force scan. Benchmark items are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderloom.llm.decontamination import find_contamination, drop_contaminated
from orderloom.llm.postings import build_index, term_of, tokenize_text
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_dataframe,
    generate_text,
    tokenize,
)
from tests.support import assert_same_rows

ITEM_TYPES = {"item_id": pa.int64(), "text": pa.string()}
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force_contamination(
    rows: list[tuple], items: list[tuple], ngram_size: int
) -> list[tuple]:
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize(text, WORD_PATTERN)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + ngram_size]), set()
            ).add(item_id)
    expected = []
    for doc_id, text in rows:
        words = tokenize(text, WORD_PATTERN)
        matched_positions = set()
        matched_item_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids.update(item_ids)
        expected.append(
            (
                doc_id,
                len(words),
                tuple(sorted(matched_positions)),
                tuple(sorted(map(str, matched_item_ids - {None}))),
            )
        )
    return expected


def collect_tuples(df) -> list[tuple]:
    return [
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in df.collect()
    ]


@pytest.mark.parametrize("broadcast_values", [0, 10_000])
def test_contamination_matches_brute_force_with_and_without_broadcast(
    spark, many_partitions, written_plans, broadcast_values
):
    item_words = generate_text(9, 30).split()
    items = [
        (10, " ".join(item_words)),
        (9, " ".join(item_words[5:16])),
        (9, " ".join(item_words[5:16])),
        (3, "LONE"),
        (4, "É two words"),
        (5, " ".join(LONG_TEXT.split()[-12:])),
        (6, "the " * 12),
        (7, None),
        (8, "?!"),
        (None, "no id"),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (
            1,
            "Intro: "
            + "_,\n".join(word.replace("a", "A") for word in item_words[3:18])
            + ".",
        ),
        (2, " ".join(item_words[:9] + ["gap"] + item_words[9:18])),
        (3, "the " * 40 + "end"),
        (3, "the " * 9),
        (4, "No-ID here"),
        (None, " ".join(item_words[20:])),
    ]
    result_df = find_contamination(
        make_dataframe(spark, rows),
        make_dataframe(spark, items, ITEM_TYPES),
        broadcast_values=broadcast_values,
    )
    assert_same_rows(
        collect_tuples(result_df), brute_force_contamination(rows, items, 10)
    )
    assert not any("Python" in plan or "InArrow" in plan for plan in written_plans)


def test_proximity_search_applies_slop_per_term(spark):
    texts = [
        "a b rare c",
        "a b x rare c",
        "a b x x rare c",
        "b a rare c",
        "a b c a b c a b c",
    ]
    phrases = make_dataframe(spark, [(1, "a b rare c")], ITEM_TYPES).select(
        F.col("item_id").alias("phrase"),
        F.transform(tokenize_text(), term_of).alias("terms"),
    )
    matches = build_index(make_dataframe(spark, enumerate(texts))).search(
        phrases, slop=1
    )
    assert_same_rows(
        collect_tuples(matches.select("key.doc_id", "positions", "exact")),
        [(0, (0, 1, 2, 3), True), (1, (0, 1, 3, 4), False), (3, (0, 1, 2, 3), False)],
    )


def test_drop_contaminated_preserves_clean_rows(spark):
    documents = make_dataframe(
        spark,
        [(1, "a leak"), (1, "clean"), (1, "clean"), (None, "LEAK!"), (None, None)],
    )
    clean_df = drop_contaminated(
        documents, make_dataframe(spark, [(1, "leak")], ITEM_TYPES)
    )
    assert clean_df.dtypes == documents.dtypes
    assert_same_rows(
        clean_df.select("doc_id", "text"), [(1, "clean"), (1, "clean"), (None, None)]
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        collect_tuples(
            find_contamination(
                make_dataframe(spark, []), make_dataframe(spark, [(1, "a")], ITEM_TYPES)
            )
        )
        == []
    )
    assert collect_tuples(
        find_contamination(
            make_dataframe(spark, [(1, "a b")]), make_dataframe(spark, [], ITEM_TYPES)
        )
    ) == [(1, 2, (), ())]
