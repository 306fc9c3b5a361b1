"""Test suffix arrays against a naive sort, and repeated-substring removal against brute-force window counts."""

import io
import os
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.bwt import build_suffix_array
from orderloom.llm.repeats import remove_repeats
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    replace_random_words,
    make_dataframe,
    generate_text,
)
from tests.support import assert_same_rows


def brute_force_repeats(rows: list[tuple], window_size: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(text[i : i + window_size])
        for text in texts
        for i in range(len(text) - window_size + 1)
    )
    expected = []
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for i in range(len(text) - window_size + 1):
            if counts[hash(text[i : i + window_size])] > 1:
                repeat_mask[i : i + window_size] = b"x" * window_size
        spans = tuple(match.span() for match in re.finditer(b"x+", repeat_mask))
        expected.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(
                    byte for byte, is_repeat in zip(text, repeat_mask) if not is_repeat
                ),
            )
        )
    return expected


def removed(spark, rows: list[tuple], **options) -> list[tuple]:
    output_rows = remove_repeats(make_dataframe(spark, rows), **options).collect()
    return [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in output_rows
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab\0é", max_size=14).map(str.encode), min_size=1, max_size=7),
    st.integers(1, 6),
)
def test_suffix_array_matches_naive_sort(strings, steps_per_pass):
    suffix_array = build_suffix_array(
        strings, (io.BytesIO(), io.BytesIO()), steps_per_pass
    )
    suffixes = sorted(
        (string[offset:], i, offset)
        for i, string in enumerate(strings)
        for offset in range(len(string) + 1)
    )
    assert list(zip(suffix_array.string, suffix_array.start)) == [
        suffix[1:] for suffix in suffixes
    ]
    assert list(suffix_array.preceding) == [
        strings[i][offset - 1] + 1 if offset else 0 for _, i, offset in suffixes
    ]
    lcp_lengths = [
        len(os.path.commonprefix([previous[0], current[0]]))
        for previous, current in zip(suffixes, suffixes[1:])
    ]
    assert list(suffix_array.common_prefix) == [0, *lcp_lengths]


def test_edge_cases_and_minimum_length_boundary(spark):
    passage = generate_text(7, 300, "qrstuvw")
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, f"{doc_id}{passage[:400]}{doc_id}") for doc_id in (1, 2)),
        *((doc_id, f"{doc_id}{passage[500:899]}{doc_id}") for doc_id in (3, 4)),
        (5, passage[1000:1250]),
        (6, passage[1250:1500]),
        (7, passage[1000:1500]),
        (8, "ab" * 201),
        (9, "cd" * 200 + "c"),
        (10, f"é{passage[:400]} {generate_text(8, 50)} {LONG_TEXT[247_000:251_000]}"),
        (11, f"©{passage[:400]}"),
    ]
    assert_same_rows(removed(spark, rows), brute_force_repeats(rows, 400))


def test_oversized_families_are_split_without_missing_repeats(spark, many_partitions):
    base_text = generate_text(4, 60)
    footer = generate_text(5, 5)
    rows = [(i, replace_random_words(base_text, 8, i)) for i in range(40)]
    rows += [
        (i, generate_text(i, 9, "ab", 5) + footer + generate_text(-i, 9, "ab", 5))
        for i in range(40, 120)
    ]
    assert_same_rows(
        removed(spark, rows, min_bytes=48, family_pieces=3),
        brute_force_repeats(rows, 48),
    )


def test_empty_input_and_invalid_min_bytes(spark):
    assert removed(spark, []) == []
    with pytest.raises(ValueError, match="min_bytes"):
        removed(spark, [], min_bytes=2)
