"""Test word hashing against ``bytes.split``, and count aggregation across tasks."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.tasks import aggregate_cell_counts
from orderloom.llm.words import split_words
from tests.llm.support import make_dataframe

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "A", "É", "é", "\0", " ", "\n", "\x0b", "\x1c", " ", "abcdefgh", "ijklmnop"]
)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(TEXT_FRAGMENTS, max_size=12).map("".join).map(str.encode), max_size=5
    )
)
def test_hashes_are_equal_iff_words_are_equal(texts):
    actual = split_words(texts)
    expected = [text.lower().split() for text in texts]
    assert list(np.diff(actual.offsets)) == list(map(len, expected))
    all_words = [word for words in expected for word in words]
    assert list(actual.lengths) == list(map(len, all_words))
    assert (
        len(set(zip(all_words, actual.hashes)))
        == len(set(all_words))
        == len(set(actual.hashes))
    )


def test_counts_are_aggregated_across_tasks_and_slices(spark):
    documents = make_dataframe(spark, [(i, "x" * (i % 4)) for i in range(100)])
    counts = aggregate_cell_counts(
        documents,
        90_001,
        lambda texts: [30_000 * np.array([len(text) for text in texts])],
    )
    assert {cell: counts[cell] for cell in np.flatnonzero(counts)} == {
        0: 25,
        30_000: 25,
        60_000: 25,
        90_000: 25,
    }
