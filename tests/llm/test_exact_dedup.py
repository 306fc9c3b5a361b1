"""Test the cuckoo index against a dict, and exact deduplication against a group-by reference."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from orderloom.llm.cuckoo import CuckooIndex, Entry
from orderloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, make_dataframe
from tests.support import assert_same_rows


def reference_exact_dedup(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[
            sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()
        ].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), i == 0, digest)
        for digest, ids in groups.items()
        for i, doc_id in enumerate(ids)
    ]


def test_cuckoo_index_matches_dict_across_resizes_and_deletes():
    rng = random.Random(1)
    index = CuckooIndex()
    expected = {}
    digests = [rng.getrandbits(64) - 2**63 for _ in range(3000)]
    # Force collisions by flipping a bit that neither the fingerprint nor the bucket uses.
    digests += [digest ^ 1 << 60 for digest in digests[:300]]
    for _ in range(30_000):
        key = rng.choice(digests), rng.choice([b"one", b"other"])
        assert index.find(*key) is expected.get(key)
        if key not in expected:
            index.insert(expected.setdefault(key, Entry(*key)))
        elif rng.random() < 0.5:
            index.delete(expected.pop(key))
    assert 2048 < index.capacity <= 8192


def test_cuckoo_index_reuses_deleted_slots():
    rng, index = random.Random(2), CuckooIndex()
    initial_capacity = index.capacity
    for _ in range(100):
        entries = [Entry(rng.getrandbits(63), b"") for _ in range(20)]
        for operation in (index.insert, index.delete):
            for entry in entries:
                operation(entry)
    assert index.capacity == initial_capacity


@pytest.mark.parametrize("live_bytes", [1, 1 << 25])
def test_duplicate_groups_match_reference_for_any_memory_budget(
    spark, many_partitions, live_bytes
):
    variants = [
        "a b",
        "a  b",
        "a\tb",
        "a \r\n b",
        " a b",
        "a b\n",
        "A b",
        "ab",
        LONG_TEXT + ".",
        LONG_TEXT,
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(variants),
        *((100 + n, "hot" if n % 3 else f"text {n % 700}") for n in range(3000)),
    ]
    assert_same_rows(
        find_exact_duplicates(make_dataframe(spark, rows), live_bytes),
        reference_exact_dedup(rows),
    )


def test_keeps_one_unmodified_row_per_text(spark):
    documents = make_dataframe(
        spark,
        [(2, "a b"), (1, "a\n b", "x"), (1, "a\n b", "y"), (1, "c"), (None,), (None,)],
    )
    deduplicated_df = drop_exact_duplicates(documents)
    assert deduplicated_df.dtypes == documents.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [(1, "a\n b"), (1, "c"), (None, None)]
    )


def test_empty_input(spark):
    assert find_exact_duplicates(make_dataframe(spark, [])).isEmpty()
