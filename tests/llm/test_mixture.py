"""Test per-source targets, quota splitting across shards and the resulting data mixture."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from orderloom.llm.mixture import (
    compute_capped_targets,
    mix_sources,
    permute_indices,
    split_quotas,
)
from orderloom.llm.queries import rotating_weights
from tests.llm.support import EDGE_CASE_ROWS, make_dataframe, tokenize
from tests.support import assert_same_rows, rows_of


def test_excess_is_redistributed_until_no_target_exceeds_its_cap():
    sizes = {"a": 10, "b": 130, "c": 860, "d": 0, "e": 200}
    weights = {"a": 3, "b": 2, "c": 1, "d": 1}
    assert compute_capped_targets(sizes, weights, 1, 3) == {
        "a": 30,
        "b": 390,
        "c": 780,
        "d": 0,
        "e": 0,
    }
    assert compute_capped_targets(sizes, weights, 9, 3) == {
        "a": 30,
        "b": 390,
        "c": 2580,
        "d": 0,
        "e": 0,
    }


def test_quota_split_is_exact_and_consistent_across_shard_ranges():
    quotas = np.array([1000, 0, 37, 1, 400])
    shards, offsets, counts = map(
        np.array, zip(*split_quotas(quotas, 13, range(13), seed=5))
    )
    assert list(shards) == list(range(13)) and set(counts.sum(axis=1)) == {110, 111}
    assert (counts.sum(axis=0) == quotas).all() and (
        offsets == counts.cumsum(axis=0) - counts
    ).all()
    assert [
        list(shard_counts)
        for _, _, shard_counts in split_quotas(quotas, 13, range(6, 8), seed=5)
    ] == counts[6:8].tolist()


def test_shard_counts_have_hypergeometric_mean_and_variance():
    counts = [
        next(split_quotas(np.array([30, 90]), 4, range(2, 3), seed))[2][0]
        for seed in range(3000)
    ]
    assert np.mean(counts) == pytest.approx(7.5, rel=0.02)
    assert np.var(counts) == pytest.approx(30 * 0.25 * 0.75 * 90 / 119, rel=0.1)


@pytest.mark.parametrize("size", [1, 2, 7, 64, 1000])
def test_permute_indices_is_bijective(size):
    assert sorted(permute_indices(np.arange(size), size, [1, 2])) == list(range(size))


def test_mixture_meets_targets_and_is_independent_of_partitioning(
    spark, many_partitions
):
    sources = ["hot"] * 9 + ["Zed", "é", "é", None, None, None]
    rows = [(i, "word " * (1 + i % 20), None, sources[i % 15]) for i in range(600)]
    documents = make_dataframe(spark, rows)
    mixture = mix_sources(documents, rotating_weights, block_words=40, shard_blocks=16)
    coalesced_mixture = mix_sources(
        documents.coalesce(1), rotating_weights, block_words=40, shard_blocks=16
    )
    usage = {row.doc_id: row for row in mixture.usage().collect()}
    sizes, sampled_words = Counter(), Counter()
    for doc_id, text, _, source in rows:
        assert (
            usage[doc_id].size == len(tokenize(text))
            and usage[doc_id].taken <= 3 * usage[doc_id].size
        )
        sizes[source] += usage[doc_id].size
        sampled_words[source] += usage[doc_id].taken
    targets = compute_capped_targets(sizes, {"Zed": 1, "hot": 2, "é": 3, None: 1}, 1, 3)
    assert all(
        usage[row[0]][2:4] == (sizes[row[3]], float(targets[row[3]])) for row in rows
    )
    assert all(abs(sampled_words[source] - targets[source]) <= 10 for source in sizes)

    columns = ("shard", "position", "doc_id", "epoch")
    output_rows = sorted(rows_of(mixture.documents().select(*columns)))
    sources_by_shard = defaultdict(list)
    assert_same_rows(coalesced_mixture.documents().select(*columns), output_rows)
    assert sorted(row[2:] for row in output_rows) == [
        (doc_id, epoch)
        for doc_id, row in sorted(usage.items())
        for epoch in range(row.taken // row.size)
    ]
    for shard, position, doc_id, _ in output_rows:
        assert position == len(sources_by_shard[shard])
        sources_by_shard[shard].append(rows[doc_id][3])
    assert len(sources_by_shard) == 10 and all(
        len(set(shard_sources)) >= 3 for shard_sources in sources_by_shard.values()
    )


def test_best_fit_document_fills_remaining_budget(spark):
    rows = [(i, "word " * (1 + i // 8), None, str(i % 8)) for i in range(8 * 200)]
    usage = mix_sources(
        make_dataframe(spark, rows), dict.fromkeys("01234567", 1), budget=0.1
    ).usage()
    source_totals = rows_of(usage.groupBy(usage.doc_id % 8).sum("taken"))
    assert len(source_totals) == 8 and all(
        abs(word_count - 2010) <= 2 for _, word_count in source_totals
    )


def test_edge_case_rows_are_treated_as_separate_documents(spark):
    mixture = mix_sources(make_dataframe(spark, EDGE_CASE_ROWS), {None: 1}, budget=2)
    sizes = [(doc_id, len(tokenize(text))) for doc_id, text in EDGE_CASE_ROWS]
    assert_same_rows(
        mixture.usage().select("doc_id", "size", "taken"),
        [(*row, 2 * row[1]) for row in sizes],
    )
    assert_same_rows(
        mixture.documents().select("doc_id", "text"),
        [row for row in EDGE_CASE_ROWS if tokenize(row[1])] * 2,
    )


def test_empty_input(spark):
    mixture = mix_sources(make_dataframe(spark, []), rotating_weights)
    assert mixture.usage().isEmpty() and mixture.documents().isEmpty()
