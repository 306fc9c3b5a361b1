"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from orderloom.llm import near_dedup
from orderloom.llm.count_tree import (
    CountVectorTree,
    build_count_vectors,
    find_candidate_groups,
    build_short_vector,
)
from orderloom.llm.near_dedup import (
    drop_near_duplicates,
    find_near_duplicates,
    build_shingle_sets,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    replace_random_words,
    make_dataframe,
    generate_text,
    tokenize,
)
from tests.support import assert_same_rows


def brute_force_near_dedup(
    rows: list[tuple], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    token_lists = [tokenize(text) for _, text in rows]
    shingles = [
        {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
        for tokens in token_lists
    ]
    groups = list(range(len(rows)))
    for left, right in combinations(range(len(rows)), 2):
        overlap = groups[left] != groups[right] and len(
            shingles[left] & shingles[right]
        )
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            groups = [
                groups[left] if group == groups[right] else group for group in groups
            ]
    member_ids = [
        [doc_id for (doc_id, _), doc_group in zip(rows, groups) if doc_group == group]
        for group in groups
    ]
    min_ids = [min(set(ids) - {None}, default=None) for ids in member_ids]
    return list(
        zip(
            (doc_id for doc_id, _ in rows),
            map(len, shingles),
            min_ids,
            map(len, member_ids),
        )
    )


def numbered(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


def test_edge_cases_transitive_matches_and_threshold_boundary(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, replace_random_words(LONG_TEXT, 500, 1)),
        (2, replace_random_words(LONG_TEXT, 2000, 2)),
        (3, numbered(0, 12)),
        (4, numbered(0, 11).upper().replace(" ", "\n\t")),
        (5, numbered(20, 31)),
        (6, numbered(20, 30)),
        *((50 - step, numbered(100 + 5 * step, 202 + 5 * step)) for step in range(25)),
    ]
    expected = brute_force_near_dedup(rows, 3, 90)
    assert {(4, 9, 3, 2), (6, 8, 6, 1), (50, 100, 26, 25)} <= set(expected)
    assert_same_rows(
        find_near_duplicates(make_dataframe(spark, rows), words=3, similarity=0.9),
        expected,
    )


@pytest.mark.parametrize("tile_shingles", [1500, 500_000])
def test_large_clusters_and_outliers_match_brute_force(
    spark, many_partitions, tile_shingles
):
    originals = [generate_text(seed, 120) for seed in range(3)]
    rows = [
        (i, replace_random_words(originals[i % 7 // 3], 1 + i % 4, i))
        for i in range(240)
    ]
    rows += [
        (1000 + doc_id, replace_random_words(text, 1, -doc_id))
        for doc_id, text in rows[::5]
    ]
    expected = brute_force_near_dedup(rows, 5, 80)
    assert 20 < len({row[2] for row in expected}) < 200
    assert_same_rows(
        find_near_duplicates(make_dataframe(spark, rows), tile_shingles=tile_shingles),
        expected,
    )


def test_group_is_split_across_tasks_even_if_it_fits_in_one(spark, monkeypatch):
    base_text = generate_text(1, 150)
    original_links = near_dedup._links
    cell_sizes = []

    def record_cell_sizes(cells, *args):
        cell_sizes.extend(
            size for _, _, size in cells.groupBy("leader", "cell").count().collect()
        )
        return original_links(cells, *args)

    monkeypatch.setattr(near_dedup, "_links", record_cell_sizes)
    rows = [
        (i, replace_random_words(base_text, 1 if i % 20 else 3, i)) for i in range(1500)
    ]
    assert_same_rows(
        find_near_duplicates(make_dataframe(spark, rows)),
        brute_force_near_dedup(rows, 5, 80),
    )
    assert max(cell_sizes) < 320


def test_keeps_one_row_per_group_with_all_columns(spark):
    text = generate_text(1, 200)
    documents = make_dataframe(
        spark,
        [
            (None, text),
            (3, text),
            *[(2, replace_random_words(text, 1, 0), "x")] * 2,
            (4,),
        ],
    )
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.dtypes == documents.dtypes
    assert_same_rows(deduplicated_df.select("doc_id", "lang"), [(2, "x"), (4, None)])


def test_count_vector_tree_prunes_distant_leaves():
    shingle_sets = build_shingle_sets(
        [generate_text(seed, 20 * 2 ** (seed % 8)).encode() for seed in range(128)], 3
    )
    tree = CountVectorTree(build_count_vectors(shingle_sets))
    leaves = list(tree.leaves_in_reach(Fraction(9, 10)))
    assert sorted(np.concatenate([members for members, _ in leaves])) == list(
        range(128)
    )
    assert all(
        set(members) <= set(probes) and len(probes) <= 16 for members, probes in leaves
    )
    assert list(tree.in_reach(0, np.arange(128), Fraction(9, 10))) == [0]


def test_short_vectors_separate_unrelated_texts_and_group_similar_texts_of_any_length():
    similar = [
        numbered(0, 2040),
        numbered(0, 2100),
        LONG_TEXT,
        replace_random_words(LONG_TEXT, 500, 1),
    ]
    unrelated = [generate_text(seed, 9000 + seed) for seed in range(1, 13)]
    vectors = [
        build_short_vector(shingles)
        for shingles in build_shingle_sets(
            [text.encode() for text in [*similar, *unrelated, "a"]], 5
        )
    ]
    assert len(vectors[0]) < len(vectors[1])
    assert sorted(find_candidate_groups(vectors, Fraction(4, 5))) == [[0, 1], [2, 3]]


def test_empty_input(spark):
    assert find_near_duplicates(make_dataframe(spark, [])).isEmpty()
