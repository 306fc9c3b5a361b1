"""Test the distributed operators against brute-force Python implementations, with groups spanning partitions."""

import math
import random
from collections import Counter as Tally
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations, groupby, pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderloom import session
from orderloom.operators.baskets import find_frequent_pairs
from orderloom.operators.components import group_by_shared_tokens
from orderloom.operators.keys import first_per_new_key, last_per_key
from orderloom.operators.ordering import (
    RowCounter,
    OrderedGroups,
    compute_range_boundaries,
    exact_quantiles,
    nth_row,
    number_rows,
    running_count,
    running_min,
    running_sum,
)
from orderloom.operators.proximity import find_nearby_events
from orderloom.operators.similarity import find_similar_pairs
from tests.support import assert_same_rows, rows_of

pytestmark = pytest.mark.usefixtures("many_partitions")


def table(spark, rows, ddl: str):
    column_names = [field.split()[0] for field in ddl.split(",")]
    return spark.createDataFrame(pa.table(dict(zip(column_names, zip(*rows)))), ddl)


@pytest.fixture
def sequences() -> list[tuple]:
    """Return (key, position, value) rows, including a null key and a hot key with about half of the rows."""
    rng = random.Random(1)
    keys = ["hot"] * 8 + [None] * 3 + list("abxyz")
    return [
        (rng.choice(keys), pos, rng.choice([None, *range(-5, 20)]))
        for pos in rng.sample(range(-999, 999), 400)
    ]


def group_rows_by_key(rows):
    sorted_rows = sorted(rows, key=lambda row: (row[0] or "", row[1]))
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[0])]


def test_first_per_new_key_deduplicates_and_skips_existing_keys(spark):
    incoming_df = table(
        spark, [("a", 5), ("a", -3), ("b", -9), ("c", 7)], "key string, src_seq bigint"
    )
    existing_df = table(spark, [("b",), ("b",), ("d",)], "key string")
    assert_same_rows(
        first_per_new_key(incoming_df, existing_df, ["key"]), [("a", -3), ("c", 7)]
    )


def test_last_per_key_treats_null_as_earliest(spark):
    df = table(
        spark,
        [("a", None, 9), ("a", 1, 1), ("b", None, 2), ("b", None, 3)],
        "key string, at bigint, seq bigint",
    )
    assert_same_rows(
        last_per_key(df, ["key"], ["at", "seq"]), [("a", 1, 1), ("b", None, 3)]
    )


def test_row_numbers_are_consecutive_across_partitions(spark, sequences):
    df = table(spark, sequences, "key string, at bigint, value bigint")
    numbered_df = number_rows(
        df, ["at"], RowCounter("some", 2**40, F.col("value") > 15), RowCounter("every")
    )
    matching_positions = sorted(
        pos for _, pos, value in sequences if value is not None and value > 15
    )
    expected = [
        (
            pos,
            (
                2**40 + matching_positions.index(pos)
                if pos in matching_positions
                else None
            ),
            index,
        )
        for index, pos in enumerate(sorted(pos for _, pos, _ in sequences), start=1)
    ]
    assert_same_rows(numbered_df.select("at", "some", "every"), expected)


def test_explicit_range_boundaries_skip_sampling_and_preserve_row_numbers(
    spark, sequences, monkeypatch, written_plans
):
    monkeypatch.setattr(session, "TASK_ROWS", 40)
    df = table(spark, sequences, "key string, at bigint, value bigint")
    balanced_boundaries = compute_range_boundaries(df, "at", len(sequences))
    assert len(balanced_boundaries) == 9
    for boundaries in (balanced_boundaries, [-(2**63), -5000, 0, 2**63 - 1]):
        numbered_df = number_rows(df, ["at"], RowCounter("every"), cuts=boundaries)
        assert_same_rows(
            numbered_df.select("every", "at"),
            list(enumerate(sorted(pos for _, pos, _ in sequences), start=1)),
        )
    assert not any("rangepartitioning" in plan for plan in written_plans)


@pytest.mark.parametrize(
    ("position", "expected"), [(1, [(0,)]), (2, [(1,)]), (2500, [(2499,)]), (3001, [])]
)
def test_nth_row(spark, position, expected):
    assert (
        rows_of(nth_row(spark.range(3000).repartition(5), ["id"], position)) == expected
    )


def test_running_aggregates_lag_and_lead_cross_block_boundaries(spark, sequences):
    ordered_groups = OrderedGroups.of(
        table(spark, sequences, "key string, at bigint, value bigint"), ["key"], ["at"]
    )
    assert (
        ordered_groups.blocks.filter("key = 'hot'").select("_block").distinct().count()
        >= 3
    )
    value_col = F.col("value")
    actual = (
        ordered_groups.with_running(
            count=running_count(),
            total=running_sum(value_col),
            lowest=running_min(value_col),
        )
        .with_previous("before", value_col)
        .with_next("after", value_col)
    )
    expected = []
    for group in group_rows_by_key(sequences):
        padded = [None, *(row[2] for row in group), None]
        for index, row in enumerate(group, start=1):
            prefix = [value for value in padded[: index + 1] if value is not None]
            expected.append(
                (
                    *row,
                    index,
                    sum(prefix),
                    min(prefix, default=None),
                    padded[index - 1],
                    padded[index + 1],
                )
            )
    assert_same_rows(actual.rows, expected)


def test_block_count_scales_beyond_session_shuffle_partitions(
    spark, sequences, monkeypatch
):
    monkeypatch.setattr(session, "TASK_ROWS", 20)
    ordered_groups = OrderedGroups.of(
        table(spark, sequences, "key string, at bigint, value bigint"), ["key"], ["at"]
    )
    actual = rows_of(
        ordered_groups.with_running(count=running_count()).rows.withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert max(Tally(row[-1] for row in actual).values()) <= 40
    expected = [
        (*row, index)
        for group in group_rows_by_key(sequences)
        for index, row in enumerate(group, start=1)
    ]
    assert_same_rows([row[:-1] for row in actual], expected)


def test_exact_quantiles(spark, sequences):
    non_null_rows = [row for row in sequences if None not in row]
    quantiles = {"median": Fraction(1, 2), "p90": Fraction(9, 10), "top": Fraction(1)}
    expected = []
    for group in group_rows_by_key(non_null_rows):
        values = sorted(row[2] for row in group)
        expected.append(
            (
                group[0][0],
                len(values),
                *(values[math.ceil(q * len(values)) - 1] for q in quantiles.values()),
            )
        )
    df = table(spark, non_null_rows, "key string, at bigint, value bigint")
    assert_same_rows(exact_quantiles(df, ["key"], "value", quantiles), expected)


def test_connected_components_handle_long_chains_and_hot_tokens(spark):
    rng = random.Random(2)
    chains = [range(100), rng.sample(range(100, 300), 200)]
    member_tokens = [
        (member, f"link {pair}")
        for chain in chains
        for pair in pairwise(chain)
        for member in pair
    ]
    member_tokens += [(member, "hot") for member in range(300, 500)] * 2
    member_tokens += [
        (rng.randrange(490, 700), str(rng.randrange(150))) for _ in range(250)
    ]
    member_tokens += [(900, None), (901, None), (902, "own")]

    groups = []
    for token in {token for _, token in member_tokens} - {None}:
        members = {
            member for member, member_token in member_tokens if member_token == token
        }
        overlapping_groups = [group for group in groups if group & members]
        groups = [group for group in groups if not group & members] + [
            members.union(*overlapping_groups)
        ]
    expected = [
        (member, min(group))
        for group in groups
        for member in group
        if member != min(group)
    ]
    assert_same_rows(
        group_by_shared_tokens(
            table(spark, member_tokens, "member bigint, token string")
        ),
        expected,
    )


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pairs_include_the_largest_baskets(spark, min_baskets):
    rng = random.Random(3)
    baskets = [
        set(rng.choices(range(40), k=size))
        for size in [200, 90, 60, 25, 25] + [1, 2, 3, 5] * 15
    ]
    support = Tally(item for basket in baskets for item in basket)
    pair_counts = Tally(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (
            a,
            b,
            count,
            support[a],
            support[b],
            count * len(baskets) / (support[a] * support[b]),
        )
        for (a, b), count in pair_counts.items()
        if count >= min_baskets
    ]
    rows = [
        (index, item) for index, basket in enumerate(baskets) for item in basket
    ] * 2
    assert_same_rows(
        find_frequent_pairs(
            table(spark, rows, "basket bigint, item bigint"), min_baskets, tile_items=4
        ),
        expected,
    )


def edit_distance(left: str, right: str) -> int:
    previous = list(range(len(right) + 1))
    for row, a in enumerate(left, start=1):
        current = [row]
        for column, b in enumerate(right, start=1):
            current.append(
                min(
                    previous[column] + 1,
                    current[-1] + 1,
                    previous[column - 1] + (a != b),
                )
            )
        previous = current
    return previous[-1]


@pytest.mark.parametrize("long_text", [100, 6])
def test_similar_pairs_match_brute_force(spark, long_text):
    rng = random.Random(4)
    texts = ["", *("".join(rng.choices("abé📦 ", k=size)) for size in range(1, 20))]
    for _ in range(250):
        text = rng.choice(texts)
        pos = rng.randint(0, len(text))
        texts.append(
            text[:pos] + rng.choice(["", "a", "📦"]) + text[pos + rng.randint(0, 1) :]
        )
    pair_distances = (
        (a, b, edit_distance(a, b)) for a, b in combinations(sorted(set(texts)), 2)
    )
    df = table(spark, [(text,) for text in [*texts, None]], "text string")
    assert_same_rows(
        find_similar_pairs(df, long_text),
        [pair for pair in pair_distances if pair[2] <= 2],
    )


@pytest.mark.parametrize("few_events", [0, 100, 1000])
def test_nearby_events_window_bounds_are_inclusive(spark, few_events):
    rng = random.Random(5)
    tolerance = timedelta(hours=24)

    def make_events(ids: range) -> list[tuple]:
        starts = [datetime(1969, 12, 28), datetime(2023, 3, 9)]
        offsets = [
            timedelta(hours=6 * step, microseconds=jitter)
            for step in range(30)
            for jitter in (-1, 0, 0, 1)
        ]
        return [
            (event_id, rng.choice("aaab"), rng.choice(starts) + rng.choice(offsets))
            for event_id in ids
        ]

    probes = [*make_events(range(300)), (999, "lonely", datetime(2023, 1, 1))]
    events = make_events(range(200, 400))
    expected = []
    for probe in probes:
        nearby_ids = [
            event_id
            for event_id, key, time in events
            if key == probe[1] and abs(time - probe[2]) <= tolerance
        ]
        expected.append((*probe, min(nearby_ids, default=None), len(nearby_ids)))
    ddl = "id bigint, key string, time timestamp_ntz"
    assert_same_rows(
        find_nearby_events(
            table(spark, probes, ddl), table(spark, events, ddl), tolerance, few_events
        ),
        expected,
    )
