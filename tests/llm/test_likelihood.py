"""Test context-mixing normalization and learning, and the unigram baseline against reference counts."""

import pickle
import tracemalloc
from collections import Counter
from itertools import product
from math import isfinite, log10
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderloom.llm import context_mixing
from orderloom.llm.context_mixing import (
    compute_coding_costs,
    fit_initial_params,
    make_predictors,
    text_probabilities,
)
from orderloom.llm.contexts import (
    HISTORY_BYTES,
    NGRAM_LIST_SCHEMA,
    NGRAM_ORDERS,
    PerfectHashIndex,
    count_ngrams,
    extract_ngrams,
    map_with_odds,
    marked,
    write_blocks,
)
from orderloom.llm.corpus import document_key
from orderloom.llm.unigrams import unigram_scores
from tests.llm.support import EDGE_CASE_ROWS, make_dataframe, generate_text, tokenize
from tests.support import assert_same_rows, rows_of

TRAINING_TEXTS = [generate_text(seed, 2000, vocabulary=200) for seed in range(10)]


def build_corpus(spark, training: list[str], rows) -> tuple:
    """Return a DataFrame of training texts and rows to score, plus a predicate selecting the training rows."""
    return (
        make_dataframe(spark, [*((-1, text, "learn") for text in training), *rows]),
        F.col("lang") == "learn",
    )


def score_documents(spark, rows, training=TRAINING_TEXTS, **options):
    documents, is_training = build_corpus(spark, training, rows)
    eval_df = documents.filter("lang IS NULL").select(document_key(), "doc_id", "text")
    return eval_df.join(text_probabilities(documents, is_training, **options), "key")


def build_ngram_odds_table(
    spark, training: list[str], texts: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams of arbitrary byte strings and their odds, trained with one block per training text."""
    training_rows = [
        (False, *count_ngrams([text.encode()]).packed()) for text in training
    ]
    blocks = spark.createDataFrame(
        [*training_rows, (True, *count_ngrams(texts, False).packed())],
        f"wanted boolean, {NGRAM_LIST_SCHEMA}",
    )

    def serialize_odds(block, ngrams, odds):
        return pa.table(
            {
                "wanted": block["wanted"],
                "grams": [ngrams.tobytes()],
                "odds": [odds.tobytes()],
            }
        )

    odds_df = map_with_odds(
        write_blocks(blocks),
        serialize_odds,
        "wanted boolean, grams binary, odds binary",
    )
    ((_, ngrams, odds),) = odds_df.filter("wanted").collect()
    return np.frombuffer(ngrams, np.uint64), np.frombuffer(odds, np.uint64).reshape(
        -1, len(NGRAM_ORDERS)
    )


@pytest.fixture(scope="module")
def model_for(spark):
    """Return a factory that builds the ``compute_coding_costs`` model arguments for the given texts."""
    packed_counts = count_ngrams([text.encode() for text in TRAINING_TEXTS]).packed()
    initial_params = fit_initial_params(
        write_blocks(spark.createDataFrame([packed_counts], NGRAM_LIST_SCHEMA))
    )
    return lambda texts: (
        make_predictors(*build_ngram_odds_table(spark, TRAINING_TEXTS, texts)),
        initial_params,
    )


def test_text_shorter_than_one_update_step_benefits_from_fitted_initial_params(spark):
    # Synthetic random text: each letter has four bits of entropy, so long contexts only add noise.
    *training, text = [
        "".join(Random(seed).choices(ascii_lowercase[:16], k=20_000))
        for seed in range(11)
    ]
    ((bits_per_byte,),) = rows_of(
        score_documents(spark, [(1, text[:250])], training).select("bits_per_byte")
    )
    assert bits_per_byte < 4.15


def test_unseen_contexts_get_even_odds_with_large_training_set(spark):
    # Synthetic random text: only the first digit follows a context seen in training.
    training = [
        "".join(Random(seed).choices(ascii_lowercase, k=50_000)) for seed in range(8)
    ]
    digits = "".join(Random(0).choices("0123456789", k=1001))
    scores = dict(
        rows_of(
            score_documents(spark, [(0, digits[:1]), (1, digits)], training).select(
                "doc_id", "score"
            )
        )
    )
    assert scores[1] - scores[0] == pytest.approx(-8000 * log10(2))


def test_odds_match_reference_counts_for_every_ngram_order(spark, many_partitions):
    training = [generate_text(seed, 200, vocabulary=50) for seed in range(4)]
    text = generate_text(9, 60, vocabulary=70).encode()

    def iter_bit_outcomes(text: bytes):
        stream = marked(text)
        for offset, order, bit in product(
            range(HISTORY_BYTES, len(stream)), NGRAM_ORDERS, range(7, -1, -1)
        ):
            yield stream[offset - order : offset], bit, stream[offset] >> bit

    counts = Counter(
        outcome
        for training_text in training
        for outcome in iter_bit_outcomes(training_text.encode())
    )
    ratios = [
        (counts[*context, value] + 0.3) / (counts[*context, value ^ 1] + 0.3)
        for *context, value in iter_bit_outcomes(text)
    ]
    ngrams, odds = build_ngram_odds_table(spark, training, [text])
    actual = odds[
        PerfectHashIndex(ngrams).of(
            extract_ngrams(np.frombuffer(marked(text), np.uint8)[None])[0]
        )
    ]
    assert (
        actual.view(np.int8).ravel().tolist() == np.rint(12 * np.log(ratios)).tolist()
    )


def test_next_byte_probabilities_sum_to_one(model_for, monkeypatch):
    original_code = context_mixing._Mixer.code

    def compute_prefix_costs(texts: list[bytes], trim_bytes: int) -> np.ndarray:
        monkeypatch.setattr(
            context_mixing._Mixer,
            "code",
            lambda *args: original_code(*args[:-1], args[-1] - 8 * trim_bytes),
        )
        return compute_coding_costs(texts, *model)

    prefix = generate_text(20, 200, vocabulary=200).encode()[:515]
    texts = [prefix + bytes([byte]) for byte in range(256)]
    model = model_for(texts)
    assert np.exp(
        compute_prefix_costs(texts, 2) - compute_prefix_costs(texts, 1)
    ).sum() == pytest.approx(1, abs=1e-4)


def test_in_distribution_text_costs_fewer_bits_than_out_of_distribution_text(spark):
    similar_text = generate_text(21, 500, vocabulary=200)
    texts = [
        similar_text,
        similar_text.replace("a", "A"),
        similar_text[::-1],
        generate_text(21, 500, "qrstuvwxyz"),
    ]
    bits_per_byte = dict(
        rows_of(
            score_documents(spark, enumerate(texts)).select("doc_id", "bits_per_byte")
        )
    )
    assert (
        bits_per_byte[0] == bits_per_byte[1] < 2
        and min(bits_per_byte[2], bits_per_byte[3]) > 4
    )


def test_mixer_and_map_each_adapt_within_a_document(model_for, monkeypatch):
    text, costs = generate_text(22, 3000).encode(), []
    model = model_for([text])
    for rate_name in ("_MIXER_RATE", "_MAP_RATE"):
        costs.append(compute_coding_costs([text], *model)[0])
        monkeypatch.setattr(context_mixing, rate_name, 0)
    assert costs[0] < costs[1] < compute_coding_costs([text], *model)[0]


def test_score_is_independent_of_other_texts_in_block(spark, model_for):
    scored_rows = rows_of(
        score_documents(spark, EDGE_CASE_ROWS, block_bytes=9000).select("text", "score")
    )
    model = model_for([(text or "").encode().lower() for _, text in EDGE_CASE_ROWS])
    assert len(scored_rows) == len(EDGE_CASE_ROWS)
    for text, score in scored_rows:
        standalone_cost = compute_coding_costs([(text or "").encode().lower()], *model)[
            0
        ]
        assert (
            isfinite(score)
            and score == pytest.approx(-standalone_cost / np.log(10))
            and score < 0
        )


def test_packing_full_block_bounds_row_size_and_peak_memory():
    # Synthetic random text: an eight-letter alphabet gives about as many distinct n-grams as prose.
    rng = np.random.default_rng(0)
    texts = (
        rng.integers(ord("a"), ord("i"), 50_000, np.uint8).tobytes() for _ in range(700)
    )
    rows = (
        ({"doc_id": doc_id, "text_hash": 0}, True, text)
        for doc_id, text in enumerate(texts)
    )
    tracemalloc.start()
    try:
        row_sizes = [
            len(pickle.dumps(row))
            for row in context_mixing._pack_blocks(rows, context_mixing.BLOCK_BYTES)
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert max(row_sizes) < 4 << 20
    assert peak_bytes < 224 << 20


def test_untrained_model_costs_eight_bits_per_byte_including_end_marker(spark):
    (row,) = (
        score_documents(spark, [(1, "abc")], training=[])
        .select("score", "bits_per_byte")
        .collect()
    )
    assert tuple(row) == pytest.approx((-32 * log10(2), 8))
    assert text_probabilities(make_dataframe(spark, []), F.lit(True)).collect() == []


@pytest.mark.parametrize("learned_ids", [range(-10_000, 9009, 2), range(0)])
def test_unigram_scores_match_reference_counts(spark, many_partitions, learned_ids):
    rows = [
        *EDGE_CASE_ROWS,
        *((seed, generate_text(seed, 300).title()) for seed in range(30)),
    ]
    counts = Counter(
        token
        for doc_id, text in rows
        if doc_id in learned_ids
        for token in [*tokenize(text), None]
    )
    expected = []
    for doc_id, text in set(rows):
        token_counts = [counts[token] for token in [*tokenize(text), None]]
        score = np.log10(
            (np.array(token_counts) + 1) / (counts.total() + len(counts) + 1)
        ).sum()
        expected.append(
            (
                doc_id,
                len(token_counts),
                np.count_nonzero(token_counts),
                counts.total(),
                float(score),
            )
        )
    is_training = F.col("doc_id").isin(
        [doc_id for doc_id, _ in rows if doc_id in learned_ids]
    )
    scores_df = unigram_scores(
        make_dataframe(spark, rows), is_training, block_bytes=9000
    )
    assert_same_rows(scores_df.select("key.doc_id", *scores_df.columns[1:]), expected)


def test_unigram_scores_on_empty_input(spark):
    assert unigram_scores(make_dataframe(spark, []), F.lit(True)).isEmpty()
