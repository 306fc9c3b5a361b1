"""A bit-level context-mixing language model with online adaptation.

Follows Mahoney, "Adaptive Weighing of Context Models for Lossless Data Compression", 2005:

- Each *predictor* maps the last few bytes, and the bits of the current byte so far, to the odds of the
  next bit. The odds are estimated from per-context counts over all training texts.
- A *mixer* computes a weighted sum of the predictors' log-odds. A gate selects the weight set based on
  whether the position is inside a word and whether the longest context was seen in training.
- An *adaptive probability map* (APM) applies a piecewise-linear correction to the mixed log-odds.

The mixer and APM are fitted on all training texts. Every document starts from the fitted parameters, which are updated
online after each 256-byte *step* has been predicted. A score is therefore a true probability of the text, and does not
depend on which other documents are scored.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.contexts import (
    HISTORY_BYTES,
    NGRAM_LIST_SCHEMA,
    ODDS_SCALE,
    NGRAM_ORDERS,
    NgramCounts,
    PerfectHashIndex,
    added,
    merge_counts,
    count_ngrams,
    select_ngram_lists,
    extract_ngrams,
    aggregate_ngram_counts,
    map_with_odds,
    marked,
    write_blocks,
    stream_with_odds,
    unpacked,
)
from orderloom.llm.corpus import KEY_TYPE, document_key, settled, text_or_empty
from orderloom.llm.tasks import (
    Rows,
    chunked,
    map_rows,
    pack_array,
    release_memory,
    row_bytes,
    unpack_array,
)
from orderloom.operators.keys import first_per_key
from orderloom.sources.scratch import materialize, scratch_scope

# A block is flushed when it reaches the byte limit or, for highly varied texts, the distinct n-gram limit.
BLOCK_BYTES = 32 << 20
_MAX_BLOCK_NGRAMS = 5 << 19
_PART_BYTES = 3 << 20
_BLOCK_SCHEMA = (
    f"keys array<{KEY_TYPE}>, lengths binary, texts binary, {NGRAM_LIST_SCHEMA}"
)

_STEP_BYTES = 256
_LANES = 32
_MIXER_RATE, _MAP_RATE = 0.0015, 0.002
_KNOTS = (1, 2, 4)
_GATES = np.arange(4, dtype=np.uint8)[:, None]

# Uniform weights and no correction. Fitting starts from these values and is regularized towards them.
_DEFAULT_PARAMS = np.array(
    [1 / len(NGRAM_ORDERS)] * (len(_GATES) * len(NGRAM_ORDERS)) + [0] * len(_KNOTS)
)
# Fitting stops when the expected improvement from another pass falls below this fraction of the loss.
_TOLERANCE = 1e-4
_CASE_GRAMS, _CASES_AT_ONCE = 1 << 17, 1 << 13

Predictors = Callable[[np.ndarray], np.ndarray]


class MixerParams(NamedTuple):
    """Initial parameters for every document: mixer weights by gate and predictor, and APM corrections by knot."""

    weights: np.ndarray
    corrections: np.ndarray


@settled
def text_probabilities(
    documents: DataFrame, learn_from: Column, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``score`` (log10 probability of the text and its end marker) and ``bits_per_byte`` per distinct ``key``.

    The model is trained on the rows matching ``learn_from``, with A-Z lowercased. Duplicate rows are counted
    each time. Without training data, all bits have even odds.

    The end marker counts as a byte, so null and empty texts are scored too. Identical texts get identical scores.
    """
    blocks = _write_document_blocks(documents, learn_from, block_bytes)
    initial_params = fit_initial_params(select_ngram_lists(blocks))
    schema = f"key {KEY_TYPE}, score double, bits_per_byte double"
    scores = stream_with_odds(
        blocks,
        lambda *block_odds: partial(
            _score_documents, make_predictors(*block_odds), initial_params
        ),
        schema,
    )
    return first_per_key(scores, ["key"], ["score"])


def fit_initial_params(blocks: DataFrame) -> MixerParams:
    """Fit the mixer and APM with Gauss-Newton iterations to minimize the coding cost of the training bytes.

    Each byte is predicted from leave-one-out counts. Otherwise no context would ever be unseen, and the longest
    context would appear far more reliable than it is on held-out texts.
    """
    with scratch_scope(blocks.sparkSession):
        cases = materialize(
            map_with_odds(
                aggregate_ngram_counts(blocks),
                _count_cases,
                NGRAM_LIST_SCHEMA,
                left_out=1,
            ),
            "cases",
        )
        best_params = _DEFAULT_PARAMS
        loss, step, expected_gain = _compute_newton_step(cases, best_params)
        while expected_gain > _TOLERANCE * loss:
            trial = _compute_newton_step(cases, best_params + step)
            if trial[0] < loss:
                best_params, (loss, step, expected_gain) = best_params + step, trial
            else:
                step, expected_gain = step / 2, expected_gain / 2
    # Round away the floating-point noise caused by nondeterministic summation order.
    return _to_mixer_params(best_params.round(4).astype(np.float32))


def make_predictors(grams: np.ndarray, odds: np.ndarray) -> Predictors:
    """Build a lookup function from rows of these n-grams to their odds, indexed by predictor, row and nibble."""
    index = PerfectHashIndex(grams)

    def predict(rows: np.ndarray) -> np.ndarray:
        row_odds = odds.take(index.of(rows.ravel()), axis=0)
        return row_odds.T.copy().reshape(-1, *rows.shape).view(np.uint32)

    return predict


def compute_coding_costs(
    texts: list[bytes], predictors: Predictors, first: MixerParams
) -> np.ndarray:
    """Return the negative log-likelihood, in nats, of each text in a batch. Texts must be sorted longest first."""
    streams = list(map(marked, texts))
    remaining = np.array([len(text) + 1 for text in texts])
    mixer = _Mixer(len(texts), first)
    costs = np.zeros(len(texts))
    width = HISTORY_BYTES + _STEP_BYTES
    for start in range(0, remaining[0], _STEP_BYTES):
        remaining = remaining[remaining > 0]
        step_bytes = b"".join(
            stream[start : start + width].ljust(width)
            for stream in streams[: len(remaining)]
        )
        grams = extract_ngrams(np.frombuffer(step_bytes, np.uint8).reshape(-1, width))
        odds = predictors(grams)
        costs[: len(remaining)] += mixer.code(
            odds, _select_gates(grams, odds), 8 * remaining
        )
        remaining = remaining - _STEP_BYTES
    return costs


class _Mixer:
    """Gated mixer weights and APM state for a batch of documents, one per lane."""

    def __init__(self, num_lanes: int, start: MixerParams) -> None:
        self._weights = np.tile(start.weights.T / ODDS_SCALE, (num_lanes, 1, 1))
        self._corrections = np.tile(start.corrections[:, None], num_lanes)

    def code(
        self, odds: np.ndarray, gates: np.ndarray, remaining_bits: np.ndarray
    ) -> np.ndarray:
        """Return the coding cost of each lane's next step, and update the parameters from that step.

        ``odds`` holds the log-odds of the observed bit values, by predictor, lane and nibble. The mixed log-odds
        are an odd function of these inputs, so a bit's two probabilities always sum to one.
        """
        num_predictors, num_lanes, num_nibbles = odds.shape
        weights = self._weights[:num_lanes]
        corrections = self._corrections[:, :num_lanes]
        inputs = np.empty((4, num_predictors, num_lanes, num_nibbles), np.float32)
        for bit, bit_inputs in enumerate(inputs):
            bit_inputs[:] = (odds.view(np.int32) << 24 - 8 * bit) >> 24
        gate_mask = (gates[:, None] == _GATES).view(np.uint8).astype(np.float32)
        logits = np.einsum("lph,bplh->blh", weights @ gate_mask, inputs)

        ramps = [logits.clip(-knot, knot) for knot in _KNOTS]
        for ramp, slope in zip(ramps, corrections):
            logits += ramp * slope[:, None]
        inverse_odds = np.exp(-logits.clip(-20, 20))
        if remaining_bits[-1] < 4 * num_nibbles:
            inverse_odds *= (
                4 * np.arange(num_nibbles) < remaining_bits[:, None]
            ).astype(np.float32)

        inverse_probs = 1 + inverse_odds
        error = inverse_odds / inverse_probs
        neg_gradient = np.einsum("blh,bplh->lph", error, inputs) @ gate_mask.transpose(
            0, 2, 1
        )
        weights += (_MIXER_RATE / ODDS_SCALE * neg_gradient).clip(
            -0.1, 0.1
        ) / ODDS_SCALE
        neg_gradient = np.array(
            [
                np.vecdot(error, ramp).sum(axis=0) / knot**2
                for ramp, knot in zip(ramps, _KNOTS)
            ]
        )
        corrections += (_MAP_RATE * neg_gradient).clip(-0.1, 0.1)
        return np.log(inverse_probs.prod(axis=0)).sum(axis=1)


def _select_gates(grams: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """Return the gate for each nibble: 2 if inside a word, plus 1 if the longest context has nonzero log-odds."""
    in_word = (((grams & np.uint64(0xFF00)) >= ord("a") << 8) * np.uint16(0x0202)).view(
        np.uint8
    )
    return in_word | (odds[-1] != 0)


def _write_document_blocks(
    documents: DataFrame, learn_from: Column, block_bytes: int
) -> DataFrame:
    texts = documents.select(
        document_key(),
        F.coalesce(learn_from, F.lit(False)),
        text_or_empty().cast("binary"),
    )
    return write_blocks(
        map_rows(
            texts.toDF("key", "learn", "text"),
            lambda rows: _pack_blocks(rows, block_bytes),
            _BLOCK_SCHEMA,
        )
    )


def _pack_blocks(rows: Rows, block_bytes: int) -> Rows:
    """Yield a row per text part, then a row of n-gram counts per block, so only distinct n-grams stay in memory."""
    parts = chunked(rows, min(block_bytes, _PART_BYTES), row_bytes)
    while True:
        block_counts, total_bytes = None, 0
        release_memory()
        for part in parts:
            texts, texts_by_split = [], {}
            for _, is_training, text in part:
                texts.append(text.lower())
                texts_by_split.setdefault(is_training, []).append(texts[-1])
            lengths = np.array(list(map(len, texts)), np.int64)
            joined = np.frombuffer(b"".join(texts), np.uint8)
            yield [key for key, *_ in part], pack_array(lengths), pack_array(
                joined
            ), None, None, None
            part_counts = added(
                [
                    count_ngrams(split_texts, is_training)
                    for is_training, split_texts in texts_by_split.items()
                ]
            )
            block_counts = (
                part_counts
                if block_counts is None
                else merge_counts(block_counts, part_counts)
            )
            total_bytes += sum(map(row_bytes, part))
            if (
                total_bytes >= block_bytes
                or len(block_counts.grams) >= _MAX_BLOCK_NGRAMS
            ):
                break
        if block_counts is None:
            return
        yield None, None, None, *block_counts.packed()


def _to_mixer_params(params: np.ndarray) -> MixerParams:
    return MixerParams(
        params[: -len(_KNOTS)].reshape(len(_GATES), -1), params[-len(_KNOTS) :]
    )


def _count_cases(block: pa.Table, grams: np.ndarray, odds: np.ndarray) -> pa.Table:
    """Count training cases in the n-gram list format. A *case* packs a bit's gate and four log-odds into an integer."""
    counts = unpacked(block["grams"][0].as_py(), block["counts"][0].as_py()).counts
    case_lists = []
    for start in range(0, len(grams), _CASE_GRAMS):
        chunk = slice(start, start + _CASE_GRAMS)
        gates = (
            _select_gates(grams[chunk], odds[chunk].T.copy().view(np.uint32))
            .repeat(4)
            .astype(np.uint64)
        )
        inputs = (
            odds[chunk]
            .view(np.int8)
            .reshape(-1, len(NGRAM_ORDERS), 8)
            .transpose(0, 2, 1)
            .copy()
            .view(np.uint32)
        )
        case_lists.append(
            added(
                [
                    NgramCounts(
                        gates << np.uint64(32) | inputs.ravel(), counts[chunk].repeat(8)
                    )
                ]
            ).packed()
        )
    return pa.table(list(map(list, zip(*case_lists))), ["size", "grams", "counts"])


def _compute_newton_step(
    cases: DataFrame, params: np.ndarray
) -> tuple[float, np.ndarray, float]:
    """Return the loss at ``params``, the Gauss-Newton step and its expected gain, in one pass over the cases."""
    (weights, corrections), param_indices = _to_mixer_params(params), _to_mixer_params(
        np.arange(len(params))
    )
    knots = np.array(_KNOTS, float)[:, None]

    def compute_partial_sums(rows: Rows) -> Rows:
        loss = 0.0
        neg_gradient = np.zeros(len(params))
        hessian = np.zeros((len(params), len(params)))
        for gate, inputs, counts in (
            batch for row in rows for batch in _group_by_gate(*unpacked(*row))
        ):
            logits = weights[gate] @ inputs
            ramps = logits.clip(-knots, knots)
            inverse_odds = np.exp(-(logits + corrections @ ramps).clip(-20, 20))
            jacobian = np.vstack(
                [inputs * (1 + corrections @ (ramps == logits)), ramps]
            )
            errors = counts * inverse_odds / (1 + inverse_odds)
            indices = np.r_[param_indices.weights[gate], param_indices.corrections]
            loss += counts @ np.log1p(inverse_odds)
            neg_gradient[indices] += jacobian @ errors
            hessian[np.ix_(indices, indices)] += (
                jacobian * (errors / (1 + inverse_odds)) @ jacobian.T
            )
        yield from enumerate([loss, *neg_gradient, *hessian.ravel()])

    totals = np.zeros(1 + len(params) * (1 + len(params)))
    partial_sums = map_rows(
        cases.select("grams", "counts"), compute_partial_sums, "place int, value double"
    )
    for index, total in partial_sums.groupBy("place").sum("value").collect():
        totals[index] = total
    deviation = params - _DEFAULT_PARAMS
    neg_gradient = totals[1 : 1 + len(params)] - deviation
    hessian = totals[1 + len(params) :].reshape(len(params), -1)
    step = np.linalg.solve(hessian + np.eye(len(params)), neg_gradient)
    return totals[0] + deviation @ deviation / 2, step, neg_gradient @ step / 2


def _group_by_gate(cases: np.ndarray, counts: np.ndarray) -> Rows:
    """Yield batches of cases that share a gate, as (gate, log-odds by predictor and case, counts)."""
    boundaries = np.searchsorted(
        cases, np.arange(len(_GATES) + 1, dtype=np.uint64) << np.uint64(32)
    )
    inputs = cases.view(np.int8).reshape(-1, 8)[:, : len(NGRAM_ORDERS)].T.copy()
    for gate, (gate_start, gate_end) in enumerate(zip(boundaries, boundaries[1:])):
        for start in range(gate_start, gate_end, _CASES_AT_ONCE):
            batch = slice(start, min(start + _CASES_AT_ONCE, gate_end))
            yield gate, inputs[:, batch] / ODDS_SCALE, counts[batch].astype(float)


def _score_documents(
    predictors: Predictors,
    first: MixerParams,
    keys: list[dict],
    sizes: bytes,
    joined: bytes,
) -> Rows:
    lengths = unpack_array(sizes, np.int64)
    texts = np.split(unpack_array(joined, np.uint8), np.cumsum(lengths)[:-1])
    costs = np.zeros(len(lengths))
    longest_first = np.argsort(-lengths)
    for start in range(0, len(texts), _LANES):
        batch_indices = longest_first[start : start + _LANES]
        costs[batch_indices] = compute_coding_costs(
            [texts[index].tobytes() for index in batch_indices], predictors, first
        )
    bits_per_byte = costs / log(2) / (lengths + 1)
    return zip(keys, (-costs / log(10)).tolist(), bits_per_byte.tolist())
