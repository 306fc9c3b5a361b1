"""Document quality scoring with an additive model over full-text statistics."""

from __future__ import annotations

import string

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.additive import AdditiveModel, fit_additive_model
from orderloom.llm.tasks import apply_text_udf
from orderloom.llm.words import distinct, hash_word_ngrams, split_words
from orderloom.sources.scratch import materialize

SAMPLE_ROWS = 50_000

_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "punctuation": _PUNCTUATION,
    "exclamations": "!?",
    "symbols": set(string.punctuation) - set(_PUNCTUATION + "!?"),
    "line_breaks": "\n",
    "spaces": " \t",
}
_IN_CLASS = np.array(
    [
        [chr(byte) in members for byte in range(256)]
        for members in _BYTE_CLASSES.values()
    ],
    float,
)
_SHORT_WORD_BYTES = 3

# Feature names in model input order. All but the first three are fractions of the bytes, words or lines.
FEATURES = (
    "bytes",
    "mean_word_bytes",
    "longest_word_bytes",
    *_BYTE_CLASSES,
    "short_words",
    "distinct_words",
    "words_said_twice",
    "distinct_trigrams",
    "distinct_lines",
    "finished_lines",
)


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> AdditiveModel:
    """Fit a classifier for ``label`` (0 or 1) on at most ``sample_rows`` documents, sampled by ``doc_id`` hash.

    Labels with a null id, a null value or no matching document are ignored. Duplicate labels count once, and
    conflicting labels count towards both classes. With no valid labels, the model scores every document 0.5.
    """
    valid_labels = (
        labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .select("doc_id", "label")
        .distinct()
    )
    matched_labels = valid_labels.join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = materialize(
        matched_labels.orderBy(F.xxhash64("doc_id"), "label").limit(sample_rows),
        "labels",
    )
    features_col = apply_text_udf(
        lambda texts: [list(extract_text_features(texts))], "features array<double>"
    )["features"]
    labelled_docs = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    # Duplicate ids can fan out the join, so apply the limit again.
    examples = labelled_docs.select(
        "doc_id", "label", features_col.alias("features")
    ).distinct()
    sample = (
        examples.orderBy(F.xxhash64("doc_id"), "label", "features")
        .limit(sample_rows)
        .toArrow()
    )
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(features, sample["label"].to_numpy().astype(float))


def quality_score(model: AdditiveModel) -> Column:
    """Return the predicted probability of label 1, based only on the full ``text``.

    Null text is treated as empty, and identical texts get identical scores.
    """
    return apply_text_udf(
        lambda texts: [model.probabilities(extract_text_features(texts))],
        "score double",
    )["score"]


def extract_text_features(texts: list[bytes]) -> np.ndarray:
    """Return a matrix with one row of ``FEATURES`` per text. Fractions with a zero denominator are 0."""
    words = split_words(texts)
    trigrams = hash_word_ngrams(words.hashes, 3)
    features = np.empty((len(texts), len(FEATURES)))
    for row, text, start, end in zip(
        features, texts, words.offsets.tolist(), words.offsets[1:].tolist()
    ):
        hashes = words.hashes[start:end]
        lengths = words.lengths[start:end]
        n_words = max(end - start, 1)
        lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
        row[:] = (
            len(text),
            lengths.sum() / n_words,
            lengths.max(initial=0),
            *_IN_CLASS
            @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            / max(len(text), 1),
            np.count_nonzero(lengths <= _SHORT_WORD_BYTES) / n_words,
            len(distinct(hashes)) / n_words,
            np.count_nonzero(hashes[1:] == hashes[:-1]) / n_words,
            len(distinct(trigrams[start : max(end - 2, start)])) / max(n_words - 2, 1),
            len(set(lines)) / max(len(lines), 1),
            sum(line.endswith((b".", b"!", b"?", b'"')) for line in lines)
            / max(len(lines), 1),
        )
    return features
