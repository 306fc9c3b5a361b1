"""Document language identification using a byte-level convolutional network."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.convnet import MAX_FILTER_WIDTH, ConvNet, init_network, train
from orderloom.llm.corpus import text_or_empty
from orderloom.llm.tasks import chunked, apply_text_udf
from orderloom.operators.keys import top_per_key

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 12_000
MAX_LANGUAGES = 1000

_WINDOW_BYTES = 128
# Windows overlap so that every filter is applied at every position in the text.
_STRIDE = _WINDOW_BYTES - MAX_FILTER_WIDTH + 1
_BATCH_WINDOWS = 64
_EXCERPT_BYTES = 1024
_SAMPLING_RESOLUTION = 1 << 48
_TRAINING_STEPS = 800


class LanguageModel(NamedTuple):
    languages: tuple[str, ...]
    network: ConvNet


def fit_language_model(
    documents: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS, seed: int = 0
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, using excerpts of at most ``sample_documents`` documents.

    Rows with a null language or no letters are skipped, and duplicate texts count once.
    The sample is stratified by language and is deterministic for the same texts and seed.
    """
    labelled = documents.select("lang", "text").filter(
        F.col("lang").isNotNull() & _has_letter()
    )
    excerpts = _sample_excerpts(labelled, sample_documents, seed)
    rng = np.random.default_rng(seed)
    network = init_network(len(excerpts), rng)
    if excerpts:
        train(network, _training_batches(list(excerpts.values()), rng), _TRAINING_STEPS)
    return LanguageModel(tuple(excerpts), network)


def predict_language(model: LanguageModel) -> Column:
    """Return a struct of ``lang_pred`` and ``score``, computed from the full ``text`` and no other column.

    Every window of the text is classified, and the score is the top language's mean probability, weighted by
    window length. Ties go to the first language in code-point order. The result is ``und`` with score 0
    if the text is null or has no letters, or if the model has no languages.
    """
    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    if not model.languages:
        return undetermined

    def predict(texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        scores = np.zeros((len(texts), len(model.languages)))
        windows = (
            (text_index, window)
            for text_index, text in enumerate(texts)
            for window in _iter_windows(text)
        )
        for batch in chunked(windows, _BATCH_WINDOWS, lambda _: 1):
            text_indices, contents = zip(*batch)
            weights = np.array([[len(content) + 1] for content in contents])
            np.add.at(
                scores,
                list(text_indices),
                weights * model.network.probabilities(_pad_windows(contents)),
            )
        return [model.languages[best] for best in scores.argmax(axis=1)], scores.max(
            axis=1
        ) / scores.sum(axis=1)

    return F.when(
        _has_letter(), apply_text_udf(predict, "lang_pred string, score double")
    ).otherwise(undetermined)


def drop_unidentified(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep rows scoring at least ``min_score``. If the model has no languages, keep rows that contain a letter."""
    return documents.filter(
        predict_language(model)["score"] >= min_score
        if model.languages
        else _has_letter()
    )


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _iter_windows(text: bytes) -> Iterator[bytes]:
    """Yield overlapping byte windows. The last is shifted back to be full length if the text is long enough."""
    last_start = max(len(text) - _WINDOW_BYTES, 0)
    return (
        text[start : start + _WINDOW_BYTES]
        for start in (*range(0, last_start, _STRIDE), last_start)
    )


def _pad_windows(windows: list[bytes]) -> np.ndarray:
    padded = b"".join(window.ljust(_WINDOW_BYTES) for window in windows).lower()
    return np.frombuffer(padded, np.uint8).reshape(-1, _WINDOW_BYTES)


def _sample_excerpts(
    labelled: DataFrame, sample_documents: int, seed: int
) -> dict[str, list[bytes]]:
    """Sample excerpts per language, downsampling to about twice the quota during the scan to limit the shuffle.

    Each language's sampling rate is based on its distinct text count. A language that falls short is resampled
    at a higher rate until it meets its quota or all its texts are included.
    """
    text_counts = (
        labelled.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(text_counts) > min(MAX_LANGUAGES, sample_documents):
        raise ValueError(
            f"a model learns at most {MAX_LANGUAGES} languages, and needs a document for each"
        )
    if not text_counts:
        return {}
    quota = sample_documents // len(text_counts)
    excerpts, rates = {}, {
        lang: 2 * quota / max(count, 1) for lang, count in text_counts
    }
    while rates:
        excerpts |= _sample_at_rates(labelled, rates, quota, seed)
        rates = {
            lang: 4 * rate
            for lang, rate in rates.items()
            if rate < 1 and len(excerpts.get(lang, ())) < quota
        }
    return dict(sorted(excerpts.items()))


def _sample_at_rates(
    labelled: DataFrame, rates: dict[str, float], quota: int, seed: int
) -> dict[str, list[bytes]]:
    """Sample excerpts from at most ``quota`` distinct texts for each language in ``rates``."""
    rate = F.create_map(*(F.lit(value) for entry in rates.items() for value in entry))[
        F.col("lang")
    ]
    sample_hash = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(_SAMPLING_RESOLUTION))
    content = F.col("text").cast("binary")
    start = (
        sample_hash % (F.greatest(F.length(content) - _EXCERPT_BYTES, F.lit(0)) + 1)
    ).cast("int")
    candidates = labelled.filter(sample_hash < rate * _SAMPLING_RESOLUTION).select(
        "lang",
        sample_hash.alias("chance"),
        F.substring(content, start + 1, F.lit(_EXCERPT_BYTES)).alias("excerpt"),
    )
    excerpts: dict[str, list[bytes]] = {}
    for lang, _, excerpt, _ in sorted(
        top_per_key(candidates.distinct(), ["lang"], ["chance"], quota).collect()
    ):
        excerpts.setdefault(lang, []).append(bytes(excerpt))
    return excerpts


def _training_batches(
    excerpts: list[list[bytes]], rng: np.random.Generator
) -> Iterator[tuple]:
    """Yield batches of windows sampled uniformly across languages. Some are truncated to simulate short texts."""
    while True:
        labels = rng.integers(len(excerpts), size=_BATCH_WINDOWS)
        lengths = np.minimum(
            rng.integers(MAX_FILTER_WIDTH, 3 * _WINDOW_BYTES, _BATCH_WINDOWS),
            _WINDOW_BYTES,
        )
        windows = []
        for label, length, (excerpt_fraction, start_fraction) in zip(
            labels, lengths, rng.random((_BATCH_WINDOWS, 2))
        ):
            excerpt = excerpts[label][int(excerpt_fraction * len(excerpts[label]))]
            start = int(start_fraction * max(len(excerpt) - length + 1, 0))
            windows.append(excerpt[start : start + length])
        yield _pad_windows(windows), labels
