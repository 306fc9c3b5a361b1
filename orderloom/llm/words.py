"""Vectorized tokenization and word hashing for batches of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Odd 64-bit constants from the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_FINAL_MIX_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts(NamedTuple):
    """Flattened word hashes and lengths for a batch. Text ``i`` occupies the slice ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def split_words(texts: list[bytes]) -> TokenizedTexts:
    """Lowercase ASCII letters, split on ASCII whitespace and compute a 64-bit hash over all bytes of each word."""
    joined = b" ".join([b"", *texts, b" " * 8]).lower()
    data = np.frombuffer(joined, np.uint8)
    is_whitespace = (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]

    blocks = sliding_uint64_view(joined)
    hashes = mix64(
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_word_idx = np.flatnonzero(lengths > 8)
    if len(long_word_idx):
        n_tail_blocks = (lengths[long_word_idx] - 1) // 8
        tail_starts = np.cumsum(n_tail_blocks) - n_tail_blocks
        word_idx = np.repeat(long_word_idx, n_tail_blocks)
        offsets = 8 * (
            np.arange(len(word_idx)) - np.repeat(tail_starts, n_tail_blocks) + 1
        )
        tails = (
            blocks[starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        hashes[long_word_idx] += np.add.reduceat(
            mix64(tails + offsets.view(np.uint64) * GOLDEN_GAMMA), tail_starts
        )
    return TokenizedTexts(
        hashes,
        lengths,
        np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in texts)])),
    )


def hash_word_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a hash for each n-gram of ``ngram_size`` consecutive words."""
    ngram_count = max(len(hashes) - ngram_size + 1, 0)
    combined = np.zeros(ngram_count, np.uint64)
    for shift in range(ngram_size):
        combined *= GOLDEN_GAMMA
        combined += hashes[shift : shift + ngram_count]
    return mix64(combined)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a zero-copy view of each 8-byte sliding window as a little-endian uint64."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ values >> np.uint64(30)) * MIX_MULTIPLIER
    values = (values ^ values >> np.uint64(27)) * _FINAL_MIX_MULTIPLIER
    return values ^ values >> np.uint64(31)
