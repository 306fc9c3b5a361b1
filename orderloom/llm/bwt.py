"""Build the suffix array of a string collection column by column, using sequential file I/O.

Implements Bauer, Cox, Rosone and Sciortino, "Lightweight LCP Construction for
Next-Generation Sequencing Datasets", 2012. Each *step* consumes one more symbol of every string, from right
to left, and inserts the suffixes that start there into the collection's Burrows-Wheeler transform (BWT) and
longest common prefix (LCP) array. A *pass* reads the partial arrays from one file, buffers the insertions of
several steps, and writes the merged arrays to the other file.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import BinaryIO, NamedTuple

import numpy as np

STEPS_PER_PASS = 24

# One record per suffix: its preceding symbol, and its LCP with the previous suffix in sorted order.
# Symbols are encoded as byte + 1, and 0 is the start-of-string sentinel.
_RECORD_DTYPE = np.dtype([("symbol", np.uint16), ("prefix", np.uint16)])
_MAX_LCP = np.iinfo(np.uint16).max
_POSITION_BITS = 24
_POSITION_LIMIT = 1 << _POSITION_BITS


class SuffixArray(NamedTuple):
    """Parallel arrays with one entry per sorted suffix. Empty suffixes come first; ties are broken by string index."""

    preceding: np.ndarray
    common_prefix: np.ndarray
    string: np.ndarray
    start: np.ndarray


def build_suffix_array(
    strings: Sequence[bytes],
    files: tuple[BinaryIO, BinaryIO],
    steps_per_pass: int = STEPS_PER_PASS,
) -> SuffixArray:
    """Sort all suffixes of ``strings``. They must not contain the byte 0xFF, which never occurs in UTF-8."""
    lengths = np.array([len(string) for string in strings])
    if (
        lengths.max() >= _MAX_LCP
        or (lengths + 1).sum() >= _POSITION_LIMIT
        or any(b"\xff" in string for string in strings)
    ):
        raise ValueError(
            "a collection holds under 16 MB, in strings of under 64 kB without the byte 0xFF"
        )
    columns = np.zeros((lengths.max() + 1, len(strings)), np.uint8)
    for string_id, string in enumerate(strings):
        columns[: len(string), string_id] = np.frombuffer(string, np.uint8)[::-1] + 1

    source, target = files
    num_records = _write_records(source, columns[0], np.zeros(len(strings)))
    active_ids = rows = np.arange(len(strings))
    for first_step in range(1, len(columns), steps_per_pass):
        bwt = _PartialBwt(_read_records(source, num_records))
        for step in range(first_step, min(first_step + steps_per_pass, len(columns))):
            is_active = lengths[active_ids] >= step
            active_ids = active_ids[is_active]
            rows = rows[is_active]
            order, rows, prev_lcp, next_lcp = bwt.locate(
                rows, columns[step - 1, active_ids]
            )
            active_ids = active_ids[order]
            bwt.insert(rows, columns[step, active_ids], prev_lcp, next_lcp)
        num_records = _write_records(target, *bwt.merged())
        source, target = target, source
    records = _read_records(source, num_records)
    return SuffixArray(
        records["symbol"],
        records["prefix"],
        *_recover_suffix_positions(records["symbol"], lengths),
    )


class _PartialBwt:
    """Records stored on disk, plus the *fresh* ones buffered in the current pass. A *row* indexes their merged order."""

    def __init__(self, stored_records: np.ndarray) -> None:
        self._symbols = stored_records["symbol"]
        self._keys = _build_rank_index(stored_records["symbol"])
        # Both LCP arrays end with a padding element for the row after the last.
        self._prefixes = np.append(stored_records["prefix"], np.uint16(0))
        self._fresh_prefixes = np.zeros(1, np.uint16)
        self._fresh_symbols = np.zeros(0, np.uint8)
        self._fresh_rows = np.zeros(0, np.int64)

    def locate(self, rows: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, ...]:
        """Extend the latest suffix of each active string by its preceding symbol. ``rows`` must be ascending.

        The extended suffix's row is the number of records with a smaller symbol, or with the same symbol in an
        earlier row (LF mapping). Its neighbours extend the nearest suffixes with that symbol, so its LCP with
        each is one plus the minimum LCP in between. Returns the sort order of the extended suffixes and, in
        that order, their rows and their LCPs with the previous and next suffixes.
        """
        order = np.argsort(symbols, kind="stable")
        symbol_keys = symbols[order].astype(np.uint32) << _POSITION_BITS
        fresh_keys = _build_rank_index(self._fresh_symbols)
        counts = self._through(rows)
        stored_ranks = np.searchsorted(
            self._keys, symbol_keys + counts[0][order].astype(np.uint32)
        )
        fresh_ranks = np.searchsorted(
            fresh_keys, symbol_keys + counts[1][order].astype(np.uint32)
        )
        stored_before = self._fresh_rows - np.arange(len(self._fresh_rows))

        def find_nearest(
            selector: np.ufunc,
            stored_positions: np.ndarray,
            fresh_positions: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray]:
            """Return ``_through`` counts for the nearest stored or fresh match, falling back to the suffix itself."""
            stored_counts = counts[0].copy()
            fresh_counts = counts[1].copy()
            matches, record_ids = _match_symbol(
                self._keys, stored_positions, symbol_keys
            )
            stored_counts[order[matches]], fresh_counts[order[matches]] = (
                record_ids + 1,
                np.searchsorted(stored_before, record_ids, "right"),
            )
            matches, record_ids = _match_symbol(
                fresh_keys, fresh_positions, symbol_keys
            )
            matches = order[matches]
            candidate_rows = self._fresh_rows[record_ids]
            best_rows = stored_counts[matches] + fresh_counts[matches] - 1
            is_nearer = (best_rows == rows[matches]) | (
                selector(best_rows, candidate_rows) == candidate_rows
            )
            stored_counts[matches[is_nearer]], fresh_counts[matches[is_nearer]] = (
                stored_before[record_ids[is_nearer]],
                record_ids[is_nearer] + 1,
            )
            return stored_counts, fresh_counts

        # The latest suffixes are stored records in the first step of a pass, and fresh records in later steps.
        is_fresh = int(len(fresh_keys) > 0)
        prev_lcp = self._one_more(
            find_nearest(
                np.maximum, stored_ranks - 2 + is_fresh, fresh_ranks - 1 - is_fresh
            ),
            counts,
        )
        next_lcp = self._one_more(
            counts, find_nearest(np.minimum, stored_ranks, fresh_ranks)
        )
        return (
            order,
            stored_ranks + fresh_ranks - 1 + len(rows),
            prev_lcp[order],
            next_lcp[order],
        )

    def insert(
        self,
        rows: np.ndarray,
        symbols: np.ndarray,
        prev_lcp: np.ndarray,
        next_lcp: np.ndarray,
    ) -> None:
        """Insert suffixes at ``rows``, their ascending positions after insertion."""
        offsets = np.arange(len(rows) + 1)
        positions = np.searchsorted(self._fresh_rows, rows - offsets[:-1])
        shifted_rows = self._fresh_rows + np.repeat(
            offsets, np.diff(positions, prepend=0, append=len(self._fresh_rows))
        )
        positions += offsets[:-1]
        self._fresh_rows = _interleave(shifted_rows, positions, rows)
        self._fresh_symbols = _interleave(self._fresh_symbols, positions, symbols)
        self._fresh_prefixes = _interleave(self._fresh_prefixes, positions, prev_lcp)
        next_is_fresh = self._fresh_rows.take(positions + 1, mode="clip") == rows + 1
        self._fresh_prefixes[positions[next_is_fresh] + 1] = next_lcp[next_is_fresh]
        self._prefixes[(rows - positions)[~next_is_fresh]] = next_lcp[~next_is_fresh]

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        symbols = _interleave(self._symbols, self._fresh_rows, self._fresh_symbols)
        return symbols, _interleave(
            self._prefixes[:-1], self._fresh_rows, self._fresh_prefixes[:-1]
        )

    def _through(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count the stored and fresh records up to and including each row."""
        fresh_counts = np.searchsorted(self._fresh_rows, rows, "right")
        return rows + 1 - fresh_counts, fresh_counts

    def _one_more(
        self, starts: tuple[np.ndarray, np.ndarray], ends: tuple[np.ndarray, np.ndarray]
    ) -> np.ndarray:
        """Return one plus the minimum LCP in each range of stored and fresh records, or 0 for an empty range."""
        min_lcp = np.minimum(
            *map(_range_minima, (self._prefixes, self._fresh_prefixes), starts, ends)
        )
        return np.where(min_lcp == _MAX_LCP, 0, min_lcp + 1)


def _build_rank_index(symbols: np.ndarray) -> np.ndarray:
    """Build sorted (symbol, record index) keys for rank queries, which count a symbol's occurrences before a record."""
    return np.sort(
        symbols.astype(np.uint32) << _POSITION_BITS
        | np.arange(len(symbols), dtype=np.uint32)
    )


def _match_symbol(
    keys: np.ndarray, positions: np.ndarray, symbol_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into ``positions`` whose keys match the target symbol, and those keys' record indices."""
    in_bounds = np.flatnonzero((positions >= 0) & (positions < len(keys)))
    record_ids = keys[positions[in_bounds]] ^ symbol_keys[in_bounds]
    is_match = record_ids < _POSITION_LIMIT
    return in_bounds[is_match], record_ids[is_match].astype(np.int64)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute minima over ascending ranges, reducing in reverse order to avoid scanning the gaps between them."""
    bounds = np.stack([ends, starts], axis=1).ravel()[::-1]
    return np.where(
        starts < ends, np.minimum.reduceat(values, bounds)[-2::-2], _MAX_LCP
    )


def _interleave(old: np.ndarray, positions: np.ndarray, new: np.ndarray) -> np.ndarray:
    is_old = np.ones(len(old) + len(new), bool)
    is_old[positions] = False
    merged = np.empty(len(is_old), old.dtype)
    merged[is_old], merged[positions] = old, new
    return merged


def _write_records(file: BinaryIO, symbols: np.ndarray, lcp: np.ndarray) -> int:
    records = np.empty(len(symbols), _RECORD_DTYPE)
    records["symbol"], records["prefix"] = symbols, lcp
    file.seek(0)
    file.write(records.view(np.uint8))
    return len(records)


def _read_records(file: BinaryIO, num_records: int) -> np.ndarray:
    file.seek(0)
    return np.frombuffer(file.read(num_records * _RECORD_DTYPE.itemsize), _RECORD_DTYPE)


def _recover_suffix_positions(
    symbols: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Recover each row's string index and start offset by following the LF mapping from each empty suffix."""
    lf_mapping = np.empty(len(symbols), np.int32)
    lf_mapping[_build_rank_index(symbols) & (_POSITION_LIMIT - 1)] = np.arange(
        len(symbols), dtype=np.int32
    )
    string_ids = np.empty(len(symbols), np.int32)
    start_offsets = np.empty(len(symbols), np.int32)
    active_ids = rows = np.arange(len(lengths))
    while len(rows):
        string_ids[rows], start_offsets[rows] = active_ids, lengths
        is_active = lengths > 0
        active_ids = active_ids[is_active]
        rows = lf_mapping[rows[is_active]]
        lengths = lengths[is_active] - 1
    return string_ids, start_offsets
