"""A cuckoo-filter index mapping 64-bit digests to their content.

It follows Fan et al., "Cuckoo Filter: Practically Better Than Bloom", 2014: a digest's 16-bit
fingerprint is stored in one of two buckets, and either bucket can be derived from the other and the fingerprint.
"""

from __future__ import annotations

import random
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

_SLOTS_PER_BUCKET = 4
_MAX_EVICTIONS = 200
_HASH_MULTIPLIER = 0x5BD1E995


@dataclass(eq=False)
class Entry:
    """A stored digest and its content. Subclasses add their own metadata."""

    digest: int
    content: bytes


class CuckooIndex:
    """An index of live entries. Misses are resolved from fingerprints alone; hits are verified against the content."""

    def __init__(self) -> None:
        self._clear(16)

    @property
    def capacity(self) -> int:
        return len(self._entries)

    def find(self, digest: int, content: bytes) -> Entry | None:
        slot = self._slot_of(digest)
        return (
            None
            if slot is None
            else next((e for e in self._entries[slot] if e.content == content), None)
        )

    def insert(self, entry: Entry) -> None:
        """Insert an entry whose content is not already in the index. Entries with the same digest share a slot."""
        slot = self._slot_of(entry.digest)
        if slot is not None:
            self._entries[slot].append(entry)
        elif evicted := self._place([entry]):
            self._grow([evicted, *filter(None, self._entries)])

    def delete(self, entry: Entry) -> None:
        slot = self._slot_of(entry.digest)
        self._entries[slot].remove(entry)
        if not self._entries[slot]:
            self._fingerprints[slot], self._entries[slot] = 0, None

    def _clear(self, num_buckets: int) -> None:
        self._mask = num_buckets - 1
        self._fingerprints = array("H", [0]) * (num_buckets * _SLOTS_PER_BUCKET)
        self._entries: list[list[Entry] | None] = [None] * (
            num_buckets * _SLOTS_PER_BUCKET
        )
        self._choices = random.Random(num_buckets)

    def _grow(self, entry_groups: list[list[Entry]]) -> None:
        """Double the table and rebuild it from the stored digests, since fingerprints alone cannot be rehashed."""
        while True:
            self._clear(2 * (self._mask + 1))
            if not any(self._place(entries) for entries in entry_groups):
                return

    def _place(self, entries: list[Entry]) -> list[Entry] | None:
        """Assign a slot to a digest, evicting others to their alternate bucket. Return unplaced entries on overflow."""
        fingerprint, bucket = self._home(entries[0].digest)
        for _ in range(_MAX_EVICTIONS):
            for slot in self._slots(bucket, fingerprint, holding=0):
                self._fingerprints[slot], self._entries[slot] = fingerprint, entries
                return None
            slot = bucket * _SLOTS_PER_BUCKET + self._choices.randrange(
                _SLOTS_PER_BUCKET
            )
            fingerprint, self._fingerprints[slot] = (
                self._fingerprints[slot],
                fingerprint,
            )
            entries, self._entries[slot] = self._entries[slot], entries
            bucket = self._other(bucket, fingerprint)
        return entries

    def _slot_of(self, digest: int) -> int | None:
        fingerprint, bucket = self._home(digest)
        hits = self._slots(bucket, fingerprint, holding=fingerprint)
        return next(
            (slot for slot in hits if self._entries[slot][0].digest == digest), None
        )

    def _slots(self, bucket: int, fingerprint: int, holding: int) -> Iterator[int]:
        """Yield the slots in a fingerprint's two buckets whose value equals ``holding``. 0 marks a free slot."""
        for start in (
            bucket * _SLOTS_PER_BUCKET,
            self._other(bucket, fingerprint) * _SLOTS_PER_BUCKET,
        ):
            for slot in range(start, start + _SLOTS_PER_BUCKET):
                if self._fingerprints[slot] == holding:
                    yield slot

    def _home(self, digest: int) -> tuple[int, int]:
        return (digest >> 32) & 0xFFFF or 1, digest & self._mask

    def _other(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ fingerprint * _HASH_MULTIPLIER) & self._mask
