"""A Jaccard similarity self-join of sets, using an R-tree over their count vectors.

Tokens are hashed into buckets, and each set is represented by its vector of token counts per bucket.
The intersection size of two sets is at most the sum of their element-wise minima, and the same bound against
the upper corner of a bounding box holds for all points in it (Zhang et al., "A Transformation-Based Framework
for KNN Set Similarity Search", 2020).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

_LEAF_POINTS = 16
_FANOUT = 4
_MIN_DIMENSIONS, _MAX_DIMENSIONS = 16, 1024
_MIN_SHORT_DIMENSIONS = 128
_MAX_SHORT_DIMENSIONS = 1 << 14
# With this many tokens per bucket, the similarity upper bound for unrelated sets is about two thirds.
_SHORT_GROUP_TOKENS = 8


class RTreeNode(NamedTuple):
    """An R-tree node: its point indices, the corners of their bounding box, and the size of their smallest set."""

    members: np.ndarray
    low: np.ndarray
    high: np.ndarray
    smallest: int
    children: list[RTreeNode]


class CountVectorTree:
    """An R-tree, bulk-loaded top-down by splitting each node along its widest dimension."""

    def __init__(self, points: np.ndarray) -> None:
        self.points = points
        self.sizes = points.sum(axis=1)
        self.root = self._box(np.arange(len(points)))

    def leaves_in_reach(
        self, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Probe the tree with all points at once, yielding each leaf's members and the probes that survive pruning."""
        stack = [(self.root, self.root.members)]
        while stack:
            node, probes = stack.pop()
            if not len(probes):
                continue
            points = self.points[probes]
            max_intersection = np.minimum(points, node.high).sum(axis=1)
            min_union = np.maximum(
                np.maximum(points, node.low).sum(axis=1),
                self.sizes[probes] + node.smallest - max_intersection,
            )
            probes = probes[_meets_threshold(max_intersection, min_union, threshold)]
            stack += [(child, probes) for child in node.children]
            if not node.children:
                yield node.members, probes

    def in_reach(
        self, point_index: int, candidates: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return the candidates whose similarity upper bound against the given point meets the threshold."""
        max_intersection = np.minimum(
            self.points[candidates], self.points[point_index]
        ).sum(axis=1)
        return candidates[
            _meets_threshold(
                max_intersection,
                self.sizes[candidates] + self.sizes[point_index] - max_intersection,
                threshold,
            )
        ]

    def _box(self, members: np.ndarray) -> RTreeNode:
        points = self.points[members]
        sizes = self.sizes[members]
        low, high = points.min(axis=0), points.max(axis=0)
        children = []
        if len(members) > _LEAF_POINTS:
            widest_dim = np.argmax(high - low)
            sort_keys = (
                sizes
                if np.ptp(sizes) > high[widest_dim] - low[widest_dim]
                else points[:, widest_dim]
            )
            children = [
                self._box(child_members)
                for child_members in np.array_split(
                    members[np.argsort(sort_keys)], _FANOUT
                )
            ]
        return RTreeNode(members, low, high, sizes.min(), children)


def build_count_vectors(
    token_sets: Sequence[np.ndarray], dimensions: int | None = None
) -> np.ndarray:
    """Build a count vector per set. The default is about one token per bucket, so few differences cancel out."""
    if dimensions is None:
        mean_size = sum(map(len, token_sets)) // len(token_sets)
        dimensions = min(
            max(1 << mean_size.bit_length(), _MIN_DIMENSIONS), _MAX_DIMENSIONS
        )
    buckets_per_set = (
        tokens.view(np.int64) & (dimensions - 1) for tokens in token_sets
    )
    return np.array(
        [np.bincount(buckets, minlength=dimensions) for buckets in buckets_per_set],
        np.int32,
    )


def build_short_vector(tokens: np.ndarray) -> np.ndarray:
    """Build a compact count vector. Its length scales with the set, because large sets look alike in few dimensions."""
    dimensions = 1 << (len(tokens) // _SHORT_GROUP_TOKENS).bit_length()
    return build_count_vectors(
        [tokens], min(max(dimensions, _MIN_SHORT_DIMENSIONS), _MAX_SHORT_DIMENSIONS)
    )[0]


def find_candidate_groups(
    points: Sequence[np.ndarray], threshold: Fraction
) -> Iterator[list[int]]:
    """Yield the indices of each group of two or more short vectors connected by the similarity upper bound.

    Vectors are folded to the length of the shortest. A group whose vectors are all longer is rechecked at
    higher resolution.
    """
    stack = [(list(range(len(points))), 0)]
    while stack:
        members, previous_dimensions = stack.pop()
        dimensions = min(len(points[member]) for member in members)
        if dimensions == previous_dimensions:
            yield members
            continue
        folded = np.array(
            [points[member].reshape(-1, dimensions).sum(axis=0) for member in members],
            np.int32,
        )
        stack += [
            (group, dimensions)
            for group in collect_group_members(
                members, merge_similar_groups(folded, members, threshold)
            )
        ]


def collect_group_members(member_ids: Sequence, group_ids: np.ndarray) -> list[list]:
    """Return the sorted member ids of each group with more than one distinct member."""
    members_by_group = defaultdict(set)
    for member_id, group_id in zip(member_ids, group_ids.tolist()):
        members_by_group[group_id].add(member_id)
    return [
        sorted(members) for members in members_by_group.values() if len(members) > 1
    ]


def merge_similar_groups(
    points: np.ndarray,
    group_ids: Sequence[int],
    threshold: Fraction,
    token_sets: Sequence[np.ndarray] | None = None,
) -> np.ndarray:
    """Merge the groups of points whose similarity bound meets the threshold, verified against ``token_sets`` if given.

    Pairs already in the same group are skipped, so n near-duplicates cost n verifications.
    """
    tree = CountVectorTree(points)
    group_ids = np.array(group_ids)
    for members, probes in tree.leaves_in_reach(threshold):
        for member in members:
            candidates = probes[
                (probes > member) & (group_ids[probes] != group_ids[member])
            ]
            for candidate in (
                tree.in_reach(member, candidates, threshold) if len(candidates) else ()
            ):
                if group_ids[candidate] != group_ids[member] and (
                    token_sets is None
                    or _is_similar(token_sets[member], token_sets[candidate], threshold)
                ):
                    group_ids[group_ids == group_ids[candidate]] = group_ids[member]
    return group_ids


def _is_similar(left: np.ndarray, right: np.ndarray, threshold: Fraction) -> bool:
    intersection_size = len(np.intersect1d(left, right, assume_unique=True))
    return _meets_threshold(
        intersection_size, len(left) + len(right) - intersection_size, threshold
    )


def _meets_threshold(intersection_size, union_size, threshold: Fraction):
    return intersection_size * threshold.denominator >= union_size * threshold.numerator
