"""An R-tree over count vectors that generates candidate pairs of similar sets within one tile.

Tokens are hashed into buckets, and each set is represented by its vector of bucket counts. The overlap of two sets
is at most the sum of their element-wise minima. Likewise, a set's overlap with any set in a bounding box is at most
the sum of its minima with the box's upper corner. See Zhang et al., "An Efficient Framework for Exact Set
Similarity Search Using Tree Structure Indexes" (2017).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

_FANOUT = 8
_MIN_GROUPS, _MAX_GROUPS = 16, 4096
_MAX_COORDINATES_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class BoundingBoxes:
    """An array of bounding boxes. A point is represented as a degenerate box.

    Each box stores its upper ``corner``, the ``size`` of its smallest set, and ``reach``, an upper bound on
    the overlap that any of its sets can have with another set.
    """

    corner: np.ndarray
    size: np.ndarray
    reach: np.ndarray

    def __len__(self) -> int:
        return len(self.size)

    def take(self, indices: np.ndarray) -> BoundingBoxes:
        return BoundingBoxes(
            self.corner[indices], self.size[indices], self.reach[indices]
        )

    def parents(self) -> BoundingBoxes:
        child_starts = np.arange(0, len(self), _FANOUT)
        return BoundingBoxes(
            np.maximum.reduceat(self.corner, child_starts),
            np.minimum.reduceat(self.size, child_starts),
            np.maximum.reduceat(self.reach, child_starts),
        )


def build_count_vectors(
    token_sets: Sequence[np.ndarray], max_overlap: np.ndarray
) -> BoundingBoxes:
    """Convert hashed token sets to count vectors. About two tokens per bucket keeps small differences detectable."""
    sizes = np.array([len(tokens) for tokens in token_sets])
    num_buckets = int(np.clip(sizes.mean() // 2, _MIN_GROUPS, _MAX_GROUPS))
    return BoundingBoxes(
        np.array(
            [
                np.bincount(tokens % num_buckets, minlength=num_buckets)
                for tokens in token_sets
            ],
            np.int32,
        ),
        sizes,
        max_overlap,
    )


class CountTree:
    """A packed R-tree, bulk-loaded top-down by splitting each node's points along their widest dimension."""

    def __init__(self, points: BoundingBoxes) -> None:
        self._order = _bulk_load_order(
            np.column_stack([points.corner, points.size, points.reach])
        )
        self._levels = [points.take(self._order)]
        while len(self._levels[0]) > _FANOUT:
            self._levels.insert(0, self._levels[0].parents())

    def candidates(
        self, probes: BoundingBoxes, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (probe, point) index pairs whose upper bound on Jaccard similarity meets ``threshold``."""
        probe_idx = np.arange(len(probes))
        node_idx = np.zeros(len(probes), np.int64)
        batch_size = _MAX_COORDINATES_PER_BATCH // probes.corner.shape[1]
        for level in self._levels:
            probe_idx = np.repeat(probe_idx, _FANOUT)
            node_idx = (node_idx[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
            probe_idx = probe_idx[node_idx < len(level)]
            node_idx = node_idx[node_idx < len(level)]
            is_candidate = np.zeros(len(node_idx), bool)
            for start in range(0, len(node_idx), batch_size):
                batch = slice(start, start + batch_size)
                is_candidate[batch] = _may_meet_threshold(
                    probes.take(probe_idx[batch]),
                    level.take(node_idx[batch]),
                    threshold,
                )
            probe_idx = probe_idx[is_candidate]
            node_idx = node_idx[is_candidate]
        return probe_idx, self._order[node_idx]


def meets_similarity_threshold(
    overlap: np.ndarray | int, size_sum: np.ndarray | int, threshold: Fraction
) -> np.ndarray | bool:
    """Check whether the Jaccard similarity of two sets meets ``threshold``, using exact integer arithmetic."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _may_meet_threshold(
    points: BoundingBoxes, boxes: BoundingBoxes, threshold: Fraction
) -> np.ndarray:
    max_overlap = np.minimum(
        np.minimum(points.corner, boxes.corner).sum(axis=1),
        np.minimum(points.reach, boxes.reach),
    )
    return meets_similarity_threshold(
        max_overlap, points.size + np.maximum(boxes.size, max_overlap), threshold
    )


def _bulk_load_order(points: np.ndarray) -> np.ndarray:
    if len(points) <= _FANOUT:
        return np.arange(len(points))
    points_per_child = _FANOUT
    while points_per_child * _FANOUT < len(points):
        points_per_child *= _FANOUT
    order = np.argsort(points[:, np.ptp(points, axis=0).argmax()], kind="stable")
    children = np.split(order, range(points_per_child, len(order), points_per_child))
    return np.concatenate(
        [child[_bulk_load_order(points[child])] for child in children]
    )
