"""In-memory set similarity join using an R-tree over count vectors (Zhang et al., 2020).

Shingles are hashed into groups, and each set is represented by a vector of per-group shingle
counts. Within a group, the overlap of two sets cannot exceed the smaller count, so the sum of the
element-wise minima is an upper bound on their total overlap. Replacing one vector with the upper
corner of a bounding box gives an upper bound on the overlap with every set in that box.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from shelflift.llm.shingles import Similarity, assign_shingle_groups

_LEAF_POINTS = 16
_FAN_OUT = 4
_MIN_GROUPS, _MAX_GROUPS = 16, 2048


@dataclass(frozen=True)
class _Box:
    points: np.ndarray
    lower: np.ndarray
    upper: np.ndarray
    children: tuple["_Box", ...]


class CountTree:
    """Bulk-loaded R-tree over a bounded number of sets, used to cluster similar sets."""

    def __init__(self, sets: Sequence[np.ndarray], similarity: Similarity) -> None:
        self._sets, self._similarity = sets, similarity
        self._sizes = np.array([len(shingles) for shingles in sets])
        n_groups = int(np.clip(self._sizes.mean(), _MIN_GROUPS, _MAX_GROUPS))
        counts = np.array(
            [
                np.bincount(assign_shingle_groups(s, n_groups), minlength=n_groups)
                for s in sets
            ]
        )
        self._counts = counts.astype(np.min_scalar_type(counts.max()))
        self._root = self._load(np.arange(len(sets)))

    def components(self, labels: np.ndarray) -> np.ndarray:
        """Return the minimum label in each set's connected component.

        Sets are connected if they are similar or share a label. Pairs already known to be connected
        are skipped, so a cluster of near-duplicates needs about one verification per member.
        """
        labels, pending = labels.copy(), np.ones(len(labels), bool)
        for leaf_points, queries in self._search(
            self._root, self._root.points, labels, pending
        ):
            for point in leaf_points:
                pending[point] = False
                candidates = queries[
                    pending[queries] & (labels[queries] != labels[point])
                ]
                counts = self._counts[point]
                size = self._sizes[point]
                for candidate in candidates[self._may_link(candidates, counts, size)]:
                    if labels[candidate] != labels[point] and self._verified(
                        point, candidate
                    ):
                        min_label, max_label = sorted(
                            (labels[point], labels[candidate])
                        )
                        labels[labels == max_label] = min_label
        return labels

    def _load(self, points: np.ndarray) -> _Box:
        """Build a subtree by splitting points evenly along the highest-variance dimension."""
        counts, children = self._counts[points], ()
        if len(points) > _LEAF_POINTS:
            order = np.argsort(
                counts[:, counts.var(0, np.float32).argmax()], kind="stable"
            )
            children = tuple(map(self._load, np.array_split(points[order], _FAN_OUT)))
        return _Box(points, counts.min(0), counts.max(0), children)

    def _search(
        self, box: _Box, queries: np.ndarray, labels: np.ndarray, pending: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each leaf's points with the queries that were not pruned on the path to it."""
        queries = queries[pending[queries]]
        box_labels = labels[box.points]
        if box_labels.min() == box_labels.max():
            queries = queries[labels[queries] != box_labels[0]]
        min_size = self._sizes[box.points].min()
        queries = queries[self._may_link(queries, box.upper, min_size, box.lower)]
        if len(queries) and not box.children:
            yield box.points, queries
        for child in box.children if len(queries) else ():
            yield from self._search(child, queries, labels, pending)

    def _may_link(
        self,
        queries: np.ndarray,
        upper: np.ndarray,
        size: int,
        lower: np.ndarray | None = None,
    ) -> np.ndarray:
        counts = self._counts[queries]
        overlap = np.minimum(counts, upper).sum(1, np.uint32).astype(np.int64)
        union = self._sizes[queries] + np.maximum(size - overlap, 0)
        if lower is not None:
            union = np.maximum(union, np.maximum(counts, lower).sum(1, np.uint32))
        return self._similarity.links(overlap, union)

    def _verified(self, left: int, right: int) -> bool:
        merged = np.concatenate([self._sets[left], self._sets[right]])
        merged.sort(kind="stable")
        overlap = int(np.count_nonzero(merged[1:] == merged[:-1]))
        return self._similarity.links(overlap, len(merged) - overlap)
