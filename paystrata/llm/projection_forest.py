"""A forest of random-projection trees (Dasgupta and Freund, 2008), built from a sample of vectors."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_SPLIT_ATTEMPTS = 8


@dataclass(frozen=True)
class ProjectionForest:
    """The splitting hyperplanes of all trees. A node id `n < 0` in `roots` or `children` encodes leaf `~n`."""

    roots: list[int]
    normals: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    leaf_count: int

    @classmethod
    def grow(
        cls, sample: np.ndarray, num_trees: int, min_leaf_rows: int, seed: int
    ) -> ProjectionForest:
        """Build each tree by recursively bisecting the sample while both halves have at least `min_leaf_rows` points.

        Each splitting hyperplane is perpendicular to the line between two randomly chosen points.
        """
        rng = np.random.default_rng(seed)
        normals, offsets, children, leaf_count = [], [], [], 0

        def build_subtree(points: np.ndarray) -> int:
            nonlocal leaf_count
            if (plane := _find_median_hyperplane(points, min_leaf_rows, rng)) is None:
                leaf_count += 1
                return -leaf_count
            is_above = points @ plane[0] > plane[1]
            children.append(
                [build_subtree(points[~is_above]), build_subtree(points[is_above])]
            )
            normals.append(plane[0])
            offsets.append(plane[1])
            return len(children) - 1

        roots = [build_subtree(sample) for _ in range(num_trees)]
        planes = np.reshape(normals, (-1, sample.shape[1])), np.array(offsets, float)
        return cls(
            roots, *planes, np.array(children, np.int64).reshape(-1, 2), leaf_count
        )

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return a matrix of leaf ids with one row per vector and one column per tree."""
        leaves = []
        for root in self.roots:
            nodes = np.full(len(vectors), root)
            while len(active_rows := np.flatnonzero(nodes >= 0)):
                active_nodes = nodes[active_rows]
                is_above = (
                    np.einsum(
                        "ij,ij->i", vectors[active_rows], self.normals[active_nodes]
                    )
                    > self.offsets[active_nodes]
                )
                nodes[active_rows] = self.children[
                    active_nodes, is_above.astype(np.intp)
                ]
            leaves.append(~nodes)
        return np.column_stack(leaves)

    def nearest_leaves(self, vector: np.ndarray) -> Iterator[int]:
        """Yield the leaves of all trees in best-first order, using one shared priority queue.

        A branch's cost is the sum of squared distances to the hyperplanes crossed to reach it, so the search favours
        the trees in which the query is closest to a split.
        """
        queue = [(0.0, root) for root in sorted(self.roots)]
        while queue:
            cost, node = heapq.heappop(queue)
            while node >= 0:
                margin = float(self.normals[node] @ vector - self.offsets[node])
                below, above = self.children[node].tolist()
                node, far_child = (above, below) if margin > 0 else (below, above)
                heapq.heappush(queue, (cost + margin * margin, far_child))
            yield ~node

    def visits_to_find(
        self, query: np.ndarray, target_leaves: list[list[int]]
    ) -> list[int]:
        """Return the number of leaf visits needed to reach each target vector, given its leaves, in ascending order."""
        remaining, visit_counts = list(map(set, target_leaves)), []
        for num_visited, leaf in enumerate(self.nearest_leaves(query), 1):
            visit_counts += [num_visited for leaf_set in remaining if leaf in leaf_set]
            if not (
                remaining := [
                    leaf_set for leaf_set in remaining if leaf not in leaf_set
                ]
            ):
                break
        return visit_counts


def _find_median_hyperplane(
    points: np.ndarray, min_leaf_rows: int, rng: np.random.Generator
) -> tuple[np.ndarray, float] | None:
    """Return a unit normal and offset with at least `min_leaf_rows` points on each side, or None if none is found.

    Duplicate points always fall on the same side.
    """
    for _ in range(_SPLIT_ATTEMPTS if len(points) >= 2 * min_leaf_rows else 0):
        point_a, point_b = points[rng.integers(len(points), size=2)]
        if not 0 < (distance := np.linalg.norm(point_a - point_b)) < np.inf:
            continue
        normal = (point_a - point_b) / distance
        projections = np.sort(points @ normal)
        splits = np.flatnonzero(np.diff(projections) > 1e-9 * distance) + 1
        splits = splits[
            (splits >= min_leaf_rows) & (splits <= len(points) - min_leaf_rows)
        ]
        if len(splits):
            best_split = splits[np.abs(2 * splits - len(points)).argmin()]
            return normal, float(projections[best_split - 1 : best_split + 1].mean())
    return None
