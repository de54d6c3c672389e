"""Suffix trees represented by a suffix array and a longest common prefix (LCP) array."""

from __future__ import annotations

import numpy as np

_END = -1


class SuffixTree:
    """Sparse suffix tree over a symbol sequence, with each suffix read forwards or backwards for a given length.

    An internal node at depth `d` is a maximal run of leaves whose adjacent LCP values are at least `d` (Abouelhoda,
    Kurtz and Ohlebusch, 2004), so two arrays represent the whole tree without per-node objects.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        direction: int = 1,
    ) -> None:
        depths = np.arange(lengths.max(initial=0) + 1, dtype=np.int32)
        suffixes = symbols.take(starts[:, None] + direction * depths, mode="clip")
        suffixes[depths >= lengths[:, None]] = _END
        self._leaves = np.argsort(
            suffixes.view(f"V{suffixes.itemsize * len(depths)}").ravel(), kind="stable"
        )
        suffixes = suffixes[self._leaves]
        self._parting = np.full(len(suffixes), -1)
        self._parting[1:] = (
            (suffixes[1:] != suffixes[:-1]) | (suffixes[1:] == _END)
        ).argmax(axis=1)

    def nodes(self, depth: int) -> np.ndarray:
        """Return the id of each suffix's first node at `depth` or deeper. Equal ids mean equal prefixes of that length."""
        node_ids = np.empty(len(self._leaves), np.int64)
        node_ids[self._leaves] = np.cumsum(self._parting < depth) - 1
        return node_ids

    def under_internal_node(self, depth: int) -> np.ndarray:
        """Return a mask of suffixes under an internal node at least `depth` deep, i.e. whose first `depth` symbols repeat."""
        node_ids = self.nodes(depth)
        return np.bincount(node_ids)[node_ids] > 1
