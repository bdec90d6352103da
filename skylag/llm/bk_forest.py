"""Burkhard-Keller trees over 64-bit fingerprints, many trees at once.

A node's children are keyed by their Hamming distance to it.  By the triangle
inequality, a search of radius r from a fingerprint at distance d to a node
follows only the edges d - r to d + r.  Trees are built and searched level by
level for all fingerprints together, in numpy.
"""

from __future__ import annotations

import numpy as np

_EDGES = 65  # distances 0 to 64
_FRONTIER = 1 << 19  # pairs looked at together, which bounds memory


class BKForest:
    """One tree per group of ``fingerprints``; ``groups`` holds equal numbers
    side by side and the first of each group is its root."""

    def __init__(self, fingerprints: np.ndarray, groups: np.ndarray):
        self._prints = fingerprints
        new = np.ones(len(groups), bool)
        new[1:] = groups[1:] != groups[:-1]
        self.roots = np.flatnonzero(new)
        parent = self.roots[np.cumsum(new) - 1]
        waiting, keys, children = np.flatnonzero(~new), [], []
        while len(waiting):
            key = parent[waiting] * _EDGES + self._distance(waiting, parent[waiting])
            edge, first, of = np.unique(key, return_index=True, return_inverse=True)
            keys.append(edge)
            children.append(waiting[first])
            parent[waiting] = waiting[first][of]
            waiting = np.delete(waiting, first)
        keys = np.concatenate([np.zeros(0, np.int64), *keys])
        order = np.argsort(keys)
        self._keys = keys[order]
        self._children = np.concatenate([np.zeros(0, np.int64), *children])[order]

    def _distance(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count(self._prints[a] ^ self._prints[b]).astype(np.int64)

    def near(self, queries: np.ndarray, roots: np.ndarray, radius: int):
        """Yield (queries, nodes) arrays of all pairs at most ``radius`` apart.
        ``queries`` index the fingerprints; each searches the tree at its root."""
        stack = [(queries, roots)]
        while stack:
            query, node = stack.pop()
            if len(query) > _FRONTIER:
                half = len(query) // 2
                stack += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            distance = self._distance(query, node)
            hit = (distance <= radius) & (query != node)
            if hit.any():
                yield query[hit], node[hit]
            low = np.searchsorted(self._keys, node * _EDGES + np.maximum(distance - radius, 0))
            high = np.searchsorted(self._keys, node * _EDGES + np.minimum(distance + radius, _EDGES - 1), "right")
            n = high - low
            if n.any():
                within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                stack.append((np.repeat(query, n), self._children[np.repeat(low, n) + within]))


def merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of ``a[i]`` and ``b[i]``; a set's label is its smallest
    member.  ``labels`` stays flat: every member points to that label."""
    while True:
        left, right = labels[a], labels[b]
        apart = left != right
        if not apart.any():
            return
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]
