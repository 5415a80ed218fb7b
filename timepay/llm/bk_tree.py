"""BK-trees over 64-bit fingerprints under Hamming distance, held in numpy arrays.

A child hangs on its parent by the integer distance between them. By the
triangle inequality a search with radius r follows, from a node at distance d,
only edges labelled d - r to d + r. Many trees are built and searched at once,
one tree level at a time, so the work is a few array operations a level.
"""

from __future__ import annotations

import numpy as np

EDGES = 65  # distances 0 to 64

# Pairs of query and node compared at once; bounds memory only.
FRONTIER = 1 << 20


class Forest:
    """One BK-tree for each shard; ``shard`` numbers the fingerprints' shards from 0, ascending."""

    def __init__(self, values: np.ndarray, shard: np.ndarray):
        self.values = values
        count = len(values)
        roots = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]]) if count else np.zeros(0, int)
        self.root = roots[np.cumsum(np.r_[True, shard[1:] != shard[:-1]]) - 1] if count else roots
        node = self.root.copy()
        waiting = np.flatnonzero(node != np.arange(count))
        slots = np.full(count, -1)  # parent * EDGES + distance
        while len(waiting):
            at = node[waiting]
            slot = at * EDGES + np.bitwise_count(values[waiting] ^ values[at])
            taken, first, group = np.unique(slot, return_index=True, return_inverse=True)
            slots[waiting[first]] = taken
            node[waiting] = waiting[first][group]
            waiting = np.delete(waiting, first)
        self.child = np.argsort(slots, kind="stable")
        self.slot = slots[self.child]

    def within(self, radius: int):
        """Yield arrays (query, found): each fingerprint with those of its tree within ``radius``."""
        queries = np.arange(len(self.values))
        stack = [(queries, self.root)]
        while stack:
            query, node = stack.pop()
            if len(query) > FRONTIER:
                half = len(query) // 2
                stack += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            distance = np.bitwise_count(self.values[query] ^ self.values[node]).astype(np.int64)
            near = distance <= radius
            yield query[near], node[near]
            low = np.searchsorted(self.slot, node * EDGES + np.maximum(distance - radius, 0), "left")
            high = np.searchsorted(self.slot, node * EDGES + np.minimum(distance + radius, EDGES - 1), "right")
            sizes = high - low
            total = int(sizes.sum())
            if total:
                starts = np.repeat(low - np.r_[0, np.cumsum(sizes)[:-1]], sizes)
                stack.append((np.repeat(query, sizes), self.child[starts + np.arange(total)]))


def lowest_links(values: np.ndarray, shard: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint, the smallest position it is connected to by links within ``radius``."""
    forest = Forest(values, shard)
    label = np.arange(len(values))
    pairs = []
    for query, found in forest.within(radius):
        keep = query > found
        if keep.any():
            pairs.append((query[keep], found[keep]))
            if sum(len(q) for q, _ in pairs) > FRONTIER:
                label = _merge(label, pairs)
                pairs = []
    return _merge(label, pairs) if pairs else label


def _merge(label: np.ndarray, pairs: list) -> np.ndarray:
    """Join the components of ``label`` that ``pairs`` link; labels stay the smallest member."""
    a = np.concatenate([q for q, _ in pairs])
    b = np.concatenate([f for _, f in pairs])
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while True:
            jumped = label[label]
            if (jumped == label).all():
                break
            label = jumped
