"""Search for 64-bit fingerprints a few bits apart, in numpy.

Fingerprints are sorted by their rank in the Gray code, where neighbours share
most bits.  Runs of neighbours form the nodes of a tree.  A node stores the
bits that all below it share and its parent doesn't: a query adds up its
differences from those bits on the way down and leaves every group at which
the sum exceeds the limit.  One call holds many buckets, each a tree of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

FANOUT = 16
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected Gray order."""
    ranks = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


class GrayIndex:
    """Trees over the fingerprints of several buckets; ``buckets`` and ``codes`` are aligned."""

    def __init__(self, buckets: np.ndarray, codes: np.ndarray):
        order = np.lexsort((gray_rank(codes), buckets))
        self.order, self.codes = order, codes[order]
        owner = np.unique(buckets[order], return_inverse=True)[1]
        self.owner = owner
        shared, pattern = np.full(len(codes), ALL), self.codes
        # Each level: first child of each node (with an end mark), shared bits and their values.
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = [(np.arange(len(codes) + 1), shared, pattern)]
        while len(owner) and len(owner) > owner[-1] + 1:
            place = np.arange(len(owner)) - np.searchsorted(owner, owner)
            first = np.flatnonzero(place % FANOUT == 0)
            ones = np.bitwise_and.reduceat(pattern & shared, first)
            zeros = np.bitwise_and.reduceat(~pattern & shared, first)
            shared, pattern, owner = ones | zeros, ones, owner[first]
            self.levels.append((np.append(first, len(place)), shared, pattern))
        for k in range(len(self.levels) - 1):
            children, own, values = self.levels[k]
            starts, above, _ = self.levels[k + 1]
            parent = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
            self.levels[k] = (children, own & ~above[parent], values)

    def pairs(self, limit: int, queries: int = 2048) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions of all pairs of a bucket at most ``limit`` bits apart, for so many queries at a time."""
        for start in range(0, len(self.codes), queries):
            query = np.arange(start, min(start + queries, len(self.codes)))
            node, apart = self.owner[query], np.zeros(len(query), dtype=np.uint8)
            for k in range(len(self.levels) - 1, -1, -1):
                _, shared, pattern = self.levels[k]
                apart = apart + np.bitwise_count((self.codes[query] ^ pattern[node]) & shared[node])
                near = apart <= limit
                query, node, apart = query[near], node[near], apart[near]
                if k:
                    starts = self.levels[k][0]
                    count = starts[node + 1] - starts[node]
                    child = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                    node = np.repeat(starts[node], count) + child
                    query, apart = np.repeat(query, count), np.repeat(apart, count)
            later = node > query
            yield self.order[query[later]], self.order[node[later]]


def forest(size: int, pairs: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``size`` positions the least position linked with it, directly or by others."""
    root = np.arange(size)
    for a, b in pairs:
        while True:
            x, y = root[a], root[b]
            if np.array_equal(x, y):
                break
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(root, root[root]):
                root = root[root]
    return root
