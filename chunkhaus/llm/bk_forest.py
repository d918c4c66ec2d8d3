"""Burkhard-Keller trees over 64-bit fingerprints, many at once.

A child hangs below its parent by an edge labelled with their Hamming distance, and
siblings have different labels. By the triangle inequality, a search within radius
r of a node at distance d need only follow the labels d - r to d + r.
"""

from __future__ import annotations

import numpy as np

#: More than the largest distance.
LABELS = 128
#: Pairs of query and node that a search holds at once, about.
FRONTIER = 2_000_000


class BKForest:
    """One tree for each distinct value of ``tree``, over the fingerprints that carry it."""

    def __init__(self, tree: np.ndarray, fingerprints: np.ndarray):
        self.fingerprints = fingerprints
        order = np.argsort(tree, kind="stable")
        first = np.r_[True, tree[order][1:] != tree[order][:-1]][: len(order)]
        self.root = np.empty(len(order), np.int64)
        self.root[order] = order[np.flatnonzero(first)][np.cumsum(first) - 1]
        self.tree_size = np.bincount(self.root, minlength=len(order))[self.root]
        child_keys, children = [], []
        item, node = order[~first], self.root[order[~first]]
        while len(item):
            # All that reach a node by the same label go below the first of them.
            label = np.bitwise_count(fingerprints[item] ^ fingerprints[node]).astype(np.int64)
            key = node * LABELS + label
            order = np.argsort(key, kind="stable")
            item, key = item[order], key[order]
            first = np.r_[True, key[1:] != key[:-1]]
            child_keys.append(key[first])
            children.append(item[first])
            node = item[np.flatnonzero(first)][np.cumsum(first) - 1][~first]
            item = item[~first]
        keys = np.concatenate(child_keys) if children else np.empty(0, np.int64)
        order = np.argsort(keys)
        self.child_keys = keys[order]
        self.children = np.concatenate(children)[order] if children else np.empty(0, np.int64)

    def pairs(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Query and node of each pair within ``radius`` in the query's own tree, itself excepted."""
        query, node, found = queries, self.root[queries], []
        while len(query):
            distance = np.bitwise_count(self.fingerprints[query] ^ self.fingerprints[node]).astype(np.int64)
            near = (distance <= radius) & (query != node)
            found.append((query[near], node[near]))
            low = np.searchsorted(self.child_keys, node * LABELS + np.maximum(distance - radius, 0))
            count = np.searchsorted(self.child_keys, node * LABELS + distance + radius, "right") - low
            at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            query, node = np.repeat(query, count), self.children[at]
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (queries[:0], queries[:0])

    def components(self, radius: int) -> np.ndarray:
        """For each fingerprint, the first one that links of at most ``radius`` lead to, within its tree."""
        labels = np.arange(len(self.fingerprints))
        block = np.cumsum(self.tree_size) // FRONTIER
        for queries in np.split(labels.copy(), np.flatnonzero(np.diff(block)) + 1):
            merge_labels(labels, *self.pairs(queries, radius))
        return labels


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Give linked items, and all that share a label with them, the smallest of their labels."""
    while len(left):
        a, b = labels[left], labels[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels, above := labels[labels]):
            labels[:] = above
