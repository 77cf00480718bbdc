"""One binary tree per word class, with every vocabulary word as a leaf.

Words with the same class and count form a tier. A Huffman tree selects the tier, and repeated
bisection selects the word within it. Bisection is computed arithmetically, so only the tiers are
stored, and their number grows no faster than the square root of the token count.
"""

import heapq
from typing import NamedTuple

import numpy as np

CLASSES = 64
PSEUDO_COUNT = 0.5


class PathNodes(NamedTuple):
    """One internal node per path in a slice: its ID, the branch taken and branch 1's prior odds."""

    paths: slice
    numbers: np.ndarray
    branches: np.ndarray
    priors: np.ndarray


class WordTree:
    """Trees built from each tier's class, count and size, with one unknown word added per class."""

    def __init__(self, classes: np.ndarray, counts: np.ndarray, sizes: np.ndarray):
        keys = np.concatenate([np.arange(CLASSES), counts * CLASSES + classes])
        order = np.argsort(keys)
        self._keys = keys[order]
        self._sizes = np.concatenate([np.ones(CLASSES, np.int64), sizes])[order]
        self._counts, self._classes = np.divmod(self._keys, CLASSES)
        self._log_counts = np.log10(self._counts + PSEUDO_COUNT)
        masses = self._sizes * (self._counts + PSEUDO_COUNT)
        self.class_masses = np.bincount(self._classes, masses)

        # Tiers take the first node IDs, followed by the internal nodes. Roots have parent -1.
        self._parents = np.full(2 * len(keys) - CLASSES, -1)
        # Each node stores its parent's prior odds, negated if the node is on branch 1.
        self._signed_priors = np.zeros(len(self._parents), np.float32)
        parent_id = len(keys)
        for word_class in range(CLASSES):
            tiers = np.flatnonzero(self._classes == word_class)
            heap = sorted(zip(masses[tiers].tolist(), tiers.tolist()))
            while len(heap) > 1:
                (left_mass, left), (right_mass, right) = heapq.heappop(
                    heap
                ), heapq.heappop(heap)
                self._parents[left] = self._parents[right] = parent_id
                self._signed_priors[left], self._signed_priors[right] = (
                    right_mass / left_mass,
                    -right_mass / left_mass,
                )
                heapq.heappush(heap, (left_mass + right_mass, parent_id))
                parent_id += 1

        self._depths, nodes = np.zeros(len(keys), np.int16), self._parents[: len(keys)]
        while (is_internal := nodes >= 0).any():
            self._depths += is_internal
            nodes = np.where(is_internal, self._parents[nodes], -1)

    def symbols(
        self, words: np.ndarray, counts: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return a unique symbol ID for each word, given its count and its position in its tier.

        Count and position are both 0 for an unknown word.
        """
        tiers = np.searchsorted(self._keys, counts * CLASSES + words % CLASSES)
        return positions.astype(np.int64) * len(self._keys) + tiers

    def classes(self, symbols: np.ndarray) -> np.ndarray:
        """Return the class of each symbol."""
        return self._classes.take(symbols % len(self._keys))

    def log_counts(self, symbols: np.ndarray) -> np.ndarray:
        """Return ``log10(training count + PSEUDO_COUNT)`` for each symbol."""
        return self._log_counts.take(symbols % len(self._keys))

    def count_at(self, rank: int) -> int:
        """Return the count of the word at zero-based frequency ``rank``, or 0 if there is none."""
        covers_rank = np.cumsum(self._sizes[::-1]) > rank
        return int(self._counts[::-1][covers_rank].max(initial=0))

    def forks(self, symbols: np.ndarray) -> tuple[np.ndarray, list[PathNodes]]:
        """Return each path's token index and the internal nodes of all paths, grouped by level.

        A token has one path between the root of its class and its tier, and one within the tier.
        Longer paths come first, so those reaching a level form a slice and need no lookup.
        """
        positions, tiers = np.divmod(symbols, len(self._keys))
        huffman_order, widths = _sort_paths_by_length(self._depths.take(tiers))
        nodes, levels = tiers.take(huffman_order), []
        for width in widths:
            priors = self._signed_priors.take(nodes[:width], mode="wrap")
            nodes = self._parents.take(nodes[:width], mode="wrap")
            levels.append(
                PathNodes(
                    slice(width), nodes, (priors < 0).view(np.int8), np.abs(priors)
                )
            )

        # Bisect each tier on successive bits of the position, least significant first.
        sizes = self._sizes.take(tiers)
        full_levels = np.frexp(sizes)[1].astype(np.int64) - 1
        bisect_order, widths = _sort_paths_by_length(
            full_levels + (_node_at_depth(positions, full_levels) < sizes)
        )
        sizes, positions, tiers = (
            values.take(bisect_order) for values in (sizes, positions, tiers)
        )
        for depth, width in enumerate(widths):
            sizes, positions, tiers = sizes[:width], positions[:width], tiers[:width]
            node_ids = _node_at_depth(positions, depth) * len(self._parents) + tiers
            branches = (positions >> depth) & 1
            right_sizes = sizes >> 1
            priors = right_sizes.astype(np.float32) / (sizes - right_sizes).astype(
                np.float32
            )
            paths = slice(len(huffman_order), len(huffman_order) + width)
            levels.append(PathNodes(paths, node_ids, branches.astype(np.int8), priors))
            sizes = (sizes + 1 - branches) >> 1
        return np.concatenate([huffman_order, bisect_order]), levels


def _node_at_depth(positions: np.ndarray, depth: int | np.ndarray) -> np.ndarray:
    """Return each position's node ID after ``depth`` bisections.

    A node is internal if its ID is less than the tier size.
    """
    return (1 << depth) | (positions & ((1 << depth) - 1))


def _sort_paths_by_length(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of non-empty paths, longest first, and how many reach each level."""
    order = np.argsort(-lengths.astype(np.int16), kind="stable")
    return (
        order[: np.count_nonzero(lengths)],
        len(lengths) - np.cumsum(np.bincount(lengths))[:-1],
    )
