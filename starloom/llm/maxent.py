"""A class-factored softmax over hashed n-gram and skip-gram features, computed on NumPy batches.

A softmax predicts a token's class, and a hierarchical softmax predicts the word within that class
through a binary decision at each internal node (fork) of a ``WordTree``. Every word therefore has
its own weights, while the cost per token is logarithmic in the vocabulary size. A feature is a
context of whole words. It is hashed to one row of class weights, and hashed together with a tree
node to one weight for that node.

Odds are products of factors (exponentiated weights), which are computed once per model.
"""

from collections.abc import Iterator
from itertools import batched, groupby

import numpy as np

from starloom.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, mix64, find_runs
from starloom.llm.word_tree import CLASSES, PathNodes, WordTree

CLASS_FEATURES, WORD_FEATURES = 5, 4
# Pseudo-count added to observed and expected counts to keep rare features' weights near zero.
DAMPING = 4.0
# Total step size across the features that are active together. Below 2, updates do not diverge.
STEP_SIZE = 1.5
# Weights are clipped to this magnitude so that their exponentials fit in float32.
MAX_WEIGHT = 8
# Number of branch probabilities that can be multiplied without any risk of float64 underflow.
LEVELS_PER_LOG = 8
# Tokens processed against one feature table before moving to the next, for CPU cache locality.
BATCH_TOKENS = 90_000
FORK_BATCH_TOKENS = 180_000
# Number of class weight rows gathered at a time.
BLOCK_ROWS = 512
# Number of tokens whose contexts are hashed at a time.
BLOCK_HASHES = 16_384

_START_OF_TEXT = -1
_CLASS_PAIR_HASHES = mix64(np.arange(CLASSES**2, dtype=np.uint64) + GOLDEN_GAMMA)


def build_histories(tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each token's three predecessors, nearest first, given concatenated texts' lengths."""
    history = np.empty((3, len(tokens)), np.int64)
    starts = lengths_to_offsets(lengths)[:-1][lengths > 0]
    for lagged, source in zip(history, (tokens, *history)):
        lagged[1:] = source[:-1]
        lagged[starts] = _START_OF_TEXT
    return history


def log_ratios(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return the gradient, scaled per weight as in iterative scaling."""
    return np.log1p((observed - expected) / (expected + DAMPING))


class FactoredSoftmax:
    """A model of each symbol's probability given its history. Zero weights give a unigram model.

    Each feature has ``2 ** bits`` weights for the tree nodes, and half as many for the classes.
    """

    def __init__(self, tree: WordTree, bits: int, weights: np.ndarray | None = None):
        self.tree, self.bits = tree, bits
        self._class_rows = (1 << bits) // (2 * CLASSES)
        self._class_weights = CLASS_FEATURES * self._class_rows * CLASSES
        n_weights = self._class_weights + (WORD_FEATURES << bits)
        self.weights = np.zeros(n_weights, np.float32) if weights is None else weights
        self._priors = (tree.class_masses / tree.class_masses.sum()).astype(np.float32)
        self._is_untrained = weights is None
        self._kept_factors = None

    def log_probabilities(self, symbols: np.ndarray, history: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each symbol."""
        log_probs = np.empty(len(symbols))
        for batch in _iter_slices(len(symbols), FORK_BATCH_TOKENS):
            batch_symbols = symbols[batch]
            contexts = _hash_contexts(history[:, batch])
            log_probs[batch] = self._word_logs(batch_symbols, contexts)
            for chunk in _iter_slices(len(batch_symbols), BATCH_TOKENS):
                log_probs[batch][chunk] += self._class_logs(
                    batch_symbols[chunk], contexts[:, chunk]
                )
        return log_probs / np.log(10)

    def statistics(
        self, symbols: np.ndarray, history: np.ndarray, counts: np.ndarray | None = None
    ) -> np.ndarray:
        """Return observed and expected counts per weight, accumulated into ``counts`` if provided.

        Their difference is the gradient. For tree nodes, the term common to both is omitted.
        """
        counts = (
            np.zeros((2, len(self.weights)), np.float32) if counts is None else counts
        )
        for batch in _iter_slices(len(symbols), FORK_BATCH_TOKENS):
            batch_symbols = symbols[batch]
            contexts = _hash_contexts(history[:, batch])
            self._count_forks(batch_symbols, contexts, counts)
            for chunk in _iter_slices(len(batch_symbols), BATCH_TOKENS):
                self._count_classes(batch_symbols[chunk], contexts[:, chunk], counts)
        return counts

    def take_step(self, gradient: np.ndarray) -> None:
        """Apply one ``log_ratios`` update. Modifies both the weights and ``gradient`` in place."""
        gradient[: self._class_weights] *= STEP_SIZE / CLASS_FEATURES
        gradient[self._class_weights :] *= STEP_SIZE / WORD_FEATURES
        self.weights += gradient
        np.clip(self.weights, -MAX_WEIGHT, MAX_WEIGHT, out=self.weights)
        self._is_untrained, self._kept_factors = False, None

    def _factors(self) -> np.ndarray:
        """Return the cached ``exp(weights)``, with the first feature scaled by the class priors."""
        if self._kept_factors is None:
            factors = np.exp(self.weights, out=np.empty(len(self.weights), np.float32))
            self._class_tables(factors)[0] *= self._priors
            self._kept_factors = factors
        return self._kept_factors

    def _class_tables(self, flat: np.ndarray) -> np.ndarray:
        return flat[: self._class_weights].reshape(CLASS_FEATURES, -1, CLASSES)

    def _rows(self, contexts: np.ndarray) -> np.ndarray:
        return contexts.view(np.int64) & (self._class_rows - 1)

    def _class_odds(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's unnormalized class probabilities and their sum."""
        tables = self._class_tables(self._factors())
        odds = tables[0].take(rows[0], axis=0)
        for table, feature_rows in zip(tables[1:], rows[1:]):
            for block in _iter_slices(len(odds), BLOCK_ROWS):
                odds[block] *= table.take(feature_rows[block], axis=0)
        return odds, np.einsum("ij->i", odds)

    def _class_logs(self, symbols: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        odds, totals = self._class_odds(self._rows(contexts))
        target_odds = odds.take(
            np.arange(len(odds)) * CLASSES + self.tree.classes(symbols)
        )
        return np.log(target_odds / totals)

    def _count_classes(
        self, symbols: np.ndarray, contexts: np.ndarray, counts: np.ndarray
    ) -> None:
        rows = self._rows(contexts)
        classes = self.tree.classes(symbols)
        observed, expected = map(self._class_tables, counts)
        for table, feature_rows in zip(observed, rows):
            np.add.at(table.ravel(), feature_rows * CLASSES + classes, np.float32(1))
        if self._is_untrained:
            # Every context predicts the priors, so it is enough to count the contexts.
            for table, feature_rows in zip(expected, rows):
                context_counts = np.bincount(feature_rows, minlength=len(table)).astype(
                    np.float32
                )
                table += np.outer(context_counts, self._priors)
            return
        odds, totals = self._class_odds(rows)
        odds *= 1 / totals[:, None]
        for table, feature_rows in zip(expected, rows):
            _scatter_add_rows(table, feature_rows, odds)

    def _cells(self, contexts: np.ndarray, nodes: PathNodes) -> np.ndarray:
        hashes = contexts[nodes.paths] * nodes.numbers.view(np.uint64)
        hashes >>= 64 - self.bits
        return hashes.view(np.int64)

    def _fork_odds(
        self, levels: list[PathNodes], contexts: np.ndarray
    ) -> list[np.ndarray]:
        """Return the odds of branch 1 for the nodes at each level, given their paths' contexts."""
        odds = [nodes.priors.copy() for nodes in levels]
        if not self._is_untrained:
            tables = self._factors()[self._class_weights :].reshape(WORD_FEATURES, -1)
            for table, feature_contexts in zip(tables, contexts):
                for nodes, level_odds in zip(levels, odds):
                    # Indices are always in range; "wrap" is used only because it is fastest.
                    level_odds *= table.take(
                        self._cells(feature_contexts, nodes), mode="wrap"
                    )
        return odds

    def _word_logs(self, symbols: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        token_idx, levels = self.tree.forks(symbols)
        odds = self._fork_odds(levels, contexts[:WORD_FEATURES].take(token_idx, axis=1))
        log_probs = np.zeros(len(token_idx))
        for _, level_group in groupby(
            zip(levels, odds), lambda level: level[0].paths.start
        ):
            for (first_nodes, first_odds), *other_levels in batched(
                level_group, LEVELS_PER_LOG
            ):
                product = _branch_probabilities(
                    first_odds, first_nodes.branches
                ).astype(np.float64)
                for nodes, level_odds in other_levels:
                    product[: len(level_odds)] *= _branch_probabilities(
                        level_odds, nodes.branches
                    )
                log_probs[first_nodes.paths] += np.log(product)
        return np.bincount(token_idx, log_probs, len(symbols))

    def _count_forks(
        self, symbols: np.ndarray, contexts: np.ndarray, counts: np.ndarray
    ) -> None:
        token_idx, levels = self.tree.forks(symbols)
        contexts = contexts[:WORD_FEATURES].take(token_idx, axis=1)
        other_branches = [1 - nodes.branches for nodes in levels]
        errors = list(
            map(
                _branch_probabilities, self._fork_odds(levels, contexts), other_branches
            )
        )
        offsets = [
            branches * np.int64(len(self.weights)) for branches in other_branches
        ]
        for feature, feature_contexts in enumerate(contexts):
            table = counts.ravel()[self._class_weights + (feature << self.bits) :]
            for nodes, level_offsets, level_errors in zip(levels, offsets, errors):
                indices = self._cells(feature_contexts, nodes)
                indices += level_offsets
                # Unpickled arrays carry a copy of their dtype, which makes ``add.at`` much slower.
                np.add.at(table, indices, level_errors.view(np.float32))


def _branch_probabilities(odds: np.ndarray, branches: np.ndarray) -> np.ndarray:
    """Convert the odds of branch 1 to the probability of each given branch."""
    return (odds * branches + (1 - branches)) / (1 + odds)


def _iter_slices(length: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, length, size))


def _hash_contexts(history: np.ndarray) -> np.ndarray:
    """Hash each feature's context. Tree nodes use only the first ``WORD_FEATURES`` features.

    The features are the bigram, the trigram, the class trigram (which remains informative after
    rare words), and two skip bigrams.
    """
    contexts = np.empty((CLASS_FEATURES, history.shape[1]), np.uint64)
    for block in _iter_slices(history.shape[1], BLOCK_HASHES):
        prev1, prev2, prev3 = history[:, block].view(np.uint64)
        class_pairs = (prev2 & (CLASSES - 1)) * CLASSES + (prev1 & (CLASSES - 1))
        contexts[2, block] = _CLASS_PAIR_HASHES.take(class_pairs.view(np.int64))
        for feature, context in (
            (0, prev1),
            (1, prev2 * GOLDEN_GAMMA + prev1),
            (3, prev2),
            (4, prev3),
        ):
            contexts[feature, block] = mix64(context + GOLDEN_GAMMA)
    return contexts


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Apply ``table[rows] += values``, accumulating over duplicate indices.

    Rows with the same number of occurrences are summed in one vectorized operation.
    """
    counts = np.bincount(rows, minlength=len(table))
    by_count = np.argsort(counts)
    ranks = np.empty(len(table), np.min_scalar_type(len(table) - 1))
    ranks[by_count], counts = np.arange(len(table)), counts[by_count]
    order = np.argsort(ranks.take(rows), kind="stable")
    offsets = lengths_to_offsets(counts)
    sums = np.empty_like(table)
    for start, n_rows in zip(*find_runs(counts)):
        indices = order[offsets[start] : offsets[start + n_rows]].reshape(
            n_rows, counts[start]
        )
        values.take(indices.T, axis=0).sum(axis=0, out=sums[start : start + n_rows])
    table += sums.take(ranks, axis=0)
