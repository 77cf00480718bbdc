"""An inverted index that uses block-max WAND to find all entries meeting a score threshold.

Implements the traversal of Ding and Suel (2011) with a fixed threshold. Queries run in lockstep,
so each step is a few vectorized operations over all of their cursors.
"""

import numpy as np
import pandas as pd

from starloom.llm.arrays import owners, positions_in_sequence, find_runs

BLOCK_POSTINGS = 16


class ImpactIndex:
    """Posting lists of integer impact scores, with the maximum impact per list and per block."""

    def __init__(self, terms: np.ndarray, entry_ids: np.ndarray, impacts: np.ndarray):
        """Build the index from parallel arrays of term hashes, zero-based entry IDs and impacts."""
        vocabulary, term_ids = np.unique(terms, return_inverse=True)
        self.terms = pd.Index(vocabulary)
        # Each posting list ends with a zero-impact sentinel that sorts after all entries.
        self._end = int(entry_ids.max(initial=0)) + 1
        keys = np.append(
            self._key(term_ids, entry_ids),
            self._key(np.arange(len(vocabulary)), self._end),
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._entries = self._keys % (self._end + 1)
        self._impacts = np.append(impacts, np.zeros(len(vocabulary), np.int64))[order]

        self._list_starts, lengths = find_runs(self._keys // (self._end + 1))
        self._list_max = np.maximum.reduceat(self._impacts, self._list_starts)
        block_starts = np.flatnonzero(
            positions_in_sequence(lengths) % BLOCK_POSTINGS == 0
        )
        self._block_max = np.maximum.reduceat(self._impacts, block_starts)
        self._block_last = np.maximum.reduceat(self._keys, block_starts)

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return a ``(query, entry, score)`` row for every match scoring at least ``threshold``.

        Queries are given as distinct pairs of a query ID and a term's index in ``terms``.
        """
        results = [np.empty((0, 3), np.int64)]
        cursors = self._entries[self._list_starts[term_ids]]
        while len(query_ids):
            order = np.argsort(self._key(query_ids, cursors))
            query_ids, term_ids, cursors = (
                query_ids[order],
                term_ids[order],
                cursors[order],
            )
            pivots = self._pivots(query_ids, term_ids, cursors, threshold)
            is_active = (pivots < self._end) & (cursors < self._end)
            query_ids, term_ids, cursors, pivots = (
                a[is_active] for a in (query_ids, term_ids, cursors, pivots)
            )
            cursors, hits = self._step(query_ids, term_ids, cursors, pivots, threshold)
            results.append(hits)
        return np.concatenate(results)

    def _pivots(self, query_ids, term_ids, cursors, threshold: int) -> np.ndarray:
        """Return the pivot of each cursor's query.

        The pivot is the first entry at which the cumulative list maxima reach the threshold.
        """
        starts, lengths = find_runs(query_ids)
        upper_bounds = self._list_max[term_ids]
        cumulative_bounds = np.cumsum(upper_bounds)
        cumulative_bounds -= np.repeat(
            cumulative_bounds[starts] - upper_bounds[starts], lengths
        )
        candidates = np.where(cumulative_bounds >= threshold, cursors, self._end)
        return np.repeat(np.minimum.reduceat(candidates, starts), lengths)

    def _step(self, query_ids, term_ids, cursors, pivots, threshold: int):
        """Score each pivot if its block maxima reach the threshold; otherwise skip those blocks."""
        starts, lengths = find_runs(query_ids)
        query_idx = owners(lengths)
        at_or_before_pivot = cursors <= pivots
        pivot_keys = self._key(term_ids, pivots)
        blocks = np.searchsorted(self._block_last, pivot_keys)
        is_candidate = (
            np.add.reduceat(self._block_max[blocks] * at_or_before_pivot, starts)
            >= threshold
        )

        to_score = np.flatnonzero(at_or_before_pivot & is_candidate[query_idx])
        postings = np.searchsorted(self._keys, pivot_keys[to_score])
        impacts = self._impacts[postings] * (
            self._keys[postings] == pivot_keys[to_score]
        )
        scores = np.zeros(len(starts), np.int64)
        np.add.at(scores, query_idx[to_score], impacts)
        hits = np.column_stack([query_ids[starts], pivots[starts], scores])[
            scores >= threshold
        ]

        skip_limits = np.where(
            at_or_before_pivot, self._block_last[blocks] % (self._end + 1) + 1, cursors
        )
        next_entries = np.where(
            is_candidate, pivots[starts] + 1, np.minimum.reduceat(skip_limits, starts)
        )
        next_entries = np.clip(next_entries[query_idx], cursors, self._end)
        return (
            self._entries[
                np.searchsorted(self._keys, self._key(term_ids, next_entries))
            ],
            hits,
        )

    def _key(self, major_key: np.ndarray, entry_ids: np.ndarray) -> np.ndarray:
        return major_key * (self._end + 1) + entry_ids
