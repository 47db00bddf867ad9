"""Threshold retrieval from an inverted index using block-max WAND (Ding and Suel, 2011), vectorised across queries."""

import numpy as np

from gridledger.llm.arrays import (
    lengths_to_bounds,
    parent_indices,
    concat_ranges,
    run_bounds,
)

_LOW_32_BITS_MASK = 0xFFFFFFFF


class BlockMaxIndex:
    """Inverted index of (term, entry, impact) postings, with suffix and per-block impact maxima for each posting list.

    Term and entry ids are zero-based, and impacts are positive integers. A list's blocks cover equal ranges of entry
    ids (Dimopoulos et al., 2013), so an entry's block is found with a bit shift instead of a search.
    """

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        impacts: np.ndarray,
        blocks_per_posting: float = 4,
    ):
        # End every posting list with a sentinel past the last entry, so a cursor never overruns its list.
        self._past_last = int(entries.max()) + 1
        all_terms = np.arange(terms.max() + 1)
        terms = np.append(terms, all_terms)
        entries = np.append(entries, np.full(len(all_terms), self._past_last))
        order = np.lexsort([entries, terms])
        terms = terms[order]
        self._entries = entries[order]
        self._impacts = np.append(impacts, np.zeros_like(all_terms))[order]
        suffix_maxima = (
            np.maximum.accumulate((self._impacts - (terms << 32))[::-1])[::-1]
            & _LOW_32_BITS_MASK
        )

        list_bounds = run_bounds(terms)
        shifts = (
            np.log2(self._past_last / (blocks_per_posting * np.diff(list_bounds)))
            .clip(0)
            .astype(np.int64)
        )
        block_bounds = lengths_to_bounds((self._past_last >> shifts) + 1)
        blocks = block_bounds[terms] + (self._entries >> shifts[terms])
        self._block_starts = np.searchsorted(blocks, np.arange(block_bounds[-1]))
        self._block_maxima = np.zeros(block_bounds[-1], np.int64)
        np.maximum.at(self._block_maxima, blocks, self._impacts)

        # A cursor packs a query id (high bits) and its posting's rank in entry order (low bits), so a single sort
        # orders the cursors of all queries.
        by_rank = np.argsort(self._entries, kind="stable")
        self._ranks = np.argsort(by_rank)
        self._first_ranks = self._ranks[list_bounds[:-1]]
        self._rank_limits = np.cumsum(np.bincount(self._entries))
        self._entry_at = self._entries[by_rank]
        self._maximum_at = suffix_maxima[by_rank]
        self._shift_at = shifts[terms[by_rank]]
        self._first_block_at = block_bounds[terms[by_rank]]

    def search(
        self, query_ids: np.ndarray, terms: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return all (query, entry, score) rows scoring at least ``threshold``, given distinct (query, term) pairs."""
        results = [np.empty((0, 3), np.int64)]
        cursors = query_ids << 32 | self._first_ranks[terms]
        while len(cursors):
            cursors.sort()
            cursors, hits = self._step(cursors, threshold)
            results.append(hits)
        return np.concatenate(results)

    def _step(
        self, cursors: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance every query past its pivot: the first entry whose score upper bound reaches the threshold."""
        ranks = cursors & _LOW_32_BITS_MASK
        query_bounds = run_bounds(cursors >> 32)
        maxima_cumsum = lengths_to_bounds(self._maximum_at[ranks])
        pivots = (
            np.searchsorted(maxima_cumsum, maxima_cumsum[query_bounds[:-1]] + threshold)
            - 1
        )
        has_pivot = pivots < query_bounds[1:]
        starts = query_bounds[:-1][has_pivot]
        pivots = pivots[has_pivot]
        ends = query_bounds[1:][has_pivot]
        query_ids = cursors[pivots] >> 32
        entries = self._entry_at[ranks[pivots]]
        splits = np.searchsorted(
            cursors, (query_ids << 32) + self._rank_limits[entries]
        )

        # The blocks covering the pivot give a tighter upper bound. Skip them if it is below the threshold.
        bounds = lengths_to_bounds(splits - starts)
        leading_ranks = ranks[concat_ranges(starts, splits - starts)]
        query_idx = parent_indices(bounds)
        shifts = self._shift_at[leading_ranks]
        first_blocks = self._first_block_at[leading_ranks]
        pivot_entries = entries[query_idx]
        block_max_scores = np.add.reduceat(
            self._block_maxima[first_blocks + (pivot_entries >> shifts)], bounds[:-1]
        )
        min_shifts = np.minimum.reduceat(shifts, bounds[:-1])
        next_list_entries = np.where(
            splits < ends,
            self._entry_at[ranks[np.minimum(splits, ends - 1)]],
            self._past_last,
        )
        skip_targets = np.minimum(
            (entries >> min_shifts) + 1 << min_shifts, next_list_entries
        )
        targets = np.where(block_max_scores >= threshold, entries, skip_targets)[
            query_idx
        ]

        positions = self._block_starts[first_blocks + (targets >> shifts)]
        pending = np.flatnonzero(self._entries[positions] < targets)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._entries[positions[pending]] < targets[pending]]
        matches = np.flatnonzero(self._entries[positions] == pivot_entries)
        scores = np.bincount(
            query_idx[matches], self._impacts[positions[matches]], len(entries)
        ).astype(np.int64)
        positions[matches] += 1
        positions = self._ranks[positions]
        advanced_cursors = ((query_ids << 32)[query_idx] | positions).compress(
            positions < self._rank_limits[-2]
        )
        hits = np.column_stack(
            [column[scores >= threshold] for column in (query_ids, entries, scores)]
        )
        return (
            np.append(advanced_cursors, cursors[concat_ranges(splits, ends - splits)]),
            hits,
        )
