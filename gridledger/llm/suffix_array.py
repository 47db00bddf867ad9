"""Blockwise suffix sorting with a difference cover sample (Kärkkäinen, 2007), for one bounded shard of text.

Suffixes at the positions of a difference cover are ranked up front. For any two positions, some common shift smaller
than the period maps both to sampled positions, so a tie of any length is broken by comparing a few bytes and two ranks.
The remaining suffixes are sorted one bucket at a time, so the full suffix array is never held in memory.
"""

from collections.abc import Callable, Iterator

import numpy as np

from gridledger.llm.arrays import is_run_start

# A perfect difference set: every residue modulo 57 is the difference of two of these.
COVER_PERIOD = 57
DIFFERENCE_COVER = np.array([0, 1, 3, 13, 32, 36, 43, 52])

# Lookup tables from the distance between two positions (modulo the period) to the cover index each must shift to.
_FIRST_SLOT, _SECOND_SLOT = np.divmod(
    np.unique(
        (DIFFERENCE_COVER[None, :] - DIFFERENCE_COVER[:, None]) % COVER_PERIOD,
        return_index=True,
    )[1],
    len(DIFFERENCE_COVER),
)

Comparison = Callable[[np.ndarray, np.ndarray], np.ndarray]


class SuffixSorter:
    """Sorts suffixes of ``data`` by their first ``depth`` bytes. Each suffix must be at least that long."""

    def __init__(self, data: np.ndarray, depth: int):
        self._depth = depth
        self._periods = len(data) // COVER_PERIOD + 1
        self._data = np.concatenate([data, np.zeros(2 * COVER_PERIOD, np.uint8)])
        # Ranks span as many whole periods as fit into the depth after any shift.
        self._ranked_periods = max(depth - COVER_PERIOD + 1, 0) // COVER_PERIOD
        self._ranks = self._rank_sample() if self._ranked_periods else None

    def buckets(
        self, positions: np.ndarray, bucket_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield consecutive suffix array blocks, each with a mask of suffixes that differ from their predecessor."""
        keys = self._leading_bytes(positions, self._depth)
        stride = max(bucket_size // 64, 1)
        splitters = np.unique(np.sort(keys[::stride])[:: bucket_size // stride][1:])
        bucket_ids = np.searchsorted(splitters, keys)
        for bucket in range(len(splitters) + 1):
            indices = np.flatnonzero(bucket_ids == bucket)
            yield _sort(positions[indices], keys[indices], self._compare)

    def _rank_sample(self) -> np.ndarray:
        """Rank the sampled suffixes by their first period of bytes, then extend the ranks by prefix doubling."""
        sample = (
            COVER_PERIOD * np.arange(self._periods)[:, None] + DIFFERENCE_COVER
        ).ravel()
        order, is_group_start = _sort(
            np.arange(len(sample)),
            self._leading_bytes(sample, COVER_PERIOD),
            lambda left, right: self._compare_bytes(
                sample[left], sample[right], COVER_PERIOD
            ),
        )
        ranks = np.empty(len(sample), np.int64)
        ranks[order] = np.cumsum(is_group_start)
        periods = 1
        while step := min(periods, self._ranked_periods - periods):
            pairs = ranks << 32
            pairs[: -step * len(DIFFERENCE_COVER)] |= ranks[
                step * len(DIFFERENCE_COVER) :
            ]
            order = np.argsort(pairs)
            ranks[order] = np.cumsum(is_run_start(pairs[order]))
            periods += step
        return ranks

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffixes by the bytes up to the sampled positions, then by rank, then by any remaining bytes."""
        if self._ranks is None:
            return self._compare_bytes(left, right, self._depth)
        signs = self._compare_bytes(left, right, COVER_PERIOD - 1)
        tied = np.flatnonzero(signs == 0)
        left, right = left[tied], right[tied]
        distance = (right - left) % COVER_PERIOD
        rank_signs = np.sign(
            self._next_rank(left, _FIRST_SLOT[distance])
            - self._next_rank(right, _SECOND_SLOT[distance])
        )
        still_tied = np.flatnonzero(rank_signs == 0)
        ranked_bytes = self._ranked_periods * COVER_PERIOD
        rank_signs[still_tied] = self._compare_bytes(
            left[still_tied] + ranked_bytes,
            right[still_tied] + ranked_bytes,
            self._depth - ranked_bytes,
        )
        signs[tied] = rank_signs
        return signs

    def _next_rank(self, positions: np.ndarray, slots: np.ndarray) -> np.ndarray:
        periods = (
            positions - DIFFERENCE_COVER[slots] + COVER_PERIOD - 1
        ) // COVER_PERIOD
        return self._ranks[periods * len(DIFFERENCE_COVER) + slots]

    def _compare_bytes(
        self, left: np.ndarray, right: np.ndarray, width: int
    ) -> np.ndarray:
        strings = np.ndarray(
            len(self._data) - width + 1, f"S{width}", self._data, strides=1
        )
        left, right = strings[left], strings[right]
        return (left > right).view(np.int8) - (left < right).view(np.int8)

    def _leading_bytes(self, positions: np.ndarray, width: int) -> np.ndarray:
        """Pack up to eight leading bytes into an integer key that preserves lexicographic order."""
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=1)
        return uint64_view[positions].byteswap() >> 8 * max(8 - width, 0)


def _sort(
    items: np.ndarray, keys: np.ndarray, compare: Comparison
) -> tuple[np.ndarray, np.ndarray]:
    """Sort by key, then break ties with a three-way quicksort over all tied groups at once.

    Returns the sorted items and a mask marking the start of each group of equal items.
    """
    order = np.argsort(keys)
    items = items[order]
    is_group_start = is_run_start(keys[order])
    rng = np.random.default_rng(0)
    unresolved = np.flatnonzero(_is_tied(is_group_start))
    while len(unresolved):
        tied_items = items[unresolved]
        group_starts = np.flatnonzero(is_group_start[unresolved])
        sizes = np.diff(group_starts, append=len(unresolved))
        pivots = np.repeat(
            tied_items[
                group_starts + (rng.random(len(sizes)) * sizes).astype(np.int64)
            ],
            sizes,
        )
        non_pivots = np.flatnonzero(tied_items != pivots)
        signs = np.zeros(len(tied_items), np.int8)
        signs[non_pivots] = compare(tied_items[non_pivots], pivots[non_pivots])
        partition_ids = np.repeat(3 * group_starts, sizes) + signs
        order = np.argsort(partition_ids, kind="stable")
        items[unresolved], is_group_start[unresolved] = tied_items[order], is_run_start(
            partition_ids[order]
        )
        unresolved = unresolved[
            (signs[order] != 0) & _is_tied(is_group_start[unresolved])
        ]
    return items, is_group_start


def _is_tied(is_group_start: np.ndarray) -> np.ndarray:
    return ~(is_group_start & np.roll(is_group_start, -1))
