"""Blockwise suffix sorting with a difference cover, for text held in memory by a single task.

Based on Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting", 2007. Only a sample of
the suffixes is sorted in depth. The rest are sorted one bucket at a time by a short prefix, and
ties are broken by looking up the sample ranks, regardless of the common prefix length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Every remainder modulo PERIOD is the difference of two members of DIFFERENCE_COVER, so for any
# two positions there is a shift of less than PERIOD that moves both onto sampled positions.
PERIOD = 31
DIFFERENCE_COVER = (0, 1, 3, 8, 12, 18)

_SAMPLED = np.isin(np.arange(2 * PERIOD) % PERIOD, DIFFERENCE_COVER)
_AHEAD = np.lib.stride_tricks.sliding_window_view(_SAMPLED, PERIOD)[:PERIOD]
_SHIFT = (_AHEAD[:, None] & _AHEAD[None, :]).argmax(axis=2)


class SuffixSorter:
    """Sorts the suffixes of ``text`` at ``starts`` by their first ``depth`` bytes.

    Each suffix must be at least ``depth`` bytes long, and ``depth`` must exceed ``PERIOD``.
    """

    def __init__(self, text: bytes, starts: np.ndarray, depth: int):
        self._starts = starts
        self._span = depth - PERIOD
        self._heads = _substrings(text, PERIOD)
        self._leads = np.ndarray(len(text) - 1, ">u2", text, strides=(1,))[
            starts
        ].astype(np.uint16)

        is_sampled = np.zeros(len(text), bool)
        for remainder in DIFFERENCE_COVER:
            is_sampled[starts + (remainder - starts) % PERIOD] = True
        sample = np.flatnonzero(is_sampled)
        _, ranks = np.unique(_substrings(text, self._span)[sample], return_inverse=True)
        self._ranks = np.zeros(len(text), np.int32)
        self._ranks[sample] = ranks

    def buckets(self, size: int = 16_384) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the suffix array in consecutive chunks, split where the two leading bytes change.

        Each chunk holds about ``size`` positions and is paired with a mask of the suffixes whose
        first ``depth`` bytes differ from those of the previous suffix.
        """
        order = np.argsort(self._leads, kind="stable")
        leading_bytes = self._leads[order]
        boundaries = np.unique(
            np.searchsorted(leading_bytes, leading_bytes[size::size])
        )
        for bucket in np.split(self._starts[order], boundaries[boundaries > 0]):
            yield self._sort(bucket)

    def _sort(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prefixes = self._heads[suffixes]
        order = np.argsort(prefixes, kind="stable")
        suffixes = suffixes[order]
        is_group_start = _group_start_mask(prefixes[order])

        # Vectorized three-way quicksort over all groups of equal prefixes.
        tied = np.flatnonzero(~_singleton_mask(is_group_start))
        while len(tied):
            group_starts = np.flatnonzero(is_group_start[tied])
            group_ids = np.cumsum(is_group_start[tied]) - 1
            members = suffixes[tied]
            pivots = members[
                group_starts + np.diff(group_starts, append=len(tied)) // 2
            ]
            comparison = self._compare(members, pivots[group_ids])
            partition_ids = 3 * group_ids + comparison
            order = np.argsort(partition_ids, kind="stable")
            suffixes[tied], is_group_start[tied] = members[order], _group_start_mask(
                partition_ids[order]
            )
            tied = tied[
                (comparison[order] != 0) & ~_singleton_mask(is_group_start[tied])
            ]
        return suffixes, is_group_start

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare equal-prefix suffixes by sample rank, then trailing bytes. Return -1, 0 or 1."""
        shift = _SHIFT[left % PERIOD, right % PERIOD]
        comparison = np.sign(self._ranks[left + shift] - self._ranks[right + shift])
        tied = np.flatnonzero((comparison == 0) & (left != right))
        left_tails, right_tails = (
            self._heads[starts[tied] + self._span] for starts in (left, right)
        )
        comparison[tied] = (left_tails > right_tails).astype(np.int8) - (
            left_tails < right_tails
        )
        return comparison


def _substrings(text: bytes, length: int) -> np.ndarray:
    """Return all substrings of ``length`` bytes as a zero-copy view of ``text``."""
    return np.ndarray(len(text) - length + 1, f"S{length}", text, strides=(1,))


def _group_start_mask(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], values[1:] != values[:-1]])


def _singleton_mask(is_group_start: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that are the only member of their group."""
    return is_group_start & np.append(is_group_start[1:], True)
