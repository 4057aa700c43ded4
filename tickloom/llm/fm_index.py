"""A bidirectional FM-index over word ids, based on Lam et al. (2009).

The rotations of a text that start with a phrase form an interval of its sorted rotations, as do
those of the reversed text that start with the reversed phrase. The two Burrows-Wheeler transforms
(BWTs) map that pair of intervals to the intervals of every one-word extension to the left or right.
All methods are vectorized over batches of equal-length phrases.
"""

from typing import NamedTuple

import numpy as np

from tickloom.llm.text import mark_run_starts

# Separates text segments. It never appears in a phrase, and the text must start with it.
SEPARATOR_ID = 0
_LOW_32_MASK = 2**32 - 1


class Intervals(NamedTuple):
    """Each phrase's start row in the text and the reversed text (``mirror``), and its row count."""

    start: np.ndarray
    mirror: np.ndarray
    size: np.ndarray

    def take(self, selector: np.ndarray) -> "Intervals":
        """Select phrases by index or boolean mask."""
        return Intervals(*(column[selector] for column in self))

    def mirrored(self) -> "Intervals":
        """Return the same intervals with the forward and reverse directions swapped."""
        return Intervals(self.mirror, self.start, self.size)


def transform(ids: np.ndarray, max_length: int) -> np.ndarray:
    """Compute the BWT, sorting only deep enough for phrases of up to ``max_length`` words."""
    ranks, depth = ids.astype(np.int64), 1
    while True:
        keys = ranks << 32 | np.roll(ranks, -depth)
        order, depth = np.argsort(keys), 2 * depth
        if depth >= max_length - 1:
            return ids[order - 1]
        ranks[order] = np.cumsum(mark_run_starts(keys[order]))


class FmIndex:
    """A bidirectional FM-index built from the :func:`transform` of a text and of its reverse."""

    def __init__(self, forward: np.ndarray, backward: np.ndarray):
        self._forward = _DirectionalIndex(forward)
        self._backward = _DirectionalIndex(backward)
        self.empty_phrase = Intervals(
            *(np.array([value]) for value in (0, 0, len(forward)))
        )

    def find(self, phrases: np.ndarray) -> Intervals:
        """Look up the intervals of ``phrases``, given as one row of word ids per phrase."""
        start, end = self._forward.search(phrases)
        return Intervals(start, self._backward.search(phrases[:, ::-1])[0], end - start)

    def extend_left(self, phrases: Intervals) -> Intervals:
        """Return every one-word left extension of ``phrases`` that occurs in the text."""
        return self._forward.extend(phrases)

    def extend_right(self, phrases: Intervals) -> Intervals:
        """Return every one-word right extension of ``phrases`` that occurs in the text."""
        return self._backward.extend(phrases.mirrored()).mirrored()

    def extend_both(self, phrases: Intervals) -> Intervals:
        """Return the one-word extensions whose prefix and suffix are both in ``phrases``."""
        left = self.extend_left(phrases)
        right = self.extend_right(phrases)
        return right.take(np.isin(right.start, left.start))

    def spell(self, phrases: Intervals, length: int) -> list[np.ndarray]:
        """Decode phrases of ``length`` words into one array of word ids per position."""
        columns, rows = [], phrases.start
        for _ in range(length):
            entries = self._forward.entries[rows]
            columns.append(entries >> 32)
            rows = entries & _LOW_32_MASK
        return columns


class _DirectionalIndex:
    """An index over one BWT. Entry ``r`` packs row ``r``'s first id and the next rotation's row."""

    def __init__(self, last_column: np.ndarray):
        rows = np.arange(len(last_column))
        self.entries = np.sort(last_column.astype(np.int64) << 32 | rows)
        self._last_to_first = np.empty(len(rows), np.int32)
        self._last_to_first[self.entries & _LOW_32_MASK] = rows

    def search(self, phrases: np.ndarray) -> np.ndarray:
        """Find each phrase's half-open row range using backward search."""
        bounds = np.array([[0], [len(self.entries)]])
        for ids in phrases.T[::-1].astype(np.int64):
            bounds = np.searchsorted(self.entries, ids << 32 | bounds)
        return bounds

    def extend(self, phrases: Intervals) -> Intervals:
        """Split each interval by preceding word, and its mirror interval in the same order."""
        offsets = np.cumsum(phrases.size) - phrases.size
        parents = np.repeat(np.arange(len(offsets)), phrases.size)
        rows = (phrases.start - offsets)[parents] + np.arange(len(parents))
        rows = np.sort(parents << 32 | self._last_to_first[rows]) & _LOW_32_MASK
        ids = self.entries[rows] >> 32
        run_starts = np.flatnonzero(mark_run_starts(parents, ids))
        mirror = (phrases.mirror - offsets)[parents[run_starts]] + run_starts
        extended = Intervals(
            rows[run_starts], mirror, np.diff(run_starts, append=len(rows))
        )
        return extended.take(ids[run_starts] != SEPARATOR_ID)
