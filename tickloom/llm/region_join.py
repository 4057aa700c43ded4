"""Exact Jaccard similarity join of a region that fits in a task, by recursive Voronoi partitioning.

Jaccard distance is a metric. If two sets within distance ``r`` of each other have different nearest
pivots, each is at most ``2r`` farther from the other's pivot than from its own. So it is enough to
self-join each cell and, for each pair of cells, join the sets in the windows along their boundary.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NUM_PIVOTS = 6
# Regions with at most this many sets are compared pairwise, without further partitioning.
MAX_LEAF_SETS = 24
# Pivots cannot split a region if the average set is in the windows of this fraction of the cells.
WIDE_WINDOW_THRESHOLD = 0.75
MAX_DEPTH = 6
ROUNDING_TOLERANCE = 1e-9
MAX_MATRIX_CELLS = 2**21

BOTH_SIDES, LEFT, RIGHT = 0, 1, 2


def window_width(threshold_pct: int) -> float:
    """Return the boundary window width: the maximum extra distance beyond a set's nearest pivot."""
    return 2 * (100 - threshold_pct) / 100 + ROUNDING_TOLERANCE


def join_region(members: pa.Table, threshold_pct: int) -> pa.Table:
    """Return each matched set's ``key``, smallest connected key and match count, including copies.

    Sets marked ``LEFT`` are joined with those marked ``RIGHT``; otherwise this is a self-join.
    Pairs that also share an ``earlier`` region are skipped, so each match is counted once.
    """
    members = members.sort_by("key")
    keys, sides, copies = (
        members[name].to_numpy() for name in ("key", "side", "copies")
    )
    roots = np.arange(len(keys))
    match_counts = np.zeros(len(keys), np.int64)
    if len(keys) > 1:
        left = np.flatnonzero(sides != RIGHT)
        right = np.flatnonzero(sides != LEFT)
        for src, dst in _Region(members, threshold_pct).links(left, right):
            np.add.at(match_counts, src, copies[dst])
            np.add.at(match_counts, dst, copies[src])
            roots = _merge_components(roots, src, dst)
    has_match = match_counts > 0
    return pa.table(
        {
            "key": keys[has_match],
            "root": keys[roots[has_match]],
            "links": match_counts[has_match],
        }
    )


class _SetMatrix:
    """Integer sets whose intersection sizes are computed by multiplying indicator matrices."""

    def __init__(self, sets: pa.ChunkedArray):
        self.lengths = pc.list_value_length(sets).to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        distinct_values, self.members = np.unique(
            pc.list_flatten(sets).to_numpy(), return_inverse=True
        )
        self.universe = len(distinct_values)

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the intersection size of each left set with each right set."""
        side_entries = [self._entries(left), self._entries(right)]
        is_present = [
            np.bincount(members, minlength=self.universe) > 0
            for _, members in side_entries
        ]
        is_shared = is_present[0] & is_present[1]
        columns = np.where(is_shared, np.cumsum(is_shared) - 1, -1)
        num_shared = np.count_nonzero(is_shared)
        chunk_size = max(1, MAX_MATRIX_CELLS // max(len(left), len(right)))
        counts = np.zeros((len(left), len(right)), np.int64)
        for start in range(0, num_shared, chunk_size):
            matrices = []
            for set_ids, (rows, members) in zip((left, right), side_entries):
                chunk_columns = columns[members] - start
                in_chunk = (chunk_columns >= 0) & (chunk_columns < chunk_size)
                matrices.append(
                    np.zeros(
                        (len(set_ids), min(chunk_size, num_shared - start)), np.float32
                    )
                )
                matrices[-1][rows[in_chunk], chunk_columns[in_chunk]] = 1
            counts += (matrices[0] @ matrices[1].T).astype(np.int64)
        return counts

    def _entries(self, set_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = self.lengths[set_ids]
        rows = np.repeat(np.arange(len(set_ids)), lengths)
        offsets = self.starts[set_ids] - (np.cumsum(lengths) - lengths)
        return rows, self.members[np.arange(len(rows)) + offsets[rows]]


class _Region:
    """A region's sets, stored as their full sizes and only the shingles that they might share."""

    def __init__(self, members: pa.Table, threshold_pct: int):
        self.percent = threshold_pct
        self.sizes = members["size"].to_numpy()
        self.shingles = _SetMatrix(members["shingles"])
        self.earlier = _SetMatrix(members["earlier"])

    def links(
        self, left: np.ndarray, right: np.ndarray, depth: int = 0
    ) -> Iterator[tuple]:
        """Yield matching pairs as index arrays. The two sides must be disjoint or identical."""
        if not len(left) or not len(right):
            return
        is_self_join = np.array_equal(left, right)
        set_ids = left if is_self_join else np.concatenate([left, right])
        if len(set_ids) <= MAX_LEAF_SETS or depth == MAX_DEPTH:
            yield from self._compare(left, right, is_self_join)
            return
        pivots = np.random.default_rng(depth).choice(set_ids, NUM_PIVOTS, replace=False)
        intersection = self.shingles.overlaps(set_ids, pivots)
        distances = 1 - intersection / (
            self.sizes[set_ids, None] + self.sizes[pivots] - intersection
        )
        in_window = distances - distances.min(axis=1, keepdims=True) <= window_width(
            self.percent
        )
        if in_window.mean() >= WIDE_WINDOW_THRESHOLD:
            yield from self._compare(left, right, is_self_join)
            return
        nearest_pivot = distances.argmin(axis=1)
        left_slice = slice(len(left))
        right_slice = slice(-len(right), None)
        for a, b in itertools.product(range(NUM_PIVOTS), repeat=2):
            if a <= b or not is_self_join:
                left_candidates = left[
                    (nearest_pivot[left_slice] == a) & in_window[left_slice, b]
                ]
                right_candidates = right[
                    (nearest_pivot[right_slice] == b) & in_window[right_slice, a]
                ]
                yield from self.links(left_candidates, right_candidates, depth + 1)

    def _compare(
        self, left: np.ndarray, right: np.ndarray, is_self_join: bool
    ) -> Iterator[tuple]:
        chunk_size = max(1, MAX_MATRIX_CELLS // 2 // len(right))
        for chunk in (
            left[start : start + chunk_size]
            for start in range(0, len(left), chunk_size)
        ):
            intersection = self.shingles.overlaps(chunk, right)
            union = self.sizes[chunk, None] + self.sizes[right] - intersection
            is_match = 100 * intersection >= self.percent * union
            if is_self_join:
                is_match &= chunk[:, None] < right
            if is_match.any():
                rows, columns = np.nonzero(
                    is_match & (self.earlier.overlaps(chunk, right) == 0)
                )
                yield chunk[rows], right[columns]


def _merge_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Add the given edges and return the smallest member of each node's connected component."""
    while (roots_differ := roots[src] != roots[dst]).any():
        src, dst = src[roots_differ], dst[roots_differ]
        low = np.minimum(roots[src], roots[dst])
        high = np.maximum(roots[src], roots[dst])
        np.minimum.at(roots, high, low)
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
