"""Blocked Bloom filters over a vocabulary, one per word length, probed with single-character edits.

A word sets one bit in each of the eight 64-bit lanes of one block, so a probe touches a single
cache line (Putze et al., 2007). A word's hash is a sum over its positions, so the hash of an edit
can be derived from it in constant time. Only edits that pass the filter are built as strings.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np

from tickloom.llm.text import mix64

LANES = 8
BITS_PER_LANE = 6
BLOCK_BYTES = 64
# Filters are sized for about this many false positives across all edits of a word.
FALSE_POSITIVES = 0.05
# Approximate batch size, in characters, for hashing words and generating edits.
CHARS_PER_BATCH = 2**17


class FilterLayout:
    """Maps each word length to its filter's range within a single sequence of blocks."""

    def __init__(self, counts_by_length: Mapping[int, int], alphabet: Sequence[str]):
        self.alphabet = sorted(alphabet)
        self.shards: dict[int, range] = {}
        self.blocks = 0
        for length, num_words in sorted(counts_by_length.items()):
            num_probes = (length + 1) * max(1, len(alphabet))
            words_per_block = 64 * (FALSE_POSITIVES / num_probes) ** (1 / LANES)
            end = self.blocks + math.ceil(num_words / words_per_block)
            self.shards[length], self.blocks = range(self.blocks, end), end

    def locate(self, length: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's block index and its per-lane bit positions, packed six bits each."""
        shard, mixed = self.shards[length], mix64(hashes)
        return (mixed % np.uint64(len(shard))).astype(np.int64) + shard.start, mix64(
            mixed
        )

    def entries(self, words: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield :meth:`locate` results for the unedited words, in no particular order."""
        for _, code_points in _batch_by_length(words):
            length = code_points.shape[1]
            yield self.locate(
                length, (mix64(code_points) * _position_weights(length)).sum(axis=1)
            )

    def lengths_in(self, blocks: range) -> list[int]:
        """Return the word lengths whose filters overlap ``blocks``."""
        return [
            length
            for length, shard in self.shards.items()
            if shard.start < blocks.stop and blocks.start < shard.stop
        ]


class FilterBlocks:
    """A contiguous range of a layout's ``blocks``, stored as an array with one row per lane."""

    def __init__(self, layout: FilterLayout, blocks: range, lanes: np.ndarray):
        self.layout = layout
        self.blocks = blocks
        self.lanes = lanes
        self._lengths = set(layout.lengths_in(blocks))

    def likely_edits(self, words: Sequence[str]) -> Iterator[tuple[int, str]]:
        """Yield the word index and edited word for every edit that these blocks may contain.

        An edit deletes a character or substitutes one with a higher code point. All other edits
        are inverses of these, so each pair at edit distance 1 is found exactly once.
        """
        for indices, code_points in _batch_by_length(words):
            length = code_points.shape[1]
            for replacement, rows, columns, hashes in self._edits(code_points):
                hits = self._positives(length - 1 + len(replacement), hashes)
                for index, pos in zip(
                    indices[rows[hits]].tolist(), columns[hits].tolist()
                ):
                    yield index, words[index][:pos] + replacement + words[index][
                        pos + 1 :
                    ]

    def _edits(self, code_points: np.ndarray) -> Iterator[tuple]:
        """Yield each replacement (empty for deletions) with its edits' rows, columns and hashes."""
        length = code_points.shape[1]
        char_hashes = mix64(code_points)
        weights = _position_weights(length)
        terms = char_hashes * weights
        if length - 1 in self._lengths:
            shifted_sums = (char_hashes * np.roll(weights, 1)).cumsum(axis=1)
            deletion_hashes = (
                terms.cumsum(axis=1) - terms + shifted_sums[:, -1:] - shifted_sums
            )
            # Deleting any character in a run gives the same word, so only delete the first.
            is_run_start = np.ones(code_points.shape, bool)
            is_run_start[:, 1:] = code_points[:, 1:] != code_points[:, :-1]
            yield "", *np.nonzero(is_run_start), deletion_hashes[is_run_start]
        if length in self._lengths:
            partial_hashes = terms.sum(axis=1, keepdims=True) - terms
            for char in self.layout.alphabet:
                code = np.array([ord(char)], np.uint64)
                rows, columns = np.nonzero(code_points < code)
                yield char, rows, columns, partial_hashes[rows, columns] + mix64(
                    code
                ) * weights[columns]

    def _positives(self, length: int, hashes: np.ndarray) -> np.ndarray:
        blocks, bits = self.layout.locate(length, hashes)
        blocks -= self.blocks.start
        candidates = np.flatnonzero((blocks >= 0) & (blocks < len(self.blocks)))
        for lane_index, lane in enumerate(self.lanes):
            bit = bits[candidates] >> np.uint64(lane_index * BITS_PER_LANE) & np.uint64(
                63
            )
            candidates = candidates[
                (lane[blocks[candidates]] >> bit & np.uint64(1)).astype(bool)
            ]
        return candidates


def _position_weights(length: int) -> np.ndarray:
    return mix64(~np.arange(length, dtype=np.uint64)) | np.uint64(1)


def _batch_by_length(words: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of equal-length words as their indices and code points, one row per word."""
    indices_by_length = defaultdict(list)
    for index, word in enumerate(words):
        indices_by_length[len(word)].append(index)
    for length, group in indices_by_length.items():
        batch_size = 1 + CHARS_PER_BATCH // (length + 1)
        for start in range(0, len(group), batch_size):
            indices = group[start : start + batch_size]
            code_points = np.frombuffer(
                "".join(words[i] for i in indices).encode("utf-32-le"), "<u4"
            )
            yield np.array(indices), code_points.astype(np.uint64).reshape(
                len(indices), length
            )
