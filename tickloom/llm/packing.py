"""Sequence packing of documents for training, with multiple allowed sequence lengths.

Best-fit decreasing assigns each chunk to the open sequence it fits most tightly. If none has room,
a new sequence is opened at the length with the lowest cost per expected token. Finally, each
sequence is shrunk to the smallest length that holds its contents. Each task packs its own
partition in bounded shards, so every text is encoded once and no tokens are shuffled.
"""

import bisect
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickloom.llm.text import sanitize_text
from tickloom.llm.tokenizer import Tokenizer

PIECES_PER_SHARD = 10_000
TOKENS_PER_SHARD = 2**22
SEQUENCES_SCHEMA = (
    "sequence_id long, capacity long, n_tokens long, doc_ids array<long>, "
    "token_starts array<long>, offsets array<long>, input_ids array<int>"
)


class TokenChunk(NamedTuple):
    """A contiguous slice of a document's tokens, starting at offset ``token_start``."""

    doc_id: int | None
    token_start: int
    ids: np.ndarray


def training_costs(
    lengths: Sequence[int] = (512, 1024, 2048, 4096, 8192),
    overhead: float = 256,
    attention_parity: float = 65_536,
) -> dict[int, float]:
    """Return the cost in tokens of each sequence length: overhead, token slots and attention.

    ``attention_parity`` is the length at which attention would cost as much as everything else.
    """
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


def pack_documents(
    docs: DataFrame, tokenizer: Tokenizer, costs: Mapping[int, float] | None = None
) -> DataFrame:
    """Return one row per packed sequence, with ``input_ids`` padded to ``capacity`` by end tokens.

    ``doc_ids`` lists each chunk's source document in order, ``token_starts`` its offset in that
    document, and ``offsets`` its offset in the sequence. ``costs`` maps each allowed length to its
    cost. Only documents exceeding the maximum length are split, into full chunks and a remainder,
    and no tokens are dropped. Null or empty text is encoded as a single end token. Duplicate rows
    are all packed, null IDs are preserved, equal-length chunks keep their input order, other
    columns are ignored, and empty input returns no rows.
    """
    costs = dict(costs or training_costs())

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 32
        for shard in _iter_shards(
            _iter_chunks(batches, tokenizer.encoder(), max(costs))
        ):
            sequences = _pack_shard(shard, costs, tokenizer.end_of_text, next_id)
            next_id += len(sequences)
            yield sequences

    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    return texts.mapInArrow(pack_partition, SEQUENCES_SCHEMA)


def best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Bin-pack items, returning each item's bin and offset, and each bin's capacity.

    ``sizes`` must be sorted in descending order.
    """
    bin_ids, offsets, bin_loads = [], [], []
    open_bins: list[tuple[int, int]] = []
    remaining_tokens, total_free = sum(sizes), 0
    for size in sizes:
        fit_index = bisect.bisect_left(open_bins, (size, 0))
        if fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(fit_index)
        else:
            # Estimate the new bin's load, excluding tokens that the open bins can still hold.
            expected_tokens = max(size, remaining_tokens - total_free)
            candidate_lengths = (length for length in costs if length >= size)
            free_space = min(
                candidate_lengths,
                key=lambda length: (
                    costs[length] / min(length, expected_tokens),
                    length,
                ),
            )
            bin_id = len(bin_loads)
            total_free = total_free + free_space
            bin_loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(bin_loads[bin_id])
        bin_loads[bin_id] += size
        remaining_tokens = remaining_tokens - size
        total_free = total_free - size
        if free_space > size:
            bisect.insort(open_bins, (free_space - size, bin_id))
    capacities = [
        min((costs[length], length) for length in costs if length >= load)[1]
        for load in bin_loads
    ]
    return bin_ids, offsets, capacities


def _iter_chunks(
    batches: Iterable[pa.RecordBatch],
    encode: Callable[[str], np.ndarray],
    max_length: int,
) -> Iterator[TokenChunk]:
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            token_ids = encode(text.as_py())
            for start in range(0, len(token_ids), max_length):
                yield TokenChunk(doc_id, start, token_ids[start : start + max_length])


def _iter_shards(chunks: Iterable[TokenChunk]) -> Iterator[list[TokenChunk]]:
    shard, token_count = [], 0
    for chunk in chunks:
        shard.append(chunk)
        token_count += len(chunk.ids)
        if len(shard) == PIECES_PER_SHARD or token_count >= TOKENS_PER_SHARD:
            yield shard
            shard, token_count = [], 0
    if shard:
        yield shard


def _pack_shard(
    chunks: list[TokenChunk],
    costs: Mapping[int, float],
    pad_token_id: int,
    first_sequence_id: int,
) -> pa.RecordBatch:
    doc_ids, token_starts, chunk_tokens = zip(
        *sorted(chunks, key=lambda chunk: -len(chunk.ids))
    )
    sizes = list(map(len, chunk_tokens))
    bin_ids, offsets, capacities = map(np.array, best_fit(sizes, costs))
    input_ids = np.full(capacities.sum(), pad_token_id, np.int32)
    for start, token_ids in zip(
        (np.cumsum(capacities) - capacities)[bin_ids] + offsets, chunk_tokens
    ):
        input_ids[start : start + len(token_ids)] = token_ids

    def group_by_sequence(values: Sequence) -> pa.Array:
        sorted_values = pa.array(values, pa.int64()).take(
            np.argsort(bin_ids, kind="stable")
        )
        return _to_list_array(sorted_values, np.bincount(bin_ids))

    return pa.record_batch(
        {
            "sequence_id": first_sequence_id + np.arange(len(capacities)),
            "capacity": capacities,
            "n_tokens": np.bincount(bin_ids, sizes).astype(np.int64),
            "doc_ids": group_by_sequence(doc_ids),
            "token_starts": group_by_sequence(token_starts),
            "offsets": group_by_sequence(offsets),
            "input_ids": _to_list_array(pa.array(input_ids), capacities),
        }
    )


def _to_list_array(values: pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)), values)
