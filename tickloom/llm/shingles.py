"""Build word shingle sets and find the shingles that occur in more than one set.

Each shingle is a 56-bit hash. A set is keyed by a 64-bit hash of its shingles, so duplicate texts
map to the same set. Finding shared shingles takes two shuffles, both packed into binary blocks: one
to count all shingles, and one to regroup the shared shingles by set.

In a large corpus a set has about one shingle per block, so its key could take as much space as the
shingle itself. To reduce shuffle size, keys are replaced with short, delta-encoded aliases.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, nvl2

from tickloom.llm.text import (
    TokenizedTexts,
    hash_sequences,
    hash_strings,
    mix64,
    map_texts,
    mark_run_starts,
    slices,
    to_struct_array,
    sanitize_text,
)
from tickloom.workspace import checkpoint_dataframe

SHINGLE_BYTES = 7
SHINGLES_PER_BUCKET = 1_500_000
# Shingles found in at least this many sets of one slice are counted in an earlier pass. To avoid
# skew, the most frequent (up to COMMON_SHINGLES) are broadcast and salted across all buckets.
COMMON_SLICE_THRESHOLD = 3
COMMON_SHINGLES = 2**19
# The alias length is chosen to give at most about 2 ** COLLISION_BITS collisions.
COLLISION_BITS = 18

_BLOCK_SCHEMA = "bucket int, keys binary, counts binary, shingles binary"


class ShingleSets:
    """Shingle sets for a batch of texts, where ``shingles[i]`` belongs to set ``owner[i]``.

    ASCII letters are lowercased. A text with fewer than ``width`` words produces a single shingle
    of all its words, and a text with no words produces an empty set.
    """

    def __init__(self, texts: pa.Array, width: int):
        words = TokenizedTexts(pc.ascii_lower(texts))
        # Zero-pad between texts so that no shingle crosses a text boundary.
        positions = np.arange(len(words.ids)) + words.owner * (width - 1)
        padded = np.zeros(len(words.ids) + len(texts) * (width - 1), np.uint64)
        padded[positions] = hash_strings(words.vocabulary)[words.ids]
        remaining = np.cumsum(words.counts)[words.owner] - np.arange(len(words.ids))
        is_start = (remaining >= width) | mark_run_starts(words.owner)
        positions, text_indices = positions[is_start], words.owner[is_start]
        hashes = hash_sequences(
            *(padded[positions + offset] for offset in range(width))
        )
        shingles = hashes >> np.uint64(64 - 8 * SHINGLE_BYTES)
        for text_shingles in np.split(
            shingles, np.flatnonzero(mark_run_starts(text_indices))[1:]
        ):
            text_shingles.sort()
        is_distinct = mark_run_starts(text_indices, shingles)
        self.shingles = shingles[is_distinct]
        self.owner = text_indices[is_distinct]
        self.sizes = np.bincount(self.owner, minlength=len(texts))
        hash_sums = np.zeros(len(texts), np.uint64)
        np.add.at(hash_sums, self.owner, mix64(self.shingles))
        self.keys = mix64(hash_sums).view(np.int64)

    def postings(self, aliases: "Aliases") -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of shingles and their set aliases, skipping duplicate sets."""
        is_first = np.zeros(len(self.keys), bool)
        is_first[np.unique(self.keys, return_index=True)[1]] = True
        mask = is_first[self.owner]
        return self.shingles[mask], aliases.of(self.keys)[self.owner[mask]]


class Aliases(NamedTuple):
    """Shortens set keys to their low ``bits``, keeping the full key if those are in ``clashing``."""

    bits: int
    clashing: np.ndarray

    @staticmethod
    def bits_for(sets: int) -> int:
        """Return a bit width that keeps the collision rate and count low for this many sets."""
        return min(
            63, max(sets.bit_length() + 4, 2 * sets.bit_length() - 1 - COLLISION_BITS)
        )

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Return the alias of each key."""
        truncated = keys & (2**self.bits - 1)
        return np.where(np.isin(truncated, self.clashing), keys, truncated)


def summarize_shingle_set(text: Column | str, width: int) -> Column:
    """Return a struct with the ``key`` (null if empty) and ``size`` of a text's shingle set."""

    def summarize(texts: pa.Array) -> pa.Array:
        sets = ShingleSets(texts, width)
        return to_struct_array(
            key=pa.array(sets.keys, mask=sets.sizes == 0), size=sets.sizes
        )

    return map_texts(summarize, "key long, size long", text)


def find_shared_shingles(docs: DataFrame, width: int, sets: DataFrame) -> DataFrame:
    """Return the rows of ``sets`` that share shingles, with those ``shingles`` and their ``pivots``.

    ``sets`` must have one row (``key``, ``size``) per distinct shingle set in ``docs``. The top
    byte of each returned shingle holds its frequency class, so an ascending sort puts the rarest
    first. A shingle's pivot is the minimum alias among the sets that contain it.
    """
    texts = docs.select(sanitize_text("text").alias("text"))
    sc = docs.sparkSession.sparkContext
    num_sets, num_shingles = sets.agg(count("*"), F.sum("size")).first()
    buckets = max(1, math.ceil((num_shingles or 0) / SHINGLES_PER_BUCKET))
    # Round up to a multiple of 256 so that the bucket id determines the low byte of its shingles.
    buckets += -buckets % 256 if buckets > 256 else 0

    bits = Aliases.bits_for(num_sets)
    truncated = sets.withColumn("alias", col("key").bitwiseAND(2**bits - 1))
    collisions = checkpoint_dataframe(
        truncated.groupBy("alias").count().filter(col("count") > 1)
    )
    aliases = sc.broadcast(Aliases(bits, collisions.toArrow()["alias"].to_numpy()))
    alias = nvl2("count", "key", "alias").alias("alias")
    aliased = truncated.join(broadcast(collisions), "alias", "left").select(
        *sets.columns, alias
    )

    common = sc.broadcast(_find_common_shingles(texts, width, aliases))
    partition_fn = partial(
        _partition_shingles,
        width=width,
        buckets=buckets,
        common=common,
        aliases=aliases,
    )
    blocks = texts.mapInArrow(partition_fn, _BLOCK_SCHEMA)

    def find_shared(bucket: pa.Table) -> pa.Table:
        return _find_shared_in_bucket(bucket, buckets, common.value)

    def group_by_bucket(df: DataFrame):
        return df.repartitionById(buckets, "bucket").groupBy("bucket")

    shared_blocks = group_by_bucket(blocks).applyInArrow(
        find_shared, f"{_BLOCK_SCHEMA}, pivots binary"
    )
    shared_by_set = group_by_bucket(shared_blocks).applyInArrow(
        _gather_sets, "alias long, shingles array<long>, pivots array<long>"
    )
    return shared_by_set.join(aliased, "alias").drop("alias")


def _find_common_shingles(
    texts: DataFrame, width: int, aliases: Broadcast
) -> tuple[np.ndarray, ...]:
    """Return the most frequent shingles sorted by hash, with lower-bound counts and pivots."""

    def find_frequent_per_slice(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for text_slice in (
            text_slice for batch in batches for text_slice in slices(batch["text"])
        ):
            shingles, keys = ShingleSets(text_slice, width).postings(aliases.value)
            order = np.argsort(shingles)
            starts = np.flatnonzero(mark_run_starts(shingles[order]))
            counts = np.diff(starts, append=len(order))
            if (is_frequent := counts >= COMMON_SLICE_THRESHOLD).any():
                frequent = shingles[order[starts[is_frequent]]].view(np.int64)
                pivots = np.minimum.reduceat(keys[order], starts)[is_frequent]
                yield pa.record_batch(
                    {"shingle": frequent, "sets": counts[is_frequent], "pivot": pivots}
                )

    table = (
        texts.mapInArrow(find_frequent_per_slice, "shingle long, sets long, pivot long")
        .groupBy("shingle")
        .agg(F.sum("sets").alias("sets"), F.min("pivot").alias("pivot"))
        .orderBy(desc("sets"), "shingle")
        .limit(COMMON_SHINGLES)
        .toArrow()
        .sort_by("shingle")
    )
    shingles, counts, pivots = (column.to_numpy() for column in table.columns)
    return shingles.view(np.uint64), counts, pivots


def _partition_shingles(
    batches: Iterator[pa.RecordBatch],
    width: int,
    buckets: int,
    common: Broadcast,
    aliases: Broadcast,
) -> Iterator[pa.RecordBatch]:
    """Hash-partition shingles into buckets for counting, salting the common ones."""
    for text_slice in (
        text_slice for batch in batches for text_slice in slices(batch["text"])
    ):
        shingles, keys = ShingleSets(text_slice, width).postings(aliases.value)
        is_salted = pc.is_in(shingles, pa.array(common.value[0])).to_numpy(
            zero_copy_only=False
        )
        bucket = (
            np.where(is_salted, mix64(shingles ^ keys.view(np.uint64)), shingles)
            % buckets
        )
        yield _pack_blocks(
            bucket.astype(np.min_scalar_type(buckets)), keys, shingles=shingles ^ bucket
        )


def _find_shared_in_bucket(
    bucket: pa.Table, buckets: int, common: tuple[np.ndarray, ...]
) -> pa.Table:
    """Count a bucket's shingles and re-bucket the shared ones by set alias."""
    keys = _unpack_keys(bucket)
    shingles = (
        _decode_and_concat_blobs(bucket["shingles"]) ^ bucket["bucket"][0].as_py()
    ).view(np.uint64)

    order = np.argsort(shingles)
    shingles, keys = shingles[order], keys[order]
    is_run_start = mark_run_starts(shingles)
    is_salted = pc.is_in(shingles, pa.array(common[0])).to_numpy(zero_copy_only=False)
    is_repeated = is_salted | ~(is_run_start & np.roll(is_run_start, -1))
    shingles = shingles[is_repeated]
    keys = keys[is_repeated]

    # Deduplicate postings, which repeat when copies of a text fall in different slices.
    order = np.lexsort((keys, shingles))
    order = order[mark_run_starts(shingles[order], keys[order])]
    shingles, keys = shingles[order], keys[order]
    starts = np.flatnonzero(mark_run_starts(shingles))
    run_lengths = np.diff(starts, append=len(keys))
    counts = np.repeat(run_lengths, run_lengths)
    pivots = np.repeat(keys[starts], run_lengths)
    is_salted = np.isin(shingles, common[0])
    common_indices = np.searchsorted(common[0], shingles[is_salted])
    counts[is_salted], pivots[is_salted] = (
        common[1][common_indices],
        common[2][common_indices],
    )

    frequency_class = np.ceil(3 * np.log2(counts)).clip(max=127).astype(np.int64)
    ranked = frequency_class << 8 * SHINGLE_BYTES | shingles.view(np.int64)
    order = np.flatnonzero(counts > 1)
    keys = keys[order]
    blocks = _pack_blocks(
        keys % buckets, keys, shingles=ranked[order], pivots=pivots[order]
    )
    return pa.Table.from_batches([blocks])


def _gather_sets(bucket: pa.Table) -> pa.Table:
    keys = _unpack_keys(bucket)
    order = np.argsort(keys)
    starts = np.flatnonzero(mark_run_starts(keys[order]))
    offsets = pa.array(np.append(starts, len(keys)), pa.int32())
    list_columns = {
        name: pa.ListArray.from_arrays(
            offsets, _decode_and_concat_blobs(bucket[name])[order]
        )
        for name in ("shingles", "pivots")
    }
    return pa.table({"alias": keys[order[starts]], **list_columns})


def _pack_blocks(
    bucket: np.ndarray, keys: np.ndarray, **values: np.ndarray
) -> pa.RecordBatch:
    """Pack keys and values into one binary row per bucket, run-length and delta encoding the keys."""
    order = np.argsort(keys, kind="stable")
    order = order[np.argsort(bucket[order], kind="stable")]
    bucket, keys = bucket[order], keys[order]
    run_starts = np.flatnonzero(mark_run_starts(bucket, keys))
    bucket_starts = np.flatnonzero(mark_run_starts(bucket[run_starts]))
    deltas = np.diff(keys[run_starts], prepend=0)
    deltas[bucket_starts] = keys[run_starts[bucket_starts]]
    return pa.record_batch(
        {
            "bucket": bucket[run_starts[bucket_starts]].astype(np.int32),
            "keys": _encode_blobs(deltas, bucket_starts),
            "counts": _encode_blobs(
                np.diff(run_starts, append=len(keys)), bucket_starts
            ),
            **{
                name: _encode_blobs(column[order], run_starts[bucket_starts])
                for name, column in values.items()
            },
        }
    )


def _unpack_keys(blocks: pa.Table) -> np.ndarray:
    keys = [np.cumsum(_decode_blob(blob)) for blob in blocks["keys"].to_pylist()]
    return np.repeat(np.concatenate(keys), _decode_and_concat_blobs(blocks["counts"]))


def _encode_blobs(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Encode each segment of 64-bit values with byte stream split so unused bytes compress well."""
    segments = np.split(values.view(np.uint8).reshape(-1, 8), starts)[1:]
    return pa.array([segment.tobytes("F") for segment in segments], pa.binary())


def _decode_blob(blob: bytes) -> np.ndarray:
    return np.frombuffer(
        np.frombuffer(blob, np.uint8).reshape(8, -1).tobytes("F"), np.int64
    )


def _decode_and_concat_blobs(blobs: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([*map(_decode_blob, blobs.to_pylist())])
