"""Group the spelling variants of a word under the most frequent one.

Each word's single-character edits are probed against broadcast Bloom filters of the vocabulary.
Only the hits are shuffled, and a join with the vocabulary removes false positives. The filters use
about three bytes per word; above ``BROADCAST_BYTES`` they are broadcast in chunks, one per pass.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    regexp_extract_all,
    split,
    struct,
    when,
)

from tickloom.llm.edit_filters import (
    BITS_PER_LANE,
    BLOCK_BYTES,
    LANES,
    FilterLayout,
    FilterBlocks,
)
from tickloom.llm.text import ascii_lower, sanitize_text
from tickloom.operators.joins import BROADCAST_BYTES, join_lookup
from tickloom.workspace import checkpoint_dataframe

WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"
_ROWS_PER_BATCH = 10_000


def extract_word_occurrences(docs: DataFrame, pattern: str = WORD_PATTERN) -> DataFrame:
    """Return one (``doc_id``, ``word``) row per match in the full, ASCII-lowercased text.

    Null and empty texts produce no rows. Duplicate rows are kept and other columns are ignored.
    """
    texts = docs.select("doc_id", sanitize_text("text").alias("text"))
    words = regexp_extract_all(ascii_lower(col("text")), lit(pattern), 0)
    return texts.select("doc_id", explode(words).alias("word"))


def group_spellings(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3, ratio: float = 2
) -> DataFrame:
    """Return one row per ``word`` with at least ``min_length`` code points and ``min_count`` rows.

    ``n`` is the word's occurrence count and ``n_near`` is the number of neighbours at edit distance
    1 (one inserted, deleted or substituted code point). ``form`` is the most frequent neighbour,
    with ties going to the first in code-point order, and ``form_n`` is its count. Both are null
    unless ``form_n >= ratio * n``. ``root`` is the canonical spelling reached by following ``form``
    transitively, or the word itself if it has no form.

    Null words are dropped, long words are never truncated and other columns are ignored. Empty
    input produces no rows.
    """
    if ratio <= 1:
        raise ValueError("The ratio must be above 1, or forms could lead in a circle")
    vocabulary = checkpoint_dataframe(
        occurrences.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(col("n") >= min_count)
    )
    best = F.min(struct((-col("near_n")).alias("rarity"), "near"))
    neighbours = (
        find_near_words(vocabulary)
        .groupBy("word")
        .agg(
            F.count("*").alias("n_near"),
            best["near"].alias("form"),
            F.max("near_n").alias("form_n"),
        )
    )
    meets_ratio = col("form_n") >= ratio * col("n")
    words = checkpoint_dataframe(
        vocabulary.join(neighbours, "word", "left").select(
            "word",
            "n",
            coalesce("n_near", lit(0)).alias("n_near"),
            *(when(meets_ratio, col(name)).alias(name) for name in ("form", "form_n")),
        )
    )
    root = coalesce("root", "form", "word").alias("root")
    words_with_roots = join_lookup(words, _resolve_form_roots(words), ["form"], "left")
    return words_with_roots.select("word", "form", root, "n", "n_near", "form_n")


def find_near_words(vocabulary: DataFrame) -> DataFrame:
    """Pair each ``word`` with every ``near`` word at edit distance 1 and its count, ``near_n``.

    ``vocabulary`` must contain distinct words with their counts in ``n``.
    """
    edit_counts = vocabulary.select(col("word").alias("edit"), col("n").alias("edit_n"))
    directions = (("word", "edit", "edit_n"), ("edit", "word", "n"))
    pairs = (
        struct(
            col(src).alias("word"), col(dst).alias("near"), col(count).alias("near_n")
        )
        for src, dst, count in directions
    )
    return (
        likely_edits(vocabulary).join(edit_counts, "edit").select(inline(array(*pairs)))
    )


def likely_edits(vocabulary: DataFrame) -> DataFrame:
    """Return (``word``, ``n``, ``edit``) for each edit that passes the vocabulary's Bloom filters."""
    # Safe to collect: bounded by the maximum word length and the number of Unicode code points.
    length_counts = vocabulary.groupBy(F.length("word")).count().collect()
    letters = vocabulary.select(explode(split("word", ""))).distinct().collect()
    layout = FilterLayout(
        dict(length_counts), [letter for (letter,) in letters if letter]
    )
    blocks_df = checkpoint_dataframe(_build_filter_blocks(vocabulary, layout))
    chunk_size = BROADCAST_BYTES // BLOCK_BYTES
    chunks = (
        range(layout.blocks)[start : start + chunk_size]
        for start in range(0, layout.blocks or 1, chunk_size)
    )
    return reduce(
        DataFrame.union,
        (
            _probe_filter_blocks(vocabulary, layout, blocks_df, chunk)
            for chunk in chunks
        ),
    )


def _build_filter_blocks(vocabulary: DataFrame, layout: FilterLayout) -> DataFrame:
    """Return one row per non-empty Bloom filter ``block``, with its ``lanes``."""

    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for blocks, bits in layout.entries(batch["word"].to_pylist()):
                yield pa.record_batch({"block": blocks, "bits": bits.view(np.int64)})

    lanes = (
        bit_or(
            expr(f"shiftleft(1L, int(shiftright(bits, {lane * BITS_PER_LANE}) & 63))")
        )
        for lane in range(LANES)
    )
    entries = vocabulary.select("word").mapInArrow(
        generate_entries, "block long, bits long"
    )
    return entries.groupBy("block").agg(array(*lanes).alias("lanes"))


def _probe_filter_blocks(
    vocabulary: DataFrame, layout: FilterLayout, blocks_df: DataFrame, blocks: range
) -> DataFrame:
    """Broadcast a range of filter blocks, probe the edits that map to it and checkpoint the hits."""
    table = blocks_df.filter(
        col("block").between(blocks.start, blocks.stop - 1)
    ).toArrow()
    lanes = np.zeros((LANES, len(blocks)), np.uint64)
    values = table["lanes"].combine_chunks().flatten().to_numpy().view(np.uint64)
    lanes[:, table["block"].to_numpy() - blocks.start] = values.reshape(-1, LANES).T
    broadcast_lanes = vocabulary.sparkSession.sparkContext.broadcast(lanes)

    def find_candidate_edits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filters = FilterBlocks(layout, blocks, broadcast_lanes.value)
        for batch in batches:
            candidates = filters.likely_edits(batch["word"].to_pylist())
            while chunk := list(islice(candidates, _ROWS_PER_BATCH)):
                row_indices, edits = map(pa.array, zip(*chunk))
                yield batch.take(row_indices).append_column("edit", edits)

    probe_lengths = {
        length + extra for length in layout.lengths_in(blocks) for extra in (0, 1)
    }
    probe_words = vocabulary.filter(F.length("word").isin(probe_lengths)).select(
        "word", "n"
    )
    try:
        return checkpoint_dataframe(
            probe_words.mapInArrow(
                find_candidate_edits, "word string, n long, edit string"
            )
        )
    finally:
        broadcast_lanes.destroy()


def _resolve_form_roots(words: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``form`` that has a form of its own, using pointer jumping.

    Counts grow by at least the ratio along a chain and each iteration halves the chain length, so
    this converges in a few iterations.
    """
    variants = words.filter(col("form").isNotNull())
    edges = variants.select(col("word").alias("form"), col("form").alias("root"))
    roots = checkpoint_dataframe(
        edges.join(variants.select("form").distinct(), "form", "left_semi")
    )
    while True:
        next_hops = roots.select(
            col("form").alias("root"), col("root").alias("further")
        )
        joined = checkpoint_dataframe(join_lookup(roots, next_hops, ["root"], "left"))
        if joined.filter(col("further").isNotNull()).isEmpty():
            return roots
        roots = joined.select("form", coalesce("further", "root").alias("root"))
