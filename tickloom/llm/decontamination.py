"""Detect benchmark contamination in documents using only built-in Spark functions.

Each sliding window of a document, sized to match a benchmark item, gets a SimHash of its words.
Multi-index hashing on fingerprint blocks (Norouzi et al., 2012) retrieves every item of that length
within a Hamming radius. Candidates are then verified by exact weighted containment: the weighted
fraction of the item's shingles that appear in the window.

Nearly all windows share too few shingles with the items of their length to pass verification.
These are pruned before fingerprinting, with no loss of recall.
"""

import itertools
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    bit_count,
    bit_get,
    bit_or,
    bitwise_not,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    element_at,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tickloom.llm.keys import filter_by_key, row_key
from tickloom.llm.text import sanitize_text
from tickloom.operators.expand import spread_evenly
from tickloom.operators.joins import join_lookup
from tickloom.operators.parsing import with_column_no_pushdown
from tickloom.workspace import checkpoint_dataframe

# Thai, Lao, Myanmar, Khmer, kana and Han are written without spaces, so each of their characters
# is tokenized as a word.
UNSPACED_SCRIPT_RANGES = (
    r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF"
    r"\x{20000}-\x{3FFFF}"
)
WORD_PATTERN = rf"[a-z[\p{{L}}\p{{N}}&&[^{UNSPACED_SCRIPT_RANGES}]]]+|[\p{{L}}\p{{N}}]"
SIMHASH_BITS = 64
# Maximum number of 64-bit rows in the bitmap, regardless of benchmark size.
BITMAP_ROWS = 2**20
# Approximate words per segment. Windows in a segment are fingerprinted from shared prefix sums.
SEGMENT_WORDS = 256
# Appending to an array copies it, so prefix sums are built in chunks of this many words.
CHUNK_WORDS = 32
# A shingle's weight is this value divided by the number of items that contain it.
FULL_WEIGHT = 1_024


@dataclass(frozen=True)
class MatchConfig:
    """Leak detection settings, including the Hamming ``radius`` and number of index ``blocks``."""

    shingle_words: int = 5
    similarity: float = 0.75
    radius: int = 15
    blocks: int = 8

    def __post_init__(self):
        if (
            SIMHASH_BITS % self.blocks
            or self.blocks < 2
            or not 0 < self.similarity <= 1
        ):
            raise ValueError(
                "blocks must divide 64 in parts, and similarity lie above 0 up to 1"
            )

    @property
    def block_bits(self) -> int:
        """Number of bits per block."""
        return SIMHASH_BITS // self.blocks

    @property
    def flips(self) -> int:
        """Per-block radius: a candidate differs by at most this many bits in at least one block."""
        return self.radius // self.blocks

    def block(self, fingerprint: Column, block_index: int) -> Column:
        """Extract one block of a fingerprint."""
        shifted = shiftrightunsigned(fingerprint, block_index * self.block_bits)
        return shifted.bitwiseAND(2**self.block_bits - 1)

    def cells(self, length: Column, fingerprint: Column) -> Column:
        """Explode a fingerprint into one row per ``block``, with ``cell`` as the join key.

        The key packs the length and block index into its high bits and the block into its low bits.
        """
        base = length.cast("long") * self.blocks
        join_keys = (
            shiftleft(base + i, self.block_bits).bitwiseOR(self.block(fingerprint, i))
            for i in range(self.blocks)
        )
        return posexplode(array(*join_keys)).alias("block", "cell")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the best ``similarity`` and its ``start`` word for each matching document and item.

    Documents are identified by ``doc_id`` and ``row_key``, items by ``item_id``. Matching ignores
    case and punctuation, texts and items are never truncated, and a window may extend past either
    end of its text. An item shorter than a shingle must match in full, and is found wherever it
    occurs, even if it is a single word. Texts and items that are null or have no words never match.
    Duplicate rows count once, null ids are preserved and other columns are ignored. The result is
    empty if either input is empty.
    """
    width = config.shingle_words
    length = col("length")
    items = _weighted_items(benchmark, config)
    max_length = items.agg(F.max(length)).first()[0] or 0
    lane_bits = 16 if SEGMENT_WORDS + 2 * max_length < 2**15 else 32

    texts = docs.select("doc_id", row_key(docs).alias("row_key"), "text")
    hits = checkpoint_dataframe(_hits_by_length(texts, items, width))
    candidate_docs = join_lookup(
        texts, hits.select("row_key"), ["row_key"], "left_semi"
    )
    candidate_docs = spread_evenly(
        candidate_docs.dropDuplicates(["row_key"]).join(hits, "row_key")
    )

    # Compute inside the array: as a column, the generated method is too large for the JVM to compile.
    def add_fingerprint(window: Column) -> Column:
        return window.withField(
            "fingerprint", simhash(window["from"], window["to"], lane_bits)
        )

    segments = _split_into_segments(
        candidate_docs.withColumn("words", _word_hashes("text")), width
    )
    segments = checkpoint_dataframe(
        with_bit_counts(segments, lane_bits).select(
            *("doc_id", "row_key", "offset", "length", "width"),
            xxhash64("row_key", "length", "part").alias("stretch"),
            transform("windows", add_fingerprint).alias("windows"),
            _shingles(col("width"), width).alias("shingles"),
        )
    )
    indexed_items = with_bit_counts(
        spread_evenly(items.select("item", "length", "words")), lane_bits
    )
    indexed_items = indexed_items.withColumn(
        "fingerprint", simhash(lit(0), length, lane_bits)
    )
    windows = segments.select("stretch", "length", inline("windows"))
    candidates = checkpoint_dataframe(
        join_within_hamming_radius(windows, indexed_items, config)
        .groupBy("stretch", "item")
        .agg(collect_list(struct("from", "to")).alias("windows"))
    )
    candidate_pairs = join_lookup(segments.drop("windows"), candidates, ["stretch"])
    best_match = F.min(array_min(transform("windows", _score_window))).alias("best")
    return (
        join_lookup(
            candidate_pairs,
            items.select("item", "item_id", "weight", "by_weight"),
            ["item"],
        )
        .groupBy("doc_id", "row_key", "item_id")
        .agg(best_match)
        .withColumn("similarity", -col("best.rank"))
        .filter(col("similarity") >= config.similarity)
        .select("doc_id", "row_key", "item_id", "similarity", "best.start")
    )


def _score_window(window: Column) -> Column:
    """Return a window's ``rank`` (negated weighted containment) and its ``start`` in the text."""
    num_shingles = greatest(window["to"] - window["from"] - col("width") + 1, lit(0))
    window_shingles = F.slice("shingles", window["from"] + 1, num_shingles)

    def add_matched_weight(acc: Column, group: Column) -> Column:
        return acc + group["weight"] * size(
            array_intersect(group["shingles"], window_shingles)
        )

    containment = aggregate("by_weight", lit(0).cast("long"), add_matched_weight) / col(
        "weight"
    )
    return struct(
        (-containment).alias("rank"), (col("offset") + window["from"]).alias("start")
    )


def build_leak_report(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return a ``contaminated`` flag and the most similar item for each row of ``docs``.

    Ties are broken by the smallest ``item_id``. Edge cases are handled as in ``find_leaks``.
    """
    closest = F.min(struct((-col("similarity")).alias("distance"), "item_id"))
    leaks = checkpoint_dataframe(
        find_leaks(docs, benchmark, config)
        .groupBy("row_key")
        .agg(
            count("*").alias("n_items"),
            closest["item_id"].alias("closest_item"),
            F.max("similarity").alias("similarity"),
        )
    )
    keys = docs.select("doc_id", row_key(docs).alias("row_key"))
    return join_lookup(keys, leaks, ["row_key"], "left").select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "closest_item",
        "similarity",
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_leaks``, preserving all columns."""
    leaks = checkpoint_dataframe(
        find_leaks(docs, benchmark, config).select("row_key").distinct()
    )
    return filter_by_key(docs, leaks, "left_anti")


def with_bit_counts(df: DataFrame, lane_bits: int) -> DataFrame:
    """Add prefix sums that count, for each bit, the hashes in ``words`` with that bit set.

    Each 64-bit sum packs several counters into lanes of ``lane_bits`` bits, so ``lane_bits`` array
    columns are added. A lane must be wide enough to hold twice the number of words.
    """

    def build_prefix_sums(shift: int) -> Column:
        def append_word(sums: Column, word_hash: Column) -> Column:
            bits = shiftrightunsigned(word_hash, shift).bitwiseAND(
                _lane_lsb_mask(lane_bits)
            )
            return concat(sums, array(element_at(sums, -1) + bits))

        def append_chunk(chunks: Column, chunk_start: Column) -> Column:
            last_sum = F.slice(element_at(chunks, -1), -1, 1)
            sums = aggregate(
                F.slice("words", chunk_start + 1, CHUNK_WORDS), last_sum, append_word
            )
            return concat(chunks, array(F.slice(sums, 2, CHUNK_WORDS)))

        chunk_starts = sequence(lit(0), size("words"), lit(CHUNK_WORDS))
        initial = array(array(lit(0))).cast("array<array<long>>")
        return flatten(aggregate(chunk_starts, initial, append_chunk))

    return df.withColumns(
        {f"counts_{shift}": build_prefix_sums(shift) for shift in range(lane_bits)}
    )


def simhash(start: Column, end: Column, lane_bits: int) -> Column:
    """Compute a window's SimHash by per-bit majority vote, using the ``with_bit_counts`` columns."""
    lsb_mask = _lane_lsb_mask(lane_bits)
    flag_bit = lane_bits - 2
    # Subtracting a count clears a lane's flag bit only if the count exceeds half the words.
    threshold = (2**flag_bit + shiftright(end - start, 1)).cast("long") * lsb_mask

    def get_majority_bits(shift: int) -> Column:
        counts = get(f"counts_{shift}", end) - get(f"counts_{shift}", start)
        flags = shiftright(bitwise_not(threshold - counts), flag_bit).bitwiseAND(
            lsb_mask
        )
        return shiftleft(flags, shift)

    return reduce(lambda a, b: a.bitwiseOR(b), map(get_majority_bits, range(lane_bits)))


def _lane_lsb_mask(lane_bits: int) -> int:
    return sum(1 << lane_offset for lane_offset in range(0, SIMHASH_BITS, lane_bits))


def join_within_hamming_radius(
    windows: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Join windows to items of the same ``length`` within the Hamming radius, once per pair."""
    flip_masks = [
        sum(1 << bit for bit in flipped_bits)
        for num_flips in range(config.flips + 1)
        for flipped_bits in itertools.combinations(range(config.block_bits), num_flips)
    ]
    cells = config.cells(col("length"), col("fingerprint"))
    index = checkpoint_dataframe(
        items.select("item", col("fingerprint").alias("target"), cells).drop("block")
    )
    # A non-nullable join key lets Spark use its faster hash table for numeric keys.
    index = index.fillna(0, ["cell"])
    diff_bits = col("fingerprint").bitwiseXOR(col("target"))
    first_matching_block = coalesce(
        *(
            when(bit_count(config.block(diff_bits, i)) <= config.flips, i)
            for i in range(config.blocks)
        )
    )
    probes = (
        windows.select("*", cells)
        .withColumn("flipped", explode(lit(flip_masks)))
        .withColumn("cell", col("cell").bitwiseXOR(col("flipped")))
    )
    return (
        join_lookup(probes, index, ["cell"])
        .filter(
            (bit_count(diff_bits) <= config.radius)
            & (col("block") == first_matching_block)
        )
        .select(*windows.columns, "item")
    )


def _weighted_items(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each item's word hashes, shingles by weight and minimum hits ``needed`` to match."""
    items = checkpoint_dataframe(
        benchmark.select("item_id", _word_hashes("text").alias("words"))
        .filter(size("words") > 0)
        .distinct()
        .withColumns({"item": xxhash64("item_id", "words"), "length": size("words")})
    )
    width = least("length", lit(config.shingle_words))
    shingles = array_distinct(_shingles(width, config.shingle_words))
    item_shingles = items.select("item", explode(shingles).alias("shingle"))
    shingle_weights = item_shingles.groupBy("shingle").agg(
        ceil(FULL_WEIGHT / count("*")).alias("weight")
    )
    total_weight = F.sum(col("weight") * size("shingles"))
    item_weights = (
        item_shingles.join(shingle_weights, "shingle")
        .groupBy("item", "weight")
        .agg(collect_list("shingle").alias("shingles"))
        .groupBy("item")
        .agg(
            collect_list(struct("weight", "shingles")).alias("by_weight"),
            ceil(config.similarity * total_weight / F.max("weight") - 1e-9).alias(
                "needed"
            ),
            total_weight.alias("weight"),
        )
    )
    return checkpoint_dataframe(items.join(item_weights, "item"))


def _hits_by_length(texts: DataFrame, items: DataFrame, max_width: int) -> DataFrame:
    """Return, for each text, the item ``lengths`` that have at least ``needed`` shingle hits.

    ``hits`` holds the sorted positions where the text shares a shingle with an item of that length.
    """
    item_shingles = items.select(
        "length", explode(flatten("by_weight.shingles")).alias("shingle")
    )
    # Safe to collect: one row per item length, bounded by the word count of the longest item.
    min_hits = checkpoint_dataframe(
        items.groupBy("length").agg(F.min("needed").cast("int").alias("needed"))
    )
    widths = sorted({min(row.length, max_width) for row in min_hits.collect()}) or [
        max_width
    ]
    return (
        join_lookup(
            checkpoint_dataframe(_bitmap_filter_shingles(texts, item_shingles, widths)),
            checkpoint_dataframe(item_shingles.distinct()),
            ["shingle"],
        )
        .groupBy("row_key", "length")
        .agg(sort_array(collect_set("at")).alias("hits"))
        .join(broadcast(min_hits), "length")
        .filter(size("hits") >= col("needed"))
        .groupBy("row_key")
        .agg(collect_list(struct("length", "needed", "hits")).alias("lengths"))
    )


def _bitmap_filter_shingles(
    texts: DataFrame, item_shingles: DataFrame, widths: list[int]
) -> DataFrame:
    """Return the text shingles, with positions, that pass a bitmap filter of ``item_shingles``."""

    def locate_bit(shingle: Column) -> list[Column]:
        row = shiftrightunsigned(shingle, 6).bitwiseAND(BITMAP_ROWS - 1)
        return [row.alias("row"), shingle.bitwiseAND(63).cast("int").alias("bit")]

    bitmap = (
        item_shingles.select(*locate_bit(col("shingle")))
        .groupBy("row")
        .agg(bit_or(expr("shiftleft(1L, bit)")).alias("mask"))
    )
    word_hashes = [xxhash64(get("words", col("at") + i)) for i in range(max(widths))]
    shingles = array(*(xxhash64(*word_hashes[:width]) for width in widths))
    positions = sequence(lit(0), greatest(size("words") - min(widths), lit(0)))
    return (
        texts.select("row_key", _tokenize("text").alias("words"))
        .withColumn("at", explode(positions))
        .select("row_key", "at", explode(shingles).alias("shingle"))
        .select("*", *locate_bit(col("shingle")))
        .join(broadcast(bitmap), "row")
        .filter(bit_get("mask", "bit") == 1)
        .select("row_key", "at", "shingle")
        .distinct()
    )


def _split_into_segments(candidate_docs: DataFrame, max_width: int) -> DataFrame:
    """Return one row per item ``length`` and text segment, with its ``windows`` and their ``words``.

    A window is included if its first hit is in the segment and it has at least ``needed`` hits. Its
    ``from`` and ``to`` bounds are relative to ``words``, which starts at ``offset`` in the text.
    """
    hits, segment_start, length, offset = map(col, ("hits", "part", "length", "offset"))

    def get_window_starts(hit: Column, index: Column) -> Column:
        min_start = get(hits, index + col("needed") - 1) + col("width") - length
        is_valid = (min_start <= hit) & (hit - hit % SEGMENT_WORDS == segment_start)
        starts = sequence(greatest(get(hits, index - 1) + 1, min_start), hit)
        return when(is_valid, starts).otherwise(array().cast("array<int>"))

    def get_window_bounds(start: Column) -> Column:
        end = least(start - offset + length, size("words"))
        return struct(greatest(start - offset, lit(0)).alias("from"), end.alias("to"))

    segment_starts = array_distinct(
        transform(hits, lambda hit: hit - hit % SEGMENT_WORDS)
    )
    segments = (
        candidate_docs.select("doc_id", "row_key", "words", inline("lengths"))
        .withColumn("width", least(length, lit(max_width)))
        .withColumn("part", explode(segment_starts))
    )
    return (
        with_column_no_pushdown(
            segments, "starts", flatten(transform(hits, get_window_starts))
        )
        .filter(size("starts") > 0)
        .withColumn("offset", greatest(array_min("starts"), lit(0)))
        .withColumn(
            "words", F.slice("words", offset + 1, array_max("starts") + length - offset)
        )
        .withColumn("windows", transform("starts", get_window_bounds))
    )


def _tokenize(text_col: str) -> Column:
    return regexp_extract_all(lower(sanitize_text(text_col)), lit(WORD_PATTERN), 0)


def _word_hashes(text_col: str) -> Column:
    return transform(_tokenize(text_col), lambda word: xxhash64(word))


def _shingles(width: Column, max_width: int) -> Column:
    """Return the shingle hash at each position of ``words``. Relies on xxhash64 skipping nulls."""

    def hash_shingle(pos: Column) -> Column:
        return xxhash64(
            *(when(width > i, get("words", pos + i)) for i in range(max_width))
        )

    return transform(
        sequence(lit(0), greatest(size("words") - width, lit(0))), hash_shingle
    )
