"""Exact counts of the frequent phrases in a corpus, using one FM-index per shard.

The texts are read once, to build the indexes. Each shard then emits its unigram and bigram counts,
which are summed across shards. Longer phrases use Apriori pruning: an n-gram can only be frequent
if its (n-1)-word prefix and suffix both are. Frequent phrases are sent back to the shards that
contain them, which extend them in both directions and emit only candidates meeting that condition.

The stored indexes are never shuffled. Phrases are shuffled as text, in one row (a block) per shard
and hash bucket, with counts pre-aggregated so that each shard emits a phrase only once.
"""

import math
import string
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, coalesce, col, inline, lit, split
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.llm.bucketed import BucketSpec, resolve_bucket_count
from tickloom.llm.fm_index import SEPARATOR_ID, FmIndex, Intervals, transform
from tickloom.llm.text import (
    TokenizedTexts,
    hash_sequences,
    hash_strings,
    mark_run_starts,
    sanitize_text,
)
from tickloom.operators.joins import join_lookup
from tickloom.workspace import new_folder, checkpoint_dataframe

# Phrases never span these characters.
PHRASE_DELIMITERS = ".,;:!?\n\x0b\x0c\r"
UNKNOWN_LANG = "und"
# A task buffers about this much text, or one text if that is longer, before building an index.
SHARD_BYTES = 2**23
# Target number of phrase occurrences per bucket. Each bucket is aggregated in a single task.
BUCKET_PLACES = 2**21

_SHARDS_SCHEMA = "shard long, lang string, n_words long, vocabulary string, forward binary, backward binary"
# Rows are few and large. By default, Parquet buffers 100 rows before checking the page size.
_LARGE_VALUE_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}
# Newline-delimited phrases and their counts in one shard, or corpus-wide if shard is null.
_BLOCKS_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "length": pa.int64(),
        "bucket": pa.int64(),
        "shard": pa.int64(),
        "phrases": pa.string(),
        "counts": pa.list_(pa.int64()),
    }
)
_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + PHRASE_DELIMITERS).encode(),
    (string.ascii_lowercase + "." * len(PHRASE_DELIMITERS)).encode(),
)


def frequent_phrases(
    docs: DataFrame, max_words: int = 5, min_count: int = 100
) -> DataFrame:
    """Return each language's phrases of up to ``max_words`` words that reach ``min_count``.

    The columns are ``lang``, ``phrase``, ``length`` in words, ``count`` including overlaps, and
    ``n``, the language's total word count. ASCII letters are lower-cased, words are split on spaces
    and tabs, and phrases end at ``PHRASE_DELIMITERS``.
    """
    if max_words < 2:
        raise ValueError("A phrase has at least two words")
    shards = _build_indexes(docs, max_words)
    word_totals = checkpoint_dataframe(
        shards.groupBy("lang").agg(F.sum("n_words").alias("n"))
    )
    blocks = _count_unigrams_and_bigrams(
        shards, _bucket_counts_by_language(word_totals, "n")
    )
    results = []

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        return _filter_frequent_phrases(bucket, min_count)

    for length in range(2, max_words + 1):
        by_bucket = blocks.groupBy("lang", "length", "bucket")
        aggregated = checkpoint_dataframe(
            by_bucket.applyInArrow(aggregate_bucket, blocks.schema)
        )
        results.append(_explode_blocks(aggregated.where(col("shard").isNull())))
        is_current_length = col("length") == length
        frequent_blocks = aggregated.where(is_current_length & col("shard").isNotNull())
        if length == max_words or frequent_blocks.isEmpty():
            break
        blocks = _extend_frequent_phrases(
            shards,
            frequent_blocks,
            _bucket_counts_by_language(results[-1].where(is_current_length), "count"),
        )
    return checkpoint_dataframe(
        join_lookup(reduce(DataFrame.union, results), word_totals, ["lang"])
    )


def _build_indexes(docs: DataFrame, max_words: int) -> DataFrame:
    """Build and store one index row per shard, a batch of same-language texts from one task."""

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_shard_id = TaskContext.get().partitionId() << 32
        for shard_id, (lang, texts) in enumerate(
            _batch_texts_by_language(batches), first_shard_id
        ):
            normalized = (
                b".".join([b"", *texts])
                .translate(_NORMALIZATION_TABLE)
                .replace(b".", b" . ")
            )
            words = TokenizedTexts(
                pa.array([normalized], pa.binary()).view(pa.string())
            )
            word_ids = words.ids.astype("<i4")
            row = {
                "shard": shard_id,
                "lang": lang,
                "n_words": int(np.count_nonzero(word_ids != SEPARATOR_ID)),
                "vocabulary": " ".join(words.vocabulary.to_pylist()),
                "forward": transform(word_ids, max_words).tobytes(),
                "backward": transform(word_ids[::-1], max_words).tobytes(),
            }
            yield pa.RecordBatch.from_pylist([row])

    spark = docs.sparkSession
    lang = sanitize_text(coalesce("lang", lit(UNKNOWN_LANG))).alias("lang")
    texts = docs.select(lang, sanitize_text("text").cast("binary").alias("text"))
    bucket_spec = BucketSpec(_SHARDS_SCHEMA, "shard", resolve_bucket_count(spark))
    path = new_folder(spark, "shards")
    bucket_spec.write(
        texts.mapInArrow(index_partition, _SHARDS_SCHEMA),
        path,
        **_LARGE_VALUE_WRITE_OPTIONS
    )
    return bucket_spec.read(spark, path)


def _batch_texts_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, list[bytes]]]:
    """Buffer texts by language, flushing the largest buffer when the total hits ``SHARD_BYTES``."""
    buffers = defaultdict(list)
    buffer_bytes = Counter()
    total_bytes = 0
    for batch in batches:
        for lang, value in zip(batch["lang"].to_pylist(), batch["text"]):
            text = value.as_py()
            buffers[lang].append(text)
            buffer_bytes[lang] += len(text) + 1
            total_bytes += len(text) + 1
            if total_bytes >= SHARD_BYTES:
                largest_lang = max(buffer_bytes, key=buffer_bytes.get)
                total_bytes -= buffer_bytes.pop(largest_lang)
                yield largest_lang, buffers.pop(largest_lang)
    yield from buffers.items()


def _bucket_counts_by_language(counts: DataFrame, count_col: str) -> dict[str, int]:
    """Return the bucket count for each language that needs more than one bucket."""
    totals = counts.groupBy("lang").agg(F.sum(count_col).alias("places"))
    large_langs = totals.where(col("places") > BUCKET_PLACES).collect()
    return {lang: math.ceil(total / BUCKET_PLACES) for lang, total in large_langs}


def _count_unigrams_and_bigrams(
    shards: DataFrame, buckets: Mapping[str, int]
) -> DataFrame:
    """Count all unigrams and bigrams per shard; pruning rare words would save little at scale."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                shard = _Shard(batch.slice(row_index, 1), buckets)
                phrases = shard.index.empty_phrase
                for length in (1, 2):
                    phrases = shard.index.extend_right(phrases)
                    yield from shard.blocks(phrases, length).to_batches()

    return shards.mapInArrow(count_partition, from_arrow_schema(_BLOCKS_SCHEMA))


def _extend_frequent_phrases(
    shards: DataFrame, frequent_blocks: DataFrame, buckets: Mapping[str, int]
) -> DataFrame:
    """Count each shard's (n+1)-grams whose n-word prefix and suffix are both frequent."""

    def extend_shard(shard_row: pa.Table, shard_blocks: pa.Table) -> pa.Table:
        if not len(shard_blocks):
            return _BLOCKS_SCHEMA.empty_table()
        shard = _Shard(shard_row, buckets)
        length = shard_blocks["length"][0].as_py()
        words = pc.list_flatten(pc.ascii_split_whitespace(shard_blocks["phrases"]))
        word_ids = pc.index_in(words, shard.vocabulary).to_numpy().reshape(-1, length)
        return shard.blocks(
            shard.index.extend_both(shard.index.find(word_ids)), length + 1
        )

    blocks_by_shard = frequent_blocks.select("shard", "length", "phrases").groupBy(
        "shard"
    )
    return (
        shards.groupBy("shard")
        .cogroup(blocks_by_shard)
        .applyInArrow(extend_shard, from_arrow_schema(_BLOCKS_SCHEMA))
    )


class _Shard:
    """The FM-index and vocabulary deserialized from one shard row."""

    def __init__(
        self, shard_row: pa.Table | pa.RecordBatch, buckets: Mapping[str, int]
    ):
        (row,) = shard_row.to_pylist()
        self.number, self.lang = row["shard"], row["lang"]
        self.buckets = buckets.get(self.lang, 1)
        self.vocabulary = pc.split_pattern(pa.array([row["vocabulary"]]), " ").flatten()
        self.index = FmIndex(
            *(
                np.frombuffer(row[direction], "<i4")
                for direction in ("forward", "backward")
            )
        )

    def blocks(self, phrases: Intervals, length: int) -> pa.Table:
        """Hash-partition the phrases and their counts into one row per bucket."""
        id_columns = self.index.spell(phrases, length)
        word_hashes = hash_strings(self.vocabulary)
        bucket_ids = hash_sequences(
            *(word_hashes[ids] for ids in id_columns)
        ) % np.uint64(self.buckets)
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(self.buckets)), kind="stable"
        )
        words = (self.vocabulary.take(ids[order]) for ids in id_columns)
        return _pack_blocks(
            {"lang": self.lang, "length": length, "shard": self.number},
            "bucket",
            bucket_ids[order].astype(np.int64),
            pc.binary_join_element_wise(*words, " "),
            phrases.size[order],
        )


def _filter_frequent_phrases(bucket: pa.Table, min_count: int) -> pa.Table:
    """Return a bucket's frequent phrases as one block per shard, plus a block of corpus totals."""
    phrase_lists = pc.split_pattern(bucket["phrases"].combine_chunks(), "\n")
    encoded = phrase_lists.flatten().dictionary_encode()
    phrase_ids = encoded.indices.to_numpy()
    counts = pc.list_flatten(bucket["counts"]).to_numpy()
    totals = np.zeros(len(encoded.dictionary), np.int64)
    np.add.at(totals, phrase_ids, counts)
    is_frequent = totals >= min_count
    entry_mask = is_frequent[phrase_ids]

    group_key = bucket.select(["lang", "length", "bucket"]).slice(0, 1).to_pylist()[0]
    shard_ids = bucket["shard"].to_numpy()[
        pc.list_parent_indices(phrase_lists).to_numpy()[entry_mask]
    ]
    shard_blocks = _pack_blocks(
        group_key,
        "shard",
        shard_ids,
        phrase_lists.flatten().filter(entry_mask),
        counts[entry_mask],
    )
    phrases = "\n".join(encoded.dictionary.filter(is_frequent).to_pylist())
    corpus_blocks = (
        [group_key | {"phrases": phrases, "counts": totals[is_frequent]}]
        if phrases
        else []
    )
    return pa.concat_tables(
        [shard_blocks, pa.Table.from_pylist(corpus_blocks, _BLOCKS_SCHEMA)]
    )


def _pack_blocks(
    shared_fields: Mapping,
    name: str,
    values: np.ndarray,
    phrases: pa.Array,
    counts: np.ndarray,
) -> pa.Table:
    """Pack phrases and counts into one block per run of equal ``values`` of the column ``name``."""
    run_starts = np.flatnonzero(mark_run_starts(values))
    offsets = pa.array(np.append(run_starts, len(values)), pa.int32())
    columns = {
        name: values[run_starts],
        "phrases": pc.binary_join(pa.ListArray.from_arrays(offsets, phrases), "\n"),
        "counts": pa.ListArray.from_arrays(offsets, pa.array(counts)),
    }
    constant_columns = {
        key: [value] * len(run_starts) for key, value in shared_fields.items()
    }
    return pa.table(constant_columns | columns, schema=_BLOCKS_SCHEMA)


def _explode_blocks(blocks: DataFrame) -> DataFrame:
    entries = arrays_zip(split("phrases", "\n"), "counts")
    return blocks.select("lang", "length", inline(entries).alias("phrase", "count"))
