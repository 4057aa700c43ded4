"""Tests for the FM-index and collocation mining against brute-force n-gram counts."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import make_documents_df, edge_case_rows
from tests.support import assert_matches_sql, assert_same_rows, rows_of, sorted_rows
from tickloom.llm import collocations, phrase_counts, queries
from tickloom.llm.collocations import best_collocations, mine_collocations
from tickloom.llm.fm_index import SEPARATOR_ID, FmIndex, transform
from tickloom.plain_sql import load_statement

RESULT_COLUMNS = ("lang", "phrase", "a", "score", "cut", "l", "r")


def reference_collocations(
    rows: list[tuple], max_length: int, min_count: int, subsumption_percent: int
) -> list[tuple]:
    ngram_counts, word_totals = Counter(), Counter()
    for _, text, *lang in rows:
        lang = "und" if lang in ([], [None]) else lang[0]
        for segment in re.split(
            "[.,;:!?\x0a-\x0d]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall("[^ \t]+", segment))
            word_totals[lang] += len(words)
            for size in range(1, max_length + 1):
                ngram_counts.update(
                    (lang, words[i : i + size]) for i in range(len(words) - size + 1)
                )
    candidates = {
        key: count
        for key, count in ngram_counts.items()
        if count >= min_count and len(key[1]) > 1
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), count in candidates.items()
        for end in range(len(words) + 1)
        for start in range(end == len(words), end)
        if 100 * count >= subsumption_percent * ngram_counts[lang, words[start:end]]
    }
    result = []
    for lang, words in candidates.keys() - subsumed:
        count = ngram_counts[lang, words]
        splits = (
            (k, ngram_counts[lang, words[:k]], ngram_counts[lang, words[k:]])
            for k in range(1, len(words))
        )
        min_score_split = min(
            (1000 * count * word_totals[lang] // (x * y), k, x, y) for k, x, y in splits
        )
        result.append((lang, " ".join(words), count, *min_score_split))
    return result


def make_multilingual_df(spark, rows):
    docs = make_documents_df(spark, rows)
    return docs.withColumn("lang", docs.source)


@pytest.mark.parametrize("longest", [2, 3, 4, 5, 6, 9])
@pytest.mark.parametrize("words", [1, 3, 40])
def test_fm_index_enumerates_and_finds_all_ngrams_in_both_directions(longest, words):
    ids = np.array(
        [SEPARATOR_ID, *random.Random(words).choices(range(words + 1), k=2_000)]
    )
    index = FmIndex(transform(ids, longest), transform(ids[::-1], longest))
    left = right = index.empty_phrase
    for length in range(1, longest + 1):
        ngrams = (tuple(ids[i : i + length]) for i in range(len(ids) - length + 1))
        expected = Counter(ngram for ngram in ngrams if SEPARATOR_ID not in ngram)
        left, right = index.extend_left(right), index.extend_right(left)
        for phrases in (left, right):
            decoded = np.column_stack(index.spell(phrases, length))
            assert sorted(zip(map(tuple, decoded), phrases.size)) == sorted(
                expected.items()
            )
            assert np.array_equal(index.find(decoded), phrases)


def test_extend_both_requires_matching_prefix_and_suffix():
    ids = np.array(
        [SEPARATOR_ID, 1, 2, 3, SEPARATOR_ID, 1, 2, 4, SEPARATOR_ID, 5, 2, 3, 1, 2, 3]
    )
    index = FmIndex(transform(ids, 3), transform(ids[::-1], 3))
    extended = index.extend_both(index.find(np.array([[1, 2], [2, 3]])))
    assert np.column_stack([*index.spell(extended, 3), extended.size]).tolist() == [
        [1, 2, 3, 2]
    ]


@pytest.mark.parametrize("longest, least, percent", [(5, 6, 100), (3, 40, 30)])
def test_sharded_mining_with_edge_cases_matches_reference(
    spark, monkeypatch, longest, least, percent
):
    monkeypatch.setattr(phrase_counts, "SHARD_BYTES", 5_000)
    monkeypatch.setattr(phrase_counts, "BUCKET_PLACES", 4_000)
    rng = random.Random(1)
    fragments = [
        "a",
        "a",
        "A",
        "b",
        "É",
        "é\xa0x",
        "New\tYork  City",
        "x,",
        "\r",
        "one of 1 2 3 4 5 6",
    ]
    rows = [
        (
            n,
            " ".join(rng.choices(fragments, k=60)),
            rng.choice(["en", "EN", "", "und", None]),
        )
        for n in range(300)
    ]
    rows += [(1, "la " * 500, "la"), (2, "...", "none"), *edge_case_rows()]
    actual_df = mine_collocations(
        make_multilingual_df(spark, rows), longest, least, percent
    )
    assert_same_rows(
        rows_of(actual_df.select(*RESULT_COLUMNS)),
        reference_collocations(rows, longest, least, percent),
    )


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    phrase_count = 10**15 + 1
    left_count = 3 * 10**15 + 3
    right_count = 7 * 10**15
    total_words = 21 * 10**15 - 1
    counts = {
        "phrase": ["x y", "x", "y"],
        "length": [2, 1, 1],
        "count": [phrase_count, left_count, right_count],
    }
    counts_df = spark.createDataFrame(
        pa.table(counts | {"lang": ["en"] * 3, "n": [total_words] * 3})
    )
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: counts_df)
    assert (
        mine_collocations(counts_df).first().score
        == 1000 * phrase_count * total_words // (left_count * right_count)
        == 999
    )


def test_ranking_breaks_ties_by_frequency_then_byte_order(spark):
    rows = [
        ("en", "𝒳 a", 5, 7),
        ("en", "Ａ a", 5, 7),
        ("en", "z z", 6, 7),
        ("en", "a a", 9, 6),
    ]
    scored_df = spark.createDataFrame([*rows, ("de", "a a", 1, 1)], RESULT_COLUMNS[:4])
    assert sorted_rows(
        best_collocations(scored_df, top=3).select("lang", "rank", "phrase")
    ) == [
        ("de", 1, "a a"),
        ("en", 1, "z z"),
        ("en", 2, "Ａ a"),
        ("en", 3, "𝒳 a"),
    ]


def test_standard_dataset_matches_reference_sql(spark, standard_dir):
    actual_df = queries.top_collocations(spark, standard_dir)
    assert_matches_sql(actual_df, load_statement("top_collocations"), standard_dir)


def test_empty_table(spark):
    assert (
        best_collocations(mine_collocations(make_documents_df(spark, []))).collect()
        == []
    )
