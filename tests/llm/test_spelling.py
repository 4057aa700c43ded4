"""Tests for spelling groups against an all-pairs comparison. The misspellings are synthetic."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.support import make_documents_df, edge_case_rows
from tests.support import assert_matches_sql, assert_same_rows, rows_of, sorted_rows
from tickloom.llm import edit_filters, queries, spelling
from tickloom.llm.spelling import (
    group_spellings,
    likely_edits,
    extract_word_occurrences,
)
from tickloom.plain_sql import load_statement


def is_one_edit_apart(word: str, other: str) -> bool:
    shorter, longer = sorted((word, other), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    mismatch_idx = next(
        (n for n, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return shorter[mismatch_idx:] == longer[mismatch_idx + 1 :]


def brute_force_corrections(counts: Counter) -> list[tuple]:
    vocab = {
        word: n for word, n in counts.items() if word and len(word) >= 5 and n >= 3
    }
    neighbours = {
        word: [other for other in vocab if is_one_edit_apart(word, other)]
        for word in vocab
    }
    best_candidates = {
        word: min(neighbours[word], key=lambda w: (-vocab[w], w))
        for word in vocab
        if neighbours[word]
    }
    corrections = {
        word: candidate
        for word, candidate in best_candidates.items()
        if vocab[candidate] >= 2 * vocab[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            vocab.get(corrections.get(word)),
        )
        for word, n in vocab.items()
    ]


def make_occurrences_df(spark, counts: Counter):
    words = pa.array(list(counts.elements()), pa.string())
    return spark.createDataFrame(
        pa.table(dict.fromkeys(("word", "n", "form", "edit"), words))
    )


@pytest.mark.parametrize("crowded", [False, True])
def test_dense_neighbourhoods_match_brute_force(spark, monkeypatch, crowded):
    if crowded:
        monkeypatch.setattr(edit_filters, "FALSE_POSITIVES", 3_000)
        monkeypatch.setattr(spelling, "BROADCAST_BYTES", 3 * edit_filters.BLOCK_BYTES)
    rng = random.Random(1)
    words = ("".join(rng.choices("aé𝒳", k=rng.randint(4, 7))) for _ in range(1_500))
    counts = Counter({word: rng.choice([2, 3, 3, 5, 6, 12, 24, 50]) for word in words})
    assert_same_rows(
        rows_of(group_spellings(make_occurrences_df(spark, counts))),
        brute_force_corrections(counts),
    )


def test_correction_chains_ties_and_very_long_words(spark):
    long_word = "ab" * 100_000
    counts = Counter({"c" * (5 + step): 3 * 2**step for step in range(8)})
    counts |= {
        "tiedx": 3,
        "tiedＡ": 6,
        "tied𝒳": 6,
        long_word: 6,
        long_word[1:]: 3,
        long_word[2:]: 3,
        None: 9,
    }
    actual = rows_of(group_spellings(make_occurrences_df(spark, counts)))
    assert_same_rows(actual, brute_force_corrections(counts))
    assert ("ccccc", "c" * 6, "c" * 12, 3, 1, 6) in actual
    assert ("tiedx", "tiedＡ", "tiedＡ", 3, 2, 6) in actual


def test_edit_filters_reject_most_out_of_vocabulary_edits(spark):
    rng = random.Random(2)
    words = {
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(4, 9)))
        for _ in range(30_000)
    }
    vocab_df = spark.createDataFrame(
        pa.table({"word": list(words), "n": [3] * len(words)})
    )
    edits = [edit for (edit,) in rows_of(likely_edits(vocab_df).select("edit"))]
    false_positives = sum(edit not in words for edit in edits)
    assert 0 < false_positives < 0.1 * len(words) < len(edits)


def test_word_extraction_and_grouping_edge_cases(spark):
    rows = [(1, "ÉCOLE×Naïve ĀB's"), *edge_case_rows()]
    expected = [
        (doc_id, word.encode().lower().decode())
        for doc_id, text in rows
        for word in re.findall("[A-Za-z\xc0-\xff]+", text or "")
    ]
    assert_same_rows(
        rows_of(extract_word_occurrences(make_documents_df(spark, rows))), expected
    )
    assert (
        sorted_rows(
            group_spellings(extract_word_occurrences(make_documents_df(spark, [])))
        )
        == []
    )
    with pytest.raises(ValueError):
        group_spellings(
            extract_word_occurrences(make_documents_df(spark, rows)), ratio=1
        )


def test_spelling_variants_match_reference_sql(spark, standard_dir):
    result_df = queries.spelling_variants(spark, standard_dir)
    assert_matches_sql(result_df, load_statement("spelling_variants"), standard_dir)
