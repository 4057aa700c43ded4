"""Tests for leak detection on synthetic benchmark items, checking each step against a reference."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import least, lit, size

from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    replace_random_words,
    edge_case_rows,
    generate_text,
    generate_words,
)
from tests.support import get_physical_plan, rows_of, sorted_rows
from tickloom.llm import decontamination
from tickloom.llm.decontamination import MatchConfig, find_leaks, build_leak_report
from tickloom.llm.tables import read

BENCHMARK_SCHEMA = "item_id long, text string, words string"


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(
        [(*row, "x") for row in rows], BENCHMARK_SCHEMA
    ).coalesce(1)


def normalize_text(text: str) -> str:
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def test_finds_exactly_the_injected_leaks_in_standard_dataset(spark, standard_dir):
    docs = read(spark, standard_dir, "documents")
    benchmark_df = read(spark, standard_dir, "benchmark")
    texts = [
        (doc_id, normalize_text(text))
        for doc_id, text in rows_of(docs.select("doc_id", "text"))
    ]
    passages = [
        (item_id, normalize_text(text)) for item_id, text in rows_of(benchmark_df)
    ]
    expected = [
        (doc_id, item_id)
        for doc_id, text in texts
        for item_id, passage in passages
        if passage in text
    ]
    leaks_df = find_leaks(docs, benchmark_df)
    assert expected and sorted_rows(leaks_df.select("doc_id", "item_id")) == sorted(
        expected
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(leaks_df)
    )


def test_leak_report_handles_edits_partial_matches_and_edge_cases(spark):
    short_item = generate_text(1, 5)
    long_item = generate_text(2, 300)
    template = generate_text(3, 40)
    item = generate_text(4, 60)
    items = [
        (1, short_item),
        (2, long_item),
        (4, item),
        (4, item),
        (5, item),
        (None, generate_text(5, 20)),
    ]
    items += [
        (6, None),
        (7, "one"),
        *((10 + n, f"{template} {generate_text(100 + n, 8)}") for n in range(20)),
    ]
    texts = {
        0: short_item,
        1: f"{generate_text(20, 40_000)} {replace_random_words(long_item, 1, 8)}",
        2: f"{generate_text(21)} {item.upper().replace(' ', ', ')} {generate_text(22)}",
        3: f"{generate_text(23)} {replace_random_words(item, 2, 2)} {generate_text(24)}",
        4: " ".join(item.split()[:52]),
        5: f"{generate_text(25)} {' '.join(item.split()[:30])} {generate_text(26)} {' '.join(item.split()[30:])}",
        6: f"{generate_text(27)} {template} {generate_text(28)}",
        7: f"{generate_text(5, 20)} {generate_text(29)}",
    }
    rows = [*texts.items(), (2, texts[2]), *edge_case_rows()]
    report_df = build_leak_report(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    assert report_df.count() == len(rows)
    leaks = {
        doc_id: (row.n_items, row.closest_item)
        for doc_id, row in collect_by_id(report_df).items()
        if row.contaminated
    }
    assert leaks.pop(903) == (1, 7)
    assert leaks == {
        0: (1, 1),
        1: (1, 2),
        2: (2, 4),
        3: (2, 4),
        4: (2, 4),
        7: (1, None),
    }


def test_detects_short_cjk_and_very_long_items(spark):
    # The Chinese item is a synthetic character sequence.
    cjk_item = "".join(map(chr, range(0x4E00, 0x4E28)))
    short_item = "Who wrote the Iliad"
    long_item = generate_text(9, 5_000)
    texts = [
        cjk_item,
        f"前言{cjk_item[:20]}，{cjk_item[20:]}后记",
        short_item,
        f"{generate_text(1)} {short_item}? {generate_text(2)}",
    ]
    texts += [
        "who wrote the Odyssey",
        cjk_item[:20],
        f"{generate_text(3)} {replace_random_words(long_item, 1, 100)} {short_item}",
    ]
    benchmark_df = make_benchmark_df(
        spark, [(1, cjk_item), (2, short_item), (3, long_item), (4, "?!")]
    )
    leaks_df = find_leaks(make_documents_df(spark, enumerate(texts)), benchmark_df)
    assert sorted_rows(leaks_df.select("doc_id", "item_id", "start")) == [
        (0, 1, 0),
        (1, 1, 2),
        (2, 2, 0),
        (3, 2, 120),
        (6, 2, 5_120),
        (6, 3, 120),
    ]


def test_recall_against_brute_force_weighted_similarity(spark):
    def get_shingles(words: list[str]) -> set[tuple]:
        return set(zip(*(words[n:] for n in range(5))))

    items = [
        generate_words(0, 6) + generate_words(1 + n, 14 + n % 40) for n in range(300)
    ]
    shingle_frequencies = Counter(
        shingle for item in items for shingle in get_shingles(item)
    )
    texts, expected = [], {}
    for n, item in enumerate(items):
        overlap = 4 + math.ceil(0.75 * (len(item) - 4))
        filler = generate_words(1_000 + n, 80)
        variants = [
            item[-overlap:] + filler,
            filler + item[-overlap:] + filler,
            filler + item[: overlap + 1],
        ]
        texts.append(text := variants[n % 3])
        weights = {
            shingle: math.ceil(1_024 / shingle_frequencies[shingle])
            for shingle in get_shingles(item)
        }
        windows = (get_shingles(text[i : i + len(item)]) for i in range(len(text)))
        max_weight = max(
            sum(weights.get(shingle, 0) for shingle in window) for window in windows
        )
        if max_weight >= 0.75 * sum(weights.values()):
            expected[n, n] = max_weight / sum(weights.values())

    docs = make_documents_df(spark, enumerate(map(" ".join, texts)))
    leaks_df = find_leaks(
        docs, make_benchmark_df(spark, enumerate(map(" ".join, items)))
    )
    actual = {(row.doc_id, row.item_id): row.similarity for row in leaks_df.collect()}
    assert all(
        0.75 <= similarity <= expected[pair] for pair, similarity in actual.items()
    )
    for variant in range(3):
        expected_pairs = [pair for pair in expected if pair[0] % 3 == variant]
        assert len(expected_pairs) > 80 and sum(
            pair in actual for pair in expected_pairs
        ) >= 0.95 * len(expected_pairs)


@pytest.mark.parametrize("lane_bits, start", [(16, 0), (16, 7), (32, 1)])
def test_simhash_matches_bitwise_majority(spark, lane_bits, start):
    rng = random.Random(1)
    hash_lists = [
        [rng.getrandbits(64) - 2**63 for _ in range(n)] for n in (8, 9, 50, 400)
    ]
    hash_lists += [[-1] * 400, [0] * 400]
    hashes_df = spark.createDataFrame(
        [(words,) for words in hash_lists], "words array<long>"
    ).coalesce(1)
    bit_counts_df = decontamination.with_bit_counts(hashes_df, lane_bits)
    end = least(lit(start + 300), size("words"))
    fingerprint = decontamination.simhash(lit(start), end, lane_bits)
    for words, actual in rows_of(bit_counts_df.select("words", fingerprint)):
        window = words[start:][:300]
        majority = (
            2 * sum(word >> bit & 1 for word in window) > len(window)
            for bit in range(64)
        )
        assert actual % 2**64 == sum(
            is_set << bit for bit, is_set in enumerate(majority)
        )


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(radius=7, blocks=4)])
def test_hamming_join_returns_each_pair_within_radius_once(spark, matching):
    rng = random.Random(2)
    targets = [rng.getrandbits(64) for _ in range(20)]
    probes = [
        t ^ sum(1 << b for b in rng.sample(range(64), n))
        for t in targets
        for n in range(20)
    ]

    def make_fingerprints_df(fingerprints, id_column):
        rows = [(n, value - 2**63) for n, value in enumerate(fingerprints)]
        df = spark.createDataFrame(
            rows, f"{id_column} long, fingerprint long"
        ).coalesce(1)
        return df.withColumn("length", lit(9))

    matches_df = decontamination.join_within_hamming_radius(
        make_fingerprints_df(probes, "probe"),
        make_fingerprints_df(targets, "item"),
        matching,
    )
    assert sorted_rows(matches_df.select("probe", "item")) == [
        (p, t)
        for p, probe in enumerate(probes)
        for t, target in enumerate(targets)
        if (probe ^ target).bit_count() <= matching.radius
    ]


def test_empty_tables(spark):
    assert (
        build_leak_report(
            make_documents_df(spark, []),
            make_benchmark_df(spark, [(1, generate_text(1))]),
        ).collect()
        == []
    )
    report_df = build_leak_report(
        make_documents_df(spark, [(1, generate_text(1))]), make_benchmark_df(spark, [])
    )
    assert rows_of(report_df) == [(1, False, 0, None, None)]
