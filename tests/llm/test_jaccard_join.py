"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import itertools
import random
import string
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.support import (
    make_documents_df,
    replace_random_words,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import rows_of, sorted_rows
from tickloom.llm import jaccard_join, region_join, shingles
from tickloom.llm.components import connected_components
from tickloom.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups
from tickloom.llm.tables import read
from tickloom.operators import joins

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingle_set(text: str | None) -> set:
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    return (
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def brute_force_components(
    sets: list[set], threshold_percent: int = 75
) -> tuple[list[set], list[int]]:
    """Return each set's connected component (as indices) and its degree in the similarity graph."""
    components = [{n} for n in range(len(sets))]
    degrees = [0] * len(sets)
    for a, b in itertools.combinations(range(len(sets)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            if components[a] is not components[b]:
                components[a] |= components[b]
                for member in list(components[b]):
                    components[member] = components[a]
    return components, degrees


def expected_group_rows(rows: list[tuple]) -> Counter:
    sets = [shingle_set(text) for _, text in rows]
    components, degrees = brute_force_components(sets)
    ids = [doc_id for doc_id, _ in rows]
    min_ids = [
        min((ids[n] for n in component if ids[n] is not None), default=None)
        for component in components
    ]
    return Counter(zip(ids, map(len, sets), min_ids, degrees))


def near_duplicate_rows() -> list[tuple]:
    """Return clustered and chained near duplicates, exact duplicates, shared text and edge cases."""
    base_text = generate_text(1)
    chain_words = generate_text(2, 900).split()
    shared_passage = generate_text(3, 40)
    texts = [replace_random_words(base_text, n, n % 7) for n in range(90)]
    texts += [" ".join(chain_words[n : n + 100]) for n in range(0, 800, 5)]
    texts += [
        generate_text(4).upper(),
        generate_text(4),
        generate_text(4).replace(" ", "\n"),
    ] * 5
    texts += [f"{shared_passage} {generate_text(100 + n, n)}" for n in range(40)]
    texts += [
        "a b c d e f g h",
        "a b c d e f g",
        "a b c d e f",
        "A b",
        "a\tB",
        "É x",
        "é x",
    ]
    random.Random(0).shuffle(texts)
    return [
        *enumerate(texts),
        *edge_case_rows(),
        (None, base_text),
        (0, generate_text(5)),
    ]


def test_standard_dataset_matches_brute_force(spark, standard_dir):
    docs = read(spark, standard_dir, "documents")
    rows = rows_of(docs.select("doc_id", "text"))
    assert Counter(rows_of(near_duplicate_groups(docs))) == expected_group_rows(rows)


@pytest.mark.parametrize("task_sets", [4_096, 30])
def test_groups_match_brute_force_in_single_or_multiple_tasks(
    spark, monkeypatch, task_sets
):
    monkeypatch.setattr(jaccard_join, "TASK_SETS", task_sets)
    monkeypatch.setattr(shingles, "SHINGLES_PER_BUCKET", 10_000)
    monkeypatch.setattr(shingles.Aliases, "bits_for", int.bit_length)
    monkeypatch.setattr(shingles, "COMMON_SHINGLES", 50)
    rows = near_duplicate_rows()
    assert Counter(
        rows_of(near_duplicate_groups(make_documents_df(spark, rows)))
    ) == expected_group_rows(rows)


def templated_rows() -> list[tuple]:
    """Return template variants that match each other, only their base template, or nothing."""
    suffix_lengths = {1: 3, 2: 25, 3: 60}
    texts = [generate_text(seed) for seed in suffix_lengths]
    for seed, length in suffix_lengths.items():
        suffixes = (
            " ".join(f"x{seed}y{n}z{i}" for i in range(length)) for n in range(12)
        )
        texts += [f"{generate_text(seed)} {suffix}" for suffix in suffixes]
    texts += texts[3::4] + [
        replace_random_words(generate_text(1), 0, 1),
        f"{generate_text(1)} longer by four words",
    ]
    return [*enumerate(texts)]


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_collapses_template_variants_before_join_and_preserves_link_counts(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    original_join_regions = jaccard_join.join_regions
    key_counts = []

    def join_regions_spy(members, percent):
        key_counts.append(members.select("key").distinct().count())
        return original_join_regions(members, percent)

    monkeypatch.setattr(jaccard_join, "join_regions", join_regions_spy)
    rows = templated_rows()
    assert Counter(
        rows_of(near_duplicate_groups(make_documents_df(spark, rows)))
    ) == expected_group_rows(rows)
    assert key_counts[0] < 10


def test_voronoi_partitioning_of_clustered_region_preserves_link_counts(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "TASK_SETS", 40)
    sets = generate_clustered_sets(seed=1, count=4)
    schema = "region long, side int, key long, size long, copies long"
    schema += ", shingles array<long>, earlier array<long>"
    members = [
        (0, 0, key, len(shingle_ids), 1, list(shingle_ids), [])
        for key, shingle_ids in enumerate(sets)
    ]
    links_df = jaccard_join.join_regions(
        spark.createDataFrame(members, schema).coalesce(2), 90
    )
    degrees = dict(rows_of(links_df.groupBy("key").sum("links")))
    assert [degrees.get(key, 0) for key in range(len(sets))] == brute_force_components(
        sets, 90
    )[1]


def generate_clustered_sets(seed: int, count: int) -> list[set]:
    rng = random.Random(seed)
    starts = [200 * rng.randrange(count) + rng.randrange(40) for _ in range(120)]
    return [set(range(start, start + rng.randint(50, 60))) for start in starts]


@pytest.mark.parametrize("percent", [50, 75, 90, 100])
@pytest.mark.parametrize("seed", range(5))
def test_recursive_join_within_task_matches_brute_force(seed, percent):
    sets = generate_clustered_sets(seed, count=1 + seed)
    members = pa.table(
        {
            "key": range(len(sets)),
            "side": [region_join.BOTH_SIDES] * len(sets),
            "size": list(map(len, sets)),
            "copies": [1] * len(sets),
            "shingles": list(map(list, sets)),
            "earlier": pa.array([[]] * len(sets), pa.list_(pa.int64())),
        }
    )
    components, degrees = brute_force_components(sets, percent)
    assert region_join.join_region(members, percent).to_pylist() == [
        {"key": key, "root": min(components[key]), "links": degrees[key]}
        for key in range(len(sets))
        if degrees[key]
    ]


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(100), 100)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])]
    edges += [(300, n) for n in range(200, 250)]
    components_df = connected_components(
        spark.createDataFrame(edges, "node long, parent long").coalesce(2)
    )
    assert sorted_rows(components_df) == [
        *((n, 0) for n in range(1, 100)),
        *((n, 200) for n in [*range(201, 250), 300]),
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (5, generate_text(1)),
        (3, replace_random_words(generate_text(1), 1, 1)),
        (None, generate_text(1)),
        *edge_case_rows(),
    ]
    docs = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(rows_of(deduplicated_df.select("doc_id", "text"))) == Counter(
        {rows[1], *edge_case_rows()}
    )


def test_empty_table(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []
