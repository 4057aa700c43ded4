"""Tests for sequence packing: best-fit bin packing within a shard, and token round trips."""

import json
import random
from collections import Counter

import pytest
import tiktoken

from tests.llm.support import make_documents_df, edge_case_rows, generate_text
from tickloom.llm import packing
from tickloom.llm.packing import best_fit, pack_documents, training_costs
from tickloom.llm.tokenizer import SPLIT_PATTERN, Tokenizer


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer(spark)


def test_token_ids_match_tiktoken(tokenizer):
    reference = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )
    minified = json.dumps(
        {f"member{n}": [n, "value"] for n in range(900)}, separators=",:"
    )
    whitespace = "\n\n \xa0" * 30_000
    encode = tokenizer.encoder()
    edge_case_fragments = [
        *" \t\n\r\x1c\x85\xa0\u180e\u2028\u3000a1.'",
        "s",
        "𝒳",
        "<|endoftext|>",
    ]
    texts = [
        "".join(random.Random(n).choices(edge_case_fragments, k=n % 30))
        for n in range(3_000)
    ]
    for text in [*texts, minified, "x" * 300_000, f"a.{whitespace} b{whitespace}"]:
        assert encode(text).tolist() == [
            *reference.encode_ordinary(text),
            tokenizer.end_of_text,
        ]
    assert (
        reference.decode(encode(f"a{whitespace * 10}b")[:-1].tolist())
        == f"a{whitespace * 10}b"
    )


def test_best_fit_selects_tightest_bin():
    assert best_fit([7, 5, 4, 3, 1], {10: 1.0}) == (
        [0, 1, 1, 0, 1],
        [0, 0, 5, 7, 9],
        [10, 10],
    )


def test_best_fit_selects_cheapest_capacity_and_shrinks_last_bin():
    sizes = [4] * 5
    assert best_fit(sizes, {4: 5.0, 8: 8.0, 16: 20.0})[2] == [8, 8, 4]
    assert best_fit(sizes, {4: 5.0, 8: 8.0, 16: 12.0})[2] == [16, 4]
    assert best_fit([9, 8], {10: 9.0, 16: 10.0})[2] == [10, 10]


def reference_best_fit(
    sizes: list[int], costs: dict[int, float]
) -> tuple[list, list, list]:
    """Compute the same packing as ``best_fit`` by scanning every open bin for each item."""
    bin_ids = []
    offsets = []
    capacities = []
    used = []
    for i, size in enumerate(sizes):
        free_space = [capacity - filled for capacity, filled in zip(capacities, used)]
        if max(free_space, default=0) < size:
            expected_fill = max(size, sum(sizes[i:]) - sum(free_space))
            capacities.append(
                min((costs[n] / min(n, expected_fill), n) for n in costs if n >= size)[
                    1
                ]
            )
            used.append(0)
            free_space.append(capacities[-1])
        bin_ids.append(
            free_space.index(min(space for space in free_space if space >= size))
        )
        offsets.append(used[bin_ids[-1]])
        used[bin_ids[-1]] += size
    return bin_ids, offsets, [min(n for n in costs if n >= filled) for filled in used]


@pytest.mark.parametrize("seed", range(10))
def test_best_fit_matches_reference(seed):
    sizes = sorted(
        random.Random(seed).choices(range(1, 30 + 25 * seed), k=200), reverse=True
    )
    costs = training_costs((32, 64, 128, 256), 4 * seed, 512)
    assert best_fit(sizes, costs) == reference_best_fit(sizes, costs)


def test_packed_sequences_preserve_all_tokens(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_SHARD", 300)
    rows = (
        [(n, generate_text(n, 5 + n % 90)) for n in range(500)]
        + edge_case_rows()
        + [(950, "x" * 30_000)]
    )
    docs_df = make_documents_df(spark, rows)
    costs = training_costs((64, 256, 512), 32, 4_096)
    packed = pack_documents(docs_df, tokenizer, costs).collect()
    sequences = {row.sequence_id: row for row in packed}

    assert len(sequences) == len(packed)
    assert all(len(s.input_ids) == s.capacity for s in sequences.values())
    assert all(
        s.capacity == min(n for n in costs if n >= s.n_tokens)
        for s in sequences.values()
    )
    assert sum(s.n_tokens for s in sequences.values()) > 0.98 * sum(
        s.capacity for s in sequences.values()
    )
    actual = Counter(
        (doc_id, start, *s.input_ids[offset:end])
        for s in packed
        for doc_id, start, offset, end in zip(
            s.doc_ids, s.token_starts, s.offsets, [*s.offsets[1:], s.n_tokens]
        )
    )
    encoding = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={"<end>": tokenizer.end_of_text},
    )
    tokenized_docs = [
        (n, encoding.encode(f"{text or ''}<end>", allowed_special="all"))
        for n, text in rows
    ]
    assert actual == Counter(
        (doc_id, start, *ids[start : start + 512])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 512)
    )


def test_empty_table(spark, tokenizer):
    docs_df = make_documents_df(spark, [])
    assert pack_documents(docs_df, tokenizer).collect() == []
