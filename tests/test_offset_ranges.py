"""Tests comparing offset range operations with Python set operations."""

import itertools
import random

import pytest

from tests.support import make_df, sorted_rows
from tickloom.operators import offset_ranges
from tickloom.operators.offset_ranges import (
    RANGE_SCHEMA,
    gaps,
    merge_ranges,
    with_singleton_ranges,
    unseen,
)
from tickloom.schemas import MESSAGE_KEY, MESSAGES_SCHEMA

LEAST, GREATEST = -(2**63), 2**63 - 1


def runs(keys: set[tuple]) -> list[tuple]:
    indexed_keys = enumerate(sorted(keys))
    groups = itertools.groupby(
        indexed_keys, lambda item: (*item[1][:2], item[1][2] - item[0])
    )
    contiguous_runs = ([key for _, key in group] for _, group in groups)
    return [(*run[0], run[-1][2]) for run in contiguous_runs]


def messages(spark, keys):
    return make_df(
        spark, MESSAGES_SCHEMA, *(dict(zip(MESSAGE_KEY, key)) for key in keys)
    )


def make_ranges_df(spark, rows):
    return make_df(
        spark, RANGE_SCHEMA, *(dict(zip(RANGE_SCHEMA.names, row)) for row in rows)
    )


def drawn(seed: int) -> set[tuple]:
    rng = random.Random(seed)
    offsets = [*range(-40, 40), LEAST, LEAST + 1, GREATEST - 1, GREATEST]
    keys = itertools.product(["t", "T"], [0, 1], offsets)
    return {key for key in keys if rng.random() < 0.6}


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(offset_ranges, "_BLOCK_BITS", 2)


def test_merge_returns_union_of_overlapping_ranges_and_duplicate_messages(spark):
    keys_a, keys_b, keys_c = map(drawn, range(3))
    duplicates_df = with_singleton_ranges(messages(spark, [*keys_c, *keys_c]))
    merged_df = merge_ranges(
        make_ranges_df(spark, runs(keys_a)),
        duplicates_df,
        make_ranges_df(spark, runs(keys_b)),
    )
    assert sorted_rows(merged_df) == runs(keys_a | keys_b | keys_c)


def test_unseen_returns_set_difference_and_merges_to_union(spark):
    seen_keys, incoming_keys = drawn(3), drawn(4)
    seen_df = make_ranges_df(spark, runs(seen_keys))
    new_df = unseen(messages(spark, incoming_keys), seen_df)
    assert sorted_rows(new_df.select(*MESSAGE_KEY)) == sorted(incoming_keys - seen_keys)
    assert sorted_rows(
        merge_ranges(seen_df, with_singleton_ranges(new_df), disjoint=True)
    ) == runs(seen_keys | incoming_keys)


def test_range_is_stored_as_one_row_regardless_of_length(spark):
    seen_df = merge_ranges(
        make_ranges_df(spark, [("t", 0, 0, 10**15), ("t", 0, 5, 6), ("t", 0, -9, -3)])
    )
    assert sorted_rows(seen_df) == [("t", 0, -9, -3), ("t", 0, 0, 10**15)]
    assert sorted_rows(gaps(seen_df)) == [("t", 0, -2, -1, 2)]
    incoming_df = messages(spark, [("t", 0, 10**14), ("t", 0, 10**15 + 1), ("t", 1, 7)])
    assert sorted_rows(unseen(incoming_df, seen_df).select("msg_offset")) == [
        (7,),
        (10**15 + 1,),
    ]
    assert merge_ranges(make_ranges_df(spark, [])).isEmpty()
