"""Deterministic random sampling.

Spark's ``rand(seed)`` depends on the partitioning. These functions hash a row key with a salt
instead, so a row gets the same values across clusters, batches and retries.
"""

import itertools
import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    floor,
    least,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tickloom.functions.times import NS_PER_DAY, midnight_ns

_MANTISSA_BITS = 53


class Band(NamedTuple):
    """A half-open range ``[low, high)`` with a relative sampling ``weight``."""

    low: float
    high: float
    weight: float = 1.0


def uniform(row_key: Column, salt: str) -> Column:
    """Sample uniformly from [0, 1). Different salts give independent samples."""
    bits = shiftrightunsigned(xxhash64(row_key, lit(salt)), 64 - _MANTISSA_BITS)
    return bits * 2.0**-_MANTISSA_BITS


def weighted_category(
    row_key: Column, salt: str, weights: Mapping[str, float]
) -> Column:
    """Sample a key from ``weights`` with probability proportional to its weight."""
    choices = [lit(category) for category in weights]
    return _weighted_choice(uniform(row_key, salt), choices, list(weights.values()))


def banded_uniform(row_key: Column, salt: str, bands: Sequence[Band]) -> Column:
    """Choose a band by weight, then sample uniformly within it."""
    position = uniform(row_key, f"{salt} position")
    choices = [
        least(low + position * (high - low), lit(math.nextafter(high, low)))
        for low, high, _ in bands
    ]
    return _weighted_choice(
        uniform(row_key, f"{salt} band"), choices, [band.weight for band in bands]
    )


def uniform_day_timestamps(row_key: Column, salt: str, date: Column | str) -> Column:
    """Sample an epoch-nanosecond timestamp uniformly from the UTC day ``date``."""
    return midnight_ns(date) + floor(uniform(row_key, salt) * NS_PER_DAY) % NS_PER_DAY


def _weighted_choice(
    sample: Column, choices: Sequence[Column], weights: Sequence[float]
) -> Column:
    total_weight = math.fsum(weights)
    if total_weight <= 0 or min(weights) < 0:
        raise ValueError(
            "Weights must not be negative, and at least one must be above 0"
        )
    branches = [
        when(sample < cumulative_weight / total_weight, choice)
        for choice, cumulative_weight in zip(
            choices[:-1], itertools.accumulate(weights)
        )
    ]
    return coalesce(*branches, choices[-1])
