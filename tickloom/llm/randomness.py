"""Statistical tests of whether a token could be a random string over its encoding's alphabet."""

import math
import re
import string
from collections.abc import Mapping

import numpy as np

_BASE62 = string.ascii_lowercase + string.digits + string.ascii_uppercase
# The alphabet of each encoding, smallest first. Digits sit between lowercase and uppercase so that
# the letters of an ordinary word fall in one half of the alphabet.
ALPHABETS = {
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "lower_base36": string.ascii_lowercase + string.digits,
    "upper_base36": string.ascii_uppercase + string.digits,
    "base62": _BASE62,
    "base64": _BASE62 + "+/",
    "base64url": _BASE62 + "-_",
}
# Matches a separator-delimited identifier part: camel-case words, a number or a term like "x86".
IDENTIFIER_PART_PATTERN = re.compile(
    r"(?<![^\W_])(?:[A-Z]?[a-z]+(?:[A-Z][a-z]{2,})*\d*|[A-Z]+\d*|[a-z]?\d+[a-z]?)(?![^\W_])"
)
# Adjacent alphabet symbols are pooled into chi-squared bins with about this expected count.
EXPECTED_PER_BIN = 4
# p-values are quantized on a log scale, with this many levels per power of ten.
LEVELS_PER_DECADE = 8
MAX_LEVEL = 20 * LEVELS_PER_DECADE


def infer_encoding(token: str) -> str | None:
    """Return the narrowest matching encoding, or None for a number or a multi-part identifier.

    Single-case letters do not imply a single-case encoding, since ordinary words look the same.
    Such an encoding is inferred only if digits make up at least 10% of the token.
    """
    symbols = set(token)
    if symbols.isdisjoint(string.ascii_letters):
        return None
    parts = IDENTIFIER_PART_PATTERN.findall(token)
    if len(parts) > 2 and 4 * sum(map(len, parts)) >= 3 * sum(map(str.isalnum, token)):
        return None
    has_enough_digits = 10 * sum(map(str.isdigit, token)) >= len(token)
    for name, alphabet in ALPHABETS.items():
        if symbols.issubset(alphabet) and (
            has_enough_digits or len(alphabet) >= len(_BASE62)
        ):
            return name
    return None


def randomness_p_value(token: str, encoding: str) -> float:
    """Combine the randomness tests with Simes' method. A small p-value suggests a non-random token.

    Uniformity is tested twice: over bins of adjacent alphabet symbols, and over character classes
    (lowercase, digit, other). The latter is what detects short identifiers.
    """
    alphabet = ALPHABETS[encoding]
    symbol_ids = np.fromiter(map(alphabet.index, token), np.int64, len(token))
    alphabet_size = len(alphabet)
    num_bins = min(alphabet_size, max(2, len(token) // EXPECTED_PER_BIN))
    _, char_classes = np.unique(
        [2 * s.isdigit() + s.islower() for s in alphabet], return_inverse=True
    )
    p_values = sorted(
        [
            uniformity_p_value(
                symbol_ids, np.arange(alphabet_size) * num_bins // alphabet_size
            ),
            uniformity_p_value(symbol_ids, char_classes),
            runs(symbol_ids, alphabet_size),
            serial_correlation_p_value(symbol_ids, alphabet_size),
        ]
    )
    return min(len(p_values) * p / rank for rank, p in enumerate(p_values, 1))


def uniformity_p_value(symbol_ids: np.ndarray, symbol_bins: np.ndarray) -> float:
    """Return the p-value of a binned chi-squared test that all symbols are equally likely."""
    expected = np.bincount(symbol_bins) * len(symbol_ids) / len(symbol_bins)
    observed = np.bincount(symbol_bins[symbol_ids], minlength=len(expected))
    return chi_squared_tail(
        float(((observed - expected) ** 2 / expected).sum()), len(expected) - 1
    )


def runs(symbol_ids: np.ndarray, alphabet_size: int) -> float:
    """Return the p-value of a runs test over the lower and upper halves of the alphabet."""
    transitions = np.count_nonzero(np.diff(2 * symbol_ids >= alphabet_size))
    num_pairs = len(symbol_ids) - 1
    return _two_sided_normal_p_value(
        max(0, abs(2 * transitions - num_pairs) - 1) / math.sqrt(num_pairs)
    )


def serial_correlation_p_value(symbol_ids: np.ndarray, alphabet_size: int) -> float:
    """Return the p-value of a lag-1 serial correlation test."""
    z_scores = (symbol_ids - (alphabet_size - 1) / 2) / math.sqrt(
        (alphabet_size**2 - 1) / 12
    )
    return _two_sided_normal_p_value(
        float(z_scores[:-1] @ z_scores[1:]) / math.sqrt(len(symbol_ids) - 1)
    )


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Return the probability that a chi-squared variable exceeds ``statistic``."""
    if statistic <= 0:
        return 1.0
    half_stat = statistic / 2
    exponents = np.arange(dof % 2 / 2, dof / 2)
    series_sum = sum(
        math.exp(k * math.log(half_stat) - half_stat - math.lgamma(k + 1))
        for k in exponents
    )
    return min(1.0, series_sum + (math.erfc(math.sqrt(half_stat)) if dof % 2 else 0))


def p_value_to_level(p: float) -> int:
    """Return the highest level for which ``10 ** (-level / LEVELS_PER_DECADE) >= p``."""
    return min(MAX_LEVEL, int(-LEVELS_PER_DECADE * math.log10(max(p, 1e-300))))


def find_rejection_level(
    counts_by_level: Mapping[int, int], false_discovery_rate: float
) -> int:
    """Return the lowest level that the Benjamini-Hochberg procedure rejects at the given rate."""
    total = remaining = sum(counts_by_level.values())
    for level in range(MAX_LEVEL):
        if 10 ** (-level / LEVELS_PER_DECADE) * max(
            total, 1
        ) <= false_discovery_rate * max(remaining, 1):
            return level
        remaining -= counts_by_level.get(level, 0)
    return MAX_LEVEL


def _two_sided_normal_p_value(z_score: float) -> float:
    return math.erfc(abs(z_score) / math.sqrt(2))
