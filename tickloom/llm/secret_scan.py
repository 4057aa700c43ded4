"""Detect and mask secrets using regex patterns and statistical randomness tests.

Every long token is tested for randomness in its inferred encoding. Tokens for which randomness is
rejected, such as words and paths, are ignored, and the rest are reported. The rejection threshold
is calibrated per token-length band on all distinct tokens in the corpus, so that the expected
fraction of truly random tokens among those ignored stays below a chosen false discovery rate.
"""

import itertools
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, inline

from tickloom.llm import randomness
from tickloom.llm.text import map_texts

# Maps each kind to (regex, minimum secret length). The last capture group is the secret.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]{12,})", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
TOKEN_PATTERN = r"[A-Za-z0-9+/_-]{20,}"
# A key may be a substring of a token, following a path, a prefix or both.
TOKEN_PART_PATTERNS = (
    r"[A-Za-z0-9+/]{20,}",
    r"[A-Za-z0-9_-]{20,}",
    r"[A-Za-z0-9]{20,}",
)
RANDOM_KIND = "random"
KINDS = (*SECRET_PATTERNS, RANDOM_KIND)
MASK = "[SECRET]"

Span = tuple[str, int, int]


@dataclass(frozen=True)
class SecretScanner:
    """A secret scanner with a randomness rejection threshold for each token-length band."""

    clearing_levels: dict[int, int]
    rate: float

    def spans(self, text: Column | str, whole_matches: bool = False) -> Column:
        """Return secret spans as ``kind``, ``start`` and ``end``, sorted by start and then kind.

        Offsets are zero-based code points, with an exclusive end. Spans from different patterns may
        overlap; a random token is added unless other spans cover it. Null and empty texts have no
        spans, and long texts are never truncated. An assignment's span covers its value; with
        ``whole_matches`` it starts at the keyword.
        """
        span_type = pa.struct(
            [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
        )
        return map_texts(
            lambda texts: pa.array(
                self._scan(texts, whole_matches), pa.list_(span_type)
            ),
            "array<struct<kind: string, start: long, end: long>>",
            text,
        )

    def masked(self, text: Column | str) -> Column:
        """Replace secrets with ``MASK``, merging overlaps. Nulls and other text are unchanged."""

        def mask_batch(texts: pa.Array) -> pa.Array:
            masked_texts = (
                _mask_spans(text.as_py(), spans) if spans else None
                for text, spans in zip(texts, self._scan(texts))
            )
            return pa.array(masked_texts, pa.string(), size=len(texts))

        return coalesce(map_texts(mask_batch, "string", text), text)

    def _scan(self, texts: pa.Array, whole_matches: bool = False) -> list[list[Span]]:
        patterns = [pattern for pattern, _ in SECRET_PATTERNS.values()]
        return _find_with_prefilter(
            texts,
            [*patterns, TOKEN_PATTERN],
            lambda text: self._spans_of(text, whole_matches),
        )

    def _spans_of(self, text: str, whole_matches: bool) -> list[Span]:
        spans, covered = [], bytearray(len(text))
        for kind, (pattern, min_length) in SECRET_PATTERNS.items():
            for match in re.finditer(pattern, text, re.ASCII):
                start, end = match.span(match.lastindex)
                if end - start >= min_length:
                    spans.append((kind, match.start() if whole_matches else start, end))
                    covered[start:end] = b"\1" * (end - start)
        default_level = randomness.find_rejection_level({}, self.rate)
        for match, band, level in _score_tokens(text):
            if level < self.clearing_levels.get(band, default_level):
                start, end = match.span()
                if covered.find(0, start, end) >= 0:
                    spans.append((RANDOM_KIND, start, end))
                    covered[start:end] = b"\1" * (end - start)
        return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def calibrate_scanner(
    docs: DataFrame, false_discovery_rate: float = 0.01
) -> SecretScanner:
    """Return a scanner with thresholds calibrated on all tokens in the ``text`` column of ``docs``.

    Tokens are deduplicated within and across rows. Null texts are treated as empty and other
    columns are ignored. Bands without tokens, as in an empty table, get no multiple-testing
    correction. Only counts by band and level are collected: a few thousand rows at most.
    """
    score_type = pa.struct(
        [("token", pa.int64()), ("band", pa.int32()), ("level", pa.int32())]
    )

    def hash_and_score_tokens(text: str) -> list[tuple[int, int, int]]:
        return [
            (xxhash.xxh3_64_intdigest(match[0].encode()) >> 1, band, level)
            for match, band, level in _score_tokens(text)
        ]

    token_scores = map_texts(
        lambda texts: pa.array(
            _find_with_prefilter(texts, [TOKEN_PATTERN], hash_and_score_tokens),
            pa.list_(score_type),
        ),
        "array<struct<token: long, band: int, level: int>>",
        "text",
    )
    counts = (
        docs.select(inline(token_scores)).distinct().groupBy("band", "level").count()
    )
    counts_by_band = defaultdict(dict)
    for band, level, count in counts.collect():
        counts_by_band[band][level] = count
    rejection_levels = {
        band: randomness.find_rejection_level(counts_by_level, false_discovery_rate)
        for band, counts_by_level in counts_by_band.items()
    }
    return SecretScanner(rejection_levels, false_discovery_rate)


def _score_tokens(text: str) -> Iterator[tuple[re.Match, int, int]]:
    """Yield (match, power-of-two length band, p-value level) for each token, then for its parts."""
    for token_match in re.finditer(TOKEN_PATTERN, text):
        part_matches = (
            re.compile(pattern).finditer(text, *token_match.span())
            for pattern in TOKEN_PART_PATTERNS
        )
        for match in {
            match.span(): match
            for match in itertools.chain([token_match], *part_matches)
        }.values():
            token = match[0]
            if encoding := randomness.infer_encoding(token):
                level = randomness.p_value_to_level(
                    randomness.randomness_p_value(token, encoding)
                )
                yield match, len(token).bit_length(), level


def _find_with_prefilter(
    texts: pa.Array, patterns: list[str], find_fn: Callable[[str], list]
) -> list[list]:
    """Apply ``find_fn`` to texts that pass a fast regex prefilter; others get an empty list."""
    has_match = pc.match_substring_regex(
        texts, "|".join(f"(?:{pattern})" for pattern in patterns)
    )
    return [
        find_fn(text.as_py()) if hit else []
        for text, hit in zip(texts, has_match.to_pylist())
    ]


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], MASK]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
