"""Texts and their words: as columns, and as arrays inside a task."""

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    translate,
    when,
)

# A task works on this many bytes of text at a time, or on one text if that is longer.
SLICE_BYTES = 2**22
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»“”„‘’…"

# The commonest function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he i in is it not of on or she that the
    they this to was we were which will with you
    au avec ce dans de des du elle en est et il la le les ne nous par pas pour que qui sur un une
    als auch auf das dem den der die ein eine es für im ist mit nicht sich sie und von zu
    al como con del el las lo los no para por se su una y
    """.split())

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sanitize_text(column: Column | str) -> Column:
    """The text to work on: empty for null, and with U+FFFD for bytes that are not UTF-8."""
    return make_valid_utf8(coalesce(column, lit("")))


def ascii_lower(text: Column) -> Column:
    """The text with A to Z in lower case, and every other character as it is."""
    is_ascii = octet_length(text) == length(text)
    by_table = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(by_table)


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive runs of whole texts, each of about ``SLICE_BYTES``."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64) + 1)
    start = 0
    while start < len(texts):
        limit = SLICE_BYTES + (ends[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(ends, limit, side="right")))
        yield texts[start:stop]
        start = stop


def map_texts(
    function: Callable[[pa.Array], pa.Array], returns: str, text: Column | str
) -> Column:
    """A column with one value for each whole text, which ``function`` computes slice by slice."""

    @arrow_udf(returns)
    def evaluate(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([function(part) for part in slices(texts)])

    return evaluate(sanitize_text(text))


def to_struct_array(**fields) -> pa.StructArray:
    """Equally long arrays as the fields of one array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every process."""
    items = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, items), np.uint64, len(items))


def hash_sequences(*columns: np.ndarray) -> np.ndarray:
    """A hash of each row of equally long columns of hashes, which depends on their order."""
    combined = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        combined = (combined + column) * _ODD_MULTIPLIER
    return mix64(combined)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each row of the columns differs from the row before it."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


class TokenizedTexts:
    """The words of some texts, in order. A word is a run without ASCII white space.

    Word ``i`` is ``vocabulary[ids[i]]`` and stands in text ``owner[i]``. Whatever depends on the
    word alone is worked out once for each entry of the vocabulary.
    """

    def __init__(self, texts: pa.Array):
        pieces = pc.ascii_split_whitespace(texts)
        filled = pc.greater(pc.binary_length(pieces.flatten()), 0)
        encoded = pieces.flatten().filter(filled).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.ids = encoded.indices.to_numpy()
        self.owner = pc.list_parent_indices(pieces).filter(filled).to_numpy()
        self.counts = np.bincount(self.owner, minlength=len(texts))

    def bare(self) -> pa.Array:
        """The vocabulary in lower case and without punctuation around the words."""
        return pc.utf8_trim(pc.utf8_lower(self.vocabulary), PUNCTUATION)

    def total(self, per_entry: pa.Array) -> np.ndarray:
        """Each text's sum over its words of a figure that is given for the vocabulary."""
        weights = per_entry.to_numpy(zero_copy_only=False)[self.ids]
        return np.bincount(self.owner, weights, len(self.counts)).astype(np.int64)

    def in_repeated_windows(self, width: int) -> np.ndarray:
        """How many words of each text lie in a window of ``width`` words that it holds twice."""
        last = self.owner[width - 1 :]
        starts = np.flatnonzero(self.owner[: len(last)] == last)
        hashes = mix64(self.ids.astype(np.uint64))
        keys = hash_sequences(
            self.owner[starts].astype(np.uint64),
            *(hashes[starts + step] for step in range(width))
        )
        order = np.argsort(keys)
        first = mark_run_starts(keys[order])
        repeated = starts[order[~(first & np.roll(first, -1))]]
        covered = np.zeros(len(self.ids), bool)
        for step in range(width):
            covered[repeated + step] = True
        return np.bincount(self.owner[covered], minlength=len(self.counts))


def count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's lines that hold a word, and how many of those equal an earlier line."""
    pieces = pc.split_pattern(texts, "\n")
    filled = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(pieces.flatten())), 0)
    ids = pieces.flatten().filter(filled).dictionary_encode().indices.to_numpy()
    owner = pc.list_parent_indices(pieces).filter(filled).to_numpy()
    lines = np.bincount(owner, minlength=len(texts))
    distinct = np.bincount(np.unique(owner << 32 | ids) >> 32, minlength=len(texts))
    return lines, lines - distinct
