"""A byte-level BPE tokenizer loaded from a merge ranks file, for use in Spark tasks."""

import base64
import itertools
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import SparkSession

DEFAULT_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern. BPE merges are applied only within each match.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The lookahead leaves the last character of a whitespace run for the next match. It requires a
# backtracking regex engine, which is slow and overflows on long runs, so text is pre-split there.
_SPLIT_PATTERN_NO_LOOKAHEAD = SPLIT_PATTERN.replace(r"\s+(?!\S)|", "")
_WHITESPACE_RUN = re.compile(r"[^\S\x1c-\x1f]{2,}")


class Tokenizer:
    """Encodes texts without truncation, appending the ``end_of_text`` token to each.

    ``path`` defaults to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``. The vocabulary has a fixed size, so
    it is read on the driver and broadcast. Executors do not need access to the file.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        if path is None:
            path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.end_of_text = max(ranks.values()) + 1
        self._shared = spark.sparkContext.broadcast(ranks)

    @property
    def ranks(self) -> dict[bytes, int]:
        """The token-to-rank mapping, available on both the driver and executors."""
        return self._shared.value

    def encoder(self) -> Callable[[str], np.ndarray]:
        """Return a function that encodes text of any length to token ids.

        The ids exactly match those produced by ``SPLIT_PATTERN`` and the merge ranks.
        """
        encoding = tiktoken.Encoding(
            "ranks",
            pat_str=_SPLIT_PATTERN_NO_LOOKAHEAD,
            mergeable_ranks=self.ranks,
            special_tokens={"<|endoftext|>": self.end_of_text},
        )

        def encode(text: str) -> np.ndarray:
            splits = (
                run.end() - 1
                for run in _WHITESPACE_RUN.finditer(text)
                if run.end() < len(text)
            )
            segments = (
                text[start:end]
                for start, end in itertools.pairwise([0, *splits, len(text)])
            )
            ids = [
                encoding.encode_to_numpy(segment, disallowed_special=())
                for segment in segments
            ]
            return np.concatenate([*ids, [self.end_of_text]], dtype=np.int32)

        return encode
