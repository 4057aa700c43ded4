"""A toxicity classifier using FTRL-proximal logistic regression (McMahan et al., 2013).

Features are hashed words, word stems, bigrams and skip-grams, each counted once per text.
Per-feature learning rates let the model learn rare toxic terms from few examples, and L1
regularization keeps nearly all weights at exactly zero. Shards of the training data are trained in
parallel, and their states are averaged after each epoch.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from tickloom.llm.text import (
    TokenizedTexts,
    hash_sequences,
    hash_strings,
    map_texts,
    slices,
    sanitize_text,
)
from tickloom.workspace import checkpoint_dataframe

# Unigrams and word pairs hash into separate index ranges, so the far more numerous pairs cannot
# collide with unigrams. The bias term takes the index after both ranges.
NUM_HASH_BUCKETS = 2**20
BIAS_INDEX = 2 * NUM_HASH_BUCKETS
STEM_LENGTH = 5
# Distances between the words of a pair: 1 for bigrams, larger values for skip-grams.
PAIR_DISTANCES = (1, 2, 3)
PAIR_FEATURE_VALUE = 0.25
ROWS_PER_SHARD = 5_000


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. ``alpha`` and ``beta`` control the per-feature learning rate."""

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.1
    epochs: int = 8

    def weights(self, z: np.ndarray, n: np.ndarray, shards: int = 1) -> np.ndarray:
        """Compute weights from the accumulated gradients ``z`` and squared gradients ``n``.

        The regularization penalties are divided evenly across ``shards``.
        """
        thresholded = np.maximum(np.abs(z) - self.l1 / shards, 0)
        return (
            -np.sign(z)
            * thresholded
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2 / shards)
        )

    def learn(
        self, state: np.ndarray, feature_ids: np.ndarray, label: int, shards: int
    ) -> None:
        """Update ``state`` (rows ``z`` and ``n``) in place with one training example."""
        z = state[0, feature_ids]
        n = state[1, feature_ids]
        weights = self.weights(z, n, shards)
        values = _feature_values(feature_ids)
        gradient = ((1 + math.tanh(weights @ values / 2)) / 2 - label) * values
        new_n = n + gradient**2
        state[0, feature_ids] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1, feature_ids] = new_n


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model of at most ``BIAS_INDEX + 1`` nonzero weights, with feature ids in ``slots``."""

    slots: np.ndarray
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is toxic. Null and empty texts use only the bias."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(
            (self.slots, self.weights)
        )

        def score_texts(texts: pa.Array) -> pa.Array:
            feature_ids, weights = broadcast_model.value
            dense_weights = np.zeros(BIAS_INDEX + 1, np.float32)
            dense_weights[feature_ids] = weights * _feature_values(feature_ids)
            text_indices, matched_ids = _extract_features(
                texts, wanted=dense_weights != 0
            )
            return pa.array(
                (
                    1
                    + np.tanh(
                        np.bincount(
                            text_indices, dense_weights[matched_ids], len(texts)
                        )
                        / 2
                    )
                )
                / 2
            )

        return map_texts(score_texts, "double", text)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 40_000,
    settings: FtrlConfig = FtrlConfig(),
) -> ToxicityModel:
    """Fit a model on at most ``max_rows`` documents from ``labels`` (``doc_id``, ``toxic``).

    Documents are sampled by a hash of ``doc_id``. Labels with a null in either column are dropped.
    An id with multiple labels is toxic if any of them is, and an id with multiple texts uses the
    lexicographically greatest. Null texts are treated as empty, long texts are not truncated and
    other columns are ignored. With no training examples, every text scores 0.5.
    """
    sample = checkpoint_dataframe(
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max((col("toxic") != 0).cast("int")).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    shards = max(1, math.ceil(sample.count() / ROWS_PER_SHARD))
    examples = checkpoint_dataframe(
        docs.select("doc_id", sanitize_text("text").alias("text"))
        .join(broadcast(sample), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .repartition(shards, "doc_id")
        .sortWithinPartitions(xxhash64("doc_id"))
        .coalesce(shards)
    )
    state = np.zeros((2, BIAS_INDEX + 1), np.float32)
    for _ in range(settings.epochs):
        state = _train_averaged_epoch(examples, state, settings, shards)
    weights = settings.weights(*state, shards)
    return ToxicityModel(np.flatnonzero(weights), weights[weights != 0])


def _train_averaged_epoch(
    examples: DataFrame, state: np.ndarray, settings: FtrlConfig, shards: int
):
    """Train each shard for one epoch starting from ``state`` and average the resulting states."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)
    deltas = examples.mapInArrow(
        partial(
            _compute_shard_deltas,
            start=broadcast_state,
            settings=settings,
            shards=shards,
        ),
        "part int, change binary",
    )
    summed_deltas = (
        deltas.groupBy("part").applyInArrow(_sum_deltas, deltas.schema).collect()
    )
    broadcast_state.destroy()
    averaged_state = state.copy()
    parts = _split_state(averaged_state)
    for part_index, delta in summed_deltas:
        parts[part_index] += np.frombuffer(delta, np.float32) / shards
    return averaged_state


def _compute_shard_deltas(
    batches: Iterator[pa.RecordBatch],
    start: Broadcast,
    settings: FtrlConfig,
    shards: int,
) -> Iterator[pa.RecordBatch]:
    state = start.value.copy()
    for batch in batches:
        labels = iter(batch["toxic"].to_pylist())
        for texts in slices(batch["text"]):
            text_indices, feature_ids = _extract_features(texts)
            for text_features in np.split(
                feature_ids, np.searchsorted(text_indices, np.arange(1, len(texts)))
            ):
                settings.learn(state, text_features, next(labels), shards)
    for part_index, delta in enumerate(_split_state(state - start.value)):
        yield pa.record_batch(
            {"part": pa.array([part_index], pa.int32()), "change": [delta.tobytes()]}
        )


def _sum_deltas(changes: pa.Table) -> pa.Table:
    total = sum(
        np.frombuffer(delta, np.float32) for delta in changes["change"].to_pylist()
    )
    return pa.table({"part": changes["part"][:1], "change": [total.tobytes()]})


def _split_state(state: np.ndarray) -> list[np.ndarray]:
    """Split the flattened state into views that separate tasks can aggregate."""
    return np.array_split(state.reshape(-1), 16)


def _extract_features(
    texts: pa.Array, wanted: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature id) pairs as parallel arrays in ascending order."""
    words = TokenizedTexts(texts)
    normalized = words.bare()
    hashes = hash_strings(normalized)[words.ids]
    stem_hashes = hash_strings(pc.utf8_slice_codeunits(normalized, 0, STEM_LENGTH))[
        words.ids
    ]
    feature_groups = [
        (np.arange(len(texts)), np.full(len(texts), BIAS_INDEX)),
        (words.owner, hashes % NUM_HASH_BUCKETS),
        (words.owner, stem_hashes % NUM_HASH_BUCKETS),
    ]
    for distance in PAIR_DISTANCES:
        pair_hashes = hash_sequences(
            hashes[:-distance] + np.uint64(distance), hashes[distance:]
        )
        is_same_text = words.owner[:-distance] == words.owner[distance:]
        feature_groups.append(
            (
                words.owner[distance:][is_same_text],
                NUM_HASH_BUCKETS + pair_hashes[is_same_text] % NUM_HASH_BUCKETS,
            )
        )
    keys = []
    for text_indices, feature_ids in feature_groups:
        selection = slice(None) if wanted is None else wanted[feature_ids]
        keys.append(
            text_indices[selection] << 32 | feature_ids[selection].astype(np.int64)
        )
    keys = np.sort(np.concatenate(keys))
    keys = keys[np.diff(keys, prepend=-1) != 0]
    return keys >> 32, keys & (2**32 - 1)


def _feature_values(feature_ids: np.ndarray) -> np.ndarray:
    return np.where(
        (feature_ids >= NUM_HASH_BUCKETS) & (feature_ids < BIAS_INDEX),
        np.float32(PAIR_FEATURE_VALUE),
        np.float32(1),
    )
