"""A quality classifier trained by positive-unlabelled (PU) learning, without negative examples.

It minimises the non-negative unbiased risk of Kiryo et al. (2017), with the class prior from the
best-bin estimator of Garg et al. (2021). Document features are partitioned into shards. In each
round, every shard runs gradient descent on its own documents, with the trusted ones as positives,
and the weights are averaged (iterative parameter mixing, McDonald et al., 2010).
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, pmod, xxhash64

from tickloom.llm.text import (
    STOP_WORDS,
    TokenizedTexts,
    hash_strings,
    count_lines,
    map_texts,
    mark_run_starts,
)
from tickloom.workspace import checkpoint_dataframe

# Each pattern defines a feature: the fraction of a text's words that match it.
WORD_SHAPE_PATTERNS = {
    "capitals": r"^[^\p{Ll}]*\p{Lu}[^\p{Ll}]*\p{Lu}[^\p{Ll}]*$",
    "symbols": r"[#*$%&|<>{}~^=_\\]",
    "no_letters": r"^\PL*$",
    "exclaimed": r"[!?]$",
    "digits": r"\d",
}
FEATURES = (
    *WORD_SHAPE_PATTERNS,
    "stop_words",
    "stutter",
    "repeated_phrases",
    "repeated_lines",
    "brevity",
)
# FEATURES are followed by this many word-frequency buckets (signed feature hashing) and a bias.
WORD_HASH_BUCKETS = 32
FEATURE_DIM = len(FEATURES) + WORD_HASH_BUCKETS + 1
ROWS_PER_SHARD = 20_000
AVERAGING_ROUNDS = 2
OPTIMIZER_STEPS = 750
LEARNING_RATE = 0.1
# Hashed word features reflect topic more than quality, so they get a stronger penalty.
L2_PENALTY = np.repeat([2e-5, 2e-3, 2e-5], [len(FEATURES), WORD_HASH_BUCKETS, 1])
SCORE_BINS = 1_000
PRIOR_CONFIDENCE = 0.9


@dataclass(frozen=True)
class QualityModel:
    """A linear model with ``FEATURE_DIM`` weights and the estimated fraction of good documents."""

    weights: np.ndarray
    prior: float

    def score(self, text: Column | str) -> Column:
        """Return a quality score from 0 to 1. Null texts and texts without words score 0."""

        def score_batch(texts: pa.Array) -> pa.Array:
            words = TokenizedTexts(texts)
            probs = _sigmoid(_extract_features(texts, words) @ self.weights)
            return pa.array(np.where(words.counts > 0, probs, 0.0))

        return map_texts(score_batch, "double", text)


def fit_quality_model(
    docs: DataFrame, trusted_ids: DataFrame, max_trusted: int = 10_000
) -> QualityModel:
    """Fit on all ``docs`` as unlabelled data; ``trusted_ids`` holds the ``doc_id`` of positives.

    At most ``max_trusted`` positives are used, sampled by a hash of the id. A ranker is fitted on
    half of the texts, and the prior is estimated on the other half.

    Duplicate documents all count, trusted ids are deduplicated, and null or unknown trusted ids are
    ignored. Texts are never truncated. Null texts and texts without words are excluded, and other
    columns are ignored. If there is no trusted text, as with empty tables, the weights are zero
    and every text with words scores 0.5.
    """
    rows = _featurize_documents(docs)
    is_holdout = col("unseen")
    sample = rows.join(
        trusted_ids.select("doc_id").distinct(), "doc_id", "left_semi"
    ).distinct()
    sample = sample.orderBy(xxhash64("doc_id"), "features").limit(max_trusted).toArrow()
    if not len(sample):
        return QualityModel(np.zeros(FEATURE_DIM), 1.0)
    positive = _to_feature_matrix(sample)
    holdout_mask = sample["unseen"].to_numpy()
    ranker_weights = _fit_sharded(
        rows.filter(~is_holdout),
        positive[~holdout_mask],
        _fit_ranker,
        np.zeros(FEATURE_DIM),
    )
    prior = _estimate_prior(
        rows.filter(is_holdout), positive[holdout_mask], ranker_weights
    )
    return QualityModel(
        _fit_sharded(rows, positive, partial(minimise_risk, prior), ranker_weights),
        prior,
    )


def estimate_best_bin_prior(
    scores: np.ndarray, positive: np.ndarray, unlabelled: np.ndarray
) -> float:
    """Estimate the class prior from the positive and unlabelled counts at each score.

    At any threshold, the ratio of the unlabelled to the positive tail fraction is an upper bound
    on the prior. The chosen threshold minimises that ratio plus its sampling error.
    """
    order = np.argsort(-scores, kind="stable")
    positive_tail = np.cumsum(positive[order]) / positive.sum()
    unlabelled_tail = np.cumsum(unlabelled[order]) / unlabelled.sum()
    confidence_term = math.log(4 / (1 - PRIOR_CONFIDENCE)) / 2
    error = math.sqrt(confidence_term / positive.sum()) + math.sqrt(
        confidence_term / unlabelled.sum()
    )
    best_bin = np.argmin((unlabelled_tail + error) / np.maximum(positive_tail, 1e-12))
    return float(min(1.0, unlabelled_tail[best_bin] / positive_tail[best_bin]))


def minimise_risk(
    prior: float, positive: np.ndarray, unlabelled: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Return weights that minimise the non-negative PU risk under the sigmoid loss.

    The negative-class risk is the unlabelled risk minus the contribution of the positives among
    them. An estimate below zero can only come from overfitting, so it is clipped at zero.
    """

    def mean_score_and_grad(
        rows: np.ndarray, weights: np.ndarray
    ) -> tuple[float, np.ndarray]:
        probs = _sigmoid(rows @ weights.astype(rows.dtype))
        return probs.mean(), (probs * (1 - probs)) @ rows / len(rows)

    def risk_gradient(weights: np.ndarray) -> np.ndarray:
        positive_mean, positive_grad = mean_score_and_grad(positive, weights)
        unlabelled_mean, unlabelled_grad = mean_score_and_grad(unlabelled, weights)
        negative_grad = (
            unlabelled_grad - prior * positive_grad
            if unlabelled_mean > prior * positive_mean
            else 0
        )
        return negative_grad - prior * positive_grad

    return _optimize_adam(risk_gradient, start)


def _fit_ranker(
    positive: np.ndarray, unlabelled: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Fit a balanced logistic regression, which ranks like the final model but needs no prior."""

    def log_loss_gradient(
        rows: np.ndarray, label: int, weights: np.ndarray
    ) -> np.ndarray:
        return (
            (_sigmoid(rows @ weights.astype(rows.dtype)) - label)
            @ rows
            / max(1, len(rows))
        )

    return _optimize_adam(
        lambda w: log_loss_gradient(positive, 1, w)
        + log_loss_gradient(unlabelled, 0, w),
        start,
    )


def _fit_sharded(
    rows: DataFrame, positive: np.ndarray, fit_fn: Callable, weights: np.ndarray
) -> np.ndarray:
    """Fit each shard of the unlabelled ``rows`` and average the weights after every round."""
    num_shards = math.ceil(rows.count() / ROWS_PER_SHARD)
    positive_broadcast = rows.sparkSession.sparkContext.broadcast(positive)

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard_weights = fit_fn(
            positive_broadcast.value, _to_feature_matrix(shard), weights
        )
        return pa.table(
            {
                "slot": np.arange(FEATURE_DIM),
                "weight": shard_weights,
                "rows": [len(shard)] * FEATURE_DIM,
            }
        )

    weighted_mean = F.sum(col("weight") * col("rows")) / F.sum("rows")
    for _ in range(AVERAGING_ROUNDS if num_shards else 0):
        by_shard = rows.select(
            "features", pmod("lot", num_shards).alias("shard")
        ).groupBy("shard")
        shard_models = by_shard.applyInArrow(
            fit_shard, "slot long, weight double, rows long"
        )
        weights = np.array(
            [
                value
                for _, value in sorted(
                    shard_models.groupBy("slot").agg(weighted_mean).collect()
                )
            ]
        )
    positive_broadcast.destroy()
    return weights


def _estimate_prior(
    rows: DataFrame, positive: np.ndarray, ranker_weights: np.ndarray
) -> float:
    """Return the best-bin prior estimate from holdout rows, or 1 if there are no positives."""

    def score_histogram(features: np.ndarray) -> np.ndarray:
        return np.histogram(_sigmoid(features @ ranker_weights), SCORE_BINS, (0, 1))[0]

    def count_by_bin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "bin": np.arange(SCORE_BINS),
                    "n": score_histogram(_to_feature_matrix(batch)),
                }
            )

    if not len(positive):
        return 1.0
    counts = (
        rows.select("features")
        .mapInArrow(count_by_bin, "bin long, n long")
        .groupBy("bin")
        .sum("n")
    )
    bins, unlabelled_counts = np.array(sorted(counts.collect())).T
    return estimate_best_bin_prior(bins, score_histogram(positive), unlabelled_counts)


def _optimize_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray], weights: np.ndarray
) -> np.ndarray:
    """Run Adam with an L2 penalty and a learning rate that decays linearly to zero."""
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, OPTIMIZER_STEPS + 1):
        grad = gradient_fn(weights) + L2_PENALTY * weights
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights = weights - LEARNING_RATE * (1 - step / OPTIMIZER_STEPS) * direction
    return weights


def _featurize_documents(docs: DataFrame) -> DataFrame:
    """Return ``features``, shard key ``lot`` and holdout flag ``unseen`` for texts with words."""

    def serialize_features(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts)
        rows = [row.tobytes() for row in _extract_features(texts, words)]
        return pa.array(rows, pa.binary(), mask=words.counts == 0)

    featurized = docs.select(
        "doc_id",
        map_texts(serialize_features, "binary", "text").alias("features"),
        (xxhash64("text") % 2 == 0).alias("unseen"),
        # Shard by row position rather than content so that duplicates cannot cause skew.
        xxhash64(monotonically_increasing_id()).alias("lot"),
    )
    return checkpoint_dataframe(featurized).filter(col("features").isNotNull())


def _to_feature_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(rows["features"].to_pylist()), "<f4").reshape(
        -1, FEATURE_DIM
    )


def _extract_features(texts: pa.Array, words: TokenizedTexts) -> np.ndarray:
    """Return a matrix with one row of ``FEATURE_DIM`` features per text."""
    normalized_vocab = words.bare()
    shape_masks = [
        pc.match_substring_regex(words.vocabulary, pattern)
        for pattern in WORD_SHAPE_PATTERNS.values()
    ]
    is_stop_word = pc.is_in(normalized_vocab, pa.array(sorted(STOP_WORDS)))
    adjacent_repeat_rows = words.owner[~mark_run_starts(words.owner, words.ids)]
    counts = [
        *map(words.total, (*shape_masks, is_stop_word)),
        np.bincount(adjacent_repeat_rows, minlength=len(texts)),
        words.in_repeated_windows(3),
    ]
    line_counts, repeated_line_counts = count_lines(texts)
    word_counts = np.maximum(words.counts, 1)
    ratios = [count / word_counts for count in counts]
    ratios += [repeated_line_counts / np.maximum(line_counts, 1), word_counts**-0.5]
    signed_buckets = (
        hash_strings(normalized_vocab) % np.uint64(2 * WORD_HASH_BUCKETS)
    ).astype(np.int64)[words.ids]
    bucket_counts = np.bincount(
        words.owner * 2 * WORD_HASH_BUCKETS + signed_buckets,
        minlength=word_counts.size * 2 * WORD_HASH_BUCKETS,
    )
    hashed_features = (
        np.diff(bucket_counts.reshape(len(texts), WORD_HASH_BUCKETS, 2))[..., 0]
        / word_counts[:, None]
    )
    return np.column_stack(
        [3 * np.column_stack([*ratios, hashed_features]), word_counts > 0]
    ).astype("<f4")


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
