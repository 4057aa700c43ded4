"""Tests for the quality and toxicity classifiers on holdout data. Toxic terms are synthetic."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, crc32, lit

from tests.llm.support import make_documents_df, edge_case_rows, generate_text
from tests.support import get_dataset_dir, rows_of, sorted_rows
from tickloom.llm import quality_model, queries, toxicity
from tickloom.llm.quality_model import (
    L2_PENALTY,
    FEATURE_DIM,
    estimate_best_bin_prior,
    fit_quality_model,
    minimise_risk,
)
from tickloom.llm.tables import read, read_training_labels
from tickloom.llm.toxicity import FtrlConfig, fit_toxicity_model

LABELS_SCHEMA = "doc_id long, toxic int"


def generate_low_quality_text(seed: int) -> str:
    words = generate_text(seed).split()
    variants = (
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(np.repeat(words[:9], 12)),
    )
    return variants[seed % 3]


def holdout_recall_by_class(spark, query, label_column: str) -> tuple[float, float]:
    """Return the recall of the positive and negative classes on the holdout set."""
    data_dir = get_dataset_dir("sf0.1")
    holdout_df = (
        query(spark, data_dir)
        .filter("held_out")
        .join(read(spark, data_dir, "labels"), "doc_id")
    )
    positive_rates = dict(
        rows_of(holdout_df.groupBy(label_column).agg(avg("predicted")))
    )
    return positive_rates[1], 1 - positive_rates[0]


def test_quality_model_holdout_recall(spark):
    positive_recall, negative_recall = holdout_recall_by_class(
        spark, queries.quality_scores, "quality"
    )
    assert positive_recall > 0.99 and negative_recall > 0.95


def test_toxicity_model_holdout_recall(spark):
    toxic_recall, clean_recall = holdout_recall_by_class(
        spark, queries.toxicity_scores, "toxic"
    )
    assert toxic_recall > 0.8 and clean_recall > 0.99


def test_training_labels_exclude_holdout_fold(spark, standard_dir):
    folds_df = read_training_labels(spark, standard_dir).select(
        crc32(col("doc_id").cast("string")) % 5
    )
    assert sorted_rows(folds_df.distinct()) == [(1,), (2,), (3,), (4,)]


@pytest.mark.parametrize("rows_per_shard", [20_000, 200])
def test_quality_model_trains_without_negative_labels(
    spark, monkeypatch, rows_per_shard
):
    monkeypatch.setattr(quality_model, "ROWS_PER_SHARD", rows_per_shard)
    rows = [(n, generate_text(n)) for n in range(600)] + [
        (n, generate_low_quality_text(n)) for n in range(600, 900)
    ]
    trusted_ids_df = spark.createDataFrame(
        [(n,) for n in [*range(200), 0, None, -1]], "doc_id long"
    )
    docs = make_documents_df(spark, rows + edge_case_rows())
    model = fit_quality_model(docs, trusted_ids_df)
    assert model.prior == pytest.approx(2 / 3, abs=0.05)

    holdout_df = make_documents_df(
        spark,
        [
            (0, generate_text(5_000)),
            *((n, generate_low_quality_text(5_000 + n)) for n in (1, 2, 3)),
        ],
    )
    scores = [
        score
        for _, score in sorted_rows(holdout_df.select("doc_id", model.score("text")))
    ]
    assert scores[0] > 0.9 and max(scores[1:]) < 0.1
    edge_scores = rows_of(
        make_documents_df(spark, edge_case_rows()).select(model.score("text"))
    )
    assert (
        edge_scores[:3] == [(0.0,)] * 3
        and edge_scores[6] == edge_scores[7]
        and all(0 <= s <= 1 for (s,) in edge_scores)
    )


def test_quality_model_detects_spam_by_vocabulary_alone(spark):
    def generate_spam_text(seed: int) -> str:
        words = generate_text(seed).split()
        return " ".join(
            "casino" if len(w) > 3 and n % 3 == 0 else w for n, w in enumerate(words)
        )

    docs = make_documents_df(
        spark,
        [
            (n, generate_text(n) if n < 600 else generate_spam_text(n))
            for n in range(900)
        ],
    )
    model = fit_quality_model(docs, spark.range(300).toDF("doc_id"))
    scores_df = make_documents_df(
        spark, [(0, generate_text(5_000)), (1, generate_spam_text(5_001))]
    ).select(model.score("text"))
    (clean_score,), (spam_score,) = rows_of(scores_df)
    assert clean_score > 0.7 and spam_score < 0.3


def test_minimise_risk_finds_local_minimum_of_reference_risk():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(900, FEATURE_DIM))
    features[:, 0] += np.repeat([3, -3], [660, 240])
    positive = features[:300]
    unlabelled = features[300:]

    def reference_risk(weights: np.ndarray) -> float:
        def sigmoid_loss(rows: np.ndarray, label: int) -> float:
            return np.mean([1 / (1 + np.exp(label * row @ weights)) for row in rows])

        negative_risk = max(
            0, sigmoid_loss(unlabelled, -1) - 0.6 * sigmoid_loss(positive, -1)
        )
        return (
            0.6 * sigmoid_loss(positive, 1)
            + negative_risk
            + L2_PENALTY @ weights**2 / 2
        )

    fitted_weights = minimise_risk(0.6, positive, unlabelled, np.zeros(FEATURE_DIM))
    perturbed_weights = (
        fitted_weights + rng.normal(scale=0.2, size=FEATURE_DIM) for _ in range(50)
    )
    assert reference_risk(fitted_weights) < 0.01 and reference_risk(
        fitted_weights
    ) < min(map(reference_risk, perturbed_weights))


def test_ftrl_matches_per_coordinate_reference():
    rng = np.random.default_rng(2)
    config = FtrlConfig(l1=0.5)
    state = np.zeros((2, 30))
    z = [0.0] * 30
    n = [0.0] * 30

    def reference_weight(i: int) -> float:
        denominator = (config.beta + n[i] ** 0.5) / config.alpha + config.l2
        return (
            0
            if abs(z[i]) <= config.l1
            else -(z[i] - np.sign(z[i]) * config.l1) / denominator
        )

    for _ in range(200):
        feature_indices = rng.choice(30, 6, replace=False)
        label = int(0 in feature_indices)
        weights = {i: reference_weight(i) for i in feature_indices}
        gradient = 1 / (1 + np.exp(-sum(weights.values()))) - label
        for i in feature_indices:
            z[i] += (
                gradient
                - ((n[i] + gradient**2) ** 0.5 - n[i] ** 0.5)
                / config.alpha
                * weights[i]
            )
            n[i] += gradient**2
        config.learn(state, feature_indices, label, shards=1)
    assert (
        config.weights(*state) == pytest.approx([*map(reference_weight, range(30))])
        and reference_weight(0) > 3
    )


def test_best_bin_estimator_recovers_class_prior():
    positive = np.array([5, 3, 2, 0, 0])
    negative = np.array([0, 0, 1, 4, 5])
    prior = estimate_best_bin_prior(
        -np.arange(5.0), 1e5 * positive, 1e5 * (3 * positive + 7 * negative)
    )
    assert prior == pytest.approx(0.3)


def test_sharded_toxicity_model_is_sparse_and_learns_skip_grams(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "ROWS_PER_SHARD", 300)

    def make_text(n: int) -> str:
        suffixes = ("Blorg!", f"you w{n} snarf", f"snarf w{n} you", "", "")
        return f"{generate_text(n, 30)} {suffixes[n % 5]}"

    labels = [(n, int(n % 5 < 2)) for n in range(900)] + [
        (None, 1),
        (3, None),
        (0, 0),
        (-5, 1),
    ]
    docs = make_documents_df(
        spark, [(n, make_text(n)) for n in range(900)] + edge_case_rows()
    )
    model = fit_toxicity_model(
        docs,
        spark.createDataFrame(labels, LABELS_SCHEMA),
        settings=FtrlConfig(epochs=4),
    )
    assert 0 < len(model.slots) < 1_000

    holdout_df = make_documents_df(
        spark, [(n, make_text(n)) for n in range(1_000, 1_100)]
    )
    scores = rows_of(holdout_df.select("doc_id", model.score("text")))
    assert sum((score >= 0.5) == (n % 5 < 2) for n, score in scores) >= 98
    edge_scores = rows_of(
        make_documents_df(spark, edge_case_rows()).select(model.score("text"))
    )
    assert (
        edge_scores[0] == edge_scores[1] == edge_scores[2]
        and edge_scores[6] == edge_scores[7]
        and all(0 <= s <= 1 for (s,) in edge_scores)
    )


@pytest.mark.parametrize("score, predicted", [(0.5, 1), (0.49999, 0)])
def test_toxicity_threshold_is_inclusive(spark, monkeypatch, score, predicted):
    stub_model = SimpleNamespace(score=lambda _: lit(score))
    monkeypatch.setattr(queries, "fit_toxicity_model", lambda *_: stub_model)
    scores_df = queries.toxicity_scores(spark, get_dataset_dir("sf0.001"))
    assert rows_of(scores_df.select("predicted").distinct()) == [(predicted,)]


def test_models_trained_on_empty_input_return_neutral_scores(spark):
    empty_df = make_documents_df(spark, [])
    labels_df = spark.createDataFrame([], LABELS_SCHEMA)
    quality_score = fit_quality_model(empty_df, labels_df).score("text")
    toxicity_score = fit_toxicity_model(
        empty_df, labels_df, settings=FtrlConfig(epochs=1)
    ).score("text")
    assert rows_of(
        make_documents_df(spark, [(1, "a b")]).select(
            quality_score.alias("a"), toxicity_score.alias("b")
        )
    ) == [(0.5, 0.5)]
    assert empty_df.select(quality_score, toxicity_score).collect() == []
