"""Tests for text quality metrics against a reference implementation, and for host verdicts."""

import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import rows_of, sorted_rows
from tickloom.llm.host_rules import QualityRules, apply_host_rules, fit_beta_prior
from tickloom.llm.tables import read

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_text_metrics(text: str | None) -> tuple:
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_text_metrics_match_reference(spark, standard_dir):
    rows = rows_of(read(spark, standard_dir, "documents").select("doc_id", "text"))
    half_repeated = " ".join(
        [generate_text(1, 15), generate_text(2, 30), generate_text(1, 15)]
    )
    rows += [
        *edge_case_rows(),
        (910, "a a a a"),
        (911, "a b\r\na b\n \n \na b\r"),
        (912, half_repeated),
    ]
    actual_df = apply_host_rules(make_documents_df(spark, rows)).select(
        "doc_id", *METRIC_COLUMNS
    )
    assert Counter(sorted_rows(actual_df)) == Counter(
        (doc_id, *reference_text_metrics(text)) for doc_id, text in rows
    )


def test_host_verdicts_use_smoothed_failure_rate(spark):
    symbol_heavy_text = generate_text(0).replace(" ", "## ")
    hosts = {
        "https://www.Spam.example/a": (5, 95),
        "good.example": (400, 1),
        "tiny.example": (0, 1),
    }
    hosts |= {f"plain{n}.example": (16 + n, 4) for n in range(8)} | {None: (1, 1)}
    rows = [
        (source, text)
        for source, (num_clean, num_failing) in hosts.items()
        for text in [generate_text(1)] * num_clean + [symbol_heavy_text] * num_failing
    ]
    docs = make_documents_df(
        spark, [(n, text, source) for n, (source, text) in enumerate(rows)]
    )
    result_df = apply_host_rules(docs)
    outcomes = set(
        sorted_rows(result_df.select("host", "host_verdict", "style_failed", "kept"))
    )
    assert {
        ("spam.example", "blocked", False, False),
        ("good.example", "trusted", True, True),
        ("tiny.example", "ordinary", True, False),
        ("plain0.example", "ordinary", False, True),
        (None, "ordinary", False, True),
        (None, "ordinary", True, False),
    } <= outcomes
    assert (
        0.3 < collect_by_id(result_df, "host")["tiny.example"].host_failure_rate < 0.6
    )

    counts = np.array([host_counts for source, host_counts in hosts.items() if source])
    doc_counts = counts.sum(axis=1)
    failure_rates = counts[:, 1] / counts.sum(axis=1)
    mean = failure_rates.mean()
    sampling_noise = (1 / doc_counts).mean()
    prior_strength = max(
        2,
        (1 - sampling_noise)
        / (failure_rates.var(ddof=1) / (mean * (1 - mean)) - sampling_noise)
        - 1,
    )
    smoothed_rates = [
        row.host_failure_rate
        for host, row in collect_by_id(result_df, "host").items()
        if host
    ]
    expected_rates = (counts[:, 1] + prior_strength * mean) / (
        doc_counts + prior_strength
    )
    assert sorted(smoothed_rates) == pytest.approx(sorted(expected_rates))

    boundary_rules = QualityRules(
        trust_below=min(smoothed_rates), block_above=max(smoothed_rates)
    )
    verdicts_df = (
        apply_host_rules(docs, rules=boundary_rules).select("host_verdict").distinct()
    )
    assert rows_of(verdicts_df) == [("ordinary",)]


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(1)
    doc_counts = rng.integers(1, 200, 5_000)
    failures = rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))
    hosts_df = spark.createDataFrame(
        zip(doc_counts.tolist(), failures.tolist()), ["documents", "failures"]
    )
    assert fit_beta_prior(hosts_df) == pytest.approx((2, 8), rel=0.15)


def test_empty_table(spark):
    assert apply_host_rules(make_documents_df(spark, [])).collect() == []
