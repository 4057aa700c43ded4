"""Document quality filters that take the source host's failure rate into account.

Each host's failure rate is shrunk towards a beta prior fitted across all hosts, so that a small
host is not blocked or trusted on the basis of only a few pages.
"""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    nullif,
    regexp_replace,
    trim,
    try_parse_url,
    var_samp,
    when,
    xxhash64,
)

from tickloom.llm.text import TokenizedTexts, count_lines, map_texts, to_struct_array
from tickloom.operators.joins import join_lookup
from tickloom.workspace import checkpoint_dataframe

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 3
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
# Minimum and maximum effective sample size of the prior, in documents.
PRIOR_STRENGTH_BOUNDS = (2.0, 1e4)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Base rules always apply; trusted hosts are exempt from style rules."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 25
    max_dup_line_percent: int = 60
    trust_below: float = 0.02
    block_above: float = 0.6

    def base_failed(self) -> Column:
        """Return whether a text is too short or too repetitive."""
        num_words = col("n_words")
        is_repetitive = (
            100 * col("n_repeat_words") > self.max_repeat_percent * num_words
        )
        return (num_words < self.min_words) | is_repetitive

    def style_failed(self) -> Column:
        """Return whether a text has too many symbols or duplicate lines."""
        too_many_symbols = 100 * col(
            "n_symbols"
        ) > self.max_symbols_per_100_words * col("n_words")
        return too_many_symbols | (
            100 * col("n_dup_lines") > self.max_dup_line_percent * col("n_lines")
        )


def extract_host(source: Column) -> Column:
    """Extract a URL's host, falling back to the value itself, lowercased and without ``www.``."""
    host = coalesce(try_parse_url(source, lit("HOST")), trim(source))
    return nullif(regexp_replace(lower(host), r"^www\.", ""), lit(""))


def apply_host_rules(
    docs: DataFrame, source_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return text metrics, the host classification and a ``kept`` flag for each row of ``docs``.

    ``source_col`` names the URL or domain column. Documents are always rejected if their host is
    ``blocked``, on failing any rule if it is ``ordinary``, and on failing a base rule if it is
    ``trusted``. A host whose failure rate equals a threshold is ordinary.

    Null texts are treated as empty and fail, and texts are never truncated. Rows without a source
    have no host: they are treated as ordinary and excluded from the prior. Duplicate rows are all
    counted, null ids are preserved and other columns are ignored. Empty input returns no rows.
    """
    schema = ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    metrics = map_texts(_compute_text_metrics, schema, "text").alias("figures")
    checked_docs = checkpoint_dataframe(
        docs.select("doc_id", extract_host(col(source_col)).alias("host"), metrics)
        .select("doc_id", "figures.*", "host")
        .withColumn("host_key", when(col("host").isNotNull(), xxhash64("host")))
        .withColumns(
            {"base_failed": rules.base_failed(), "style_failed": rules.style_failed()}
        )
    )
    rate = col("host_failure_rate")
    verdict = col("host_verdict")
    passes_host_rules = (verdict == "trusted") | (
        (verdict == "ordinary") & ~col("style_failed")
    )
    return (
        join_lookup(
            checked_docs, _posterior_failure_rates(checked_docs), ["host_key"], "left"
        )
        .withColumn(
            "host_verdict",
            when(rate > rules.block_above, "blocked")
            .when(rate < rules.trust_below, "trusted")
            .otherwise("ordinary"),
        )
        .select(
            "doc_id",
            *METRIC_COLUMNS[:-1],
            "base_failed",
            (~col("base_failed") & passes_host_rules).alias("kept"),
            "style_failed",
            "host",
            "host_failure_rate",
            "host_verdict",
        )
    )


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior ``(alpha, beta)`` to per-host ``documents`` and ``failures`` counts.

    Uses the method of moments, corrected for sampling variance. Hosts are weighted equally so that
    a very large host does not dominate the prior.
    """
    rate = col("failures") / col("documents")
    mean, variance, sampling_noise = host_counts.agg(
        avg(rate), var_samp(rate), avg(1 / col("documents"))
    ).first()
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    if variance is None or mean in (0, 1) or sampling_noise == 1:
        return min_strength / 2, min_strength / 2
    correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    strength = max(min_strength, 1 / max(correlation, 1 / (max_strength + 1)) - 1)
    return strength * mean, strength * (1 - mean)


def _posterior_failure_rates(checked_docs: DataFrame) -> DataFrame:
    """Compute the posterior mean of each host's failure rate."""
    host_counts = checkpoint_dataframe(
        checked_docs.filter(col("host_key").isNotNull())
        .groupBy("host_key")
        .agg(
            count("*").alias("documents"),
            count_if(col("base_failed") | col("style_failed")).alias("failures"),
        )
    )
    alpha, beta = fit_beta_prior(host_counts)
    rate = (col("failures") + alpha) / (col("documents") + alpha + beta)
    return host_counts.select("host_key", rate.alias("host_failure_rate"))


def _compute_text_metrics(texts: pa.Array) -> pa.StructArray:
    tokens = TokenizedTexts(texts)
    line_counts, duplicate_line_counts = count_lines(texts)
    return to_struct_array(
        n_words=tokens.counts,
        word_chars=tokens.total(pc.utf8_length(tokens.vocabulary)),
        n_symbols=tokens.total(
            pc.count_substring_regex(tokens.vocabulary, SYMBOL_PATTERN)
        ),
        n_dup_lines=duplicate_line_counts,
        n_repeat_words=tokens.in_repeated_windows(REPEAT_WINDOW),
        n_lines=line_counts,
    )
