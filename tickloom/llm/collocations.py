"""Collocation mining: find phrases whose words co-occur far more often than expected by chance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc,
    col,
    count_if,
    desc,
    explode,
    lit,
    posexplode,
    sequence,
    split,
    struct,
)

from tickloom.functions.numbers import trunc_div
from tickloom.llm.phrase_counts import frequent_phrases
from tickloom.operators.joins import join_lookup
from tickloom.operators.running import with_running_sums
from tickloom.workspace import checkpoint_dataframe

# Baseline score of a phrase whose parts are statistically independent.
CHANCE_SCORE = 1_000


def mine_collocations(
    docs: DataFrame,
    max_words: int = 5,
    min_count: int = 100,
    subsumption_percent: int = 100,
) -> DataFrame:
    """Score each ``phrase`` of 2 to ``max_words`` words with count ``a >= min_count`` per ``lang``.

    Splitting a phrase after ``cut`` words gives two subphrases that occur ``l`` and ``r`` times
    among the language's ``n`` words. The ``score`` is exactly ``floor(1000 * a * n / (l * r))``.
    The lowest-scoring split is used, with ties going to the earliest. ``n_left`` and ``n_right``
    count the words that extend the phrase into another candidate. A phrase is dropped as subsumed
    if one such extension accounts for at least ``subsumption_percent`` of its occurrences.

    A null ``lang`` is treated as ``und``. Null and empty texts contribute no words, long texts are
    not truncated, and duplicate rows are all counted. Other columns, including ``doc_id``, are
    ignored. Empty input returns no rows.
    """
    counts = frequent_phrases(docs, max_words, min_count)
    words = split("phrase", " ")
    length = col("length")
    split_pos = col("cut")

    def slice_phrase(start: Column | int, size: Column) -> Column:
        return array_join(F.slice(words, start, size), " ")

    def with_count(df: DataFrame, phrase: Column, count_col: str) -> DataFrame:
        subphrases = counts.filter(length < max_words)
        lookup = subphrases.select(
            "lang", col("phrase").alias("part"), col("count").alias(count_col)
        )
        return join_lookup(df.withColumn("part", phrase), lookup, ["lang", "part"])

    candidates = counts.filter(length > 1).withColumnRenamed("count", "a")
    splits = candidates.withColumn("cut", explode(sequence(lit(1), length - 1)))
    splits = with_count(
        with_count(splits, slice_phrase(1, split_pos), "l"),
        slice_phrase(split_pos + 1, length),
        "r",
    )
    phrase_count, total_words, left_count, right_count = (
        col(name).cast("decimal(19, 0)") for name in "anlr"
    )
    score = trunc_div(
        phrase_count * total_words * CHANCE_SCORE, left_count * right_count
    ).alias("score")
    scored = splits.groupBy("lang", "phrase", "a", "n").agg(
        F.min(struct(score, "cut", "l", "r")).alias("weakest")
    )

    # Checking one-word extensions is enough, since extending a phrase never increases its count.
    suffix_and_prefix = posexplode(
        array(slice_phrase(2, length), slice_phrase(1, length - 1))
    ).alias("side", "phrase")
    extensions = (
        candidates.select("lang", "a", suffix_and_prefix)
        .groupBy("lang", "phrase")
        .agg(
            count_if(col("side") == 0).alias("n_left"),
            count_if(col("side") == 1).alias("n_right"),
            F.max("a").alias("longer"),
        )
    )
    is_subsumed = 100 * col("longer") >= subsumption_percent * col("a")
    return checkpoint_dataframe(
        scored.join(extensions, ["lang", "phrase"], "left")
        .filter(~is_subsumed.eqNullSafe(True))
        .select("lang", "phrase", "a", "n", "weakest.*", "n_left", "n_right")
        .fillna(0, ["n_left", "n_right"])
    )


def best_collocations(collocations: DataFrame, top: int = 2_000) -> DataFrame:
    """Return the ``top`` highest-scoring collocations per language, with a 1-based ``rank``.

    Ties are broken by descending frequency, then by UTF-8 byte order. Ranking is range-partitioned
    on this sort order, so no single task processes an entire language.
    """
    sort_order = [desc("score"), desc("a"), asc("phrase")]
    ranked = with_running_sums(collocations, ["lang"], sort_order, {"rank": lit(1)})
    return ranked.filter(col("rank") <= top)
