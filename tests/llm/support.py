"""Test helpers for generating synthetic text and small document DataFrames."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "score key size row_key words hits kept host n root lower first count start".split()
)
_SYLLABLES = "ba de ki lo mu na pe ri so tu va ze".split()


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate synthetic words, about a quarter of which are stop words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(["the", "of", "and", "to", "in"])
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate a text of ``num_words`` synthetic words."""
    return " ".join(generate_words(seed, num_words))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(
    spark: SparkSession, rows, add_conflicting_columns: bool = True
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` rows and optional conflicting columns."""
    records = [dict(zip(("doc_id", "text", "source"), row)) for row in rows]
    table = pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)
    for name in CONFLICTING_COLUMNS if add_conflicting_columns else ():
        table = table.append_column(name, pa.array([name] * len(records), pa.string()))
    return spark.createDataFrame(table).coalesce(3)


def edge_case_rows() -> list[tuple]:
    """Return rows with null, empty, blank, tiny, long and non-ASCII text, duplicates and null ids."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c "),
        (903, "one"),
        (904, generate_text(904, 60_000)),
        (905, "É x 𝒳 ß\n\nÉ x 𝒳 ß\n"),
        (906, generate_text(906)),
        (906, generate_text(906)),
        (None, generate_text(907)),
        (None, None),
    ]


def collect_by_id(df: DataFrame, key_column: str = "doc_id") -> dict:
    """Collect rows into a dict by ``key_column``, keeping an arbitrary row for duplicate keys."""
    return {row[key_column]: row for row in df.collect()}
