"""Pipeline that transforms raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the input
schema, including extra columns. Every stage handles empty input and processes texts of any length
without truncation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from tickloom.llm.decontamination import drop_leaks
from tickloom.llm.jaccard_join import drop_near_duplicates
from tickloom.llm.packing import pack_documents
from tickloom.llm.quality_model import fit_quality_model
from tickloom.llm.secret_scan import calibrate_scanner
from tickloom.llm.tables import QUALITY_THRESHOLD, read, read_trusted_ids
from tickloom.llm.tokenizer import Tokenizer
from tickloom.workspace import new_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that the quality classifier rejects, including null and empty texts.

    Scores equal to the threshold pass. Duplicate rows and rows with null ids are scored by text.
    """
    model = fit_quality_model(docs, read_trusted_ids(spark, sf_dir))
    return docs.filter(model.score("text") >= QUALITY_THRESHOLD)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, by lowest id. Texts without words are all kept."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Null and empty texts are kept."""
    return drop_leaks(docs, read(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and update ``n_chars`` without dropping rows. Null texts remain null."""
    masked_df = docs.withColumn("text", calibrate_scanner(docs).masked("text"))
    return masked_df.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows and pack them into padded sequences. A null text yields one end token."""
    return pack_documents(docs, Tokenizer(spark))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to shared storage."""
    output_dir = new_folder(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{output_dir}/{name}")
    return docs
