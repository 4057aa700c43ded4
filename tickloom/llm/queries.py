"""Named queries over a directory containing the documents, labels, benchmark and pages tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    sha2,
    size,
    transform,
)

from tickloom.llm import secret_scan, warc
from tickloom.llm.collocations import best_collocations, mine_collocations
from tickloom.llm.decontamination import build_leak_report
from tickloom.llm.host_rules import apply_host_rules
from tickloom.llm.jaccard_join import near_duplicate_groups
from tickloom.llm.licences import scan_licences
from tickloom.llm.line_dedup import drop_shared_lines
from tickloom.llm.main_text import main_text
from tickloom.llm.packing import pack_documents
from tickloom.llm.quality_model import fit_quality_model
from tickloom.llm.spelling import group_spellings, extract_word_occurrences
from tickloom.llm.tables import (
    QUALITY_THRESHOLD,
    held_out,
    read,
    read_training_labels,
    read_trusted_ids,
)
from tickloom.llm.tokenizer import Tokenizer
from tickloom.llm.toxicity import fit_toxicity_model
from tickloom.workspace import new_folder

TOXICITY_THRESHOLD = 0.5


def host_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's rule metrics, its host's verdict and whether it is kept."""
    return apply_host_rules(read(spark, sf_dir, "documents"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score document quality with a model fitted on the positive training labels and all texts."""
    docs = read(spark, sf_dir, "documents")
    model = fit_quality_model(docs, read_trusted_ids(spark, sf_dir))
    return _predict_labels(docs, model.score("text"), QUALITY_THRESHOLD)


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans, counts by kind and a digest of regex-matched spans."""
    docs = read(spark, sf_dir, "documents")
    detected_spans = secret_scan.calibrate_scanner(docs).spans(
        "text", whole_matches=True
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return docs.select("doc_id", detected_spans.alias("found")).select(
        "doc_id",
        *map(count_spans, secret_scan.SECRET_PATTERNS),
        sha2(format_spans(filter_spans(*secret_scan.SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("found")).alias("spans"),
        count_spans(secret_scan.RANDOM_KIND),
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 512 to 8192 token ids, with each segment's position."""
    return pack_documents(read(spark, sf_dir, "documents"), Tokenizer(spark))


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write pages to WARC, with revisit records for duplicate payloads, and read metadata back."""
    warc_dir = new_folder(spark, "warc")
    warc.write_warc(read(spark, sf_dir, "pages"), warc_dir)
    return warc.read_warc(spark, warc_dir).select(
        warc.parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.parse_page_id("refers_to").alias("refers_to"),
    )


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text, with boilerplate removed."""
    pages = read(spark, sf_dir, "pages").select(
        "page_id", "url", main_text("html").alias("text")
    )
    return pages.withColumn("n_chars", length("text").cast("long"))


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's licences and their strictest terms, with arrays joined by commas."""
    licences = scan_licences(read(spark, sf_dir, "documents"))
    array_cols = ("licences", "sentence_ids")
    return licences.withColumns({name: array_join(name, ",") for name in array_cols})


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score document toxicity with a model fitted on the training labels."""
    docs = read(spark, sf_dir, "documents")
    model = fit_toxicity_model(docs, read_training_labels(spark, sf_dir))
    return _predict_labels(docs, model.score("text"), TOXICITY_THRESHOLD)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's group and match count at 75% Jaccard similarity of 5-word shingles."""
    return near_duplicate_groups(read(spark, sf_dir, "documents"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which item matches best."""
    return build_leak_report(
        read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark")
    )


def shared_line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents; return line counts and a digest of the remaining text."""
    cleaned = drop_shared_lines(read(spark, sf_dir, "documents"))
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each word in the documents to the more frequent spelling that it is a variant of."""
    return group_spellings(extract_word_occurrences(read(spark, sf_dir, "documents")))


def top_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language by association score."""
    ranked = best_collocations(mine_collocations(read(spark, sf_dir, "documents")))
    return ranked.select(
        "lang", "rank", "phrase", *"alrn", "score", "n_left", "n_right"
    )


def _predict_labels(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
