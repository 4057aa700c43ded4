"""End-to-end pipeline tests on synthetic and edge-case documents. The credential is fake."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.support import (
    make_documents_df,
    replace_random_words,
    edge_case_rows,
    generate_text,
)
from tests.support import rows_of
from tickloom.llm.quality_model import QualityModel
from tickloom.llm.tables import SCHEMAS

BENCHMARK_ITEM = generate_text(7_000, 30)
CLEAN_DOCS = [(n, generate_text(n)) for n in range(300)]
LOW_QUALITY_DOCS = [
    (n, " | ".join(generate_text(n).upper().split())) for n in range(300, 360)
]
DUPLICATE_DOCS = [
    (400, generate_text(0)),
    (401, replace_random_words(generate_text(1), 1, 1)),
]
CONTAMINATED_DOC = (402, f"{generate_text(402)} {BENCHMARK_ITEM} {generate_text(403)}")
DOC_WITH_SECRET = (403, f"{generate_text(404)} password = hunter2hunter2")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    rows_by_table = {
        "labels": [(n, 1, 0) for n in range(150)],
        "benchmark": [(1, BENCHMARK_ITEM)],
        "documents": [],
    }
    for name, rows in rows_by_table.items():
        df = spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1)
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return data_dir


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, tables, folder):
    docs_df = make_documents_df(
        spark,
        [
            *CLEAN_DOCS,
            *LOW_QUALITY_DOCS,
            *DUPLICATE_DOCS,
            CONTAMINATED_DOC,
            DOC_WITH_SECRET,
            *edge_case_rows(),
        ],
    )
    input_dtypes, affected_rows = docs_df.dtypes, {}
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        input_rows = Counter(rows_of(docs_df.select("doc_id", "text")))
        stage(spark, docs_df, tables).write.parquet(f"{folder}/{name}")
        docs_df = spark.read.parquet(f"{folder}/{name}")
        assert docs_df.dtypes == input_dtypes
        affected_rows[name] = set(
            input_rows - Counter(rows_of(docs_df.select("doc_id", "text")))
        )

    assert (
        {*LOW_QUALITY_DOCS, *edge_case_rows()[:3]}
        <= affected_rows["quality"]
        <= {*LOW_QUALITY_DOCS, *edge_case_rows()}
    )
    assert affected_rows["near_duplicates"] == {
        *DUPLICATE_DOCS,
        (906, generate_text(906)),
    }
    assert affected_rows["decontamination"] == {CONTAMINATED_DOC} and affected_rows[
        "secrets"
    ] == {DOC_WITH_SECRET}
    masked = docs_df.filter("doc_id = 403").first()
    assert masked.text.endswith("password = [SECRET]") and masked.n_chars == len(
        masked.text
    )
    chunks_df = pack(spark, docs_df, tables).selectExpr(
        "inline(arrays_zip(doc_ids, token_starts))"
    )
    packed_ids_df = chunks_df.filter("token_starts = 0").select("doc_ids")
    assert Counter(rows_of(packed_ids_df)) == Counter(rows_of(docs_df.select("doc_id")))


@pytest.mark.parametrize("name", ["decontamination", "secrets"])
def test_downstream_stages_preserve_edge_case_rows(spark, tables, name):
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, make_documents_df(spark, edge_case_rows()), tables
    )
    assert Counter(rows_of(result_df.select("doc_id", "text"))) == Counter(
        edge_case_rows()
    )


@pytest.mark.parametrize("score, kept", [(0.3, 1), (0.29999, 0)])
def test_quality_threshold_is_inclusive(spark, tables, monkeypatch, score, kept):
    monkeypatch.setattr(QualityModel, "score", lambda *_: lit(score))
    assert (
        corpus_pipeline.keep_good(
            spark, make_documents_df(spark, [CONTAMINATED_DOC]), tables
        ).count()
        == kept
    )


def test_empty_corpus(spark, tables):
    assert corpus_pipeline.run(spark, tables).collect() == []
