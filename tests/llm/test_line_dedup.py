"""Tests for line deduplication against a reference implementation, and for index compaction."""

import random
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.support import make_documents_df, edge_case_rows, generate_text
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    fail_once,
    get_physical_plan,
    rows_of,
)
from tickloom.llm import queries
from tickloom.llm.line_dedup import LineIndex, drop_shared_lines, line_hashes
from tickloom.plain_sql import load_statement
from tickloom.sources.folders import Folder

NOTICE = "Élan: this line has over twenty letters"


def reference_line_dedup(
    rows: list[tuple], min_docs: int = 3, select_owner=max
) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    docs_by_line = defaultdict(set)
    split_docs = [
        (n, -1e30 if n is None else n, (text or "").split("\n")) for n, text in rows
    ]
    for _, rank, lines in split_docs:
        for line in lines:
            docs_by_line[normalize(line)].add(rank)
    owners = {
        k: select_owner(ids)
        for k, ids in docs_by_line.items()
        if len(k) >= 20 and len(ids) >= min_docs
    }
    result = []
    for doc_id, rank, lines in split_docs:
        kept_lines = [
            line for line in lines if owners.get(normalize(line), rank) == rank
        ]
        result.append(
            (doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        )
    return result


def generate_random_rows(doc_ids: range) -> list[tuple]:
    lines = [generate_text(n, 2 + n % 7) for n in range(150)]
    return [(n, "\n".join(random.Random(n).choices(lines, k=5))) for n in doc_ids]


def test_shared_line_removal_matches_reference_sql(spark, standard_dir):
    result_df = queries.shared_line_removal(spark, standard_dir)
    assert_matches_sql(result_df, load_statement("shared_line_removal"), standard_dir)


def test_duplicates_and_edge_cases_match_reference(spark):
    long_line = generate_text(1, 50_000)
    boundary_lines = f"{'𝒳' * 19}\n{'é' * 20}"
    rows = [
        (-5, f"{NOTICE}\n{long_line}\n{boundary_lines}"),
        (200, f"\t{NOTICE.upper()} \r\n\n{long_line}\n{boundary_lines}\n"),
        (201, NOTICE.lower()),
        (202, f"\xa0{NOTICE}"),
        (203, NOTICE),
        (203, NOTICE),
        (204, "\n".join([NOTICE, "short"] * 20_000)),
        (None, NOTICE),
        (2**62 + 1, f"{NOTICE}\n{NOTICE}\n{long_line}\n{boundary_lines}"),
        (2**62 + 1, f"the same id\n{NOTICE}"),
        (2**62, f"{NOTICE}\n{generate_text(906)}"),
        *generate_random_rows(range(80)),
        *edge_case_rows(),
    ]
    cleaned = rows_of(drop_shared_lines(make_documents_df(spark, rows)))
    assert_same_rows(cleaned, reference_line_dedup(rows))
    assert (
        cleaned.count((203, "", 1, 1)) == 2
        and (906, generate_text(906), 1, 0) in cleaned
    )


def test_index_compacts_runs_and_recovers_from_crash(spark, folder, monkeypatch):
    batches = [
        generate_random_rows(range(start, start + 10)) for start in range(0, 70, 10)
    ]
    index, run_levels = LineIndex(spark, folder, buckets=3, fanout=2), []
    for batch_id, rows in enumerate(batches):
        hashes_df = line_hashes(make_documents_df(spark, rows))
        if batch_id == 3:
            fail_once(monkeypatch, Folder, "add_note")
            with pytest.raises(SimulatedCrash):
                index.add(str(batch_id), hashes_df)
            index = LineIndex(spark, folder, fanout=2)
        index.add(str(batch_id), hashes_df)
        index.add(str(batch_id), hashes_df)
        run_levels.append([run.level for run in index.runs])
    assert run_levels == [[0], [1], [1, 0], [2], [2, 0], [2, 1], [2, 1, 0]]

    files = [file for run in index.runs for file in Path(run.path).glob("*.parquet")]
    stored_hashes = [pq.read_table(file)["line_hash"].to_pylist() for file in files]
    all_rows = [row for rows in batches for row in rows]
    docs_df = make_documents_df(spark, all_rows)
    assert len(files) <= 9 and all(hashes == sorted(hashes) for hashes in stored_hashes)
    assert (
        sum(map(len, stored_hashes))
        == line_hashes(docs_df).select("line_hash").distinct().count()
    )

    def get_max_id_in_earliest_batch(doc_ids):
        return max(doc_ids, key=lambda doc_id: (-(doc_id // 10), doc_id))

    for min_docs in (2, 4):
        expected = reference_line_dedup(
            all_rows, min_docs, get_max_id_in_earliest_batch
        )
        assert_same_rows(rows_of(index.clean(docs_df, min_docs)), expected)

    plan = get_physical_plan(index.unseen(line_hashes(docs_df)))
    assert plan.count("SortMergeJoin") == plan.count("Bucketed: true") == 3
    assert plan.count("Exchange") <= 2


def test_empty_table(spark):
    assert drop_shared_lines(make_documents_df(spark, [])).collect() == []
