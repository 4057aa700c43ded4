"""Tests for Parquet tables, catalog tables, SQL sources and the shared folder."""

import datetime as dt
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    SimulatedCrash,
    get_parquet_mtimes,
    fail_once,
    make_df,
    rows_of,
    sorted_rows,
)
from tickloom import workspace
from tickloom.schemas import LONG, STRING, TRADES_SCHEMA, schema
from tickloom.sources import catalog
from tickloom.sources.dataset import read_table
from tickloom.sources.folders import Folder
from tickloom.sources.parquet_table import ParquetTable, trades_table

ITEMS_SCHEMA = schema(key=STRING, amount=LONG, part=LONG)


def items(spark, *rows):
    return make_df(
        spark, ITEMS_SCHEMA, *(dict(zip(ITEMS_SCHEMA.names, row)) for row in rows)
    )


@pytest.fixture
def table(spark, folder):
    table = ParquetTable(spark, f"{folder}/items", ITEMS_SCHEMA, ["part"])
    table.append(items(spark, ("a", 1, 1), (None, 2, 1), ("c", 3, 2)))
    return table


def test_missing_table_or_partition_reads_as_empty(spark, table, folder):
    assert (
        ParquetTable(spark, f"{folder}/none", ITEMS_SCHEMA, ["part"]).read().collect()
        == []
    )
    assert rows_of(table.read(["2", "9"])) == [("c", 3, 2)]


def test_rewrite_preserves_other_partitions_and_cleans_up_staging(spark, table):
    original_mtimes = get_parquet_mtimes(f"{table.path}/part=2")
    table.rewrite(
        ["1"], lambda df: df.dropna().union(items(spark, (None, 20, 1), ("d", 4, 3)))
    )
    assert sorted_rows(table.read()) == [
        (None, 20, 1),
        ("a", 1, 1),
        ("c", 3, 2),
        ("d", 4, 3),
    ]
    assert get_parquet_mtimes(f"{table.path}/part=2") == original_mtimes
    assert not get_parquet_mtimes(f"{table.path}/_staging")


def test_replace_clears_other_partitions_and_preserves_unmanaged_files(spark, folder):
    table = ParquetTable(spark, folder, ITEMS_SCHEMA, ["part"])
    unmanaged_file = Path(folder, "_notes.txt")
    unmanaged_file.write_text("keep")
    table.replace(items(spark, ("a", 1, 1), ("c", 3, 2)))
    table.replace(items(spark, ("b", 7, 1), ("d", 8, 3)))
    assert sorted_rows(table.read()) == [("b", 7, 1), ("d", 8, 3)]
    assert unmanaged_file.read_text() == "keep"


def test_replace_rejects_table_it_did_not_write(spark, table):
    original_mtimes = get_parquet_mtimes(table.path)
    with pytest.raises(FileExistsError):
        table.replace(items(spark, ("b", 7, 1)))
    assert get_parquet_mtimes(table.path) == original_mtimes


def test_insert_new_skips_existing_rows_and_duplicates(spark, table):
    table.insert_new(
        items(spark, (None, 2, 1), ("e", 5, 1), ("e", 5, 1)), ["key"], "amount"
    )
    assert sorted_rows(table.read()) == [
        (None, 2, 1),
        ("a", 1, 1),
        ("c", 3, 2),
        ("e", 5, 1),
    ]


@pytest.mark.parametrize(
    ("owner", "step", "on_call", "after"),
    [
        (ParquetTable, "append", 1, True),
        (ParquetTable, "put", 1, False),
        (ParquetTable, "put", 1, True),
        (Folder, "write_note", 2, True),
    ],
)
def test_interrupted_rewrite_is_applied_exactly_once(
    table, monkeypatch, owner, step, on_call, after
):
    def move_and_double(df):
        return df.withColumns(
            {"amount": col("amount") * 2, "part": lit(1).cast("long")}
        )

    fail_once(monkeypatch, owner, step, on_call, after)
    with pytest.raises(SimulatedCrash):
        table.rewrite(["1", "2"], move_and_double, "a/b c")
    for _ in range(2):
        table.rewrite(["1", "2"], move_and_double, "a/b c")
        assert sorted_rows(table.read()) == [(None, 4, 1), ("a", 2, 1), ("c", 6, 1)]
    assert table.applied() == {"a/b c"}


def test_recover_restores_rows_after_partial_commit(spark, table, monkeypatch):
    fail_once(monkeypatch, ParquetTable, "put")
    with pytest.raises(SimulatedCrash):
        table.rewrite(["1"], lambda df: df.union(items(spark, ("b", 9, 1))))
    for file in get_parquet_mtimes(f"{table.path}/part=1"):
        Path(file).unlink()
    table.recover()
    assert sorted_rows(table.read(["1"])) == [(None, 2, 1), ("a", 1, 1), ("b", 9, 1)]


def test_append_resolves_by_name_preserves_files_and_rejects_column_mismatch(
    spark, odd_dir, folder
):
    trades = read_table(spark, odd_dir, "trades")
    name = workspace.unique_name("trades")
    is_early = col("event_date") < dt.date(2025, 4, 1)
    catalog.create_trades_table(spark, name, f"{folder}/it's here")
    catalog.table_append(trades.filter(is_early), name)
    original_mtimes = get_parquet_mtimes(folder)
    catalog.table_append(trades.filter(~is_early).select(*trades.columns[::-1]), name)
    for invalid_df in (trades.drop("price"), trades.withColumn("extra", lit(1))):
        with pytest.raises(catalog.ColumnMismatchError):
            catalog.table_append(invalid_df, name)
    assert original_mtimes.items() < get_parquet_mtimes(folder).items()
    assert sorted_rows(
        catalog.read_catalog_table(spark, name).select(*TRADES_SCHEMA.names)
    ) == sorted_rows(trades)


def test_append_does_not_commit_orphaned_task_output(spark, folder):
    day = dt.date(2025, 1, 1)
    name = workspace.unique_name("trades")
    trade_df = make_df(spark, TRADES_SCHEMA, {"event_date": day})
    catalog.create_trades_table(spark, name, folder)
    table = trades_table(spark, folder)
    append_fns = [
        lambda: catalog.table_append(trade_df, name),
        lambda: table.append(trade_df),
    ]
    for count, append in enumerate(append_fns, start=1):
        orphaned_path = (
            f"{folder}/_temporary/0/task_202501010000_0001_m_000000/event_date={day}"
        )
        trade_df.drop("event_date").write.parquet(orphaned_path)
        append()
        assert table.read().count() == count


def test_create_table_discovers_existing_partitions(spark, folder):
    trades_table(spark, folder).append(
        make_df(spark, TRADES_SCHEMA, {"event_date": dt.date(2025, 1, 1)})
    )
    name = workspace.unique_name("trades")
    catalog.create_trades_table(spark, name, folder)
    assert catalog.read_catalog_table(spark, name).count() == 1


def session_without_setting(master: str):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_shared_folder_uses_session_checkpoint_dir(spark):
    assert workspace.new_folder(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_is_required_outside_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    local_session = session_without_setting("local[2]")
    assert workspace.get_shared_folder(local_session) == workspace.get_shared_folder(
        local_session
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError):
            workspace.get_shared_folder(session_without_setting(master))
