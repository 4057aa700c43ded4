"""Track the latest version of each feed trade as a stream of inserts and retractions.

Venues assign trade ids sequentially, so adjacent ids share one state row, which stores only the
latest version of each trade. Redeliveries and corrections therefore never grow the state, and a
batch touches only the state rows for the ids it contains.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, shiftright
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState

from tickloom.operators.feed import TRADE_VALUE_COLUMNS
from tickloom.schemas import MESSAGE_KEY, TRADE_KEY

# Ids that differ only in this many low-order bits share a state row.
BLOCK_BITS = 10
# Number of rows a task buffers for map-side deduplication before the shuffle.
COMBINED_ROWS = 500_000

_SERIES_KEY = [name for name in TRADE_KEY if name != "id"]
# Sort key for versions: send order first, with the trade's values as tie-breakers.
_VERSION_COLUMNS = ["local_ts_ns", *MESSAGE_KEY, "exchange_ts_ns", *TRADE_VALUE_COLUMNS]
_CHANGE_COLUMNS = ["id", "exchange_ts_ns", *TRADE_VALUE_COLUMNS]


def track_version_changes(trades: DataFrame) -> DataFrame:
    """Emit the version changes in each micro-batch of feed trades. Use ``update`` output mode.

    A row with ``sign`` 1 is the new latest version of a trade, and one with -1 retracts the version
    it replaces. Duplicates and older versions produce no output, however late they arrive.
    """
    versions = trades.select(*TRADE_KEY, *_VERSION_COLUMNS)
    version_schema = to_arrow_schema(
        versions.select("id", *_VERSION_COLUMNS).schema.toNullable()
    )
    output_schema = versions.select(
        *_SERIES_KEY, *_CHANGE_COLUMNS, lit(1).alias("sign")
    ).schema.toNullable()

    def update_state(key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState):
        before = (
            _deserialize_versions(state.get[0], version_schema)
            if state.exists
            else version_schema.empty_table()
        )
        after = before
        for pdf in pdf_iter:
            incoming = pa.table(
                [pdf[name].to_numpy() for name in version_schema.names],
                schema=version_schema,
            )
            after = _get_latest_versions([after, incoming], ["id"])
        if len(changes := _diff_versions(before, after)):
            state.update((_serialize_versions(after),))
            yield changes.to_pandas(use_threads=False).assign(
                **dict(zip(_SERIES_KEY, key))
            )

    return (
        versions.mapInArrow(_deduplicate_within_partition, versions.schema.toNullable())
        .withColumn("block", shiftright("id", BLOCK_BITS))
        .groupBy(*_SERIES_KEY, "block")
        .applyInPandasWithState(
            update_state, output_schema, "versions binary", "update", "NoTimeout"
        )
    )


def _deduplicate_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop superseded versions map-side, so a heavily repeated trade does not skew the shuffle."""
    buffered_tables, row_count = [], 0
    for batch in batches:
        buffered_tables.append(pa.table(batch))
        if (row_count := row_count + len(batch)) >= COMBINED_ROWS:
            yield from _get_latest_versions(buffered_tables, TRADE_KEY).to_batches()
            buffered_tables, row_count = [], 0
    if row_count:
        yield from _get_latest_versions(buffered_tables, TRADE_KEY).to_batches()


def _get_latest_versions(tables: Iterable[pa.Table], keys: Sequence[str]) -> pa.Table:
    """Return the latest version for each key, sorted by key."""
    rows = pa.concat_tables(tables).combine_chunks()
    rows = rows.sort_by([(name, "ascending") for name in (*keys, *_VERSION_COLUMNS)])
    key_boundaries = [
        np.asarray(pc.not_equal(rows[name][:-1], rows[name][1:])) for name in keys
    ]
    return rows.filter(np.append(np.any(key_boundaries, axis=0), True))


def _diff_versions(before: pa.Table, after: pa.Table) -> pa.Table:
    """Return inserted and retracted versions. ``after`` must contain every id in ``before``."""
    match_indices = np.searchsorted(after["id"].to_numpy(), before["id"].to_numpy())
    matched = after.take(match_indices)
    is_unchanged = np.all(
        [
            np.asarray(pc.equal(before[name], matched[name]))
            for name in _VERSION_COLUMNS
        ],
        axis=0,
    )
    inserted = after.take(np.delete(np.arange(len(after)), match_indices[is_unchanged]))
    retracted = before.filter(~is_unchanged)
    signs = np.repeat(np.int32([1, -1]), [len(inserted), len(retracted)])
    return (
        pa.concat_tables([inserted, retracted])
        .select(_CHANGE_COLUMNS)
        .append_column("sign", pa.array(signs))
    )


def _serialize_versions(versions: pa.Table) -> bytes:
    (batch,) = versions.combine_chunks().to_batches()
    return batch.serialize().to_pybytes()


def _deserialize_versions(serialized: bytes, schema: pa.Schema) -> pa.Table:
    return pa.table(pa.ipc.read_record_batch(pa.py_buffer(serialized), schema))
