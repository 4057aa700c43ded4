"""Incremental line-level deduplication across the documents of a batched corpus.

Hashes of previously seen lines are stored in sorted runs. Each batch is sort-merge anti-joined
against every run: unmatched hashes are written as a new run, and all other lines are duplicates.
Runs are compacted into levels of increasing size, as in an LSM tree (O'Neil et al., 1996), so the
run count is logarithmic in the batch count. All runs share a bucket spec, so the joins never
shuffle them.
"""

import json
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    length,
    lit,
    md5,
    percentile_approx,
    posexplode_outer,
    sequence,
    size,
    split,
    transform,
    unhex,
    when,
)

from tickloom.llm.bucketed import BucketSpec, resolve_bucket_count
from tickloom.llm.keys import row_key
from tickloom.llm.text import ascii_lower, sanitize_text
from tickloom.operators.joins import join_lookup
from tickloom.sources.folders import Folder, StagingFolder
from tickloom.workspace import new_folder, checkpoint_dataframe

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
MIN_CHARS = 20
MIN_DOCS = 3
FANOUT = 4
BATCHES = 6
LINES_PER_BUCKET = 2_000_000

_RUN_SCHEMA = "line_hash binary, doc_id long"
_LINES_SCHEMA = f"{_RUN_SCHEMA}, row_key long, line_no int"
_NULL_ID = -(2**63)


class IndexRun(NamedTuple):
    """A sorted run of hashes first seen in its ``batches``, each with its canonical document ID."""

    level: int
    batches: int
    path: str


def line_hashes(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return a row with a 128-bit hash per normalised line of at least ``min_chars`` code points.

    Lines are normalised by trimming ASCII whitespace and lowercasing ASCII letters.
    """
    doc_id = coalesce(col("doc_id").cast("long"), lit(_NULL_ID)).alias("doc_id")
    return (
        docs.select(
            doc_id, row_key(docs).alias("row_key"), _split_lines().alias("lines")
        )
        .select("doc_id", "row_key", posexplode_outer("lines").alias("line_no", "line"))
        .withColumn("line", btrim("line", lit(ASCII_WHITESPACE)))
        .filter(length("line") >= min_chars)
        .withColumn("line_hash", unhex(md5(ascii_lower(col("line")))))
        .select("line_hash", "doc_id", "row_key", "line_no")
    )


class LineIndex:
    """An index of all ingested lines, persisted in ``folder`` so a later session can resume it.

    A line's canonical document is the one with the highest ID in the first batch containing it.
    Level 0 holds one run per recent batch, and each higher level ``k`` holds one run covering fewer
    than ``fanout ** (k + 1)`` batches. ``buckets`` applies only to a new index. A batch is
    committed when its manifest is written, so an interrupted batch can safely be retried.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: int | None = None,
        fanout: int = FANOUT,
    ):
        if fanout < 2:
            raise ValueError("The fanout must be at least 2")
        self.spark = spark
        self.folder = folder
        self.fanout = fanout
        self._notes = Folder(spark, f"{folder}/batches")
        self._written: dict[str, StagingFolder] = {}
        manifest_names = sorted(
            name for name in self._notes.names() if name.endswith(".json")
        )
        self._batches = [
            json.loads(self._notes.read_note(name)) for name in manifest_names
        ]
        latest_manifest = (
            self._batches[-1] if manifest_names else {"buckets": buckets, "runs": []}
        )
        self.runs = [IndexRun(*run) for run in latest_manifest["runs"]]
        self._layout = BucketSpec(
            _RUN_SCHEMA,
            "line_hash",
            latest_manifest["buckets"] or resolve_bucket_count(spark),
        )

    def add(self, name: str, lines: DataFrame) -> None:
        """Ingest a batch of :func:`line_hashes`, skipping it if ``name`` is already committed.

        ``lines`` is read twice. All rows for a document ID must arrive in the same batch.
        """
        if any(batch["name"] == name for batch in self._batches):
            return
        new_run = self._write_run(self.unseen(lines), level=0, batches=1)
        duplicates_path = StagingFolder(self.spark, f"{self.folder}/repeats").path
        canonical_lines = self.read_run(new_run).hint("merge")
        lines.distinct().join(
            canonical_lines, ["line_hash", "doc_id"], "left_anti"
        ).write.parquet(duplicates_path)

        runs = self._compacted([*self.runs, new_run])
        manifest = {
            "name": name,
            "repeats": duplicates_path,
            "runs": runs,
            "buckets": self._layout.buckets,
        }
        self._notes.add_note(f"{len(self._batches):09}.json", json.dumps(manifest))
        self._batches.append(manifest)
        self.runs = runs
        for path in self._written.keys() - {run.path for run in runs}:
            self._written.pop(path).discard()

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Return each hash in ``lines`` that is not yet indexed, with its highest document ID."""
        # Checkpoint first, or Spark would join before aggregating and send every copy of a line
        # to the same task, causing skew.
        new_hashes = checkpoint_dataframe(
            lines.groupBy("line_hash").agg(F.max("doc_id").alias("doc_id"))
        )
        for run in self.runs:
            new_hashes = new_hashes.join(
                self.read_run(run).hint("merge"), "line_hash", "left_anti"
            )
        return new_hashes

    def read_run(self, run: IndexRun) -> DataFrame:
        """Read one of the index's ``runs`` as a DataFrame."""
        return self._layout.read(self.spark, run.path)

    def surplus(self, min_docs: int = MIN_DOCS) -> DataFrame:
        """Return the duplicates of lines seen in at least ``min_docs`` documents so far."""
        paths = [batch["repeats"] for batch in self._batches]
        duplicates = self.spark.read.schema(_LINES_SCHEMA).parquet(*paths)
        doc_count = (count_distinct("doc_id") + 1).alias("holders")
        frequent_lines = (
            duplicates.groupBy("line_hash")
            .agg(doc_count)
            .filter(col("holders") >= min_docs)
        )
        return join_lookup(
            duplicates,
            checkpoint_dataframe(frequent_lines.select("line_hash")),
            ["line_hash"],
            "left_semi",
        )

    def clean(self, docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
        """Remove :meth:`surplus` lines from documents that have already been added to the index.

        The output format is the same as for :func:`drop_shared_lines`.
        """
        duplicates_by_row = self.surplus(min_docs).groupBy("row_key")
        lines_to_drop = checkpoint_dataframe(
            duplicates_by_row.agg(collect_set("line_no").alias("dropped"))
        )
        keyed_docs = docs.select("doc_id", row_key(docs).alias("row_key"), "text")
        retained_line_nos = array_except(sequence(lit(0), size("lines") - 1), "dropped")
        cleaned_text = array_join(
            transform(retained_line_nos, lambda line_no: get("lines", line_no)), "\n"
        )
        is_unchanged = col("dropped").isNull()
        return (
            join_lookup(keyed_docs, lines_to_drop, ["row_key"], "left")
            .withColumn("lines", _split_lines())
            .select(
                "doc_id",
                when(is_unchanged, sanitize_text("text"))
                .otherwise(cleaned_text)
                .alias("text"),
                size("lines").cast("long").alias("n_lines"),
                when(is_unchanged, 0)
                .otherwise(size("dropped"))
                .cast("long")
                .alias("n_dropped"),
            )
        )

    def _compacted(self, runs: Sequence[IndexRun]) -> list[IndexRun]:
        """Compact the runs if level 0 is full, and return the resulting runs.

        Compaction merges into the first level with capacity for its own and all lower-level runs.
        """
        level, runs_to_merge = 0, [run for run in runs if run.level == 0]
        while (
            batch_count := sum(run.batches for run in runs_to_merge)
        ) >= self.fanout ** (level + 1):
            level += 1
            runs_to_merge = [run for run in runs if run.level <= level]
        if level == 0:
            return list(runs)
        hashes = self.spark.read.schema(_RUN_SCHEMA).parquet(
            *(run.path for run in runs_to_merge)
        )
        return [
            *(run for run in runs if run.level > level),
            self._write_run(hashes, level, batch_count),
        ]

    def _write_run(self, hashes: DataFrame, level: int, batches: int) -> IndexRun:
        folder = StagingFolder(self.spark, f"{self.folder}/level-{level}")
        self._layout.write(
            hashes.repartition(self._layout.buckets, "line_hash"), folder.path
        )
        self._written[folder.path] = folder
        return IndexRun(level, batches, folder.path)


def drop_shared_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_docs: int = MIN_DOCS,
    batches: int = BATCHES,
) -> DataFrame:
    """Deduplicate lines across documents.

    Returns ``doc_id``, the cleaned ``text``, ``n_lines`` and ``n_dropped`` for each input row.
    A line found in at least ``min_docs`` documents is retained only in the one with the highest ID,
    which keeps all its occurrences. The corpus is ingested into a new :class:`LineIndex` in
    ``batches`` ID ranges, in descending order.

    Null or empty text counts as one empty line and yields an empty string. Text with all its lines
    removed also yields an empty string. Texts and lines are never truncated for comparison. Rows
    sharing an ID, including duplicate rows, count as one document; so do all rows with a null ID,
    which sorts lowest. Other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "lines")
    doc_id = col("doc_id").cast("long")
    quantiles = [i / batches for i in range(1, batches + 1)]
    bounds = docs.agg(percentile_approx(doc_id, quantiles)).first()[0] or []
    batch_id = sum(
        ((doc_id <= bound).cast("int") for bound in set(bounds[:-1])), lit(0)
    )

    staging = StagingFolder(spark, folder)
    line_hashes(docs, min_chars).withColumn("batch", batch_id).write.parquet(
        staging.path, partitionBy="batch"
    )
    reader = spark.read.schema(_LINES_SCHEMA)
    bucket_count = math.ceil(reader.parquet(staging.path).count() / LINES_PER_BUCKET)
    index = LineIndex(spark, folder, resolve_bucket_count(spark, bucket_count))
    for partition in (f"batch={i}" for i in range(batches)):
        if staging.exists(partition):
            index.add(partition, reader.parquet(f"{staging.path}/{partition}"))
    staging.discard()
    return index.clean(docs, min_docs)


def _split_lines() -> Column:
    return split(sanitize_text("text"), "\n")
