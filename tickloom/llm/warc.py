"""Write pages to WARC archives and read archives in parallel by byte range.

Each record is a separate gzip member. A read task scans its range for the gzip magic bytes,
validates each candidate by decoding it, and reads every record that starts inside the range, even
if it extends past the end. This makes archives of any size splittable without an index.
"""

import base64
import datetime as dt
import gzip
import hashlib
import io
import itertools
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    regexp_extract,
    sequence,
    sha2,
    substring,
    xxhash64,
)

from tickloom.llm.text import sanitize_text
from tickloom.operators.joins import join_lookup
from tickloom.sources.folders import Folder
from tickloom.workspace import checkpoint_dataframe

GZIP_MAGIC = b"\x1f\x8b\x08"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Upper bound on the size of a deflate stored (uncompressed) block.
STORED_BLOCK_BYTES = 2**16
READ_BYTES = 2**13
BATCH_BYTES = 2**23
RANGES_PER_CORE = 8
MIN_RANGE_BYTES = 2**16
RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


class WarcMember(NamedTuple):
    """A decoded WARC record and its byte offsets in the archive."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes


def write_warc(pages: DataFrame, folder: str, revisit_from_bytes: int = 0) -> int:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, and return the count.

    Identical payloads of at least ``revisit_from_bytes`` are deduplicated: the page with the
    highest id is written as a response and the others as revisit records that refer to it. Null
    HTML becomes an empty payload and a null URL becomes ``about:blank``. Duplicate rows each get a
    record of the same type; a page with a null id is a revisit of a duplicate with a non-null id.
    Other columns are ignored. Empty input produces an empty folder.

    ``folder`` must be new or empty. Each task writes a hidden temporary file and renames it based
    only on its partition id, so task retries are idempotent.
    """
    spark = pages.sparkSession
    if Folder(spark, folder).names():
        raise FileExistsError(f"{folder} is not empty")
    folder = _qualify_path(spark, folder)
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    payloads = pages.select(
        "page_id", "url", sanitize_text("html").cast("binary").alias("payload")
    )
    digest = sha2("payload", 256)
    # Hash the digest into four longs so that lookup rows have a fixed width.
    digest_keys = {
        f"digest_{i}": xxhash64(substring(digest, 16 * i + 1, 16)) for i in range(4)
    }
    hashed = payloads.withColumns(digest_keys)
    originals = checkpoint_dataframe(
        hashed.filter(F.length("payload") >= revisit_from_bytes)
        .groupBy(*digest_keys)
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .filter(col("copies") > 1)
        .drop("copies")
    )
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    writer = partial(_write_partition, folder=folder, crawl=uuid.uuid4().hex, date=now)
    records = join_lookup(hashed, originals, list(digest_keys), "left").drop(
        *digest_keys
    )
    return records.mapInArrow(writer, "n long").agg(F.sum("n")).first()[0] or 0


def read_warc(
    spark: SparkSession, folder: str, range_bytes: int | None = None
) -> DataFrame:
    """Read all ``*.warc.gz`` files in a folder into a DataFrame with ``RECORD_SCHEMA``.

    Each task reads ``range_bytes``. The default targets ``RANGES_PER_CORE`` tasks per core, capped
    at Spark's maximum file partition size. ``payload`` is the untruncated HTTP body, or the whole
    content block for a non-HTTP record. A revisit record has a null payload and takes its digest
    and size from its headers. A corrupt archive raises an error rather than silently losing records.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
    )
    if range_bytes is None:
        num_tasks = RANGES_PER_CORE * spark.sparkContext.defaultParallelism
        bytes_per_task = max(
            MIN_RANGE_BYTES, (files.agg(F.sum("length")).first()[0] or 0) // num_tasks
        )
        max_partition_bytes = (
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        range_bytes = min(bytes_per_task, max_partition_bytes)
    offsets = explode(sequence(lit(0), col("length") - 1, lit(range_bytes)))
    ranges = checkpoint_dataframe(
        files.filter(col("length") > 0).select("path", "length", offsets.alias("start"))
    )
    schema = spark.createDataFrame(RECORD_SCHEMA.empty_table()).schema
    return ranges.repartition(max(1, ranges.count())).mapInArrow(
        partial(_read_ranges, range_bytes=range_bytes), schema
    )


def parse_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id generated by ``write_warc``."""
    return regexp_extract(record_id, r":(-?\d+)>$", 1).try_cast("long")


def iter_members_in_range(
    source: BinaryIO, file_size: int, start: int, end: int
) -> Iterator[WarcMember]:
    """Yield the records that start in ``[start, end)`` of an open archive of ``file_size`` bytes."""
    position = 0
    if start:
        candidates = _find_magic_offsets(source, start, end)
        position = next(
            (
                offset
                for offset in candidates
                if _is_record_chain_start(source, file_size, offset)
            ),
            None,
        )
        if position is None:
            return
    while position < min(end, file_size):
        member = _decode_member(source, position)
        if member is None:
            raise ValueError(f"No WARC record at byte {position}")
        yield member
        position = member.end
    # The reader of the next range would silently skip a record that fails this check.
    if not _is_record_chain_start(source, file_size, position):
        raise ValueError(f"Damaged WARC record at or after byte {position}")


def _find_magic_offsets(source: BinaryIO, start: int, end: int) -> Iterator[int]:
    for offset in range(start, end, READ_BYTES):
        source.seek(offset)
        chunk = source.read(min(READ_BYTES, end - offset) + len(GZIP_MAGIC) - 1)
        if not chunk:
            return
        yield from (offset + match.start() for match in re.finditer(GZIP_MAGIC, chunk))


def _is_record_chain_start(source: BinaryIO, file_size: int, start: int) -> bool:
    """Return whether contiguous valid records from ``start`` reach EOF or outspan a stored block.

    A payload may be a nested archive whose members appear verbatim in an outer stored block.
    These false positives decode successfully, but their chain breaks where the outer block ends.
    """
    position = start
    while position < min(file_size, start + STORED_BLOCK_BYTES):
        member = _decode_member(source, position)
        if member is None:
            return False
        position = member.end
    return True


def _decode_member(source: BinaryIO, start: int) -> WarcMember | None:
    """Decode the gzip member at ``start``.

    Return ``None`` unless it holds exactly one WARC record with a version, a type and a length.
    """
    source.seek(start)
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    content = bytearray()
    while not decompressor.eof:
        chunk = source.read(READ_BYTES)
        try:
            content += decompressor.decompress(chunk)
        except zlib.error:
            return None
        if not chunk or not b"WARC/".startswith(content[:5]):
            return None
    headers, body = _split_headers(bytes(content))
    length = headers.get("content-length", "")
    if (
        "warc-type" not in headers
        or not length.isdecimal()
        or body[int(length) :] != b"\r\n\r\n"
    ):
        return None
    return WarcMember(
        start,
        source.tell() - len(decompressor.unused_data),
        headers,
        body[: int(length)],
    )


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Return a message's headers, keyed by lowercase name, and its body. Skip the start line."""
    head, _, body = message.partition(b"\r\n\r\n")
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split("\r\n")[1:]
    fields = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def _read_ranges(
    batches: Iterator[pa.RecordBatch], range_bytes: int
) -> Iterator[pa.RecordBatch]:
    for file_range in (row for batch in batches for row in batch.to_pylist()):
        filesystem, path = _resolve_filesystem(file_range["path"])
        start = file_range["start"]
        rows = []
        buffered_bytes = 0
        with io.BufferedReader(filesystem.open_input_file(path), 2**20) as source:
            for member in iter_members_in_range(
                source, file_range["length"], start, start + range_bytes
            ):
                rows.append(_member_to_row(file_range["path"], member))
                buffered_bytes += len(member.block) + 2**9
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _member_to_row(path: str, member: WarcMember) -> dict:
    headers = member.headers
    http_headers = {}
    payload = member.block
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, payload = _split_headers(payload)
    if headers["warc-type"] == "revisit":
        content_length = http_headers.get("content-length", "")
        digest = headers.get("warc-payload-digest", "").rpartition(":")[2] or None
        payload = None
        size = int(content_length) if content_length.isdecimal() else None
    else:
        digest, size = _sha1_base32(payload), len(payload)
    header_names = (
        "warc-type",
        "warc-record-id",
        "warc-target-uri",
        "warc-date",
        "warc-refers-to",
    )
    values = (
        path,
        member.start,
        *map(headers.get, header_names),
        digest,
        size,
        payload,
    )
    return dict(zip(RECORD_SCHEMA.names, values))


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, crawl: str, date: str
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in batches for page in batch.to_pylist())
    if (first_page := next(pages, None)) is None:
        return
    filesystem, path = _resolve_filesystem(folder)
    task_context, count = TaskContext.get(), 0
    temp_path = f"{path}/.attempt-{task_context.taskAttemptId()}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as sink:
        for count, page in enumerate(itertools.chain([first_page], pages), 1):
            sink.write(
                gzip.compress(
                    _serialize_record(crawl, date, **page), compresslevel=6, mtime=0
                )
            )
    filesystem.move(temp_path, f"{path}/part-{task_context.partitionId():05}.warc.gz")
    yield pa.record_batch({"n": [count]})


def _serialize_record(
    crawl: str,
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None,
) -> bytes:
    is_revisit = original not in (None, page_id)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_message(
        "HTTP/1.1 200 OK", http_headers, b"" if is_revisit else payload
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<urn:crawl:{crawl}:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{_sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = f"<urn:crawl:{crawl}:{original}>"
    return _serialize_message("WARC/1.1", headers, block + b"\r\n\r\n")


def _serialize_message(start_line: str, headers: dict, body: bytes) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items()),
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + body


def _sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI, using Spark's default file system if the path has no scheme."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    filesystem = hadoop_path.getFileSystem(
        spark.sparkContext._jsc.hadoopConfiguration()
    )
    return filesystem.makeQualified(hadoop_path).toString()


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for an unescaped, Hadoop-style URI."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@"))
