"""Tests for WARC round trips and arbitrary byte-range splits. The corruption is simulated."""

import base64
import gzip
import hashlib
import io
import random
from collections import Counter
from pathlib import Path

import pytest

from tests.llm.support import generate_text
from tests.support import rows_of
from tickloom.llm import queries, warc

PAGES_SCHEMA = "page_id long, url string, html string, original string, payload string"


def make_pages_df(spark, rows):
    return spark.createDataFrame(
        [(*row, "x", "y") for row in rows], PAGES_SCHEMA
    ).coalesce(2)


def make_gzip_member(block: bytes, level: int = 6) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: {len(block)}\r\n\r\n".encode()
    return gzip.compress(header + block + b"\r\n\r\n", level)


def read_in_ranges(archive: bytes, range_bytes: int) -> list[bytes]:
    return [
        member.block
        for start in range(0, len(archive), range_bytes)
        for member in warc.iter_members_in_range(
            io.BytesIO(archive), len(archive), start, start + range_bytes
        )
    ]


def test_round_trip_stores_duplicates_as_revisit_records(spark, tmp_path):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, "http://a.example/x y\r\nWARC-Type: warcinfo", "é\r\n\r\nWARC/1.1"),
        (7, None, "é\r\n\r\nWARC/1.1"),
        (None, "u", "é\r\n\r\nWARC/1.1"),
        (-2, "u", None),
        (3, "u", ""),
        (4, "u", long_text),
        (4, "u", long_text),
    ]
    make_pages_df(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    original_ids = [7, None, 7, 3, None, None, None]
    expected = Counter(
        (
            page_id,
            len(payload := (html or "").encode()),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "revisit" if original_id else "response",
            original_id,
        )
        for (page_id, _, html), original_id in zip(rows, original_ids)
    )
    assert Counter(rows_of(queries.warc_round_trip(spark, str(tmp_path)))) == expected


def test_reads_each_record_once_and_keeps_small_duplicate_payloads(spark, tmp_path):
    rows = [
        (n, f"http://a.example/{n}", generate_text(n % 150, n % 150))
        for n in range(300)
    ]
    output_dir = f"{tmp_path}/a b%20c"
    assert warc.write_warc(
        make_pages_df(spark, rows), output_dir, revisit_from_bytes=500
    ) == len(rows)
    records_df = warc.read_warc(spark, output_dir, range_bytes=9_000)
    actual = rows_of(
        records_df.select(warc.parse_page_id("record_id"), "target_uri", "payload")
    )
    assert sorted(actual) == [
        (n, url, None if n < 150 and len(html) >= 500 else html.encode())
        for n, url, html in rows
    ]
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(output_dir).glob("*.gz")
    )
    assert decompressed.count(b"WARC/1.1\r\n") == len(rows)
    with pytest.raises(FileExistsError):
        warc.write_warc(make_pages_df(spark, rows), output_dir)


@pytest.mark.parametrize("step", [97, 5_000, 70_000, 10**7])
def test_gzip_magic_and_nested_archives_in_payloads_are_not_records(step):
    rng = random.Random(1)
    nested_archive = b"".join(make_gzip_member(rng.randbytes(3_000)) for _ in range(50))
    blocks = [
        b"",
        warc.GZIP_MAGIC * 50,
        nested_archive,
        gzip.compress(b"plain"),
        make_gzip_member(b"one"),
        b"last",
    ]
    assert (
        read_in_ranges(
            b"".join(make_gzip_member(block, level=0) for block in blocks), step
        )
        == blocks
    )


@pytest.mark.parametrize("step", [500, 40_000, 10**7])
@pytest.mark.parametrize("at", [5, 41_000, 150_000, -3])
def test_raises_on_corruption_at_any_offset(step, at):
    rng = random.Random(2)
    archive = b"".join(make_gzip_member(rng.randbytes(2_000)) for _ in range(80))
    with pytest.raises(ValueError):
        read_in_ranges(archive[:at] + archive[at:][20:], step)


def test_empty_table(spark, tmp_path):
    assert warc.write_warc(make_pages_df(spark, []), f"{tmp_path}/none") == 0
    assert warc.read_warc(spark, f"{tmp_path}/none").collect() == []
