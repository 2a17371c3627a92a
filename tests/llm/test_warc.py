"""Tests for writing WARC archives and reading them by byte range."""

import gzip
import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tallyhouse.llm.warc import list_captures, read_archives, write_archives
from tallyhouse.llm.warc_format import (
    GZIP_MAGIC,
    CorruptArchiveError,
    encode_record,
    read_records_in_range,
)
from tests.comparison import sort_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    PAGES_SCHEMA,
    generate_text,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("no_broadcasts")


def make_gzip_member(block: bytes, uncompressed: bool = False) -> bytes:
    record = encode_record(
        {"WARC-Type": "resource", "WARC-Record-ID": "<urn:test>"}, block
    )
    return (
        gzip.compress(gzip.decompress(record), compresslevel=0)
        if uncompressed
        else record
    )


def read_blocks_by_range(archive: bytes, split_bytes: int) -> list[bytes]:
    reader = pa.BufferReader(archive)
    offsets = range(0, len(archive), split_bytes)
    return [
        record.block
        for offset in offsets
        for record in read_records_in_range(reader, offset, offset + split_bytes)
    ]


@pytest.mark.parametrize("size", [1, 2, 7, 100, 10_000])
def test_reads_each_record_once_despite_false_boundaries(size):
    # Synthetic payloads that mimic record boundaries: magic bytes, a gzip file and a nested archive.
    false_boundaries = [
        GZIP_MAGIC * 5,
        gzip.compress(b"WARC/ but no record"),
        make_gzip_member(b"inner") * 3,
    ]
    blocks = [
        b"",
        *false_boundaries,
        b"\r\n\r\nWARC/1.1\r\n",
        make_gzip_member(b"last"),
    ]
    assert (
        read_blocks_by_range(
            b"".join(make_gzip_member(block, True) for block in blocks), size
        )
        == blocks
    )


@pytest.mark.parametrize("size", [9_973, 65_536, 1 << 20])
def test_reads_records_spanning_multiple_ranges(size):
    rng = random.Random(0)
    nested_archive = b"".join(make_gzip_member(rng.randbytes(3_000)) for _ in range(60))
    blocks = [b"first", rng.randbytes(300_000), nested_archive, b"last"]
    assert (
        read_blocks_by_range(
            b"".join(make_gzip_member(block, True) for block in blocks), size
        )
        == blocks
    )


@pytest.mark.parametrize("size", [50, 1_000, 1 << 20])
def test_corrupt_archive_raises_error(size):
    rng = random.Random(0)
    archive = b"".join(make_gzip_member(rng.randbytes(200)) for _ in range(12))
    # Simulate corruption with a flipped byte, truncation and trailing garbage.
    flipped = [
        archive[:offset] + bytes([archive[offset] ^ 255]) + archive[offset + 1 :]
        for offset in (0, 1500)
    ]
    for corrupt_archive in (*flipped, archive[:-5], archive + b"junk"):
        with pytest.raises(CorruptArchiveError):
            read_blocks_by_range(corrupt_archive, size)


def test_pages_round_trip_regardless_of_split_size(spark, output):
    large_payload = "é" * 500
    texts = [*EDGE_CASE_TEXTS, generate_text(99_999, 1)]
    pages = [(n, f"http://a.test/{n}", text) for n, text in enumerate(texts)]
    pages += [
        (20, None, large_payload),
        (22, "x\r\ny", large_payload),
        (22, "x\r\ny", large_payload),
        (None, "z", large_payload),
    ]
    archive_dir = f"{output}/with space"
    write_archives(
        with_conflicting_columns(spark.createDataFrame(pages, PAGES_SCHEMA), "digest"),
        archive_dir,
    )
    records_df = read_archives(spark, archive_dir, split_bytes=997)
    assert rows(records_df) == rows(read_archives(spark, archive_dir))
    assert rows(records_df, "page_id", "payload") == sort_rows(
        (n, b"" if n == 20 else (html or "").encode()) for n, _, html in pages
    )
    captures_df = list_captures(records_df).filter("payload_bytes = 1000")
    assert rows(captures_df, "page_id", "record_type", "refers_to", "url") == [
        (None, "response", None, "z"),
        (20, "revisit", 22, "about:blank"),
        *[(22, "response", None, "x%0D%0Ay")] * 2,
    ]
    files = sorted(Path(archive_dir).glob("*.warc.gz"))
    assert sum(
        gzip.decompress(f.read_bytes()).count(b"WARC/1.1\r\n") for f in files
    ) == len(pages)
    files[0].write_bytes(files[0].read_bytes()[:-1])
    with pytest.raises(PythonException, match=files[0].name):
        read_archives(spark, archive_dir).collect()


def test_task_retry_does_not_duplicate_records(spark, output, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})

    def fail_once(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 8 and TaskContext.get().attemptNumber() == 0:
                raise OSError("lost by the test")
            yield batch

    pages_df = spark.range(0, 100, 1, 2).select(
        F.col("id").alias("page_id"),
        F.lit("http://a.test").alias("url"),
        F.lit("x").alias("html"),
    )
    write_archives(pages_df.mapInArrow(fail_once, PAGES_SCHEMA), output)
    assert rows(read_archives(spark, output), "page_id") == [(n,) for n in range(100)]
