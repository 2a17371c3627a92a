"""Write pages to compressed WARC archives and read archives of any size in parallel.

Each record is a separate gzip member, which makes the files splittable. A task scans its byte range
for the gzip magic bytes, accepts a candidate only if it decodes to valid WARC headers, and reads
every record that starts inside the range, even if it ends outside it.
"""

import base64
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.functions.columns import row_count
from tallyhouse.llm import storage
from tallyhouse.llm.frames import to_record_batch, null_to_empty
from tallyhouse.llm.warc_format import (
    CorruptArchiveError,
    Record,
    encode_record,
    read_records_in_range,
)
from tallyhouse.operators.joins import salted_join, get_shuffle_partitions
from tallyhouse.sources.scratch import materialise, checkpoint_result, temp_workspace

SPLIT_BYTES = 8 << 20
BATCH_BYTES = 8 << 20

# Payloads smaller than this are not worth deduplicating with a revisit record.
MIN_REVISIT_BYTES = 1000

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
PLACEHOLDER_URL = "about:blank"

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write a WARC record per (``page_id``, ``url``, ``html``) row to a new or empty ``folder``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is written as a response and the others as revisits. Null HTML becomes an empty payload and
    a null URL becomes ``about:blank``. Rows with a null id are always responses. Duplicate rows are
    all written, other columns are ignored, and empty input produces no archives. The ``_SUCCESS``
    marker is written last.
    """
    storage.require_empty_folder(folder)
    captured_at_utc = (captured_at or datetime.now()).astimezone(timezone.utc)
    date = captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ")
    payloads = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce("url", F.lit(PLACEHOLDER_URL)).alias("url"),
        null_to_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            path = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
            with storage.create_file(path) as file:
                for batch in chain([first_batch], batches):
                    file.write(
                        b"".join(
                            _encode_page(date, **page) for page in batch.to_pylist()
                        )
                    )
            yield pa.record_batch({"file": [path]})

    with temp_workspace(pages.sparkSession) as work_dir:
        digests = payloads.select(
            "page_id", "digest", F.length("payload").alias("size")
        )
        digests = materialise(digests, work_dir)
        eligible = digests.where(F.col("size") >= min_revisit_bytes)
        by_digest = eligible.groupBy("digest").agg(
            F.max("page_id").alias("original"), row_count("pages")
        )
        originals = materialise(by_digest.where("pages > 1").drop("pages"), work_dir)
        with_originals = salted_join(
            payloads, originals, "digest", "left", counted=digests
        )
        with_originals.mapInArrow(write_partition, "file string").write.format(
            "noop"
        ).mode("append").save()
    with storage.create_file(f"{folder}/_SUCCESS"):
        pass


def read_archives(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read each record in a folder's ``.warc.gz`` files exactly once, using ``RECORD_SCHEMA``.

    The result does not depend on ``split_bytes``. Missing fields are null, revisits have an empty
    payload, and a folder without archives yields no rows. A corrupt file raises an error that
    includes its path.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
    )
    start_offsets = F.sequence(
        F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes)
    )
    splits = files.where("length > 0").select(
        "path", F.explode(start_offsets).alias("start")
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            yield from _read_split(
                split["path"], split["start"], split["start"] + split_bytes
            )

    return splits.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def list_captures(records: DataFrame) -> DataFrame:
    """Return the size and SHA-1 digest of the full payload for each response and revisit.

    A revisit takes both values from the response it references, and ``refers_to`` holds that
    response's page id. All three are null if the response is not in ``records``.
    """
    with_digests = records.where(
        F.col("record_type").isin("response", "revisit")
    ).withColumns(
        {
            "payload_bytes": F.length("payload").cast("long"),
            "payload_digest": F.sha1("payload"),
        }
    )
    payload_cols = ("payload_bytes", "payload_digest")
    with temp_workspace(records.sparkSession) as work_dir:
        captures = materialise(with_digests.drop("payload"), work_dir)
        responses = captures.where("record_type = 'response'")
        targets = responses.selectExpr(
            "record_id AS refers_to_record", "page_id AS refers_to", *payload_cols
        ).dropDuplicates(["refers_to_record"])
        revisits = captures.where("record_type = 'revisit'").drop(*payload_cols)
        resolved = salted_join(revisits, targets, "refers_to_record", "left", "offset")
        all_captures = responses.unionByName(resolved, allowMissingColumns=True)
        output_cols = (
            "page_id",
            *payload_cols,
            "record_type",
            "refers_to",
            "url",
            "file",
            "offset",
        )
        return checkpoint_result(all_captures.select(*output_cols))


def _encode_page(
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    digest: str,
    original: int | None,
) -> bytes:
    is_revisit = None not in (page_id, original) and page_id != original
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(date, page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(date, original, digest) if is_revisit else None,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = HTTP_HEADER.format(len(payload)).encode()
    return encode_record(fields, http_header if is_revisit else http_header + payload)


def _record_id(date: str, page_id: int | None, digest: str) -> str:
    """Build a deterministic id, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{digest}').urn}>"


def _read_split(path: str, start: int, end: int) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    with storage.open_file(path) as file:
        try:
            for record in read_records_in_range(file, start, end):
                rows.append(_record_to_row(path.rpartition("/")[2], record))
                buffered_bytes += len(record.block)
                if buffered_bytes >= BATCH_BYTES:
                    yield to_record_batch(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        except CorruptArchiveError as error:
            raise CorruptArchiveError(f"{path}: {error}") from None
    yield to_record_batch(rows, RECORD_SCHEMA)


def _record_to_row(file_name: str, record: Record) -> tuple:
    get_field = record.fields.get
    page_id = get_field("page-id")
    return (
        file_name,
        record.offset,
        get_field("warc-type"),
        get_field("warc-record-id"),
        get_field("warc-refers-to"),
        int(page_id) if page_id else None,
        get_field("warc-target-uri"),
        get_field("warc-date"),
        record.payload,
    )
