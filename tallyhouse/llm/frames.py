"""DataFrame and Arrow helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A function that transforms the record batches of one partition.
BatchMap = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return documents.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )


def row_as_struct(df: DataFrame, *exclude: str) -> Column:
    """Pack columns not in ``exclude`` into a struct to avoid collisions with temporary columns."""
    names = [
        name.replace("`", "``") for name in df.columns if name.lower() not in exclude
    ]
    return F.struct(*(f"`{name}`" for name in names))


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds under ``max_bytes`` of ``text``, not counting its last row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
        )
        yield from (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def to_record_batch(rows: Sequence[tuple | dict], schema: pa.Schema) -> pa.RecordBatch:
    """Convert tuples or dicts to an Arrow record batch that a task can return to Spark."""
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))
