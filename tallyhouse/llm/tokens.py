"""Tokenise documents and split the token ids into pieces that fit the sequence length."""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from tallyhouse.llm.encoder import ID_TYPE, Encoder
from tallyhouse.llm.frames import (
    BatchMap,
    to_record_batch,
    split_batches_by_bytes,
    select_texts,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 2048

# Bytes of text encoded per batch. Larger batches contain more repeated words but use more memory.
BATCH_BYTES = 6 << 20

PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def vocabulary_path(file_name: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` definition file and the options for encoding documents with it.

    ``path`` defaults to the byte-level vocabulary under ``TOKENIZER_DIR``. If
    ``specials_as_text`` is set, special token strings in the input are encoded as ordinary text.
    """

    path: str | None = None
    end_id: int = 0
    specials_as_text: bool = False

    def definition(self) -> str:
        """Read the tokenizer's JSON definition."""
        return Path(self.path or vocabulary_path(DEFAULT_VOCABULARY)).read_text("utf-8")

    def size(self) -> int:
        """Return one more than the largest token id, including ``end_id``."""
        return 1 + max(
            self.end_id, *Tokenizer.from_str(self.definition()).get_vocab().values()
        )


def encode_to_pieces(
    documents: DataFrame,
    vocabulary: Vocabulary = Vocabulary(),
    max_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenise each full ``text``, append the EOS token, and split if it exceeds ``max_length``.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` token offset, its ``length``
    and its ``ids`` as little-endian 32-bit integers. Only a document's first piece can be shorter
    than ``max_length``. Null or empty text yields one piece containing only the EOS token.
    Null and duplicate document ids are preserved, other columns are ignored, and empty input
    produces empty output.
    """
    encode = make_piece_encoder(documents.sparkSession, vocabulary, max_length)
    return select_texts(documents).mapInArrow(encode, from_arrow_schema(PIECE_SCHEMA))


def make_piece_encoder(
    spark: SparkSession, vocabulary: Vocabulary, max_length: int
) -> BatchMap:
    """Build the batch mapper of ``encode_to_pieces``, for tasks that process the pieces further."""
    definition_broadcast = spark.sparkContext.broadcast(vocabulary.definition())
    eos_bytes = np.array([vocabulary.end_id], ID_TYPE).tobytes()

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches_by_bytes(batches, BATCH_BYTES):
            encoder = encoder or Encoder(
                definition_broadcast.value, vocabulary.specials_as_text
            )
            pieces = [
                (doc_id, *piece)
                for doc_id, ids in zip(
                    batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
                )
                for piece in _split_into_pieces(ids.as_py() + eos_bytes, max_length)
            ]
            yield to_record_batch(pieces, PIECE_SCHEMA)

    return encode_batches


def _split_into_pieces(
    ids: bytes, max_length: int
) -> Iterator[tuple[int, int, int, bytes]]:
    bytes_per_id = ID_TYPE.itemsize
    ends = range(len(ids) // bytes_per_id, 0, -max_length)[::-1]
    for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
        yield piece_index, start, end - start, ids[
            start * bytes_per_id : end * bytes_per_id
        ]
