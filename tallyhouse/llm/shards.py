"""Read and write token ids as binary shards stored in training order.

A keyed permutation assigns each packed sequence a global slot, and each range of slots is stored
as one file of fixed-size sequences. A trainer reads the files sequentially and resumes by seeking
to a slot. The output folder contains:

- ``shard-000000.bin`` and so on: little-endian ids, with each sequence padded to full length;
- ``index``: a Parquet table with the slot and offset of every piece, for masks and provenance;
- ``manifest.json``: the layout. It is written last, so a folder without it is incomplete.
"""

import json
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import storage
from tallyhouse.llm.encoder import ID_TYPE
from tallyhouse.llm.feistel import FeistelPermutation
from tallyhouse.llm.frames import BatchMap, select_texts
from tallyhouse.llm.packing import (
    EvolutionConfig,
    pack_pieces,
    replace_ids_with_checksum,
)
from tallyhouse.llm.tokens import (
    SEQUENCE_LENGTH,
    Vocabulary,
    make_piece_encoder,
    encode_to_pieces,
)
from tallyhouse.sources.scratch import materialise, temp_workspace

SEQUENCES_PER_READ = 512


@dataclass(frozen=True)
class ShardLayout:
    """On-disk layout of the sequences. The writer sets ``id_type`` and ``n_sequences``."""

    key: str = "epoch-0"
    sequence_length: int = SEQUENCE_LENGTH
    sequences_per_shard: int = 8192
    pad_id: int = 0
    id_type: str = "<u4"
    n_sequences: int = 0

    @property
    def n_shards(self) -> int:
        """The number of shard files. Only the last may be partially filled."""
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """The size of one stored sequence in bytes."""
        return self.sequence_length * np.dtype(self.id_type).itemsize

    def slots_of(self, shard: int) -> range:
        """Return the range of slots stored in a shard."""
        first_slot = shard * self.sequences_per_shard
        return range(
            first_slot, min(first_slot + self.sequences_per_shard, self.n_sequences)
        )


def write_shards(
    documents: DataFrame,
    folder: str,
    layout: ShardLayout = ShardLayout(),
    vocabulary: Vocabulary = Vocabulary(),
    evolution: EvolutionConfig = EvolutionConfig(),
    rereadable: bool = False,
) -> ShardLayout:
    """Encode and pack documents, and write them to an empty ``folder`` in training order.

    The output depends only on the rows and the key, not on row order or partitioning. Token ids
    are shuffled once, and are staged in shared storage until their slots are known. Set
    ``rereadable`` if ``documents`` can be read again in the same order, as with a plain file scan.
    Documents are then encoded twice instead, and the job fails if the two passes differ.

    Null or empty text encodes to just the end token, and long texts span multiple sequences. Null
    ids and duplicate rows are preserved, other columns are ignored, and empty input writes no shards.
    """
    storage.require_empty_folder(folder)
    spark = documents.sparkSession
    sequence_length = layout.sequence_length
    pieces = encode_to_pieces(documents, vocabulary, sequence_length)
    with temp_workspace(spark) as work_dir:
        if rereadable:
            source_df, to_pieces = select_texts(documents), make_piece_encoder(
                spark, vocabulary, sequence_length
            )
        else:
            pieces = materialise(pieces, work_dir)
            source_df, to_pieces = pieces.select("ids"), iter
        location_columns = {
            "origin": F.spark_partition_id(),
            "row": F.monotonically_increasing_id(),
        }
        metadata_df = replace_ids_with_checksum(pieces).withColumns(location_columns)
        packed_df = pack_pieces(metadata_df, sequence_length, evolution)
        layout = replace(
            layout,
            n_sequences=packed_df.agg(F.max("sequence_id") + 1).first()[0] or 0,
            id_type=(
                "<u2" if max(vocabulary.size() - 1, layout.pad_id) < 1 << 16 else "<u4"
            ),
        )
        _write_index(packed_df, folder, layout)
        if layout.n_shards:
            _write_shard_files(
                _with_positions(source_df, to_pieces, folder, layout), folder, layout
            )
    with storage.create_file(f"{folder}/manifest.json") as manifest:
        manifest.write(json.dumps(asdict(layout), indent=2).encode())
    return layout


def read_layout(folder: str) -> ShardLayout:
    """Read the layout from the manifest of a completed output folder."""
    with storage.open_file(f"{folder}/manifest.json") as manifest:
        return ShardLayout(**json.loads(manifest.read()))


def stream_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at ``first_slot``."""
    layout = read_layout(folder)
    for shard in range(first_slot // layout.sequences_per_shard, layout.n_shards):
        for _, block in _read_blocks(folder, layout, shard, first_slot):
            yield from block


def read_sequences(spark: SparkSession, folder: str, first_slot: int = 0) -> DataFrame:
    """Read each sequence's ``slot``, ``sequence_id``, ``shard``, ``byte_offset`` and ``ids``."""
    layout = read_layout(folder)
    permutation = FeistelPermutation(layout.n_sequences, layout.key)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for slots, block in _read_blocks(folder, layout, shard, first_slot):
                shards, rows = np.divmod(slots, layout.sequences_per_shard)
                columns = [
                    slots,
                    permutation.numbers(slots),
                    shards,
                    rows * layout.stride,
                ]
                yield pa.record_batch(
                    [*columns, [ids.tobytes() for ids in block]], names=names
                )

    names = ["slot", "sequence_id", "shard", "byte_offset", "ids"]
    schema = "slot long, sequence_id long, shard long, byte_offset long, ids binary"
    shard_ids = range(first_slot // layout.sequences_per_shard, layout.n_shards)
    return spark.range(
        shard_ids.start, shard_ids.stop, 1, max(1, len(shard_ids))
    ).mapInArrow(read_partition, schema)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index that maps each document piece to its slot and offset."""
    schema = "doc_id long, piece int, start long, length long, slot long, offset long"
    return spark.read.schema(schema).parquet(f"{folder}/index").drop("origin")


def _write_index(packed_df: DataFrame, folder: str, layout: ShardLayout) -> None:
    permutation = FeistelPermutation(layout.n_sequences, layout.key)

    @F.arrow_udf("long")
    def compute_slots(sequence_ids: pa.Array) -> pa.Array:
        return pa.array(permutation.slots(sequence_ids.to_numpy()))

    index_df = packed_df.repartition("origin").withColumn(
        "slot", compute_slots("sequence_id")
    )
    index_df.write.partitionBy("origin").parquet(f"{folder}/index")


def _with_positions(
    source_df: DataFrame, to_pieces: BatchMap, folder: str, layout: ShardLayout
) -> DataFrame:
    """Return each piece's serialised ids and its global token position across all sequences.

    Each task reads its own index partition, since a join would shuffle all ids a second time.
    """

    def add_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_path = f"{folder}/index/origin={TaskContext.get().partitionId()}"
        index = storage.read_int64_columns(
            partition_path, ["row", "ids_crc32", "slot", "offset"]
        )
        index = index.sort_by("row")
        for batch in to_pieces(batches):
            placements = index[: len(batch)]
            index = index[len(batch) :]
            pieces = batch["ids"].to_pylist()
            if list(map(zlib.crc32, pieces)) != placements["ids_crc32"].to_pylist():
                raise RuntimeError("the documents changed or moved between two reads")
            starts = placements["slot"].to_numpy() * layout.sequence_length
            ids = [
                np.frombuffer(ids, ID_TYPE).astype(layout.id_type).tobytes()
                for ids in pieces
            ]
            yield pa.record_batch(
                {"position": starts + placements["offset"].to_numpy(), "ids": ids}
            )
        if len(index):
            raise RuntimeError("documents went missing between two reads")

    return source_df.mapInArrow(add_positions, "position long, ids binary")


def _write_shard_files(pieces: DataFrame, folder: str, layout: ShardLayout) -> None:
    """Write one shard per task. The fixed stride lets pieces be placed by offset without a sort."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        slots = layout.slots_of(shard)
        buffer = np.full(
            len(slots) * layout.sequence_length, layout.pad_id, layout.id_type
        )
        for batch in batches:
            starts = batch["position"].to_numpy() - slots.start * layout.sequence_length
            for start, piece in zip(starts, batch["ids"]):
                ids = np.frombuffer(piece.as_buffer(), layout.id_type)
                buffer[start : start + len(ids)] = ids
        with storage.create_file(_shard_path(folder, shard)) as file:
            file.write(buffer)
        yield pa.record_batch({"shard": [shard]})

    shard = F.expr(
        f"int(position div {layout.sequences_per_shard * layout.sequence_length})"
    )
    partitioned_df = pieces.repartitionById(layout.n_shards, shard)
    partitioned_df.mapInArrow(write_partition, "shard long").write.format("noop").mode(
        "append"
    ).save()


def _read_blocks(
    folder: str, layout: ShardLayout, shard: int, first_slot: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    shard_slots = layout.slots_of(shard)
    with storage.open_file(_shard_path(folder, shard)) as file:
        for start in range(
            max(first_slot, shard_slots.start), shard_slots.stop, SEQUENCES_PER_READ
        ):
            slots = np.arange(start, min(start + SEQUENCES_PER_READ, shard_slots.stop))
            data = file.read_at(
                len(slots) * layout.stride, (start - shard_slots.start) * layout.stride
            )
            ids = np.frombuffer(data, layout.id_type)
            yield slots, ids.reshape(len(slots), layout.sequence_length)


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:06d}.bin"
