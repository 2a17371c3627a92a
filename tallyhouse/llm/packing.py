"""Bin-pack document pieces into as few training sequences as possible.

Pieces are ranked by length and assigned round-robin to pools of bounded size, so every pool has
the same length distribution as the corpus. Each pool is optimised by an island-model grouping
genetic algorithm. Islands run as separate groups, and between epochs a shuffle migrates each
island's best packing to the next island in a ring. Pieces from each pool's least-filled sequences
are then redistributed to fewer pools and repacked recursively, down to a single pool.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.frames import row_as_struct
from tallyhouse.llm.genetic import Island
from tallyhouse.llm.tokens import SEQUENCE_LENGTH, Vocabulary, encode_to_pieces
from tallyhouse.operators.joins import get_shuffle_partitions
from tallyhouse.operators.ranking import with_bucket_offsets
from tallyhouse.sources.scratch import materialise, checkpoint_result, temp_workspace

# Columns that identify a piece. Packing depends on these and the lengths, not on row order.
PIECE_KEY = ("doc_id", "piece", "ids_crc32")

# Buckets used to parallelise ranking of same-length pieces and sequence numbering across pools.
RANK_BUCKETS = 512

# A pool's least-filled bins (at least one) are repacked, up to this fraction of the pool size.
REPACK_FRACTION = 1 / 8


@dataclass(frozen=True)
class EvolutionConfig:
    """Search budget per pool. An island stops early once it reaches the lower bound on bins."""

    pool_size: int = 4096
    islands: int = 3
    epochs: int = 3
    population: int = 4
    children_per_epoch: int = 40
    seed: int = 0


@dataclass(frozen=True)
class _Pools:
    """Round-robin assignment of piece lengths to pools, derived from the length histogram."""

    counts: np.ndarray
    number: int

    def lengths(self, pool: int) -> np.ndarray:
        ranks = np.arange(pool, self.counts.sum(), self.number)
        return np.searchsorted(np.cumsum(self.counts), ranks, side="right")

    def fewest_possible(self, capacity: int) -> int:
        total_length = int(self.counts @ np.arange(len(self.counts)))
        return max(
            -(-total_length // capacity), int(self.counts[capacity // 2 + 1 :].sum())
        )


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary = Vocabulary(),
    capacity: int = SEQUENCE_LENGTH,
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Encode, split and pack documents. See ``encode_to_pieces`` and ``pack_pieces`` for edge cases.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, the checksum ``ids_crc32``,
    ``sequence_id`` and ``offset``. Use ``shards.write_shards`` to write the token ids.
    """
    pieces = encode_to_pieces(documents, vocabulary, capacity)
    return pack_pieces(replace_ids_with_checksum(pieces), capacity, evolution)


def replace_ids_with_checksum(pieces: DataFrame) -> DataFrame:
    """Replace ``ids`` with its CRC32 checksum, since packing does not need the token ids."""
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, both zero-based and without gaps.

    ``pieces`` must have ``length`` and the ``PIECE_KEY`` columns. Other columns pass through, but
    existing ``sequence_id`` and ``offset`` columns are overwritten. Every row is placed, including
    duplicates and rows with null keys. A null length is treated as 0, a length outside 0 to
    ``capacity`` raises ``ValueError``, and empty input returns an empty DataFrame.
    """
    spark = pieces.sparkSession
    wrapped_df = pieces.select(
        row_as_struct(pieces, "sequence_id", "offset").alias("row"),
        F.coalesce("length", F.lit(0)).cast("int").alias("length"),
        F.xxhash64(*PIECE_KEY).alias("lot"),
    )
    with temp_workspace(spark) as work_dir:
        items_df = materialise(wrapped_df, work_dir)
        length_counts = _count_lengths(items_df, capacity)
        ranked_df = _rank_by_length(items_df, length_counts)
        # Full-length pieces rank last and skip the search, since each fills a whole sequence.
        n_short = int(length_counts[:-1].sum())
        n_full = int(length_counts[-1])
        pools = _Pools(length_counts[:-1], -(-n_short // evolution.pool_size))
        placements_df, _ = _assign_sequences(
            spark, pools, capacity, evolution, work_dir
        )
        # Force a sort-merge join. Spark would estimate the size of the placements from the much
        # smaller layouts and broadcast one row per piece.
        packed_df = ranked_df.join(placements_df.hint("merge"), "rank", "left").select(
            "row.*",
            F.coalesce(F.col("sequence") + n_full, F.col("rank") - n_short).alias(
                "sequence_id"
            ),
            F.coalesce("offset", F.lit(0)).alias("offset"),
        )
        return checkpoint_result(packed_df)


def _count_lengths(items_df: DataFrame, capacity: int) -> np.ndarray:
    valid_length = F.when(F.col("length").between(0, capacity), F.col("length"))
    counts = dict(items_df.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have a length outside 0 to {capacity}")
    return np.array([counts.get(length, 0) for length in range(capacity + 1)], np.int64)


def _rank_by_length(items_df: DataFrame, length_counts: np.ndarray) -> DataFrame:
    bucket = F.pmod("lot", F.lit(RANK_BUCKETS))
    n_shorter = F.lit(np.cumsum(length_counts) - length_counts)[F.col("length")]
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("length", "bucket").orderBy("lot")) - 1
    )
    bucketed_df = with_bucket_offsets(items_df, ["length"], bucket, F.lit(1))
    return bucketed_df.select(
        "row", (n_shorter + F.col("before") + rank_in_bucket).alias("rank")
    )


def _assign_sequences(
    spark: SparkSession,
    pools: _Pools,
    capacity: int,
    evolution: EvolutionConfig,
    work_dir: str,
) -> tuple[DataFrame, int]:
    """Return the ``sequence`` and ``offset`` for each ``rank``, and the number of sequences.

    The least-filled bins of all pools are repacked, and the result is used only if it reduces the
    number of sequences.
    """
    layouts_df = materialise(
        _search_packings(spark, pools, capacity, evolution), work_dir
    )
    n_bins, n_fixed = (
        n or 0 for n in layouts_df.agg(F.sum("size"), F.sum("firm")).first()
    )
    if pools.number > 1 and n_bins > pools.fewest_possible(capacity):
        pieces = _explode_pieces(layouts_df, pools, "firm").filter("bin >= firm")
        repack_df = pieces.selectExpr(
            "rank AS row", "int(length) AS length", "xxhash64(rank) AS lot"
        )
        length_counts = _count_lengths(repack_df, capacity)
        # The pool count must decrease even when one bin holds most of a pool's pieces.
        n_pools = min(
            -(-int(length_counts.sum()) // evolution.pool_size), -(-pools.number // 2)
        )
        placements_df, n_new = _assign_sequences(
            spark, _Pools(length_counts, n_pools), capacity, evolution, work_dir
        )
        if n_fixed + n_new < n_bins:
            moved_df = _rank_by_length(repack_df, length_counts).join(
                placements_df.hint("merge"), "rank"
            )
            moved_df = moved_df.selectExpr(
                "row AS rank", f"sequence + {n_fixed} AS sequence", "offset"
            )
            fixed_df = _compute_placements(
                layouts_df.withColumn("size", F.col("firm")), pools
            )
            return fixed_df.union(materialise(moved_df, work_dir)), n_fixed + n_new
    return _compute_placements(layouts_df, pools), n_bins


def _search_packings(
    spark: SparkSession, pools: _Pools, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    """Return each pool's best packing: its bin count and each piece's bin, offset and length.

    Bins are sorted fullest first. The first ``firm`` bins are fixed; the rest may be repacked.
    """

    def run_epoch(populations_df: DataFrame, epoch: int) -> DataFrame:
        def evolve_island(key: tuple, group: pa.Table) -> pa.Table:
            pool, island_id = (part.as_py() for part in key)
            rng = np.random.default_rng([evolution.seed, pool, island_id, epoch])
            island = Island(pools.lengths(pool), capacity, rng)
            parents = (
                _get_sorted_packings(group)
                if epoch
                else island.founders(evolution.population)
            )
            survivors = island.evolve(
                parents, evolution.population, evolution.children_per_epoch
            )
            island_ids = [(island_id + 1) % evolution.islands] + [island_id] * len(
                survivors
            )
            packings = [survivors[0], *survivors]
            return pa.table(
                {
                    "pool": [pool] * len(island_ids),
                    "island": island_ids,
                    "packing": packings,
                }
            )

        # The rows are few but expensive to process, so stop Spark from coalescing the partitions.
        islands = populations_df.repartition(n_partitions, "pool", "island").groupBy(
            "pool", "island"
        )
        return islands.applyInArrow(
            evolve_island, "pool long, island long, packing array<long>"
        )

    def build_layout(key: tuple, group: pa.Table) -> pa.Table:
        lengths = pools.lengths(key[0].as_py())
        best = _sort_bins_by_fill(min(_get_sorted_packings(group), key=np.max), lengths)
        n_bins = best.max() + 1
        n_fixed = n_bins - _count_bins_to_repack(
            best, lengths, capacity, REPACK_FRACTION * evolution.pool_size
        )
        piece_columns = {
            "bin": [best],
            "offset": [_compute_offsets(best, lengths)],
            "length": [lengths],
        }
        return pa.table(
            {"pool": key, "size": [n_bins], "firm": [n_fixed], **piece_columns}
        )

    n_islands = pools.number * evolution.islands
    n_partitions = max(1, min(n_islands, get_shuffle_partitions(spark)))
    populations_df = spark.range(n_islands).selectExpr(
        f"id div {evolution.islands} AS pool", f"id % {evolution.islands} AS island"
    )
    for epoch in range(evolution.epochs):
        populations_df = run_epoch(populations_df, epoch)
    piece_fields = "bin array<long>, offset array<long>, length array<long>"
    schema = f"pool long, size long, firm long, {piece_fields}"
    return populations_df.groupBy("pool").applyInArrow(build_layout, schema)


def _get_sorted_packings(group: pa.Table) -> list[np.ndarray]:
    """Return a group's packings in a deterministic order, independent of the shuffle."""
    return sorted(
        (packing.values.to_numpy() for packing in group["packing"]),
        key=np.ndarray.tobytes,
    )


def _sort_bins_by_fill(packing: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    fill_order = np.argsort(-np.bincount(packing, lengths), kind="stable")
    return np.argsort(fill_order)[packing]


def _count_bins_to_repack(
    packing: np.ndarray, lengths: np.ndarray, capacity: int, max_pieces: float
) -> int:
    """Count trailing bins holding up to ``max_pieces`` in total: at least one, but no full bins."""
    n_within_limit = (np.cumsum(np.bincount(packing)[::-1]) <= max_pieces).sum()
    return min(max(n_within_limit, 1), (np.bincount(packing, lengths) < capacity).sum())


def _compute_offsets(packing: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    by_bin = np.argsort(packing, kind="stable")
    starts = np.cumsum(lengths[by_bin]) - lengths[by_bin]
    offsets = np.empty_like(starts)
    offsets[by_bin] = starts - starts[np.searchsorted(packing[by_bin], packing[by_bin])]
    return offsets


def _compute_placements(layouts_df: DataFrame, pools: _Pools) -> DataFrame:
    """Return ``sequence`` and ``offset`` for each ``rank`` in each pool's first ``size`` bins."""
    bucketed_df = with_bucket_offsets(
        layouts_df, [], F.col("pool") % RANK_BUCKETS, "size"
    )
    offset_in_bucket = F.sum("size").over(
        Window.partitionBy("bucket").orderBy("pool")
    ) - F.col("size")
    numbered_df = bucketed_df.withColumn("first", F.col("before") + offset_in_bucket)
    pieces = _explode_pieces(numbered_df, pools, "first", "size").filter("bin < size")
    return pieces.selectExpr("rank", "first + bin AS sequence", "offset")


def _explode_pieces(
    layouts_df: DataFrame, pools: _Pools, *pool_columns: str
) -> DataFrame:
    """Return one row per piece: ``rank``, ``bin``, ``offset``, ``length`` and ``pool_columns``."""
    exploded = F.posexplode(F.arrays_zip("bin", "offset", "length")).alias(
        "turn", "place"
    )
    rank = F.col("turn").cast("long") * pools.number + F.col("pool")
    return layouts_df.select("pool", *pool_columns, exploded).select(
        rank.alias("rank"), *pool_columns, "place.*"
    )
