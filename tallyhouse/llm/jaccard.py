"""Exact Jaccard similarity self-join on word shingles, and near-duplicate grouping built on it.

1. The first pass counts shingle frequencies and finds exact duplicates (identical shingle sets).
2. The second pass generates each document's token-combination prefix signatures (``prefixes``).
3. Documents that share a signature and pass the length and positional filters become
   candidates. Candidates are grouped into neighbourhoods rather than expanded into pairs.
4. Each neighbourhood is split into blocks, which are verified one pair at a time (``tiles``).

When grouping, the blocks of a large neighbourhood are first verified in a ring. Members of the
largest resulting component need no further comparison with each other, so the cost of a large
cluster of near-duplicates is linear.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import row_count
from tallyhouse.llm.components import find_connected_components
from tallyhouse.llm.frames import split_batches_by_bytes, select_texts
from tallyhouse.llm.prefixes import COUNT_CELLS, PrefixScheme, get_count_cells
from tallyhouse.llm.shingles import build_shingle_sets
from tallyhouse.llm.tiles import build_adjacency_matrix, find_spanning_pairs
from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.sieve import bloom_filter_join
from tallyhouse.sources.scratch import materialise, checkpoint_result, temp_workspace

BATCH_BYTES = 4 << 20

# The shingle count table is split into this many slices, which are summed in parallel.
COUNT_SLICES = 1024

# Signatures whose estimated frequency exceeds the typical one by this much are treated as hot
# keys and are not sorted in a single task.
CROWDED_FROM = 1024

# Approximate number of shingles per block, regardless of document length.
BLOCK_SHINGLES = 1 << 19

# A ring of up to this many blocks already covers every pair of blocks.
MAX_FULLY_CONNECTED_RING = 3


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings. Documents match when their Jaccard similarity is at least ``percent``.

    ``words`` is the shingle length. The other fields only affect performance: ``class_limits``
    sets the frequency limits for using shingles singly, in pairs and so on, and
    ``block_documents`` is the approximate number of documents per verification block.
    """

    words: int = 5
    percent: int = 80
    class_limits: tuple[int, ...] = PrefixScheme.class_limits
    block_documents: int = 768

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be from 1 to 100"
            )


def find_near_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (smallest connected id).

    Texts are split on ASCII whitespace, with A-Z lowercased, and are never truncated. A text
    shorter than the shingle length forms one shingle. Shingles are compared as 64-bit hashes.
    Null texts and texts without words match nothing. Rows with a null id are excluded from
    matching and get a null component. Rows that share an id are all returned and are treated as
    one node. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    with temp_workspace(documents.sparkSession) as work_dir:
        self_join = _SimilaritySelfJoin(documents, config, work_dir)
        members = self_join.neighbourhoods()
        edges = self_join.verify(_build_ring_tiles(members)).union(self_join.aliases())
        roots = find_connected_components(
            materialise(edges.distinct(), work_dir), work_dir
        )
        large_neighbourhoods = members.filter(
            F.col("blocks") > MAX_FULLY_CONNECTED_RING
        )
        if not large_neighbourhoods.isEmpty():
            extra_edges = self_join.verify(
                _build_unresolved_tiles(
                    _flag_largest_component(large_neighbourhoods, roots, work_dir),
                    work_dir,
                )
            )
            roots = find_connected_components(
                materialise(extra_edges.union(roots).distinct(), work_dir), work_dir
            )
        classes = self_join.classes.withColumnRenamed("representative", "node")
        with_roots = salted_join(classes, roots, "node", "left", "doc_id")
        component_id = F.coalesce("root", "node").alias("component_id")
        return checkpoint_result(
            with_roots.select("doc_id", "n_shingles", component_id)
        )


def find_similar_pairs(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and each document's ``representative``.

    Each pair holds a ``high`` and a ``low`` representative id. Each document also gets
    ``n_links``, the number of other rows it matches, including exact duplicates. The number of
    pairs is quadratic in cluster size, so prefer ``find_near_duplicate_groups`` when only groups
    are needed. Both functions handle edge cases the same way.
    """
    with temp_workspace(documents.sparkSession) as work_dir:
        self_join = _SimilaritySelfJoin(documents, config, work_dir)
        tiles = _build_unresolved_tiles(
            self_join.neighbourhoods().withColumn("is_settled", F.lit(False)), work_dir
        )
        edges = materialise(
            self_join.verify(tiles, every_link=True).distinct(), work_dir
        )
        return checkpoint_result(edges), checkpoint_result(
            _with_link_counts(self_join.classes, edges)
        )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per group, the one with the smallest ``doc_id``, and all rows with a null id."""
    groups = find_near_duplicate_groups(documents, config)
    canonical_docs = documents.join(
        groups.filter("doc_id = component_id"), "doc_id", "left_semi"
    )
    wrapped = canonical_docs.select(F.struct("*").alias("row"), "doc_id")
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.xxhash64("row.text"))
    )
    deduplicated = (
        wrapped.withColumn("repeat", row_number).filter("repeat = 1").select("row.*")
    )
    return documents.filter("doc_id IS NULL").unionByName(deduplicated)


class _SimilaritySelfJoin:
    """The join stages that need the document texts. The constructor runs the first pass."""

    def __init__(self, documents: DataFrame, config: SimilarityConfig, work_dir: str):
        self.similarity, self.work = config, work_dir
        self.texts = select_texts(documents)
        schema = (
            "doc_id long, n_shingles long, digest binary, slice long, counts binary"
        )
        stats = self.texts.mapInArrow(
            partial(_compute_shingle_stats, config.words), schema
        )
        stats = materialise(stats, work_dir)
        self.counts = _merge_count_slices(
            stats.filter("slice IS NOT NULL").select("slice", "counts")
        )
        self.classes = materialise(
            _with_representatives(stats.filter("slice IS NULL")), work_dir
        )

    def aliases(self) -> DataFrame:
        """Return edges that merge rows with the same id but different texts into one node."""
        min_representative = F.min("representative").alias("low")
        id_counts = self.classes.groupBy("doc_id").agg(
            min_representative, row_count("n")
        )
        duplicate_ids = salted_join(self.classes, id_counts.filter("n > 1"), "doc_id")
        pairs = duplicate_ids.selectExpr(
            "explode(array(doc_id, representative)) AS high", "low"
        )
        return pairs.filter("high > low")

    def neighbourhoods(self) -> DataFrame:
        """Return texts keyed by ``pivot``, so that any two similar representatives share one."""
        candidates = self._candidates()
        # Near-duplicates share many signatures, whose pivots are also near-duplicates. Merge each
        # neighbourhood into the first one that contains its pivot to avoid redundant verification.
        merge_targets = candidates.groupBy(F.col("member").alias("pivot")).agg(
            F.min("pivot").alias("host")
        )
        merged = salted_join(
            candidates, merge_targets, "pivot", spread_by="member"
        ).selectExpr("host.doc_id AS pivot", "member.doc_id", "member.size")
        representatives = self.classes.filter("doc_id = representative")
        members = merged.join(representatives, "doc_id", "left_semi").distinct()
        min_weight = F.lit(1 / self.similarity.block_documents)
        weight = F.least(
            F.greatest(F.col("size") / BLOCK_SHINGLES, min_weight), F.lit(1.0)
        )
        members = materialise(
            members.select("pivot", "doc_id", weight.alias("weight")), self.work
        )
        sizes = members.groupBy("pivot").agg(
            _count_blocks("weight").alias("blocks"), row_count("n")
        )
        with_sizes = salted_join(
            members, sizes.filter("n > 1").drop("n"), "pivot", spread_by="doc_id"
        )
        with_sizes = materialise(with_sizes, self.work)
        # Most documents are not candidates, so filter out their texts before the shuffle.
        texts = bloom_filter_join(self.texts, with_sizes, ["doc_id"])
        return materialise(with_sizes.join(texts, "doc_id").distinct(), self.work)

    def verify(self, tiles: DataFrame, every_link: bool = False) -> DataFrame:
        """Return pairs that span each tile's components, or all similar pairs if ``every_link``."""
        words = self.similarity.words
        percent = self.similarity.percent

        def verify_tile(tile: pa.Table) -> pa.Table:
            adjacency = build_adjacency_matrix(
                build_shingle_sets(tile["text"].combine_chunks(), words), percent
            )
            pair_indices = (
                np.nonzero(np.tril(adjacency))
                if every_link
                else find_spanning_pairs(adjacency)
            )
            pair_ids = tile["doc_id"].to_numpy()[np.array(pair_indices)]
            return pa.table({"high": pair_ids.max(axis=0), "low": pair_ids.min(axis=0)})

        grouped = tiles.select("pivot", "tile.*", "doc_id", "text").groupBy(
            "pivot", "one", "other"
        )
        return grouped.applyInArrow(verify_tile, "high long, low long").filter(
            "high > low"
        )

    def _candidates(self) -> DataFrame:
        """Return each ``member`` of a candidate run, with the run's first member as ``pivot``.

        Documents that share a signature are sorted by size, and a new run starts when a size
        exceeds the ``reach`` of every preceding document. A hot signature forms a single run,
        computed with an aggregation to avoid skew.
        """
        signatures = self._signatures().withColumn(
            "alone", F.expr("if(is_crowded, doc_id, NULL)")
        )
        member = F.struct("size", "doc_id").alias("member")
        signature_window = Window.partitionBy("signature", "alone").orderBy(
            "size", "doc_id"
        )
        window_up_to = partial(signature_window.rowsBetween, Window.unboundedPreceding)
        starts_run = F.col("size") > F.coalesce(
            F.max("reach").over(window_up_to(-1)), F.lit(0)
        )
        pivot = F.last(F.when(F.col("starts_run"), member), True).over(window_up_to(0))
        runs = signatures.withColumn("starts_run", starts_run).withColumn(
            "pivot", pivot
        )
        hot_signature = F.when(F.col("is_crowded"), F.col("signature")).alias("crowd")
        runs = runs.filter("is_crowded OR NOT starts_run").select(
            hot_signature, "pivot", member
        )
        runs = materialise(runs, self.work)

        hot_members = runs.filter("crowd IS NOT NULL").drop("pivot")
        hot_pivots = hot_members.groupBy("crowd").agg(F.min("member").alias("pivot"))
        hot_pairs = salted_join(hot_members, hot_pivots, "crowd", spread_by="member")
        pairs = (
            runs.filter("crowd IS NULL")
            .unionByName(hot_pairs)
            .filter("pivot != member")
        )
        with_pivots = pairs.select(
            "pivot", F.explode(F.array("pivot", "member")).alias("member")
        )
        return materialise(with_pivots.distinct(), self.work)

    def _signatures(self) -> DataFrame:
        words = self.similarity.words
        scheme = PrefixScheme(self.similarity.percent, self.similarity.class_limits)
        broadcast_counts = self.texts.sparkSession.sparkContext.broadcast(self.counts)
        hot_threshold = CROWDED_FROM + 2 * self.counts.mean()

        def generate_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_bytes(batches, BATCH_BYTES):
                shingle_sets = build_shingle_sets(batch["text"], words)
                for signatures in scheme.signatures(
                    shingle_sets, broadcast_counts.value
                ):
                    columns = {
                        "signature": signatures.value.view(np.int64),
                        "doc_id": batch["doc_id"].take(signatures.owner),
                        "size": shingle_sets.sizes[signatures.owner],
                        "reach": signatures.reach,
                        "is_crowded": signatures.count > hot_threshold,
                    }
                    yield pa.record_batch(columns)

        schema = (
            "signature long, doc_id long, size long, reach long, is_crowded boolean"
        )
        return self.texts.filter("doc_id IS NOT NULL").mapInArrow(
            generate_signatures, schema
        )


def _compute_shingle_stats(
    words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per document, then one per non-empty slice of the task's shingle counts."""
    column_names = ["doc_id", "n_shingles", "digest", "slice", "counts"]
    counts = np.zeros(COUNT_CELLS, np.uint32)
    for batch in split_batches_by_bytes(batches, BATCH_BYTES):
        shingle_sets = build_shingle_sets(batch["text"], words)
        np.add.at(counts, get_count_cells(shingle_sets.hashes), np.uint32(1))
        digests = [
            xxhash.xxh3_128_digest(hashes)
            for hashes in np.split(shingle_sets.hashes, shingle_sets.starts[1:])
        ]
        null_columns = [
            pa.nulls(len(batch), dtype) for dtype in (pa.int64(), pa.binary())
        ]
        yield pa.record_batch(
            [batch["doc_id"], shingle_sets.sizes, digests, *null_columns],
            names=column_names,
        )
    slices = counts.reshape(COUNT_SLICES, -1)
    if (slice_ids := np.flatnonzero(slices.any(axis=1))).size:
        compressed = [
            pa.compress(slices[slice_id], "zstd", asbytes=True)
            for slice_id in slice_ids
        ]
        null_columns = [
            pa.nulls(len(slice_ids), dtype)
            for dtype in (pa.int64(), pa.int64(), pa.binary())
        ]
        yield pa.record_batch(
            [*null_columns, slice_ids, compressed], names=column_names
        )


def _merge_count_slices(slices: DataFrame) -> np.ndarray:
    slice_size = COUNT_CELLS // COUNT_SLICES

    def sum_slice_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(slice_size, np.int64)
        for blob in (blob for batch in batches for blob in batch["counts"]):
            total += np.frombuffer(
                pa.decompress(blob.as_buffer(), 4 * slice_size, "zstd"), np.uint32
            )
        saturated = total.clip(max=np.iinfo(np.uint32).max).astype(np.uint32)
        yield pa.record_batch({"slice": key, "counts": [saturated.tobytes()]})

    counts = np.zeros((COUNT_SLICES, slice_size), np.uint32)
    for slice_id, total in (
        slices.groupBy("slice").applyInArrow(sum_slice_counts, slices.schema).collect()
    ):
        counts[slice_id] = np.frombuffer(total, np.uint32)
    return counts.ravel()


def _with_representatives(doc_stats: DataFrame) -> DataFrame:
    """Add ``representative``, the smallest id with the same shingle set (own id if it is empty)."""
    min_ids = (
        doc_stats.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("least"))
    )
    return salted_join(doc_stats, min_ids, "digest", "left", "doc_id").selectExpr(
        "doc_id", "n_shingles", "if(least < doc_id, least, doc_id) AS representative"
    )


def _with_link_counts(classes: DataFrame, edges: DataFrame) -> DataFrame:
    class_sizes = classes.groupBy(F.col("representative").alias("partner")).agg(
        row_count("rows")
    )
    symmetric_edges = edges.selectExpr(
        "stack(2, high, low, low, high) AS (representative, partner)"
    )
    neighbours = symmetric_edges.union(class_sizes.select("partner", "partner"))
    neighbour_sizes = salted_join(
        neighbours, class_sizes, "partner", spread_by="representative"
    )
    link_counts = neighbour_sizes.groupBy("representative").agg(
        (F.sum("rows") - 1).alias("n_links")
    )
    with_counts = salted_join(classes, link_counts, "representative", "left", "doc_id")
    return with_counts.select(
        *classes.columns, F.zeroifnull("n_links").alias("n_links")
    )


def _count_blocks(weight: Column | str) -> Column:
    """Return the number of blocks needed. Summing decimals makes the result order-independent."""
    return F.ceil(F.sum(F.coalesce(weight, F.lit(0.0)).cast("decimal(10, 9)"))).cast(
        "long"
    )


def _tile_key(block_a: Column, block_b: Column) -> Column:
    return F.struct(
        F.least(block_a, block_b).alias("one"),
        F.greatest(block_a, block_b).alias("other"),
    )


def _build_ring_tiles(members: DataFrame) -> DataFrame:
    """Pair each block with the previous and next blocks in the ring."""
    block_id = F.pmod(F.xxhash64("doc_id"), "blocks")
    tiles = (
        _tile_key(block_id, F.pmod(block_id + offset, "blocks")) for offset in (-1, 1)
    )
    return members.withColumn("tile", F.explode(F.array_distinct(F.array(*tiles))))


def _flag_largest_component(
    members: DataFrame, roots: DataFrame, work_dir: str
) -> DataFrame:
    """Set ``is_settled`` for members known to be in their neighbourhood's largest component."""
    with_roots = members.join(roots, F.col("doc_id") == F.col("node"), "left")
    with_roots = materialise(
        with_roots.withColumn("root", F.coalesce("root", "doc_id")), work_dir
    )
    component_sizes = with_roots.groupBy("pivot", "root").count()
    largest = component_sizes.groupBy("pivot").agg(
        F.max(F.struct("count", "root"))["root"].alias("largest")
    )
    with_largest = salted_join(with_roots, largest, "pivot", spread_by="doc_id")
    return with_largest.withColumn("is_settled", F.col("root") == F.col("largest"))


def _build_unresolved_tiles(members: DataFrame, work_dir: str) -> DataFrame:
    """Pair each block of unresolved members (``is_settled`` is false) with every other block."""
    members = materialise(
        members.select("pivot", "doc_id", "text", "weight", "is_settled"), work_dir
    )
    is_settled = F.col("is_settled")
    weight = F.col("weight")
    block_counts = members.groupBy("pivot").agg(
        _count_blocks(F.when(~is_settled, weight)).alias("open"),
        _count_blocks(F.when(is_settled, weight)).alias("settled"),
    )
    n_unresolved = F.col("open")
    n_blocks = F.col("open") + F.col("settled")
    doc_hash = F.xxhash64("doc_id")
    block_id = F.when(is_settled, n_unresolved + F.pmod(doc_hash, "settled")).otherwise(
        F.pmod(doc_hash, n_unresolved)
    )
    partner_ids = F.sequence(
        F.lit(0), F.when(is_settled, n_unresolved).otherwise(n_blocks) - 1
    )
    # Every tile also compares documents within a block, so only a lone block needs a self-pair.
    partner_ids = F.when(n_blocks > 1, F.array_remove(partner_ids, block_id)).otherwise(
        partner_ids
    )
    with_counts = salted_join(
        members, block_counts.filter("open > 0"), "pivot", spread_by="doc_id"
    )
    return with_counts.withColumn("partner", F.explode(partner_ids)).withColumn(
        "tile", _tile_key(block_id, F.col("partner"))
    )
