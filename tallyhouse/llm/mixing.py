"""Temperature mixing of sources, in built-in functions only.

A source's weight is its share of the tokens raised to an exponent and normalised: 1 keeps the
natural mix and 0 makes all sources equal. The exponent is found by bisection. Each source then
spends its part of the token budget on passes over its documents. A pass visits blocks of documents
in a keyed random order, and the last pass stops where the budget runs out.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.llm.frames import WORD_PATTERN, null_to_empty, row_as_struct
from tallyhouse.operators.joins import salted_join
from tallyhouse.sources.scratch import materialise, checkpoint_result, temp_workspace

# One pass over the sources evaluates every midpoint that six halvings of the interval can reach.
HALVINGS_PER_PASS = 6
BISECTION_PASSES = 4
TOLERANCE = 1e-12

# A pass goes through the documents in this order. The bucket is the leading bits of the block's
# rank, so that no step of the search for the end of the budget sees many rows of one source.
EPOCH_SORT_COLUMNS = ("bucket", "block_rank", "lot")
BUCKET_BITS = 12


@dataclass(frozen=True)
class MixTarget:
    """What a mix should be like. Where the two goals conflict, the repetition limit wins."""

    # The entropy of the weights, as a share of that of equal weights.
    entropy: float = 1.0
    # How many passes over any one source are acceptable.
    max_repeats: float = 4.0
    # The tokens of the mix, as a multiple of those of the corpus.
    budget: float = 1.0
    # The average size of the blocks that are permuted.
    block_tokens: int = 16_384
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.entropy <= 1 or not 0 < self.budget <= self.max_repeats:
            raise ValueError(
                "the entropy must be from 0 to 1, and the budget within max_repeats"
            )


def word_count(text: ColumnOrName = "text") -> Column:
    """The default measure of a document: its words, and one token that ends it."""
    return F.regexp_count(null_to_empty(text), F.lit(WORD_PATTERN)) + 1


def mix_sources(
    documents: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: ColumnOrName | None = None,
) -> DataFrame:
    """The rows of ``documents``, each as often as the mix uses it, which may be never.

    ``tokens`` measures a document, by default in words. Four columns are added, and replace any
    of the same name: ``n_tokens``, ``source_weight``, the ``epoch`` from 0, and a ``position``
    from 0 to 1. Reading by position keeps blocks together and the sources evenly interleaved.
    A source misses its budget by half a document at most.

    A null source is a source of its own, a null text is empty, and a null or negative measure is
    0. A source without tokens is left out. Rows that are equal in ``doc_id``, ``source`` and
    ``text`` all count, and are used or left together. An empty table gives an empty one.
    """
    measure = F.greatest(word_count() if tokens is None else tokens, F.lit(0))
    keyed = documents.select(
        row_as_struct(
            documents, "n_tokens", "source_weight", "epoch", "position"
        ).alias("row"),
        F.to_json(F.array("source")).alias("source"),
        F.xxhash64(F.lit(target.seed), "doc_id", "text").alias("lot"),
        measure.cast("long").alias("tokens"),
    )
    with temp_workspace(documents.sparkSession) as work:
        sizes = materialise(keyed.drop("row"), work)
        totals = sizes.groupBy("source").agg(F.sum("tokens").alias("source_tokens"))
        budgets = compute_source_budgets(materialise(totals, work), target)
        schedule = budgets.join(
            _find_budget_cutoffs(sizes, budgets, target, work), "source"
        )
        # Once written, its true size is known, and a small one spares the texts a shuffle.
        schedule = checkpoint_result(materialise(schedule, work))

    passes = salted_join(keyed, schedule, "source", spread_by="lot").withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), "full_passes"))
    )
    ordered = _with_epoch_order(passes, F.col("epoch"), target)
    place = F.struct(*EPOCH_SORT_COLUMNS)
    last = F.col("last")
    within_budget = (place < last) | ((place == last) & F.col("takes_last"))
    progress = F.col("epoch") + _epoch_fraction(F.col("block_rank"))
    position = F.try_divide(
        progress, F.col("full_passes") + _epoch_fraction(last["block_rank"])
    )
    return ordered.filter(
        (F.col("epoch") < F.col("full_passes")) | within_budget
    ).select(
        "row.*",
        F.col("tokens").alias("n_tokens"),
        "source_weight",
        "epoch",
        F.coalesce(position, F.lit(0.0)).alias("position"),
    )


def compute_source_budgets(totals: DataFrame, target: MixTarget) -> DataFrame:
    """Add the ``source_weight``, ``full_passes`` and ``remaining`` tokens to ``source_tokens``."""
    totals = totals.filter("source_tokens > 0")
    exponent = choose_exponent(totals, target)
    raised = F.pow("source_tokens", F.lit(exponent))
    all_tokens, all_raised = totals.agg(F.sum("source_tokens"), F.sum(raised)).first()
    budget = F.round(F.col("source_weight") * all_tokens * target.budget).cast("long")
    return (
        totals.withColumn("source_weight", raised / all_raised)
        .withColumn("budget", budget)
        .withColumn("full_passes", F.expr("int(budget div source_tokens)"))
        .withColumn("remaining", F.expr("budget % source_tokens"))
    )


def choose_exponent(totals: DataFrame, target: MixTarget) -> float:
    """The largest exponent that reaches the entropy, raised if need be to limit repetition.

    Both the entropy and the repetition of the smallest source fall as the exponent rises.
    """
    n_sources = totals.count()
    if n_sources < 2:
        return 1.0
    wanted_entropy = target.entropy * math.log(n_sources)

    def is_high_enough(mix: Row) -> bool:
        is_within_limit = mix.repeats * target.budget <= target.max_repeats + TOLERANCE
        return is_within_limit and mix.entropy <= wanted_entropy + TOLERANCE

    return _bisect(
        lambda exponents: list(
            map(is_high_enough, _evaluate_exponents(totals, exponents))
        )
    )


def _bisect(holds_at: Callable[[list[float]], list[bool]]) -> float:
    """The least number from 0 to 1 from which on a condition holds, or else 1."""
    low, high, steps = 0.0, 1.0, 1 << HALVINGS_PER_PASS
    for _ in range(BISECTION_PASSES):
        points = [low + (high - low) * step / steps for step in range(steps)]
        first = [*holds_at(points), True].index(True)
        if first == 0:
            return low
        low, high = points[first - 1], [*points, high][first]
    return high


def _evaluate_exponents(totals: DataFrame, exponents: list[float]) -> list[Row]:
    """For each exponent, the entropy and the most passes over a source in a corpus-sized mix."""
    size = F.col("source_tokens")
    raised = F.pow(size, "exponent")
    entropy = F.log(F.sum(raised)) - F.sum(raised * F.log(raised)) / F.sum(raised)
    repeats = F.max(raised / size) * F.sum(size) / F.sum(raised)
    mixes = totals.select(size, F.explode(F.lit(exponents)).alias("exponent")).groupBy(
        "exponent"
    )
    return sorted(
        mixes.agg(entropy.alias("entropy"), repeats.alias("repeats")).collect()
    )


def _with_epoch_order(rows: DataFrame, epoch: Column, target: MixTarget) -> DataFrame:
    block = F.pmod("lot", F.ceil(F.col("source_tokens") / target.block_tokens))
    ranked = rows.withColumn(
        "block_rank", F.xxhash64(F.lit(target.seed), "source", epoch, block)
    )
    return ranked.withColumn("bucket", F.shiftright("block_rank", 64 - BUCKET_BITS))


def _find_budget_cutoffs(
    sizes: DataFrame, budgets: DataFrame, target: MixTarget, work: str
) -> DataFrame:
    """Where each source's budget ends: first in which bucket, then block, then document."""
    rows = salted_join(sizes, budgets, "source", spread_by="lot")
    ordered = _with_epoch_order(rows, F.col("full_passes"), target)
    rows = materialise(
        ordered.select("source", *EPOCH_SORT_COLUMNS, "tokens", "remaining"), work
    )
    for level in EPOCH_SORT_COLUMNS[:-1]:
        ends = _find_cutoff_step(rows, level).select("source", level, "remaining")
        narrowed = rows.drop("remaining").join(ends, ["source", level])
        rows = materialise(narrowed, work)
    return _find_cutoff_step(rows, *EPOCH_SORT_COLUMNS).select(
        "source",
        F.struct(*EPOCH_SORT_COLUMNS).alias("last"),
        (2 * F.col("remaining") >= F.col("tokens")).alias("takes_last"),
    )


def _find_cutoff_step(rows: DataFrame, *order: str) -> DataFrame:
    """The step of each source in which its remaining tokens run out, and how many reach it."""
    steps = rows.groupBy("source", "remaining", *order).agg(
        F.sum("tokens").alias("tokens")
    )
    spent = F.sum("tokens").over(Window.partitionBy("source").orderBy(*order)) - F.col(
        "tokens"
    )
    reached = steps.withColumn("remaining", F.col("remaining") - spent)
    return reached.filter("remaining >= 0 AND remaining < tokens")


def _epoch_fraction(rank: Column) -> Column:
    """How far through a pass a block's rank lies."""
    return rank / 2.0**64 + 0.5
