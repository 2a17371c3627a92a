"""Tests for temperature-based source mixing."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.mixing import MixTarget, choose_exponent, mix_sources
from tallyhouse.llm.queries import mixed_documents
from tests.comparison import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("no_broadcasts")

SIZES = {"large": 900, "medium": 90, None: 10}
TARGET = MixTarget(entropy=0.8, max_repeats=50, block_tokens=100)
SUMMARY_AGGREGATES = (F.min, F.avg, F.max)


def compute_weights(exponent: float) -> np.ndarray:
    raw_weights = np.array(list(SIZES.values())) ** exponent
    return raw_weights / raw_weights.sum()


@pytest.fixture(scope="module")
def corpus(spark):
    """Create documents of ten tokens each."""
    sources = [source for source, size in SIZES.items() for _ in range(size)]
    return create_documents_df(
        spark,
        [(n, generate_text(9, n), "en", source) for n, source in enumerate(sources)],
    )


@pytest.fixture(scope="module")
def mix(corpus):
    return mix_sources(corpus, TARGET)


def test_exponent_meets_entropy_target_unless_limited_by_max_repeats(spark):
    totals_df = spark.createDataFrame(
        [(size,) for size in SIZES.values()], "source_tokens long"
    )
    weights = compute_weights(choose_exponent(totals_df, TARGET))
    assert -weights @ np.log(weights) == pytest.approx(0.8 * math.log(3), abs=1e-6)
    capped_weights = compute_weights(
        choose_exponent(totals_df, MixTarget(0.8, max_repeats=3, budget=0.5))
    )
    assert 3 - 1e-5 < capped_weights[-1] * 500 / 10 <= 3
    assert choose_exponent(totals_df, MixTarget(1.0, max_repeats=50)) == 0
    assert choose_exponent(totals_df, MixTarget(0.1)) == 1
    with pytest.raises(ValueError):
        MixTarget(max_repeats=1, budget=2)


def test_each_source_meets_token_budget_and_samples_documents_evenly(mix):
    mixed_rows = mix.collect()
    for source, size in SIZES.items():
        source_rows = [row for row in mixed_rows if row.source == source]
        assert (
            abs(
                sum(row.n_tokens for row in source_rows)
                - source_rows[0].source_weight * 10_000
            )
            <= 5.5
        )
        counts = Counter(row.doc_id for row in source_rows)
        assert (
            len(counts) == min(size, len(source_rows))
            and max(counts.values()) - min(counts.values()) <= 1
        )
        assert len({(row.doc_id, row.epoch) for row in source_rows}) == len(source_rows)


def test_positions_interleave_sources_and_reshuffle_same_blocks_each_epoch(mix):
    for _, min_pos, avg_pos, max_pos in rows(
        mix.groupBy("source").agg(*(f("position") for f in SUMMARY_AGGREGATES))
    ):
        assert 0 <= min_pos < 0.2 and 0.35 < avg_pos < 0.65 and 0.8 < max_pos <= 1
    blocks = mix.where("source = 'medium' AND epoch < 2").groupBy("epoch", "position")
    blocks = sorted(blocks.agg(F.sort_array(F.collect_list("doc_id"))).collect())
    first_epoch, second_epoch = (
        [ids for epoch, _, ids in blocks if epoch == n] for n in (0, 1)
    )
    assert (
        len(first_epoch) == 9
        and first_epoch != second_epoch
        and sorted(first_epoch) == sorted(second_epoch)
    )


def test_mix_is_independent_of_partitioning(corpus, mix):
    assert rows(
        mix_sources(corpus.repartition(3), TARGET).drop("source_weight")
    ) == rows(mix.drop("source_weight"))


def test_edge_case_rows_appear_once_in_proportional_mix(spark):
    edge_case_rows = [
        (None, text, None, ("", None)[n % 2])
        for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    input_df = with_conflicting_columns(
        create_documents_df(spark, [*edge_case_rows, (1, generate_text(100_000, 1))]),
        "last",
        "remaining",
    )
    mixed_df = mix_sources(
        input_df.withColumn("epoch", F.lit("old")), MixTarget(entropy=0)
    )
    with_epoch_df = mixed_df.drop("n_tokens", "source_weight", "position")
    assert rows(with_epoch_df) == [(*row, 0) for row in rows(input_df)]
    assert mix_sources(input_df, tokens=F.lit(None)).count() == 0


def test_mixing_uses_no_python_udfs(spark, sample):
    assert not re.search(
        "Python|Pandas|Arrow", get_physical_plan(mixed_documents(spark, sample))
    )
