"""Tests for multiset fingerprints."""

import re

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import fingerprints as fp
from tests.comparison import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)


def of(*paragraphs: str):
    return fp.compute_fingerprint(F.lit("\n".join(paragraphs)))


def test_fingerprint_ignores_order_and_blank_lines_but_not_duplicates_or_edits(spark):
    texts = ["a\nb\nb", "b\n\na\nb\n", "a\nb", "a\nb\nb ", "a\nbb"]
    original, reordered, *others = spark.range(1).select(*map(of, texts)).first()
    assert (
        original == reordered
        and len({tuple(lanes) for lanes in (original, *others)}) == 4
    )


def test_incremental_updates_match_recomputed_fingerprint(spark):
    stored = fp.from_hex(fp.to_hex(of("a", "b", "c")))
    updated = fp.add_to_fingerprint(fp.delete(stored, F.lit("b")), F.lit("d\ne"))
    merged = fp.merge_fingerprints(of("e", "a"), of("c", "d"))
    expected, *actual = (
        spark.range(1).select(of("a", "c", "d", "e"), updated, merged).first()
    )
    assert actual == [expected, expected]


def test_addition_wraps_on_overflow_and_is_reversible(spark):
    max_fingerprint = F.array_repeat(F.lit(fp.MODULUS // 2 - 1).cast("long"), fp.LANES)
    after_add = fp.add_to_fingerprint(max_fingerprint, F.lit("a"))
    after_delete = fp.delete(after_add, F.lit("a"))
    delta, wrapped, restored = (
        spark.range(1).select(of("a"), after_add, after_delete).first()
    )
    half_modulus = fp.MODULUS // 2
    assert wrapped == [(lane - 1) % fp.MODULUS - half_modulus for lane in delta]
    assert restored == [half_modulus - 1] * fp.LANES


def test_similarity_estimates_jaccard_index_of_paragraphs(spark):
    lines = generate_text(12 * 80, 1).splitlines()
    columns = [
        fp.estimate_similarity(of(*lines[:40]), of(*lines[n : n + 40]))
        for n in (0, 4, 20, 40)
    ]
    self_similarity, *estimates = spark.range(1).select(*columns).first()
    assert self_similarity == 1 and estimates == pytest.approx(
        [36 / 44, 20 / 60, 0], abs=0.15
    )
    empty_text_df = spark.range(1).select(
        fp.estimate_similarity(of(), of()), fp.estimate_similarity(of(), of("a"))
    )
    assert tuple(empty_text_df.first()) == (1, 0)


def test_group_fingerprint_matches_fingerprint_of_concatenated_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "one", generate_text(50_000, 1)]
    input_df = with_conflicting_columns(
        create_documents_df(spark, [(None, text, None, None) for text in texts]), "lane"
    )
    fingerprints_df = input_df.withColumn("fingerprint", fp.compute_fingerprint("text"))
    expected_df = spark.range(1).select(F.lit(None), of(*filter(None, texts)))
    assert rows(fp.merge_fingerprints_by_group(fingerprints_df, ["source"])) == rows(
        expected_df
    )
    empty_text_df = fingerprints_df.where("n_chars = 0").select(
        fp.to_hex("fingerprint")
    )
    assert rows(empty_text_df) == [("0" * fp.LANES * fp.LANE_DIGITS,)] * 2
    assert not re.search(
        "Python|Pandas|Arrow",
        get_physical_plan(spark.range(9).select(fp.to_hex(of("a")))),
    )
