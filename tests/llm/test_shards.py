"""Tests for the keyed Feistel permutation and shuffled training shards."""

from collections import defaultdict
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tallyhouse.llm import shards
from tallyhouse.llm.feistel import FeistelPermutation
from tallyhouse.llm.shards import ShardLayout, write_shards
from tests.comparison import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import TOKENIZER

LAYOUT = ShardLayout(sequence_length=32, sequences_per_shard=50, pad_id=50_256)
TEXTS = {
    **dict(enumerate(EDGE_CASE_TEXTS)),
    None: "no id",
    50: generate_text(2000, 0),
    51: "twice",
}


def read_shard_files(shard_dir: str) -> list[bytes]:
    return [file.read_bytes() for file in sorted(Path(shard_dir).glob("*.bin"))]


@pytest.fixture(scope="module")
def corpus(spark):
    return with_conflicting_columns(
        create_documents_df(spark, [*TEXTS.items(), (51, "twice")]), "origin", "slot"
    )


@pytest.fixture(scope="module")
def folder(corpus, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("shards") / "with space")
    write_shards(corpus, path, LAYOUT, rereadable=True)
    return path


@given(st.integers(0, 3000), st.text())
def test_permutation_is_bijective_and_round_trips(size, key):
    permutation = FeistelPermutation(size, key)
    indices = np.arange(size)
    assert sorted(permutation.slots(indices)) == list(indices)
    assert list(permutation.numbers(permutation.slots(indices))) == list(indices)


def test_permutation_is_uncorrelated_for_small_and_large_domains():
    indices = np.arange(10_000)
    for size in (10_000, 3 * 10**15):
        slots_a, slots_b = (
            FeistelPermutation(size, key).slots(indices) for key in "ab"
        )
        assert (
            abs(
                np.corrcoef([indices, slots_a, slots_b, np.roll(slots_a, 1)])
                - np.eye(4)
            ).max()
            < 0.04
        )
    with pytest.raises(ValueError):
        FeistelPermutation(5, "a").slots(np.array([5]))


def test_every_document_can_be_decoded_from_shards(spark, folder):
    sequences = np.array(list(shards.stream_sequences(folder)))
    tokens_by_doc = defaultdict(list)
    for doc_id, _, _, length, slot, offset in rows(shards.read_index(spark, folder)):
        tokens_by_doc[doc_id] += sequences[slot, offset : offset + length].tolist()
        sequences[slot, offset : offset + length] = LAYOUT.pad_id
    decoded = {
        key: TOKENIZER.decode(ids, skip_special_tokens=False)
        for key, ids in tokens_by_doc.items()
    }
    assert decoded == {key: (text or "") + "!" for key, text in TEXTS.items()} | {
        51: "twice!" * 2
    }
    assert (sequences == LAYOUT.pad_id).all()
    assert {len(content) for content in read_shard_files(folder)[:-1]} == {50 * 32 * 2}


@pytest.mark.parametrize("first_slot", [0, 49, 50, 123, 10_000])
def test_reading_resumes_at_any_slot(spark, folder, first_slot):
    expected_bytes = b"".join(read_shard_files(folder))[
        first_slot * shards.read_layout(folder).stride :
    ]
    assert (
        b"".join(map(np.ndarray.tobytes, shards.stream_sequences(folder, first_slot)))
        == expected_bytes
    )
    spark_rows = rows(shards.read_sequences(spark, folder, first_slot), "slot", "ids")
    assert b"".join(ids for _, ids in spark_rows) == expected_bytes


def test_shards_depend_on_key_but_not_partitioning(corpus, folder, output):
    write_shards(corpus.repartition(3), f"{output}/same", LAYOUT)
    assert read_shard_files(f"{output}/same") == read_shard_files(folder)
    write_shards(corpus, f"{output}/other", replace(LAYOUT, key="epoch-1"))
    streams = map(shards.stream_sequences, (folder, f"{output}/other"))
    original, reshuffled = (list(map(tuple, stream)) for stream in streams)
    assert original != reshuffled and sorted(original) == sorted(reshuffled)


def test_rejects_existing_output_and_nondeterministic_input(corpus, folder, output):
    with pytest.raises(FileExistsError):
        write_shards(corpus, folder, LAYOUT)
    nondeterministic_df = corpus.withColumn(
        "text", F.current_timestamp().cast("string")
    )
    with pytest.raises(PythonException, match="between two reads"):
        write_shards(nondeterministic_df, output, LAYOUT, rereadable=True)
    assert not Path(output, "manifest.json").exists()
