"""Tests for token encoding, the genetic algorithm and sequence packing."""

from collections import defaultdict
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.encoder import ID_TYPE, Encoder
from tallyhouse.llm.frames import read_table
from tallyhouse.llm.genetic import UNPLACED, Island
from tallyhouse.llm.packing import EvolutionConfig, pack_pieces, pack_documents
from tallyhouse.llm.queries import packed_documents
from tallyhouse.llm.tokens import Vocabulary, vocabulary_path
from tests.comparison import sort_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

TOKENIZER = Tokenizer.from_str(Vocabulary().definition())
ENCODER = Encoder(Vocabulary().definition())
FRAGMENTS = [*" \n\t.,'<1×éß日\u00a0\u0085", "'s", "'ll", "the", "ing", "<|endoftext|>"]


def ids_of(text: str | None, tokenizer: Tokenizer = TOKENIZER) -> bytes:
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, ID_TYPE
    ).tobytes()


def compute_expected_pieces(documents: list[tuple], capacity: int) -> list[tuple]:
    pieces = []
    for doc_id, text in documents:
        ids = np.frombuffer(ids_of(text) + bytes(4), ID_TYPE)
        start = 0
        for piece_index in range(-(-len(ids) // capacity)):
            length = (len(ids) - start - 1) % capacity + 1
            pieces.append(
                (doc_id, piece_index, start, length, crc32(ids[start : start + length]))
            )
            start += length
    return sort_rows(pieces)


def validate_and_count_sequences(packed_df, capacity: int) -> int:
    """Assert that all sequences are contiguous and within ``capacity``, and return their count."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        sequences[sequence_id].append((offset, length or 0))
    for pieces in sequences.values():
        *starts, end = accumulate((length for _, length in pieces), initial=0)
        assert starts == [offset for offset, _ in pieces] and end <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


def create_pieces_df(spark, lengths):
    pieces = [(index // 2, 0, None, length) for index, length in enumerate(lengths)]
    return spark.createDataFrame(
        pieces, "doc_id long, piece int, ids_crc32 long, length long"
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=5)
)
def test_per_word_encoding_matches_reference_tokenizer(texts):
    assert ENCODER.encode(pa.array(["x", *texts])[1:]).to_pylist() == list(
        map(ids_of, texts)
    )


def test_encoder_supports_other_tokenizers_and_special_tokens_as_text():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    definition = Vocabulary(vocabulary_path("word_bpe_49k.json")).definition()
    tokenizer = Tokenizer.from_str(definition)
    expected = [ids_of(text, tokenizer) for text in texts]
    assert Encoder(definition).encode(pa.array(texts)).to_pylist() == expected
    literal_encoder = Encoder(Vocabulary().definition(), specials_as_text=True)
    assert (
        len(literal_encoder.encode(pa.array(["<|endoftext|>"]))[0].as_py())
        > ID_TYPE.itemsize
    )


def test_crossover_injects_donor_bins_and_removes_overlapping_recipient_bins():
    island = Island(np.array([6, 4, 5, 3, 2, 1]), 10, np.random.default_rng(0))
    recipient = np.array([0, 1, 2, 0, 1, 2])
    donor = np.array([0, 0, 1, 1, 2, 2])
    children = {tuple(island.crossover(recipient, donor)) for _ in range(50)}
    unplaced = UNPLACED
    assert children == {
        (1, 1, 0, unplaced, unplaced, 0),
        (unplaced, 0, 1, 1, 0, unplaced),
        (0, 0, 1, 1, unplaced, unplaced),
    }


def test_genetic_algorithm_finds_optimum_that_best_fit_misses(spark):
    # The classic worst case for best-fit decreasing: 11 bins for every 9 in the optimal packing.
    pieces_df = create_pieces_df(
        spark, ([51] * 6 + [27] * 6 + [26] * 6 + [23] * 12) * 4
    )
    greedy_config = EvolutionConfig(
        pool_size=60, islands=1, epochs=1, population=1, children_per_epoch=0
    )
    assert (
        validate_and_count_sequences(pack_pieces(pieces_df, 100, greedy_config), 100)
        == 44
    )
    packed_df = pack_pieces(
        pieces_df, 100, EvolutionConfig(pool_size=60, children_per_epoch=200)
    )
    assert validate_and_count_sequences(packed_df, 100) == 36
    repacked_df = pack_pieces(
        pieces_df.repartition(3),
        100,
        EvolutionConfig(pool_size=60, children_per_epoch=200),
    )
    assert rows(repacked_df) == rows(packed_df)


@pytest.mark.parametrize(
    ("lengths", "pool_size", "fewest"),
    [([25] * 136, 17, 34), ([5] * 16, 4, 1), ([40] * 32, 16, 16)],
    ids=[
        "a piece over in each pool",
        "pools smaller than a sequence",
        "nothing to gain",
    ],
)
def test_merges_partially_filled_sequences_across_pools(
    spark, lengths, pool_size, fewest
):
    pieces_df = create_pieces_df(spark, lengths)
    packed_df = pack_pieces(pieces_df, 100, EvolutionConfig(pool_size=pool_size))
    assert rows(packed_df, *pieces_df.columns) == rows(pieces_df)
    assert validate_and_count_sequences(packed_df, 100) == fewest


def test_packs_all_edge_case_documents(spark):
    documents = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        *[(20, generate_text(9, 1))] * 40,
    ]
    documents += [(21, generate_text(9000, 2)), (22, " a" * 63), (23, " a" * 64)]
    input_df = with_conflicting_columns(create_documents_df(spark, documents), "length")
    packed_df = pack_documents(
        input_df, capacity=64, evolution=EvolutionConfig(pool_size=16)
    )
    assert rows(packed_df, *packed_df.columns[:5]) == compute_expected_pieces(
        documents, 64
    )
    validate_and_count_sequences(packed_df, 64)


def test_handles_edge_case_lengths_and_conflicting_columns(spark):
    packed_df = pack_pieces(
        with_conflicting_columns(
            create_pieces_df(spark, [None, 0, 10, 4, 6]), "offset"
        ),
        10,
    )
    assert validate_and_count_sequences(packed_df, 10) == 2
    assert rows(packed_df, "rank", "row") == [("mine", "mine")] * 5
    with pytest.raises(ValueError, match="outside 0 to 10"):
        pack_pieces(create_pieces_df(spark, [11]), 10)


def test_packing_is_near_optimal_on_sample_data(spark, sample):
    packed_df = packed_documents(spark, sample)
    expected = compute_expected_pieces(
        rows(read_table(spark, sample, "documents"), "doc_id", "text"), 2048
    )
    assert rows(packed_df, *packed_df.columns[:5]) == expected
    assert (
        validate_and_count_sequences(packed_df, 2048)
        <= sum(piece[3] for piece in expected) // 2048 + 2
    )
