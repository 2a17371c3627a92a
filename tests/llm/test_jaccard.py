"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import jaccard
from tallyhouse.llm.components import find_connected_components
from tallyhouse.llm.hashing import mix64
from tallyhouse.llm.jaccard import SimilarityConfig
from tallyhouse.llm.prefixes import COUNT_CELLS, PrefixScheme
from tallyhouse.llm.shingles import ShingleSets
from tests.comparison import sort_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.shuffles import measure_shuffle_bytes

pytestmark = pytest.mark.usefixtures("no_broadcasts")

# Low limits and small blocks let a small corpus exercise token combinations, rings and open tiles.
LOW_LIMIT_SIMILARITY = SimilarityConfig(
    words=2, percent=70, class_limits=(2, 12), block_documents=8
)
RANDOM_COUNTS = np.random.default_rng(0).integers(1, 10, COUNT_CELLS).astype(np.uint32)


def build_shingles(text: str | None, width: int) -> frozenset:
    tokens = (text or "").encode().lower().split()
    starts = range(max(1, len(tokens) - width + 1)) if tokens else ()
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def are_similar(left: frozenset, right: frozenset, percent: int) -> bool:
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def all_links(documents: list[tuple], similarity: SimilarityConfig) -> list[tuple]:
    sets = [
        (doc_id, build_shingles(text, similarity.words))
        for doc_id, text in sorted(documents)
    ]
    pairs = combinations(sets, 2)
    return [
        (high, low)
        for (low, a), (high, b) in pairs
        if are_similar(a, b, similarity.percent)
    ]


def least_reached(nodes, edges) -> dict:
    component_ids = {node: node for node in nodes}
    while any(component_ids[src] != component_ids[dst] for src, dst in edges):
        for src, dst in edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids


@pytest.fixture(scope="module")
def families() -> list[tuple]:
    """Generate near-duplicate clusters with edits up to about the threshold, plus a long chain."""
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "Two Words"]
    for seed, (length, cluster_size) in enumerate(
        [(3, 5), (12, 20), (17, 60), (64, 90), (300, 6)]
    ):
        for _ in range(cluster_size):
            variant = words(length, seed)[: length - rng.randrange(length // 6 + 1)]
            for _ in range(rng.randrange(length // 8 + 2)):
                variant[rng.randrange(len(variant))] = rng.choice(words(9, 99))
            texts.append(" ".join(variant))
    texts += [
        " ".join(words(300, 50)[start : start + 40]) for start in range(0, 200, 5)
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@settings(deadline=None, max_examples=400)
@given(
    st.integers(1, 300),
    st.integers(30, 100),
    st.floats(0, 1),
    st.sampled_from([(), (0,), (0, 0), (1, 5), (3, 6), (9, 9), (1, 2, 3)]),
    st.integers(0, 10**9),
)
def test_sets_at_threshold_share_signature_within_size_bound(
    overlap, percent, split, limits, seed
):
    num_unshared = overlap * 100 // percent - overlap
    tokens = mix64(np.arange(seed, seed + overlap + num_unshared, dtype=np.uint64))
    offset = round(num_unshared * split)
    pair = [np.sort(tokens[: overlap + offset]), np.sort(tokens[offset:])]
    sets = ShingleSets(np.concatenate(pair), np.array([len(pair[0]), 0, len(pair[1])]))
    eligible_signatures = {0: set(), 2: set()}
    for batch in PrefixScheme(percent, limits).signatures(sets, RANDOM_COUNTS):
        for set_index, signature, max_partner_size in zip(
            batch.owner, batch.value, batch.reach
        ):
            if max_partner_size >= sets.sizes[2 - set_index]:
                eligible_signatures[set_index].add(signature)
    assert eligible_signatures[0] & eligible_signatures[2]


@pytest.mark.parametrize("percent", [5, 30, 50, 65, 80, 90, 100])
def test_signature_count_is_linear_in_set_size_at_any_threshold(percent):
    # The largest set that can still match a set in the size tier below 256 tokens.
    size = 255 * 100 // percent
    sets = ShingleSets(
        np.sort(mix64(np.arange(size, dtype=np.uint64))), np.array([size])
    )
    batches = PrefixScheme(percent, (0, 0, 0)).signatures(sets, RANDOM_COUNTS)
    assert 0 < sum(len(batch.value) for batch in batches) < 25 * size


def test_token_combinations_prune_candidates_that_only_share_frequent_tokens():
    rng = np.random.default_rng(0)
    vocabulary = mix64(np.arange(3000, dtype=np.uint64))
    token_sets = [
        np.sort(rng.choice(vocabulary, 100, replace=False)) for _ in range(200)
    ]
    sets = ShingleSets(np.concatenate(token_sets), np.full(200, 100))

    def count_candidates(limits: tuple) -> int:
        batches = PrefixScheme(80, limits).signatures(sets, RANDOM_COUNTS)
        _, counts = np.unique(
            np.concatenate([batch.value for batch in batches]), return_counts=True
        )
        return (counts * (counts - 1) // 2).sum()

    assert (
        count_candidates(())
        > 5 * count_candidates((0,))
        > 25 * count_candidates((0, 0))
    )


@pytest.mark.parametrize(
    ("similarity", "crowded_from"),
    [
        (SimilarityConfig(), 1024),
        (LOW_LIMIT_SIMILARITY, 1024),
        (LOW_LIMIT_SIMILARITY, 20),
    ],
)
def test_groups_match_brute_force(
    spark, monkeypatch, families, similarity, crowded_from
):
    monkeypatch.setattr(jaccard, "CROWDED_FROM", crowded_from)
    component_ids = least_reached(dict(families), all_links(families, similarity))
    expected = [
        (n, len(build_shingles(text, similarity.words)), component_ids[n])
        for n, text in families
    ]
    groups_df = jaccard.find_near_duplicate_groups(
        create_documents_df(spark, families), similarity
    )
    assert rows(groups_df) == sorted(expected)


def test_pairs_and_membership_preserve_all_edges(spark, families):
    edges_df, membership_df = jaccard.find_similar_pairs(
        create_documents_df(spark, families), LOW_LIMIT_SIMILARITY
    )
    representatives = dict(rows(membership_df, "doc_id", "representative"))
    expected_edges = all_links(families, LOW_LIMIT_SIMILARITY)
    degrees = Counter(doc_id for edge in expected_edges for doc_id in edge)
    assert rows(membership_df, "doc_id", "n_links") == [
        (n, degrees[n]) for n in sorted(representatives)
    ]
    endpoints = (sorted(map(representatives.get, edge)) for edge in expected_edges)
    assert rows(edges_df) == sorted(
        {(high, low) for low, high in endpoints if high != low}
    )


def test_large_near_duplicate_cluster_requires_linear_work(spark, monkeypatch):
    original_verify = jaccard._SimilaritySelfJoin.verify
    tile_row_counts = []

    def count_and_verify(join, tiles):
        tile_row_counts.append(tiles.count())
        return original_verify(join, tiles)

    monkeypatch.setattr(jaccard._SimilaritySelfJoin, "verify", count_and_verify)
    documents = [(n, f"{generate_text(100, 1)} {n % 1500}") for n in range(2000)]
    groups_df = jaccard.find_near_duplicate_groups(
        create_documents_df(spark, documents), SimilarityConfig(block_documents=50)
    )
    assert (
        set(rows(groups_df, "component_id")) == {(0,)}
        and sum(tile_row_counts) == 2 * 1500
    )


def test_non_candidate_texts_are_not_shuffled(spark, output):
    # Synthetic data: each text is one long word of random hex digits, so it compresses poorly.
    documents = [(n, random.Random(n).randbytes(10_000).hex()) for n in range(300)]
    documents += [(300, generate_text(200, 1)), (301, generate_text(200, 1) + " again")]
    join = jaccard._SimilaritySelfJoin(
        create_documents_df(spark, documents), SimilarityConfig(), output
    )

    def check_candidates():
        assert rows(join.neighbourhoods(), "doc_id") == [(300,), (301,)]

    assert measure_shuffle_bytes(spark, check_candidates) < 500_000


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    text_a = generate_text(50, 1)
    text_b = generate_text(50, 2)
    long_text = generate_text(150_000, 3)
    documents = [
        (None, text_a),
        (5, text_a),
        (5, text_a),
        (7, text_a),
        (7, text_b),
        (9, text_b),
        (3, None),
    ]
    documents += [(10, long_text), (11, long_text[:-5000])]
    input_df = with_conflicting_columns(
        create_documents_df(spark, documents), "component_id", "repeat"
    )
    assert rows(
        jaccard.find_near_duplicate_groups(input_df), "doc_id", "component_id"
    ) == sort_rows(
        (n, {None: None, 3: 3, 10: 10, 11: 10}.get(n, 5)) for n, _ in documents
    )
    deduped_df = jaccard.drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns and rows(deduped_df, "doc_id") == [
        (None,),
        (3,),
        (5,),
        (10,),
    ]


def test_finds_connected_components_of_long_path_and_large_star(spark, output):
    path = random.Random(0).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])]
    edges += [(999, low) for low in range(500, 900)]
    components_df = find_connected_components(
        spark.createDataFrame(edges, "high long, low long"), output
    )
    component_ids = least_reached({node for edge in edges for node in edge}, edges)
    assert rows(components_df) == sorted(
        item for item in component_ids.items() if item[0] != item[1]
    )
