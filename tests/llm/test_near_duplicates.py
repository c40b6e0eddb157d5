"""Tests for MinHash sketch properties, and for near-duplicate grouping against brute force."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from lotledger.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from lotledger.llm.sketches import choose_band_width, compute_minhash_sketches
from lotledger.llm.stars import find_component_roots
from lotledger.session import session_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_documents_with_ids,
    generate_words,
    mutate_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_multiset, create_df


def smallest_of_each(num_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    roots = list(range(num_nodes))
    for src, dst in edges:
        min_root, max_root = sorted([roots[src], roots[dst]])
        roots = [min_root if root == max_root else root for root in roots]
    return roots


def brute_force_deduplicate(texts: list[str | None], threshold: Fraction) -> set[tuple]:
    shingle_sets = []
    for text in texts:
        words = [word.encode().lower() for word in split_words(text)]
        shingle_sets.append(
            {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, bool(words)))
            }
        )
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right))
        and overlap >= threshold * (len(left) + len(right) - overlap)
    ]
    roots = smallest_of_each(len(texts), edges)
    return {(i, len(shingle_sets[i]), root, root == i) for i, root in enumerate(roots)}


@pytest.mark.parametrize("shared, own", [(2, 1), (30, 5), (1500, 750)])
def test_minhash_estimates_jaccard_similarity(shared, own):
    num_pairs = 300
    similarity = shared / (shared + 2 * own)
    shingles = np.random.default_rng(0).integers(
        0, 2**63, (num_pairs, shared + 2 * own), np.uint64
    )
    left, right = (
        compute_minhash_sketches(side.ravel(), np.full(num_pairs, shared + own), 256)
        for side in (shingles[:, own:], shingles[:, :-own])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(similarity, abs=0.006)
    assert estimates.std() < 1.15 * (similarity * (1 - similarity) / 256) ** 0.5


def test_single_shingle_fills_all_bins_and_union_is_elementwise_min():
    shingles = np.array([1, 2, 3, 1, 2, 3], np.uint64)
    single, empty, pair, union = compute_minhash_sketches(
        shingles, np.array([1, 0, 2, 3]), 64
    )
    assert (single < empty).all()
    assert (np.minimum(single, pair) == union).all()


def test_chooses_widest_band_within_false_negative_rate():
    assert [
        choose_band_width(256, threshold, 1e-5) for threshold in (0.8, 0.85, 1)
    ] == [6, 7, 256]
    with pytest.raises(ValueError):
        choose_band_width(8, 0.1, 1e-5)


def test_connected_component_root_is_smallest_node(spark):
    rng = Random(0)
    chain = rng.sample(range(20), 20)
    edges = [
        *zip(chain, chain[1:]),
        *(rng.choices(range(20, 120), k=2) for _ in range(60)),
    ]
    roots_df = find_component_roots(
        create_df(spark, map(tuple, edges), "one long, other long")
    )
    expected = enumerate(smallest_of_each(120, edges))
    assert sorted(roots_df.collect()) == [
        (node, root) for node, root in expected if root < node
    ]


@pytest.mark.parametrize(
    "threshold, block_shingles", [("0.85", 500_000), ("0.7", 9000)]
)
def test_groups_match_brute_force(spark, threshold, block_shingles):
    rng = Random(0)
    original = generate_words(rng, 120)
    template = generate_words(rng, 60)
    boundary_doc = generate_words(rng, 24)
    mutation_chain = [generate_words(rng, 80)]
    for _ in range(15):
        mutation_chain.append(mutate_words(rng, mutation_chain[-1], 1))
    long_doc = generate_words(rng, 250_000)
    corpus = [
        *(mutate_words(rng, original, rng.randint(1, 4)) for _ in range(80)),
        *(template + generate_words(rng, rng.randrange(30)) for _ in range(60)),
        *mutation_chain,
        *[template] * 90,
        *(boundary_doc[:length] for length in (24, 21, 18)),
        long_doc,
        mutate_words(rng, long_doc, 500),
        long_doc[:125_000] + generate_words(rng, 125_000),
    ]
    texts = [*EDGE_CASE_TEXTS, *map(" ".join, corpus)]
    rng.shuffle(texts)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        docs_df = make_documents(spark, texts)
        groups_df = near_duplicate_groups(
            docs_df, float(threshold), block_shingles=block_shingles
        )
        assert sorted(groups_df.collect()) == sorted(
            brute_force_deduplicate(texts, Fraction(threshold))
        )


def test_drop_near_duplicates_preserves_null_texts_repeated_rows_and_columns(spark):
    rows = [(2, "a b"), (2, "a b"), (3, "A  B"), (None, "c"), (4, None), (5, None)]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_documents_with_ids(spark, rows), "kept")
    )
    assert collect_multiset(deduplicated_df) == {
        (2, "a b", "own"): 2,
        (4, None, "own"): 1,
        (5, None, "own"): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []
