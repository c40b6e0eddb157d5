"""Test repeated-span removal against a naive sliding-window implementation."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest

from lotledger.llm import frames
from lotledger.llm.repeats import drop_repeated_spans, remove_spans, find_repeated_spans
from lotledger.llm.suffix_trees import (
    Subtree,
    Suffixes,
    find_hot_prefixes,
    get_partition_prefixes,
    extract_suffixes,
)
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


def naive_remove_repeats(texts: list[str | None], window: int) -> list[list[str]]:
    seen, deduplicated = set(), []
    for words in map(split_words, texts):
        removed_indices = set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            removed_indices.update(
                range(start, start + window) if ngram in seen else ()
            )
            seen.add(ngram)
        deduplicated.append(
            [word for index, word in enumerate(words) if index not in removed_indices]
        )
    return deduplicated


def test_repeated_leaves_exclude_first_occurrence():
    paths = np.array([(1, 2), (1, 3), (1, 2), (4, 2), (1, 2), (1, 2)], np.uint64)
    doc_ids = np.array([9, 1, 5, 9, 5, 5])
    starts = np.array([0, 0, 7, 1, 3, 3])
    tree = Subtree.build(Suffixes(paths, doc_ids, starts))
    assert tree.branch_depths.tolist() == [0, 2, 2, 2, 1, 0]
    repeated = tree.leaves.take(tree.repeated_leaves())
    assert sorted(zip(repeated.doc_ids, repeated.starts)) == [(5, 7), (9, 0)]


def test_hot_prefix_is_extended_until_partitions_fit_limit(spark):
    rows = [
        (doc_id, 0, 4, f"all alike {doc_id % 50} {doc_id}") for doc_id in range(1000)
    ]
    passages_df = create_df(
        spark, rows, "doc_id long, start int, stop int, text string"
    )
    paths = extract_suffixes(
        passages_df.toArrow().combine_chunks().to_batches()[0], 4
    ).paths
    hot_prefixes = find_hot_prefixes(passages_df, 4, limit=100)
    assert len(hot_prefixes) == 2
    assert (
        list(Counter(get_partition_prefixes(paths, hot_prefixes)).values()) == [20] * 50
    )


@pytest.mark.parametrize(
    "window, group_size, tasks",
    [(1, 20_000, 100), (7, 900, 100), (20, 900, 100), (20, 50, 3)],
)
def test_span_removal_matches_naive_implementation(
    spark, monkeypatch, window, group_size, tasks
):
    monkeypatch.setattr(frames, "_MAX_TASKS", tasks)
    rng = Random(window)
    passage = generate_words(rng, window + 5)
    original = generate_words(rng, 200)
    corpus = [
        *(
            generate_words(rng, rng.randrange(30)) + passage + generate_words(rng, 3)
            for _ in range(150)
        ),
        *(mutate_words(rng, original, num_changes) for num_changes in range(12)),
        *(generate_words(rng, 150, vocabulary=2) for _ in range(10)),
        *(
            generate_words(rng, period) * (window // period + 2)
            for period in range(1, 25)
        ),
        *(original[:count] for count in (window - 1, window, window + 1)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(rng.choice([" ", "\n", " \t"]).join(words) for words in corpus),
    ]
    rng.shuffle(texts)
    docs_df = make_documents(spark, texts).repartition(5)
    cleaned_rows = sorted(
        remove_spans(
            docs_df, find_repeated_spans(docs_df, window, group_size)
        ).collect()
    )
    assert [split_words(row.text) for row in cleaned_rows] == naive_remove_repeats(
        texts, window
    )
    for row, text in zip(cleaned_rows, texts):
        assert (
            row.n_words
            == len(split_words(text))
            == len(split_words(row.text)) + row.n_removed
        )
        assert row.n_removed or row.text == (text or "")


def test_finds_maximal_spans_in_long_text(spark):
    words = generate_words(Random(0), 300_000, vocabulary=10**9)
    texts = [
        words + words[100:400],
        ["new", *words[299_000:299_060], "new", *words[:49]],
    ]
    spans_df = find_repeated_spans(make_documents(spark, map(" ".join, texts)))
    assert collect_multiset(spans_df) == {(0, 300_000, 300_300): 1, (1, 1, 61): 1}


def test_drop_repeated_spans_preserves_whitespace_and_columns(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, " x\ta b\nc  y\n"),
        (3, "b c"),
        (4, None),
        (None, "z"),
    ]
    cleaned_df = drop_repeated_spans(
        with_conflicting_columns(
            make_documents_with_ids(spark, rows), "n_words", "start", "a.b"
        ),
        window=2,
    )
    assert cleaned_df.columns == ["doc_id", "text", "n_words", "start", "a.b"]
    assert collect_multiset(cleaned_df, "doc_id", "text", "n_words") == {
        (1, "a b c", "own"): 2,
        (2, " x\ty\n", "own"): 1,
        (4, "", "own"): 1,
    }


def test_empty_input(spark):
    assert drop_repeated_spans(make_documents(spark, [])).collect() == []
