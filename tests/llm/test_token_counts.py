"""Test incremental token counts against a full re-encoding of the edited text."""

from __future__ import annotations

from random import Random

import numpy as np
from pyspark.sql import functions as F

from lotledger.llm.token_counts import (
    CountTree,
    apply_edits,
    attach_edits,
    count_tokens,
)
from lotledger.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_documents_with_ids,
    generate_words,
    with_conflicting_columns,
)
from tests.support import collect_multiset, create_df

EDITS_SCHEMA = "doc_id long, start int, stop int, replacement string"
# Synthetic fragments whose tokenization depends on the adjacent text.
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    "'",
    "s",
    "re",
    "l",
    "the",
    "ing",
    "7",
    ".",
    "é",
    "🙂",
]


def generate_text(rng: Random, count: int) -> str:
    return "".join(rng.choices(FRAGMENTS, k=count))


def test_count_tree_locate_skips_empty_leaves():
    tree = CountTree.over(np.array([(3, 1), (0, 0), (4, 2), (2, 2), (1, 1)]))
    locations = [tree.locate(offset) for offset in (-1, 2, 3, 7, 9, 99)]
    assert locations == [
        (0, 0, 3),
        (0, 0, 3),
        (2, 3, 7),
        (3, 7, 9),
        (4, 9, 10),
        (4, 9, 10),
    ]


def test_counts_stay_exact_across_successive_edits(spark, vocabulary, encoding):
    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randrange(200)) for _ in range(600)),
    ]
    counts_df = count_tokens(make_documents(spark, texts), vocabulary)
    texts = [text or "" for text in texts]
    for _ in range(4):
        assert collect_multiset(counts_df, "doc_id", "text", "n_tokens").keys() == {
            (doc_id, text, len(encoding.encode_ordinary(text)))
            for doc_id, text in enumerate(texts)
        }
        edits = []
        for doc_id, text in enumerate(texts):
            offsets = sorted(
                {rng.randint(0, len(text)) for _ in range(rng.randrange(6))}
            )
            for start, limit in reversed(list(zip(offsets, [*offsets[1:], len(text)]))):
                stop = min(start + rng.choice([0, 0, 1, 2, 100]), limit)
                replacement = generate_text(rng, rng.choice([0, 1, 1, 2, 150]))
                edits.append((doc_id, start, stop, replacement))
                texts[doc_id] = (
                    texts[doc_id][:start] + replacement + texts[doc_id][stop:]
                )
        edited_df = apply_edits(
            attach_edits(counts_df, create_df(spark, edits, EDITS_SCHEMA)), vocabulary
        )
        counts_df = materialize(edited_df)


def test_small_edit_reencodes_small_part_of_long_text(spark, vocabulary, encoding):
    text = " ".join(generate_words(Random(0), 300_000))
    counts_df = count_tokens(make_documents(spark, [text, text]), vocabulary)
    edits_df = create_df(spark, [(0, 700_000, 700_003, "new words")], EDITS_SCHEMA)
    edited, unchanged = sorted(
        apply_edits(attach_edits(counts_df, edits_df), vocabulary).collect()
    )
    assert edited.n_tokens == len(encoding.encode_ordinary(edited.text))
    assert 0 < edited.n_reencoded < 200
    assert (unchanged.text, unchanged.n_reencoded) == (text, 0)


def test_handles_overlapping_out_of_range_and_null_edits(spark, vocabulary, encoding):
    edits = [
        (0, 1, 4, "X"),
        (0, 2, 5, "Y"),
        (1, -5, 2, None),
        (1, 99, 200, "!"),
        (2, None, 3, "ignored"),
        (2, 3, None, "2"),
        (2, 3, None, "1"),
        (None, 0, 1, "ignored"),
    ]
    docs_df = make_documents_with_ids(
        spark, [(doc_id, "abcdef") for doc_id in (0, 1, 2, 2, None)]
    )
    counts_df = count_tokens(
        with_conflicting_columns(docs_df, "tree", "edits", "n_tokens", "start"),
        vocabulary,
    )
    counts_df = counts_df.withColumn(
        "tree", F.when(F.col("doc_id") != 1, F.col("tree"))
    )
    edited_rows = apply_edits(
        attach_edits(counts_df, create_df(spark, edits, EDITS_SCHEMA)), vocabulary
    ).collect()
    assert sorted(row.text for row in edited_rows) == [
        "aXYf",
        "abc12def",
        "abc12def",
        "abcdef",
        "cdef!",
    ]
    assert all(
        row.n_tokens == len(encoding.encode_ordinary(row.text)) for row in edited_rows
    )
    assert {row.start for row in edited_rows} == {"own"}


def test_empty_input(spark, vocabulary):
    counts_df = count_tokens(make_documents(spark, []), vocabulary)
    assert (
        apply_edits(
            attach_edits(counts_df, create_df(spark, [], EDITS_SCHEMA)), vocabulary
        ).collect()
        == []
    )
