"""Test tokenization against the reference tokenizer and packing against a naive best fit."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lotledger.llm import frames
from lotledger.llm.bpe import get_tokenizer_path
from lotledger.llm.packing import (
    OpenSequences,
    tokenize_into_pieces,
    estimate_piece_count,
    pack_pieces,
)
from lotledger.llm.queries import TOKENIZER_FILE
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_documents_with_ids,
    generate_words,
    with_conflicting_columns,
)
from tests.support import collect_multiset, create_df


def naive_best_fit(lengths: list[int], capacity: int, max_open: int) -> list[int]:
    """Return each piece's best-fit offset, using a linear search over the open sequences."""
    free_spaces, offsets = [], []
    for length in lengths:
        free = min(
            (space for space in free_spaces if space >= length), default=capacity
        )
        if free < capacity:
            free_spaces.remove(free)
        if free > length:
            if len(free_spaces) == max_open:
                free_spaces.remove(min(free_spaces))
            free_spaces.append(free - length)
        offsets.append(capacity - free)
    return offsets


@pytest.mark.parametrize("max_open", [1, 3, 50])
def test_bitset_placement_matches_naive_best_fit(max_open):
    lengths = Random(max_open).choices(range(1, 101), k=2000)
    sequences = OpenSequences(100, max_open)
    offsets = [sequences.place(length)[1] for length in lengths]
    assert offsets == naive_best_fit(lengths, 100, max_open)


def test_fullest_sequence_closes_first():
    sequences = OpenSequences(capacity=10, max_open=2)
    placements = [sequences.place(length) for length in (6, 9, 7, 1, 4)]
    assert placements == [(0, 0), (1, 0), (2, 0), (2, 7), (0, 6)]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_piece_token_ids_match_reference_tokenizer(spark, name):
    boundary_texts = ["a" + " a" * count for count in (61, 62, 63, 126, 127)]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        " ".join(generate_words(Random(0), 50_000)),
    ]
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    ids_by_doc = defaultdict(list)
    for row in sorted(
        tokenize_into_pieces(
            make_documents(spark, texts), get_tokenizer_path(name), 64
        ).collect()
    ):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (row.start, row.length) == (len(ids_by_doc[row.doc_id]), len(ids))
        assert row.length == 64 if row.piece else 0 < row.length <= 64
        ids_by_doc[row.doc_id] += ids
    assert ids_by_doc == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in enumerate(texts)
    }


def test_sequences_are_contiguous_nearly_full_and_deterministic(spark):
    rng = Random(0)
    rows = [
        (doc_id, 0, min(int(rng.expovariate(1 / 700)) + 1, 2048))
        for doc_id in range(9000)
    ]
    pieces_df = create_df(spark, rows, "doc_id long, piece int, length long")
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, "offset", "sequence_id"),
        len(rows),
        max_open=1500,
    )
    assert collect_multiset(packed_df) == collect_multiset(
        pack_pieces(pieces_df.repartition(7), len(rows), max_open=1500)
    )

    sequence_lengths = defaultdict(int)
    for row in packed_df.orderBy("offset").collect():
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 2048
    assert (
        sum(sequence_lengths.values())
        == sum(length for *_, length in rows)
        > 0.995 * 2048 * len(sequence_lengths)
    )


def test_shards_sharing_a_task_are_packed_independently(spark, monkeypatch):
    rows = [(doc_id, 0, Random(doc_id).randint(1, 2048)) for doc_id in range(2000)]
    pieces_df = create_df(spark, rows, "doc_id long, piece int, length long")
    expected = collect_multiset(pack_pieces(pieces_df, len(rows), max_open=150))
    monkeypatch.setattr(frames, "_MAX_TASKS", 2)
    packed_df = pack_pieces(pieces_df, len(rows), max_open=150)
    assert collect_multiset(packed_df) == expected
    assert len(collect_multiset(packed_df.select(F.spark_partition_id()))) == 2


def test_long_documents_are_distributed_across_partitions(spark):
    docs_df = make_documents(
        spark, [" ".join(generate_words(Random(seed), 20_000)) for seed in range(2)]
    )
    pieces_df = tokenize_into_pieces(docs_df, get_tokenizer_path(TOKENIZER_FILE), 64)
    estimated_count = estimate_piece_count(docs_df, 64)
    partition_sizes = collect_multiset(
        pack_pieces(pieces_df, estimated_count, 64, max_open=50).select(
            F.spark_partition_id()
        )
    )
    assert sum(partition_sizes.values()) <= 4 * estimated_count
    assert max(partition_sizes.values()) < sum(partition_sizes.values()) / 5


def test_packing_keeps_duplicate_rows_and_drops_null_ids(spark):
    docs_df = with_conflicting_columns(
        make_documents_with_ids(spark, [(1, "a"), (1, "a"), (None, "b")]),
        "piece",
        "length",
    )
    packed_df = pack_pieces(
        tokenize_into_pieces(docs_df, get_tokenizer_path(TOKENIZER_FILE)), 3
    )
    assert collect_multiset(packed_df, "doc_id", "length", "offset") == {
        (1, 2, 0): 1,
        (1, 2, 2): 1,
    }


def test_empty_input(spark):
    pieces_df = tokenize_into_pieces(
        make_documents(spark, []), get_tokenizer_path(TOKENIZER_FILE)
    )
    assert (
        pack_pieces(
            pieces_df, estimate_piece_count(make_documents(spark, []))
        ).collect()
        == []
    )
