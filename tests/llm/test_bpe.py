"""Tests for byte-level BPE: parity with tiktoken and lossless round trips."""

from __future__ import annotations

from random import Random
from unicodedata import category

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotledger.llm import chunks
from lotledger.llm.bpe import Vocabulary, decode, encode
from lotledger.llm.chunks import ChunkCache, split_pretokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_documents_with_ids,
    generate_words,
    with_conflicting_columns,
)
from tests.support import collect_multiset, create_df

EDGE_CASE_TEXT_STRATEGY = st.text(" \n\t\x1c  　\u0085'sdtrelv1.éあ🙂", max_size=25)


@pytest.mark.parametrize("copies", [1, 50])
def test_merges_lowest_rank_first_and_leftmost_on_ties(copies):
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 256,
        b"ab": 257,
        b"aa": 258,
    }
    encoded = Vocabulary(ranks).encode(["abc", "aaa", "aaaaa", "aab", ""] * copies)
    assert (
        encoded.to_pylist()
        == [[97, 256], [258, 97], [258, 258, 97], [97, 257], []] * copies
    )


def test_very_long_pretoken_matches_tiktoken(vocabulary, encoding):
    word = "".join(generate_words(Random(0), 15_000))
    assert vocabulary.encode([word]).to_pylist() == [encoding.encode_ordinary(word)]


def test_long_run_of_repeated_characters_is_one_pretoken():
    spaces = " " * 2_000_000
    letters = " " + "a" * 2_000_000
    assert split_pretokens([spaces + letters, ""]) == [[spaces, letters], []]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=8))
def test_chunking_preserves_token_ids(vocabulary, encoding, texts):
    encoded = ChunkCache(vocabulary.encode).encode_texts(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [encoding.encode_ordinary(text) for text in texts]


def test_unicode_pretokenization_matches_tiktoken(vocabulary, encoding):
    characters = (char for char in map(chr, range(0x40000)) if category(char) != "Cs")
    texts = [f"{char}'s\n\n{char}" for char in characters]
    encoded = ChunkCache(vocabulary.encode).encode_texts(pa.array(texts)).to_pylist()
    assert not [
        text
        for text, token_ids in zip(texts, encoded)
        if token_ids != encoding.encode_ordinary(text)
    ]


def test_encodes_correctly_after_full_cache_resets(vocabulary, encoding, monkeypatch):
    monkeypatch.setattr(chunks, "_MEMO_BYTES", 3000)
    cache = ChunkCache(vocabulary.encode)
    rng = Random(0)
    for _ in range(8):
        text = " ".join(generate_words(rng, 60, 200))
        assert cache.encode_texts(pa.array([text])).to_pylist() == [
            encoding.encode_ordinary(text)
        ]


def test_edge_case_and_long_texts_round_trip(spark, vocabulary, encoding):
    texts = [*EDGE_CASE_TEXTS, " ".join(generate_words(Random(0), 300_000))]
    encoded_df = encode(make_documents(spark, texts), vocabulary)
    assert dict(encoded_df.collect()) == {
        doc_id: encoding.encode_ordinary(text or "")
        for doc_id, text in enumerate(texts)
    }
    assert dict(decode(encoded_df, vocabulary).collect()) == {
        doc_id: (text or "").encode() for doc_id, text in enumerate(texts)
    }


def test_preserves_other_columns_with_null_or_duplicate_doc_ids(spark, vocabulary):
    docs_df = with_conflicting_columns(
        make_documents_with_ids(spark, [(None, "a"), (1, "b"), (1, "b")]),
        "ids",
        "decoded",
        "a.b",
    )
    decoded_df = decode(encode(docs_df, vocabulary), vocabulary)
    assert decoded_df.columns == ["doc_id", "a.b", "decoded"]
    assert collect_multiset(decoded_df) == {(None, "own", b"a"): 1, (1, "own", b"b"): 2}


def test_decode_skips_null_token_ids(spark, vocabulary):
    encoded_df = create_df(
        spark, [(0, None), (1, [64, None, 65])], "doc_id long, ids array<int>"
    )
    assert dict(decode(encoded_df, vocabulary).collect()) == {0: b"", 1: b"ab"}


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        decode(encode(make_documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )
