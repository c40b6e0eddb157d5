"""Test the encoding of word runs against the reference tokenizer. All texts are synthetic."""

from __future__ import annotations

import json
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from lotledger.llm import packing
from lotledger.llm.bpe import get_tokenizer_path
from lotledger.llm.queries import TOKENIZER_FILE
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, generate_words


@pytest.fixture
def assert_same_ids(spark, monkeypatch):
    """Compare token ids with the reference tokenizer, in-process so tests can spy on calls."""

    def map_partitions_locally(df, func, _):
        return func(iter(df.toArrow().to_batches()))

    def assert_ids_match(texts: list[str | None], tokenizer_path) -> None:
        batches = packing.tokenize_into_pieces(
            make_documents(spark, texts), tokenizer_path, capacity=1 << 20
        )
        actual_ids = [
            np.frombuffer(ids, "<u4").tolist()
            for b in batches
            for ids in b["ids"].tolist()
        ]
        encode = Tokenizer.from_file(str(tokenizer_path)).encode
        assert actual_ids == [
            [*encode(text or "", add_special_tokens=False).ids, 0] for text in texts
        ]

    monkeypatch.setattr(packing, "map_partitions", map_partitions_locally)
    return assert_ids_match


def test_plain_words_skip_per_chunk_encoding(assert_same_ids, monkeypatch):
    recorded_chunks = []
    encode_chunks = packing._encode_chunks

    def encode_chunks_spy(tokenizer, chunks):
        recorded_chunks.extend(chunks)
        return encode_chunks(tokenizer, chunks)

    monkeypatch.setattr(packing, "_encode_chunks", encode_chunks_spy)
    text = " ".join(
        [*generate_words(Random(0), 1000), "Élan", "größer", "日本語", "4x4"]
    )
    assert_same_ids([text], get_tokenizer_path(TOKENIZER_FILE))
    assert recorded_chunks == [" 4x", "4"]


@pytest.mark.parametrize(
    "texts", [["only words"], ["1 + 2"], ["a\n", "é\n", " é", "é "]]
)
def test_ids_match_for_texts_with_only_words_or_few_words(assert_same_ids, texts):
    assert_same_ids(texts, get_tokenizer_path(TOKENIZER_FILE))


def test_ids_match_across_unicode_scripts(assert_same_ids):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 7),
        *range(0xE000, 0x34000, 7),
    ]
    words = [f"th{chr(code_point)}e" for code_point in code_points]
    assert_same_ids([" ".join(words)], get_tokenizer_path(TOKENIZER_FILE))


@pytest.mark.parametrize(
    "options, tokens, added",
    [
        ({"ignore_merges": True}, {"Ġzqxj": 50257}, []),
        ({"end_of_word_suffix": "s"}, {}, []),
        ({}, {" ": 50257}, []),
        ({}, {}, ["zqxj"]),
    ],
)
def test_ids_match_with_custom_bpe_options_and_added_tokens(
    assert_same_ids, tmp_path, options, tokens, added
):
    config = json.loads(get_tokenizer_path(TOKENIZER_FILE).read_text(encoding="utf-8"))
    config["model"] |= options
    config["model"]["vocab"] |= tokens
    tokenizer = Tokenizer.from_str(json.dumps(config))
    tokenizer.add_tokens(added)
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    assert_same_ids(
        [*EDGE_CASE_TEXTS, "zqxj", "a zqxj word"], tmp_path / "tokenizer.json"
    )
