"""End-to-end pipeline tests on a corpus seeded with one case for each stage."""

from __future__ import annotations

from collections import defaultdict
from pathlib import Path
from random import Random

import numpy as np
from pyspark.sql.types import StructType

import corpus_pipeline
from lotledger.llm.queries import read_table
from lotledger.scratch import materialize
from tests.llm.corpora import (
    inject_insults,
    generate_words,
    mutate_words,
    with_conflicting_columns,
)
from tests.support import write_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(folder: Path, texts: list[tuple], labels: list[tuple]) -> str:
    rows = [
        (doc_id, text, text and "en", None, len(text or "")) for doc_id, text in texts
    ]
    write_table(folder, "documents", rows, StructType.fromDDL(DOCUMENTS_SCHEMA))
    write_table(folder, "labels", labels, StructType.fromDDL("doc_id long, toxic int"))
    return str(folder)


def test_each_stage_removes_only_expected_content(spark, tmp_path, encoding):
    rng = Random(0)
    words_by_id = {doc_id: generate_words(rng, 150) for doc_id in range(200)}
    toxic_ids = {*range(0, 200, 8), 200}
    words_by_id |= {
        doc_id: inject_insults(rng, generate_words(rng, 150)) for doc_id in toxic_ids
    }
    prefix = generate_words(rng, 70)
    suffix = generate_words(rng, 70)
    words_by_id |= {
        201: words_by_id[1],
        202: mutate_words(rng, words_by_id[2], 2),
        203: prefix + words_by_id[3][20:80] + suffix,
        204: words_by_id[4][:60],
        205: generate_words(rng, 100_000),
    }
    texts = {doc_id: " ".join(words) for doc_id, words in words_by_id.items()} | {
        206: None
    }
    rows = [*texts.items(), (5, texts[5]), (None, "no id")]
    folder = write_corpus(
        tmp_path, rows, [(doc_id, int(doc_id in toxic_ids)) for doc_id in range(200)]
    )

    docs_df = with_conflicting_columns(
        read_table(spark, folder, "documents"), "kept", "score", "n_words"
    )
    columns, remaining_ids = docs_df.columns, set(texts)
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filter_stages, [toxic_ids, {201}, {202}, {204}], strict=True
    ):
        docs_df, remaining_ids = (
            materialize(stage(spark, docs_df, folder)),
            remaining_ids - dropped_ids,
        )
        assert docs_df.columns == columns
        assert {(row.doc_id, row.kept, row.n_words) for row in docs_df.collect()} == {
            (doc_id, "own", "own") for doc_id in remaining_ids
        }
    assert docs_df.filter("n_chars != length(text)").isEmpty()

    token_ids = defaultdict(list)
    for piece in sorted(pack_stage(spark, docs_df, folder).collect()):
        token_ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    texts |= {203: " ".join(prefix + suffix), 206: ""}
    assert token_ids == {
        doc_id: [*encoding.encode_ordinary(texts[doc_id]), 0]
        for doc_id in remaining_ids
    }


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).collect() == []
