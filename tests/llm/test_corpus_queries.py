"""Tests for the corpus queries on sample tables, against SQL, other libraries and held-out labels."""

from __future__ import annotations

import zlib
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from lotledger.llm import queries, statements
from lotledger.llm.bpe import get_tokenizer_path
from tests.support import assert_same_table, run_sql, get_snapshot_folder


@pytest.fixture(scope="module")
def folder() -> str:
    return get_snapshot_folder("sf0.01")


@pytest.fixture(scope="module")
def texts(spark, folder) -> dict[int, str]:
    return dict(
        queries.read_table(spark, folder, "documents")
        .select("doc_id", "text")
        .collect()
    )


@pytest.mark.parametrize(
    "name",
    ["near_duplicates", "exact_duplicates", "repeated_passages", "archived_pages"],
)
def test_query_matches_reference_sql(spark, folder, name):
    expected = run_sql(folder, getattr(statements, f"{name.upper()}_SQL"))
    assert_same_table(getattr(queries, name)(spark, folder).toArrow(), expected)


def test_token_digests_match_tiktoken(spark, folder, texts, encoding):
    def compute_digests(text: str) -> tuple:
        token_ids = encoding.encode_ordinary(text)
        return len(token_ids), *(
            sha256(s.encode()).hexdigest()
            for s in (" ".join(map(str, token_ids)), text)
        )

    expected = sorted(
        (doc_id, *compute_digests(text)) for doc_id, text in texts.items()
    )
    assert sorted(queries.token_round_trip(spark, folder).collect()) == expected


def test_packed_pieces_have_valid_checksums_and_high_utilization(spark, folder, texts):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(queries.TOKENIZER_FILE)))
    token_ids = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for doc_id, text in texts.items()
    }
    pieces = queries.packed_pieces(spark, folder).collect()
    assert all(
        p.ids_crc32 == zlib.crc32(token_ids[p.doc_id][p.start :][: p.length])
        for p in pieces
    )
    capacity = 2048 * len({piece.sequence_id for piece in pieces})
    assert (
        sum(piece.length for piece in pieces)
        == sum(map(len, token_ids.values()))
        > 0.99 * capacity
    )


def test_toxicity_meets_recall_and_precision_targets_on_held_out_documents(spark):
    folder = get_snapshot_folder("sf0.1")
    scores_df = queries.toxicity_scores(spark, folder)
    rows = scores_df.join(
        queries.read_table(spark, folder, "labels"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    predictions, labels = np.array(
        [(row.predicted, row.toxic) for row in rows if row.held_out]
    ).T
    assert (
        predictions[labels == 1].mean() >= 0.85
        and labels[predictions == 1].mean() >= 0.95
    )


def test_nearest_neighbours_meet_recall_target(spark, folder):
    ground_truth = run_sql(
        folder,
        """
        SELECT query.vec_id AS query_id, other.vec_id FROM embeddings AS query, embeddings AS other
        WHERE query.vec_id % 100 = 0 AND other.vec_id != query.vec_id
        QUALIFY rank() OVER (
            PARTITION BY query_id ORDER BY list_distance(query.embedding, other.embedding)
        ) <= 10
        """,
    )
    results = queries.nearest_neighbours(spark, folder).toArrow()
    assert results.join(
        ground_truth, ground_truth.column_names, join_type="inner"
    ).num_rows >= 0.9 * len(ground_truth)


def test_boilerplate_removal_keeps_all_pages_and_drops_some_lines(spark, folder):
    pages = queries.pages_without_boilerplate(spark, folder).collect()
    assert len(pages) == queries.read_table(spark, folder, "pages").count()
    assert all(
        len(page.text.splitlines()) == page.n_lines - page.n_dropped for page in pages
    )
    assert any(page.n_dropped for page in pages) and not any(
        "</" in page.text for page in pages
    )
