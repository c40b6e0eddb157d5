"""Tests for exact deduplication with the digest index across incremental loads."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from lotledger.llm.exact_duplicates import DigestIndex, drop_exact_duplicates
from tests.llm.corpora import (
    make_documents,
    make_documents_with_ids,
    with_conflicting_columns,
)
from tests.support import collect_multiset, get_data_file_mtimes, create_df

RESULT_COLUMNS = "doc_id", "keep_id", "group_size", "kept"


@pytest.fixture
def index(spark, tmp_path) -> DigestIndex:
    return DigestIndex(spark, str(tmp_path / "digest index"), buckets=4)


def test_keeps_longest_duplicate_and_breaks_ties_by_smallest_id(cluster, index):
    long_text = "word " * 500_000
    texts = [
        "ab",
        "a b",
        "a\tb",
        "A b",
        "a b",
        None,
        "",
        " \x0b\x0c\r\n",
        long_text,
        long_text + "x",
    ]
    assert sorted(
        collect_multiset(
            index.admit(make_documents(cluster, texts)), *RESULT_COLUMNS
        ).elements()
    ) == [
        (0, 1, 3, False),
        (1, 1, 3, True),
        (2, 1, 3, False),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 7, 3, False),
        (6, 7, 3, False),
        (7, 7, 3, True),
        (8, 8, 1, True),
        (9, 9, 1, True),
    ]


def test_incremental_load_appends_only_new_texts_and_is_idempotent(spark, index):
    index.admit(make_documents_with_ids(spark, [(5, "old")]))
    initial_mtimes = get_data_file_mtimes(index.path)
    batch_df = make_documents_with_ids(spark, [(1, "o l d"), (2, "new"), (3, "new")])
    for _ in range(2):
        result_df = DigestIndex(spark, index.path).admit(batch_df)
        assert set(collect_multiset(result_df, *RESULT_COLUMNS)) == {
            (1, 5, 1, False),
            (2, 2, 2, True),
            (3, 2, 2, False),
        }
        assert collect_multiset(spark.read.parquet(index.path), "keep_id") == {
            5: 1,
            2: 1,
        }
    assert initial_mtimes.items() <= get_data_file_mtimes(index.path).items()
    assert not spark.catalog.listTables(pattern="digest_index_*")


def test_index_is_sorted_within_buckets_and_not_shuffled_on_join(spark, index, capsys):
    index.admit(make_documents(spark, map(str, range(200))))
    buckets = [
        pq.read_table(file)["digest"].to_pylist()
        for file in get_data_file_mtimes(index.path)
    ]
    assert len(buckets) == 4 and all(digests == sorted(digests) for digests in buckets)

    with index.registered() as table:
        index.unseen(create_df(spark, [(b"a",)], "digest binary"), table).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_drop_exact_duplicates_keeps_one_copy_and_preserves_columns(spark, index):
    docs_df = make_documents_with_ids(
        spark, [(1, "a"), (1, "a"), (2, "a"), (None, "b"), (3, None)]
    )
    deduplicated_df = drop_exact_duplicates(
        with_conflicting_columns(docs_df, "kept", "digest"), index
    )
    assert collect_multiset(deduplicated_df) == {
        (1, "a", "own", "own"): 1,
        (3, None, "own", "own"): 1,
    }


def test_empty_input_returns_no_rows(spark, index):
    assert index.admit(make_documents(spark, [])).collect() == []
