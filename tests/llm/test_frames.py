"""Tests that operators clean up their intermediate tables in scratch storage."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from lotledger.llm.frames import materialize_and_cleanup, stored
from lotledger.llm.near_duplicates import near_duplicate_groups
from lotledger.llm.repeats import find_repeated_spans
from tests.llm.corpora import make_documents
from tests.support import collect_multiset, get_data_file_mtimes


def list_scratch_tables(spark: SparkSession) -> set[Path]:
    return {
        file.parent
        for file in get_data_file_mtimes(spark.conf.get("spark.checkpoint.dir"))
    }


@pytest.mark.parametrize("operator", [near_duplicate_groups, find_repeated_spans])
def test_operator_retains_only_input_and_result_tables(spark, operator):
    docs_df = stored(make_documents(spark, [" ".join(map(str, range(60)))] * 2))
    tables_before = list_scratch_tables(spark)
    assert 1 in collect_multiset(operator(docs_df), "doc_id")
    assert len(list_scratch_tables(spark) - tables_before) == 1
    assert tables_before < list_scratch_tables(spark)


def test_operator_cleans_up_scratch_tables_on_failure(spark):
    @materialize_and_cleanup
    def failing_operator(df: DataFrame) -> DataFrame:
        stored(df)
        raise InterruptedError

    tables_before = list_scratch_tables(spark)
    with pytest.raises(InterruptedError):
        failing_operator(make_documents(spark, ["a"]))
    assert list_scratch_tables(spark) == tables_before
