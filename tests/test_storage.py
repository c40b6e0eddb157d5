"""Tests for tables, folders, exports and scratch storage, including failed and concurrent writes."""

from __future__ import annotations

import itertools
import shutil
from collections import Counter
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from lotledger.errors import ConcurrentUpdateError, TotalsMismatchError, WarehouseError
from lotledger.operators.totals import require_same_totals
from lotledger.plans.warehouse import Warehouse
from lotledger.queries.stops import InjectedFailure
from lotledger.runtime import run_concurrently
from lotledger.scratch import materialize, scratch_folder, scratch_scope
from lotledger.sources.exports import read_export, write_export
from lotledger.sources.folders import BatchFolder
from lotledger.sources.tables import Table
from tests.support import (
    collect_multiset,
    get_data_file_mtimes,
    inject_failure,
    create_df,
    reopen_warehouse,
)


@pytest.fixture
def table(spark, warehouse) -> Table:
    return warehouse.table("gold", "numbers", spark.range(0).schema)


@pytest.fixture
def numbers(spark):
    return lambda *values: create_df(spark, [(value,) for value in values], "id long")


def test_table_is_empty_and_unregistered_until_published(spark, table, numbers):
    assert table.read().collect() == []
    assert not spark.catalog.tableExists(table.name)
    table.publish(numbers(1))
    table.publish(numbers(2))
    assert collect_multiset(spark.sql(f"SELECT * FROM {table.name}")) == {2: 1}
    assert collect_multiset(table.version(1).read()) == {1: 1}


def test_failed_write_leaves_existing_rows_readable(spark, table, numbers):
    table.publish(numbers(1))
    with pytest.raises(PySparkException):
        table.publish(inject_failure(numbers(2, 3), "id = 3"))
    with pytest.raises(PySparkException):
        table.append("batch", inject_failure(numbers(2, 3), "id = 3"))
    assert collect_multiset(spark.table(table.name)) == {1: 1}
    assert table.append("batch", numbers(2))


def test_failed_validation_aborts_publish(table, numbers):
    def validate_totals(written_df):
        require_same_totals(
            before=numbers(1, 2).toDF("revenue"), after=written_df.toDF("revenue")
        )

    table.publish(numbers(1, 2), check=validate_totals)
    for invalid_df in (numbers(3), numbers(1, 3), numbers()):
        with pytest.raises(TotalsMismatchError):
            table.publish(invalid_df, check=validate_totals)
    assert collect_multiset(table.read()) == {1: 1, 2: 1}


def test_second_publish_from_same_base_version_is_rejected(table, numbers):
    base_version = table.publish(numbers(1))
    table.publish(numbers(2), base_version)
    with pytest.raises(ConcurrentUpdateError):
        table.publish(numbers(3), base_version)
    assert collect_multiset(table.read()) == {2: 1}


def test_append_is_idempotent_and_does_not_rewrite_files(table, numbers):
    assert table.append("first", numbers(1))
    mtimes_before = get_data_file_mtimes(table.path)
    assert table.append("second", numbers(2))
    assert not table.append("first", numbers(9))
    assert mtimes_before.items() < get_data_file_mtimes(table.path).items()
    assert collect_multiset(table.read()) == {1: 1, 2: 1}


def test_publish_preserves_concurrently_appended_batch(table, numbers):
    base_version = table.publish(numbers(1))
    table.append("meanwhile", numbers(2))
    table.publish(base_version.read().selectExpr("id * 10 AS id"), base_version)
    assert collect_multiset(table.read()) == {10: 1, 2: 1}


def test_concurrently_appended_batch_survives_publish_crash(
    warehouse, table, numbers, monkeypatch
):
    def raise_injected_failure(*_):
        raise InjectedFailure

    base_version = table.publish(numbers(1))
    table.append("meanwhile", numbers(2))
    monkeypatch.setattr(BatchFolder, "add", raise_injected_failure)
    with pytest.raises(InjectedFailure):
        table.publish(numbers(10), base_version)
    monkeypatch.undo()

    reopened_table = reopen_warehouse(warehouse).table("gold", "numbers")
    reopened_table.fold_in("later", lambda existing_df: existing_df.union(numbers(3)))
    assert collect_multiset(reopened_table.read()) == {10: 1, 2: 1, 3: 1}


def test_concurrent_writers_do_not_lose_or_duplicate_rows(
    spark, warehouse, table, numbers
):
    def merge_batch(value: int) -> None:
        writer_table = reopen_warehouse(warehouse).table(
            "gold", "numbers", table.initial_schema
        )
        writer_table.fold_in(
            f"batch-{value}", lambda existing_df: existing_df.union(numbers(value))
        )

    run_concurrently(spark, *(partial(merge_batch, value) for value in (1, 2, 3, 3)))
    assert collect_multiset(table.read()) == {1: 1, 2: 1, 3: 1}


def test_compaction_preserves_rows_and_committed_batch_ids(warehouse, table, numbers):
    for value in range(3):
        table.append(f"batch-{value}", numbers(value))
    table.compact()
    assert len(table.read().inputFiles()) == 1
    assert not table.append("batch-1", numbers(1))
    assert collect_multiset(table.read()) == {0: 1, 1: 1, 2: 1}
    assert warehouse.superseded() == [table.version(1).folder.path]


def test_superseded_folder_is_safe_to_delete(warehouse, table, numbers):
    stale_version = table.version()
    for value in (1, 2):
        table.publish(numbers(value))
    [first_version_path] = warehouse.superseded()
    shutil.rmtree(urlparse(first_version_path).path)
    with pytest.raises(ConcurrentUpdateError):
        table.publish(numbers(9), stale_version)
    table.append("batch", numbers(3))
    table.compact()
    assert collect_multiset(table.read()) == {2: 1, 3: 1}


def test_table_dropped_from_catalog_is_recovered_from_storage(
    spark, warehouse, table, numbers
):
    table.publish(numbers(1))
    spark.sql(f"DROP TABLE {table.name}")
    assert [
        collect_multiset(recovered.read())
        for recovered in reopen_warehouse(warehouse).tables()
    ] == [{1: 1}]


def test_publish_rejects_name_registered_to_another_table(
    spark, warehouse, table, numbers
):
    table.publish(numbers(1))
    conflicting_table = Table(spark, table.name, f"{warehouse.root}/elsewhere")
    with pytest.raises(WarehouseError, match="already names a table"):
        conflicting_table.publish(numbers(2))
    assert collect_multiset(spark.table(table.name)) == {1: 1}


def test_root_path_supports_spaces_and_quotes(spark, warehouse, numbers):
    table = Warehouse(spark, f"{warehouse.root}/it's é", warehouse.prefix).table(
        "gold", "numbers"
    )
    for value in (1, 2):
        table.publish(numbers(value))
        assert collect_multiset(table.read()) == {value: 1}


def test_export_round_trip_is_lossless(spark, tmp_path):
    texts = [
        "".join(chars)
        for n in range(5)
        for chars in itertools.product('\\",# \U0001f697', repeat=n)
    ]
    texts += [None, "null", "two\nlines", "cr\r", "\r\n", "\t", "n" * 5000]
    rows = [(text, None if text is None else len(text), text) for text in texts]
    df = create_df(spark, rows, "first string, number long, last string")
    write_export(df, str(tmp_path / "export"))
    assert collect_multiset(
        read_export(spark, str(tmp_path / "export"), df.schema)
    ) == Counter(rows)
    assert (
        next(tmp_path.glob("export/*.csv"))
        .read_text()
        .startswith("first,number,last\n")
    )


def test_scratch_files_stay_in_checkpoint_dir_until_scope_exits(spark, numbers):
    def materialize_to_file(value: int) -> Path:
        return Path(urlparse(materialize(numbers(value)).inputFiles()[0]).path)

    outer_file = materialize_to_file(1)
    with scratch_scope(spark):
        scoped_file = materialize_to_file(2)
        assert scoped_file.exists()
    assert outer_file.exists() and not scoped_file.exists()
    assert all(
        f.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for f in (outer_file, scoped_file)
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(WarehouseError, match="spark.checkpoint.dir"):
        scratch_folder(spark, "rows")
