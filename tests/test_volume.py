"""Tests that jobs do not shuffle or sort an entire table just to write it."""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrameWriter

from lotledger.operators.multisets import (
    intersect_small_multiset,
    subtract_small_multiset,
)
from lotledger.plans.adoption import import_warehouse
from lotledger.plans.ingest import UNDATED_SEGMENT, ingest_files, source_table
from lotledger.plans.removals import cancel_sales, unmatched_deletions_table
from lotledger.plans.run import run_warehouse
from lotledger.queries import streams
from lotledger.schemas import DEALER, DELETIONS, DELIVERED_SALES
from lotledger.session import isolated_session_settings
from tests.support import (
    collect_multiset,
    create_df,
    make_sale_on_day,
    count_rows_per_partition,
    make_sale,
    create_sales_df,
    write_sales_csv,
    write_table,
)

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


class WriteInfo(NamedTuple):
    path: str
    sorts: bool
    rebalances: bool


@pytest.fixture
def divided_writes(monkeypatch, capsys) -> list[WriteInfo]:
    """Record partitioned Parquet writes. Spark sorts for these unless concurrent file writers are enabled."""
    writes = []
    original_partition_by = DataFrameWriter.partitionBy
    original_parquet = DataFrameWriter.parquet

    def partition_by_spy(writer, *columns):
        writer.is_divided = bool(columns)
        return original_partition_by(writer, *columns)

    def parquet_spy(writer, path, *args, **kwargs):
        if getattr(writer, "is_divided", False):
            writer._df.explain()
            requires_sort = writer._spark.conf.get(MAX_FILE_WRITERS_KEY) == "0"
            writes.append(
                WriteInfo(path, requires_sort, "REBALANCE" in capsys.readouterr().out)
            )
        original_parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", partition_by_spy)
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return writes


def assert_written_without_repartitioning(writes: list[WriteInfo], folder: str) -> None:
    write_flags = {
        (write.sorts, write.rebalances) for write in writes if folder in write.path
    }
    assert write_flags == {(False, False)}


def test_multiset_subtraction_avoids_shuffling_unmatched_rows(cluster):
    remaining_df = subtract_small_multiset(
        cluster.range(50_000, numPartitions=1), cluster.range(500)
    )
    partition_sizes = count_rows_per_partition(remaining_df)
    assert sum(partition_sizes) == 49_500 and max(partition_sizes) > 48_500


@pytest.mark.parametrize("words", [1, 1000])
def test_multiset_counts_are_exact_regardless_of_bloom_filter_saturation(
    cluster, monkeypatch, words
):
    monkeypatch.setattr("lotledger.operators.sieve._MAX_WORDS", words)
    left_counts = Counter(
        {(n, str(n)): n % 3 + 1 for n in range(400)} | {(None, "a"): 2, (1, None): 1}
    )
    right_counts = Counter(
        {(n, str(n)): 2 for n in range(200, 500)} | {(None, "a"): 1, (None, None): 1}
    )
    left_df, right_df = (
        create_df(cluster, counts.elements(), "n int, name string")
        for counts in (left_counts, right_counts)
    )
    assert (
        collect_multiset(subtract_small_multiset(left_df, right_df))
        == left_counts - right_counts
    )
    assert (
        collect_multiset(intersect_small_multiset(left_df, right_df))
        == left_counts & right_counts
    )
    assert (
        collect_multiset(subtract_small_multiset(left_df, right_df.limit(0)))
        == left_counts
    )


def test_multiset_subtraction_preserves_negative_zero(spark):
    df = create_df(spark, [(-0.0,), (-0.0,)], "price double")
    remaining_df = subtract_small_multiset(
        df, create_df(spark, [(0.0,)], "price double")
    )
    assert [str(row.price) for row in remaining_df.collect()] == ["-0.0"]


def test_isolated_session_inherits_settings_without_leaking_overrides(cluster):
    with isolated_session_settings(cluster.range(3), {MAX_FILE_WRITERS_KEY: "7"}) as df:
        assert (
            df.sparkSession.conf.get(MAX_FILE_WRITERS_KEY),
            cluster.conf.get(MAX_FILE_WRITERS_KEY),
        ) == ("7", "0")
        assert df.sparkSession.conf.get("spark.sql.shuffle.partitions") == "5"
        assert df.count() == 3


def test_cancellation_rewrites_layers_without_repartitioning(
    spark, warehouse, divided_writes
):
    run_warehouse(
        warehouse,
        create_sales_df(
            spark, make_sale(revenue=1), make_sale(revenue=2), make_sale(revenue=3)
        ),
    )
    divided_writes.clear()
    deletions = [
        make_sale(revenue=amount) | {"deletion_id": n}
        for n, amount in enumerate([1, 1, 2])
    ]
    cancel_sales(warehouse, create_df(spark, deletions, DELETIONS))
    assert collect_multiset(warehouse.fact.read(), "revenue") == {3: 1}
    assert collect_multiset(
        unmatched_deletions_table(warehouse).read(), "deletion_id"
    ) == {1: 1}
    for folder in ("/bronze/", "/silver/", "/factsales/"):
        assert_written_without_repartitioning(divided_writes, folder)


@pytest.fixture
def two_deliveries(tmp_path) -> str:
    rows = [
        make_sale_on_day(2, load_no=2, dealername="Elm"),
        make_sale_on_day(1),
        make_sale_on_day(1, load_no=2),
    ]
    write_table(tmp_path, "source_car_data", rows, DELIVERED_SALES)
    write_table(tmp_path, "stored_dim_dealer", [(4, "D1", "Oak")], DEALER.schema)
    return str(tmp_path)


def test_selling_runs_stream_does_not_sort_source(
    spark, two_deliveries, divided_writes
):
    runs_df = streams.stream_branch_selling_runs(spark, two_deliveries)
    assert collect_multiset(runs_df) == {("B1", "DT00001", "DT00002", 3, 3000): 1}
    assert_written_without_repartitioning(divided_writes, "/outbox-")


def test_dealer_upsert_stream_does_not_sort_source(
    spark, two_deliveries, divided_writes
):
    assert collect_multiset(streams.stream_dealer_upsert(spark, two_deliveries)) == {
        (4, "D1", "Elm", 4): 1
    }
    assert_written_without_repartitioning(divided_writes, "/outbox-")


def test_units_stream_does_not_sort_source(spark, two_deliveries, divided_writes):
    units_df = streams.stream_units_by_year_branch(spark, two_deliveries)
    assert collect_multiset(units_df) == {(2021, "North Yard", 3, 3): 1}
    assert_written_without_repartitioning(divided_writes, "/outbox-")


def test_units_stream_writes_aggregates_without_repartitioning(
    spark, two_deliveries, divided_writes
):
    streams.stream_units_by_year_branch(spark, two_deliveries)
    assert_written_without_repartitioning(divided_writes, "/live_units/")


def test_weekly_revenue_stream_does_not_sort_source(
    spark, two_deliveries, divided_writes
):
    weekly_df = streams.stream_weekly_revenue(spark, two_deliveries)
    assert collect_multiset(weekly_df) == {(0, "Aro", 3, 3000, 0, 0): 1}
    assert_written_without_repartitioning(divided_writes, "/outbox-")


def test_source_table_is_written_without_repartitioning(
    spark, warehouse, tmp_path, divided_writes
):
    import_warehouse(
        warehouse,
        source=create_sales_df(
            spark, make_sale_on_day(2), make_sale(date_id=None), make_sale_on_day(2)
        ),
    )
    write_sales_csv(tmp_path / "landing" / "a.csv", 5)
    ingest_files(warehouse, str(tmp_path / "landing"))
    assert collect_multiset(source_table(warehouse).read(), "date_id") == {
        "DT00002": 2,
        None: 1,
        "DT00001": 1,
    }
    assert collect_multiset(
        source_table(warehouse).version().read([UNDATED_SEGMENT]), "date_id"
    ) == {None: 1}
    assert_written_without_repartitioning(divided_writes, "/source_car_data/")
