"""Tests for streaming queries, including checkpoint recovery and micro-batch replay."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pytest

from lotledger.errors import WarehouseError
from lotledger.plans.ingest import ingest_files, source_table
from lotledger.plans.silver import rebuild_silver
from lotledger.schemas import DEALER, DELIVERED_SALES, FACT
from lotledger.sources.layers import Layer
from lotledger.streaming import loads, summaries
from lotledger.streaming.runner import read_parquet_stream
from tests.support import (
    collect_multiset,
    create_df,
    make_sale_on_day,
    make_sale,
    create_sales_df,
    write_sales_csv,
)


def delete_last_checkpoint_commit(warehouse) -> None:
    """Delete the latest checkpoint commit to simulate a crash just before it was written."""
    commits = Path(warehouse.checkpoint("").removeprefix("file:")).glob(
        "*/commits/[0-9]*"
    )
    last_commit = max(commits, key=lambda commit: int(commit.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def run_stream_with_replay(
    warehouse, stream, first_batch, second_batch, source_layer=None
) -> None:
    """Run a stream over two input batches, simulating a crash that forces a replay of the first."""
    spark = warehouse.spark
    layer = source_layer or Layer(spark, f"{warehouse.root}/inbox", DELIVERED_SALES)

    def add_and_process_batch(batch_name, rows):
        layer.add(batch_name, create_sales_df(spark, *rows))
        stream_args = (
            []
            if source_layer
            else [read_parquet_stream(spark, layer.path, layer.schema)]
        )
        stream(warehouse, *stream_args).awaitTermination()

    add_and_process_batch("first", first_batch)
    delete_last_checkpoint_commit(warehouse)
    add_and_process_batch("second", second_batch)


def test_silver_loads_each_bronze_row_exactly_once(warehouse):
    run_stream_with_replay(
        warehouse,
        loads.stream_silver,
        [make_sale_on_day(9)] * 2,
        [make_sale_on_day(1)],
        warehouse.bronze,
    )
    assert collect_multiset(warehouse.silver.read(), "date_id") == {
        "DT00009": 2,
        "DT00001": 1,
    }


def test_gold_preserves_surrogate_keys_and_loads_facts_exactly_once(warehouse):
    run_stream_with_replay(
        warehouse,
        loads.stream_gold,
        [make_sale()] * 2,
        [make_sale(dealer_id="D0")],
        warehouse.bronze,
    )
    assert collect_multiset(warehouse.fact.read(), DEALER.key) == {1: 2, 2: 1}
    dealers_df = warehouse.dimension(DEALER).read()
    assert collect_multiset(dealers_df, DEALER.key, "dealer_id") == {
        (1, "D1"): 1,
        (2, "D0"): 1,
    }


def test_bronze_streams_reject_targets_built_by_batch_jobs(spark, warehouse):
    warehouse.bronze.add("first", create_sales_df(spark, make_sale()))
    rebuild_silver(warehouse.bronze, warehouse.silver)
    warehouse.fact.publish(create_df(spark, [{"revenue": 1}], FACT))
    for stream in (loads.stream_silver, loads.stream_gold):
        with pytest.raises(WarehouseError, match="would add again"):
            stream(warehouse)


def test_late_arriving_sale_does_not_overwrite_newer_dealer_name(warehouse):
    stream = partial(loads.stream_dimension, dimension=DEALER)
    run_stream_with_replay(
        warehouse,
        stream,
        [make_sale_on_day(9, dealername="New")],
        [make_sale_on_day(1, dealername="Old")],
    )
    assert collect_multiset(warehouse.dimension(DEALER).read()) == {(1, "D1", "New"): 1}


def test_deduplicates_sales_across_batches_and_replays(warehouse):
    undated_sale = make_sale(date_id=None, revenue=1)
    second_batch = [
        make_sale(load_no=2),
        undated_sale,
        make_sale(revenue=2),
        make_sale(revenue=2),
    ]
    run_stream_with_replay(
        warehouse,
        loads.stream_distinct,
        [make_sale(), make_sale(), undated_sale],
        second_batch,
    )
    assert collect_multiset(
        loads.distinct_sales_table(warehouse).read(), "revenue"
    ) == {1000: 1, 1: 1, 2: 1}


def test_units_are_summed_exactly_once_including_negative_values(warehouse):
    sale_with_nulls = make_sale(branchname=None, units_sold=None)
    run_stream_with_replay(
        warehouse,
        summaries.stream_units,
        [make_sale(units_sold=5), sale_with_nulls],
        [make_sale(units_sold=-2)],
    )
    totals_df = summaries.units_table(warehouse).read()
    assert collect_multiset(totals_df) == {
        (2021, "North Yard", 2, 3): 1,
        (2021, None, 1, None): 1,
    }


def test_lateness_is_evaluated_per_delivery_not_per_micro_batch(warehouse):
    first_batch = [
        make_sale_on_day(28),
        make_sale_on_day(0),
        make_sale_on_day(14, load_no=2),
        make_sale_on_day(13, load_no=2),
    ]
    first_batch.append(make_sale_on_day(70, load_no=2))
    second_batch = [make_sale_on_day(15, load_no=2), make_sale_on_day(28, load_no=3)]
    run_stream_with_replay(
        warehouse, summaries.stream_weekly, first_batch, second_batch
    )
    weekly_df = (
        summaries.weekly_table(warehouse)
        .read()
        .select("week_no", "row_count", "late_rows")
    )
    assert sorted(weekly_df.collect()) == [
        (0, 1, 0),
        (1, 0, 1),
        (2, 2, 0),
        (4, 1, 1),
        (10, 1, 0),
    ]
    late_sales_df = summaries.late_sales_table(warehouse).read()
    assert collect_multiset(late_sales_df, "date_id", "load_no") == {
        ("DT00013", 2): 1,
        ("DT00028", 3): 1,
    }


def test_late_arriving_sale_merges_two_selling_runs(warehouse):
    sales_with_gaps = [make_sale_on_day(1), make_sale_on_day(61), make_sale_on_day(92)]
    run_stream_with_replay(
        warehouse,
        summaries.stream_selling_runs,
        sales_with_gaps,
        [make_sale_on_day(31)],
    )
    assert sorted(summaries.selling_runs_table(warehouse).read().collect()) == [
        ("B1", "DT00001", "DT00061", 3, 3000),
        ("B1", "DT00092", "DT00092", 1, 1000),
    ]


@pytest.mark.parametrize(
    "stream, table_of",
    [
        (summaries.stream_units, summaries.units_table),
        (summaries.stream_selling_runs, summaries.selling_runs_table),
    ],
)
def test_batch_of_recent_sales_does_not_rewrite_historical_partitions(
    warehouse, stream, table_of
):
    recent_sale = make_sale_on_day(1000, sale_year=2023)
    run_stream_with_replay(
        warehouse, stream, [make_sale_on_day(1), recent_sale], [recent_sale]
    )
    summary_df = table_of(warehouse).read()
    assert collect_multiset(summary_df, "row_count") == {1: 1, 2: 1}
    versions = sorted(
        file.partition("version-")[2][:9] for file in summary_df.inputFiles()
    )
    assert list(map(int, versions)) == [1, 2]


def test_streaming_and_batch_ingestion_share_file_ledger(warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    write_sales_csv(landing_dir / "a.csv", 1)
    loads.stream_files(warehouse, str(landing_dir)).awaitTermination()
    delete_last_checkpoint_commit(warehouse)
    write_sales_csv(landing_dir / "b.csv", 2)
    ingest_files(warehouse, str(landing_dir))

    query = loads.stream_files(warehouse, str(landing_dir), every="100 milliseconds")
    try:
        write_sales_csv(tmp_path / "c.csv", 3)
        (tmp_path / "c.csv").rename(landing_dir / "c.csv")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_multiset(source_table(warehouse).read(), "revenue") == {
        1: 1,
        2: 1,
        3: 1,
    }
