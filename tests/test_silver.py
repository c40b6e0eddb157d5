"""Tests for rebuilding, appending to and restating the silver table."""

from __future__ import annotations

import itertools
from collections import Counter
from functools import partial

import pytest
from pyspark.errors import PySparkException

from lotledger.errors import SchemaMismatchError, WarehouseError
from lotledger.plans.dimensions import INCREMENTAL
from lotledger.plans.silver import (
    Period,
    append_to_silver,
    rebuild_silver,
    restate_period,
    update_silver,
)
from lotledger.schemas import SILVER
from tests.support import (
    collect_multiset,
    get_data_file_mtimes,
    inject_failure,
    run_with_rename_failure,
    make_sale_on_day,
    reopen_warehouse,
    make_sale,
    create_sales_df,
)

Q2_2021 = Period(2021, 4, 6)


def test_rebuild_overwrites_folder_queried_by_path(spark, warehouse):
    warehouse.bronze.add(
        "first",
        create_sales_df(spark, make_sale(units_sold=-4), make_sale(units_sold=0)),
    )
    for _ in range(2):
        rebuild_silver(warehouse.bronze, warehouse.silver)
    parquet_df = spark.sql(f"SELECT * FROM parquet.`{warehouse.silver.path}`")
    assert parquet_df.schema == SILVER
    derived = collect_multiset(parquet_df, "model_catogery", "units_sold", "revperunit")
    assert derived == {("Aro", "-4", -250.0): 1, ("Aro", "0", None): 1}


def test_rebuild_rejects_missing_bronze_or_schema_mismatch(spark, warehouse):
    with pytest.raises(WarehouseError, match="no folder"):
        rebuild_silver(warehouse.bronze, warehouse.silver)
    create_sales_df(spark, make_sale()).drop("revenue").write.parquet(
        warehouse.bronze.path
    )
    with pytest.raises(SchemaMismatchError):
        rebuild_silver(warehouse.bronze, warehouse.silver)
    assert not warehouse.silver.exists()


def test_update_appends_only_new_batches(spark, warehouse):
    warehouse.bronze.add("first", create_sales_df(spark, make_sale(revenue=1)))
    update_silver(warehouse.bronze, warehouse.silver)
    mtimes_before = get_data_file_mtimes(warehouse.silver.path)
    warehouse.bronze.add(
        "second", create_sales_df(spark, make_sale(revenue=2), make_sale(revenue=2))
    )
    for _ in range(2):
        update_silver(warehouse.bronze, warehouse.silver)
    parquet_df = spark.read.parquet(warehouse.silver.path)
    assert (parquet_df.schema, collect_multiset(parquet_df, "revenue")) == (
        SILVER,
        {1: 1, 2: 2},
    )
    assert mtimes_before.items() < get_data_file_mtimes(warehouse.silver.path).items()


@pytest.fixture
def by_period(spark, warehouse):
    rows = [make_sale(sale_month=month, revenue=month) for month in (3, 4, 5, None)]
    warehouse.bronze.add("first", create_sales_df(spark, *rows))
    rebuild_silver(warehouse.bronze, warehouse.silver, by_period=True)
    return warehouse


def test_restatement_overwrites_only_partitions_in_period(spark, by_period):
    silver = by_period.silver
    march_files = {
        file
        for file in get_data_file_mtimes(silver.path).items()
        if "sale_month=3" in str(file[0])
    }
    corrected_sale = make_sale(sale_month=4, revenue=40)
    pending_sale = make_sale_on_day(9, sale_month=6)
    source_df = create_sales_df(
        spark, make_sale(sale_month=3, revenue=30), corrected_sale, pending_sale
    )
    for _ in range(2):
        restate_period(source_df, silver, Q2_2021, "DT00005")
        assert collect_multiset(silver.read(), "revenue") == {3: 1, 40: 1, None: 1}
    assert march_files and march_files <= get_data_file_mtimes(silver.path).items()


def test_failed_restatement_leaves_silver_unchanged(spark, by_period):
    source_df = inject_failure(
        create_sales_df(spark, make_sale(sale_month=4)), "sale_month = 4"
    )
    with pytest.raises(PySparkException):
        restate_period(source_df, by_period.silver, Q2_2021, None)
    assert collect_multiset(by_period.silver.read(), "revenue") == {
        3: 1,
        4: 1,
        5: 1,
        None: 1,
    }


def test_backfill_does_not_duplicate_restated_sale(spark, by_period):
    late_sale = make_sale(sale_month=4, revenue=41)
    new_sale = make_sale_on_day(9, sale_month=6, revenue=60)
    restate_period(
        create_sales_df(spark, late_sale, new_sale),
        by_period.silver,
        Q2_2021,
        "DT00005",
    )
    by_period.bronze.add("second", create_sales_df(spark, late_sale, new_sale))
    update_silver(by_period.bronze, by_period.silver)
    assert collect_multiset(by_period.silver.read(), "revenue") == {
        3: 1,
        41: 1,
        60: 1,
        None: 1,
    }


@pytest.mark.parametrize("job", ["rebuild", "restate", "append"])
def test_silver_write_is_atomic_when_any_rename_fails(spark, warehouse, job):
    bronze = warehouse.bronze
    silver = warehouse.silver
    bronze.add("first", create_sales_df(spark, make_sale(sale_month=4, revenue=1)))
    rebuild_silver(bronze, silver, by_period=True)
    for fail_at in itertools.count():
        old_state = collect_multiset(silver.read(), "revenue")
        batch_df = create_sales_df(
            spark,
            *(make_sale(sale_month=month, revenue=10 + fail_at) for month in (4, 5)),
        )
        bronze.add(f"batch-{fail_at}", batch_df)
        run_job, new_state = {
            "rebuild": (partial(rebuild_silver, bronze, silver), bronze.read()),
            "restate": (
                partial(restate_period, batch_df, silver, Q2_2021, None),
                batch_df,
            ),
            "append": (
                partial(append_to_silver, silver, f"batch-{fail_at}", batch_df),
                batch_df,
            ),
        }[job]
        new_state = collect_multiset(new_state, "revenue") + (
            old_state if job == "append" else Counter()
        )
        rename_counter = itertools.count()
        interrupted = run_with_rename_failure(
            run_job, lambda _: next(rename_counter) == fail_at
        )
        assert collect_multiset(
            reopen_warehouse(warehouse).silver.read(), "revenue"
        ) == (new_state if fail_at else old_state)
        if not interrupted:
            break
    parquet_df = spark.read.parquet(silver.path)
    assert fail_at >= 3 and collect_multiset(parquet_df, "revenue") == new_state
    assert sorted(parquet_df.columns) == sorted(SILVER.names)


def test_restatement_requires_partitioned_silver_and_valid_period(spark, warehouse):
    with pytest.raises(WarehouseError, match="by period"):
        restate_period(create_sales_df(spark), warehouse.silver, Q2_2021, None)
    with pytest.raises(ValueError):
        Period(2021, 6, 4)
