"""Tests for cancellations, rollbacks, replays and added columns, including failure recovery.

All CSV lines, including the malformed ones, are synthetic.
"""

from __future__ import annotations

from functools import partial

import pytest

from lotledger.errors import WarehouseError
from lotledger.plans.dimensions import INCREMENTAL
from lotledger.plans.ingest import Ingestion, source_table
from lotledger.plans.removals import (
    applied_deletions_table,
    cancel_sales,
    roll_back_to_watermark,
    unmatched_deletions_table,
)
from lotledger.plans.replay import replay_quarantines
from lotledger.plans.run import run_warehouse
from lotledger.plans.silver import Period, rebuild_silver, restate_period, update_silver
from lotledger.plans.widening import add_model_column
from lotledger.schemas import (
    CORRECTED_DATE_IDS,
    CORRECTED_LINES,
    DEALER,
    DELETIONS,
    MODEL,
)
from tests.support import (
    HEADER,
    collect_multiset,
    get_data_file_mtimes,
    create_df,
    run_with_rename_failure,
    make_sale_on_day,
    reopen_warehouse,
    make_sale,
    create_sales_df,
    make_sales_line,
)


def run(warehouse, *rows: dict) -> None:
    run_warehouse(
        reopen_warehouse(warehouse),
        create_sales_df(warehouse.spark, *rows).coalesce(1),
        INCREMENTAL,
    )


def apply_deletions(warehouse, deleted: dict[int, dict]) -> None:
    entries = [
        row | {"deletion_id": deletion_id} for deletion_id, row in deleted.items()
    ]
    cancel_sales(
        reopen_warehouse(warehouse), create_df(warehouse.spark, entries * 2, DELETIONS)
    )


def read_consistent_revenues(warehouse) -> dict[int, int]:
    """Return row counts by revenue, asserting that the bronze, silver and fact tables agree."""
    tables = warehouse.bronze, warehouse.silver, warehouse.fact
    bronze, silver, fact = (
        collect_multiset(table.read(), "revenue") for table in tables
    )
    assert bronze == silver == fact
    return fact


def crash_at_each_rename(job, *targets: str) -> None:
    for target in targets:
        assert run_with_rename_failure(job, lambda path: target in path), target


def test_each_deletion_id_removes_at_most_one_row(warehouse):
    duplicate = make_sale_on_day(2, revenue=20)
    null_day_sale = make_sale_on_day(2, revenue=20, sale_day=None)
    run(warehouse, make_sale_on_day(1, revenue=10))
    unaffected_mtimes = get_data_file_mtimes(warehouse.bronze.path)
    run(warehouse, duplicate, duplicate, duplicate, null_day_sale)
    dimension_mtimes = get_data_file_mtimes(warehouse.dimension(DEALER).path)

    apply_deletions(warehouse, {5: duplicate, 7: null_day_sale, 6: null_day_sale})
    assert read_consistent_revenues(warehouse) == {10: 1, 20: 2}
    apply_deletions(
        warehouse, {5: duplicate, 1: duplicate, 2: make_sale_on_day(1, revenue=11)}
    )
    assert read_consistent_revenues(warehouse) == {10: 1, 20: 1}
    assert collect_multiset(
        applied_deletions_table(warehouse).read(), "deletion_id"
    ) == {1: 1, 5: 1, 6: 1}
    assert collect_multiset(
        unmatched_deletions_table(warehouse).read(), "deletion_id"
    ) == {2: 1, 7: 1}
    assert (
        unaffected_mtimes.items() <= get_data_file_mtimes(warehouse.bronze.path).items()
    )
    assert get_data_file_mtimes(warehouse.dimension(DEALER).path) == dimension_mtimes


def test_cancellation_recovers_from_repeated_failures(warehouse):
    run(warehouse, make_sale(revenue=1), make_sale(revenue=1), make_sale(revenue=2))
    job = partial(apply_deletions, warehouse, {1: make_sale(revenue=1)})
    crash_at_each_rename(job, "rawdata/window-", "sales/_records")
    with pytest.raises(WarehouseError, match="has not reached silver"):
        update_silver(warehouse.bronze, warehouse.silver)
    crash_at_each_rename(
        job, "sales/rebuilt-", "factsales/version", "applied_deletions/version"
    )
    job()
    assert read_consistent_revenues(warehouse) == {1: 1, 2: 1}


def test_sale_removed_by_restatement_is_not_cancelled_twice(spark, warehouse):
    run(warehouse, make_sale(revenue=1), make_sale(revenue=2))
    rebuild_silver(warehouse.bronze, warehouse.silver, by_period=True)
    restate_period(
        create_sales_df(spark, make_sale(revenue=2)),
        warehouse.silver,
        Period(2021, 1, 1),
        None,
    )
    with pytest.raises(WarehouseError, match="up to date first"):
        apply_deletions(warehouse, {1: make_sale(revenue=1)})
    run(warehouse)
    apply_deletions(warehouse, {1: make_sale(revenue=1), 2: make_sale(revenue=2)})
    assert read_consistent_revenues(warehouse) == {}


def test_rollback_recovers_from_failures_and_next_load_adds_no_duplicates(
    spark, warehouse
):
    retained_sales = [make_sale_on_day(1, revenue=1, dealername="Ash")]
    warehouse.bronze.add(
        "history",
        create_sales_df(spark, make_sale(date_id="DT9", dealer_id=None, revenue=9)),
    )
    run(
        warehouse,
        *retained_sales,
        make_sale_on_day(5, dealername="Wrong"),
        make_sale_on_day(5, dealer_id="D2", dealername="Zz"),
    )
    job = partial(roll_back_to_watermark, warehouse, "DT00003")
    crash_at_each_rename(
        job, "sales/_records", "dim_dealer/version", "factsales/version"
    )
    with pytest.raises(WarehouseError, match="must be finished first"):
        roll_back_to_watermark(warehouse, "DT00004")
    crash_at_each_rename(job, "water_table/rollback")
    job()
    assert (read_consistent_revenues(warehouse), warehouse.mark.read()) == (
        {1: 1, 9: 1},
        "DT00003",
    )
    assert set(collect_multiset(warehouse.dimension(DEALER).read())) == {
        (1, "D1", "Ash"),
        (2, "D2", "Zz"),
    }

    mtimes_before = get_data_file_mtimes(warehouse.root)
    roll_back_to_watermark(warehouse, "DT00004")
    assert get_data_file_mtimes(warehouse.root) == mtimes_before

    run(
        warehouse,
        *retained_sales,
        make_sale_on_day(4, dealer_id="D2", dealername="Elm", revenue=4),
    )
    assert (read_consistent_revenues(warehouse), warehouse.mark.read()) == (
        {1: 1, 9: 1, 4: 1},
        "DT00004",
    )
    assert (2, "D2", "Elm") in collect_multiset(warehouse.dimension(DEALER).read())


def test_replay_recovers_from_failures_and_releases_each_sale_once(
    spark, warehouse, tmp_path
):
    def make_line(revenue: int, date_id: str = "DT00001") -> str:
        return make_sales_line(revenue).replace("DT00001", date_id)

    (landing_dir := tmp_path / "landing").mkdir()
    lines = [
        HEADER,
        make_line(1),
        "cut",
        "cut",
        "cut",
        "cut",
        make_line(5, "DT9"),
        make_line(6, "DT9"),
    ]
    (landing_dir / "a.csv").write_text("\n".join(lines))
    (landing_dir / "b.csv").write_text("\n".join([HEADER.lower(), make_line(7)]))
    run_warehouse(warehouse, str(landing_dir))

    line_corrections = [
        ("a.csv", 1, HEADER.replace("Day,Month", "Month,Day")),
        ("a.csv", 2, make_line(99)),
        ("a.csv", 3, make_line(2)),
        ("a.csv", 4, make_line(99)),
        ("a.csv", 4, '"open'),
        ("a.csv", 5, make_line(4, "DT8")),
        ("a.csv", 6, ""),
        ("b.csv", 1, HEADER),
    ]
    line_corrections = create_df(
        spark, [(*row, n) for n, row in enumerate(line_corrections)], CORRECTED_LINES
    )
    date_correction = make_sale(revenue=5, date_id="DT9") | {
        "correction_id": 1,
        "new_date_id": "DT00009",
    }
    date_corrections = create_df(spark, [date_correction], CORRECTED_DATE_IDS)
    job = partial(replay_quarantines, warehouse, line_corrections, date_corrections)
    crash_at_each_rename(
        job, "rawdata/replayed-", "source_car_data/version", "released_sales/version"
    )
    for _ in range(2):
        released = collect_multiset(
            job().read(), "revenue", "file_name", "line_no", "date_corrected"
        )
        assert released == dict.fromkeys(
            [(2, "a.csv", 3, False), (5, None, None, True), (7, "b.csv", 2, False)], 1
        )
        run_warehouse(warehouse, incremental=INCREMENTAL)

    assert (read_consistent_revenues(warehouse), warehouse.mark.read()) == (
        {1: 1, 2: 1, 5: 1, 7: 1},
        "DT00009",
    )
    assert collect_multiset(warehouse.bad_dates.read(), "revenue") == {4: 1, 6: 1}
    ingestion = Ingestion(warehouse, str(landing_dir))
    assert collect_multiset(
        ingestion.source.read().filter("revenue = 5"), "date_id"
    ) == {"DT00009": 1}
    assert collect_multiset(ingestion.quarantine.read()) == {
        ("a.csv", 4, "quoting", '"open'): 1
    }
    assert collect_multiset(ingestion.account()) == {
        ("a.csv", 6, 5, 1): 1,
        ("b.csv", 1, 1, 0): 1,
    }


def test_added_column_persists_across_runs_without_rewriting_existing_files(
    spark, warehouse, tmp_path
):
    def load_products(day: int, **products: str) -> dict:
        base_line = make_sales_line(day).replace("DT00001", f"DT{day:05d}")
        lines = [
            f"{name},{base_line.replace('Aro', model)}"
            for model, name in products.items()
        ]
        (file := tmp_path / f"{day}.csv").write_text(
            "\n".join([f"Product,{HEADER}", *lines])
        )
        run_warehouse(reopen_warehouse(warehouse), str(file), INCREMENTAL)
        return {
            row[:2]: row[3:]
            for row in spark.table(warehouse.dimension(MODEL).name).collect()
        }

    load_products(1, Aro="Dropped", Bel="Dropped")
    tables = source_table(warehouse), warehouse.bronze, warehouse.silver
    files_before = [set(table.read().inputFiles()) for table in tables]
    add_model_column(warehouse, "Product", "product")
    assert load_products(2, Aro="Roadster") == {
        (1, "Aro-M1"): ("Roadster",),
        (2, "Bel-M1"): (None,),
    }
    assert load_products(3, Aro="", Bel="Van") == {
        (1, "Aro-M1"): ("Roadster",),
        (2, "Bel-M1"): ("Van",),
    }

    for files, table in zip(
        files_before, (source_table(warehouse), warehouse.bronze, warehouse.silver)
    ):
        assert files < set(table.read().inputFiles())
        assert collect_multiset(table.read(), "product") == {
            None: 3,
            "Roadster": 1,
            "Van": 1,
        }


@pytest.mark.parametrize(
    "header, column", [("A", "revenue"), ("A", "no name"), ("B", "colour")]
)
def test_rejects_duplicate_or_invalid_column_name(warehouse, header, column):
    warehouse.add_column("colour", "A")
    with pytest.raises(WarehouseError):
        add_model_column(warehouse, header, column)
