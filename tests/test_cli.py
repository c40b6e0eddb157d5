"""CLI tests covering the warehouse lifecycle."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from lotledger.cli import main
from lotledger.queries.index import all_queries
from lotledger.schemas import (
    CORRECTED_DATE_IDS,
    CORRECTED_LINES,
    DEALER,
    DELETIONS,
    HEADER_NAMES,
    SALES,
)
from tests.snapshots import write_empty_snapshot, write_edge_case_snapshot
from tests.support import (
    to_arrow_table,
    collect_multiset,
    create_df,
    make_sale_on_day,
    reopen_warehouse,
    make_sale,
    create_sales_df,
    write_sales_csv,
    make_sales_line,
    get_snapshot_folder,
)


@pytest.fixture
def run(warehouse):
    def run_command(*args) -> None:
        main([*map(str, args), "--root", warehouse.root, "--prefix", warehouse.prefix])

    return run_command


def test_run_builds_star_schema_from_files(run, warehouse, tmp_path):
    write_sales_csv(tmp_path / "landing" / "a.csv", 1, 2, "bad")
    run("run", "--files", tmp_path / "landing")
    run("run", "--files", tmp_path / "landing", "--incremental", 1)
    assert collect_multiset(warehouse.fact.read(), "revenue", DEALER.key) == {
        (1, 1): 1,
        (2, 1): 1,
    }


def test_stages_run_individually(run, warehouse, tmp_path, capsys):
    write_sales_csv(tmp_path / "a.csv", 1, 2)
    run("ingest", tmp_path / "a.csv")
    run("status")
    assert "pending_rows   | 2" in capsys.readouterr().out
    for args in (
        ["load"],
        ["silver"],
        ["dimension", "dealer"],
        ["rebuild-fact"],
        ["check"],
    ):
        run(*args)

    run("merge-fact", "--ambiguous", "sum")
    assert collect_multiset(warehouse.fact.read(), "revenue", DEALER.key) == {(3, 1): 1}
    with pytest.raises(SystemExit, match="differ between stages"):
        run("check")


def test_late_and_corrected_sales_propagate_to_fact_table(spark, run, warehouse):
    def run_with_source(*args) -> None:
        run(*args, "--source", "reported_sales")

    create_sales_df(spark, make_sale_on_day(5, revenue=50)).createOrReplaceTempView(
        "reported_sales"
    )
    run_with_source("load")
    run("silver", "--by-period")
    run("gold")

    corrected_sale = make_sale_on_day(5, revenue=51)
    late_sale = make_sale_on_day(4, sale_month=2, revenue=40)
    create_sales_df(
        spark, corrected_sale, late_sale, make_sale_on_day(6, revenue=60)
    ).createOrReplaceTempView("reported_sales")
    run_with_source("backfill", "--since", "DT00002")
    run_with_source("restate", 2021, 1, 1)
    run_with_source("run", "--incremental", 1)
    assert collect_multiset(warehouse.fact.read(), "revenue") == {40: 1, 51: 1, 60: 1}


def test_add_column_cancel_and_replay_update_bronze(spark, run, warehouse, tmp_path):
    change_logs = {
        "deleted": create_df(
            spark, [make_sale(revenue=1) | {"deletion_id": 1}], DELETIONS
        ),
        "new_lines": create_df(
            spark, [("a.csv", 4, make_sales_line(3), 1)], CORRECTED_LINES
        ),
        "new_date_ids": create_df(spark, [], CORRECTED_DATE_IDS),
    }
    for name, df in change_logs.items():
        df.createOrReplaceTempView(name)
    write_sales_csv(tmp_path / "a.csv", 1, 2, "bad")
    run("run", "--files", tmp_path / "a.csv")
    run("add-column", "BranchName", "showroom")
    run("cancel", "deleted")
    run("replay", "new_lines", "new_date_ids")
    bronze_df = reopen_warehouse(warehouse).bronze.read()
    assert collect_multiset(bronze_df, "revenue", "showroom") == {
        (2, None): 1,
        (3, "North Yard"): 1,
    }


def test_imported_warehouse_can_be_repaired(run, warehouse, tmp_path, capsys):
    run("adopt", write_edge_case_snapshot(tmp_path))
    run("repair")
    dealers_df = warehouse.dimension(DEALER).read().dropna(subset="dealer_id")
    assert set(collect_multiset(dealers_df, "dealer_id").values()) == {1}
    run("compact")
    assert warehouse.fact.version(1).folder.path in capsys.readouterr().out.splitlines()


def test_adopt_accepts_csv_header_names(run, warehouse, tmp_path):
    write_empty_snapshot(tmp_path)
    exported_table = to_arrow_table([make_sale(sale_day=28)], SALES).rename_columns(
        HEADER_NAMES
    )
    pq.write_table(exported_table, tmp_path / "bronze_rawdata.parquet")
    run("adopt", tmp_path)
    assert collect_multiset(warehouse.bronze.read(), "sale_day") == {28: 1}


def test_queries_are_listed_and_run_by_name(spark, tmp_path, capsys):
    main(["queries"])
    assert len(capsys.readouterr().out.splitlines()) == len(all_queries())
    main(
        [
            "query",
            "member_counts",
            get_snapshot_folder("sf0.001"),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 4
    with pytest.raises(SystemExit, match="no query"):
        main(["query", "unheard_of", str(tmp_path)])
