"""Tests for ingesting files from disk. All lines, including malformed ones, are synthetic."""

from __future__ import annotations

import gzip
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from lotledger.plans.ingest import (
    Ingestion,
    ingest_files,
    quarantine_rejected_lines,
)
from lotledger.queries.stops import InjectedFailure, FailingIngestion
from lotledger.runtime import run_concurrently
from lotledger.schemas import LINES
from tests.support import (
    HEADER,
    collect_multiset,
    create_df,
    reopen_warehouse,
    write_sales_csv,
    make_sales_line,
)


@pytest.fixture
def landing(tmp_path) -> Path:
    (folder := tmp_path / "landing zone").mkdir()
    return folder


def test_loads_single_file_into_named_table_mapping_columns_by_header(
    spark, warehouse, landing
):
    header = ",".join(["Product_Name", *reversed(HEADER.split(","))])
    line = 'Roadster,"Ash, \\"Old\\" Motors", North ,2021,2,3,DT00034,,-70,Aro-M1,"",B1'
    (landing / "one.csv").write_bytes(f"{header}\r\n{line}\r\n".encode("utf-8-sig"))
    write_sales_csv(landing / "other.csv", 1)

    ingest_files(warehouse, str(landing / "one.csv"), "march")
    ids = ("B1", None, "Aro-M1")
    names = (" North ", 'Ash, "Old" Motors')
    expected = (*ids, -70, None, "DT00034", 3, 2, 2021, *names, 1, "one.csv")
    assert collect_multiset(spark.table(f"{warehouse.prefix}source.march")) == {
        expected: 1
    }


def test_rejected_lines_keep_line_numbers_across_file_splits(
    cluster, warehouse, landing
):
    lines = [HEADER] + [make_sales_line(revenue) for revenue in range(2, 601)]
    malformed_lines = {
        2: ("quoting", '"open'),
        170: ("field_count", "B1,D1"),
        333: ("number", HEADER),
        600: ("length", make_sales_line(1) + "n" * 2000),
    }
    for line_no, (_, text) in malformed_lines.items():
        lines[line_no - 1] = text
    lines[99] = ""
    (landing / "long.csv").write_text("\n".join(lines))
    (landing / "misnamed.csv").write_text(f"{HEADER.lower()}\n{make_sales_line(1)}\n")

    ingestion = Ingestion(warehouse, str(landing))
    ingestion.run()
    assert set(collect_multiset(ingestion.quarantine.read())) == {
        ("misnamed.csv", 2, "header", make_sales_line(1)),
        *(
            ("long.csv", line_no, *rejection)
            for line_no, rejection in malformed_lines.items()
        ),
    }
    assert set(collect_multiset(ingestion.source.read(), "revenue")) == set(
        range(2, 601)
    ) - {100, *malformed_lines}
    assert set(collect_multiset(ingestion.account())) == {
        ("long.csv", 598, 594, 4),
        ("misnamed.csv", 1, 0, 1),
    }


def test_files_are_tracked_by_name_and_loaded_once(warehouse, landing):
    write_sales_csv(landing / "a.csv", 1, 1)
    ingest_files(warehouse, str(landing))
    write_sales_csv(landing / "a.csv", 2)
    write_sales_csv(landing / "east" / "a [1] 50%+.csv", 1, 1)
    source_df = ingest_files(warehouse, str(landing)).read()
    assert collect_multiset(source_df, "file_name", "revenue") == {
        ("a.csv", 1): 2,
        ("east/a [1] 50%+.csv", 1): 2,
    }
    assert collect_multiset(source_df, "load_no") == {1: 2, 2: 2}


def test_changed_files_are_reported_and_not_reloaded(cluster, warehouse, landing):
    revenues = list(range(100, 400))
    for name in ("same", "swapped", "longer"):
        write_sales_csv(landing / name, *revenues)
    size = (landing / "same").stat().st_size
    ingest_files(warehouse, str(landing))
    write_sales_csv(landing / "same", *revenues)
    write_sales_csv(landing / "swapped", *revenues[:-2], 399, 398)
    write_sales_csv(landing / "longer", 1000, *revenues[1:])
    write_sales_csv(landing / "new", 7)

    cluster.conf.set("spark.sql.files.maxPartitionBytes", "7000")
    ingestion = Ingestion(warehouse, str(landing))
    statuses = dict(ingestion.review().select("file_name", "status").collect())
    assert statuses == {
        "same": "unchanged",
        "swapped": "changed",
        "longer": "changed",
        "new": "new",
    }
    assert ingest_files(warehouse, str(landing)).read().count() == 3 * len(revenues) + 1
    reported = collect_multiset(ingestion.changed_files.read())
    assert reported == {("swapped", size, size): 1, ("longer", size, size + 1): 1}


def test_file_and_dataframe_inputs_quarantine_the_same_lines(spark, warehouse, landing):
    files = {
        "marked.csv": [
            "\ufeff" + HEADER,
            make_sales_line(1),
            "\ufeff" + HEADER,
            make_sales_line("bad"),
        ],
        "marked twice.csv": ["\ufeff\ufeff" + HEADER, make_sales_line(2)],
        "misnamed.csv": ["\ufeff" + HEADER.lower(), "", make_sales_line(3)],
    }
    for name, lines in files.items():
        (landing / name).write_text("\n".join(lines), encoding="utf-8")
    ingestion = Ingestion(warehouse, str(landing))
    ingestion.run()
    rows = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    quarantined = collect_multiset(
        quarantine_rejected_lines(warehouse, create_df(spark, rows, LINES)).read()
    )
    assert (
        quarantined == collect_multiset(ingestion.quarantine.read())
        and len(quarantined) == 3
    )


def test_accepted_rows_are_written_once(warehouse, landing, monkeypatch):
    written_columns = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        written_columns.append(writer._df.columns)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    write_sales_csv(landing / "a.csv", 1, "bad")
    assert ingest_files(warehouse, str(landing)).read().count() == 1
    assert sum("revenue" in columns for columns in written_columns) == 1


@pytest.mark.parametrize("limit", ["files_per_batch", "bytes_per_batch"])
def test_handles_compressed_and_empty_files_in_small_batches(warehouse, landing, limit):
    (landing / "a.csv.gz").write_bytes(gzip.compress(b""))
    (landing / "b.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{make_sales_line(5)}\n".encode())
    )
    (landing / "c.csv").touch()
    ingestion = Ingestion(warehouse, str(landing), **{limit: 1})
    ingestion.run()
    assert len(ingestion.ledger.version().applied) == 2
    assert collect_multiset(ingestion.source.read(), "file_name", "revenue") == {
        ("b.csv.gz", 5): 1
    }


def test_restart_completes_interrupted_batch_after_new_files_arrive(warehouse, landing):
    write_sales_csv(landing / "b.csv", 1, "bad")
    with pytest.raises(InjectedFailure):
        FailingIngestion(warehouse, str(landing)).run()
    write_sales_csv(landing / "a.csv", 2)

    restarted = Ingestion(reopen_warehouse(warehouse), str(landing))
    assert (restarted.source.read().count(), restarted.ledger.read().count()) == (1, 0)
    restarted.run()
    assert collect_multiset(restarted.account()) == {
        ("a.csv", 1, 1, 0): 1,
        ("b.csv", 2, 1, 1): 1,
    }


def test_restart_completes_interrupted_batch_after_compaction(warehouse, landing):
    write_sales_csv(landing / "a.csv", 1, "bad")
    ingest_files(warehouse, str(landing))
    write_sales_csv(landing / "b.csv", 2, 3)
    with pytest.raises(InjectedFailure):
        FailingIngestion(warehouse, str(landing)).run()
    for table in warehouse.tables():
        table.compact()

    restarted = Ingestion(warehouse, str(landing))
    restarted.run()
    ledger_df = restarted.ledger.read().drop("header", "bytes", "fingerprint")
    assert collect_multiset(ledger_df) == {("a.csv", 2, 1, 1): 1, ("b.csv", 2, 2, 0): 1}


def test_concurrent_runs_load_each_file_once(spark, warehouse, landing):
    for revenue in range(3):
        write_sales_csv(landing / f"{revenue}.csv", revenue)
    ingestions = [
        Ingestion(reopen_warehouse(warehouse), str(landing), files_per_batch=n)
        for n in (2, 5)
    ]
    run_concurrently(spark, *(ingestion.run for ingestion in ingestions))
    assert collect_multiset(ingestions[0].source.read(), "revenue") == {
        0: 1,
        1: 1,
        2: 1,
    }
