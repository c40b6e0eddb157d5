"""Run warehouse jobs, or dry-run them on a snapshot."""

from __future__ import annotations

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from lotledger.errors import MergeConflictError, WarehouseError
from lotledger.plans import bronze, dimensions, facts, gold, removals, silver
from lotledger.plans.adoption import import_warehouse
from lotledger.plans.ingest import (
    SOURCE_TABLE,
    ingest_files,
    export_to_database,
    source_table,
)
from lotledger.plans.replay import replay_quarantines
from lotledger.plans.run import validate_layer_totals, run_warehouse
from lotledger.plans.warehouse import Warehouse
from lotledger.plans.widening import add_model_column
from lotledger.queries.index import all_queries
from lotledger.queries.snapshot import Snapshot
from lotledger.reports.loads import window_status
from lotledger.reports.star import integrity_audit
from lotledger.schemas import DIMENSIONS
from lotledger.session import build_session
from lotledger.sources.database import MARK_TABLE, Database, DatabaseMark
from lotledger.sources.filesystem import FileSystem
from lotledger.streaming import loads

_DIMENSIONS = {dimension.name: dimension for dimension in DIMENSIONS}
_MERGE_STRATEGIES = {
    "quarantine": facts.merge_into_fact,
    "refuse": facts.merge_into_fact_strict,
    "sum": facts.merge_aggregates_into_fact,
}
_WAREHOUSE_OPTIONS = ("--root", "--prefix", "--bronze", "--silver", "--mark")
_DATABASE_OPTIONS = ("--url", "--mark-table", "--jdbc-options")
_OPTIONS = {
    "--root": {"required": True, "help": "folder that holds the warehouse"},
    "--prefix": {
        "default": "",
        "help": "text to put before the names of its databases",
    },
    "--bronze": {"help": "bronze folder, if it is not under the root"},
    "--silver": {"help": "silver folder, if it is not under the root"},
    "--mark": {"help": "folder of the high-water mark, if it is not under the root"},
    "--source": {
        "help": "table name or Parquet path of the sales; by default the ingested files"
    },
    "--files": {"help": "delimited file, or folder of them, to ingest first"},
    "--since": {
        "default": "",
        "help": "first date id to look at; by default all history",
    },
    "--table": {"default": SOURCE_TABLE, "help": "name of the source table"},
    "--mark-table": {
        "default": MARK_TABLE,
        "help": "database table that holds the mark",
    },
    "--url": {
        "help": "JDBC address of a database that holds the source table and the mark"
    },
    "--jdbc-options": {"help": "JSON file of JDBC options, such as user and password"},
    "--incremental": {
        "default": dimensions.FULL,
        "choices": [dimensions.FULL, dimensions.INCREMENTAL],
        "help": "0 reads all of silver, 1 only its new batches",
    },
    "--rebuild": {"action": "store_true", "help": "start again from all of bronze"},
    "--by-period": {
        "action": "store_true",
        "help": "rebuild with files divided by month",
    },
    "--ambiguous": {
        "default": "quarantine",
        "choices": list(_MERGE_STRATEGIES),
        "help": "what to do when several sales match one stored fact",
    },
    "--every": {
        "help": "run on at an interval such as '5 minutes'; else stop when caught up"
    },
    "--output": {
        "help": "new Parquet folder for the whole result; else its first rows are shown"
    },
    "landing": {"help": "delimited file, or folder of them"},
    "url": {"help": "JDBC address of the source database"},
    "dimension": {"choices": list(_DIMENSIONS)},
    "year": {"type": int},
    "first_month": {"type": int},
    "last_month": {"type": int},
    "deletions": {
        "help": "table name or Parquet path of the source's log of deleted rows"
    },
    "lines": {"help": "table name or Parquet path of the corrected lines"},
    "date_ids": {"help": "table name or Parquet path of the corrected date ids"},
    "date_id": {"help": "the mark to go back to"},
    "header": {"help": "name of the field in the files' header"},
    "column": {"help": "name of the new column"},
    "query": {"help": "a name from the list of queries"},
    "snapshot": {"help": "folder that holds each table as <table>.parquet"},
}

Command = Callable[[Namespace], None]
_commands: dict[str, tuple[Command, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, exiting with the error message if it raises ``WarehouseError``."""
    parser = ArgumentParser(prog="lotledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, options) in _commands.items():
        summary = _get_doc_summary(command)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    try:
        args.command(args)
    except WarehouseError as error:
        sys.exit(f"lotledger: {error}")


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _commands[name] = (command, options)
        return command

    return register


@_register_command(
    "run",
    "--files",
    "--source",
    "--incremental",
    "--table",
    *_DATABASE_OPTIONS,
    *_WAREHOUSE_OPTIONS,
)
def _run(args: Namespace) -> None:
    """Run all stages in order: ingestion, bronze, silver, dimensions, fact and validation."""
    if args.files and args.source:
        raise WarehouseError("give either --files or --source")
    warehouse = _build_warehouse(args)
    source = _read(warehouse, args.source) if args.source else args.files
    database = _build_database(args) if args.url else None
    run_warehouse(
        warehouse, source, args.incremental, database, args.table, args.mark_table
    )


@_register_command("ingest", "landing", "--table", *_WAREHOUSE_OPTIONS)
def _ingest(args: Namespace) -> None:
    """Load new delimited files into the source table and quarantine invalid lines."""
    ingest_files(_build_warehouse(args), args.landing, args.table)


@_register_command("send", "url", "--table", "--jdbc-options", *_WAREHOUSE_OPTIONS)
def _export_to_database(args: Namespace) -> None:
    """Append the ingested sales to the source table of a relational database."""
    export_to_database(_build_warehouse(args), _build_database(args), args.table)


@_register_command("status", "--source", *_WAREHOUSE_OPTIONS)
def _status(args: Namespace) -> None:
    """Show the current watermark and the number of pending rows above it."""
    warehouse = _build_warehouse(args)
    window_status(_read_source(warehouse, args), warehouse.mark.read()).show(
        vertical=True
    )


@_register_command("load", "--source", *_WAREHOUSE_OPTIONS)
def _load(args: Namespace) -> None:
    """Load source rows above the watermark into bronze, then advance the watermark."""
    warehouse = _build_warehouse(args)
    source_df = _read_source(warehouse, args)
    run_log = bronze.RunLog(warehouse, source_df, None if args.source else 0)
    bronze.load_bronze(
        source_df, warehouse.bronze, warehouse.mark, warehouse.bad_dates, run_log
    )


@_register_command(
    "extract", "url", "--table", "--mark-table", "--jdbc-options", *_WAREHOUSE_OPTIONS
)
def _extract(args: Namespace) -> None:
    """Load bronze from a relational database that stores the source table and the watermark."""
    warehouse = _build_warehouse(args)
    bronze.extract_window(
        _build_database(args),
        args.table,
        warehouse.bronze,
        args.mark_table,
        warehouse.bad_dates,
    )


@_register_command("backfill", "--source", "--since", *_WAREHOUSE_OPTIONS)
def _backfill(args: Namespace) -> None:
    """Backfill bronze with late-arriving sales that the watermark has already passed."""
    warehouse = _build_warehouse(args)
    source_df = _read_source(warehouse, args)
    watermark = warehouse.mark.read()
    bronze.backfill_late_sales(source_df, warehouse.bronze, watermark, args.since)


@_register_command("silver", "--rebuild", "--by-period", *_WAREHOUSE_OPTIONS)
def _silver(args: Namespace) -> None:
    """Append new bronze batches to silver, or rebuild silver."""
    warehouse = _build_warehouse(args)
    if args.rebuild or args.by_period:
        silver.rebuild_silver(
            warehouse.bronze, warehouse.silver, args.by_period or None
        )
    else:
        silver.update_silver(warehouse.bronze, warehouse.silver)


@_register_command(
    "restate", "year", "first_month", "last_month", "--source", *_WAREHOUSE_OPTIONS
)
def _restate(args: Namespace) -> None:
    """Reload a range of months in silver from the source."""
    warehouse = _build_warehouse(args)
    period = silver.Period(args.year, args.first_month, args.last_month)
    silver.restate_period(
        _read_source(warehouse, args), warehouse.silver, period, warehouse.mark.read()
    )


@_register_command("gold", "--incremental", *_WAREHOUSE_OPTIONS)
def _gold(args: Namespace) -> None:
    """Refresh the four dimensions and then the fact table from silver."""
    gold.refresh_gold(_build_warehouse(args), args.incremental)


@_register_command("dimension", "dimension", "--incremental", *_WAREHOUSE_OPTIONS)
def _dimension(args: Namespace) -> None:
    """Merge members from silver into one dimension."""
    dimensions.refresh_dimension(
        _build_warehouse(args), _DIMENSIONS[args.dimension], args.incremental
    )


@_register_command("rebuild-fact", *_WAREHOUSE_OPTIONS)
def _rebuild_fact(args: Namespace) -> None:
    """Rebuild the fact table with one row per silver row, using the existing dimensions."""
    facts.rebuild_fact(_build_warehouse(args))


@_register_command("merge-fact", "--ambiguous", "--incremental", *_WAREHOUSE_OPTIONS)
def _merge_fact(args: Namespace) -> None:
    """Upsert silver sales into the fact table on the four surrogate keys."""
    try:
        facts.merge_silver_into_fact(
            _build_warehouse(args), _MERGE_STRATEGIES[args.ambiguous], args.incremental
        )
    except MergeConflictError as error:
        error.conflicts.show()
        raise


@_register_command("cancel", "deletions", *_WAREHOUSE_OPTIONS)
def _cancel(args: Namespace) -> None:
    """Propagate source deletions to bronze, silver and the fact table."""
    warehouse = _build_warehouse(args)
    removals.cancel_sales(warehouse, _read(warehouse, args.deletions))


@_register_command("replay", "lines", "date_ids", "--table", *_WAREHOUSE_OPTIONS)
def _replay(args: Namespace) -> None:
    """Apply corrections to quarantined rows and load the valid ones into the source and bronze."""
    warehouse = _build_warehouse(args)
    corrections = (_read(warehouse, name) for name in (args.lines, args.date_ids))
    replay_quarantines(warehouse, *corrections, args.table)


@_register_command("roll-back", "date_id", *_DATABASE_OPTIONS, *_WAREHOUSE_OPTIONS)
def _roll_back(args: Namespace) -> None:
    """Roll back the watermark and delete sales above it from bronze, silver and the fact table."""
    db_watermark = (
        DatabaseMark(_build_database(args), args.mark_table) if args.url else None
    )
    removals.roll_back_to_watermark(_build_warehouse(args), args.date_id, db_watermark)


@_register_command("add-column", "header", "column", "--table", *_WAREHOUSE_OPTIONS)
def _add_column(args: Namespace) -> None:
    """Add an input field to future loads, from the source table through to the model dimension."""
    add_model_column(_build_warehouse(args), args.header, args.column, args.table)


@_register_command("stream-files", "landing", "--table", "--every", *_WAREHOUSE_OPTIONS)
def _stream_files(args: Namespace) -> None:
    """Watch a landing directory and ingest each file as it arrives."""
    loads.stream_files(
        _build_warehouse(args), args.landing, args.table, args.every
    ).awaitTermination()


@_register_command("stream-silver", "--every", *_WAREHOUSE_OPTIONS)
def _stream_silver(args: Namespace) -> None:
    """Stream rows from new bronze files into silver."""
    loads.stream_silver(_build_warehouse(args), args.every).awaitTermination()


@_register_command("stream-gold", "--every", *_WAREHOUSE_OPTIONS)
def _stream_gold(args: Namespace) -> None:
    """Stream dimension members and facts from new bronze files into gold."""
    loads.stream_gold(_build_warehouse(args), args.every).awaitTermination()


@_register_command("check", *_WAREHOUSE_OPTIONS)
def _check(args: Namespace) -> None:
    """Audit star schema integrity and fail if row counts or revenue differ between layers."""
    warehouse = _build_warehouse(args)
    integrity_audit(warehouse.fact.read(), warehouse.read_dimensions()).show()
    validate_layer_totals(warehouse)


@_register_command("repair", *_WAREHOUSE_OPTIONS)
def _repair(args: Namespace) -> None:
    """Deduplicate dimension members and add placeholder members for orphaned keys."""
    warehouse = _build_warehouse(args)
    gold.repair_duplicate_members(warehouse)
    gold.add_placeholder_members(warehouse)


@_register_command("compact", *_WAREHOUSE_OPTIONS)
def _compact(args: Namespace) -> None:
    """Compact appended tables into fewer files and list superseded directories."""
    warehouse = _build_warehouse(args)
    for table in warehouse.tables():
        table.compact()
    print(*warehouse.superseded(), sep="\n")


@_register_command("adopt", "snapshot", *_WAREHOUSE_OPTIONS)
def _adopt(args: Namespace) -> None:
    """Initialize a warehouse from another's exported bronze, watermark, dimensions and facts."""
    warehouse = _build_warehouse(args)
    snapshot = Snapshot(warehouse.spark, args.snapshot, checked=True)
    import_warehouse(
        warehouse,
        snapshot.bronze(),
        snapshot.mark_rows(),
        snapshot.dimensions(),
        snapshot.fact(),
    )


@_register_command("queries")
def _list_queries(_: Namespace) -> None:
    """List the queries that can be run on a snapshot."""
    for name, query in all_queries().items():
        print(f"{name}: {_get_doc_summary(query)}")


@_register_command("query", "query", "snapshot", "--output")
def _run_query(args: Namespace) -> None:
    """Run a report, or dry-run a job, on a snapshot."""
    query = all_queries().get(args.query)
    if query is None:
        raise WarehouseError(f"there is no query {args.query}")
    result_df = query(build_session(), args.snapshot)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _build_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(
        build_session(), args.root, args.prefix, args.bronze, args.silver, args.mark
    )


def _build_database(args: Namespace) -> Database:
    spark, path = build_session(), args.jdbc_options
    return Database(
        spark, args.url, FileSystem(spark, path).read_json(path) if path else {}
    )


def _read_source(warehouse: Warehouse, args: Namespace) -> DataFrame:
    return (
        _read(warehouse, args.source) if args.source else source_table(warehouse).read()
    )


def _read(warehouse: Warehouse, name_or_path: str) -> DataFrame:
    reader = warehouse.spark.read
    return (
        reader.parquet(name_or_path)
        if "/" in name_or_path
        else reader.table(name_or_path)
    )


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
