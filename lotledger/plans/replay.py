"""Replay quarantined lines and rows after their senders have corrected them.

A replay uses the two quarantine tables and the ingestion ledger without rereading any files.
Released sales are written to bronze as one batch, whose attachments record all other changes. The
source, quarantine and ledger tables are then updated from those attachments, so an interrupted
replay can be resumed by rerunning it. No ingestion or load should run concurrently.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.dates import is_valid_date_id
from lotledger.operators.corrections import apply_date_corrections, revalidate_lines
from lotledger.operators.lookup import join_lookup
from lotledger.operators.multisets import subtract_small_multiset
from lotledger.operators.sales_lines import ACCEPTED, BLANK, is_rejected
from lotledger.operators.totals import require_same_totals
from lotledger.plans.bronze import REPLAYED, next_batch, quarantine_bad_dates
from lotledger.plans.ingest import (
    LEDGER,
    REJECTED_LINES,
    SOURCE_TABLE,
    UNDATED_SEGMENT,
    delivery_count,
    ledger_table,
    rejected_lines_table,
    source_table,
)
from lotledger.plans.warehouse import Warehouse
from lotledger.runtime import get_max_value, run_concurrently, union_all
from lotledger.schemas import BIGINT, BOOLEAN, INT, SALES, TEXT, build_schema
from lotledger.scratch import materialize, scratch_scope
from lotledger.sources.tables import Table

RELEASED_SALES = build_schema(
    SALES, file_name=TEXT, line_no=BIGINT, date_corrected=BOOLEAN
)

_LINE_KEYS = ["file_name", "line_no"]
_REPARSED_LINES = build_schema(
    file_name=TEXT, line_no=BIGINT, verdict=TEXT, line_text=TEXT
)
_HEADERS = build_schema(file_name=TEXT, header=TEXT)


def released_sales_table(warehouse: Warehouse) -> Table:
    """Return the table of sales replayed into bronze, with each one's source line or correction."""
    return warehouse.table("control", "released_sales", RELEASED_SALES)


def replay_quarantines(
    warehouse: Warehouse,
    corrected_lines: DataFrame,
    corrected_date_ids: DataFrame,
    table: str = SOURCE_TABLE,
) -> Table:
    """Correct quarantined records and append the valid ones to bronze, ignoring the watermark.

    ``corrected_lines`` replaces rejected lines and headers missing a required column, keyed by
    file_name and 1-based line_no. ``corrected_date_ids`` assigns a ``new_date_id`` to rows with an
    invalid date id, matched on all eleven columns. The highest ``correction_id`` for each record
    is used, even if invalid. Records that still fail stay quarantined with an updated reason.
    """
    with scratch_scope(warehouse.spark):
        _propagate_replays(warehouse, table)
        undated = source_table(warehouse, table).version().read([UNDATED_SEGMENT])
        quarantine_bad_dates(undated, warehouse.bad_dates)
        _write_replay_to_bronze(warehouse, table, corrected_lines, corrected_date_ids)
        _propagate_replays(warehouse, table)
    return released_sales_table(warehouse)


def _write_replay_to_bronze(
    warehouse: Warehouse,
    table: str,
    corrected_lines: DataFrame,
    corrected_date_ids: DataFrame,
) -> None:
    ledger = ledger_table(warehouse, table).version()
    rejected = rejected_lines_table(warehouse, table).version().read()
    lines, headers = revalidate_lines(
        rejected, ledger.read(), corrected_lines, warehouse.added_columns
    )
    accepted = lines.filter(F.col("verdict") == ACCEPTED).drop("verdict", "line_text")
    accepted = accepted.withColumn("load_no", F.lit(delivery_count(ledger)))
    corrected = apply_date_corrections(
        union_all(accepted, warehouse.bad_dates.version().read()), corrected_date_ids
    )
    sales = materialize(corrected.filter("date_corrected OR line_no IS NOT NULL"))
    if all(changes.isEmpty() for changes in (sales, lines, headers)):
        return

    released = sales.filter(is_valid_date_id())
    warehouse.bronze.add(
        next_batch(REPLAYED, warehouse.bronze.batches()),
        released,
        check=lambda written: require_same_totals(released=released, bronze=written),
        attached={
            "sales": sales,
            "lines": lines.select(*_REPARSED_LINES.names),
            "headers": headers,
        },
        reach=get_max_value(released, "date_id") or "",
    )


def _propagate_replays(warehouse: Warehouse, table: str) -> None:
    """Propagate bronze replay batches to the other tables, marking each batch as applied last."""
    bronze = warehouse.bronze
    released_table = released_sales_table(warehouse)
    sales_schema = build_schema(
        bronze.schema, load_no=INT, file_name=TEXT, line_no=BIGINT
    )
    sales_schema = build_schema(sales_schema, old_date_id=TEXT, date_corrected=BOOLEAN)
    replay_batches = {batch for batch in bronze.batches() if batch.startswith(REPLAYED)}
    for batch in sorted(replay_batches - released_table.version().applied):
        sales = bronze.attachment(batch, "sales", sales_schema)
        lines = bronze.attachment(batch, "lines", _REPARSED_LINES)
        headers = bronze.attachment(batch, "headers", _HEADERS)
        updates = [
            (
                source_table(warehouse, table),
                partial(_apply_source_corrections, sales),
                [UNDATED_SEGMENT],
            ),
            (warehouse.bad_dates, partial(_get_remaining_undated_sales, sales), None),
            (
                rejected_lines_table(warehouse, table),
                partial(_get_remaining_rejected_lines, lines),
                None,
            ),
            (
                ledger_table(warehouse, table),
                partial(_apply_ledger_corrections, lines, headers),
                None,
            ),
        ]
        tasks = (partial(target.fold_in, batch, *args) for target, *args in updates)
        run_concurrently(warehouse.spark, *tasks)
        released_table.append(
            batch, sales.filter(is_valid_date_id()).select(*RELEASED_SALES.names)
        )


def _get_corrected_rows(sales: DataFrame) -> DataFrame:
    """Return the date-corrected source rows with their original values and ``new_date_id``."""
    renames = {"date_id": "new_date_id", "old_date_id": "date_id"}
    return sales.filter(F.isnull("line_no")).toDF(
        *(renames.get(c, c) for c in sales.columns)
    )


def _apply_source_corrections(sales: DataFrame, undated: DataFrame) -> DataFrame:
    date_corrections = (
        _get_corrected_rows(sales).select(*SALES.names, "new_date_id").distinct()
    )
    joined = join_lookup(undated, date_corrections, SALES.names, null_safe=True)
    corrected = joined.withColumn("date_id", F.coalesce("new_date_id", "date_id"))
    return union_all(corrected, sales.filter(F.isnotnull("line_no"))).select(
        *undated.columns
    )


def _get_remaining_undated_sales(sales: DataFrame, listed: DataFrame) -> DataFrame:
    remaining = subtract_small_multiset(
        listed, _get_corrected_rows(sales).select(*listed.columns)
    )
    return remaining.unionByName(
        sales.filter(~is_valid_date_id()).select(*listed.columns)
    )


def _get_remaining_rejected_lines(lines: DataFrame, listed: DataFrame) -> DataFrame:
    still_rejected = lines.filter(is_rejected()).toDF(*REJECTED_LINES.names)
    return listed.join(lines, _LINE_KEYS, "anti").unionByName(still_rejected)


def _apply_ledger_corrections(
    lines: DataFrame, headers: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Store corrected headers and adjust each file's counts for lines now accepted or blank."""
    verdict_counts = (
        lines.groupBy("file_name").pivot("verdict", [ACCEPTED, BLANK]).count()
    )
    accepted_count, blank_count = (
        F.coalesce(verdict, F.lit(0)) for verdict in (ACCEPTED, BLANK)
    )
    updated_columns = {
        "header": F.coalesce("mended", "header"),
        "data_lines": F.col("data_lines") - blank_count,
        "rows_loaded": F.col("rows_loaded") + accepted_count,
        "lines_rejected": F.col("lines_rejected") - accepted_count - blank_count,
    }
    return (
        ledger.join(verdict_counts, "file_name", "left")
        .join(headers.toDF("file_name", "mended"), "file_name", "left")
        .withColumns(updated_columns)
        .select(*LEDGER.names)
    )
