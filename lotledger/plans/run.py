"""Run the end-to-end pipeline: files, source, bronze, silver, dimensions and fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lotledger.errors import WarehouseError
from lotledger.operators.totals import require_same_totals
from lotledger.plans.bronze import RunLog, extract_window, load_bronze
from lotledger.plans.dimensions import FULL
from lotledger.plans.gold import refresh_gold
from lotledger.plans.ingest import (
    SOURCE_TABLE,
    ingest_files,
    export_to_database,
    source_table,
)
from lotledger.plans.silver import get_bronze_diff, is_restated, update_silver
from lotledger.plans.warehouse import Warehouse
from lotledger.sources.database import MARK_TABLE, Database


def run_warehouse(
    warehouse: Warehouse,
    source: DataFrame | str | None = None,
    incremental: str = FULL,
    database: Database | None = None,
    table: str = SOURCE_TABLE,
    watermark_table: str = MARK_TABLE,
) -> None:
    """Build or update a warehouse from a source DataFrame or a landing file or folder.

    Files are appended to the source ``table``; without a ``source``, that table is used as is.
    If ``database`` is given, it stores the table and the watermark. Rows with an invalid date id
    go to ``quarantine.bad_date_ids``; loaded and late rows are logged in ``control.load_runs``.

    Stages run in order and stop at the first failure. Every stage is idempotent, so a failed run
    can be retried. With ``incremental='1'``, only new sales are loaded into gold and validated;
    with ``'0'``, the fact table is rebuilt and all data is validated.
    """
    warehouse.create_databases()
    if isinstance(source, DataFrame):
        if database:
            raise WarehouseError(
                "the source is either given rows or a database, not both"
            )
        run_log = RunLog(warehouse, source)
    else:
        if source:
            ingest_files(warehouse, source, table)
        run_log = RunLog(
            warehouse, source_table(warehouse, table).read(), history_load_no=0
        )

    if database:
        export_to_database(warehouse, database, table)
        extract_window(
            database,
            table,
            warehouse.bronze,
            watermark_table,
            warehouse.bad_dates,
            run_log,
        )
    else:
        load_bronze(
            run_log.source,
            warehouse.bronze,
            warehouse.mark,
            warehouse.bad_dates,
            run_log,
        )

    if warehouse.bronze.exists():
        update_silver(warehouse.bronze, warehouse.silver)
        appended_batches = refresh_gold(warehouse, incremental)
        if appended_batches is None:
            # A rebuilt fact table was already validated against silver before being published.
            require_same_totals(
                **_get_revenue_by_layer(
                    warehouse, None, fact=warehouse.fact.version().read()
                )
            )
        elif appended_batches:
            validate_layer_totals(warehouse, appended_batches)


def validate_layer_totals(
    warehouse: Warehouse, batches: list[str] | None = None
) -> None:
    """Raise unless row counts and revenue match across bronze, silver and the fact table.

    ``batches`` limits the check to the given batches, which must have been appended to all three.
    Restated periods may differ from bronze, but only by exactly the recorded diff.
    """
    version = warehouse.fact.version()
    fact = version.read() if batches is None else version.folder.read(batches)
    silver = warehouse.silver.read(batches)
    require_same_totals(
        **_get_revenue_by_layer(warehouse, batches, silver=silver, fact=fact)
    )


def _get_revenue_by_layer(
    warehouse: Warehouse, batches: list[str] | None, **downstream: DataFrame
) -> dict[str, DataFrame]:
    """Return revenue rows for bronze and each downstream layer, adjusted for restatement diffs."""
    layers = {"bronze": warehouse.bronze.read(batches), **downstream}
    if not is_restated(warehouse.silver):
        return layers
    gained, lost = (
        df.select("revenue") for df in get_bronze_diff(warehouse.silver, batches)
    )
    return {
        name: df.select("revenue").union(lost if name in downstream else gained)
        for name, df in layers.items()
    }
