"""Bootstrap a warehouse from an existing one, preserving its surrogate keys and watermark."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.plans.ingest import source_table
from lotledger.plans.warehouse import Warehouse
from lotledger.runtime import run_concurrently
from lotledger.schemas import WATERMARK, SALES, TEXT, DimensionRows, conform_to_schema
from lotledger.sources.tables import Table


def import_warehouse(
    warehouse: Warehouse,
    bronze: DataFrame | None = None,
    mark: DataFrame | None = None,
    dimensions: DimensionRows | None = None,
    fact: DataFrame | None = None,
    source: DataFrame | None = None,
) -> None:
    """Copy the given tables into ``warehouse`` without modifying the originals.

    Tables that already exist in the warehouse are skipped, so a failed import can be retried.
    All ``source`` rows are imported as load 0, ahead of the first ingested files.
    """
    tables = [
        (warehouse.dimension(dim), rows) for dim, rows in (dimensions or {}).items()
    ]
    if fact is not None:
        tables.append((warehouse.fact, fact))
    steps = [partial(_copy_table, table, rows) for table, rows in tables]
    if source is not None:
        load_metadata = {"load_no": F.lit(0), "file_name": F.lit(None).cast(TEXT)}
        sales = conform_to_schema(source, SALES, warehouse.bronze.added).withColumns(
            load_metadata
        )
        # The source has only two segments, so rebalancing would shuffle all rows to save few files.
        steps.append(
            partial(_copy_table, source_table(warehouse), sales, rebalance=False)
        )
    if bronze is not None and not warehouse.bronze.batches():
        steps.append(partial(warehouse.bronze.add, "history", bronze))
    if mark is not None and warehouse.mark.read() is None:
        steps.append(
            partial(
                conform_to_schema(mark, WATERMARK).write.parquet,
                warehouse.mark.path,
                "append",
            )
        )
    run_concurrently(warehouse.spark, *steps)


def _copy_table(table: Table, rows: DataFrame, rebalance: bool = True) -> None:
    version = table.version()
    if not version.number:
        table.publish(
            conform_to_schema(rows, table.initial_schema), version, rebalance=rebalance
        )
