"""Queries that run the warehouse pipeline end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotledger.operators.star import denormalize_facts
from lotledger.plans.bronze import run_log_table
from lotledger.plans.dimensions import INCREMENTAL
from lotledger.plans.gold import refresh_gold
from lotledger.plans.ingest import source_table
from lotledger.plans.run import run_warehouse
from lotledger.plans.silver import update_silver
from lotledger.queries.bronze import with_mark
from lotledger.queries.shared_sql import (
    DATA_LINES,
    KEY_COLUMNS,
    LOADED_BRONZE,
    WATERMARK,
    SALE_COLUMNS,
    SALES_STAR,
    IS_VALID_DATE_ID,
    WINDOW_ROWS,
)
from lotledger.queries.snapshot import Snapshot
from lotledger.reports.loads import daily_load_summary
from lotledger.schemas import DATE, DIMENSIONS, KEYS
from lotledger.sources.filesystem import FileSystem
from lotledger.sources.landing import write_files

_NO_MEMBERS = ", ".join(
    f"stored_{d.table} AS (FROM main.stored_{d.table} WHERE false)" for d in DIMENSIONS
)


def warehouse_first_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the denormalized facts after loading the landing files into an empty warehouse."""
    snapshot = Snapshot(spark, sf_dir)
    warehouse = snapshot.warehouse()
    run_warehouse(warehouse, snapshot.landing_folder())
    return denormalize_facts(warehouse.fact.read(), warehouse.read_dimensions())


WAREHOUSE_FIRST_RUN_SQL = f"""
    WITH {_NO_MEMBERS},
    sales AS (SELECT {SALE_COLUMNS} FROM {DATA_LINES} WHERE reason IS NULL AND {IS_VALID_DATE_ID})
    {SALES_STAR}"""


def warehouse_incremental_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load an existing warehouse's pending window, refresh gold and return denormalized facts."""
    snapshot = Snapshot(spark, sf_dir)
    warehouse = snapshot.warehouse(mark=True, bronze=True, dimensions=DIMENSIONS)
    run_warehouse(warehouse, snapshot.source())
    return denormalize_facts(warehouse.fact.read(), warehouse.read_dimensions())


WAREHOUSE_INCREMENTAL_RUN_SQL = f"WITH sales AS {LOADED_BRONZE} {SALES_STAR}"


def warehouse_append_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the pending window to every layer without a rebuild and return denormalized facts.

    Silver and gold are first built from bronze to reproduce the state after the previous run.
    """
    snapshot = Snapshot(spark, sf_dir)
    warehouse = snapshot.warehouse(mark=True, bronze=True)
    update_silver(warehouse.bronze, warehouse.silver)
    refresh_gold(warehouse)
    run_warehouse(warehouse, snapshot.source(), INCREMENTAL)
    return denormalize_facts(warehouse.fact.read(), warehouse.read_dimensions()).drop(
        *KEYS
    )


WAREHOUSE_APPEND_RUN_SQL = f"""
    SELECT * EXCLUDE ({KEY_COLUMNS}) FROM ({WAREHOUSE_INCREMENTAL_RUN_SQL})"""


def warehouse_delivery_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the daily load summary after two runs: one with no files, then one with new files."""
    snapshot = Snapshot(spark, sf_dir)
    warehouse = snapshot.warehouse(
        source=True, mark=True, bronze=True, dimensions=DIMENSIONS
    )
    fs = FileSystem(spark, warehouse.root)
    with fs.temporary_folder(warehouse.root) as landing_dir:
        fs.make_folder(landing_dir)
        run_warehouse(warehouse, landing_dir)
    write_files(snapshot.lines(), landing_dir)
    run_warehouse(warehouse, landing_dir, INCREMENTAL)

    summary_df = daily_load_summary(
        source_table(warehouse).read(),
        run_log_table(warehouse).read(),
        warehouse.bad_dates.read(),
        denormalize_facts(
            warehouse.fact.read(), {DATE: warehouse.dimension(DATE).read()}
        ),
    )
    return with_mark(summary_df, warehouse.mark.read())


WAREHOUSE_DELIVERY_RUN_SQL = f"""
    WITH first_mark AS (SELECT coalesce(max(date_id), {WATERMARK}) AS mark FROM {WINDOW_ROWS}),
    sales AS (
        SELECT date_id, revenue, CASE WHEN NOT {IS_VALID_DATE_ID} THEN 'bad'
            WHEN date_id <= {WATERMARK} THEN 'passed' ELSE 'copied' END AS fate
        FROM source_car_data
        UNION ALL
        SELECT date_id, revenue, CASE WHEN NOT {IS_VALID_DATE_ID} THEN 'bad'
            WHEN date_id <= (FROM first_mark) THEN 'late' ELSE 'copied' END
        FROM {DATA_LINES} WHERE reason IS NULL
        UNION ALL SELECT date_id, revenue, 'held' FROM bronze_rawdata)
    SELECT date_id, count(*) FILTER (fate = 'copied') AS copied_rows,
        count(*) FILTER (fate = 'late') AS late_rows,
        count(*) FILTER (fate = 'bad') AS bad_date_rows,
        count(*) FILTER (fate IN ('held', 'copied')) AS fact_rows,
        coalesce(sum(revenue) FILTER (fate IN ('held', 'copied')), 0)::BIGINT AS fact_revenue,
        (SELECT coalesce(max(date_id), {WATERMARK}) FROM sales WHERE fate = 'copied') AS last_load
    FROM sales GROUP BY date_id"""
