"""Recovery drills that check job correctness after injected failures and under concurrent runs.

Each restart uses a new :class:`Warehouse` instance, so it relies only on persisted state.
"""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.errors import WarehouseError
from lotledger.operators.enrichment import to_silver
from lotledger.operators.multisets import compare_copies
from lotledger.plans.bronze import absent_sales, load_bronze
from lotledger.plans.gold import add_to_gold, refresh_gold
from lotledger.plans.ingest import Ingestion
from lotledger.plans.warehouse import Warehouse
from lotledger.queries.bronze import with_mark
from lotledger.queries.shared_sql import DATA_LINES, WINDOW_ROWS, union_dimensions_sql
from lotledger.queries.snapshot import Snapshot
from lotledger.queries.stops import (
    InjectedFailure,
    FailingIngestion,
    FailingWatermark,
    FailingWarehouse,
)
from lotledger.reports.star import union_dimension_members, refresh_audit
from lotledger.runtime import get_max_value, run_concurrently
from lotledger.schemas import DIMENSIONS
from lotledger.scratch import materialize


def bronze_load_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily bronze totals after restarting a load that failed before saving its watermark.

    The latest delivery arrives before the restart and partly overlaps the interrupted window.
    """
    snapshot = Snapshot(spark, sf_dir)
    warehouse = snapshot.warehouse(mark=True)
    source = snapshot.source()
    prior_deliveries = source.filter(
        F.col("load_no") < F.lit(get_max_value(source, "load_no"))
    )
    with suppress(InjectedFailure):
        load_bronze(
            prior_deliveries,
            warehouse.bronze,
            FailingWatermark(spark, warehouse.mark.path),
        )

    restarted = _reopen_warehouse(warehouse)
    load_bronze(source, restarted.bronze, restarted.mark)
    totals = (
        restarted.bronze.read()
        .groupBy("date_id")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("revenue").alias("revenue"),
            F.sum("units_sold").alias("units_sold"),
        )
    )
    return with_mark(totals, restarted.mark.read())


BRONZE_LOAD_RESTART_SQL = f"""
    SELECT date_id, count(*) AS row_count, sum(revenue)::BIGINT AS revenue,
        sum(units_sold)::BIGINT AS units_sold, max(date_id) OVER () AS last_load
    FROM {WINDOW_ROWS} GROUP BY date_id"""


def ingest_restart_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-file load counts after resuming a failed ingestion and then rerunning it.

    The first run fails with about half of the files written but not yet recorded in the ledger.
    """
    snapshot = Snapshot(spark, sf_dir)
    warehouse = snapshot.warehouse()
    landing_dir = snapshot.landing_folder()
    batch_size = snapshot.lines().select("file_name").distinct().count() // 2 + 1
    with suppress(InjectedFailure):
        FailingIngestion(warehouse, landing_dir, files_per_batch=batch_size).run()

    for _ in range(2):
        restarted = Ingestion(_reopen_warehouse(warehouse), landing_dir)
        restarted.run()
    return restarted.account()


INGEST_RESTART_LEDGER_SQL = f"""
    SELECT file_name, count(line_no) AS data_lines, count(line_no) - count(reason) AS rows_loaded,
        count(reason) AS lines_rejected
    FROM (SELECT DISTINCT file_name FROM csv_lines) LEFT JOIN {DATA_LINES} USING (file_name)
    GROUP BY file_name"""


def gold_refresh_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit each dimension after restarting a gold refresh that failed on its third table."""
    snapshot = Snapshot(spark, sf_dir)
    warehouse = snapshot.warehouse(silver=True, dimensions=DIMENSIONS, fact=True)
    with suppress(InjectedFailure):
        refresh_gold(FailingWarehouse(spark, warehouse.root, warehouse.prefix))
    members_at_failure = union_dimension_members(
        _reopen_warehouse(warehouse).read_dimensions()
    )

    restarted = _reopen_warehouse(warehouse)
    refresh_gold(restarted)
    comparison = compare_copies(
        members_at_failure, union_dimension_members(restarted.read_dimensions())
    )
    if not comparison.filter("left_copies > right_copies").isEmpty():
        raise WarehouseError(
            "a key that was readable at the stop did not survive the restart"
        )
    return refresh_audit(
        snapshot.dimensions(), restarted.read_dimensions(), restarted.fact.read()
    )


def _refresh_audit_sql(sales: str) -> str:
    return union_dimensions_sql(f"""
        SELECT <name> AS dimension, kept + added AS row_count, kept + added AS distinct_keys,
            kept AS kept_rows, linked_facts, linked_revenue
        FROM (SELECT count(*) AS linked_facts, coalesce(sum(revenue), 0)::BIGINT AS linked_revenue,
                (SELECT count(*) FROM <stored>) AS kept,
                count(DISTINCT <id>) FILTER (NOT EXISTS (FROM <stored> d WHERE d.<id> = s.<id>))
                    AS added
            FROM {sales} s WHERE <id> IS NOT NULL)""")


GOLD_REFRESH_RESTART_SQL = _refresh_audit_sql("bronze_rawdata")


def overlapping_gold_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit each dimension after two concurrent loads into gold.

    The scheduled run loads bronze; the backfill loads source sales whose IDs are not in bronze.
    No member was lost if every sale with an ID joins to its dimension, and no surrogate key was
    assigned twice if the distinct key count equals the row count.
    """
    snapshot = Snapshot(spark, sf_dir)
    warehouse = snapshot.warehouse(dimensions=DIMENSIONS)
    bronze = snapshot.bronze()
    missing_sales = materialize(absent_sales(snapshot.source(), bronze))
    run_concurrently(
        spark,
        lambda: add_to_gold(
            _reopen_warehouse(warehouse), "scheduled", to_silver(bronze)
        ),
        lambda: add_to_gold(
            _reopen_warehouse(warehouse), "backfill", to_silver(missing_sales)
        ),
    )
    return refresh_audit(
        snapshot.dimensions(), warehouse.read_dimensions(), warehouse.fact.read()
    )


OVERLAPPING_GOLD_RUNS_SQL = _refresh_audit_sql("""(
    FROM bronze_rawdata UNION ALL BY NAME
    FROM source_car_data s ANTI JOIN bronze_rawdata b
    ON [s.branch_id, s.dealer_id, s.model_id, s.date_id]
        IS NOT DISTINCT FROM [b.branch_id, b.dealer_id, b.model_id, b.date_id])""")


def _reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    return Warehouse(warehouse.spark, warehouse.root, warehouse.prefix)
