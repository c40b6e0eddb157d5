"""Queries that modify a live warehouse: cancellations, corrections, rollbacks and new columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.operators.ordering import running_total_per_group
from lotledger.operators.star import denormalize_facts
from lotledger.operators.totals import require_same_totals
from lotledger.plans.bronze import load_bronze
from lotledger.plans.dimensions import refresh_dimension
from lotledger.plans.facts import rebuild_fact
from lotledger.plans.gold import refresh_gold
from lotledger.plans.ingest import ingest_files, source_table
from lotledger.plans.removals import (
    cancel_sales,
    roll_back_to_watermark,
    unmatched_deletions_table,
)
from lotledger.plans.replay import RELEASED_SALES, replay_quarantines
from lotledger.plans.silver import update_silver
from lotledger.plans.warehouse import Warehouse
from lotledger.plans.widening import add_model_column
from lotledger.queries.bronze import with_mark
from lotledger.queries.dimensions import with_previous_key
from lotledger.queries.shared_sql import (
    DATA_LINES,
    KEY_COLUMNS,
    LATEST_CORRECTED_LINES,
    WATERMARK,
    SALE_COLUMNS,
    MIN_SURROGATE_KEYS,
    SALES_STAR,
    IS_VALID_DATE_ID,
    data_lines_sql,
    merged_dimension_sql,
    silver_sql,
)
from lotledger.queries.snapshot import Snapshot
from lotledger.runtime import run_concurrently
from lotledger.schemas import DIMENSIONS, KEYS, MODEL, SALES

_SAME_SALE = " AND ".join(
    f"s.{name} IS NOT DISTINCT FROM c.{name}" for name in SALES.names
)


def sale_cancellations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Submit the source deletions twice and return the fact table with per-layer row counts."""
    snapshot = Snapshot(spark, sf_dir)
    warehouse = snapshot.warehouse(bronze=True, dimensions=DIMENSIONS)
    update_silver(warehouse.bronze, warehouse.silver)
    rebuild_fact(warehouse)
    for _ in range(2):
        cancel_sales(warehouse, snapshot.deletions())
    stores = {
        "bronze_rows": warehouse.bronze,
        "silver_rows": warehouse.silver,
        "unmatched_deletions": unmatched_deletions_table(warehouse),
    }
    counts = run_concurrently(spark, *(store.read().count for store in stores.values()))
    count_columns = {
        name: F.lit(count).cast("long") for name, count in zip(stores, counts)
    }
    return warehouse.fact.read().withColumns(count_columns)


SALE_CANCELLATIONS_SQL = f"""
    WITH deleted AS (SELECT {SALE_COLUMNS} FROM (SELECT DISTINCT * FROM source_deletions)),
    sales AS (FROM bronze_rawdata EXCEPT ALL FROM deleted)
    SELECT revenue, units_sold, revperunit, {MIN_SURROGATE_KEYS},
        count(*) OVER () AS bronze_rows, count(*) OVER () AS silver_rows,
        (SELECT count(*) FROM (FROM deleted EXCEPT ALL FROM bronze_rawdata)) AS unmatched_deletions
    FROM ({silver_sql("sales")}) s"""


def quarantine_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Submit the line and date id corrections twice and return the sales added to bronze."""
    snapshot = Snapshot(spark, sf_dir)
    warehouse = snapshot.warehouse(source=True)
    ingest_files(warehouse, snapshot.landing_folder())
    _run_bronze_load(warehouse)
    bronze_before = warehouse.bronze.read(warehouse.bronze.batches())

    # Snapshot line numbers may have gaps, whereas lines in the file are numbered consecutively from 1.
    lines = snapshot.lines().select("file_name", "line_no", F.lit(1).alias("one"))
    line_positions = running_total_per_group(
        lines, ["file_name"], ["line_no"], "one", "place"
    ).drop("one")
    corrected_lines = _renumber_lines(
        snapshot.corrected_lines(), line_positions, "line_no", "place"
    )
    for _ in range(2):
        released = replay_quarantines(
            warehouse, corrected_lines, snapshot.corrected_date_ids()
        )
    _run_bronze_load(warehouse)

    expected = bronze_before.select("revenue").union(released.read().select("revenue"))
    require_same_totals(expected=expected, bronze=warehouse.bronze.read())
    return _renumber_lines(released.read(), line_positions, "place", "line_no").select(
        *RELEASED_SALES.names
    )


QUARANTINE_REPLAY_SQL = f"""
    WITH loaded AS MATERIALIZED {DATA_LINES},
    rejected AS (FROM loaded WHERE reason IS NOT NULL),
    replaceable AS (
        SELECT file_name, line_no FROM rejected UNION ALL
        SELECT file_name, min(line_no) FROM csv_lines
        WHERE file_name IN (SELECT file_name FROM rejected WHERE reason = 'header') GROUP BY ALL),
    mended AS (
        SELECT file_name, line_no, coalesce(c.line_text, l.line_text) AS line_text
        FROM csv_lines l
        LEFT JOIN (FROM {LATEST_CORRECTED_LINES} JOIN replaceable USING (file_name, line_no)) c
        USING (file_name, line_no)),
    waiting AS (
        SELECT {SALE_COLUMNS}, file_name, line_no
        FROM {data_lines_sql("mended")} SEMI JOIN rejected USING (file_name, line_no)
        WHERE reason IS NULL
        UNION ALL SELECT {SALE_COLUMNS}, NULL, NULL FROM source_car_data WHERE NOT {IS_VALID_DATE_ID}
        UNION ALL SELECT {SALE_COLUMNS}, NULL, NULL FROM loaded
        WHERE reason IS NULL AND NOT {IS_VALID_DATE_ID}),
    new_ids AS (
        FROM corrected_date_ids WHERE NOT {IS_VALID_DATE_ID}
        QUALIFY correction_id = max(correction_id) OVER (PARTITION BY {SALE_COLUMNS}))
    FROM (
        SELECT s.* REPLACE (coalesce(new_date_id, s.date_id) AS date_id),
            new_date_id IS NOT NULL AS date_corrected
        FROM waiting s LEFT JOIN new_ids c ON {_SAME_SALE})
    WHERE {IS_VALID_DATE_ID}"""


def load_rollback(spark: SparkSession, sf_dir: str, mark: str = "DT01186") -> DataFrame:
    """Roll back the watermark, delete the sales above it and return the denormalized facts."""
    warehouse = Snapshot(spark, sf_dir).warehouse(
        mark=True, bronze=True, dimensions=DIMENSIONS
    )
    update_silver(warehouse.bronze, warehouse.silver)
    refresh_gold(warehouse)
    roll_back_to_watermark(warehouse, mark)
    denormalized = denormalize_facts(warehouse.fact.read(), warehouse.read_dimensions())
    return with_mark(denormalized.drop(*KEYS), warehouse.mark.read())


LOAD_ROLLBACK_SQL = f"""
    WITH sales AS (
        FROM bronze_rawdata WHERE NOT ({IS_VALID_DATE_ID} AND date_id > least('DT01186', {WATERMARK})))
    SELECT * EXCLUDE ({KEY_COLUMNS}), least('DT01186', {WATERMARK}) AS last_load
    FROM ({SALES_STAR})"""


def product_name_rollout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the product name input field to a live warehouse and return the model dimension."""
    snapshot = Snapshot(spark, sf_dir)
    warehouse = snapshot.warehouse(mark=True, bronze=True, dimensions=[MODEL])
    update_silver(warehouse.bronze, warehouse.silver)

    add_model_column(warehouse, "Product_Name", "product_name")
    ingest_files(warehouse, snapshot.landing_folder())
    _run_bronze_load(warehouse)
    update_silver(warehouse.bronze, warehouse.silver)
    models = refresh_dimension(warehouse, MODEL).read()

    predicates = {
        "named_rows": F.isnotnull("product_name"),
        "unnamed_rows": F.isnull("product_name"),
    }
    sales_by_model = warehouse.silver.read().groupBy(MODEL.id)
    counts = sales_by_model.agg(
        *(F.count_if(predicate).alias(name) for name, predicate in predicates.items())
    )
    keyed = with_previous_key(models, snapshot.dimension(MODEL), MODEL)
    return (
        keyed.join(counts, MODEL.id, "left")
        .select(*keyed.columns, *predicates)
        .fillna(0, [*predicates])
    )


PRODUCT_NAME_ROLLOUT_SQL = f"""
    WITH sales AS MATERIALIZED (
        FROM bronze_rawdata UNION ALL BY NAME
        SELECT {SALE_COLUMNS}, product_name FROM {DATA_LINES}
        WHERE reason IS NULL AND {IS_VALID_DATE_ID} AND date_id > coalesce({WATERMARK}, '')),
    sold AS (
        SELECT model_id, count(*) AS all_rows, count(product_name) AS named,
            last(product_name ORDER BY date_id, product_name) FILTER (product_name IS NOT NULL)
                AS product_name
        FROM sales GROUP BY model_id)
    SELECT dim_model_key, model_id, model_catogery, product_name, previous_key,
        coalesce(named, 0) AS named_rows, coalesce(all_rows - named, 0) AS unnamed_rows
    FROM ({merged_dimension_sql(MODEL, "sales")}) LEFT JOIN sold USING (model_id)"""


def _run_bronze_load(warehouse: Warehouse) -> None:
    source = source_table(warehouse).read()
    load_bronze(source, warehouse.bronze, warehouse.mark, warehouse.bad_dates)


def _renumber_lines(df: DataFrame, places: DataFrame, old: str, new: str) -> DataFrame:
    line_mapping = places.select("file_name", old, new).toDF(
        "file_name", "line_no", "number"
    )
    joined = df.join(line_mapping, ["file_name", "line_no"], "left")
    return joined.withColumn("line_no", F.col("number")).drop("number")
