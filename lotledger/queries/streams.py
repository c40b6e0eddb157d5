"""Queries that replay a snapshot table as a stream.

The table is delivered in batches. After each batch the stream starts, processes the available data
and stops, so every run after the first resumes from a checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotledger.plans.ingest import source_table
from lotledger.plans.warehouse import Warehouse
from lotledger.queries.dimensions import with_previous_key
from lotledger.queries.shared_sql import (
    CATEGORY,
    DATA_LINES,
    DAY_NUMBER,
    SALE_COLUMNS,
    IS_VALID_DATE_ID,
    merged_dimension_sql,
    silver_sql,
)
from lotledger.queries.snapshot import Snapshot
from lotledger.reports.star import dealer_category_activity
from lotledger.schemas import DEALER
from lotledger.scratch import scratch_folder
from lotledger.sources.filesystem import FileSystem
from lotledger.sources.folders import BATCH_PREFIX, write_parquet_unsorted
from lotledger.streaming import loads, summaries
from lotledger.streaming.runner import read_parquet_stream

_ARRIVALS = 3


def stream_file_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream landing files into the source table and return totals by file and day."""
    snapshot = Snapshot(spark, sf_dir)
    warehouse = snapshot.warehouse()
    outbox = snapshot.landing_folder()
    landing_dir = f"{warehouse.root}/landing"
    files = [
        f"file_name={name}"
        for name in FileSystem(spark, outbox).names(outbox, "file_name=")
    ]
    batches = [files[offset::_ARRIVALS] for offset in range(min(_ARRIVALS, len(files)))]
    _deliver_files(
        spark,
        outbox,
        landing_dir,
        batches,
        partial(loads.stream_files, warehouse, landing_dir),
    )
    return (
        source_table(warehouse)
        .read()
        .groupBy("file_name", "date_id")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("revenue").alias("revenue"),
            F.sum("units_sold").alias("units_sold"),
        )
    )


STREAM_FILE_INGEST_SQL = f"""
    SELECT file_name, date_id, count(*) AS row_count, sum(revenue)::BIGINT AS revenue,
        sum(units_sold)::BIGINT AS units_sold
    FROM {DATA_LINES} WHERE reason IS NULL GROUP BY ALL"""


def stream_bronze_to_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build silver incrementally from a stream of new bronze files."""
    snapshot = Snapshot(spark, sf_dir)
    warehouse = snapshot.warehouse()
    start = partial(loads.stream_silver, warehouse)
    _deliver_rows(
        snapshot.bronze(),
        _out_of_order_arrival("date_id"),
        warehouse.bronze.path,
        start,
    )
    return warehouse.silver.read()


STREAM_BRONZE_TO_SILVER_SQL = silver_sql("bronze_rawdata")


def stream_dealer_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the dealer dimension from a stream; late sales never overwrite a newer name."""
    snapshot = Snapshot(spark, sf_dir)
    warehouse = snapshot.warehouse(dimensions=[DEALER])
    stream_fn = partial(loads.stream_dimension, dimension=DEALER)
    _simulate_stream(
        warehouse, snapshot.source(), _out_of_order_arrival("load_no"), stream_fn
    )
    return with_previous_key(
        warehouse.dimension(DEALER).read(), snapshot.dimension(DEALER), DEALER
    )


# New surrogate keys depend on arrival order, so they are excluded.
STREAMED_DEALER_MEMBERS_SQL = f"""
    SELECT * EXCLUDE (dim_dealer_key) FROM ({merged_dimension_sql(DEALER, "source_car_data")})"""


def stream_star_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream sales into an empty star schema and return activity by dealer and category."""
    snapshot = Snapshot(spark, sf_dir)
    warehouse = snapshot.warehouse()
    _simulate_stream(
        warehouse,
        snapshot.bronze(),
        _out_of_order_arrival("date_id"),
        loads.stream_star,
    )
    return dealer_category_activity(warehouse.fact.read(), warehouse.read_dimensions())


STREAM_STAR_LOAD_SQL = f"""
    SELECT dealer_id, {CATEGORY} AS model_catogery, count(*) AS fact_rows,
        sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold,
        count(DISTINCT branch_id) AS branches, count(DISTINCT date_id) AS selling_days
    FROM bronze_rawdata GROUP BY ALL"""


def stream_distinct_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the source stream across batches and return the distinct sales."""
    snapshot = Snapshot(spark, sf_dir)
    warehouse = snapshot.warehouse()
    _simulate_stream(
        warehouse,
        snapshot.source(),
        _out_of_order_arrival("load_no"),
        loads.stream_distinct,
    )
    return loads.distinct_sales_table(warehouse).read()


STREAM_DISTINCT_SALES_SQL = f"SELECT DISTINCT {SALE_COLUMNS} FROM source_car_data"


def stream_units_by_year_branch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally aggregate units sold by year and branch name as sales arrive."""
    snapshot = Snapshot(spark, sf_dir)
    warehouse = snapshot.warehouse()
    _simulate_stream(
        warehouse,
        snapshot.source(),
        _out_of_order_arrival("load_no"),
        summaries.stream_units,
    )
    return summaries.units_table(warehouse).read()


STREAM_UNITS_BY_YEAR_BRANCH_SQL = """
    SELECT sale_year, branchname, count(*) AS row_count, sum(units_sold)::BIGINT AS total_units_sold
    FROM source_car_data GROUP BY ALL"""


def stream_weekly_revenue(
    spark: SparkSession, sf_dir: str, lateness_days: int = 14
) -> DataFrame:
    """Aggregate weekly revenue by category in load order, reporting late data separately."""
    snapshot = Snapshot(spark, sf_dir)
    warehouse = snapshot.warehouse()
    stream_fn = partial(summaries.stream_weekly, lateness_days=lateness_days)
    _simulate_stream(warehouse, snapshot.source(), F.col("load_no"), stream_fn)
    return summaries.weekly_table(warehouse).read()


STREAM_WEEKLY_REVENUE_SQL = f"""
    WITH dated AS (SELECT *, {DAY_NUMBER} AS d FROM source_car_data WHERE {IS_VALID_DATE_ID}),
    judged AS (
        SELECT *, coalesce(d < (SELECT max(d) FROM dated e WHERE e.load_no < s.load_no) - 14, false)
            AS late
        FROM dated s)
    SELECT d // 7 AS week_no, {CATEGORY} AS model_catogery,
        count(*) FILTER (NOT late) AS row_count,
        coalesce(sum(revenue) FILTER (NOT late), 0)::BIGINT AS revenue,
        count(*) FILTER (late) AS late_rows,
        coalesce(sum(revenue) FILTER (late), 0)::BIGINT AS late_revenue
    FROM judged GROUP BY ALL"""


def stream_branch_selling_runs(
    spark: SparkSession, sf_dir: str, max_gap_days: int = 30
) -> DataFrame:
    """Sessionize each branch's sales to identify branches that stopped reporting."""
    snapshot = Snapshot(spark, sf_dir)
    warehouse = snapshot.warehouse()
    stream_fn = partial(summaries.stream_selling_runs, max_gap_days=max_gap_days)
    _simulate_stream(
        warehouse, snapshot.source(), _out_of_order_arrival("load_no"), stream_fn
    )
    return summaries.selling_runs_table(warehouse).read()


STREAM_BRANCH_SELLING_RUNS_SQL = f"""
    WITH sales AS (
        SELECT *, {DAY_NUMBER} - lag({DAY_NUMBER}) OVER (PARTITION BY branch_id ORDER BY date_id)
            AS gap
        FROM source_car_data WHERE branch_id IS NOT NULL AND {IS_VALID_DATE_ID}),
    runs AS (
        SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY branch_id ORDER BY date_id) AS run
        FROM sales)
    SELECT branch_id, min(date_id) AS first_date_id, max(date_id) AS last_date_id,
        count(*) AS row_count, coalesce(sum(revenue), 0)::BIGINT AS revenue
    FROM runs GROUP BY branch_id, run"""


def _out_of_order_arrival(column: str) -> Column:
    """Assign each row a batch ID by hashing ``column``, so values can arrive out of order."""
    return F.pmod(F.xxhash64(column), F.lit(_ARRIVALS))


def _simulate_stream(
    warehouse: Warehouse,
    df: DataFrame,
    batch_col: Column,
    stream_fn: Callable[[Warehouse, DataFrame], StreamingQuery],
) -> None:
    inbox = f"{warehouse.root}/inbox"

    def start() -> StreamingQuery:
        return stream_fn(
            warehouse, read_parquet_stream(warehouse.spark, inbox, df.schema)
        )

    _deliver_rows(df, batch_col, inbox, start)


def _deliver_rows(
    df: DataFrame, batch_col: Column, inbox: str, start: Callable[[], StreamingQuery]
) -> None:
    spark = df.sparkSession
    outbox = scratch_folder(spark, "outbox")
    write_parquet_unsorted(df.withColumn("batch", batch_col), outbox, ["batch"])
    batch_ids = sorted(FileSystem(spark, outbox).names(outbox, BATCH_PREFIX), key=int)
    _deliver_files(
        spark,
        outbox,
        inbox,
        ([BATCH_PREFIX + batch_id] for batch_id in batch_ids),
        start,
    )


def _deliver_files(
    spark: SparkSession,
    outbox: str,
    inbox: str,
    arrivals: Iterable[list[str]],
    start: Callable[[], StreamingQuery],
) -> None:
    fs = FileSystem(spark, outbox)
    for batch in arrivals:
        for name in batch:
            fs.rename(f"{outbox}/{name}", f"{inbox}/{name}")
        start().awaitTermination()
