"""Queries that build and maintain the silver layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.plans.silver import Period, append_to_silver, restate_period
from lotledger.queries.shared_sql import (
    LOADED_BRONZE,
    WATERMARK,
    SALE_COLUMNS,
    silver_sql,
)
from lotledger.queries.snapshot import Snapshot
from lotledger.sources.marks import get_pending_window

_SECOND_QUARTER_2024 = Period(2024, 4, 6)


def silver_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild silver from all of bronze, adding the model category and revenue per unit."""
    return Snapshot(spark, sf_dir).warehouse(silver=True).silver.read()


SILVER_SALES_SQL = silver_sql("bronze_rawdata")


def silver_window_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the pending window twice to check idempotency; total silver by year and category."""
    snapshot = Snapshot(spark, sf_dir)
    silver = snapshot.warehouse(silver=True).silver
    source_df = snapshot.source()
    if window := get_pending_window(source_df, snapshot.mark()):
        for _ in range(2):
            append_to_silver(silver, window.name, window.select(source_df))
    return (
        silver.read()
        .groupBy("sale_year", "model_catogery")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("revenue").alias("revenue"),
            F.sum(F.col("units_sold").cast("bigint")).alias("units_sold"),
            F.max("revperunit").alias("max_revperunit"),
        )
    )


SILVER_WINDOW_APPEND_SQL = f"""
    SELECT sale_year, model_catogery, count(*) AS row_count, sum(revenue)::BIGINT AS revenue,
        sum(units_sold::BIGINT)::BIGINT AS units_sold, max(revperunit) AS max_revperunit
    FROM ({silver_sql(LOADED_BRONZE)}) GROUP BY ALL"""


def silver_period_restatement(
    spark: SparkSession, sf_dir: str, period: Period = _SECOND_QUARTER_2024
) -> DataFrame:
    """Return silver after reloading a period from source, including corrections and late rows."""
    snapshot = Snapshot(spark, sf_dir)
    silver = snapshot.warehouse(silver=True, by_period=True).silver
    restate_period(snapshot.source(), silver, period, snapshot.mark())
    return silver.read()


SILVER_PERIOD_RESTATEMENT_SQL = silver_sql(
    f"""(
    FROM bronze_rawdata WHERE (sale_year = 2024 AND sale_month BETWEEN 4 AND 6) IS NOT TRUE
    UNION ALL
    SELECT {SALE_COLUMNS} FROM source_car_data
    WHERE sale_year = 2024 AND sale_month BETWEEN 4 AND 6 AND (date_id > {WATERMARK}) IS NOT TRUE)"""
)
