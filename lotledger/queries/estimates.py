"""Approximation, modeling and forecasting queries. Most are tested against error bounds, not SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.models.dealer_effects import fit_dealer_effects
from lotledger.models.demand import forecast_demand
from lotledger.models.segments import segment_dealers
from lotledger.models.unit_prices import load_price_model, train_price_model
from lotledger.plans.marts import publish_branch_sketches
from lotledger.queries.shared_sql import PRICE, HAS_PRICE
from lotledger.queries.snapshot import Snapshot
from lotledger.reports.estimates import (
    active_branches,
    frequent_members,
    price_quantiles,
)
from lotledger.runtime import get_max_value


def approx_active_branches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct branches per category by month and year from stored monthly sketches."""
    snapshot = Snapshot(spark, sf_dir)
    return active_branches(
        publish_branch_sketches(snapshot.warehouse(), snapshot.source()).read()
    )


def approx_price_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate unit price quantiles for each model and year."""
    return price_quantiles(Snapshot(spark, sf_dir).source())


def approx_dominant_members(
    spark: SparkSession, sf_dir: str, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters among branches, dealers, models and dates by share of sales rows."""
    return frequent_members(Snapshot(spark, sf_dir).source(), share)


def dealer_price_effects(
    spark: SparkSession, sf_dir: str, sweeps: int = 10
) -> DataFrame:
    """Estimate each dealer's price level relative to the market, controlling for model mix."""
    return fit_dealer_effects(Snapshot(spark, sf_dir).source(), sweeps)


_TEN_SWEEPS = ", ".join(
    f"""products_{n} AS MATERIALIZED (
            SELECT model_id, sale_year, avg(y - effect) AS effect
            FROM sales JOIN dealers_{n - 1} USING (dealer_id) GROUP BY ALL),
        dealers_{n} AS MATERIALIZED (
            SELECT dealer_id, count(*) AS row_count, avg(y - effect) AS effect
            FROM sales JOIN products_{n} USING (model_id, sale_year) GROUP BY ALL)"""
    for n in range(1, 11)
)
DEALER_PRICE_EFFECTS_SQL = f"""
    WITH sales AS (
        SELECT dealer_id, model_id, sale_year, ln({PRICE}) AS y FROM source_car_data
        WHERE dealer_id IS NOT NULL AND model_id IS NOT NULL AND sale_year IS NOT NULL
          AND {HAS_PRICE}),
    dealers_0 AS (SELECT DISTINCT dealer_id, 0 AS effect FROM sales), {_TEN_SWEEPS}
    SELECT dealer_id, row_count, exp(effect) AS price_factor FROM dealers_10"""


def unit_price_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save a price model on prior deliveries, then reload it to score the latest one."""
    snapshot = Snapshot(spark, sf_dir)
    warehouse = snapshot.warehouse()
    source = snapshot.source()
    latest_load_no = F.lit(get_max_value(source, "load_no"))
    train_price_model(warehouse, source.filter(F.col("load_no") < latest_load_no))
    return load_price_model(warehouse).predict(
        source.filter(F.col("load_no") == latest_load_no)
    )


def category_demand_forecast(
    spark: SparkSession, sf_dir: str, year: int = 2024, month: int = 10
) -> DataFrame:
    """Return forecast and actual units per category for the quarter starting in the given month."""
    return forecast_demand(Snapshot(spark, sf_dir).source(), year, month)


def dealer_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Segment dealers into five peer groups by size, price level and share of multi-unit sales."""
    return segment_dealers(Snapshot(spark, sf_dir).source())
