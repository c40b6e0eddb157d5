"""Monthly unit forecasts per model category.

A single category is too noisy to estimate seasonality, so trend and seasonality are fitted to the
whole market and the forecast is allocated by each category's recent share. Rare fleet orders are
capped so they distort neither the fit nor the shares, then added back at their long-run rate.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.dates import (
    has_plausible_year,
    has_valid_month,
    month_number,
    month_of,
    year_of,
)
from lotledger.functions.sales import model_category, sum_or_zero
from lotledger.scratch import materialize

_SHARE_HALF_LIFE_MONTHS = 2
_MARKET_HALF_LIFE_MONTHS = 24
_RIDGE_PENALTY = 0.01


def forecast_demand(
    sales: DataFrame,
    year: int,
    month: int,
    horizon: int = 3,
    max_retail_units: int = 10,
    trend_years: tuple[float, float] = (-5, 1),
) -> DataFrame:
    """Forecast ``horizon`` months starting at the given month, using only earlier data.

    Each forecast row includes actual and prior-year units. Units above ``max_retail_units`` in a
    sale count as a fleet order. The trend applies within ``trend_years`` of the last observed
    month and is flat outside that range, so outlier years cannot distort it.
    """
    start_month = year * 12 + month - 1
    target_months = range(start_month, start_month + horizon)
    monthly = materialize(
        sales.filter(F.isnotnull("model_id") & has_plausible_year() & has_valid_month())
        .filter("units_sold > 0")
        .groupBy(model_category(), month_number().alias("month"))
        .agg(
            F.sum("units_sold").alias("units"),
            F.sum(F.least("units_sold", F.lit(max_retail_units))).alias("retail"),
        )
    )
    is_past = F.col("month") < start_month
    # Safe to collect: one row per month of the century, so at most 1,200.
    history = sorted(
        monthly.filter(is_past).groupBy("month").sum("retail", "units").collect()
    )
    scale_factors = (
        _compute_scale_factors(history, target_months, trend_years)
        if history
        else [0.0] * horizon
    )

    target, units = F.col("target"), F.col("units")
    recency_weight = F.pow(
        0.5, (start_month - 1 - F.col("month")) / _SHARE_HALF_LIFE_MONTHS
    )
    weighted_retail = F.sum(F.when(is_past, recency_weight * F.col("retail")))
    return (
        monthly.withColumn("target", F.explode(F.lit(list(target_months))))
        .groupBy("model_catogery", target)
        .agg(
            year_of(target).alias("sale_year"),
            month_of(target).alias("sale_month"),
            sum_or_zero(F.when(F.col("month") == target, units)).alias("actual_units"),
            sum_or_zero(F.when(F.col("month") == target - 12, units)).alias(
                "last_year_units"
            ),
            (weighted_retail * F.get(F.lit(scale_factors), target - start_month)).alias(
                "forecast_units"
            ),
        )
        .filter(F.isnotnull("forecast_units"))
        .drop("target")
    )


def _compute_scale_factors(
    history: Sequence[tuple[int, int, int]],
    target_months: range,
    trend_years: tuple[float, float],
) -> list[float]:
    """Return each target month's market forecast divided by recency-weighted retail units."""
    past_months, retail, units = np.array(history).T
    weighted_retail = np.sum(
        retail
        * 0.5 ** ((target_months.start - 1 - past_months) / _SHARE_HALF_LIFE_MONTHS)
    )
    market_forecast = (
        _extrapolate(past_months, retail, np.array(target_months), trend_years)
        * units.sum()
        / retail.sum()
    )
    return (market_forecast / weighted_retail).tolist()


def _extrapolate(
    past_months: np.ndarray,
    volume: np.ndarray,
    target_months: np.ndarray,
    trend_years: tuple[float, float],
) -> np.ndarray:
    """Forecast by ridge regression of log volume on trend and month, weighted by volume and recency."""
    weights = volume * 0.5 ** (
        (past_months[-1] - past_months) / _MARKET_HALF_LIFE_MONTHS
    )
    weights /= weights.max()

    def build_features(months: np.ndarray) -> np.ndarray:
        years = np.clip((months - past_months[-1]) / 12, *trend_years)
        return np.column_stack([np.ones(len(months)), years, np.eye(12)[months % 12]])

    weighted_features = build_features(past_months).T * weights
    penalty = _RIDGE_PENALTY * np.diag([0] + [1] * 13)
    coefficients = np.linalg.solve(
        weighted_features @ build_features(past_months) + penalty,
        weighted_features @ np.log(volume),
    )
    return np.exp(build_features(target_months) @ coefficients)
