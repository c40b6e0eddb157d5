"""Dealer price levels relative to the market, controlling for product mix.

Log prices are decomposed into product and dealer effects by alternating projections, the standard
way to fit two-way fixed effects with too many levels for a design matrix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.sales import is_priced, revenue_per_unit
from lotledger.operators.lookup import LookupJoin
from lotledger.runtime import shuffle_partitions
from lotledger.schemas import PRODUCT_COLUMNS
from lotledger.scratch import materialize, persisted

_SWEEPS_PER_PLAN = 5


def fit_dealer_effects(sales: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Fit each dealer's ``price_factor`` in ``num_iterations`` passes; 1.05 is 5% above market.

    Sales are aggregated to one row per dealer and product, which limits skew: no dealer has more
    rows than there are products. The aggregates stay partitioned by dealer, so each iteration
    moves only the product effects between tasks.
    """
    if num_iterations < 1:
        raise ValueError("at least one sweep is needed")
    totals = (
        sales.dropna(subset=["dealer_id", *PRODUCT_COLUMNS])
        .filter(is_priced())
        .groupBy("dealer_id", *PRODUCT_COLUMNS)
        .agg(
            F.count("*").alias("rows"),
            F.sum(F.log(revenue_per_unit())).alias("log_sum"),
        )
        .repartition(shuffle_partitions(sales.sparkSession), "dealer_id")
        .sortWithinPartitions("dealer_id")
    )
    dealer_window = Window.partitionBy("dealer_id")
    dealer_effect = F.sum(_residual_sum()).over(dealer_window) / F.sum("rows").over(
        dealer_window
    )

    with persisted(totals) as cached_totals:
        product_effects = materialize(
            _mean_effect(
                cached_totals.withColumn("effect", F.lit(0.0)), PRODUCT_COLUMNS
            )
        )
        join_strategy = LookupJoin.choose(
            cached_totals, product_effects, PRODUCT_COLUMNS
        )
        for iteration in range(1, num_iterations):
            with_dealer_effects = join_strategy.join(
                cached_totals, product_effects
            ).withColumn("effect", dealer_effect)
            product_effects = _mean_effect(with_dealer_effects, PRODUCT_COLUMNS)
            if iteration % _SWEEPS_PER_PLAN == 0:
                product_effects = materialize(product_effects)
        dealers = materialize(
            _mean_effect(
                join_strategy.join(cached_totals, product_effects), ["dealer_id"]
            )
        )
    return dealers.select(
        "dealer_id", "row_count", F.exp("effect").alias("price_factor")
    )


def _residual_sum() -> Column:
    """Return a dealer-product group's sum of log price residuals after removing ``effect``."""
    return F.col("log_sum") - F.col("rows") * F.col("effect")


def _mean_effect(totals: DataFrame, keys: list[str]) -> DataFrame:
    return totals.groupBy(*keys).agg(
        F.sum("rows").alias("row_count"),
        (F.sum(_residual_sum()) / F.sum("rows")).alias("effect"),
    )
