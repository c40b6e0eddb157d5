"""Expected revenue per unit by dealer, model and year.

The log price is a product baseline plus a dealer markup. Both are medians, so they are robust to
amounts that are off by a factor of 100. A product with little or no history backs off to its
model, then its category and finally the whole market.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.dates import has_plausible_year
from lotledger.functions.sales import is_priced, model_category, revenue_per_unit
from lotledger.operators.lookup import join_lookup
from lotledger.plans.warehouse import Warehouse
from lotledger.schemas import PRODUCT_COLUMNS

_HIERARCHY = ["model_catogery", *PRODUCT_COLUMNS]
# Prices are quantised into 0.1% bins to bound the memory needed to compute a median.
_STEPS_PER_LOG_UNIT = 1000
# Shrinkage priors: the sale count at which a product's or dealer's own median gets 50% weight.
_PRODUCT_PRIOR_ROWS = 2
_DEALER_PRIOR_ROWS = 10


class PriceModel(NamedTuple):
    """Fitted median log prices at each level of the product hierarchy, and dealer markups."""

    levels: DataFrame
    markups: DataFrame

    def predict(self, sales: DataFrame) -> DataFrame:
        """Return ``predicted_price`` per dealer, model and year in ``sales``, ignoring amounts."""
        groups = (
            _filter_valid_sales(sales)
            .groupBy("dealer_id", *PRODUCT_COLUMNS)
            .agg(F.count("*").alias("row_count"))
        )
        joined = join_lookup(
            _with_expected_log_price(groups, self.levels), self.markups, ["dealer_id"]
        )
        price = F.exp(F.col("level") + F.coalesce("markup", F.lit(0.0)))
        return joined.select(*groups.columns, price.alias("predicted_price"))


def train_price_model(warehouse: Warehouse, sales: DataFrame) -> None:
    """Train the model on priced ``sales`` and publish it as two gold tables."""
    priced = (
        _filter_valid_sales(sales)
        .filter(is_priced())
        .withColumn("log_price", F.log(revenue_per_unit()))
    )
    median = F.percentile("step", 0.5, F.col("count")) / _STEPS_PER_LOG_UNIT
    levels = (
        priced.groupBy(*PRODUCT_COLUMNS, _quantize_log_price(F.col("log_price")))
        .count()
        .select("*", model_category())
        .rollup(*_HIERARCHY)
        .agg(median.alias("median"), F.sum("count").alias("rows"))
    )
    levels = warehouse.table("gold", "price_levels").publish(levels).read()

    dealer_weight = F.sum("count") / (F.sum("count") + _DEALER_PRIOR_ROWS)
    markups = (
        _with_expected_log_price(priced, levels)
        .groupBy("dealer_id", _quantize_log_price(F.col("log_price") - F.col("level")))
        .count()
        .groupBy("dealer_id")
        .agg((dealer_weight * median).alias("markup"))
    )
    warehouse.table("gold", "dealer_markups").publish(markups)


def load_price_model(warehouse: Warehouse) -> PriceModel:
    """Load the most recently published model."""
    tables = ("price_levels", "dealer_markups")
    return PriceModel(*(warehouse.table("gold", name).read() for name in tables))


def _quantize_log_price(log_price: Column) -> Column:
    return F.rint(log_price * _STEPS_PER_LOG_UNIT).alias("step")


def _filter_valid_sales(sales: DataFrame) -> DataFrame:
    return sales.dropna(subset=["dealer_id", "model_id"]).filter(has_plausible_year())


def _with_expected_log_price(df: DataFrame, levels: DataFrame) -> DataFrame:
    """Add the expected log price of each row's product as ``level``."""
    products = levels.filter("sale_year IS NOT NULL").select(
        *PRODUCT_COLUMNS, "median", "rows"
    )
    models = levels.filter("sale_year IS NULL").select("model_id", "median")
    categories = levels.filter("model_id IS NULL").select("model_catogery", "median")
    market_median = levels.filter("model_catogery IS NULL").select("median").scalar()

    joined = join_lookup(df.select("*", model_category()), products, PRODUCT_COLUMNS)
    joined = join_lookup(joined, models.toDF("model_id", "of_model"), ["model_id"])
    joined = join_lookup(
        joined, categories.toDF("model_catogery", "of_category"), ["model_catogery"]
    )
    product_weight = F.col("rows") / (F.col("rows") + _PRODUCT_PRIOR_ROWS)
    product_estimate = product_weight * F.col("median") + (1 - product_weight) * F.col(
        "of_model"
    )
    level = F.coalesce(product_estimate, "of_model", "of_category", market_median)
    return joined.select(*df.columns, level.alias("level"))
