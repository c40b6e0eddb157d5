"""Reports on models, their categories and their prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.dates import has_valid_month
from lotledger.functions.sales import (
    is_priced,
    model_category,
    revenue_per_unit,
    sum_or_zero,
)
from lotledger.operators.cooccurrence import count_cooccurrences
from lotledger.operators.lookup import join_lookup
from lotledger.operators.medians import lower_medians
from lotledger.schemas import IDS, PRODUCT_COLUMNS
from lotledger.scratch import materialize


def period_rollup(sales: DataFrame) -> DataFrame:
    """Roll up sales by month, by year and overall, both per category and across categories.

    Sales are pre-aggregated per dealer at the finest grain, so only those aggregates are
    expanded into the six grouping sets.
    """
    group_cols = ["sale_year", "sale_month", "model_catogery"]
    periods = (["sale_year", "sale_month"], ["sale_year"], [])
    grouping_sets = [
        period + category for period in periods for category in (["model_catogery"], [])
    ]
    sums = [F.sum(name).alias(name) for name in ("revenue", "units_sold")]
    period_level = (
        F.when(F.grouping("sale_year") == 1, "all")
        .when(F.grouping("sale_month") == 1, "year")
        .otherwise("month")
    )
    return (
        sales.groupBy("sale_year", "sale_month", model_category(), "dealer_id")
        .agg(F.count("*").alias("row_count"), *sums)
        .groupingSets(grouping_sets, *group_cols)
        .agg(
            period_level.alias("period_level"),
            (F.grouping("model_catogery") == 1).alias("all_categories"),
            F.sum("row_count").alias("row_count"),
            *sums,
            F.count_distinct("dealer_id").alias("dealers"),
        )
        .select(
            "period_level",
            "all_categories",
            *group_cols,
            "row_count",
            "revenue",
            "units_sold",
            "dealers",
        )
    )


def market_share(sales: DataFrame) -> DataFrame:
    """Return each category's monthly unit share, average price and top dealer by units sold."""
    month_keys = ["sale_year", "sale_month"]
    units = F.col("units_sold")
    top_dealer = F.min(F.struct((-units).alias("against"), "dealer_id"))
    return (
        sales.dropna(subset=["model_id", "dealer_id", "sale_year"])
        .filter(has_valid_month() & is_priced())
        .groupBy(*month_keys, model_category(), "dealer_id")
        .agg(F.sum(units).alias("units_sold"), F.sum("revenue").alias("revenue"))
        .groupBy(*month_keys, "model_catogery")
        .agg(
            F.sum(units).alias("units_sold"),
            F.sum("revenue").alias("revenue"),
            top_dealer.alias("top"),
        )
        .select(
            *month_keys,
            "model_catogery",
            units,
            (units / F.sum(units).over(Window.partitionBy(*month_keys))).alias(
                "unit_share"
            ),
            revenue_per_unit().alias("average_price"),
            F.col("top.dealer_id").alias("top_dealer_id"),
            (-F.col("top.against") / units).alias("top_dealer_share"),
        )
    )


def revenue_bridge(sales: DataFrame) -> DataFrame:
    """Decompose each category's yearly revenue change into price, volume and new or dropped models.

    For models sold in both years, ``price_index`` times ``volume_index`` is the ratio of current
    to prior revenue (a Paasche price index and a Laspeyres volume index).
    """
    # Each model's yearly total is used twice: for its own year and as the next year's baseline.
    is_current = F.col("years_on") == 0
    is_prior = F.col("years_on") == 1
    year = F.try_add("sale_year", "years_on").alias("sale_year")
    revenue = F.col("revenue")
    prior_revenue = F.col("prior_revenue")
    in_both_years = revenue.isNotNull() & prior_revenue.isNotNull()
    revenue_at_prior_prices = F.sum(F.col("units_sold") * F.col("prior_price"))
    return (
        sales.dropna(subset=PRODUCT_COLUMNS)
        .filter(is_priced())
        .groupBy(*PRODUCT_COLUMNS)
        .agg(F.sum("revenue").alias("revenue"), F.sum("units_sold").alias("units_sold"))
        .withColumn("years_on", F.explode(F.lit([0, 1])))
        .groupBy("model_id", year)
        .agg(
            F.max(F.when(is_current, revenue)).alias("revenue"),
            F.max(F.when(is_current, F.col("units_sold"))).alias("units_sold"),
            F.max(F.when(is_prior, revenue)).alias("prior_revenue"),
            F.max(F.when(is_prior, revenue_per_unit())).alias("prior_price"),
        )
        .groupBy(model_category(), "sale_year")
        .agg(
            F.sum(revenue).alias("revenue"),
            F.sum(prior_revenue).alias("prior_revenue"),
            sum_or_zero(F.when(~in_both_years, revenue)).alias("new_revenue"),
            sum_or_zero(F.when(~in_both_years, prior_revenue)).alias("dropped_revenue"),
            (F.sum(F.when(in_both_years, revenue)) / revenue_at_prior_prices).alias(
                "price_index"
            ),
            (
                revenue_at_prior_prices / F.sum(F.when(in_both_years, prior_revenue))
            ).alias("volume_index"),
        )
        .filter(in_both_years)
    )


def price_outliers(sales: DataFrame, factor: float = 3) -> DataFrame:
    """Find sales priced more than ``factor`` times above or below the exact median by model and year."""
    priced_sales = (
        sales.dropna(subset=PRODUCT_COLUMNS)
        .filter(is_priced())
        .select(
            *IDS,
            "sale_year",
            "revenue",
            "units_sold",
            revenue_per_unit().alias("revperunit"),
        )
    )
    medians = lower_medians(priced_sales, PRODUCT_COLUMNS, "revperunit").toDF(
        *PRODUCT_COLUMNS, "median_price"
    )
    price = F.col("revperunit")
    median = F.col("median_price")
    direction = F.when(price > factor * median, "high").when(
        median > factor * price, "low"
    )
    with_medians = join_lookup(
        priced_sales, materialize(medians), PRODUCT_COLUMNS, "inner"
    )
    return with_medians.withColumn("direction", direction).filter(
        F.isnotnull("direction")
    )


def models_sold_together(sales: DataFrame, min_branches: int = 3) -> DataFrame:
    """Find pairs of models that co-occur in the sales of at least ``min_branches`` branches.

    A ``lift`` above 1 means that they co-occur more often than expected by chance.
    """
    branch_models = materialize(
        sales.filter("units_sold > 0")
        .select(F.col("branch_id").alias("group"), F.col("model_id").alias("item"))
        .dropna()
        .distinct()
    )
    branch_count = branch_models.select(
        F.count_distinct("group").cast("double")
    ).scalar()
    support_product = F.col("branches_a").cast("double") * F.col("branches_b")
    return (
        count_cooccurrences(branch_models, min_branches)
        .toDF("model_a", "model_b", "branches_a", "branches_b", "branches_both")
        .withColumn("lift", F.col("branches_both") * branch_count / support_product)
    )
