"""Dealer reports. Sales are pre-aggregated, so no window or join processes a dealer's raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.dates import has_valid_date, sale_date
from lotledger.functions.sales import sum_or_zero
from lotledger.operators.components import connected_components
from lotledger.operators.lookup import join_lookup
from lotledger.operators.ordering import running_total_per_group
from lotledger.scratch import materialize


def top_models(sales: DataFrame, ranks: int = 3) -> DataFrame:
    """Return the top models per dealer and year, ranked by units, then revenue, then model id."""
    dealer_year_window = Window.partitionBy("dealer_id", "sale_year")
    rank_window = dealer_year_window.orderBy(
        F.desc("units_sold"), F.desc("revenue"), "model_id"
    )
    return (
        sales.dropna(subset=["dealer_id", "sale_year", "model_id"])
        .groupBy("dealer_id", "sale_year", "model_id")
        .agg(
            sum_or_zero("units_sold").alias("units_sold"),
            sum_or_zero("revenue").alias("revenue"),
        )
        .select(
            "dealer_id",
            "sale_year",
            F.row_number().over(rank_window).alias("model_rank"),
            "model_id",
            "units_sold",
            "revenue",
            F.sum("units_sold").over(dealer_year_window).alias("dealer_units"),
        )
        .filter(F.col("model_rank") <= ranks)
    )


def year_over_year_growth(sales: DataFrame) -> DataFrame:
    """Compare each dealer's yearly revenue and rank with the prior year. Ties share a rank."""
    yearly_revenue = materialize(
        sales.dropna(subset=["dealer_id", "sale_year"])
        .groupBy("dealer_id", "sale_year")
        .agg(sum_or_zero("revenue").alias("revenue"))
    )
    keys = ["sale_year", "revenue"]
    cumulative_counts = running_total_per_group(
        yearly_revenue.groupBy(*keys).count(),
        ["sale_year"],
        [F.desc("revenue")],
        "count",
        "reached",
    )
    rank = F.col("reached") - F.col("count") + 1
    ranks = materialize(cumulative_counts.select(*keys, rank.alias("revenue_rank")))

    dealer_window = Window.partitionBy("dealer_id").orderBy(
        F.col("sale_year").cast("bigint")
    )
    prior_year_window = dealer_window.rangeBetween(-1, -1)
    prior = F.col("prior_revenue")
    return (
        join_lookup(yearly_revenue, ranks, keys)
        .withColumn("prior_revenue", F.max("revenue").over(prior_year_window))
        .withColumn("prior_rank", F.max("revenue_rank").over(prior_year_window))
        .withColumn("growth", F.when(prior > 0, (F.col("revenue") - prior) / prior))
    )


def running_revenue(sales: DataFrame) -> DataFrame:
    """Return each dealer's daily, trailing 28-calendar-day and year-to-date revenue."""
    date_window = Window.partitionBy("dealer_id").orderBy(F.unix_date("sale_date"))
    ytd_window = Window.partitionBy("dealer_id", F.year("sale_date")).orderBy(
        "sale_date"
    )
    return (
        sales.filter(F.isnotnull("dealer_id") & has_valid_date())
        .groupBy("dealer_id", sale_date().alias("sale_date"))
        .agg(sum_or_zero("revenue").alias("day_revenue"))
        .withColumn(
            "revenue_28d", F.sum("day_revenue").over(date_window.rangeBetween(-27, 0))
        )
        .withColumn("revenue_ytd", F.sum("day_revenue").over(ytd_window))
    )


def find_dealer_networks(sales: DataFrame) -> DataFrame:
    """Group dealers into connected components, linked by branches that changed ownership.

    Each dealer of a branch gets an edge only to the branch's minimum dealer id, which yields the
    same components as adding an edge for every pair.
    """
    dealer_branches = materialize(
        sales.filter(F.col("dealer_id") != "")
        .groupBy("dealer_id", "branch_id")
        .agg(sum_or_zero("revenue").alias("revenue"))
    )
    hubs = (
        dealer_branches.filter(F.col("branch_id") != "")
        .groupBy("branch_id")
        .agg(F.min("dealer_id").alias("hub"), F.count("*").alias("dealers"))
        .filter("dealers > 1")
    )
    edges = join_lookup(dealer_branches, hubs, ["branch_id"], "inner").select(
        "dealer_id", "hub"
    )
    labels = connected_components(edges.toDF("node", "neighbour")).toDF(
        "dealer_id", "component"
    )
    dealers = materialize(
        dealer_branches.groupBy("dealer_id")
        .agg(F.sum("revenue").alias("revenue"))
        .join(labels, "dealer_id", "left")
        .withColumn("component", F.coalesce("component", "dealer_id"))
    )
    network_totals = dealers.groupBy("component").agg(
        F.min("dealer_id").alias("network_id"),
        F.count("*").alias("network_dealers"),
        F.sum("revenue").alias("network_revenue"),
    )
    return join_lookup(dealers, network_totals, ["component"]).drop(
        "revenue", "component"
    )
