"""Branch-level sales reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.dates import (
    has_plausible_year,
    has_valid_month,
    month_number,
    month_of,
    year_of,
)
from lotledger.functions.sales import sum_or_zero
from lotledger.operators.members import LATEST_SALE, get_latest_sales
from lotledger.operators.ordering import running_totals


def units_by_year(sales: DataFrame) -> DataFrame:
    """Return units sold by year and branch name, sorted by descending units within each year.

    Accepts bronze or silver rows. Units are summed as integers, then cast to double.
    """
    total_units = F.sum(F.col("units_sold").cast("bigint")).cast("double")
    totals_df = sales.groupBy("sale_year", "branchname").agg(
        total_units.alias("total_units_sold")
    )
    # Break ties by name to avoid skew: equal sort keys cannot be split across partitions.
    return totals_df.orderBy("sale_year", F.desc("total_units_sold"), "branchname")


def units_by_quarter(sales: DataFrame) -> DataFrame:
    """Pivot units sold by quarter for each branch and year, using the branch's current name."""
    month = F.col("sale_month")
    units = F.col("units_sold")
    measures = {
        f"q{q}_units": F.when(month.between(3 * q - 2, 3 * q), units)
        for q in range(1, 5)
    }
    measures["undated_units"] = F.when(month.isNull() | ~has_valid_month(), units)
    measures["total_units"] = units
    current_name = F.max(LATEST_SALE).over(Window.partitionBy("branch_id"))["value"]
    group_cols = ["branch_id", "sale_year"]
    totals_df = get_latest_sales(
        sales.dropna(subset=group_cols), group_cols, "branchname", **measures
    )
    return totals_df.select(
        *group_cols, current_name.alias("branchname"), *measures
    ).fillna(0, [*measures])


def classify_by_revenue(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank branches with positive revenue and assign ABC classes by cumulative revenue share.

    A branch is in class A if higher-ranked branches make up less than ``a_percent`` of the total.
    """
    revenue_df = (
        sales.filter(F.isnotnull("branch_id"))
        .groupBy("branch_id")
        .agg(F.sum("revenue").alias("revenue"))
        .filter("revenue > 0")
    )
    ranked_df, totals = running_totals(
        revenue_df,
        [F.desc("revenue"), "branch_id"],
        branch_rank=F.lit(1),
        reached=F.col("revenue"),
    )
    total_revenue = totals["reached"]
    # Use integer arithmetic so rounding cannot put a share of exactly 80% below an 80% limit.
    a_limit, b_limit = (
        (total_revenue * percent + 99) // 100 for percent in (a_percent, b_percent)
    )
    prior_total = F.col("reached") - F.col("revenue")
    return ranked_df.select(
        "branch_id",
        "revenue",
        "branch_rank",
        (F.col("reached") / total_revenue).alias("cumulative_share"),
        F.when(prior_total < a_limit, "A")
        .when(prior_total < b_limit, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Calculate monthly retention and revenue for branch cohorts defined by month of first sale.

    Both windows run over monthly aggregates, so each partition has at most 1,200 rows (100 years).
    """
    cohort = F.col("cohort")
    is_branch_sale = F.isnotnull("branch_id") & (F.col("units_sold") > 0)
    return (
        sales.filter(is_branch_sale & has_plausible_year() & has_valid_month())
        .groupBy("branch_id", month_number().alias("month"))
        .agg(sum_or_zero("revenue").alias("revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("branch_id")))
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active_branches"), F.sum("revenue").alias("revenue"))
        .withColumn(
            "cohort_size", F.max("active_branches").over(Window.partitionBy(cohort))
        )
        .select(
            year_of(cohort).alias("cohort_year"),
            month_of(cohort).alias("cohort_month"),
            (F.col("month") - cohort).alias("months_since"),
            "cohort_size",
            "active_branches",
            (F.col("active_branches") / F.col("cohort_size")).alias("retention"),
            "revenue",
        )
    )
