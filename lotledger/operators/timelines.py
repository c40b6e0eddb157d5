"""Sales time series by day number: attribute histories, selling runs and calendar columns.

Windows here operate on one row per ID and day, so no window partition exceeds 100,000 rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.dates import parse_date_id, is_valid_date_id, sale_date
from lotledger.functions.sales import sum_or_zero
from lotledger.operators.lookup import join_lookup

RUN_COLUMNS = ["branch_id", "first_date_id", "last_date_id", "row_count", "revenue"]


def build_value_history(
    sales: DataFrame, id_column: str, value_column: str
) -> DataFrame:
    """Build an SCD type 2 history of each member's value, from ``valid_from`` up to ``valid_to``.

    Each day uses the maximum value among the member's sales. ``valid_to`` is exclusive, and null
    for the current version.
    """
    date_window = Window.partitionBy(id_column).orderBy("date_id")
    return (
        sales.dropna(subset=[id_column, value_column])
        .filter(is_valid_date_id())
        .groupBy(id_column, "date_id")
        .agg(F.max(value_column).alias(value_column))
        .withColumn("value_before", F.lag(value_column).over(date_window))
        .filter(~F.col(value_column).eqNullSafe(F.col("value_before")))
        .select(
            id_column,
            F.row_number().over(date_window).alias("version_no"),
            value_column,
            F.col("date_id").alias("valid_from"),
            F.lead("date_id").over(date_window).alias("valid_to"),
        )
    )


def selling_days(sales: DataFrame) -> DataFrame:
    """Aggregate sales per branch and day into single-day runs."""
    return (
        sales.filter(F.isnotnull("branch_id") & is_valid_date_id())
        .groupBy("branch_id", "date_id")
        .agg(F.count("*").alias("row_count"), sum_or_zero("revenue").alias("revenue"))
        .select("branch_id", "date_id", "date_id", "row_count", "revenue")
        .toDF(*RUN_COLUMNS)
    )


def merge_runs(runs: DataFrame, max_gap_days: int) -> DataFrame:
    """Merge each branch's runs that overlap or are at most ``max_gap_days`` apart."""
    date_window = Window.partitionBy("branch_id").orderBy(
        "first_date_id", "last_date_id"
    )
    preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    gap_days = parse_date_id("first_date_id") - F.max(
        parse_date_id("last_date_id")
    ).over(preceding_window)
    return (
        runs.withColumn("breaks", gap_days > max_gap_days)
        .withColumn("run_no", F.count_if("breaks").over(date_window))
        .groupBy("branch_id", "run_no")
        .agg(
            F.min("first_date_id").alias("first_date_id"),
            F.max("last_date_id").alias("last_date_id"),
            F.sum("row_count").alias("row_count"),
            F.sum("revenue").alias("revenue"),
        )
        .drop("run_no")
    )


def with_calendar(dates: DataFrame, sales: DataFrame) -> DataFrame:
    """Add calendar columns to the date dimension.

    Sales with the same date ID can have conflicting dates. The most frequent valid date is used,
    taking the earliest on a tie. ``agreeing_rows`` counts the sales with that date and
    ``other_rows`` counts the rest.
    """
    sort_key = F.struct(
        (-F.col("count")).alias("against"), F.col("noted").alias("date")
    )
    most_frequent = F.min(F.when(F.isnotnull("noted"), sort_key))
    resolved_dates = (
        sales.groupBy("date_id", "sale_year", "sale_month", "sale_day")
        .count()
        .withColumn("noted", sale_date())
        .groupBy("date_id")
        .agg(most_frequent.alias("winner"), F.sum("count").alias("all"))
    )
    date = F.col("winner.date")
    matching_count = F.coalesce(-F.col("winner.against"), F.lit(0))
    calendar_columns = {
        "calendar_date": date,
        "calendar_year": F.year(date),
        "calendar_quarter": F.quarter(date),
        "calendar_month": F.month(date),
        "iso_weekday": F.weekday(date) + 1,
        "agreeing_rows": matching_count,
        "other_rows": F.coalesce("all", F.lit(0)) - matching_count,
    }
    return (
        join_lookup(dates, resolved_dates, ["date_id"])
        .withColumns(calendar_columns)
        .drop("winner", "all")
    )
