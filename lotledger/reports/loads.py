"""Reports for source profiling and source-to-bronze reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.dates import format_date_id, parse_date_id, is_valid_date_id
from lotledger.functions.sales import sum_or_zero
from lotledger.operators.multisets import compare_copies
from lotledger.runtime import union_all
from lotledger.schemas import IDS, SALES, conform_to_schema


def window_status(source: DataFrame, watermark: str | None) -> DataFrame:
    """Return a one-row summary of the watermark, the latest source date and the pending backlog."""
    row_count = F.col("count")
    is_pending = is_valid_date_id() & (F.col("date_id") > (watermark or ""))
    return (
        source.groupBy("date_id")
        .count()
        .agg(
            F.lit(watermark).cast("string").alias("last_load"),
            F.max("date_id").alias("max_date"),
            F.max(F.when(is_valid_date_id(), F.col("date_id"))).alias("max_valid_date"),
            sum_or_zero(F.when(is_pending, row_count)).alias("pending_rows"),
            F.count_if(is_pending).alias("pending_dates"),
            sum_or_zero(F.when(is_valid_date_id() & ~is_pending, row_count)).alias(
                "passed_rows"
            ),
            sum_or_zero(F.when(~is_valid_date_id(), row_count)).alias("malformed_rows"),
        )
    )


def daily_load_summary(
    source: DataFrame, runs: DataFrame, bad_dates: DataFrame, dated_facts: DataFrame
) -> DataFrame:
    """Return copied, skipped-as-late and quarantined row counts and fact totals per date id."""
    one = F.lit(1).cast("long")
    metrics = union_all(
        source.select("date_id"),
        runs.select("date_id", "copied_rows", "late_rows"),
        bad_dates.select("date_id", one.alias("bad_date_rows")),
        dated_facts.select("date_id", one, "revenue").toDF(
            "date_id", "fact_rows", "fact_revenue"
        ),
    )
    return metrics.groupBy("date_id").agg(
        *(sum_or_zero(c).alias(c) for c in metrics.columns[1:])
    )


def reconcile_source_to_bronze(
    source: DataFrame, bronze: DataFrame, watermark: str | None
) -> DataFrame:
    """Compare bronze row by row with the source up to the watermark, and aggregate by date id."""
    expected = (
        source
        if watermark is None
        else source.filter(F.isnull("date_id") | (F.col("date_id") <= watermark))
    )
    count_diff = F.col("left_copies") - F.col("right_copies")
    return (
        compare_copies(
            conform_to_schema(expected, SALES), conform_to_schema(bronze, SALES)
        )
        .groupBy("date_id")
        .agg(
            F.sum("left_copies").alias("source_rows"),
            F.sum("right_copies").alias("bronze_rows"),
            F.sum(F.greatest(count_diff, F.lit(0))).alias("missing_rows"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("surplus_rows"),
            sum_or_zero(count_diff * F.col("revenue")).alias("revenue_gap"),
        )
    )


def find_corrected_sales(source: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return the old and new amounts of sales that changed in the source after being loaded.

    Sales have no primary key. A correction is inferred when, among sales with the same four ids
    and month, exactly one (revenue, units) pair is only in bronze and one is only in the source.
    """
    keys = [*IDS, "sale_year", "sale_month"]
    measures = ["revenue", "units_sold"]
    conditions = {"old": F.col("left_copies") == 0, "new": F.col("right_copies") == 0}
    is_correction = (F.count_if(conditions["old"]) == 1) & (
        F.count_if(conditions["new"]) == 1
    )
    agg_exprs = [
        F.max(F.when(condition, F.col(measure))).alias(f"{prefix}_{measure}")
        for measure in measures
        for prefix, condition in conditions.items()
    ]
    return (
        compare_copies(source.select(*keys, *measures), bronze.select(*keys, *measures))
        .filter(conditions["old"] | conditions["new"])
        .groupBy(*keys)
        .agg(*agg_exprs, is_correction.alias("is_correction"))
        .filter("is_correction")
        .drop("is_correction")
    )


def find_date_gaps(bronze: DataFrame, source: DataFrame) -> DataFrame:
    """Find date ranges missing from bronze. Source rows within a gap indicate a lost load."""
    bronze_dates = (
        bronze.select("date_id").distinct().withColumn("landed_day", parse_date_id())
    )
    source_totals = source.groupBy("date_id").agg(
        F.count("*").alias("rows"), F.sum("revenue").alias("sum")
    )
    # Both unpartitioned windows process at most two rows for each of the 100,000 possible days.
    all_dates = union_all(bronze_dates, source_totals).filter(is_valid_date_id())
    last_loaded_day = F.max("landed_day").over(Window.orderBy("date_id"))
    day_before = F.col("day_before")
    day_after = F.col("day_after")
    in_gap = parse_date_id() > day_before
    return (
        all_dates.withColumn("day_before", last_loaded_day)
        .groupBy("day_before")
        .agg(
            sum_or_zero(F.when(in_gap, F.col("rows"))).alias("source_rows"),
            sum_or_zero(F.when(in_gap, F.col("sum"))).alias("source_revenue"),
        )
        .withColumn("day_after", F.lead(day_before).over(Window.orderBy(day_before)))
        .filter(day_after - day_before > 1)
        .select(
            format_date_id(day_before + 1).alias("first_missing"),
            format_date_id(day_after - 1).alias("last_missing"),
            (day_after - day_before - 1).alias("missing_days"),
            "source_rows",
            "source_revenue",
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact null and distinct counts, min, max, mode and max length for each column.

    Supports string and integer columns. Each is scanned and counted in its native type, which is
    several times faster than unpivoting and reads no extra data from columnar files.
    """

    def count_values(name: str, dtype: str) -> DataFrame:
        value_col = "text" if dtype == "string" else "number"
        counts = df.groupBy(F.col(name).alias(value_col)).count()
        return counts.withColumn("column_name", F.lit(name))

    value_counts = [count_values(name, dtype) for name, dtype in df.dtypes]
    typed_nulls = {
        "number": F.lit(None).cast("bigint"),
        "text": F.lit(None).cast("string"),
    }
    column_names = df.sparkSession.tvf.explode(F.lit(df.columns)).toDF("column_name")

    value = F.coalesce("text", F.col("number").cast("string"))
    sort_key = F.struct(
        (-F.col("count")).alias("against"), "number", value.alias("value")
    )
    mode = F.min(F.when(value.isNotNull(), sort_key))
    return (
        union_all(column_names.withColumns(typed_nulls), *value_counts)
        .groupBy("column_name")
        .agg(
            sum_or_zero(F.when(value.isNull(), F.col("count"))).alias("null_rows"),
            F.count(value).alias("distinct_values"),
            F.coalesce(F.min("text"), F.min("number").cast("string")).alias(
                "min_value"
            ),
            F.coalesce(F.max("text"), F.max("number").cast("string")).alias(
                "max_value"
            ),
            mode["value"].alias("top_value"),
            (-mode["against"]).alias("top_rows"),
            F.max(F.length(value)).alias("max_length"),
        )
    )
