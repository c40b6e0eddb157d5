"""Data quality reports on deliveries: duplicate files, late-arriving rows and invalid date ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.dates import (
    format_date_id,
    parse_date_id,
    is_valid_date_id,
    sale_date,
)
from lotledger.functions.delimited import strip_carriage_return
from lotledger.functions.sales import sum_or_zero
from lotledger.operators.lookup import join_lookup
from lotledger.scratch import materialize

_LOOSE_DATE_ID = r"\A *[Dd][Tt]([0-9]{1,5}) *\z"


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find files with the same lines as another file, which ingestion would load twice.

    Line order, line endings and blank lines are ignored. The file whose name sorts first is the
    original. Files are compared by summing line hashes (128 bits per line) to avoid shuffling lines.
    """
    fingerprint_cols = ["line_count", "hash_0", "hash_1"]
    hashes = [
        F.xxhash64(F.lit(seed), "body").cast("decimal(20, 0)") for seed in range(2)
    ]
    files = materialize(
        lines.select(
            "file_name", strip_carriage_return(F.col("line_text")).alias("body")
        )
        .filter(F.col("body") != "")
        .groupBy("file_name")
        .agg(F.count("*"), *map(F.sum, hashes))
        .toDF("file_name", *fingerprint_cols)
        .filter("line_count > 1")
    )
    originals = files.groupBy(*fingerprint_cols).agg(
        F.min("file_name").alias("original_name")
    )
    return (
        join_lookup(files, originals, fingerprint_cols)
        .filter("file_name != original_name")
        .select(
            "file_name", "original_name", (F.col("line_count") - 1).alias("data_lines")
        )
    )


def lateness_profile(source: DataFrame) -> DataFrame:
    """Aggregate each delivery's late-arriving rows by weeks behind the watermark.

    ``recovered_share`` is the fraction of its late rows that a lookback to that week would recover.
    """
    daily_totals = materialize(
        source.groupBy("load_no", "date_id")
        .agg(F.count("*").alias("row_count"), sum_or_zero("revenue").alias("revenue"))
        .filter(is_valid_date_id())
    )
    # This unpartitioned window processes only one row per delivery.
    prior_loads = Window.orderBy("load_no").rowsBetween(Window.unboundedPreceding, -1)
    watermarks = daily_totals.groupBy("load_no").agg(
        F.max(F.max(parse_date_id())).over(prior_loads).alias("mark")
    )
    days_behind = F.col("mark") - parse_date_id()
    load_window = Window.partitionBy("load_no")
    recovered_rows = F.sum("row_count").over(load_window.orderBy("weeks_behind"))
    return (
        join_lookup(daily_totals, watermarks, ["load_no"])
        .filter(days_behind >= 0)
        .groupBy("load_no", F.floor(days_behind / 7).cast("int").alias("weeks_behind"))
        .agg(F.sum("row_count").alias("row_count"), F.sum("revenue").alias("revenue"))
        .withColumn(
            "recovered_share", recovered_rows / F.sum("row_count").over(load_window)
        )
    )


def suggest_date_ids(source: DataFrame) -> DataFrame:
    """Suggest corrections for null and malformed date ids, which every load skips.

    ``respelled_id`` normalizes case, padding and width. ``usual_id`` is the most frequent valid id
    among sales with the same recorded date. The verdict is 'confirmed' if the two match,
    'conflicting' if they differ, 'likely' if only one is known, and otherwise 'unknown'.
    """
    date_counts = materialize(
        source.groupBy("date_id", "sale_year", "sale_month", "sale_day")
        .count()
        .groupBy("date_id", sale_date().alias("noted_date"))
        .agg(F.sum("count").alias("row_count"))
    )
    mode = F.min(F.struct(-F.col("row_count"), "date_id"))["date_id"]
    mode_ids = (
        date_counts.filter(is_valid_date_id())
        .groupBy("noted_date")
        .agg(mode.alias("usual_id"))
    )
    normalized_id = format_date_id(
        F.regexp_extract("date_id", _LOOSE_DATE_ID, 1).try_cast("int")
    )
    verdict = (
        F.when(F.col("respelled_id") == F.col("usual_id"), "confirmed")
        .when(F.col("respelled_id") != F.col("usual_id"), "conflicting")
        .when(F.coalesce("respelled_id", "usual_id").isNotNull(), "likely")
        .otherwise("unknown")
    )
    invalid_ids = date_counts.filter(~is_valid_date_id()).withColumn(
        "respelled_id", normalized_id
    )
    return join_lookup(invalid_ids, mode_ids, ["noted_date"]).withColumn(
        "verdict", verdict
    )
