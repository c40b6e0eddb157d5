"""Apply sender-submitted corrections to rejected lines and invalid date ids."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.dates import is_valid_date_id
from lotledger.operators.lookup import join_lookup
from lotledger.operators.sales_lines import validate_lines_with_layout, with_layout
from lotledger.schemas import (
    CORRECTED_DATE_IDS,
    CORRECTED_LINES,
    SALES,
    conform_to_schema,
)
from lotledger.scratch import materialize

_LINE_KEY = ["file_name", "line_no"]


def get_latest_corrections(
    corrections: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return ``value_column`` from the row with the highest ``correction_id`` for each key."""
    return corrections.groupBy(*keys).agg(
        F.max_by(value_column, "correction_id").alias(value_column)
    )


def apply_line_corrections(lines: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert the latest correction for each (file_name, line_no) into ``lines``."""
    latest = get_latest_corrections(
        conform_to_schema(corrections, CORRECTED_LINES), _LINE_KEY, "line_text"
    )
    return lines.join(latest, _LINE_KEY, "anti").unionByName(latest)


def revalidate_lines(
    rejected: DataFrame,
    files: DataFrame,
    corrections: DataFrame,
    added_columns: Mapping[str, str],
) -> tuple[DataFrame, DataFrame]:
    """Revalidate rejected lines against their file's ``header`` after applying corrections.

    Returns the revalidated lines and the corrected (file_name, header) rows. Lines whose text and
    header are unchanged are skipped, as their result would be the same. A header that already has
    all required columns is never replaced.
    """
    latest = get_latest_corrections(
        conform_to_schema(corrections, CORRECTED_LINES), _LINE_KEY, "line_text"
    )
    latest = materialize(latest.withColumnRenamed("line_text", "new_text"))
    header_corrections = latest.filter("line_no = 1").select(
        "file_name", F.col("new_text").alias("offered")
    )
    headers = with_layout(files.select("file_name", "header")).join(
        header_corrections, "file_name", "left"
    )
    is_corrected = (F.isnull("places") & (headers.offered != headers.header)).alias(
        "is_mended"
    )
    header = (
        F.when(is_corrected, headers.offered).otherwise(headers.header).alias("header")
    )
    layouts = materialize(
        with_layout(headers.select("file_name", is_corrected, header), added_columns)
    )

    changed = (
        join_lookup(rejected, layouts.drop("header"), ["file_name"])
        .join(latest, _LINE_KEY, "left")
        .filter("is_mended OR new_text != line_text")
        .withColumn("line_text", F.coalesce("new_text", "line_text"))
    )
    revalidated = validate_lines_with_layout(changed, _LINE_KEY, list(added_columns))
    return materialize(revalidated), layouts.filter("is_mended").select(
        "file_name", "header"
    )


def apply_date_corrections(sales: DataFrame, corrections: DataFrame) -> DataFrame:
    """Replace each invalid date id with its latest correction, if that correction is valid.

    Adds ``date_corrected`` and ``old_date_id``.
    """
    applicable = conform_to_schema(corrections, CORRECTED_DATE_IDS).filter(
        ~is_valid_date_id()
    )
    latest = get_latest_corrections(applicable, SALES.names, "new_date_id")
    valid_corrections = latest.filter(is_valid_date_id("new_date_id"))
    updated_columns = {
        "old_date_id": F.col("date_id"),
        "date_id": F.coalesce("new_date_id", "date_id"),
        "date_corrected": F.isnotnull("new_date_id"),
    }
    joined = join_lookup(sales, valid_corrections, SALES.names, null_safe=True)
    return joined.withColumns(updated_columns).drop("new_date_id")
