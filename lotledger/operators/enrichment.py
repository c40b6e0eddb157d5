"""Bronze-to-silver transformation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lotledger.functions.sales import model_category, published_measures
from lotledger.schemas import SALES, SILVER, conform_to_schema


def to_silver(sales: DataFrame, added_columns: Sequence[str] = ()) -> DataFrame:
    """Add the model category and revenue per unit, and cast units to string.

    No rows are filtered and no strings are cleaned. ``added_columns`` are passed through.
    Supports both batch and streaming DataFrames.
    """
    derived_columns = {"model_catogery": model_category(), **published_measures()}
    return (
        conform_to_schema(sales, SALES, added_columns)
        .withColumns(derived_columns)
        .select(*SILVER.names, *added_columns)
    )
