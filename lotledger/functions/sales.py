"""Derived column expressions for sales rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def model_category() -> Column:
    """Extract the model id up to its first hyphen, if any, aliased to the published column name."""
    return F.substring_index("model_id", "-", 1).alias("model_catogery")


def revenue_per_unit() -> Column:
    """Divide revenue by numeric units sold; null if either is null or the units are zero."""
    return F.try_divide("revenue", "units_sold")


def published_measures() -> dict[str, Column]:
    """Return the two silver and fact table measures derived from numeric revenue and units."""
    return {
        "units_sold": F.col("units_sold").cast("string"),
        "revperunit": revenue_per_unit(),
    }


def is_priced() -> Column:
    """Check that revenue and units are positive, which excludes refunds and missing amounts."""
    return (F.col("revenue") > 0) & (F.col("units_sold") > 0)


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(column), F.lit(0))
