"""Pre-aggregated data marts that dashboards query instead of row-level sales."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.plans.warehouse import Warehouse
from lotledger.reports.estimates import branch_sketches
from lotledger.reports.market import period_rollup
from lotledger.runtime import union_all
from lotledger.schemas import BIGINT, INT, TEXT, build_schema
from lotledger.sources.tables import Table

UNITS_SUMMARY = build_schema(
    sale_year=INT,
    branchname=TEXT,
    previous_units=BIGINT,
    total_units_sold=BIGINT,
    status=TEXT,
)
_SUMMARY_GROUP_KEYS = ["sale_year", "branchname"]


def build_units_summary(
    warehouse: Warehouse, sales: DataFrame, batches: Iterable[str] = ()
) -> Table:
    """Rebuild ``gold.units_summary`` from all sales to date and record ``batches`` as applied."""
    total_units = F.sum("units_sold")
    summary = sales.groupBy(*_SUMMARY_GROUP_KEYS).agg(
        total_units, total_units, F.lit("kept")
    )
    table = warehouse.table("gold", "units_summary", UNITS_SUMMARY)
    table.publish(summary.toDF(*UNITS_SUMMARY.names), applied=batches)
    return table


def add_to_units_summary(warehouse: Warehouse, batch: str, sales: DataFrame) -> Table:
    """Merge a sales batch into the unit totals by year and branch name, unless already applied.

    Historical sales are not rescanned. ``previous_units`` and ``status`` show how the latest
    batch changed each group.
    """
    status = (
        F.when(F.bool_and("is_new"), "inserted")
        .when(F.bool_or("is_new"), "updated")
        .otherwise("kept")
    )

    def merge(summary: DataFrame) -> DataFrame:
        total = F.col("total_units_sold")
        existing = summary.select(
            *_SUMMARY_GROUP_KEYS, total.alias("before"), total.alias("units_sold")
        )
        incoming = sales.select(*_SUMMARY_GROUP_KEYS, "units_sold")
        return (
            union_all(
                existing.withColumn("is_new", F.lit(False)),
                incoming.withColumn("is_new", F.lit(True)),
            )
            .groupBy(*_SUMMARY_GROUP_KEYS)
            .agg(
                F.sum("before").alias("previous_units"),
                F.sum("units_sold").alias("total_units_sold"),
                status.alias("status"),
            )
        )

    table = warehouse.table("gold", "units_summary", UNITS_SUMMARY)
    table.fold_in(batch, merge)
    return table


def publish_rollup(warehouse: Warehouse, sales: DataFrame) -> Table:
    """Publish totals for every period level and category to ``gold.revenue_rollup``."""
    table = warehouse.table("gold", "revenue_rollup")
    table.publish(period_rollup(sales))
    return table


def publish_branch_sketches(warehouse: Warehouse, sales: DataFrame) -> Table:
    """Publish mergeable sketches of the distinct branches with sales per category and month."""
    table = warehouse.table("gold", "branch_sketches")
    table.publish(branch_sketches(sales))
    return table
