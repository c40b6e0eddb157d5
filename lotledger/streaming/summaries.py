"""Streaming jobs that incrementally update the sales summary tables."""

from __future__ import annotations

from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotledger.functions.dates import DAY_NUMBERS, parse_date_id, is_valid_date_id
from lotledger.functions.sales import model_category, sum_or_zero
from lotledger.operators.timelines import selling_days, merge_runs
from lotledger.plans.warehouse import Warehouse
from lotledger.runtime import union_all
from lotledger.schemas import (
    BIGINT,
    DELIVERED_SALES,
    INT,
    TEXT,
    conform_to_schema,
    build_schema,
)
from lotledger.scratch import materialize, scratch_scope
from lotledger.sources.tables import Table
from lotledger.streaming.runner import start_foreach_batch

_UNITS = build_schema(
    sale_year=INT, branchname=TEXT, row_count=BIGINT, total_units_sold=BIGINT
)
_WEEKLY_METRICS = ["row_count", "revenue", "late_rows", "late_revenue"]
_WEEKLY = build_schema(
    week_no=INT, model_catogery=TEXT, **dict.fromkeys(_WEEKLY_METRICS, BIGINT)
)
_RUNS = build_schema(
    branch_id=TEXT,
    first_date_id=TEXT,
    last_date_id=TEXT,
    row_count=BIGINT,
    revenue=BIGINT,
)

# Summaries are segmented by time so that a batch of recent sales does not rewrite older data.
_YEAR_SEGMENT = "coalesce(pmod(sale_year, 31), 31)"
_DAYS_PER_SEGMENT = 128
_RUN_SEGMENT = f"int(substring(last_date_id, 3)) div {_DAYS_PER_SEGMENT}"


def units_table(warehouse: Warehouse) -> Table:
    return warehouse.table("gold", "live_units", _UNITS, _YEAR_SEGMENT)


def weekly_table(warehouse: Warehouse) -> Table:
    return warehouse.table("gold", "weekly_revenue", _WEEKLY)


def late_sales_table(warehouse: Warehouse) -> Table:
    return warehouse.table("quarantine", "late_sales", DELIVERED_SALES)


def selling_runs_table(warehouse: Warehouse) -> Table:
    return warehouse.table("gold", "selling_runs", _RUNS, _RUN_SEGMENT)


def stream_units(
    warehouse: Warehouse, sales: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain row counts and units sold per year and branch name in ``gold.live_units``.

    Late sales are always counted. The totals are stored only in the table, and each micro-batch
    rewrites only the years it contains. The output is not rebalanced: each task writes the totals
    it aggregated, so no single task has to collect and sort a whole year.
    """
    table = units_table(warehouse)
    group_columns = ["sale_year", "branchname"]

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_columns).sum(*_UNITS.names[2:]).toDF(*_UNITS.names)

    def merge_batch(batch_id: str, batch_df: DataFrame) -> None:
        with scratch_scope(warehouse.spark):
            batch_totals_df = materialize(aggregate_totals(batch_df))
            affected_segments = table.segments_of(batch_totals_df)
            table.fold_in(
                batch_id,
                lambda stored_df: aggregate_totals(stored_df.union(batch_totals_df)),
                affected_segments,
                rebalance=False,
            )

    projected_stream = sales.select(*group_columns, F.lit(1), "units_sold").toDF(
        *_UNITS.names
    )
    return start_foreach_batch(
        projected_stream, merge_batch, warehouse.checkpoint("live_units"), every
    )


def stream_weekly(
    warehouse: Warehouse,
    sales: DataFrame,
    lateness_days: int = 14,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain revenue per week and category in ``gold.weekly_revenue``.

    Loads must arrive in ``load_no`` order. A sale more than ``lateness_days`` older than the
    latest sale date in earlier loads is aggregated separately and written to
    ``quarantine.late_sales``. A Spark watermark would drop it silently, and would advance per
    micro-batch instead of per load.
    """
    table = weekly_table(warehouse)

    def merge_batch(batch_id: str, batch_df: DataFrame) -> None:
        max_day_by_load = dict(table.version().notes.get("newest_days", ()))
        for load_no, day in (
            batch_df.groupBy("load_no").agg(F.max(parse_date_id())).collect()
        ):
            max_day_by_load[load_no] = max(day, max_day_by_load.get(load_no, day))
        load_numbers = sorted(max_day_by_load)
        high_water_marks = list(accumulate(map(max_day_by_load.get, load_numbers), max))
        prior_max_day = F.map_from_arrays(
            *map(_int_array_literal, (load_numbers[1:], high_water_marks[:-1]))
        )
        is_late = (
            parse_date_id() < prior_max_day[F.col("load_no")] - lateness_days
        ).eqNullSafe(True)
        # Only the last load can continue into the next batch, so one entry covers all earlier loads.
        retained_marks = list(zip(load_numbers, high_water_marks))[-2:]
        merge_totals = partial(_merge_weekly_totals, batch_df, is_late)
        late_sales_table(warehouse).append(batch_id, batch_df.filter(is_late))
        table.fold_in(batch_id, merge_totals, newest_days=retained_marks)

    valid_stream = conform_to_schema(sales, DELIVERED_SALES).filter(is_valid_date_id())
    return start_foreach_batch(
        valid_stream, merge_batch, warehouse.checkpoint("weekly_revenue"), every
    )


def stream_selling_runs(
    warehouse: Warehouse,
    sales: DataFrame,
    max_gap_days: int = 30,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize each branch's sales into selling runs, maintained in ``gold.selling_runs``.

    Runs are never finalized, since a late sale may extend one or merge it with the next. However,
    each micro-batch reads and writes only the runs that end near or after its earliest sale date.
    """
    table = selling_runs_table(warehouse)

    def merge_batch(batch_id: str, batch_df: DataFrame) -> None:
        with scratch_scope(warehouse.spark):
            daily_df = materialize(selling_days(batch_df))
            [min_day] = daily_df.select(F.min(parse_date_id("first_date_id"))).first()
            if min_day is not None:
                affected_segments = range(
                    (min_day - max_gap_days) // _DAYS_PER_SEGMENT, DAY_NUMBERS.stop
                )
                table.fold_in(
                    batch_id,
                    lambda stored_df: merge_runs(
                        stored_df.union(daily_df), max_gap_days
                    ),
                    affected_segments,
                )

    projected_stream = sales.select("branch_id", "date_id", "revenue")
    return start_foreach_batch(
        projected_stream, merge_batch, warehouse.checkpoint("selling_runs"), every
    )


def _int_array_literal(values: list[int]) -> Column:
    return F.lit(values).cast("array<int>")


def _merge_weekly_totals(
    sales: DataFrame, is_late: Column, stored: DataFrame
) -> DataFrame:
    increments_df = sales.select(
        F.floor(parse_date_id() / 7).cast("int").alias("week_no"),
        model_category(),
        F.when(~is_late, 1).alias("row_count"),
        F.when(~is_late, F.col("revenue")).alias("revenue"),
        F.when(is_late, 1).alias("late_rows"),
        F.when(is_late, F.col("revenue")).alias("late_revenue"),
    )
    agg_exprs = [sum_or_zero(metric).alias(metric) for metric in _WEEKLY_METRICS]
    return (
        union_all(stored, increments_df)
        .groupBy("week_no", "model_catogery")
        .agg(*agg_exprs)
    )
