"""Maintain the gold dimensions as SCD Type 1 tables with stable surrogate keys."""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame

from lotledger.errors import ConcurrentUpdateError
from lotledger.operators.members import (
    get_current_members,
    merge_members,
    with_latest_value,
)
from lotledger.operators.timelines import build_value_history, with_calendar
from lotledger.plans.silver import replaces_rows
from lotledger.plans.warehouse import Warehouse
from lotledger.runtime import get_max_value, run_concurrently
from lotledger.schemas import (
    DATE,
    DIMENSIONS,
    MODEL,
    TEXT,
    Dimension,
    DimensionRows,
    conform_to_schema,
    build_schema,
)
from lotledger.scratch import materialize, scratch_scope
from lotledger.sources.tables import Table, Version, retry_on_conflict

FULL, INCREMENTAL = "0", "1"


def refresh_dimension(
    warehouse: Warehouse, dimension: Dimension, incremental: str = FULL
) -> Table:
    """Upsert members from silver into one dimension, creating the table if it is missing.

    ``incremental='0'`` reads all of silver; ``'1'`` reads only unprocessed batches. New surrogate
    keys continue from the table's high-water mark, so neither mode reuses a key.
    """
    table = warehouse.dimension(dimension)
    new_batches = get_unprocessed_batches(warehouse, table, incremental)
    if new_batches is None:
        silver, batches = warehouse.silver.read_with_batches()
        upsert_dimension(warehouse, dimension, silver, batches, complete=True)
    else:
        upsert_dimension(
            warehouse, dimension, warehouse.silver.read(new_batches), new_batches
        )
    return table


def get_unprocessed_batches(
    warehouse: Warehouse, table: Table, incremental: str
) -> list[str] | None:
    """Return silver batches not yet applied to ``table``, or None if a full refresh is needed."""
    if incremental not in (FULL, INCREMENTAL):
        raise ValueError(f"the incremental flag is '0' or '1', not {incremental!r}")
    if incremental == FULL:
        return None
    new_batches = sorted(set(warehouse.silver.batches()) - table.version().applied)
    return None if any(map(replaces_rows, new_batches)) else new_batches


def upsert_dimension(
    warehouse: Warehouse,
    dimension: Dimension,
    silver: DataFrame,
    batches: Iterable[str] = (),
    complete: bool = False,
) -> DataFrame:
    """Upsert the members in ``silver`` and return a published snapshot containing all of them.

    If a concurrent run publishes first, the merge is retried against its result. ``complete``
    indicates that the input is the entire silver table. ``batches`` are recorded as applied.
    """
    table = warehouse.dimension(dimension)

    def merge_and_publish(members: DataFrame) -> DataFrame:
        version = table.version()
        max_key = get_max_surrogate_key(warehouse, dimension, version)
        merged = merge_members(version.read(), members, dimension, max_key, complete)
        applied = version.applied | set(batches)
        df = merged.rows
        has_added_columns = dimension == MODEL and warehouse.added_columns
        if has_added_columns:
            df = _with_added_columns(warehouse, silver, complete, df)
        if (
            merged.touched
            or has_added_columns
            or applied != version.applied
            or not version.number
        ):
            version = table.publish(
                df, version, applied, highest_key=max_key + merged.added
            )
        table.register()
        return version.read()

    current_members = get_current_members(silver, dimension)
    with scratch_scope(warehouse.spark):
        with suppress(ConcurrentUpdateError):
            return merge_and_publish(current_members)
        # Avoid rescanning sales on retry, or a frequent writer would keep committing first.
        return retry_on_conflict(
            partial(merge_and_publish, materialize(current_members))
        )


def update_added_model_columns(
    warehouse: Warehouse, silver: DataFrame, complete: bool = False
) -> None:
    """Update only the model dimension columns added through schema evolution."""
    if warehouse.added_columns:
        warehouse.dimension(MODEL).revise(
            partial(_with_added_columns, warehouse, silver, complete)
        )


def upsert_dimensions(
    warehouse: Warehouse,
    silver: DataFrame,
    batches: Iterable[str] = (),
    complete: bool = False,
) -> DimensionRows:
    """Run :func:`upsert_dimension` for all four dimensions concurrently."""
    warehouse.create_databases()
    upsert = partial(
        upsert_dimension, warehouse, silver=silver, batches=batches, complete=complete
    )
    results = run_concurrently(
        warehouse.spark, *(partial(upsert, dim) for dim in DIMENSIONS)
    )
    return dict(zip(DIMENSIONS, results, strict=True))


def get_max_surrogate_key(
    warehouse: Warehouse, dimension: Dimension, version: Version
) -> int:
    """Return the highest surrogate key ever used, with a minimum of 0.

    Facts may still reference deleted members, so their keys must not be reused. An externally
    created table has no recorded high-water mark and needs a one-time scan of the fact's keys.
    """
    keys = version.read().select(dimension.key)
    if "highest_key" not in version.notes:
        keys = keys.union(warehouse.fact.version().read().select(dimension.key))
    return max(
        get_max_value(keys, dimension.key) or 0, version.notes.get("highest_key", 0)
    )


def publish_calendar(warehouse: Warehouse, sales: DataFrame) -> Table:
    """Add calendar columns to the date dimension, preserving its name and surrogate keys.

    Later merges preserve these columns. Rerun this job to populate them for newly added dates.
    """
    table = warehouse.dimension(DATE)

    def add_calendar_columns() -> None:
        version = table.version()
        table.publish(with_calendar(version.read(), sales), version)

    retry_on_conflict(add_calendar_columns)
    return table


def publish_name_history(
    warehouse: Warehouse, dimension: Dimension, sales: DataFrame
) -> Table:
    """Publish the history of a dimension's names to ``gold.<dimension>_name_history``."""
    table = warehouse.table("gold", f"{dimension.name}_name_history")
    table.publish(build_value_history(sales, dimension.id, dimension.attribute))
    return table


def publish_ownership_history(warehouse: Warehouse, sales: DataFrame) -> Table:
    """Publish each branch's dealer ownership periods to ``gold.branch_ownership``."""
    table = warehouse.table("gold", "branch_ownership")
    table.publish(build_value_history(sales, "branch_id", "dealer_id"))
    return table


def _with_added_columns(
    warehouse: Warehouse, silver: DataFrame, complete: bool, models: DataFrame
) -> DataFrame:
    sales = conform_to_schema(
        silver, build_schema(model_id=TEXT, date_id=TEXT), warehouse.silver.added
    )
    for column in warehouse.added_columns:
        models = with_latest_value(models, sales, MODEL, column, complete)
    return models
