"""Refresh and repair jobs that span the whole star schema.

Tables are published independently. Dimension members are always inserted before the facts that
reference them and deleted only after those references are gone. An interrupted job therefore
preserves referential integrity and can be rerun to completion.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.operators.members import find_duplicate_keys
from lotledger.operators.multisets import compare_copies
from lotledger.operators.star import (
    look_up_surrogate_keys,
    union_per_dimension,
    remap_fact_keys,
)
from lotledger.operators.totals import require_same_totals
from lotledger.plans.dimensions import (
    FULL,
    get_max_surrogate_key,
    get_unprocessed_batches,
    upsert_dimensions,
)
from lotledger.plans.facts import publish_fact
from lotledger.plans.warehouse import Warehouse
from lotledger.runtime import run_concurrently, union_all
from lotledger.schemas import (
    BIGINT,
    DIMENSIONS,
    TEXT,
    Dimension,
    DimensionRows,
    build_schema,
)
from lotledger.sources.tables import retry_on_conflict

KEY_MAP = build_schema(dimension=TEXT, removed_key=BIGINT, surviving_key=BIGINT)


def refresh_gold(warehouse: Warehouse, incremental: str = FULL) -> list[str] | None:
    """Refresh the four dimensions and then the fact table from silver.

    ``incremental='0'`` reads all of silver and rebuilds the fact table. ``'1'`` appends only new
    batches, unless silver was rebuilt or restated since the last run. Returns the appended
    batches, or None after a full refresh.
    """
    new_batches = get_unprocessed_batches(warehouse, warehouse.fact, incremental)
    if new_batches is None:
        retry_on_conflict(partial(_run_full_refresh, warehouse))
    elif new_batches:
        dimensions = upsert_dimensions(
            warehouse, warehouse.silver.read(new_batches), new_batches
        )
        for batch in new_batches:
            warehouse.fact.append(
                batch,
                look_up_surrogate_keys(warehouse.silver.read([batch]), dimensions),
            )
    warehouse.fact.register()
    return new_batches


def add_to_gold(warehouse: Warehouse, batch: str, silver: DataFrame) -> bool:
    """Upsert one batch's members and append its facts. Return False if it was already applied.

    Existing facts are not rewritten. Batches can be loaded concurrently and in any order.
    """
    if batch in warehouse.fact.version().applied:
        warehouse.fact.register()
        return False
    dimensions = upsert_dimensions(warehouse, silver)
    return warehouse.fact.append(batch, look_up_surrogate_keys(silver, dimensions))


def repair_duplicate_members(warehouse: Warehouse) -> DataFrame:
    """Deduplicate dimensions to the lowest surrogate key per natural key, and remap the facts.

    Every key mapping is recorded in ``control.merged_keys``. Returns the repaired facts with a
    ``keys_changed`` count per row.
    """
    dimensions = warehouse.read_dimensions()
    duplicates = union_per_dimension(
        lambda dim: find_duplicate_keys(dimensions[dim], dim)
    )
    key_map_table = warehouse.table("control", "merged_keys", KEY_MAP)
    version = key_map_table.version()
    merged_keys = key_map_table.publish(
        version.read().union(duplicates).distinct(), version
    ).read()
    key_maps = {
        dim: merged_keys.filter(F.col("dimension") == dim.name) for dim in DIMENSIONS
    }

    repaired = retry_on_conflict(partial(_remap_fact_keys, warehouse, key_maps))
    _for_each_dimension(
        warehouse, lambda dim: _remove_members(warehouse, dim, key_maps[dim])
    )
    return repaired


def add_placeholder_members(warehouse: Warehouse) -> None:
    """Insert a placeholder member with a null id and attribute for each orphaned fact key.

    This stops inner joins in dashboards from dropping sales that reference deleted members.
    """
    facts = warehouse.fact.version().read()

    def insert_placeholders(dimension: Dimension) -> None:
        table = warehouse.dimension(dimension)
        version = table.version()
        members = version.read()
        key_counts = compare_copies(
            facts.select(dimension.key).dropna(), members.select(dimension.key)
        )
        orphaned_keys = key_counts.filter("right_copies = 0").select(dimension.key)
        table.publish(union_all(members, orphaned_keys), version)

    _for_each_dimension(warehouse, insert_placeholders)


def _for_each_dimension(
    warehouse: Warehouse, publish: Callable[[Dimension], None]
) -> None:
    tasks = [partial(publish, dimension) for dimension in DIMENSIONS]
    run_concurrently(
        warehouse.spark, *(partial(retry_on_conflict, task) for task in tasks)
    )


def _run_full_refresh(warehouse: Warehouse) -> None:
    base_version = warehouse.fact.version()
    silver, batches = warehouse.silver.read_with_batches()
    dimensions = upsert_dimensions(warehouse, silver, batches, complete=True)
    publish_fact(warehouse, base_version, silver, batches, dimensions)


def _remap_fact_keys(warehouse: Warehouse, key_maps: DimensionRows) -> DataFrame:
    version = warehouse.fact.version()
    original = version.read()
    repaired = remap_fact_keys(original, key_maps)
    warehouse.fact.publish(
        repaired.drop("keys_changed"),
        version,
        check=lambda written: require_same_totals(before=original, after=written),
    )
    return repaired


def _remove_members(
    warehouse: Warehouse, dimension: Dimension, key_map: DataFrame
) -> None:
    table = warehouse.dimension(dimension)
    version = table.version()
    deduplicated = version.read().join(
        key_map, F.col(dimension.key) == F.col("removed_key"), "anti"
    )
    table.publish(
        deduplicated,
        version,
        highest_key=get_max_surrogate_key(warehouse, dimension, version),
    )
