"""Load the sales fact table by full rebuild or merge.

The table is segmented by date key. A merge reads and writes only the segments for incoming dates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.errors import MergeConflictError
from lotledger.operators.fact_merge import (
    find_merge_conflicts,
    merge_facts,
    merge_summed,
)
from lotledger.operators.lookup import join_lookup
from lotledger.operators.members import get_min_surrogate_keys
from lotledger.operators.multisets import subtract_copies
from lotledger.operators.star import look_up_surrogate_keys
from lotledger.operators.totals import require_same_totals
from lotledger.plans.dimensions import FULL, get_unprocessed_batches
from lotledger.plans.warehouse import Warehouse
from lotledger.schemas import DATE, FACT, KEYS, DimensionRows
from lotledger.scratch import persisted, scratch_scope
from lotledger.sources.tables import Table, Version, retry_on_conflict

FactMerge = Callable[..., Table]


def rebuild_fact(warehouse: Warehouse) -> Table:
    """Create or replace the fact table with one row per silver row, using existing dimensions."""

    def rebuild() -> None:
        base_version = warehouse.fact.version()
        silver, batches = warehouse.silver.read_with_batches()
        publish_fact(
            warehouse, base_version, silver, batches, warehouse.read_dimensions()
        )

    retry_on_conflict(rebuild)
    return warehouse.fact


def publish_fact(
    warehouse: Warehouse,
    base_version: Version,
    silver: DataFrame,
    batches: Iterable[str],
    dimensions: DimensionRows,
) -> None:
    """Overwrite the fact table from ``silver`` if the written row count and revenue reconcile."""
    warehouse.fact.publish(
        look_up_surrogate_keys(silver, dimensions),
        base_version,
        applied={*batches, *warehouse.silver.notes().get("folded", ())},
        check=lambda written: require_same_totals(silver=silver, fact=written),
    )


def merge_into_fact(
    warehouse: Warehouse,
    silver: DataFrame,
    batches: Sequence[str] = (),
    earlier: DataFrame | None = None,
) -> Table:
    """Upsert sales with a null-safe match on the four keys, creating the fact table if missing.

    When multiple sales match the same target row, they are skipped and written to
    ``quarantine.ambiguous_facts``. Reprocessing them does not quarantine them again. ``batches``
    identifies the source silver batches so that incremental refreshes do not append them again.
    Sales in ``earlier`` that share keys with an incoming sale are included in the merge source.
    """
    quarantine = warehouse.table("quarantine", "ambiguous_facts", FACT)

    def merge(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        merged = merge_facts(existing, incoming)
        quarantine_version = quarantine.version()
        to_quarantine = merged.ambiguous
        if quarantine_version.number:
            to_quarantine = subtract_copies(to_quarantine, quarantine_version.read())
        quarantine.extend(to_quarantine, quarantine_version)
        return merged.rows

    return _publish_merge(
        warehouse, _build_merge_source(warehouse, silver, earlier), merge, batches
    )


def merge_into_fact_strict(
    warehouse: Warehouse,
    silver: DataFrame,
    batches: Sequence[str] = (),
    earlier: DataFrame | None = None,
) -> Table:
    """Upsert sales with SQL MERGE semantics, where null keys never match.

    Raises :class:`MergeConflictError` before writing if multiple sales match one target row.
    """

    def merge(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        conflicts = find_merge_conflicts(existing, incoming)
        if not conflicts.isEmpty():
            raise MergeConflictError(conflicts)
        return merge_facts(existing, incoming, null_safe=False).rows

    incoming = _build_merge_source(warehouse, silver, earlier, null_safe=False)
    return _publish_merge(warehouse, incoming, merge, batches)


def merge_aggregates_into_fact(
    warehouse: Warehouse,
    silver: DataFrame,
    batches: Sequence[str] = (),
    earlier: DataFrame | None = None,
) -> Table:
    """Upsert sales summed by branch, dealer, model and day, which prevents merge conflicts."""
    return _publish_merge(
        warehouse,
        _build_merge_source(warehouse, silver, earlier),
        merge_summed,
        batches,
    )


def merge_silver_into_fact(
    warehouse: Warehouse, merge: FactMerge = merge_into_fact, incremental: str = FULL
) -> Table:
    """Apply a merge strategy to all of silver, or only to new batches if ``incremental='1'``.

    New batches are merged as one input, together with earlier sales that share their keys. The
    result for the affected keys therefore matches a full merge, regardless of batch boundaries.
    """
    silver = warehouse.silver
    new_batches = get_unprocessed_batches(warehouse, warehouse.fact, incremental)
    if new_batches is None:
        return merge(warehouse, *silver.read_with_batches())
    if new_batches:
        applied = (
            warehouse.fact.version()
            .applied.intersection(silver.batches())
            .difference(new_batches)
        )
        merge(warehouse, silver.read(new_batches), new_batches, silver.read(applied))
    return warehouse.fact


def _build_merge_source(
    warehouse: Warehouse,
    silver: DataFrame,
    earlier: DataFrame | None,
    null_safe: bool = True,
) -> DataFrame:
    dimensions = warehouse.read_dimensions()
    facts = look_up_surrogate_keys(silver, dimensions)
    if earlier is None:
        return facts
    date_keys = get_min_surrogate_keys(dimensions[DATE], DATE)
    dates = silver.select(DATE.id).distinct().join(date_keys, DATE.id, "left")
    date_range = dates.agg(
        F.min(DATE.id), F.max(DATE.id), F.bool_and(F.isnotnull(DATE.key))
    )
    min_date_id, max_date_id, all_have_keys = date_range.first()
    # Dates missing from the dimension share the null key, so prune only if every date has a key.
    candidates = (
        earlier.filter(F.col(DATE.id).between(min_date_id, max_date_id))
        if all_have_keys
        else earlier
    )
    keys = facts.select(*KEYS).distinct()
    return facts.unionByName(
        join_lookup(
            look_up_surrogate_keys(candidates, dimensions),
            keys,
            KEYS,
            "semi",
            null_safe,
        )
    )


def _publish_merge(
    warehouse: Warehouse,
    incoming: DataFrame,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    batches: Sequence[str],
) -> Table:
    fact = warehouse.fact
    with scratch_scope(warehouse.spark), persisted(incoming):
        fact.revise(
            partial(merge, incoming=incoming), fact.segments_of(incoming), batches
        )
    return fact
