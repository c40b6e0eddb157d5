"""Delete cancelled sales and roll back bad loads across bronze, silver and the fact table.

Each delete is a named batch applied to the layers in order. Each layer rewrites only the affected
files or segments and records the deleted rows in the same step, so an interrupted job can be
resumed by rerunning it. No other job should run concurrently, and the layers must be maintained
by batch jobs, because a stream would treat rewritten files as new data.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.errors import WarehouseError
from lotledger.functions.dates import is_valid_date_id
from lotledger.operators.enrichment import to_silver
from lotledger.operators.lookup import join_lookup
from lotledger.operators.members import LATEST_SALE
from lotledger.operators.multisets import (
    intersect_small_multiset,
    compare_copies,
    count_copies,
    repeat_rows,
    subtract_small_multiset,
)
from lotledger.operators.ordering import running_total_per_group
from lotledger.operators.sieve import BloomFilter
from lotledger.operators.star import look_up_surrogate_keys
from lotledger.operators.totals import require_same_totals
from lotledger.plans.bronze import next_batch
from lotledger.plans.dimensions import update_added_model_columns, upsert_dimension
from lotledger.plans.run import validate_layer_totals
from lotledger.plans.silver import CANCELLED, WITHDRAWN, build_removal_diff
from lotledger.plans.warehouse import Warehouse
from lotledger.runtime import run_concurrently, union_all
from lotledger.schemas import (
    DATE,
    DELETIONS,
    DIMENSIONS,
    SALES,
    Dimension,
    conform_to_schema,
)
from lotledger.scratch import materialize, scratch_scope
from lotledger.sources.database import DatabaseMark
from lotledger.sources.layers import FILE_COLUMN, Layer
from lotledger.sources.tables import Table


def applied_deletions_table(warehouse: Warehouse) -> Table:
    return warehouse.table("control", "applied_deletions", DELETIONS)


def unmatched_deletions_table(warehouse: Warehouse) -> Table:
    """Return the table of deletions that matched no bronze row when first submitted."""
    return warehouse.table("quarantine", "unmatched_deletions", DELETIONS)


def cancel_sales(warehouse: Warehouse, deletions: DataFrame) -> None:
    """Delete one matching sale from each layer for every new ``deletion_id``.

    Sales are matched on all eleven columns using null-safe equality. Deletions may be submitted in
    any order, across several calls or more than once. The dimensions are not modified.
    """
    bronze = warehouse.bronze
    deletion_tables = applied_deletions_table(warehouse), unmatched_deletions_table(
        warehouse
    )
    with scratch_scope(warehouse.spark):
        _propagate_cancellations(warehouse)
        _require_layers_in_sync(warehouse)
        processed = DataFrame.union(
            *(table.version().read() for table in deletion_tables)
        )
        new_deletions = (
            conform_to_schema(deletions, DELETIONS)
            .distinct()
            .join(processed, "deletion_id", "anti")
        )
        if not (new_deletions := materialize(new_deletions)).isEmpty():
            to_delete = _find_matching_rows(bronze, new_deletions.drop("deletion_id"))
            flagged_deletions = _with_is_applied(new_deletions, to_delete)
            attachments = {
                "removed": to_delete.drop(FILE_COLUMN),
                "applied": flagged_deletions.filter("is_applied"),
                "unmatched": flagged_deletions.filter("NOT is_applied"),
            }
            batch = next_batch(CANCELLED, bronze.batches())
            bronze.rewrite(
                batch,
                to_delete,
                partial(subtract_small_multiset, few=to_delete),
                attachments,
            )
            _propagate_cancellations(warehouse)
    validate_layer_totals(warehouse)


def roll_back_to_watermark(
    warehouse: Warehouse, mark: str, held_in: DatabaseMark | None = None
) -> None:
    """Reset the watermark to ``mark`` and delete the sales above it so they can be reloaded.

    If the stored watermark is already lower, it is used instead. Rows with an invalid date id are
    kept, since no load would restore them. Dimension members keep their surrogate keys and take
    their names from their latest remaining sales. The warehouse's own watermark store is used
    unless ``held_in`` provides a database-backed one.
    """
    bronze = warehouse.bronze
    silver = warehouse.silver
    watermark_store = held_in or warehouse.mark
    stored_watermark = watermark_store.read()
    mark = mark if stored_watermark is None else min(mark, stored_watermark)
    pending_rollbacks = [
        name
        for name in _get_batches_missing_from_fact(warehouse)
        if name.startswith(WITHDRAWN)
    ]
    batch = (
        pending_rollbacks[0]
        if pending_rollbacks
        else next_batch(WITHDRAWN, bronze.batches())
    )
    if pending_rollbacks and (pending_watermark := bronze.notes(batch)["mark"]) != mark:
        raise WarehouseError(
            f"the stopped rollback to {pending_watermark} must be finished first"
        )

    def read_above_watermark(layer: Layer) -> DataFrame:
        return layer.read(placed=True).filter(_is_above_watermark(mark))

    def drop_above_watermark(df: DataFrame) -> DataFrame:
        return df.filter(~_is_above_watermark(mark))

    if not pending_rollbacks:
        _require_layers_in_sync(warehouse)
        if not all(read_above_watermark(layer).isEmpty() for layer in (bronze, silver)):
            to_delete = read_above_watermark(bronze)
            bronze.rewrite(
                batch,
                to_delete,
                drop_above_watermark,
                {"removed": to_delete.drop(FILE_COLUMN)},
                mark=mark,
            )
    if batch in bronze.batches():
        if batch not in silver.applied():
            to_delete = read_above_watermark(silver)
            removal_diff = build_removal_diff(
                silver, _read_removed_rows(bronze, batch), to_delete.drop(FILE_COLUMN)
            )
            silver.rewrite(batch, to_delete, drop_above_watermark, removal_diff)
        renamable = (dimension for dimension in DIMENSIONS if dimension.renamable)
        run_concurrently(
            warehouse.spark,
            *(partial(_restore_member_names, warehouse, d, mark) for d in renamable),
        )
        update_added_model_columns(warehouse, silver.read(), complete=True)
        _delete_facts_above_watermark(warehouse, batch, mark)
    if mark != stored_watermark:
        watermark_store.set_back(mark)
    validate_layer_totals(warehouse)


def _get_batches_missing_from_fact(warehouse: Warehouse) -> list[str]:
    """Return the bronze and silver batches that have not fully propagated to the fact table."""
    propagated = warehouse.silver.applied() & warehouse.fact.version().applied
    return sorted(
        {*warehouse.bronze.batches(), *warehouse.silver.batches()} - propagated
    )


def _require_layers_in_sync(warehouse: Warehouse) -> None:
    if pending := _get_batches_missing_from_fact(warehouse):
        raise WarehouseError(
            f"bring silver and the fact up to date first; they lack {pending[0]}"
        )


def _read_removed_rows(layer: Layer, batch: str) -> DataFrame:
    return layer.attachment(batch, "removed", layer.schema)


def _find_matching_rows(layer: Layer, targets: DataFrame) -> DataFrame:
    """Match target rows one-to-one to equal layer rows and return the matches with their files."""
    candidates, _ = BloomFilter.of(targets).split(layer.read(placed=True))
    # Count duplicates per file first to keep the window small even for heavily duplicated sales.
    counts = union_all(
        count_copies(candidates),
        count_copies(targets).toDF(*targets.columns, "_wanted"),
    )
    # The row holding the target count has a null file, so it sorts first.
    window = Window.partitionBy(*targets.columns).orderBy(FILE_COLUMN, *layer.added)
    remaining_count = (
        F.sum("_wanted").over(window) - F.sum("copies").over(window) + F.col("copies")
    )
    matches = counts.withColumn("_wanted", remaining_count).filter("_wanted > 0")
    match_counts = matches.select(
        *candidates.columns, F.least("copies", "_wanted").alias("copies")
    )
    return materialize(repeat_rows(match_counts))


def _with_is_applied(deletions: DataFrame, matched_rows: DataFrame) -> DataFrame:
    """Add ``is_applied``, assigning each sale's matched rows to its lowest deletion ids.

    Ranking is only needed for sales with more deletions than matched rows.
    """
    counts = compare_copies(
        deletions.select(*SALES.names), matched_rows.select(*SALES.names)
    )
    shortfall = BloomFilter.of(
        materialize(counts.filter("left_copies > right_copies").select(*SALES.names))
    )
    (to_rank, fully_matched), (available_rows, _) = shortfall.split(
        deletions
    ), shortfall.split(matched_rows)

    sale_hash = F.sha2(F.to_json(F.struct(*SALES.names)), 256).alias("sale")
    keyed = to_rank.select("*", sale_hash, F.lit(1).alias("one"))
    ranked = running_total_per_group(keyed, ["sale"], ["deletion_id"], "one", "turn")
    with_counts = join_lookup(
        ranked, available_rows.groupBy(sale_hash).count(), ["sale"]
    )
    is_applied = (F.col("turn") <= F.col("count")).eqNullSafe(True)
    flagged = with_counts.select(*DELETIONS.names, is_applied.alias("is_applied"))
    return materialize(
        flagged.unionByName(fully_matched.withColumn("is_applied", F.lit(True)))
    )


def _propagate_cancellations(warehouse: Warehouse) -> None:
    """Propagate bronze deletes to silver and the fact table, marking each batch as applied last."""
    bronze = warehouse.bronze
    silver = warehouse.silver
    applied_table = applied_deletions_table(warehouse)
    cancellation_batches = {
        batch for batch in bronze.batches() if batch.startswith(CANCELLED)
    }
    for batch in sorted(cancellation_batches - applied_table.version().applied):
        if batch not in silver.applied():
            sales = _read_removed_rows(bronze, batch)
            to_delete = _find_matching_rows(
                silver, to_silver(sales, silver.added).select(*sales.columns)
            )
            silver_rows = to_delete.drop(FILE_COLUMN)
            attachments = {
                "removed": silver_rows,
                **build_removal_diff(silver, sales, silver_rows),
            }
            silver.rewrite(
                batch,
                to_delete,
                partial(subtract_small_multiset, few=to_delete),
                attachments,
            )
        if batch not in warehouse.fact.version().applied:
            _cancel_facts(warehouse, batch)
        for name, table in (
            ("unmatched", unmatched_deletions_table(warehouse)),
            ("applied", applied_table),
        ):
            table.append(batch, bronze.attachment(batch, name, DELETIONS))


def _cancel_facts(warehouse: Warehouse, batch: str) -> None:
    if batch not in warehouse.silver.batches():
        raise WarehouseError(
            f"silver was rebuilt during {batch}, so the fact must be rebuilt too"
        )
    to_delete = materialize(
        look_up_surrogate_keys(
            _read_removed_rows(warehouse.silver, batch), warehouse.read_dimensions()
        )
    )

    def delete_rows(facts: DataFrame) -> DataFrame:
        require_same_totals(
            cancelled=to_delete,
            found_in_fact=intersect_small_multiset(facts, to_delete),
        )
        return subtract_small_multiset(facts, to_delete)

    warehouse.fact.fold_in(
        batch, delete_rows, warehouse.fact.segments_of(to_delete), rebalance=False
    )


def _is_above_watermark(mark: str, date_column: str = "date_id") -> Column:
    return is_valid_date_id(date_column) & (F.col(date_column) > mark)


def _restore_member_names(
    warehouse: Warehouse, dimension: Dimension, mark: str
) -> None:
    """Restore member names from the remaining sales. A member with none is named by its next sale."""
    upsert_dimension(warehouse, dimension, warehouse.silver.read(), complete=True)
    table = warehouse.dimension(dimension)
    is_rolled_back = _is_above_watermark(mark, f"{LATEST_SALE}.date_id")
    if not table.version().read().filter(is_rolled_back).isEmpty():
        latest_sale = F.when(~is_rolled_back, F.col(LATEST_SALE))
        table.revise(lambda members: members.withColumn(LATEST_SALE, latest_sale))


def _delete_facts_above_watermark(warehouse: Warehouse, batch: str, mark: str) -> None:
    date_keys = (
        warehouse.dimension(DATE)
        .read()
        .filter(_is_above_watermark(mark))
        .select(DATE.key)
    )
    delete_rows = partial(join_lookup, table=date_keys, on=[DATE.key], how="anti")
    warehouse.fact.fold_in(batch, delete_rows, warehouse.fact.segments_of(date_keys))
