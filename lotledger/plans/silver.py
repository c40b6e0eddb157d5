"""Build silver from bronze by full rebuild or incremental append, or restate a past period.

A restatement reads directly from the source, so silver then diverges from bronze. Every batch that
changes this diff records the rows silver ``gained`` or ``lost`` relative to bronze. These records
identify late-arriving sales already in silver and allow exact reconciliation of the two layers.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.errors import WarehouseError
from lotledger.operators.enrichment import to_silver
from lotledger.operators.multisets import (
    intersect_small_multiset,
    subtract_copies,
    subtract_small_multiset,
)
from lotledger.runtime import unique_token
from lotledger.schemas import SALES, conform_to_schema
from lotledger.scratch import materialize, scratch_scope
from lotledger.sources.layers import Attachments, Layer

CANCELLED, WITHDRAWN = "cancelled-", "withdrawn-"

_PERIOD_PARTITION_COLUMNS = ["sale_year", "sale_month"]
_REBUILT, _RESTATED = "rebuilt-", "restated-"


@dataclass(frozen=True)
class Period:
    """An inclusive range of months, ``first_month`` to ``last_month``, within one year."""

    year: int
    first_month: int
    last_month: int

    def __post_init__(self) -> None:
        if not 1 <= self.first_month <= self.last_month <= 12:
            raise ValueError(
                f"not a span of months: {self.first_month} to {self.last_month}"
            )

    def covers(self) -> Column:
        """Return a predicate that matches sales in this period."""
        in_month_range = F.col("sale_month").between(self.first_month, self.last_month)
        return (F.col("sale_year") == self.year) & in_month_range

    def partitions(self) -> list[str]:
        months = range(self.first_month, self.last_month + 1)
        return [f"sale_year={self.year}/sale_month={month}" for month in months]


def rebuild_silver(bronze: Layer, silver: Layer, by_period: bool | None = None) -> None:
    """Overwrite silver with one row per bronze row.

    ``by_period`` partitions the output by year and month, which costs a shuffle but allows periods
    to be restated. By default, the existing partitioning is kept.
    """
    bronze_df, batches = bronze.read_with_batches()
    bronze.check_schema()
    if by_period is None:
        by_period = silver.partition_columns() == _PERIOD_PARTITION_COLUMNS
    partition_columns = _PERIOD_PARTITION_COLUMNS if by_period else []
    silver.rebuild(
        _REBUILT + unique_token(),
        to_silver(bronze_df, silver.added),
        batches,
        partition_columns,
    )


def append_to_silver(silver: Layer, batch: str, sales: DataFrame) -> bool:
    """Append a bronze batch without rewriting existing files. Return False if already applied.

    Rows that a restatement loaded from the source before they reached bronze are skipped.
    """
    batch_df = to_silver(sales, silver.added)
    if not is_restated(silver):
        return silver.add(batch, batch_df)
    with scratch_scope(silver.spark):
        already_loaded = materialize(
            intersect_small_multiset(
                batch_df, materialize(subtract_copies(*get_bronze_diff(silver)))
            )
        )
        return silver.add(
            batch,
            subtract_small_multiset(batch_df, already_loaded),
            attached={"lost": already_loaded},
        )


def update_silver(bronze: Layer, silver: Layer) -> None:
    """Append pending bronze batches to silver, or run a full build if it has never been built.

    Raises if a delete from bronze has not yet propagated to silver.
    """
    if not any(batch.startswith(_REBUILT) for batch in silver.batches()):
        rebuild_silver(bronze, silver)
    pending_batches = sorted(set(bronze.batches()) - silver.applied())
    if interrupted_batch := next(filter(replaces_rows, pending_batches), None):
        raise WarehouseError(
            f"{interrupted_batch} has not reached silver; run the job that stopped again"
        )
    for batch in pending_batches:
        append_to_silver(silver, batch, bronze.read([batch]))


def restate_period(
    source: DataFrame, silver: Layer, period: Period, mark: str | None
) -> None:
    """Overwrite a period's partitions with the source rows up to the watermark.

    This picks up corrections and late-arriving rows; sales that reach bronze later are still added
    exactly once. Silver should be up to date with bronze first. A rebuild undoes the restatement.
    """
    if silver.partition_columns() != _PERIOD_PARTITION_COLUMNS:
        raise WarehouseError(
            "only a silver folder that was built by period can be restated"
        )
    is_above_watermark = (F.col("date_id") > F.lit(mark)).eqNullSafe(True)
    period_sales = conform_to_schema(source, SALES, silver.added).filter(
        period.covers() & ~is_above_watermark
    )
    with scratch_scope(silver.spark):
        new_df = materialize(to_silver(period_sales, silver.added))
        old_df = silver.read().filter(period.covers())
        diff = _build_net_diff(gained=new_df, lost=old_df)
        silver.add(
            _RESTATED + unique_token(),
            new_df,
            attached=diff,
            replacing=period.partitions(),
        )


def is_restated(silver: Layer) -> bool:
    """Return whether any period has been restated since the last rebuild."""
    return any(batch.startswith(_RESTATED) for batch in silver.batches())


def get_bronze_diff(
    silver: Layer, batches: Iterable[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return silver's recorded ``(gained, lost)`` rows relative to bronze."""
    return silver.attachments("gained", batches), silver.attachments("lost", batches)


def build_removal_diff(
    silver: Layer, bronze_removed: DataFrame, silver_removed: DataFrame
) -> Attachments:
    """Diff the rows deleted from bronze and from silver, which may differ after a restatement."""
    if not is_restated(silver):
        return {}
    return _build_net_diff(
        gained=to_silver(bronze_removed, silver.added), lost=silver_removed
    )


def replaces_rows(batch: str) -> bool:
    """Return whether a batch overwrites or deletes existing rows rather than appending."""
    return batch.startswith((_REBUILT, _RESTATED, CANCELLED, WITHDRAWN))


def _build_net_diff(gained: DataFrame, lost: DataFrame) -> Attachments:
    return {
        "gained": subtract_copies(gained, lost),
        "lost": subtract_copies(lost, gained),
    }
