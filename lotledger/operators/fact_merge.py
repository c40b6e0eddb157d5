"""Upsert incoming facts into stored facts on the four surrogate keys.

The keys do not uniquely identify a sale, so a stored row can match several incoming rows. Both
sides are counted per key before joining, so no join here is many-to-many.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.sales import published_measures
from lotledger.operators.lookup import join_lookup
from lotledger.runtime import union_all
from lotledger.schemas import FACT, KEYS, MEASURES
from lotledger.scratch import materialize


class MergedFacts(NamedTuple):
    """The merged fact table, and the incoming rows skipped because their match was ambiguous."""

    rows: DataFrame
    ambiguous: DataFrame


def merge_facts(
    stored: DataFrame, incoming: DataFrame, null_safe: bool = True
) -> MergedFacts:
    """Update stored rows that match exactly one incoming row, and insert unmatched incoming rows.

    Stored rows that match several incoming rows are left unchanged. ``incoming`` is read twice,
    so it should be cheap to compute or persisted.
    """
    matched_keys = materialize(_find_matched_keys(stored, incoming))
    updates = matched_keys.filter("incoming_rows = 1").select(
        *KEYS, F.struct(*MEASURES).alias("new")
    )
    measures = {name: F.nvl2("new", F.col("new")[name], name) for name in MEASURES}
    updated = (
        join_lookup(stored, updates, KEYS, null_safe=null_safe)
        .withColumns(measures)
        .drop("new")
    )

    match_counts = matched_keys.select(*KEYS, "incoming_rows")
    incoming_with_counts = join_lookup(
        incoming, match_counts, KEYS, null_safe=null_safe
    )
    unapplied = materialize(
        incoming_with_counts.filter("incoming_rows IS DISTINCT FROM 1")
    )
    inserts = unapplied.filter("incoming_rows IS NULL").select(*FACT.names)
    ambiguous = unapplied.filter("incoming_rows > 1").select(*FACT.names)
    return MergedFacts(updated.unionByName(inserts), ambiguous)


def merge_summed(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Sum incoming rows per composite key and upsert the sums, replacing all matching stored rows."""
    sums = _with_numeric_units(incoming).groupBy(*KEYS).agg(*_aggregate_measures(F.sum))
    upserts = materialize(sums.withColumns(published_measures()).select(*FACT.names))
    return join_lookup(
        stored, upserts.select(*KEYS), KEYS, "anti", null_safe=True
    ).unionByName(upserts)


def find_merge_conflicts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the non-null composite keys in ``stored`` that match more than one incoming row.

    ``distinct_measures`` is 1 when the incoming rows are duplicates of each other.
    """
    return (
        _union_stored_and_incoming(stored, incoming)
        .dropna(subset=KEYS)
        .groupBy(*KEYS, "revenue", "units_sold")
        .agg(*_count_rows_per_side())
        .groupBy(*KEYS)
        .agg(
            F.sum("stored_rows").alias("stored_rows"),
            F.sum("incoming_rows").alias("incoming_rows"),
            F.count_if(F.col("incoming_rows") > 0).alias("distinct_measures"),
        )
        .filter("stored_rows > 0 AND incoming_rows > 1")
    )


def _find_matched_keys(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return keys present on both sides. With one incoming row, max yields that row's measures."""
    return (
        _union_stored_and_incoming(stored, incoming)
        .groupBy(*KEYS)
        .agg(*_count_rows_per_side(), *_aggregate_measures(F.max))
        .filter("stored_rows > 0 AND incoming_rows > 0")
        .withColumns(published_measures())
    )


def _union_stored_and_incoming(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    return union_all(
        _with_numeric_units(incoming).withColumn("is_stored", F.lit(False)),
        stored.select(*KEYS, F.lit(True).alias("is_stored")),
    )


def _with_numeric_units(facts: DataFrame) -> DataFrame:
    return facts.select(*KEYS, "revenue", F.col("units_sold").cast("bigint"))


def _count_rows_per_side() -> list[Column]:
    is_stored = F.col("is_stored")
    return [
        F.count_if(is_stored).alias("stored_rows"),
        F.count_if(~is_stored).alias("incoming_rows"),
    ]


def _aggregate_measures(agg_func: Callable[[str], Column]) -> list[Column]:
    return [agg_func(name).alias(name) for name in ("revenue", "units_sold")]
