"""Star schema joins that map between business IDs and surrogate keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from lotledger.operators.lookup import LookupJoin
from lotledger.operators.members import get_min_surrogate_keys
from lotledger.runtime import union_all
from lotledger.schemas import DIMENSIONS, FACT, IDS, MEASURES, Dimension, DimensionRows


def union_per_dimension(
    build_df: Callable[[Dimension], DataFrame],
    dimensions: Iterable[Dimension] = DIMENSIONS,
) -> DataFrame:
    """Union one result per dimension, with its name in a leading ``dimension`` column."""
    return union_all(
        *(
            build_df(dim).select(F.lit(dim.name).alias("dimension"), "*")
            for dim in dimensions
        )
    )


def group_by_dimension(df: DataFrame) -> GroupedData:
    """Group by ``dimension``, adding a null row per group so empty dimensions appear in reports."""
    dimension_names = df.sparkSession.tvf.explode(
        F.lit([dim.name for dim in DIMENSIONS])
    )
    return union_all(df, dimension_names.toDF("dimension")).groupBy("dimension")


def look_up_surrogate_keys(silver: DataFrame, dimensions: DimensionRows) -> DataFrame:
    """Return one fact row per silver row. A null or unmatched ID yields a null surrogate key."""
    lookups = {
        dim.id: get_min_surrogate_keys(stored, dim)
        for dim, stored in dimensions.items()
    }
    return join_lookups(silver.select(*MEASURES, *IDS), lookups).select(*FACT.names)


def denormalize_facts(facts: DataFrame, dimensions: DimensionRows) -> DataFrame:
    """Prepend dimension IDs and attributes to each fact. A null or unmatched key yields nulls."""
    lookups = {dim.key: df.select(*dim.schema.names) for dim, df in dimensions.items()}
    member_columns = [column for dim in dimensions for column in dim.member_columns]
    return join_lookups(facts, lookups).select(*member_columns, *facts.columns)


def remap_fact_keys(facts: DataFrame, key_maps: DimensionRows) -> DataFrame:
    """Replace each ``removed_key`` with its ``surviving_key``, counting them in ``keys_changed``."""
    surviving_key_columns = {dim.key: f"surviving_{dim.key}" for dim in key_maps}
    lookups = {
        dim.key: key_map.select("removed_key", "surviving_key").toDF(
            dim.key, surviving_key_columns[dim.key]
        )
        for dim, key_map in key_maps.items()
    }
    remapped_keys = {
        key: F.coalesce(column, key) for key, column in surviving_key_columns.items()
    }
    changed_count = sum(
        F.isnotnull(column).cast("int") for column in surviving_key_columns.values()
    )
    remapped_facts = join_lookups(facts, lookups).withColumns(remapped_keys)
    return remapped_facts.select(*facts.columns, changed_count.alias("keys_changed"))


def join_lookups(df: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Left-join each lookup table on its join key.

    Hot keys are detected on the input, before any join. Broadcast joins run first, so their ID
    columns can be pruned before the rows are shuffled.
    """
    steps = [
        (LookupJoin.choose(df, table, [join_key]), table)
        for join_key, table in lookups.items()
    ]
    for strategy, table in sorted(steps, key=lambda step: not step[0].broadcast):
        df = strategy.join(df, table)
    return df
