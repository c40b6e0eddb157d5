"""Pairwise item co-occurrence counts, computed by block matrix multiplication.

If A is the binary group-by-item matrix, the counts are the entries of AᵀA. Tasks multiply a
few thousand groups at a time and Spark sums the partial counts, so the pairs within a group are
never enumerated. Items are split into tiles, which bounds array sizes and distributes very large
groups across many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.operators.lookup import join_lookup
from lotledger.operators.ordering import running_totals
from lotledger.runtime import shuffle_partitions
from lotledger.scratch import materialize

_GROUPS_PER_PRODUCT = 4096


def count_cooccurrences(
    memberships: DataFrame, min_count: int, tile_size: int = 1024
) -> DataFrame:
    """Count shared groups per item pair from distinct (group, item) rows, which are read twice.

    Returns item_a, item_b, groups_a, groups_b and groups_both for pairs that share at least
    ``min_count`` groups, with item_a sorting before item_b.
    """
    item_counts = memberships.groupBy("item").agg(F.count("*").alias("groups"))
    numbered, totals = running_totals(
        item_counts.where(F.col("groups") >= min_count), ["item"], number=F.lit(1)
    )
    items = materialize(
        numbered.select((F.col("number") - 1).alias("index"), "item", "groups")
    )

    group_tiles = (
        join_lookup(memberships, items.drop("groups"), ["item"], "inner")
        .groupBy("group", F.floor(F.col("index") / tile_size).alias("tile"))
        .agg(F.collect_list((F.col("index") % tile_size).cast("int")).alias("slots"))
    )
    pairs = (
        _tile_pairs(group_tiles, several_tiles=totals["number"] > tile_size)
        .mapInPandas(
            _make_tile_multiplier(tile_size),
            "index_a bigint, index_b bigint, groups_both bigint",
        )
        .groupBy("index_a", "index_b")
        .agg(F.sum("groups_both").alias("groups_both"))
        .where(F.col("groups_both") >= min_count)
    )
    for side in "ab":
        pairs = pairs.join(
            items.toDF(*(f"{c}_{side}" for c in items.columns)), f"index_{side}"
        )
    return pairs.select("item_a", "item_b", "groups_a", "groups_b", "groups_both")


def _tile_pairs(group_tiles: DataFrame, several_tiles: bool) -> DataFrame:
    """Return each group's pairs of non-empty tiles (tile_a <= tile_b) with their item offsets."""
    left = group_tiles.toDF("group", "tile_a", "slots_a")
    if not several_tiles:
        same_tile = {"tile_b": F.col("tile_a"), "slots_b": F.col("slots_a")}
        return left.withColumns(same_tile).drop("group")
    return (
        left.join(group_tiles.toDF("group", "tile_b", "slots_b"), "group")
        .where("tile_a <= tile_b")
        .repartition(
            shuffle_partitions(group_tiles.sparkSession), "group", "tile_a", "tile_b"
        )
        .sortWithinPartitions("tile_a", "tile_b")
        .drop("group")
    )


def _make_tile_multiplier(tile_size: int):
    """Build a self-contained ``mapInPandas`` function, so executors do not need this package."""
    chunk_size = _GROUPS_PER_PRODUCT

    def build_indicator_matrix(slots: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        unique_slots, columns = np.unique(
            np.concatenate(slots.to_list()), return_inverse=True
        )
        matrix = np.zeros((len(slots), len(unique_slots)), np.float32)
        matrix[np.repeat(np.arange(len(slots)), slots.map(len)), columns] = 1
        return matrix, unique_slots.astype(np.int64)

    def iter_chunks(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[tuple[tuple, pd.DataFrame]]:
        for batch in batches:
            for tile_pair, rows in batch.groupby(["tile_a", "tile_b"]):
                for start in range(0, len(rows), chunk_size):
                    yield tile_pair, rows.iloc[start : start + chunk_size]

    def multiply_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for (tile_a, tile_b), chunks in groupby(
            iter_chunks(batches), key=itemgetter(0)
        ):
            counts = np.zeros((tile_size, tile_size), np.int64)
            for _, chunk in chunks:
                left, slots_a = build_indicator_matrix(chunk.slots_a)
                right, slots_b = build_indicator_matrix(chunk.slots_b)
                counts[np.ix_(slots_a, slots_b)] += (left.T @ right).astype(np.int64)
            a, b = np.nonzero(np.triu(counts, 1) if tile_a == tile_b else counts)
            yield pd.DataFrame(
                {
                    "index_a": tile_a * tile_size + a,
                    "index_b": tile_b * tile_size + b,
                    "groups_both": counts[a, b],
                }
            )

    return multiply_tiles
