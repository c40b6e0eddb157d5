"""Many-to-one lookup joins that handle skewed join keys."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.runtime import shuffle_partitions
from lotledger.schemas import conform_to_schema

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_HITS = 3
# Keys beyond this limit are joined unsalted. Each accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000
# monotonically_increasing_id stores the row index within a partition in its low 33 bits.
_ROWS_PER_TASK = 1 << 33


def fits_broadcast(table: DataFrame) -> bool:
    """Whether Spark's size for ``table`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


@dataclass(frozen=True)
class LookupJoin:
    """Strategy for joining rows to a lookup table with unique join keys of matching types.

    A lookup table within the broadcast threshold is broadcast. Otherwise both sides are shuffled
    and hot keys are salted: their rows are spread across all partitions, and only their lookup
    rows are replicated to each. The strategy affects only performance, so an iterative job can
    choose it once and reuse it.
    """

    on: tuple[str, ...]
    broadcast: bool
    hot_hashes: tuple[int, ...] = ()

    @classmethod
    def choose(cls, rows: DataFrame, table: DataFrame, on: Sequence[str]) -> LookupJoin:
        if fits_broadcast(table):
            return cls(tuple(on), broadcast=True)
        return cls(
            tuple(on), broadcast=False, hot_hashes=_find_hot_key_hashes(rows, on)
        )

    def join(
        self,
        rows: DataFrame,
        table: DataFrame,
        how: str = "left",
        null_safe: bool = False,
    ) -> DataFrame:
        """Join ``rows`` to the table's non-key columns. ``how`` is left, inner, semi or anti."""
        key_aliases = {key: f"_table_{key}" for key in self.on}
        equals = F.equal_null if null_safe else operator.eq
        conditions = [
            equals(F.col(key), F.col(alias)) for key, alias in key_aliases.items()
        ]
        if self.broadcast:
            table = F.broadcast(table)
        else:
            # Validate key types: equal keys have equal hashes only if their types match.
            conform_to_schema(table, rows.select(*self.on).schema)
            # IDs share prefixes and are slow to sort; a leading hash resolves most comparisons.
            conditions.insert(
                0, F.xxhash64(*key_aliases) == F.xxhash64(*key_aliases.values())
            )
        if self.hot_hashes:
            rows, table = self._salted(rows, table)
            conditions.append(F.col("_salt") == F.col("_table_salt"))
        joined = rows.join(
            table.withColumnsRenamed(key_aliases),
            reduce(operator.and_, conditions),
            how,
        )
        return joined.drop(*key_aliases.values(), "_salt", "_table_salt")

    def _salted(self, rows: DataFrame, table: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Salt both sides, using the salt as the partition ID so no two salts share a partition."""
        num_partitions = shuffle_partitions(rows.sparkSession)
        key_hash = F.xxhash64(*self.on)
        is_hot = key_hash.isin(*self.hot_hashes)
        base_salt = F.pmod(key_hash, F.lit(num_partitions)).cast("int")
        # Hot-key rows are salted round-robin, which also spreads identical rows. Sort them first
        # so that a retried task assigns the same salts.
        rows = rows.sortWithinPartitions(F.when(is_hot, F.xxhash64(*rows.columns)))
        offset = (
            F.spark_partition_id() + F.monotonically_increasing_id() % _ROWS_PER_TASK
        )
        salt = F.when(
            is_hot, ((base_salt + offset) % num_partitions).cast("int")
        ).otherwise(base_salt)
        table_salts = F.when(
            is_hot, F.sequence(F.lit(0), F.lit(num_partitions - 1))
        ).otherwise(F.array(base_salt))
        return (
            rows.withColumn("_salt", salt).repartitionById(num_partitions, "_salt"),
            table.withColumn("_table_salt", F.explode(table_salts)).repartitionById(
                num_partitions, "_table_salt"
            ),
        )


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per key. See :class:`LookupJoin`."""
    return LookupJoin.choose(rows, table, on).join(rows, table, how, null_safe)


def _find_hot_key_hashes(rows: DataFrame, on: Sequence[str]) -> tuple[int, ...]:
    """Return hashes of keys estimated by sampling to fill at least 25% of an average partition."""
    sample_counts = dict(
        rows.select(F.xxhash64(*on).alias("key_hash"))
        .sample(_SAMPLE_FRACTION, seed=0)
        .rollup("key_hash")
        .count()
        .orderBy(F.desc("count"))
        .take(_MAX_HOT_KEYS + 1)
    )
    rows_per_partition = sample_counts.pop(None, 0) / shuffle_partitions(
        rows.sparkSession
    )
    return tuple(
        key_hash
        for key_hash, count in sample_counts.items()
        if count >= max(rows_per_partition / 4, _MIN_SAMPLE_HITS)
    )
