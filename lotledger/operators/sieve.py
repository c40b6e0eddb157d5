"""Bloom filter for finding candidate matches in a large table without shuffling it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.schemas import conform_to_schema

# These settings give a false positive rate of about 0.5%.
_ROWS_PER_WORD = 4
_BITS_PER_ROW = 4
# Caps the broadcast size. The false positive rate rises once the filter exceeds four million rows.
_MAX_WORDS = 1 << 20


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over the rows in ``sought``, stored as a broadcast table of 64-bit words.

    Matching is null-safe and has no false negatives. False positives are possible, so candidates
    still need an exact comparison.
    """

    sought: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame) -> BloomFilter:
        return cls(df, min(df.count() // _ROWS_PER_WORD + 1, _MAX_WORDS))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into candidate matches and definite non-matches on the filter's columns."""
        key_columns = self.sought.columns
        # Equal rows have equal hashes only if their types match.
        build_side = conform_to_schema(self.sought, df.select(*key_columns).schema)
        words = (
            self._placed(build_side)
            .groupBy("_word")
            .agg(F.bit_or("_bits").alias("_set"))
        )
        joined = self._placed(df).join(F.broadcast(words), "_word", "left")
        might_match = F.col("_bits").bitwiseAND(F.bitwise_not("_set")).eqNullSafe(0)
        candidates, unmatched = (
            joined.filter(condition).select(*df.columns)
            for condition in (might_match, ~might_match)
        )
        return candidates, unmatched

    def _placed(self, df: DataFrame) -> DataFrame:
        """Add each row's word index and bitmask, derived from separate bits of a single hash."""
        bit_exprs = (
            f"shiftleft(1L, int((_hash >> {6 * n}) & 63))" for n in range(_BITS_PER_ROW)
        )
        word_index = F.shiftrightunsigned("_hash", 6 * _BITS_PER_ROW) % self.size
        hashed = df.withColumn("_hash", F.xxhash64(*self.sought.columns))
        return hashed.withColumns(
            {"_word": word_index, "_bits": F.expr(" | ".join(bit_exprs))}
        )
