"""Fuzzy matching of IDs whose texts are within edit distance 1, using an equi-join.

Two different texts are one edit apart if and only if they share a prefix and a suffix around at
most one character. Joining on every such (prefix, suffix) pair yields only true matches, however
common a prefix is, so the cost scales with text length and output size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.operators.lookup import join_lookup
from lotledger.runtime import shuffle_partitions
from lotledger.scratch import materialize


def find_pairs_within_one_edit(
    texts: DataFrame, ids_per_block: int = 1000
) -> DataFrame:
    """Return (id_a, id_b, distance) for each pair of IDs whose texts are at most one edit apart.

    Expects (id, text) rows with unique IDs and non-empty texts. Edit distance is measured in
    Unicode code points. Each pair appears once, with the smaller ID first.
    """
    blocks = materialize(_build_id_blocks(materialize(texts), ids_per_block))
    distinct_texts = blocks.filter("block = 0")
    exact_matches = distinct_texts.filter("holders > 1").select("text_id", "text_id")
    candidates = _find_candidate_pairs(distinct_texts).union(exact_matches)

    # A text shared by many IDs spans many blocks; repartition by block pair to avoid skew.
    num_partitions = shuffle_partitions(texts.sparkSession)
    partition_columns = ["text_id_a", "text_id_b"]
    for side in "ab":
        side_blocks = blocks.toDF(*(f"{column}_{side}" for column in blocks.columns))
        partition_columns.append(f"block_{side}")
        candidates = candidates.join(side_blocks, f"text_id_{side}").repartition(
            num_partitions, *partition_columns
        )
    return (
        candidates.withColumn(
            "distance", F.levenshtein("text_a", "text_b", threshold=1)
        )
        .filter("distance >= 0")
        .select("distance", "ids_b", F.explode("ids_a").alias("a"))
        .select("distance", "a", F.explode("ids_b").alias("b"))
        .filter("distance = 1 OR a < b")
        .select(
            F.least("a", "b").alias("id_a"),
            F.greatest("a", "b").alias("id_b"),
            "distance",
        )
    )


def _build_id_blocks(texts: DataFrame, ids_per_block: int) -> DataFrame:
    """Group the IDs that share each text into numbered blocks of bounded size.

    The smallest ID is used as the ``text_id`` and is always in block 0.
    """
    text_stats = texts.groupBy("text").agg(
        F.count("*").alias("holders"), F.min("id").alias("text_id")
    )
    hash_offset = F.hash("id").cast("bigint") - F.hash("text_id")
    block_id = F.pmod(hash_offset, F.ceil(F.col("holders") / ids_per_block))
    return (
        join_lookup(texts, text_stats, ["text"])
        .groupBy("text_id", "text", "holders", block_id.alias("block"))
        .agg(F.collect_list("id").alias("ids"))
    )


def _find_candidate_pairs(distinct_texts: DataFrame) -> DataFrame:
    """Return text pairs sharing a (prefix, suffix) hash: all matches, plus rare hash collisions."""
    position = F.col("place")
    pattern_hashes = [
        F.xxhash64(F.left("text", position), F.substr("text", position + offset))
        for offset in (1, 2)
    ]
    patterns = (
        distinct_texts.repartition(
            shuffle_partitions(distinct_texts.sparkSession), "text_id"
        )
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.length("text"))))
        .select("text_id", F.explode(F.array(*pattern_hashes)))
    )
    # Force a sort-merge join: Spark underestimates the exploded patterns and might broadcast them.
    right_patterns = patterns.toDF("text_id_b", "pattern").hint("merge")
    pairs = patterns.toDF("text_id_a", "pattern").join(right_patterns, "pattern")
    return pairs.filter("text_id_a < text_id_b").drop("pattern").distinct()
