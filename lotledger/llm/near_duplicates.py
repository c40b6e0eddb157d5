"""Grouping near copies: sketches propose pairs through banding, and full shingle sets decide.

The groups are those that comparing every two documents of every bucket would give, but the pairs
of a bucket are never listed:

1. Documents with equal sets are represented by one.
2. Each bucket's members are compared with its most central one. That settles most buckets, and a
   large group of near copies, in linear work.
3. Members that this leaves apart are compared with the rest of their bucket in tiles of bounded
   size. A tile returns only as many links as connect what it found.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    to_list_array,
    parent_indices,
)
from lotledger.llm.frames import (
    Columns,
    add_columns,
    disable_broadcast,
    select_texts_with_id,
    materialize_and_cleanup,
    stored,
)
from lotledger.llm.sketches import (
    band_keys,
    choose_band_width,
    compute_minhash_sketches,
    shingle_sets,
)
from lotledger.llm.stars import find_component_roots
from lotledger.operators.lookup import join_lookup

# Beside its shingles a document takes a row of a tile's matrix, which counts as this many more.
_DOCUMENT_WEIGHT = 1000
_SHINGLES_PER_PRODUCT = 2048


@materialize_and_cleanup
def near_duplicate_groups(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    sketch_size: int = 256,
    miss_rate: float = 1e-5,
    block_shingles: int = 500_000,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``threshold`` or more.

    Returns (doc_id, n_shingles, component_id, kept): the smallest id that links lead to, and
    whether that is the document's own. No link is false. A pair right on the threshold is missed
    with a probability below ``miss_rate``, a more similar one far more rarely. ``block_shingles``
    sizes the tiles and affects no result.

    A text without words is linked with nothing. Rows without an id are left out, and a repeated
    row gets its verdict twice.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"not a similarity: {threshold}")
    texts = select_texts_with_id(documents)
    width = choose_band_width(sketch_size, threshold, miss_rate)
    sketch = partial(
        _compute_sketches, shingle_words=shingle_words, size=sketch_size, width=width
    )
    added = "n_shingles long, digest binary, buckets array<long>"
    sketched = stored(add_columns(texts, sketch, added, drop=["text"]))

    with_words = sketched.filter("n_shingles > 0")
    firsts = stored(with_words.groupBy("digest").agg(F.min("doc_id").alias("node")))
    distinct_sets = sketched.join(
        disable_broadcast(firsts), sketched.doc_id == firsts.node, "semi"
    )
    members = _get_bucket_members(stored(distinct_sets.select("doc_id", "buckets")))
    candidates = texts.join(
        disable_broadcast(members.select("doc_id").distinct()), "doc_id", "semi"
    )
    full_sets = partial(_compute_shingle_sets, shingle_words=shingle_words)
    sets = stored(
        add_columns(candidates, full_sets, "shingles array<long>", drop=["text"])
    )

    ratio = Fraction(threshold).limit_denominator(1_000_000)
    to_centres = _verify_centre_links(members, sets, ratio)
    others = _find_links_by_tile(
        _find_unresolved_buckets(members, to_centres), sets, ratio, block_shingles
    )
    roots = find_component_roots(to_centres.select("doc_id", "centre").union(others))

    groups = stored(firsts.join(roots, "node", "left"))
    component = F.coalesce("root", "node", "doc_id")
    return join_lookup(sketched.drop("buckets"), groups, ["digest"]).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The rows, with all their columns, that have the smallest id of their group of near copies."""
    kept = near_duplicate_groups(documents, threshold).filter("kept").select("doc_id")
    return documents.join(disable_broadcast(kept), "doc_id", "semi")


def _compute_sketches(
    batch: pa.RecordBatch, shingle_words: int, size: int, width: int
) -> Columns:
    shingles, sizes = shingle_sets(batch["text"], shingle_words)
    keys = band_keys(compute_minhash_sketches(shingles, sizes, size), width)
    each_set = np.split(shingles, lengths_to_offsets(sizes)[1:-1])
    return {
        "n_shingles": sizes,
        "digest": [sha256(shingle_set).digest()[:16] for shingle_set in each_set],
        "buckets": to_list_array(
            keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1]
        ),
    }


def _compute_shingle_sets(batch: pa.RecordBatch, shingle_words: int) -> Columns:
    shingles, sizes = shingle_sets(batch["text"], shingle_words)
    return {
        "shingles": to_list_array(shingles.view(np.int64), lengths_to_offsets(sizes))
    }


def _is_similar(shared, both_sizes, ratio: Fraction):
    """The threshold test in whole numbers, for columns and arrays alike."""
    return shared * ratio.denominator >= (both_sizes - shared) * ratio.numerator


def _get_bucket_members(sketched: DataFrame) -> DataFrame:
    """(bucket, doc_id, centre, reach) for the buckets that hold several documents.

    A document's reach is the total size of its buckets. The centre is the member with the
    greatest, which in a group of near copies tends to be the original.
    """
    entries = sketched.select("doc_id", F.explode("buckets").alias("bucket"))
    sizes = stored(entries.groupBy("bucket").count().filter("count > 1"))
    members = stored(
        join_lookup(entries, sizes, ["bucket"], "inner")
        .groupBy("doc_id")
        .agg(F.sum("count").alias("reach"), F.collect_set("bucket").alias("buckets"))
        .select("doc_id", "reach", F.explode("buckets").alias("bucket"))
    )
    central = F.max(F.struct("reach", F.col("doc_id").alias("centre"))).alias("central")
    centres = members.groupBy("bucket").agg(central).select("bucket", "central.*")
    return stored(join_lookup(members.drop("reach"), centres, ["bucket"]))


def _verify_centre_links(
    members: DataFrame, sets: DataFrame, ratio: Fraction
) -> DataFrame:
    """The (doc_id, centre, reach) that the full sets confirm."""
    pairs = stored(members.filter("doc_id != centre").drop("bucket").distinct())
    of_centres = join_lookup(pairs, sets.toDF("centre", "centre_shingles"), ["centre"])
    both = of_centres.join(disable_broadcast(sets), "doc_id")
    shared = F.size(F.array_intersect("shingles", "centre_shingles")).cast("long")
    similar = _is_similar(shared, F.size("shingles") + F.size("centre_shingles"), ratio)
    return stored(both.filter(similar).select("doc_id", "centre", "reach"))


def _find_unresolved_buckets(members: DataFrame, to_centres: DataFrame) -> DataFrame:
    """(bucket, doc_id, is_apart) for buckets whose members are not known to be connected.

    Documents that follow the same centre are. A bucket's own centre has met all its members and is
    left out, and of buckets with the same members one is enough.
    """
    followed = F.max(F.struct("reach", "centre"))["centre"].alias("leader")
    leaders = to_centres.groupBy("doc_id").agg(
        followed, F.collect_set("centre").alias("linked")
    )
    rest = stored(
        members.filter("doc_id != centre")
        .join(leaders, "doc_id", "left")
        .select(
            "bucket",
            "doc_id",
            F.coalesce("leader", "doc_id").alias("leader"),
            (~F.array_contains("linked", F.col("centre")).eqNullSafe(True)).alias(
                "is_apart"
            ),
        )
    )
    open_buckets = (
        rest.groupBy("bucket")
        .agg(
            (F.bool_or("is_apart") & (F.min("leader") != F.max("leader"))).alias(
                "is_open"
            ),
            F.min("doc_id").alias("first_member"),
            F.bit_xor(F.xxhash64("doc_id")).alias("all_members"),
        )
        .filter("is_open")
        .groupBy("first_member", "all_members")
        .agg(F.min("bucket").alias("bucket"))
    )
    return stored(
        join_lookup(
            rest.drop("leader"), open_buckets.select("bucket"), ["bucket"], "semi"
        )
    )


def _filter_by_shingle_overlap(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """(doc_id, size) of the sets that share enough shingles with all the others together.

    Pages made from one template crowd the same buckets without being near copies. Each has too
    much of its own to reach the threshold with any other, and so needs no comparing.
    """
    own = (
        sets.select("doc_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("own"))
    )
    sized = sets.select("doc_id", F.size("shingles").alias("size")).join(
        own, "doc_id", "left"
    )
    shared = sized.size - F.coalesce("own", F.lit(0))
    return sized.filter(_is_similar(shared, sized.size + shared, ratio)).drop("own")


def _find_links_by_tile(
    members: DataFrame, sets: DataFrame, ratio: Fraction, block_shingles: int
) -> DataFrame:
    """Compare each bucket's members that are apart with all its others, two blocks to a tile."""
    sets = stored(sets.join(disable_broadcast(members), "doc_id", "semi"))
    members = stored(members.join(_filter_by_shingle_overlap(sets, ratio), "doc_id"))
    is_apart = F.col("is_apart")
    apart = F.col("apart_blocks")
    linked = F.col("linked_blocks")

    def blocks_for(chosen: Column) -> Column:
        weights = F.when(chosen, F.col("size") + _DOCUMENT_WEIGHT).otherwise(0)
        return F.ceil(F.sum(F.least(weights, F.lit(block_shingles))) / block_shingles)

    layouts = members.groupBy("bucket").agg(
        blocks_for(is_apart).alias("apart_blocks"),
        blocks_for(~is_apart).alias("linked_blocks"),
        F.count("*").alias("members"),
    )
    draw = F.xxhash64("doc_id")
    block = F.when(is_apart, F.pmod(draw, apart)).otherwise(
        apart + F.pmod(draw, linked)
    )
    partners = F.sequence(
        F.lit(0), F.when(is_apart, apart + linked).otherwise(apart) - 1
    )

    def link_tile(tile: pa.Table) -> pa.Table:
        return _compute_spanning_links(tile, ratio)

    return (
        join_lookup(
            members,
            layouts.filter("members > 1 AND apart_blocks > 0"),
            ["bucket"],
            "inner",
        )
        .join(disable_broadcast(sets), "doc_id")
        .withColumn("partner", F.explode(partners))
        .withColumns(
            {"low": F.least(block, "partner"), "high": F.greatest(block, "partner")}
        )
        .select("bucket", "low", "high", "doc_id", "shingles")
        .groupBy("bucket", "low", "high")
        .applyInArrow(link_tile, "doc_id long, other_id long")
    )


def _compute_spanning_links(tile: pa.Table, ratio: Fraction) -> pa.Table:
    """Link each document of a tile to the smallest id that its similar documents lead to."""
    tile = tile.sort_by("doc_id")
    sets = tile["shingles"].combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    shared = _intersection_sizes(sets.flatten().to_numpy(), sizes)
    similar = _is_similar(shared, sizes[:, None] + sizes, ratio)
    roots = np.full(len(sizes), -1)
    for root in range(len(sizes)):
        reached = [root] if roots[root] < 0 else []
        while len(reached):
            roots[reached] = root
            reached = np.flatnonzero(similar[reached].any(axis=0) & (roots < 0))
    ids = tile["doc_id"].to_numpy()
    return pa.table({"doc_id": ids, "other_id": ids[roots]}).filter(ids != ids[roots])


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many shingles each two different sets share, as a sum of products of 0/1 matrices."""
    order = np.argsort(shingles)
    is_first = run_start_mask(shingles[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = parent_indices(sizes)[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1
    shared = np.zeros((len(sizes), len(sizes)), np.int64)
    cuts = np.flatnonzero(run_start_mask(columns // _SHINGLES_PER_PRODUCT))[1:]
    for row, column in zip(
        np.split(rows, cuts), np.split(columns % _SHINGLES_PER_PRODUCT, cuts)
    ):
        holds = np.zeros((len(sizes), column.max(initial=0) + 1), np.float32)
        holds[row, column] = 1
        shared += (holds @ holds.T).astype(np.int64)
    return shared
