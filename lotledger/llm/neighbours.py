"""Approximate nearest neighbour search by Euclidean distance, over learned partitions.

Each vector is assigned to its most probable partition. A query probes its most probable partitions
and ranks their original vectors by exact distance. Large partitions are split into blocks and their
queries into batches, so each task compares a size-bounded tile even if many vectors are identical.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.llm.frames import (
    Columns,
    add_columns,
    split_batches,
    map_partitions,
    stored,
)
from lotledger.llm.routing import Router

_MATCH_SCHEMA = "query_id long, vec_id long, score double, partition int"
_ROUTED_SCHEMA = "vec_id long, embedding array<double>, partition int"
_QUERIES_PER_TILE = 512
# Minimum number of sampled training vectors per partition.
_SAMPLES_PER_PARTITION = 32
_BATCH_COMPONENTS = 1 << 18


@dataclass(frozen=True)
class NeighbourIndex:
    """Index of valid (vec_id, embedding, partition) rows, with measured recall per probe count."""

    router: Router
    rows: DataFrame
    recall_by_probes: np.ndarray

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        sample_size: int = 16_384,
        num_eval_queries: int = 256,
        k: int = 10,
    ) -> NeighbourIndex:
        """Learn partitions from at most ``sample_size`` vectors, and index every valid row.

        The partition count is roughly the square root of the row count, capped by what the sample
        supports. Recall is measured on ``num_eval_queries`` rows against their brute-force top
        ``k``. Rows are dropped if the id is null, or the vector is null, all zeros, has a null or
        non-finite component, or is not of the most common length. Duplicate rows match only once.
        """
        dim_counts = (
            _filter_valid_embeddings(embeddings)
            .groupBy(F.size("embedding").alias("length"))
            .count()
        )
        dim, count = dim_counts.orderBy(F.desc("count"), "length").first() or (1, 0)
        vectors = _filter_valid_embeddings(embeddings).filter(
            F.size("embedding") == dim
        )

        sample = _sample_vectors(vectors, count, sample_size, seed=0)
        target_partitions = max(
            min(isqrt(count), len(sample) // _SAMPLES_PER_PARTITION), 1
        )
        train_vectors = _to_matrix(sample, dim) if count else np.zeros((1, dim))
        router = Router.fit(train_vectors, halvings=target_partitions.bit_length() - 1)

        def assign_partitions(batch: pa.RecordBatch) -> Columns:
            return {"partition": router.route(_to_matrix(batch, dim), 1).ravel()}

        batch_options = {"sized_by": "embedding", "size": _BATCH_COMPONENTS}
        indexed = stored(
            add_columns(vectors, assign_partitions, "partition int", **batch_options)
        )
        eval_queries = _sample_vectors(indexed, count, num_eval_queries, seed=1)
        return cls(router, indexed, _measure_recall(router, indexed, eval_queries, k))

    def probes_for(self, recall: float) -> int:
        """Return the minimum probe count at which the evaluation queries reached ``recall``."""
        num_below_target = int(np.searchsorted(self.recall_by_probes, recall))
        return min(num_below_target + 1, self.router.partitions())

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        recall: float = 0.97,
        block_size: int = 4096,
    ) -> DataFrame:
        """Find the approximate top ``k`` for each (vec_id, embedding), excluding its own id.

        Returns (query_id, rank, vec_id, score), ranked by distance with ties broken by smallest id.
        The score is the double-precision distance. Queries that fail the index's validation return
        no rows. If the probed partitions have too few rows, additional ones are probed.
        ``block_size`` does not affect the result.
        """
        valid_queries = _filter_valid_embeddings(queries).filter(
            F.size("embedding") == len(self.router.centre)
        )
        sizes = self._per_partition(self.rows.select("partition", "vec_id").distinct())
        probes = self.probes_for(recall)
        route = partial(
            _route_to_partitions, router=self.router, probes=probes, sizes=sizes, k=k
        )
        routed = map_partitions(valid_queries, route, _ROUTED_SCHEMA)

        block_counts = -(-sizes // block_size)
        batch_counts = -(-self._per_partition(routed) // _QUERIES_PER_TILE)
        tile_keys = ["partition", "lot", "block"]
        query_groups = _salt_and_replicate(
            routed, "lot", batch_counts, "block", block_counts
        ).groupBy(*tile_keys)
        index_groups = _salt_and_replicate(
            self.rows, "block", block_counts, "lot", batch_counts
        ).groupBy(*tile_keys)

        def rank_tile(query_batch: pa.Table, index_block: pa.Table) -> pa.Table:
            return _find_k_nearest(query_batch, index_block, k)

        return _select_top_k(
            query_groups.cogroup(index_groups).applyInArrow(rank_tile, _MATCH_SCHEMA), k
        ).drop("partition")

    def _per_partition(self, df: DataFrame) -> np.ndarray:
        counts = dict(df.groupBy("partition").count().collect())
        return np.array(
            [counts.get(partition, 0) for partition in range(self.router.partitions())]
        )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(F.col("vec_id").cast("long"), "embedding").dropna()
    # Spark orders NaN above infinity, so this check also rejects NaN.
    is_finite = F.forall("embedding", lambda component: F.abs(component) < float("inf"))
    return vectors.filter(
        is_finite & F.exists("embedding", lambda component: component != 0)
    )


def _sample_vectors(vectors: DataFrame, count: int, size: int, seed: int) -> pa.Table:
    """Deterministically sample at most ``size`` of the ``count`` rows."""
    id_hash = F.xxhash64(F.lit(seed), "vec_id")
    downsampled = vectors.filter(
        F.pmod(id_hash, F.lit(max(count // (2 * size), 1))) == 0
    )
    return downsampled.orderBy(id_hash).limit(size).toArrow()


def _to_matrix(rows: pa.Table | pa.RecordBatch, dim: int = -1) -> np.ndarray:
    components = pa.table(rows)["embedding"].combine_chunks().flatten()
    return components.to_numpy().astype(np.float64).reshape(len(rows), dim)


def _route_to_partitions(
    batches: Iterator[pa.RecordBatch],
    router: Router,
    probes: int,
    sizes: np.ndarray,
    k: int,
) -> Iterator[Columns]:
    for batch in split_batches(batches, "embedding", ceil(_BATCH_COMPONENTS / probes)):
        order = router.route(_to_matrix(batch), len(sizes))
        rows_before = np.cumsum(sizes[order], axis=1) - sizes[order]
        is_probed = (np.arange(len(sizes)) < probes) | (rows_before <= k)
        query_idx, probe_idx = np.nonzero(is_probed & (sizes[order] > 0))
        yield batch.take(query_idx).append_column(
            "partition", pa.array(order[query_idx, probe_idx])
        )


def _salt_and_replicate(
    df: DataFrame,
    salt_col: str,
    salt_counts: np.ndarray,
    replica_col: str,
    replica_counts: np.ndarray,
) -> DataFrame:
    """Salt each row within its partition and replicate it for every salt on the other side."""
    num_salts, num_replicas = (
        F.get(F.lit(counts.clip(1)), "partition")
        for counts in (salt_counts, replica_counts)
    )
    return df.select(
        "vec_id",
        "embedding",
        F.col("partition").alias("partition"),
        F.pmod(F.xxhash64("vec_id"), num_salts).alias(salt_col),
        F.explode(F.sequence(F.lit(0), num_replicas - 1)).alias(replica_col),
    )


def _find_k_nearest(
    queries: pa.Table, candidates: pa.Table | pa.RecordBatch, k: int
) -> pa.Table:
    """Find each query's ``k`` nearest, prefiltering by matrix product with a rounding tolerance."""
    ids, first_indices = np.unique(candidates["vec_id"].to_numpy(), return_index=True)
    match_query_ids = []
    match_indices = []
    scores = []
    if len(queries) and len(candidates):
        query_vectors = _to_matrix(queries)
        vectors = _to_matrix(candidates)[first_indices]
        squared_norms = (vectors**2).sum(axis=1)
        query_ids = queries["vec_id"].to_pylist()
        for query_id, query, dot_products in zip(
            query_ids, query_vectors, query_vectors @ vectors.T
        ):
            approx_scores = squared_norms - 2 * dot_products
            tolerance = 1e-12 * (squared_norms + query @ query)
            kth = min(k, len(ids) - 1)
            is_pruned = (
                approx_scores - tolerance
                > np.partition(approx_scores + tolerance, kth)[kth]
            )
            shortlist = np.flatnonzero(~is_pruned & (ids != query_id))
            distances = np.sqrt(((vectors[shortlist] - query) ** 2).sum(axis=1))
            top_k = np.argsort(distances, kind="stable")[:k]
            match_query_ids += [query_id] * len(top_k)
            match_indices += first_indices[shortlist[top_k]].tolist()
            scores += distances[top_k].tolist()
    matches = (
        pa.table(candidates)
        .select(["vec_id", "partition"])
        .take(pa.array(match_indices, pa.int64()))
    )
    matches = matches.append_column("query_id", pa.array(match_query_ids, pa.int64()))
    return matches.append_column("score", pa.array(scores, pa.float64()))


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked = matches.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "partition"
    )
    return ranked.filter(F.col("rank") <= k).dropDuplicates(["query_id", "rank"])


def _measure_recall(
    router: Router, indexed: DataFrame, eval_queries: pa.Table, k: int
) -> np.ndarray:
    """Return recall@k on the evaluation queries for each probe count, starting from 1."""

    def brute_force_search(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches, "embedding", _BATCH_COMPONENTS):
            yield from _find_k_nearest(eval_queries, batch, k).to_batches()

    ground_truth = _select_top_k(
        map_partitions(indexed, brute_force_search, _MATCH_SCHEMA), k
    ).collect()
    if not ground_truth:
        return np.ones(router.partitions())
    probe_ranks = np.argsort(
        router.route(_to_matrix(eval_queries), router.partitions()), axis=1
    )
    ranks_by_query = dict(zip(eval_queries["vec_id"].to_pylist(), probe_ranks))
    match_ranks = [
        ranks_by_query[match.query_id][match.partition] for match in ground_truth
    ]
    return np.cumsum(np.bincount(match_ranks, minlength=router.partitions())) / len(
        match_ranks
    )
