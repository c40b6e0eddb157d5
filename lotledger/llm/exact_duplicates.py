"""Exact deduplication against a persistent digest index, using only DataFrame operations.

The index is a Parquet directory, bucketed and sorted by digest. Each incoming batch is aggregated
to one row per digest and sort-merge joined with the index, so only the batch is shuffled,
regardless of the index size.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotledger.llm.frames import select_texts_with_id, null_to_empty, stored
from lotledger.llm.words import WHITESPACE
from lotledger.operators.lookup import join_lookup
from lotledger.runtime import shuffle_partitions, unique_token
from lotledger.sources.filesystem import FileSystem


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the text with ASCII whitespace removed."""
    for character in WHITESPACE:
        text = F.replace(text, F.lit(character))
    return F.unhex(F.sha2(text, 256))


@dataclass(frozen=True)
class DigestIndex:
    """Persistent index mapping each ingested text's digest to its retained document (``keep_id``).

    ``buckets`` applies only when the index is created, and defaults to the session's number of
    shuffle partitions. Set it for the eventual index size. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    buckets: int | None = None

    def admit(self, documents: DataFrame) -> DataFrame:
        """Insert a batch's new digests into the index and flag which rows to keep.

        Returns (doc_id, keep_id, group_size, kept, digest). Comparison ignores whitespace, so null,
        empty and blank texts are all equal. An already indexed text keeps its existing ``keep_id``.
        Among new duplicates the longest is kept, with ties broken by smallest id.
        ``group_size`` is the number of rows in the batch with that digest.

        Rows with a null id are dropped. Duplicate input rows are each counted and returned.
        Idempotent: rerunning a batch, even after a failure, adds nothing and gives the same result.
        """
        text = F.col("text")
        digests = stored(
            select_texts_with_id(documents).select(
                "doc_id",
                F.length(text).alias("length"),
                text_digest(text).alias("digest"),
            )
        )
        keep_id = F.min(F.struct(-F.col("length"), "doc_id"))["doc_id"]
        groups = digests.groupBy("digest").agg(
            keep_id.alias("keep_id"), F.count("*").alias("group_size")
        )
        groups = stored(groups)
        with self.registered() as table:
            new_digests = stored(self.unseen(groups, table).select("digest", "keep_id"))
            new_digests.repartition(self._bucket_count(), "digest").write.insertInto(
                table
            )
            index = self.spark.table(table).hint("merge")
            resolved_groups = stored(groups.drop("keep_id").join(index, "digest"))
        is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
        return join_lookup(digests, resolved_groups, ["digest"]).select(
            "doc_id", "keep_id", "group_size", is_kept, "digest"
        )

    def unseen(self, df: DataFrame, table: str) -> DataFrame:
        """Return the rows whose ``digest`` is not in the registered index table."""
        return df.join(self.spark.table(table).hint("merge"), "digest", "anti")

    @contextmanager
    def registered(self) -> Iterator[str]:
        """Temporarily register the index table, as Spark reads bucketing only from the catalog."""
        table = f"digest_index_{unique_token()}"
        location = FileSystem(self.spark, self.path).qualified(self.path)
        self.spark.sql(
            f"CREATE TABLE {table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self._bucket_count():d} BUCKETS "
            "LOCATION :location",
            {"location": location},
        )
        try:
            yield table
        finally:
            # The table is external, so dropping it does not delete the data files.
            self.spark.sql(f"DROP TABLE {table}")

    def _bucket_count(self) -> int:
        fs = FileSystem(self.spark, self.path)
        if not fs.read_notes(self.path):
            num_buckets = self.buckets or shuffle_partitions(self.spark)
            fs.write_notes(self.path, {"buckets": num_buckets})
        return fs.read_notes(self.path)["buckets"]


def drop_exact_duplicates(documents: DataFrame, index: DigestIndex) -> DataFrame:
    """Return one row per document kept by :meth:`DigestIndex.admit`, preserving all columns."""
    kept_ids = index.admit(documents).filter("kept").select("doc_id")
    row_num_col = f"copy_{unique_token()}"
    window = Window.partitionBy("doc_id").orderBy(
        F.length(null_to_empty("text")).desc(), "text"
    )
    ranked = documents.withColumn(row_num_col, F.row_number().over(window))
    return (
        ranked.filter(F.col(row_num_col) == 1)
        .join(kept_ids, "doc_id", "semi")
        .drop(row_num_col)
    )
