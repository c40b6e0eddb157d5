"""Append-only Parquet directories of named batches. Each table version is stored as one."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotledger.runtime import create_empty_df
from lotledger.schemas import conform_to_schema
from lotledger.session import isolated_session_settings
from lotledger.sources.filesystem import FileSystem

BATCH_PREFIX = "batch="
SEGMENT = "segment"

# A task that writes to more partitions than this falls back to sorting its remaining rows.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "100"}

Check = Callable[[DataFrame], None]


class StagedFiles(NamedTuple):
    """Parquet files, already partitioned by segment, that can be moved instead of rewritten."""

    path: str
    schema: StructType


def write_parquet(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write Snappy-compressed Parquet to a new directory.

    Rebalancing writes a small partition as one file and splits a large one across tasks.
    """
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    rows.write.partitionBy(*partition_by).parquet(path, compression="snappy")


def write_parquet_unsorted(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Write partitioned, Snappy-compressed Parquet to a new directory without a shuffle or sort.

    By default, a task buffers all its rows to sort them by output partition. This keeps one writer
    open per partition instead, which works best when each task writes to few partitions.
    """
    with isolated_session_settings(rows, _CONCURRENT_WRITER_SETTINGS) as isolated_df:
        isolated_df.write.partitionBy(*partition_by).parquet(path, compression="snappy")


class BatchFolder:
    """A directory of batch subdirectories, each partitioned by the SQL expression ``segment_by``.

    Batches are committed atomically and each name can be used only once, so retrying a batch
    after a crash is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        segment_by: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.segment_by = segment_by
        self.files = FileSystem(spark, path)

    def batch_path(self, batch: str) -> str:
        return f"{self.path}/{BATCH_PREFIX}{batch}"

    def batches(self) -> list[str]:
        """List the batch names in this directory."""
        return self.files.names(self.path, BATCH_PREFIX)

    def read(
        self, batches: Iterable[str], extra_paths: Iterable[str] = ()
    ) -> DataFrame:
        """Read the given batches and ``extra_paths``, which may have a subset of the columns."""
        paths = [*map(self.batch_path, batches), *extra_paths]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def add(
        self, batch: str, rows: DataFrame | StagedFiles, check: Check | None = None
    ) -> bool:
        """Append a batch without modifying existing files. Return False if it already exists."""
        path = self.batch_path(batch)
        if self.files.exists(path):
            return False
        return self.files.create_folder(
            path, lambda staging: self.write(staging, rows, check)
        )

    def write(
        self,
        path: str,
        rows: DataFrame | StagedFiles,
        check: Check | None,
        rebalance: bool = True,
    ) -> None:
        """Stage ``rows`` at ``path``. ``check`` validates the result and raises to reject it."""
        if isinstance(rows, StagedFiles):
            self.files.rename(rows.path, path)
        elif self.segment_by:
            segmented_df = conform_to_schema(rows, self.schema).withColumn(
                SEGMENT, F.expr(self.segment_by)
            )
            write_fn = write_parquet if rebalance else write_parquet_unsorted
            write_fn(segmented_df, path, [SEGMENT])
        else:
            write_parquet(conform_to_schema(rows, self.schema), path)
        if check:
            check(self.read([], [path]))
