"""Helpers for reading Parquet streams and starting checkpointed streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lotledger.sources.filesystem import FileSystem
from lotledger.sources.landing import UNLIMITED_FILE_AGE

STREAM_BATCH_PREFIX = "stream-"


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, bytes_per_batch: int = 256 << 30
) -> DataFrame:
    """Stream the Parquet files under ``path``, splitting a backlog into micro-batches by size."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return reader.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    ).parquet(path)


def start_foreach_batch(
    stream: DataFrame,
    batch_fn: Callable[[str, DataFrame], object],
    checkpoint_path: str,
    every: str | None,
) -> StreamingQuery:
    """Start or resume a query that passes new or updated rows to ``batch_fn(batch_id, batch_df)``.

    Batch IDs are stable across replays and unique across queries. ``every`` is the trigger
    interval, such as '5 minutes'. Without it, the query processes the available data and stops.
    """
    fs = FileSystem(stream.sparkSession, checkpoint_path)

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        query_id = fs.read_json(f"{checkpoint_path}/metadata")["id"]
        batch_fn(f"{STREAM_BATCH_PREFIX}{query_id}-{epoch_id}", batch_df)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint_path).start()
