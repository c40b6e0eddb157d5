"""Streaming jobs that load sales from one warehouse layer into the next."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotledger.errors import WarehouseError
from lotledger.operators.enrichment import to_silver
from lotledger.plans.dimensions import upsert_dimension
from lotledger.plans.gold import add_to_gold
from lotledger.plans.ingest import SOURCE_TABLE, Ingestion
from lotledger.plans.silver import append_to_silver
from lotledger.plans.warehouse import Warehouse
from lotledger.schemas import SALES, Dimension, conform_to_schema
from lotledger.scratch import materialize, scratch_scope
from lotledger.session import session_settings
from lotledger.sources.tables import Table
from lotledger.streaming.runner import (
    STREAM_BATCH_PREFIX,
    start_foreach_batch,
    read_parquet_stream,
)

_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the state row count adds a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def stream_files(
    warehouse: Warehouse,
    landing: str,
    table: str = SOURCE_TABLE,
    every: str | None = None,
) -> StreamingQuery:
    """Watch a landing folder and load each new file into the source table exactly once.

    The stream contains only file names. The files go through batch ingestion and are tracked in
    the same ledger, so batch and streaming loads can be mixed.
    """
    ingestion = Ingestion(warehouse, landing, table)
    file_stream = ingestion.landing.watch_files(ingestion.files_per_batch)
    checkpoint_path = warehouse.checkpoint(f"{table}_files")
    return start_foreach_batch(
        file_stream, lambda _, files_df: ingestion.run(files_df), checkpoint_path, every
    )


def stream_silver(warehouse: Warehouse, every: str | None = None) -> StreamingQuery:
    """Append the rows of every bronze file to silver, including late-arriving rows.

    This replaces the batch jobs: it starts from the first bronze file and expects silver to be
    empty on the first run.
    """

    def append_batch(batch_id: str, batch_df: DataFrame) -> None:
        append_to_silver(warehouse.silver, batch_id, batch_df)

    bronze_stream = _read_bronze_stream(warehouse, "silver", warehouse.silver.applied())
    return start_foreach_batch(
        bronze_stream, append_batch, warehouse.checkpoint("silver"), every
    )


def stream_dimension(
    warehouse: Warehouse,
    sales: DataFrame,
    dimension: Dimension,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch into one dimension. An older sale never overwrites a newer name."""

    def upsert_batch(_: str, batch_df: DataFrame) -> None:
        upsert_dimension(warehouse, dimension, batch_df)

    added_columns = warehouse.silver.added
    columns = dict.fromkeys([*dimension.member_columns, "date_id", *added_columns])
    projected_stream = to_silver(sales, added_columns).select(*columns)
    return start_foreach_batch(
        projected_stream, upsert_batch, warehouse.checkpoint(dimension.table), every
    )


def stream_star(
    warehouse: Warehouse, sales: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Load each micro-batch into the star schema: upsert the dimensions, then append the facts."""

    def load_batch(batch_id: str, batch_df: DataFrame) -> None:
        # Materialize to enable column pruning; each scan of a micro-batch reads all its columns.
        with scratch_scope(warehouse.spark):
            add_to_gold(warehouse, batch_id, materialize(batch_df))

    projected_stream = to_silver(sales, warehouse.silver.added).drop(
        "sale_day", "sale_month", "sale_year"
    )
    return start_foreach_batch(
        projected_stream, load_batch, warehouse.checkpoint("star"), every
    )


def stream_gold(warehouse: Warehouse, every: str | None = None) -> StreamingQuery:
    """Run :func:`stream_star` on every bronze file, replacing the batch jobs."""
    fact_version = warehouse.fact.version()
    bronze_stream = _read_bronze_stream(
        warehouse, "the fact", fact_version.applied or fact_version.batches
    )
    return stream_star(warehouse, bronze_stream, every)


def distinct_sales_table(warehouse: Warehouse) -> Table:
    return warehouse.table("silver", "distinct_sales", SALES)


def stream_distinct(
    warehouse: Warehouse, sales: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate sales, appending the first occurrence of each to ``silver.distinct_sales``.

    ``dropDuplicates`` would shuffle all duplicates of a sale to one task. An aggregation combines
    them map-side first, and treats a sale as new if it has appeared in only one micro-batch.
    Duplicates can arrive at any time, so the state never expires and is kept on disk in RocksDB,
    unless the session configures another state store.
    """
    table = distinct_sales_table(warehouse)
    deduplicated_stream = (
        conform_to_schema(sales, SALES)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*SALES.names)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )

    def append_batch(batch_id: str, batch_df: DataFrame) -> None:
        if not table.append(batch_id, batch_df):
            # A replayed batch must still be evaluated, or its state would not be committed.
            batch_df.write.format("noop").mode("append").save()

    state_store_settings = {
        key: warehouse.spark.conf.get(key, default)
        for key, default in _ROCKSDB_SETTINGS.items()
    }
    with session_settings(warehouse.spark, state_store_settings):
        return start_foreach_batch(
            deduplicated_stream,
            append_batch,
            warehouse.checkpoint("distinct_sales"),
            every,
        )


def _read_bronze_stream(
    warehouse: Warehouse, target_name: str, batches: Iterable[str]
) -> DataFrame:
    """Stream all of bronze, raising if any of the target's ``batches`` came from a batch job."""
    if not all(batch_id.startswith(STREAM_BATCH_PREFIX) for batch_id in batches):
        raise WarehouseError(
            f"{target_name} has rows from batch jobs, which a stream would add again"
        )
    return read_parquet_stream(
        warehouse.spark, warehouse.bronze.path, warehouse.bronze.schema
    )
