"""Helpers for running NumPy code over DataFrame partitions in size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextvars import copy_context
from functools import wraps
from itertools import groupby, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotledger.llm.arrays import lengths_to_offsets, run_start_mask
from lotledger.runtime import unique_token
from lotledger.scratch import materialize, scratch_scope
from lotledger.session import session_settings

# Intermediate arrays use tens of bytes per byte of text, so this bounds per-task memory.
BATCH_SIZE = 1 << 20
# A shuffle creates one block per mapper/reducer pair, so cap the task count on large corpora.
_MAX_TASKS = 20_000

Columns = Mapping[str, Any]


def null_to_empty(column: str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)


def select_texts_with_id(documents: DataFrame) -> DataFrame:
    """Select (doc_id, text) for documents with a non-null id."""
    texts = documents.select(F.col("doc_id").cast("long"), null_to_empty("text"))
    return texts.where(F.isnotnull("doc_id"))


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared scratch storage and clean up the upstream shuffle files."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with session_settings(rows.sparkSession, cleanup_conf):
        return materialize(rows)


def materialize_and_cleanup(
    operator: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result, then delete its intermediate scratch data."""

    @wraps(operator)
    def wrapper(documents: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        outer_context = copy_context()
        with scratch_scope(documents.sparkSession):
            return outer_context.run(stored, operator(documents, *args, **kwargs))

    return wrapper


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so neither side is broadcast, for inputs that grow with the corpus."""
    return rows.hint("merge")


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BATCH_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries to about ``size`` bytes or elements of ``column`` each."""
    for batch in batches:
        is_list = pa.types.is_list(batch[column].type)
        lengths = (pc.list_value_length if is_list else pc.binary_length)(batch[column])
        chunk_ids = lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1] // size
        yield from _split_by_label(batch, chunk_ids)


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch matching ``schema`` from Arrow arrays, NumPy arrays or lists."""
    arrays = [pa.array(columns[field.name], field.type) for field in schema]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column name to values."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (to_record_batch(columns, arrow_schema) for columns in func(batches))

    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame,
    group: str,
    groups: int,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
    sort_cols: Sequence[Column | str] = (),
) -> DataFrame:
    """Stream each group through ``func``, with its rows sorted by ``sort_cols``.

    The ``group`` column holds zero-based group ids. Groups are sized to fit in memory, so a large
    corpus has millions. Each Spark task then processes several sequentially, with the same result.
    """

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chunks = (
            chunk
            for batch in batches
            for chunk in _split_by_label(batch, batch[group].to_numpy())
        )
        for _, group_batches in groupby(chunks, lambda chunk: chunk[group][0].as_py()):
            yield from func(group_batches)

    num_tasks = min(groups, _MAX_TASKS)
    partitioned = rows.repartitionById(
        num_tasks, (F.col(group) % num_tasks).cast("int")
    )
    return map_partitions(
        partitioned.sortWithinPartitions(group, *sort_cols), process_groups, schema
    )


def range_partition_and_sort(
    rows: DataFrame, num_partitions: int, *cols: str
) -> DataFrame:
    """Range-partition rows into at most ``num_partitions`` partitions and sort within each."""
    return rows.repartitionByRange(
        min(num_partitions, _MAX_TASKS), *cols
    ).sortWithinPartitions(*cols)


def map_texts(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Map each size-bounded batch of texts to any number of output rows."""
    return map_partitions(
        rows, lambda batches: map(func, split_batches(batches)), schema
    )


def add_columns(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    added: str,
    *,
    drop: Sequence[str] = (),
    sized_by: str = "text",
    size: int = BATCH_SIZE,
) -> DataFrame:
    """Add or replace the columns that ``func`` returns for each size-bounded batch."""
    added_schema = StructType.fromDDL(added)
    output_cols = [*rows.drop(*drop, *added_schema.names).columns, *added_schema.names]
    # Use temporary names, since Spark parses a dot in a column name as nested field access.
    rows = rows.toDF(
        *(name if name.isidentifier() else unique_token() for name in rows.columns)
    )
    base_schema = rows.drop(*drop, *added_schema.names).schema
    passthrough_cols = base_schema.names

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches, sized_by, size):
            yield {name: batch[name] for name in passthrough_cols} | dict(func(batch))

    return map_partitions(
        rows, transform, StructType([*base_schema, *added_schema])
    ).toDF(*output_cols)


def _split_by_label(
    batch: pa.RecordBatch, labels: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield one slice per run of consecutive rows with the same label."""
    for start, stop in pairwise([*np.flatnonzero(run_start_mask(labels)), len(batch)]):
        yield batch.slice(start, stop - start)
