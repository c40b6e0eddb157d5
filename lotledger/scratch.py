"""Scratch storage for intermediate results, in a directory shared by all executors."""

from __future__ import annotations

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lotledger.errors import WarehouseError
from lotledger.runtime import unique_token
from lotledger.sources.filesystem import FileSystem

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new path under ``spark.checkpoint.dir``."""
    return f"{_scope.get() or _application_folder(spark)}/{prefix}-{unique_token()}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back.

    The result has no lineage, survives executor loss, and has size statistics that let the
    optimizer decide whether to broadcast it in later joins.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch directory within the context and delete it on exit.

    Jobs that publish their result use this so that streams do not accumulate intermediate files.
    """
    app_dir = _application_folder(spark)
    with FileSystem(spark, app_dir).temporary_folder(app_dir) as scope_dir:
        token = _scope.set(scope_dir)
        try:
            yield
        finally:
            _scope.reset(token)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the context. Lost cache blocks are recomputed.

    Suits numeric data and preserves partitioning. :func:`materialize` is faster for string-heavy data.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _application_folder(spark: SparkSession) -> str:
    """Return the application's scratch root under the shared checkpoint directory.

    Only local sessions may leave it unset; they use a temporary directory deleted when Python exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise WarehouseError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="lotledger-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        sc.setCheckpointDir(temp_dir.name)
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/lotledger-{sc.applicationId}"
