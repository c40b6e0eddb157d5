"""SparkSession helpers and the default configuration for warehouse jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lotledger.runtime import unique_token

# Performance tuning only; job results do not depend on these settings.
_SETTINGS = {
    "spark.ui.enabled": "false",
    # Prefer shuffled hash join to sort-merge join when AQE finds that every partition fits.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Batches repeat the same plans, so cache the generated code and share it across streams.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression triples the cost of building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, resources and storage come from the cluster config."""
    builder = SparkSession.builder.appName("lotledger")
    return builder.config(map=_SETTINGS | dict(settings or {})).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Streams started in the block keep the overrides."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def isolated_session_settings(
    rows: DataFrame, settings: Mapping[str, str]
) -> Iterator[DataFrame]:
    """Yield ``rows`` in a new session so that ``settings`` do not affect jobs in other threads."""
    spark = rows.sparkSession
    view = f"rows_{unique_token()}"
    isolated_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - isolated_session.conf.getAll.items():
        # Application-level settings cannot be set on a session and do not need to be copied.
        with suppress(AnalysisException):
            isolated_session.conf.set(key, value)
    for key, value in settings.items():
        isolated_session.conf.set(key, value)
    rows.createGlobalTempView(view)
    try:
        yield isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view)
