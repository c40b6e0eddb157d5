"""Query discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lotledger.queries import (
    amendments,
    audits,
    bronze,
    dashboards,
    dimensions,
    drills,
    estimates,
    facts,
    ingestion,
    runs,
    silver,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_LOAD_MODULES = (
    ingestion,
    bronze,
    silver,
    dimensions,
    facts,
    runs,
    amendments,
    drills,
    streams,
)
_REPORT_MODULES = (audits, dashboards, estimates)


def all_queries() -> dict[str, Query]:
    """Return all query functions by name, identified by leading ``(spark, sf_dir)`` parameters."""
    return {
        name: function
        for module in (*_LOAD_MODULES, *_REPORT_MODULES)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters)[:2] == ["spark", "sf_dir"]
    }
