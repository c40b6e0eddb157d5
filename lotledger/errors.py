"""Exceptions raised by warehouse jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame


class WarehouseError(Exception):
    """Base class for this library's exceptions."""


class SchemaMismatchError(WarehouseError):
    """An input column is missing or has an unexpected type."""


class TotalsMismatchError(WarehouseError):
    """Row counts or revenue totals differ between two stages."""


class ConcurrentUpdateError(WarehouseError):
    """A concurrent run committed first, so work based on the stale state must be retried."""


class MergeConflictError(WarehouseError):
    """Multiple incoming sales match the same fact row; ``conflicts`` lists the keys."""

    def __init__(self, conflicts: DataFrame):
        super().__init__("several incoming sales match one stored fact")
        self.conflicts = conflicts
