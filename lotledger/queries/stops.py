"""Warehouse components that inject failures at specific points in a job for recovery drills."""

from __future__ import annotations

from typing import Any, NoReturn

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.errors import WarehouseError
from lotledger.plans.ingest import FileClaim, Ingestion
from lotledger.plans.warehouse import Warehouse
from lotledger.schemas import DATE, MODEL, Dimension
from lotledger.sources.marks import WatermarkStore
from lotledger.sources.tables import Table, Version


class InjectedFailure(WarehouseError):
    """Raised deliberately to simulate a failure during a recovery drill."""


class FailingWatermark(WatermarkStore):
    """Fails a load after its window is written but before the watermark advances."""

    def advance(self, date_id: str) -> NoReturn:
        raise InjectedFailure(f"before storing the mark {date_id}")


class FailingIngestion(Ingestion):
    """Fails after the first batch's rows are written but before its files are recorded."""

    def record(self, claim: FileClaim, layouts_df: DataFrame) -> NoReturn:
        raise InjectedFailure(f"before recording {claim.batch}")


class FailDuringWriteTable(Table):
    """Fails partway through a real publish, after writing about half of the rows to new files."""

    def publish(self, df: DataFrame, *args: Any, **notes: Any) -> Version:
        def inject_failure(_: DataFrame) -> NoReturn:
            raise InjectedFailure(f"while writing {self.name}")

        partial_df = df.filter(F.hash(*df.columns) % 2 == 0)
        return super().publish(partial_df, *args, **notes | {"check": inject_failure})


class FailBeforeWriteTable(Table):
    """Fails before anything is written."""

    def publish(self, *_: Any, **notes: Any) -> NoReturn:
        raise InjectedFailure(f"before writing {self.name}")


class FailingWarehouse(Warehouse):
    """Publishes the branch and dealer dimensions but fails while writing the model dimension."""

    def dimension(self, dimension: Dimension) -> Table:
        table = super().dimension(dimension)
        table_cls = {MODEL: FailDuringWriteTable, DATE: FailBeforeWriteTable}.get(
            dimension
        )
        return (
            table_cls(self.spark, table.name, table.path, dimension.schema)
            if table_cls
            else table
        )
