"""Read exported warehouse tables and seed scratch warehouses from them."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lotledger.plans.adoption import import_warehouse
from lotledger.plans.silver import rebuild_silver
from lotledger.plans.warehouse import Warehouse
from lotledger.runtime import get_max_value, run_concurrently, unique_token
from lotledger.schemas import (
    CORRECTED_DATE_IDS,
    CORRECTED_LINES,
    DELETIONS,
    DELIVERED_SALES,
    DIMENSIONS,
    FACT,
    LINES,
    WATERMARK,
    SALES,
    Dimension,
    DimensionRows,
    conform_to_schema,
)
from lotledger.scratch import scratch_folder
from lotledger.sources.landing import write_files
from lotledger.sources.layers import Layer


@dataclass(frozen=True)
class Snapshot:
    """A read-only directory that stores each table as ``<table>.parquet``.

    Tables are assumed to match the library's schemas unless ``checked`` is set. When it is, header
    names such as ``Day`` are also accepted, and a missing column or type mismatch raises an error.
    """

    spark: SparkSession
    folder: str
    checked: bool = False

    def lines(self) -> DataFrame:
        return self._read("csv_lines", LINES)

    def source(self) -> DataFrame:
        return self._read("source_car_data", DELIVERED_SALES)

    def mark_rows(self) -> DataFrame:
        return self._read("water_table", WATERMARK)

    def mark(self) -> str | None:
        return get_max_value(self.mark_rows(), "last_load")

    def bronze(self) -> DataFrame:
        return self._read("bronze_rawdata", SALES)

    def dimension(self, dimension: Dimension) -> DataFrame:
        return self._read(f"stored_{dimension.table}", dimension.schema)

    def dimensions(self) -> DimensionRows:
        return {dimension: self.dimension(dimension) for dimension in DIMENSIONS}

    def fact(self) -> DataFrame:
        return self._read("stored_factsales", FACT)

    def corrected_lines(self) -> DataFrame:
        return self._read("corrected_lines", CORRECTED_LINES)

    def corrected_date_ids(self) -> DataFrame:
        return self._read("corrected_date_ids", CORRECTED_DATE_IDS)

    def deletions(self) -> DataFrame:
        return self._read("source_deletions", DELETIONS)

    def landing_folder(self) -> str:
        """Write the landing files to a new scratch directory and return its path."""
        landing_dir = scratch_folder(self.spark, "landing")
        write_files(self.lines(), landing_dir)
        return landing_dir

    def warehouse(
        self,
        *,
        source: bool = False,
        mark: bool = False,
        bronze: bool = False,
        silver: bool = False,
        by_period: bool = False,
        dimensions: Iterable[Dimension] = (),
        fact: bool = False,
    ) -> Warehouse:
        """Create a scratch warehouse containing copies of only the selected tables.

        Silver is not stored in a snapshot, so it is built from the snapshot's bronze. All scratch
        warehouses in a Spark application register their tables in the same database.
        """
        root = scratch_folder(self.spark, "warehouse")
        app_id = re.sub(r"\W", "_", self.spark.sparkContext.applicationId)
        warehouse = Warehouse(
            self.spark, root, prefix=f"scratch_{app_id}.w{unique_token()}_"
        )
        seed_tables = {
            "source": self.source() if source else None,
            "bronze": self.bronze() if bronze else None,
            "mark": self.mark_rows() if mark else None,
            "dimensions": {
                dimension: self.dimension(dimension) for dimension in dimensions
            },
            "fact": self.fact() if fact else None,
        }
        tasks = [partial(import_warehouse, warehouse, **seed_tables)]
        if silver:
            bronze_layer = Layer(self.spark, self._path("bronze_rawdata"), SALES)
            tasks.append(
                partial(rebuild_silver, bronze_layer, warehouse.silver, by_period)
            )
        run_concurrently(self.spark, *tasks)
        return warehouse

    def _read(self, table: str, schema: StructType) -> DataFrame:
        if self.checked:
            return conform_to_schema(self.spark.read.parquet(self._path(table)), schema)
        return self.spark.read.schema(schema).parquet(self._path(table))

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"
