"""Storage layout and catalog names for a warehouse's folders and tables."""

from __future__ import annotations

import re
import threading
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from lotledger.errors import WarehouseError
from lotledger.schemas import (
    DATE,
    DELIVERED_SALES,
    DIMENSIONS,
    FACT,
    INGESTED_SALES,
    LINES,
    SALES,
    SILVER,
    Dimension,
    DimensionRows,
    widen_schema,
)
from lotledger.sources.filesystem import FileSystem
from lotledger.sources.layers import Layer
from lotledger.sources.marks import WatermarkStore
from lotledger.sources.tables import Table

DATABASES = ("source", "silver", "gold", "control", "quarantine")

# Date keys are assigned chronologically, so the dates in one load fall into one or two segments.
_FACT_SEGMENT = f"coalesce(pmod({DATE.key} div 64, 31), 31)"

# Added columns must not collide with layer columns or the jobs' intermediate columns.
_COLUMN_NAME_PATTERN = re.compile(r"[a-z][a-z0-9_]*")
_RESERVED_COLUMN_NAMES = {
    *(
        name
        for schema in (INGESTED_SALES, SILVER, FACT, LINES)
        for name in schema.names
    ),
    *(f"{name}_number" for name in SALES.names),
    *"batch copies date_corrected fields header incoming is_accepted is_mended new_date_id".split(),
    *"new_text old_date_id part part_no places reason segment serial split verdict width".split(),
}


class Warehouse:
    """The storage under ``root`` and the catalog databases it is registered in.

    Tables belong to the source, silver, gold, control and quarantine databases, and are stored
    at ``root/<database>/<table>``. ``prefix`` is prepended to database names so that several
    warehouses can share a catalog. A prefix with a dot, such as ``sandbox.trial_``, puts all
    tables in a single database. The bronze, silver and watermark locations can be overridden.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        bronze_folder: str | None = None,
        silver_folder: str | None = None,
        watermark_folder: str | None = None,
    ):
        self.spark = spark
        self.root = FileSystem(spark, root).qualified(root)
        self.prefix = prefix
        self._files = FileSystem(spark, self.root)
        self._open_layers(
            bronze_folder or f"{self.root}/bronze/rawdata",
            silver_folder or f"{self.root}/silver/sales",
        )
        self.mark = WatermarkStore(
            spark, watermark_folder or f"{self.root}/control/water_table"
        )
        self._databases: set[str] = set()
        self._tables: dict[str, Table] = {}
        self._lock = threading.RLock()

    def add_column(self, column: str, header: str) -> None:
        """Permanently map the input field ``header`` to the string column ``column``."""
        if (
            not _COLUMN_NAME_PATTERN.fullmatch(column)
            or column in _RESERVED_COLUMN_NAMES
        ):
            raise WarehouseError(f"{column!r} cannot name an added column")
        if column not in self.added_columns:
            write_metadata = partial(self._files.write_notes, notes={"header": header})
            self._files.create_folder(
                f"{self.root}/control/added_columns/column-{column}", write_metadata
            )
            self._open_layers(self.bronze.path, self.silver.path)
        if self.added_columns[column] != header:
            raise WarehouseError(
                f"{column} already holds the field {self.added_columns[column]}"
            )

    def create_databases(self, *databases: str) -> None:
        """Create the given databases if they do not exist. Defaults to silver and gold."""
        shared_database = self.prefix.rpartition(".")[0]
        with self._lock:
            for database in databases or ("silver", "gold"):
                name = shared_database or self.prefix + database
                if name not in self._databases:
                    self.spark.sql(
                        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :path",
                        {"name": name, "path": f"{self.root}/{database}"},
                    )
                    self._databases.add(name)

    def table(
        self,
        database: str,
        table: str,
        schema: StructType | None = None,
        segment_by: str | None = None,
    ) -> Table:
        """Return a handle to a table, using ``schema`` if the table does not exist yet."""
        name = f"{self.prefix}{database}{'_' if '.' in self.prefix else '.'}{table}"
        with self._lock:
            self.create_databases(database)
            if name not in self._tables:
                self._tables[name] = Table(
                    self.spark, name, f"{self.root}/{database}/{table}"
                )
            if schema:
                self._tables[name].initial_schema = schema
                self._tables[name].segment_by = segment_by
            return self._tables[name]

    def dimension(self, dimension: Dimension) -> Table:
        return self.table("gold", dimension.table, dimension.schema)

    @property
    def fact(self) -> Table:
        return self.table("gold", "factsales", FACT, _FACT_SEGMENT)

    @property
    def bad_dates(self) -> Table:
        """The quarantine table for source rows that loads skip due to a null or malformed date id."""
        schema = widen_schema(DELIVERED_SALES, self.added_columns)
        return self.table("quarantine", "bad_date_ids", schema)

    def read_dimensions(self) -> DimensionRows:
        """Read the four published dimension tables by catalog name."""
        return {dimension: self.dimension(dimension).read() for dimension in DIMENSIONS}

    def checkpoint(self, stream: str) -> str:
        """Return the checkpoint location for a stream."""
        return f"{self.root}/control/streams/{stream}"

    def tables(self) -> list[Table]:
        """List the tables that have been written, based on storage rather than the catalog."""
        candidates = [
            self.table(database, name)
            for database in DATABASES
            for name in self._files.names(f"{self.root}/{database}", "")
        ]
        return [table for table in candidates if table.version().number]

    def superseded(self) -> list[str]:
        """List the folders that jobs no longer read. Deleting them is left to the operator."""
        stores = self.bronze, self.silver, *self.tables()
        return [path for store in stores for path in store.superseded()]

    def _open_layers(self, bronze_folder: str, silver_folder: str) -> None:
        folder = f"{self.root}/control/added_columns"
        self.added_columns = {
            column: self._files.read_notes(f"{folder}/column-{column}")["header"]
            for column in self._files.names(folder, "column-")
        }
        self.bronze = Layer(self.spark, bronze_folder, SALES, list(self.added_columns))
        self.silver = Layer(self.spark, silver_folder, SILVER, list(self.added_columns))
