"""Evolve a live warehouse's schema to include an input field that ingestion previously dropped."""

from __future__ import annotations

from lotledger.plans.dimensions import update_added_model_columns
from lotledger.plans.ingest import SOURCE_TABLE, source_table
from lotledger.plans.warehouse import Warehouse
from lotledger.schemas import MODEL


def add_model_column(
    warehouse: Warehouse, header: str, column: str, table: str = SOURCE_TABLE
) -> None:
    """Ingest the input field ``header`` as the string column ``column`` from the next load on.

    The column is added to the source table, bronze and silver without rewriting any files, and is
    null for existing rows. It is also added to the model dimension, which keeps its table name and
    surrogate keys. Each model takes the value from its latest sale where the column is not null.
    """
    warehouse.add_column(column, header)
    source_table(warehouse, table).widen()
    if warehouse.dimension(MODEL).version().number:
        update_added_model_columns(warehouse, warehouse.silver.read([]))
