"""Track the high watermark (the maximum date id loaded into bronze) and the next load window."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.errors import ConcurrentUpdateError
from lotledger.functions.dates import first_date_id_after, is_valid_date_id
from lotledger.runtime import get_max_value, create_single_row_df
from lotledger.schemas import WATERMARK, SALES, conform_to_schema
from lotledger.sources.filesystem import FileSystem


@dataclass(frozen=True)
class LoadWindow:
    """The range of valid date ids from ``first`` to ``last``, inclusive."""

    first: str
    last: str

    @property
    def name(self) -> str:
        return f"{self.first}-{self.last}"

    def select(self, df: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
        """Return this window's rows in the bronze schema. The range filter is pushed down."""
        in_range = F.col("date_id").between(self.first, self.last)
        return conform_to_schema(df, SALES, extra_columns).filter(
            in_range & is_valid_date_id()
        )


def get_pending_window(df: DataFrame, watermark: str | None) -> LoadWindow | None:
    """Return the window after ``watermark`` through the latest date, or None if up to date."""
    first = first_date_id_after(watermark)
    if first is None:
        return None
    last = get_max_value(
        df.filter((F.col("date_id") >= first) & is_valid_date_id()), "date_id"
    )
    return LoadWindow(first, last) if last else None


@dataclass(frozen=True)
class WatermarkStore:
    """A watermark stored in Parquet. Writes are append-only, so a crash cannot lose it.

    Each rollback creates a numbered subdirectory, after which only the latest one is used.
    """

    spark: SparkSession
    path: str

    def read(self) -> str | None:
        """Return the maximum stored value, or None before the first load."""
        if not FileSystem(self.spark, self.path).exists(self.path):
            return None
        return get_max_value(
            self.spark.read.schema(WATERMARK).parquet(self._folder()), "last_load"
        )

    def advance(self, date_id: str) -> None:
        create_single_row_df(self.spark, WATERMARK, date_id).write.mode(
            "append"
        ).parquet(self._folder())

    def set_back(self, date_id: str) -> None:
        write_fn = create_single_row_df(self.spark, WATERMARK, date_id).write.parquet
        if not FileSystem(self.spark, self.path).create_folder(
            self._folder(ahead=1), write_fn
        ):
            raise ConcurrentUpdateError("another run has set the mark back")

    def _folder(self, ahead: int = 0) -> str:
        last_rollback = FileSystem(self.spark, self.path).last_name(
            self.path, "rollback-"
        )
        rollback_count = int(last_rollback or 0) + ahead
        return (
            f"{self.path}/rollback-{rollback_count:09d}"
            if rollback_count
            else self.path
        )
