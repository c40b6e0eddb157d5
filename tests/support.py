"""Helpers for building small test inputs and comparing results. All sample sales are synthetic."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pytest import MonkeyPatch, approx

from lotledger.plans.warehouse import Warehouse
from lotledger.queries.stops import InjectedFailure
from lotledger.schemas import DELIVERED_SALES, SALES
from lotledger.session import build_session, session_settings
from lotledger.sources.filesystem import FileSystem

HEADER = "Branch_ID,Dealer_ID,Model_ID,Revenue,Units_Sold,Date_ID,Day,Month,Year,BranchName,DealerName"

# Tests run many code paths only a few times each, so the JVM's C1 compiler is the best fit.
_FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
)

_DEFAULT_SALE = {
    "branch_id": "B1",
    "dealer_id": "D1",
    "model_id": "Aro-M1",
    "revenue": 1000,
    "units_sold": 1,
    "date_id": "DT00001",
    "sale_day": 1,
    "sale_month": 1,
    "sale_year": 2021,
    "branchname": "North Yard",
    "dealername": "Ash Motors",
    "load_no": 1,
}


def create_local_session(scratch_dir: Path) -> SparkSession:
    """Create a local SparkSession with its checkpoints and warehouse under ``scratch_dir``."""
    spark = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": _FAST_JVM_OPTIONS,
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def get_snapshot_folder(size: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], size)


def make_sale(**changes) -> dict:
    """Return the default sale with the given fields overridden."""
    assert changes.keys() <= _DEFAULT_SALE.keys()
    return _DEFAULT_SALE | changes


def make_sale_on_day(day: int, **changes) -> dict:
    """Return a default sale with the ``date_id`` for the given day number."""
    return make_sale(date_id=f"DT{day:05d}", **changes)


def make_sales_line(revenue: int | str) -> str:
    """Return a CSV line for a default sale with the given revenue, in :data:`HEADER` order."""
    return ",".join(str(make_sale(revenue=revenue)[name]) for name in SALES.names)


def write_sales_csv(path: Path, *revenues: int | str) -> None:
    path.parent.mkdir(exist_ok=True)
    path.write_text(
        "".join(f"{line}\n" for line in [HEADER, *map(make_sales_line, revenues)])
    )


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Open a fresh instance of the same warehouse, as another process would."""
    return Warehouse(warehouse.spark, warehouse.root, warehouse.prefix)


def to_arrow_table(rows: Iterable[dict | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def create_sales_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_df(spark, rows, DELIVERED_SALES)


def write_table(
    folder: Path, name: str, rows: Iterable[dict | tuple], schema: StructType
) -> None:
    pq.write_table(to_arrow_table(rows, schema), folder / f"{name}.parquet")


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset of tuples, or of scalars if there is only one column."""
    selected_df = df.select(*columns) if columns else df
    return Counter(
        tuple(row) if len(row) > 1 else row[0] for row in selected_df.collect()
    )


def count_rows_per_partition(df: DataFrame) -> list[int]:
    counts_df = df.withColumn("task", F.spark_partition_id()).groupBy("task").count()
    return [row["count"] for row in counts_df.collect()]


def get_data_file_mtimes(path: str) -> dict[Path, int]:
    """Return the modification time of each Parquet file under a local folder."""
    files = Path(path.removeprefix("file:")).rglob("*.parquet")
    return {file: file.stat().st_mtime_ns for file in files}


def inject_failure(df: DataFrame, condition: str) -> DataFrame:
    """Return the same rows, but raise when a row matching ``condition`` is evaluated."""
    return df.repartition(2).where(
        F.assert_true(~F.expr(condition) | (F.rand(0) > 1)).isNull()
    )


def run_with_rename_failure(
    job: Callable[[], object], should_fail: Callable[[str], bool]
) -> bool:
    """Run a job, injecting a failure at the first rename whose target satisfies ``should_fail``.

    Return whether the job was interrupted by an injected failure.
    """
    original_rename = FileSystem.rename

    def failing_rename(fs: FileSystem, path: str, target: str) -> None:
        if should_fail(target):
            raise InjectedFailure(target)
        original_rename(fs, path, target)

    with MonkeyPatch.context() as patch:
        patch.setattr(FileSystem, "rename", failing_rename)
        try:
            job()
        except InjectedFailure:
            return True
    return False


@contextmanager
def simulate_cluster(spark: SparkSession) -> Iterator[None]:
    """Plan small inputs like large ones, with many partitions and no automatic broadcast joins."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "4096",
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.shuffle.partitions": "5",
    }
    with session_settings(spark, settings):
        yield


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run a DuckDB statement with each snapshot table registered as a view."""
    with duckdb.connect() as connection:
        for file in Path(folder).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {file.stem} AS FROM read_parquet('{file}')"
            )
        return pa.table(connection.sql(statement))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding errors."""
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            expected_values = expected[name].to_pylist()
            if pa.types.is_floating(actual[name].type):
                expected_values = [
                    x if x is None else approx(x, rel=1e-9, abs=1e-12)
                    for x in expected_values
                ]
            assert actual[name].to_pylist() == expected_values, name
