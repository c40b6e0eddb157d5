"""CSV exports for reporting tools, using the same dialect as the incoming sales files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lotledger.runtime import unique_token

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "sep": ",",
    "quote": '"',
    "escape": "\\",
    "charToEscapeQuoteEscaping": "\\",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_export(df: DataFrame, path: str) -> None:
    """Write CSV to a new directory, with nulls as empty fields and empty strings as ``""``."""
    df.write.options(**_CSV_OPTIONS, nullValue="", emptyValue='""').csv(path)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export back exactly as it was written."""
    # The default nullValue also reads "" as null, so use a sentinel that matches no field.
    options = {"nullValue": unique_token(), "multiLine": True, "mode": "FAILFAST"}
    return spark.read.schema(schema).options(**_CSV_OPTIONS, **options).csv(path)
