"""Schemas for each warehouse layer and the four dimensions of the star schema."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from lotledger.errors import SchemaMismatchError

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()


def build_schema(base: StructType | None = None, /, **types: DataType) -> StructType:
    """Build a schema of nullable columns; ``types`` overrides or extends those of ``base``."""
    columns = {field.name: field.dataType for field in base or ()} | types
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def widen_schema(schema: StructType, extra_cols: Iterable[str]) -> StructType:
    """Return ``schema`` extended with ``extra_cols`` as string columns."""
    return build_schema(schema, **dict.fromkeys(extra_cols, TEXT))


SALES = build_schema(
    branch_id=TEXT,
    dealer_id=TEXT,
    model_id=TEXT,
    revenue=BIGINT,
    units_sold=BIGINT,
    date_id=TEXT,
    sale_day=INT,
    sale_month=INT,
    sale_year=INT,
    branchname=TEXT,
    dealername=TEXT,
)

# load_no is the sequence number of each delivery to the source, in arrival order.
DELIVERED_SALES = build_schema(SALES, load_no=INT)
INGESTED_SALES = build_schema(DELIVERED_SALES, file_name=TEXT)

# Downstream consumers rely on units_sold being a string and on the spelling "model_catogery".
SILVER = build_schema(SALES, units_sold=TEXT, model_catogery=TEXT, revperunit=DOUBLE)

LINES = build_schema(file_name=TEXT, line_no=BIGINT, line_text=TEXT)
WATERMARK = build_schema(last_load=TEXT)

# Sales have no primary key, so the change logs identify a sale by all of its columns.
CORRECTED_LINES = build_schema(LINES, correction_id=BIGINT)
CORRECTED_DATE_IDS = build_schema(SALES, correction_id=BIGINT, new_date_id=TEXT)
DELETIONS = build_schema(SALES, deletion_id=BIGINT)

# Maps each sales column to its header name in delimited files.
HEADER_NAMES = {
    "branch_id": "Branch_ID",
    "dealer_id": "Dealer_ID",
    "model_id": "Model_ID",
    "revenue": "Revenue",
    "units_sold": "Units_Sold",
    "date_id": "Date_ID",
    "sale_day": "Day",
    "sale_month": "Month",
    "sale_year": "Year",
    "branchname": "BranchName",
    "dealername": "DealerName",
}

# Maximum length, in characters, of each string column in the source table.
MAX_LENGTHS = {
    "branch_id": 200,
    "dealer_id": 200,
    "model_id": 200,
    "date_id": 200,
    "branchname": 2000,
    "dealername": 2000,
}


@dataclass(frozen=True)
class Dimension:
    """A star schema dimension with a surrogate key, a business id and at most one attribute.

    If ``renamable`` is true, the attribute can vary between sales and is taken from the latest one.
    Otherwise it is derived from the id.
    """

    name: str
    attribute: str | None = None
    renamable: bool = False

    @property
    def id(self) -> str:
        return f"{self.name}_id"

    @property
    def key(self) -> str:
        return f"dim_{self.name}_key"

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def member_columns(self) -> list[str]:
        return [self.id, self.attribute] if self.attribute else [self.id]

    @property
    def schema(self) -> StructType:
        return build_schema(
            **{self.key: BIGINT}, **dict.fromkeys(self.member_columns, TEXT)
        )


BRANCH = Dimension("branch", "branchname", renamable=True)
DEALER = Dimension("dealer", "dealername", renamable=True)
MODEL = Dimension("model", "model_catogery")
DATE = Dimension("date")
DIMENSIONS = (BRANCH, DEALER, MODEL, DATE)

DimensionRows = dict[Dimension, DataFrame]

IDS = [dimension.id for dimension in DIMENSIONS]
KEYS = [dimension.key for dimension in DIMENSIONS]
PRODUCT_COLUMNS = ["model_id", "sale_year"]
MEASURES = ["revenue", "units_sold", "revperunit"]
FACT = build_schema(
    revenue=BIGINT, units_sold=TEXT, revperunit=DOUBLE, **dict.fromkeys(KEYS, BIGINT)
)


def conform_to_schema(
    df: DataFrame, schema: StructType, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Select the columns of ``schema``, raising an error on missing columns or type mismatches.

    Matching is case-insensitive, and a sales column also matches its header name, such as ``Day``.
    The string columns in ``extra_cols`` are appended, and filled with null if missing from ``df``.
    """
    dtypes = {name.lower(): dtype for name, dtype in df.dtypes}
    for name in set(extra_cols) - dtypes.keys():
        df, dtypes[name] = (
            df.withColumn(name, F.lit(None).cast(TEXT)),
            TEXT.simpleString(),
        )
    schema = widen_schema(schema, extra_cols)
    selected_cols, errors = [], []
    for field in schema:
        name = (
            field.name
            if field.name in dtypes
            else HEADER_NAMES.get(field.name, field.name)
        )
        dtype, expected_dtype = (
            dtypes.get(name.lower(), "missing"),
            field.dataType.simpleString(),
        )
        selected_cols.append(name)
        if dtype != expected_dtype:
            errors.append(f"{field.name} should be {expected_dtype} but is {dtype}")
    if errors:
        raise SchemaMismatchError("; ".join(errors))
    return (
        df
        if df.columns == schema.names
        else df.select(*selected_cols).toDF(*schema.names)
    )
