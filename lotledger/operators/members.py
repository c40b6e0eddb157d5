"""Extract dimension members, update their attributes and assign surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.dates import format_date_id, parse_date_id, is_valid_date_id
from lotledger.operators.lookup import join_lookup
from lotledger.operators.ordering import running_totals
from lotledger.runtime import get_max_value, union_all
from lotledger.schemas import Dimension

# Each dimension row records the sale its attribute came from, so a late-arriving older sale
# cannot revert a rename and the result does not depend on batch order.
LATEST_SALE = "_latest_sale"
_LATEST_SALE_TYPE = "struct<date_id: string, value: string>"


class MergedDimension(NamedTuple):
    """A merged dimension, with counts of members ``added`` and ``touched`` (added or updated)."""

    rows: DataFrame
    added: int
    touched: int


def get_attribute_column(dimension: Dimension) -> Column:
    """Return the dimension's attribute column, or a null string if it has none."""
    return (
        F.col(dimension.attribute)
        if dimension.attribute
        else F.lit(None).cast("string")
    )


def get_latest_sales(
    sales: DataFrame, group: Sequence[str], name: str, **sums: Column
) -> DataFrame:
    """Return the maximum (date_id, value) of column ``name`` per group, with nulls ranked lowest.

    Spark uses a sort-based aggregate for the max of a string. A hash aggregate therefore first
    reduces the sales to the last day number per value, so only those few rows are sorted. The
    expressions in ``sums`` are also summed per group.
    """
    malformed_date_id = F.when(~is_valid_date_id(), F.col("date_id")).alias(
        "_malformed"
    )
    last_day = F.max(F.when(F.isnull("_malformed"), parse_date_id())).alias("_last_day")
    date_id = F.coalesce("_malformed", format_date_id(F.col("_last_day"))).alias(
        "date_id"
    )
    latest_sale = F.max(F.struct(date_id, F.col(name).alias("value"))).alias(
        LATEST_SALE
    )
    return (
        sales.select("*", malformed_date_id)
        .groupBy(*group, name, "_malformed")
        .agg(last_day, *(F.sum(expr).alias(alias) for alias, expr in sums.items()))
        .groupBy(*group)
        .agg(latest_sale, *(F.sum(alias).alias(alias) for alias in sums))
    )


def get_current_members(silver: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per non-null ID with its current attribute and the sale it came from."""
    sales = silver.filter(F.isnotnull(dimension.id))
    if dimension.renamable:
        members = get_latest_sales(sales, [dimension.id], dimension.attribute)
        return members.withColumn(dimension.attribute, F.col(LATEST_SALE)["value"])
    undated_sale = F.struct(F.lit(None), get_attribute_column(dimension)).cast(
        _LATEST_SALE_TYPE
    )
    return (
        sales.select(*dimension.member_columns)
        .distinct()
        .withColumn(LATEST_SALE, undated_sale)
    )


def get_min_surrogate_keys(stored: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one surrogate key per stored non-null ID, taking the smallest for duplicate IDs."""
    members_with_id = stored.filter(F.isnotnull(dimension.id))
    return members_with_id.groupBy(dimension.id).agg(
        F.min(dimension.key).alias(dimension.key)
    )


def assign_surrogate_keys(
    sales: DataFrame, stored: DataFrame, dimension: Dimension
) -> DataFrame:
    """Assign keys to IDs missing from ``stored``, in byte order, starting after its maximum key."""
    ids = sales.select(dimension.id).filter(F.isnotnull(dimension.id)).distinct()
    # Use a left join and a filter, because Spark would push an anti join below the distinct.
    new_ids = ids.join(get_min_surrogate_keys(stored, dimension), dimension.id, "left")
    new_ids = new_ids.filter(F.isnull(dimension.key)).select(dimension.id)
    numbered_ids, _ = running_totals(new_ids, [dimension.id], number=F.lit(1))
    surrogate_key = F.col("number") + (get_max_value(stored, dimension.key) or 0)
    return numbered_ids.select(dimension.id, surrogate_key.alias(dimension.key))


def merge_members(
    stored: DataFrame,
    members: DataFrame,
    dimension: Dimension,
    max_key: int,
    complete: bool,
) -> MergedDimension:
    """Upsert members (SCD type 1), assigning keys to new members in byte order of their IDs.

    Every stored row keeps its key and ID; new keys follow ``max_key`` without gaps. If the
    members are ``complete`` (derived from all sales), they always overwrite stored attributes.
    Otherwise they overwrite only attributes that came from earlier sales.
    """
    if LATEST_SALE not in stored.columns:
        stored = stored.withColumn(LATEST_SALE, F.lit(None).cast(_LATEST_SALE_TYPE))
    changes, counts = running_totals(
        _detect_changes(stored, members, dimension, complete),
        [dimension.id],
        added=F.col("is_new").cast("int"),
        touched=F.lit(1),
    )
    updates = changes.filter(~F.col("is_new")).select(dimension.id, "incoming")
    inserts = changes.filter("is_new").select(
        (F.col("added") + max_key).alias(dimension.key), dimension.id, "incoming"
    )
    merged = union_all(join_lookup(stored, updates, [dimension.id]), inserts)

    incoming = F.col("incoming")
    updated_columns = {LATEST_SALE: F.coalesce(incoming, LATEST_SALE)}
    if dimension.attribute:
        updated_columns[dimension.attribute] = F.nvl2(
            incoming, incoming["value"], dimension.attribute
        )
    return MergedDimension(
        merged.withColumns(updated_columns).select(*stored.columns), **counts
    )


def with_latest_value(
    members: DataFrame,
    sales: DataFrame,
    dimension: Dimension,
    column: str,
    complete: bool,
) -> DataFrame:
    """Set ``column`` to each member's latest non-null value in ``sales``, or null if there is none.

    Unless the sales are ``complete``, a stored value from a later sale is preserved.
    """
    tracking_column = f"_sale_of_{column}"
    latest_sales = get_latest_sales(
        sales.filter(F.isnotnull(column)), [dimension.id], column
    )
    joined = join_lookup(
        members, latest_sales.toDF(dimension.id, "_incoming"), [dimension.id]
    )
    include_stored = tracking_column in members.columns and not complete
    latest_sale = (
        F.greatest("_incoming", tracking_column)
        if include_stored
        else F.col("_incoming")
    )
    return joined.withColumns(
        {column: latest_sale["value"], tracking_column: latest_sale}
    ).drop("_incoming")


def find_duplicate_keys(stored: DataFrame, dimension: Dimension) -> DataFrame:
    """Map each duplicate ID's extra keys (``removed_key``) to its smallest (``surviving_key``)."""
    surviving_keys = get_min_surrogate_keys(stored, dimension).withColumnRenamed(
        dimension.key, "surviving_key"
    )
    return (
        join_lookup(stored, surviving_keys, [dimension.id], "inner")
        .filter(F.col(dimension.key) != F.col("surviving_key"))
        .select(F.col(dimension.key).alias("removed_key"), "surviving_key")
    )


def _detect_changes(
    stored: DataFrame, members: DataFrame, dimension: Dimension, complete: bool
) -> DataFrame:
    """Return the ID, ``incoming`` sale and ``is_new`` flag of each new or updated member."""
    stored_latest = stored.groupBy(dimension.id).agg(F.max(LATEST_SALE).alias("known"))
    incoming = F.col(LATEST_SALE)
    should_update = (
        incoming != F.col("known") if complete else incoming > F.col("known")
    )
    return (
        members.join(
            stored_latest.withColumn("is_stored", F.lit(True)), dimension.id, "left"
        )
        .filter(F.isnull("known") | should_update)
        .select(
            dimension.id,
            incoming.alias("incoming"),
            F.isnull("is_stored").alias("is_new"),
        )
    )
