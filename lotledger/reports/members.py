"""Reports on dimension members: ids, names and likely duplicates."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.sales import sum_or_zero
from lotledger.operators.lookup import join_lookup
from lotledger.operators.members import (
    LATEST_SALE,
    get_attribute_column,
    get_current_members,
    get_latest_sales,
)
from lotledger.operators.near_matches import find_pairs_within_one_edit
from lotledger.operators.star import group_by_dimension, union_per_dimension
from lotledger.schemas import DEALER, DIMENSIONS, Dimension, DimensionRows
from lotledger.scratch import materialize

_MEMBER = ["dimension", "member_id"]


def preview_dimension_changes(
    silver: DataFrame, dimensions: DimensionRows
) -> DataFrame:
    """Preview a merge by classifying each member as 'new', 'changed', 'unchanged' or 'absent'."""

    def get_stored(dimension: Dimension) -> DataFrame:
        row = F.struct(
            F.col(dimension.key).alias("key"),
            get_attribute_column(dimension).alias("value"),
        )
        return dimensions[dimension].select(dimension.id, row).toDF("member_id", "row")

    def get_incoming(dimension: Dimension) -> DataFrame:
        members = get_current_members(silver, dimension)
        return members.select(dimension.id, LATEST_SALE).toDF("member_id", "incoming")

    stored = (
        union_per_dimension(get_stored)
        .dropna()
        .groupBy(*_MEMBER)
        .agg(F.min("row").alias("stored"))
    )
    status = (
        F.when(F.isnull("stored"), "new")
        .when(F.isnull("incoming"), "absent")
        .when(F.col("stored.value").eqNullSafe(F.col("incoming.value")), "unchanged")
        .otherwise("changed")
    )
    return stored.join(union_per_dimension(get_incoming), _MEMBER, "full").select(
        *_MEMBER,
        status.alias("status"),
        F.col("stored.key").alias("stored_key"),
        F.col("stored.value").alias("stored_value"),
        F.col("incoming.value").alias("incoming_value"),
    )


def count_members(sales: DataFrame) -> DataFrame:
    """Count the distinct (id, name) pairs and distinct ids of each dimension."""

    def count_by_variant(dimension: Dimension) -> DataFrame:
        name_cols = [dimension.attribute] if dimension.renamable else []
        return (
            sales.groupBy(F.col(dimension.id).alias("member_id"), *name_cols)
            .count()
            .drop(*name_cols)
        )

    counts_per_id = (
        union_per_dimension(count_by_variant)
        .groupBy(*_MEMBER)
        .agg(F.count("*").alias("variants"), F.sum("count").alias("rows"))
    )
    has_id = F.isnotnull("member_id")
    return group_by_dimension(counts_per_id).agg(
        sum_or_zero("variants").alias("distinct_rows"),
        F.count("member_id").alias("distinct_ids"),
        F.count_if(has_id & (F.col("variants") > 1)).alias("ambiguous_ids"),
        sum_or_zero(F.when(~has_id, F.col("rows"))).alias("null_id_rows"),
    )


def find_name_conflicts(sales: DataFrame) -> DataFrame:
    """List the names of branches and dealers that have more than one, flagging the current name."""

    def get_name_usage(dimension: Dimension) -> DataFrame:
        return (
            sales.select(dimension.id, dimension.attribute, "date_id")
            .toDF("member_id", "member_name", "date_id")
            .filter(F.isnotnull("member_id"))
            .groupBy("member_id", "member_name")
            .agg(
                F.count("*").alias("row_count"),
                F.min("date_id").alias("first_date_id"),
                F.max("date_id").alias("last_date_id"),
            )
        )

    name_usage = materialize(
        union_per_dimension(get_name_usage, [d for d in DIMENSIONS if d.renamable])
    )
    recency_key = F.struct("last_date_id", "member_name")
    conflicts = (
        name_usage.groupBy(*_MEMBER)
        .agg(F.count("*").alias("names"), F.max(recency_key).alias("latest"))
        .filter("names > 1")
    )
    return join_lookup(name_usage, conflicts, _MEMBER, "inner").select(
        *name_usage.columns, (recency_key == F.col("latest")).alias("is_current")
    )


def find_id_variants(sales: DataFrame) -> DataFrame:
    """Find ids that duplicate a member, differing from its canonical id only in padding or ASCII case.

    ``usual_id`` is the canonical id: the variant with the most rows, or the smallest id on a tie.
    """
    id_counts = union_per_dimension(
        lambda d: sales.groupBy(F.col(d.id).alias("member_id")).count()
    )
    normalized_id = F.translate(F.trim("member_id"), ascii_lowercase, ascii_uppercase)
    variants = materialize(id_counts.dropna().withColumn("plain", normalized_id))
    canonical_ids = (
        variants.groupBy("dimension", "plain")
        .agg(
            F.min(F.struct(-F.col("count"), "member_id")).alias("usual"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
    )
    return (
        join_lookup(variants, canonical_ids, ["dimension", "plain"], "inner")
        .select(*_MEMBER, "usual.member_id", "count")
        .toDF(*_MEMBER, "usual_id", "row_count")
        .filter("member_id != usual_id")
    )


def find_similar_dealer_names(sales: DataFrame) -> DataFrame:
    """Find pairs of dealers whose current names have an edit distance of at most one.

    Spaces and ASCII case are ignored.
    """
    latest_sales = get_latest_sales(
        sales.dropna(subset=DEALER.member_columns), [DEALER.id], DEALER.attribute
    )
    normalized_name = F.translate(
        F.col(LATEST_SALE)["value"], f"{ascii_uppercase} ", ascii_lowercase
    )
    names = (
        latest_sales.select(DEALER.id, normalized_name)
        .toDF("id", "text")
        .filter(F.col("text") != "")
    )
    return find_pairs_within_one_edit(names).toDF("dealer_a", "dealer_b", "distance")
