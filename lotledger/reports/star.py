"""Reports that read the published star."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.sales import sum_or_zero
from lotledger.operators.lookup import join_lookup
from lotledger.operators.members import get_min_surrogate_keys
from lotledger.operators.multisets import compare_copies
from lotledger.operators.ordering import running_totals
from lotledger.operators.star import (
    denormalize_facts,
    group_by_dimension,
    join_lookups,
    union_per_dimension,
)
from lotledger.runtime import run_concurrently, union_all
from lotledger.schemas import (
    BRANCH,
    DATE,
    DEALER,
    DIMENSIONS,
    IDS,
    KEYS,
    MODEL,
    Dimension,
    DimensionRows,
)
from lotledger.scratch import materialize


def dealer_category_report(facts: DataFrame, dimensions: DimensionRows) -> DataFrame:
    """Revenue and reach per dealer and model category. Facts without a member group under null.

    Names and date ids are replaced by their ranks, and counted ids by their smallest key. The facts
    are thus totalled by hashing, on numbers alone, and the text is attached to the totals.
    """
    dealers, dates, branches, models = run_concurrently(
        facts.sparkSession,
        partial(_rank_members, dimensions[DEALER], DEALER, "dealername", "name_rank"),
        partial(_rank_members, dimensions[DATE], DATE, "date_id", "date_rank"),
        *(partial(_with_min_key, dimensions[each], each) for each in (BRANCH, MODEL)),
    )
    members = {
        DEALER.key: dealers.drop("dealername"),
        DATE.key: dates.drop("date_id"),
        BRANCH.key: branches.select(BRANCH.key, "branch"),
        MODEL.key: models.drop("model_id"),
    }
    totals = (
        join_lookups(facts.select("revenue", *KEYS), members)
        .groupBy("dealer_id", "model_catogery", "branch", "model")
        .agg(
            F.count("*").alias("fact_rows"),
            F.sum("revenue").alias("revenue"),
            *(F.max(rank).alias(rank) for rank in ("name_rank", "date_rank")),
        )
        .groupBy("dealer_id", "model_catogery")
        .agg(
            *(F.sum(total).alias(total) for total in ("fact_rows", "revenue")),
            *(F.max(rank).alias(rank) for rank in ("name_rank", "date_rank")),
            F.count_distinct("branch").alias("branches"),
            F.count_distinct("model").alias("models"),
        )
    )
    texts = {
        "name_rank": dealers.select("name_rank", "dealername"),
        "date_rank": dates.select("date_rank", F.col("date_id").alias("last_date_id")),
    }
    figures = ["fact_rows", "revenue", "branches", "models", "last_date_id"]
    return join_lookups(totals, texts).select(
        "dealer_id", "model_catogery", "dealername", *figures
    )


def dealer_category_activity(facts: DataFrame, dimensions: DimensionRows) -> DataFrame:
    """Sales, branches and selling days per dealer and model category, counted by key."""
    return (
        denormalize_facts(facts, {each: dimensions[each] for each in (DEALER, MODEL)})
        .groupBy("dealer_id", "model_catogery")
        .agg(
            F.count("*").alias("fact_rows"),
            F.sum("revenue").alias("revenue"),
            F.sum(F.col("units_sold").cast("bigint")).alias("units_sold"),
            F.count_distinct(BRANCH.key).alias("branches"),
            F.count_distinct(DATE.key).alias("selling_days"),
        )
    )


def integrity_audit(facts: DataFrame, dimensions: DimensionRows) -> DataFrame:
    """Per dimension: repeated and unused members, and facts that point nowhere.

    Facts are totalled per key first, so the join sees one row per key on either side.
    """
    is_orphan = F.isnotnull("key") & F.isnull("stored")
    figures = {
        "unused_members": F.isnull("facts").cast("int"),
        "null_key_facts": F.when(F.isnull("key"), F.col("facts")),
        "orphan_facts": F.when(is_orphan, F.col("facts")),
        "orphan_revenue": F.when(is_orphan, F.col("revenue")),
    }
    per_id = (
        union_dimension_members(dimensions)
        .withColumn("stored", F.lit(True))
        .join(_key_usage(facts), ["dimension", "key"], "full")
        .groupBy("dimension", "member_id")
        .agg(
            F.count("stored").alias("rows"),
            *(F.sum(v).alias(k) for k, v in figures.items()),
        )
    )
    has_id = F.isnotnull("member_id")
    return group_by_dimension(per_id).agg(
        sum_or_zero("rows").alias("member_rows"),
        sum_or_zero(F.when(~has_id, F.col("rows"))).alias("null_id_members"),
        F.count_if(has_id & (F.col("rows") > 1)).alias("repeated_ids"),
        *(sum_or_zero(name).alias(name) for name in figures),
    )


def refresh_audit(
    before: DimensionRows, after: DimensionRows, facts: DataFrame
) -> DataFrame:
    """Per dimension after a refresh: its rows and keys, the rows it kept and the facts it links."""
    per_key = (
        compare_copies(union_dimension_members(after), union_dimension_members(before))
        .filter("left_copies > 0")
        .groupBy("dimension", "key")
        .agg(F.sum("left_copies").alias("rows"), F.sum("right_copies").alias("kept"))
        .join(_key_usage(facts), ["dimension", "key"], "left")
    )
    return group_by_dimension(per_key).agg(
        sum_or_zero("rows").alias("row_count"),
        F.count("key").alias("distinct_keys"),
        sum_or_zero("kept").alias("kept_rows"),
        sum_or_zero("facts").alias("linked_facts"),
        sum_or_zero("revenue").alias("linked_revenue"),
    )


def fact_drift(
    facts: DataFrame, dimensions: DimensionRows, bronze: DataFrame
) -> DataFrame:
    """The changes, by business ids, that would bring the published fact into line with bronze."""

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*IDS, F.lit(1), "revenue").toDF(
            *IDS, f"{name}_rows", f"{name}_revenue"
        )

    figures = ["fact_rows", "bronze_rows", "fact_revenue", "bronze_revenue"]
    change = (
        F.when(F.col("fact_rows") == 0, "insert")
        .when(F.col("bronze_rows") == 0, "delete")
        .otherwise("update")
    )
    return (
        union_all(
            side(denormalize_facts(facts, dimensions), "fact"), side(bronze, "bronze")
        )
        .groupBy(*IDS)
        .agg(*(sum_or_zero(name).alias(name) for name in figures))
        .filter("fact_rows != bronze_rows OR fact_revenue != bronze_revenue")
        .select(*IDS, change.alias("change_type"), *figures)
    )


def union_dimension_members(dimensions: DimensionRows) -> DataFrame:
    """The rows of all dimensions as (dimension, key, member_id)."""
    return union_per_dimension(
        lambda d: dimensions[d].select(d.key, d.id).toDF("key", "member_id")
    )


def _rank_members(
    members: DataFrame, dimension: Dimension, text: str, rank: str
) -> DataFrame:
    """The members numbered in the order of a text column, null first."""
    columns = members.select(*dimension.schema.names)
    return materialize(
        running_totals(columns, [text, dimension.key], **{rank: F.lit(1)}).rows
    )


def _with_min_key(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Add the smallest key of each member's id, under the dimension's name."""
    first_keys = get_min_surrogate_keys(members, dimension).toDF(
        dimension.id, dimension.name
    )
    return materialize(
        join_lookup(members.select(*dimension.schema.names), first_keys, [dimension.id])
    )


def _key_usage(facts: DataFrame) -> DataFrame:
    """The ``facts`` and ``revenue`` behind each key of each dimension, from one scan."""
    keys = facts.select(
        "revenue", *(F.col(each.key).alias(each.name) for each in DIMENSIONS)
    )
    per_key = keys.unpivot("revenue", None, "dimension", "key").groupBy(
        "dimension", "key"
    )
    return per_key.agg(F.count("*").alias("facts"), F.sum("revenue").alias("revenue"))
