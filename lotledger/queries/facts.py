"""Queries that write the sales fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotledger.errors import MergeConflictError
from lotledger.operators.enrichment import to_silver
from lotledger.operators.star import denormalize_facts
from lotledger.plans.facts import (
    merge_into_fact,
    merge_into_fact_strict,
    merge_aggregates_into_fact,
    rebuild_fact,
)
from lotledger.plans.gold import (
    add_placeholder_members,
    add_to_gold,
    repair_duplicate_members,
)
from lotledger.queries.shared_sql import (
    KEY_COLUMNS,
    PRICE,
    MIN_SURROGATE_KEYS,
    STORED_STAR,
    WINDOW_ROWS,
    union_dimensions_sql,
    members_sql,
    silver_sql,
)
from lotledger.queries.snapshot import Snapshot
from lotledger.reports.star import refresh_audit
from lotledger.runtime import create_empty_df
from lotledger.schemas import BIGINT, DIMENSIONS, KEYS, build_schema
from lotledger.sources.marks import get_pending_window

_CONFLICT_COLUMNS = [*KEYS, "stored_rows", "incoming_rows", "distinct_measures"]

_SAME_KEYS = " AND ".join(f"s.{key} IS NOT DISTINCT FROM i.{key}" for key in KEYS)


def gold_fact_rebuild(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the fact table from silver, replacing the four business keys with surrogate keys."""
    warehouse = Snapshot(spark, sf_dir).warehouse(silver=True, dimensions=DIMENSIONS)
    return rebuild_fact(warehouse).read()


GOLD_FACT_REBUILD_SQL = f"""
    SELECT revenue, units_sold, revperunit, {MIN_SURROGATE_KEYS}
    FROM ({silver_sql("bronze_rawdata")}) s"""


def gold_fact_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the fact table after upserting bronze sales, excluding ambiguous matches."""
    snapshot = Snapshot(spark, sf_dir)
    warehouse = snapshot.warehouse(dimensions=DIMENSIONS, fact=True)
    return merge_into_fact(warehouse, to_silver(snapshot.bronze())).read()


GOLD_FACT_MERGE_SQL = f"""
    WITH incoming AS ({GOLD_FACT_REBUILD_SQL}),
    single AS (FROM incoming QUALIFY count(*) OVER (PARTITION BY {KEY_COLUMNS}) = 1)
    SELECT i.* FROM stored_factsales s JOIN single i ON {_SAME_KEYS}
    UNION ALL SELECT * FROM stored_factsales s ANTI JOIN single i ON {_SAME_KEYS}
    UNION ALL SELECT * FROM incoming i ANTI JOIN stored_factsales s ON {_SAME_KEYS}"""


def fact_merge_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the conflicting keys from a strict merge, or an empty DataFrame if it succeeds."""
    snapshot = Snapshot(spark, sf_dir)
    warehouse = snapshot.warehouse(dimensions=DIMENSIONS, fact=True)
    try:
        merge_into_fact_strict(warehouse, to_silver(snapshot.bronze()))
    except MergeConflictError as error:
        return error.conflicts
    return create_empty_df(
        spark, build_schema(**dict.fromkeys(_CONFLICT_COLUMNS, BIGINT))
    )


FACT_MERGE_CONFLICTS_SQL = f"""
    SELECT * FROM (SELECT {KEY_COLUMNS}, count(*) AS stored_rows FROM stored_factsales GROUP BY ALL)
    JOIN (SELECT {KEY_COLUMNS}, count(*) AS incoming_rows,
              count(DISTINCT (revenue, units_sold)) AS distinct_measures
          FROM ({GOLD_FACT_REBUILD_SQL}) GROUP BY ALL) USING ({KEY_COLUMNS})
    WHERE incoming_rows > 1"""


def fact_merge_summed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the fact table after upserting sales aggregated by branch, dealer, model and day."""
    snapshot = Snapshot(spark, sf_dir)
    warehouse = snapshot.warehouse(dimensions=DIMENSIONS, fact=True)
    return merge_aggregates_into_fact(warehouse, to_silver(snapshot.bronze())).read()


FACT_MERGE_SUMMED_SQL = f"""
    WITH sums AS (
        SELECT sum(revenue)::BIGINT AS revenue, sum(units_sold::BIGINT)::BIGINT AS units_sold,
            {KEY_COLUMNS}
        FROM ({GOLD_FACT_REBUILD_SQL}) GROUP BY ALL)
    SELECT * FROM stored_factsales s ANTI JOIN sums i ON {_SAME_KEYS}
    UNION ALL SELECT revenue, units_sold::VARCHAR, {PRICE}, {KEY_COLUMNS} FROM sums"""


def gold_window_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the pending window into gold twice to check idempotency; return denormalized facts."""
    snapshot = Snapshot(spark, sf_dir)
    warehouse = snapshot.warehouse(dimensions=DIMENSIONS, fact=True)
    source_df = snapshot.source()
    if window := get_pending_window(source_df, snapshot.mark()):
        for _ in range(2):
            add_to_gold(warehouse, window.name, to_silver(window.select(source_df)))
    return denormalize_facts(warehouse.fact.read(), warehouse.read_dimensions()).drop(
        *KEYS
    )


_WINDOW_MEMBERS = " ".join(
    f"LEFT JOIN {members_sql(d, 'arrived')} {d.name} ON {d.name}.member_id = {d.id}"
    for d in DIMENSIONS
    if d.attribute
)
GOLD_WINDOW_REFRESH_SQL = f"""
    WITH arrived AS {WINDOW_ROWS}
    SELECT branch_id, if(branch.member_id IS NULL, branchname, branch.attribute) AS branchname,
        dealer_id, if(dealer.member_id IS NULL, dealername, dealer.attribute) AS dealername,
        model_id, coalesce(model.attribute, model_catogery) AS model_catogery,
        date_id, revenue, units_sold, revperunit
    FROM (FROM {STORED_STAR} UNION ALL BY NAME
          SELECT * EXCLUDE (branchname, dealername) FROM ({silver_sql("arrived")}))
    {_WINDOW_MEMBERS}"""


def duplicate_member_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the facts after deduplicating dimension members to their lowest surrogate key."""
    warehouse = Snapshot(spark, sf_dir).warehouse(dimensions=DIMENSIONS, fact=True)
    return repair_duplicate_members(warehouse)


_SURVIVORS = " ".join(
    f"""LEFT JOIN (SELECT {d.key}, min({d.key}) OVER (PARTITION BY {d.id}) AS new_{d.key}
        FROM stored_{d.table} WHERE {d.id} IS NOT NULL) USING ({d.key})"""
    for d in DIMENSIONS
)
_NEW_KEYS = ", ".join(f"coalesce(new_{key}, f.{key}) AS {key}" for key in KEYS)
_CHANGES = " + ".join(f"coalesce(new_{key} <> f.{key}, false)::INT" for key in KEYS)
DUPLICATE_MEMBER_REPAIR_SQL = f"""
    SELECT revenue, units_sold, revperunit, {_NEW_KEYS}, {_CHANGES} AS keys_changed
    FROM stored_factsales f {_SURVIVORS}"""


def orphan_key_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit each dimension after adding placeholder members for orphaned fact keys."""
    snapshot = Snapshot(spark, sf_dir)
    warehouse = snapshot.warehouse(dimensions=DIMENSIONS, fact=True)
    add_placeholder_members(warehouse)
    return refresh_audit(
        snapshot.dimensions(), warehouse.read_dimensions(), warehouse.fact.read()
    )


ORPHAN_KEY_REPAIR_SQL = union_dimensions_sql("""
    SELECT <name> AS dimension, keys AS row_count, keys AS distinct_keys, * EXCLUDE (keys)
    FROM (SELECT
            (SELECT count(<key>) FROM
                (SELECT <key> FROM <stored> UNION SELECT <key> FROM stored_factsales)) AS keys,
            (SELECT count(*) FROM <stored>) AS kept_rows,
            count(*) AS linked_facts, coalesce(sum(revenue), 0)::BIGINT AS linked_revenue
        FROM stored_factsales WHERE <key> IS NOT NULL)""")
