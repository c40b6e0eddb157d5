"""Queries that build, maintain and inspect the dimensions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.operators.enrichment import to_silver
from lotledger.operators.members import get_attribute_column, assign_surrogate_keys
from lotledger.operators.star import union_per_dimension
from lotledger.plans.dimensions import (
    FULL,
    publish_calendar,
    publish_name_history,
    publish_ownership_history,
    refresh_dimension,
    upsert_dimensions,
)
from lotledger.queries.shared_sql import (
    SALE_DATE,
    IS_VALID_DATE_ID,
    union_dimensions_sql,
    merged_dimension_sql,
)
from lotledger.queries.snapshot import Snapshot
from lotledger.reports.members import (
    preview_dimension_changes,
    count_members,
    find_id_variants,
    find_name_conflicts,
    find_similar_dealer_names,
)
from lotledger.runtime import run_concurrently
from lotledger.schemas import BRANCH, DATE, DEALER, DIMENSIONS, MODEL, Dimension


def gold_dim_branch(
    spark: SparkSession, sf_dir: str, incremental: str = FULL
) -> DataFrame:
    """Upsert and return the branch dimension (SCD Type 1), preserving surrogate keys."""
    return _refresh_snapshot_dimension(Snapshot(spark, sf_dir), BRANCH, incremental)


GOLD_DIM_BRANCH_SQL = merged_dimension_sql(BRANCH, "bronze_rawdata")


def gold_dim_dealer(
    spark: SparkSession, sf_dir: str, incremental: str = FULL
) -> DataFrame:
    """Upsert and return the dealer dimension (SCD Type 1), preserving surrogate keys."""
    return _refresh_snapshot_dimension(Snapshot(spark, sf_dir), DEALER, incremental)


GOLD_DIM_DEALER_SQL = merged_dimension_sql(DEALER, "bronze_rawdata")


def gold_dim_model(
    spark: SparkSession, sf_dir: str, incremental: str = FULL
) -> DataFrame:
    """Upsert and return the model dimension, updating categories and inserting new models."""
    return _refresh_snapshot_dimension(Snapshot(spark, sf_dir), MODEL, incremental)


GOLD_DIM_MODEL_SQL = merged_dimension_sql(MODEL, "bronze_rawdata")


def gold_dim_date(
    spark: SparkSession, sf_dir: str, incremental: str = FULL
) -> DataFrame:
    """Upsert and return the date dimension, assigning a surrogate key to each new date ID."""
    return _refresh_snapshot_dimension(Snapshot(spark, sf_dir), DATE, incremental)


GOLD_DIM_DATE_SQL = merged_dimension_sql(DATE, "bronze_rawdata")


def dimensions_first_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all four dimensions after an initial load into a warehouse with no gold tables."""
    snapshot = Snapshot(spark, sf_dir)
    warehouse = snapshot.warehouse()
    upsert_dimensions(warehouse, to_silver(snapshot.bronze()), complete=True)

    def read_members(dimension: Dimension) -> DataFrame:
        dimension_df = warehouse.dimension(dimension).read()
        members = dimension_df.select(
            dimension.id, get_attribute_column(dimension), dimension.key
        )
        return members.toDF("member_id", "attribute", "surrogate_key")

    return union_per_dimension(read_members)


DIMENSIONS_FIRST_LOAD_SQL = union_dimensions_sql("""
    SELECT <name> AS dimension, *, row_number() OVER (ORDER BY member_id) AS surrogate_key
    FROM <members>""")


def dense_surrogate_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to new source members, independent of partitioning."""
    snapshot = Snapshot(spark, sf_dir)
    source = snapshot.source()
    tasks = [
        partial(assign_surrogate_keys, source, snapshot.dimension(dim), dim)
        for dim in DIMENSIONS
    ]
    keys_by_dimension = dict(
        zip(DIMENSIONS, run_concurrently(spark, *tasks), strict=True)
    )
    return union_per_dimension(
        lambda dim: keys_by_dimension[dim].toDF("member_id", "surrogate_key")
    )


DENSE_SURROGATE_KEYS_SQL = union_dimensions_sql("""
    SELECT <name> AS dimension, <id> AS member_id,
        (SELECT coalesce(max(<key>), 0) FROM <stored>)
            + row_number() OVER (ORDER BY <id>) AS surrogate_key
    FROM (SELECT <id> FROM source_car_data EXCEPT SELECT <id> FROM <stored>)
    WHERE <id> IS NOT NULL""")


def dimension_change_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dry-run the four dimension merges, labeling members as new, changed, unchanged or absent."""
    snapshot = Snapshot(spark, sf_dir)
    return preview_dimension_changes(
        to_silver(snapshot.bronze()), snapshot.dimensions()
    )


DIMENSION_CHANGE_PREVIEW_SQL = union_dimensions_sql("""
    SELECT <name> AS dimension, coalesce(id, member_id) AS member_id,
        CASE WHEN id IS NULL THEN 'new' WHEN m.member_id IS NULL THEN 'absent'
             WHEN stored_value IS NOT DISTINCT FROM attribute THEN 'unchanged'
             ELSE 'changed' END AS status,
        stored_key, stored_value, attribute AS incoming_value
    FROM (SELECT <id> AS id, <key> AS stored_key, <attribute> AS stored_value FROM <stored>
          WHERE <id> IS NOT NULL QUALIFY <key> = min(<key>) OVER (PARTITION BY <id>))
    FULL JOIN <members> m ON id = m.member_id""")


def member_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare distinct row and ID counts per dimension to detect IDs with multiple names."""
    return count_members(Snapshot(spark, sf_dir).bronze())


MEMBER_COUNTS_SQL = union_dimensions_sql("""
    SELECT <name> AS dimension, count(*) AS distinct_rows, count(DISTINCT id) AS distinct_ids,
        count(DISTINCT id) FILTER (variants > 1) AS ambiguous_ids,
        coalesce(sum(n) FILTER (id IS NULL), 0)::BIGINT AS null_id_rows
    FROM (SELECT <id> AS id, <attribute>, count(*) AS n, count(*) OVER (PARTITION BY <id>) variants
          FROM (SELECT *, NULL AS model_catogery FROM bronze_rawdata) GROUP BY 1, 2)""")


def member_name_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List conflicting names for each branch and dealer ID and flag the current one."""
    return find_name_conflicts(Snapshot(spark, sf_dir).bronze())


MEMBER_NAME_CONFLICTS_SQL = union_dimensions_sql(
    """
    SELECT * FROM (
        SELECT <name> AS dimension, member_id, <attribute> AS member_name, count(*) AS row_count,
            min(date_id) AS first_date_id, max(date_id) AS last_date_id,
            <attribute> IS NOT DISTINCT FROM attribute AS is_current
        FROM bronze_rawdata JOIN <members> ON <id> = member_id GROUP BY ALL)
    QUALIFY count(*) OVER (PARTITION BY member_id) > 1""",
    [BRANCH, DEALER],
)


def member_id_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find IDs that differ only by case or space padding and so get separate surrogate keys."""
    return find_id_variants(Snapshot(spark, sf_dir).bronze())


MEMBER_ID_VARIANTS_SQL = union_dimensions_sql("""
    SELECT <name> AS dimension, <id> AS member_id, first(<id>) OVER alike AS usual_id, row_count
    FROM (SELECT <id>, count(*) AS row_count FROM bronze_rawdata GROUP BY ALL)
    WINDOW alike AS (
        PARTITION BY translate(
            trim(<id>, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        ORDER BY row_count DESC, <id>)
    QUALIFY member_id <> usual_id""")


def dealer_name_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find likely duplicate dealers whose normalized names are within an edit distance of one."""
    return find_similar_dealer_names(Snapshot(spark, sf_dir).source())


DEALER_NAME_MATCHES_SQL = """
    WITH names AS (
        SELECT dealer_id,
            translate(dealername, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ', 'abcdefghijklmnopqrstuvwxyz') AS s
        FROM source_car_data WHERE dealer_id IS NOT NULL AND dealername IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY dealer_id ORDER BY date_id DESC NULLS LAST, dealername DESC) = 1),
    cuts AS (SELECT *, unnest(range(length(s) + 1)) AS i FROM names WHERE s <> ''),
    patterns AS (
        SELECT dealer_id, s, s[:i] AS head, unnest([s[i + 1:], s[i + 2:]]) AS tail FROM cuts)
    SELECT DISTINCT a.dealer_id AS dealer_a, b.dealer_id AS dealer_b, (a.s <> b.s)::INT AS distance
    FROM patterns a JOIN patterns b USING (head, tail) WHERE a.dealer_id < b.dealer_id"""


def dealer_name_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and return SCD Type 2 history for the dealer names that the dimension overwrites."""
    snapshot = Snapshot(spark, sf_dir)
    return publish_name_history(snapshot.warehouse(), DEALER, snapshot.source()).read()


def _history_sql(id_col: str, value_col: str) -> str:
    return f"""
        WITH days AS (
            SELECT {id_col}, date_id, max({value_col}) AS {value_col} FROM source_car_data
            WHERE {id_col} IS NOT NULL AND {value_col} IS NOT NULL AND {IS_VALID_DATE_ID} GROUP BY ALL),
        changes AS (
            FROM days QUALIFY {value_col} IS DISTINCT FROM
                lag({value_col}) OVER (PARTITION BY {id_col} ORDER BY date_id))
        SELECT {id_col}, row_number() OVER in_time::INT AS version_no, {value_col},
            date_id AS valid_from, lead(date_id) OVER in_time AS valid_to
        FROM changes WINDOW in_time AS (PARTITION BY {id_col} ORDER BY date_id)"""


DEALER_NAME_HISTORY_SQL = _history_sql("dealer_id", "dealername")


def branch_ownership_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and return each branch's dealer history; the star schema links them only per sale."""
    snapshot = Snapshot(spark, sf_dir)
    return publish_ownership_history(snapshot.warehouse(), snapshot.source()).read()


BRANCH_OWNERSHIP_HISTORY_SQL = _history_sql("branch_id", "dealer_id")


def calendar_date_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the date dimension with calendar columns from each ID's most frequent sale date."""
    snapshot = Snapshot(spark, sf_dir)
    return publish_calendar(
        snapshot.warehouse(dimensions=[DATE]), snapshot.bronze()
    ).read()


CALENDAR_DATE_DIMENSION_SQL = f"""
    WITH votes AS (
        SELECT date_id, {SALE_DATE} AS d, count(*) AS n FROM bronze_rawdata GROUP BY ALL),
    winners AS (
        FROM votes WHERE d IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY date_id ORDER BY n DESC, d) = 1),
    totals AS (SELECT date_id, count(*) AS total FROM bronze_rawdata GROUP BY ALL)
    SELECT dim_date_key, date_id, d AS calendar_date, year(d)::INT AS calendar_year,
        quarter(d)::INT AS calendar_quarter, month(d)::INT AS calendar_month,
        isodow(d)::INT AS iso_weekday, coalesce(n, 0) AS agreeing_rows,
        coalesce(total, 0) - coalesce(n, 0) AS other_rows
    FROM stored_dim_date LEFT JOIN winners USING (date_id) LEFT JOIN totals USING (date_id)"""


def with_previous_key(
    merged: DataFrame, existing: DataFrame, dimension: Dimension
) -> DataFrame:
    """Add ``previous_key``: the row's surrogate key in ``existing``, or null for a new row."""
    previous_keys = existing.select(F.col(dimension.key).alias("previous_key"))
    return merged.join(
        previous_keys, F.col(dimension.key) == F.col("previous_key"), "left"
    )


def _refresh_snapshot_dimension(
    snapshot: Snapshot, dimension: Dimension, incremental: str
) -> DataFrame:
    warehouse = snapshot.warehouse(silver=True, dimensions=[dimension])
    merged = refresh_dimension(warehouse, dimension, incremental).read()
    return with_previous_key(merged, snapshot.dimension(dimension), dimension)
