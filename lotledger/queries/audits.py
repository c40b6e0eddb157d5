"""Data quality and reconciliation queries for the source, loads and published star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotledger.plans.quality import run_quality_gate
from lotledger.queries.shared_sql import (
    DAY_NUMBER,
    WATERMARK,
    PRICE,
    HAS_PRICE,
    SALE_COLUMNS,
    SALE_DATE,
    STORED_STAR,
    IS_VALID_DATE_ID,
    union_dimensions_sql,
)
from lotledger.queries.snapshot import Snapshot
from lotledger.reports.deliveries import suggest_date_ids, lateness_profile
from lotledger.reports.loads import (
    profile_columns,
    find_corrected_sales,
    find_date_gaps,
    reconcile_source_to_bronze,
    window_status,
)
from lotledger.reports.market import price_outliers
from lotledger.reports.star import fact_drift, integrity_audit
from lotledger.schemas import SALES


def load_window_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the current watermark, the latest source date and the backlog of rows to load."""
    snapshot = Snapshot(spark, sf_dir)
    return window_status(snapshot.source(), snapshot.mark())


LOAD_WINDOW_STATUS_SQL = f"""
    SELECT {WATERMARK} AS last_load, max(date_id) AS max_date,
        max(date_id) FILTER (well_formed) AS max_valid_date,
        count(*) FILTER (well_formed AND above) AS pending_rows,
        count(DISTINCT date_id) FILTER (well_formed AND above) AS pending_dates,
        count(*) FILTER (well_formed AND NOT above) AS passed_rows,
        count(*) FILTER (NOT well_formed) AS malformed_rows
    FROM (SELECT date_id, {IS_VALID_DATE_ID} AS well_formed, date_id > coalesce({WATERMARK}, '') AS above
          FROM source_car_data)"""


def source_bronze_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile bronze rows against source rows up to the watermark, summarized by date."""
    snapshot = Snapshot(spark, sf_dir)
    return reconcile_source_to_bronze(
        snapshot.source(), snapshot.bronze(), snapshot.mark()
    )


SOURCE_BRONZE_RECONCILIATION_SQL = f"""
    WITH due AS (SELECT {SALE_COLUMNS} FROM source_car_data WHERE (date_id > {WATERMARK}) IS NOT TRUE),
    tagged AS (
        SELECT 'source' AS side, * FROM due
        UNION ALL SELECT 'bronze', * FROM bronze_rawdata
        UNION ALL SELECT 'missing', * FROM (FROM due EXCEPT ALL FROM bronze_rawdata)
        UNION ALL SELECT 'surplus', * FROM (FROM bronze_rawdata EXCEPT ALL FROM due))
    SELECT date_id,
        count(*) FILTER (side = 'source') AS source_rows,
        count(*) FILTER (side = 'bronze') AS bronze_rows,
        count(*) FILTER (side = 'missing') AS missing_rows,
        count(*) FILTER (side = 'surplus') AS surplus_rows,
        coalesce(sum(CASE side WHEN 'source' THEN revenue WHEN 'bronze' THEN -revenue END), 0)
            ::BIGINT AS revenue_gap
    FROM tagged GROUP BY date_id"""


def corrected_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find amounts corrected in the source after loading, to identify the months to restate."""
    snapshot = Snapshot(spark, sf_dir)
    return find_corrected_sales(snapshot.source(), snapshot.bronze())


_AMOUNTS_OF_SALES = """
    SELECT struct_pack(branch_id, dealer_id, model_id, date_id, sale_year, sale_month) AS sale,
        revenue, units_sold"""
CORRECTED_SALES_SQL = f"""
    WITH reported AS ({_AMOUNTS_OF_SALES} FROM source_car_data),
    landed AS ({_AMOUNTS_OF_SALES} FROM bronze_rawdata)
    SELECT unnest(sale), o.revenue AS old_revenue, n.revenue AS new_revenue,
        o.units_sold AS old_units_sold, n.units_sold AS new_units_sold
    FROM (FROM landed EXCEPT FROM reported) o JOIN (FROM reported EXCEPT FROM landed) n USING (sale)
    QUALIFY count(*) OVER (PARTITION BY sale) = 1"""


def bronze_date_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find date ranges missing from bronze, with the source row count and revenue for each."""
    snapshot = Snapshot(spark, sf_dir)
    return find_date_gaps(snapshot.bronze(), snapshot.source())


BRONZE_DATE_GAPS_SQL = f"""
    WITH days AS (SELECT DISTINCT {DAY_NUMBER} AS d FROM bronze_rawdata WHERE {IS_VALID_DATE_ID}),
    gaps AS (SELECT d + 1 AS a, lead(d) OVER (ORDER BY d) - 1 AS b FROM days QUALIFY a <= b),
    sold AS (SELECT {DAY_NUMBER} AS d, revenue FROM source_car_data WHERE {IS_VALID_DATE_ID})
    SELECT printf('DT%05d', a) AS first_missing, printf('DT%05d', b) AS last_missing,
        b - a + 1 AS missing_days, count(d) AS source_rows,
        coalesce(sum(revenue), 0)::BIGINT AS source_revenue
    FROM gaps LEFT JOIN sold ON d BETWEEN a AND b GROUP BY a, b"""


def delivery_lateness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how far each delivery's late rows lag the watermark, to size backfill lookbacks."""
    return lateness_profile(Snapshot(spark, sf_dir).source())


DELIVERY_LATENESS_SQL = f"""
    WITH dated AS (SELECT *, {DAY_NUMBER} AS d FROM source_car_data WHERE {IS_VALID_DATE_ID}),
    late AS (
        SELECT *, (SELECT max(d) FROM dated e WHERE e.load_no < s.load_no) - d AS behind
        FROM dated s),
    weeks AS (
        SELECT load_no, behind // 7 AS weeks_behind, count(*) AS row_count,
            coalesce(sum(revenue), 0)::BIGINT AS revenue
        FROM late WHERE behind >= 0 GROUP BY ALL)
    SELECT *, sum(row_count) OVER (PARTITION BY load_no ORDER BY weeks_behind)
        / sum(row_count) OVER (PARTITION BY load_no) AS recovered_share
    FROM weeks"""


def malformed_date_suggestions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest corrections for malformed date IDs that exclude source rows from bronze."""
    return suggest_date_ids(Snapshot(spark, sf_dir).source())


MALFORMED_DATE_SUGGESTIONS_SQL = f"""
    WITH days AS (
        SELECT date_id, {SALE_DATE} AS noted_date, count(*) AS row_count
        FROM source_car_data GROUP BY ALL),
    usual AS (
        SELECT noted_date, first(date_id ORDER BY row_count DESC, date_id) AS usual_id
        FROM days WHERE {IS_VALID_DATE_ID} GROUP BY ALL),
    unusable AS (
        SELECT *, CASE WHEN regexp_full_match(date_id, ' *[Dd][Tt][0-9]{{1,5}} *')
            THEN 'DT' || lpad(trim(date_id, ' ')[3:], 5, '0') END AS respelled_id
        FROM days WHERE NOT {IS_VALID_DATE_ID})
    SELECT *, CASE WHEN respelled_id IS NULL AND usual_id IS NULL THEN 'unknown'
        WHEN respelled_id IS NULL OR usual_id IS NULL THEN 'likely'
        WHEN respelled_id = usual_id THEN 'confirmed' ELSE 'conflicting' END AS verdict
    FROM unusable LEFT JOIN usual USING (noted_date)"""


def source_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each source column to detect nulls, unexpected ranges and oversized values."""
    return profile_columns(Snapshot(spark, sf_dir).source().select(*SALES.names))


SOURCE_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name,
        coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS null_rows, count(v) AS distinct_values,
        min(v)::VARCHAR AS min_value, max(v)::VARCHAR AS max_value,
        any_value(v ORDER BY n DESC, v)::VARCHAR AS top_value,
        max(n) FILTER (v IS NOT NULL) AS top_rows, max(length(v::VARCHAR))::INT AS max_length
    FROM (SELECT {name} AS v, count(*) AS n FROM source_car_data GROUP BY v)"""
    for name in SALES.names
)


def sales_quality_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write valid and invalid rows separately and report failures per delivery and rule."""
    snapshot = Snapshot(spark, sf_dir)
    return run_quality_gate(snapshot.warehouse(), snapshot.source())


SALES_QUALITY_GATE_SQL = f"""
    WITH judged AS (
        SELECT load_no, MAP {{
            'missing_id': (trim(branch_id, ' ') <> '' AND trim(dealer_id, ' ') <> ''
                AND trim(model_id, ' ') <> '') IS NOT TRUE,
            'missing_name': (trim(branchname, ' ') <> ''
                AND trim(dealername, ' ') <> '') IS NOT TRUE,
            'bad_date_id': NOT {IS_VALID_DATE_ID},
            'bad_calendar': {SALE_DATE} IS NULL,
            'no_revenue': revenue IS NULL,
            'no_units': units_sold IS NULL OR units_sold = 0}} AS fails
        FROM source_car_data)
    SELECT load_no, rule_name, count(*) AS checked_rows,
        count(*) FILTER (fails[rule_name]) AS failed_rows,
        count(*) FILTER (NOT list_bool_or(map_values(fails))) AS clean_rows
    FROM (SELECT *, unnest(map_keys(fails)) AS rule_name FROM judged) GROUP BY ALL"""


def unit_price_outliers(
    spark: SparkSession, sf_dir: str, factor: float = 3
) -> DataFrame:
    """Find sales whose unit price is an outlier relative to the median for the model and year."""
    return price_outliers(Snapshot(spark, sf_dir).source(), factor)


UNIT_PRICE_OUTLIERS_SQL = f"""
    WITH priced AS (
        SELECT branch_id, dealer_id, model_id, date_id, sale_year, revenue, units_sold,
            {PRICE} AS revperunit
        FROM source_car_data WHERE {HAS_PRICE}),
    medians AS (
        SELECT model_id, sale_year,
            list(revperunit ORDER BY revperunit)[(count(*) + 1) // 2] AS median_price
        FROM priced GROUP BY ALL)
    SELECT *, if(revperunit > median_price, 'high', 'low') AS direction
    FROM priced JOIN medians USING (model_id, sale_year)
    WHERE revperunit > 3 * median_price OR median_price > 3 * revperunit"""


def star_integrity_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit the published star schema for duplicate members, unused members and orphan facts."""
    snapshot = Snapshot(spark, sf_dir)
    return integrity_audit(snapshot.fact(), snapshot.dimensions())


STAR_INTEGRITY_AUDIT_SQL = union_dimensions_sql("""
    SELECT <name> AS dimension,
        (SELECT count(*) FROM <stored>) AS member_rows,
        (SELECT count(*) FROM <stored> WHERE <id> IS NULL) AS null_id_members,
        (SELECT count(<id>) FROM (SELECT <id> FROM <stored> GROUP BY 1 HAVING count(*) > 1))
            AS repeated_ids,
        (SELECT count(*) FROM <stored> ANTI JOIN stored_factsales USING (<key>)) AS unused_members,
        count(*) - count(<key>) AS null_key_facts, count(<key>) AS orphan_facts,
        coalesce(sum(revenue) FILTER (<key> IS NOT NULL), 0)::BIGINT AS orphan_revenue
    FROM stored_factsales ANTI JOIN <stored> USING (<key>)""")


def fact_drift_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return differences between the fact table and bronze as a change feed by business key."""
    snapshot = Snapshot(spark, sf_dir)
    return fact_drift(snapshot.fact(), snapshot.dimensions(), snapshot.bronze())


FACT_DRIFT_REPORT_SQL = f"""
    SELECT branch_id, dealer_id, model_id, date_id,
        CASE WHEN NOT bool_or(in_fact) THEN 'insert' WHEN bool_and(in_fact) THEN 'delete'
             ELSE 'update' END AS change_type,
        count(*) FILTER (in_fact) AS fact_rows, count(*) FILTER (NOT in_fact) AS bronze_rows,
        coalesce(sum(revenue) FILTER (in_fact), 0)::BIGINT AS fact_revenue,
        coalesce(sum(revenue) FILTER (NOT in_fact), 0)::BIGINT AS bronze_revenue
    FROM (SELECT true AS in_fact, * FROM {STORED_STAR}
          UNION ALL BY NAME SELECT false AS in_fact, * FROM bronze_rawdata)
    GROUP BY ALL HAVING fact_rows <> bronze_rows OR fact_revenue <> bronze_revenue"""
