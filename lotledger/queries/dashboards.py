"""Sales reporting queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotledger.plans.marts import (
    add_to_units_summary,
    build_units_summary,
    publish_rollup,
)
from lotledger.queries.shared_sql import (
    CATEGORY,
    HAS_PRICE,
    SALE_DATE,
    STORED_STAR,
    WINDOW_ROWS,
    members_sql,
)
from lotledger.queries.snapshot import Snapshot
from lotledger.reports import branches, dealers, market
from lotledger.reports.star import dealer_category_report
from lotledger.schemas import BRANCH, DIMENSIONS
from lotledger.scratch import scratch_folder
from lotledger.sources.exports import read_export, write_export
from lotledger.sources.marks import get_pending_window


def units_by_year_branch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return units sold per year and branch name, ordered by year, then units descending."""
    return branches.units_by_year(Snapshot(spark, sf_dir).bronze())


UNITS_BY_YEAR_BRANCH_SQL = """
    SELECT sale_year, branchname, sum(units_sold)::DOUBLE AS total_units_sold
    FROM bronze_rawdata GROUP BY ALL
    ORDER BY sale_year NULLS FIRST, total_units_sold DESC NULLS LAST"""


def units_summary_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the units summary after upserting the pending window twice to check idempotency."""
    snapshot = Snapshot(spark, sf_dir)
    warehouse = snapshot.warehouse()
    source = snapshot.source()
    summary = build_units_summary(warehouse, snapshot.bronze())
    if window := get_pending_window(source, snapshot.mark()):
        for _ in range(2):
            add_to_units_summary(warehouse, window.name, window.select(source))
    return summary.read()


UNITS_SUMMARY_UPSERT_SQL = f"""
    SELECT sale_year, branchname, sum(units_sold) FILTER (is_old)::BIGINT AS previous_units,
        sum(units_sold)::BIGINT AS total_units_sold,
        CASE WHEN bool_and(is_old) THEN 'kept' WHEN bool_or(is_old) THEN 'updated'
             ELSE 'inserted' END AS status
    FROM (SELECT true AS is_old, * FROM bronze_rawdata UNION ALL SELECT false, * FROM {WINDOW_ROWS})
    GROUP BY ALL"""


def star_dealer_category_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report revenue, branch count and model count per dealer and model category from gold."""
    warehouse = Snapshot(spark, sf_dir).warehouse(dimensions=DIMENSIONS, fact=True)
    return dealer_category_report(warehouse.fact.read(), warehouse.read_dimensions())


STAR_DEALER_CATEGORY_REPORT_SQL = f"""
    SELECT dealer_id, model_catogery, max(dealername) AS dealername, count(*) AS fact_rows,
        sum(revenue)::BIGINT AS revenue, count(DISTINCT branch_id) AS branches,
        count(DISTINCT model_id) AS models, max(date_id) AS last_date_id
    FROM {STORED_STAR} GROUP BY ALL"""


def revenue_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and return the dashboard rollup by period level and model category."""
    snapshot = Snapshot(spark, sf_dir)
    return publish_rollup(snapshot.warehouse(), snapshot.source()).read()


REVENUE_ROLLUP_SQL = f"""
    SELECT ['month', 'year', 'all'][1 + grouping(sale_year) + grouping(sale_month)] AS period_level,
        grouping(model_catogery) = 1 AS all_categories, sale_year, sale_month, model_catogery,
        count(*) AS row_count, sum(revenue)::BIGINT AS revenue,
        sum(units_sold)::BIGINT AS units_sold, count(DISTINCT dealer_id) AS dealers
    FROM (SELECT *, {CATEGORY} AS model_catogery FROM source_car_data)
    GROUP BY ROLLUP (sale_year, sale_month), ROLLUP (model_catogery) HAVING count(*) > 0"""


def top_models_per_dealer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top three models by units sold for each dealer and year."""
    return dealers.top_models(Snapshot(spark, sf_dir).source())


TOP_MODELS_PER_DEALER_SQL = """
    SELECT dealer_id, sale_year,
        row_number() OVER (dealer_year ORDER BY units_sold DESC, revenue DESC, model_id)::INT
            AS model_rank,
        model_id, units_sold, revenue, sum(units_sold) OVER dealer_year::BIGINT AS dealer_units
    FROM (SELECT dealer_id, sale_year, model_id, coalesce(sum(units_sold), 0)::BIGINT AS units_sold,
              coalesce(sum(revenue), 0)::BIGINT AS revenue
          FROM source_car_data
          WHERE dealer_id IS NOT NULL AND sale_year IS NOT NULL AND model_id IS NOT NULL
          GROUP BY ALL)
    WINDOW dealer_year AS (PARTITION BY dealer_id, sale_year) QUALIFY model_rank <= 3"""


def dealer_year_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank dealers by annual revenue and compute year-over-year growth."""
    return dealers.year_over_year_growth(Snapshot(spark, sf_dir).source())


DEALER_YEAR_GROWTH_SQL = """
    WITH yearly AS (
        SELECT dealer_id, sale_year, coalesce(sum(revenue), 0)::BIGINT AS revenue
        FROM source_car_data WHERE dealer_id IS NOT NULL AND sale_year IS NOT NULL GROUP BY ALL),
    ranked AS (
        SELECT *, rank() OVER (PARTITION BY sale_year ORDER BY revenue DESC) AS revenue_rank
        FROM yearly)
    SELECT y.*, p.revenue AS prior_revenue, p.revenue_rank AS prior_rank,
        CASE WHEN p.revenue > 0 THEN (y.revenue - p.revenue) / p.revenue END AS growth
    FROM ranked y
    LEFT JOIN ranked p ON p.dealer_id = y.dealer_id AND p.sale_year = y.sale_year::BIGINT - 1"""


def dealer_running_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily, rolling 28-day and year-to-date revenue for each dealer."""
    return dealers.running_revenue(Snapshot(spark, sf_dir).source())


DEALER_RUNNING_REVENUE_SQL = f"""
    SELECT *,
        sum(day_revenue) OVER (PARTITION BY dealer_id ORDER BY sale_date
            RANGE INTERVAL 27 DAYS PRECEDING)::BIGINT AS revenue_28d,
        sum(day_revenue) OVER (PARTITION BY dealer_id, year(sale_date) ORDER BY sale_date)::BIGINT
            AS revenue_ytd
    FROM (SELECT dealer_id, {SALE_DATE} AS sale_date,
              coalesce(sum(revenue), 0)::BIGINT AS day_revenue
          FROM source_car_data GROUP BY ALL)
    WHERE dealer_id IS NOT NULL AND sale_date IS NOT NULL"""


def dealer_networks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components of dealers by shared branch, to compare revenue across transfers."""
    return dealers.find_dealer_networks(Snapshot(spark, sf_dir).source())


DEALER_NETWORKS_SQL = """
    WITH RECURSIVE holdings AS (
        SELECT DISTINCT dealer_id, branch_id FROM source_car_data
        WHERE dealer_id <> '' AND branch_id <> ''),
    links AS (
        SELECT DISTINCT a.dealer_id, b.dealer_id AS other
        FROM holdings a JOIN holdings b USING (branch_id)),
    dealers AS (
        SELECT dealer_id, coalesce(sum(revenue), 0) AS revenue FROM source_car_data
        WHERE dealer_id <> '' GROUP BY ALL),
    reach AS (
        SELECT dealer_id, dealer_id AS origin FROM dealers
        UNION SELECT other, origin FROM reach JOIN links USING (dealer_id) WHERE origin < other)
    SELECT dealer_id, network_id, count(*) OVER network AS network_dealers,
        sum(revenue) OVER network::BIGINT AS network_revenue
    FROM dealers JOIN (SELECT dealer_id, min(origin) AS network_id FROM reach GROUP BY ALL)
        USING (dealer_id)
    WINDOW network AS (PARTITION BY network_id)"""


def category_market_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each category's monthly unit share, average price and top dealer's share."""
    return market.market_share(Snapshot(spark, sf_dir).source())


CATEGORY_MARKET_SHARE_SQL = f"""
    SELECT sale_year, sale_month, model_catogery, sum(units)::BIGINT AS units_sold,
        sum(units) / sum(sum(units)) OVER (PARTITION BY sale_year, sale_month) AS unit_share,
        sum(amount) / sum(units) AS average_price,
        first(dealer_id ORDER BY units DESC, dealer_id) AS top_dealer_id,
        max(units) / sum(units) AS top_dealer_share
    FROM (SELECT sale_year, sale_month, {CATEGORY} AS model_catogery, dealer_id,
              sum(units_sold) AS units, sum(revenue) AS amount
          FROM source_car_data
          WHERE model_id IS NOT NULL AND dealer_id IS NOT NULL AND sale_year IS NOT NULL
            AND sale_month BETWEEN 1 AND 12 AND {HAS_PRICE}
          GROUP BY ALL)
    GROUP BY sale_year, sale_month, model_catogery"""


def price_volume_bridge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decompose each category's annual revenue change into price, volume and new/dropped models."""
    return market.revenue_bridge(Snapshot(spark, sf_dir).source())


PRICE_VOLUME_BRIDGE_SQL = f"""
    WITH yearly AS (
        SELECT model_id, sale_year::BIGINT AS y, sum(revenue) AS r, sum(units_sold) AS u
        FROM source_car_data WHERE model_id IS NOT NULL AND sale_year IS NOT NULL AND {HAS_PRICE}
        GROUP BY ALL),
    before AS (SELECT model_id, y + 1 AS y, r AS r0, u AS u0 FROM yearly)
    SELECT {CATEGORY} AS model_catogery, try_cast(y AS INT) AS sale_year,
        sum(r)::BIGINT AS revenue, sum(r0)::BIGINT AS prior_revenue,
        coalesce(sum(r) FILTER (r0 IS NULL), 0)::BIGINT AS new_revenue,
        coalesce(sum(r0) FILTER (r IS NULL), 0)::BIGINT AS dropped_revenue,
        sum(r) FILTER (r0 IS NOT NULL) / sum(u * (r0 / u0)) AS price_index,
        sum(u * (r0 / u0)) / sum(r0) FILTER (r IS NOT NULL) AS volume_index
    FROM yearly FULL JOIN before USING (model_id, y)
    GROUP BY ALL HAVING count(r) > 0 AND count(r0) > 0"""


def model_affinity(
    spark: SparkSession, sf_dir: str, min_branches: int = 3
) -> DataFrame:
    """Find model pairs sold by the same branches, to inform stocking decisions."""
    return market.models_sold_together(Snapshot(spark, sf_dir).source(), min_branches)


MODEL_AFFINITY_SQL = """
    WITH carried AS (
        SELECT branch_id, model_id, count(*) OVER (PARTITION BY model_id) AS branches
        FROM source_car_data
        WHERE branch_id IS NOT NULL AND model_id IS NOT NULL AND units_sold > 0
        GROUP BY branch_id, model_id)
    SELECT a.model_id AS model_a, b.model_id AS model_b, a.branches AS branches_a,
        b.branches AS branches_b, count(*) AS branches_both,
        count(*) * (SELECT count(DISTINCT branch_id) FROM carried) / (a.branches * b.branches)
            AS lift
    FROM carried a JOIN carried b USING (branch_id) WHERE a.model_id < b.model_id
    GROUP BY 1, 2, 3, 4 HAVING count(*) >= 3"""


def branch_quarter_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export units per branch, year and quarter as delimited text and read the result back."""
    report = branches.units_by_quarter(Snapshot(spark, sf_dir).source())
    export_dir = scratch_folder(spark, "export")
    write_export(report, export_dir)
    return read_export(spark, export_dir, report.schema)


BRANCH_QUARTER_EXPORT_SQL = f"""
    WITH used AS (FROM source_car_data WHERE sale_year IS NOT NULL)
    SELECT branch_id, sale_year, attribute AS branchname,
        coalesce(sum(units_sold) FILTER (sale_month IN (1, 2, 3)), 0)::BIGINT AS q1_units,
        coalesce(sum(units_sold) FILTER (sale_month IN (4, 5, 6)), 0)::BIGINT AS q2_units,
        coalesce(sum(units_sold) FILTER (sale_month IN (7, 8, 9)), 0)::BIGINT AS q3_units,
        coalesce(sum(units_sold) FILTER (sale_month IN (10, 11, 12)), 0)::BIGINT AS q4_units,
        coalesce(sum(units_sold) FILTER ((sale_month BETWEEN 1 AND 12) IS NOT TRUE), 0)::BIGINT
            AS undated_units,
        coalesce(sum(units_sold), 0)::BIGINT AS total_units
    FROM used JOIN {members_sql(BRANCH, "used")} ON branch_id = member_id GROUP BY ALL"""


def branch_revenue_pareto(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign branches an ABC class by cumulative revenue share."""
    return branches.classify_by_revenue(Snapshot(spark, sf_dir).source())


BRANCH_REVENUE_PARETO_SQL = """
    WITH ranked AS (
        SELECT *, row_number() OVER best AS branch_rank, sum(revenue) OVER best AS reached,
            sum(revenue) OVER () AS total
        FROM (SELECT branch_id, sum(revenue)::BIGINT AS revenue FROM source_car_data GROUP BY ALL)
        WHERE branch_id IS NOT NULL AND revenue > 0
        WINDOW best AS (ORDER BY revenue DESC, branch_id))
    SELECT branch_id, revenue, branch_rank, reached / total AS cumulative_share,
        CASE WHEN (reached - revenue) * 100 < total * 80 THEN 'A'
             WHEN (reached - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
    FROM ranked"""


def branch_cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for branch cohorts defined by first sale month."""
    return branches.cohort_retention(Snapshot(spark, sf_dir).source())


BRANCH_COHORT_RETENTION_SQL = """
    WITH sales AS (
        SELECT branch_id, revenue, make_date(sale_year, sale_month, 1) AS m,
            min(m) OVER (PARTITION BY branch_id) AS cohort
        FROM source_car_data
        WHERE branch_id IS NOT NULL AND sale_year BETWEEN 2000 AND 2099
          AND sale_month BETWEEN 1 AND 12 AND units_sold > 0),
    sizes AS (SELECT cohort, count(DISTINCT branch_id) AS cohort_size FROM sales GROUP BY ALL)
    SELECT year(cohort)::INT AS cohort_year, month(cohort)::INT AS cohort_month,
        date_diff('month', cohort, m)::INT AS months_since, cohort_size,
        count(DISTINCT branch_id) AS active_branches, active_branches / cohort_size AS retention,
        coalesce(sum(revenue), 0)::BIGINT AS revenue
    FROM sales JOIN sizes USING (cohort) GROUP BY cohort, m, cohort_size"""
