"""Test each report on a small sales dataset against hand-computed results."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest

from lotledger.operators.enrichment import to_silver
from lotledger.operators.timelines import build_value_history
from lotledger.plans.adoption import import_warehouse
from lotledger.plans.gold import add_placeholder_members
from lotledger.reports import (
    branches,
    dealers,
    deliveries,
    loads,
    market,
    members,
    star,
)
from lotledger.schemas import BRANCH, DATE, DEALER, FACT, LINES, MODEL
from tests.support import create_df, make_sale_on_day, make_sale, create_sales_df


def assert_rows(df, *expected: tuple) -> None:
    assert Counter(map(tuple, df.collect())) == Counter(expected)


def test_units_by_year(spark):
    df = create_sales_df(
        spark,
        make_sale(),
        make_sale(units_sold=2),
        make_sale(branchname=None, units_sold=5),
    )
    assert branches.units_by_year(df).collect() == [
        (2021, None, 5.0),
        (2021, "North Yard", 3.0),
    ]


def test_units_by_quarter_uses_current_branch_name(spark):
    renamed_branch_sale = make_sale_on_day(
        400, sale_year=2022, sale_month=12, branchname="South"
    )
    df = create_sales_df(
        spark,
        make_sale(),
        make_sale(sale_month=4, units_sold=2),
        make_sale(sale_month=13),
        renamed_branch_sale,
    )
    assert_rows(
        branches.units_by_quarter(df),
        ("B1", 2021, "South", 1, 2, 0, 0, 1, 4),
        ("B1", 2022, "South", 0, 0, 0, 1, 0, 1),
    )


def test_revenue_classes_at_exact_cumulative_share_thresholds(spark):
    amounts = {"a": 80, "b": 15, "c": 5, "d": -1}
    df = create_sales_df(
        spark, *(make_sale(branch_id=id_, revenue=n) for id_, n in amounts.items())
    )
    expected = [("a", 80, 1, 0.8, "A"), ("b", 15, 2, 0.95, "B"), ("c", 5, 3, 1.0, "C")]
    assert_rows(branches.classify_by_revenue(df), *expected)


def test_cohort_retention(spark):
    df = create_sales_df(
        spark,
        make_sale(),
        make_sale(branch_id="B2"),
        make_sale(sale_year=2022, sale_month=2, revenue=7),
    )
    expected = [(2021, 1, 0, 2, 2, 1.0, 2000), (2021, 1, 13, 2, 1, 0.5, 7)]
    assert_rows(branches.cohort_retention(df), *expected)


def test_top_models_break_ties_by_revenue(spark):
    sales = [("a", 1, 10), ("b", 1, 20), ("c", 2, 5)]
    df = create_sales_df(
        spark, *(make_sale(model_id=m, units_sold=u, revenue=r) for m, u, r in sales)
    )
    expected = [("D1", 2021, 1, "c", 2, 5, 4), ("D1", 2021, 2, "b", 1, 20, 4)]
    assert_rows(dealers.top_models(df, ranks=2), *expected)


def test_year_over_year_growth_ranks_ties_equally_and_is_null_after_missing_year(spark):
    sales = [
        ("a", 2021, 10),
        ("b", 2021, 10),
        ("c", 2021, 5),
        ("a", 2022, 15),
        ("b", 2023, 1),
    ]
    df = create_sales_df(
        spark, *(make_sale(dealer_id=d, sale_year=y, revenue=r) for d, y, r in sales)
    )
    assert_rows(
        dealers.year_over_year_growth(df).select(
            "dealer_id", "sale_year", "revenue_rank", "growth"
        ),
        ("a", 2021, 1, None),
        ("b", 2021, 1, None),
        ("c", 2021, 3, None),
        ("a", 2022, 1, 0.5),
        ("b", 2023, 1, None),
    )


def test_running_revenue_computes_rolling_28_day_and_year_to_date_totals(spark):
    december_sale = make_sale(sale_year=2020, sale_month=12, sale_day=31, revenue=1)
    df = create_sales_df(
        spark, december_sale, make_sale(revenue=10), make_sale(sale_day=28, revenue=100)
    )
    assert_rows(
        dealers.running_revenue(df),
        ("D1", date(2020, 12, 31), 1, 1, 1),
        ("D1", date(2021, 1, 1), 10, 11, 10),
        ("D1", date(2021, 1, 28), 100, 110, 110),
    )


def test_dealer_networks_link_transitively_through_shared_branches(spark):
    dealer_branch_pairs = ["a1", "b1", "b2", "c2", "d3"]
    df = create_sales_df(
        spark,
        *(
            make_sale(dealer_id=d, branch_id=b, revenue=1)
            for d, b in dealer_branch_pairs
        ),
    )
    expected = [("a", "a", 3, 4), ("b", "a", 3, 4), ("c", "a", 3, 4), ("d", "d", 1, 1)]
    assert_rows(dealers.find_dealer_networks(df), *expected)


def test_ownership_history_opens_new_period_when_previous_owner_returns(spark):
    df = create_sales_df(
        spark,
        *(make_sale_on_day(day, dealer_id=dealer) for day, dealer in enumerate("aaba")),
    )
    assert_rows(
        build_value_history(df, "branch_id", "dealer_id"),
        ("B1", 1, "a", "DT00000", "DT00002"),
        ("B1", 2, "b", "DT00002", "DT00003"),
        ("B1", 3, "a", "DT00003", None),
    )


def test_duplicate_file_detection_ignores_line_order_and_line_endings(spark):
    files = {
        "a": ["h", "1", "2"],
        "b": ["h\r", "2\r", "", "1\r"],
        "c": ["h", "1", "1"],
        "d": ["h"],
    }
    lines = [
        (name, *line) for name, texts in files.items() for line in enumerate(texts)
    ]
    assert_rows(
        deliveries.find_duplicate_files(create_df(spark, lines, LINES)), ("b", "a", 2)
    )


def test_lateness_is_measured_in_weeks_behind_watermark(spark):
    df = create_sales_df(
        spark,
        make_sale_on_day(20),
        *(make_sale_on_day(day, load_no=2) for day in (21, 20, 14, 14, 13)),
    )
    assert_rows(
        deliveries.lateness_profile(df), (2, 0, 3, 3000, 0.75), (2, 1, 1, 1000, 1.0)
    )


def test_date_id_suggestions(spark):
    invalid_date_sales = [
        make_sale(date_id=date_id) for date_id in ("dt1 ", "DT2", None)
    ]
    df = create_sales_df(
        spark, make_sale(), *invalid_date_sales, make_sale(date_id="?", sale_day=0)
    )
    assert_rows(
        deliveries.suggest_date_ids(df).drop("noted_date", "row_count"),
        ("dt1 ", "DT00001", "DT00001", "confirmed"),
        ("DT2", "DT00002", "DT00001", "conflicting"),
        (None, None, "DT00001", "likely"),
        ("?", None, None, "unknown"),
    )


def test_window_status(spark):
    df = create_sales_df(
        spark,
        make_sale_on_day(1),
        make_sale_on_day(2),
        make_sale_on_day(2),
        make_sale_on_day(3),
        make_sale(date_id="DT9"),
    )
    assert_rows(
        loads.window_status(df, "DT00001"), ("DT00001", "DT9", "DT00003", 3, 2, 1, 1)
    )


def test_corrected_amount_appears_in_reconciliation_and_corrections(spark):
    source_df = create_sales_df(
        spark, make_sale(revenue=7), make_sale_on_day(2), make_sale_on_day(3)
    )
    bronze_df = create_sales_df(
        spark, make_sale(revenue=5), make_sale_on_day(2), make_sale_on_day(2)
    )
    expected = [("DT00001", 1, 1, 1, 1, 2), ("DT00002", 1, 2, 0, 1, -1000)]
    assert_rows(
        loads.reconcile_source_to_bronze(source_df, bronze_df, "DT00002"), *expected
    )
    expected_correction = ("B1", "D1", "Aro-M1", "DT00001", 2021, 1, 5, 7, 1, 1)
    assert_rows(loads.find_corrected_sales(source_df, bronze_df), expected_correction)


def test_date_gaps_distinguish_missed_loads_from_days_without_sales(spark):
    gaps_df = loads.find_date_gaps(
        create_sales_df(spark, *map(make_sale_on_day, (1, 2, 5, 7))),
        create_sales_df(spark, make_sale_on_day(4)),
    )
    assert_rows(
        gaps_df, ("DT00003", "DT00004", 2, 1, 1000), ("DT00006", "DT00006", 1, 0, 0)
    )


def test_column_profile_compares_numeric_columns_numerically(spark):
    df = create_df(
        spark, [("b", 9), ("aa", 10), ("b", None)], "word string, amount long"
    )
    expected = [
        ("word", 0, 2, "aa", "b", "b", 2, 2),
        ("amount", 1, 2, "9", "10", "9", 1, 2),
    ]
    assert_rows(loads.profile_columns(df), *expected)


def test_rollup_counts_distinct_dealers_at_every_level(spark):
    rollup_df = market.period_rollup(
        create_sales_df(spark, make_sale(), make_sale(sale_month=2, model_id="Bel-M1"))
    )
    assert rollup_df.count() == 10
    assert_rows(
        rollup_df.filter("all_categories").drop("all_categories", "model_catogery"),
        ("month", 2021, 1, 1, 1000, 1, 1),
        ("month", 2021, 2, 1, 1000, 1, 1),
        ("year", 2021, None, 2, 2000, 2, 1),
        ("all", None, None, 2, 2000, 2, 1),
    )


def test_market_share(spark):
    other_sales = (
        make_sale(dealer_id="D2", units_sold=3),
        make_sale(model_id="Bel-M1"),
        make_sale(revenue=-1),
    )
    assert_rows(
        market.market_share(create_sales_df(spark, make_sale(), *other_sales)),
        (2021, 1, "Aro", 4, 0.8, 500.0, "D2", 0.75),
        (2021, 1, "Bel", 1, 0.2, 1000.0, "D1", 1.0),
    )


def test_revenue_bridge_separates_price_from_volume(spark):
    higher_price_sale = make_sale(sale_year=2022, units_sold=2, revenue=3000)
    new_model_sale = make_sale(sale_year=2022, model_id="Aro-M3", revenue=7)
    dropped_model_sale = make_sale(model_id="Aro", revenue=5)
    bridge_df = market.revenue_bridge(
        create_sales_df(
            spark, make_sale(), higher_price_sale, new_model_sale, dropped_model_sale
        )
    )
    assert_rows(bridge_df, ("Aro", 2022, 3007, 1005, 7, 5, 1.5, 2.0))


def test_price_outliers_differ_from_median_by_more_than_factor_of_three(spark):
    df = create_sales_df(
        spark, *(make_sale(revenue=amount) for amount in (9, 10, 30, 90, 91))
    )
    outliers_df = market.price_outliers(df).select(
        "revenue", "median_price", "direction"
    )
    assert_rows(outliers_df, (9, 30.0, "low"), (91, 30.0, "high"))


def test_models_sold_together(spark):
    branch_model_pairs = ["1a", "1b", "2a", "2b", "2b", "3c", "4c"]
    df = create_sales_df(
        spark,
        *(
            make_sale(branch_id=branch, model_id=model)
            for branch, model in branch_model_pairs
        ),
    )
    assert_rows(
        market.models_sold_together(df, min_branches=2), ("a", "b", 2, 2, 2, 2.0)
    )


def test_renamed_dealer_appears_in_member_counts_and_name_conflicts(spark):
    df = create_sales_df(
        spark,
        make_sale(),
        make_sale(),
        make_sale_on_day(2, dealername="Elm"),
        make_sale(dealer_id=None),
    )
    assert_rows(
        members.count_members(df).filter("dimension = 'dealer'"), ("dealer", 3, 1, 1, 1)
    )
    assert_rows(
        members.find_name_conflicts(df),
        ("dealer", "D1", "Ash Motors", 2, "DT00001", "DT00001", False),
        ("dealer", "D1", "Elm", 1, "DT00002", "DT00002", True),
    )


def test_id_variants_map_to_most_frequent_spelling(spark):
    df = create_sales_df(spark, make_sale(), make_sale(), make_sale(branch_id=" b1"))
    assert_rows(members.find_id_variants(df), ("branch", " b1", "B1", 1))


def test_similar_dealer_names(spark):
    names = {"a": "Ash Motors", "b": "ASHMOTORS", "c": "ash motor", "d": "Oak"}
    df = create_sales_df(
        spark,
        *(make_sale(dealer_id=id_, dealername=name) for id_, name in names.items()),
    )
    assert_rows(
        members.find_similar_dealer_names(df),
        ("a", "b", 0),
        ("a", "c", 1),
        ("b", "c", 1),
    )


@pytest.fixture(scope="module")
def gold(spark) -> tuple:
    """Return facts and dimensions with known integrity issues.

    D1 is duplicated and D2 is unreferenced. One fact references a deleted dealer and one has
    a null dealer key.
    """
    dimension_rows = {
        BRANCH: [(1, "B1", "North Yard"), (2, "B1", None)],
        DEALER: [(1, "D1", "Ash"), (2, "D1", "Elm"), (3, "D2", "Oak")],
        MODEL: [(1, "Aro-M1", "Aro")],
        DATE: [(1, "DT00002"), (2, "DT00001")],
    }
    keys_by_revenue = {
        1: (1, 1, 1, 1),
        10: (2, 2, 1, 2),
        100: (1, 9, 1, 2),
        1000: (None, None, 1, None),
    }
    fact_df = create_df(
        spark,
        [(revenue, "1", None, *keys) for revenue, keys in keys_by_revenue.items()],
        FACT,
    )
    return fact_df, {
        dimension: create_df(spark, rows, dimension.schema)
        for dimension, rows in dimension_rows.items()
    }


def test_dealer_category_reports(gold):
    assert_rows(
        star.dealer_category_report(*gold),
        ("D1", "Aro", "Elm", 2, 11, 1, 1, "DT00002"),
        (None, "Aro", None, 2, 1100, 1, 1, "DT00001"),
    )
    activity_df = star.dealer_category_activity(*gold)
    assert_rows(
        activity_df, ("D1", "Aro", 2, 11, 2, 2, 2), (None, "Aro", 2, 1100, 2, 1, 1)
    )


def test_integrity_audit(gold):
    audit_df = star.integrity_audit(*gold).filter("dimension = 'dealer'")
    assert_rows(audit_df, ("dealer", 3, 0, 1, 1, 1, 1, 100))


def test_placeholder_members_resolve_orphaned_facts(warehouse, gold):
    fact_df, dimensions = gold
    import_warehouse(warehouse, dimensions=dimensions, fact=fact_df)
    add_placeholder_members(warehouse)
    audit_df = star.refresh_audit(dimensions, warehouse.read_dimensions(), fact_df)
    assert_rows(audit_df.filter("dimension = 'dealer'"), ("dealer", 4, 4, 3, 3, 111))


def test_fact_drift(spark, gold):
    bronze_df = create_sales_df(
        spark,
        make_sale_on_day(1, revenue=10),
        make_sale_on_day(2, revenue=2),
        make_sale_on_day(3),
    )
    assert_rows(
        star.fact_drift(*gold, bronze_df).select("dealer_id", "date_id", "change_type"),
        ("D1", "DT00002", "update"),
        ("D1", "DT00003", "insert"),
        (None, "DT00001", "delete"),
        (None, None, "delete"),
    )


def test_change_preview(spark, gold):
    silver_df = to_silver(
        create_sales_df(spark, make_sale(), make_sale(dealer_id="D3"))
    )
    assert_rows(
        members.preview_dimension_changes(silver_df, gold[1]).filter(
            "dimension IN ('branch', 'dealer')"
        ),
        ("branch", "B1", "unchanged", 1, "North Yard", "North Yard"),
        ("dealer", "D1", "changed", 1, "Ash", "Ash Motors"),
        ("dealer", "D2", "absent", 3, "Oak", None),
        ("dealer", "D3", "new", None, None, "Ash Motors"),
    )
