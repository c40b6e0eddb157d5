"""Compare approximate queries with exact results and evaluate models on held-out sales."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lotledger.models.dealer_effects import fit_dealer_effects
from lotledger.models.demand import forecast_demand
from lotledger.models.segments import FEATURES, segment_dealers
from lotledger.models.unit_prices import load_price_model, train_price_model
from lotledger.queries import estimates
from lotledger.reports.estimates import frequent_members
from lotledger.schemas import DELIVERED_SALES, DIMENSIONS, PRODUCT_COLUMNS
from tests.snapshots import write_edge_case_snapshot
from tests.support import (
    collect_multiset,
    reopen_warehouse,
    make_sale,
    create_sales_df,
    get_snapshot_folder,
    write_table,
)


def make_high_cardinality_sales() -> list[dict]:
    """Build sales for one model and month with too many branches and prices to sketch exactly."""
    rng = random.Random(4)
    return [
        make_sale(
            branch_id=f"B{rng.randrange(20_000)}",
            revenue=int(rng.lognormvariate(12, 1)),
        )
        for _ in range(40_000)
    ] + [make_sale(branch_id="", revenue=7)] * 20_000


@pytest.fixture(scope="module", params=["odd", "crowded"])
def folder(request, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp(request.param)
    if request.param == "odd":
        return write_edge_case_snapshot(path)
    write_table(path, "source_car_data", make_high_cardinality_sales(), DELIVERED_SALES)
    return str(path)


def read_source_sales(folder: str) -> pd.DataFrame:
    sales_df = pd.read_parquet(f"{folder}/source_car_data.parquet")
    price = (sales_df.revenue / sales_df.units_sold).where(
        (sales_df.revenue > 0) & (sales_df.units_sold > 0)
    )
    return sales_df.assign(
        category=sales_df.model_id.str.split("-").str[0], price=price
    )


def test_approx_active_branches_are_within_five_percent(spark, folder):
    sales_df = (
        read_source_sales(folder)
        .dropna(subset="branch_id")
        .query("1 <= sale_month <= 12")
    )
    rollup_df = pd.concat([sales_df, sales_df.assign(sale_month=0)])
    branches_by_group = dict(
        iter(rollup_df.groupby(["category", "sale_year", "sale_month"]).branch_id)
    )
    for row in estimates.approx_active_branches(spark, folder).collect():
        branches = branches_by_group.pop(
            (row.model_catogery, row.sale_year, row.sale_month or 0)
        )
        assert row.row_count == len(branches)
        assert row.active_branches == pytest.approx(branches.nunique(), rel=0.05)
    assert not branches_by_group


def test_price_quantile_rank_error_is_within_one_percent(spark, folder):
    prices_by_product = dict(
        iter(
            read_source_sales(folder)
            .dropna(subset="price")
            .groupby(PRODUCT_COLUMNS)
            .price
        )
    )
    for row in estimates.approx_price_quantiles(spark, folder).collect():
        prices = prices_by_product.pop((row.model_id, row.sale_year))
        assert (row.min_price, row.max_price) == (prices.min(), prices.max())
        assert row.row_count == len(prices)
        assert row.min_price <= row.p10 <= row.p50 <= row.p90 <= row.max_price
        for quantile, estimate in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert (prices < estimate).sum() <= (quantile + 0.01) * len(prices) + 1
            assert (prices <= estimate).sum() >= (quantile - 0.01) * len(prices) - 1
    assert not prices_by_product


def test_finds_all_frequent_members_with_counts_within_tolerance(spark, folder):
    sales_df = read_source_sales(folder)
    results = estimates.approx_dominant_members(spark, folder).collect()
    assert {row.total_rows for row in results} == {len(sales_df)}
    for dimension in DIMENSIONS:
        shares = sales_df[dimension.id].value_counts() / len(sales_df)
        estimated_counts = {
            r.member_id: r.estimated_rows
            for r in results
            if r.dimension == dimension.name
        }
        assert (
            set(shares[shares >= 0.01].index)
            <= estimated_counts.keys()
            <= set(shares[shares >= 0.008].index)
        )
        assert all(
            abs(estimated_counts[member] / len(sales_df) - shares[member]) <= 0.002
            for member in estimated_counts
        )


def test_finds_member_at_frequency_threshold_in_high_cardinality_data(spark):
    bucket = F.col("id") % 1000
    unique_id = F.col("id").cast("string")
    member = F.when(bucket < 10, "on").when(bucket < 17, "below").otherwise(unique_id)
    df = spark.range(300_000).select(
        *(member.alias(dimension.id) for dimension in DIMENSIONS)
    )
    assert collect_multiset(frequent_members(df), "member_id") == {"on": 4}


def test_dealer_effects_recover_markups_regardless_of_model_mix(spark):
    sale_counts = {("D1", "A"): 9, ("D1", "B"): 3, ("D2", "A"): 3, ("D2", "B"): 9}
    base_prices = {"A": 100, "B": 10_000}
    markups = {"D1": 12, "D2": 10}
    rows = [
        make_sale(
            dealer_id=dealer,
            model_id=model,
            revenue=base_prices[model] * markups[dealer],
        )
        for (dealer, model), count in sale_counts.items()
        for _ in range(count)
    ]
    effects_df = fit_dealer_effects(
        create_sales_df(spark, *rows, make_sale(revenue=-1), make_sale(units_sold=None))
    )
    factors = dict(effects_df.select("dealer_id", "price_factor").collect())
    assert factors["D1"] / factors["D2"] == pytest.approx(1.2, rel=1e-4)


def test_price_model_matches_or_beats_median_baseline_on_held_out_sales(spark):
    folder = get_snapshot_folder("sf0.01")
    sales_df = read_source_sales(folder).dropna(subset=["dealer_id", "model_id"])
    sales_df = sales_df[sales_df.sale_year.between(2000, 2099)]
    test_df, train_df = (
        sales_df[(sales_df.load_no == sales_df.load_no.max()) == is_latest]
        for is_latest in (True, False)
    )
    predictions_df = estimates.unit_price_model(spark, folder).toPandas()
    scored_df = test_df.merge(
        predictions_df, on=["dealer_id", *PRODUCT_COLUMNS], validate="many_to_one"
    )
    assert len(scored_df) == len(test_df) == predictions_df.row_count.sum()
    assert predictions_df.predicted_price.between(
        0, math.inf, inclusive="neither"
    ).all()

    baseline = scored_df.model_id.map(train_df.groupby("model_id").price.median())
    predictions = (scored_df.predicted_price, baseline.fillna(train_df.price.median()))
    model_error, baseline_error = (
        (prediction / scored_df.price - 1).abs().median() for prediction in predictions
    )
    assert model_error <= baseline_error


def test_saved_price_model_falls_back_to_category_and_market(spark, warehouse):
    train_rows = (
        [make_sale()] * 6
        + [make_sale(revenue=100_000)]
        + [make_sale(model_id="Bel-M1", revenue=50)] * 3
    )
    train_price_model(
        warehouse, create_sales_df(spark, *train_rows, make_sale(revenue=None))
    )
    model_ids = ["Aro-M1", "Bel-M2", "Cor-M1"]
    test_df = create_sales_df(
        spark,
        *(make_sale(dealer_id="new", model_id=m, sale_year=2022) for m in model_ids),
    )
    predictions_df = load_price_model(reopen_warehouse(warehouse)).predict(
        test_df.drop("revenue")
    )
    prices = dict(predictions_df.select("model_id", "predicted_price").collect())
    assert prices == pytest.approx(dict(zip(model_ids, [1000, 50, 1000])), rel=0.001)


def test_price_model_captures_large_dealer_markup(spark, warehouse):
    high_price_sales = [
        make_sale(dealer_id="dear", revenue=revenue)
        for revenue in [1400] * 200 + [140_000] * 5
    ]
    train_price_model(
        warehouse, create_sales_df(spark, *[make_sale()] * 600, *high_price_sales)
    )
    [predicted_price] = collect_multiset(
        load_price_model(warehouse).predict(create_sales_df(spark, *high_price_sales)),
        "predicted_price",
    )
    assert predicted_price == pytest.approx(1400, rel=0.02)


def test_price_model_predicts_null_without_valid_training_prices(spark, warehouse):
    train_price_model(warehouse, create_sales_df(spark, make_sale(revenue=0)))
    predictions_df = load_price_model(warehouse).predict(
        create_sales_df(spark, make_sale())
    )
    assert collect_multiset(predictions_df, "predicted_price") == {None: 1}


def test_forecast_beats_prior_year_baseline_on_held_out_months(spark):
    forecast_df = estimates.category_demand_forecast(
        spark, get_snapshot_folder("sf0.1")
    ).toPandas()
    errors_df = (
        forecast_df[["forecast_units", "last_year_units"]]
        .sub(forecast_df.actual_units, axis=0)
        .abs()
    )
    assert errors_df.forecast_units.sum() < errors_df.last_year_units.sum()


def test_forecast_captures_trend_and_seasonality_without_data_leakage(spark):
    def get_monthly_units(month: int) -> int:
        return round(20 * 1.02**month * (2 if month % 12 == 11 else 1))

    def make_monthly_sales(months: range) -> list[dict]:
        return [
            make_sale(sale_year=2021 + month // 12, sale_month=month % 12 + 1)
            for month in months
            for _ in range(get_monthly_units(month))
        ]

    def run_forecast(rows: list[dict]) -> list[float]:
        forecast_df = forecast_demand(create_sales_df(spark, *rows), 2023, 10).orderBy(
            "sale_month"
        )
        return [row.forecast_units for row in forecast_df.collect()]

    train_rows = [
        *make_monthly_sales(range(33)),
        make_sale(sale_month=13),
        make_sale(model_id=None),
        make_sale(units_sold=-5),
    ]
    future_rows = [
        *make_monthly_sales(range(33, 40)),
        make_sale(model_id="New-M1", sale_year=2023, sale_month=11),
    ]
    train_only_forecast = run_forecast(train_rows)
    assert train_only_forecast == pytest.approx(
        [get_monthly_units(month) for month in range(33, 36)], rel=0.05
    )
    assert run_forecast(train_rows + future_rows) == pytest.approx(train_only_forecast)


def test_segments_have_low_inertia_and_assign_dealers_to_nearest_centroid(spark):
    folder = get_snapshot_folder("sf0.01")
    segments_df = estimates.dealer_segments(spark, folder)
    dealers_df = segments_df.toPandas().set_index("dealer_id").sort_index()
    sales_by_dealer = (
        read_source_sales(folder).dropna(subset="price").groupby("dealer_id")
    )
    expected_features = sales_by_dealer.agg(
        log_rows=("price", lambda prices: np.log(len(prices))),
        mean_log_price=("price", lambda prices: np.log(prices).mean()),
        multi_unit_share=("units_sold", lambda units: (units > 1).mean()),
    )
    np.testing.assert_allclose(dealers_df[FEATURES], expected_features)

    scaled_features = (
        expected_features - expected_features.mean()
    ) / expected_features.std(ddof=0)
    centroids = scaled_features.groupby(dealers_df.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == list(range(5))
    assert (squared_distances.argmin(axis=1) == dealers_df.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(scaled_features)), dealers_df.segment].sum()
        <= 0.55 * scaled_features.size
    )


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_each_distinct_dealer_profile_gets_its_own_segment(spark, kinds):
    typical_sales = [make_sale(dealer_id=f"D{i}") for i in range(200)]
    outlier_sales = [
        make_sale(dealer_id=f"R{kind}", revenue=1000 + 10**kind)
        for kind in range(1, kinds)
    ]
    segment_sizes = collect_multiset(
        segment_dealers(
            create_sales_df(
                spark, *typical_sales, *outlier_sales, make_sale(dealer_id=None)
            )
        ),
        "segment",
    )
    assert sorted(segment_sizes.values()) == [1] * (kinds - 1) + [200]
