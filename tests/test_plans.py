"""Tests for query plan properties that affect performance on large tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from lotledger.operators.enrichment import to_silver
from lotledger.operators.members import get_current_members
from lotledger.operators.sales_lines import (
    infer_file_layouts,
    is_rejected,
    validate_lines,
)
from lotledger.operators.star import look_up_surrogate_keys
from lotledger.queries.snapshot import Snapshot
from lotledger.reports import branches, dealers, market, star
from lotledger.schemas import DEALER, IDS
from lotledger.scratch import materialize
from lotledger.session import session_settings
from lotledger.sources.landing import LandingZone
from lotledger.sources.marks import LoadWindow
from tests.support import write_sales_csv, get_snapshot_folder

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
HUGE_METHOD_LIMIT = 8000


@pytest.fixture
def snapshot(spark) -> Snapshot:
    return Snapshot(spark, get_snapshot_folder("sf0.001"))


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_load_window_filter_is_pushed_down_without_shuffle(snapshot, plan_of):
    plan = plan_of(
        to_silver(LoadWindow("DT00010", "DT00020").select(snapshot.source()))
    )
    assert (
        "GreaterThanOrEqual(date_id,DT00010), LessThanOrEqual(date_id,DT00020)" in plan
    )
    assert "Exchange" not in plan


def test_current_members_use_column_pruning_and_partial_aggregation(snapshot, plan_of):
    plan = plan_of(get_current_members(to_silver(snapshot.bronze()), DEALER))
    assert (
        "ReadSchema: struct<dealer_id:string,date_id:string,dealername:string>" in plan
    )
    assert "partial_max" in plan and "Window" not in plan


def test_sales_and_facts_use_hash_aggregation_without_sort(snapshot, plan_of):
    for aggregated_df in (
        get_current_members(to_silver(snapshot.bronze()), DEALER),
        branches.units_by_quarter(snapshot.bronze()),
    ):
        first_stage = plan_of(aggregated_df, "simple").split("Exchange")[-1]
        assert "HashAggregate" in first_stage and "Sort" not in first_stage
    plan = plan_of(
        star.dealer_category_report(snapshot.fact(), snapshot.dimensions()), "simple"
    )
    assert "HashAggregate" in plan and "Sort" not in plan


def test_small_dimensions_use_broadcast_joins(snapshot, plan_of):
    plan = plan_of(
        look_up_surrogate_keys(to_silver(snapshot.bronze()), snapshot.dimensions()),
        "simple",
    )
    assert plan.count("BroadcastHashJoin") == plan.count("Join") == 4


def test_large_dimensions_use_salted_joins_for_hot_keys(cluster, snapshot, plan_of):
    bronze_df = snapshot.bronze()
    skewed_df = bronze_df.union(bronze_df.withColumns(dict.fromkeys(IDS, F.lit("hot"))))
    plan = plan_of(
        look_up_surrogate_keys(to_silver(skewed_df), snapshot.dimensions()), "simple"
    )
    assert len(re.findall("Join .*_salt", plan)) == 4
    assert len(re.findall("Exchange .*_salt", plan)) == 8
    assert "Broadcast" not in plan


@pytest.mark.parametrize(
    "report",
    [
        branches.cohort_retention,
        branches.units_by_quarter,
        dealers.running_revenue,
        dealers.top_models,
        market.market_share,
        market.period_rollup,
        market.revenue_bridge,
    ],
)
def test_report_scans_once_and_aggregates_before_first_shuffle(
    snapshot, plan_of, report
):
    plan = plan_of(report(snapshot.source()), "simple")
    assert plan.count("FileScan") == 1
    assert "partial_" in plan.split("Exchange")[-1]
    assert not re.search("SinglePartition|Join|Python", plan)


def test_line_validation_parses_once_and_stays_under_jit_limit(
    spark, tmp_path, plan_of
):
    write_sales_csv(tmp_path / "a.csv", 1)
    landing = LandingZone(spark, str(tmp_path))
    lines_df = landing.read_lines([landing.path])
    layouts_df = materialize(infer_file_layouts(lines_df, landing.file_name()))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        rejected_df = validate_lines(lines_df, layouts_df).filter(is_rejected())
        assert plan_of(rejected_df, "simple").count("regexp_extract_all") == 1
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", plan_of(rejected_df, "codegen")
        )
    assert max(map(int, method_sizes)) < HUGE_METHOD_LIMIT
