"""Tests for gold tables across runs: stable keys, exactly-once loading and failure recovery."""

from __future__ import annotations

from functools import partial

import pytest

from lotledger.errors import MergeConflictError
from lotledger.operators.enrichment import to_silver
from lotledger.operators.star import denormalize_facts
from lotledger.plans import facts
from lotledger.plans.adoption import import_warehouse
from lotledger.plans.dimensions import (
    FULL,
    INCREMENTAL,
    publish_calendar,
    refresh_dimension,
    upsert_dimension,
)
from lotledger.plans.gold import add_to_gold, refresh_gold, repair_duplicate_members
from lotledger.plans.silver import append_to_silver
from lotledger.plans.warehouse import Warehouse
from lotledger.queries.stops import InjectedFailure, FailingWarehouse
from lotledger.runtime import run_concurrently
from lotledger.schemas import BRANCH, DATE, DEALER, FACT, MODEL
from tests.support import (
    collect_multiset,
    get_data_file_mtimes,
    create_df,
    run_with_rename_failure,
    make_sale_on_day,
    reopen_warehouse,
    make_sale,
    create_sales_df,
)


def upsert(warehouse, dimension, *rows):
    upsert_dimension(
        warehouse, dimension, to_silver(create_sales_df(warehouse.spark, *rows))
    )
    return set(collect_multiset(warehouse.dimension(dimension).read()))


def seed_gold(warehouse, dealers=((1, "D1", "Ash"),), fact=()):
    """Seed gold with the default branch, model and date, each with surrogate key 1.

    Each entry in ``fact`` is a (revenue, dealer key) pair.
    """
    members = {
        BRANCH: [(1, "B1", "North")],
        DEALER: dealers,
        MODEL: [(1, "Aro-M1", "Aro")],
        DATE: [(1, "DT00001")],
    }
    rows = [(revenue, "1", None, 1, dealer_key, 1, 1) for revenue, dealer_key in fact]
    dimensions = {
        dimension: create_df(warehouse.spark, members[dimension], dimension.schema)
        for dimension in members
    }
    import_warehouse(
        warehouse, dimensions=dimensions, fact=create_df(warehouse.spark, rows, FACT)
    )


def collect_denormalized_facts(warehouse, *columns):
    return collect_multiset(
        denormalize_facts(warehouse.fact.read(), warehouse.read_dimensions()), *columns
    )


def test_upsert_preserves_key_on_rename_and_ignores_stale_names(warehouse):
    empty_id_sale = make_sale(dealer_id="", dealername="Oak")
    initial_members = upsert(
        warehouse,
        DEALER,
        make_sale(dealername="Ash"),
        empty_id_sale,
        make_sale(dealer_id=None),
    )
    assert initial_members == {(1, "", "Oak"), (2, "D1", "Ash")}
    updated_members = upsert(
        warehouse,
        DEALER,
        make_sale_on_day(5, dealername="Elm"),
        make_sale_on_day(5, dealername="Beech"),
    )
    assert updated_members == {(1, "", "Oak"), (2, "D1", "Elm")}
    assert (
        upsert(warehouse, DEALER, make_sale_on_day(4, dealername="Yew"))
        == updated_members
    )
    assert (2, "D1", None) in upsert(
        warehouse, DEALER, make_sale_on_day(6, dealername=None)
    )


@pytest.mark.parametrize("flag", [FULL, INCREMENTAL])
def test_refresh_does_not_reuse_keys_or_duplicate_members(spark, warehouse, flag):
    for batch, model_id in (("first", "Bel-M1"), ("second", "Aro-M1")):
        sales_df = create_sales_df(
            spark, make_sale(model_id="Bel-M1"), make_sale(model_id=model_id)
        )
        append_to_silver(warehouse.silver, batch, sales_df)
        table = refresh_dimension(warehouse, MODEL, flag)
    assert collect_multiset(table.read()) == {
        (1, "Bel-M1", "Bel"): 1,
        (2, "Aro-M1", "Aro"): 1,
    }

    mtimes_before = get_data_file_mtimes(table.path)
    refresh_dimension(warehouse, MODEL, flag)
    assert get_data_file_mtimes(table.path) == mtimes_before


def test_refresh_rejects_invalid_incremental_flag(warehouse):
    with pytest.raises(ValueError, match="incremental flag"):
        refresh_dimension(warehouse, MODEL, "yes")


def test_new_member_does_not_reuse_key_of_orphaned_facts(warehouse):
    seed_gold(warehouse, fact=[(10, 2**40)])
    assert (2**40 + 1, "D2", "Ash Motors") in upsert(
        warehouse, DEALER, make_sale(dealer_id="D2")
    )


def test_upsert_preserves_calendar_columns(spark, warehouse):
    upsert(warehouse, DATE, make_sale_on_day(1))
    publish_calendar(warehouse, create_sales_df(spark, make_sale_on_day(1)))
    upsert(warehouse, DATE, make_sale_on_day(2))
    table = warehouse.dimension(DATE)
    assert collect_multiset(table.read(), DATE.key, "iso_weekday") == {
        (1, 5): 1,
        (2, None): 1,
    }
    publish_calendar(
        warehouse,
        create_sales_df(spark, make_sale_on_day(1), make_sale_on_day(2, sale_day=2)),
    )
    assert collect_multiset(table.read(), DATE.key, "iso_weekday") == {
        (1, 5): 1,
        (2, 6): 1,
    }


@pytest.fixture
def incoming(spark, warehouse):
    """Seed gold and return source rows for a fact merge.

    D1 and the null key each match one source row, D2 matches two and D3 matches none.
    D4 is new to the fact table.
    """
    dealers = [(key, f"D{key}", None) for key in (1, 2, 3, 4)]
    seed_gold(warehouse, dealers, fact=[(1, 1), (1, 1), (2, 2), (3, 3), (9, None)])
    dealer_revenues = [
        ("D1", 10),
        ("D2", 20),
        ("D2", 21),
        ("D4", 40),
        ("D4", 40),
        ("unknown", 90),
    ]
    return to_silver(
        create_sales_df(
            spark,
            *(
                make_sale(dealer_id=dealer_id, revenue=revenue)
                for dealer_id, revenue in dealer_revenues
            ),
        )
    )


def test_merge_quarantines_ambiguous_sales_and_is_idempotent(warehouse, incoming):
    expected = {10: 2, 2: 1, 3: 1, 40: 2, 90: 1}
    assert (
        collect_multiset(facts.merge_into_fact(warehouse, incoming).read(), "revenue")
        == expected
    )
    assert collect_multiset(
        warehouse.table("quarantine", "ambiguous_facts").read(), "revenue"
    ) == {20: 1, 21: 1}
    assert (
        collect_multiset(facts.merge_into_fact(warehouse, incoming).read(), "revenue")
        == expected
    )


def test_strict_merge_writes_nothing_on_conflict(warehouse, incoming):
    mtimes_before = get_data_file_mtimes(warehouse.root)
    with pytest.raises(MergeConflictError) as exc_info:
        facts.merge_into_fact_strict(warehouse, incoming)
    assert exc_info.value.conflicts.collect() == [(1, 2, 1, 1, 1, 2, 2)]
    assert get_data_file_mtimes(warehouse.root) == mtimes_before

    merged_table = facts.merge_into_fact_strict(
        warehouse, incoming.filter("revenue != 21")
    )
    assert collect_multiset(merged_table.read(), "revenue") == {
        10: 2,
        20: 1,
        3: 1,
        40: 2,
        9: 1,
        90: 1,
    }


def test_aggregate_merge_is_idempotent(warehouse, incoming):
    for _ in range(2):
        merged_df = facts.merge_aggregates_into_fact(warehouse, incoming).read()
        assert sorted(
            merged_df.select("revenue", "units_sold", "revperunit").collect()
        ) == [
            (3, "1", None),
            (10, "1", 10.0),
            (41, "2", 20.5),
            (80, "2", 40.0),
            (90, "1", 90.0),
        ]


def test_merge_creates_missing_fact_table_and_refresh_skips_merged_batches(
    spark, warehouse
):
    append_to_silver(
        warehouse.silver, "first", create_sales_df(spark, make_sale(), make_sale())
    )
    append_to_silver(warehouse.silver, "second", create_sales_df(spark, make_sale()))
    facts.merge_silver_into_fact(warehouse)
    refresh_gold(warehouse, INCREMENTAL)
    assert warehouse.fact.read().count() == 3


def test_merge_rewrites_only_affected_date_segments(spark, warehouse):
    dates_df = create_df(
        spark, [(day, f"DT{day:05d}") for day in (1, 100, 200)], DATE.schema
    )
    rows = [{"revenue": day, DATE.key: day} for day in (1, 100, 200, None)]
    import_warehouse(
        warehouse, dimensions={DATE: dates_df}, fact=create_df(spark, rows, FACT)
    )

    def merge_correction(day: int) -> None:
        facts.merge_into_fact(
            warehouse,
            to_silver(create_sales_df(spark, make_sale_on_day(day, revenue=-day))),
        )

    files_before = set(warehouse.fact.read().inputFiles())
    merge_correction(100)
    files_after = set(warehouse.fact.read().inputFiles())
    assert (len(files_before & files_after), len(files_after - files_before)) == (3, 1)

    assert run_with_rename_failure(
        partial(merge_correction, 200), lambda target: "factsales/version" in target
    )
    assert collect_multiset(spark.table(warehouse.fact.name), "revenue") == {
        1: 1,
        -100: 1,
        200: 1,
        None: 1,
    }
    merge_correction(200)
    active_files = warehouse.fact.read().inputFiles()
    superseded_paths = [
        path.partition("factsales")[2] for path in warehouse.fact.superseded()
    ]
    assert len(superseded_paths) == 2 and not any(
        f"{path}/" in file for path in superseded_paths for file in active_files
    )
    for table in reopen_warehouse(warehouse).tables():
        table.compact()
    merge_correction(1)
    assert collect_multiset(spark.table(warehouse.fact.name), "revenue") == {
        -1: 1,
        -100: 1,
        -200: 1,
        None: 1,
    }


@pytest.mark.parametrize(
    "merge, dealers, fact, quarantine",
    [
        (facts.merge_into_fact, "1122", {1: 1, 100: 1, 7: 1}, {10: 1, 20: 1}),
        (facts.merge_into_fact_strict, "1x22", {10: 1, 20: 1, 100: 1, 7: 1}, {}),
        (facts.merge_aggregates_into_fact, "1122", {30: 1, 107: 1}, {}),
    ],
)
def test_merge_result_is_independent_of_batching_and_incremental_flag(
    spark, warehouse, merge, dealers, fact, quarantine
):
    rows = [
        make_sale(dealer_id=f"D{dealer}", revenue=revenue)
        for dealer, revenue in zip(dealers, (10, 20, 100, 7))
    ]

    def run_merge(flag: str, num_batches: int) -> tuple:
        name = f"{flag}_{num_batches}_"
        isolated_warehouse = Warehouse(
            spark, f"{warehouse.root}/{name}", warehouse.prefix + name
        )
        seed_gold(isolated_warehouse, [(1, "D1", None), (2, "D2", None)], fact=[(1, 1)])
        for batch in range(num_batches):
            append_to_silver(
                isolated_warehouse.silver,
                f"batch-{batch}",
                create_sales_df(spark, *rows[batch::num_batches]),
            )
        merged_df = facts.merge_silver_into_fact(isolated_warehouse, merge, flag).read()
        quarantined_df = isolated_warehouse.table(
            "quarantine", "ambiguous_facts", FACT
        ).read()
        return collect_multiset(merged_df, "revenue"), collect_multiset(
            quarantined_df, "revenue"
        )

    jobs = (
        partial(run_merge, flag, num_batches)
        for flag in (FULL, INCREMENTAL)
        for num_batches in (1, 3)
    )
    assert run_concurrently(spark, *jobs) == [(fact, quarantine)] * 4


def test_incremental_aggregate_merge_sums_matching_keys_across_batches(
    spark, warehouse
):
    seed_gold(warehouse)
    first_batch = [make_sale(revenue=100), make_sale_on_day(8, revenue=1)]
    for batch, rows in enumerate(
        [first_batch, [make_sale(revenue=7)], [make_sale_on_day(9, revenue=2)]]
    ):
        append_to_silver(
            warehouse.silver, f"batch-{batch}", create_sales_df(spark, *rows)
        )
        facts.merge_silver_into_fact(
            warehouse, facts.merge_aggregates_into_fact, INCREMENTAL
        )
    assert collect_multiset(warehouse.fact.read(), DATE.key, "revenue") == {
        (1, 107): 1,
        (None, 3): 1,
    }


def test_later_merges_do_not_drop_or_duplicate_quarantined_sales(spark, warehouse):
    seed_gold(warehouse, fact=[(1, 1)])
    append_to_silver(
        warehouse.silver,
        "first",
        create_sales_df(spark, *[make_sale(revenue=2**62)] * 2),
    )
    facts.merge_silver_into_fact(warehouse, incremental=INCREMENTAL)
    append_to_silver(
        warehouse.silver,
        "second",
        create_sales_df(spark, make_sale_on_day(2, revenue=5)),
    )
    for flag in (INCREMENTAL, FULL):
        facts.merge_silver_into_fact(warehouse, incremental=flag)
        assert collect_multiset(
            warehouse.table("quarantine", "ambiguous_facts").read(), "revenue"
        ) == {2**62: 2}
    assert collect_multiset(warehouse.fact.read(), "revenue") == {1: 1, 5: 1}


def test_full_merge_reprocesses_already_merged_batch(spark, warehouse):
    seed_gold(warehouse)
    append_to_silver(
        warehouse.silver,
        "only",
        create_sales_df(spark, make_sale_on_day(2), make_sale_on_day(3)),
    )
    facts.merge_silver_into_fact(warehouse)
    refresh_dimension(warehouse, DATE)
    assert collect_multiset(
        facts.merge_silver_into_fact(warehouse).read(), DATE.key
    ) == {None: 2, 2: 1, 3: 1}


def test_incremental_refreshes_match_full_refresh(spark, warehouse):
    append_to_silver(
        warehouse.silver,
        "first",
        create_sales_df(
            spark, make_sale_on_day(1), make_sale_on_day(1, dealer_id=None)
        ),
    )
    refresh_gold(warehouse, INCREMENTAL)
    mtimes_before = get_data_file_mtimes(warehouse.fact.path)
    append_to_silver(
        warehouse.silver,
        "second",
        create_sales_df(spark, make_sale_on_day(2, dealername="Elm")),
    )
    for _ in range(2):
        refresh_gold(warehouse, INCREMENTAL)
    assert mtimes_before.items() < get_data_file_mtimes(warehouse.fact.path).items()
    assert collect_denormalized_facts(warehouse, "dealername") == {"Elm": 2, None: 1}

    incremental_facts = collect_denormalized_facts(warehouse)
    refresh_gold(warehouse, FULL)
    assert collect_denormalized_facts(warehouse) == incremental_facts


def test_failed_refresh_is_atomic_per_table_and_completes_on_restart(spark, warehouse):
    seed_gold(warehouse, fact=[(1, 1)])
    new_sale = make_sale_on_day(2, branch_id="B2", dealer_id="D2", model_id="Bel-M1")
    append_to_silver(warehouse.silver, "first", create_sales_df(spark, new_sale))
    with pytest.raises(InjectedFailure):
        refresh_gold(FailingWarehouse(spark, warehouse.root, warehouse.prefix))
    assert [df.count() for df in warehouse.read_dimensions().values()] == [2, 2, 1, 1]
    assert collect_denormalized_facts(warehouse, "dealer_id", "revenue") == {
        ("D1", 1): 1
    }

    append_to_silver(
        warehouse.silver, "second", create_sales_df(spark, make_sale(dealer_id="D0"))
    )
    refresh_gold(reopen_warehouse(warehouse))
    assert collect_denormalized_facts(
        warehouse, "dealer_id", DEALER.key, MODEL.key
    ) == {("D2", 2, 2): 1, ("D0", 3, 1): 1}


def test_concurrent_runs_preserve_all_members_and_assign_unique_keys(spark, warehouse):
    def load_batch(run_id: int) -> None:
        sales_df = create_sales_df(
            spark,
            make_sale(dealer_id=f"own-{run_id}"),
            make_sale_on_day(run_id, dealername=f"name-{run_id}"),
        )
        add_to_gold(reopen_warehouse(warehouse), f"batch-{run_id}", to_silver(sales_df))

    run_concurrently(spark, *(partial(load_batch, run_id) for run_id in range(3)))
    dealers_df = warehouse.dimension(DEALER).read()
    assert collect_multiset(dealers_df, DEALER.key) == dict.fromkeys(range(1, 5), 1)
    assert ("D1", "name-2") in collect_multiset(dealers_df, "dealer_id", "dealername")
    assert collect_denormalized_facts(warehouse, "dealer_id") == {
        "D1": 3,
        "own-0": 1,
        "own-1": 1,
        "own-2": 1,
    }


def test_repair_remaps_fact_keys_first_and_prevents_key_reuse(spark, warehouse):
    dealers = [
        (1, "D1", "Ash"),
        (2, None, None),
        (3, None, None),
        (7, "D1", "Ash again"),
    ]
    seed_gold(warehouse, dealers, fact=[(10, 7), (20, 1), (30, 3), (40, 5)])
    with pytest.raises(InjectedFailure):
        repair_duplicate_members(
            FailingWarehouse(spark, warehouse.root, warehouse.prefix)
        )
    assert collect_multiset(warehouse.fact.read(), DEALER.key) == {1: 2, 3: 1, 5: 1}

    assert collect_multiset(repair_duplicate_members(warehouse), "keys_changed") == {
        0: 4
    }
    updated_members = upsert(warehouse, DEALER, make_sale(dealer_id="D2"))
    assert updated_members == {*dealers[:3], (8, "D2", "Ash Motors")}
