"""Test each query against its reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from lotledger.queries.index import all_queries
from lotledger.queries.streams import STREAMED_DEALER_MEMBERS_SQL
from tests.snapshots import write_empty_snapshot, write_edge_case_snapshot
from tests.support import assert_same_table, run_sql, get_snapshot_folder

QUERIES = all_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
SNAPSHOTS = ["sample", "odd", "empty"]


@pytest.fixture(scope="module")
def folders(tmp_path_factory) -> dict[str, str]:
    return {
        "sample": get_snapshot_folder("sf0.001"),
        "odd": write_edge_case_snapshot(tmp_path_factory.mktemp("odd")),
        "hot": write_edge_case_snapshot(
            tmp_path_factory.mktemp("hot"), seed=1, hot_copies=1500
        ),
        "empty": write_empty_snapshot(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(spark, folders, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected tests' queries concurrently, since small queries are mostly latency-bound."""
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def run_query(name: str, snapshot: str) -> pa.Table:
        session = no_broadcast_session if snapshot == "hot" else spark
        return QUERIES[name](session, folders[snapshot]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    unique_cases = dict.fromkeys((case["name"], case["snapshot"]) for case in cases)
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in unique_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("snapshot", SNAPSHOTS)
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(results, folders, name, snapshot):
    expected = run_sql(folders[snapshot], STATEMENTS[name])
    assert_same_table(results[name, snapshot].result(), expected)


@pytest.mark.parametrize("snapshot", ["odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_rows_on_edge_case_snapshot(results, name, snapshot):
    assert results[name, snapshot].result().num_rows > 0


@pytest.mark.parametrize("snapshot", ["empty"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() - STATEMENTS.keys()))
def test_query_without_reference_sql_returns_no_rows_on_empty_tables(
    results, name, snapshot
):
    assert results[name, snapshot].result().num_rows == 0


@pytest.mark.parametrize("snapshot", ["sample", "odd"])
@pytest.mark.parametrize("name", ["stream_dealer_upsert"])
def test_streaming_dealer_upsert_matches_batch_merge(results, folders, name, snapshot):
    dealers = results[name, snapshot].result()
    expected = run_sql(folders[snapshot], STREAMED_DEALER_MEMBERS_SQL)
    assert_same_table(dealers.drop_columns("dim_dealer_key"), expected)

    keys = dict(
        zip(dealers["dim_dealer_key"].to_pylist(), dealers["previous_key"].to_pylist())
    )
    max_existing_key = max(filter(None, keys.values()))
    assert len(keys) == dealers.num_rows
    assert all(
        key == previous_key if previous_key else key > max_existing_key
        for key, previous_key in keys.items()
    )


@pytest.mark.parametrize("snapshot", ["sample", "odd"])
@pytest.mark.parametrize("name", ["units_by_year_branch"])
def test_branches_are_sorted_by_units_descending_within_each_year(
    results, folders, name, snapshot
):
    sort_columns = ["sale_year", "total_units_sold"]
    expected = run_sql(folders[snapshot], STATEMENTS[name]).select(sort_columns)
    assert (
        results[name, snapshot].result().select(sort_columns).to_pylist()
        == expected.to_pylist()
    )
