"""Test the generic operators against brute-force results on the code paths for large inputs."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lotledger.errors import TotalsMismatchError
from lotledger.operators.components import connected_components
from lotledger.operators.cooccurrence import count_cooccurrences
from lotledger.operators.lookup import LookupJoin, join_lookup
from lotledger.operators.medians import lower_medians
from lotledger.operators.multisets import subtract_copies
from lotledger.operators.near_matches import find_pairs_within_one_edit
from lotledger.operators.ordering import running_total_per_group, running_totals
from lotledger.operators.totals import require_same_totals
from lotledger.scratch import materialize
from lotledger.session import session_settings
from tests.support import collect_multiset, create_df, count_rows_per_partition


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_dict_lookup(cluster, how, null_safe):
    keys = ["hot"] * 3000 + [None] * 2000 + [f"k{number}" for number in range(100)]
    values = {"hot": 1, None: 2, "k7": 3, "unused": 4}
    matchable = {key: value for key, value in values.items() if key or null_safe}
    expected = {
        "left": [(key, matchable.get(key)) for key in keys],
        "inner": [(key, matchable[key]) for key in keys if key in matchable],
        "semi": [key for key in keys if key in matchable],
        "anti": [key for key in keys if key not in matchable],
    }
    df = create_df(cluster, [(key,) for key in keys], "key string")
    lookup_df = create_df(cluster, values.items(), "key string, value int")
    strategy = LookupJoin.choose(df, lookup_df, ["key"])
    assert strategy.hot_hashes
    assert collect_multiset(strategy.join(df, lookup_df, how, null_safe)) == Counter(
        expected[how]
    )


def test_hot_key_in_half_the_rows_is_spread_across_partitions(cluster):
    df = cluster.range(100_000, numPartitions=10).selectExpr(
        "if(id % 2 = 0, 0, id) AS key"
    )
    lookup_df = cluster.range(100_000).selectExpr("id AS key", "-id AS value")
    assert max(count_rows_per_partition(join_lookup(df, lookup_df, ["key"]))) < 22_000


def test_hot_key_filling_two_input_partitions_is_spread_evenly(cluster):
    df = cluster.range(120_000, numPartitions=6).selectExpr(
        "greatest(id, 40000) AS key"
    )
    lookup_df = cluster.range(120_000).selectExpr("id AS key", "-id AS value")
    with session_settings(cluster, {"spark.sql.shuffle.partitions": "32"}):
        partition_sizes = sorted(
            count_rows_per_partition(join_lookup(df, lookup_df, ["key"]))
        )
    assert (
        len(partition_sizes) == 32 and partition_sizes[-1] < 1.1 * partition_sizes[16]
    )


def test_salted_partitioning_is_independent_of_row_order(cluster):
    def get_partition_assignments(value_expr: str) -> Counter:
        df = cluster.range(3000, numPartitions=1).selectExpr(
            "0 AS key", f"{value_expr} div 2 AS n"
        )
        joined_df = join_lookup(
            df, create_df(cluster, [(0, 1)], "key int, value int"), ["key"]
        )
        return collect_multiset(joined_df.select("n", F.spark_partition_id()))

    assert get_partition_assignments("id") == get_partition_assignments(
        "(id * 7 % 3000)"
    )


def test_uniformly_distributed_keys_are_not_salted(cluster):
    df = cluster.range(100_000).selectExpr("id % 100 AS id")
    assert LookupJoin.choose(df, cluster.range(100), ["id"]) == LookupJoin(
        ("id",), broadcast=False
    )


def test_lookup_table_is_broadcast_only_within_threshold(spark):
    df = spark.range(10)
    lookup_df = materialize(spark.range(10_000))
    assert LookupJoin.choose(df, lookup_df, ["id"]).broadcast
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert not LookupJoin.choose(df, lookup_df, ["id"]).broadcast


def test_running_totals_accumulate_across_blocks_in_byte_order(cluster):
    names = sorted(
        ["", " ", "a", "B", "ﬁ", "\U0001f697", *map(str, range(300))], key=str.encode
    )
    amounts = [random.Random(name).randint(-(2**40), 2**40) for name in names]
    df = create_df(
        cluster, zip(names, amounts), "name string, amount long"
    ).repartition(7)
    result_df, totals = running_totals(
        df, ["name"], number=F.lit(1), reached=F.col("amount")
    )
    expected = zip(names, itertools.count(1), itertools.accumulate(amounts))
    assert collect_multiset(result_df, "name", "number", "reached") == Counter(expected)
    assert totals == {"number": len(names), "reached": sum(amounts)}


def test_running_total_resets_for_each_group(cluster):
    rows = [
        (group, n) for group, size in enumerate([1, 400, 3]) for n in range(1, size + 1)
    ]
    df = create_df(cluster, rows, "g int, n long")
    result_df = running_total_per_group(df, ["g"], ["n"], "n", "sum")
    assert collect_multiset(result_df, "g", "n", "sum") == Counter(
        (g, n, n * (n + 1) // 2) for g, n in rows
    )


def test_medians_are_exact(cluster):
    rng = random.Random(1)
    groups = {
        "single": [3.5],
        "even": [1.0, 2.0, 3.0, 4.0],
        "equal": [7.0] * 50,
        "close": [1000 + rng.random() for _ in range(400)],
        "wide": [10 ** rng.uniform(-9, 18) for _ in range(301)],
    }
    df = create_df(
        cluster, [(g, v) for g in groups for v in groups[g]], "g string, v double"
    )
    expected = {
        group: sorted(values)[(len(values) - 1) // 2]
        for group, values in groups.items()
    }
    assert collect_multiset(lower_medians(df, ["g"], "v")) == Counter(expected.items())


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(100, n) for n in range(101, 200)]
        + [(999, 999)]
    )
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(50)]
    expected: set[frozenset] = set()
    for edge in (frozenset(edge) for edge in edges if edge[0] != edge[1]):
        overlapping = {component for component in expected if component & edge}
        expected = expected - overlapping | {edge.union(*overlapping)}

    labels_df = connected_components(create_df(spark, edges, "node int, neighbour int"))
    nodes_by_label = defaultdict(set)
    for node, label in labels_df.collect():
        nodes_by_label[label].add(node)
    assert set(map(frozenset, nodes_by_label.values())) == expected


@pytest.mark.parametrize("tile_size", [4, 1024])
def test_cooccurrence_counts_match_set_intersections(cluster, tile_size):
    rng = random.Random(3)
    groups = {
        f"m{n:02}": {0, *rng.sample(range(30), rng.randrange(12))} for n in range(18)
    }
    df = create_df(
        cluster, [(g, m) for m in groups for g in groups[m]], "group int, item string"
    )
    expected = [
        (a, b, len(groups[a]), len(groups[b]), shared_count)
        for a, b in itertools.combinations(groups, 2)
        if (shared_count := len(groups[a] & groups[b])) >= 3
    ]
    assert collect_multiset(count_cooccurrences(df, 3, tile_size)) == Counter(expected)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def test_near_matches_equal_brute_force_comparison(cluster):
    texts = [
        "".join(t)
        for n in range(1, 5)
        for t in itertools.product("aé\U0001f697", repeat=n)
    ]
    texts += (
        ["same"] * 9
        + ["some"] * 4
        + ["x" * 200 + suffix for suffix in ("", "a", "b", "ab", "ba")]
    )
    text_by_id = {f"id{number:03}": text for number, text in enumerate(texts)}
    expected = [
        (a, b, distance)
        for a, b in itertools.combinations(text_by_id, 2)
        if (distance := edit_distance(text_by_id[a], text_by_id[b])) <= 1
    ]
    df = create_df(cluster, text_by_id.items(), "id string, text string")
    assert collect_multiset(find_pairs_within_one_edit(df, ids_per_block=2)) == Counter(
        expected
    )


def test_multiset_difference_handles_nulls_and_many_duplicates(cluster):
    left = Counter({"many": 25_001, None: 3, "fewer": 1, "own": 2})
    right = Counter({"many": 1, None: 1, "fewer": 2, "other": 1})
    dfs = (
        create_df(cluster, [(x,) for x in side.elements()], "x string")
        for side in (left, right)
    )
    assert collect_multiset(subtract_copies(*dfs)) == left - right


def test_control_totals_are_exact_beyond_64_bits(spark):
    def create_revenue_df(*amounts):
        return create_df(spark, [(amount,) for amount in amounts], "revenue long")

    max_longs = [2**63 - 1] * 3
    require_same_totals(
        one=create_revenue_df(*max_longs, -70_000, 70_001, None),
        other=create_revenue_df(*max_longs, 1, 0, 0),
    )
    with pytest.raises(TotalsMismatchError, match=str(sum(max_longs) - 1)):
        require_same_totals(
            one=create_revenue_df(*max_longs, -1),
            other=create_revenue_df(*max_longs, None),
        )
