"""Test graph traversal and ordering within large groups against pure Python reference implementations."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import desc

from tallyhouse.functions.columns import create_local_df
from tallyhouse.operators import chains, graphs
from tallyhouse.operators.ordering import get_latest_per_key, with_row_number
from tests.support import assert_rows


def random_edges(seed):
    rng = random.Random(seed)
    return sorted({tuple(rng.sample(range(30), 2)) for _ in range(42)})


def cycle_edges(*nodes):
    return list(zip(nodes, nodes[1:] + nodes[:1], strict=True))


GRAPHS = {
    "empty": [],
    "random": random_edges(4),
    "diamonds": [(n, n + step) for n in range(14) for step in (1, 2)],
    "rings": [
        *cycle_edges(1, 2),
        (2, 0),
        (0, 30),
        *cycle_edges(*range(30, 19, -1)),
        (25, 8),
        *cycle_edges(8, 9, 7),
        (9, 50),
        (60, 1),
    ],
}


def frontiers(edges, start_nodes, max_hops=70):
    """Return the sets of nodes reachable in exactly 1, 2, ..., max_hops hops."""
    nodes = set(start_nodes)
    return [
        nodes := {dst for src, dst in edges if src in nodes} for _ in range(max_hops)
    ]


@pytest.fixture(params=list(GRAPHS))
def graph(request, spark):
    edges = GRAPHS[request.param]
    return (
        edges,
        create_local_df(spark, edges, "src bigint, dst bigint"),
        {node for edge in edges for node in edge},
    )


def test_find_shortest_paths(graph):
    edges, edges_df, nodes = graph
    distances = {}
    for root in nodes:
        for hops, level in enumerate(frontiers(edges, [root]), 1):
            distances = {(root, node): hops for node in level} | distances
    paths_df = graphs.find_shortest_paths(
        edges_df.toDF("root", "node"), graphs.make_hop(edges_df)
    )
    assert_rows(paths_df, [(*pair, hops) for pair, hops in distances.items()])


def test_find_all_paths_expands_only_roots_that_reach_no_cycle(graph):
    edges, edges_df, nodes = graph
    levels_by_root = {root: frontiers(edges, [root]) for root in nodes}
    roots_reaching_cycles_df = (
        graphs.find_edges_reaching_cycles(edges_df).select("src").distinct()
    )
    assert_rows(
        roots_reaching_cycles_df,
        [(root,) for root in nodes if levels_by_root[root][-1]],
    )
    acyclic_levels = [
        (root, *level)
        for root, levels in levels_by_root.items()
        if not levels[-1]
        for level in enumerate(levels, 1)
    ]
    expected = [
        (root, node, hops) for root, hops, level in acyclic_levels for node in level
    ]
    assert_rows(
        chains.find_all_paths(edges_df),
        expected + [(root, None, None) for root in nodes if levels_by_root[root][-1]],
    )


def test_shortest_and_longest_path_lengths(spark, graph):
    edges, edges_df, nodes = graph
    for start_nodes in ({1}, {0, 60}, nodes):
        levels = list(enumerate([start_nodes, *frontiers(edges, start_nodes, 140)]))
        unbounded = {node: None for _, level in levels[70:] for node in level}
        longest = {node: hops for hops, level in levels for node in level} | unbounded
        shortest = {node: hops for hops, level in reversed(levels) for node in level}
        lengths_df = chains.compute_path_lengths(
            create_local_df(spark, zip(start_nodes), "node bigint"), edges_df
        )
        assert_rows(
            lengths_df, [(node, shortest[node], longest[node]) for node in shortest]
        )


def test_iteration_count_is_logarithmic_in_depth(spark, monkeypatch):
    calls = []
    original_pin_and_measure = chains.pin_and_measure
    monkeypatch.setattr(
        chains,
        "pin_and_measure",
        lambda *args: calls.append(1) or original_pin_and_measure(*args),
    )
    chain_df = spark.range(250, numPartitions=1).selectExpr(
        "id AS src", "id + 1 AS dst"
    )
    assert (
        chains.find_all_paths(chain_df).filter("hops = dst - src").count()
        == 250 * 251 // 2
    )
    assert_rows(
        chains.compute_path_lengths(spark.range(1).toDF("node"), chain_df),
        [(node,) * 3 for node in range(251)],
    )
    assert len(calls) == 8 + 9


def test_find_strongly_connected_components(graph):
    edges, edges_df, nodes = graph
    reachable = {node: set().union(*frontiers(edges, [node])) for node in nodes}
    components = {
        node: [other for other in reachable[node] if node in reachable[other]]
        for node in nodes
    }
    assert_rows(
        graphs.find_strongly_connected_components(edges_df),
        [(node, min(component)) for node, component in components.items() if component],
    )


def test_find_shortest_paths_has_no_depth_limit(spark):
    chain_df = spark.range(110, numPartitions=1).selectExpr(
        "id AS src", "id + 1 AS dst"
    )
    paths_df = graphs.find_shortest_paths(
        spark.range(1, 2).toDF("node"), graphs.make_hop(chain_df)
    )
    assert_rows(paths_df, [(node, node) for node in range(1, 111)])


@pytest.mark.parametrize("group", [["key"], []])
def test_row_numbers_are_consecutive_across_partitions_of_skewed_group(
    spark, many_tasks, group
):
    rng, group_counts = random.Random(5), Counter()
    rows = [
        (rng.choice([None] * 6 + list("abcd")), rng.randrange(3), n) for n in range(900)
    ]
    expected = []
    for row in sorted(rows, key=lambda row: (-row[1], row[2])):
        group_counts[row[: len(group)]] += 1
        expected.append((*row, group_counts[row[: len(group)]]))
    df = create_local_df(spark, rows, "key string, size int, id int")
    numbered_df = with_row_number(df, group, [desc("size"), "id"], "rank")
    assert_rows(numbered_df, expected)
    assert (
        numbered_df.filter("key IS NULL")
        .selectExpr("spark_partition_id()", "rank > 0")
        .distinct()
        .count()
        > 1
    )


def test_spread_ties_distributes_identical_rows_across_partitions(spark, many_tasks):
    numbered_df = with_row_number(
        spark.range(500).selectExpr("1 AS same"), [], ["same"], "rank", spread_ties=True
    )
    assert_rows(numbered_df, [(1, rank) for rank in range(1, 501)])
    assert (
        numbered_df.selectExpr("spark_partition_id()", "rank > 0").distinct().count()
        > 1
    )


def test_latest_per_key_orders_nulls_earliest_and_keeps_null_keys(spark):
    df = create_local_df(
        spark,
        [(None, None, "a"), (1, None, "b"), (None, 7, "c")],
        "at int, key int, text string",
    )
    assert_rows(
        get_latest_per_key(df, ["key"], ["at"]), [(1, None, "b"), (None, 7, "c")]
    )
