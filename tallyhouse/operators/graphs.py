"""Traverse graphs of arbitrary depth using iterative joins.

Spark's recursive queries cannot deduplicate, so they enumerate paths and never terminate on a cycle. These
traversals deduplicate after every hop and checkpoint to the shared folder every few hops, which
truncates the lineage and limits recomputation after an executor failure to one pass. Edge DataFrames have
``src`` and ``dst`` columns.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from tallyhouse.operators.joins import look_up, null_safe_join, with_match
from tallyhouse.workspace import pin, pin_and_measure

HOPS_PER_PASS = 6

# Maximum number of partial results to union in one plan before compacting them into a single checkpoint.
_MAX_UNION_INPUTS = 16

Hop = Callable[[DataFrame], DataFrame]
"""A function that advances every frontier row by one hop, preserving its columns."""


def make_hop(edges_df: DataFrame, node_col: str = "node") -> Hop:
    """Return a hop function that replaces the node in ``node_col`` with each of its successors."""
    successors_df = edges_df.select(
        col("src").alias(node_col), col("dst").alias("_next")
    )

    def hop(frontier_df: DataFrame) -> DataFrame:
        joined_df = null_safe_join(frontier_df, successors_df, [node_col], "inner")
        return joined_df.select(
            *("_next" if name == node_col else name for name in frontier_df.columns)
        ).toDF(*frontier_df.columns)

    return hop


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _append_with_checkpoint(dfs: list[DataFrame], new_df: DataFrame) -> list[DataFrame]:
    return (
        [pin(_union_all(dfs)), new_df]
        if len(dfs) == _MAX_UNION_INPUTS
        else [*dfs, new_df]
    )


def _expand_frontier(
    frontier_df: DataFrame, hop: Hop, completed_hops: int
) -> DataFrame:
    """Return ``HOPS_PER_PASS`` deduplicated levels starting at ``frontier_df``, each with its depth in ``hops``."""
    levels = [frontier_df.distinct()]
    while len(levels) < HOPS_PER_PASS:
        levels.append(hop(levels[-1]).distinct())
    return _union_all(
        [
            df.withColumn("hops", lit(hops))
            for hops, df in enumerate(levels, completed_hops + 1)
        ]
    )


def find_shortest_paths(first_hop_df: DataFrame, hop: Hop) -> DataFrame:
    """Run a breadth-first search from ``first_hop_df`` and return each reachable row with its minimum ``hops``.

    Rows must not contain nulls. Cyclic graphs are supported.
    """
    frontier_df = first_hop_df
    columns = first_hop_df.columns
    visited_dfs = []
    hops = 0
    while True:
        reached_df = _expand_frontier(frontier_df, hop, hops)
        hops = hops + HOPS_PER_PASS
        reached_df = reached_df.groupBy(*columns).agg(F.min("hops").alias("hops"))
        if visited_dfs:
            reached_df = reached_df.join(_union_all(visited_dfs), columns, "left_anti")
        is_frontier = col("hops") == hops
        reached_df, frontier_size = pin_and_measure(reached_df, count_if(is_frontier))
        visited_dfs = _append_with_checkpoint(visited_dfs, reached_df)
        if not frontier_size:
            return _union_all(visited_dfs)
        frontier_df = hop(reached_df.filter(is_frontier).drop("hops"))


def _find_nodes_reachable_from_cycles(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from a cycle by following edges until the node set stops shrinking."""
    hop = make_hop(edges_df)
    remaining_df = edges_df.selectExpr("dst AS node").distinct()
    node_count = None
    while True:
        for _ in range(HOPS_PER_PASS):
            remaining_df = hop(remaining_df).distinct()
        previous_count = node_count
        remaining_df, node_count = pin_and_measure(remaining_df, count("*"))
        if node_count in (0, previous_count):
            return remaining_df


def find_edges_reaching_cycles(edges_df: DataFrame) -> DataFrame:
    """Return the edges that are part of a cycle or lead to one."""
    return with_match(
        edges_df,
        _find_nodes_reachable_from_cycles(
            edges_df.selectExpr("dst AS src", "src AS dst")
        ).toDF("dst"),
        ["dst"],
    )


def _find_min_connected_nodes(edges_df: DataFrame) -> DataFrame:
    """Return the minimum ancestor (``above``) and descendant (``below``) of each ``node``, including itself."""
    arcs_df = edges_df.selectExpr(
        "stack(2, true, src, dst, false, dst, src) AS (forward, node, dst)"
    )
    labels_df = edges_df.selectExpr("explode(array(src, dst)) AS node").distinct()
    labels_df = labels_df.selectExpr(
        "explode(array(true, false)) AS forward", "node", "node AS label"
    )
    # Self-loops keep each node's current label as a candidate and make label changes detectable.
    arcs_df = pin(arcs_df.unionByName(labels_df.withColumnRenamed("label", "dst")))
    while True:
        for _ in range(HOPS_PER_PASS):
            current_label = F.min(when(col("node") == col("dst"), col("label")))
            labels_df = (
                look_up(arcs_df, labels_df, ["forward", "node"], "inner")
                .groupBy("forward", "dst")
                .agg(
                    F.min("label").alias("label"),
                    (F.min("label") < current_label).alias("changed"),
                )
                .withColumnRenamed("dst", "node")
            )
        labels_df, changed_count = pin_and_measure(labels_df, count_if("changed"))
        if not changed_count:
            min_ancestor, min_descendant = (
                F.min(when(col("forward") == is_forward, col("label")))
                for is_forward in (True, False)
            )
            return labels_df.groupBy("node").agg(
                min_ancestor.alias("above"), min_descendant.alias("below")
            )


def find_strongly_connected_components(edges_df: DataFrame) -> DataFrame:
    """Find strongly connected components of two or more nodes, using each one's minimum node as its ``cycle_id``.

    The graph is first pruned to edges that are both reachable from a cycle and lead to one. A node whose minimum
    ancestor is also its minimum descendant is in the same component as that node. An edge whose endpoints differ
    in either label cannot be part of a cycle, so the graph shrinks with each pass.
    """
    component_dfs = [edges_df.selectExpr("src AS node", "dst AS cycle_id").limit(0)]
    edges_df = edges_df.filter("src <> dst")
    while True:
        downstream_df = pin(
            with_match(
                edges_df,
                _find_nodes_reachable_from_cycles(edges_df).toDF("src"),
                ["src"],
            )
        )
        edges_df, edge_count = pin_and_measure(
            find_edges_reaching_cycles(downstream_df), count("*")
        )
        if not edge_count:
            return _union_all(component_dfs)
        labels_df = _find_min_connected_nodes(edges_df)
        labelled_df = look_up(
            edges_df, labels_df.withColumnRenamed("node", "src"), ["src"]
        )
        same_labels_df = with_match(
            labelled_df,
            labels_df.withColumnRenamed("node", "dst"),
            ["dst", "above", "below"],
        )
        is_resolved = col("above") == col("below")
        same_labels_df, unresolved_count = pin_and_measure(
            same_labels_df, count_if(~is_resolved)
        )
        component_dfs.append(
            same_labels_df.filter(is_resolved)
            .selectExpr("src AS node", "above AS cycle_id")
            .distinct()
        )
        if not unresolved_count:
            return _union_all(component_dfs)
        edges_df = same_labels_df.filter(~is_resolved).select("src", "dst")
