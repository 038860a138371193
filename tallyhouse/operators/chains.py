"""Find graph paths of arbitrary length using path doubling.

Each iteration self-joins the paths, doubling the length covered: a graph of depth d takes about log2(d) iterations
instead of d single-hop joins. The trade-off is that the state holds node pairs, which suits nearly acyclic graphs
such as view dependencies. Every iteration is materialized in the shared folder. Edges must be distinct, non-null
``src`` and ``dst`` pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from tallyhouse.workspace import pin_and_measure


def find_all_paths(edges: DataFrame) -> DataFrame:
    """Return one row per ``src``, ``dst`` and distinct path length (``hops``) between them.

    A ``src`` that is on a cycle or can reach one has unbounded paths. It gets one row with null ``dst`` and ``hops``.
    """
    paths = edges.selectExpr("src", "dst", "1 AS hops")
    max_hops = 1
    is_unbounded = col("hops").isNull()
    while True:
        suffixes = paths.selectExpr("src AS dst", "dst AS end", "hops AS more")
        extended = (
            paths.filter(col("hops") == max_hops)
            .join(suffixes, "dst")
            .selectExpr("src", "end", "hops + more")
        )
        paths_to_cycles = paths.join(suffixes.filter("more IS NULL"), "dst").select(
            "src", "end", "more"
        )
        candidates = paths.union(extended).union(paths_to_cycles).distinct()
        unbounded_sources = (
            candidates.filter(is_unbounded | (col("src") == col("dst")))
            .select("src")
            .distinct()
        )
        max_hops *= 2
        paths, frontier_count = pin_and_measure(
            candidates.join(unbounded_sources, "src", "left_anti").unionByName(
                unbounded_sources, allowMissingColumns=True
            ),
            count_if(col("hops") == max_hops),
        )
        if not frontier_count:
            return paths


def compute_path_lengths(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the ``shortest`` and ``longest`` path length to each ``node`` in or reachable from ``start_nodes``.

    ``longest`` is null for nodes on or downstream of a cycle. Besides the reached nodes, each iteration keeps only the
    pairs that are exactly one stride apart, and self-joins them to double the stride for the next iteration.
    """
    stride_pairs = edges.selectExpr("src", "dst", "1 AS shortest", "1 AS longest")
    reached = start_nodes.selectExpr("node AS dst", "0 AS shortest", "0 AS longest")
    state = stride_pairs.unionByName(reached, allowMissingColumns=True)
    stride = 1
    is_reached = col("src").isNull()
    while True:
        extended = state.join(
            state.filter(~is_reached).selectExpr("src AS dst", "dst AS end"), "dst"
        ).selectExpr(
            "src",
            "end AS dst",
            f"shortest + {stride} AS shortest",
            f"longest + {stride} AS longest",
        )
        grouped = extended.unionByName(state.filter(is_reached)).groupBy("src", "dst")
        state, extended_count, new_count, boundary_count = pin_and_measure(
            grouped.agg(
                F.min("shortest").alias("shortest"), F.max("longest").alias("longest")
            ),
            count_if(is_reached & (col("longest") >= stride)),
            count_if(is_reached & (col("shortest") >= stride)),
            count_if(is_reached & (col("longest") == stride - 1)),
        )
        # Finite longest-path lengths are contiguous, so if none equals stride - 1, all longer ones are unbounded.
        if not extended_count or not (new_count or boundary_count):
            longest = when(col("longest") < stride, col("longest")).alias("longest")
            return state.filter(is_reached).select(
                col("dst").alias("node"), "shortest", longest
            )
        stride *= 2
