"""Distributed connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows with the
logarithm of a component's size, not with its diameter. Each step is an aggregation and a join that AQE can split,
so even a component containing most of the graph is never processed by a single task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if

from tallyhouse.operators.joins import look_up
from tallyhouse.workspace import pin, pin_and_measure

_MAX_BUFFERED_EDGES = 2**20


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Reduce edges to a minimal equivalent set by linking each node to the minimum node in its local component."""
    nodes, endpoints = np.unique(
        np.append(edges["src"].to_numpy(), edges["dst"].to_numpy()), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
    is_child = nodes != nodes[parent]
    return pa.record_batch({"node": nodes[is_child], "root": nodes[parent[is_child]]})


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _MAX_BUFFERED_EDGES:
            yield _to_star_edges(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _to_star_edges(pa.Table.from_batches(buffer))


def spanning_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each chunk of about a million ``src``, ``dst`` edges to a spanning forest: at most one edge per node."""
    return (
        star_edges.rename_columns(["src", "dst"])
        for star_edges in _contract_edges(batches)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected ``src``, ``dst`` edges to its ``root``, the minimum node in its component.

    Roots do not get a row of their own. Nodes must be non-null 64-bit integers.
    """
    links = pin(
        edges.select("src", "dst").mapInArrow(
            _contract_edges, "node bigint, root bigint"
        )
    )
    while True:
        # Links always point to a smaller node. The loop converges when no child has two roots or is a root itself.
        by_node = links.selectExpr(
            "stack(2, node, root, root, NULL) AS (node, root)"
        ).groupBy("node")
        is_unconverged = (F.min("root") < F.max("root")) | (count("root") < count("*"))
        min_roots = by_node.agg(
            F.min("root").alias("least"), is_unconverged.alias("unsettled")
        ).filter("least IS NOT NULL")
        min_roots, num_unconverged = pin_and_measure(min_roots, count_if("unsettled"))
        min_links = min_roots.selectExpr("node", "least AS root")
        if not num_unconverged:
            return min_links
        other_roots = links.join(min_roots.filter("unsettled"), "node").filter(
            "root > least"
        )
        links = min_links.union(other_roots.select("root", "least"))
        parents = (
            links.groupBy("node")
            .agg(F.min("root").alias("above"))
            .withColumnRenamed("node", "root")
        )
        links = pin(
            look_up(links, parents, ["root"]).select(
                "node", coalesce("above", "root").alias("root")
            )
        )
