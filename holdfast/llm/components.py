"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.functions.sql import aggregate
from holdfast.llm.batches import Batches, Columns, map_batches
from holdfast.sources.workspace import stash

LINKS_PER_TASK = 1_000_000


def _contract_to_stars(batches: Batches) -> Iterator[Columns]:
    """Replace a partition's edges with one edge from each non-root node to the minimum node of its local component."""
    if not (batches := list(batches)):
        return
    nodes, endpoints = np.unique(
        np.stack(pa.concat_batches(batches).columns), return_inverse=True
    )
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
    non_root_mask = parent != np.arange(len(nodes))
    yield nodes[non_root_mask], nodes[parent[non_root_mask]]


def connected_components(
    edges_df: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node of its component. Root nodes have no output row.

    The input is an edge list with columns ``node`` and ``root``. Each iteration contracts every partition's edges
    into stars, then redirects each edge to its root's root (pointer jumping). Edges are first partitioned round-robin,
    which leaves at most one edge per node per task, and afterwards by their larger endpoint. The edge count never
    grows and edges are never grouped by their smaller endpoint, so high-degree nodes do not cause partition skew.
    """
    edges_df = stash(
        edges_df.selectExpr("greatest(node, root) AS node", "least(node, root) AS root")
    )
    num_partitions = edges_df.count() // links_per_task + 1
    partitioned_df = edges_df.repartition(num_partitions)
    while True:
        edges_df = stash(
            map_batches(partitioned_df, _contract_to_stars, "node bigint, root bigint")
        )
        roles_df = edges_df.union(
            edges_df.selectExpr("root AS node", "bigint(NULL) AS root")
        )
        nodes_df = aggregate(
            roles_df,
            ["node"],
            above="min(root)",
            roles="count(root) + int(count(*) > count(root))",
        )
        unconverged_df = stash(
            nodes_df.filter("roles > 1").selectExpr("node AS root", "above")
        )
        if not unconverged_df.count():
            return edges_df
        edges_df = edges_df.join(unconverged_df, "root", "left").selectExpr(
            "node", "coalesce(above, root) AS root"
        )
        partitioned_df = edges_df.repartition(num_partitions, "node")
