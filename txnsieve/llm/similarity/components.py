"""Connected components by distributed union-find."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from txnsieve.llm.tables import graph_lookup, materialize
from txnsieve.llm.workers import Batches, map_batches
from txnsieve.workspace import Folder

LINKS_PER_TASK = 500_000


def union_find(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of the given edges and, for each, the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        roots_differ = parents[left] != parents[right]
        left = parents[left[roots_differ]]
        right = parents[right[roots_differ]]
    return nodes, nodes[parents]


def connected_components(
    edges: DataFrame, work_dir: Folder, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return (`node`, `component`) for every endpoint of the (`node`, `other`) edges.

    A component is identified by its smallest node. Each task reduces a bounded partition of the edges to
    a forest. A node with different roots in different tasks creates edges between those roots, and that
    smaller graph is solved recursively. Nodes should be hashes: randomly ordered ids keep the number of
    rounds logarithmic, even for a long chain.
    """
    edges = materialize(edges.select("node", "other").distinct(), work_dir)
    num_tasks = max(1, math.ceil(edges.count() / links_per_task))
    forests = materialize(
        map_batches(
            edges.repartition(num_tasks), _build_local_forest, "node long, root long"
        ),
        work_dir,
    )
    if num_tasks == 1:
        return forests.withColumnRenamed("root", "component")

    # A node has at most one row per task, so there are no hot keys here.
    min_roots = materialize(
        forests.groupBy("node").agg(F.min("root").alias("lowest")), work_dir
    )
    conflicts = forests.join(min_roots, "node").filter("root <> lowest")
    root_edges = conflicts.select(
        col("root").alias("node"), col("lowest").alias("other")
    )
    root_components = connected_components(
        root_edges, work_dir, links_per_task
    ).withColumnRenamed("node", "lowest")
    resolved = graph_lookup(root_components, ["lowest"]).join(
        min_roots, "left", spread_by=["node"]
    )
    return materialize(
        resolved.select("node", coalesce("component", "lowest").alias("component")),
        work_dir,
    )


def _build_local_forest(batches: Batches) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.concat_batches(batches)
        yield pa.record_batch(
            [*union_find(edges["node"].to_numpy(), edges["other"].to_numpy())],
            ["node", "root"],
        )
