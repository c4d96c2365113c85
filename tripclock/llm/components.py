"""Distributed connected components using star contraction.

Iterations alternate the two steps of "Connected Components in MapReduce and Beyond" (Kiveris et
al., 2014). The second step is extended to a union-find over all the edges within a task.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from tripclock.llm.frames import skew_safe_lookup
from tripclock.llm.tasks import Batches, Columns, map_batches, rebatch_by_key
from tripclock.session import reliable_checkpoint

EDGES_PER_BATCH = 500_000


def find_component_roots(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted non-root nodes and their roots. A root is its component's minimum node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
    children = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[children], nodes[roots[children]]


def _contract_edges(batches: Batches) -> Iterator[Columns]:
    for nodes, parents, jumped in rebatch_by_key(batches, EDGES_PER_BATCH):
        children, roots = find_component_roots(nodes, parents)
        unchanged = np.array_equal(children, nodes) and np.array_equal(roots, parents)
        yield [children, roots, np.full(len(children), unchanged and not jumped.any())]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (``node``, ``root``) for each non-root node; ``root`` is its component's minimum id.

    ``edges`` has two columns of 64-bit node ids. Self-loops, duplicate edges and edges with a null
    endpoint are ignored. Each iteration is checkpointed, and the edges of high-degree nodes are
    spread across tasks to avoid skew.
    """
    edges = edges.toDF("one", "other").filter(col("one") != col("other"))
    edges = edges.select(
        greatest("one", "other").alias("node"),
        least("one", "other").alias("root"),
        lit(1).alias("jumped"),
    )
    # Contracting before the shuffle leaves at most one edge per node in each batch.
    schema = "node long, root long, settled boolean"
    edges = map_batches(
        reliable_checkpoint(edges.sortWithinPartitions("node")), _contract_edges, schema
    )
    edges = edges.select("node", "root", lit(1).alias("jumped"))
    while True:
        partitioned_edges = edges.repartition("node").sortWithinPartitions(
            "node", "root"
        )
        stars = reliable_checkpoint(
            map_batches(partitioned_edges, _contract_edges, schema)
        )
        if stars.filter(~col("settled")).count() == 0:
            return stars.drop("settled")
        parent_lookup = stars.groupBy("node").agg(F.min("root")).toDF("root", "above")
        edges = skew_safe_lookup(stars, parent_lookup, "root").select(
            "node",
            coalesce("above", "root").alias("root"),
            col("above").isNotNull().cast("int").alias("jumped"),
        )
