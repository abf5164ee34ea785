"""Connected components: a distributed implementation, and an in-memory one for small graphs within a task."""

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, least

from weekbook.llm.joins import SkewAwareLookup, persist_without_stats
from weekbook.sources.workspace import materialize

_PASSES_PER_CHECKPOINT = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` in the edges (``node``, ``other``) with the minimum node ID of its ``component``.

    Alternates the small-star and large-star steps of Kiveris et al. (2014) until only stars remain, which takes
    a logarithmic number of iterations. No step collects all of a node's neighbours in a single task.
    """
    node = col("node")
    min_neighbour = col("least")
    for iteration in count(1):
        # Small-star: link each node and its smaller neighbours to the smallest of them.
        oriented_edges = persist_without_stats(_orient_edges(edges))
        neighbourhoods = _build_neighbourhood_lookup(oriented_edges)
        relinked_edges = neighbourhoods.extend(
            oriented_edges, spread_by="other"
        ).select(explode(array("node", "other")), "least")
        oriented_edges = _orient_edges(relinked_edges.toDF("node", "other")).distinct()
        oriented_edges = persist_without_stats(
            oriented_edges
            if iteration % _PASSES_PER_CHECKPOINT
            else materialize(oriented_edges)
        )

        # Large-star: link each node's larger neighbours to the smallest node in its neighbourhood, including itself.
        neighbourhoods = _build_neighbourhood_lookup(
            oriented_edges.select(
                explode(array("node", "other")).alias("node"), "other"
            )
        )
        if (
            neighbourhoods.table.filter(
                (min_neighbour < node) & (col("degree") > 1)
            ).count()
            == 0
        ):
            return neighbourhoods.table.select("node", min_neighbour.alias("component"))
        reversed_edges = neighbourhoods.extend(
            oriented_edges.toDF("other", "node"), spread_by="other"
        )
        edges = reversed_edges.select("other", "least").toDF("node", "other")


def local_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum node ID in each node's component, given the edges between ``src`` and ``dst``."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots


def _orient_edges(edges: DataFrame) -> DataFrame:
    oriented_edges = edges.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    return oriented_edges.filter(col("node") > col("other"))


def _build_neighbourhood_lookup(edges: DataFrame) -> SkewAwareLookup:
    node_stats = edges.groupBy("node").agg(
        least(F.min("other"), "node").alias("least"), F.count("*").alias("degree")
    )
    return SkewAwareLookup(node_stats, ["node"], weight="degree")
