"""Connected groups of linked documents, found without gathering the links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over one task's links: each node with its smallest known peer."""
    root: dict[int, int] = {}

    def find(node: int) -> int:
        top = node
        while root.setdefault(top, top) != top:
            top = root[top]
        while root[node] != top:
            root[node], node = top, root[node]
        return top

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    pairs = [(node, find(node)) for node in root if find(node) != node]
    yield pa.record_batch([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)],
                          ["node", "peer"])


def connected(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked node.

    ``links`` has two long columns.  Each task first reduces its own links to a
    forest by union-find; the forests are then merged by alternating star
    contractions, whose minima Spark combines map-side, until every node points
    at its group's smallest id.  Returns ``node``, ``group_id``; nodes that are their group's
    smallest id, and unlinked nodes, have no row.
    """
    edges = stored(links.toDF("node", "peer").filter("node <> peer")
                   .mapInArrow(_forest, "node long, peer long"), "forest")
    while not _are_stars(edges):
        both = edges.union(edges.select("peer", "node"))
        low = both.groupBy("node").agg(F.least("node", F.min("peer")).alias("low"))
        # every larger neighbour moves to the smallest id around the node
        large = (both.filter("peer > node").join(low, "node")
                 .select(F.col("peer").alias("node"), F.col("low").alias("peer")).distinct())
        least = large.groupBy("node").agg(F.min("peer").alias("low"))
        # the node's other smaller neighbours move there too
        small = (large.join(least, "node").filter("peer <> low")
                 .select(F.col("peer").alias("node"), F.col("low").alias("peer")))
        edges = stored(small.union(least).distinct(), "stars")
    return edges.select("node", F.col("peer").alias("group_id"))


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node has one peer and no peer is itself a node."""
    roles = (edges.select(F.col("node").alias("id"), F.lit(1).alias("points"), F.lit(0).alias("centre"))
             .union(edges.select("peer", F.lit(0), F.lit(1)))
             .groupBy("id").agg(F.sum("points").alias("points"), F.max("centre").alias("centre")))
    return roles.filter("points + centre > 1").isEmpty()
