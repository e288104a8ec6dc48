"""Connected components of a distributed set of links."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurum.llm.common import map_batches, stored

EDGE = "a long, b long"


def forest(pairs) -> dict[int, int]:
    """The smallest node that each node reaches over ``pairs``."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for a, b in pairs:
        a, b = root(a), root(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in list(parent)}


def _contract(batch: pa.RecordBatch) -> pa.RecordBatch:
    found = [(x, r) for x, r in forest(zip(*(c.to_pylist() for c in batch.columns))).items() if x != r]
    return pa.RecordBatch.from_arrays([pa.array([e[i] for e in found], pa.int64()) for i in (0, 1)], ["a", "b"])


def _to_smallest(edges: DataFrame, of: str) -> DataFrame:
    """Link the neighbours in ``b`` of each node in ``a`` to its smallest neighbour instead.

    ``of`` says which neighbours move: "larger" ones of the node, or "smaller" ones and the node itself. The smallest
    neighbour is an aggregate and the join may split a key, so a node may have any number of links.
    """
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = edges.join(least, "a")
    if of == "larger":
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """For rows (a, b) of linked nodes: node and component, the smallest node reachable. Nodes without links are absent.

    Each round turns neighbourhoods into stars around smaller nodes and writes the links to the shared folder, until
    every node is linked to the smallest of its component and nothing changes.
    """
    edges = stored(map_batches(links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a != b"), _contract, EDGE), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        stars = _to_smallest(both, "larger")
        edges = stored(_to_smallest(stars.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "smaller"), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(edges.select("b", "b").distinct().toDF("node", "component"))
