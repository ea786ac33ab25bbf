"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.session import checkpointed


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """For rows (node, near), the smallest of each node and its neighbours."""
    return pairs.groupBy("node").agg(F.min("near").alias("low")).withColumn("low", F.least("low", "node"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (columns ``node``,
    ``near``, both bigint); the component is its smallest node.

    Each pass links the neighbours of a node to the smallest among them, first
    the larger neighbours and then the smaller ones, until only stars around
    each component's smallest node remain. The number of passes grows with
    the logarithm of the longest path. Minima combine map-side, and the joins
    are plain equality joins that adaptive execution can split on hot nodes.
    Each pass is written to the shared checkpoint folder. Self-links, repeated
    edges and an empty table are fine; rows with a null end are ignored.
    """
    edges = checkpointed(
        edges.filter("node != near")
        .select(F.greatest("node", "near").alias("node"), F.least("node", "near").alias("near"))
        .distinct(),
        "components",
    )
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
        larger = (
            both.join(_to_smallest(both), "node")
            .filter("near > node")
            .select(F.col("near").alias("node"), F.col("low").alias("near"))
            .distinct()
        )
        larger = checkpointed(larger, "components")
        lows = _to_smallest(larger)
        smaller = larger.join(lows, "node").select(F.col("near").alias("node"), F.col("low").alias("near"))
        edges = checkpointed(
            smaller.unionByName(lows.select("node", F.col("low").alias("near"))).filter("node != near").distinct(),
            "components",
        )
        if state == (state := _state(edges)):
            break
    roots = edges.select(F.col("near").alias("node")).distinct()
    return edges.select("node", F.col("near").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
