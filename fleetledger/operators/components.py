"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.sinks import stored


def _stored(df: DataFrame) -> DataFrame:
    return stored(df, "components")


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of ``links``; a component is named by its smallest node.

    Each round links the larger neighbours of a node to its smallest neighbour, then
    its smaller ones. Long chains shrink by a constant factor each time, so rounds
    grow with the logarithm of the graph. They end when nothing changes. Every round is
    written to the shared work folder, which keeps plans short and survives lost
    executors. Links with a null end are ignored; a link to itself only names a node.
    """
    ends = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u is not null and v is not null")
    nodes = _stored(ends.select(F.explode(F.array("u", "v")).alias("node")).distinct())
    edges = _stored(ends.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(low, "u")
        edges = _stored(smaller.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                        .unionByName(low.select("u", F.col("m").alias("v"))).distinct())
        # Equal counts and hashes of all links in two rounds: every node hangs on the root of its component.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return nodes.join(edges, nodes["node"] == edges["u"], "left").select("node", F.coalesce("v", "node").alias("component"))
