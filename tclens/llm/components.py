"""Connected components of a link table, by alternating large-star and small-star steps.

Every step is an aggregate and a merge join on node ids, so a node with very
many links is only a long run of rows that its join reads as a stream. The links
never reach the driver, not as a broadcast either; it only compares one checksum
per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tclens.llm.tables import stored


def _least(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.least(F.first("u"), F.min("v")).alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b: long) to (node, component): the smallest node reachable from each linked node.

    Null ends and links of a node to itself are ignored; nodes without a link
    to another one are not in the result.
    """
    a, b = F.col("a"), F.col("b")
    edges = links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    edges, before = stored(edges, "links"), None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_least(both).hint("merge"), "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("least").alias("v"))
        large = large.where("u <> v").distinct()
        small = large.join(_least(large).hint("merge"), "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        edges = small.unionByName(_least(large).select("u", F.col("least").alias("v"))).where("u <> v").distinct()
        edges = stored(edges, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
