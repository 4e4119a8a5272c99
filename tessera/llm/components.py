"""Connected components of a graph whose edges are rows of a DataFrame.

Alternates two steps until nothing changes: every node links its larger neighbours to the
smallest node around it, then links itself and its smaller neighbours to that smallest
node. Both are one grouped minimum, combined before the shuffle, and one join, so a node
with a very large number of neighbours needs no single task. The number of steps grows
with the logarithm of a component's width.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import written


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``component`` (its smallest node) of every node of ``edges`` (``a``, ``b``).

    Edges with a null end and loops are ignored; repeated edges are harmless. Nodes
    without any edge to another node do not appear.
    """
    edges = written(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "edges")
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = written(large.where("a != b").distinct(), "edges")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b"))))
        edges = written(small.where("a != b").distinct(), "edges")
        last, state = state, _state(edges)
        if state == last:
            break
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
