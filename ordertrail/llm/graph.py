"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertrail.llm.corpus import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node is connected to: ``node`` and ``root``.

    ``edges`` has the columns ``node`` and ``root``, in either order; nodes
    without edges are not in the result. In each round a node passes its
    smallest neighbour first to its larger neighbours, then to its smaller
    ones. The number of rounds grows with the logarithm of the largest
    component, and no component is gathered in one place.
    """
    ends = [F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")]
    edges = stored(edges.where("node != root").select(*ends).distinct(), "edges")
    while True:
        both = edges.union(edges.select("root", "node"))
        least = stored(both.groupBy("node").agg(F.min("root").alias("least")), "least")
        upward = both.join(least, "node").where("root > node")
        large = upward.select(F.col("root").alias("node"), F.least("least", "node").alias("root")).distinct()
        large = stored(large, "large-star")
        least = stored(large.groupBy("node").agg(F.min("root").alias("least")), "least")
        passed = large.join(least, "node").where("root != least").select(F.col("root").alias("node"), "least")
        following = stored(least.union(passed).toDF("node", "root").distinct(), "edges")
        if _same(edges, following):
            return following
        edges = following


def _same(a: DataFrame, b: DataFrame) -> bool:
    marks = [F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))]
    return a.agg(*marks).first() == b.agg(*marks).first()
