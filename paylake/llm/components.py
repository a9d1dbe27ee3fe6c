"""Connected components of a large graph as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for all linked nodes but the roots, from links ``a, b``; the root is the smallest node reachable.

    Alternating star contraction: every node passes its smallest neighbour on,
    first to its larger neighbours, then to its smaller ones, until each
    component is a star. The number of passes grows with the logarithm of the
    longest path.
    """
    edges = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct(), "graph_edges")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        least = both.groupBy("v").agg(F.least("v", F.min("u")).alias("m"))
        edges = stored(both.join(least, "v").filter("u > v").select(F.col("u").alias("v"), F.col("m").alias("u")).distinct(), "graph_edges")
        least = edges.groupBy("v").agg(F.min("u").alias("m"))
        passed = edges.join(least, "v").select(F.explode(F.array(F.struct(F.col("u").alias("v"), F.col("m").alias("u")), F.struct("v", F.col("m").alias("u")))).alias("e"))
        edges = stored(passed.select("e.*").filter("v > u").distinct(), "graph_edges")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("v", "u"))).first()
        if now == state:
            return edges.select(F.col("v").alias("node"), F.col("u").alias("root"))
        state = now
