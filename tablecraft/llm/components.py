"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.sources.tables import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component``, the smallest node that can be reached, from links (a, b).

    Every node of a link gets a row; links from a node to itself make it a component of its
    own. Each round joins all larger neighbours of a node to its smallest one, then does the
    same for the smaller ones, which keeps the components and ends in stars; long chains take
    a number of rounds that grows with the logarithm of their length. Minima are taken in
    partial aggregates, so a node may have any number of links, and each round is stored.
    """
    a, b = F.col("a"), F.col("b")
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    edges = materialize(links.filter(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    state = None
    while True:
        # Large star: each node links its larger neighbours to its smallest neighbour or itself.
        both = edges.union(edges.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("k"), F.least("a", "m").alias("m"))
        large = both.join(least, a == F.col("k")).filter(b > a).select(b.alias("a"), F.col("m").alias("b"))
        # Small star: each node links itself and its smaller neighbours to the smallest of them.
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("k"), "m")
        small = large.join(least, a == F.col("k")).select(b.alias("a"), F.col("m").alias("b"))
        small = small.filter(a != b).union(least.select(F.col("k").alias("a"), F.col("m").alias("b"))).distinct()
        edges = materialize(small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.groupBy("a").agg(F.min("b").alias("root"))
    return nodes.join(roots, F.col("node") == a, "left").select("node", F.coalesce("root", "node").alias("component"))
