"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: (node, component).

    ``links`` has the columns a and b. Alternates two steps until every node
    hangs on the smallest one: every node passes its smallest neighbour to its
    larger ones, then to its smaller ones. The number of rounds grows with the logarithm of the longest
    path, and no step gathers the neighbours of a node. Nodes without a link to
    another node are not returned.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    while not _only_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b").distinct()
        large = stored(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        small = small.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(small.select("a", F.col("least").alias("b")))
        edges = stored(small.where("a > b").distinct(), "links")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _only_stars(edges: DataFrame) -> bool:
    """True if every node a has one link (a, b), and no b has a link to a smaller node."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("up")))
    ups = ends.groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("least"))
    return ups.where("ups > 1 OR (ups = 1 AND least = 0)").isEmpty()


def join_components(components: DataFrame, links: DataFrame) -> DataFrame:
    """``components`` after further links (a, b): only the components that the links join are worked on."""
    named = links
    for end in ("a", "b"):
        known = components.select(F.col("node").alias(end), F.col("component").alias("to"))
        named = named.join(known, end, "left").withColumn(end, F.coalesce("to", end)).drop("to")
    joined = stored(connected_components(named), "components")
    moved = components.join(joined.select(F.col("node").alias("component"), F.col("component").alias("to")), "component", "left")
    moved = moved.select("node", F.coalesce("to", "component").alias("component"))
    return stored(moved.unionByName(joined.join(components, "node", "left_anti")), "components")
