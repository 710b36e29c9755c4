"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.llm.staging import staged


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node u to the smallest of them and u: the larger ones, or the rest."""
    if larger:
        sides = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        sides = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = sides.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    linked = sides.join(least, "u")
    if larger:
        return linked.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return linked.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.where("u <> m").select("u", F.col("m").alias("v")))


def connected_components(links: DataFrame) -> DataFrame:
    """Rows of (node, root), where root is the smallest node reachable, for nodes of links (u, v).

    Alternates large and small stars until every node links straight to its
    root: about as many rounds as the logarithm of the longest path, each one a
    pair of grouped joins written to shared storage.  Nodes without links to
    others don't appear.
    """
    edges = staged(links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    state = None
    while True:
        now = edges.select(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now
        edges = staged(_stars(_stars(edges, True).distinct(), False).distinct(), "links")
