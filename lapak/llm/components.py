"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapak.functions.joins import splittable_join
from lapak.session import written


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node that has a link.

    ``links`` has comparable columns ``a`` and ``b``; direction, repeats and
    links of a node to itself don't matter. Returns ``node`` and ``root``.

    Each round hangs every node's larger neighbours, then its smaller ones,
    onto its smallest neighbour. The number of links never grows, no node's
    links are gathered in one place, and a long chain takes about as many
    rounds as the logarithm of its length.
    """
    larger = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = written(links.where(F.col("a") != F.col("b")).select(*larger).distinct(), "component-links")
    state = None
    while True:
        new = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        stars = (splittable_join(both, least, ["a"]).where(F.col("b") > F.col("a"))
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        stars = written(stars, "component-links")
        least = stars.groupBy("a").agg(F.min("b").alias("m"))
        hung = splittable_join(stars, least, ["a"]).where(F.col("b") != F.col("m"))
        edges = written(least.select("a", F.col("m").alias("b"))
                        .union(hung.select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct(), "component-links")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
