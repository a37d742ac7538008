"""Connected components of a link table, computed with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panefold.session import reuse


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of the undirected links ``(a long, b long)`` with the smallest node it can reach.

    Returns ``(node, component)``, one row per node that has a link to another node. Links with a null end and
    links of a node with itself are ignored; repeated links count once.

    Alternates two contractions until nothing changes: every node hands its smallest neighbour to its larger
    neighbours, then to its smaller ones. Minima are combined before each shuffle and joined back, so a node with
    a very large number of links is never gathered in one place.
    """
    stars = reuse(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct())
    before = None
    while (now := _signature(stars)) != before:
        before = now
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        up = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("m"))
        down = up.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*")
        stars = reuse(down.filter("a <> b").distinct())
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _signature(links: DataFrame) -> tuple:
    # Changes whenever the link table does; one row reaches the driver.
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
