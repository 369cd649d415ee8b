"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrule.llm.support import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` has two long columns, ``a`` and ``b``.  Returns ``node`` and
    ``component``; nodes without links do not appear.  Alternates the large-star
    and small-star steps of Kiveris et al. until nothing changes: the number of
    rounds grows with the logarithm of the longest chain, no node's neighbours
    are gathered, and each round is stored on shared storage.
    """
    links = stored(_tidy(links.select("a", "b")), "links")
    seen = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen or not now[0]:
            break
        seen = now
        links = stored(_small_star(_large_star(links)), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct()
    )


def _tidy(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller node."""
    return (
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .filter(F.col("a") != F.col("b"))
        .distinct()
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node with the smallest node around it."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("_least"))
    return _tidy(both.join(least, "a").filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("_least").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours with the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("_least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("_least").alias("b"))
    return _tidy(moved.union(least.select("a", F.col("_least").alias("b"))))
