"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airmart.llm.scratch import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable node, as ``component``, for each ``node`` in ``links``.

    ``links`` has two bigint columns ``a`` and ``b``; order, repetition and
    links of a node to itself don't matter.  Alternates between linking larger
    neighbours and smaller neighbours of every node to its smallest one, which
    turns each component into a star after a few rounds, however long its
    chains are.  Each round is two aggregations with map-side combining, and
    its links are written to the shared folder.
    """
    stars, before = stored(_ordered(links), "links"), None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        stars = stored(_small_star(_large_star(stars)), "links")
    found = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.union(stars.select("b", "b")).distinct()


def _ordered(links: DataFrame) -> DataFrame:
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    return links.where(F.col("a") != F.col("b")).select(larger, smaller).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("a", "m").alias("m"))
    larger = both.where(F.col("b") > F.col("a"))
    return _ordered(larger.join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least.withColumnRenamed("a", "node"), F.col("a") == F.col("node"))
    return _ordered(moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least))
