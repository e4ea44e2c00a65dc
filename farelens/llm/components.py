"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.llm.tables import written


def _large_star(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to its smallest neighbour."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.withColumnRenamed("m", "v"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the component's smallest node) for rows of (``u``, ``v``).

    Roots themselves and unlinked nodes are not listed. Only counts reach the
    driver. The number of rounds grows with the logarithm of the longest chain.
    """
    known = None
    while True:
        links = written(_small_star(_large_star(links)).where("u <> v").distinct(), "links")
        state = tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
        if state == known or not state[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        known = state
