"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.session import shared_dir


def _kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for each node of the links (a, b): the smallest node it is connected to.

    In turns, a node's larger neighbours are linked to its smallest one, then
    its smaller neighbours are.  Each turn leaves at most as many links as there
    were, and the number of turns grows with the logarithm of the longest chain.
    Links with a null end and links of a node to itself are left out.
    """
    links = _kept(links.select("a", "b").where("a <> b").distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        # Each node with the smallest of itself and its neighbours.
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("hi"), F.col("m").alias("lo")).distinct()
        least = larger.groupBy("hi").agg(F.min("lo").alias("m"))
        smaller = larger.join(least, "hi").where("lo <> m").select(F.col("lo").alias("a"), F.col("m").alias("b"))
        links = _kept(smaller.union(least.select("hi", "m")).distinct())
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
