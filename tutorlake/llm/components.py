"""Connected components of a table of links, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tutorlake.llm.tables import keep


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b); the component is its smallest node.

    Each pass points a node's larger neighbours, then its smaller ones, at the
    smallest node around it, which halves long chains. Both halves only take a
    minimum per node, so a hub costs one partial result per task. Links with a
    null end, and of a node with itself, count for nothing.
    """
    links = keep(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .where("a > b").distinct(), "links")
    before = None
    while (now := _fingerprint(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        around = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(around, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a > b").distinct()
        below = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(below, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = keep(small.unionByName(below.select("a", F.col("least").alias("b")))
                     .where("a > b").distinct(), "links")
    tops = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        tops.select("node", F.col("node").alias("component")))
